"""Reference SQL (DuckDB) for the registry reports, over the input tables as views."""

# Lines without their carriage return, with the feed and the numbers of the file's first and last line.
LINES_CTE = r"""
lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, regexp_extract(file_name, '/([^/]+)/[^/]*$', 1) AS feed,
                 min(line_no) OVER (PARTITION BY file_name) AS first_no, max(line_no) OVER (PARTITION BY file_name) AS last_no
          FROM feed_lines)"""

FEED_REGISTRY_RECONCILIATION_SQL = "WITH" + LINES_CTE + r""",
f AS (SELECT file_name, line_no, string_split(line, chr(9)) AS x FROM lines
      WHERE feed = 'people_full' AND line_no NOT IN (first_no, last_no) AND line <> ''),
n AS (SELECT file_name, line_no, list_transform(x, lambda v: CASE WHEN trim(v, ' ') <> '' AND v <> '\N' THEN v END) AS x FROM f),
r AS (SELECT file_name, line_no, x[2] AS name, x[4] AS gender, x[5] AS address,
             CASE WHEN regexp_full_match(x[3], '-?[0-9]+') THEN TRY_CAST(x[3] AS INTEGER) END AS age,
             CASE WHEN regexp_full_match(x[6], '-?[0-9]+') THEN TRY_CAST(x[6] AS BIGINT) END AS phone_num FROM n),
v AS (SELECT DISTINCT as_of_date, CAST(as_of_date AS DECIMAL(38,0)) AS ms FROM person_snapshot),
a AS (SELECT file_name, (SELECT arg_max(as_of_date, ms) FROM v WHERE ms <= epoch_ms(delivered_at)) AS version
      FROM (SELECT file_name, min(delivered_at) AS delivered_at FROM feed_files GROUP BY file_name)),
m AS (SELECT r.file_name, r.line_no, any_value(a.version) AS version, count(p.name) AS matches,
             [CASE WHEN any_value(r.address) IS NOT NULL AND NOT coalesce(bool_or(p.address = r.address), false) THEN 'address' END,
              CASE WHEN any_value(r.age) IS NOT NULL AND NOT coalesce(bool_or(p.age = r.age), false) THEN 'age' END,
              CASE WHEN any_value(r.gender) IS NOT NULL AND NOT coalesce(bool_or(p.gender = r.gender), false) THEN 'gender' END,
              CASE WHEN any_value(r.phone_num) IS NOT NULL AND NOT coalesce(bool_or(p.phone_num = r.phone_num), false) THEN 'phone_num' END] AS c
      FROM r LEFT JOIN a USING (file_name) LEFT JOIN person_snapshot p ON p.as_of_date = a.version AND p.name = r.name
      GROUP BY r.file_name, r.line_no)
SELECT file_name, line_no, version, matches, CASE WHEN matches > 0 THEN list_filter(c, lambda x: x IS NOT NULL) ELSE [] END AS conflicts FROM m"""

FEED_SPEC_PROPOSAL_SQL = "WITH" + LINES_CTE + r""",
ends AS (SELECT f.feed_name, file_name, last_no - first_no + 1 AS n, max(line) FILTER (line_no = first_no) AS head,
                max(line) FILTER (line_no = last_no) AS tail
         FROM lines JOIN (SELECT DISTINCT file_name, feed_name FROM feed_files) f USING (file_name) GROUP BY ALL),
d AS (SELECT feed_name, regexp_extract(head, '^H([^0-9]*)[0-9]', 1) AS delimiter FROM ends WHERE regexp_matches(head, '^H[^0-9]*[0-9]')
      GROUP BY feed_name, delimiter QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY count(*) DESC, delimiter) = 1),
t AS (SELECT feed_name, delimiter, 2 * count(*) FILTER (starts_with(tail, 'T' || delimiter)) >= count(*) AS has_trailer
      FROM ends LEFT JOIN d USING (feed_name) GROUP BY ALL),
files AS (SELECT ends.*, delimiter, has_trailer, n - 1 - CASE WHEN has_trailer AND n > 1 THEN 1 ELSE 0 END AS body FROM ends JOIN t USING (feed_name)),
cells AS (SELECT feed_name, file_name, unnest(string_split(line, delimiter)) AS v, generate_subscripts(string_split(line, delimiter), 1) AS c
          FROM lines JOIN files USING (file_name) WHERE line_no > first_no AND NOT (has_trailer AND line_no = last_no)),
facts AS (SELECT feed_name, file_name, c, count(*) AS present, count(DISTINCT v) AS different,
                 sum(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v AS DECIMAL(28,6)) END) AS total
          FROM cells WHERE trim(v, ' ') <> '' AND v <> '\N' GROUP BY ALL),
control AS (SELECT file_name, body, CASE WHEN has_trailer THEN TRY_CAST(string_split(tail, delimiter)[3] AS DECIMAL(28,6)) END AS control FROM files),
votes AS (SELECT feed_name, c, count(*) FILTER (present = body) AS filled, count(*) FILTER (different = present) AS uniq,
                 count(*) FILTER (total = control) AS summed
          FROM facts JOIN control USING (file_name) GROUP BY ALL),
v AS (SELECT feed_name, count(*) AS voters FROM files WHERE body > 0 GROUP BY ALL)
SELECT feed_name, delimiter, CAST(1 + length(delimiter) AS INTEGER) AS header_date_start, has_trailer,
       coalesce((SELECT list(CAST(c AS INTEGER) ORDER BY c) FROM votes JOIN v USING (feed_name) WHERE feed_name = t.feed_name AND 2 * filled >= voters), []) AS not_null_columns,
       coalesce((SELECT list(CAST(c AS INTEGER) ORDER BY c) FROM votes JOIN v USING (feed_name) WHERE feed_name = t.feed_name AND 2 * uniq >= voters), []) AS unique_columns,
       CAST((SELECT arg_min(c, (-summed, c)) FROM votes WHERE feed_name = t.feed_name AND summed > 0) AS INTEGER) AS sum_column
FROM t"""

PEOPLE_CHANGE_SET_SQL = r"""
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM person_csv_lines),
t AS (SELECT file_name, line_no, list_transform(f, lambda v: CASE WHEN v NOT IN ('', '\N') THEN v END) AS f
      FROM l WHERE len(f) > 1 OR trim(f[1]) <> ''),
p AS (SELECT f[1] AS name, f[3] AS gender, f[4] AS address,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
             CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS phone_num
      FROM t WHERE f[1] <> 'UNASSIGNED'
      QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1),
b AS (SELECT * FROM person_snapshot
      WHERE as_of_date = (SELECT arg_max(as_of_date, CAST(as_of_date AS DECIMAL(38,0))) FROM person_snapshot)),
c AS (SELECT p.name,
             CASE WHEN bool_or(b.age IS DISTINCT FROM p.age) THEN any_value(p.age) END AS age,
             CASE WHEN bool_or(b.gender IS DISTINCT FROM p.gender) THEN any_value(p.gender) END AS gender,
             CASE WHEN bool_or(b.address IS DISTINCT FROM p.address) THEN any_value(p.address) END AS address,
             CASE WHEN bool_or(b.phone_num IS DISTINCT FROM p.phone_num) THEN any_value(p.phone_num) END AS phone_num
      FROM p JOIN b ON b.name = p.name GROUP BY p.name)
SELECT 'addition' AS kind, name, age, gender, address, phone_num FROM p WHERE name NOT IN (SELECT name FROM b WHERE name IS NOT NULL)
UNION ALL SELECT 'correction', * FROM c WHERE coalesce(age::VARCHAR, gender, address, phone_num::VARCHAR) IS NOT NULL"""
