"""Reference SQL (DuckDB) for the people reports, over the input tables as views."""

# The numerically latest version and its rows.
LATEST_CTES = """
WITH latest AS (SELECT arg_max(as_of_date, CAST(as_of_date AS DECIMAL(38,0))) AS v FROM person_snapshot),
base AS (SELECT name, age, gender, address, phone_num FROM person_snapshot WHERE as_of_date = (SELECT v FROM latest))
"""

# Versions numbered 0.. in numeric order, with the next version.
VERSIONS_CTE = """
vers AS (SELECT as_of_date, CAST(row_number() OVER (ORDER BY CAST(as_of_date AS DECIMAL(38,0))) - 1 AS BIGINT) AS idx,
                lead(as_of_date) OVER (ORDER BY CAST(as_of_date AS DECIMAL(38,0))) AS next_version
         FROM (SELECT DISTINCT as_of_date FROM person_snapshot))"""

TABLE_COUNT_SQL = "SELECT count(*) AS count FROM person_snapshot"

SNAPSHOT_LATEST_VERSION_SQL = (
    "SELECT arg_max(as_of_date, CAST(as_of_date AS DECIMAL(38,0))) AS as_of_date FROM person_snapshot"
)

SNAPSHOT_AS_OF_SQL = """
WITH chosen AS (SELECT arg_max(as_of_date, CAST(as_of_date AS DECIMAL(38,0))) AS v FROM person_snapshot
                WHERE CAST(as_of_date AS DECIMAL(38,0)) <= 1739000000000)
SELECT * FROM person_snapshot WHERE as_of_date = (SELECT v FROM chosen)"""

HOT_NAME_REPORT_SQL = LATEST_CTES + """
, c AS (SELECT name, count(*) AS rows FROM base WHERE name IS NOT NULL GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, name) AS INTEGER) AS rank, name, rows,
       rows / (SELECT count(*) FROM base) AS share
FROM c QUALIFY rank <= 20"""

NAME_VARIANT_GROUPS_SQL = LATEST_CTES + r"""
, n AS (SELECT name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm_name FROM base WHERE name IS NOT NULL)
SELECT norm_name, list_sort(list(DISTINCT name)) AS variants, count(*) AS rows
FROM n GROUP BY norm_name HAVING count(DISTINCT name) >= 2"""

SNAPSHOT_VERSION_SUMMARY_SQL = """
SELECT as_of_date, count(*) AS rows, count(DISTINCT name) AS distinct_names,
       count(*) FILTER (WHERE age IS NULL) AS null_age, count(*) FILTER (WHERE address IS NULL) AS null_address,
       count(*) FILTER (WHERE phone_num IS NULL) AS null_phone
FROM person_snapshot GROUP BY as_of_date"""

SNAPSHOT_DIFF_SQL = """
WITH c AS (SELECT name, age, gender, address, phone_num,
                  count(*) FILTER (WHERE as_of_date = '1738372415803') AS a,
                  count(*) FILTER (WHERE as_of_date = '1740791222561') AS b
           FROM person_snapshot GROUP BY ALL)
SELECT name, age, gender, address, phone_num, CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change,
       abs(b - a) AS n
FROM c WHERE a <> b"""

SNAPSHOT_CHANGED_PEOPLE_SQL = """
WITH c AS (SELECT name, age, gender, address, phone_num,
                  count(*) FILTER (WHERE as_of_date = '1738372415803') AS a,
                  count(*) FILTER (WHERE as_of_date = '1740791222561') AS b
           FROM person_snapshot GROUP BY ALL),
p AS (SELECT name, sum(a) AS rows_from, sum(b) AS rows_to, bool_or(a <> b) AS differs FROM c GROUP BY name)
SELECT name, CASE WHEN rows_from = 0 THEN 'new' WHEN rows_to = 0 THEN 'gone' ELSE 'changed' END AS status,
       CAST(rows_from AS BIGINT) AS rows_from, CAST(rows_to AS BIGINT) AS rows_to
FROM p WHERE differs"""

PERSON_VALIDITY_RANGES_SQL = (
    "WITH"
    + VERSIONS_CTE
    + """,
pres AS (SELECT DISTINCT name, age, gender, address, phone_num, s.as_of_date, v.idx, v.next_version
         FROM person_snapshot s JOIN vers v USING (as_of_date)),
isl AS (SELECT *, idx - row_number() OVER (PARTITION BY name, age, gender, address, phone_num ORDER BY idx) AS grp FROM pres)
SELECT name, age, gender, address, phone_num, arg_min(as_of_date, idx) AS valid_from, arg_max_null(next_version, idx) AS valid_to
FROM isl GROUP BY name, age, gender, address, phone_num, grp"""
)

VERSION_CHANGE_COUNTS_SQL = (
    "WITH"
    + VERSIONS_CTE
    + """,
c AS (SELECT name, age, gender, address, phone_num, idx, count(*) AS n
      FROM person_snapshot JOIN vers USING (as_of_date) GROUP BY ALL),
u AS (SELECT name, age, gender, address, phone_num, idx AS step, n AS later, 0 AS earlier FROM c
      UNION ALL
      SELECT name, age, gender, address, phone_num, idx + 1 AS step, 0 AS later, n AS earlier FROM c),
g AS (SELECT step, sum(later) AS l, sum(earlier) AS e FROM u GROUP BY name, age, gender, address, phone_num, step),
s AS (SELECT step, sum(greatest(l - e, 0)) AS added, sum(greatest(e - l, 0)) AS removed,
             sum(e) AS rows_from, sum(l) AS rows_to FROM g GROUP BY step)
SELECT f.as_of_date AS from_version, t.as_of_date AS to_version, CAST(rows_from AS BIGINT) AS rows_from,
       CAST(rows_to AS BIGINT) AS rows_to, CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed
FROM s JOIN vers t ON t.idx = s.step JOIN vers f ON f.idx = s.step - 1"""
)

CORRECTION_IMPACT_SQL = LATEST_CTES + """
, bc AS (SELECT name, count(*) AS base_rows FROM base WHERE name IS NOT NULL GROUP BY name),
c AS (SELECT p.*, bc.base_rows FROM person_corrections p LEFT JOIN bc USING (name)),
pb AS (SELECT batch_version, sum(base_rows) AS patched_rows
       FROM (SELECT DISTINCT batch_version, name, base_rows FROM c WHERE base_rows IS NOT NULL) GROUP BY batch_version)
SELECT batch_version, count(*) AS corrections, count(base_rows) AS matched,
       CAST(coalesce(max(pb.patched_rows), 0) AS BIGINT) AS patched_rows,
       count(*) FILTER (WHERE base_rows IS NULL) AS inserts,
       count(*) FILTER (WHERE age IS NULL AND gender IS NULL AND address IS NULL AND phone_num IS NULL) AS empty
FROM c LEFT JOIN pb USING (batch_version) GROUP BY batch_version"""

PATCH_ROWS_SQL = LATEST_CTES + """
, corr AS (SELECT name, age, gender, address, phone_num FROM person_corrections WHERE batch_version = '1742000712450')
SELECT c.name, coalesce(c.age, b.age) AS age, coalesce(c.gender, b.gender) AS gender,
       coalesce(c.address, b.address) AS address, coalesce(c.phone_num, b.phone_num) AS phone_num
FROM corr c JOIN base b ON c.name = b.name
UNION ALL
SELECT * FROM corr c WHERE c.name IS NULL OR c.name NOT IN (SELECT name FROM base WHERE name IS NOT NULL)"""

CSV_REJECT_REPORT_SQL = r"""
WITH l AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
           FROM person_csv_lines WHERE regexp_replace(line, '\r$', '') <> '')
SELECT file_name, line_no, line,
  CASE WHEN len(f) <> 5 THEN 'field count'
       WHEN NOT (f[2] = '' OR f[2] = '\N' OR (regexp_matches(f[2], '^-?[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)) THEN 'bad age'
       WHEN NOT (f[5] = '' OR f[5] = '\N' OR (regexp_matches(f[5], '^-?[0-9]+$') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)) THEN 'bad phone'
  END AS reason
FROM l WHERE reason IS NOT NULL"""

PERSON_PHONE_CLUSTERS_SQL = LATEST_CTES + """
, nodes AS (SELECT DISTINCT name FROM base WHERE name IS NOT NULL),
ph AS (SELECT DISTINCT name, phone_num FROM base WHERE name IS NOT NULL AND phone_num IS NOT NULL),
edges AS (SELECT DISTINCT a.name AS src, b.name AS dst FROM ph a JOIN ph b USING (phone_num)),
reach AS (
  WITH RECURSIVE r(src, dst) AS (SELECT name, name FROM nodes UNION SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src)
  SELECT * FROM r),
lab AS (SELECT src AS name, min(dst) AS cluster FROM reach GROUP BY src)
SELECT name, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM lab"""
