"""Reference SQL (DuckDB) for the feed reports, over the input tables as views.

Each constant states what one job returns, written independently of the
Spark plan, so tests can compare the two on the same tables. Shared pieces
are the cleaned lines, the standard feed layouts, the parsed specs and the
per-file facts.
"""

# Lines with one final carriage return removed.
LINES_CTE = r"""
lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines)"""

# Standard layout of each feed: literal delimiter, trailer flag, header date offset.
LAYOUT_CTE = r"""
layout(feed_name, delim, has_trailer, off) AS (VALUES
  ('people_full', chr(9), true, 2), ('people_delta', '|', true, 2), ('phone_book', ',', false, 2),
  ('branch_balances', '||', true, 3), ('legacy_extract', ';', true, 2))"""

STANDARD_CTES = (
    "WITH"
    + LINES_CTE
    + ","
    + LAYOUT_CTE
    + r""",
stats AS (SELECT file_name, count(*) AS n, min(line_no) AS first_no, max(line_no) AS last_no,
                 arg_min(line, line_no) AS first_line FROM lines GROUP BY file_name),
finfo AS (SELECT s.*, y.* FROM stats s JOIN layout y ON regexp_extract(s.file_name, '([^/]+)/[^/]*$', 1) = y.feed_name),
dated AS (SELECT *, CASE WHEN regexp_matches(substr(first_line, off + 1, 8), '^[0-9]{8}$')
                         THEN try_strptime(substr(first_line, off + 1, 8), '%Y%m%d')::DATE END AS header_date FROM finfo),
body AS (SELECT f.feed_name, l.file_name, l.line_no, l.line, string_split(l.line, f.delim) AS fields
         FROM lines l JOIN finfo f USING (file_name)
         WHERE l.line_no <> f.first_no AND NOT (f.has_trailer AND l.line_no = f.last_no) AND l.line <> '')
"""
)

_MISSING = r"(v IS NULL OR trim(v) = '' OR v = '\N')"
_DECIMAL = r"regexp_matches(v, '^[+-]?[0-9]+(\.[0-9]+)?$')"

# Parsed specs, their distinct rules, and the listed files each valid spec covers.
SPEC_CTES = (
    "WITH"
    + LINES_CTE
    + r""",
spec_raw AS (SELECT spec_id, feed_name, CASE WHEN json_valid(spec_json) THEN spec_json::JSON END AS j FROM feed_specs),
spec AS (
  SELECT spec_id, feed_name, j,
    json_extract_string(j, '$.feedLocation') AS loc,
    json_extract_string(j, '$.hasHeader') = 'Y' AS has_header,
    json_extract_string(j, '$.hasTrailer') = 'Y' AS has_trailer,
    CAST(CAST(json_extract(j, '$.headerDateStartIndex') AS DOUBLE) AS INTEGER) AS off,
    json_extract_string(j, '$.delimiter') AS delim,
    coalesce(json_type(j) = 'OBJECT'
     AND json_type(j, '$.feedType') = 'VARCHAR' AND json_extract_string(j, '$.feedType') = 'Delimited'
     AND json_type(j, '$.feedFormat') = 'VARCHAR' AND json_extract_string(j, '$.feedFormat') = 'Text'
     AND json_type(j, '$.feedLocation') = 'VARCHAR'
     AND json_type(j, '$.hasHeader') = 'VARCHAR' AND json_extract_string(j, '$.hasHeader') IN ('Y', 'N')
     AND json_type(j, '$.hasTrailer') = 'VARCHAR' AND json_extract_string(j, '$.hasTrailer') IN ('Y', 'N')
     AND json_type(j, '$.headerDateStartIndex') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
     AND CAST(json_extract(j, '$.headerDateStartIndex') AS DOUBLE) >= 0
     AND json_type(j, '$.delimiter') = 'VARCHAR' AND length(json_extract_string(j, '$.delimiter')) > 0
     AND json_type(j, '$.trailerCheckConfig') = 'ARRAY' AND json_type(j, '$.columnCheckConfig') = 'ARRAY', false) AS keys_ok
  FROM spec_raw),
rules_raw AS (
  SELECT spec_id, 'trailer' AS src, k, r FROM (
    SELECT spec_id, unnest(json_extract(j, '$.trailerCheckConfig[*]')) AS r,
           generate_subscripts(json_extract(j, '$.trailerCheckConfig[*]'), 1) AS k FROM spec WHERE keys_ok)
  UNION ALL
  SELECT spec_id, 'column' AS src, NULL AS k, r FROM (
    SELECT spec_id, unnest(json_extract(j, '$.columnCheckConfig[*]')) AS r FROM spec WHERE keys_ok)),
rules_typed AS (
  SELECT spec_id, src, k, upper(json_extract_string(r, '$.checkType')) AS ct, json_type(r, '$.checkType') AS ctt,
         CASE WHEN json_type(r, '$.columnNumber') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(r, '$.columnNumber') AS DOUBLE) END AS cn,
         TRY_CAST(json_extract(r, '$.metricValue') AS DECIMAL(38,6)) AS metric
  FROM rules_raw),
bad_rules AS (SELECT DISTINCT spec_id FROM rules_typed
              WHERE ctt IS DISTINCT FROM 'VARCHAR' OR ct NOT IN ('COUNT', 'SUM', 'NOT NULL', 'DUP') OR cn IS NULL OR cn < 1),
vspec AS (SELECT * FROM spec WHERE keys_ok AND spec_id NOT IN (SELECT spec_id FROM bad_rules)),
rules AS (
  SELECT t.spec_id, ct AS check_type, CASE WHEN ct <> 'COUNT' THEN CAST(cn AS INTEGER) END AS column_number,
         min(k) AS k, arg_min(metric, coalesce(k, 1000000)) AS metric
  FROM rules_typed t JOIN vspec v USING (spec_id)
  WHERE t.src = 'column' OR v.has_trailer
  GROUP BY t.spec_id, ct, CASE WHEN ct <> 'COUNT' THEN CAST(cn AS INTEGER) END),
listed AS (SELECT f.file_name, v.* EXCLUDE (j) FROM feed_files f JOIN vspec v ON starts_with(f.file_name, v.loc)),
fstats AS (SELECT file_name, count(*) AS n, min(line_no) AS first_no, max(line_no) AS last_no,
                  arg_min(line, line_no) AS first_line, arg_max(line, line_no) AS last_line FROM lines GROUP BY file_name),
finfo AS (
  SELECT l.*, s.n, s.first_no, s.last_no, s.first_line, s.last_line,
         coalesce(s.n, 0)
           - CASE WHEN l.has_header AND coalesce(s.n, 0) > 0 THEN 1 ELSE 0 END
           - CASE WHEN l.has_trailer AND coalesce(s.n, 0) > 0 AND NOT (l.has_header AND s.first_no = s.last_no) THEN 1 ELSE 0 END
           AS n_body
  FROM listed l LEFT JOIN fstats s USING (file_name)),
body AS (
  SELECT i.spec_id, i.feed_name, l.file_name, l.line_no, l.line, string_split(l.line, i.delim) AS fields
  FROM lines l JOIN finfo i USING (file_name)
  WHERE NOT (i.has_header AND l.line_no = i.first_no) AND NOT (i.has_trailer AND l.line_no = i.last_no))
"""
)


def _report(expected_trailer: str) -> str:
    return (
        SPEC_CTES
        + rf""",
cells AS (
  SELECT b.file_name, r.column_number, b.fields[r.column_number] AS v
  FROM body b JOIN (SELECT DISTINCT spec_id, column_number FROM rules WHERE check_type <> 'COUNT') r USING (spec_id)),
cstats AS (
  SELECT file_name, column_number,
         count(*) FILTER (WHERE {_MISSING}) AS n_missing,
         count(*) FILTER (WHERE NOT {_MISSING}) AS n_present,
         count(DISTINCT v) FILTER (WHERE NOT {_MISSING}) AS n_distinct,
         sum(CASE WHEN {_DECIMAL} THEN CAST(v AS DECIMAL(38,6)) END) AS total,
         count(*) FILTER (WHERE NOT {_MISSING} AND NOT {_DECIMAL}) AS n_invalid
  FROM cells GROUP BY file_name, column_number),
joined AS (
  SELECT i.feed_name, i.file_name, i.n_body, i.last_line, i.delim, r.check_type, r.column_number, r.k, r.metric,
         c.n_missing, c.n_present, c.n_distinct, c.total, c.n_invalid AS bad
  FROM finfo i JOIN rules r USING (spec_id)
  LEFT JOIN cstats c ON c.file_name = i.file_name AND c.column_number IS NOT DISTINCT FROM r.column_number),
report0 AS (
  SELECT feed_name, file_name, check_type, column_number,
         CAST(CASE WHEN k IS NOT NULL THEN {expected_trailer} ELSE 0 END AS DECIMAL(38,6)) AS expected,
         CAST(CASE check_type WHEN 'COUNT' THEN n_body WHEN 'SUM' THEN coalesce(total, 0)
                  WHEN 'NOT NULL' THEN coalesce(n_missing, 0) ELSE coalesce(n_present - n_distinct, 0) END
              AS DECIMAL(38,6)) AS actual,
         CAST(CASE WHEN check_type = 'SUM' THEN coalesce(bad, 0) ELSE 0 END AS BIGINT) AS n_invalid, k
  FROM joined),
report AS (SELECT *, coalesce(actual = expected AND n_invalid = 0, false) AS passed FROM report0)
"""
    )


_TRAILER_FIELD = "string_split(last_line, delim)[k + 1]"
TRAILER_EXPECTED = (
    rf"CASE WHEN regexp_matches({_TRAILER_FIELD}, '^[+-]?[0-9]+(\.[0-9]+)?$') "
    rf"THEN CAST({_TRAILER_FIELD} AS DECIMAL(38,6)) END"
)

REPORT_FROM_TRAILERS_CTES = _report(TRAILER_EXPECTED)
REPORT_FROM_SPECS_CTES = _report("metric")

VALIDATE_FEED_SQL = REPORT_FROM_SPECS_CTES + "SELECT * EXCLUDE (k) FROM report"
CHECK_TRAILER_SQL = REPORT_FROM_TRAILERS_CTES + "SELECT * EXCLUDE (k) FROM report WHERE k IS NOT NULL"
FEED_INTEGRITY_RUN_SQL = REPORT_FROM_TRAILERS_CTES + "SELECT * EXCLUDE (k) FROM report"
CHECK_COUNT_SQL = REPORT_FROM_SPECS_CTES + (
    "SELECT * EXCLUDE (k) FROM report WHERE feed_name = 'branch_balances' AND check_type = 'COUNT'"
)
CHECK_SUM_SQL = REPORT_FROM_SPECS_CTES + (
    "SELECT * EXCLUDE (k) FROM report WHERE feed_name = 'people_delta' AND check_type = 'SUM' AND column_number = 5"
)
CHECK_NOT_NULL_SQL = REPORT_FROM_SPECS_CTES + (
    "SELECT * EXCLUDE (k) FROM report WHERE feed_name = 'people_full' AND check_type = 'NOT NULL' AND column_number = 2"
)
CHECK_DUPLICATES_SQL = REPORT_FROM_SPECS_CTES + (
    "SELECT * EXCLUDE (k) FROM report WHERE feed_name = 'people_full' AND check_type = 'DUP' AND column_number = 1"
)
FEED_RULE_MATRIX_SQL = REPORT_FROM_TRAILERS_CTES + (
    "SELECT feed_name, check_type, column_number, count(*) AS files, count(*) FILTER (WHERE NOT passed) AS failed "
    "FROM report GROUP BY ALL"
)

FEED_RECORDS_SQL = SPEC_CTES.replace("FROM feed_files f JOIN vspec", "FROM (SELECT DISTINCT file_name FROM lines) f JOIN vspec") + (
    "SELECT file_name, line_no, fields FROM body"
)

FEED_HEADER_DATE_SQL = SPEC_CTES + r"""
SELECT file_name,
       CASE WHEN has_header AND regexp_matches(substr(first_line, off + 1, 8), '^[0-9]{8}$')
            THEN try_strptime(substr(first_line, off + 1, 8), '%Y%m%d')::DATE END AS header_date
FROM finfo"""

FEED_QUARANTINE_SQL = SPEC_CTES.replace("FROM feed_files f JOIN vspec", "FROM (SELECT DISTINCT file_name FROM lines) f JOIN vspec") + rf""",
crules AS (SELECT DISTINCT t.spec_id, t.ct AS check_type, CAST(t.cn AS INTEGER) AS c
           FROM rules_typed t JOIN vspec USING (spec_id) WHERE t.src = 'column' AND t.ct IN ('NOT NULL', 'DUP')),
cells AS (SELECT b.file_name, b.line_no, r.check_type, r.c,
                 CASE WHEN NOT (b.fields[r.c] IS NULL OR trim(b.fields[r.c]) = '' OR b.fields[r.c] = '\N') THEN b.fields[r.c] END AS v
          FROM body b JOIN crules r USING (spec_id)),
dups AS (SELECT file_name, c, v FROM cells WHERE check_type = 'DUP' AND v IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
fails AS (
  SELECT file_name, line_no, 'NOT NULL:' || c AS reason FROM cells WHERE check_type = 'NOT NULL' AND v IS NULL
  UNION
  SELECT x.file_name, x.line_no, 'DUP:' || x.c FROM cells x JOIN dups d USING (file_name, c, v) WHERE x.check_type = 'DUP'),
reasons AS (SELECT file_name, line_no, list_sort(list(DISTINCT reason)) AS reasons FROM fails GROUP BY ALL)
SELECT b.file_name, b.line_no, b.fields, r.reasons IS NOT NULL AS quarantined,
       coalesce(r.reasons, CAST([] AS VARCHAR[])) AS reasons
FROM body b LEFT JOIN reasons r USING (file_name, line_no)"""

SPEC_VALIDATION_SQL = r"""
WITH s AS (SELECT spec_id, feed_name, CASE WHEN json_valid(spec_json) THEN spec_json::JSON END AS j FROM feed_specs),
k AS (
  SELECT spec_id, feed_name, j,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid JSON'
      WHEN coalesce(json_type(j, '$.feedType'), 'NULL') = 'NULL' THEN 'feedType must be specified'
      WHEN json_type(j, '$.feedType') <> 'VARCHAR' OR json_extract_string(j, '$.feedType') <> 'Delimited' THEN 'feedType is invalid'
      WHEN coalesce(json_type(j, '$.feedFormat'), 'NULL') = 'NULL' THEN 'feedFormat must be specified'
      WHEN json_type(j, '$.feedFormat') <> 'VARCHAR' OR json_extract_string(j, '$.feedFormat') <> 'Text' THEN 'feedFormat is invalid'
      WHEN coalesce(json_type(j, '$.feedLocation'), 'NULL') = 'NULL' THEN 'feedLocation must be specified'
      WHEN json_type(j, '$.feedLocation') <> 'VARCHAR' THEN 'feedLocation is invalid'
      WHEN coalesce(json_type(j, '$.hasHeader'), 'NULL') = 'NULL' THEN 'hasHeader must be specified'
      WHEN json_type(j, '$.hasHeader') <> 'VARCHAR' OR json_extract_string(j, '$.hasHeader') NOT IN ('Y', 'N') THEN 'hasHeader is invalid'
      WHEN coalesce(json_type(j, '$.hasTrailer'), 'NULL') = 'NULL' THEN 'hasTrailer must be specified'
      WHEN json_type(j, '$.hasTrailer') <> 'VARCHAR' OR json_extract_string(j, '$.hasTrailer') NOT IN ('Y', 'N') THEN 'hasTrailer is invalid'
      WHEN coalesce(json_type(j, '$.headerDateStartIndex'), 'NULL') = 'NULL' THEN 'headerDateStartIndex must be specified'
      WHEN json_type(j, '$.headerDateStartIndex') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR CAST(json_extract(j, '$.headerDateStartIndex') AS DOUBLE) < 0 THEN 'headerDateStartIndex is invalid'
      WHEN coalesce(json_type(j, '$.delimiter'), 'NULL') = 'NULL' THEN 'delimiter must be specified'
      WHEN json_type(j, '$.delimiter') <> 'VARCHAR' OR length(json_extract_string(j, '$.delimiter')) = 0 THEN 'delimiter is invalid'
      WHEN coalesce(json_type(j, '$.trailerCheckConfig'), 'NULL') = 'NULL' THEN 'trailerCheckConfig must be specified'
      WHEN json_type(j, '$.trailerCheckConfig') <> 'ARRAY' THEN 'trailerCheckConfig is invalid'
      WHEN coalesce(json_type(j, '$.columnCheckConfig'), 'NULL') = 'NULL' THEN 'columnCheckConfig must be specified'
      WHEN json_type(j, '$.columnCheckConfig') <> 'ARRAY' THEN 'columnCheckConfig is invalid'
    END AS key_error
  FROM s),
r AS (
  SELECT spec_id, lst, idx, e FROM (
    SELECT spec_id, 1 AS lst, unnest(json_extract(j, '$.trailerCheckConfig[*]')) AS e,
           generate_subscripts(json_extract(j, '$.trailerCheckConfig[*]'), 1) AS idx FROM k WHERE key_error IS NULL
    UNION ALL
    SELECT spec_id, 2 AS lst, unnest(json_extract(j, '$.columnCheckConfig[*]')) AS e,
           generate_subscripts(json_extract(j, '$.columnCheckConfig[*]'), 1) AS idx FROM k WHERE key_error IS NULL)),
re AS (
  SELECT spec_id, lst, idx,
    CASE
      WHEN json_type(e) <> 'OBJECT' THEN CASE lst WHEN 1 THEN 'trailerCheckConfig' ELSE 'columnCheckConfig' END || ' is invalid'
      WHEN coalesce(json_type(e, '$.checkType'), 'NULL') = 'NULL' THEN 'checkType must be specified'
      WHEN json_type(e, '$.checkType') <> 'VARCHAR'
           OR upper(json_extract_string(e, '$.checkType')) NOT IN ('COUNT', 'SUM', 'NOT NULL', 'DUP') THEN 'checkType is invalid'
      WHEN coalesce(json_type(e, '$.columnNumber'), 'NULL') = 'NULL' THEN 'columnNumber must be specified'
      WHEN json_type(e, '$.columnNumber') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR CAST(json_extract(e, '$.columnNumber') AS DOUBLE) < 1 THEN 'columnNumber is invalid'
    END AS err
  FROM r),
first_rule AS (SELECT spec_id, arg_min(err, lst * 1000000 + idx) AS err FROM re WHERE err IS NOT NULL GROUP BY spec_id)
SELECT k.spec_id, k.feed_name, coalesce(k.key_error, f.err) IS NULL AS valid, coalesce(k.key_error, f.err) AS error
FROM k LEFT JOIN first_rule f USING (spec_id)"""

FILE_LINE_COUNT_SQL = """
SELECT f.file_name, CAST(count(l.line_no) AS BIGINT) AS n_lines
FROM feed_files f LEFT JOIN feed_lines l USING (file_name) GROUP BY f.file_name"""

FEED_TRAILER_READ_SQL = r"""
SELECT f.file_name, regexp_replace(arg_max(l.line, l.line_no), '\r$', '') AS trailer
FROM feed_files f LEFT JOIN feed_lines l USING (file_name) GROUP BY f.file_name"""

FEED_ARRIVAL_STATS_SQL = """
SELECT feed_name, count(*) AS files, count(*) FILTER (WHERE byte_size = 0) AS empty_files,
       CAST(sum(byte_size) AS BIGINT) AS bytes, min(delivered_at) AS first_delivery, max(delivered_at) AS last_delivery
FROM feed_files GROUP BY feed_name"""

LATE_FEED_FILES_SQL = STANDARD_CTES + """
, j AS (SELECT f.file_name, f.feed_name, d.header_date, f.delivered_at,
               (epoch_us(f.delivered_at) - epoch_us(CAST(d.header_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3600000000.0 AS delay_hours
        FROM feed_files f JOIN dated d USING (file_name) WHERE d.header_date IS NOT NULL)
SELECT * FROM j WHERE delay_hours > 48"""

MISSING_FEED_DATES_SQL = STANDARD_CTES + """
, cal AS (SELECT feed_name, CAST(d AS DATE) AS missing_date
          FROM (VALUES ('people_full'), ('people_delta'), ('phone_book'), ('branch_balances'), ('legacy_extract')) t(feed_name),
               range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) r(d))
SELECT * FROM cal WHERE (feed_name, missing_date) NOT IN
  (SELECT (feed_name, header_date) FROM dated WHERE header_date IS NOT NULL)"""

FEED_HEADER_DATE_MISMATCH_SQL = STANDARD_CTES + r"""
, n AS (SELECT file_name, header_date,
               try_strptime(nullif(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '([0-9]{8})', 1), ''), '%Y%m%d')::DATE AS name_date
        FROM dated)
SELECT file_name, name_date, header_date FROM n
WHERE header_date IS NULL OR header_date IS DISTINCT FROM name_date"""

REDELIVERED_FEED_FILES_SQL = """
WITH content AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n FROM feed_lines GROUP BY file_name),
f AS (SELECT ff.feed_name, ff.file_name, ff.delivered_at, c.body, c.n FROM feed_files ff JOIN content c USING (file_name)),
g AS (SELECT feed_name, body, n, arg_min(file_name, (delivered_at, file_name)) AS original_file, count(*) AS k
      FROM f GROUP BY feed_name, body, n)
SELECT f.feed_name, f.file_name, g.original_file FROM f JOIN g USING (feed_name, body, n)
WHERE g.k > 1 AND f.file_name <> g.original_file"""

CROSS_FILE_DUPLICATE_RECORDS_SQL = STANDARD_CTES + r"""
, ids AS (SELECT feed_name, file_name, fields[1] AS v FROM body WHERE feed_name IN ('people_full', 'people_delta'))
SELECT feed_name, v AS record_id, count(DISTINCT file_name) AS n_files, count(*) AS n_lines
FROM ids WHERE NOT (v IS NULL OR trim(v) = '' OR v = '\N')
GROUP BY feed_name, v HAVING count(DISTINCT file_name) >= 2"""

FEED_DAILY_TOTALS_SQL = STANDARD_CTES + rf"""
, amt AS (SELECT file_name, CASE feed_name WHEN 'people_full' THEN fields[7] WHEN 'people_delta' THEN fields[5]
                              WHEN 'branch_balances' THEN fields[3] WHEN 'legacy_extract' THEN fields[3] END AS v
          FROM body),
pf AS (SELECT file_name, count(*) AS body_lines,
              sum(CASE WHEN {_DECIMAL} THEN CAST(v AS DECIMAL(38,6)) END) AS total,
              count(*) FILTER (WHERE NOT {_MISSING} AND NOT {_DECIMAL}) AS bad
       FROM amt GROUP BY file_name)
SELECT d.feed_name, d.header_date, count(*) AS files, CAST(coalesce(sum(pf.body_lines), 0) AS BIGINT) AS body_lines,
       CAST(coalesce(sum(pf.total), 0) AS DECIMAL(38,2)) AS total, CAST(coalesce(sum(pf.bad), 0) AS BIGINT) AS bad_amounts
FROM dated d LEFT JOIN pf USING (file_name)
WHERE d.header_date IS NOT NULL AND d.feed_name IN ('people_full', 'people_delta', 'branch_balances', 'legacy_extract')
GROUP BY d.feed_name, d.header_date"""

BRANCH_BALANCE_TOTALS_SQL = STANDARD_CTES + r"""
, b AS (SELECT fields[1] AS branch, upper(trim(fields[4])) AS currency, fields[3] AS v
        FROM body WHERE feed_name = 'branch_balances')
SELECT branch, currency, count(*) AS records, CAST(sum(CAST(v AS DECIMAL(38,6))) AS DECIMAL(38,2)) AS total
FROM b WHERE regexp_matches(v, '^[+-]?[0-9]+(\.[0-9]+)?$') GROUP BY branch, currency"""

FEED_FIELD_PROFILE_SQL = STANDARD_CTES + rf"""
, cells AS (SELECT feed_name, unnest(fields) AS v, generate_subscripts(fields, 1) AS column_number FROM body)
SELECT feed_name, CAST(column_number AS INTEGER) AS column_number, count(*) AS present,
       (SELECT count(*) FROM body b WHERE b.feed_name = cells.feed_name) - count(*) FILTER (WHERE NOT {_MISSING}) AS missing,
       count(DISTINCT v) FILTER (WHERE NOT {_MISSING}) AS distinct_values,
       CAST(max(length(v)) FILTER (WHERE NOT {_MISSING}) AS INTEGER) AS max_length
FROM cells GROUP BY feed_name, column_number"""


def _typed(n: int, sql_type: str) -> str:
    v = f"fields[{n}]"
    return (
        f"CASE WHEN NOT ({v} IS NULL OR trim({v}) = '' OR {v} = '\\N') AND regexp_matches({v}, '^-?[0-9]+$') "
        f"THEN TRY_CAST({v} AS {sql_type}) END"
    )


def _text(n: int) -> str:
    v = f"fields[{n}]"
    return f"CASE WHEN NOT ({v} IS NULL OR trim({v}) = '' OR {v} = '\\N') THEN {v} END"


FEED_RECORDS_TYPED_SQL = STANDARD_CTES + f"""
SELECT file_name, line_no, {_typed(1, 'BIGINT')} AS record_id, {_text(2)} AS name, {_typed(3, 'INTEGER')} AS age,
       {_text(4)} AS gender, {_text(5)} AS address, {_typed(6, 'BIGINT')} AS phone_num,
       CASE WHEN regexp_matches(fields[7], '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(fields[7] AS DECIMAL(18,2)) END AS balance
FROM body WHERE feed_name = 'people_full'"""

FEED_RECORD_FIRST_SEEN_SQL = STANDARD_CTES + r"""
, r AS (SELECT CAST(fields[1] AS BIGINT) AS record_id, b.file_name, b.line_no, b.line, f.delivered_at
        FROM body b JOIN feed_files f USING (file_name)
        WHERE b.feed_name = 'people_full' AND regexp_matches(fields[1], '^[0-9]+$') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL)
SELECT record_id, arg_min(file_name, (delivered_at, file_name, line_no)) AS file_name,
       arg_min(line_no, (delivered_at, file_name, line_no)) AS line_no,
       arg_min(line, (delivered_at, file_name, line_no)) AS line
FROM r GROUP BY record_id"""
