"""Approximate reports stay within their stated accuracy of exact answers."""

from __future__ import annotations

from oracle import duck_frame
from snapfeed.plans import feed_reports as fr
from snapfeed.plans import feed_reports_sql as fs
from snapfeed.plans import people_reports as pr


def test_distinct_names_per_version_within_3_percent(spark, sf001):
    got = {r.as_of_date: r.approx_names for r in pr.approx_distinct_names_per_version(spark, sf001).collect()}
    exact = duck_frame(sf001, "SELECT as_of_date, count(DISTINCT name) AS n FROM person_snapshot GROUP BY 1")
    want = dict(zip(exact["as_of_date"], exact["n"]))
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) <= 0.03 * want[v] for v in want)


def test_feed_field_distinct_within_5_percent(spark, sf001):
    got = {(r.feed_name, r.column_number): r.approx_distinct for r in fr.approx_feed_field_distinct(spark, sf001).collect()}
    exact = duck_frame(sf001, fs.FEED_FIELD_PROFILE_SQL)
    want = {(f, int(c)): int(d) for f, c, d in zip(exact["feed_name"], exact["column_number"], exact["distinct_values"]) if d > 0}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_hot_names_cover_every_name_over_one_percent(spark, sf001):
    got = {r.name: r.approx_rows for r in pr.approx_hot_names(spark, sf001).collect()}
    exact = duck_frame(
        sf001,
        "SELECT name, count(*) AS n, (SELECT count(*) FROM person_snapshot) AS total "
        "FROM person_snapshot WHERE name IS NOT NULL GROUP BY name",
    )
    total = int(exact["total"].iloc[0])
    for name, n in zip(exact["name"], exact["n"]):
        if n >= 0.01 * total:
            assert name in got and abs(got[name] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert name not in got


def test_balance_quantiles_hit_the_right_ranks(spark, sf001):
    rows = fr.approx_balance_quantiles(spark, sf001).collect()
    amounts = duck_frame(
        sf001,
        fs.STANDARD_CTES
        + r""", a AS (SELECT feed_name, CASE feed_name WHEN 'people_full' THEN fields[7] WHEN 'people_delta' THEN fields[5]
                   WHEN 'branch_balances' THEN fields[3] END AS v FROM body)
        SELECT feed_name, CAST(v AS DOUBLE) AS v FROM a WHERE regexp_matches(v, '^[+-]?[0-9]+(\.[0-9]+)?$')""",
    )
    assert {(r.feed_name, r.q) for r in rows} == {
        (f, q) for f in ("people_full", "people_delta", "branch_balances") for q in (0.5, 0.9, 0.99)
    }
    for r in rows:
        vals = sorted(amounts[amounts["feed_name"] == r.feed_name]["v"])
        n = len(vals)
        assert r.value in vals
        lo = sum(1 for v in vals if v < r.value) / n
        hi = sum(1 for v in vals if v <= r.value) / n
        assert lo - 0.01 <= r.q <= hi + 0.01


def test_seen_before_has_no_misses_and_few_false_alarms(spark, sf001):
    got = {(r.file_name, r.line_no): r.seen for r in fr.approx_seen_before_records(spark, sf001).collect()}
    exact = duck_frame(
        sf001,
        fs.STANDARD_CTES
        + r""", r AS (SELECT b.file_name, b.line_no, b.fields[1] AS rid, f.delivered_at FROM body b JOIN feed_files f USING (file_name)
                   WHERE b.feed_name = 'people_delta' AND NOT (b.fields[1] IS NULL OR trim(b.fields[1]) = '' OR b.fields[1] = '\N'))
        SELECT x.file_name, x.line_no,
               EXISTS (SELECT 1 FROM r y WHERE y.rid = x.rid AND (y.delivered_at, y.file_name) < (x.delivered_at, x.file_name)) AS seen
        FROM r x""",
    )
    want = {(f, int(n)): bool(s) for f, n, s in zip(exact["file_name"], exact["line_no"], exact["seen"])}
    assert set(got) == set(want)
    assert all(got[k] for k, s in want.items() if s)
    unseen = [k for k, s in want.items() if not s]
    assert sum(1 for k in unseen if got[k]) <= 0.01 * max(len(unseen), 1)
