"""Every read-only report equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from oracle import diff, duck_frame
from snapfeed.plans import feed_reports as fr
from snapfeed.plans import feed_reports_sql as fs
from snapfeed.plans import people_reports as pr
from snapfeed.plans import people_reports_sql as ps

CASES = {
    "feed_records": (fr.feed_records, fs.FEED_RECORDS_SQL),
    "feed_header_date": (fr.feed_header_date, fs.FEED_HEADER_DATE_SQL),
    "file_line_count": (fr.file_line_count, fs.FILE_LINE_COUNT_SQL),
    "feed_trailer_read": (fr.feed_trailer_read, fs.FEED_TRAILER_READ_SQL),
    "spec_validation": (fr.spec_validation_report, fs.SPEC_VALIDATION_SQL),
    "check_count": (fr.check_count, fs.CHECK_COUNT_SQL),
    "check_sum": (fr.check_sum, fs.CHECK_SUM_SQL),
    "check_not_null": (fr.check_not_null, fs.CHECK_NOT_NULL_SQL),
    "check_duplicates": (fr.check_duplicates, fs.CHECK_DUPLICATES_SQL),
    "check_trailer": (fr.check_trailer, fs.CHECK_TRAILER_SQL),
    "validate_feed": (fr.validate_feed, fs.VALIDATE_FEED_SQL),
    "feed_rule_matrix": (fr.feed_rule_matrix, fs.FEED_RULE_MATRIX_SQL),
    "feed_quarantine": (fr.feed_quarantine, fs.FEED_QUARANTINE_SQL),
    "quarantine_records": (fr.quarantine_records, fs.FEED_QUARANTINE_SQL),
    "feed_arrival_stats": (fr.feed_arrival_stats, fs.FEED_ARRIVAL_STATS_SQL),
    "late_feed_files": (fr.late_feed_files, fs.LATE_FEED_FILES_SQL),
    "missing_feed_dates": (fr.missing_feed_dates, fs.MISSING_FEED_DATES_SQL),
    "feed_header_date_mismatch": (fr.feed_header_date_mismatch, fs.FEED_HEADER_DATE_MISMATCH_SQL),
    "redelivered_feed_files": (fr.redelivered_feed_files, fs.REDELIVERED_FEED_FILES_SQL),
    "cross_file_duplicate_records": (fr.cross_file_duplicate_records, fs.CROSS_FILE_DUPLICATE_RECORDS_SQL),
    "feed_daily_totals": (fr.feed_daily_totals, fs.FEED_DAILY_TOTALS_SQL),
    "branch_balance_totals": (fr.branch_balance_totals, fs.BRANCH_BALANCE_TOTALS_SQL),
    "feed_field_profile": (fr.feed_field_profile, fs.FEED_FIELD_PROFILE_SQL),
    "feed_records_typed": (fr.feed_records_typed, fs.FEED_RECORDS_TYPED_SQL),
    "feed_record_first_seen": (fr.feed_record_first_seen, fs.FEED_RECORD_FIRST_SEEN_SQL),
    "table_count": (pr.table_count_report, ps.TABLE_COUNT_SQL),
    "snapshot_latest_version": (pr.snapshot_latest_version, ps.SNAPSHOT_LATEST_VERSION_SQL),
    "snapshot_as_of": (pr.snapshot_as_of, ps.SNAPSHOT_AS_OF_SQL),
    "hot_name_report": (pr.hot_name_report, ps.HOT_NAME_REPORT_SQL),
    "name_variant_groups": (pr.name_variant_groups, ps.NAME_VARIANT_GROUPS_SQL),
    "snapshot_version_summary": (pr.snapshot_version_summary, ps.SNAPSHOT_VERSION_SUMMARY_SQL),
    "snapshot_diff": (pr.snapshot_diff, ps.SNAPSHOT_DIFF_SQL),
    "snapshot_changed_people": (pr.snapshot_changed_people, ps.SNAPSHOT_CHANGED_PEOPLE_SQL),
    "person_validity_ranges": (pr.person_validity_ranges, ps.PERSON_VALIDITY_RANGES_SQL),
    "version_change_counts": (pr.version_change_counts, ps.VERSION_CHANGE_COUNTS_SQL),
    "correction_impact": (pr.correction_impact, ps.CORRECTION_IMPACT_SQL),
    "patch_rows": (pr.patch_rows_preview, ps.PATCH_ROWS_SQL),
    "csv_reject_report": (pr.csv_reject_report, ps.CSV_REJECT_REPORT_SQL),
    "person_phone_clusters": (pr.person_phone_clusters, ps.PERSON_PHONE_CLUSTERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck_frame(sf001, sql)
    problem = diff(got, want)
    assert problem is None, problem


@pytest.mark.parametrize(
    "name", ["validate_feed", "feed_quarantine", "snapshot_diff", "person_validity_ranges", "csv_reject_report"]
)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables next to the test data")
    job, sql = CASES[name]
    problem = diff(job(spark, odd).toPandas(), duck_frame(odd, sql))
    assert problem is None, problem


def test_volume_anomaly_judges_by_earlier_files_only(spark):
    from snapfeed.plans.feed_reports import volume_scores

    # Ten regular days, an outlier, a regular day, an empty file; a young feed is not judged yet.
    sizes = [1000 + 10 * (i % 3) for i in range(10)] + [9000, 1010, 0]
    rows = [("a", f"a{i:02}", i, n, n // 10, float(n)) for i, n in enumerate(sizes)] + [("b", "b00", 0, 9000, 900, 9000.0)]
    columns = "feed_name string, file_name string, day int, byte_size long, body_lines long, amount_total double"
    df = spark.createDataFrame(rows, columns).selectExpr("*", "timestamp_seconds(day * 86400) AS delivered_at")
    got = {r.file_name: r.reasons for r in volume_scores(df).collect() if r.anomalous}
    measures = ["byte_size", "body_lines", "amount_total"]
    assert got == {"a10": measures, "a12": [*measures, "empty_file"]}


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_has_no_pair_joins_or_python(spark, sf001, name):
    job, _ = CASES[name]
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name} plans {node}"
