"""Build the people registry from its feeds, one version for each calendar month.

A month's version is the one before it, plus the records of the month's
people_full files, corrected by its people_delta files. Only files whose trailer
agrees with their body count, and no file counts twice.

Every closed month is noted in an audit table once its rows have been counted
again. A run that was stopped goes on with the first month that is not noted
there, and writes that month's version anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators import checks
from snapfeed.operators.changes import apply_corrections
from snapfeed.operators.feeds import body_lines, clean_lines
from snapfeed.operators.redeliveries import exact_redeliveries
from snapfeed.operators.snapshots import VERSION_COLUMN, VersionedTable, VersionError, check_version_text
from snapfeed.operators.specs import parsed_specs
from snapfeed.plans.people_jobs import DATA_COLUMNS, delta_record, full_record, newest_deltas
from snapfeed.session import materialize, new_work_path

FULL_FEED, DELTA_FEED = "people_full", "people_delta"


def month_of(moment: Column) -> Column:
    """The calendar month of a timestamp in UTC, as a number such as 202503."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
    return F.year(day) * 100 + F.month(day)


def judge_deliveries(specs: DataFrame, files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted files with their month and file info, files held back with their failed trailer rules).

    A file listed several times counts from its first delivery; one without a
    delivery time belongs to no month and is not accepted. Exact copies of an earlier
    file are neither accepted nor held back.
    """
    ours = F.col("feed_name").isin(FULL_FEED, DELTA_FEED)
    files = files.where(ours).groupBy("file_name", "feed_name").agg(F.min("delivered_at").alias("delivered_at"))
    info = materialize(checks.feed_file_info(parsed_specs(specs).where(ours), files, clean_lines(lines)))
    report = materialize(
        checks.integrity_report(specs, files, lines, "trailer", rule_filter=F.col("source") == "trailer", feed_filter=ours, info=info)
    )
    passing = report.groupBy("file_name").agg(F.bool_and("passed").alias("ok")).where("ok")
    accepted = (
        files.where("delivered_at is not null")
        .join(passing.select("file_name"), "file_name")
        .join(exact_redeliveries(files, lines).select("file_name"), "file_name", "left_anti")
        .select("file_name", month_of(F.col("delivered_at")).alias("month"))
        .join(info.dropDuplicates(["file_name"]), "file_name")
    )
    return materialize(accepted), checks.failed_files(report)


def stage_records(spark: SparkSession, accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """The people records of all accepted files, read once and kept by month and feed."""
    body = body_lines(clean_lines(lines), accepted, skip_blank=True).where(F.trim("line") != "")
    is_full = F.col("feed_name") == FULL_FEED
    person = [F.when(is_full, full).otherwise(delta).alias(c) for c, full, delta in zip(DATA_COLUMNS, full_record(), delta_record())]
    path = new_work_path(spark, "monthly-records")
    staged = body.select(*person, "header_date", "file_name", "line_no", "month", "feed_name")
    staged.write.partitionBy("month", "feed_name").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def close_month(table: VersionedTable, records: DataFrame, base: str | None, version: str) -> int:
    """Write one month's version on top of version ``base`` and return its number of rows, counted again."""
    full = records.where(F.col("feed_name") == FULL_FEED).select(*DATA_COLUMNS)
    before = table.read(base) if base else full.limit(0)
    inserted = Observation()
    corrections = newest_deltas(records.where(F.col("feed_name") == DELTA_FEED))
    table.overwrite(apply_corrections(before.unionByName(full), corrections, inserted=inserted), version)
    return table.audit(version, before.count() + full.count() + inserted.get["rows"])


def close_months(
    table: VersionedTable, specs: DataFrame, files: DataFrame, lines: DataFrame, first_version: str, audit_table: str, held_table: str
) -> DataFrame:
    """Close every month that has accepted files and is not closed yet; the rows of all closed months.

    Versions count up from ``first_version`` without gaps. ``audit_table`` (month,
    version, rows) and ``held_table`` (feed_name, file_name, failed_rules) are catalog
    tables that are created on first use and only appended to. Months are closed for
    good: a file that is listed later for a closed month is ignored, so list only
    files of months that have ended.
    """
    spark = table.spark
    first = int(check_version_text(first_version))
    noted = spark.table(audit_table).collect() if spark.catalog.tableExists(audit_table) else []
    closed = {r["month"]: r["version"] for r in noted}
    accepted, held = judge_deliveries(specs, files, lines)
    if spark.catalog.tableExists(held_table):
        held = held.join(materialize(spark.table(held_table).select("file_name")), "file_name", "left_anti")
    held.select("feed_name", "file_name", "failed_rules").write.mode("append").saveAsTable(held_table)

    accepted = accepted.where(F.col("month") > max(closed, default=0))
    months = sorted(r[0] for r in accepted.select("month").distinct().collect())
    if months:
        records = stage_records(spark, accepted, lines)
    for number, month in enumerate(months, len(closed)):
        version = str(first + number)
        if any(int(v) > int(version) for v in table.versions()):
            raise VersionError(f"the table holds versions later than {version}, that of month {month}")
        base = max((v for v in table.versions() if int(v) < int(version)), key=int, default=None)
        rows = close_month(table, records.where(F.col("month") == month), base, version)
        entry = spark.createDataFrame([(month, version, rows)], "month int, version string, rows long")
        entry.write.mode("append").saveAsTable(audit_table)
        closed[month] = version
    return table.scan().where(F.col(VERSION_COLUMN).isin(list(closed.values())))
