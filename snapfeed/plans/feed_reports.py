"""Feed reports: one job per question asked of the delivered feed files.

Each job takes ``(spark, data_dir)``, reads ``feed_specs``, ``feed_files`` and
``feed_lines`` from the folder as needed and returns a lazy DataFrame. Lines
are always taken with one final carriage return removed, except where a job
compares exact file content.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snapfeed.functions.text import (
    parent_dir_name,
    base_name,
    field,
    is_decimal_text,
    is_missing,
    parse_date8,
    parse_decimal,
    parse_integer,
    present_or_null,
)
from snapfeed.operators import checks
from snapfeed.operators.feeds import (
    clean_lines,
    layouts_frame,
    line_counts,
    standard_body,
    standard_file_info,
    trailers,
    body_lines,
    amount_column,
)
from snapfeed.operators.redeliveries import exact_redeliveries
from snapfeed.operators.specs import parsed_specs, spec_validation
from snapfeed.plans.tables import feed_tables, read_table

# Column holding the money amount in each feed that has one (1-based).
AMOUNT_COLUMNS = {"people_full": 7, "people_delta": 5, "branch_balances": 3, "legacy_extract": 3}
# Feeds whose body records carry a record id in field 1.
PEOPLE_FEEDS = ("people_full", "people_delta")
# Every feed expected to deliver a file each business day.
DAILY_FEEDS = ("people_full", "people_delta", "phone_book", "branch_balances", "legacy_extract")
STANDARD_FEEDS = DAILY_FEEDS


def _lines(spark, data_dir):
    return clean_lines(read_table(spark, data_dir, "feed_lines"))


def _standard(spark, data_dir, skip_blank=True, feeds=None):
    layouts, lines = layouts_frame(spark), _lines(spark, data_dir)
    if feeds is not None:
        layouts = layouts.where(F.col("feed_name").isin(list(feeds)))
        lines = lines.where(parent_dir_name("file_name").isin(list(feeds)))
    return standard_body(lines, layouts, skip_blank=skip_blank)


# ---------------------------------------------------------------- structure
def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body records of every file of a validly specified feed, split into fields.

    The header (line 1) and, for trailer feeds, the last line are dropped;
    blank body lines are kept as one empty field.
    """
    specs, _, lines = feed_tables(spark, data_dir)
    cleaned = clean_lines(lines)
    listed = cleaned.select("file_name").distinct()
    info = checks.feed_file_info(parsed_specs(specs), listed, cleaned)
    return body_lines(cleaned, info).select("file_name", "line_no", "fields")


def feed_header_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date in each listed file's header, at its spec's offset."""
    specs, files, lines = feed_tables(spark, data_dir)
    info = checks.feed_file_info(parsed_specs(specs), files, clean_lines(lines))
    return info.select("file_name", "header_date")


def file_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every delivered file, header, trailer and blank lines included."""
    _, files, lines = feed_tables(spark, data_dir)
    return line_counts(files, lines)


def feed_trailer_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last line of every delivered file (NULL for a zero-byte file)."""
    _, files, lines = feed_tables(spark, data_dir)
    return trailers(files, lines)


def spec_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each feed spec is usable, naming the first bad or missing key."""
    return spec_validation(read_table(spark, data_dir, "feed_specs"))


# ------------------------------------------------------------------- checks
def check_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """branch_balances: body line count of each file against the spec's count."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.check_count(specs, files, lines, "branch_balances")


def check_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """people_delta: exact total of the amount column against the spec's total."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.check_sum(specs, files, lines, "people_delta", 5)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """people_full: the name column (2) has no missing values."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.check_not_null(specs, files, lines, "people_full", 2)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """people_full: the record id column (1) holds no repeated values."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.check_duplicates(specs, files, lines, "people_full", 1)


def check_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trailer file's count and totals against its own trailer line."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.check_trailer(specs, files, lines)


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of every valid spec over every file, totals from the spec."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.integrity_report(specs, files, lines, "spec")


def integrity_report_from_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of every valid spec over every file, totals from each file's trailer."""
    specs, files, lines = feed_tables(spark, data_dir)
    return checks.integrity_report(specs, files, lines, "trailer")


def feed_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files checked and failed per feed and rule (trailer totals)."""
    return checks.rule_matrix(integrity_report_from_trailers(spark, data_dir))


# ------------------------------------------------------------- deliveries
def feed_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per feed: files, empty files, bytes, first and last delivery."""
    files = read_table(spark, data_dir, "feed_files")
    return files.groupBy("feed_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("byte_size") == 0).alias("empty_files"),
        F.sum("byte_size").cast("bigint").alias("bytes"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"),
    )


def _header_dates(spark, data_dir) -> DataFrame:
    """(file_name, feed_name, header_date) for files of feeds with a known layout."""
    info = standard_file_info(_lines(spark, data_dir), layouts_frame(spark))
    return info.select("file_name", "feed_name", "header_date")


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than 48 hours after the day following their business date."""
    files = read_table(spark, data_dir, "feed_files").select("file_name", "feed_name", "delivered_at")
    dated = _header_dates(spark, data_dir).where(F.col("header_date").isNotNull()).drop("feed_name")
    due_us = F.unix_date(F.date_add("header_date", 1)).cast("bigint") * F.lit(86_400_000_000)
    delay = (F.unix_micros("delivered_at") - due_us) / F.lit(3_600_000_000.0)
    out = files.join(dated, "file_name").select(
        "file_name", "feed_name", "header_date", "delivered_at", delay.alias("delay_hours")
    )
    return out.where(F.col("delay_hours") > 48)


def missing_feed_dates(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 3, 31),
    feeds=DAILY_FEEDS,
) -> DataFrame:
    """Business days in [start, end] on which a feed delivered no file."""
    calendar = spark.createDataFrame([(f,) for f in feeds], "feed_name string").select(
        "feed_name",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("missing_date"),
    )
    seen = (
        _header_dates(spark, data_dir)
        .where(F.col("header_date").isNotNull())
        .select("feed_name", F.col("header_date").alias("missing_date"))
        .distinct()
    )
    return calendar.join(seen, ["feed_name", "missing_date"], "left_anti")


def feed_header_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header date is unreadable or differs from the date in their name."""
    hd = _header_dates(spark, data_dir)
    name_date = parse_date8(F.regexp_extract(base_name("file_name"), r"([0-9]{8})", 1))
    out = hd.select("file_name", name_date.alias("name_date"), "header_date")
    return out.where(F.col("header_date").isNull() | ~F.col("header_date").eqNullSafe(F.col("name_date")))


def redelivered_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered again under another name with exactly the same content."""
    return exact_redeliveries(read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "feed_lines"))


# ------------------------------------------------------------- body records
def _record_ids(spark, data_dir):
    _, body = _standard(spark, data_dir, feeds=PEOPLE_FEEDS)
    return body.select(
        "feed_name", "file_name", "line_no", "line", present_or_null(field("fields", 1)).alias("record_id")
    ).where(F.col("record_id").isNotNull())


def cross_file_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids of a people feed found in two or more files."""
    per_file = _record_ids(spark, data_dir).groupBy("feed_name", "record_id", "file_name").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return (
        per_file.groupBy("feed_name", "record_id")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("cnt").alias("n_lines"))
        .where(F.col("n_files") >= 2)
    )


def feed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts and exact amount totals per feed and business day."""
    info, body = _standard(spark, data_dir, feeds=tuple(AMOUNT_COLUMNS))
    amount = field(F.col("fields"), amount_column(AMOUNT_COLUMNS))
    per_file = body.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("body_lines"),
        F.sum(parse_decimal(amount, "decimal(38,6)")).alias("total"),
        F.count_if(~is_missing(amount) & ~is_decimal_text(amount)).alias("bad_amounts"),
    )
    dated = info.where(F.col("header_date").isNotNull()).select("file_name", "feed_name", "header_date")
    j = dated.join(per_file, "file_name", "left")
    return j.groupBy("feed_name", "header_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("body_lines"), F.lit(0)).cast("bigint").alias("body_lines"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.coalesce(F.sum("bad_amounts"), F.lit(0)).cast("bigint").alias("bad_amounts"),
    )


def branch_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and exact balance totals per branch and currency."""
    _, body = _standard(spark, data_dir, feeds=("branch_balances",))
    bal = field("fields", 3)
    rows = body.where(is_decimal_text(bal)).select(
        field("fields", 1).alias("branch"),
        F.upper(F.trim(field("fields", 4))).alias("currency"),
        parse_decimal(bal, "decimal(38,6)").alias("balance"),
    )
    return rows.groupBy("branch", "currency").agg(
        F.count(F.lit(1)).alias("records"), F.sum("balance").cast("decimal(38,2)").alias("total")
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and column: present, missing, distinct values, longest value."""
    _, body = _standard(spark, data_dir)
    body_lines_of = body.groupBy("feed_name").agg(F.count(F.lit(1)).alias("body_lines"))
    cells = body.select("feed_name", F.posexplode("fields").alias("pos", "value"))
    per_value = cells.groupBy("feed_name", "pos", "value").agg(F.count(F.lit(1)).alias("cnt"))
    miss = is_missing("value")
    per_column = per_value.groupBy("feed_name", "pos").agg(
        F.sum("cnt").alias("present"),
        F.sum(F.when(~miss, F.col("cnt")).otherwise(0)).alias("filled"),
        F.count_if(~miss).alias("distinct_values"),
        F.max(F.when(~miss, F.length("value"))).alias("max_length"),
    )
    # A field that a short line lacks is missing too.
    return per_column.join(body_lines_of, "feed_name").select(
        "feed_name",
        (F.col("pos") + 1).cast("int").alias("column_number"),
        F.col("present").cast("bigint").alias("present"),
        (F.col("body_lines") - F.col("filled")).cast("bigint").alias("missing"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def feed_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """people_full bodies as a typed table, keeping each record's position."""
    _, body = _standard(spark, data_dir, feeds=("people_full",))

    def f(n):
        return present_or_null(field("fields", n))

    return body.select(
        "file_name",
        "line_no",
        parse_integer(f(1), "bigint").alias("record_id"),
        f(2).alias("name"),
        parse_integer(f(3), "int").alias("age"),
        f(4).alias("gender"),
        f(5).alias("address"),
        parse_integer(f(6), "bigint").alias("phone_num"),
        parse_decimal(f(7), "decimal(18,2)").alias("balance"),
    )


def feed_record_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each people_full record id once: the copy from the earliest delivery wins."""
    files = read_table(spark, data_dir, "feed_files").select("file_name", "delivered_at")
    _, body = _standard(spark, data_dir, feeds=("people_full",))
    rid_text = present_or_null(field("fields", 1))
    recs = body.select(
        F.when(rid_text.rlike(r"^[0-9]+$"), rid_text.try_cast("bigint")).alias("record_id"),
        "file_name",
        "line_no",
        "line",
    ).where(F.col("record_id").isNotNull())
    recs = recs.join(files, "file_name")
    order = F.struct("delivered_at", "file_name", "line_no")
    first = recs.groupBy("record_id").agg(F.min_by(F.struct("file_name", "line_no", "line"), order).alias("r"))
    return first.select("record_id", "r.file_name", "r.line_no", "r.line")


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body record with the column rules it fails (NOT NULL, DUP).

    A record fails NOT NULL on a missing column and DUP when its value occurs
    more than once in that column of the same file (every copy fails).

    NOT NULL failures are computed within each line from array expressions
    (no shuffle). Only the DUP columns are exploded: their values are counted
    per (file, column, value), combining map-side so a hot value never
    reaches one task as raw rows, and only lines holding a repeated value are
    regrouped and joined back to the body.
    """
    specs, _, lines = feed_tables(spark, data_dir)
    parsed = parsed_specs(specs)
    cleaned = clean_lines(lines)
    info = checks.feed_file_info(parsed, cleaned.select("file_name").distinct(), cleaned)
    body = body_lines(cleaned, info)

    def cols_of(kind: str):
        picked = F.filter(F.col("column_rules"), lambda r: r["check_type"] == kind)
        return F.array_distinct(F.transform(picked, lambda r: r["column_number"]))

    per_spec = parsed.where("valid").select(
        "spec_id", cols_of("NOT NULL").alias("nn_cols"), cols_of("DUP").alias("dup_cols")
    )
    body = body.join(F.broadcast(per_spec), "spec_id")
    not_null = F.filter(
        F.transform(
            F.col("nn_cols"),
            lambda c: F.when(
                present_or_null(F.try_element_at(F.col("fields"), c)).isNull(),
                F.concat(F.lit("NOT NULL:"), c.cast("string")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    cells = body.select(
        "file_name", "line_no", F.explode("dup_cols").alias("c"), "fields"
    ).select("file_name", "line_no", "c", present_or_null(field("fields", F.col("c"))).alias("value")).where(
        F.col("value").isNotNull()
    )
    repeated = (
        cells.groupBy("file_name", "c", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    dup_reasons = (
        cells.join(repeated, ["file_name", "c", "value"], "left_semi")
        .groupBy("file_name", "line_no")
        .agg(F.collect_set(F.concat(F.lit("DUP:"), F.col("c").cast("string"))).alias("dups"))
    )
    out = body.select("file_name", "line_no", "fields", not_null.alias("nn")).join(
        dup_reasons, ["file_name", "line_no"], "left"
    )
    rs = F.array_sort(F.array_distinct(F.concat("nn", F.coalesce("dups", F.array().cast("array<string>")))))
    return out.select("file_name", "line_no", "fields", (F.size(rs) > 0).alias("quarantined"), rs.alias("reasons"))


def feed_quarantine(spark: SparkSession, data_dir: str, table_prefix: str | None = None) -> DataFrame:
    """Split feed body records into clean and quarantined catalog tables.

    Records come from :func:`quarantine_records` and are computed and written
    once, as Parquet partitioned by ``quarantined``; the two partitions are
    registered as the tables ``<prefix>_clean`` and ``<prefix>_quarantined``
    (with their reasons). Returns both tables read back, as one frame.
    """
    import uuid

    from snapfeed.session import new_work_path
    from snapfeed.sources.catalog import external_table

    prefix = table_prefix or f"feed_quarantine_{uuid.uuid4().hex[:10]}"
    root = new_work_path(spark, "feed-quarantine")
    records = quarantine_records(spark, data_dir)
    records.write.partitionBy("quarantined").parquet(root)
    schema = T.StructType([f for f in records.schema.fields if f.name != "quarantined"])
    clean = external_table(spark, prefix + "_clean", root + "/quarantined=false", schema)
    held = external_table(spark, prefix + "_quarantined", root + "/quarantined=true", schema)
    return clean.withColumn("quarantined", F.lit(False)).unionByName(held.withColumn("quarantined", F.lit(True)))


# ------------------------------------------------------------ approximate
def approx_feed_field_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-missing values per feed column (HyperLogLog++)."""
    _, body = _standard(spark, data_dir)
    cells = body.select("feed_name", F.posexplode("fields").alias("pos", "value")).where(~is_missing("value"))
    return cells.groupBy("feed_name", "pos").agg(
        F.approx_count_distinct("value", 0.01).alias("approx_distinct")
    ).select("feed_name", (F.col("pos") + 1).cast("int").alias("column_number"), "approx_distinct")


# Amount column of each feed used for the quantile estimate.
QUANTILE_AMOUNT_COLUMNS = {"people_full": 7, "people_delta": 5, "branch_balances": 3}


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per feed."""
    qs = [0.5, 0.9, 0.99]
    _, body = _standard(spark, data_dir, feeds=tuple(QUANTILE_AMOUNT_COLUMNS))
    amount = field(F.col("fields"), amount_column(QUANTILE_AMOUNT_COLUMNS))
    vals = body.select("feed_name", parse_decimal(amount, "decimal(38,6)").cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    agg = vals.groupBy("feed_name").agg(F.percentile_approx("v", qs, 10000).alias("p"))
    return agg.select(
        "feed_name",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("p").alias("value"))),
    ).select("feed_name", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def approx_seen_before_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """people_delta records whose id was already delivered in an earlier file.

    Computed exactly (no false alarms): each id's earliest delivery is the
    minimum of (delivered_at, file_name) over its occurrences; a line is seen
    before when its own file comes later than that.
    """
    files = read_table(spark, data_dir, "feed_files").select("file_name", "delivered_at")
    _, body = _standard(spark, data_dir, feeds=("people_delta",))
    recs = body.select("file_name", "line_no", present_or_null(field("fields", 1)).alias("record_id")).where(
        F.col("record_id").isNotNull()
    )
    recs = recs.join(files, "file_name")
    first = recs.groupBy("record_id").agg(F.min(F.struct("delivered_at", "file_name")).alias("first"))
    j = recs.join(first, "record_id")
    return j.select(
        "file_name", "line_no", (F.struct("delivered_at", "file_name") > F.col("first")).alias("seen")
    )


# ---------------------------------------------------------------- full run
def integrity_run(
    specs: DataFrame, files: DataFrame, lines: DataFrame, report_table: str
) -> tuple[DataFrame, DataFrame]:
    """Validate every delivered file against its spec and its own trailer.

    Writes the report and the list of unusable specs (with the first missing
    or invalid key) as catalog tables, ``report_table`` and
    ``report_table + "_spec_errors"``. Returns both, read back.
    """
    spark = specs.sparkSession
    report = checks.integrity_report(specs, files, lines, "trailer")
    report.write.mode("append").saveAsTable(report_table)
    errors = spec_validation(specs).where(~F.col("valid")).select("spec_id", "feed_name", "error")
    errors.write.mode("append").saveAsTable(report_table + "_spec_errors")
    return spark.table(report_table), spark.table(report_table + "_spec_errors")


def feed_integrity_run(spark: SparkSession, data_dir: str, report_table: str | None = None) -> DataFrame:
    """Integrity report of every delivered file (trailer totals), written as a table."""
    import uuid

    specs, files, lines = feed_tables(spark, data_dir)
    name = report_table or f"feed_integrity_{uuid.uuid4().hex[:10]}"
    report, _errors = integrity_run(specs, files, lines, name)
    return report


# ------------------------------------------------------------- anomalies
# A file deviates when a measure lies more than this many robust standard
# deviations (1.4826 x median absolute deviation) from its feed's median.
ANOMALY_THRESHOLD = 3.5


def volume_scores(deliveries: DataFrame, threshold: float = ANOMALY_THRESHOLD, least_history: int = 5) -> DataFrame:
    """Judge each delivered file by the earlier deliveries of its feed.

    ``deliveries`` has feed_name, file_name, delivered_at, byte_size, body_lines
    and amount_total. A measure's score is its distance from the median of the
    earlier files over their spread (interquartile range / 1.349, at least 5% of
    the median, so that a very regular feed may vary a little). It is anomalous
    above ``threshold``. Files with fewer than ``least_history`` predecessors have
    no scores. Empty files are always anomalous.
    """
    earlier = Window.partitionBy("feed_name").orderBy("delivered_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    names = ["byte_size", "body_lines", "amount_total"]
    known = deliveries.withColumns(
        {f"{m}_q": F.percentile_approx(F.col(m).cast("double"), [0.25, 0.5, 0.75], 1000).over(earlier) for m in names}
        | {"history": F.count(F.lit(1)).over(earlier)}
    )
    scores = {}
    for m in names:
        low, mid, high = (F.col(f"{m}_q")[i] for i in range(3))
        spread = F.greatest((high - low) / 1.349, F.abs(mid) * 0.05, F.lit(1e-9))
        scores[m] = F.when(F.col("history") >= least_history, F.abs(F.col(m).cast("double") - mid) / spread)
    why = F.filter(
        F.array(*[F.when(score > threshold, F.lit(m)) for m, score in scores.items()], F.when(F.col("byte_size") == 0, F.lit("empty_file"))),
        lambda r: r.isNotNull(),
    )
    return known.select(
        "feed_name",
        "file_name",
        "delivered_at",
        F.col("byte_size").cast("bigint").alias("byte_size"),
        F.col("body_lines").cast("bigint").alias("body_lines"),
        F.col("amount_total").cast("double").alias("amount_total"),
        *[score.alias(f"{m}_score") for m, score in scores.items()],
        (F.size(why) > 0).alias("anomalous"),
        why.alias("reasons"),
    )


def feed_volume_anomaly(spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Files whose size, body lines or amount total deviate from earlier files of their feed.

    One row per delivered file with its scores (see :func:`volume_scores`).
    """
    files = read_table(spark, data_dir, "feed_files").select("file_name", "feed_name", "delivered_at", "byte_size")
    _, body = _standard(spark, data_dir, feeds=tuple(STANDARD_FEEDS))
    amount = field(F.col("fields"), amount_column(AMOUNT_COLUMNS))
    per_file = body.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("body_lines"),
        F.sum(parse_decimal(amount, "decimal(38,6)")).alias("amount_total"),
    )
    measures = files.join(per_file, "file_name", "left").withColumn("body_lines", F.coalesce("body_lines", F.lit(0)))
    return volume_scores(measures, threshold)


# ---------------------------------------------------------------- linkage
# Where each people feed keeps name, phone and address (1-based fields).
PERSON_FIELDS = {
    "people_full": {"name": 2, "phone": 6, "address": 5},
    "people_delta": {"name": 2, "phone": 4, "address": 3},
    "phone_book": {"name": 2, "phone": 1, "address": None},
}


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything noted on people: source, record_ref, name, phone, address and copies.

    Rows of the latest snapshot version (equal ones once, with their number as
    ``copies``), body records of the people feeds, and contacts.
    """
    from snapfeed.plans.people_reports import latest_rows

    snap = latest_rows(read_table(spark, data_dir, "person_snapshot")).groupBy("name", "age", "gender", "address", "phone_num")
    snap_records = snap.agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("snapshot").alias("source"),
        F.concat(F.lit("snapshot:"), F.sha2(F.to_json(F.struct("name", "age", "gender", "address", "phone_num")), 256)).alias("record_ref"),
        "name",
        F.col("phone_num").cast("string").alias("phone"),
        "address",
        "copies",
    )
    _, body = _standard(spark, data_dir, feeds=tuple(PERSON_FIELDS))

    def pick(kind: str) -> Column:
        expr = None
        for feed, where in PERSON_FIELDS.items():
            n = where[kind]
            value = present_or_null(field("fields", n)) if n else F.lit(None).cast("string")
            cond = F.col("feed_name") == feed
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    feed_records = body.select(
        F.col("feed_name").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("record_ref"),
        pick("name").alias("name"),
        pick("phone").alias("phone"),
        pick("address").alias("address"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    contacts = read_table(spark, data_dir, "contact_records").select(
        F.lit("contacts").alias("source"), F.concat_ws(":", F.lit("contact"), "contact_id").alias("record_ref"), "name",
        F.col("phone_num").cast("string").alias("phone"), "address", F.lit(1).cast("bigint").alias("copies"),
    )
    return snap_records.unionByName(feed_records).unionByName(contacts)


def person_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link snapshot rows, people-feed records and contacts that describe one person.

    Records are grouped into persons by :func:`snapfeed.operators.linkage.link_records`.
    One row per record: source, record_ref, name, phone, address, entity,
    entity_records, entity_sources.
    """
    from snapfeed.operators.linkage import link_records

    return link_records(person_records(spark, data_dir).drop("copies"))
