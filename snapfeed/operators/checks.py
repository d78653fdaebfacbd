"""Integrity checks of feed files, evaluated as per-file aggregations.

Rules (from a spec) are data, not code: each file of a feed is paired with
its feed's rules, and every rule reads one shared set of statistics per spec,
file and column: missing values, the exact decimal total and the values that
cannot be summed. They combine within each task. Only the columns with a DUP
rule are grouped by value too, where repeated values collapse map-side, so a hot
value never reaches a single task as raw rows.

The report has one row per file and rule::

    feed_name, file_name, check_type, column_number,
    expected decimal(38,6), actual decimal(38,6), n_invalid bigint, passed boolean

* COUNT: actual = body lines (blank ones included); column_number is NULL.
* SUM: exact total of the non-missing values, 0 if none; values that are
  not signed decimal numbers, or too long for one, are skipped and counted in ``n_invalid``.
* NOT NULL: body lines whose field is missing (absent, blank, or ``\\N``).
* DUP: non-missing values minus distinct ones, compared as raw text.

Trailer rules (COUNT, SUM) expect either the spec's ``metricValue``
(``totals_from="spec"``) or the file's own trailer (``totals_from="trailer"``:
the k-th trailer rule reads trailer field k + 1). Column rules expect 0.
``passed = actual = expected AND n_invalid = 0`` and is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.functions.text import (
    field,
    parse_decimal,
    present_or_null,
    split_literal,
)
from snapfeed.operators.feeds import body_lines, clean_lines, file_stats, file_summary, file_texts
from snapfeed.operators.specs import parsed_specs, spec_rules
from snapfeed.session import materialize

DEC = "decimal(38,6)"

REPORT_COLUMNS = [
    "feed_name",
    "file_name",
    "check_type",
    "column_number",
    "expected",
    "actual",
    "n_invalid",
    "passed",
]


def spec_locations(parsed: DataFrame) -> list[str]:
    """Where the files of each valid spec lie. Specs are configuration, so the list is short."""
    return sorted({r[0] for r in parsed.where("valid").select("feed_location").collect()})


def _located(locations: list[str]) -> Column:
    """Names that start with one of the locations; a filter that reaches the scan."""
    found = F.lit(False)
    for location in locations:
        found = found | F.col("file_name").startswith(location)
    return found


def spec_files(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files matched to each valid spec whose location their name starts with."""
    specs = parsed.where("valid").select(
        "spec_id",
        "feed_name",
        "feed_location",
        "has_header",
        "has_trailer",
        "header_date_offset",
        "delimiter",
    )
    locations = spec_locations(parsed)
    starts = F.array(*[F.substring("file_name", 1, n) for n in sorted({len(x) for x in locations})]).cast("array<string>")
    candidates = files.where(_located(locations)).select(
        "file_name", F.explode(F.array_distinct(starts)).alias("feed_location")
    )
    # Specs are configuration (one row per feed), so the broadcast is bounded.
    return candidates.join(F.broadcast(specs), "feed_location").drop("feed_location")


def feed_file_info(parsed: DataFrame, files: DataFrame, lines: DataFrame, texts: bool = True) -> DataFrame:
    """Per listed file: its spec's layout, line stats (NULL if no lines) and summary.

    Without ``texts`` the header and trailer are not looked up and stay NULL.
    """
    lines = lines.where(_located(spec_locations(parsed)))
    if texts:
        stats = file_texts(lines)
    else:
        nothing = F.lit(None).cast("string")
        stats = file_stats(lines).withColumns({"first_line": nothing, "last_line": nothing})
    return file_summary(spec_files(parsed, files).join(stats, "file_name", "left"))


def column_stats(body: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (spec, file, column): missing, present and repeated values, exact total, invalid numbers.

    Counts and totals combine within each task. Only columns with a DUP rule are
    grouped by value as well. A number too long for an exact total is invalid.
    """
    keys = ["spec_id", "file_name", "column_number"]

    def cells(checked: DataFrame) -> DataFrame:
        """The values of all columns that the rules in ``checked`` name."""
        columns = checked.groupBy("spec_id").agg(F.collect_set("column_number").alias("cols"))
        return body.join(F.broadcast(columns), "spec_id").select(
            "spec_id", "file_name", F.explode("cols").alias("column_number"), "fields"
        ).withColumn("value", present_or_null(field(F.col("fields"), F.col("column_number"))))

    v, number = F.col("value"), parse_decimal("value", DEC)
    stats = cells(rules.where("check_type <> 'COUNT'")).groupBy(*keys).agg(
        F.count_if(v.isNull()).alias("n_missing"),
        F.count(number).alias("n_numbers"),
        F.try_sum(number).alias("total"),
        F.count_if(v.isNotNull() & number.isNull()).alias("n_invalid"),
    )
    # Joined to its own rules, so that without a DUP rule this side is empty and its lines are not read.
    checked = cells(rules.where("check_type = 'DUP'")).where(v.isNotNull())
    repeats = (
        checked.groupBy(*keys, "value").agg((F.count(F.lit(1)) - 1).alias("more")).groupBy(*keys).agg(F.sum("more").alias("n_repeated"))
    )
    return stats.join(repeats, keys, "left")


def evaluate_rules(
    file_info: DataFrame,
    body: DataFrame,
    rules: DataFrame,
    totals_from: str = "spec",
) -> DataFrame:
    """The integrity report for every file in ``file_info`` and its feed's rules."""
    if totals_from not in ("spec", "trailer"):
        raise ValueError("totals_from must be 'spec' or 'trailer'")
    stats = column_stats(body, rules)
    file_rules = file_info.select(
        "spec_id", "feed_name", "file_name", "n_body", "trailer_line", "delimiter", "has_trailer"
    ).join(F.broadcast(rules), "spec_id")
    j = file_rules.join(stats, ["spec_id", "file_name", "column_number"], "left")
    ct = F.col("check_type")
    n_body = F.col("n_body").cast(DEC)
    actual = (
        F.when(ct == "COUNT", n_body)
        .when(ct == "SUM", F.when(F.coalesce("n_numbers", F.lit(0)) == 0, F.lit(0).cast(DEC)).otherwise(F.col("total")))
        .when(ct == "NOT NULL", F.coalesce(F.col("n_missing"), F.lit(0)).cast(DEC))
        .when(ct == "DUP", F.coalesce(F.col("n_repeated"), F.lit(0)).cast(DEC))
    )
    n_invalid = F.when(ct == "SUM", F.coalesce(F.col("n_invalid"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    if totals_from == "spec":
        trailer_expected = F.col("metric")
    else:
        trailer_fields = split_literal(F.col("trailer_line"), F.col("delimiter"))
        trailer_expected = parse_decimal(field(trailer_fields, F.col("k") + 1), DEC)
    expected = F.when(F.col("source") == "trailer", trailer_expected).otherwise(F.lit(0).cast(DEC))
    out = j.select(
        "feed_name",
        "file_name",
        "check_type",
        F.col("column_number").cast("int").alias("column_number"),
        expected.cast(DEC).alias("expected"),
        actual.cast(DEC).alias("actual"),
        n_invalid.alias("n_invalid"),
    )
    return out.withColumn(
        "passed",
        F.coalesce((F.col("actual") == F.col("expected")) & (F.col("n_invalid") == 0), F.lit(False)),
    )


def integrity_report(
    specs: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    totals_from: str = "spec",
    rule_filter=None,
    feed_filter=None,
    info: DataFrame | None = None,
) -> DataFrame:
    """Run every rule of every valid spec over every listed file of its feed.

    ``specs`` is the raw spec table (spec_id, feed_name, spec_json), ``files``
    the delivered-file listing (zero-byte files included) and ``lines`` the
    lines table. ``rule_filter`` and ``feed_filter`` optionally restrict the
    rules (a Column over check_type/column_number/source) and feeds. A caller that
    has the :func:`feed_file_info` of these feeds and files already passes it as ``info``.
    """
    parsed = parsed_specs(specs)
    if feed_filter is not None:
        parsed = parsed.where(feed_filter)
    rules = spec_rules(parsed.where("valid"))
    if rule_filter is not None:
        rules = rules.where(rule_filter)
    cleaned = clean_lines(lines)
    if info is None:
        # Kept, as both the body lines and the report need it.
        info = materialize(feed_file_info(parsed, files, cleaned, texts=totals_from == "trailer"))
    body = body_lines(cleaned.where(_located(spec_locations(parsed))), info, skip_blank=False)
    return evaluate_rules(info, body, rules, totals_from).select(*REPORT_COLUMNS)


def _single(specs, files, lines, feed: str, check_type: str, column_number: int | None, totals_from="spec"):
    cond = F.col("check_type") == check_type
    if column_number is not None:
        cond = cond & (F.col("column_number") == column_number)
    return integrity_report(
        specs, files, lines, totals_from, rule_filter=cond, feed_filter=F.col("feed_name") == feed
    )


def check_count(specs, files, lines, feed: str) -> DataFrame:
    """COUNT rule of one feed: body lines against the configured count."""
    return _single(specs, files, lines, feed, "COUNT", None)


def check_sum(specs, files, lines, feed: str, column_number: int) -> DataFrame:
    """SUM rule of one feed's column: exact total against the configured total."""
    return _single(specs, files, lines, feed, "SUM", column_number)


def check_not_null(specs, files, lines, feed: str, column_number: int) -> DataFrame:
    """NOT NULL rule of one feed's column: no missing values allowed."""
    return _single(specs, files, lines, feed, "NOT NULL", column_number)


def check_duplicates(specs, files, lines, feed: str, column_number: int) -> DataFrame:
    """DUP rule of one feed's column: no repeated non-missing values allowed."""
    return _single(specs, files, lines, feed, "DUP", column_number)


def check_trailer(specs, files, lines) -> DataFrame:
    """Trailer rules of every trailer-bearing feed, against each file's own trailer."""
    return integrity_report(specs, files, lines, "trailer", rule_filter=F.col("source") == "trailer")


def rule_matrix(report: DataFrame) -> DataFrame:
    """Files checked and failed per feed and rule."""
    return report.groupBy("feed_name", "check_type", "column_number").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("passed")).alias("failed"),
    )


def failed_files(report: DataFrame) -> DataFrame:
    """Files with at least one failed rule, and the rules they failed."""
    failed = report.where(~F.col("passed"))
    return failed.groupBy("feed_name", "file_name").agg(
        F.array_sort(
            F.collect_list(
                F.concat_ws(":", "check_type", F.coalesce(F.col("column_number").cast("string"), F.lit("")))
            )
        ).alias("failed_rules")
    )
