"""Delimited feed files held as a lines table.

A feed file is a header line (``H<delimiter><yyyyMMdd>``), body records and,
for most feeds, a trailer line carrying the producer's control totals. The
operators here work on a *lines table* with one row per line:
``file_name string, line_no bigint, line string`` (1-based ``line_no``).
:func:`snapfeed.sources.delimited.read_lines` builds that table from real
files; a landing system may also deliver it directly.

Per-file facts (first and last line number, header and trailer text, line
count) come from one aggregation grouped by file. Joining them back to the
lines never sends a whole file to one task: the per-file table is broadcast
when its size is within bound, otherwise the join is a shuffle join that
AQE can split for a large file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.text import (
    date_at,
    parent_dir_name,
    split_literal,
    strip_cr,
)
from snapfeed.session import bounded_broadcast


@dataclass(frozen=True)
class FeedLayout:
    """How one feed's files are laid out."""

    delimiter: str
    has_trailer: bool = True
    has_header: bool = True
    header_date_offset: int = 2


# Layout of each known feed: its literal delimiter, whether the last line is a
# trailer, and the 0-based offset of the yyyyMMdd business date in the header.
STANDARD_LAYOUTS: dict[str, FeedLayout] = {
    "people_full": FeedLayout("\t", True, True, 2),
    "people_delta": FeedLayout("|", True, True, 2),
    "phone_book": FeedLayout(",", False, True, 2),
    "branch_balances": FeedLayout("||", True, True, 3),
    "legacy_extract": FeedLayout(";", True, True, 2),
}

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("has_trailer", T.BooleanType()),
        T.StructField("has_header", T.BooleanType()),
        T.StructField("header_date_offset", T.IntegerType()),
    ]
)


def layouts_frame(spark: SparkSession, layouts: Mapping[str, FeedLayout] = STANDARD_LAYOUTS) -> DataFrame:
    rows = [(k, v.delimiter, v.has_trailer, v.has_header, v.header_date_offset) for k, v in layouts.items()]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def clean_lines(lines: DataFrame) -> DataFrame:
    """The lines table with one final carriage return removed from each line."""
    return lines.select("file_name", "line_no", strip_cr("line").alias("line"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file: line count and first/last line number; the lines' text is not read."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_no"),
        F.max("line_no").alias("last_no"),
    )


def file_texts(lines: DataFrame) -> DataFrame:
    """:func:`file_stats` with the text of each file's first and last line."""
    stats, _ = bounded_broadcast(file_stats(lines))
    ends = lines.join(stats, "file_name").where(F.col("line_no").isin(F.col("first_no"), F.col("last_no")))
    return ends.groupBy("file_name", "n_lines", "first_no", "last_no").agg(
        F.max(F.when(F.col("line_no") == F.col("first_no"), F.col("line"))).alias("first_line"),
        F.max(F.when(F.col("line_no") == F.col("last_no"), F.col("line"))).alias("last_line"),
    )


def with_layout(stats: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach a feed layout to per-file stats by the file's directory name.

    A file of a feed without a layout fails the job instead of going missing.
    """
    found = stats.withColumn("feed_name", parent_dir_name("file_name")).join(
        F.broadcast(layouts.withColumn("known", F.lit(True))), "feed_name", "left"
    )
    unknown = F.raise_error(F.concat(F.lit("no layout for the feed of "), F.col("file_name"))).cast("boolean")
    return found.where(F.coalesce("known", unknown)).drop("known")


def file_summary(file_info: DataFrame) -> DataFrame:
    """Derived per-file columns: header/trailer text, body size, header date.

    ``file_info`` holds the layout columns and the :func:`file_stats` columns
    (NULL stats for a file without lines).
    """
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    has_h = F.col("has_header")
    has_t = F.col("has_trailer")
    header_taken = has_h & (n > 0)
    trailer_taken = has_t & (n > 0) & ~(has_h & (F.col("first_no") == F.col("last_no")))
    return file_info.select(
        "*",
        F.when(has_h, F.col("first_line")).alias("header_line"),
        F.when(has_t, F.col("last_line")).alias("trailer_line"),
        (n - header_taken.cast("int") - trailer_taken.cast("int")).cast("bigint").alias("n_body"),
        F.when(has_h, date_at(F.col("first_line"), F.col("header_date_offset"))).alias("header_date"),
    )


def body_lines(lines: DataFrame, file_info: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Body lines of every file in ``file_info``, split into ``fields``.

    The header is the first line when ``has_header``; the trailer is the last
    line when ``has_trailer``, even if that is also the first. With
    ``skip_blank`` empty lines are dropped; otherwise a blank line is one
    empty field.
    """
    dropped = ("n_lines", "first_line", "last_line", "header_line", "trailer_line")
    info_cols = [c for c in file_info.columns if c not in dropped]
    info, _ = bounded_broadcast(file_info.select(*info_cols).where(F.col("first_no").isNotNull()))
    j = lines.join(info, "file_name")
    is_header = F.col("has_header") & (F.col("line_no") == F.col("first_no"))
    is_trailer = F.col("has_trailer") & (F.col("line_no") == F.col("last_no"))
    body = j.where(~is_header & ~is_trailer)
    if skip_blank:
        body = body.where(F.col("line") != "")
    extra = [c for c in info_cols if c not in ("file_name", "first_no", "last_no")]
    return body.select(
        "file_name",
        "line_no",
        "line",
        split_literal(F.col("line"), F.col("delimiter")).alias("fields"),
        *extra,
    )


def standard_file_info(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per-file stats with the standard layout of each file's feed."""
    return file_summary(with_layout(file_texts(lines), layouts))


def standard_body(lines: DataFrame, layouts: DataFrame, skip_blank: bool = True) -> tuple[DataFrame, DataFrame]:
    """(file_info, body) for lines whose feed has a known layout."""
    info = standard_file_info(lines, layouts)
    return info, body_lines(lines, info, skip_blank=skip_blank)


def line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per listed file, header, trailer and blank lines included; 0 if none."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return files.select("file_name").join(counts, "file_name", "left").select(
        "file_name", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def trailers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The last line of every listed file (final CR removed); NULL if it has none."""
    last = file_texts(clean_lines(lines)).select("file_name", F.col("last_line").alias("trailer"))
    return files.select("file_name").join(last, "file_name", "left")

def amount_column(amount_columns: Mapping[str, int]) -> Column:
    """Per-row amount column number, looked up by ``feed_name``."""
    expr = None
    for feed, col_no in amount_columns.items():
        cond = F.col("feed_name") == F.lit(feed)
        expr = F.when(cond, F.lit(col_no)) if expr is None else expr.when(cond, F.lit(col_no))
    return expr if expr is not None else F.lit(None).cast("int")
