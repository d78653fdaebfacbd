"""Propose a check spec for feeds from the files they delivered.

Files vote: what at least half of a feed's files agree on becomes part of the
proposal, so single damaged files don't spoil it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.functions.text import field, is_missing, parse_decimal, split_literal
from snapfeed.operators.feeds import body_lines, file_texts
from snapfeed.session import materialize


def file_shapes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each file with lines, with the delimiter of its feed and whether the feed has trailers.

    The delimiter stands between a leading H and the first digit of line 1: the
    most frequent one in the feed, of equally frequent ones the smallest.
    """
    texts = materialize(files.select("file_name", "feed_name").distinct().join(file_texts(lines), "file_name"))
    found = F.when(F.col("first_line").rlike("^H[^0-9]*[0-9]"), F.regexp_extract("first_line", "^H([^0-9]*)", 1))
    votes = texts.select("feed_name", found.alias("delimiter")).where("delimiter is not null").groupBy("feed_name", "delimiter").count()
    chosen = votes.groupBy("feed_name").agg(F.min_by("delimiter", F.struct(-F.col("count"), F.col("delimiter"))).alias("delimiter"))
    ended = texts.join(chosen, "feed_name", "left").withColumn(
        "ended", F.coalesce(F.startswith("last_line", F.concat(F.lit("T"), F.col("delimiter"))), F.lit(False))
    )
    trailed = ended.groupBy("feed_name").agg((2 * F.count_if("ended") >= F.count(F.lit(1))).alias("has_trailer"))
    return ended.join(trailed, "feed_name").withColumn("has_header", F.lit(True)).drop("ended")


def column_facts(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per file and column: rows with a value, most rows with the same value, and the sum of its decimal numbers."""
    body = body_lines(lines, shapes.where("delimiter is not null"))
    cells = body.select("feed_name", "file_name", F.posexplode("fields").alias("at", "value"))
    # Equal values collapse first, so that a repeated value costs one row.
    counted = cells.where(~is_missing("value")).groupBy("feed_name", "file_name", "at", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("feed_name", "file_name", (F.col("at") + 1).alias("column")).agg(
        F.sum("n").alias("present"), F.max("n").alias("repeats"), F.sum(parse_decimal("value", "decimal(28,6)") * F.col("n")).alias("total")
    )


def propose_specs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One proposed spec for each feed that delivered a file with lines.

    ``files`` has file_name and feed_name, ``lines`` the lines without their
    carriage returns. Output: feed_name, delimiter, header_date_start,
    has_trailer, not_null_columns and unique_columns (numbered from 1), and
    sum_column, the one whose total the trailers' third field gives most often. A
    feed without any readable header gets a row of nulls, without columns.
    """
    shapes = materialize(file_shapes(files, lines))
    body = F.col("n_lines") - 1 - (F.col("has_trailer") & (F.col("n_lines") > 1)).cast("int")
    # Every file of a feed votes, also one in which a column has no value at all.
    voters = shapes.where(body > 0).groupBy("feed_name").agg(F.count(F.lit(1)).alias("files"))
    control = F.when(F.col("has_trailer"), parse_decimal(field(split_literal(F.col("last_line"), F.col("delimiter")), 3)))
    facts = column_facts(lines, shapes).join(shapes.select("file_name", body.alias("body"), control.alias("control")), "file_name")
    votes = facts.groupBy("feed_name", "column").agg(
        F.count_if(F.col("present") == F.col("body")).alias("full"),
        F.count_if(F.col("repeats") == 1).alias("unique"),
        F.count_if(F.col("total") == F.col("control")).alias("summed"),
    ).join(voters, "feed_name")
    agreed = lambda n: F.array_sort(F.collect_list(F.when(2 * F.col(n) >= F.col("files"), F.col("column"))))
    columns = votes.groupBy("feed_name").agg(
        agreed("full").alias("not_null_columns"), agreed("unique").alias("unique_columns"),
        F.min_by("column", F.when(F.col("summed") > 0, F.struct(-F.col("summed"), F.col("column")))).alias("sum_column"),
    )
    none = F.array().cast("array<int>")
    return shapes.select("feed_name", "delimiter", "has_trailer").distinct().join(columns, "feed_name", "left").select(
        "feed_name", "delimiter", (F.length("delimiter") + 1).alias("header_date_start"), "has_trailer",
        F.coalesce("not_null_columns", none).alias("not_null_columns"), F.coalesce("unique_columns", none).alias("unique_columns"), "sum_column",
    )
