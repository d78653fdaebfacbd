"""Number the rows of a large table in a given order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.session import materialize


def number_rows(rows: DataFrame, *order: Column, number_col: str = "number") -> DataFrame:
    """All rows with their place in the order: 0, 1, 2 and so on, without gaps.

    Rows are sorted by ranges, and each range starts where the ones before it
    end. Rows that are equal in ``order`` follow each other in any order.
    """
    # monotonically_increasing_id is the partition's number, then 33 bits for the row within it.
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    joined = placed.join(F.broadcast(starts), part == F.col("part"))
    return joined.select("row.*", (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).alias(number_col))
