"""Comparisons across the versions of a snapshot table.

A row's *value* is its data columns, with NULL equal to NULL and text
compared exactly. Versions are digit strings ordered as numbers. The number
of versions is small (one per load), so the version list is a bounded table;
everything that grows with the data (rows, distinct values, names) stays in
distributed aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfeed.functions.text import version_number
from snapfeed.operators.snapshots import VERSION_COLUMN


def version_index(df: DataFrame, version_col: str = VERSION_COLUMN) -> DataFrame:
    """(version, idx, next_version): versions numbered 0.. in numeric order.

    The version list holds one row per version, so the single-partition
    window that numbers it is bounded by the number of versions.
    """
    vs = df.select(version_col).distinct()
    w = Window.orderBy(version_number(version_col))
    return vs.select(
        version_col,
        (F.row_number().over(w) - 1).alias("idx"),
        F.lead(version_col).over(w).alias("next_version"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], version_col: str = VERSION_COLUMN) -> DataFrame:
    """Copies of each row value per version."""
    return df.groupBy(*columns, version_col).agg(F.count(F.lit(1)).alias("copies"))


def bag_diff(df: DataFrame, columns: Sequence[str], from_v: str, to_v: str) -> DataFrame:
    """Row values whose copy count differs between two versions.

    Output: the data columns, ``change`` ('added' or 'removed') and ``n``.
    """
    v = F.col(VERSION_COLUMN)
    sel = df.where(v.isin(from_v, to_v))
    counts = sel.groupBy(*columns).agg(
        F.count_if(v == from_v).alias("a"), F.count_if(v == to_v).alias("b")
    ).where(F.col("a") != F.col("b"))
    return counts.select(
        *columns,
        F.when(F.col("b") > F.col("a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("b") - F.col("a")).alias("n"),
    )


def changed_keys(df: DataFrame, columns: Sequence[str], key: str, from_v: str, to_v: str) -> DataFrame:
    """Keys whose bag of row values differs between two versions.

    Output: key, status ('new', 'gone' or 'changed'), rows_from, rows_to.
    NULL keys form one group.
    """
    v = F.col(VERSION_COLUMN)
    sel = df.where(v.isin(from_v, to_v))
    per_value = sel.groupBy(*columns).agg(
        F.count_if(v == from_v).alias("a"), F.count_if(v == to_v).alias("b")
    )
    per_key = per_value.groupBy(key).agg(
        F.sum("a").alias("rows_from"),
        F.sum("b").alias("rows_to"),
        F.max((F.col("a") != F.col("b")).cast("int")).alias("differs"),
    ).where(F.col("differs") == 1)
    status = (
        F.when(F.col("rows_from") == 0, F.lit("new"))
        .when(F.col("rows_to") == 0, F.lit("gone"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(
        key,
        status.alias("status"),
        F.col("rows_from").cast("bigint").alias("rows_from"),
        F.col("rows_to").cast("bigint").alias("rows_to"),
    )


def validity_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each distinct row value, each maximal run of consecutive versions holding it.

    ``valid_from`` is the run's first version and ``valid_to`` the first
    version after it (NULL when the run reaches the latest version). The runs
    are found with the gaps-and-islands trick over (value, version index);
    each value has at most one row per version, so its window is bounded.
    """
    idx = F.broadcast(version_index(df))
    present = df.select(*columns, VERSION_COLUMN).distinct().join(idx, VERSION_COLUMN)
    w = Window.partitionBy(*columns).orderBy("idx")
    islands = present.withColumn("grp", F.col("idx") - F.row_number().over(w))
    runs = islands.groupBy(*columns, "grp").agg(
        F.min_by(VERSION_COLUMN, "idx").alias("valid_from"),
        F.max_by("next_version", "idx").alias("valid_to"),
    )
    return runs.select(*columns, "valid_from", "valid_to")


def version_change_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows added and removed from each version to the next one.

    Each (value, version) count is emitted once as the later side of its own
    step and once as the earlier side of the next step, then both sides are
    summed per (value, step): no join of the table with itself.
    """
    idx = F.broadcast(version_index(df))
    counts = value_counts(df, columns).join(idx, VERSION_COLUMN)
    cur = counts.select(*columns, F.col("idx").alias("step"), F.col("copies").alias("later"), F.lit(0).alias("earlier"))
    nxt = counts.select(*columns, (F.col("idx") + 1).alias("step"), F.lit(0).alias("later"), F.col("copies").alias("earlier"))
    both = cur.unionByName(nxt).groupBy(*columns, "step").agg(
        F.sum("later").alias("later"), F.sum("earlier").alias("earlier")
    )
    steps = both.groupBy("step").agg(
        F.sum(F.greatest(F.col("later") - F.col("earlier"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("earlier") - F.col("later"), F.lit(0))).alias("removed"),
        F.sum("earlier").alias("rows_from"),
        F.sum("later").alias("rows_to"),
    )
    to_v = idx.select(F.col(VERSION_COLUMN).alias("to_version"), F.col("idx").alias("step"))
    from_v = idx.select(F.col(VERSION_COLUMN).alias("from_version"), (F.col("idx") + 1).alias("step"))
    return steps.join(to_v, "step").join(from_v, "step").select(
        "from_version",
        "to_version",
        F.col("rows_from").cast("bigint").alias("rows_from"),
        F.col("rows_to").cast("bigint").alias("rows_to"),
        F.col("added").cast("bigint").alias("added"),
        F.col("removed").cast("bigint").alias("removed"),
    )
