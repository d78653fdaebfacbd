"""Reading the input tables of a data folder.

Every job takes the folder that holds the Parquet tables (one ``<name>.parquet``
per table) and reads only the tables it needs; column pruning and filter
pushdown happen in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(feed_specs, feed_files, feed_lines)."""
    return (
        read_table(spark, data_dir, "feed_specs"),
        read_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "feed_lines"),
    )
