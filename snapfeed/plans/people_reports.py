"""Read-only reports over the people snapshot history and its change sets.

Each job takes ``(spark, data_dir)`` and reads ``person_snapshot`` (all
versions, ``as_of_date`` as text) and, where needed, the staged change
tables. Nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators import history, people
from snapfeed.operators.changes import patch_rows
from snapfeed.operators.snapshots import (
    PEOPLE_SCHEMA,
    VERSION_COLUMN,
    latest_version_of,
    rows_as_of,
    table_count,
)
from snapfeed.plans.tables import read_table
from snapfeed.sources.delimited import reject_reasons

DATA_COLUMNS = [f.name for f in PEOPLE_SCHEMA.fields]

# Versions compared by the diff reports.
DIFF_FROM = "1738372415803"
DIFF_TO = "1740791222561"
# Correction batch used by the patch preview.
PATCH_BATCH = "1742000712450"
# Moment (epoch ms) used by the as-of read.
AS_OF_MOMENT = 1739000000000


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_snapshot")


def latest_rows(df: DataFrame) -> DataFrame:
    """Rows of the numerically latest version (resolved once, then a literal filter)."""
    v = latest_version_of(df).first()[0]
    return df.where(F.col(VERSION_COLUMN) == F.lit(v))


def table_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the people table over all versions."""
    return table_count(snapshots(spark, data_dir))


def snapshot_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numerically greatest version, as its original text."""
    return latest_version_of(snapshots(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str, moment_ms: int = AS_OF_MOMENT) -> DataFrame:
    """The table as it stood at ``moment_ms``: the newest version not later than it."""
    return rows_as_of(snapshots(spark, data_dir), moment_ms)


def hot_name_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The names with most rows in the latest version, ranked, with their share."""
    return people.top_names(latest_rows(snapshots(spark, data_dir)), k)


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the latest version spelled several ways (case, surrounding space)."""
    return people.name_variants(latest_rows(snapshots(spark, data_dir)))


def person_phone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of names of the latest version connected by shared phones."""
    return people.phone_clusters(latest_rows(snapshots(spark, data_dir)))


def snapshot_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct names and missing values of every version."""
    return people.version_summary(snapshots(spark, data_dir))


def approx_distinct_names_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names of every version."""
    return people.approx_names_per_version(snapshots(spark, data_dir))


def approx_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names holding at least 1% of all rows over the whole history."""
    return people.heavy_hitters(snapshots(spark, data_dir), 0.01)


def snapshot_diff(spark: SparkSession, data_dir: str, from_v: str = DIFF_FROM, to_v: str = DIFF_TO) -> DataFrame:
    """Row values added or removed between two versions, with the copy difference."""
    return history.bag_diff(snapshots(spark, data_dir), DATA_COLUMNS, from_v, to_v)


def snapshot_changed_people(
    spark: SparkSession, data_dir: str, from_v: str = DIFF_FROM, to_v: str = DIFF_TO
) -> DataFrame:
    """People whose rows differ between two versions: new, gone or changed."""
    return history.changed_keys(snapshots(spark, data_dir), DATA_COLUMNS, "name", from_v, to_v)


def person_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of every distinct record across the version history."""
    return history.validity_ranges(snapshots(spark, data_dir), DATA_COLUMNS)


def version_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed at every step of the version history."""
    return history.version_change_counts(snapshots(spark, data_dir), DATA_COLUMNS)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each staged correction batch would do to the latest version."""
    base = latest_rows(snapshots(spark, data_dir))
    corrections = read_table(spark, data_dir, "person_corrections")
    return people.correction_impact(base, corrections)


def patch_rows_preview(spark: SparkSession, data_dir: str, batch: str = PATCH_BATCH) -> DataFrame:
    """Corrected and new rows one correction batch would produce (nothing written)."""
    base = latest_rows(snapshots(spark, data_dir)).select(*DATA_COLUMNS)
    corrections = read_table(spark, data_dir, "person_corrections").where(
        F.col("batch_version") == F.lit(batch)
    ).select(*DATA_COLUMNS)
    return patch_rows(base, corrections, ["name"])


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw people extract lines that do not fit the five-field layout."""
    return reject_reasons(read_table(spark, data_dir, "person_csv_lines"))
