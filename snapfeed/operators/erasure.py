"""Forget people: remove all their rows from every version of a people table.

Versions are otherwise never changed, so this is the one job that rewrites them.
Only versions that hold a requested person are written again; the files of all
others stay as they are.

The rows to keep are written to a table of their own first, and the people table
carries its name (property ``PENDING``) until every version has been replaced. A
run that was stopped is taken up from there by the next one, so a stop never
loses rows, not even while a version is being replaced.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators.people import normalized_name
from snapfeed.operators.snapshots import VERSION_COLUMN, AuditError
from snapfeed.session import bounded_broadcast, materialize

PENDING = "snapfeed.erasure.kept"
#: Property of the table of kept rows: the versions to replace, each with its number of kept rows.
PLAN = "snapfeed.erasure.versions"

_log = logging.getLogger(__name__)


def _property(spark: SparkSession, table_name: str, key: str) -> str | None:
    rows = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:t)", args={"t": table_name}).where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def _replace_versions(spark: SparkSession, table_name: str, kept_name: str) -> None:
    """Give every version named in the plan exactly its kept rows; may be repeated at any point."""
    plan = dict(entry.split(":") for entry in _property(spark, kept_name, PLAN).split(","))
    columns = ", ".join(f"`{c}`" for c in spark.table(table_name).columns if c != VERSION_COLUMN)
    for version, rows in plan.items():
        if rows == "0":
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS PARTITION ({VERSION_COLUMN} = :v)", args={"t": table_name, "v": version}
            )
        else:
            spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:t) PARTITION ({VERSION_COLUMN} = '{version}') "
                f"SELECT {columns} FROM IDENTIFIER(:k) WHERE {VERSION_COLUMN} = :v",
                args={"t": table_name, "k": kept_name, "v": version},
            )
    spark.catalog.refreshTable(table_name)
    found = spark.table(table_name).where(F.col(VERSION_COLUMN).isin(list(plan))).groupBy(VERSION_COLUMN).count().collect()
    found = {r[VERSION_COLUMN]: r["count"] for r in found}
    for version, rows in plan.items():
        if found.get(version, 0) != int(rows):
            raise AuditError(f"version {version} holds {found.get(version, 0)} rows after the erasure, expected {rows}")
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) UNSET TBLPROPERTIES IF EXISTS ('{PENDING}')", args={"t": table_name})


def finish_erasure(spark: SparkSession, table_name: str) -> str | None:
    """Complete an erasure that was stopped, if there is one; returns the name of its table of kept rows.

    That table belongs to the stopped run and is left for you to drop.
    """
    kept_name = _property(spark, table_name, PENDING)
    if kept_name:
        _replace_versions(spark, table_name, kept_name)
        _log.warning("finished a stopped erasure of %s; drop %s, which holds copies of its rows", table_name, kept_name)
    return kept_name


def erase_people(spark: SparkSession, table_name: str, requests: DataFrame) -> DataFrame:
    """Remove every row whose name is one of ``requests`` (column ``name``) from all versions.

    Names are compared without outer white space and in lower case. Rows with a
    null name stay, and null requests ask for nothing. ``table_name`` is a managed
    table partitioned by version: replacing or dropping a partition deletes its
    old files. A version left without rows disappears.

    Output: as_of_date, rows and removed for every version as it was before.
    """
    finish_erasure(spark, table_name)
    asked = requests.select(normalized_name("name").alias("asked")).where("asked is not null").distinct()
    asked, _ = bounded_broadcast(asked)
    table = spark.table(table_name)
    wanted = normalized_name("name") == F.col("asked")
    hit = table.select("name", VERSION_COLUMN).join(asked, wanted, "left")
    report = materialize(
        hit.groupBy(VERSION_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.count("asked").alias("removed"))
    )
    plan = {r[VERSION_COLUMN]: r["rows"] - r["removed"] for r in report.where("removed > 0").collect()}
    if not plan:
        return report

    kept_name = f"{table_name}_kept_{uuid.uuid4().hex[:12]}"
    kept = table.where(F.col(VERSION_COLUMN).isin(list(plan))).join(asked, wanted, "left_anti")
    kept.write.partitionBy(VERSION_COLUMN).saveAsTable(kept_name)
    versions = ",".join(f"{version}:{rows}" for version, rows in plan.items())
    spark.sql(f"ALTER TABLE IDENTIFIER(:k) SET TBLPROPERTIES ('{PLAN}' = '{versions}')", args={"k": kept_name})
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ('{PENDING}' = '{kept_name}')", args={"t": table_name})
    _replace_versions(spark, table_name, kept_name)
    spark.sql("DROP TABLE IDENTIFIER(:k)", args={"k": kept_name})  # made by this run
    return report
