"""Catalog tables over existing files, and audit tables fed by configured queries.

Table and source names are bound with ``IDENTIFIER(:name)`` parameters, never
pasted into SQL text. Only a storage location, which is configuration, is
written as a quoted literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The configured audit query: a row count of the named source table.
COUNT_QUERY = "SELECT :source AS source_table, count(*) AS row_count FROM IDENTIFIER(:source)"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """(Re)register an external table over existing files and scan it by name.

    Creates the database if absent and drops any older definition of the
    table; dropping an external table keeps its files. Partitions that were
    written by path, before or after the table existed, are registered with
    ``RECOVER PARTITIONS``.
    """
    if "." in name:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": name.split(".")[0]})
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    ddl = f"CREATE TABLE IDENTIFIER(:t) ({_ddl_columns(schema)}) USING {fmt}"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in options.items()) + ")"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    ddl += f" LOCATION {_sql_string(path)}"
    spark.sql(ddl, args={"t": name})
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_query_result(spark: SparkSession, source: str, target: str, query: str = COUNT_QUERY) -> None:
    """Run ``query`` with ``:source`` bound to a table name; append the result to ``target``.

    The target is a catalog table that is created on first use and only ever
    appended to.
    """
    spark.sql(query, args={"source": source}).write.mode("append").saveAsTable(target)
