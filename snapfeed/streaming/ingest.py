"""Incremental ingest of raw extract files, each file exactly once.

A Structured Streaming file source over the landing folder remembers, in its
checkpoint, which files it has read. Each run uses the ``availableNow``
trigger: it reads every file that arrived since the last run and stops. The
run's files become one new version of the versioned table (written from
``foreachBatch``), with ``source_file`` naming the file each row came from.
A small log beside the checkpoint holds the version of each micro-batch, noted
before it is written. Re-running after a failure replays the unfinished
micro-batch into the noted version with a dynamic partition overwrite, so the
replay replaces, never duplicates, and no earlier version is read.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.snapshots import PEOPLE_SCHEMA, VersionedTable
from snapfeed.sources.delimited import parse_delimited

PEOPLE_WITH_SOURCE = T.StructType(list(PEOPLE_SCHEMA.fields) + [T.StructField("source_file", T.StringType())])


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    table: VersionedTable,
    checkpoint: str,
    source_column: str | None = None,
) -> list[str]:
    """Load files that arrived in ``landing`` since the last run as one new version.

    ``source_column`` names a partition column of the landing layout that
    identifies the source file; by default the file path is used. Returns the
    versions written by this run (none when nothing new arrived).
    """
    fields = [T.StructField("value", T.StringType())]
    if source_column:
        fields.append(T.StructField(source_column, T.StringType()))
    schema = T.StructType(fields)
    stream = spark.readStream.schema(schema).text(landing, lineSep="\n")
    src = F.col(source_column) if source_column else F.col("_metadata.file_path")
    lines = stream.select(F.col("value").alias("line"), src.alias("source_file"))
    written: list[str] = []
    log = checkpoint.rstrip("/") + "_versions"

    def load(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_delimited(batch, PEOPLE_SCHEMA, keep=["source_file"])
        if parsed.isEmpty():
            return
        version = _noted_version(spark, log, epoch_id)
        if version is None:
            version = table.next_version(str(int(time.time() * 1000)))
            spark.createDataFrame([(version,)], "version string").write.mode("overwrite").parquet(f"{log}/epoch={epoch_id}")
        table.overwrite(parsed, version)
        written.append(version)

    query = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return written


def _noted_version(spark: SparkSession, log: str, epoch_id: int) -> str | None:
    """The version that a micro-batch was given before a stop, if any."""
    try:
        noted = spark.read.schema("version string").parquet(f"{log}/epoch={epoch_id}").first()
    except AnalysisException:  # no such folder: a new micro-batch
        return None
    return noted["version"] if noted else None
