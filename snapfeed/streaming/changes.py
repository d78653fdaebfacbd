"""Apply staged additions and corrections as a stream.

Change rows land as files in two folders (additions and corrections) and are
read as one stream. Each micro-batch is first appended, idempotently, to a
durable change log (one Parquet partition per micro-batch id, overwritten on
replay). Then every version from the earliest batch version the micro-batch
touched onwards is rebuilt in version order from the log:

* an addition batch appends its rows to the previous version;
* a correction batch patches the previous version by name
  (:func:`snapfeed.operators.changes.apply_corrections`); exact copies of a
  correction count once, conflicting corrections for one name fail.

So a late row rewrites its batch's version and every later version, and a
restart resumes from the stream checkpoint without losing or repeating rows.
Versions older than the first change batch are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.changes import apply_corrections, assert_unique_keys
from snapfeed.operators.snapshots import PEOPLE_SCHEMA, VersionedTable

CHANGE_SCHEMA = T.StructType(
    [T.StructField("batch_version", T.StringType())]
    + list(PEOPLE_SCHEMA.fields)
    + [T.StructField("received_at", T.TimestampType())]
)


class ChangeApplier:
    """``foreachBatch`` handler that keeps the versioned table current."""

    def __init__(self, table: VersionedTable, log_root: str, base_version: str):
        self.table = table
        self.log_root = log_root.rstrip("/")
        self.base_version = base_version

    def log(self) -> DataFrame:
        schema = T.StructType(
            list(CHANGE_SCHEMA.fields)
            + [T.StructField("kind", T.StringType()), T.StructField("epoch", T.LongType())]
        )
        return self.table.spark.read.schema(schema).parquet(self.log_root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{self.log_root}/epoch={epoch_id}")
        touched = batch.agg(F.min(F.col("batch_version").cast("decimal(38,0)"))).first()[0]
        log = self.log()
        # Batch versions are few (one per delivery), so their list is collected.
        kinds = {r[0]: r[1] for r in log.select("batch_version", "kind").distinct().collect()}
        order = sorted(kinds, key=int)
        prev = self.base_version
        for v in order:
            if int(v) >= touched:
                rows = log.where(F.col("batch_version") == F.lit(v)).select(*self.table.columns)
                base = self.table.read(prev)
                if kinds[v] == "add":
                    new = base.unionByName(rows)
                else:
                    assert_unique_keys(rows.distinct(), ["name"])
                    new = apply_corrections(base, rows, ["name"], collapse_copies=True)
                self.table.overwrite(new, v)
            prev = v


def change_stream(spark: SparkSession, additions_path: str, corrections_path: str) -> DataFrame:
    """Additions and corrections landing as Parquet files, read as one stream."""
    adds = spark.readStream.schema(CHANGE_SCHEMA).parquet(additions_path).withColumn("kind", F.lit("add"))
    fixes = spark.readStream.schema(CHANGE_SCHEMA).parquet(corrections_path).withColumn("kind", F.lit("fix"))
    return adds.unionByName(fixes)


def apply_available_changes(
    spark: SparkSession,
    additions_path: str,
    corrections_path: str,
    table: VersionedTable,
    log_root: str,
    checkpoint: str,
    base_version: str,
) -> None:
    """Process every change file that has landed so far, then stop."""
    handler = ChangeApplier(table, log_root, base_version)
    query = (
        change_stream(spark, additions_path, corrections_path)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
