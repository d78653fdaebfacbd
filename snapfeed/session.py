"""Session-level helpers: shared storage locations and size-checked broadcasts.

The library never changes a caller's SQL settings. It only reads where the
cluster keeps shared files (``spark.checkpoint.dir``; with a local master the
warehouse directory will do) and, when no checkpoint directory has been set at all, points the
SparkContext at one inside that shared location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows, and most bytes of values, a side table may hold before it is
# broadcast to every executor; beyond either bound the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """Shared folder for work files: the checkpoint dir, else the warehouse."""
    conf = spark.conf
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint directory if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/_snapfeed_checkpoints")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared root for one run's output."""
    return f"{shared_root(spark)}/snapfeed/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_bytes(df: DataFrame):
    """Column expression: bytes of a row's values, as text (a size estimate)."""
    parts = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and broadcast it only if its rows and bytes are within bound.

    The checkpoint is an immutable copy, so the size that was checked is the
    data that is joined, even when the source files change later in the
    session (a cached plan could be matched to newer files). Returns the
    (possibly hinted) frame and whether it was broadcast. Beyond the bound the
    caller's join stays a shuffle join, which adaptive query execution can
    still split when a key is skewed.
    """
    df = materialize(df)
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(value_bytes(df)), F.lit(0))).first()
    if n <= max_rows and size <= max_bytes:
        return F.broadcast(df), True
    return df, False
