"""Keep a version history in little space: most versions as differences from the one before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.snapshots import PEOPLE_SCHEMA, VERSION_COLUMN, VersionedTable, VersionError
from snapfeed.session import materialize

#: Copies of one row that are written out together.
COPIES = 10_000


@dataclass
class DeltaStore:
    """A versioned table at ``root`` that holds row values with how many copies a version adds or removes.

    A version is a complete copy (``whole``) where its differences would take as
    many rows. Adding a version never changes what is stored for earlier ones.
    """

    spark: SparkSession
    root: str
    schema: T.StructType = PEOPLE_SCHEMA

    def __post_init__(self) -> None:
        stored = [*self.schema.fields, T.StructField("copies", T.LongType()), T.StructField("whole", T.BooleanType())]
        self.table = VersionedTable(self.spark, self.root, T.StructType(stored))

    def _counts(self, version: str) -> DataFrame:
        """The different rows of a version with their copies, from the last whole version before it on."""
        entries = self.table.scan().where(F.col(VERSION_COLUMN).isin([v for v in self.table.versions() if int(v) <= int(version)]))
        number = F.col(VERSION_COLUMN).cast("decimal(38,0)")
        start = entries.where("whole").agg(F.max(number)).first()[0]
        if version not in self.table.versions():
            raise VersionError(f"version {version} does not exist in {self.root}")
        summed = entries.where(number >= F.lit(start)).groupBy(*self.schema.names).agg(F.sum("copies").alias("copies"))
        return summed.where("copies > 0")

    def add(self, rows: DataFrame, version: str) -> None:
        """Store ``rows`` as a version later than all others."""
        latest = self.table.latest_version()
        counts = rows.groupBy(*self.schema.names).agg(F.count(F.lit(1)).alias("copies"))
        if latest is not None:
            before = self._counts(latest).withColumn("copies", -F.col("copies"))
            changes = counts.unionByName(before).groupBy(*self.schema.names).agg(F.sum("copies").alias("copies")).where("copies <> 0")
            changes = materialize(changes)
            if changes.count() < rows.count():
                if changes.isEmpty():  # a version must have rows: one that changes nothing
                    changes = counts.limit(1).withColumn("copies", F.lit(0).cast("bigint"))
                self.table.write_new_version(changes.withColumn("whole", F.lit(False)), version)
                return
        self.table.write_new_version(counts.withColumn("whole", F.lit(True)), version)

    def read(self, version: str) -> DataFrame:
        """All rows of a version, copies included."""
        counts = self._counts(version).withColumn("from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"), F.lit(COPIES))))
        last = F.least("copies", F.col("from") + (COPIES - 1))
        return counts.withColumn("copy", F.explode(F.sequence("from", last))).select(*self.schema.names)

    def read_all(self) -> DataFrame:
        """Every version's rows with their version."""
        every = [self.read(v).withColumn(VERSION_COLUMN, F.lit(v)) for v in self.table.versions()]
        result = every[0]
        for more in every[1:]:
            result = result.unionByName(more)
        return result

    def sizes(self) -> DataFrame:
        """(as_of_date, stored_rows, whole, rows): what each version takes, and how many rows it has."""
        stored = self.table.scan().groupBy(VERSION_COLUMN).agg(F.count(F.lit(1)).alias("stored_rows"), F.first("whole").alias("whole"))
        rows = [self._counts(v).agg(F.lit(v).alias(VERSION_COLUMN), F.sum("copies").alias("rows")) for v in self.table.versions()]
        counted = rows[0]
        for more in rows[1:]:
            counted = counted.unionByName(more)
        return stored.join(counted, VERSION_COLUMN)


def store_history(history: DataFrame, store: DeltaStore) -> DeltaStore:
    """Add every version of a history that the store lacks, the oldest first."""
    known = store.table.latest_version()
    versions = sorted((r[0] for r in history.select(VERSION_COLUMN).distinct().collect()), key=int)
    for version in versions:
        if known is None or int(version) > int(known):
            store.add(history.where(F.col(VERSION_COLUMN) == version).select(*store.schema.names), version)
    return store
