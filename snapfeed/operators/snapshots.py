"""Versioned snapshot tables on plain Parquet.

A versioned table is a Parquet directory partitioned by ``as_of_date``. Each
partition is one complete copy of the table (a *version*), named by a string
of digits, normally epoch milliseconds. Inserts and updates never touch an
existing version: they write a new one, so every earlier version stays
readable (copy-on-write).

Versions compare as numbers, never as text: ``"946684800000"`` is older
than ``"1735693815274"`` although it sorts after it as a string.

Writes go by path with dynamic partition overwrite, so a write replaces only
the version it names and a re-run of a failed write replaces its partial
output. Plain Parquet has no transactions: assume one writer per table.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.text import version_number

VERSION_COLUMN = "as_of_date"

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_num", T.LongType()),
    ]
)


class AuditError(RuntimeError):
    """A written version does not hold the rows it should."""


class VersionError(ValueError):
    """A version is missing, out of order, or would be written empty."""


def check_version_text(version: str) -> str:
    v = str(version)
    if not v.isdigit() or (len(v) > 1 and v.startswith("0")):
        raise VersionError(f"version must be digits without leading zeros: {version!r}")
    return v


def latest_version_of(df: DataFrame, version_col: str = VERSION_COLUMN) -> DataFrame:
    """One row: the numerically greatest version, as its original text.

    NULL for an empty input. Only the partition column is read.
    """
    v = F.col(version_col)
    return df.agg(F.max_by(v, version_number(v)).alias(version_col))


def table_count(df: DataFrame) -> DataFrame:
    """Row count over every version, duplicates and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("count"))


@dataclass
class VersionedTable:
    """Handle on a versioned Parquet table stored at ``root``."""

    spark: SparkSession
    root: str
    schema: T.StructType = field(default_factory=lambda: PEOPLE_SCHEMA)
    catalog_name: str | None = None
    # Versions known to this handle: listed once, then kept up to date by its
    # own writes (one writer per table).
    _known: list[str] | None = field(default=None, repr=False, compare=False)

    # ----------------------------------------------------------------- reads
    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(VERSION_COLUMN, T.StringType())])

    def scan(self) -> DataFrame:
        """Every row of every version, with ``as_of_date`` as text."""
        try:
            return self.spark.read.schema(self._full_schema()).parquet(self.root)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self._full_schema())
            raise

    def versions(self) -> list[str]:
        """All versions in numeric order.

        A catalog-registered table lists its partitions from the catalog
        (metadata only); otherwise the partition column is read, which touches
        only file footers.
        """
        if self._known is None:
            if self.catalog_name:
                parts = self.spark.sql("SHOW PARTITIONS IDENTIFIER(:t)", args={"t": self.catalog_name}).collect()
                found = [r[0].split("=", 1)[1] for r in parts]
            else:
                found = [r[0] for r in self.scan().select(VERSION_COLUMN).distinct().collect()]
            self._known = sorted(found, key=int)
        return list(self._known)

    def refresh(self) -> None:
        """Forget the known versions (after another process wrote the table)."""
        self._known = None

    def latest_version(self) -> str | None:
        known = self.versions()
        return known[-1] if known else None

    def read(self, version: str | None = None) -> DataFrame:
        """Data columns of one version, the latest by default.

        The filter is a string literal on the partition column, so Spark prunes
        the scan to that version's files.
        """
        if version is None:
            version = self.latest_version()
            if version is None:
                raise VersionError(f"table at {self.root} has no versions")
        else:
            version = check_version_text(version)
            if version not in self.versions():
                raise VersionError(f"version {version} does not exist in {self.root}")
        return self.scan().where(F.col(VERSION_COLUMN) == F.lit(version)).select(*self.columns)

    def read_with_version(self, version: str) -> DataFrame:
        return self.scan().where(F.col(VERSION_COLUMN) == F.lit(version))

    # ---------------------------------------------------------------- writes
    def _conform(self, df: DataFrame) -> DataFrame:
        cols = set(df.columns)
        want = set(self.columns)
        if cols != want:
            raise ValueError(
                f"columns must match the table by name: missing {sorted(want - cols)}, extra {sorted(cols - want)}"
            )
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _write(self, df: DataFrame, version: str, mode: str) -> int:
        """Write one version's rows and return their number, counted on the way."""
        written = Observation()
        out = self._conform(df).withColumn(VERSION_COLUMN, F.lit(version))
        out = out.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = out.write.mode(mode).partitionBy(VERSION_COLUMN)
        if mode == "overwrite":
            # Replace only the partitions present in ``out`` (never the whole table).
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root)
        rows = written.get["rows"]
        if rows == 0:
            return rows
        if self._known is not None and version not in self._known:
            self._known = sorted(self._known + [version], key=int)
        if self.catalog_name:
            self.spark.catalog.recoverPartitions(self.catalog_name)
            self.spark.catalog.refreshTable(self.catalog_name)
        return rows

    def load(self, df: DataFrame, version: str) -> str:
        """Append rows to one version partition, keeping what it already holds."""
        version = check_version_text(version)
        self._write(df, version, "append")
        return version

    def overwrite(self, df: DataFrame, version: str) -> str:
        """Replace one version; every other version is left as it was.

        The input runs once. An empty replacement raises; a dynamic overwrite
        with no rows leaves the old partition as it was.
        """
        version = check_version_text(version)
        if self._write(df, version, "overwrite") == 0:
            raise VersionError(f"refusing to write an empty version {version}")
        return version

    def next_version(self, version: str | None = None, latest: str | None = None) -> str:
        """Validate (or choose) a version that is greater than the latest.

        ``latest`` may be passed when the caller has just looked it up.
        """
        if latest is None:
            latest = self.latest_version()
        if version is None:
            version = str(int(time.time() * 1000))
            if latest is not None and int(version) <= int(latest):
                version = str(int(latest) + 1)
        version = check_version_text(version)
        if latest is not None and int(version) <= int(latest):
            raise VersionError(f"version {version} is not greater than the latest version {latest}")
        return version

    def write_new_version(self, df: DataFrame, version: str) -> str:
        """Write a complete new version; earlier versions are never touched."""
        version = self.next_version(version)
        return self.overwrite(df, version)

    def count_version(self, version: str) -> int:
        return self.read_with_version(version).count()

    def audit(self, version: str, expected: int) -> int:
        """Count a written version again from its files; raise unless it holds ``expected`` rows."""
        got = self.count_version(version)
        if got != expected:
            raise AuditError(f"version {version} holds {got} rows, expected {expected}")
        return got

    # ------------------------------------------------------------ operations
    def append(self, rows: DataFrame, version: str | None = None) -> str:
        """New version = ``rows`` UNION ALL the latest version (duplicates kept)."""
        latest = self.latest_version()
        version = self.next_version(version, latest)
        added = Observation()
        new = self._conform(rows).observe(added, F.count(F.lit(1)).alias("rows"))
        if latest is not None:
            new = new.unionByName(self.read_with_version(latest).select(*self.columns))
        self.overwrite(new, version)
        self.audit(version, added.get["rows"] + (self.count_version(latest) if latest is not None else 0))
        return version

    def update(
        self,
        corrections: DataFrame,
        version: str | None = None,
        keys: Sequence[str] = ("name",),
        base_version: str | None = None,
        collapse_copies: bool = False,
    ) -> str:
        """Copy-on-write upsert of keyed corrections as a new version.

        See :func:`snapfeed.operators.changes.apply_corrections` for the
        semantics. Repeated non-NULL correction keys are rejected; with
        ``collapse_copies`` only conflicting repeats are. The written version
        must hold the base rows and the inserted ones.
        """
        from snapfeed.operators.changes import apply_corrections, assert_unique_keys

        latest = self.latest_version()
        version = self.next_version(version, latest)
        corrections = self._conform(corrections)
        assert_unique_keys(corrections.distinct() if collapse_copies else corrections, keys)
        if base_version is not None:
            base = self.read(base_version)
        elif latest is not None:
            base = self.read_with_version(latest).select(*self.columns)
        else:
            base = None
        if base is None:
            return self.overwrite(corrections, version)
        inserted = Observation()
        self.overwrite(apply_corrections(base, corrections, keys, collapse_copies=collapse_copies, inserted=inserted), version)
        self.audit(version, base.count() + inserted.get["rows"])
        return version

    def rollback(self, source_version: str, version: str | None = None) -> str:
        """Write a copy of an earlier version as the new latest version."""
        version = self.next_version(version)
        return self.overwrite(self.read(source_version), version)

    def dedup(self, version: str | None = None) -> str:
        """New version = the latest with exact duplicate rows removed."""
        latest = self.latest_version()
        version = self.next_version(version, latest)
        if latest is None:
            raise VersionError(f"table at {self.root} has no versions")
        return self.overwrite(self.read_with_version(latest).select(*self.columns).distinct(), version)

    def compact(self, version: str, files: int) -> str:
        """Rewrite one version as ``files`` files; its rows do not change.

        The version is first copied to a checkpoint, so the overwrite never
        reads the files it replaces; rows are spread round-robin over the
        requested number of files. Other versions keep their files.
        """
        from snapfeed.session import materialize

        if version not in self.versions():
            raise VersionError(f"version {version} does not exist in {self.root}")
        rows = materialize(self.read_with_version(version).select(*self.columns))
        return self.overwrite(rows.repartition(files), version)

    def version_files(self, version: str) -> int:
        """Number of data files holding one version (read with partition pruning)."""
        return self.read_with_version(version).select(F.col("_metadata.file_path")).distinct().count()

    def as_of(self, moment_ms: int) -> DataFrame:
        """Rows of the newest version not later than ``moment_ms`` (none if none)."""
        scan = self.scan()
        return rows_as_of(scan, moment_ms)


def rows_as_of(df: DataFrame, moment_ms: int, version_col: str = VERSION_COLUMN) -> DataFrame:
    """Rows of the version with the greatest number <= ``moment_ms``.

    The chosen version is resolved once on the driver (one scalar), then used
    as a literal so the scan is pruned to that version.
    """
    v = F.col(version_col)
    chosen = (
        df.select(v).distinct().where(version_number(v) <= F.lit(moment_ms).cast("decimal(38,0)"))
        .agg(F.max_by(v, version_number(v)))
        .first()[0]
    )
    if chosen is None:
        return df.where(F.lit(False))
    return df.where(v == F.lit(chosen))
