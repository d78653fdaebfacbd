"""Jobs that write the versioned people table.

Every job leaves earlier versions untouched: it writes one new version
partition (or, for an explicit overwrite, replaces exactly one), then audits
the written rows by reading the new partition back.
"""

from __future__ import annotations

import logging

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.text import field, parse_integer, present_or_null
from snapfeed.operators import checks
from snapfeed.operators.change_sets import ADDITION, CORRECTION, derive_changes, newest_per_name
from snapfeed.operators.changes import apply_corrections
from snapfeed.operators.feeds import body_lines, clean_lines
from snapfeed.operators.snapshots import PEOPLE_SCHEMA, VERSION_COLUMN, VersionedTable, VersionError
from snapfeed.operators.specs import parsed_specs
from snapfeed.session import materialize
from snapfeed.sources.catalog import append_query_result, external_table
from snapfeed.sources.delimited import parse_delimited, read_text_lines, sink_delimited
from snapfeed.sources.parquet import complete_rows, incomplete_rows, sink_parquet_required

DATA_COLUMNS = [f.name for f in PEOPLE_SCHEMA.fields]

_log = logging.getLogger(__name__)

# The three leading fields of a people line.
PEOPLE_HEAD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)


def register_versioned(table: VersionedTable, name: str) -> DataFrame:
    """Register (or re-register) the versioned table and its partitions in the catalog."""
    full = T.StructType(list(table.schema.fields) + [T.StructField(VERSION_COLUMN, T.StringType())])
    df = external_table(table.spark, name, table.root, full, "parquet", [VERSION_COLUMN])
    table.catalog_name = name
    return df


# ------------------------------------------------------------ initial loads
def initial_load(
    spark: SparkSession,
    raw_path: str,
    table: VersionedTable,
    version: str,
    raw_table: str,
    versioned_table: str,
    raw_partition_by: Sequence[str] = (),
) -> DataFrame:
    """Load raw comma-delimited people files as the first version of a new table.

    The raw files get an external text table (partitioned as on disk), each
    non-blank line becomes one typed row of version ``version``, the
    versioned table and its partitions are registered in the catalog, and the
    raw and versioned row counts must agree.
    """
    raw_schema = T.StructType(
        [T.StructField("value", T.StringType())] + [T.StructField(c, T.StringType()) for c in raw_partition_by]
    )
    raw = external_table(spark, raw_table, raw_path, raw_schema, "text", raw_partition_by, {"lineSep": "\n"})
    parsed = parse_delimited(raw.select(F.col("value").alias("line")), PEOPLE_SCHEMA)
    table.write_new_version(parsed, version)
    register_versioned(table, versioned_table)
    expected = parsed.count()
    table.audit(version, expected)
    return spark.table(versioned_table).where(F.col(VERSION_COLUMN) == F.lit(version))


def ingest_leading_fields(spark: SparkSession, raw_path: str, table: VersionedTable, version: str) -> DataFrame:
    """Load the first three fields of every raw line as one new version (one write)."""
    parsed = parse_delimited(read_text_lines(spark, raw_path), table.schema)
    table.write_new_version(parsed, version)
    table.audit(version, parsed.count())
    return table.read_with_version(version)


def load_batches(table: VersionedTable, staged: DataFrame, version: str, batch_col: str = "batch_version") -> DataFrame:
    """Load each staged batch in turn into one fixed version, appending to it."""
    batches = sorted((r[0] for r in staged.select(batch_col).distinct().collect()), key=int)
    for b in batches:
        table.load(staged.where(F.col(batch_col) == F.lit(b)).select(*table.columns), version)
    return table.read_with_version(version)


# ------------------------------------------------------------ change sets
def append_version(table: VersionedTable, rows: DataFrame, version: str) -> DataFrame:
    """Latest version plus ``rows`` (duplicates kept) as new version ``version``."""
    table.append(rows.select(*table.columns), version)
    return table.read_with_version(version)


def update_version(
    table: VersionedTable, corrections: DataFrame, version: str, collapse_copies: bool = False
) -> DataFrame:
    """Latest version with keyed corrections applied, as new version ``version``.

    Any repeated correction name fails the job; with ``collapse_copies`` only
    conflicting repeats do, and exact copies patch a row once.
    """
    table.update(corrections.select(*table.columns), version, collapse_copies=collapse_copies)
    return table.read_with_version(version)


def batch_rows(staged: DataFrame, batch: str, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    return staged.where(F.col("batch_version") == F.lit(batch)).select(*columns)


def change_run(
    table: VersionedTable, additions: DataFrame, corrections: DataFrame, add_version: str, fix_version: str
) -> DataFrame:
    """Append one addition batch, then apply one correction batch on top."""
    append_version(table, batch_rows(additions, add_version), add_version)
    update_version(table, batch_rows(corrections, fix_version), fix_version, collapse_copies=True)
    v = F.col(VERSION_COLUMN)
    return table.scan().where(v.isin(add_version, fix_version))


def stage_changes(lines: DataFrame, current: DataFrame, additions_table: str, corrections_table: str, batch_version: str) -> DataFrame:
    """Stage what a raw people extract changes against the latest version ``current``.

    Of the extract's lines with the same name the last one of the greatest file name
    counts; lines without a name or with the placeholder name are left out. Additions
    become batch ``batch_version`` of one catalog table and corrections the next batch
    of another, so :func:`replay_batches` applies them in this order. A batch that is
    staged already stays as it is, so a stopped run can be repeated. Returns the staged
    changes with their ``kind``.
    """
    spark = lines.sparkSession
    parsed = parse_delimited(lines, PEOPLE_SCHEMA, keep=["file_name", "line_no"]).where("name <> 'UNASSIGNED'")
    changes = materialize(derive_changes(newest_per_name(parsed, DATA_COLUMNS, ["file_name", "line_no"]), current))
    staged = []
    for kind, table, batch in (
        (ADDITION, additions_table, batch_version), (CORRECTION, corrections_table, str(int(batch_version) + 1))
    ):
        in_batch = F.col("batch_version") == F.lit(batch)
        if not spark.catalog.tableExists(table) or spark.table(table).where(in_batch).isEmpty():
            rows = changes.where(F.col("kind") == kind).select(F.lit(batch).alias("batch_version"), *DATA_COLUMNS)
            rows.write.mode("append").saveAsTable(table)
        staged.append(spark.table(table).where(in_batch).select(F.lit(kind).alias("kind"), *DATA_COLUMNS))
    return staged[0].unionByName(staged[1])


@dataclass(frozen=True)
class Batch:
    version: str
    kind: str  # "add" or "fix"


def pending_batches(table: VersionedTable, additions: DataFrame, corrections: DataFrame) -> list[Batch]:
    """Staged batches not yet written, in numeric version order.

    Batch versions are few (one per delivery), so the list is collected.
    """
    adds = [Batch(r[0], "add") for r in additions.select("batch_version").distinct().collect()]
    fixes = [Batch(r[0], "fix") for r in corrections.select("batch_version").distinct().collect()]
    latest = table.latest_version()
    todo = [b for b in adds + fixes if latest is None or int(b.version) > int(latest)]
    return sorted(todo, key=lambda b: int(b.version))


def replay_batches(table: VersionedTable, additions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply every staged batch in version order, each writing the next version.

    Re-running after a stop resumes at the first batch whose version is not
    written yet. Returns the rows of the final version.
    """
    for b in pending_batches(table, additions, corrections):
        if b.kind == "add":
            append_version(table, batch_rows(additions, b.version), b.version)
        else:
            update_version(table, batch_rows(corrections, b.version), b.version, collapse_copies=True)
    return table.read_with_version(table.latest_version())


# ------------------------------------------------------- version maintenance
def overwrite_version(table: VersionedTable, rows: DataFrame, version: str) -> DataFrame:
    """Replace one version's rows; all other versions keep their files."""
    table.overwrite(rows.select(*table.columns), version)
    return table.scan()


def rollback_version(table: VersionedTable, source: str, version: str) -> DataFrame:
    """Copy version ``source`` as new latest version ``version``."""
    if source not in table.versions():
        raise VersionError(f"version {source} does not exist")
    table.rollback(source, version)
    return table.read_with_version(version)


def dedup_version(table: VersionedTable, version: str) -> DataFrame:
    """New version equal to the latest with exact duplicate rows removed."""
    table.dedup(version)
    return table.read_with_version(version)


def retain_versions(spark: SparkSession, table_name: str, keep: int) -> DataFrame:
    """Keep the ``keep`` newest versions of a managed catalog table; drop the rest.

    Dropping a partition of a managed table removes its files through the
    catalog. Returns the kept versions with their row counts.
    """
    t = spark.table(table_name)
    versions = sorted((r[0] for r in t.select(VERSION_COLUMN).distinct().collect()), key=int)
    for v in versions[: max(len(versions) - keep, 0)]:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS PARTITION ({VERSION_COLUMN} = :v)",
            args={"t": table_name, "v": v},
        )
    spark.catalog.refreshTable(table_name)
    return (
        spark.table(table_name)
        .groupBy(VERSION_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


# ---------------------------------------------------------------- exports
def export_required(df: DataFrame, path: str, schema: T.StructType) -> tuple[DataFrame, int]:
    """Write complete rows as Snappy Parquet with required fields.

    Returns the written file read back and the number of rows left out
    because a field was NULL.
    """
    cols = [f.name for f in schema.fields]
    left_out = incomplete_rows(df, cols).count()
    sink_parquet_required(complete_rows(df, cols), path, schema, "snappy")
    _log.info("required export to %s left out %d rows with a NULL in %s", path, left_out, ", ".join(cols))
    return df.sparkSession.read.parquet(path), left_out


def export_delimited(df: DataFrame, path: str, sep: str = "\t", files: int = 8) -> DataFrame:
    """Write rows as headerless, unquoted delimited files; return the lines read back."""
    sink_delimited(df, path, sep, files)
    return df.sparkSession.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def csv_to_required(spark: SparkSession, raw_path: str, out_path: str, quarantine_table: str) -> DataFrame:
    """Parse raw people files; write complete rows as required-field Parquet.

    Rows with any NULL field go to the ``quarantine_table`` catalog table.
    """
    parsed = parse_delimited(read_text_lines(spark, raw_path), PEOPLE_SCHEMA)
    incomplete_rows(parsed, DATA_COLUMNS).write.mode("append").saveAsTable(quarantine_table)
    sink_parquet_required(complete_rows(parsed, DATA_COLUMNS), out_path, PEOPLE_SCHEMA, "snappy")
    return spark.read.parquet(out_path)


def count_audit(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Append the configured row count of each named source to ``target``.

    Sources are registered as temporary views under their names and bound
    into the query as identifiers.
    """
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
        append_query_result(spark, name, target)
    return spark.table(target)


# ------------------------------------------------------- feed-driven loads
def full_record() -> list[Column]:
    """The person in the ``fields`` of a people_full line."""
    value = lambda n: present_or_null(field("fields", n))
    return [
        value(2).alias("name"),
        parse_integer(value(3), "int").alias("age"),
        value(4).alias("gender"),
        value(5).alias("address"),
        parse_integer(value(6), "bigint").alias("phone_num"),
    ]


def delta_record() -> list[Column]:
    """The person in the ``fields`` of a people_delta line, which has no age and no gender."""
    phone = present_or_null(field("fields", 4))
    return [
        present_or_null(field("fields", 2)).alias("name"),
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"),
        present_or_null(field("fields", 3)).alias("address"),
        F.when(phone.rlike(r"^[0-9]+$"), phone.try_cast("bigint")).alias("phone_num"),
    ]


def newest_deltas(records: DataFrame) -> DataFrame:
    """One correction for each name, from the latest header date, file name and line; all records without a name.

    ``records`` has the people columns, header_date, file_name and line_no.
    """
    named = newest_per_name(records, DATA_COLUMNS, ["header_date", "file_name", "line_no"])
    return named.unionByName(records.where("name is null").select(*DATA_COLUMNS))


def gated_feed_load(
    table: VersionedTable,
    specs: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    version: str,
    feed: str = "people_full",
    held_table: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load people records only from files that pass every integrity rule.

    Returns (rows of the new version, held-back files with their failed
    rules). The new version is the latest version plus the records. With
    ``held_table`` the held-back files are also appended to that catalog table.
    """
    report = checks.integrity_report(specs, files, lines, "trailer", feed_filter=F.col("feed_name") == feed)
    held = checks.failed_files(report)
    if held_table:
        held.write.mode("append").saveAsTable(held_table)
        held = table.spark.table(held_table)
    passing = report.groupBy("file_name").agg(F.min(F.col("passed").cast("int")).alias("ok")).where("ok = 1")
    parsed = parsed_specs(specs).where(F.col("feed_name") == feed)
    cleaned = clean_lines(lines)
    info = checks.feed_file_info(parsed, files, cleaned).join(passing.select("file_name"), "file_name")
    append_version(table, body_lines(cleaned, info).select(*full_record()), version)
    return table.read_with_version(version), held


def feed_upsert(table: VersionedTable, lines: DataFrame, version: str, feed_dir: str = "people_delta") -> DataFrame:
    """Apply people_delta records as keyed corrections, writing a new version.

    Per name the record of the latest header date (then greatest file name,
    then greatest line number) wins; records with a NULL name are all kept.
    Corrections carry address and phone only, so age and gender are kept.
    """
    from snapfeed.functions.text import parse_date8
    from snapfeed.operators.feeds import file_texts

    cleaned = clean_lines(lines).where(F.col("file_name").contains(f"/{feed_dir}/"))
    stats = file_texts(cleaned).select(
        "file_name", "first_no", "last_no", parse_date8(F.substring("first_line", 3, 8)).alias("header_date")
    )
    info = stats.select(
        "file_name",
        "first_no",
        "last_no",
        "header_date",
        F.lit(True).alias("has_header"),
        F.lit(True).alias("has_trailer"),
        F.lit("|").alias("delimiter"),
    )
    body = body_lines(cleaned, info, skip_blank=True)
    corrections = newest_deltas(body.select(*delta_record(), "header_date", "file_name", "line_no"))
    version = table.next_version(version)
    result = apply_corrections(table.read(), corrections, ["name"])
    table.overwrite(result, version)
    return table.read_with_version(version)
