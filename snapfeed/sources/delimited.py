"""Headerless, unquoted delimited text: reading, parsing and writing.

Raw extracts are comma-delimited text files with no header and no quoting.
They are read with Spark's line-splittable text source and parsed with
column expressions (``split`` on a literal delimiter, strict number
patterns), so a malformed value becomes NULL instead of failing the job and
the text is kept exactly as delivered (case, spaces, accents).

Parsing rules for a people line ``name,age,gender,address,phone_num``:

* one final carriage return is removed; empty lines give no row;
* the line is split on every comma; fields beyond the fifth are ignored and
  missing fields are NULL;
* an empty field or ``\\N`` is NULL;
* age and phone_num are NULL unless an optional minus sign followed by ASCII
  digits that fit the type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.functions.text import (
    INTEGER_PATTERN,
    NULL_TOKEN,
    field,
    null_if_empty_or_token,
    parse_integer,
    split_literal,
    strip_cr,
)

def normalized_path(c) -> F.Column:
    """A file URI as a plain decoded path, so listings and scans agree.

    Scans report ``file:///a/b%20c.txt`` while other sources report
    ``file:/a/b c.txt``; both become ``/a/b c.txt`` (for object stores the
    bucket stays as the first path segment).
    """
    return F.regexp_replace(F.url_decode(c), r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` with its size, zero-byte files included.

    The names come from Spark's file index (the listing every scan plans
    with); sizes come from the ``binaryFile`` source reading only its
    ``path`` and ``length`` columns, which skips empty files - those get 0.
    """
    names = spark.read.text(path).inputFiles()
    listed = spark.createDataFrame([(n,) for n in names], "uri string").select(
        normalized_path(F.col("uri")).alias("file_name")
    )
    sizes = spark.read.format("binaryFile").load(path).select(
        normalized_path(F.col("path")).alias("file_name"), F.col("length").alias("byte_size")
    )
    return listed.join(sizes, "file_name", "left").select(
        "file_name", F.coalesce("byte_size", F.lit(0)).cast("bigint").alias("byte_size")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` with the file they came from."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, without a CRLF's CR, numbered from 1 per file.

    Output: ``file_name, line_no, line`` - the lines table the feed operators
    take. Files stay splittable: each input split is numbered on its own (a
    window bounded by the split size, never a whole file), and each split's
    first line number is the count of lines in the file's earlier splits,
    from a small per-split aggregate. A text split owns exactly the lines that
    start inside it, so the numbering is exact for any split size.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path, lineSep="\n").select(
        normalized_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        strip_cr("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("pos")
    numbered = raw.select("file_name", "block", F.row_number().over(in_block).alias("i"), "line")
    per_block = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    from snapfeed.session import bounded_broadcast

    offsets, _ = bounded_broadcast(offsets)
    return numbered.join(offsets, ["file_name", "block"]).select(
        "file_name", (F.col("offset") + F.col("i")).cast("bigint").alias("line_no"), "line"
    )


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a ``line`` column into the typed columns of ``schema`` by position.

    String fields keep their text; int and bigint fields use the strict
    integer rule. Empty lines (after removing a final CR) are dropped.
    ``keep`` names input columns to carry along.
    """
    text = strip_cr("line")
    staged = lines.select(*keep, text.alias("__line")).where(F.col("__line") != "")
    # As a generated column the fields are split once for each line; filters on parsed columns would split them again and again.
    parts = F.explode(F.array(split_literal(F.col("__line"), sep)))
    staged = staged.select(*keep, parts.alias("__f"))
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        raw = null_if_empty_or_token(field("__f", i))
        if isinstance(f.dataType, T.IntegerType):
            cols.append(parse_integer(raw, "int").alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            cols.append(parse_integer(raw, "bigint").alias(f.name))
        else:
            cols.append(raw.cast(f.dataType).alias(f.name))
    return staged.select(*cols, *keep)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a directory of headerless delimited files as a typed table."""
    return parse_delimited(read_text_lines(spark, path), schema, sep)


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and full text.

    A whole file is one value by definition, so this is meant for bounded
    files (a file cannot be split across tasks in this form).
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def reject_reasons(lines: DataFrame, sep: str = ",", n_fields: int = 5) -> DataFrame:
    """Lines that do not fit the five-field people layout, with the first reason.

    Reasons in order: 'field count' (not exactly ``n_fields`` fields), 'bad
    age' (field 2 neither empty, ``\\N`` nor an int), 'bad phone' (field 5
    likewise for bigint). Blank lines are skipped; repeated lines are reported
    each time.
    """
    text = strip_cr("line")
    parts = split_literal(text, sep)

    def bad(n: int, type_name: str):
        v = field(parts, n)
        ok = (v == "") | (v == NULL_TOKEN) | (v.rlike(INTEGER_PATTERN) & v.try_cast(type_name).isNotNull())
        return ~ok

    reason = (
        F.when(F.size(parts) != n_fields, F.lit("field count"))
        .when(bad(2, "int"), F.lit("bad age"))
        .when(bad(5, "bigint"), F.lit("bad phone"))
    )
    return (
        lines.where(text != "")
        .select("file_name", "line_no", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def to_delimited_line(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``line`` per row: values joined with ``sep``, NULL written as ``\\N``.

    Numbers are written in plain decimal. There is no quoting, so a value
    holding the delimiter or a line break cannot be written faithfully; see
    :func:`sink_delimited`.
    """
    vals = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in df.columns]
    return df.select(F.concat_ws(sep, *vals).alias("line"))


def unsafe_values(df: DataFrame, sep: str) -> DataFrame:
    """Rows holding the delimiter or a line break in some value."""
    cond = None
    for c in df.columns:
        s = F.col(c).cast("string")
        bad = s.contains(sep) | s.contains("\n") | s.contains("\r")
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def sink_delimited(df: DataFrame, path: str, sep: str = ",", files: int | None = None) -> None:
    """Write rows as headerless, unquoted delimited text files.

    Raises ``ValueError`` before writing anything if a value holds the
    delimiter or a line break. ``files`` fixes the number of output files
    (a round-robin repartition); by default each input partition writes one.
    """
    if not unsafe_values(df, sep).isEmpty():
        raise ValueError("a value holds the delimiter or a line break; unquoted output would be ambiguous")
    out = to_delimited_line(df, sep)
    if files is not None:
        out = out.repartition(files)
    out.write.mode("errorifexists").text(path)
