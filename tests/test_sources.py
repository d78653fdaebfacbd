"""Delimited text in and out, required-field Parquet, catalog tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from snapfeed.operators.snapshots import PEOPLE_SCHEMA
from snapfeed.sources import delimited
from snapfeed.sources.catalog import external_table
from snapfeed.sources.parquet import sink_parquet_required


def test_scan_delimited_parses_dirty_lines(spark, scratch_dir):
    # Extract lines made up for the test: padded and decimal ages, extra and missing fields, CRLF.
    path = os.path.join(scratch_dir, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("Ann,41,f,1 Main St,5551234\r\n Bo , 41,M,\\N,555-1234\n\nCy,41.0,,x,1,extra\nDee,twenty\n")
    got = sorted(tuple(r) for r in delimited.scan_delimited(spark, path, PEOPLE_SCHEMA).collect())
    assert got == sorted([
        ("Ann", 41, "f", "1 Main St", 5551234),
        (" Bo ", None, "M", None, None),
        ("Cy", None, None, "x", 1),
        ("Dee", None, None, None, None),
    ])


def test_sink_delimited_round_trip_and_rejects_delimiters(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1, None), ("b", None, 2)], "s string, i int, l long")
    out = os.path.join(scratch_dir, "out")
    delimited.sink_delimited(df, out, "\t", files=2)
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert lines == ["a\t1\t\\N", "b\t\\N\t2"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 2
    bad = spark.createDataFrame([("a\tb", 1, 1)], "s string, i int, l long")
    with pytest.raises(ValueError):
        delimited.sink_delimited(bad, os.path.join(scratch_dir, "bad"), "\t")
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))


def test_required_parquet_footer(spark, scratch_dir):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("i", T.IntegerType()),
                           T.StructField("d", T.DoubleType())])
    df = spark.createDataFrame([("test", 1, -1.0)], schema)
    out = os.path.join(scratch_dir, "req")
    sink_parquet_required(df, out, schema)
    parts = [pq.ParquetFile(os.path.join(out, f)) for f in os.listdir(out) if f.endswith(".parquet")]
    meta = [p for p in parts if p.metadata.num_row_groups > 0][0]
    assert all(not f.nullable for p in parts for f in p.schema_arrow)
    assert meta.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_external_table_keeps_files_and_sees_partitions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "people")
    schema = T.StructType(list(PEOPLE_SCHEMA.fields) + [T.StructField("as_of_date", T.StringType())])
    spark.createDataFrame([("a", 1, "f", "x", 1, "1")], schema).write.partitionBy("as_of_date").parquet(root)
    name = "snapfeed_test_db.people"
    assert external_table(spark, name, root, schema, "parquet", ["as_of_date"]).count() == 1
    spark.createDataFrame([("b", 2, "m", "y", 2, "2")], schema).write.mode("append").partitionBy("as_of_date").parquet(root)
    df = external_table(spark, name, root, schema, "parquet", ["as_of_date"])
    assert sorted(r.as_of_date for r in df.collect()) == ["1", "2"]


def test_read_lines_numbers_exactly_with_tiny_splits(spark, scratch_dir):
    from snapfeed.sources.delimited import read_lines

    path = os.path.join(scratch_dir, "feed")
    os.makedirs(path)
    want = {}
    for k, (n, crlf) in enumerate([(500, False), (37, True), (1, False)]):
        lines = [f"{k},{i}," + "x" * (i % 17) for i in range(1, n + 1)]
        name = os.path.join(path, f"f{k}.txt")
        with open(name, "w", newline="") as fh:
            fh.write(("\r\n" if crlf else "\n").join(lines) + "\n")
        want.update({(f"f{k}.txt", i + 1): line for i, line in enumerate(lines)})
    open(os.path.join(path, "empty.txt"), "w").close()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = read_lines(spark, path)
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want


def test_carriage_return_inside_a_line_does_not_split_it(spark, scratch_dir):
    from snapfeed.functions.text import parse_integer
    from snapfeed.sources.delimited import read_lines, read_text_lines

    path = os.path.join(scratch_dir, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "wb") as fh:
        fh.write(b"1,a\rb\n2,c\r\n")
    assert sorted(r.line for r in read_text_lines(spark, path).collect()) == ["1,a\rb", "2,c\r"]
    assert {r.line_no: r.line for r in read_lines(spark, path).collect()} == {1: "1,a\rb", 2: "2,c"}
    numbers = spark.createDataFrame([("41",), ("41\r",), ("41\n",)], "v string")
    assert [r[0] for r in numbers.select(parse_integer("v")).collect()] == [41, None, None]


def test_tables_are_read_anew_each_time(spark, scratch_dir):
    from snapfeed.plans.tables import read_table

    path = os.path.join(scratch_dir, "feed_lines.parquet")
    spark.createDataFrame([("f", 1, "x")], "file_name string, line_no long, line string").write.parquet(path)
    assert read_table(spark, scratch_dir, "feed_lines").count() == 1
    spark.createDataFrame([("f", 2, "y")], "file_name string, line_no long, line string").toPandas().to_parquet(
        os.path.join(path, "part-later.parquet")
    )
    assert read_table(spark, scratch_dir, "feed_lines").count() == 2


def test_listing_and_lines_agree_on_names_and_keep_empty_files(spark, scratch_dir):
    from snapfeed.operators.feeds import line_counts, trailers
    from snapfeed.sources.delimited import list_files, read_lines

    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    with open(os.path.join(path, "with space.txt"), "w") as fh:
        fh.write("H,20240131\n1,5\nT,1\n")
    open(os.path.join(path, "zero.txt"), "w").close()
    files = list_files(spark, path)
    lines = read_lines(spark, path)
    sizes = {r.file_name.rsplit("/", 1)[1]: r.byte_size for r in files.collect()}
    assert sizes == {"with space.txt": 19, "zero.txt": 0}
    counts = {r.file_name.rsplit("/", 1)[1]: r.n_lines for r in line_counts(files, lines).collect()}
    assert counts == {"with space.txt": 3, "zero.txt": 0}
    last = {r.file_name.rsplit("/", 1)[1]: r.trailer for r in trailers(files, lines).collect()}
    assert last == {"with space.txt": "T,1", "zero.txt": None}
