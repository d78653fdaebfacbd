"""Results that once went wrong, on small rows with the expected values written out."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from snapfeed.operators import checks
from snapfeed.operators.changes import apply_corrections
from snapfeed.operators.feeds import file_stats
from snapfeed.operators.snapshots import PEOPLE_SCHEMA, AuditError, VersionedTable, VersionError
from snapfeed.plans import people_jobs as jobs

BATCH = "name string, age int, gender string, address string, phone_num long, batch_version string"


def spec(location: str, **more) -> str:
    base = {
        "feedType": "Delimited", "feedFormat": "Text", "feedLocation": location, "hasHeader": "Y", "hasTrailer": "Y",
        "headerDateStartIndex": 2, "delimiter": ",",
        "trailerCheckConfig": [{"checkType": "Count", "columnNumber": 1, "metricValue": 0}, {"checkType": "sum", "columnNumber": 2, "metricValue": 0}],
        "columnCheckConfig": [{"checkType": "DUP", "columnNumber": 1}, {"checkType": "NOT NULL", "columnNumber": 2}],
    }
    return json.dumps(base | more)


def report(spark, specs: list[str], lines: list[str]) -> dict:
    specs = spark.createDataFrame([(i, f"s{i}", x) for i, x in enumerate(specs)], "spec_id long, feed_name string, spec_json string")
    files = spark.createDataFrame([("/landing/a/1.txt",)], "file_name string")
    held = spark.createDataFrame(
        [("/landing/a/1.txt", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string"
    )
    rows = checks.integrity_report(specs, files, held, "trailer").collect()
    return {(r.feed_name, r.check_type): (float(r.actual), r.n_invalid, r.passed) for r in rows}


def test_overlapping_specs_do_not_double_the_figures(spark):
    got = report(spark, [spec("/landing/a"), spec("/landing/")], ["H,20240131", "1,5", "2,", "T,2,5"])
    for feed in ("s0", "s1"):
        assert got[feed, "DUP"] == (0, 0, True)
        assert got[feed, "NOT NULL"] == (1, 0, False)
        assert got[feed, "COUNT"] == (2, 0, True)
        assert got[feed, "SUM"] == (5, 0, True)


def test_number_too_long_to_sum_fails_the_sum(spark):
    got = report(spark, [spec("/landing/a")], ["H,20240131", "1,5", "2," + "9" * 35, "T,2,5"])
    assert got["s0", "SUM"] == (5, 1, False)


def test_file_facts_neither_sort_lines_nor_read_them(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([("f", 1, "x")], "file_name string, line_no long, line string").write.parquet(path)
    plan = file_stats(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint>" in plan


def test_every_copy_of_an_unmatched_correction_is_inserted(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "people"), PEOPLE_SCHEMA)
    base = spark.createDataFrame([("Ann", 30, "F", "Elm 1", 1)], PEOPLE_SCHEMA)
    table.write_new_version(base, "100")
    adds = spark.createDataFrame([("Bo", 1, None, None, None, "200")], BATCH)
    nameless = (None, 5, None, "Oak 2", None, "300")
    fixes = spark.createDataFrame([nameless, nameless, ("Ann", 31, None, None, None, "300"), ("Ann", 31, None, None, None, "300")], BATCH)
    want = sorted([("Ann", 31, "F", "Elm 1", 1), ("Bo", 1, None, None, None), nameless[:5], nameless[:5]], key=str)
    rows = jobs.replay_batches(table, adds, fixes).select(*jobs.DATA_COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == want


def test_written_versions_are_counted_again(spark, scratch_dir, monkeypatch):
    table = VersionedTable(spark, os.path.join(scratch_dir, "people"), PEOPLE_SCHEMA)
    rows = spark.createDataFrame([("Ann", 30, "F", "Elm 1", 1)], PEOPLE_SCHEMA)
    table.write_new_version(rows, "100")
    with pytest.raises(VersionError):
        table.overwrite(rows.where("age > 99"), "100")
    assert table.read("100").count() == 1
    write = VersionedTable.overwrite
    monkeypatch.setattr(VersionedTable, "overwrite", lambda self, df, version: write(self, df.limit(1), version))
    for name, change in (("Bo", table.append), ("Cy", table.update)):
        with pytest.raises(AuditError):
            change(rows.selectExpr(f"'{name}' AS name", "age", "gender", "address", "phone_num"))


def test_housemates_with_different_names_stay_apart(spark):
    from snapfeed.operators.linkage import link_records

    home = ("5551234567", "12 Elm Street")
    people = [("s", "1", "Anna Lind", *home), ("s", "2", "Bo Ek", *home), ("f", "3", "Ana Lind", *home)]
    df = spark.createDataFrame(people, "source string, record_ref string, name string, phone string, address string")
    assert {r.record_ref: r.entity for r in link_records(df).collect()} == {"1": "1", "2": "2", "3": "1"}


def test_fields_that_short_lines_lack_are_missing(spark, scratch_dir):
    from snapfeed.plans.feed_reports import feed_field_profile

    lines = ["H,20240131", "5551234,Ann,1", "5551235,Bo", "5551236,,3"]
    spark.createDataFrame(
        [("/landing/phone_book/1.txt", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no long, line string"
    ).write.parquet(os.path.join(scratch_dir, "feed_lines.parquet"))
    got = {r.column_number: (r.present, r.missing) for r in feed_field_profile(spark, scratch_dir).collect()}
    assert got == {1: (3, 0), 2: (3, 1), 3: (2, 1)}


def stored_bytes(spark, job) -> int:
    """How much a job adds to the session's checkpoints and work folders."""
    from snapfeed.session import ensure_checkpoint_dir, shared_root

    ensure_checkpoint_dir(spark)
    root = shared_root(spark).removeprefix("file:")
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:").startswith(root)
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)
    before = size()
    job()
    return size() - before


def record_pairs(spark):
    """2,000 records, every two of them one person, with long addresses made up for this test."""
    address = F.concat(*[F.sha2(F.concat(F.col("person").cast("string"), F.lit(str(i))), 256) for i in range(20)])
    letters = F.translate(F.col("person").cast("string"), "0123456789", "abcdefghij")
    return spark.range(2000).withColumn("person", F.floor(F.col("id") / 2)).select(
        F.lit("a").alias("source"), F.format_string("%05d", "id").alias("record_ref"), F.concat(F.lit("Mary "), letters).alias("name"),
        (5550000000 + F.col("id")).cast("string").alias("phone"), address.alias("address"), F.lit(1).alias("copies"),
    )


def test_master_records_are_found_without_storing_the_texts(spark):
    from snapfeed.operators.linkage import link_records, master_records

    got = []
    assert stored_bytes(spark, lambda: got.extend(master_records(link_records(record_pairs(spark))).collect())) < 2000 * 1280 / 2
    assert {(int(r.person), r.phone_num, r.records) for r in got} == {(n, 5550000000 + n, 2) for n in range(0, 2000, 2)}


def test_linked_records_are_not_stored_with_their_texts(spark):
    from snapfeed.operators.linkage import link_records

    got = []
    assert stored_bytes(spark, lambda: got.extend(link_records(record_pairs(spark)).collect())) < 2000 * 1280 / 2
    assert {(int(r.record_ref) // 2 * 2, int(r.entity), r.entity_records) for r in got} == {(n, n, 2) for n in range(0, 2000, 2)}


def test_linking_stores_little_more_than_its_keys(spark):
    from snapfeed.operators.linkage import link_records

    # Records made up for this test: each person has 4, every one with another phone number or address.
    n, person = F.col("id") % 4, F.floor(F.col("id") / 4)
    records = spark.range(8000).select(
        F.lit("a").alias("source"), F.format_string("%05d", "id").alias("record_ref"), F.concat(F.lit("Mary "), F.translate(person.cast("string"), "0123456789", "abcdefghij")).alias("name"),
        (5550000000 + 2 * person + F.floor(n / 2)).cast("string").alias("phone"), F.concat((3 * person + F.floor((n + 1) / 2)).cast("string"), F.lit(" Elm Street")).alias("address"),
    )
    got = []
    size = stored_bytes(spark, lambda: got.extend(link_records(records).select("record_ref", "entity", "entity_records").collect()))
    assert {(int(r.record_ref), int(r.entity), r.entity_records) for r in got} == {(i, i // 4 * 4, 4) for i in range(8000)}
    assert size < 8000 * 160, size


def test_linked_groups_are_the_connected_components(spark):
    from snapfeed.operators.people import connected_components, linked_groups

    pairs = [(i, f"chain {i // 2 * 2}") for i in range(1, 40)] + [(i, f"chain {(i + 1) // 2 * 2}") for i in range(1, 40)]
    pairs += [(100 + i * 37 % 60, f"r{i * i % 53}") for i in range(90)] + [(200, "alone"), (201, "twice"), (201, "twice")]
    edges = spark.createDataFrame(pairs, "node long, key string")
    wanted = {}
    for r in connected_components(edges).collect():
        wanted.setdefault(r.label, set()).add(r.node)
    wanted = {(node, label) for label, own in wanted.items() if len(own) > 1 for node in own}
    assert {(39, 1), (100, 100)} <= wanted
    for contractions in (1, 3, 50):
        assert {tuple(r) for r in linked_groups(edges, contractions).collect()} == wanted


def test_composite_keys_store_no_lines(spark):
    from snapfeed.operators.composite_keys import composite_keys

    # Made-up records: the first two columns together identify one, no column alone does.
    text = F.sha2(F.floor(F.col("id") / 2).cast("string"), 256)
    body = spark.range(4000).select(F.lit("f").alias("feed_name"), F.lit("f/1").alias("file_name"), F.array((F.col("id") % 2).cast("string"), text, text).alias("fields"))
    got = []
    assert stored_bytes(spark, lambda: got.extend(composite_keys(body).collect())) < 4000 * 64 / 2
    assert sorted(r.key_columns for r in got) == [[1, 2], [1, 3]]


def test_lines_are_split_once_however_many_columns_are_filtered(spark):
    from snapfeed.sources.delimited import parse_delimited
    from snapfeed.sources.parquet import complete_rows

    lines = spark.range(1).select(F.concat(F.col("id").cast("string"), F.lit(",1,m,street,2")).alias("line"))
    rows = complete_rows(parse_delimited(lines, PEOPLE_SCHEMA), PEOPLE_SCHEMA.names)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(r) for r in rows.collect()] == [("0", 1, "m", "street", 2)]


def test_similar_files_store_no_lines(spark):
    from snapfeed.operators.redeliveries import similar_files

    files = spark.createDataFrame([("a", "f", 1), ("b", "f", 2)], "file_name string, feed_name string, delivered_at int")
    line = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(i))), 256) for i in range(10)]).alias("line")
    content = spark.range(2000).select(F.lit("a").alias("file_name"), line).unionByName(spark.range(1, 2001).select(F.lit("b").alias("file_name"), line))
    got = []
    assert stored_bytes(spark, lambda: got.extend(similar_files(files, content).collect())) < 4000 * 640 / 4
    assert [tuple(r) for r in got] == [("a", "b", "f", 1999, 1, 1)]


def test_similar_files_keep_counts_of_the_lines_that_the_same_files_hold(spark):
    from snapfeed.operators.redeliveries import similar_files

    files = spark.createDataFrame([("a", "f", 1), ("b", "f", 2), ("c", "f", 3)], "file_name string, feed_name string, delivered_at int")
    # Made-up content: b lacks one line of a and has one more, c shares half of them, and one line comes again and again.
    held = lambda name, first, last: spark.range(first, last).select(F.lit(name).alias("file_name"), F.col("id").cast("string").alias("line"))
    again = spark.range(3000).select(F.lit("a").alias("file_name"), F.lit("7").alias("line"))
    content = held("a", 0, 4000).unionByName(held("b", 1, 4001)).unionByName(held("c", 2000, 6000)).unionByName(again)
    got = []
    size = stored_bytes(spark, lambda: got.extend(similar_files(files, content).collect()))
    assert [tuple(r) for r in got] == [("a", "b", "f", 3999, 1, 1)]
    assert size < 12_000 * 4, size
