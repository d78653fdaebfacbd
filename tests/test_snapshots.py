"""Versioned tables: copy-on-write versions, corrections, numeric version order."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from snapfeed.operators.changes import DuplicateKeyError, apply_corrections, patch_rows
from snapfeed.operators.snapshots import VersionedTable, VersionError

KAB = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _df(spark, rows):
    return spark.createDataFrame(rows, KAB)


@pytest.mark.parametrize(
    "base,upd,patched,written",
    [
        ([("x", 1, "p")], [("x", None, "q")], [("x", 1, "q")], [("x", 1, "q")]),
        ([("x", 1, "p")], [("y", 2, None)], [("y", 2, None)], [("x", 1, "p"), ("y", 2, None)]),
        ([("x", 1, "p"), ("x", 2, "p")], [("x", None, "q")], [("x", 1, "q"), ("x", 2, "q")], [("x", 1, "q"), ("x", 2, "q")]),
        ([(None, 1, "p")], [(None, 2, None)], [(None, 2, None)], [(None, 1, "p"), (None, 2, None)]),
    ],
)
def test_corrections(spark, base, upd, patched, written):
    b, u = _df(spark, base), _df(spark, upd)
    assert _rows(patch_rows(b, u, ["k"])) == sorted(patched, key=lambda r: tuple(map(str, r)))
    assert _rows(apply_corrections(b, u, ["k"])) == sorted(written, key=lambda r: tuple(map(str, r)))


def test_repeated_correction_keys_multiply_in_patch_and_fail_in_update(spark, scratch_dir):
    b = _df(spark, [("x", 1, "p")])
    u = _df(spark, [("x", 2, "q"), ("x", 3, "r")])
    assert len(_rows(patch_rows(b, u, ["k"]))) == 2
    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(b, "1")
    with pytest.raises(DuplicateKeyError):
        table.update(u, "2", keys=["k"])
    assert table.versions() == ["1"]


def test_versions_are_copy_on_write_and_numeric(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(_df(spark, [("a", 1, "x")]), "999")
    table.append(_df(spark, [("b", 2, "y"), ("b", 2, "y")]), "1700000000000")
    assert table.latest_version() == "1700000000000"
    assert table.versions() == ["999", "1700000000000"]
    assert _rows(table.read("999")) == [("a", 1, "x")]
    assert len(_rows(table.read())) == 3
    with pytest.raises(VersionError):
        table.append(_df(spark, [("c", 3, "z")]), "1000")
    with pytest.raises(VersionError):
        table.read("5")


def test_overwrite_replaces_one_version_and_rejects_empty(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(_df(spark, [("a", 1, "x")]), "1")
    table.write_new_version(_df(spark, [("b", 2, "y")]), "2")
    table.overwrite(_df(spark, [("c", 3, "z")]), "2")
    assert _rows(table.read("1")) == [("a", 1, "x")]
    assert _rows(table.read("2")) == [("c", 3, "z")]
    with pytest.raises(VersionError):
        table.overwrite(_df(spark, []), "2")
    assert _rows(table.read("2")) == [("c", 3, "z")]


def test_update_twice_equals_update_once(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(_df(spark, [("a", 1, "x"), ("b", None, "y")]), "1")
    upd = _df(spark, [("a", None, "q"), ("c", 5, None)])
    table.update(upd, "2", keys=["k"])
    table.update(upd, "3", keys=["k"], base_version="1")
    assert _rows(table.read("2")) == _rows(table.read("3"))


def test_reading_a_version_prunes_partitions(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(_df(spark, [("a", 1, "x")]), "1")
    table.write_new_version(_df(spark, [("b", 2, "y")]), "2")
    plan = table.read("1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "as_of_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_shuffle_path_matches_broadcast_path_with_a_hot_key(spark):
    # A third of the base rows share one key; corrections hit it and others.
    base_rows = [("hot", i, "p") for i in range(300)] + [(f"k{i}", i, "p") for i in range(600)] + [(None, 1, "n")]
    upd_rows = [("hot", None, "q"), ("k1", 7, None), ("new", 1, "z"), (None, 9, "x")]
    base, upd = _df(spark, base_rows), _df(spark, upd_rows)
    small = apply_corrections(base, upd, ["k"])
    big = apply_corrections(base, upd, ["k"], max_broadcast_rows=0)
    plan = big._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan.split("Union")[0] or "SortMergeJoin" in plan
    from collections import Counter

    assert Counter(map(tuple, small.collect())) == Counter(map(tuple, big.collect()))
    got = [tuple(r) for r in big.collect()]
    assert sum(1 for r in got if r[0] == "hot" and r[2] == "q") == 300
    assert ("new", 1, "z") in got and (None, 9, "x") in got and (None, 1, "n") in got
    assert len(got) == len(base_rows) + 2


def test_compaction_keeps_rows_and_other_versions(spark, scratch_dir):
    from collections import Counter

    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    rows = [(f"k{i % 13}", i, None if i % 5 else "x") for i in range(200)]
    table.write_new_version(_df(spark, rows).repartition(9), "1")
    table.write_new_version(_df(spark, rows[:10]).repartition(3), "2")
    before_2 = table.version_files("2")
    table.compact("1", 2)
    assert table.version_files("1") == 2
    assert table.version_files("2") == before_2
    assert Counter(map(tuple, table.read("1").collect())) == Counter(rows)
    with pytest.raises(VersionError):
        table.compact("7", 2)


def test_catalog_registered_table_lists_versions_from_partitions(spark, scratch_dir):
    from snapfeed.plans.people_jobs import register_versioned

    table = VersionedTable(spark, scratch_dir + "/t", KAB)
    table.write_new_version(_df(spark, [("a", 1, "x")]), "999")
    table.write_new_version(_df(spark, [("b", 2, "y")]), "1700000000000")
    register_versioned(table, "snapfeed_test_db.versions_t")
    fresh = VersionedTable(spark, table.root, KAB, catalog_name="snapfeed_test_db.versions_t")
    assert fresh.versions() == ["999", "1700000000000"]
    fresh.append(_df(spark, [("c", 3, "z")]), "1800000000000")
    again = VersionedTable(spark, table.root, KAB, catalog_name="snapfeed_test_db.versions_t")
    assert again.latest_version() == "1800000000000"
    assert _rows(again.read()) == [("b", 2, "y"), ("c", 3, "z")]
