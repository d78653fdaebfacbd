"""Streaming change application on small hand-built batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from snapfeed.operators.snapshots import VersionedTable
from snapfeed.streaming import changes

SCHEMA = "batch_version string, name string, age int, gender string, address string, phone_num long, received_at timestamp"


def _deliver(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(path)


def test_late_rows_rewrite_their_version_and_later_ones(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "people"))
    base = spark.createDataFrame([("ann", 30, "f", "a st", 1), ("bob", 40, "m", "b st", 2)], "name string, age int, gender string, address string, phone_num long")
    table.write_new_version(base, "5")
    adds, fixes = os.path.join(scratch_dir, "adds"), os.path.join(scratch_dir, "fixes")
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    t = dt.datetime(2025, 3, 1)

    # First delivery: one addition of batch 10 and the correction batch 20.
    _deliver(spark, adds, [("10", "cy", 20, "m", "c st", 3, t)])
    _deliver(spark, fixes, [("20", "ann", None, None, "new st", None, t), ("20", "dee", 50, "f", None, None, t)])
    changes.apply_available_changes(spark, adds, fixes, table, log, ckpt, "5")
    assert sorted(table.versions(), key=int) == ["5", "10", "20"]

    # Second delivery, after a restart: a late addition for batch 10 named ann.
    _deliver(spark, adds, [("10", "ann", 31, "f", "old st", 9, t + dt.timedelta(days=9))])
    changes.apply_available_changes(spark, adds, fixes, table, log, ckpt, "5")
    # Third run with nothing new changes nothing.
    changes.apply_available_changes(spark, adds, fixes, table, log, ckpt, "5")

    v10 = Counter(tuple(r) for r in table.read("10").collect())
    assert v10 == Counter([
        ("ann", 30, "f", "a st", 1), ("bob", 40, "m", "b st", 2), ("cy", 20, "m", "c st", 3), ("ann", 31, "f", "old st", 9),
    ])
    v20 = Counter(tuple(r) for r in table.read("20").collect())
    assert v20 == Counter([
        ("ann", 30, "f", "new st", 1), ("ann", 31, "f", "new st", 9), ("bob", 40, "m", "b st", 2),
        ("cy", 20, "m", "c st", 3), ("dee", 50, "f", None, None),
    ])
    assert Counter(tuple(r) for r in table.read("5").collect()) == Counter([("ann", 30, "f", "a st", 1), ("bob", 40, "m", "b st", 2)])


def test_incremental_ingest_loads_each_file_once(spark, scratch_dir):
    from snapfeed.streaming import ingest

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    table = VersionedTable(spark, os.path.join(scratch_dir, "people"), ingest.PEOPLE_WITH_SOURCE)
    ckpt = os.path.join(scratch_dir, "ckpt")
    # Extract files made up for the test.
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write("ann,30,f,a st,1\nbob,x,m,,2\n\n")
    first = ingest.ingest_new_files(spark, landing, table, ckpt)
    with open(os.path.join(landing, "b.csv"), "w") as fh:
        fh.write("cy,20,m,c st,3\r\n")
    second = ingest.ingest_new_files(spark, landing, table, ckpt)
    third = ingest.ingest_new_files(spark, landing, table, ckpt)
    assert len(first) == 1 and len(second) == 1 and third == []
    rows = table.scan().collect()
    by_file = Counter((r.source_file.rsplit("/", 1)[1], r.as_of_date) for r in rows)
    assert by_file == Counter({("a.csv", first[0]): 2, ("b.csv", second[0]): 1})
    assert sorted((r.name, r.age, r.address) for r in rows) == [("ann", 30, "a st"), ("bob", None, None), ("cy", 20, "c st")]
    # A stop before the last micro-batch was committed: its replay replaces its own version.
    os.remove(os.path.join(ckpt, "commits", "1"))
    os.remove(os.path.join(ckpt, "commits", ".1.crc"))
    assert ingest.ingest_new_files(spark, landing, table, ckpt) == second
    assert sorted(table.scan().collect()) == sorted(rows)
