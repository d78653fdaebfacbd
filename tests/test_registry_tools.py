"""Name suggestions, composite keys, the delta store, redelivered files and silent feeds, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from snapfeed.operators.composite_keys import composite_keys
from snapfeed.operators.deltas import DeltaStore, store_history
from snapfeed.operators.redeliveries import similar_files
from snapfeed.operators.snapshots import VersionError
from snapfeed.operators.suggestions import suggest_names
from snapfeed.streaming.silences import noted_silences, silences, watch_deliveries


def one_edit(a: str, b: str) -> bool:
    """Whether one character put in, taken out or replaced makes ``a`` equal to ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggested_names(spark):
    rnd = random.Random(1)
    draw = lambda n: ["".join(rnd.choices("aAbé ", k=rnd.randint(0, 5))) for _ in range(n)] + [None, "𝄞a", "a"]
    known, unknown = draw(60), draw(60)
    form = lambda x: x.strip().lower()
    wanted = {
        (u, k, int(form(u) != form(k)))
        for u in set(unknown) - set(known) - {None} for k in set(known) - {None} if form(u) == form(k) or one_edit(form(u), form(k))
    }
    names = lambda xs: spark.createDataFrame([(x,) for x in xs], "name string")
    got = [tuple(r) for r in suggest_names(names(unknown), names(known)).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_composite_keys(spark):
    rnd = random.Random(2)
    rows = [("f", f"f{i}", [rnd.choice(["a", "b", "", "\\N", "c"]) for _ in range(rnd.choice([4, 4, 4, 3]))]) for i in range(5) for _ in range(6)]
    rows += [rows[0], ("none", "n1", ["x", ""]), ("none", "n1", ["x", "\\N"]), ("wide", "w1", ["1", "2", "3"]), ("wide", "w1", ["1"])]
    wanted = set()
    for feed, width in (("f", 4), ("none", 2), ("wide", 3)):
        files: dict[str, set] = {}
        for _, name, fields in (r for r in rows if r[0] == feed):
            files.setdefault(name, set()).add(tuple(fields))
        value = lambda line, c: line[c - 1] if len(line) >= c and line[c - 1] not in ("", "\\N") else None
        tells = lambda own, key: len({tuple(value(x, c) for c in key) for x in own}) == len(own)
        keys: list[tuple] = []
        for size in range(1, width + 1):
            for key in combinations(range(1, width + 1), size):
                if not any(set(k) <= set(key) for k in keys) and 2 * sum(tells(own, key) for own in files.values()) >= len(files):
                    keys.append(key)
        wanted |= {(feed, k) for k in keys}
    got = composite_keys(spark.createDataFrame(rows, "feed_name string, file_name string, fields array<string>")).collect()
    assert {(r.feed_name, tuple(r.key_columns)) for r in got} == wanted and ("wide", (2,)) in wanted


def test_composite_keys_read_the_lines_a_few_times(spark):
    # Made-up records: the first column tells pairs apart, all others say the same of them.
    rows = [("f", "f1", [str(i % 2), *[str(i // 2)] * 6]) for i in range(100)] + [("f", "f1", [None] * 7), ("one", "o1", ["x"])]
    read = spark.sparkContext.accumulator(0)

    def note(row):
        read.add(1)
        return row

    body = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(note), "feed_name string, file_name string, fields array<string>")
    got = {(r.feed_name, tuple(r.key_columns)) for r in composite_keys(body).collect()}
    assert got == {("f", (1, n)) for n in range(2, 8)} | {("one", (1,))}
    assert read.value <= 6 * len(rows)


def test_versions_come_back_from_their_differences(spark, scratch_dir):
    row = lambda i: (f"n{i}" if i else None, i, None, "x", i * 7)
    first = [row(i % 40) for i in range(60)] + [row(0)] * 12_000
    versions = {
        "9": first, "10": first[5:] + [row(99)], "200": first[5:] + [row(99)], "3000": [row(i) for i in range(100, 110)], "3001": [row(i) for i in range(101, 110)],
    }
    rows = [(*r, v) for v, own in versions.items() for r in own]
    history = spark.createDataFrame(rows, "name string, age int, gender string, address string, phone_num long, as_of_date string")
    store = DeltaStore(spark, f"{scratch_dir}/deltas")
    store_history(history.where("as_of_date <> '3001'"), store)
    entries = lambda: Counter(map(str, store.table.scan().where("as_of_date <> '3001'").collect()))
    before = entries()
    store_history(history, store)
    assert entries() == before
    assert Counter(map(tuple, store.read_all().collect())) == Counter(rows)
    sizes = {r.as_of_date: (r.whole, r.rows) for r in store.sizes().collect()}
    assert sizes == {v: (v in ("9", "3000"), len(own)) for v, own in versions.items()}
    with pytest.raises(VersionError):
        store.read("5")


def test_files_delivered_again_with_changes(spark):
    rnd = random.Random(3)
    common = [f"all {i}" for i in range(6)]  # lines that every file holds
    content = {f"f{i}": set(common + [f"{i} {j}" for j in range(rnd.randint(0, 30))]) for i in range(8)}
    for i in range(8):
        own = sorted(content[f"f{i}"])
        content[f"g{i}"] = set(rnd.sample(own, max(1, len(own) * rnd.choice([70, 80, 85, 100]) // 100))) | {f"new {i}"}
    day = {name: datetime(2025, 1, rnd.randint(1, 9)) for name in [*content, "without lines"]}
    listed = [(name, "b" if name == "g7" else "a", at) for name, at in day.items()]
    files = spark.createDataFrame(listed, "file_name string, feed_name string, delivered_at timestamp")
    lines = spark.createDataFrame([(n, x) for n, own in content.items() for x in [*own, min(own)]], "file_name string, line string")
    wanted = set()
    for a, b in combinations(sorted(set(content) - {"g7"}, key=lambda n: (day[n], n)), 2):
        both = len(content[a] & content[b])
        if 100 * both >= 80 * max(len(content[a]), len(content[b])):
            wanted.add((a, b, "a", both, len(content[a]) - both, len(content[b]) - both))
    got = [tuple(r) for r in similar_files(files, lines).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted and wanted


def test_silences_follow_from_all_deliveries_in_any_order(spark, scratch_dir):
    start = datetime(2025, 1, 1)
    hours = {"a": [0, 72, 145, 145, 300], "b": [0, 10], "c": [290]}
    rows = [(feed, start + timedelta(hours=h)) for feed, own in hours.items() for h in own]
    at = lambda h: start + timedelta(hours=h)
    wanted = {("a", at(72), at(145)), ("a", at(145), at(300)), ("b", at(10), None)}
    random.Random(4).shuffle(rows)
    schema = "feed_name string, delivered_at timestamp"
    landing, log, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "log", "checkpoint"))
    for part in (rows[:3], rows[3:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        watch_deliveries(spark, landing, log, checkpoint)
        watch_deliveries(spark, landing, log, checkpoint)
    assert {tuple(r) for r in noted_silences(spark, log).collect()} == wanted
    assert silences(spark.createDataFrame([], schema)).count() == 0
