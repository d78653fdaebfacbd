"""Importance resampling against the same rules in plain Python, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from snapfeed.llm import importance, queries, words
from snapfeed.llm.ordering import number_rows
from test_corpus_operators import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_buckets(text: str | None) -> list[int]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def plain_draw(docs: list[tuple], target: list[str | None], percent: int = 25) -> Counter:
    """(id, features, weight, score, rank) of every document; documents need 20 words to be drawn."""
    own = [(i, plain_buckets(text)) for i, text in docs]
    s, t = Counter(b for _, found in own for b in found), Counter(b for text in target for b in plain_buckets(text))
    ratio = lambda b: (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))
    gains = [math.floor(1000 * math.log(ratio(b))) for b in range(10_000)]
    rows = []
    for i, found in own:
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = [(*r, n + 1) for n, r in enumerate(long_enough[: len(long_enough) * percent // 100])]
    return Counter(drawn) + (Counter((*r, None) for r in rows) - Counter((*r[:4], None) for r in drawn))


def test_draw_equals_plain_version(spark, monkeypatch):
    rows = [r[:2] for r in documents()]
    target = ["stone light winter river", None, "Seven PAPER boats, é 日本 9", ""]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, features string, id string")
    wanted = plain_draw(rows, target)
    for together in (1 << 20, 500):  # short pieces cut long texts, also in this process
        monkeypatch.setattr(words, "TOGETHER", together)
        counts = sum(c.sum(0) for _, c in importance.feature_counts([(t or "").encode() for _, t in rows]))
        assert counts[:10_000].tolist() == np.bincount([b for _, t in rows for b in plain_buckets(t)], minlength=10_000).tolist()
    got = importance.resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, got.collect())) == wanted


def test_planes_add_up_to_the_sum():
    rnd = np.random.default_rng(5)
    counts = np.zeros((7, importance.PLANE), np.int64)
    counts[:, :10_000] = rnd.integers(0, [[1], [2], [3], [9], [300], [70_000], [1 << 33]], (7, 10_000))
    gains = rnd.integers(-20_000, 20_000, 10_000)
    for g in (gains, np.abs(gains), -np.abs(gains), gains * 0):
        assert importance.gain_sums(counts, importance.gain_planes(g)).tolist() == (counts[:, :10_000] @ g).tolist()


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    one = spark.createDataFrame([(None, None)], none.schema)
    assert importance.resample(one, none).first()[:3] == (None, 0, 0)


def test_query_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert Counter(map(tuple, queries.importance_draw(spark, folder).collect())) == plain_draw(docs, target)


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("x"), F.col("id").alias("at")).repartition(7)
    got = number_rows(rows, F.col("x").desc(), F.col("at")).collect()
    assert [(r.x, r["at"]) for r in sorted(got, key=lambda r: r.number)] == sorted(map(tuple, rows.collect()), key=lambda r: (-r[0], r[1]))
    assert sorted(r.number for r in got) == list(range(5000))
