"""The audit of sources against the same rules in plain Python, on made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapfeed.llm import divergence, queries
from snapfeed.llm.perfect_hash import PerfectHash
from snapfeed.llm.words import Words

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows: list[tuple], min_docs: int = 10) -> set[tuple]:
    """The audit of (lang, source, text) rows."""
    holders, counts, result = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        holders[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    for lang, groups in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]

        def shares(n: Counter) -> dict[str, int]:
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(n) for s, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, n in groups.items():
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if n[t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                result |= {(lang, s, part, *item, rank + 1) for rank, item in enumerate(ranked)}
    return result


def labelled_rows() -> list[tuple]:
    """Random texts of seven sources; one language has no frequent term, one source no text."""
    rnd = random.Random(2)
    words = ["Stone", "river", "tide's", "light9wood", "é", "日本", "a" * 70, "moss", "fern", "I"]
    rows = [
        (rnd.choice(["en", "de", None]), rnd.choice(["s1", "s2", "", None, "é", "z", "hot", "hot", "hot"]), " ".join(rnd.choices(words, k=rnd.randint(0, 30))))
        for _ in range(300)
    ]
    return rows + [("en", "silent", None), ("xx", "s1", "rare"), ("xx", "s2", ""), ("yy", "alone", "rare"), rows[0], rows[0]]


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_version(spark, monkeypatch, small):
    if small:  # several hashes, and several blocks of sources and terms
        monkeypatch.setattr(divergence, "SHARD_TERMS", 5)
        monkeypatch.setattr(divergence, "SOURCES", 2)
        monkeypatch.setattr(divergence, "TERMS", 3)
    rows = labelled_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string").repartition(3)
    got = divergence.audit_sources(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_audit(rows)


def test_audit_of_nothing(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_query_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    assert set(map(tuple, queries.source_audit(spark, folder).collect())) == plain_audit(list(map(tuple, docs)))


def test_perfect_hash_gives_each_key_its_slot_and_others_none():
    rnd = random.Random(3)
    letters = "abcdé".encode()
    keys = list({(rnd.randrange(3), bytes(rnd.choices(letters, k=rnd.choice([1, 3, 7, 8, 9, 16, 40])))) for _ in range(3000)})
    known = PerfectHash([k for _, k in keys], [s for s, _ in keys])
    texts = [k for _, k in keys] + [b"abcd" * 4, b"zz", b""]
    words = Words.of(texts, divergence.TERM_BYTES)
    for space in range(4):
        slots = known.slots(words, np.full(len(words.starts), space))
        held = {k for s, k in keys if s == space}
        for start, end, slot in zip(words.starts, words.ends, slots):
            word = words.data[start:end]
            assert (slot >= 0) == (word in held) and (slot < 0 or (known.keys[slot], known.space[slot]) == (word, space))
        assert len(set(slots[slots >= 0])) == len(held)
    assert len(set(known.keys)) <= len(known) == len(keys)
    with pytest.raises(ValueError):
        PerfectHash([b"a", b"a"], [1, 1])
