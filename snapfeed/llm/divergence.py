"""How far the vocabularies of sources differ within each language, with exact counts.

A first pass finds each language's terms that enough documents hold. These terms
get a minimal perfect hash, which is broadcast; the second pass looks every word
up and adds to one dense row of slots for each group, a group being the documents
of one language and source. A vocabulary larger than ``SHARD_TERMS`` is dealt to
several hashes, each with its own pass, so what is broadcast stays bounded.

Shares of terms are whole billionths, so all figures are exact and do not depend
on the order of rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapfeed.llm.perfect_hash import PerfectHash
from snapfeed.llm.words import Words, byte_class, groups
from snapfeed.session import materialize

#: Most terms of one broadcast hash, about 40 bytes each.
SHARD_TERMS = 2_000_000
#: Different terms a task counts before it hands its counts on.
COUNTED_TERMS = 500_000
#: Bytes of dense slots a task keeps; groups that find no room hand their counts on with every batch.
SLOT_BYTES = 128 << 20
#: Sources and terms compared together.
SOURCES, TERMS = 64, 4096

TERM = re.compile(rb"[a-z\x80-\xFF]+")
TERM_BYTES = byte_class((0x41, 0x5A), (0x61, 0x7A))


def _labelled(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
    return docs.select(*named, F.col(text_col).cast("binary").alias("text"))


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, docs): the terms that at least ``min_docs`` rows of a language hold."""

    def rows(seen: dict[str, Counter]) -> pd.DataFrame:
        flat = [(lang, term, n) for lang, terms in seen.items() for term, n in terms.items()]
        return pd.DataFrame(flat, columns=["lang", "term", "docs"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen.setdefault(lang, Counter()).update(set(TERM.findall((text or b"").lower())))
            if sum(map(len, seen.values())) > COUNTED_TERMS:
                yield rows(seen)
                seen = {}
        yield rows(seen)

    counted = docs.select("lang", "text").mapInPandas(count, "lang string, term binary, docs long")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, term, n): how often each group holds each of the given (lang, term); n is over 0.

    Several rows may stand for one group and term: their counts add up.
    """
    rows = terms.select("lang", "term").collect()
    langs = {lang: i for i, lang in enumerate(sorted({r["lang"] for r in rows}))}
    shared = docs.sparkSession.sparkContext.broadcast(
        PerfectHash([bytes(r["term"]) for r in rows], [langs[r["lang"]] for r in rows])
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: PerfectHash = shared.value
        dense: dict[tuple[str, str], np.ndarray] = {}

        def found(group: tuple[str, str], slots: np.ndarray, n: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"lang": group[0], "source": group[1], "term": [known.keys[s] for s in slots], "n": n})

        for batch in batches:
            batch = batch[batch["lang"].isin(langs)]
            for group, own in batch.groupby(["lang", "source"], sort=False):
                room = (len(dense) + 1) * len(known) * 8 <= SLOT_BYTES
                row = dense.setdefault(group, np.zeros(len(known), np.int64)) if room or group in dense else None
                for _, held in groups(list(own["text"]), TERM_BYTES):
                    words = Words.of(held, TERM_BYTES)
                    slots = known.slots(words, np.full(len(words.starts), langs[group[0]]))
                    slots = slots[slots >= 0]
                    if row is not None:
                        np.add.at(row, slots, 1)
                    else:
                        yield found(group, *np.unique(slots, return_counts=True))
        for group, row in dense.items():
            slots = np.flatnonzero(row)
            yield found(group, slots, row[slots])

    return docs.mapInPandas(count, "lang string, source string, term binary, n long")


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, term, n) for all terms, each group and term once."""
    shards = max(1, -(-terms.count() // SHARD_TERMS))
    shard = F.pmod(F.xxhash64("lang", "term"), F.lit(shards))
    counted = [count_terms(docs, terms.where(shard == i)) for i in range(shards)]
    every = counted[0]
    for more in counted[1:]:
        every = every.unionAll(more)
    return every.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def source_distances(shares: DataFrame, sizes: DataFrame, vocabulary: int) -> DataFrame:
    """(lang, source, item, value): the distance between any two sources of a language, over all terms.

    ``shares`` has (lang, source, term, p), ``sizes`` every (lang, source) with
    the share ``none`` of a term that it lacks. Sources are compared in blocks,
    and terms in parts, so that no task holds a whole language.
    """
    parts = vocabulary // TERMS + 1
    numbered = sizes.select("lang", "source", "none", (F.dense_rank().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("i"))
    numbered = numbered.withColumn("block", F.floor(F.col("i") / SOURCES).cast("int")).withColumn(
        "blocks", F.max("block").over(Window.partitionBy("lang")) + 1
    )
    # Each pair of blocks is compared once: the lower one comes first.
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least("block", b).alias("a"), F.greatest("block", b).alias("b"))))
    placed = numbered.select("lang", "source", "none", pairs.alias("at"))
    every = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.hash("term"), F.lit(parts)).alias("part")
    held = shares.select("lang", "source", "term", "p", part).join(placed.select("lang", "source", "at"), ["lang", "source"])
    keys = ["lang", "part", "a", "b"]

    def compare(key: tuple, sources: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].to_numpy()
        terms, column = np.unique(held["term"].to_numpy(dtype=object), return_inverse=True)
        p = np.repeat(sources["none"].to_numpy()[:, None], len(terms), 1)
        row = pd.Series(range(len(names)), names)[held["source"]].to_numpy(dtype=np.int64)
        p[row, column] = held["p"]
        block = sources["block"].to_numpy()
        out = []
        for i in range(len(names)):
            others = np.flatnonzero((block != block[i]) if key[2] != key[3] else np.arange(len(names)) != i)
            value = ((p[others] - p[i]) ** 2 // (p[others] + p[i])).sum(1)
            out.append(pd.DataFrame({"lang": key[0], "source": names[i], "item": names[others], "value": value}))
        return pd.concat(out)

    flat = lambda df, *columns: df.select("lang", "part", "at.a", "at.b", *columns)
    sources = flat(every.join(numbered.select("lang", "source", "block"), ["lang", "source"]), "source", "none", "block")
    compared = sources.groupBy(keys).cogroup(flat(held, "source", "term", "p").groupBy(keys)).applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    Terms are runs of letters and characters beyond ASCII, A-Z in lower case.
    With c occurrences among N of V terms, a term's share is
    1 + floor(10^9 (c + 2) / (N + 2V)); shares p and q differ by
    floor((p - q)^2 / (p + q)). Part ``pair`` has the distance to each other
    source, summed over all terms of the language. Part ``term`` has the
    ``top_terms`` terms that the source uses more than its language as a whole.

    Null is the empty text, language or source; each row is one document. A
    source without any such term is compared like the others.
    """
    docs = _labelled(docs, lang_col, source_col, text_col)
    terms = materialize(frequent_terms(docs, min_docs))
    counts = materialize(term_counts(docs, terms))
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    share = lambda n: F.expr(f"1 + (cast({n} as decimal(28, 0)) + 2) * 1000000000 div (all + 2 * v)")
    sizes = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    sizes = materialize(sizes.na.fill(0, ["all", "v"]).withColumn("none", F.expr("if(v = 0, 1, 1 + 2000000000 div (all + 2 * v))")))

    shares = counts.join(sizes, ["lang", "source"]).select("lang", "source", "term", share("n").alias("p"))
    pairs = source_distances(shares, sizes, terms.count())

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(
        sizes.groupBy("lang").agg(F.sum("all").alias("all"), F.max("v").alias("v")), "lang"
    )
    used = shares.join(whole.select("lang", "term", share("n").alias("q")), ["lang", "term"]).where("p > q")
    typical = used.select("lang", "source", F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionAll(ranked(typical, "term").where(F.col("rank") <= top_terms))
