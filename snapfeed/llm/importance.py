"""Draw documents that look like a target, by importance resampling on hashed word features.

Each word and each pair of neighbouring words falls into one of 10,000 buckets.
A bucket's gain tells how much more common it is in the target than in the
documents; a document's weight is the mean gain of its features. Adding seeded
Gumbel noise to the weights and taking the best is a draw without replacement
with odds that follow the weights.

Weights are summed by bits: bit j of all bucket counts of a document is one
plane of 10,000 bits, and so is each bit of the gains. Common bits of two planes,
counted and multiplied by the powers of two they stand for, add up to the exact sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.ordering import number_rows
from snapfeed.llm.words import CRC_TABLE, Words, byte_class, crc32_after, groups
from snapfeed.session import materialize

BUCKETS = 10_000
#: Buckets in a plane, rounded up to whole 64-bit words.
PLANE = -(-BUCKETS // 64) * 64
#: Texts whose counts are held together: 64 x 10,048 counts.
TEXTS = 64
#: Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x41, 0x5A))


def feature_counts(texts: Sequence[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of some texts, how many of their features fall into each bucket), PLANE counts a text.

    A text longer than a few hundred kilobytes may come in several parts.
    """
    last = (-1, 0)  # number of the text before, and the crc32 of its last word
    for numbers, held in groups(texts, WORD_BYTES, TEXTS):
        words = Words.of(held, WORD_BYTES)
        single = crc32_after(words, np.arange(len(words.starts)))
        # Pairs: the first word and a space, then the second. The first word may end the part before.
        owner = numbers[words.owner]
        first = np.concatenate([[last[1]], single[:-1]]).astype(np.uint32)
        paired = np.flatnonzero(owner == np.concatenate([[last[0]], owner[:-1]]))
        spaced = ~(CRC_TABLE[(~first[paired] ^ 0x20) & 0xFF] ^ (~first[paired] >> 8))
        pairs = crc32_after(words, paired, spaced)
        if len(owner):
            last = (owner[-1], single[-1])
        at = np.concatenate([words.owner * PLANE + single % BUCKETS, words.owner[paired] * PLANE + pairs % BUCKETS])
        yield numbers, np.bincount(at, minlength=len(held) * PLANE).reshape(-1, PLANE)


def bucket_totals(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(PLANE, np.int64)
        for batch in batches:
            for _, counts in feature_counts(batch["text"]):
                total += counts.sum(0)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total[:BUCKETS]})

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratio = lambda s, t: (float(t + 1) * all_source) / (float(s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(source, target)], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Plane j holds bit j of every value, packed into 64-bit words along the last axis."""
    for j in range(bits):
        yield np.packbits((values >> j & 1).astype(np.uint8), axis=-1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(what a bit counts, plane) of whole numbers in two's complement: the highest bit counts less than zero."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    padded = np.zeros(PLANE, np.int64)
    padded[: len(gains)] = gains
    worth = [1 << k for k in range(bits - 1)] + [-(1 << (bits - 1))]
    return list(zip(worth, bit_planes(padded, bits)))


def gain_sums(counts: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The exact sum of count x gain over the buckets of each row of ``counts``."""
    total = np.zeros(len(counts), np.int64)
    most = int(counts.max(initial=0))
    counts = counts.astype(np.min_scalar_type(most))
    for j, plane in enumerate(bit_planes(counts, most.bit_length())):
        for worth, gain in planes:
            total += (worth << j) * np.bitwise_count(plane & gain).sum(1, dtype=np.int64)
    return total


def add_weights(docs: DataFrame, gains: np.ndarray, text_col: str = "text", out_col: str = "importance") -> DataFrame:
    """All rows and columns, with a struct (features, weight): the mean gain of a text's features, rounded down.

    A text without features, null included, weighs 0.
    """
    planes = gain_planes(gains)

    @F.pandas_udf("features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        features, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for numbers, counts in feature_counts(texts):
            np.add.at(features, numbers, counts.sum(1))
            np.add.at(total, numbers, gain_sums(counts, planes))
        return pd.DataFrame({"features": features, "weight": total // np.maximum(features, 1)})

    return docs.withColumn(out_col, weigh(F.col(text_col).cast("binary")))


def gumbel(id_text: Column, seed: int) -> Column:
    """A thousand times a draw from the Gumbel distribution, rounded down; the same for the same id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_text).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, those most like the target first.

    Output, one row for each row of ``docs``: the id, features, weight, score
    (the weight with its noise) and rank (1 for the best, null if not drawn).
    Equal scores go by the smaller id, a null id last; repeated rows are ranked
    each on its own.
    """
    gains = bucket_gains(bucket_totals(docs, text_col), bucket_totals(target, target_text_col))
    weighed = add_weights(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains)
    score = F.col("importance.weight") + gumbel(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)
    scored = materialize(weighed.select("id", "importance.features", "importance.weight", score.alias("score")))
    # n words have n - 1 pairs.
    long_enough = F.col("features") >= max(2 * min_words - 1, 0)
    ranked = number_rows(scored.where(long_enough), F.col("score").desc(), F.col("id").asc_nulls_last(), number_col="rank")
    drawn = scored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    every = ranked.withColumn("rank", rank).unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return every.withColumnRenamed("id", id_col)
