"""Fingerprints of texts from their most improbable passages, and their likeness.

Every 16-byte window of a text has an entropy. Windows whose entropy is rare in
the corpus tell a text from others, so within each run of 16 neighbouring
windows the rarest wins, and windows that win often are the text's features.
They are put into a chain of Bloom filters, a new filter after every 128
features. Two texts are as alike as the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16
#: Neighbouring windows that compete, a power of two; a feature wins at least WINS such contests.
NEIGHBOURS = 16
WINS = 4
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 5
ENTROPY_BINS = 1024
#: Windows under one bit of entropy (runs, rules, padding) are never rare.
DULL_BIN = ENTROPY_BINS * 5 // 6
#: Bytes worked on together.
TOGETHER = 1 << 19

# c * log2(c) in whole steps: sums stay exact, so equal windows get equal bins everywhere.
_TERM = np.array([0, *(round(c * np.log2(c) * 1024) for c in range(1, WINDOW + 1))], np.int64)
_GROWTH = np.diff(_TERM)
# Odd 64-bit multipliers that mix the words of a window.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _groups(texts: Sequence[bytes]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + WINDOW
    if start < len(texts):
        yield slice(start, len(texts))


def _laid_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, with a gap of zeros after each text; first window and number of windows of each text."""
    gap = bytes(WINDOW)
    x = np.frombuffer(b"".join(part for text in texts for part in (text, gap)) + gap, np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + WINDOW)[:-1]])
    return x, starts, np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)


def _entropy_bins(x: np.ndarray) -> np.ndarray:
    """For the window at each place, a bin of its entropy: the higher, the lower the entropy."""
    n = len(x)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for d in range(1, WINDOW):
        same = x[d:] == x[:-d]
        before[d:] += same
        after[:-d] += same
    first = _TERM[np.bincount(x[:WINDOW])].sum()
    change = _GROWTH[before[WINDOW:]] - _GROWTH[after[: n - WINDOW]]
    return np.concatenate([[first], first + np.cumsum(change)]) * (ENTROPY_BINS - 1) // _TERM[-1]


def _inside(starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The places of all windows of all texts."""
    return np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(starts, windows)


def entropy_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many windows of all texts fall into each entropy bin."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ENTROPY_BINS, np.int64)
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            for part in _groups(texts):
                x, starts, windows = _laid_out(texts[part])
                total += np.bincount(_entropy_bins(x)[_inside(starts, windows)], minlength=ENTROPY_BINS)
        yield pd.DataFrame({"bin": np.arange(ENTROPY_BINS), "n": total})

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(count, "bin int, n long")
    total = np.zeros(ENTROPY_BINS, np.int64)
    for row in counted.groupBy("bin").agg(F.sum("n").alias("n")).collect():
        total[row["bin"]] = row["n"]
    return total


def rarity(counts: np.ndarray) -> np.ndarray:
    """The rank of each entropy bin, 0 for the rarest; bins of dull windows come last."""
    order = np.lexsort([np.arange(ENTROPY_BINS), counts, np.arange(ENTROPY_BINS) >= DULL_BIN])
    ranks = np.empty(ENTROPY_BINS, np.int64)
    ranks[order] = np.arange(ENTROPY_BINS)
    return ranks


def digests(texts: Sequence[bytes | None], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text, 256 bytes each; empty for an empty or null text."""
    texts = [t or b"" for t in texts]
    return [digest for part in _groups(texts) for digest in _digests(texts[part], ranks)]


def _digests(texts: Sequence[bytes], ranks: np.ndarray) -> list[bytes]:
    x, starts, windows = _laid_out(texts)
    places = _inside(starts, windows)
    if not len(places):
        return [b""] * len(texts)
    rarest = np.full(len(x) + NEIGHBOURS, np.iinfo(np.int64).max)
    rarest[places] = (ranks[_entropy_bins(x)[places]] << 32) | places
    step = 1
    while step < NEIGHBOURS:
        rarest[:-step] = np.minimum(rarest[:-step], rarest[step:])
        step *= 2
    wins = np.bincount(rarest[places] & 0xFFFFFFFF, minlength=len(x))
    enough = np.full(len(x), WINS)
    # A short text has few contests: there, every winner counts.
    needed = np.where(windows < 4 * NEIGHBOURS, 1, np.clip(np.maximum.reduceat(wins, starts), 1, WINS))
    enough[: starts[-1] + WINDOW + len(texts[-1])] = np.repeat(needed, [len(t) + WINDOW for t in texts])
    chosen = np.flatnonzero(wins >= enough)
    owner = np.searchsorted(starts, chosen, "right") - 1
    words = x[chosen[:, None] + np.arange(WINDOW)].view("<u8")
    mixed = np.bitwise_xor.reduce((words ^ (words >> np.uint64(29))) * _MIX[: WINDOW // 8], axis=1)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[0]
    mixed ^= mixed >> np.uint64(29)
    features = np.bincount(owner, minlength=len(texts))
    number = np.arange(len(chosen)) - np.repeat(np.cumsum(features) - features, features)
    filters = -(-features // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    at = (first[owner] + number // FILTER_FEATURES) * FILTER_BITS
    bits = np.zeros(filters.sum() * FILTER_BITS, np.uint8)
    for k in range(HASHES):
        bits[at + ((mixed >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    packed = np.packbits(bits).tobytes()
    size = FILTER_BITS // 8
    return [packed[a * size : (a + n) * size] for a, n in zip(first, filters)]


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: the share of bits in common beyond chance, each filter against its best match.

    Equal digests have likeness 1, an empty one is unlike any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(d, "<u8").reshape(-1, FILTER_BITS // 64) for d in sorted((a, b), key=len))
    own, other = (np.bitwise_count(f).sum(1, dtype=np.int64) for f in (x, y))
    common = np.bitwise_count(x[:, None] & y).sum(2, dtype=np.int64)
    chance = own[:, None] * other / FILTER_BITS
    scores = np.clip((common - chance) / np.maximum(np.minimum(own[:, None], other) - chance, 1), 0, 1).max(1)
    return float((scores * own).sum() / own.sum())


def digest_text(digest: bytes) -> str:
    return base64.b64encode(digest).decode()


def add_digests(docs: DataFrame, ranks: np.ndarray, text_col: str = "text", out_col: str = "digest") -> DataFrame:
    """All rows and columns, with the digest of each whole text as binary ``out_col``."""

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(list(texts), ranks), dtype=object)

    return docs.withColumn(out_col, digest(F.col(text_col).cast("binary")))


def likeness_of(a: Column, b: Column) -> Column:
    """Likeness of two digest columns; a null digest counts as empty."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(p or b"", q or b"") for p, q in zip(a, b)], dtype="float64")

    return compare(a, b)
