"""Near-duplicate documents by SimHash, found through anchor points.

A fingerprint has 64 bits. Cut into three blocks, two fingerprints that differ
in at most four bits differ in at most one bit of some block. Each block has a
covering code as its anchors: the [15,11] Hamming code on its first 15 bits and
every word on the rest, so each block value is at most one bit from an anchor.
A fingerprint lives at its nearest anchor and is copied to every anchor within
covering radius plus block threshold; there it meets each fingerprint that can
be near enough, and the whole 64 bits decide.

Equal fingerprints are compared once. At an anchor the links found are reduced
to a spanning forest before they leave the task, so a large group of near
copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapfeed.llm.links import components, spanning_links
from snapfeed.session import bounded_broadcast, materialize

HASH_SEED = 42
#: Bits of each block; a block's first 15 bits carry the Hamming code.
BLOCK_BITS = (21, 21, 22)
CODE_BITS = 15
COVERING_RADIUS = 1
#: Most fingerprints living at one anchor that are compared in one piece.
PIECE = 16_384
#: Candidate pairs held in memory at once.
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: bit k is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a null text or one without words
    has fingerprint 0.
    """
    words = text.lower().split() if text else []  # both of bytes, so ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[shingle_words - 1 :] or ends[-1:]
    shingles = (joined[a : b - 1] for a, b in zip(starts, last))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(last))
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k : k + 65_536]
        votes += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Hamming syndrome of the low 15 bits: 0 for a code word, else the number of the bit to flip."""
    out = np.zeros_like(words)
    for bit in range(CODE_BITS):
        out ^= np.where((words >> np.uint64(bit)) & np.uint64(1), np.uint64(bit + 1), np.uint64(0))
    return out


def _flips(bits: int, radius: int) -> list[np.ndarray]:
    """By syndrome: every change of at most ``radius`` bits that leads to an anchor."""
    masks = np.array(
        [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)], np.uint64
    )
    syndromes = _syndrome(masks)
    return [masks[syndromes == s] for s in range(CODE_BITS + 1)]


def _blocks(values: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number, bits, value) of each block of the fingerprints."""
    shift = 0
    for block, bits in enumerate(BLOCK_BITS):
        yield block, bits, (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
        shift += bits


def home_anchors(values: np.ndarray) -> Iterator[np.ndarray]:
    """For each block, the nearest anchor of every fingerprint."""
    for block, _, words in _blocks(values):
        wrong = _syndrome(words)
        nearest = words ^ np.where(wrong > 0, np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1)), np.uint64(0))
        yield (nearest | np.uint64(block << 32)).astype(np.int64)


def anchors_within(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, position in ``values``) for every anchor within ``radius`` bits of a fingerprint's block."""
    for block, bits, words in _blocks(values):
        syndromes = _syndrome(words)
        for s, masks in enumerate(_flips(bits, radius)):
            at = np.flatnonzero(syndromes == s)
            if len(at) and len(masks):
                found = (words[at, None] ^ masks) | np.uint64(block << 32)
                yield found.ravel().astype(np.int64), np.repeat(at, len(masks))


def _at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        signed = batch["fp"].to_numpy(np.int64)
        for found in home_anchors(signed.view(np.uint64)):
            yield pd.DataFrame({"anchor": found, "visits": False, "fp": signed})


def _near(homes: tuple, visitors: tuple, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near (visitor, home) fingerprints with equal keys, in pieces; the homes are sorted by key."""
    (home_key, home), (key, value) = homes, visitors
    low = np.searchsorted(home_key, key, "left")
    width = np.searchsorted(home_key, key, "right") - low
    done = np.cumsum(width)
    start = 0
    while start < len(key):
        before = done[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(done, before + PAIRS_AT_ONCE, "right")))
        w = width[start:stop]
        left = np.repeat(np.arange(start, stop), w)
        right = np.arange(len(left)) - np.repeat(np.cumsum(w) - w, w) + np.repeat(low[start:stop], w)
        a, b = value[left], home[right]
        near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
        yield a[near], b[near]
        start = stop


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (node, other) that connect all distinct values ``fp`` differing in at most ``max_bits`` bits.

    Not every pair is listed, but the links connect whatever the pairs connect.
    An anchor where more than ``PIECE`` fingerprints live is dealt out in pieces
    that each visitor is compared with, so no task holds a large group.
    """
    radius = COVERING_RADIUS + max_bits // len(BLOCK_BITS)

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = batch["fp"].to_numpy(np.int64)
            for found, at in anchors_within(signed.view(np.uint64), radius):
                yield pd.DataFrame({"anchor": found, "visits": True, "fp": signed[at]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = (np.empty(0, np.int64), np.empty(0, np.int64))  # the homes of the key that the last batch ended in
        for batch in batches:
            # Rows come sorted by anchor and piece, the homes of a key before its visitors.
            key = batch["anchor"].to_numpy(np.int64) * 65_536 + batch["piece"].to_numpy(np.int64)
            fp, visits = batch["fp"].to_numpy(np.int64), batch["visits"].to_numpy(bool)
            homes = np.concatenate([kept[0], key[~visits]]), np.concatenate([kept[1], fp[~visits]])
            for a, b in _near(homes, (key[visits], fp[visits]), max_bits):
                if len(a):
                    node, other = spanning_links(a, b)
                    yield pd.DataFrame({"node": node, "other": other})
            if len(key):
                last = homes[0] == key[-1]
                kept = homes[0][last], homes[1][last]

    schema = "anchor long, visits boolean, fp long"
    only = fingerprints.select("fp")
    homes, visitors = only.mapInPandas(_at_home, schema), only.mapInPandas(visiting, schema)
    crowded = homes.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces")).where("pieces > 1")
    crowded, _ = bounded_broadcast(crowded)
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("fp"), pieces))
    dealt = (
        homes.unionByName(visitors)
        .join(crowded, "anchor", "left")
        .select("anchor", "visits", "fp", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0), pieces - 1)).otherwise(own)).alias("piece"))
    )
    met = dealt.repartition("anchor", "piece").sortWithinPartitions("anchor", "piece", "visits")
    return met.mapInPandas(compare, "node long, other long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Output, one row for each input row: the id, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id of the group. Null and
    empty texts have fingerprint zero and are linked like any other; rows with a
    null id belong to a group but never name it. Other columns are not read.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    # The text is read once; from here on there are a few bytes for each document.
    marked = materialize(
        docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("binary")).alias("fp"))
    )
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    labels = components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(labels, "fp", "left").select("fp", "first", F.coalesce("label", "fp").alias("label"))
    named = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    members = materialize(grouped.join(named, "label").select("fp", "component_id"))
    return marked.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
