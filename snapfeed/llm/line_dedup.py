"""Remove lines that several documents share, all but their first occurrence.

Two Bloom filters are filled from every line in one pass: one for hashes seen
once, one for hashes seen again. Merging the filters of two tasks also marks
what both have seen. Only lines found in the second filter are shuffled, to be
confirmed by their text and traced to the smallest document id; a false alarm
costs a shuffled row and never changes the result. The filters grow with the
number of lines up to ``MOST_BITS``, which bounds what is broadcast: with far
more lines more of them are suspects, and the exact step does the work.

Spark splits the texts and hashes the lines; Python workers only see hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.session import materialize

#: Most bits of each filter: 32 MB, good for some 16 million lines.
MOST_BITS = 1 << 28
BITS_PER_LINE = 16
#: Bits of the pieces in which filters travel and are merged.
SEGMENT_BITS = 1 << 20
WHITE_SPACE = " \t\n\v\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer ASCII white space off, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def long_lines(text: Column, min_chars: int) -> Column:
    """The different lines, without outer white space, that are long enough to matter."""
    stripped = F.transform(lines_of(text), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.array_distinct(F.filter(stripped, lambda x: F.length(x) >= min_chars))


def line_hashes(lines: Column) -> Column:
    """Lines with equal keys have equal hashes: full lower-casing only adds a few false alarms."""
    return F.transform(lines, lambda x: F.xxhash64(F.lower(x)))


def filter_bits(docs: DataFrame, text_col: str) -> int:
    """The power of two that gives every line of the texts at least BITS_PER_LINE bits, within bounds."""
    text = F.col(text_col)
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = docs.agg(F.coalesce(F.sum(breaks + 1), F.lit(0))).first()[0]
    return min(MOST_BITS, max(1 << 16, 1 << (BITS_PER_LINE * lines).bit_length()))


class SeenTwice:
    """A pair of Bloom filters over 64-bit hashes: seen at least once, and seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.again = np.zeros(bits // 8, np.uint8)

    @staticmethod
    def places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        return hashes % np.uint64(bits), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits)

    @classmethod
    def holds(cls, bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in cls.places(hashes, len(bitmap) * 8):
            found &= (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def _put(self, bitmap: np.ndarray, hashes: np.ndarray) -> None:
        for place in self.places(hashes, self.bits):
            np.bitwise_or.at(bitmap, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        different, times = np.unique(hashes, return_counts=True)
        self._put(self.again, different[(times > 1) | self.holds(self.once, different)])
        self._put(self.once, different)


def _flat(hashes: pd.Series) -> np.ndarray:
    """All hashes of a column of lists, as unsigned numbers."""
    return np.concatenate([np.empty(0, np.int64), *hashes]).astype(np.int64).view(np.uint64)


def suspect_filter(docs: DataFrame, text_col: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of hashes seen in more than one document, from all documents; ``bits`` / 8 bytes."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenTwice(bits)
        for batch in batches:
            # A document counts once, also where two of its lines hash alike.
            seen.add(_flat(batch["hashes"].map(np.unique)))
        size = min(bits, SEGMENT_BITS) // 8
        for segment in range(bits // 8 // size):
            part = slice(segment * size, (segment + 1) * size)
            if seen.once[part].any():
                packed = [zlib.compress(x[part].tobytes(), 1) for x in (seen.once, seen.again)]
                yield pd.DataFrame({"segment": [segment], "once": packed[:1], "again": packed[1:]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, once, again = None, None, None
        packed = lambda: pd.DataFrame({"segment": [current], "again": [zlib.compress(again.tobytes(), 1)]})
        for batch in batches:
            for segment, *both in batch[["segment", "once", "again"]].itertuples(index=False):
                more_once, more_again = (np.frombuffer(zlib.decompress(x), np.uint8) for x in both)
                if segment != current:
                    if current is not None:
                        yield packed()
                    current, once, again = segment, more_once, more_again
                else:
                    once, again = once | more_once, again | more_again | (once & more_once)
        if current is not None:
            yield packed()

    hashes = line_hashes(long_lines(F.col(text_col), min_chars)).alias("hashes")
    filled = docs.select(hashes).mapInPandas(fill, "segment int, once binary, again binary")
    merged = filled.repartition("segment").sortWithinPartitions("segment").mapInPandas(merge, "segment int, again binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(zlib.decompress(row["again"]), np.uint8)
        whole[row["segment"] * len(part) : (row["segment"] + 1) * len(part)] = part
    return whole


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, bits: int | None = None
) -> DataFrame:
    """The line keys that each document loses: (id, key).

    A key of at least ``min_chars`` characters that several documents hold stays
    with the smallest id. Rows with equal ids are one document. Rows with a null
    id lose what any document with an id holds, and are never a first occurrence.
    ``bits`` sets the size of the filters, a power of two.
    """
    bits = bits or filter_bits(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(suspect_filter(docs, text_col, min_chars, bits))

    @F.pandas_udf("array<boolean>")
    def seen_again(hashes: pd.Series) -> pd.Series:
        hits = SeenTwice.holds(shared.value, _flat(hashes))
        return pd.Series(np.split(hits, np.cumsum(hashes.map(len))[:-1]) if len(hashes) else [], dtype=object)

    lines = docs.select(F.col(id_col).alias("id"), long_lines(F.col(text_col), min_chars).alias("lines"))
    marked = lines.withColumn("again", seen_again(line_hashes(F.col("lines"))))
    suspects = F.explode(F.filter("lines", lambda x, i: F.col("again")[i]))
    found = materialize(marked.select("id", suspects.alias("line")).select("id", line_key(F.col("line")).alias("key")))
    shared.unpersist()
    holders = found.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count_if(F.isnull("id")).alias("unnamed")
    )
    repeated = materialize(holders.where("first < last or first is not null and unnamed > 0").select("key", "first"))
    return found.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("first"))).select("id", "key")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    counts_col: str | None = None,
    bits: int | None = None,
) -> DataFrame:
    """The documents, each text without the lines that an earlier document holds.

    All columns stay. Remaining lines are joined by a line feed; a null text
    becomes empty, which is one empty line. With ``counts_col``, a struct column
    of that name tells (lines, dropped).
    """

    @F.pandas_udf("array<boolean>")
    def stays(digests: pd.Series, lost: pd.Series) -> pd.Series:
        gone = [None if x is None else set(x) for x in lost]
        return pd.Series([None if g is None else [d not in g for d in own] for own, g in zip(digests, gone)], dtype=object)

    # Digests stand for the confirmed lines: a set of them finds a line at once, however many a document loses.
    digest = lambda key: F.md5(key.cast("binary"))
    lost = repeated_lines(docs, id_col, text_col, min_chars, bits).groupBy("id").agg(F.collect_set(digest(F.col("key"))).alias("lost"))
    # The document travels as one column, so that its own columns may have any name.
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    doc = F.col("doc")
    joined = whole.join(lost, doc[id_col].eqNullSafe(F.col("id")), "left")
    lines = lines_of(doc[text_col])
    digests = F.when(F.col("lost").isNotNull(), F.transform(lines, lambda x: digest(line_key(x))))
    marked = joined.select("doc", stays(digests, F.col("lost")).alias("stays"))
    kept = F.filter(lines, lambda x, i: F.col("stays")[i])
    text = F.when(F.col("stays").isNull(), F.coalesce(doc[text_col], F.lit(""))).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else doc[c].alias(c) for c in docs.columns]
    if counts_col:
        dropped = F.coalesce(F.size(F.filter("stays", lambda x: ~x)), F.lit(0))
        counts = F.struct(F.size(lines).cast("long").alias("lines"), dropped.cast("long").alias("dropped"))
        columns.append(counts.alias(counts_col))
    return marked.select(columns)
