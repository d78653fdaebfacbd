"""Words of many texts at once, as byte ranges in one numpy array."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes worked on together; longer texts are cut between words.
TOGETHER = 1 << 20
#: Free bytes after the last word, so that eight bytes can be read from any place.
PAD = bytes(8)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which bytes belong to a word: those within the ranges, ends included, and all of non-ASCII characters."""
    inside = np.zeros(256, bool)
    for first, last in (*ranges, (0x80, 0xFF)):
        inside[first : last + 1] = True
    return inside


def pieces(texts: Sequence[bytes | None], inside: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(number of the text, piece): texts longer than TOGETHER come in several pieces, cut between words."""
    for number, text in enumerate(texts):
        start, text = 0, text or b""
        while len(text) - start > TOGETHER:
            end = start + TOGETHER
            while end < len(text) and inside[text[end]]:
                end += 1
            yield number, text[start:end]
            start = end
        yield number, text[start:]


def groups(texts: Sequence[bytes | None], inside: np.ndarray, most: int = 1 << 30) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(numbers of the texts, pieces) of about TOGETHER bytes and at most ``most`` pieces each."""
    numbers, held, size = [], [], 0
    for number, piece in pieces(texts, inside):
        if held and (size + len(piece) > TOGETHER or len(held) == most):
            yield np.array(numbers), held
            numbers, held, size = [], [], 0
        numbers.append(number)
        held.append(piece)
        size += len(piece)
    if held:
        yield np.array(numbers), held


@dataclass
class Words:
    """Words as ranges ``starts`` to ``ends`` of ``data``; ``owner`` is the place of each word's text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], inside: np.ndarray) -> Words:
        """The words of texts, A-Z in lower case."""
        data = b"\0".join(texts).lower() + PAD
        edges = np.flatnonzero(np.diff(inside[np.frombuffer(data, np.uint8)], prepend=np.False_))
        starts, ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        return cls(data, starts, ends, np.searchsorted(begins, starts, "right") - 1)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_after(words: Words, chosen: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """crc32 of the chosen words, each as if it followed what ``before`` is the crc32 of."""
    x = np.frombuffer(words.data, np.uint8)
    starts, sizes = words.starts[chosen], (words.ends - words.starts)[chosen]
    crc = np.zeros(len(chosen), np.uint32) if before is None else before.copy()
    for i in np.flatnonzero(sizes > 64):
        crc[i] = zlib.crc32(words.data[starts[i] : starts[i] + sizes[i]], int(crc[i]))
    active, at, crc = np.flatnonzero(sizes <= 64), 0, ~crc
    while len(active):
        crc[active] = CRC_TABLE[(crc[active] ^ x[starts[active] + at]) & 0xFF] ^ (crc[active] >> 8)
        at += 1
        active = active[sizes[active] > at]
    return ~crc
