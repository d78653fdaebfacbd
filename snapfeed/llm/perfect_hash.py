"""Minimal perfect hashes over byte strings, looked up for all words of many texts at once.

The keys are hashed into a bitmap twice their number; a key that is alone at its
place sets the bit and is done, the others go on to a smaller bitmap, until none
is left. A key's slot is the number of bits set before its own. A string that is
no key may land on a set bit too, so each slot's own key is stored and compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from snapfeed.llm.words import PAD, Words

_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


def _places(h: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_mix(h ^ np.uint64((level + 1) * int(_ODD) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hashes(data: bytes, starts: np.ndarray, ends: np.ndarray, space: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of byte ranges; ranges of different ``space`` hash apart."""
    left = ends - starts
    h = _mix(space.astype(np.uint64) * _ODD + left.astype(np.uint64) + np.uint64(seed << 32))
    eights, active, at = _eights(data), np.arange(len(starts)), 0
    while len(active):
        more = left[active] - at
        h[active] = _mix(h[active] ^ (eights[starts[active] + at] & _MASK[np.minimum(more, 8)]))
        at += 8
        active = active[more > 8]
    return h


class PerfectHash:
    """Slots 0 to n - 1 for n different keys, each a byte string in a numbered space."""

    def __init__(self, keys: Sequence[bytes], spaces: Sequence[int]):
        if len(set(zip(spaces, keys))) < len(keys):
            raise ValueError("keys must differ")
        data, sizes = b"".join(keys) + PAD, np.array([len(k) for k in keys], np.int64)
        ends, space = np.cumsum(sizes), np.array(spaces, np.int64)
        for self.seed in count():
            h = hashes(data, ends - sizes, ends, space, self.seed)
            if len(np.unique(h)) == len(h):
                break
        slots, self.levels, left, used = np.empty(len(keys), np.int64), [], np.arange(len(keys)), 0
        while len(left):
            places = _places(h[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            before = used + np.cumsum(alone, dtype=np.int32) - alone
            done = alone[places]
            slots[left[done]] = before[places[done]]
            bits = np.packbits(alone, bitorder="little")
            self.levels.append((2 * len(left), bits, before[::8].astype(np.int32)))
            used, left = used + int(alone.sum()), left[~done]
        order = np.argsort(slots)
        self.space = space[order]
        self.keys = [keys[i] for i in order]
        self.data = b"".join(self.keys) + PAD
        self.ends = np.cumsum(sizes[order])
        self.starts = self.ends - sizes[order]

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, words: Words, spaces: np.ndarray) -> np.ndarray:
        """The slot of each word in the space given for it; -1 where it is no key."""
        h = hashes(words.data, words.starts, words.ends, spaces, self.seed)
        found, left = np.full(len(h), -1, np.int64), np.arange(len(h))
        for level, (size, bits, before) in enumerate(self.levels):
            place = _places(h[left], level, size)
            byte = bits[place >> 3]
            hit = byte >> (place & 7).astype(np.uint8) & 1 == 1
            earlier = byte & ((1 << (place & 7)) - 1).astype(np.uint8)
            found[left[hit]] = (before[place >> 3] + np.bitwise_count(earlier))[hit]
            left = left[~hit]
        return self._verified(words, spaces, found)

    def _verified(self, words: Words, spaces: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The slots whose stored key is the word itself, else -1."""
        at = np.flatnonzero(found >= 0)
        slot, size = found[at], (words.ends - words.starts)[at]
        same = (self.space[slot] == spaces[at]) & (self.ends[slot] - self.starts[slot] == size)
        own, stored, active, done = _eights(words.data), _eights(self.data), np.flatnonzero(same), 0
        while len(active):
            more = size[active] - done
            differ = own[words.starts[at[active]] + done] ^ stored[self.starts[slot[active]] + done]
            same[active] = differ & _MASK[np.minimum(more, 8)] == 0
            done += 8
            active = active[(more > 8) & same[active]]
        found[at[~same]] = -1
        return found
