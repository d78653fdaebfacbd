"""Sample subword segmentations without replacement, and decode them.

All ways to cut a text into vocabulary pieces form a lattice, and the pieces'
probabilities make each way more or less likely. Adding Gumbel noise to the
log-probabilities and taking the k largest draws k different segmentations
without replacement. An A* search finds them without listing the rest: every
node stands for all segmentations that share a beginning, and its bound is the
largest perturbed value among them, which can be drawn directly.

Pieces hold a space at their start only, so the lattice splits into words. Each
different word's lattice is solved once and kept for the following texts. What
can follow a place in a word depends on the rest of the word alone, so words
that end alike share that part of their lattices.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SPACE = "▁"  # how the vocabulary writes a space
_MIX = 0x9E3779B97F4A7C15  # odd, so that the upper bits of a product depend on all bits
#: Log-probability of a piece that stands for a single byte.
BYTE_COST = -20.0
#: Lattice edges kept. Beyond, only the words met first stay, up to half as many edges: common words come early.
KEPT_EDGES = 1_200_000
#: Texts whose new words are solved together.
TOGETHER = 100
#: Words whose lattices are solved at once; bounds the memory that this takes.
SOLVED = 4_000


def load_model(path: str | None = None) -> bytes:
    """A SentencePiece model file's content; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class Lattices:
    """The solved lattices of all words met so far, as flat arrays.

    A state is a place within a word. Its edges are pieces, likeliest first, with
    the probability of continuing that way given the state. An edge has the
    summed probability of its state's edges up to this one (``until``, 2 for the
    last), its own log-probability (``chance``), the first edge of the state it
    leads to (``to``, -1 at the word's end), and its ``piece``.
    """

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        known: dict[int, dict[int, tuple[float, int]]] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(self.pieces.get_piece_size()):
            if self.pieces.is_byte(i):
                self.byte_ids[int(self.pieces.id_to_piece(i)[1:-1], 16)] = i
            elif not (self.pieces.is_control(i) or self.pieces.is_unknown(i) or self.pieces.is_unused(i)):
                piece = self.pieces.id_to_piece(i).encode()
                for size, h in enumerate(self._hashes(piece), 1):
                    known.setdefault(size, {}).setdefault(h, (0.0, -1))
                # The scores of merges are ranks; piece frequencies fall about as 1 / rank.
                known[len(piece)][h] = -float(np.log(2 - self.pieces.get_score(i))), i
        # By size, every beginning of a piece: hash, cost and piece id, -1 if it is no piece itself.
        # For the upper bits of a hash, ``near`` has the first beginning with these or larger ones.
        self.beginnings = {}
        for size, found in sorted(known.items()):
            bits = len(found).bit_length() + 2
            hashes, costs, ids = zip(*((h, *found[h]) for h in sorted(found)), ((1 << 64) - 1, 0.0, -1))
            hashes, shift = np.array(hashes, np.uint64), np.uint64(64 - bits)
            near = np.searchsorted(hashes >> shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
            self.beginnings[size] = hashes, np.array(costs), np.array(ids, np.int32), shift, near
        self.words: dict[str, int] = {}  # a word's first edge
        # Arrays with room for more edges; those in use are their beginnings.
        self.room = [np.zeros(0, kind) for kind in (np.float32, np.float32, np.int32, np.int32)]
        self.until, self.chance, self.to, self.piece = self.room
        self.lasting = self.lasting_words = 0

    @staticmethod
    def _hashes(piece: bytes) -> Iterator[int]:
        """The rolling hash of each beginning of a piece."""
        h = 0
        for c in piece:
            h = (h + c + 1) * _MIX % (1 << 64)
            yield h

    def add(self, words: set[str]) -> None:
        """Solve the lattices of words that aren't known yet."""
        if len(self.to) > KEPT_EDGES:
            self.words = dict(islice(self.words.items(), self.lasting_words))
            self.until, self.chance, self.to, self.piece = (a[: self.lasting] for a in self.room)
        words = words - self.words.keys()
        if not words:
            return
        # Words that end alike stand together.
        order = sorted(words, key=lambda word: word[::-1])
        for start in range(0, len(order), SOLVED):
            known = len(self.to)
            solved = self._solve(order[start : start + SOLVED], known)
            end = known + len(solved[0])
            if end > len(self.room[0]):
                self.room = [np.concatenate([a[:known], np.empty(end + end // 4 - known, a.dtype)]) for a in self.room]
            for a, new in zip(self.room, solved):
                a[known:end] = new
            self.until, self.chance, self.to, self.piece = (a[:end] for a in self.room)
        if len(self.to) <= KEPT_EDGES // 2:
            self.lasting, self.lasting_words = len(self.to), len(self.words)

    def read(self, texts: pa.Array) -> list[np.ndarray]:
        """The first edges of each text's words, which are solved if they are new."""
        parts, sizes = split_texts(texts)
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.add(set(words))
        edges = np.fromiter(map(self.words.__getitem__, words), np.int32, len(words))
        return np.split(edges[parts.indices.to_numpy()], np.cumsum(sizes)[:-1])

    def _solve(self, order: list[str], known: int) -> tuple[np.ndarray, ...]:
        """The edges of these words' lattices (until, chance, to, piece), numbered from ``known`` on.

        Words next to each other share the states of the end that they have in common.
        """
        spelled = pc.replace_substring(pa.array(order, pa.large_string()), " ", SPACE)
        spelled = pc.binary_join_element_wise(spelled, *pa.array(["\0", ""], pa.large_string()))
        bounds = np.frombuffer(spelled.buffers()[1], np.int64, len(order) + 1)
        x = np.frombuffer(spelled.buffers()[2], np.uint8, bounds[-1]).astype(np.uint64)
        starts, ends = bounds[:-1], bounds[1:] - 1
        x[ends] = 512  # differs from all bytes
        if SPACE in order:  # not a space, but the character itself: no piece has it
            literal = starts[order.index(SPACE)]
            x[literal : literal + 3] += np.uint64(256)
        lengths = ends - starts + 1
        places = np.arange(len(x))
        left = np.repeat(ends, lengths) - places  # bytes to the word's end
        # Where a word goes on like the one before it to the end, it has the same states.
        differs = x != x[np.repeat(starts - 1, lengths) - left]
        differs[: lengths[0]] = True
        last = np.maximum.reduceat(np.where(differs, places, -1), starts)
        last = np.maximum(last, starts - 1)
        for _ in range(3):  # characters are shared as a whole
            last += (x[np.minimum(last + 1, ends)] & np.uint64(0xC0)) == 0x80
        own = places <= np.repeat(last, lengths)
        # States in order of their distance to the word's end; small numbers sort faster.
        state = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        place = np.empty(len(x), np.int64)
        place[state] = np.cumsum(own[state]) - 1
        state = state[own[state]]
        edges = []
        at = np.flatnonzero(own & (left > 0))
        rolled = np.zeros(len(at), np.uint64)
        covered = np.zeros(len(x), bool)  # bytes of characters that are pieces themselves
        width = np.select([x < 0x80, x < 0xC0, x < 0xE0, x < 0xF0], [1, 0, 2, 3], 4)
        for size, (hashes, costs, ids, shift, near) in self.beginnings.items():
            rolled = (rolled + x[at + (size - 1)] + np.uint64(1)) * np.uint64(_MIX)
            found = near[rolled >> shift]
            early = np.flatnonzero(hashes[found] < rolled)
            while len(early):
                found[early] += 1
                early = early[hashes[found[early]] < rolled[early]]
            alive = np.flatnonzero(hashes[found] == rolled)  # some piece begins like this
            at, rolled, found = at[alive], rolled[alive], found[alive]
            whole = np.flatnonzero(ids[found] >= 0)
            start, found = at[whole], found[whole]
            edges.append((start, size, costs[found], ids[found]))
            if size <= 4:
                alone = start[width[start] == size]
                for i in range(size):
                    covered[alone + i] = True
            longer = np.flatnonzero(left[at] > size)
            at, rolled = at[longer], rolled[longer]
            if not len(at):
                break
        single = np.flatnonzero(own & (left > 0) & ~covered)
        edges.append((single, 1, BYTE_COST, self.byte_ids[x[single].astype(np.uint8)]))
        counts = np.zeros(len(state), np.int64)
        for source, *_ in edges:
            counts[place[source]] += 1
        first = np.cumsum(counts) - counts
        # Each state's longest pieces first, as they are the likeliest.
        free = first.copy()
        source, target = np.empty(counts.sum(), np.int64), np.empty(counts.sum(), np.int64)
        cost, piece = np.empty(len(source)), np.empty(len(source), np.int32)
        for start, size, costs, ids in reversed(edges):
            leaves = place[start]
            edge = free[leaves]
            free[leaves] += 1
            source[edge], target[edge], cost[edge], piece[edge] = leaves, place[start + size], costs, ids

        # Backwards: the log-sum over all ways from a state to its word's end.
        rest = np.zeros(len(state))
        levels = np.searchsorted(left[state], np.arange(1, lengths.max() + 1))
        for a, b in zip(levels[:-1], levels[1:]):
            own = a + np.flatnonzero(counts[a:b])  # no piece starts within a character
            if len(own):
                some = slice(first[a], first[b] if b < len(state) else None)
                rest[own] = np.logaddexp.reduceat(cost[some] + rest[target[some]], first[own] - first[a])
        chance = np.minimum(cost + rest[target] - rest[source], 0.0)
        mass = np.exp(chance)
        total = np.cumsum(mass)
        until = total - (total - mass)[first[source]]
        until[(first + counts)[counts > 0] - 1] = 2.0
        self.words.update(zip(order, (first[place[starts]] + known).tolist()))
        to = np.where(counts[target] > 0, first[target] + known, -1)
        return until.astype(np.float32), chance.astype(np.float32), to.astype(np.int32), piece

    def siblings(self, edge: int) -> np.ndarray:
        """All edges of the state that this one leaves."""
        a = b = edge
        while a and self.until[a - 1] < 2:
            a -= 1
        while self.until[b] < 2:
            b += 1
        return np.arange(a, b + 1)

    def walk(self, edges: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each state to its word's end: all edges in reading order, and each way's length.

        States are given by their first edge; -1 is a word's end. A way depends on
        its state and its 64-bit seed alone.
        """
        who = np.flatnonzero(edges >= 0)
        number, random = edges[who], seeds[who]
        lengths = np.zeros(len(edges), np.int64)
        steps = []
        while len(who):
            random = random * np.uint64(0x5851F42D4C957F2D) + np.uint64(0x14057B7EF767814F)
            drawn = (random >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
            late = np.flatnonzero(drawn >= self.until[number])
            while len(late):
                number[late] += 1
                late = late[drawn[late] >= self.until[number[late]]]
            steps.append((who, number))
            lengths[who] += 1
            number = self.to[number]
            more = np.flatnonzero(number >= 0)
            who, number, random = who[more], number[more], random[more]
        first = np.cumsum(lengths) - lengths
        path = np.empty(lengths.sum(), np.int32)
        for i, (who, number) in enumerate(steps):
            path[first[who] + i] = number
        return path, lengths


@lru_cache(maxsize=1)
def _lattices(model: bytes) -> Lattices:
    """The solved words of this Python process, kept from one task to the next."""
    return Lattices(model)


def split_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts that no piece reaches across, and each text's number of them.

    A part is a word with the spaces before it, spaces that no word follows, a line
    break or a literal ``SPACE``. The vocabulary puts a space before a text; null
    and empty texts have no parts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    before = pc.if_else(pc.equal(pc.binary_length(texts), 0), *pa.array(["", " "], pa.large_string()))
    texts = pc.binary_join_element_wise(before, texts, pa.scalar("", pa.large_string()))
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    x = np.frombuffer(texts.buffers()[2] or b"", np.uint8, bounds[-1])
    starts = np.zeros(len(x) + 3, bool)
    starts[1 : len(x)] = (x[1:] == ord(" ")) & (x[:-1] != ord(" "))
    alone = np.flatnonzero(x == ord("\n"))
    starts[alone] = starts[alone + 1] = True
    alone = np.flatnonzero(x == SPACE.encode()[0])
    alone = alone[(x[alone + 1] == SPACE.encode()[1]) & (x[alone + 2] == SPACE.encode()[2])]
    starts[alone] = starts[alone + 3] = True
    starts[bounds[:-1]] = True
    starts = np.flatnonzero(starts[: len(x)])
    parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(x))), texts.buffers()[2])
    return parts.dictionary_encode(), np.diff(np.searchsorted(starts, bounds))


def split_words(text: str) -> list[str]:
    """The parts of one text that no piece reaches across."""
    return split_texts(pa.array([text]))[0].to_pylist()


def _below(places: np.ndarray, bound: float, random: np.random.Generator) -> np.ndarray:
    """Gumbel values with these locations, given that none exceeds ``bound``."""
    return places - np.log(np.exp(places - bound) - np.log(random.random(len(places))))


def _search(lattices: Lattices, starts: np.ndarray, k: int, seed: int) -> Generator[tuple, tuple, list[tuple]]:
    """The search over one text, whose words begin at the edges ``starts``.

    Yields the arguments of each walk through the lattices that it needs and is
    sent the outcome, so that many searches can share a walk.
    """
    random = np.random.default_rng(seed)
    bound = -np.log(-np.log(random.random()))
    seeds = lambda n: random.integers(1 << 64, size=n, dtype=np.uint64)
    path, lengths = yield starts, seeds(len(starts))
    fresh, before = 0, 0.0
    # A node holds all segmentations that share `path` before `at` and take none of the edges `taken` there.
    queue: list[tuple] = []
    found, count = [], 0
    while True:
        chances = lattices.chance[path[fresh:]].astype(np.float64)
        reached = before + np.cumsum(chances)
        found.append((lattices.piece[path], float(reached[-1]) if len(reached) else before))
        # Random numbers have 53 bits, so no value lies over 37 above its place: leaving the path
        # later than this can neither be drawn next nor set the threshold.
        wanted = k - len(found) + 1
        stop = 0
        values = np.zeros(0)
        while stop < len(chances):
            part = slice(stop, stop + 400)
            left = reached[part] - chances[part] + np.log(-np.expm1(chances[part]))
            values = np.concatenate([values, np.where(left > -np.inf, _below(left, bound, random), -np.inf)])
            stop = part.stop
            if len(values) >= wanted and np.partition(values, -wanted)[-wanted] > reached[min(stop, len(chances)) - 1] + 37:
                break
        likely = np.argpartition(values, -wanted)[-wanted:] if len(values) > wanted else np.arange(len(values))
        for i in likely.tolist():
            if values[i] > -np.inf:
                count += 1
                start = float(reached[i] - chances[i])
                heapq.heappush(queue, (-values[i], count, path, lengths, fresh + i, start, (path[fresh + i],)))
        if not queue or len(found) == k:
            break

        value, _, path, lengths, at, before, taken = heapq.heappop(queue)
        bound = -value
        others = np.array([e for e in lattices.siblings(path[at]) if e not in taken])
        weights = np.exp(lattices.chance[others].astype(np.float64))
        until = np.cumsum(weights)
        edge = others[min(np.searchsorted(until, random.random() * until[-1], side="right"), len(others) - 1)]
        if len(others) > 1:
            count += 1
            value = _below(np.array([before + np.log(weights[others != edge].sum())]), bound, random)[0]
            heapq.heappush(queue, (-value, count, path, lengths, at, before, (*taken, edge)))
        ends = np.cumsum(lengths)
        word = int(np.searchsorted(ends, at, side="right"))
        rest = np.append(lattices.to[edge], starts[word + 1 :])
        more, more_lengths = yield rest, seeds(len(rest))
        more_lengths[0] += at + 1 - (ends[word] - lengths[word])
        path, lengths = np.concatenate([path[:at], [edge], more]), np.concatenate([lengths[:word], more_lengths])
        fresh, before = at + 1, before + float(lattices.chance[edge])
    threshold = -queue[0][0] if queue else -np.inf
    out = []
    for ids, chance in found:
        over = chance - threshold
        out.append((ids, chance, 0.0 if over > 30 else float(over) if over < -30 else float(np.log(-np.expm1(-np.exp(over))))))
    return out


def sample(lattices: Lattices, texts: list[list[str]], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, up to k different segmentations, drawn without replacement: (piece ids, log-probability, log-inclusion).

    A text is given as its split words, all known to ``lattices``, and its draw
    depends on its own seed alone. The last value is the log-probability that the
    segmentation is among the drawn ones, given the first perturbed value that
    wasn't; weighting by probability over inclusion makes averages over the
    sample unbiased. A text with fewer segmentations gives them all, an empty
    text its one empty one.
    """
    return _sample(lattices, [np.array([lattices.words[word] for word in words], np.int32) for words in texts], k, seeds)


def _sample(lattices: Lattices, starts: list[np.ndarray], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """``sample`` for texts given by the first edges of their words."""
    searches = [_search(lattices, own, k, seed) for own, seed in zip(starts, seeds)]
    out: list[list[tuple]] = [[] for _ in starts]
    asked = {i: next(search) for i, search in enumerate(searches)}
    while asked:
        path, lengths = lattices.walk(*map(np.concatenate, zip(*asked.values())))
        ends = np.append(0, np.cumsum(lengths))
        a, again = 0, {}
        with np.errstate(over="ignore", divide="ignore"):  # impossible ways lie at minus infinity
            for i, (states, _) in asked.items():
                b = a + len(states)
                try:
                    again[i] = searches[i].send((path[ends[a] : ends[b]], lengths[a:b]))
                except StopIteration as done:
                    out[i] = done.value
                a = b
        asked = again
    return out


def sample_segmentations(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", k: int = 2, seed: int = 0
) -> DataFrame:
    """k sampled encodings of every whole text: (id, sample, pieces, log_probability, log_inclusion).

    ``sample`` counts from 1 in the order drawn. The draw depends on the id, the
    seed and the text alone. Null texts are encoded like empty ones, as no
    pieces; rows with equal ids and texts get equal samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                ids, texts = batch.slice(start, TOGETHER).columns
                ids = ids.to_pylist()
                samples = _sample(lattices, lattices.read(texts), k, [xxh64_intdigest(str(row), seed) for row in ids])
                rows = [(row, n, *drawn) for row, drawns in zip(ids, samples) for n, drawn in enumerate(drawns, 1)]
                row, n, pieces, probability, inclusion = zip(*rows)
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.string()), pa.array(n, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(pieces)),
                     pa.array(probability, pa.float64()), pa.array(inclusion, pa.float64())],
                    names=["row", "sample", "pieces", "log_probability", "log_inclusion"],
                )

    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).cast("string").alias("row"), F.col(text_col).alias("text")).mapInArrow(
        encode, "row string, sample int, pieces array<int>, log_probability double, log_inclusion double"
    )
    return rows.select(F.col("row").cast(kind).alias(id_col), "sample", "pieces", "log_probability", "log_inclusion")


class Spelling:
    """Spells the texts of many rows of pieces at once."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.get_piece_size())
        # What each piece stands for within a text, then what it stands for at its start; null where that isn't fixed.
        self.texts = pa.array([self._within(i) for i in ids] + [self._within(i) and self._first(i) for i in ids], pa.large_binary())

    def _within(self, piece: int) -> bytes | None:
        if self.pieces.is_byte(piece):
            return bytes([int(self.pieces.id_to_piece(piece)[1:-1], 16)])
        if self.pieces.is_control(piece) or self.pieces.is_unknown(piece) or self.pieces.is_unused(piece):
            return None
        return self.pieces.id_to_piece(piece).replace(SPACE, " ").encode()

    def _first(self, piece: int) -> bytes:
        return self._within(piece) if self.pieces.is_byte(piece) else self.pieces.decode([piece]).encode()

    def spell(self, rows: pa.ListArray) -> pa.Array:
        """Each row's text; null for a null row."""
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        ids = rows.flatten()
        known = len(self.texts) // 2
        if len(ids) and not ids.null_count and 0 <= pc.min(ids).as_py() <= pc.max(ids).as_py() < known:
            ids = ids.to_numpy().copy()
            ids[ends[:-1][sizes > 0]] += known
            parts = self.texts.take(pa.array(ids))
            bounds = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1)[ends]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds), parts.buffers()[2]])
            if not parts.null_count:
                try:
                    return pc.if_else(rows.is_valid(), texts.cast(pa.string()), pa.scalar(None, pa.string()))
                except pa.ArrowInvalid:  # bytes that make no character
                    pass
        return pa.array([None if row is None else self.pieces.decode(row) for row in rows.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _spelling(model: bytes) -> Spelling:
    """The pieces' texts, kept by this Python process from one task to the next."""
    return Spelling(model)


def decode_pieces(encoded: DataFrame, model: bytes, pieces_col: str = "pieces", out_col: str = "text") -> DataFrame:
    """All rows and columns, with the text that the pieces spell; a null array gives null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = _spelling(shared.value)
        for batch in batches:
            # A few rows at a time, as each piece takes some memory meanwhile.
            parts = [spelling.spell(batch.slice(start, TOGETHER)) for start in range(0, len(batch), TOGETHER)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn(out_col, decode(F.col(pieces_col)))
