"""Identify the language of a text from averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, and a linear
softmax reads the language from it. Embeddings and classifier are trained
together by stochastic gradient descent in numpy on a bounded sample of labelled
rows. Scores are calibrated, but they only weigh the learned languages against
each other: a text in any other language still gets a high one. So a text is
rejected by how common its n-grams are in the language found, when they are
rarer than in nearly all correctly labelled texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SIZES = (2, 3, 4)
DIMENSIONS = 16
#: How far the mean over one n-gram may lie off by chance; over n of them, by the square root of n less.
CHANCE = 5.0
#: A text without any letter, or none at all.
UNDETERMINED = "und"
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def subwords(text: bytes) -> np.ndarray:
    """The buckets of all n-grams of a UTF-8 text; anything but letters counts as a word's edge."""
    folded = b" " + b" ".join(text.translate(_FOLD).split()) + b" "
    x = np.frombuffer(folded, np.uint8).astype(np.uint32)
    found = []
    rolled = x
    for size in range(2, max(SIZES) + 1):
        if len(x) < size:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + x[size - 1 :]
        if size in SIZES:
            found.append(((rolled ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(18))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class LanguageModel:
    """Calibrated scores by n-gram bucket; ``rejects_below`` is the least familiarity of an accepted text."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    rejects_below: float
    #: Logarithm of each bucket's share of a language's n-grams.
    common: np.ndarray

    def judge(self, text: bytes) -> tuple[str, float, float]:
        """The likeliest language, its score and the text's familiarity in it."""
        grams = subwords(text)
        logits = self.bias + (self.weights[grams].mean(0) if len(grams) else 0)
        e = np.exp(logits - logits.max())
        best = int(e.argmax())
        known = familiarity(self.common[grams, best].mean(), len(grams)) if len(grams) else 0.0
        return self.languages[best], float(e[best] / e.sum()), float(known)


def familiarity(common: float, grams: int) -> float:
    """Mean logarithm of the n-grams' shares, with an allowance for chance in short texts."""
    return common + CHANCE / grams**0.5


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 8, rate: float = 1.0, seed: int = 7, lost: float = 0.001) -> LanguageModel:
    """Train on (language, buckets, their shares of the text). ``lost``: share of right texts that may be rejected.

    A fifth of the rows is kept from training to calibrate the scores and the limit of rejection.
    """
    languages = sorted({r[0] for r in rows})
    truth = np.array([languages.index(r[0]) for r in rows], np.int64)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    kept, learned = order[: len(rows) // 5], order[len(rows) // 5 :]
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(some: np.ndarray) -> np.ndarray:
        x = np.zeros((len(some), BUCKETS), np.float32)
        for i, r in enumerate(some):
            x[i, rows[r][1]] = rows[r][2]
        return x

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(learned), 32):
            some = learned[start : start + 32]
            x = dense(some)
            hidden = x @ embedding
            wrong = _softmax(hidden @ output + bias)
            wrong[np.arange(len(some)), truth[some]] -= 1
            wrong /= len(some)
            back = wrong @ output.T
            output -= step * hidden.T @ wrong
            bias -= step * 0.1 * wrong.sum(0)
            # A bucket holds a small share of a text, so its embedding takes larger steps.
            embedding -= step * 200 * (x.T @ back)
    weights = embedding @ output
    seen = np.full((BUCKETS, len(languages)), 0.01 / BUCKETS)
    for r in learned:
        seen[rows[r][1], truth[r]] += rows[r][2] / max(1, (truth[learned] == truth[r]).sum())
    common = np.log(seen / seen.sum(0)).astype(np.float32)
    rejects_below = -np.inf
    if len(kept):
        logits = np.concatenate([dense(kept[i : i + 256]) @ weights for i in range(0, len(kept), 256)]) + bias
        right = np.arange(len(kept)), truth[kept]
        scale = min(np.geomspace(0.05, 4, 40), key=lambda s: -np.log(_softmax(logits * s)[right] + 1e-12).mean())
        weights, bias = weights * scale, bias * scale
        scores = _softmax(logits * scale)
        known = [
            familiarity(rows[r][2] @ common[rows[r][1], truth[r]], 1 / rows[r][2].min())
            for r in kept[scores.argmax(1) == truth[kept]]
        ]
        # A small sample lacks the rarest texts: the limit lies four deviations below the mean at least.
        rejects_below = float(min(np.quantile(known, lost), np.mean(known) - 4 * np.std(known))) if known else -np.inf
    return LanguageModel(languages, weights.astype(np.float32), bias, rejects_below, common)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", sample_rows: int = 4000) -> LanguageModel:
    """Fit a model on about ``sample_rows`` rows with a text and a language, chosen by the hash of their key.

    The texts stay on the executors: the driver gets the n-gram shares of the
    sampled rows, at most one number for each bucket. Each row teaches as a
    whole and by one short passage, as short texts are judged too.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    total = labelled.where(F.col(lang_col).isNotNull()).count()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = usable.where(F.pmod(F.xxhash64(F.lit(0), F.col(key_col)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(2 * sample_rows)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = text.split()
                at = len(text) % len(words) if words else 0
                for piece in (text, b" ".join(words[at : at + 8])):
                    buckets, n = np.unique(subwords(piece), return_counts=True)
                    if len(buckets):
                        # Sorted buckets as steps, and small counts: they pack to a fraction of their size.
                        packed = zlib.compress(np.diff(buckets.astype("<u2"), prepend=np.uint16(0)).tobytes() + n.astype("<u4").tobytes(), 1)
                        yield pd.DataFrame({"lang": [lang], "packed": [packed]})

    columns = chosen.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))

    def unpacked(row: Row) -> tuple[str, bytes, bytes]:
        data = zlib.decompress(row["packed"])
        size = len(data) // 6
        buckets, n = np.cumsum(np.frombuffer(data, "<u2", size), dtype="<u2"), np.frombuffer(data, "<u4", size, 2 * size)
        return row["lang"], buckets.astype("<i4").tobytes(), (n / n.sum()).astype("<f4").tobytes()

    found = sorted(unpacked(row) for row in columns.mapInPandas(shares, "lang string, packed binary").collect())
    if not found:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), -np.inf, np.zeros((BUCKETS, 1), np.float32))
    return fit([(lang, np.frombuffer(b, "<i4"), np.frombuffer(s, "<f4")) for lang, b, s in found])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """All rows and columns, with a struct (lang, score, rejected) of that name.

    Whole texts are read. Null texts and texts without a letter are ``und`` with
    score 0, and rejected. So are texts in a language that the model has not learned.
    """

    @F.arrow_udf("lang string, score double, familiarity double")
    def best(texts: pa.Array) -> pa.Array:
        # Only a few texts become Python objects at a time.
        judged = [model.judge(text or b"") for at in range(0, len(texts), 500) for text in texts.slice(at, 500).to_pylist()]
        kinds = {"lang": pa.string(), "score": pa.float64(), "familiarity": pa.float64()}
        return pa.StructArray.from_arrays([pa.array([j[i] for j in judged], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    marked = docs.withColumn(out_col, F.struct(known.alias("known"), best(F.col(text_col).cast("binary")).alias("best")))
    found = F.col(out_col)
    score = F.when(found["known"], found["best"]["score"]).otherwise(0.0)
    return marked.withColumn(
        out_col,
        F.struct(
            F.when(found["known"], found["best"]["lang"]).otherwise(UNDETERMINED).alias("lang"),
            score.alias("score"),
            (~found["known"] | (found["best"]["familiarity"] < model.rejects_below)).alias("rejected"),
        ),
    )
