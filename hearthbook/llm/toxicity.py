"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text, one from toxic and one from
ordinary documents.  A stretch of text that recurs in toxic documents compresses
better with the first.  Windows are words in pieces of at most eight letters.  A window
counts as suspect or as toxic when the toxic dictionary saves at least so many bytes over
the ordinary one; both thresholds are calibrated.  A logistic curve, fitted on the same
labelled rows, turns the numbers and shares of such words into a score from 0 to 1.

Before compression each letter becomes four arbitrary bytes that depend on it and the two
letters before it.  One short word is then long enough for a dictionary match to outweigh
the cost of a zstandard frame, and chance matches of single syllables do not count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.held import held

LETTERS = re.compile(r"[^\W\d_]+")
PIECE = 8
# Words and pieces whose savings a task remembers, which bounds its memory.
MEMO_WORDS = 150_000
_WIDE = np.random.Generator(np.random.PCG64(3)).integers(0, 256, (65521, 4), dtype=np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    saved: tuple[int, int]
    weights: tuple[float, ...]


def widened(text: str) -> bytes:
    letters = np.frombuffer(b"  " + text.encode(), np.uint8).astype(np.int64)
    return _WIDE[(letters[2:] + 257 * letters[1:-1] + 66049 * letters[:-2]) % len(_WIDE)].tobytes()


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall((text or "").lower())


def _contexts(texts: list[str]) -> Counter:
    """For each word start, the number of different words it follows.

    Counting neighbours rather than occurrences keeps copied documents from making
    their own words look typical of a class.
    """
    seen: dict[str, set[int]] = defaultdict(set)
    for text in texts:
        before = 0
        for word in words_of(text):
            for n in range(4, PIECE):
                if len(word) >= n:
                    seen[" " + word[:n]].add(before)
            if len(word) < PIECE:
                seen[f" {word} "].add(before)
            before = hash(word)
    return Counter({start: len(found) for start, found in seen.items()})


def _telling(own: Counter, own_docs: int, other: Counter, other_docs: int) -> list[str]:
    """Word starts much more frequent in one class, none of them a start of another."""
    least = max(5, own_docs // 100)
    gain = {
        f: n * np.log(n / own_docs / ((other[f] + 0.5) / other_docs))
        for f, n in own.items()
        if n >= least and n / own_docs > 12 * (other[f] + 0.5) / other_docs
    }
    chosen: list[str] = []
    for f in sorted(gain, key=lambda f: (-gain[f], f)):
        if not any(f.startswith(g.rstrip()) or g.startswith(f.rstrip()) for g in chosen):
            chosen.append(f)
    longer = {f: [g for g in gain if g.startswith(f.rstrip()) and own[g] >= 0.8 * own[f]] for f in chosen}
    return [max([f, *longer[f]], key=lambda g: (len(g), g)) for f in chosen]


class _Savings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by word."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.pieces: dict[str, int] = {}
        self.compress = [self._compressor(x) for x in (toxic, ordinary)]

    @staticmethod
    def _compressor(content: bytes):
        params = zstandard.ZstdCompressionParameters(
            window_log=19, hash_log=18, chain_log=19, search_log=11, min_match=6, target_length=64,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False,
        )
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=params).compress

    def _piece(self, piece: str) -> int:
        if piece not in self.pieces:
            if len(self.pieces) >= MEMO_WORDS:
                self.pieces.clear()
            wide = widened(piece)
            self.pieces[piece] = len(self.compress[1](wide)) - len(self.compress[0](wide))
        return self.pieces[piece]

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        marked = f" {word} "
        saved = max(self._piece(marked[i : i + PIECE]) for i in range(0, max(1, len(marked) - 1), PIECE))
        self[word] = saved
        return saved


def _savings(toxic: bytes, ordinary: bytes) -> _Savings:
    return held(("toxicity", toxic, ordinary), lambda: _Savings(toxic, ordinary))


def _features(suspect: np.ndarray, toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers and shares of the words that pass each threshold, on a log scale."""
    words = np.maximum(words, 1)
    columns = [f for hits in (suspect, toxic) for f in (np.log1p(hits), np.log1p(200 * hits / words))]
    return np.stack([np.ones(len(words)), *columns], axis=1).astype(float)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def _sampled_texts(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, toxic: str, rows_per_class: int) -> dict[int, list[str]]:
    """At most ``rows_per_class`` different texts of each class, the first in hash order.

    Only ids and hashes are joined with the labels; then the few chosen texts are fetched.
    """
    whole = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    marked = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    different = whole.select("id", "hash").join(marked, "id").groupBy("toxic", "hash").agg(F.min("id").alias("id"))
    chosen = reduce(DataFrame.union, [different.where(F.col("toxic") == c).orderBy("hash").limit(rows_per_class) for c in (0, 1)])
    found: dict[int, dict[int, str]] = {0: {}, 1: {}}
    for row in whole.join(F.broadcast(chosen), ["id", "hash"]).orderBy("hash").toLocalIterator():
        found[row.toxic][row.hash] = row.text
    return {label: list(texts.values()) for label, texts in found.items()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", rows_per_class: int = 3000
) -> ToxicityModel:
    """Fit on the texts of at most ``rows_per_class`` labelled rows of each class.

    ``labels`` holds ``doc_id`` and ``toxic``, 0 or 1; other rows are left out.  The sample is
    the same on every run.  With one class only, every text scores near that class.
    """
    sample = _sampled_texts(docs, labels, text, doc_id, toxic, rows_per_class)
    own, other = _contexts(sample[1]), _contexts(sample[0])
    docs = max(1, len(sample[1])), max(1, len(sample[0]))
    telling = _telling(own, docs[0], other, docs[1])
    starts = tuple(t.rstrip() for t in telling)
    prose = [f for f, n in other.most_common(6000) if n > 1 and not (starts and f.startswith(starts))][:3000]
    shared = b"".join(widened(f) for f in reversed(prose)) or widened(" the ")
    toxic_dictionary = b"".join(widened(f) for f in reversed(telling)) + shared
    savings = _Savings(toxic_dictionary, shared)
    y = np.array([0] * len(sample[0]) + [1] * len(sample[1]))
    saved = [np.array([savings[w] for w in words_of(t)], np.int64) for t in sample[0] + sample[1]]
    sizes = np.array([len(s) for s in saved])
    passing = [np.array([(s >= least).sum() for s in saved]) for least in range(20)]
    best: tuple[float, tuple[int, int], np.ndarray] | None = None
    for low in range(1, 10):
        for high in range(low + 1, 20):
            x = _features(passing[low], passing[high], sizes)
            weights = _logistic(x, y)
            p = np.clip(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), 1e-9, 1 - 1e-9)
            loss = -np.mean(np.where(y == 1, np.log(p), np.log(1 - p))) if len(y) else 0.0
            if best is None or loss < best[0] - 1e-6:
                best = (loss, (low, high), weights)
    return ToxicityModel(toxic_dictionary, shared, best[1], tuple(best[2].tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the score of each whole text; null and empty texts hold no toxic word."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        savings, (low, high) = _savings(model.toxic, model.ordinary), model.saved
        weights = np.array(model.weights)
        for texts in batches:
            suspect, toxic, sizes = np.zeros((3, len(texts)))
            for i, value in enumerate(texts):
                found = words_of(value)
                sizes[i] = len(found)
                saved = [s for s in map(savings.__getitem__, found) if s >= low]
                suspect[i], toxic[i] = len(saved), sum(s >= high for s in saved)
            yield pd.Series(1 / (1 + np.exp(-np.clip(_features(suspect, toxic, sizes) @ weights, -30, 30))))

    return docs.withColumn(score, scored(F.col(text)))
