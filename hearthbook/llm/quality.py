"""Text quality from overlapping heuristics, without hand labels.

Several simple labellers each vote good, bad or nothing on every document.  Expectation
maximisation over the counts of vote patterns, taken from the whole corpus, estimates how
reliable each labeller is and how likely each pattern is to mean good text.  These
posterior labels then train a linear scorer on hashed word shapes, which also judges
documents on which the labellers are silent or split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.words import CODES, Words, slices, split_words

BUCKETS = 2048


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


LETTER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LETTER[128:] = True
CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SYMBOL = _table("#$%&*+<=>@\\^_`{|}~")
SHOUT = _table("!?")
STOP = _table(".")
# Word shapes: letters of one case look alike, other characters are themselves.
SHAPES = CODES.copy()
SHAPES[LETTER] = CODES[ord("a")]
SHAPES[CAPITAL] = CODES[ord("A")]
SHAPES[48:58] = CODES[ord("0")]

# Share measured, then the range that counts as good and the range outside of which it is bad.
LABELLERS = (
    ("symbols a letter", (0.0, 0.01), (0.0, 0.04)),
    ("words that end in a symbol", (0.0, 0.02), (0.0, 0.15)),
    ("exclamations a word", (0.0, 0.03), (0.0, 0.2)),
    ("capitals a letter", (0.0, 0.1), (0.0, 0.4)),
    ("words equal to the one before", (0.0, 0.05), (0.0, 0.25)),
    ("words that end a sentence", (0.02, 0.3), (0.002, 0.5)),
    ("bytes a word", (3.5, 9.0), (2.5, 14.0)),
)


def _per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[first[1:]] - sums[first[:-1]]


def votes(words: Words, offsets: np.ndarray) -> np.ndarray:
    """One number per row whose base-3 digits are the labellers' votes (0 bad, 1 none, 2 good)."""
    n = np.maximum(words.counts, 1)
    letters = np.maximum(_per_row(LETTER[words.data], offsets), 1)
    last = words.data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    measured = (
        _per_row(SYMBOL[words.data], offsets) / letters,
        _per_row(SYMBOL[last], words.first) / n,
        _per_row(SHOUT[words.data], offsets) / n,
        _per_row(CAPITAL[words.data], offsets) / letters,
        _per_row(repeats(words), words.first) / n,
        _per_row(STOP[last], words.first) / n,
        _per_row(words.ends - words.starts, words.first) / n,
    )
    pattern = np.zeros(len(n), np.int64)
    for x, (_, good, fair) in zip(measured, LABELLERS):
        vote = np.where((x >= good[0]) & (x <= good[1]), 2, np.where((x < fair[0]) | (x > fair[1]), 0, 1))
        pattern = pattern * 3 + np.where(words.counts > 0, vote, 1)
    return pattern


def posterior_labels(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability of good text for each vote pattern, by expectation maximisation.

    Each labeller has, for good and for bad text, its own chance of every vote; votes are
    independent given the text.  At the start each bad vote makes good text less likely.
    """
    patterns = np.array(sorted(counts), np.int64)
    if not len(patterns):
        return {}
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    digits = np.stack([patterns // 3**k % 3 for k in reversed(range(len(LABELLERS)))], axis=1)
    good = 0.95 * 0.15 ** (digits == 0).sum(axis=1)
    for _ in range(rounds):
        log = np.zeros((len(patterns), 2))
        for side, p in enumerate((good, 1 - good)):
            mass = weight * p
            log[:, side] = np.log(mass.sum() + 1)
            for k in range(digits.shape[1]):
                chance = np.bincount(digits[:, k], mass, 3) + 1
                log[:, side] += np.log(chance / chance.sum())[digits[:, k]]
        good = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -50, 50)))
    return dict(zip(patterns.tolist(), good.tolist()))


def repeats(words: Words) -> np.ndarray:
    """Words equal to the one before them in the same text."""
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.first[:-1] < len(again)]] = False
    return again


def shape_shares(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, and the bucket and weight of each.

    A word that repeats the one before has a bucket of its own, any other that of its shape.
    """
    words = split_words(column, SHAPES)
    buckets = (words.hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    buckets[repeats(split_words(column))] = BUCKETS - 1
    return words, buckets, 1 / np.repeat(np.maximum(words.counts, 1), words.counts)


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    bias: float


def _train(x: np.ndarray, y: np.ndarray, rounds: int = 300) -> QualityModel:
    """Logistic regression on soft labels by accelerated gradient steps."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    y = y.astype(np.float32)
    w, before = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    step = np.float32(4 / max(1e-6, float((x * x).sum(axis=1).max(initial=0))))
    for k in range(rounds):
        ahead = w + np.float32(k / (k + 3)) * (w - before)
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / np.float32(max(1, len(x))) + np.float32(1e-5) * ahead
        w, before = ahead - step * slope, w
    return QualityModel(tuple(w[:-1].tolist()), float(w[-1]))


def fit_quality(docs: DataFrame, text: str = "text", sample_rows: int = 8000) -> QualityModel:
    """Learn labeller accuracies from all rows and the scorer from at most ``sample_rows``.

    The sample is an even share of the documents by hash of their text.  There are at most
    3 to the power of the number of labellers vote patterns, so their counts are small.
    """
    texts = docs.select(F.col(text).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(_votes_of(part.column("text")))], names=["pattern"])

    counts = {r["pattern"]: r["count"] for r in texts.mapInArrow(vote, "pattern long").groupBy("pattern").count().collect()}
    labels = posterior_labels(counts)
    total = sum(counts.values())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bucket, share = shape_shares(part.column("text"))
                size = part.num_rows * BUCKETS
                x = np.bincount(words.rows() * BUCKETS + bucket, share, size).astype(np.float32).reshape(-1, BUCKETS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_votes_of(part.column("text"))), pa.array([r.tobytes() for r in x], pa.binary())], names=["pattern", "x"]
                )

    slots = max(1, -(-total // sample_rows))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(slots)) == 0).limit(sample_rows)
    rows = chosen.mapInArrow(describe, "pattern long, x binary").collect()
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows]) if rows else np.zeros((0, BUCKETS), np.float32)
    return _train(x, np.array([labels[r["pattern"]] for r in rows]))


def _votes_of(column: pa.Array) -> np.ndarray:
    words = split_words(column)
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    return votes(words, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; returns doc_id and score.

    Null and texts without words score 0.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bucket, share = shape_shares(part.column("text"))
                sums = np.bincount(words.rows(), weights[bucket] * share, part.num_rows) + model.bias
                scores = np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(sums, -30, 30))), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")
