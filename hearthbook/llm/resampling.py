"""Drawing the documents that look most like a target set, by importance weights of hashed word runs.

Each text is described by its runs of one or more consecutive words, hashed into a fixed
number of buckets.  A bucket's gain says how much more frequent it is in the target than
in the whole corpus; a document's weight is the mean gain of its runs.  Weights plus
Gumbel noise, drawn from a hash of the document's id, are ranked, and the best share is
the sample (sampling without replacement in proportion to the weights).

Texts are worked on as Arrow arrays: words become indices into a dictionary, runs become
pairs of indices, and only distinct words and pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.llm.tables import stored
from hearthbook.llm.words import coded_words, slices
from hearthbook.operators.ordering import number_rows

BUCKETS = 10_000
NOT_A_WORD = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def word_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each text, and for each run length the rows and buckets of its runs.

    A run is hashed as its words joined by one space.
    """
    rows, coded = coded_words(texts, NOT_A_WORD)
    word = coded.indices.to_numpy().astype(np.int64)
    plain = coded.dictionary.cast(pa.binary()).to_pylist()
    spaced = np.array([b" " + w for w in plain] + [None], object)[:-1]
    run, sums = word, np.fromiter(map(zlib.crc32, plain), np.int64, len(plain))
    found = [(rows, sums[run] % buckets)]
    for length in range(2, longest + 1):
        last = word[length - 1 :]
        inside = rows[: len(last)] == rows[length - 1 :]
        pairs = pa.array(run[: len(last)] * len(plain) + last).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        sums = np.fromiter(map(zlib.crc32, spaced[distinct % len(plain)], sums[distinct // len(plain)].tolist()), np.int64, len(distinct))
        run = pairs.indices.to_numpy().astype(np.int64)
        found.append((rows[: len(last)][inside], sums[run[inside]] % buckets))
    return np.bincount(rows, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """Number of word runs of all texts in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, found in word_runs(part.column("text"), longest, buckets)[1]:
                    counts += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())],
        np.int64,
    )


def weigh_texts(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 2) -> DataFrame:
    """Add n_words, n_features (the number of runs) and weight, the mean gain of the runs rounded down.

    Texts without words, null ones included, have weight 0.  Earlier columns of these
    names are replaced.
    """
    added = ["n_words", "n_features", "weight"]
    others = [c for c in docs.columns if c not in added]
    given = docs.select(*(f"`{c}`" for c in others), docs[f"`{text}`"].alias("_text"))
    schema = T.StructType([*given.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in added)])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                n_words, found = word_runs(part.columns[-1], longest, len(gains))
                numbers, sums = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for rows, at in found:
                    ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                    running = np.concatenate(([0], np.cumsum(gains[at])))
                    numbers += np.diff(ends)
                    sums += np.diff(running[ends])
                columns = [pa.array(n_words, pa.int64()), pa.array(numbers), pa.array(sums // np.maximum(numbers, 1))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*others, *added])

    return given.mapInArrow(weighed, schema)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousand times a Gumbel variate that depends on the seed and the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, seed: int = 7,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text", longest: int = 2,
) -> DataFrame:
    """Rank the ``share`` percent of documents drawn towards the ``target`` texts.

    Adds n_words, n_features, weight, score and rank to every document and drops its text.
    rank counts from 1, best score first (ties: smaller id, null ids last), and is null for
    documents not drawn.  Only documents of ``least_words`` words or more are drawn.  Rows
    with equal ids count one by one.  An empty target favours rare runs; empty ``docs`` give
    no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, target_text, longest))
    weighed = weigh_texts(docs, gains, text, longest).drop(text, "score", "rank", "_long")
    scored = stored(
        weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(f"`{doc_id}`"), seed))
        .withColumn("_long", F.col("n_words") >= least_words),
        "resampling-scores",
    )
    drawn = scored.where("_long").count() * share // 100
    order = [F.col("_long").desc(), F.col("score").desc(), F.col(f"`{doc_id}`").asc_nulls_last(), F.col("weight"), F.col("n_words")]
    numbered = number_rows(scored, order, "_place")
    rank = F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank")
    return numbered.select(*(f"`{c}`" for c in scored.columns if c != "_long"), rank)
