"""Removing passages that repeat across documents.

A passage is a window of consecutive words.  Candidates come from difference-cover
anchors: shorter runs of words are hashed only where their place in the text, modulo a
period, lies in a difference cover.  For any two places there is a common shift that puts
both on the cover, so two equal windows always share an anchor at the same depth.  Only
windows around anchors seen in several documents are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored
from hearthbook.llm.words import RUN_BASE, Words, run_hashes, slices, split_words

# Anchors only choose candidates, so 48 bits do, and they shuffle in fewer bytes.
ANCHOR_SHIFT = np.uint64(16)
SECOND_BASE = np.uint64(0xA24BAED4963EE407)


@lru_cache(8)
def difference_cover(period: int) -> tuple[int, ...]:
    """The first smallest set of residues whose differences give every residue."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return ()


def _anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of every anchor of texts long enough to hold a window."""
    period = window - anchor + 1
    on_cover = np.isin(np.arange(period), difference_cover(period))
    counts, places = np.repeat(words.counts, words.counts), words.positions()
    at = np.flatnonzero(on_cover[places % period] & (places + anchor <= counts) & (counts >= window))
    return words.rows()[at], places[at], run_hashes(words.hashes, at, anchor)


def _covered(sizes: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark, over the words of all rows, those in [start, end) of their row."""
    edges = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(edges, first[rows] + np.clip(starts, 0, sizes[rows]), 1)
    np.add.at(edges, first[rows] + np.clip(ends, 0, sizes[rows]), -1)
    return np.cumsum(edges)[:-1] > 0


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry of a list column."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50, anchor: int = 20
) -> DataFrame:
    """Remove each word inside a window that also starts in a document with a smaller id.

    Returns doc_id, text (the words left, joined by single spaces), n_words and n_removed,
    one row for each input row.  Words are runs of anything but ASCII white space.  All
    windows are judged on the input.  Null and empty texts have no words; rows with a
    null id keep all their words and take none from others.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, place, found = _anchors(split_words(part.column("text")), window, anchor)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(place, pa.int32()), pa.array((found >> ANCHOR_SHIFT).view(np.int64))],
                    names=["doc_id", "place", "anchor"],
                )

    marks = rows.where("doc_id is not null").mapInArrow(anchors, f"doc_id {id_type}, place int, anchor long")
    shared = marks.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    places = stored(
        marks.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places")), "shared-anchors"
    )

    # Later copies of a whole text lose all their windows to the first copy, so only the
    # first is compared further.  `twin` tells apart different texts under one id.
    keyed = rows.withColumn("content", F.xxhash64("text"))
    known = keyed.select("doc_id", "content").where("doc_id is not null").distinct()
    first = known.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    twins = known.groupBy("doc_id").agg(F.count("*").alias("n"))
    known = (
        known.join(first, "content")
        .join(twins, "doc_id")
        .join(places, "doc_id", "left")
        .select("doc_id", "content", (F.col("doc_id") > F.col("first_id")).alias("copy"),
                F.when(F.col("n") > 1, F.col("content")).otherwise(F.lit(0)).alias("twin"), "places")
        .withColumn("places", F.when(~F.col("copy"), F.col("places")))
    )
    texts = keyed.join(known.hint("shuffle_hash"), ["doc_id", "content"], "left")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                row, place = _lists(part.column("places"))
                near = _covered(words.counts, row, place + anchor - window, place + 1, words.first)
                at = np.flatnonzero(near & (words.positions() + window <= np.repeat(words.counts, words.counts)))
                of = pa.array(words.rows()[at])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(of), part.column("twin").take(of), pa.array(words.positions()[at], pa.int32()),
                     pa.array(run_hashes(words.hashes, at, window, RUN_BASE).view(np.int64)),
                     pa.array((run_hashes(words.hashes, at, window, SECOND_BASE) >> np.uint64(48)).astype(np.uint16).view(np.int16))],
                    names=["doc_id", "twin", "place", "window", "check"],
                )

    # No filter here: the plan then shuffles the texts once, for this and for the last step.
    seen = texts.select("doc_id", "twin", "text", "places").mapInArrow(
        windows, f"doc_id {id_type}, twin long, place int, window long, check short"
    )
    earliest = seen.groupBy("window", "check").agg(F.min("doc_id").alias("a"))
    repeated = (
        seen.join(earliest, ["window", "check"])
        .where("doc_id > a")
        .groupBy("doc_id", "twin")
        .agg(F.collect_list("place").alias("repeats"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t.encode().split() for t in part.column("text").to_pylist()]
                sizes = np.array([len(t) for t in texts], np.int64)
                start = np.concatenate(([0], np.cumsum(sizes)))
                row, place = _lists(part.column("repeats"))
                gone = _covered(sizes, row, place, place + window, start)
                copies = part.column("copy").to_pylist()
                kept, removed = [], []
                for i, words in enumerate(texts):
                    mask = gone[start[i] : start[i + 1]]
                    if copies[i] and len(words) >= window:
                        mask = np.ones(len(words), bool)
                    removed.append(int(mask.sum()))
                    if removed[-1]:
                        words = [words[k] for k in np.flatnonzero(~mask)]
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.string()), pa.array(sizes), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return (
        texts.join(repeated.hint("shuffle_hash"), ["doc_id", "twin"], "left")
        .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "repeats")
        .mapInArrow(clean, f"doc_id {id_type}, text string, n_words long, n_removed long")
    )
