"""Approximate nearest neighbours on a graph built by NN-descent.

Every vector keeps a list of near ones.  The lists start inside cells cut by random
hyperplanes and improve by joins of neighbours with their neighbours.  A search walks the
same graph greedily: it looks at the neighbours of the best vectors found so far until
nothing better turns up.

Vectors of one cell move together.  What their neighbours lead to is gathered once for
the cell and compared in one matrix product, so a vector is sent to a cell once however
many paths lead to it.  Equal vectors are one node of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored

CHUNK = 8192
FIRST_LOOK = 2048  # vectors of a chunk that give a first bound
LARGEST = 1000.0  # part of a shortened vector


def valid_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) that can be compared.

    Left out are null ids, null and zero vectors, vectors with null or non-finite parts, and
    vectors of another length than most.
    """
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _shortened(rows: DataFrame) -> Column:
    """Vectors as half-precision bytes, which is enough for choosing candidates.

    All are scaled by one factor, which keeps their order and the largest part in range.
    """
    largest = rows.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()[0] or 1.0

    def short(vectors: pd.Series) -> pd.Series:
        return pd.Series([(np.asarray(v, np.float64) * (LARGEST / largest)).astype(np.float16).tobytes() for v in vectors])

    return F.pandas_udf(short, "binary")("vector").alias("short")


def _with_cells(nodes: DataFrame, cell_size: int, sample_rows: int, seed: int) -> DataFrame:
    """Add ``cell``: which side of some random hyperplanes a vector lies on.

    The planes pass through the medians of a sample of at most ``sample_rows`` vectors.
    Cells that still turn out too large are split by hash.
    """
    total = nodes.count()
    depth = max(0, math.ceil(math.log2(max(1, total / cell_size))))
    slots = max(1, -(-total // sample_rows))
    sample = [np.frombuffer(r["short"], np.float16) for r in nodes.where(F.pmod(F.xxhash64("node"), F.lit(slots)) == 0).limit(sample_rows).select("short").collect()]
    if not depth or not sample:
        return nodes.withColumn("cell", F.lit(0).cast("long"))
    points = np.stack(sample).astype(np.float32)
    planes = np.random.Generator(np.random.PCG64(seed)).normal(size=(points.shape[1], depth)).astype(np.float32)
    middle = np.median(points @ planes, axis=0)

    def side(short: pd.Series) -> pd.Series:
        if not len(short):
            return pd.Series([], dtype="int64")
        x = np.frombuffer(b"".join(short), np.float16).reshape(len(short), -1).astype(np.float32)
        return pd.Series(((x @ planes > middle) << np.arange(depth)).sum(axis=1).astype(np.int64))

    sided = nodes.withColumn("side", F.pandas_udf(side, "long")("short"))
    parts = sided.groupBy("side").agg(F.ceil(F.count("*") / (2.0 * cell_size)).alias("parts"))
    return sided.join(parts, "side").withColumn("cell", F.xxhash64("side", F.pmod(F.xxhash64("node"), F.col("parts")))).drop("side", "parts")


def _best(targets: DataFrame, reached: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors reached from each target's cell.

    ``targets`` has cell, node and short, ``reached`` the same without repeats.  A task
    holds the targets of one cell and a chunk of the others at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = None
        ids: list[int] = []
        vectors: list[bytes] = []
        scores = near = own = matrix = None
        others: list[int] = []
        waiting: list[bytes] = []

        def flush() -> None:
            nonlocal scores, near, own, matrix
            if matrix is None:
                own = np.array(ids, np.int64)
                matrix = np.frombuffer(b"".join(vectors), np.float16).reshape(len(ids), -1).astype(np.float32)
                scores, near = np.full((len(ids), k), -np.inf, np.float32), np.full((len(ids), k), -1, np.int64)
            if others:
                other = np.array(others, np.int64)
                found = matrix @ np.frombuffer(b"".join(waiting), np.float16).reshape(len(other), -1).astype(np.float32).T
                found[own[:, None] == other[None, :]] = -np.inf
                # Only what beats a row's k-th score is sorted; at first that is the k-th of a few.
                least = scores[:, -1:]
                if len(other) > k and not np.isfinite(least).all():
                    least = np.maximum(least, np.partition(found[:, :FIRST_LOOK], -k, axis=1)[:, -k, None])
                    least = np.nextafter(least, np.float32(-np.inf))
                row, column = np.nonzero(found > least)
                row = np.concatenate([np.repeat(np.arange(len(own)), k), row])
                values = np.concatenate([scores.ravel(), found[row[scores.size:], column]])
                order = np.lexsort((-values, row))
                starts = np.searchsorted(row[order], np.arange(len(own)))
                top = order[starts[:, None] + np.arange(k)]
                scores, near = values[top], np.concatenate([near.ravel(), other[column]])[top]
                others.clear()
                waiting.clear()

        def result() -> pa.RecordBatch:
            flush()
            known = np.isfinite(scores)
            offsets = np.concatenate(([0], np.cumsum(known.sum(axis=1)))).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.ListArray.from_arrays(pa.array(offsets), pa.array(near[known]))], names=["node", "near"])

        for batch in batches:
            columns = (batch.column(c) for c in ("cell", "other", "node", "short"))
            for place, other, node, short in zip(*(c.to_pylist() for c in columns)):
                if place != cell:
                    if ids:
                        yield result()
                    cell, matrix = place, None
                    for part in (ids, vectors, others, waiting):
                        part.clear()
                if not other:
                    ids.append(node)
                    vectors.append(short)
                elif ids:
                    others.append(node)
                    waiting.append(short)
                    if len(others) == CHUNK:
                        flush()
        if ids:
            yield result()

    both = targets.select("cell", F.lit(0).alias("other"), "node", "short").union(reached.select("cell", F.lit(1), "node", "short"))
    return both.repartition("cell").sortWithinPartitions("cell", "other", "node").mapInArrow(compare, "node long, near array<long>")


def _step(targets: DataFrame, lists: DataFrame, graph: DataFrame, nodes: DataFrame, k: int, hops: int) -> DataFrame:
    """Improve the lists of ``targets`` by what the neighbours of their neighbours are."""
    links = graph.select("node", F.explode(F.slice("near", 1, hops)).alias("to"))
    ways = links.union(links.select("to", "node")).distinct()
    first = targets.select("cell", "node").join(lists, "node").select("cell", F.explode("near").alias("node")).distinct()
    second = first.join(ways, "node").select("cell", F.col("to").alias("node"))
    reached = first.union(second).distinct().join(nodes.select("node", "short"), "node")
    return _best(targets, reached, k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, graph_size: int = 24, hops: int = 12, descents: int = 2,
    steps: int = 3, cell_size: int = 2048, sample_rows: int = 20000,
) -> DataFrame:
    """Find near vectors by inner product for the rows of ``vectors`` named in ``queries``.

    ``vectors`` comes from valid_vectors, ``queries`` holds vec_id.  Returns query_id, rank
    (from 1), vec_id and score, nearest first and ties by smaller vec_id; a query is not its
    own neighbour.  Scores are exact, the choice of neighbours is approximate.  With fewer
    than ``k`` candidates all are returned.
    """
    rows = stored(vectors.withColumn("content", F.xxhash64("vector")), "vectors")
    first = Window.partitionBy("content").orderBy("vec_id")
    members = (
        rows.select("content", "vec_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy("content").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))
    )
    nodes = rows.dropDuplicates(["content"]).select(F.col("content").alias("node"), "vector", _shortened(rows))
    nodes = stored(nodes, "nodes")
    cells = [stored(_with_cells(nodes.drop("vector"), cell_size, sample_rows, seed), "cells") for seed in (1, 2)]
    graph = stored(_best(cells[0], cells[0], graph_size), "graph")
    for turn in range(descents):
        graph = stored(_step(cells[(turn + 1) % 2], graph, graph, nodes, graph_size, hops), "graph")

    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").select("vec_id", F.col("content").alias("node"))
    targets = stored(cells[0].join(asked, "node", "left_semi"), "query-cells")
    lists = stored(graph.join(targets, "node", "left_semi"), "found")
    for _ in range(steps):
        better = stored(_step(targets, lists, graph, nodes, 2 * k, hops), "found")
        same = better.join(lists.withColumnRenamed("near", "old"), "node").where(F.slice("near", 1, k) != F.slice("old", 1, k)).isEmpty()
        lists = better
        if same:
            break

    def products(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([float(np.dot(np.asarray(a, np.float64), np.asarray(b, np.float64))) for a, b in zip(left, right)])

    pairs = lists.select("node", F.explode("near").alias("to")).union(targets.select("node", F.col("node").alias("to")))
    scored = (
        pairs.join(nodes.select("node", F.col("vector").alias("x")), "node")
        .join(nodes.select(F.col("node").alias("to"), F.col("vector").alias("y")), "to")
        .select("node", "to", F.pandas_udf(products, "double")("x", "y").alias("score"))
    )
    found = (
        asked.join(scored, "node").join(members.withColumnRenamed("content", "to"), "to")
        .select(F.col("vec_id").alias("query_id"), F.explode("members").alias("vec_id"), "score")
        .where("query_id <> vec_id")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
