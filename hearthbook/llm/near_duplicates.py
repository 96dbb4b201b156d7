"""Near-duplicate documents by ProbMinHash, banding and verification.

Each text becomes a weighted set of word shingles.  ProbMinHash lets every shingle arrive
at random registers as a Poisson process whose rate is its weight; each register keeps
the first arrival, and arrivals after the time by which all registers are filled are never
drawn.  Two texts then agree in a register with a chance equal to their probability
Jaccard similarity.  Bands of registers give candidates, and candidates are compared by
the exact Jaccard similarity of their shingles.

Equal texts are compared as one.  In a band's bucket every text is first compared with two
leaders, which joins large groups at little cost.  Later passes draw new leaders for buckets
whose members are still in different groups, as long as many comparisons are left and each pass
saves half of them.  Buckets that still hold several groups are then compared in full, block by
block, so that all texts that share a bucket are either in one group or known to be too different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.graphs import components
from hearthbook.llm.tables import stored
from hearthbook.llm.words import FOLDED_CODES, RUN_BASE, mixed, run_hashes, slices, split_words

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Blocks of a bucket hold about this many texts and bytes of shingles, which bounds a task's memory.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 4 << 20
# So many comparisons for each text are made in full rather than saved by another pass of leaders.
FEW_COMPARISONS = 500
# What a shingle weighs more than 1 at most, however often it is repeated.
REPEAT_WEIGHT = 0.001


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each different shingle, ordered by row.

    A text of fewer words than ``width``, but not none, is one shingle.
    """
    words = split_words(column, FOLDED_CODES)
    counts = np.repeat(words.counts, words.counts)
    at = np.flatnonzero(words.positions() + width <= counts)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    row = np.concatenate([words.rows()[at], short])
    found = np.concatenate([run_hashes(words.hashes, at, width), np.array(
        [run_hashes(words.hashes, words.first[r : r + 1], int(words.counts[r]))[0] for r in short], np.uint64)])
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    firsts = np.flatnonzero(new)
    return row[firsts], found[firsts], np.diff(np.append(firsts, len(row)))


def prob_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """The element that arrives first at each register, as 32 bits; 0 where none does in time."""
    total = np.bincount(row, weight, rows)
    # By this time all registers of a set are filled, but for one set in two hundred.
    stop = registers * (np.log(registers) + 5.3) / np.maximum(total, 1e-9)
    best = np.full(rows * registers, np.uint64(0xFFFFFFFFFFFFFFFF))
    time = np.zeros(len(row))
    state = element.copy()
    while len(row):
        state = mixed(state + GOLDEN)
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        live = time <= stop[row]
        row, element, weight, time, state = row[live], element[live], weight[live], time[live], state[live]
        register = (mixed(state) % np.uint64(registers)).astype(np.int64)
        packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (element >> np.uint64(32))
        np.minimum.at(best, row * registers + register, packed)
    first = best & np.uint64(0xFFFFFFFF)
    first[best == np.uint64(0xFFFFFFFFFFFFFFFF)] = 0
    return first.reshape(rows, registers)


def _signatures(width: int, bands: int, band_rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found, times = shingles(part.column("text"), width)
                # Pairs are judged as plain sets, so repeats may hardly weigh more.
                signature = prob_minhash(row, found, 1 + REPEAT_WEIGHT * (1 - 1 / times), part.num_rows, bands * band_rows)
                keys = run_hashes(signature.ravel(), np.arange(0, signature.size, band_rows), band_rows, RUN_BASE)
                keys = mixed(keys.reshape(-1, bands) + np.arange(bands, dtype=np.uint64) * GOLDEN)
                filled = np.bincount(row, minlength=part.num_rows) > 0
                offsets = np.concatenate(([0], np.cumsum(np.where(filled, bands, 0)))).astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("content"), buckets], names=["content", "buckets"])

    return sign


def _shingle_sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found, _ = shingles(part.column("text"), width)
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                short = (found >> np.uint64(32)).astype(np.uint32)  # ordered as the full hashes are
                sets = [short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return build


def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two sorted sets of 32-bit numbers."""
    out = np.zeros(len(left))
    for i, (a, b) in enumerate(zip(left, right)):
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.sort(np.concatenate([x, y]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out[i] = common / max(1, len(x) + len(y) - common)
    return pd.Series(out)


def _links_of_blocks(similarity: float):
    """Pairs of components that a pair of blocks links, from rows (x, y, block, component, shingles)."""

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        component = table.column("component").to_numpy()
        sets = [np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        known, number = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
        links: set[tuple[int, int]] = set()
        if len(left) and len(right):
            others = np.concatenate([number[ends[i] - sizes[i] : ends[i]] for i in right])
            starts = np.cumsum(sizes[right]) - sizes[right]
            held = np.zeros(len(known), np.int32)
            for i in left:
                own = number[ends[i] - sizes[i] : ends[i]]
                held[own] = 1
                common = np.add.reduceat(held[others], starts)
                held[own] = 0
                alike = common / (sizes[i] + sizes[right] - common) >= similarity
                met = np.unique(component[right[alike & (component[right] != component[i])]])
                links.update((min(c, int(component[i])), max(c, int(component[i]))) for c in met.tolist())
        low, high = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(low, pa.int64()), "b": pa.array(high, pa.int64())})

    return compare


def _mixed_buckets(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Buckets that hold several components, with the largest of them and the blocks and comparisons they need."""
    placed = buckets.join(groups, "node").join(sets.select("node", F.length("shingles").alias("bytes")), "node")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("n", "component", "bytes"))
    return (
        parts.groupBy("bucket").agg(largest.alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
        .where("n > main.n and n > 3")  # the two leaders of three texts or fewer have met all others
        .select("bucket", F.col("main.component").alias("main"),
                _blocks(F.col("main.n"), F.col("main.bytes")).alias("main_blocks"),
                _blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("other_blocks"),
                ((F.col("n") - F.col("main.n")) * F.col("n")).cast("double").alias("comparisons"))
    )


def _remaining_links(buckets: DataFrame, groups: DataFrame, sets: DataFrame, mixed_buckets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components, from all pairs of texts that share a bucket but no component.

    The largest component of a bucket is not compared with itself, so one large group
    beside a few other texts costs no more than its size.
    """
    # Blocks of the other components come first, then those of the largest.
    is_main = F.col("component") == F.col("main")
    by_hash = F.xxhash64("node", "bucket")
    block = F.when(is_main, F.col("other_blocks") + F.pmod(by_hash, "main_blocks")).otherwise(F.pmod(by_hash, "other_blocks"))
    last = F.when(is_main, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("main_blocks")) - 1
    dealt = (
        buckets.join(groups, "node").join(mixed_buckets, "bucket")
        .select("bucket", "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
        .select("bucket", "node", "component", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    return (
        dealt.join(sets, "node").select("bucket", "x", "y", "block", "component", "shingles")
        .groupBy("bucket", "x", "y").applyInArrow(_links_of_blocks(similarity), "a long, b long").distinct()
    )


def _blocks(texts: Column, size: Column) -> Column:
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8, bands: int = 26, band_rows: int = 6
) -> DataFrame:
    """Group documents that are linked by near or exact equality.

    Returns one row per input row: doc_id, content (hash of its text), group_id, the
    smallest doc_id of its group, and component, which tells groups apart even where ids are
    null or repeated.  Two texts are linked when the Jaccard similarity of
    their ``width``-word shingles (A-Z lower-cased) is at least ``similarity``.  Null and
    empty texts count as equal; texts of white space alone are linked to equal texts only.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    signed = rows.select("content", "text").mapInArrow(_signatures(width, bands, band_rows), "content long, buckets array<long>")
    buckets = stored(signed.dropDuplicates(["content"]).select(F.col("content").alias("node"), F.explode("buckets").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    buckets = stored(buckets.join(shared, "bucket"), "shared-buckets")
    wanted = buckets.select(F.col("node").alias("content")).distinct()
    sets = stored(
        rows.select("content", "text").join(wanted, "content", "left_semi").mapInArrow(_shingle_sets(width), "node long, shingles binary").dropDuplicates(["node"]),
        "shingle-sets",
    )

    compared = F.pandas_udf(jaccard, "double")
    groups = buckets.select("node").distinct().withColumn("component", F.col("node"))

    def joined(links: DataFrame) -> DataFrame:
        merged = components(links).toDF("component", "merged")
        return stored(
            groups.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component")), "groups"
        )

    few = FEW_COMPARISONS * sets.count()
    left = float("inf")
    tested = None
    turn = 0
    while True:
        placed = buckets.join(groups, "node")
        order = F.struct(F.xxhash64("node", F.lit(turn)).alias("by"), "node", "component")
        leaders = placed.groupBy("bucket").agg(
            F.array(F.min(order), F.max(order)).alias("leaders"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        pairs = (
            placed.join(leaders.where("low < high"), "bucket")
            .select("node", "component", F.explode("leaders").alias("leader"))
            .where("component <> leader.component")
            .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"),
                    F.least("component", "leader.component").alias("low"), F.greatest("component", "leader.component").alias("high"))
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        judged = stored(
            pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "low", "high", compared("x", "y").alias("similarity")),
            "pairs",
        )
        new = judged.where(F.col("similarity") >= similarity).select(F.col("low").alias("a"), F.col("high").alias("b"))
        groups = joined(new)
        mixed_buckets = stored(_mixed_buckets(buckets, groups, sets), "mixed-buckets")
        before, left = left, mixed_buckets.agg(F.sum("comparisons")).first()[0] or 0
        if left <= few or left > before / 2:
            break
        tested = judged.select("a", "b") if tested is None else tested.union(judged.select("a", "b"))
        turn += 1
    rest = stored(_remaining_links(buckets, groups, sets, mixed_buckets, similarity), "remaining-links")
    if not rest.isEmpty():
        groups = joined(rest)

    smallest = rows.groupBy("content").agg(F.min("doc_id").alias("first_id")).join(groups.withColumnRenamed("node", "content"), "content", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "content"))
    named = smallest.groupBy("component").agg(F.min("first_id").alias("group_id"))
    members = smallest.join(named, "component").select("content", "group_id", "component")
    return rows.select("doc_id", "content").join(members, "content").select("doc_id", "content", "group_id", "component")
