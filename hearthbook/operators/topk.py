"""Top rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_column: str,
    buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Two rounds: each group is split into ``buckets`` slices by a hash of
    ``salt_column`` and the top k of every slice is kept; then the top k of those
    candidates (at most k * buckets per group) is taken.  The result is exact, and a
    group holding a third of all rows is ranked by many tasks instead of one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(salt_column)), F.lit(buckets)))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_slice", "_r")
    )
