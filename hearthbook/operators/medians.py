"""Exact per-group medians without holding a group in one aggregation buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.ordering import number_rows


def group_medians(
    df: DataFrame, group: Sequence[str], value: str, name: str = "median", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two
    middle values for an even count.  Null values are ignored.

    The rows are numbered in one global order (group, value) by a distributed sort;
    a group's first number and its count then give the ranks of its middle rows,
    which are picked out and averaged.  No task ever holds more than its share of
    the sorted rows, however large one group is.  Groups are matched null-safely,
    since the pick-out joins on position rather than on the group columns.
    ``tie_break`` columns that make the order total let the sort split even a group
    whose rows all hold the same value.
    """
    extra = [c for c in tie_break if c not in group and c != value]
    keyed = df.select(*group, *extra, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    order = [*[F.col(g).asc_nulls_last() for g in group], F.col("_v").asc(), *[F.col(c).asc_nulls_last() for c in extra]]
    numbered = number_rows(keyed, order, "_pos")
    spans = numbered.groupBy(*group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lower = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("long")
    upper = (F.col("_first") + F.floor(F.col("_n") / 2)).cast("long")
    # The middle rows are found by their global position, a unique key, so even the
    # largest group adds only one or two rows to this join.
    targets = spans.select(F.explode(F.array_distinct(F.array(lower, upper))).alias("_pos"))
    middle = numbered.join(targets, "_pos")
    return middle.groupBy(*group).agg(F.avg("_v").alias(name))
