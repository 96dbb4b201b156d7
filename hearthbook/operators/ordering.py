"""Total orders, global row numbers and pages over report DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.schemas import REPORT_KEYS
from hearthbook.session import checkpoint_dir

# Pages ending at or before this row are served by a top-k sort (each task keeps
# at most this many rows); deeper pages number the whole view instead.
TOP_K_LIMIT = 100_000


def sort_columns(
    sort: Sequence[tuple[str, bool]] = (), tie_break: Sequence[str] = REPORT_KEYS
) -> list[Column]:
    """Sort expressions: the listed (column, ascending) pairs, then ``tie_break``
    ascending.  Nulls sort last in every direction; text compares by code point."""
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in sort]
    listed = {c for c, _ in sort}
    cols += [F.col(c).asc_nulls_last() for c in tie_break if c not in listed]
    return cols


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add the 1-based position of every row in a global order.

    Works without moving all rows to one task: the frame is range-partitioned and
    sorted by ``order``, each row is tagged with its partition and its index in the
    partition, and the tagged rows are checkpointed to the shared checkpoint folder
    so the numbering is fixed even if tasks are retried.  Row counts per partition
    (one small row per partition) give each partition its starting offset, which
    is broadcast back - a table whose size is bounded by the partition count.
    ``order`` should be total (unique per row) for the numbers to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # monotonically_increasing_id keeps the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast("long")
    )
    return numbered.select(name, *df.columns)


def with_positions(
    df: DataFrame,
    sort: Sequence[tuple[str, bool]] = (),
    tie_break: Sequence[str] = REPORT_KEYS,
    name: str = "position",
) -> DataFrame:
    """Rows numbered by the view order: ``sort`` then ``tie_break``."""
    return number_rows(df, sort_columns(sort, tie_break), name)


def page(
    df: DataFrame,
    number: int = 1,
    size: int = 10,
    sort: Sequence[tuple[str, bool]] = (),
    tie_break: Sequence[str] = REPORT_KEYS,
    name: str = "position",
) -> DataFrame:
    """One page of the sorted view, each row with its position in the whole view.

    Early pages (the first page is a top-k) use a bounded top-k sort; deep pages
    number the whole view in parallel and keep the page's positions.  Every page needs
    the shared checkpoint folder, so a setup that serves the first page serves them all.
    """
    checkpoint_dir(df.sparkSession)
    if number < 1 or size < 1:
        raise ValueError("page number and size must be at least 1")
    order = sort_columns(sort, tie_break)
    first = (number - 1) * size
    if first + size <= TOP_K_LIMIT:
        top = df.orderBy(*order).offset(first).limit(size)
        return top.withColumn(
            name, (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("long")
        ).select(name, *df.columns)
    numbered = number_rows(df, order, name)
    return numbered.where((F.col(name) > first) & (F.col(name) <= first + size))
