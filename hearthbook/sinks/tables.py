"""Stored tables: plain overwrites, partition overwrites and keyed upserts.

All writes go to Parquet folders given by the caller.  Replacing a table or a
partition uses Spark's own overwrite, so a failed write leaves the job to be rerun
rather than a half-merged table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.periods import date_literal
from hearthbook.operators.versions import VALUE_KEY, latest_rows
from hearthbook.session import checkpoint_dir
from hearthbook.sources.files import table_path
from hearthbook.sources.tables import CaseTables


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` replacing earlier output; return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_case_tables(tables: CaseTables, folder: str) -> CaseTables:
    """Write each table to ``<folder>/<table>.parquet``, where snapshots are read from; return the stored tables."""
    return CaseTables.of(**{name: write_table(tables[name], table_path(folder, name)) for name in tables.names})


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they were.

    Rows are rebalanced on the partition columns first, so each partition is written
    by few tasks (few files), while adaptive execution still splits a partition that
    holds far more rows than the others.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_months(df: DataFrame, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the stored months from ``first`` to ``last`` by those of ``df``; return these months.

    Other months stay as they were.  A month that no longer has rows becomes empty.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    overwrite_partitions(rows, path, ["month"])
    in_range = F.col("month").between(date_literal(first), date_literal(last))
    months = df.sparkSession.read.schema(df.schema).parquet(path).where(in_range).select("month").distinct()
    nothing = df.drop("month").where(F.lit(False))
    for part in months.exceptAll(rows.select("month").distinct()).collect():
        nothing.write.mode("overwrite").parquet(f"{path}/month={part['month']}")
    return df.sparkSession.read.schema(df.schema).parquet(path).where(in_range).select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only where there is no such folder or it holds no rows; other errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


# Events per bucket of the current-state value table.  Event ids grow in order of
# creation and new or corrected values mostly belong to recent events, so buckets of
# consecutive ids let an upsert rewrite only the few newest buckets.
EVENTS_PER_BUCKET = 1_000_000


def value_bucket(col: str = "programstageinstanceid", width: int = EVENTS_PER_BUCKET):
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def upsert_latest_values(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Merge a batch of value rows into the current-state table at ``path``.

    The table holds one row per (event, data element) - its latest version - and is
    partitioned by buckets of consecutive event ids.  For every bucket the batch
    touches, the stored rows and the batch rows are merged (latest version wins) and
    that bucket alone is rewritten; other buckets are not read or written.  The
    merged buckets are checkpointed before the overwrite, since they are computed
    from the folder being replaced.  Rerunning a batch gives the same table.
    """
    checkpoint_dir(spark)
    incoming = latest_rows(batch).withColumn("bucket", value_bucket()).checkpoint(eager=True)
    span = incoming.agg(F.min("bucket").alias("low"), F.max("bucket").alias("high")).first()
    if not table_exists(spark, path):
        if span["low"] is None:
            return incoming
        overwrite_partitions(incoming, path, ["bucket"])
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    if span["low"] is None:
        return stored
    # The range prunes folders before anything is read; the join then picks single buckets.
    stored = stored.where(F.col("bucket").between(span["low"], span["high"]))
    touched = incoming.select("bucket").distinct()
    current = stored.join(touched, "bucket", "left_semi")
    merged = latest_rows(current.drop("bucket").unionByName(incoming.drop("bucket")), VALUE_KEY)
    merged = merged.withColumn("bucket", value_bucket()).checkpoint(eager=True)
    overwrite_partitions(merged, path, ["bucket"])
    return spark.read.parquet(path)
