"""Stored report tables: yearly snapshots and an incrementally refreshed daily report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.functions.periods import AllTime, Years, month_start, ntz_literal
from hearthbook.operators.facts import positive_value_facts
from hearthbook.plans.reports import household_report, households
from hearthbook.schemas import LOAN, REPORT_KEYS, SAVING
from hearthbook.session import checkpoint_dir
from hearthbook.sinks.tables import overwrite_partitions, table_exists
from hearthbook.sources.tables import CaseTables

MEASURES = {"saving": SAVING, "loan": LOAN}

REPORT_FIELDS = [
    T.StructField(k, T.DateType() if k == "report_date" else T.StringType()) for k in REPORT_KEYS
] + [T.StructField("amount", T.DoubleType())]
SNAPSHOT_PARTITIONS = [T.StructField("measure", T.StringType()), T.StructField("year", T.IntegerType())]


def yearly_reports(tables: CaseTables, years: Sequence[int] | None = None) -> DataFrame:
    """Savings and loan reports for every year (or the given years) in one pass.

    Rows of savings_by_year(Y) and loans_by_year(Y) with measure and year columns.
    Both measures are read in one scan and share one household dimension.
    """
    ids = {v: k for k, v in MEASURES.items()}
    facts = positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        list(ids),
        AllTime() if years is None else Years(tuple(years)),
        keep=("dataelementid",),
    )
    daily = facts.groupBy("dataelementid", "trackedentityinstanceid", "report_date").agg(
        F.sum("amount").alias("amount")
    )
    names = F.create_map(*[F.lit(x) for kv in ids.items() for x in kv])
    measure = names[F.col("dataelementid")]
    return (
        daily.join(households(tables), "trackedentityinstanceid")
        .groupBy(measure.alias("measure"), *REPORT_KEYS)
        .agg(F.sum("amount").cast("double").alias("amount"))
        .select("measure", F.year("report_date").cast("int").alias("year"), *REPORT_KEYS, "amount")
    )


def write_report_snapshots(tables: CaseTables, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """Write the yearly reports partitioned by (measure, year).

    Only the partitions being recomputed are replaced; with ``years`` the other
    years stay as they were, and values outside the chosen years are not read as
    numbers.  A recomputed partition that no longer has rows becomes empty.  Returns
    the whole stored table.
    """
    spark = tables.trackedentitydatavalue.sparkSession
    checkpoint_dir(spark)
    rows = yearly_reports(tables, years).checkpoint(eager=True)
    overwrite_partitions(rows, path, ["measure", "year"])
    stored = spark.read.schema(T.StructType(REPORT_FIELDS + SNAPSHOT_PARTITIONS)).parquet(path)
    # At most one row per measure and year.
    outdated = stored.select("measure", "year").distinct().exceptAll(rows.select("measure", "year").distinct()).collect()
    nothing = spark.createDataFrame([], T.StructType(REPORT_FIELDS))
    for part in outdated:
        if years is None or part["year"] in years:
            nothing.write.mode("overwrite").parquet(f"{path}/measure={part['measure']}/year={part['year']}")
    return spark.read.schema(stored.schema).parquet(path)


# ---------------------------------------------------------------------------
# Incremental refresh of the all-time daily report
# ---------------------------------------------------------------------------

# Each month partition holds its report rows and one mark: the number and digest of the
# value rows it was computed from.
MARK_FIELDS = [T.StructField("value_rows", T.LongType()), T.StructField("value_digest", T.DecimalType(38, 0))]
REFRESHED_SCHEMA = T.StructType(REPORT_FIELDS + MARK_FIELDS + [T.StructField("report_month", T.DateType())])


def _stored_report(spark: SparkSession, store: str) -> DataFrame:
    if not table_exists(spark, store):
        return spark.createDataFrame([], REFRESHED_SCHEMA)
    return spark.read.schema(REFRESHED_SCHEMA).parquet(store)


def read_refreshed_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored report: one row per report key with its amount."""
    return _stored_report(spark, store).where(F.col("value_rows").isNull()).select(*REPORT_KEYS, "amount")


def refresh_report(tables: CaseTables, store: str, element_id: int = SAVING) -> int:
    """Bring the stored daily report up to date; return the number of months recomputed.

    The element's value rows are counted and digested per month of last update - one
    scan and no join - and compared with the marks stored beside the report.  Months
    that differ are recomputed from all their rows and replaced, so new, backfilled,
    corrected and removed values all take effect; a correction that moves a value to
    another month changes both.  A month's mark is written in the same partition as its
    rows, so a run stopped midway leaves every month either old or new, and the next run
    takes up the rest.
    """
    spark = tables.trackedentitydatavalue.sparkSession
    checkpoint_dir(spark)
    month = month_start("lastupdated")
    values = tables.trackedentitydatavalue.where((F.col("dataelementid") == F.lit(element_id)) & F.col("lastupdated").isNotNull())
    digest = F.xxhash64("programstageinstanceid", "value", "lastupdated").cast("decimal(20,0)")
    present = values.groupBy(month.alias("report_month")).agg(
        F.count(F.lit(1)).alias("value_rows"), F.sum(digest).cast("decimal(38,0)").alias("value_digest")
    )
    marks = _stored_report(spark, store).where(F.col("value_rows").isNotNull()).select(
        "report_month", F.col("value_rows").alias("_rows"), F.col("value_digest").alias("_digest")
    )
    none = F.lit(0).cast("decimal(38,0)")
    changed = (
        present.join(marks, "report_month", "full")
        .select(
            "report_month",
            F.coalesce("value_rows", F.lit(0)).alias("value_rows"),
            F.coalesce("value_digest", none).alias("value_digest"),
            "_rows",
            "_digest",
        )
        .where(~(F.col("value_rows").eqNullSafe(F.col("_rows")) & F.col("value_digest").eqNullSafe(F.col("_digest"))))
        .drop("_rows", "_digest")
        .checkpoint(eager=True)
    )
    months = changed.agg(F.count(F.lit(1)).alias("n"), F.min("report_month").alias("first")).first()
    if not months["n"]:
        return 0
    scoped = values.where(F.col("lastupdated") >= ntz_literal(months["first"])).join(
        # Calendar months, so this list is small by construction.
        F.broadcast(changed.select(F.col("report_month").alias("_month"))),
        month == F.col("_month"),
        "left_semi",
    )
    rows = household_report(tables.replace(trackedentitydatavalue=scoped), element_id, AllTime())
    rows = rows.withColumn("report_month", month_start("report_date"))
    merged = rows.unionByName(changed, allowMissingColumns=True)
    overwrite_partitions(merged.select(*REFRESHED_SCHEMA.fieldNames()), store, ["report_month"])
    return months["n"]
