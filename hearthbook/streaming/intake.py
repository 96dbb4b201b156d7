"""Intake of measurement values from the field: repeats dropped, values checked, bad ones set aside.

A record is known by a digest of all its columns, which the stream keeps as state, so a
repeat is dropped however long after the first copy it arrives.  There is no watermark:
forgetting old records would let their repeats in.  Every batch writes its own folders, so
a batch that is run again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.functions.amounts import is_decimal_text, trimmed
from hearthbook.schemas import TRACKEDENTITYDATAVALUE
from hearthbook.sinks.tables import table_exists

CHECKED = T.StructType([*TRACKEDENTITYDATAVALUE.fields, T.StructField("reason", T.StringType())])


def record_digest(schema: T.StructType = TRACKEDENTITYDATAVALUE) -> Column:
    """SHA-256 of all columns, each written with its length so that no two records look alike."""
    texts = [F.col(f.name).cast("string") for f in schema.fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def fits_type(value: Column | str, valuetype: Column | str) -> Column:
    """Whether a text, without the white space around it, is a value of the element's type."""
    text, kind = trimmed(value), F.col(valuetype) if isinstance(valuetype, str) else valuetype
    return (
        F.when(kind == "NUMBER", is_decimal_text(value))
        .when(kind == "INTEGER", text.rlike(r"^[+-]?[0-9]+$"))
        .when(kind == "BOOLEAN", F.lower(text).isin("true", "false"))
        .when(kind == "DATE", text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull())
        .otherwise(True)
    )


def checked_values(values: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``reason``: 'unknown_element', 'bad_value', or null for an accepted record."""
    types = elements.select("dataelementid", F.col("valuetype").alias("_type"), F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown_element").when(
        F.col("value").isNotNull() & ~fits_type("value", "_type"), "bad_value"
    )
    return values.join(types, "dataelementid", "left").select(*TRACKEDENTITYDATAVALUE.names, reason.alias("reason"))


def without_repeats(values: DataFrame) -> DataFrame:
    """A stream's records, each the first time it arrives."""
    return values.withColumn("_digest", record_digest()).dropDuplicates(["_digest"]).drop("_digest")


def value_intake_writer(elements: DataFrame, folder: str) -> Callable[[DataFrame, int], None]:
    """Adds a batch of new records to ``folder``/clean and ``folder``/quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice; the state behind it is updated once
        checked = checked_values(batch, elements)
        for name, part in (("clean", checked.where("reason is null").drop("reason")), ("quarantine", checked.where("reason is not null"))):
            part.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
        batch.unpersist()

    return write


def read_value_intake(spark: SparkSession, folder: str) -> DataFrame:
    """All records taken in so far, accepted ones with a null reason."""
    tables = [
        spark.read.schema(CHECKED).parquet(f"{folder}/{name}").select(*CHECKED.names)
        for name in ("clean", "quarantine")
        if table_exists(spark, f"{folder}/{name}")
    ]
    return tables[0].unionAll(tables[1]) if len(tables) == 2 else tables[0] if tables else spark.createDataFrame([], CHECKED)
