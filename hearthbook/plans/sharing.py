"""Extracts for people outside the programme, without anything that identifies a household."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.periods import month_start
from hearthbook.operators.facts import positive_value_facts
from hearthbook.plans.reports import households
from hearthbook.schemas import LOAN, SAVING
from hearthbook.sources.tables import CaseTables

PUBLIC_PLACES = ("region", "zone", "woreda", "kebele")


def _pads(key: bytes) -> tuple[bytearray, bytearray]:
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    return bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block)


def keyed_code(text: Column) -> Column:
    """HMAC-SHA-256 of a text, under the key whose pads are in columns _inner and _outer."""
    inner = F.unhex(F.sha2(F.concat(F.col("_inner"), F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(F.col("_outer"), inner), 256)


def research_extract(tables: CaseTables, key: bytes, least_households: int = 10) -> DataFrame:
    """Monthly savings and loans per household under a keyed code.

    Places (down to the kebele) where fewer than ``least_households`` households have savings
    or loans are left out.  The same household has the same code under the same key, and
    codes can't be traced back without it.  The key travels as a one-row table, so that no
    query plan or log shows it.
    """
    spark = tables.trackedentitydatavalue.sparkSession
    facts = positive_value_facts(
        tables.trackedentitydatavalue, tables.programstageinstance, tables.programinstance, [SAVING, LOAN], keep=("dataelementid",)
    )
    amount = lambda element: F.coalesce(F.sum(F.when(F.col("dataelementid") == element, F.col("amount"))), F.lit(0)).cast("double")
    monthly = facts.groupBy("trackedentityinstanceid", month_start("report_date").alias("month")).agg(
        amount(SAVING).alias("saving_amount"), amount(LOAN).alias("loan_amount")
    )
    homes = households(tables).select("trackedentityinstanceid", *PUBLIC_PLACES).distinct()
    active = homes.join(monthly.select("trackedentityinstanceid").distinct(), "trackedentityinstanceid", "left_semi")
    counts = active.groupBy(*PUBLIC_PLACES).agg(F.count("*").alias("_households")).where(F.col("_households") >= least_households)
    shown = homes.join(counts, list(PUBLIC_PLACES)).select("trackedentityinstanceid", *PUBLIC_PLACES)
    pads = F.broadcast(spark.createDataFrame([_pads(key)], "_inner binary, _outer binary"))
    coded = monthly.join(shown, "trackedentityinstanceid").join(pads)  # one row, so this only adds the key
    return coded.select(
        keyed_code(F.col("trackedentityinstanceid").cast("string")).alias("household_code"), *PUBLIC_PLACES, "month", "saving_amount", "loan_amount"
    )
