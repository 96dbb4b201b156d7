"""Earlier versions of values, and tables as they stood at a moment, rebuilt from the change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.periods import Year, ntz_literal
from hearthbook.operators.facts import link_to_households, measure_values
from hearthbook.operators.versions import VALUE_KEY, latest_rows
from hearthbook.plans.reports import households
from hearthbook.schemas import REPORT_KEYS, SAVING
from hearthbook.sources.tables import CaseTables


def values_as_of(current: DataFrame, changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """Current values (one row per event and element) as they stood at ``moment``.

    A change log row holds the value that it ended, so a value edited since had the text of
    the first change after the moment.  'CREATE' rows end no value.  Its last update then
    was the last logged change up to the moment, or its creation.
    """
    at = ntz_literal(moment)
    later = (F.col("created") > at) & (F.coalesce("audittype", F.lit("")) != "CREATE")
    log = changes.groupBy(*VALUE_KEY).agg(
        F.min(F.when(later, F.struct("created", "trackedentitydatavalueauditid", "value"))).alias("_next"),
        F.max(F.when(F.col("created") <= at, F.col("created"))).alias("_last"),
    )
    edited = F.col("lastupdated") > at
    ended = edited & F.col("_next").isNotNull()
    return current.where(F.col("created") <= at).join(log, list(VALUE_KEY), "left").select(
        *VALUE_KEY,
        F.when(ended, F.col("_next.value")).otherwise(F.col("value")).alias("value"),
        "created",
        F.when(edited, F.coalesce("_last", "created")).otherwise(F.col("lastupdated")).alias("lastupdated"),
    )


def restated_savings(tables: CaseTables, moment: dt.datetime = dt.datetime(2019, 1, 1), year: int = 2018) -> DataFrame:
    """Report rows of a year's savings whose amount has changed since ``moment``.

    Both states of the values go through the report together, so the tables are joined once.
    """
    saving = F.col("dataelementid") == F.lit(SAVING)
    current = latest_rows(tables.trackedentitydatavalue.where(saving))
    before = values_as_of(current, tables.trackedentitydatavalueaudit.where(saving), moment)
    states = current.withColumn("now", F.lit(True)).unionByName(before.withColumn("now", F.lit(False)))
    facts = link_to_households(
        measure_values(states, SAVING, Year(year), keep=("now",)), tables.programstageinstance, tables.programinstance
    )

    def sums(amounts: dict[str, str]) -> list:
        return [F.sum(amount).alias(name) for name, amount in amounts.items()]

    split = facts.select(
        "trackedentityinstanceid", "report_date",
        F.when(~F.col("now"), F.col("amount")).alias("then"), F.when(F.col("now"), F.col("amount")).alias("now"),
    )
    names = {"amount_then": "then", "amount_now": "now"}
    daily = split.groupBy("trackedentityinstanceid", "report_date").agg(*sums(names))
    report = daily.join(households(tables), "trackedentityinstanceid").groupBy(*REPORT_KEYS).agg(*sums({n: n for n in names}))
    changed = report.where(~F.col("amount_then").eqNullSafe(F.col("amount_now")))
    return changed.select(*REPORT_KEYS, *[F.col(n).cast("double").alias(n) for n in names])


def value_history(tables: CaseTables) -> DataFrame:
    """Every version of each event measurement, with the time it was valid and who ended it.

    A change log row holds the value that it ended; 'CREATE' rows end none.  A version starts
    when the one before it ended, the first one when the current value was created (unknown
    if there is none, or it is younger than the change).  The latest stored value is valid
    until further notice.  Versions that were valid for no time are left out.
    """
    changes = tables.trackedentitydatavalueaudit.where(F.coalesce("audittype", F.lit("")) != "CREATE").select(
        *VALUE_KEY, "value", F.col("created").alias("valid_to"), F.col("modifiedby").alias("ended_by"),
        F.col("trackedentitydatavalueauditid").alias("change"), F.lit(None).cast("timestamp_ntz").alias("born"),
    )
    unset = F.lit(None)
    current = latest_rows(tables.trackedentitydatavalue).select(
        *VALUE_KEY, "value", unset.cast("timestamp_ntz").alias("valid_to"), unset.cast("string").alias("ended_by"),
        unset.cast("long").alias("change"), F.col("created").alias("born"),
    )
    pair = Window.partitionBy(*VALUE_KEY)
    in_order = pair.orderBy(F.col("change").isNull(), "valid_to", "change")
    versions = (
        changes.union(current)
        .withColumn("_before", F.lag("valid_to").over(in_order))
        .withColumn("_first", F.row_number().over(in_order) == 1)
        .withColumn("_born", F.max("born").over(pair))
    )
    known = F.when(F.col("_born") <= F.col("valid_to"), F.col("_born"))
    valid_from = (
        F.when(F.col("change").isNull(), F.greatest("born", "_before")).when(F.col("_first"), known).otherwise(F.col("_before"))
    )
    return versions.withColumn("valid_from", valid_from).where(
        F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") != F.col("valid_to"))
    ).select(*VALUE_KEY, "value", "valid_from", "valid_to", "ended_by")
