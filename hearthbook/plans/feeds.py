"""Monthly figures for national reporting: measures of every place, and how many groups report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.amounts import trimmed
from hearthbook.functions.periods import DateRange, date_literal, in_period, month_start
from hearthbook.plans.hierarchy import ancestor_paths, hierarchy_rebuild
from hearthbook.plans.lending import EXACT, monthly_cash
from hearthbook.schemas import ATTENDED, FUND_BALANCE, MEMBERS_PRESENT
from hearthbook.sources.tables import CaseTables

FIRST_MONTH = dt.date(2016, 1, 1)
LAST_MONTH = dt.date(2021, 12, 1)


def _months(first: Column, last: Column) -> Column:
    """Every month from one to another; null when the last comes before the first."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def _meetings(first: dt.date, last: dt.date) -> Column:
    """Whether an event took place in the months from ``first`` to ``last``."""
    after = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return in_period("executiondate", DateRange(first.replace(day=1), after, "left"))


def members_present(tables: CaseTables, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Households of each place with at least one meeting attended in a month."""
    answers = tables.trackedentitydatavalue.where((F.col("dataelementid") == ATTENDED) & (F.lower(trimmed("value")) == "true"))
    events = tables.programstageinstance.where(_meetings(first, last)).select(
        "programstageinstanceid", "programinstanceid", month_start("executiondate").alias("month")
    )
    return (
        answers.select("programstageinstanceid").join(events, "programstageinstanceid")
        .select("programinstanceid", "month").distinct()
        .join(tables.programinstance.select("programinstanceid", "trackedentityinstanceid"), "programinstanceid")
        .select("trackedentityinstanceid", "month").distinct()
        .join(tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid"), "trackedentityinstanceid")
        .groupBy("organisationunitid", "month").agg(F.count("*").alias("present"))
    )


def aggregate_value_feed(tables: CaseTables, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Group fund balance and members present of every place and month, from country to group.

    Groups are summed by month before their figures are added to the places above them.  The
    balance of a place is the running total of its monthly changes, so it needs no closing
    balance of each group for each month; months without entries repeat the one before.
    """
    start, end = date_literal(first.replace(day=1)), date_literal(last.replace(day=1))
    # What came before the first month is part of its balance.
    balance = monthly_cash(tables).where(F.col("month") <= end).select(
        F.lit(FUND_BALANCE).cast("long").alias("dataelementid"), "organisationunitid", F.greatest("month", start).alias("month"), F.col("change").alias("amount")
    )
    present = members_present(tables, first, last).select(
        F.lit(MEMBERS_PRESENT).cast("long"), "organisationunitid", "month", F.col("present").cast(EXACT)
    )
    by_place = (
        balance.union(present).join(ancestor_paths(tables.organisationunit), "organisationunitid")
        .select("dataelementid", F.explode("path").alias("organisationunitid"), "month", "amount")
        .groupBy("dataelementid", "organisationunitid", "month").agg(F.sum("amount").alias("amount"))
    )
    in_order = Window.partitionBy("dataelementid", "organisationunitid").orderBy("month")
    carried = F.col("dataelementid") == FUND_BALANCE
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), end)
    total = F.sum("amount").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return by_place.select(
        "dataelementid", "organisationunitid", "month",
        F.when(carried, until).otherwise(F.col("month")).alias("until"),
        F.when(carried, total).otherwise(F.col("amount")).cast("double").alias("value"),
    ).select("dataelementid", "organisationunitid", F.explode(_months(F.col("month"), F.col("until"))).alias("month"), "value")


def group_reporting_rates(
    tables: CaseTables, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH, grace_days: int = 15
) -> DataFrame:
    """How many open savings groups of each woreda recorded a meeting in a month, and how many in time.

    In time means entered before the end of ``grace_days`` days after the month.  Meetings are
    reduced to one row per place and month before they meet the place tree.
    """
    start, end = date_literal(first.replace(day=1)), date_literal(last.replace(day=1))
    tree = hierarchy_rebuild(tables)
    units = tables.organisationunit
    was_open = _months(F.greatest(month_start("openingdate"), start), F.least(month_start("closeddate"), end))
    expected = (
        tree.where("level = 6").select("organisationunitid", F.col("idlevel4").alias("woredaid"))
        .join(units.select("organisationunitid", "openingdate", "closeddate"), "organisationunitid")
        .where("closeddate is null or closeddate >= openingdate")
        .select(F.col("organisationunitid").alias("vesaid"), "woredaid", F.explode(was_open).alias("month"))
    )
    meetings = (
        tables.programstageinstance.where(_meetings(first, last))
        .groupBy("organisationunitid", month_start("executiondate").alias("month")).agg(F.min("created").alias("entered"))
        .join(tree.select("organisationunitid", F.col("idlevel6").alias("vesaid")), "organisationunitid")
        .groupBy("vesaid", "month").agg(F.min("entered").alias("entered"), F.lit(True).alias("met"))
    )
    deadline = F.date_add(F.add_months("month", 1), grace_days).cast("timestamp_ntz")
    rates = expected.join(meetings, ["vesaid", "month"], "left").groupBy("woredaid", "month").agg(
        F.count("*").alias("expected"), F.count("met").alias("reported"), F.count_if(F.col("entered") < deadline).alias("in_time")
    )
    names = units.select(F.col("organisationunitid").alias("woredaid"), F.col("name").alias("woreda"))
    return rates.join(names, "woredaid").select(
        F.col("woredaid").alias("organisationunitid"), "woreda", "month", "expected", "reported", "in_time",
        (F.col("reported") / F.col("expected")).alias("rate"),
    )
