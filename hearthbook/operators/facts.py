"""Measurement facts: values of one measure, tied to their event, enrolment and household."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.amounts import parse_amount, trimmed
from hearthbook.functions.periods import AllTime, Period, in_period, report_date


def measure_values(
    values: DataFrame,
    element_id: int | Sequence[int],
    period: Period = AllTime(),
    strict: bool = True,
    positive: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Value rows of one data element in a period, with the amount parsed.

    The element and period predicates are plain comparisons on stored columns, so
    they reach the Parquet scan.  The amount is parsed only under those predicates:
    text of other elements is never read as a number.  With ``strict`` a value of
    this element in the period that is not a decimal number fails the job; otherwise
    it is dropped.  With ``positive`` only amounts above zero are kept (zero,
    negative and null amounts are dropped, never netted).

    Several element ids may be given; add ``"dataelementid"`` to ``keep`` to tell
    them apart.

    Columns: programstageinstanceid, lastupdated, report_date, amount, then ``keep``.
    """
    ids = [element_id] if isinstance(element_id, int) else list(element_id)
    element = F.col("dataelementid") == F.lit(ids[0]) if len(ids) == 1 else F.col("dataelementid").isin(ids)
    guard = element & in_period("lastupdated", period)
    amount = parse_amount("value", guard, strict=strict)
    out = values.where(guard).select(
        "programstageinstanceid",
        "lastupdated",
        report_date("lastupdated").alias("report_date"),
        amount.alias("amount"),
        *keep,
        # The sign is that of the text, so an amount that rounds to zero still counts as positive.
        (trimmed("value").try_cast("double") > 0).alias("_positive"),
    )
    kept = F.when(F.col("amount").isNotNull(), F.col("_positive")) if positive else F.col("amount").isNotNull()
    return out.where(kept).drop("_positive")


def event_enrolments(events: DataFrame, enrolments: DataFrame) -> DataFrame:
    """(programstageinstanceid, programinstanceid, trackedentityinstanceid) per event."""
    return events.select("programstageinstanceid", "programinstanceid").join(
        enrolments.select("programinstanceid", "trackedentityinstanceid"), "programinstanceid"
    )


def link_to_households(facts: DataFrame, events: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Tie fact rows (keyed by programstageinstanceid) to enrolment and household ids.

    Facts whose event or enrolment is missing are dropped.  The facts are joined to
    the events first, so the large fact side is shuffled once on a near-unique key;
    the enrolment join that follows may meet a very busy household, which adaptive
    execution either broadcasts (small enrolment table) or splits (skew join).
    """
    with_event = facts.join(
        events.select("programstageinstanceid", "programinstanceid"), "programstageinstanceid"
    )
    return with_event.join(
        enrolments.select("programinstanceid", "trackedentityinstanceid"), "programinstanceid"
    )


def positive_value_facts(
    values: DataFrame,
    events: DataFrame,
    enrolments: DataFrame,
    element_id: int | Sequence[int],
    period: Period = AllTime(),
    strict: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Positive amounts of one element in a period with event, enrolment and household ids.

    Columns: programstageinstanceid, programinstanceid, trackedentityinstanceid,
    report_date, lastupdated, amount (decimal(28,6)).  Repeated value rows are kept.
    """
    facts = measure_values(values, element_id, period, strict=strict, keep=keep)
    return link_to_households(facts, events, enrolments).select(
        "programstageinstanceid",
        "programinstanceid",
        "trackedentityinstanceid",
        "report_date",
        "lastupdated",
        "amount",
        *keep,
    )


def daily_household_amounts(
    values: DataFrame,
    events: DataFrame,
    enrolments: DataFrame,
    element_id: int,
    period: Period = AllTime(),
    strict: bool = True,
) -> DataFrame:
    """Exact sum of positive amounts per (trackedentityinstanceid, report_date).

    This partial total is taken before any place lookup: a very busy household
    collapses to one row per day before it meets the household dimension.
    """
    facts = positive_value_facts(values, events, enrolments, element_id, period, strict)
    return facts.groupBy("trackedentityinstanceid", "report_date").agg(
        F.sum("amount").alias("amount")
    )
