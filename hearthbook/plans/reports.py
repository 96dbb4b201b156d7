"""The household reports: daily totals per household, labelled with place and PSNP number.

``household_report`` is the general form; the four named reports are its presets
for savings and loans over a year or a date range.  Plan shape:

1. values of one element in the period, amounts parsed under the element and
   period predicates (pushed to the scan);
2. joined to event and enrolment, then summed per (household, day) - the partial
   total that makes a very busy household one row per day;
3. joined to the household dimension (place names and PSNP number) and summed per
   report key.  Sums are exact decimals cast to double once at the end, so results
   do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.periods import AllTime, DateRange, Period, Year
from hearthbook.operators.facts import (
    daily_household_amounts,
    link_to_households,
    measure_values,
    positive_value_facts,
)
from hearthbook.operators.places import household_dimension
from hearthbook.schemas import LOAN, PSNP_ATTRIBUTE, REPORT_KEYS, SAVING
from hearthbook.sources.tables import CaseTables

SAVING_AMOUNT = "saving_amount"
LOAN_AMOUNT = "loan_amount"


def households(tables: CaseTables, attribute_id: int = PSNP_ATTRIBUTE) -> DataFrame:
    """The household dimension of ``tables`` (see :func:`household_dimension`)."""
    return household_dimension(
        tables.trackedentityinstance,
        tables.trackedentityattributevalue,
        tables.orgunitstructure,
        tables.organisationunit,
        attribute_id,
    )


def household_report(
    tables: CaseTables,
    element_id: int = SAVING,
    period: Period = AllTime(),
    attribute_id: int = PSNP_ATTRIBUTE,
    amount_name: str = "amount",
    lenient: bool = False,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Daily totals per household for any measure and period.

    One row per distinct (report_date, region, zone, woreda, kebele, vesa,
    psnp_number); the amount is the exact sum of positive values as double.  A
    value of the element in the period that is not a number fails the job unless
    ``lenient``.  ``dimension`` reuses a household dimension built earlier.
    """
    daily = daily_household_amounts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        element_id,
        period,
        strict=not lenient,
    )
    dim = dimension if dimension is not None else households(tables, attribute_id)
    return (
        daily.join(dim, "trackedentityinstanceid")
        .groupBy(*REPORT_KEYS)
        .agg(F.sum("amount").cast("double").alias(amount_name))
    )


def savings_by_year(tables: CaseTables, year: int = 2018, **kw) -> DataFrame:
    """Daily savings per household in one calendar year."""
    return household_report(tables, SAVING, Year(year), amount_name=SAVING_AMOUNT, **kw)


def loans_by_year(tables: CaseTables, year: int = 2018, **kw) -> DataFrame:
    """Daily loans per household in one calendar year."""
    return household_report(tables, LOAN, Year(year), amount_name=LOAN_AMOUNT, **kw)


def savings_by_period(
    tables: CaseTables, start: dt.date, end: dt.date, closed: str = "both", **kw
) -> DataFrame:
    """Daily savings per household in a date range (see :class:`DateRange`)."""
    return household_report(
        tables, SAVING, DateRange(start, end, closed), amount_name=SAVING_AMOUNT, **kw
    )


def loans_by_period(
    tables: CaseTables, start: dt.date, end: dt.date, closed: str = "both", **kw
) -> DataFrame:
    """Daily loans per household in a date range (see :class:`DateRange`)."""
    return household_report(
        tables, LOAN, DateRange(start, end, closed), amount_name=LOAN_AMOUNT, **kw
    )


def detail_rows(
    tables: CaseTables,
    element_id: int,
    period: Period,
    attribute_id: int = PSNP_ATTRIBUTE,
    keep: tuple[str, ...] = (),
    dimension: DataFrame | None = None,
) -> DataFrame:
    """The unsummed rows behind a report: every matching value, repeats kept.

    Columns: report_date, the five place names, psnp_number, amount, value (the
    stored text), trackedentityinstanceid, programstageinstanceid and ``keep``.
    """
    facts = measure_values(
        tables.trackedentitydatavalue, element_id, period, keep=("value", *keep)
    )
    linked = link_to_households(facts, tables.programstageinstance, tables.programinstance)
    dim = dimension if dimension is not None else households(tables, attribute_id)
    return linked.join(dim, "trackedentityinstanceid").select(
        *REPORT_KEYS, "amount", "value", "trackedentityinstanceid", "programstageinstanceid", *keep
    )


def saving_detail_rows(tables: CaseTables, year: int = 2018) -> DataFrame:
    """Detail rows of the yearly savings report, the saving text exactly as stored."""
    return detail_rows(tables, SAVING, Year(year)).select(
        *REPORT_KEYS, F.col("value").alias("saving")
    )


def savings_and_loans_daily(tables: CaseTables, year: int = 2018) -> DataFrame:
    """Daily savings and daily loans side by side for one year.

    Both elements are read in one scan and summed in one grouping, each into its
    own column (null where the keys have none of it), instead of two reports
    joined back together.  Rows equal savings_by_year and loans_by_year matched on
    the report keys, a null psnp_number matching null.
    """
    facts = positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        [SAVING, LOAN],
        Year(year),
        keep=("dataelementid",),
    )
    daily = facts.groupBy("trackedentityinstanceid", "report_date", "dataelementid").agg(
        F.sum("amount").alias("amount")
    )
    element = F.col("dataelementid")
    return (
        daily.join(households(tables), "trackedentityinstanceid")
        .groupBy(*REPORT_KEYS)
        .agg(
            F.sum(F.when(element == F.lit(SAVING), F.col("amount"))).cast("double").alias(SAVING_AMOUNT),
            F.sum(F.when(element == F.lit(LOAN), F.col("amount"))).cast("double").alias(LOAN_AMOUNT),
        )
    )
