"""Batch entry points: every job as a function of (spark, tables_dir, **parameters).

``tables_dir`` is a folder holding one Parquet file or folder per case-tracking
table (``<tables_dir>/<table>.parquet``).  Jobs that store a result write it under
the shared checkpoint folder (``spark.checkpoint.dir``) in a new folder per run,
unless an output path is given, and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.amounts import as_double, parse_amount
from hearthbook.functions.periods import AllTime, DateRange, Year, in_period, in_year, ntz_literal, report_date, timestamp_text
from hearthbook.operators import facts as fact_ops
from hearthbook.operators import places
from hearthbook.operators.views import View, apply_view
from hearthbook.plans import (
    analytics, feeds, hierarchy, history, identities, impact, lending, maintenance, quality, reconciliation, reports, retention, sharing, views,
)
from hearthbook.schemas import LOAN, PSNP_ATTRIBUTE, REPORT_KEYS, SAVING
from hearthbook.session import checkpoint_dir, job_output_dir
from hearthbook.sinks import export, layout, snapshots, tables as stored
from hearthbook.sources.files import load_case_tables as _load_case_tables
from hearthbook.sources.files import read_case_tables
from hearthbook.sources.jdbc import JdbcSource, read_query, table_row_counts
from hearthbook.streaming import intake, live

# Default date range of the period reports: the first quarter of 2018.
DEFAULT_START = dt.date(2018, 1, 1)
DEFAULT_END = dt.date(2018, 3, 31)


def _tables(spark: SparkSession, path: str):
    return read_case_tables(spark, path)


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or job_output_dir(spark, job)


def _dimension(spark: SparkSession, dimension_path: str | None):
    """A household dimension stored earlier by :func:`household_dimension`, if given."""
    return spark.read.parquet(dimension_path) if dimension_path else None


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def savings_by_year(spark: SparkSession, path: str, year: int = 2018, dimension_path: str | None = None) -> DataFrame:
    """Daily savings per household in ``year``; ``dimension_path`` reuses a stored dimension."""
    return reports.savings_by_year(_tables(spark, path), year, dimension=_dimension(spark, dimension_path))


def loans_by_year(spark: SparkSession, path: str, year: int = 2018, dimension_path: str | None = None) -> DataFrame:
    """Daily loans per household in ``year``; ``dimension_path`` reuses a stored dimension."""
    return reports.loans_by_year(_tables(spark, path), year, dimension=_dimension(spark, dimension_path))


def savings_by_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    dimension_path: str | None = None,
) -> DataFrame:
    """Daily savings per household from ``start`` to ``end`` (see :class:`DateRange`)."""
    return reports.savings_by_period(
        _tables(spark, path), start, end, closed, dimension=_dimension(spark, dimension_path)
    )


def loans_by_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    dimension_path: str | None = None,
) -> DataFrame:
    """Daily loans per household from ``start`` to ``end`` (see :class:`DateRange`)."""
    return reports.loans_by_period(
        _tables(spark, path), start, end, closed, dimension=_dimension(spark, dimension_path)
    )


def household_report(
    spark: SparkSession,
    path: str,
    element_id: int = SAVING,
    period=AllTime(),
    attribute_id: int = PSNP_ATTRIBUTE,
    lenient: bool = False,
    out: str | None = None,
    dimension_path: str | None = None,
) -> DataFrame:
    """Write the general report for any measure and period to ``out`` (replacing it).

    ``period`` is a :class:`Year`, a :class:`DateRange` or :class:`AllTime`.
    """
    report = reports.household_report(
        _tables(spark, path),
        element_id,
        period,
        attribute_id,
        lenient=lenient,
        dimension=_dimension(spark, dimension_path),
    )
    return stored.write_table(report, _out(spark, "household_report", out))


def household_dimension(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build and store the household dimension shared by the reports."""
    return stored.write_table(reports.households(_tables(spark, path)), _out(spark, "household_dimension", out))


def unit_paths(spark: SparkSession, path: str) -> DataFrame:
    """Each stored ancestor row with the names of place levels 2 to 6."""
    t = _tables(spark, path)
    return places.unit_paths(t.orgunitstructure, t.organisationunit)


def saving_detail_rows(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """The unsummed value rows behind the yearly savings report, text as stored."""
    return reports.saving_detail_rows(_tables(spark, path), year)


def positive_value_facts(spark: SparkSession, path: str, element_id: int = SAVING, year: int = 2018) -> DataFrame:
    """Positive amounts of one element in a year with event, enrolment and household ids."""
    t = _tables(spark, path)
    return fact_ops.positive_value_facts(
        t.trackedentitydatavalue, t.programstageinstance, t.programinstance, element_id, Year(year)
    )


def savings_and_loans_daily(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Daily savings and daily loans per report key side by side for one year."""
    return reports.savings_and_loans_daily(_tables(spark, path), year)


# ---------------------------------------------------------------------------
# Building blocks of the reports, each as a job over the whole tables
# ---------------------------------------------------------------------------


def measure_rows(spark: SparkSession, path: str, element_id: int = SAVING) -> DataFrame:
    """Value rows of one data element, every stored column."""
    values = _tables(spark, path).trackedentitydatavalue
    return values.where(F.col("dataelementid") == F.lit(element_id))


def positive_amounts(spark: SparkSession, path: str, element_id: int = SAVING) -> DataFrame:
    """Value rows of one element with an amount above zero (over all time)."""
    return fact_ops.measure_values(_tables(spark, path).trackedentitydatavalue, element_id, AllTime())


def values_in_year(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Value rows last updated in one calendar year, as a range on the timestamp."""
    return _tables(spark, path).trackedentitydatavalue.where(in_year("lastupdated", year))


def values_in_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
) -> DataFrame:
    """Value rows last updated in a date range (see :class:`DateRange`)."""
    return _tables(spark, path).trackedentitydatavalue.where(
        in_period("lastupdated", DateRange(start, end, closed))
    )


def psnp_attribute_rows(spark: SparkSession, path: str, attribute_id: int = PSNP_ATTRIBUTE) -> DataFrame:
    """(trackedentityinstanceid, psnp_number) for every stored attribute row."""
    return places.household_attribute(_tables(spark, path).trackedentityattributevalue, attribute_id, "psnp_number")


def placed_households(spark: SparkSession, path: str) -> DataFrame:
    """Each household with the five names of every ancestor row of its unit."""
    t = _tables(spark, path)
    paths = places.unit_paths(t.orgunitstructure, t.organisationunit).select(
        F.col("idlevel6").alias("organisationunitid"), *places.LEVEL_NAMES
    )
    return t.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid").join(
        paths, "organisationunitid"
    )


def labelled_households(spark: SparkSession, path: str) -> DataFrame:
    """The household dimension as a lazy plan (places and PSNP number)."""
    return reports.households(_tables(spark, path))


def household_enrolments(spark: SparkSession, path: str) -> DataFrame:
    """Labelled households with each of their enrolments, in any programme."""
    t = _tables(spark, path)
    return reports.households(t).join(
        t.programinstance.select("programinstanceid", "trackedentityinstanceid"), "trackedentityinstanceid"
    )


def enrolment_events(spark: SparkSession, path: str) -> DataFrame:
    """Labelled households' enrolments with each of their events, in any state."""
    t = _tables(spark, path)
    return household_enrolments(spark, path).join(
        t.programstageinstance.select("programstageinstanceid", "programinstanceid"), "programinstanceid"
    )


def event_values(spark: SparkSession, path: str, element_id: int = SAVING, year: int = 2018) -> DataFrame:
    """Events of labelled households with their values of one element in one year."""
    t = _tables(spark, path)
    values = fact_ops.measure_values(t.trackedentitydatavalue, element_id, Year(year), keep=("value",))
    linked = fact_ops.link_to_households(values, t.programstageinstance, t.programinstance)
    return linked.join(reports.households(t), "trackedentityinstanceid").select(
        "programstageinstanceid", "programinstanceid", "trackedentityinstanceid", *REPORT_KEYS[1:],
        "lastupdated", "report_date", "amount", "value",
    )


def detail_projection(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """The eight detail columns of the yearly savings report, before summing."""
    rows = reports.detail_rows(_tables(spark, path), SAVING, Year(year))
    return rows.select(*REPORT_KEYS, F.col("amount").alias("saving_amount"))


def value_report_dates(spark: SparkSession, path: str) -> DataFrame:
    """Each value row's last-update timestamp and the report date taken from it."""
    values = _tables(spark, path).trackedentitydatavalue
    return values.select(
        "programstageinstanceid", "dataelementid", "lastupdated", report_date("lastupdated").alias("report_date")
    )


def parsed_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Saving and loan values with their text read as exact decimals (strict)."""
    values = _tables(spark, path).trackedentitydatavalue
    guard = F.col("dataelementid").isin(SAVING, LOAN)
    return values.where(guard).select(
        "programstageinstanceid", "dataelementid", "value", parse_amount("value", guard).alias("amount")
    )


def amounts_as_double(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Exact daily savings sums per report key, and the same sums as double."""
    t = _tables(spark, path)
    daily = fact_ops.daily_household_amounts(
        t.trackedentitydatavalue, t.programstageinstance, t.programinstance, SAVING, Year(year)
    )
    exact = daily.join(reports.households(t), "trackedentityinstanceid").groupBy(*REPORT_KEYS).agg(
        F.sum("amount").alias("exact_amount")
    )
    return exact.withColumn("saving_amount", as_double("exact_amount"))


def timestamp_texts(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Last-update timestamps as text, with the text and range tests for one year side by side."""
    values = _tables(spark, path).trackedentitydatavalue
    text = timestamp_text("lastupdated")
    return values.select(
        "programstageinstanceid",
        "dataelementid",
        "lastupdated",
        text.alias("lastupdated_text"),
        text.like(f"{year}%").alias("text_in_year"),
        in_year("lastupdated", year).alias("range_in_year"),
    )


# ---------------------------------------------------------------------------
# Views of the reports
# ---------------------------------------------------------------------------


def row_ordinal(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Yearly savings rows numbered by their place in the default order."""
    return views.row_ordinal(reports.savings_by_year(_tables(spark, path), year))


def sort_default(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Yearly loan rows with their position in the default order."""
    return views.sort_default(reports.loans_by_year(_tables(spark, path), year))


def sort_view(
    spark: SparkSession, path: str, year: int = 2018, sort: Sequence[tuple[str, bool]] = (("saving_amount", False),)
) -> DataFrame:
    """Yearly savings rows with their position under a user sort (ties in default order)."""
    return views.sort_view(reports.savings_by_year(_tables(spark, path), year), sort)


def page_view(
    spark: SparkSession,
    path: str,
    year: int = 2018,
    number: int = 1,
    size: int = 10,
    sort: Sequence[tuple[str, bool]] = (),
) -> DataFrame:
    """One page of the sorted yearly savings view, each row with its position."""
    return views.page_view(reports.savings_by_year(_tables(spark, path), year), number, size, sort)


def plain_number_text(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Yearly loan amounts as plain fixed-point text."""
    return views.plain_number_text(reports.loans_by_year(_tables(spark, path), year), "loan_amount")


def caption_savings_year(spark: SparkSession, path: str, year: int = 2018, view: View | None = None) -> DataFrame:
    """Count line of the yearly savings view: '<n> Households saved'."""
    return views.caption_of(reports.savings_by_year(_tables(spark, path), year), "saving_amount", view)


def caption_loans_year(spark: SparkSession, path: str, year: int = 2018, view: View | None = None) -> DataFrame:
    """Count line of the yearly loans view: '<n> Households obtained loans'."""
    return views.caption_of(reports.loans_by_year(_tables(spark, path), year), "loan_amount", view)


def caption_savings_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    view: View | None = None,
) -> DataFrame:
    """Count line of the date-range savings view."""
    report = reports.savings_by_period(_tables(spark, path), start, end, closed)
    return views.caption_of(report, "saving_amount", view)


def caption_loans_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    view: View | None = None,
) -> DataFrame:
    """Count line of the date-range loans view."""
    report = reports.loans_by_period(_tables(spark, path), start, end, closed)
    return views.caption_of(report, "loan_amount", view)


def _export(spark: SparkSession, report: DataFrame, name: str, view, out) -> DataFrame:
    """Write the view to ``out``, or to a folder called ``name`` in a new folder of this run."""
    return export.export_view(report, out or f"{job_output_dir(spark, 'exports')}/{name}", view)


def export_savings_year(
    spark: SparkSession, path: str, year: int = 2018, view: View | None = None, out: str | None = None
) -> DataFrame:
    """Write the yearly savings view as CSV (row numbers from the unfiltered report)."""
    report = reports.savings_by_year(_tables(spark, path), year)
    return _export(spark, report, "Vesa Saving This Year", view, out)


def export_loans_year(
    spark: SparkSession, path: str, year: int = 2018, view: View | None = None, out: str | None = None
) -> DataFrame:
    """Write the yearly loans view as CSV (row numbers from the unfiltered report)."""
    report = reports.loans_by_year(_tables(spark, path), year)
    return _export(spark, report, "Vesa Loan This Year", view, out)


def export_savings_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    view: View | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the date-range savings view as CSV."""
    report = reports.savings_by_period(_tables(spark, path), start, end, closed)
    return _export(spark, report, "Vesa Saving Quarterly", view, out)


def export_loans_period(
    spark: SparkSession,
    path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    closed: str = "both",
    view: View | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the date-range loans view as CSV."""
    report = reports.loans_by_period(_tables(spark, path), start, end, closed)
    return _export(spark, report, "Vesa Loan Quarterly", view, out)


def publish_dashboard_downloads(
    spark: SparkSession,
    path: str,
    year: int = 2018,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    out: str | None = None,
) -> DataFrame:
    """Write the four dashboard downloads under their usual names; return a manifest of them.

    Each download is a CSV folder under ``out`` that replaces an earlier run's.  The households
    are placed once for all four.
    """
    t, folder = _tables(spark, path), _out(spark, "publish_dashboard_downloads", out)
    checkpoint_dir(spark)
    known = {"dimension": reports.households(t).checkpoint()}
    downloads = {
        "Vesa Saving This Year": reports.savings_by_year(t, year, **known),
        "Vesa Saving Quarterly": reports.savings_by_period(t, start, end, **known),
        "Vesa Loan This Year": reports.loans_by_year(t, year, **known),
        "Vesa Loan Quarterly": reports.loans_by_period(t, start, end, **known),
    }
    return export.publish(downloads, folder)


def view_text_filter(
    spark: SparkSession, path: str, year: int = 2018, column: str = "woreda", term: str = "a"
) -> DataFrame:
    """Savings rows whose ``column`` contains ``term``, ignoring case."""
    return apply_view(reports.savings_by_year(_tables(spark, path), year), View(text={column: term}))


def view_amount_range(
    spark: SparkSession, path: str, year: int = 2018, low: float | None = 100.0, high: float | None = 500.0
) -> DataFrame:
    """Savings rows whose amount lies in [low, high]; either end may be None."""
    report = reports.savings_by_year(_tables(spark, path), year)
    return apply_view(report, View(ranges={"saving_amount": (low, high)}))


def view_date_range(
    spark: SparkSession,
    path: str,
    year: int = 2018,
    low: dt.date | None = dt.date(2018, 3, 1),
    high: dt.date | None = dt.date(2018, 6, 30),
) -> DataFrame:
    """Savings rows whose report date lies in [low, high]."""
    report = reports.savings_by_year(_tables(spark, path), year)
    return apply_view(report, View(ranges={"report_date": (low, high)}))


def view_search(spark: SparkSession, path: str, year: int = 2018, text: str = "2018-03 0") -> DataFrame:
    """Savings rows in which every word of ``text`` occurs in some column."""
    return apply_view(reports.savings_by_year(_tables(spark, path), year), View(search=text))


DEFAULT_VIEW = View(
    text={"woreda": "a"},
    ranges={"saving_amount": (50.0, None)},
    search="2018",
    sort=(("saving_amount", False),),
)


def view_apply(spark: SparkSession, path: str, year: int = 2018, view: View = DEFAULT_VIEW) -> DataFrame:
    """The visible rows of a grid view (filters, search, sort) with their position."""
    return views.view_apply(reports.savings_by_year(_tables(spark, path), year), view)


def view_count(spark: SparkSession, path: str, year: int = 2018, view: View = DEFAULT_VIEW) -> DataFrame:
    """Number of rows of a savings view."""
    counted = views.caption_of(reports.savings_by_year(_tables(spark, path), year), "saving_amount", view)
    return counted.select(F.col("households").alias("rows"))


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def active_households_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Distinct saving households per month and region."""
    return analytics.active_households_per_month(_tables(spark, path))


def approx_distinct_households_by_region(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """HyperLogLog estimate of distinct PSNP numbers that saved, per region."""
    return analytics.approx_distinct_households_by_region(_tables(spark, path), year)


def approx_saving_quantiles_by_region(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Approximate median and 90th percentile of daily household savings per region."""
    return analytics.approx_saving_quantiles_by_region(_tables(spark, path), year)


def closed_unit_activity(spark: SparkSession, path: str) -> DataFrame:
    """Savings and loans recorded for households of units after the units closed."""
    return analytics.closed_unit_activity(_tables(spark, path))


def dormant_households(
    spark: SparkSession, path: str, as_of: dt.date = dt.date(2021, 12, 31), window_days: int = 90
) -> DataFrame:
    """Households that saved before a date but not in the window just before it."""
    return analytics.dormant_households(_tables(spark, path), as_of, window_days)


def household_cumulative_savings(spark: SparkSession, path: str) -> DataFrame:
    """Daily savings and running balance per household."""
    return analytics.household_cumulative_savings(_tables(spark, path))


def household_loan_balance(spark: SparkSession, path: str, as_of: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Borrowed, repaid and outstanding loan balance per household up to a date."""
    return analytics.household_loan_balance(_tables(spark, path), as_of)


def household_saving_span(spark: SparkSession, path: str) -> DataFrame:
    """First and last saving day, saving days and lifetime total per household."""
    return analytics.household_saving_span(_tables(spark, path))


def loan_to_saving_ratio_by_vesa(spark: SparkSession, path: str) -> DataFrame:
    """Per group and year: loans, savings and loans over savings."""
    return analytics.loan_to_saving_ratio_by_vesa(_tables(spark, path))


def monthly_savings_by_vesa(spark: SparkSession, path: str) -> DataFrame:
    """Monthly savings and saving households per savings group."""
    return analytics.monthly_savings_by_vesa(_tables(spark, path))


def region_share_of_savings(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Each region's savings in a year and its share of the total."""
    return analytics.region_share_of_savings(_tables(spark, path), year)


def saving_amount_histogram(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Report rows and totals per fixed saving-amount band."""
    return analytics.saving_amount_histogram(_tables(spark, path), year)


def saving_outliers_by_vesa(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Daily savings far above the group's median (median + 5 MAD)."""
    return analytics.saving_outliers_by_vesa(_tables(spark, path), year)


def savings_rollup_hierarchy(spark: SparkSession, path: str, year: int = 2018) -> DataFrame:
    """Yearly savings totalled at every level of the place tree."""
    return analytics.savings_rollup_hierarchy(_tables(spark, path), year)


def savings_streaks(spark: SparkSession, path: str) -> DataFrame:
    """Longest run of consecutive saving months per household."""
    return analytics.savings_streaks(_tables(spark, path))


def region_saving_trend_forecast(
    spark: SparkSession, path: str, last_month: dt.date = dt.date(2021, 12, 1), horizon: int = 3
) -> DataFrame:
    """Least-squares trend of monthly savings per region, projected ahead."""
    return analytics.region_saving_trend_forecast(_tables(spark, path), last_month, horizon)


def loan_purpose_mix(spark: SparkSession, path: str) -> DataFrame:
    """Loan count and amount per year, region and stated purpose."""
    return analytics.loan_purpose_mix(_tables(spark, path))


def loan_repayment_by_vesa(spark: SparkSession, path: str) -> DataFrame:
    """Per group and year: loans, repayments, repayment ratio and borrowers."""
    return analytics.loan_repayment_by_vesa(_tables(spark, path))


def fines_by_vesa(spark: SparkSession, path: str) -> DataFrame:
    """Monthly fines per savings group, with unreadable fine entries counted."""
    return analytics.fines_by_vesa(_tables(spark, path))


def moved_report_dates(spark: SparkSession, path: str) -> DataFrame:
    """How corrections move savings to later report dates and years."""
    return analytics.moved_report_dates(_tables(spark, path))


def yearly_totals_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Cross-table of total savings per region, one column per year."""
    return analytics.yearly_totals_by_region(_tables(spark, path))


def top_saving_households_per_region(spark: SparkSession, path: str, year: int = 2018, k: int = 10) -> DataFrame:
    """The k households that saved most in a year within each region."""
    return analytics.top_saving_households_per_region(_tables(spark, path), year, k)


def year_over_year_vesa_growth(spark: SparkSession, path: str) -> DataFrame:
    """Each group's yearly savings against the previous year."""
    return analytics.year_over_year_vesa_growth(_tables(spark, path))


def stratified_household_sample(spark: SparkSession, path: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The same share of placed households drawn from every region."""
    return analytics.stratified_household_sample(_tables(spark, path), fraction, seed)


def vesa_saving_clusters(spark: SparkSession, path: str, k: int = 4) -> DataFrame:
    """Savings groups clustered by saving and lending behaviour (k-means)."""
    return analytics.vesa_saving_clusters(_tables(spark, path), k)


def vesa_meeting_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Monthly meeting attendance rate per savings group."""
    return analytics.vesa_meeting_attendance(_tables(spark, path))


def timestamp_text_prefix_count(spark: SparkSession, path: str, prefix: str = "2018") -> DataFrame:
    """Value rows per element whose last-update text starts with a prefix."""
    return analytics.timestamp_text_prefix_count(_tables(spark, path), prefix)


def loan_portfolio_aging(spark: SparkSession, path: str, as_of: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Outstanding loans of each savings group on a day, in total and by age."""
    return lending.loan_portfolio_aging(_tables(spark, path), as_of)


def loan_effect_on_savings(spark: SparkSession, path: str, days: int = 180) -> DataFrame:
    """Savings before and after each household's first loan, beside those of a similar household without one."""
    return impact.loan_effect_on_savings(_tables(spark, path), days)


def vesa_cash_book(spark: SparkSession, path: str) -> DataFrame:
    """Monthly cash book of each savings group with the balance carried forward."""
    return lending.vesa_cash_book(_tables(spark, path))


def restated_savings(
    spark: SparkSession, path: str, moment: dt.datetime = dt.datetime(2019, 1, 1), year: int = 2018
) -> DataFrame:
    """Rows of a year's savings report that have changed since a past moment."""
    return history.restated_savings(_tables(spark, path), moment, year)


def value_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store every version of each measurement with the time it was valid."""
    return stored.write_table(history.value_history(_tables(spark, path)), _out(spark, "value_history", out))


def saving_retention_by_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Share of households still saving in each quarter after they enrolled."""
    return retention.saving_retention_by_cohort(_tables(spark, path))


def household_dropout_risk(
    spark: SparkSession, path: str, day: dt.date = dt.date(2021, 6, 30), horizon: int = 180
) -> DataFrame:
    """Saving households with the learned probability that they stop saving."""
    return retention.household_dropout_risk(_tables(spark, path), day, horizon)


def group_reporting_rates(
    spark: SparkSession, path: str, first: dt.date = feeds.FIRST_MONTH, last: dt.date = feeds.LAST_MONTH, grace_days: int = 15
) -> DataFrame:
    """Share of each woreda's open savings groups that recorded a meeting, by month."""
    return feeds.group_reporting_rates(_tables(spark, path), first, last, grace_days)


def aggregate_value_feed(
    spark: SparkSession, path: str, first: dt.date = feeds.FIRST_MONTH, last: dt.date = feeds.LAST_MONTH, out: str | None = None
) -> DataFrame:
    """Store fund balance and members present of every place by month; earlier runs' months are replaced."""
    feed = feeds.aggregate_value_feed(_tables(spark, path), first, last)
    return stored.replace_months(feed, _out(spark, "aggregate_value_feed", out), first, last)


def research_extract(
    spark: SparkSession, path: str, least_households: int = 10, key: str | None = None, out: str | None = None
) -> DataFrame:
    """Store a disguised monthly extract for outside researchers and return it.

    The secret key comes from ``key`` or the environment variable HEARTHBOOK_RESEARCH_KEY.
    Without one, a new key is drawn and forgotten: the extract is as safe, but its household
    codes can't be matched with those of any other run.
    """
    secret = key or os.environ.get("HEARTHBOOK_RESEARCH_KEY") or secrets.token_hex(32)
    extract = sharing.research_extract(_tables(spark, path), secret.encode(), least_households)
    return stored.write_table(extract, _out(spark, "research_extract", out))


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def conflicting_value_versions(spark: SparkSession, path: str) -> DataFrame:
    """Event measurements stored in several differing versions, with the latest."""
    return quality.conflicting_value_versions(_tables(spark, path))


def correction_history(spark: SparkSession, path: str) -> DataFrame:
    """Edits and deletions per event measurement from the change log."""
    return quality.correction_history(_tables(spark, path))


def data_element_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per data element: rows, missing and unreadable values, events and time range."""
    return quality.data_element_profile(_tables(spark, path))


def duplicate_psnp_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned PSNP numbers held by two or more households."""
    return quality.duplicate_psnp_numbers(_tables(spark, path))


def enrolment_status_summary(spark: SparkSession, path: str) -> DataFrame:
    """Enrolments and households per region, programme and status."""
    return quality.enrolment_status_summary(_tables(spark, path))


def event_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Events per meeting year and status, with and without values."""
    return quality.event_completeness(_tables(spark, path))


def event_value_pivot(spark: SparkSession, path: str) -> DataFrame:
    """One wide row per event with the latest text of each element."""
    return quality.event_value_pivot(_tables(spark, path))


def households_without_psnp(spark: SparkSession, path: str) -> DataFrame:
    """Households with no usable PSNP number, and why."""
    return quality.households_without_psnp(_tables(spark, path))


def unplaced_households(spark: SparkSession, path: str) -> DataFrame:
    """Households with no complete group-level path, and why."""
    return quality.unplaced_households(_tables(spark, path))


def late_values(spark: SparkSession, path: str, lag_days: int = 30) -> DataFrame:
    """Value rows entered long after their meeting."""
    return quality.late_values(_tables(spark, path), lag_days)


def orphan_values(spark: SparkSession, path: str) -> DataFrame:
    """Value keys whose chain to a household is broken, and where."""
    return quality.orphan_values(_tables(spark, path))


def repeated_value_rows(spark: SparkSession, path: str) -> DataFrame:
    """Value rows stored more than once exactly, with their copy counts."""
    return quality.repeated_value_rows(_tables(spark, path))


def storedby_activity(spark: SparkSession, path: str) -> DataFrame:
    """Values and events entered per user account and day."""
    return quality.storedby_activity(_tables(spark, path))


def psnp_normalization(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Clean the typed PSNP numbers and store the cleaned attribute table."""
    return stored.write_table(quality.psnp_normalization(_tables(spark, path)), _out(spark, "psnp_normalization", out))


def household_identity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Households registered more than once, by shared PSNP number or nearly equal head name."""
    return identities.household_identity_groups(_tables(spark, path))


def merge_duplicate_households(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge households registered more than once and store the merged tables.

    The folder then holds the household, attribute and enrolment tables, ``survivors`` (which
    household was merged into which) and ``merged_households``, which is returned.
    """
    t = _tables(spark, path)
    base = _out(spark, "merge_duplicate_households", out)
    survivors = stored.write_table(maintenance.household_survivors(t), f"{base}/survivors")
    merged = stored.write_case_tables(maintenance.merged_tables(t, survivors), base)
    return stored.write_table(maintenance.merged_households(merged, survivors), f"{base}/merged_households")


def purge_deleted_records(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store the household tables without deleted records; return what left each table and why."""
    outcomes = maintenance.deletion_outcomes(_tables(spark, path))
    stored.write_case_tables(maintenance.kept_tables(outcomes), _out(spark, "purge_deleted_records", out))
    return maintenance.outcome_counts(outcomes)


def report_reconciliation(spark: SparkSession, path: str, element_id: int = SAVING) -> DataFrame:
    """Every value row of an element by year and outcome: reported, or lost for which reason."""
    return reconciliation.report_reconciliation(_tables(spark, path), element_id)


def numeric_value_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Store quarantined and clean numeric values in two tables; return the quarantined."""
    t = _tables(spark, path)
    base = _out(spark, "numeric_value_quarantine", out)
    stored.write_table(quality.numeric_value_clean(t), f"{base}/clean")
    return stored.write_table(quality.numeric_value_quarantine(t), f"{base}/quarantine")


def latest_values(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Upsert all value rows into the current-state table and return it."""
    t = _tables(spark, path)
    target = _out(spark, "latest_values", out)
    return stored.upsert_latest_values(spark, t.trackedentitydatavalue, target).drop("bucket")


# ---------------------------------------------------------------------------
# Place tree
# ---------------------------------------------------------------------------


def hierarchy_rebuild(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Recompute the ancestor table from parent links and store it (replacing it)."""
    rebuilt = hierarchy.hierarchy_rebuild(_tables(spark, path))
    return stored.write_table(rebuilt, _out(spark, "hierarchy_rebuild", out))


def hierarchy_consistency(spark: SparkSession, path: str) -> DataFrame:
    """Units whose stored ancestor row is missing, extra or different."""
    return hierarchy.hierarchy_consistency(_tables(spark, path))


def households_per_unit_all_levels(spark: SparkSession, path: str) -> DataFrame:
    """Households registered at each unit and in its whole subtree."""
    return hierarchy.households_per_unit_all_levels(_tables(spark, path))


# ---------------------------------------------------------------------------
# Loading and stored tables
# ---------------------------------------------------------------------------


def load_case_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read, check and register every case table; one load-report row per table."""
    return _load_case_tables(spark, path)


def load_case_tables_jdbc(spark: SparkSession, source: JdbcSource | None = None) -> DataFrame:
    """Row count of every report table, counted inside the database.

    The tables themselves are opened with :func:`read_case_tables_jdbc`, which reads
    each large table as parallel ranges of its id.  Connection settings come from
    ``source`` or from the ``HEARTHBOOK_JDBC_*`` environment variables.
    """
    return table_row_counts(spark, source or JdbcSource.from_env())


def database_detail_query(
    spark: SparkSession,
    sql: str,
    source: JdbcSource | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Rows of a caller-supplied SQL query run inside the source database."""
    return read_query(spark, source or JdbcSource.from_env(), sql, partition_column, bounds)


def value_layout(spark: SparkSession, path: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Store the value table partitioned by element and sorted by last update.

    Point ``read_case_tables(..., paths={"trackedentitydatavalue": out})`` at the
    result and every report prunes folders and row groups by element and period.
    """
    values = _tables(spark, path).trackedentitydatavalue
    return layout.write_value_layout(values, _out(spark, "value_layout", out), files)


def report_snapshot_write(
    spark: SparkSession, path: str, years: Sequence[int] | None = None, out: str | None = None
) -> DataFrame:
    """Store yearly savings and loan reports partitioned by measure and year."""
    target = _out(spark, "report_snapshot_write", out)
    table = snapshots.write_report_snapshots(_tables(spark, path), target, years)
    return table.select("measure", F.col("year").cast("int"), *REPORT_KEYS, "amount")


def incremental_report_refresh(
    spark: SparkSession,
    path: str,
    cutoffs: Sequence[dt.datetime] = (dt.datetime(2018, 1, 1), dt.datetime(2020, 1, 1)),
    store: str | None = None,
) -> DataFrame:
    """Refresh the stored all-time savings report run by run, then return it.

    Each cutoff is one run that sees the values last updated up to that time; a
    final run sees everything.
    """
    target = _out(spark, "incremental_report_refresh", store)
    t = _tables(spark, path)
    values = t.trackedentitydatavalue
    for cutoff in cutoffs:
        seen = values.where(F.col("lastupdated") <= ntz_literal(cutoff))
        snapshots.refresh_report(t.replace(trackedentitydatavalue=seen), target)
    snapshots.refresh_report(t, target)
    return snapshots.read_refreshed_report(spark, target)


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def _value_landing(path: str) -> str:
    """The value table under ``path``, stored as one file or as a folder of part files.

    A stream takes a single file only where the path is a pattern, hence the brackets.
    """
    return f"{path}/[t]rackedentitydatavalue.parquet"


def streaming_daily_savings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Daily savings kept current from value files arriving in ``path``."""
    folder = _out(spark, "streaming_daily_savings", out)
    values = live.value_stream(spark, _value_landing(path))
    live.start(values, live.daily_savings_writer(_tables(spark, path), folder), folder, available_now=True).awaitTermination()
    return live.read_daily_savings(spark, folder)


def streaming_value_arrivals(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Hourly count of arriving values per data element from files in ``path``."""
    folder = _out(spark, "streaming_value_arrivals", out)
    values = live.value_stream(spark, _value_landing(path))
    live.start(values, live.value_arrivals_writer(folder), folder, available_now=True).awaitTermination()
    return live.read_value_arrivals(spark, folder)


def streaming_value_intake(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Value files arriving in ``path`` without repeats, checked, and bad values set aside."""
    folder = _out(spark, "streaming_value_intake", out)
    values = intake.without_repeats(live.value_stream(spark, _value_landing(path)))
    write = intake.value_intake_writer(_tables(spark, path).dataelement, folder)
    live.start(values, write, folder, available_now=True).awaitTermination()
    return intake.read_value_intake(spark, folder)
