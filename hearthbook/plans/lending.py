"""Money that savings groups have lent out: how old it is, and their cash books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.periods import date_literal, month_start, ntz_literal
from hearthbook.operators.facts import link_to_households, measure_values
from hearthbook.schemas import FINE, LOAN, LOAN_REPAID, SAVING
from hearthbook.sources.tables import CaseTables

EXACT = "decimal(38,6)"


def _homes(tables: CaseTables) -> DataFrame:
    return tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid")


def _money(tables: CaseTables, strict: tuple[int, ...], lenient: tuple[int, ...], values: DataFrame | None = None) -> DataFrame:
    """Positive amounts of several elements by household; unreadable ones fail the job or are skipped."""
    rows = tables.trackedentitydatavalue if values is None else values
    keep = ("dataelementid",)
    both = measure_values(rows, strict, keep=keep).union(measure_values(rows, lenient, strict=False, keep=keep))
    return link_to_households(both, tables.programstageinstance, tables.programinstance)


def loan_portfolio_aging(tables: CaseTables, as_of: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Outstanding loans of each savings group on a day, in total and by age.

    A household's repayments pay off its loans, oldest first.  With running totals that
    needs no loop: of the loans up to a date, what exceeds all repayments is open, and at
    most the date's own loans of it are theirs.
    """
    until = tables.trackedentitydatavalue.where(F.col("lastupdated") < ntz_literal(as_of + dt.timedelta(days=1)))
    lent, repaid = F.col("dataelementid") == LOAN, F.col("dataelementid") == LOAN_REPAID
    by_day = (
        _money(tables, (LOAN,), (LOAN_REPAID,), until)
        .groupBy("trackedentityinstanceid", "report_date")
        .agg(F.sum(F.when(lent, F.col("amount"))).alias("loan"), F.sum(F.when(repaid, F.col("amount"))).alias("repaid"))
    )
    household = Window.partitionBy("trackedentityinstanceid")
    so_far = household.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(EXACT)
    beyond = F.sum("loan").over(so_far) - F.coalesce(F.sum("repaid").over(household), zero)
    loans = by_day.withColumn("open", F.greatest(zero, F.least("loan", beyond))).where("loan is not null")
    age = F.date_diff(date_literal(as_of), F.col("report_date"))
    parts = {"outstanding": F.lit(True), **{f"over_{days}": age > days for days in (30, 90, 180)}}
    by_household = loans.groupBy("trackedentityinstanceid").agg(
        *[F.coalesce(F.sum(F.when(old, F.col("open"))), zero).alias(name) for name, old in parts.items()]
    )
    return by_household.join(_homes(tables), "trackedentityinstanceid").groupBy("organisationunitid").agg(
        F.count_if(F.col("outstanding") > 0).alias("borrowers"), *[F.sum(name).cast("double").alias(name) for name in parts]
    )


CASH_COLUMNS = {"savings": SAVING, "repayments": LOAN_REPAID, "fines": FINE, "loans": LOAN}


def monthly_cash(tables: CaseTables) -> DataFrame:
    """Exact savings, repayments, fines and loans of each savings group and month, and the change they make."""
    money = _money(tables, (SAVING, LOAN), (LOAN_REPAID, FINE))
    month = month_start("report_date").alias("month")
    by_household = money.groupBy("trackedentityinstanceid", month, "dataelementid").agg(F.sum("amount").alias("amount"))
    monthly = by_household.join(_homes(tables), "trackedentityinstanceid").groupBy("organisationunitid", "month").agg(
        *[F.coalesce(F.sum(F.when(F.col("dataelementid") == e, F.col("amount"))), F.lit(0)).cast(EXACT).alias(c) for c, e in CASH_COLUMNS.items()]
    )
    return monthly.withColumn("change", (F.col("savings") + F.col("repayments") + F.col("fines") - F.col("loans")).cast(EXACT))


def vesa_cash_book(tables: CaseTables) -> DataFrame:
    """Monthly savings, repayments, fines and loans of each savings group with its balance before and after."""
    so_far = Window.partitionBy("organisationunitid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    book = monthly_cash(tables).withColumn("closing", F.sum("change").over(so_far))
    book = book.withColumn("opening", F.col("closing") - F.col("change"))
    return book.select("organisationunitid", "month", *[F.col(c).cast("double").alias(c) for c in ("opening", *CASH_COLUMNS, "closing")])
