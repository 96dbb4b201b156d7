"""Grid-style views over a report: column filters, free-text search, sort and count.

A view is a set of predicates and a sort order applied to the report DataFrame,
never a list of row positions, so it runs where the data is and composes with the
rest of the plan.  Filters on the report keys are pushed below the final sum by the
optimizer; the amount filter stays above it.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.functions.amounts import plain_number
from hearthbook.functions.periods import date_literal
from hearthbook.functions.text import caption, contains_ci
from hearthbook.operators.ordering import sort_columns
from hearthbook.schemas import REPORT_KEYS


@dataclass(frozen=True)
class View:
    """What a user set in the grid.

    ``text``: column -> term, kept when the column contains the term ignoring case.
    ``ranges``: column -> (low, high), inclusive, either end may be None; numbers
    for the amount, ``datetime.date`` for report_date.
    ``search``: free text; every word must occur in some column.
    ``sort``: (column, ascending) pairs; ties keep the default order.
    """

    text: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple] = field(default_factory=dict)
    search: str | None = None
    sort: Sequence[tuple[str, bool]] = ()


def text_filter(column: Column | str, term: str | None) -> Column:
    """Case-insensitive literal substring filter; an empty term keeps every row."""
    if not term:
        return F.lit(True)
    return F.coalesce(contains_ci(column, term), F.lit(False))


def range_filter(column: Column | str, lo=None, hi=None) -> Column:
    """Inclusive range filter; None leaves that end open.  Nulls never pass a bound."""
    c = F.col(column) if isinstance(column, str) else column

    def lit(v):
        if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            return date_literal(v)
        return F.lit(v)

    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lit(lo))
    if hi is not None:
        cond = cond & (c <= lit(hi))
    return F.coalesce(cond, F.lit(False))


def searchable_text(df: DataFrame, column: str) -> Column:
    """How a column reads in the grid: dates as ISO text, numbers as plain decimals."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType)):
        return plain_number(column)
    return F.col(column).cast("string")


def search(df: DataFrame, text: str | None, columns: Sequence[str] | None = None) -> Column:
    """Every whitespace-separated word occurs, ignoring case, in some column."""
    words = (text or "").split()
    if not words:
        return F.lit(True)
    cols = columns or df.columns
    per_word = [
        reduce(operator.or_, [F.coalesce(contains_ci(searchable_text(df, c), w), F.lit(False)) for c in cols])
        for w in words
    ]
    return reduce(operator.and_, per_word)


def view_filter(df: DataFrame, view: View | None, columns: Sequence[str] | None = None) -> Column:
    """The conjunction of all filters and the search of a view."""
    if view is None:
        return F.lit(True)
    conds = [text_filter(c, term) for c, term in view.text.items()]
    conds += [range_filter(c, lo, hi) for c, (lo, hi) in view.ranges.items()]
    conds.append(search(df, view.search, columns))
    return reduce(operator.and_, conds)


def apply_view(
    report: DataFrame, view: View | None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows of the report that pass every filter of the view (not yet sorted).

    ``columns`` are the report columns the search looks at (default: all).
    """
    return report.where(view_filter(report, view, columns))


def view_order(view: View | None, tie_break: Sequence[str] = REPORT_KEYS) -> list[Column]:
    return sort_columns(view.sort if view else (), tie_break)


def view_count(view_rows: DataFrame, suffix: str) -> DataFrame:
    """One row: the number of rows in the view and its caption line.

    Counts report rows, so a household that saved on three days counts three times.
    """
    n = view_rows.agg(F.count(F.lit(1)).alias("households"))
    return n.select(F.col("households").cast("long").alias("households"), caption("households", suffix).alias("caption"))
