"""Report periods and the timestamp predicates that select them.

Periods are typed values turned into range predicates on the timestamp column.
A range on ``lastupdated`` reaches the Parquet scan as pushed filters and row-group
statistics, which ``year(ts) = y`` or text ``LIKE`` on the timestamp would not.
All bounds are ``TIMESTAMP_NTZ`` literals, so no time zone ever shifts them.
"""

from __future__ import annotations

import datetime as dt
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED_MODES = ("both", "left", "right")


@dataclass(frozen=True)
class Year:
    """One calendar year: [Y-01-01, Y+1-01-01)."""

    year: int

    def __post_init__(self):
        if not isinstance(self.year, int) or isinstance(self.year, bool):
            raise TypeError("year must be an int")
        if not 1 <= self.year <= 9998:
            raise ValueError("year out of range")

    def bounds(self) -> tuple[dt.datetime, dt.datetime]:
        return dt.datetime(self.year, 1, 1), dt.datetime(self.year + 1, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """Days from ``start`` to ``end``.

    ``closed`` says which end days are kept: 'both' keeps start..end, 'left' keeps
    start..end-1 and 'right' keeps start+1..end.  The last two reproduce reports
    that compared timestamps as text and so lost one end day.  A start after the end
    selects nothing.
    """

    start: dt.date
    end: dt.date
    closed: str = "both"

    def __post_init__(self):
        for d in (self.start, self.end):
            if not isinstance(d, dt.date) or isinstance(d, dt.datetime):
                raise TypeError("start and end must be datetime.date values")
        if self.closed not in CLOSED_MODES:
            raise ValueError(f"closed must be one of {CLOSED_MODES}")

    def bounds(self) -> tuple[dt.datetime, dt.datetime]:
        day = dt.timedelta(days=1)
        lo = self.start + (day if self.closed == "right" else dt.timedelta(0))
        hi = self.end + (dt.timedelta(0) if self.closed == "left" else day)
        return dt.datetime.combine(lo, dt.time()), dt.datetime.combine(hi, dt.time())


@dataclass(frozen=True)
class AllTime:
    """No period: every row with a timestamp."""

    def bounds(self) -> None:
        return None


@dataclass(frozen=True)
class Years:
    """Several calendar years, not necessarily adjacent."""

    years: tuple[int, ...]


Period = Year | Years | DateRange | AllTime


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a typed Python value (constant-folded)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_period(ts: Column | str, period: Period) -> Column:
    """Predicate: the timestamp lies in the period (null timestamps never do)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(period, Years):
        return reduce(operator.or_, [in_period(ts, Year(y)) for y in period.years], F.lit(False))
    b = period.bounds()
    if b is None:
        return ts.isNotNull()
    lo, hi = b
    if lo >= hi:
        return F.lit(False)
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def in_year(ts: Column | str, year: int) -> Column:
    return in_period(ts, Year(year))


def report_date(ts: Column | str) -> Column:
    """The calendar day of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def timestamp_text(ts: Column | str) -> Column:
    """ISO text of a timestamp, as databases print it ('2018-03-01 00:00:00')."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("string")


def month_start(ts_or_date: Column | str) -> Column:
    c = F.col(ts_or_date) if isinstance(ts_or_date, str) else ts_or_date
    return F.trunc(c.cast("date"), "month")
