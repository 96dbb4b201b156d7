"""Laws the reports obey on the generated tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from hearthbook.functions.periods import DateRange, in_period, timestamp_text
from hearthbook.plans import reports
from hearthbook.schemas import REPORT_KEYS
from hearthbook.sources.files import read_case_tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return read_case_tables(spark, sf01)


def test_year_equals_full_date_range(tables):
    year = reports.savings_by_year(tables, 2019)
    span = reports.savings_by_period(tables, dt.date(2019, 1, 1), dt.date(2019, 12, 31))
    assert_same_rows(year.collect(), span.collect(), "year vs range")


def test_adjacent_ranges_add_up_to_their_union(tables):
    a = reports.loans_by_period(tables, dt.date(2018, 1, 1), dt.date(2018, 2, 14))
    b = reports.loans_by_period(tables, dt.date(2018, 2, 15), dt.date(2018, 4, 30))
    whole = reports.loans_by_period(tables, dt.date(2018, 1, 1), dt.date(2018, 4, 30))
    assert_same_rows(a.unionByName(b).collect(), whole.collect(), "adjacent ranges")


def test_repartitioned_input_gives_the_same_report(tables):
    shuffled = tables.replace(trackedentitydatavalue=tables.trackedentitydatavalue.repartition(17))
    assert_same_rows(
        reports.savings_by_year(shuffled, 2018).collect(),
        reports.savings_by_year(tables, 2018).collect(),
        "repartitioned",
    )


def test_right_closed_range_equals_text_comparison(tables):
    values = tables.trackedentitydatavalue
    start, end = dt.date(2018, 3, 5), dt.date(2018, 6, 11)
    ranged = values.where(in_period("lastupdated", DateRange(start, end, "right"))).count()
    text = timestamp_text("lastupdated")
    textual = values.where(text.between(f"{start.isoformat()}%", f"{end.isoformat()}%")).count()
    assert ranged == textual


def test_year_prefix_equals_year_range(tables):
    values = tables.trackedentitydatavalue
    by_text = values.where(timestamp_text("lastupdated").startswith("2020")).count()
    by_range = values.where(in_period("lastupdated", DateRange(dt.date(2020, 1, 1), dt.date(2020, 12, 31)))).count()
    assert by_text == by_range


def test_savings_and_loans_daily_matches_both_reports(tables):
    both = reports.savings_and_loans_daily(tables, 2018)
    savings = both.where(F.col("saving_amount").isNotNull()).select(*REPORT_KEYS, "saving_amount")
    assert_same_rows(savings.collect(), reports.savings_by_year(tables, 2018).collect(), "savings side")
    assert both.where(F.col("saving_amount").isNull() & F.col("loan_amount").isNull()).count() == 0


def test_reports_run_on_rebuilt_ancestor_paths(tables):
    from hearthbook.plans.hierarchy import hierarchy_rebuild

    fresh = tables.replace(orgunitstructure=hierarchy_rebuild(tables))
    rebuilt = reports.savings_by_year(fresh, 2018)
    stored = reports.savings_by_year(tables, 2018)
    assert rebuilt.columns == stored.columns
    # The two trees differ only for units whose stored path is stale or missing.
    assert abs(rebuilt.count() - stored.count()) <= 0.2 * stored.count()


def test_shuffle_joins_with_skew_splitting_give_the_same_report(spark, tables):
    """Without broadcasts and with skew splitting forced on, the rows do not change."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    expected = reports.savings_by_year(tables, 2018).collect()
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        shuffled = reports.savings_by_year(tables, 2018)
        got = shuffled.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            shuffled.explain()
        plan = out.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    assert_same_rows(got, expected, "shuffle joins")
