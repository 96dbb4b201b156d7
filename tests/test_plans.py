"""Physical plans: predicates reach the scan, no cartesian products, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from hearthbook.plans import analytics, quality, reports
from hearthbook.sources.files import read_case_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return read_case_tables(spark, sf001)


def test_measure_and_period_reach_the_scan(tables):
    text = plan_text(reports.savings_by_year(tables, 2018))
    scans = [line for line in text.splitlines() if "PushedFilters" in line and "dataelementid" in line]
    assert scans, text
    assert "EqualTo(dataelementid,2677)" in scans[0]
    assert "GreaterThanOrEqual(lastupdated,2018-01-01" in scans[0]
    assert "LessThan(lastupdated,2019-01-01" in scans[0]


def test_scans_read_only_needed_columns(tables):
    text = plan_text(reports.savings_by_year(tables, 2018))
    value_schemas = [line for line in text.splitlines() if "ReadSchema" in line and "dataelementid" in line]
    assert value_schemas
    assert "storedby" not in value_schemas[0] and "providedelsewhere" not in value_schemas[0]


JOBS = [
    lambda t: reports.savings_by_year(t),
    lambda t: reports.savings_and_loans_daily(t),
    lambda t: analytics.monthly_savings_by_vesa(t),
    lambda t: analytics.top_saving_households_per_region(t),
    lambda t: analytics.savings_rollup_hierarchy(t),
    lambda t: analytics.region_saving_trend_forecast(t),
    lambda t: analytics.loan_purpose_mix(t),
    lambda t: quality.event_value_pivot(t),
    lambda t: quality.orphan_values(t),
    lambda t: quality.enrolment_status_summary(t),
]


@pytest.mark.parametrize("build", JOBS)
def test_no_cartesian_product_or_python_udf(tables, build):
    text = plan_text(build(tables))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
