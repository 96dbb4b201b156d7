"""Approximate and randomised jobs checked against exact answers and their promises."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hearthbook.plans.reports import households
from hearthbook.plans import analytics, reports
from hearthbook.sources.files import read_case_tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return read_case_tables(spark, os.path.join(data_root(), request.param))


def test_distinct_estimate_within_five_percent(tables):
    report = reports.savings_by_year(tables, 2018)
    exact = {
        r["region"]: r["n"]
        for r in report.groupBy("region").agg(F.count_distinct("psnp_number").alias("n")).collect()
    }
    approx = {r["region"]: r["approx_households"] for r in analytics.approx_distinct_households_by_region(tables).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= math.ceil(0.05 * n)


def test_quantiles_within_one_percent_of_rank(tables):
    report = reports.savings_by_year(tables, 2018)
    values = {}
    for r in report.select("region", "saving_amount").collect():
        values.setdefault(r["region"], []).append(r["saving_amount"])
    got = {r["region"]: r for r in analytics.approx_saving_quantiles_by_region(tables).collect()}
    for region, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[region]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "median"), (0.9, "p90")):
            rank = math.ceil(q * n)
            allowed = set(xs[max(0, rank - 1 - slack): rank + slack])
            assert got[region][col] in allowed


def test_sample_is_reproducible_and_drawn_from_placed_households(tables):
    a = analytics.stratified_household_sample(tables, 0.3, seed=5)
    b = analytics.stratified_household_sample(tables, 0.3, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    pairs = households(tables).select("region", "trackedentityinstanceid").distinct()
    assert a.join(pairs, ["trackedentityinstanceid", "region"], "left_anti").count() == 0
    sizes = {r["region"]: r["n"] for r in pairs.groupBy("region").agg(F.count("*").alias("n")).collect()}
    taken = {r["region"]: r["n"] for r in a.groupBy("region").agg(F.count("*").alias("n")).collect()}
    for region, n in sizes.items():
        assert abs(taken.get(region, 0) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1
    assert analytics.stratified_household_sample(tables, 1.0).count() == pairs.count()
    assert analytics.stratified_household_sample(tables, 0.0).count() == 0


def test_clusters_cover_every_group(tables):
    clusters = analytics.vesa_saving_clusters(tables, k=3)
    rows = clusters.collect()
    assert rows
    assert {r["cluster"] for r in rows} <= {0, 1, 2}
    keys = [tuple(r[c] for c in ("region", "zone", "woreda", "kebele", "vesa")) for r in rows]
    assert len(keys) == len(set(keys))
