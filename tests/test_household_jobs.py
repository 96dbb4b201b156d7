"""Identities, lending, history, reconciliation, retention, extracts and intake on hand-worked rows.

Names, numbers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import shutil

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs, schemas
from hearthbook.functions.text import psnp_clean
from hearthbook.operators.graphs import components
from hearthbook.plans import history, identities, lending, retention, sharing
from hearthbook.streaming import intake
from tests.edge_cases import _frame, _ts, edge_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_components_join_long_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(1, 70)]
    random_order = sorted(chain, key=lambda e: hashlib.md5(str(e).encode()).digest())
    found = components(spark.createDataFrame([*random_order, (90, 80), (81, 90), (80, 81), (80, 81)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 1 for i in range(1, 71)} | {80: 80, 81: 80, 90: 80}


def named_households(spark, homes):
    """Tables with households from (id, place, head name, PSNP number)."""
    created = dt.datetime(2018, 1, 1)
    attributes = [(h, a, v) for h, _, name, number in homes for a, v in ((3196, name), (3195, number)) if v is not None]
    return edge_tables(spark).replace(
        trackedentityinstance=_frame(
            spark, schemas.TRACKEDENTITYINSTANCE, [{"trackedentityinstanceid": h, "organisationunitid": u} for h, u, *_ in homes]
        ),
        trackedentityattributevalue=_frame(
            spark, schemas.TRACKEDENTITYATTRIBUTEVALUE,
            [{"trackedentityinstanceid": h, "trackedentityattributeid": a, "value": v, "created": created, "lastupdated": created}
             for h, a, v in [*attributes, *attributes[:2]]],
        ),
    )


def test_identities_follow_chains_of_names_and_numbers(spark):
    homes = [
        (1, 61, "Abeba  Geto", None), (2, 61, " abeba geta ", "7"), (3, 62, "other", "psnp-7"),  # replaced letter, then number
        (4, 61, "abba", None), (5, 61, "aba", None), (6, 61, "ba", None),  # one letter less each
        (7, 61, "xy", None), (8, 61, "yz", None),  # two edits apart although both hold 'y'
        (9, 62, "abba", None), (10, 61, "", " "), (11, 61, None, "PSNP-"),  # other place; nothing to compare
        (12, 63, "Q", None), (13, 63, "w", None), (14, 63, "same", None), (15, 63, "same", None),
    ]
    groups = {(1, 2, 3), (4, 5, 6), (12, 13), (14, 15)}
    found = rows(identities.household_identity_groups(named_households(spark, homes)))
    assert found == sorted(((h, min(g), len(g)) for g in groups for h in g), key=str)


def test_psnp_prefixes_are_removed_as_long_as_there_are_any(spark):
    typed = ["psnp-PSNP- 07", " PSNP-psnp-", "PSNP 7", "0-PSNP-1"]
    df = spark.createDataFrame([(t,) for t in typed], "v string")
    assert [r[0] for r in df.select(psnp_clean("v")).collect()] == ["07", None, "PSNP 7", "0-PSNP-1"]


LENDING = [
    # Household 1: 100 lent on 1 January, 50 on 1 June; 120 repaid, so 30 of June's loan is open.
    (100, 2673, "100", "2021-01-01 08:00:00"), (101, 2673, "50", "2021-06-01 08:00:00"),
    (102, 2674, "90", "2021-03-01 08:00:00"), (103, 2674, "30", "2021-12-31 23:00:00"), (104, 2674, "some", "2021-03-01 08:00:00"),
    (105, 2674, "500", "2022-01-01 00:00:00"),
    # Household 2 has repaid too much, household 3 nothing of what it got in December.
    (200, 2673, "10", "2021-01-01 08:00:00"), (200, 2674, "40", "2021-01-02 08:00:00"), (300, 2673, "8", "2021-12-20 08:00:00"),
]


def lending_tables(spark):
    tables = edge_tables(spark, LENDING)
    return tables.replace(trackedentitydatavalue=tables.trackedentitydatavalue.where("lastupdated >= '2021-01-01'"))


def test_repayments_pay_off_the_oldest_loans(spark):
    aged = rows(lending.loan_portfolio_aging(lending_tables(spark)))
    assert aged == [(61, 1, 30.0, 30.0, 30.0, 30.0), (62, 0, 0.0, 0.0, 0.0, 0.0), (63, 1, 8.0, 0.0, 0.0, 0.0)]
    earlier = rows(lending.loan_portfolio_aging(lending_tables(spark), dt.date(2021, 6, 20)))
    assert earlier[0] == (61, 1, 60.0, 10.0, 10.0, 0.0)


def test_cash_book_carries_the_balance_forward(spark):
    book = rows(lending.vesa_cash_book(lending_tables(spark)).where("organisationunitid = 61"))
    assert [(r[1].isoformat(), r[2], r[7]) for r in sorted(book)] == [
        ("2021-01-01", 0.0, -100.0), ("2021-03-01", -100.0, -10.0), ("2021-06-01", -10.0, -60.0),
        ("2021-12-01", -60.0, -30.0), ("2022-01-01", -30.0, 470.0),
    ]


def test_values_are_rebuilt_as_they_stood(spark):
    current = spark.createDataFrame(
        [(e, 2677, v, _ts(c), _ts(u)) for e, v, c, u in [
            (1, "9", "2018-01-01 00:00:00", "2019-05-01 00:00:00"), (2, "5", "2018-01-01 00:00:00", "2018-02-01 00:00:00"),
            (3, "7", "2019-02-01 00:00:00", "2019-02-01 00:00:00"), (4, "6", "2018-03-01 00:00:00", "2019-03-01 00:00:00"),
            (5, "4", "2018-03-01 00:00:00", None)]],
        "programstageinstanceid long, dataelementid long, value string, created timestamp_ntz, lastupdated timestamp_ntz",
    )
    changes = _frame(spark, schemas.TRACKEDENTITYDATAVALUEAUDIT, [
        {"trackedentitydatavalueauditid": i, "programstageinstanceid": e, "dataelementid": 2677, "value": v, "audittype": t, "created": _ts(c)}
        for i, e, v, t, c in [
            (1, 1, "1", "UPDATE", "2018-06-01 00:00:00"), (4, 1, "3", "UPDATE", "2019-04-01 00:00:00"),
            (3, 1, "2", "UPDATE", "2019-04-01 00:00:00"), (2, 1, "0", "CREATE", "2019-01-02 00:00:00"), (5, 2, "8", "UPDATE", "2019-04-01 00:00:00")]])
    found = history.values_as_of(current, changes, dt.datetime(2019, 1, 1))
    assert rows(found.select("programstageinstanceid", "value", F.col("lastupdated").cast("date").cast("string"))) == [
        (1, "2", "2018-06-01"), (2, "5", "2018-02-01"), (4, "6", "2018-03-01"), (5, "4", None)]


def test_cohorts_have_a_row_for_every_quarter(spark):
    found = rows(retention.saving_retention_by_cohort(edge_tables(spark)))
    assert [r[1:4] for r in found] == [(0, 6, 5), (1, 6, 0), (2, 6, 0), (3, 6, 1), (4, 6, 1)]
    assert {r[0] for r in found} == {dt.date(2018, 1, 1)} and found[0][4] == 5 / 6


def test_dropout_risk_ignores_what_comes_later(spark, sf01):
    tables = jobs._tables(spark, sf01)
    day = dt.date(2021, 6, 30)
    known = tables.replace(trackedentitydatavalue=tables.trackedentitydatavalue.where("lastupdated < '2021-07-01'"))
    full = {r[0]: r for r in retention.household_dropout_risk(tables, day).collect()}
    early = {r[0]: r for r in retention.household_dropout_risk(known, day).collect()}
    assert full.keys() == early.keys() and all(r.stopped for r in early.values())
    assert all(abs(full[h].risk - early[h].risk) < 1e-6 for h in full)
    stopped = sum(r.stopped for r in full.values()) / len(full)
    assert sum((r.risk - r.stopped) ** 2 for r in full.values()) / len(full) < stopped * (1 - stopped)


def test_extract_hides_households_and_thin_places(spark):
    tables = edge_tables(spark)
    found = sharing.research_extract(tables, b"a key made up for the test", 4)
    code = lambda h: hmac.new(b"a key made up for the test", str(h).encode(), "sha256").hexdigest()
    months = {(r.household_code, r.month.isoformat()): (r.saving_amount, r.loan_amount) for r in found.collect()}
    assert months == {
        (code(1), "2018-03-01"): (1015.4, 1e10), (code(1), "2019-01-01"): (7.0, 0.0), (code(2), "2018-03-01"): (5.0, 0.0),
        (code(3), "2018-12-01"): (6.0, 0.0), (code(6), "2018-03-01"): (2.0, 0.0)}
    assert sharing.research_extract(tables, b"k" * 100, 5).count() == 0
    assert not any(str(bytes(pad)) in found._jdf.queryExecution().toString() for pad in sharing._pads(b"a key made up for the test"))


@pytest.mark.parametrize("kind,good,bad", [
    ("NUMBER", [" 1.5e3 ", "-.5"], ["", "5,000"]), ("INTEGER", ["+7", " 12\t"], ["1.0", "፩"]), ("BOOLEAN", ["TRUE", " false"], ["yes", ""]),
    ("DATE", ["2020-02-29"], ["2021-02-29", "2020-2-9", "2020-02-29 08:00"]), ("TEXT", ["", "any"], []),
])
def test_values_fit_their_types(spark, kind, good, bad):
    df = spark.createDataFrame([(v, kind) for v in good + bad], "value string, kind string")
    assert [r[0] for r in df.select(intake.fits_type("value", "kind")).collect()] == [True] * len(good) + [False] * len(bad)


def test_downloads_are_published_under_their_names(spark, sf01, scratch_dir):
    for _ in range(2):  # a second run replaces the first
        manifest = {r.file_name: r for r in jobs.publish_dashboard_downloads(spark, sf01, out=scratch_dir).collect()}
    assert len(manifest) == len(os.listdir(scratch_dir)) == 4
    report = jobs.loans_by_year(spark, sf01)
    loans = manifest["Vesa Loan This Year"]
    assert (loans.rows, loans.caption) == (report.count(), f"{loans.rows} Households obtained loans")
    assert loans.amount == pytest.approx(report.agg(F.sum("loan_amount")).first()[0])
    for name, row in manifest.items():
        assert spark.read.option("header", True).option("multiLine", True).csv(f"{scratch_dir}/{name}").count() == row.rows


def test_registered_defaults(spark, sf01):
    """The sample is one in a hundred, and savings outside the listed years don't matter."""
    assert 0 < jobs.stratified_household_sample(spark, sf01).count() < 30
    assert jobs.yearly_totals_by_region(spark, sf01).columns[1:] == [f"y{y}" for y in range(2016, 2023)]
    from hearthbook.plans.analytics import yearly_totals_by_region

    malformed = edge_tables(spark, [(100, 2677, "broken", "2015-05-01 08:00:00")])
    assert yearly_totals_by_region(malformed).first().y2018 == pytest.approx(1034.4)
