"""Report semantics on the hand-written dataset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hearthbook.operators.views import View
from hearthbook.plans import analytics, reports
from hearthbook.schemas import REPORT_KEYS
from tests.compare import assert_same_rows
from tests.edge_cases import SAVINGS_2018, edge_tables


def rows_of(df):
    return [tuple(r) for r in df.select(*REPORT_KEYS, df.columns[-1]).collect()]


def expected(*numbers):
    return [r[1:] for r in SAVINGS_2018 if r[0] in numbers]


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_yearly_savings(tables):
    report = reports.savings_by_year(tables, 2018)
    assert report.columns == [*REPORT_KEYS, "saving_amount"]
    assert_same_rows(rows_of(report), expected(1, 2, 3, 4, 5))


@pytest.mark.parametrize(
    "closed,numbers", [("both", (1, 2, 3, 4)), ("right", (3, 4)), ("left", (1, 2, 3))]
)
def test_period_modes(tables, closed, numbers):
    report = reports.savings_by_period(tables, dt.date(2018, 3, 1), dt.date(2018, 3, 31), closed)
    assert_same_rows(rows_of(report), expected(*numbers))


def test_top_households_are_ranked_by_report_detail(spark):
    # Household 3 is placed twice, so its 6 counts twice; household 5 has no PSNP row.
    top = analytics.top_saving_households_per_region(edge_tables(spark), 2018, k=3).collect()
    assert [tuple(r) for r in sorted(top, key=lambda r: r["rank"])] == [
        ("Reg", 1, 1, "007", 1015.4), ("Reg", 2, 3, "B-1", 12.0), ("Reg", 3, 2, "007", 5.0)
    ]


def test_malformed_amount_fails_unless_lenient(spark):
    bad = edge_tables(spark, [(103, 2677, "1,000", "2018-03-10 08:00:00")])
    with pytest.raises(Exception, match="not a decimal number"):
        reports.savings_by_year(bad, 2018).collect()
    lenient = reports.savings_by_year(bad, 2018, lenient=True)
    assert_same_rows(rows_of(lenient), expected(1, 2, 3, 4, 5))


def test_text_under_other_elements_never_fails(spark):
    other = edge_tables(spark, [(100, 2680, "5,000", "2018-03-10 08:00:00")])
    assert reports.savings_by_year(other, 2018).count() == 5


def test_detail_rows_sum_to_report(tables):
    detail = reports.saving_detail_rows(tables, 2018)
    rows = detail.collect()
    # Seven matching values, one of them doubled by a repeated ancestor row.
    assert len(rows) == 8
    assert [r["saving"] for r in rows].count(" 6 ") == 2
    summed = detail.groupBy(*REPORT_KEYS).agg(
        F.sum(F.trim("saving").cast("decimal(28,6)")).cast("double").alias("saving_amount")
    )
    assert_same_rows(rows_of(summed), expected(1, 2, 3, 4, 5))


def test_savings_and_loans_side_by_side(tables):
    both = reports.savings_and_loans_daily(tables, 2018).collect()
    assert len(both) == 5
    first = [r for r in both if r["psnp_number"] == "007" and r["report_date"] == dt.date(2018, 3, 1)][0]
    assert (first["saving_amount"], first["loan_amount"]) == (20.0, 1e10)
    nulls = [r for r in both if r["psnp_number"] is None]
    assert nulls[0]["loan_amount"] is None


def test_view_filters_are_literal_and_inclusive(spark):
    from hearthbook.operators.views import apply_view

    # Made-up report rows for the test.
    rows = [
        (dt.date(2018, 1, 1), "R", "Z", "W", "K", "50%_off", "A_1", 10.0),
        (dt.date(2018, 1, 2), "R", "Z", "W", "K", "5000ff", "A-1", 20.0),
        (dt.date(2018, 1, 3), "R", "Z", "W", "K", None, None, 1e10),
    ]
    report = spark.createDataFrame(
        rows, "report_date date, region string, zone string, woreda string, kebele string, vesa string, "
        "psnp_number string, saving_amount double"
    )

    def count(view):
        return apply_view(report, view).count()

    assert count(View(text={"vesa": "%_"})) == 1
    assert count(View(text={"psnp_number": "a_"})) == 1
    assert count(View(text={"vesa": ""})) == 3
    assert count(View(ranges={"saving_amount": (10, 20)})) == 2
    assert count(View(ranges={"saving_amount": (None, 10)})) == 1
    assert count(View(ranges={"report_date": (dt.date(2018, 1, 2), None)})) == 2
    assert count(View(search="10000000000")) == 1
    assert count(View(search="2018-01-0 r")) == 3
    assert count(View(search="a-1 20")) == 1
    assert count(View(search="   ")) == 3


def test_rollup_of_an_empty_year_is_one_total_row(tables):
    from hearthbook.plans import analytics

    rows = [tuple(r) for r in analytics.savings_rollup_hierarchy(tables, 2017).collect()]
    assert rows == [(1, None, None, None, None, None, None, 0)]
    full = {r["level"]: r for r in analytics.savings_rollup_hierarchy(tables, 2018).collect() if r["level"] in (1, 6)}
    assert full[1]["report_rows"] == 5 and abs(full[1]["saving_amount"] - 1034.4) < 1e-9


def test_malformed_amount_fails_even_without_an_event(spark):
    # Made-up broken row: its event is not in the extract.
    orphan = edge_tables(spark, [(999, 2677, "12 birr", "2018-05-01 08:00:00")])
    with pytest.raises(Exception, match="not a decimal number"):
        reports.savings_by_year(orphan, 2018).collect()
    # Outside the year it is never read.
    assert reports.savings_by_year(orphan, 2019).count() == 1


def test_loan_balance_counts_bad_repayments_and_fails_on_bad_loans(spark):
    import datetime as _dt

    from hearthbook.plans import analytics

    # Made-up repayment rows, one of them typed with a unit.
    extra = [(101, 2674, "400", "2018-04-01 09:00:00"), (102, 2674, "50 birr", "2018-04-02 09:00:00")]
    rows = analytics.household_loan_balance(edge_tables(spark, extra), _dt.date(2021, 12, 31)).collect()
    one = [r for r in rows if r["trackedentityinstanceid"] == 1][0]
    assert (one["borrowed"], one["repaid"], one["balance"], one["bad_repayments"]) == (1e10, 400.0, 1e10 - 400, 1)
    bad = edge_tables(spark, [(101, 2673, "ten", "2018-04-01 09:00:00")])
    with pytest.raises(Exception, match="not a decimal number"):
        analytics.household_loan_balance(bad).collect()


def test_saving_streaks_run_across_the_new_year(spark):
    from hearthbook.plans import analytics

    extra = [(103, 2677, "5", "2018-12-05 09:00:00"), (105, 2677, "3", "2019-02-10 09:00:00")]
    rows = {r["trackedentityinstanceid"]: r for r in analytics.savings_streaks(edge_tables(spark, extra)).collect()}
    one = rows[1]
    assert (one["months_active"], one["longest_streak"], one["streak_start"]) == (4, 3, dt.date(2018, 12, 1))
    # Household 2 saved in one month only.
    assert (rows[2]["months_active"], rows[2]["longest_streak"]) == (1, 1)


def test_dropped_households_are_listed_with_reasons(tables):
    from hearthbook.plans import quality

    missing = {r["trackedentityinstanceid"]: r["reason"] for r in quality.households_without_psnp(tables).collect()}
    assert missing == {5: "missing", 6: "blank"}
    unplaced = {r["trackedentityinstanceid"]: r["reason"] for r in quality.unplaced_households(tables).collect()}
    assert unplaced == {4: "wrong_level"}


def test_dormant_households_by_window(tables):
    from hearthbook.plans import analytics

    quiet = {
        r["trackedentityinstanceid"]: (r["last_saving_date"], r["days_since"])
        for r in analytics.dormant_households(tables, dt.date(2018, 12, 31), 30).collect()
    }
    # Household 3 saved on 2018-12-31, inside the window; 1 and 2 last saved in March.
    assert 3 not in quiet
    assert quiet[1] == (dt.date(2018, 3, 31), 275)
    assert quiet[2] == (dt.date(2018, 3, 1), 305)


def test_histogram_has_all_seven_bands(tables):
    from hearthbook.plans import analytics

    got = sorted(tuple(r) for r in analytics.saving_amount_histogram(tables, 2018).collect())
    assert [(lo, hi, n) for lo, hi, n, _ in got] == [
        (0.0, 10.0, 2), (10.0, 50.0, 2), (50.0, 100.0, 0), (100.0, 500.0, 0),
        (500.0, 1000.0, 0), (1000.0, 5000.0, 1), (5000.0, None, 0),
    ]
    totals = {lo: t for lo, _, _, t in got}
    assert abs(totals[0.0] - 2.4) < 1e-9 and totals[10.0] == 32.0 and totals[50.0] is None


def test_repeats_conflicts_and_orphans(spark):
    from hearthbook.plans import quality

    # Made-up rows: an exact copy, a later differing version and a value of a missing event.
    extra = [
        (101, 2677, "0.4", "2018-03-15 12:00:00"),
        (110, 2677, "4.75", "2018-04-01 10:00:00"),
        (999, 2677, "1", "2018-05-01 08:00:00"),
    ]
    t = edge_tables(spark, extra)
    copies = {(r["programstageinstanceid"], r["value"]): r["copies"] for r in quality.repeated_value_rows(t).collect()}
    assert copies == {(101, "0.4"): 2}
    conflicts = {r["programstageinstanceid"]: r for r in quality.conflicting_value_versions(t).collect()}
    assert set(conflicts) == {110}
    assert (conflicts[110]["versions"], conflicts[110]["latest_value"]) == (2, "4.75")
    orphans = {r["programstageinstanceid"]: (r["reason"], r["rows"]) for r in quality.orphan_values(t).collect()}
    assert orphans == {999: ("no_event", 1)}


def test_duplicate_psnp_numbers_after_cleaning(spark):
    import datetime as _dt

    from hearthbook import schemas
    from hearthbook.plans import quality

    t = edge_tables(spark)
    stamp = _dt.datetime(2018, 1, 1)
    # Made-up typing variants of the same number for another household.
    more = spark.createDataFrame(
        [(3, 3195, " psnp-007 ", stamp, stamp, "clerk"), (5, 3195, "PSNP-007", stamp, stamp, "clerk")],
        schemas.TRACKEDENTITYATTRIBUTEVALUE,
    )
    t = t.replace(trackedentityattributevalue=t.trackedentityattributevalue.unionByName(more))
    dup = {r["psnp_clean"]: (r["households"], r["raw_forms"]) for r in quality.duplicate_psnp_numbers(t).collect()}
    assert dup == {"007": (4, 3)}
