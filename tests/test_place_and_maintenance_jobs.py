"""Histories, place feeds, merged and removed records and the effect of loans on hand-worked rows.

Names, numbers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from hearthbook import jobs, schemas
from hearthbook.plans import feeds, history, impact, maintenance
from hearthbook.sinks.tables import replace_months, write_case_tables
from hearthbook.sources.files import read_case_tables
from tests.edge_cases import _frame, _ts, edge_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stamped(day):
    return _ts(f"{day} 00:00:00")


def test_versions_follow_each_other(spark):
    current = [(1, "now", "2018-01-01", "2018-06-01"), (2, "late", "2019-01-01", "2019-01-01"), (4, None, "2018-01-01", None)]
    changes = [
        (1, 1, "first", "UPDATE", "2018-02-01"), (3, 1, "third", "UPDATE", "2018-06-01"), (2, 1, "second", None, "2018-06-01"),
        (4, 1, "made", "CREATE", "2018-01-01"), (5, 2, "old", "DELETE", "2018-05-01"), (6, 3, "gone", "DELETE", "2018-07-01"),
    ]
    tables = edge_tables(spark).replace(
        trackedentitydatavalue=_frame(spark, schemas.TRACKEDENTITYDATAVALUE, [
            {"programstageinstanceid": e, "dataelementid": 1, "value": v, "created": stamped(c), "lastupdated": u and stamped(u)}
            for e, v, c, u in current]),
        trackedentitydatavalueaudit=_frame(spark, schemas.TRACKEDENTITYDATAVALUEAUDIT, [
            {"trackedentitydatavalueauditid": i, "programstageinstanceid": e, "dataelementid": 1, "value": v, "audittype": t,
             "created": stamped(c), "modifiedby": f"u{i}"} for i, e, v, t, c in changes]),
    )
    found = history.value_history(tables).select(
        "programstageinstanceid", "value", F.col("valid_from").cast("date").cast("string"), F.col("valid_to").cast("date").cast("string"), "ended_by")
    assert rows(found) == rows(spark.createDataFrame([
        (1, "first", "2018-01-01", "2018-02-01", "u1"), (1, "second", "2018-02-01", "2018-06-01", "u2"),  # the third ended at once
        (1, "now", "2018-06-01", None, None),
        (2, "old", None, "2018-05-01", "u5"), (2, "late", "2019-01-01", None, None),  # removed, then entered anew
        (3, "gone", None, "2018-07-01", "u6"), (4, None, "2018-01-01", None, None),
    ], found.schema))


def place_tree(spark, **closed):
    """One country (1) down to a kebele (5) with groups 61 and 62, and sub-group 71 below 61."""
    places = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (61, 5), (62, 5), (71, 61), (99, 98)]
    return _frame(spark, schemas.ORGANISATIONUNIT, [
        {"organisationunitid": u, "parentid": p, "name": f"place {u}", "openingdate": dt.date(2018, 2, 28), "closeddate": closed.get(f"u{u}")}
        for u, p in places])


def test_groups_report_while_they_are_open(spark):
    meetings = [(71, "2018-02-01", "2018-03-15"), (61, "2018-03-31", "2018-04-16"), (62, "2018-04-01", "2018-04-02"), (5, "2018-03-01", "2018-03-01")]
    tables = edge_tables(spark).replace(
        organisationunit=place_tree(spark, u62=dt.date(2018, 3, 1)),
        programstageinstance=_frame(spark, schemas.PROGRAMSTAGEINSTANCE, [
            {"programstageinstanceid": i, "organisationunitid": u, "executiondate": stamped(d), "created": stamped(c)}
            for i, (u, d, c) in enumerate(meetings)]),
    )
    found = feeds.group_reporting_rates(tables, dt.date(2018, 1, 1), dt.date(2018, 4, 1))
    assert [(r[0], r[1], r[2].month, *r[3:]) for r in rows(found)] == [
        (4, "place 4", 2, 2, 1, 1, 0.5), (4, "place 4", 3, 2, 1, 0, 0.5), (4, "place 4", 4, 1, 0, 0, 0.0)]


def test_balances_are_carried_on_and_add_up(spark):
    values = [(100, 2677, "10", "2017-05-01"), (100, 2673, "4", "2018-03-01"), (200, 2680, "1", "2018-02-10"), (100, 2681, " TRUE", "2018-01-01"),
              (101, 2681, "true", "2018-01-01"), (200, 2681, "true", "2018-01-01"), (300, 2681, "false", "2018-01-01")]
    tables = edge_tables(spark)
    tables = tables.replace(
        organisationunit=place_tree(spark),
        programstageinstance=tables.programstageinstance.withColumn("executiondate", F.lit("2018-03-05").cast("timestamp_ntz")),
        trackedentitydatavalue=_frame(spark, schemas.TRACKEDENTITYDATAVALUE, [
            {"programstageinstanceid": e, "dataelementid": d, "value": v, "created": stamped(t), "lastupdated": stamped(t)} for e, d, v, t in values]),
    )
    found = {(r[0], r[1], r[2].month): r[3] for r in feeds.aggregate_value_feed(tables, dt.date(2018, 1, 1), dt.date(2018, 4, 1)).collect()}
    above = {(2600, u, m): v for u in range(1, 6) for m, v in [(1, 10.0), (2, 11.0), (3, 7.0), (4, 7.0)]}
    groups = {(2600, 61, 1): 10.0, (2600, 61, 2): 10.0, (2600, 61, 3): 6.0, (2600, 61, 4): 6.0} | {(2600, 62, m): 1.0 for m in (2, 3, 4)}
    present = {(2601, u, 3): 2.0 for u in range(1, 6)} | {(2601, 61, 3): 1.0, (2601, 62, 3): 1.0}
    assert found == above | groups | present


def test_a_run_replaces_its_months_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed")
    feed = lambda *months: spark.createDataFrame([(float(v), dt.date(2018, m, 1)) for m, v in months], "value double, month date")
    replace_months(feed((1, 1), (2, 2), (3, 3)), path, dt.date(2018, 1, 1), dt.date(2018, 3, 1))
    again = replace_months(feed((2, 5)), path, dt.date(2018, 2, 1), dt.date(2018, 3, 1))
    assert rows(again) == [(5.0, dt.date(2018, 2, 1))]
    assert rows(spark.read.parquet(path)) == [(1.0, dt.date(2018, 1, 1)), (5.0, dt.date(2018, 2, 1))]


def test_merged_households_keep_everything_once(spark):
    tables = edge_tables(spark)
    newer = _frame(spark, schemas.TRACKEDENTITYATTRIBUTEVALUE, [
        {"trackedentityinstanceid": h, "trackedentityattributeid": a, "value": v, "created": stamped(c), "lastupdated": stamped(c)}
        for h, a, v, c in [(2, 3196, "new name", "2019-01-01"), (1, 3196, " \t", "2020-01-01"), (2, 3197, "5", "2018-01-01"), (77, 3197, "9", "2018-01-01")]])
    tables = tables.replace(
        trackedentityattributevalue=tables.trackedentityattributevalue.union(newer),
        trackedentityinstance=tables.trackedentityinstance.withColumn("deleted", F.col("trackedentityinstanceid").isin(2, 3)),
    )
    survivors = maintenance.household_survivors(tables)
    merged = maintenance.merged_tables(tables, survivors)
    assert rows(maintenance.merged_households(merged, survivors)) == rows(spark.createDataFrame([
        (1, 61, 2, False, 3, "007", "new name", "5"),  # 1 and 2 share a number
        (3, 63, 1, True, 1, "B-1", None, None), (4, 5, 1, False, 1, "K-1", None, None),
        (5, 61, 1, False, 1, None, None, None), (6, 61, 1, False, 1, None, None, None),
    ], "a long, b long, c long, d boolean, e long, f string, g string, h string"))
    assert merged.programinstance.count() == tables.programinstance.count()
    assert merged.trackedentityattributevalue.where("trackedentityinstanceid = 77").count() == 1


def test_removal_follows_the_topmost_deleted_record(spark, sf01, scratch_dir):
    tables = edge_tables(spark)
    changes = _frame(spark, schemas.TRACKEDENTITYDATAVALUEAUDIT, [{"programstageinstanceid": e} for e in (110, 200, 300, 12345, None)])
    marked = lambda name, key, *ids: tables[name].withColumn("deleted", F.when(F.col(key).isin(*ids), True))
    tables = tables.replace(
        trackedentitydatavalueaudit=changes,
        trackedentityinstance=marked("trackedentityinstance", "trackedentityinstanceid", 2),
        programinstance=marked("programinstance", "programinstanceid", 11, 20),
        programstageinstance=marked("programstageinstance", "programstageinstanceid", 300, 110, 200),
    )
    found = {(r[0], r[1]): r[2] for r in maintenance.outcome_counts(maintenance.deletion_outcomes(tables)).collect()}
    assert {k: v for k, v in found.items() if k[1] != "kept"} == {
        ("trackedentityinstance", "household"): 1, ("trackedentityattributevalue", "household"): 1, ("programinstance", "household"): 1,
        ("programinstance", "enrolment"): 1, ("programstageinstance", "household"): 1, ("programstageinstance", "enrolment"): 1,
        ("programstageinstance", "event"): 1, ("trackedentitydatavalue", "household"): 1, ("trackedentitydatavalue", "enrolment"): 1,
        ("trackedentitydatavalue", "event"): 1, ("trackedentitydatavalueaudit", "household"): 1,
        ("trackedentitydatavalueaudit", "enrolment"): 1, ("trackedentitydatavalueaudit", "event"): 1,
    }
    assert found["trackedentitydatavalueaudit", "kept"] == 2
    first = jobs.purge_deleted_records(spark, sf01, out=scratch_dir)
    again = jobs.purge_deleted_records(spark, scratch_dir)  # nothing is left to remove
    assert rows(again) == rows(first.where("outcome = 'kept'"))


def test_nearest_savers_equal_a_plain_search(spark):
    """Few amounts and places, so that ties are common; compared for every day of each borrower."""
    draw, days = random.Random(5), 11
    savings = {(h, d): draw.choice([1, 2, 5]) for h in range(40) for d in draw.sample(range(-30, 60), draw.randrange(7))}
    place = {h: h % 3 for h in range(40)}
    total = lambda h, day: sum(savings.get((h, d), 0) for d in range(day - days, day))
    wanted = [(100 + i, draw.randrange(4), draw.randrange(-25, 75), draw.randrange(1, 12)) for i in range(120)]
    expected = set()
    for household, where, day, saved in wanted:
        offers = [(abs(total(h, day) - saved), h, total(h, day)) for h in place if place[h] == where and total(h, day)]
        expected |= {(household, *min(offers)[1:])} if offers else set()
    rows_of = lambda data, schema: spark.createDataFrame(data, schema)
    spans = impact.saved_within(rows_of([(h, d, a) for (h, d), a in savings.items()], "household long, day int, amount int").withColumn("amount", F.col("amount").cast(impact.EXACT)), days)
    spans = spans.join(rows_of(list(place.items()), "household long, place long"), "household")
    asked = rows_of(wanted, "household long, place long, day int, saved int").withColumn("saved", F.col("saved").cast(impact.EXACT))
    found = {(r[0], r[1], int(r[2])) for r in impact.nearest_savers(asked, spans, days).collect()}
    assert found == expected and len(expected) > 60


def test_loans_are_compared_with_a_similar_household(spark):
    values = [
        (100, 2677, "10", "2018-01-10"), (100, 2673, "50", "2018-02-01"), (100, 2677, "30", "2018-02-02"), (100, 2677, "99", "2018-02-01"),
        (500, 2677, "12", "2018-01-31"), (500, 2677, "5", "2018-03-01"), (500, 2673, "1", "2018-12-31"),  # borrows much later
        (600, 2677, "10", "2018-01-31"), (600, 2673, "1", "2018-03-01"),  # borrows too soon, has its own match
        (200, 2677, "10", "2018-01-31"), (300, 2677, "3", "2018-01-31"), (300, 2673, "3", "2018-02-01"),  # other groups
    ]
    tables = edge_tables(spark).replace(trackedentitydatavalue=_frame(spark, schemas.TRACKEDENTITYDATAVALUE, [
        {"programstageinstanceid": e, "dataelementid": d, "value": v, "created": stamped(t), "lastupdated": stamped(t)} for e, d, v, t in values]))
    found = [(r[0], *r[2:]) for r in rows(impact.loan_effect_on_savings(tables))]
    assert found == [(1, 10.0, 30.0, 5, 12.0, 5.0, 27.0), (3, 3.0, 0.0, None, None, None, None), (6, 10.0, 0.0, 5, 12.0, 0.0, 2.0)]


def test_tables_are_written_where_they_are_read(spark, scratch_dir):
    tables = edge_tables(spark)
    write_case_tables(tables, scratch_dir)
    assert rows(read_case_tables(spark, scratch_dir).programinstance) == rows(tables.programinstance)
