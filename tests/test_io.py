"""Sources, stored tables, incremental refresh and streaming."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hearthbook.functions.periods import AllTime
from hearthbook.plans import reports
from hearthbook.schemas import REPORT_KEYS, SAVING
from hearthbook.sinks import snapshots
from hearthbook.sources.files import SchemaMismatch, load_case_tables, read_case_tables, read_table
from hearthbook.sources.jdbc import JdbcSource
from tests.compare import assert_same_rows
from tests.edge_cases import edge_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_case_tables(spark, sf001)


def test_load_report_counts_rows_and_ids(spark, sf001):
    report = {r["table_name"]: r for r in load_case_tables(spark, sf001).collect()}
    assert len(report) == 10
    events = spark.read.parquet(os.path.join(sf001, "programstageinstance.parquet"))
    assert report["programstageinstance"]["rows"] == events.count()
    assert report["programstageinstance"]["repeated_first_ids"] == 0
    assert spark.table("trackedentitydatavalue").count() == report["trackedentitydatavalue"]["rows"]


def test_missing_or_retyped_column_fails(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "dataelement.parquet"))
    src.drop("valuetype").write.parquet(scratch_dir + "/dataelement.parquet")
    with pytest.raises(SchemaMismatch, match="valuetype"):
        read_table(spark, scratch_dir + "/dataelement.parquet", "dataelement")
    src.withColumn("dataelementid", F.col("dataelementid").cast("string")).write.parquet(scratch_dir + "/retyped.parquet")
    with pytest.raises(SchemaMismatch, match="dataelementid"):
        read_table(spark, scratch_dir + "/retyped.parquet", "dataelement")


def test_a_rewritten_snapshot_is_checked_again(spark, sf001, scratch_dir):
    target = scratch_dir + "/dataelement.parquet"
    src = spark.read.parquet(os.path.join(sf001, "dataelement.parquet"))
    src.write.parquet(target)
    assert read_table(spark, target, "dataelement").count() == src.count()
    src.drop("valuetype").write.mode("overwrite").parquet(target)
    with pytest.raises(SchemaMismatch, match="valuetype"):
        read_table(spark, target, "dataelement")


def _assert_refreshed(tables, store):
    spark = tables.trackedentitydatavalue.sparkSession
    full = reports.household_report(tables, SAVING, AllTime())
    assert_same_rows(snapshots.read_refreshed_report(spark, store).collect(), full.collect(), "refreshed")


def test_refresh_in_runs_equals_full_report_and_restarts(tables, scratch_dir, spark):
    store = scratch_dir + "/store"
    values = tables.trackedentitydatavalue
    for cutoff in (dt.datetime(2017, 3, 1), dt.datetime(2019, 7, 1)):
        seen = tables.replace(trackedentitydatavalue=values.where(F.col("lastupdated") <= F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")))
        assert snapshots.refresh_report(seen, store) > 0
        _assert_refreshed(seen, store)
    assert snapshots.refresh_report(tables, store) > 0
    _assert_refreshed(tables, store)
    assert snapshots.refresh_report(tables, store) == 0


def test_refresh_follows_corrected_backfilled_and_removed_values(spark, scratch_dir):
    # Made-up changes to the hand-written values: one saving is corrected in a later month,
    # one is entered late with an old date, and the only saving of December is removed.
    store = scratch_dir + "/store"
    before = edge_tables(spark, [(106, 2677, "3", "2018-05-02 10:00:00")])
    snapshots.refresh_report(before, store)
    _assert_refreshed(before, store)
    values = edge_tables(spark, [(106, 2677, "4", "2018-07-09 10:00:00"), (110, 2677, "1", "2016-02-03 10:00:00")])
    after = values.replace(trackedentitydatavalue=values.trackedentitydatavalue.where("programstageinstanceid <> 300"))
    assert snapshots.refresh_report(after, store) == 4
    _assert_refreshed(after, store)
    days = {(r["report_date"], r["amount"]) for r in snapshots.read_refreshed_report(spark, store).collect()}
    assert (dt.date(2018, 7, 9), 4.0) in days and (dt.date(2016, 2, 3), 1.0) in days
    assert not days & {(dt.date(2018, 5, 2), 3.0), (dt.date(2018, 12, 31), 12.0)}
    assert snapshots.refresh_report(after, store) == 0


def test_snapshot_of_a_year_that_lost_its_rows_is_emptied(spark, scratch_dir):
    # Made-up malformed amount in 2017, which a rerun of 2018 must not read.
    path = scratch_dir + "/snap"
    tables = edge_tables(spark)
    snapshots.write_report_snapshots(tables, path)
    changed = edge_tables(spark, [(101, 2677, "ten", "2017-05-01 00:00:00")])
    no_loans = changed.replace(trackedentitydatavalue=changed.trackedentitydatavalue.where("dataelementid <> 2673"))
    table = snapshots.write_report_snapshots(no_loans, path, years=[2018])
    assert {(r["measure"], r["year"], r["amount"]) for r in table.collect()} == {
        ("saving", 2018, a) for a in (20.0, 2.0, 0.4, 1000.0, 12.0)
    } | {("saving", 2019, 7.0)}


def test_stored_reports_of_an_empty_value_table_are_empty(spark, scratch_dir):
    tables = edge_tables(spark)
    empty = tables.replace(trackedentitydatavalue=tables.trackedentitydatavalue.limit(0))
    assert snapshots.write_report_snapshots(empty, scratch_dir + "/snap").count() == 0
    assert snapshots.refresh_report(empty, scratch_dir + "/store") == 0
    assert snapshots.read_refreshed_report(spark, scratch_dir + "/store").count() == 0


def test_snapshot_rewrites_only_chosen_years(tables, scratch_dir):
    path = scratch_dir + "/snap"
    first = snapshots.write_report_snapshots(tables, path)
    before = first.where(F.col("year") != 2018).select("measure", "year", *REPORT_KEYS, "amount").collect()
    again = snapshots.write_report_snapshots(tables, path, years=[2018])
    after = again.where(F.col("year") != 2018).select("measure", "year", *REPORT_KEYS, "amount").collect()
    assert_same_rows(after, before, "untouched years")
    y2018 = again.where((F.col("year") == 2018) & (F.col("measure") == "saving")).select(*REPORT_KEYS, "amount")
    assert_same_rows(y2018.collect(), reports.savings_by_year(tables, 2018).collect(), "2018 savings")


def test_jdbc_settings_come_from_the_environment(monkeypatch):
    # Made-up connection settings for the test.
    monkeypatch.setenv("HEARTHBOOK_JDBC_URL", "jdbc:postgresql://db.example/cases")
    monkeypatch.setenv("HEARTHBOOK_JDBC_USER", "reader")
    monkeypatch.setenv("HEARTHBOOK_JDBC_PASSWORD", "not-a-real-password")
    source = JdbcSource.from_env(table_names={"orgunitstructure": "_orgunitstructure"})
    opts = source.options()
    assert opts["url"].endswith("/cases") and opts["user"] == "reader"
    assert opts["preferTimestampNTZ"] == "true"
    assert source.name_of("orgunitstructure") == "_orgunitstructure"
    monkeypatch.delenv("HEARTHBOOK_JDBC_URL")
    with pytest.raises(ValueError):
        JdbcSource.from_env()


def test_reports_can_reuse_a_stored_dimension(spark, sf001, scratch_dir):
    from hearthbook import jobs

    stored = jobs.household_dimension(spark, sf001, out=scratch_dir + "/dim")
    assert stored.count() > 0
    reused = jobs.savings_by_year(spark, sf001, 2018, dimension_path=scratch_dir + "/dim")
    assert_same_rows(reused.collect(), jobs.savings_by_year(spark, sf001, 2018).collect(), "stored dimension")


def test_value_layout_prunes_folders_and_keeps_reports(spark, sf01, scratch_dir):
    import contextlib
    import io

    from hearthbook.sinks.layout import write_value_layout

    plain = read_case_tables(spark, sf01)
    target = scratch_dir + "/values"
    write_value_layout(plain.trackedentitydatavalue, target, files=16)
    laid = read_case_tables(spark, sf01, paths={"trackedentitydatavalue": target})
    report = reports.savings_by_year(laid, 2018)
    assert_same_rows(report.collect(), reports.savings_by_year(plain, 2018).collect(), "laid out")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report.explain()
    assert "PartitionFilters: [isnotnull(dataelementid" in out.getvalue()
    assert "(dataelementid#" in out.getvalue().split("PartitionFilters: [")[1].split("]")[0]


class _RecordingReader:
    """Stands in for Spark's JDBC reader: records options, serves snapshot rows."""

    calls: list = []

    def __init__(self, spark, folder):
        self.spark, self.folder, self.opts = spark, folder, {}

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        _RecordingReader.calls.append(dict(self.opts))
        if "query" in self.opts:
            table = self.opts["query"].split(" FROM ")[-1]
            df = self.spark.read.parquet(os.path.join(self.folder, f"{table}.parquet"))
            column = self.opts["query"].split("MIN(")[1].split(")")[0]
            return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
        table = self.opts["dbtable"]
        df = self.spark.read.parquet(os.path.join(self.folder, f"{table}.parquet"))
        # Databases often return upper-case names; the reader maps them back.
        return df.select(*[F.col(c).alias(c.upper()) for c in df.columns])


def test_jdbc_tables_are_read_in_id_ranges(spark, sf001, monkeypatch):
    from hearthbook.sources import jdbc

    monkeypatch.setattr(jdbc, "_reader", lambda s, src: _RecordingReader(s, sf001))
    _RecordingReader.calls = []
    source = JdbcSource(url="jdbc:example:cases", partitions=12)
    events = jdbc.read_table_jdbc(spark, source, "programstageinstance")
    ranged = [c for c in _RecordingReader.calls if "dbtable" in c][0]
    ids = spark.read.parquet(os.path.join(sf001, "programstageinstance.parquet")).agg(
        F.min("programstageinstanceid"), F.max("programstageinstanceid")
    ).first()
    assert ranged["partitionColumn"] == "programstageinstanceid"
    assert ranged["lowerBound"] == str(ids[0]) and ranged["upperBound"] == str(ids[1] + 1)
    assert ranged["numPartitions"] == "12"
    assert events.columns == [f.name for f in jdbc.CASE_TABLES["programstageinstance"].fields]
    tables = jdbc.read_case_tables_jdbc(spark, source)
    assert_same_rows(
        reports.savings_by_year(tables, 2018).collect(),
        reports.savings_by_year(read_case_tables(spark, sf001), 2018).collect(),
        "database tables",
    )
