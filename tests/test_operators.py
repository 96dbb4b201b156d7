"""Operators checked against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hearthbook.operators.ordering import number_rows, page
from hearthbook.operators.topk import top_k_per_group
from hearthbook.plans import hierarchy
from hearthbook.schemas import ORGANISATIONUNIT, TRACKEDENTITYDATAVALUE, TRACKEDENTITYINSTANCE
from hearthbook.sinks.tables import upsert_latest_values
from hearthbook.sources.tables import CaseTables


def test_number_rows_with_one_hot_key(spark):
    rnd = random.Random(3)
    # A third of the rows share one key value.
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randrange(50)}", i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i long, x double").repartition(7)
    order = [F.col("k").asc(), F.col("x").desc(), F.col("i").asc()]
    got = [(r["row_no"], r["i"]) for r in number_rows(df, order).collect()]
    brute = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    assert sorted(got) == [(n + 1, r[1]) for n, r in enumerate(brute)]


def test_deep_page_uses_numbering(spark):
    df = spark.range(0, 250_000).withColumn("x", (F.col("id") * 7919) % 250_000)
    got = page(df, 2_000, 60, [("x", True)], tie_break=("id",)).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(119_941, 120_001))
    assert [r["x"] for r in got] == list(range(119_940, 120_000))


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [("big" if i % 2 else f"g{i % 7}", i, rnd.randrange(100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, "id", buckets=16)
    got_rows = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    brute = []
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        brute += [(g, n + 1, r[1]) for n, r in enumerate(ranked)]
    assert got_rows == sorted(brute)


def _units(spark, links):
    stamp = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(u, f"u{u}", None, f"n{u}", f"n{u}", p, lvl, "/", dt.date(2000, 1, 1), None, stamp, stamp) for u, p, lvl in links],
        ORGANISATIONUNIT,
    )


def test_rebuild_skips_cycles_and_broken_chains(spark):
    # Made-up tree: 1 is the root; 7 and 8 form a cycle; 9 hangs below a missing unit.
    links = [(1, None, 1), (2, 1, 2), (3, 2, 3), (4, 3, 4), (5, 4, 5), (6, 5, 6), (60, 6, 7), (7, 8, 3), (8, 7, 3), (9, 99, 4)]
    tables = CaseTables.of(organisationunit=_units(spark, links))
    rebuilt = {r["organisationunitid"]: r for r in hierarchy.hierarchy_rebuild(tables).collect()}
    assert set(rebuilt) == {1, 2, 3, 4, 5, 6, 60}
    deep = rebuilt[60]
    assert deep["level"] == 7
    assert [deep[f"idlevel{k}"] for k in range(1, 8)] == [1, 2, 3, 4, 5, 6, 60]
    assert rebuilt[3]["idlevel4"] is None


def test_subtree_household_counts(spark):
    links = [(1, None, 1), (2, 1, 2), (3, 1, 2), (4, 2, 3), (7, 8, 3), (8, 7, 3)]
    stamp = dt.datetime(2020, 1, 1)
    homes = spark.createDataFrame(
        [(h, f"h{h}", u, 1, stamp, stamp, False, h == 3) for h, u in [(1, 4), (2, 4), (3, 2), (4, 3), (5, 7)]],
        TRACKEDENTITYINSTANCE,
    )
    tables = CaseTables.of(organisationunit=_units(spark, links), trackedentityinstance=homes)
    got = {r[0]: (r[2], r[3]) for r in hierarchy.households_per_unit_all_levels(tables).collect()}
    assert got == {1: (0, 4), 2: (1, 3), 3: (1, 1), 4: (2, 2)}


def _values(spark, rows):
    return spark.createDataFrame(
        [(e, d, v, False, "clerk", c, u) for e, d, v, c, u in rows], TRACKEDENTITYDATAVALUE
    )


def test_group_medians_match_brute_force(spark):
    from statistics import median

    from hearthbook.operators.medians import group_medians

    rnd = random.Random(11)
    # One group holds half of the rows; one group key is null.
    rows = [("hot" if i % 2 else rnd.choice(["a", "b", None]), float(rnd.randrange(40))) for i in range(1501)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in group_medians(df, ["g"], "v").collect()}
    want = {g: median([v for k, v in rows if k == g]) for g in {k for k, _ in rows}}
    assert got == want


def test_rebuild_follows_a_deep_tree(spark):
    links = [(1, None, 1)] + [(k, k - 1, k) for k in range(2, 71)]
    tables = CaseTables.of(organisationunit=_units(spark, links))
    deepest = hierarchy.ancestor_paths(tables.organisationunit).where("organisationunitid = 70").first()
    assert deepest["path"] == list(range(1, 71))

def test_upsert_rewrites_only_the_touched_buckets(spark, scratch_dir):
    import glob
    import os

    t = dt.datetime
    ids = [5, 1_500_005, 2_500_005]
    target = scratch_dir + "/latest"
    upsert_latest_values(spark, _values(spark, [(e, 2677, "1", t(2020, 1, 1), t(2020, 1, 1)) for e in ids]), target)
    before = {b: sorted(os.listdir(os.path.join(target, f"bucket={b}"))) for b in (0, 1, 2)}
    upsert_latest_values(spark, _values(spark, [(5, 2677, "2", t(2020, 2, 1), t(2020, 2, 1))]), target)
    after = {b: sorted(os.listdir(os.path.join(target, f"bucket={b}"))) for b in (0, 1, 2)}
    assert after[1] == before[1] and after[2] == before[2]
    assert after[0] != before[0]
    values = {r["programstageinstanceid"]: r["value"] for r in spark.read.parquet(target).collect()}
    assert values == {5: "2", 1_500_005: "1", 2_500_005: "1"}
    assert glob.glob(os.path.join(target, "bucket=*"))
