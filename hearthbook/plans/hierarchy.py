"""The place tree recomputed from parent links, checked and counted.

The stored ancestor table is a periodically refreshed copy; these jobs rebuild it
from ``organisationunit.parentid``, compare the two and count households per place.
The rebuild walks the tree one level per step from the roots (a join of the current
frontier with its children), so the number of steps is the depth of the tree, not
the number of units, and every step is an ordinary distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.session import checkpoint_dir
from hearthbook.sources.tables import CaseTables

MAX_STORED_LEVELS = 7
LEVEL_COLUMNS = [f"idlevel{k}" for k in range(1, MAX_STORED_LEVELS + 1)]


def ancestor_paths(units: DataFrame) -> DataFrame:
    """(organisationunitid, path): the ids from the root down to each unit.

    Only units whose parent chain ends at a root (null parentid) are returned; units
    on a cycle or below a missing parent are never reached from a root and so are
    left out.  Each step's frontier is checkpointed to cut the growing lineage.
    The walk ends by itself, since unit ids are unique and it only leads away from roots.
    """
    checkpoint_dir(units.sparkSession)
    links = units.select("organisationunitid", "parentid")
    frontier = links.where(F.col("parentid").isNull()).select(
        "organisationunitid", F.array(F.col("organisationunitid")).alias("path")
    ).checkpoint(eager=True)
    levels = [frontier]
    while True:
        children = (
            links.where(F.col("parentid").isNotNull())
            .join(frontier.withColumnRenamed("organisationunitid", "parentid"), "parentid")
            .select("organisationunitid", F.concat("path", F.array("organisationunitid")).alias("path"))
            .checkpoint(eager=True)
        )
        if children.isEmpty():
            break
        levels.append(children)
        frontier = children
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def hierarchy_rebuild(tables: CaseTables) -> DataFrame:
    """Every reachable unit's level and ancestor ids idlevel1..idlevel7."""
    paths = ancestor_paths(tables.organisationunit)
    return paths.select(
        "organisationunitid",
        F.size("path").cast("int").alias("level"),
        *[F.try_element_at("path", F.lit(k)).alias(f"idlevel{k}") for k in range(1, MAX_STORED_LEVELS + 1)],
    )


def hierarchy_consistency(tables: CaseTables, rebuilt: DataFrame | None = None) -> DataFrame:
    """Ids whose stored ancestor row is missing, extra or different from the rebuilt one."""
    r = (rebuilt if rebuilt is not None else hierarchy_rebuild(tables)).select(
        "organisationunitid", F.struct("level", *LEVEL_COLUMNS).alias("_r")
    )
    s = tables.orgunitstructure.select("organisationunitid", F.struct("level", *LEVEL_COLUMNS).alias("_s"))
    joined = r.join(s, "organisationunitid", "full_outer")
    issue = (
        F.when(F.col("_s").isNull(), "missing")
        .when(F.col("_r").isNull(), "extra")
        .when(~F.col("_r").eqNullSafe(F.col("_s")), "different")
    )
    return joined.select("organisationunitid", issue.alias("issue")).where(F.col("issue").isNotNull())


def households_per_unit_all_levels(tables: CaseTables) -> DataFrame:
    """Registered households at every reachable unit: its own and its whole subtree.

    Households are counted per unit first; each unit's count is then added to every
    ancestor on its path, so the fan-out is one row per (unit, ancestor) - never
    one per (household, ancestor).
    """
    paths = ancestor_paths(tables.organisationunit)
    direct = tables.trackedentityinstance.groupBy("organisationunitid").agg(F.count(F.lit(1)).alias("n"))
    spread = (
        paths.join(direct, "organisationunitid")
        .select(F.explode("path").alias("organisationunitid"), "n")
        .groupBy("organisationunitid")
        .agg(F.sum("n").alias("households_total"))
    )
    levels = tables.organisationunit.select("organisationunitid", "hierarchylevel")
    return (
        paths.select("organisationunitid")
        .join(levels, "organisationunitid")
        .join(direct, "organisationunitid", "left")
        .join(spread, "organisationunitid", "left")
        .select(
            "organisationunitid",
            "hierarchylevel",
            F.coalesce("n", F.lit(0)).cast("long").alias("households_direct"),
            F.coalesce("households_total", F.lit(0)).cast("long").alias("households_total"),
        )
    )
