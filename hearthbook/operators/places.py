"""Place hierarchy lookups: level names per unit and the household dimension."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.schemas import LEVEL_NAMES, PSNP_ATTRIBUTE

# Stored ancestor column of each report level.
LEVEL_ID_COLUMNS = {name: f"idlevel{k}" for k, name in enumerate(LEVEL_NAMES, start=2)}


def unit_paths(structure: DataFrame, units: DataFrame) -> DataFrame:
    """Each stored ancestor row with the names of levels 2..6.

    One row per ``orgunitstructure`` row whose idlevel2..idlevel6 are all set and
    all name existing units.  Names are kept exactly as stored.  Level-7 units are
    included and share their group's idlevel6.

    The five ancestor ids are unpivoted into (row, level, ancestor) and named with a
    single join against the unit table, then pivoted back with one grouped
    aggregation: one join and one shuffle for all levels, instead of one join per
    level.  Unit ids are unique, so a row is complete exactly when all five of its
    ancestors were found.  Repeated ancestor rows stay repeated.

    Columns: organisationunitid, idlevel6, region, zone, woreda, kebele, vesa.
    """
    ids = list(LEVEL_ID_COLUMNS.values())
    key = ["organisationunitid", *ids]
    complete = reduce(operator.and_, [F.col(c).isNotNull() for c in ids])
    pairs = ", ".join(f"'{name}', {col}" for name, col in LEVEL_ID_COLUMNS.items())
    long = structure.where(complete).select(*key, F.expr(f"stack({len(ids)}, {pairs}) AS (_level, _unit)"))
    names = units.select(F.col("organisationunitid").alias("_unit"), F.col("name").alias("_name"))
    named = long.join(names, "_unit", "left")
    wide = named.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("_name").alias("_found"),
        *[F.max(F.when(F.col("_level") == name, F.col("_name"))).alias(name) for name in LEVEL_NAMES],
    )
    # Identical stored rows fall into one group; give each of them its row back.
    copies = F.explode(F.array_repeat(F.lit(1), (F.col("_n") / len(ids)).cast("int")))
    return (
        wide.where(F.col("_found") == F.col("_n"))
        .select("organisationunitid", "idlevel6", *LEVEL_NAMES, copies.alias("_copy"))
        .drop("_copy")
    )


def household_attribute(attribute_values: DataFrame, attribute_id: int, name: str) -> DataFrame:
    """(trackedentityinstanceid, <name>) for one attribute, every stored row kept."""
    return attribute_values.where(F.col("trackedentityattributeid") == F.lit(attribute_id)).select(
        "trackedentityinstanceid", F.col("value").alias(name)
    )


def household_dimension(
    households: DataFrame,
    attribute_values: DataFrame,
    structure: DataFrame,
    units: DataFrame,
    attribute_id: int = PSNP_ATTRIBUTE,
) -> DataFrame:
    """Each household with its five place names and PSNP number.

    A household is placed by every ancestor row whose idlevel6 is its registering
    unit, and labelled by every stored row of the attribute.  Repeated attribute
    rows and several ancestor rows sharing an idlevel6 repeat the household; nothing
    is de-duplicated, so report sums multiply the same way.  Households without the
    attribute or without a complete path are absent.

    Columns: trackedentityinstanceid, region, zone, woreda, kebele, vesa, psnp_number.
    """
    paths = unit_paths(structure, units).select(
        F.col("idlevel6").alias("organisationunitid"), *LEVEL_NAMES
    )
    placed = households.select("trackedentityinstanceid", "organisationunitid").join(
        paths, "organisationunitid"
    )
    psnp = household_attribute(attribute_values, attribute_id, "psnp_number")
    return placed.join(psnp, "trackedentityinstanceid").select(
        "trackedentityinstanceid", *LEVEL_NAMES, "psnp_number"
    )


def household_regions(
    households: DataFrame, structure: DataFrame, units: DataFrame
) -> DataFrame:
    """(trackedentityinstanceid, region): one row per placed household.

    Where several ancestor rows place a household, the smallest region name by code
    point is taken, so the result has one row per household.
    """
    paths = unit_paths(structure, units).select(
        F.col("idlevel6").alias("organisationunitid"), "region"
    )
    return (
        households.select("trackedentityinstanceid", "organisationunitid")
        .join(paths, "organisationunitid")
        .groupBy("trackedentityinstanceid")
        .agg(F.min("region").alias("region"))
    )
