"""Households registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.amounts import trimmed
from hearthbook.functions.text import psnp_clean
from hearthbook.operators.graphs import components
from hearthbook.operators.places import household_attribute
from hearthbook.schemas import HEAD_NAME_ATTRIBUTE, PSNP_ATTRIBUTE
from hearthbook.sources.tables import CaseTables


def comparable_name(name: Column | str) -> Column:
    """Name in lower case, trimmed, with single blanks; null when nothing is left."""
    clean = F.lower(F.regexp_replace(trimmed(name), r"\s+", " "))
    return F.when(clean != "", clean)


def _linked_to_first(members: DataFrame, *key: str) -> DataFrame:
    """(household, smallest household with the same key); one link a household, however many share it."""
    first = members.groupBy(*key).agg(F.min("household").alias("first"))
    return members.join(first, list(key)).where("household != first").select("household", "first")


def similar_names(names: DataFrame) -> DataFrame:
    """Links between rows (household, place, name) of one place whose names are one edit apart.

    Every name is also written with each of its characters left out.  Names that differ in
    one replaced character agree when that same position is left out, so they share a key
    (place, position, rest); a name with one character more agrees with the shorter one as a
    whole.  Both are equi-joins, and no pair is compared that isn't a match.
    """
    shorter = names.select(
        "household", "place", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("position"), "name"
    ).select(
        "household", "place", "position",
        F.expr("concat(substr(name, 1, position - 1), substr(name, position + 1))").alias("rest"),
    )
    replaced = _linked_to_first(shorter, "place", "position", "rest")
    whole = names.select("place", F.col("name").alias("rest"), F.col("household").alias("first"))
    inserted = shorter.join(whole, ["place", "rest"]).select("household", "first")
    return replaced.union(inserted)


def household_identity_groups(tables: CaseTables) -> DataFrame:
    """Households that share an identity with others: by PSNP number, or by head name in one group.

    Two households are linked by the same cleaned PSNP number, or by head names at most one
    inserted, deleted or replaced character apart at the same registering place.  An identity
    is everything connected by links; identity_id is its smallest household id.
    """
    homes = tables.trackedentityinstance.select("trackedentityinstanceid", F.col("organisationunitid").alias("place"))
    attributes = tables.trackedentityattributevalue
    numbers = household_attribute(attributes, PSNP_ATTRIBUTE, "value").join(homes, "trackedentityinstanceid").select(
        F.col("trackedentityinstanceid").alias("household"), psnp_clean("value").alias("number")
    ).where("number is not null").distinct()
    named = household_attribute(attributes, HEAD_NAME_ATTRIBUTE, "value").join(homes, "trackedentityinstanceid").select(
        F.col("trackedentityinstanceid").alias("household"), "place", comparable_name("value").alias("name")
    ).where("name is not null").distinct()
    # Names are compared once for each place, by the first household that has them.
    names = named.groupBy("place", "name").agg(F.min("household").alias("household"))
    links = _linked_to_first(numbers, "number").union(_linked_to_first(named, "place", "name")).union(similar_names(names))
    found = components(links.where("household != first"))
    sizes = found.groupBy("component").agg(F.count("*").alias("members"))
    return found.join(sizes, "component").select(
        F.col("node").alias("trackedentityinstanceid"), F.col("component").alias("identity_id"), "members"
    )
