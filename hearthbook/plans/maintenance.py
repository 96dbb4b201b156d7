"""Maintenance runs that write new versions of the case tables: removing and merging records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.amounts import trimmed
from hearthbook.plans.identities import household_identity_groups
from hearthbook.schemas import HEAD_NAME_ATTRIBUTE, HOUSEHOLD_SIZE_ATTRIBUTE, PSNP_ATTRIBUTE
from hearthbook.session import checkpoint_dir
from hearthbook.sources.tables import CaseTables

HOUSEHOLD, ENROLMENT, EVENT = "trackedentityinstanceid", "programinstanceid", "programstageinstanceid"


def _judged(rows: DataFrame, own: str | None = None, parent: str | None = None, gone: DataFrame | None = None) -> DataFrame:
    """Add ``outcome``: the topmost deleted record that a row is or hangs on, else 'kept'."""
    reasons: list[Column] = []
    columns = rows.columns
    if gone is not None:
        rows = rows.join(gone.select(parent, F.col("outcome").alias("_above")), parent, "left")
        reasons.append(F.col("_above"))
    if own:
        reasons.append(F.when(F.col("deleted"), F.lit(own)))
    return rows.select(*columns, F.coalesce(*reasons, F.lit("kept")).alias("outcome"))


def deletion_outcomes(tables: CaseTables) -> dict[str, DataFrame]:
    """The six tables of household records with an ``outcome`` for each row.

    A row goes when it is marked as deleted or hangs on a row that goes: attribute values and
    enrolments on households, events on enrolments, values and changes on events.  Only the
    ids that go are passed down, and rows without a parent are judged by their own mark.
    """
    checkpoint_dir(tables.trackedentityinstance.sparkSession)

    def gone(judged: DataFrame, key: str) -> DataFrame:
        return judged.where("outcome <> 'kept'").select(key, "outcome").checkpoint(eager=True)

    households = _judged(tables.trackedentityinstance, "household")
    gone_households = gone(households, HOUSEHOLD)
    enrolments = _judged(tables.programinstance, "enrolment", HOUSEHOLD, gone_households)
    events = _judged(tables.programstageinstance, "event", ENROLMENT, gone(enrolments, ENROLMENT))
    gone_events = gone(events, EVENT)
    return {
        "trackedentityinstance": households,
        "trackedentityattributevalue": _judged(tables.trackedentityattributevalue, None, HOUSEHOLD, gone_households),
        "programinstance": enrolments,
        "programstageinstance": events,
        "trackedentitydatavalue": _judged(tables.trackedentitydatavalue, None, EVENT, gone_events),
        "trackedentitydatavalueaudit": _judged(tables.trackedentitydatavalueaudit, None, EVENT, gone_events),
    }


def kept_tables(outcomes: dict[str, DataFrame]) -> CaseTables:
    """The judged tables without the rows that go."""
    return CaseTables.of(**{name: rows.where("outcome = 'kept'").drop("outcome") for name, rows in outcomes.items()})


def outcome_counts(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table by outcome."""
    counts = None
    for name, rows in outcomes.items():
        part = rows.groupBy("outcome").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")
        counts = part if counts is None else counts.union(part)
    return counts


def household_survivors(tables: CaseTables) -> DataFrame:
    """(trackedentityinstanceid, survivorid): the smallest household id of each one's identity."""
    groups = household_identity_groups(tables).select(HOUSEHOLD, "identity_id")
    return tables.trackedentityinstance.select(HOUSEHOLD).join(groups, HOUSEHOLD, "left").select(
        HOUSEHOLD, F.coalesce("identity_id", HOUSEHOLD).alias("survivorid")
    )


def merged_tables(tables: CaseTables, survivors: DataFrame) -> CaseTables:
    """Households, their attributes and enrolments with each household merged into its survivor.

    A merged household counts as deleted only when all its members do.  Of each attribute the
    latest value with any text is kept.  Rows of unknown households stay under their id.
    """
    def of_survivors(rows: DataFrame) -> DataFrame:
        merged = F.coalesce("survivorid", HOUSEHOLD).alias(HOUSEHOLD)
        joined = rows.join(survivors, HOUSEHOLD, "left")
        return joined.select(*[merged if c == HOUSEHOLD else F.col(c) for c in rows.columns])

    households = tables.trackedentityinstance
    all_deleted = of_survivors(households.select(HOUSEHOLD, "deleted")).groupBy(HOUSEHOLD).agg(F.bool_and("deleted").alias("_deleted"))
    attributes = tables.trackedentityattributevalue
    key = [HOUSEHOLD, "trackedentityattributeid"]
    latest = ["lastupdated", "created", "value"]
    others = [c for c in attributes.columns if c not in key + latest]
    known = (
        of_survivors(attributes.where(trimmed("value") != "")).groupBy(*key)
        .agg(F.max(F.struct(*latest, *others)).alias("_row")).select(*key, "_row.*")
    )
    return CaseTables.of(
        trackedentityinstance=households.join(all_deleted, HOUSEHOLD).withColumn("deleted", F.col("_deleted")).select(*households.columns),
        trackedentityattributevalue=known.select(*attributes.columns),
        programinstance=of_survivors(tables.programinstance),
    )


def merged_households(merged: CaseTables, survivors: DataFrame) -> DataFrame:
    """One row per merged household: its members, enrolments and latest known attributes."""
    members = survivors.groupBy(F.col("survivorid").alias(HOUSEHOLD)).agg(F.count("*").alias("members"))
    enrolments = merged.programinstance.groupBy(HOUSEHOLD).agg(F.count("*").alias("enrolments"))
    names = {"psnp_number": PSNP_ATTRIBUTE, "head_name": HEAD_NAME_ATTRIBUTE, "household_size": HOUSEHOLD_SIZE_ATTRIBUTE}
    attributes = merged.trackedentityattributevalue.where(F.col("trackedentityattributeid").isin(list(names.values()))).groupBy(HOUSEHOLD).agg(
        *[F.max(F.when(F.col("trackedentityattributeid") == a, F.col("value"))).alias(name) for name, a in names.items()]
    )
    return (
        merged.trackedentityinstance.select(HOUSEHOLD, "organisationunitid", "deleted")
        .join(members, HOUSEHOLD).join(enrolments, HOUSEHOLD, "left").join(attributes, HOUSEHOLD, "left")
        .select(HOUSEHOLD, "organisationunitid", "members", "deleted", F.coalesce("enrolments", F.lit(0)).cast("long").alias("enrolments"), *names)
    )
