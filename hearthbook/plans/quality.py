"""Data quality jobs: load validation, repeated and conflicting rows, broken chains.

These find the rows that make reports drop or multiply values, so a data team
can fix the source before the reports run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.amounts import AMOUNT_TYPE, is_decimal_text, trimmed
from hearthbook.functions.text import is_blank, psnp_clean
from hearthbook.operators.places import household_regions, unit_paths
from hearthbook.operators.versions import VALUE_KEY, latest_value_per_element, version_rank
from hearthbook.schemas import (
    ATTENDED,
    FINE,
    LOAN,
    LOAN_PURPOSE,
    LOAN_REPAID,
    MEETING_DATE,
    MEETING_NOTES,
    PSNP_ATTRIBUTE,
    SAVING,
)
from hearthbook.sources.tables import CaseTables

NUMERIC_VALUE_TYPES = ("NUMBER", "INTEGER")

# Text column of the event pivot -> data element.
EVENT_COLUMNS = {
    "saving": SAVING,
    "loan": LOAN,
    "repaid": LOAN_REPAID,
    "fine": FINE,
    "attended": ATTENDED,
    "notes": MEETING_NOTES,
    "purpose": LOAN_PURPOSE,
    "meeting_date": MEETING_DATE,
}


def psnp_values(tables: CaseTables) -> DataFrame:
    return tables.trackedentityattributevalue.where(
        F.col("trackedentityattributeid") == F.lit(PSNP_ATTRIBUTE)
    )


def psnp_normalization(tables: CaseTables) -> DataFrame:
    """Distinct (household, typed PSNP number) with its cleaned form."""
    return (
        psnp_values(tables)
        .select("trackedentityinstanceid", F.col("value").alias("psnp_raw"))
        .distinct()
        .withColumn("psnp_clean", psnp_clean("psnp_raw"))
    )


def duplicate_psnp_numbers(tables: CaseTables) -> DataFrame:
    """Cleaned PSNP numbers held by two or more households."""
    cleaned = psnp_values(tables).select(
        "trackedentityinstanceid", "value", psnp_clean("value").alias("psnp_clean")
    ).where(F.col("psnp_clean").isNotNull())
    return (
        cleaned.groupBy("psnp_clean")
        .agg(
            F.count_distinct("trackedentityinstanceid").alias("households"),
            F.count_distinct("value").alias("raw_forms"),
        )
        .where(F.col("households") >= 2)
    )


def households_without_psnp(tables: CaseTables) -> DataFrame:
    """Households with no PSNP row ('missing') or only blank ones ('blank')."""
    per_household = psnp_values(tables).groupBy("trackedentityinstanceid").agg(
        F.max((~is_blank("value")).cast("int")).alias("_usable")
    )
    joined = tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid").join(
        per_household, "trackedentityinstanceid", "left"
    )
    reason = F.when(F.col("_usable").isNull(), "missing").when(F.col("_usable") == 0, "blank")
    return joined.select("trackedentityinstanceid", "organisationunitid", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unplaced_households(tables: CaseTables) -> DataFrame:
    """Households that reports drop because their unit has no complete group-level path.

    reason: 'wrong_level' (registered at a unit that is not a savings group),
    'unknown_unit' (the unit has no stored ancestor row), or 'incomplete_path' (a group
    whose stored path misses a level or names an unknown unit).
    """
    placed = unit_paths(tables.orgunitstructure, tables.organisationunit).select(
        F.col("idlevel6").alias("organisationunitid")
    ).distinct()
    homes = tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid")
    dropped = homes.join(placed, "organisationunitid", "left_anti")
    known = tables.orgunitstructure.groupBy("organisationunitid").agg(
        F.lit(True).alias("known"), F.bool_or(F.col("level") != 6).alias("other_level")
    )
    reason = (
        F.when(F.col("other_level"), "wrong_level").when(F.col("known").isNull(), "unknown_unit").otherwise("incomplete_path")
    )
    return dropped.join(known, "organisationunitid", "left").select(
        "trackedentityinstanceid", "organisationunitid", reason.alias("reason")
    )


def repeated_value_rows(tables: CaseTables) -> DataFrame:
    """Value rows that occur more than once exactly (all seven columns equal)."""
    cols = [
        "programstageinstanceid",
        "dataelementid",
        "value",
        "storedby",
        "created",
        "lastupdated",
        "providedelsewhere",
    ]
    return (
        tables.trackedentitydatavalue.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_value_versions(tables: CaseTables) -> DataFrame:
    """Event measurements stored in two or more differing (value, lastupdated) versions."""
    return (
        tables.trackedentitydatavalue.groupBy(*VALUE_KEY)
        .agg(
            F.count_distinct(F.struct("value", "lastupdated")).alias("versions"),
            F.max(version_rank()).alias("_v"),
        )
        .where(F.col("versions") >= 2)
        .select(
            *VALUE_KEY,
            "versions",
            F.col("_v.value").alias("latest_value"),
            F.col("_v.lastupdated").alias("latest_lastupdated"),
        )
    )


def event_value_pivot(tables: CaseTables) -> DataFrame:
    """One wide row per event with the latest text of each savings-group element."""
    wide = latest_value_per_element(tables.trackedentitydatavalue, EVENT_COLUMNS)
    events = tables.programstageinstance.select("programstageinstanceid", "programinstanceid", "executiondate")
    return events.join(wide, "programstageinstanceid", "left").select(
        "programstageinstanceid", "programinstanceid", "executiondate", *EVENT_COLUMNS
    )


def orphan_values(tables: CaseTables) -> DataFrame:
    """Value keys whose chain value -> event -> enrolment -> household is broken."""
    pairs = tables.trackedentitydatavalue.groupBy(*VALUE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    events = tables.programstageinstance.select(
        "programstageinstanceid", "programinstanceid", F.lit(True).alias("_event")
    )
    enrolments = tables.programinstance.select(
        "programinstanceid", "trackedentityinstanceid", F.lit(True).alias("_enrolment")
    )
    homes = tables.trackedentityinstance.select("trackedentityinstanceid", F.lit(True).alias("_household"))
    chain = (
        pairs.join(events, "programstageinstanceid", "left")
        .join(enrolments, "programinstanceid", "left")
        .join(homes, "trackedentityinstanceid", "left")
    )
    reason = (
        F.when(F.col("_event").isNull(), "no_event")
        .when(F.col("_enrolment").isNull(), "no_enrolment")
        .when(F.col("_household").isNull(), "no_household")
    )
    return chain.select(*VALUE_KEY, reason.alias("reason"), "rows").where(F.col("reason").isNotNull())


def late_values(tables: CaseTables, lag_days: int = 30) -> DataFrame:
    """Value rows created more than ``lag_days`` days after their meeting."""
    events = tables.programstageinstance.where(F.col("executiondate").isNotNull()).select(
        "programstageinstanceid", "executiondate"
    )
    joined = tables.trackedentitydatavalue.select("programstageinstanceid", "dataelementid", "created").join(
        events, "programstageinstanceid"
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("executiondate"), F.col("created"))
    day_us = 86_400_000_000
    return joined.where(lag_us > F.lit(lag_days * day_us)).select(
        "programstageinstanceid",
        "dataelementid",
        "executiondate",
        "created",
        F.floor(lag_us / F.lit(day_us)).cast("int").alias("lag_days"),
    )


def storedby_activity(tables: CaseTables) -> DataFrame:
    """Values entered and events touched per user account and day of entry."""
    return tables.trackedentitydatavalue.groupBy("storedby", F.col("created").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("values"), F.count_distinct("programstageinstanceid").alias("events")
    )


def correction_history(tables: CaseTables) -> DataFrame:
    """Per event measurement: how often the change log shows an edit or deletion, and when."""
    audit = tables.trackedentitydatavalueaudit
    return audit.groupBy(*VALUE_KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("audittype") == "UPDATE").alias("updates"),
        F.bool_or(F.col("audittype") == "DELETE").alias("deleted"),
        F.min("created").alias("first_change"),
        F.max("created").alias("last_change"),
    )


def numeric_elements(tables: CaseTables) -> DataFrame:
    return tables.dataelement.where(F.col("valuetype").isin(*NUMERIC_VALUE_TYPES)).select("dataelementid")


def numeric_value_quarantine(tables: CaseTables) -> DataFrame:
    """Values of numeric elements that are not decimal numbers, with reason 'not_a_number'."""
    checked = tables.trackedentitydatavalue.join(numeric_elements(tables), "dataelementid", "left_semi")
    bad = checked.where(F.col("value").isNotNull() & ~is_decimal_text("value"))
    return bad.select(
        "programstageinstanceid",
        "dataelementid",
        "value",
        "storedby",
        "created",
        "lastupdated",
        F.lit("not_a_number").alias("reason"),
    )


def numeric_value_clean(tables: CaseTables) -> DataFrame:
    """Checked values that are numbers (or null), with the parsed amount.

    A number too large for the amount type has no amount, and ``too_large`` marks it.
    """
    checked = tables.trackedentitydatavalue.join(numeric_elements(tables), "dataelementid", "left_semi")
    ok = checked.where(F.col("value").isNull() | is_decimal_text("value"))
    parsed = ok.withColumn("amount", trimmed("value").try_cast(AMOUNT_TYPE))
    return parsed.withColumn("too_large", F.col("value").isNotNull() & F.col("amount").isNull())


def data_element_profile(tables: CaseTables) -> DataFrame:
    """Per data element: rows, missing values, events, unreadable numbers, time range."""
    catalogue = tables.dataelement.select(
        "dataelementid", "name", F.col("valuetype").isin(*NUMERIC_VALUE_TYPES).alias("_numeric")
    )
    values = tables.trackedentitydatavalue.select(
        "dataelementid",
        "programstageinstanceid",
        "lastupdated",
        F.col("value").isNull().alias("_null"),
        (F.col("value").isNotNull() & ~is_decimal_text("value")).alias("_nan"),
    )
    per_element = values.groupBy("dataelementid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_null").alias("null_values"),
        F.count_distinct("programstageinstanceid").alias("events"),
        F.count_if("_nan").alias("_not_numeric"),
        F.min("lastupdated").alias("first_update"),
        F.max("lastupdated").alias("last_update"),
    )
    return per_element.join(catalogue, "dataelementid", "left").select(
        "dataelementid",
        "name",
        "rows",
        "null_values",
        "events",
        F.when(F.col("_numeric"), F.col("_not_numeric")).alias("not_numeric"),
        "first_update",
        "last_update",
    )


def event_completeness(tables: CaseTables) -> DataFrame:
    """Per meeting year and event status: events, events with a saving, events with no value."""
    flags = tables.trackedentitydatavalue.groupBy("programstageinstanceid").agg(
        F.max(((F.col("dataelementid") == SAVING) & F.col("value").isNotNull()).cast("int")).alias("_saving")
    )
    events = tables.programstageinstance.select(
        "programstageinstanceid", F.year("executiondate").cast("int").alias("year"), "status"
    )
    joined = events.join(flags, "programstageinstanceid", "left")
    return joined.groupBy("year", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_saving") == 1).alias("with_saving"),
        F.count_if(F.col("_saving").isNull()).alias("without_values"),
    )


def enrolment_status_summary(tables: CaseTables) -> DataFrame:
    """Enrolments and households per (region, programme, status); deleted ones count."""
    regions = household_regions(tables.trackedentityinstance, tables.orgunitstructure, tables.organisationunit)
    return (
        tables.programinstance.select("programinstanceid", "trackedentityinstanceid", "programid", "status")
        .join(regions, "trackedentityinstanceid", "left")
        .groupBy("region", "programid", "status")
        .agg(
            F.count(F.lit(1)).alias("enrolments"),
            F.count_distinct("trackedentityinstanceid").alias("households"),
        )
    )

