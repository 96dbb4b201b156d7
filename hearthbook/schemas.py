"""Declared schemas of the case-tracking tables.

Every table is read with the columns and types listed here, so a snapshot
that lost a column or changed a type fails at load time instead of silently
producing nulls in a report.  Only the listed columns are read; extra columns
in the files are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORGANISATIONUNIT = _schema(
    ("organisationunitid", L), ("uid", S), ("code", S), ("name", S), ("shortname", S),
    ("parentid", L), ("hierarchylevel", I), ("path", S), ("openingdate", D),
    ("closeddate", D), ("created", TS), ("lastupdated", TS),
)

ORGUNITSTRUCTURE = _schema(
    ("organisationunitid", L), ("level", I),
    ("idlevel1", L), ("idlevel2", L), ("idlevel3", L), ("idlevel4", L),
    ("idlevel5", L), ("idlevel6", L), ("idlevel7", L),
)

DATAELEMENT = _schema(
    ("dataelementid", L), ("uid", S), ("name", S), ("shortname", S),
    ("valuetype", S), ("domaintype", S), ("aggregationtype", S),
)

TRACKEDENTITYATTRIBUTE = _schema(
    ("trackedentityattributeid", L), ("uid", S), ("name", S), ("valuetype", S),
    ("uniquefield", B),
)

TRACKEDENTITYINSTANCE = _schema(
    ("trackedentityinstanceid", L), ("uid", S), ("organisationunitid", L),
    ("trackedentitytypeid", L), ("created", TS), ("lastupdated", TS),
    ("inactive", B), ("deleted", B),
)

TRACKEDENTITYATTRIBUTEVALUE = _schema(
    ("trackedentityinstanceid", L), ("trackedentityattributeid", L), ("value", S),
    ("created", TS), ("lastupdated", TS), ("storedby", S),
)

PROGRAMINSTANCE = _schema(
    ("programinstanceid", L), ("trackedentityinstanceid", L), ("programid", L),
    ("enrollmentdate", TS), ("status", S), ("deleted", B),
)

PROGRAMSTAGEINSTANCE = _schema(
    ("programstageinstanceid", L), ("programinstanceid", L), ("programstageid", L),
    ("organisationunitid", L), ("executiondate", TS), ("status", S), ("created", TS),
    ("lastupdated", TS), ("deleted", B),
)

TRACKEDENTITYDATAVALUE = _schema(
    ("programstageinstanceid", L), ("dataelementid", L), ("value", S),
    ("providedelsewhere", B), ("storedby", S), ("created", TS), ("lastupdated", TS),
)

TRACKEDENTITYDATAVALUEAUDIT = _schema(
    ("trackedentitydatavalueauditid", L), ("programstageinstanceid", L),
    ("dataelementid", L), ("value", S), ("audittype", S), ("created", TS),
    ("modifiedby", S),
)

# Table name -> declared schema, in the order a load report lists them.
CASE_TABLES: dict[str, T.StructType] = {
    "organisationunit": ORGANISATIONUNIT,
    "orgunitstructure": ORGUNITSTRUCTURE,
    "dataelement": DATAELEMENT,
    "trackedentityattribute": TRACKEDENTITYATTRIBUTE,
    "trackedentityinstance": TRACKEDENTITYINSTANCE,
    "trackedentityattributevalue": TRACKEDENTITYATTRIBUTEVALUE,
    "programinstance": PROGRAMINSTANCE,
    "programstageinstance": PROGRAMSTAGEINSTANCE,
    "trackedentitydatavalue": TRACKEDENTITYDATAVALUE,
    "trackedentitydatavalueaudit": TRACKEDENTITYDATAVALUEAUDIT,
}

# The seven tables the household reports join.
REPORT_TABLES = (
    "organisationunit",
    "orgunitstructure",
    "trackedentityinstance",
    "trackedentityattributevalue",
    "programinstance",
    "programstageinstance",
    "trackedentitydatavalue",
)

# Names of hierarchy levels 2..6 as report columns.
LEVEL_NAMES = ("region", "zone", "woreda", "kebele", "vesa")
REPORT_KEYS = ("report_date", *LEVEL_NAMES, "psnp_number")
PLACE_KEYS = LEVEL_NAMES

# Well-known ids of the case-tracking catalogue.
SAVING = 2677
LOAN = 2673
LOAN_REPAID = 2674
FINE = 2680
ATTENDED = 2681
MEETING_NOTES = 2682
LOAN_PURPOSE = 2683
MEETING_DATE = 2684
# Aggregate elements, filled per place and month.
FUND_BALANCE = 2600
MEMBERS_PRESENT = 2601
PSNP_ATTRIBUTE = 3195
HEAD_NAME_ATTRIBUTE = 3196
HOUSEHOLD_SIZE_ATTRIBUTE = 3197
