"""A hand-written case-tracking dataset whose report rows are worked out by hand.

All names, ids and PSNP numbers are made up for the tests.  The rows exercise the
period ends, repeated ancestor rows, same-named groups that merge, null PSNP
numbers, padded and exponent amounts, zero, negative and null amounts, text under
other measures, and households that every report drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hearthbook import schemas
from hearthbook.sources.tables import CaseTables


def _ts(text: str | None):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def _frame(spark: SparkSession, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


UNITS = [(2, "Reg", 2), (3, "Zon", 3), (4, "Wor", 4), (5, "Keb", 5), (61, "Alpha", 6), (62, "Alpha", 6), (63, "Beta", 6)]
# (organisationunitid, level, idlevel2..idlevel6); the last row repeats a path.
STRUCTURE = [
    (5, 5, 2, 3, 4, 5, None),
    (61, 6, 2, 3, 4, 5, 61),
    (62, 6, 2, 3, 4, 5, 62),
    (63, 6, 2, 3, 4, 5, 63),
    (63, 6, 2, 3, 4, 5, 63),
]
HOUSEHOLDS = [(1, 61), (2, 62), (3, 63), (4, 5), (5, 61), (6, 61)]
ATTRIBUTES = [(1, 3195, "007"), (1, 3196, "other"), (2, 3195, "007"), (3, 3195, "B-1"), (4, 3195, "K-1"), (6, 3195, None)]
ENROLMENTS = [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6)]
EVENTS = [(100 + i, 10) for i in range(8)] + [(110, 11), (200, 20), (300, 30), (400, 40), (500, 50), (600, 60)]
VALUES = [
    (100, 2677, "10.50", "2018-03-01 00:00:00"),
    (110, 2677, "4.50", "2018-03-01 15:00:00"),
    (200, 2677, "5", "2018-03-01 09:00:00"),
    (104, 2677, "-3", "2018-03-01 08:00:00"),
    (600, 2677, "2", "2018-03-01 10:00:00"),
    (101, 2677, "0.4", "2018-03-15 12:00:00"),
    (102, 2677, "1e3", "2018-03-31 23:59:59.5"),
    (300, 2677, " 6 ", "2018-12-31 23:59:59"),
    (103, 2677, "0", "2018-03-10 08:00:00"),
    (105, 2677, None, "2018-03-10 08:00:00"),
    (106, 2677, "7", "2019-01-01 00:00:00"),
    (107, 2677, "8", None),
    (400, 2677, "9", "2018-03-02 08:00:00"),
    (500, 2677, "9", "2018-03-02 08:00:00"),
    (100, 2673, "10000000000", "2018-03-01 00:00:00"),
    (100, 9999, "n/a", "2018-03-01 00:00:00"),
]

K = ("Reg", "Zon", "Wor", "Keb")
# Expected yearly savings for 2018, in default order, numbered 1..5.
SAVINGS_2018 = [
    (1, dt.date(2018, 3, 1), *K, "Alpha", "007", 20.0),
    (2, dt.date(2018, 3, 1), *K, "Alpha", None, 2.0),
    (3, dt.date(2018, 3, 15), *K, "Alpha", "007", 0.4),
    (4, dt.date(2018, 3, 31), *K, "Alpha", "007", 1000.0),
    (5, dt.date(2018, 12, 31), *K, "Beta", "B-1", 12.0),
]


def edge_tables(spark: SparkSession, extra_values: list[tuple] = ()) -> CaseTables:
    created = dt.datetime(2018, 1, 1)
    units = _frame(
        spark,
        schemas.ORGANISATIONUNIT,
        [
            {"organisationunitid": i, "name": n, "hierarchylevel": lvl, "shortname": n, "uid": f"u{i}",
             "path": "/", "openingdate": dt.date(2000, 1, 1), "created": created, "lastupdated": created,
             "parentid": None}
            for i, n, lvl in UNITS
        ],
    )
    structure = _frame(
        spark,
        schemas.ORGUNITSTRUCTURE,
        [
            {"organisationunitid": o, "level": lvl, "idlevel1": 1, "idlevel2": a, "idlevel3": b,
             "idlevel4": c, "idlevel5": d, "idlevel6": e}
            for o, lvl, a, b, c, d, e in STRUCTURE
        ],
    )
    households = _frame(
        spark,
        schemas.TRACKEDENTITYINSTANCE,
        [{"trackedentityinstanceid": h, "organisationunitid": u, "uid": f"h{h}", "trackedentitytypeid": 1,
          "created": created, "lastupdated": created, "inactive": False, "deleted": False}
         for h, u in HOUSEHOLDS],
    )
    attributes = _frame(
        spark,
        schemas.TRACKEDENTITYATTRIBUTEVALUE,
        [{"trackedentityinstanceid": h, "trackedentityattributeid": a, "value": v, "created": created,
          "lastupdated": created} for h, a, v in ATTRIBUTES],
    )
    enrolments = _frame(
        spark,
        schemas.PROGRAMINSTANCE,
        [{"programinstanceid": p, "trackedentityinstanceid": h, "programid": 1001, "enrollmentdate": created,
          "status": "ACTIVE", "deleted": False} for p, h in ENROLMENTS],
    )
    events = _frame(
        spark,
        schemas.PROGRAMSTAGEINSTANCE,
        [{"programstageinstanceid": e, "programinstanceid": p, "programstageid": 1101, "organisationunitid": 61,
          "status": "COMPLETED", "created": created, "lastupdated": created, "deleted": False}
         for e, p in EVENTS],
    )
    values = _frame(
        spark,
        schemas.TRACKEDENTITYDATAVALUE,
        [{"programstageinstanceid": e, "dataelementid": d, "value": v, "providedelsewhere": False,
          "created": created, "lastupdated": _ts(t)} for e, d, v, t in [*VALUES, *extra_values]],
    )
    return CaseTables.of(
        organisationunit=units,
        orgunitstructure=structure,
        trackedentityinstance=households,
        trackedentityattributevalue=attributes,
        programinstance=enrolments,
        programstageinstance=events,
        trackedentitydatavalue=values,
    )
