"""Relational database source: the case-tracking tables read in parallel over JDBC.

Connection settings come from the caller or from the environment
(``HEARTHBOOK_JDBC_URL``, ``HEARTHBOOK_JDBC_USER``, ``HEARTHBOOK_JDBC_PASSWORD``,
``HEARTHBOOK_JDBC_DRIVER``), never from code.  Large tables are read as parallel
ranges of their id column, with bounds taken from the database itself.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.schemas import CASE_TABLES, REPORT_TABLES
from hearthbook.sources.tables import CaseTables

# Id column used to split each table into parallel range reads.
PARTITION_COLUMNS = {
    "organisationunit": "organisationunitid",
    "orgunitstructure": "organisationunitid",
    "trackedentityinstance": "trackedentityinstanceid",
    "trackedentityattributevalue": "trackedentityinstanceid",
    "programinstance": "programinstanceid",
    "programstageinstance": "programstageinstanceid",
    "trackedentitydatavalue": "programstageinstanceid",
    "trackedentitydatavalueaudit": "trackedentitydatavalueauditid",
    "dataelement": "dataelementid",
    "trackedentityattribute": "trackedentityattributeid",
}


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to reach the database.

    ``table_names`` maps a case table to its name in the database (for example the
    ancestor table may be stored as ``_orgunitstructure``).  ``partitions`` is the
    number of parallel range reads of a large table.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    table_names: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 64
    fetch_size: int = 10_000

    @classmethod
    def from_env(cls, prefix: str = "HEARTHBOOK_JDBC_", **overrides) -> JdbcSource:
        env = os.environ
        url = overrides.pop("url", None) or env.get(prefix + "URL")
        if not url:
            raise ValueError(f"set {prefix}URL or pass url=")
        return cls(
            url=url,
            user=overrides.pop("user", None) or env.get(prefix + "USER"),
            password=overrides.pop("password", None) or env.get(prefix + "PASSWORD"),
            driver=overrides.pop("driver", None) or env.get(prefix + "DRIVER"),
            **overrides,
        )

    def options(self) -> dict[str, str]:
        opts = {
            "url": self.url,
            "fetchsize": str(self.fetch_size),
            # Timestamps are stored without zone; read them as TIMESTAMP_NTZ.
            "preferTimestampNTZ": "true",
        }
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts

    def name_of(self, table: str) -> str:
        return self.table_names.get(table, table)


def _reader(spark: SparkSession, source: JdbcSource):
    return spark.read.format("jdbc").options(**source.options())


def id_bounds(spark: SparkSession, source: JdbcSource, table: str, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest id, computed inside the database (one row comes back)."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source.name_of(table)}"
    row = _reader(spark, source).option("query", query).load().first()
    return row[0], row[1]


def read_table_jdbc(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """One table with its declared columns, read as parallel id ranges."""
    declared = CASE_TABLES[table]
    column = PARTITION_COLUMNS[table]
    lo, hi = id_bounds(spark, source, table, column)
    reader = _reader(spark, source).option("dbtable", source.name_of(table))
    if lo is not None and hi is not None and hi > lo:
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1))
            .option("numPartitions", str(source.partitions))
        )
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name not in lower]
    if missing:
        raise ValueError(f"{table}: columns {missing} are missing in the database table")
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_case_tables_jdbc(
    spark: SparkSession, source: JdbcSource, names=REPORT_TABLES
) -> CaseTables:
    """The case-tracking tables from the database, opened lazily like the file source."""
    return CaseTables({n: (lambda n=n: read_table_jdbc(spark, source, n)) for n in names})


def read_query(
    spark: SparkSession,
    source: JdbcSource,
    sql: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``sql`` inside the database and return its rows.

    Without a partition column the query is one read.  With one (and its bounds),
    the query becomes a derived table read as parallel ranges of that column.
    """
    if partition_column is None:
        return _reader(spark, source).option("query", sql).load()
    if bounds is None:
        raise ValueError("bounds are required with a partition column")
    return (
        _reader(spark, source)
        .option("dbtable", f"({sql}) detail_query")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(partitions or source.partitions))
        .load()
    )


def table_row_counts(spark: SparkSession, source: JdbcSource, names=REPORT_TABLES) -> DataFrame:
    """(table_name, rows): exact row counts computed inside the database."""
    frames = []
    for n in names:
        counted = _reader(spark, source).option("query", f"SELECT COUNT(*) AS n FROM {source.name_of(n)}").load()
        frames.append(counted.select(F.lit(n).alias("table_name"), F.col(counted.columns[0]).cast("long").alias("rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
