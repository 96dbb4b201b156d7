"""Snapshot files source: one Parquet folder or file per case-tracking table."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.schemas import CASE_TABLES
from hearthbook.sources.tables import CaseTables


class SchemaMismatch(ValueError):
    """A snapshot lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def stored_schema(spark: SparkSession, path: str) -> dict:
    """Column name (lower case) -> type as stored in the files at ``path``."""
    return {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The stored schema is checked first, so a missing column or a type that differs
    from the declaration fails here rather than turning into nulls later (a stored
    int read as a declared long, as partition folders infer it, is accepted).  Only
    the declared columns are read; extra columns are ignored.
    """
    declared = CASE_TABLES[name]
    stored = stored_schema(spark, path)
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        widened = (stored[field.name], field.dataType) == (T.IntegerType(), T.LongType())
        if stored[field.name] != field.dataType and not widened:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return spark.read.schema(declared).parquet(path)


def read_case_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] | None = None,
    paths: Mapping[str, str] | None = None,
) -> CaseTables:
    """Open the snapshot tables under ``root`` lazily.

    ``paths`` may point single tables elsewhere.  Nothing is scanned until a report
    runs, and each report scans only the columns and rows it needs.
    """
    wanted = tuple(names) if names is not None else tuple(CASE_TABLES)
    locations = {n: (paths or {}).get(n, table_path(root, n)) for n in wanted}
    return CaseTables({n: (lambda n=n: read_table(spark, locations[n], n)) for n in wanted})


def load_case_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] | None = None,
    register: bool = True,
) -> DataFrame:
    """Read, check and register the snapshot tables; return one load-report row per table.

    Columns: table_name, rows (repeats included), null_ids (rows whose first column is
    null) and repeated_first_ids (rows minus distinct non-null first-column values).
    Each table is registered as a temporary view under its own name.
    """
    tables = read_case_tables(spark, root, names)
    reports = []
    for name in tables.names:
        df = tables[name]
        if register:
            df.createOrReplaceTempView(name)
        first = df.columns[0]
        reports.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(first).isNull()).alias("null_ids"),
                F.count_distinct(F.col(first)).alias("distinct_ids"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "null_ids",
                (F.col("rows") - F.col("distinct_ids")).alias("repeated_first_ids"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
