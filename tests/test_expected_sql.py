"""Every job with an SQL statement of its expected rows returns those rows (run in DuckDB)."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from hearthbook import jobs
from hearthbook.plans import sql as sql_folder
from tests.compare import assert_same_rows
from tests.conftest import data_root

SQL_DIR = os.path.dirname(sql_folder.__file__)
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


# The generated tables, and a small copy of them with nulls, repeated rows and keys.
FOLDERS = ("sf0.01", "odd")
_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _connections:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("tables", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    expected = duck(folder).sql(sql)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == [c for c in expected.columns], name
    assert_same_rows(df.collect(), expected.fetchall(), name)
