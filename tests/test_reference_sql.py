"""Every report with reference SQL returns the same rows as that SQL run by DuckDB.

The reference SQL defines the layers independently of the Spark operators; both run over
the small scale and over the odd copy of the tables (nulls, repeated rows and keys).
"""

import decimal
import os

import duckdb
import pytest

from portico import jobs
from portico.operators.sql import names, reference_sql

TABLES = ("gate_log", "raw_loads", "task_runs", "vehicle_types", "file_deliveries")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _folders(root):
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    out = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        out[folder] = con
    return out


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, duck_by_folder, name):
    for folder, con in duck_by_folder.items():
        df = getattr(jobs, name)(spark, folder)
        got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        cur = con.execute(reference_sql(name))
        cols = [c[0] for c in cur.description]
        want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
        assert df.columns == cols, folder
        assert got == want, folder
