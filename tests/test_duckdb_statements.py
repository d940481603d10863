"""Each query with a DuckDB statement in arrears/plans/sql returns the same
rows in Spark and in DuckDB over the same feed folder."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from arrears.plans import queries as Q
from arrears.plans.duckdb_sql import available, statement


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


# sf0.01, and the small copy of the feeds with nulls, repeated rows and keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def feed_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(feed_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(feed_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(feed_dir, f)}')")
    return con


@pytest.mark.parametrize("name", available())
def test_matches_duckdb(spark, duck, feed_dir, name):
    got = getattr(Q, name)(spark, feed_dir)
    expected = duck.sql(statement(name))
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert _rows(got.collect()) == _rows(expected.fetchall())
