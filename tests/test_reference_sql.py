"""Jobs checked against their reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from burnrate.plans import jobs
from burnrate.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple(str(x) for x in t))


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, tables, name):
    got_df = getattr(jobs, name)(spark, tables)
    got = _rows(tuple(r) for r in got_df.collect())
    res = duck.sql(SQL[name])
    assert [c.lower() for c in res.columns] == got_df.columns
    want = _rows(res.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
