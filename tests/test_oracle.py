"""Each job with reference SQL matches DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from clickwise.plans import jobs
from clickwise.plans.sql import available, reference_sql

TABLES = ["impressions", "bid_requests", "entity_rows", "experiments", "model_runs"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001)
    cur = duck.execute(reference_sql(name))
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got.columns == want_cols
    assert rows_of(got.collect()) == rows_of(want)
