"""Queries compared with their DuckDB reference SQL over the same parquet tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.plans import sql as refsql

TABLES = ["messages", "accounts", "users", "cards", "loans", "card_transactions", "card_disputes"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", refsql.names())
def test_query_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(refsql.reference_sql(name)).fetchall()
    from ledgerflow.plans import queries
    got = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    assert _rows(got) == _rows(want)
