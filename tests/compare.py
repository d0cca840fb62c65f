"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "shop_customers",
    "customer_extracts",
    "shop_orders",
    "shop_orders_extracts",
    "shop_order_items",
    "shop_payments",
    "shop_products",
    "order_status_seed",
)


def run_duckdb(sql: str, location: str):
    """Run ``sql`` with each raw table of ``location`` registered as a view."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, location: str, drop=(), ordered: bool = False):
    """The Spark DataFrame and the SQL give the same columns and rows."""
    keep = [c for c in df.columns if c not in drop]
    spark_rows = [tuple(r) for r in df.select(*keep).collect()]
    names, duck_rows = run_duckdb(sql, location)
    duck_rows = [tuple(r[names.index(c)] for c in keep) for r in duck_rows]
    assert [c for c in names if c not in drop] == keep, (names, keep)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in spark_rows] == [tuple(_norm(v) for v in r) for r in duck_rows]
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(f"rows differ; only in Spark: {only_spark}; only in SQL: {only_duck}")
