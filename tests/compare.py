"""Comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "quotation", "quotation_item", "sales_order", "sales_invoice", "customer_master",
    "employee", "has_role", "item_master", "address", "company", "doctype_registry", "doc_save",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return [canon(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [canon(r) for r in con.execute(sql).fetchall()]


def assert_same_multiset(got: list[tuple], want: list[tuple]):
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} ({len(got)} vs {len(want)})"
