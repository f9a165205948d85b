"""Shared helpers: ordered scan, literal tables, document scans, bounded joins."""

from __future__ import annotations

import datetime as dt

from hypothesis import settings
from pyspark.sql import functions as F

from ledgerline.functions.joins import join_bounded
from ledgerline.functions.literals import literal_rows
from ledgerline.sources.tables import SalesTables, scan_documents


def test_literal_rows_types_and_empty(spark):
    df = literal_rows(spark, [("a", 1, dt.date(2024, 1, 2)), (None, None, None)], "s string, n int, d date")
    assert [tuple(r) for r in df.collect()] == [("a", 1, dt.date(2024, 1, 2)), (None, None, None)]
    assert df.schema.simpleString() == "struct<s:string,n:int,d:date>"
    empty = literal_rows(spark, [], "s string, n bigint")
    assert empty.count() == 0 and empty.schema.simpleString() == "struct<s:string,n:bigint>"


def test_scan_documents_equality_and_in_filters(spark, sf001):
    quotation = SalesTables(spark, sf001).quotation
    got = scan_documents(quotation, ["name"], docstatus=[0, 2], company="Dune Mesh Systems Co.")
    want = quotation.where(F.col("docstatus").isin(0, 2) & (F.col("company") == "Dune Mesh Systems Co.")).select("name")
    assert sorted(r.name for r in got.collect()) == sorted(r.name for r in want.collect())
    assert got.columns == ["name"]


def test_join_bounded_keeps_left_rows_and_nulls(spark):
    big = spark.createDataFrame([("u1", 1), ("u1", 2), (None, 3), ("u9", 4)], "owner string, n int")
    small = spark.createDataFrame([("u1", "x")], "owner string, tier string")
    got = sorted((r.n, r.tier) for r in join_bounded(big, small, "owner", "left").collect())
    assert got == [(1, "x"), (2, "x"), (3, None), (4, None)]
    shuffled = sorted((r.n, r.tier) for r in join_bounded(big, small, "owner", "left", max_rows=0).collect())
    assert shuffled == got
