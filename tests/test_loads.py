"""Raw loads and snapshots: what is written accounts for every input row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.sources import raw_load
from ledgerline.sources.snapshot import output_root, table_snapshot
from ledgerline.sources.tables import SalesTables
from tests.compare import assert_same_multiset, rows_of
from tests.conftest import data_root


def _latest_run(spark) -> str:
    root = output_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    base = os.path.join(local, "raw_load")
    newest = max(os.listdir(base), key=lambda name: os.path.getmtime(os.path.join(base, name)))
    return f"{root}/raw_load/{newest}"


def test_clean_and_quarantine_account_for_every_row(spark):
    odd = os.path.join(data_root(), "odd")
    summary = {(r.table_name, r.outcome, r.reason): r.n_rows for r in raw_load.raw_document_load(spark, odd).collect()}
    run = _latest_run(spark)
    t = SalesTables(spark, odd)
    for table in raw_load.RAW_KEYS:
        total = getattr(t, table).count()
        assert sum(n for (name, _, _), n in summary.items() if name == table) == total
        clean = spark.read.parquet(f"{run}/clean/{table}")
        quarantine = spark.read.parquet(f"{run}/quarantine/{table}")
        accepted = summary.get((table, "accepted", "ok"), 0)
        assert clean.count() == accepted
        assert clean.columns == getattr(t, table).columns
        copies = quarantine.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        assert accepted + copies == total


def test_snapshot_reads_back_unchanged_in_a_new_folder(spark, sf0001):
    has_role = SalesTables(spark, sf0001).has_role
    first, back = table_snapshot(has_role, "has_role")
    second, again = table_snapshot(has_role, "has_role")
    assert first != second
    assert_same_multiset(rows_of(back), rows_of(has_role))
    assert_same_multiset(rows_of(again), rows_of(has_role))
