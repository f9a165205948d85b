"""Documents of leavers go to the nearest active superior, on employees made up for the tests."""

from __future__ import annotations

import os

from ledgerline.operators import handover
from ledgerline.plans import maintenance
from ledgerline.sources.snapshot import output_root
from ledgerline.sources.tables import SalesTables
from tests.conftest import data_root

EMPLOYEES = [
    ("E1", "top", None, "Active"),
    ("E2", "gone2", "E1", "Left"),
    ("E3", None, "E2", "Active"),
    ("E4", "", "E3", "Active"),
    ("E5", "gone5", "E4", "Left"),  # past two without a user and one who left
    ("E6", "gone6", "E7", "Left"),  # a cycle of leavers
    ("E7", "gone7", "E6", "Left"),
    ("E8", "gone8", "E99", "Left"),  # an unknown manager
    ("E9", "back", "E1", "Left"),
    ("F1", "back", "E1", "Active"),  # left, and came back under a new record
    ("F2", "twice", "E6", "Left"),
    ("F3", "twice", "E1", "Left"),  # the lower record counts, and leads into the cycle
    ("F4", "gone9", "F4", "Left"),
]


def test_heirs_of_leavers(spark):
    employee = spark.createDataFrame(EMPLOYEES, "name string, user_id string, reports_to string, status string")
    got = {r.old_owner: r.new_owner for r in handover.leavers(employee).collect()}
    assert got == {"gone2": "top", "gone5": "top", "gone6": None, "gone7": None, "gone8": None, "twice": None, "gone9": None}


def test_a_long_chain_of_leavers_ends_at_the_top(spark):
    rows = [(f"N{i:03d}", f"u{i}", f"N{i - 1:03d}" if i else None, "Left" if i else "Active") for i in range(150)]
    employee = spark.createDataFrame(rows, "name string, user_id string, reports_to string, status string")
    assert {r.new_owner for r in handover.leavers(employee).collect()} == {"u0"}


def test_a_second_run_finds_only_documents_without_an_heir(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    first = maintenance.leaver_handover(spark, data_dir).collect()
    root = output_root(spark)
    base = os.path.join(root.removeprefix("file:"), "handover")
    newest = max(os.listdir(base), key=lambda name: os.path.getmtime(os.path.join(base, name)))
    before, after = SalesTables(spark, data_dir), SalesTables(spark, f"{root}/handover/{newest}")
    docs = {"Customer": after.customer_master, "Quotation": after.quotation, "Sales Order": after.sales_order}
    second = handover.owned_by_leavers(docs, handover.leavers(before.employee)).collect()
    assert sorted(map(tuple, second)) == sorted(tuple(r) for r in first if r.new_owner is None)
    assert any(r.new_owner for r in first)
    same = [c for c in before.quotation.columns if c != "owner"]
    assert before.quotation.select(same).exceptAll(after.quotation.select(same)).isEmpty()
    assert after.quotation.count() == before.quotation.count()
