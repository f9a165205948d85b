"""Last prices, companions and unlogged changes on hand-counted rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators.quoted_items import item_companions, last_quoted_price
from ledgerline.operators.unlogged import unlogged_changes
from tests.test_sales_audits import item, table


def quote(name, day=1, docstatus=1, **fields):
    return {"name": name, "party_name": "C", "currency": "SAR", "docstatus": docstatus, "transaction_date": dt.date(2025, 1, day)} | fields


def line(name, parent, code, rate=0, **fields):
    return {"name": name, "parent": parent, "item_code": code, "idx": 1, "uom": "Nos", "net_rate": Decimal(rate)} | fields


def test_last_price_is_from_an_earlier_day_and_the_same_terms(spark):
    quotes = table(
        spark, "quotation", quote("Q1", 1), quote("Q2", 2), quote("Q3", 2), quote("Q4", 3), quote("Q5", 2, 0), quote("Q6", 4, currency="USD"), quote("Q7", 4, party_name="c")
    )
    lines = table(
        spark, "quotation_item", line("a", "Q1", "I", 0), line("a", "Q1", "I", 0), line("b", "Q2", "I", 8), line("c", "Q3", "I", 10), line("d", "Q3", "I", 20, idx=2),
        line("e", "Q4", "I", 25), line("f", "Q4", "I", 1, uom="Box"), line("g", "Q5", "I", 9), line("h", "Q6", "I", 9), line("i", "Q7", "I", 9), line("j", "Q4", None, 9),
    )
    got = {r.line_name: (r.previous_quotation, r.previous_net_rate, r.change_pct) for r in last_quoted_price(quotes, lines).collect()}
    none = (None, None, None)
    assert got == {"a": none, "b": ("Q1", 0, None), "c": ("Q1", 0, None), "d": ("Q1", 0, None), "e": ("Q3", 20, 25.0), "f": none, "h": none, "i": none}
    assert last_quoted_price(quotes.limit(0), lines).count() == 0


def test_companions_share_quotations_whatever_is_repeated(spark):
    baskets = ["ABX", "ABX", "ABX", "AC", "AC", "AC", "A", "BD", "BD"]
    quotes = table(spark, "quotation", *[quote(f"Q{i}") for i in range(len(baskets))], quote("draft", docstatus=0))
    rows = [line(f"{i}{code}", f"Q{i}", code) for i, basket in enumerate(baskets) for code in basket]
    lines = table(spark, "quotation_item", *rows, *rows[:3], line("again", "Q0", "A"), line("none", "Q0", None), line("x", "draft", "C"), line("y", "draft", "B"))
    master = table(spark, "item_master", {"name": "X", "disabled": True}, {"name": "A", "disabled": False})
    got = {(r.item_code, r.rank): (r.companion, r.n_together, r.similarity) for r in item_companions(quotes, lines, master).collect()}
    assert got == {("A", 1): ("C", 3, 3 / 7), ("A", 2): ("B", 3, 3 / 9), ("B", 1): ("A", 3, 3 / 9), ("C", 1): ("A", 3, 3 / 7), ("X", 1): ("B", 3, 3 / 5), ("X", 2): ("A", 3, 3 / 7)}


def test_changes_without_a_save_are_named(spark):
    def saved(event, name, doctype="Quotation", hour=1, codes=(), **fields):
        items = [item("doc_save", idx=i, item_code=code) for i, code in codes]
        return {"event_id": event, "docname": name, "doctype": doctype, "saved_at": dt.datetime(2025, 1, 1, hour), "items": items, "docstatus": 0} | fields

    old = saved(1, "Q1", hour=1, workflow_state="Draft")
    saves = table(
        spark, "doc_save", saved(9, "Q1", hour=2, codes=[(2, "B"), (1, "A"), (1, "A")]), old, old, saved(3, "Q2", codes=[(1, "A")]), saved(4, "Q2", codes=[(1, None)], workflow_state="Draft"),
        saved(5, "gone"), saved(6, "O1", "Sales Order", codes=[(1, "A")]), saved(7, "O2", "Sales Order", docstatus=1, workflow_state="x"), saved(8, "V1", "Sales Invoice"),
    )
    quotes = table(spark, "quotation", {"name": "Q1", "docstatus": 0}, {"name": "Q2", "docstatus": 0}, {"name": "never saved"})
    lines = [{"name": n, "parent": p, "idx": i, "item_code": c} for n, p, i, c in [("a", "Q1", 1, "A"), ("b", "Q1", 2, "B"), ("c", "Q1", 1, "A"), ("c", "Q1", 1, "A"), ("d", "Q2", 1, "a")]]
    orders = table(spark, "sales_order", {"name": "O1", "docstatus": 0, "items": [item("sales_order", idx=1, item_code="A")]}, {"name": "O2", "docstatus": 0})
    got = {r.docname: (r.missing, r.changed, r.last_event_id) for r in unlogged_changes(saves, quotes, table(spark, "quotation_item", *lines), orders).collect()}
    assert got == {"Q2": (False, ["items", "workflow_state"], 4), "gone": (True, [], 5), "O2": (False, ["docstatus"], 7)}
