"""Links, billing, permissions, approvals and scope sizes on hand-counted rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators import approvals, billing, grants, references, scope_counts
from ledgerline.sources.schemas import GRANT_FLAGS, TABLE_SCHEMAS

ROLE = "parent string, parenttype string, role string"


def table(spark, name, *rows):
    """Rows of a sales table, given by the columns that matter."""
    return spark.createDataFrame([[row.get(c) for c in TABLE_SCHEMAS[name].names] for row in rows], TABLE_SCHEMAS[name])


def item(name, **fields):
    return tuple(fields.get(c) for c in TABLE_SCHEMAS[name]["items"].dataType.elementType.names)


def test_broken_links_count_uses_and_skip_nothing(spark):
    tables = {name: table(spark, name) for name in references.NAMES | references.REFERENCES}
    tables["quotation"] = table(spark, "quotation", {"name": "Q1", "party_name": "C1", "company": "X"}, {"name": "Q2", "party_name": "c1", "company": ""})
    line = {"name": "L1", "parent": "Q9", "item_code": "I1"}
    tables["quotation_item"] = table(spark, "quotation_item", line, line, {"name": "L2", "parent": "Q9"}, {"name": "L3", "parent": "Q1"})
    items = [item("sales_order", item_code="I1", prevdoc_docname="Q1"), item("sales_order", item_code="I1"), item("sales_order", item_code="I2")]
    tables["sales_order"] = table(spark, "sales_order", {"name": "O1", "customer": "C1", "items": items}, {"name": "O2"})
    tables["customer_master"] = table(spark, "customer_master", {"name": "C1", "sales_team": [("SP1", 50.0), ("SP2", 50.0)]})
    tables["employee"] = table(spark, "employee", {"name": "E1", "sales_person": "SP1", "reports_to": "SP1"})
    tables["item_master"] = table(spark, "item_master", {"name": "I2"})
    assert {tuple(r) for r in references.broken_links(tables).collect()} == {
        ("quotation.party_name", "c1", 1),
        ("quotation.company", "X", 1),
        ("quotation_item.parent", "Q9", 2),
        ("quotation_item.item_code", "I1", 1),
        ("sales_order.items.item_code", "I1", 2),
        ("customer_master.sales_team.sales_person", "SP2", 1),
        ("employee.reports_to", "SP1", 1),
    }


def test_billing_gap_keeps_both_sides_and_free_text_lines(spark):
    def doc(name, docstatus, *items, kind="sales_order"):
        lines = [item(kind, item_code=code, qty=None if qty is None else Decimal(qty)) for code, qty in items]
        return {"name": name, "company": "X", "customer": "C", "docstatus": docstatus, "items": lines}

    orders = table(spark, "sales_order", doc("O1", 1, ("A", "5"), ("A", "1.5"), (None, "2")), doc("O2", 1, ("B", None)), doc("O3", 0, ("A", "9")))
    invoices = table(spark, "sales_invoice", doc("V1", 1, ("A", "4"), ("Z", "1"), kind="sales_invoice"), doc("V2", 1, (None, "3"), kind="sales_invoice"))
    got = {r.item_code: tuple(map(float, r[3:])) for r in billing.order_billing_gap(orders, invoices).collect()}
    assert got == {"A": (6.5, 4, 2.5, 0), "B": (0, 0, 0, 0), None: (2, 3, 0, 1), "Z": (0, 1, 0, 1)}


def test_permissions_merge_over_roles_and_ignore_repeats(spark):
    def grant(role, level, kind, *flags):
        return ("g", role, level, kind, *[True if f in flags else None for f in GRANT_FLAGS])

    perms = [grant("A", None, None, "read"), grant("A", 0, "special", "write"), grant("A", 0, "special", "write"), grant("B", 0, None, "cancel", "read"), grant("B", 1, None)]
    registry = table(spark, "doctype_registry", {"name": "Quotation", "custom_perms": perms}, {"name": "Empty"})
    held = [("u", "User", "A"), ("u", "User", "A"), ("u", "User", "B"), ("v", "User", "a"), ("w", "Role Profile", "A")]
    got = [tuple(r) for r in grants.effective_permissions(spark.createDataFrame(held, ROLE), registry).collect()]
    assert sorted(got) == [("u", "Quotation", 0, ["cancel", "read", "write"], ["special"], ["A", "B"]), ("u", "Quotation", 1, [], [], ["B"])]


HELD = [("jun", "User", "Junior Sales"), ("jun", "User", "Junior Sales"), ("sen", "User", "Senior Sales"), ("ceo", "User", "CEO"), ("ceo", "User", "Junior Sales")]


def test_bypass_needs_a_submitted_total_above_the_limit_and_no_pending_state(spark):
    def quotation(name, owner, total, state="Approved", docstatus=1):
        return {"name": name, "owner": owner, "base_grand_total": Decimal(total), "workflow_state": state, "docstatus": docstatus}

    quotations = table(
        spark, "quotation", quotation("Q1", "jun", "75000.01"), quotation("Q2", "jun", "75000"), quotation("Q3", "sen", "80000"),
        quotation("Q4", "ceo", "900000"), quotation("Q5", None, "900000"), quotation("Q6", "sen", "150001", None), quotation("Q7", "jun", "80000", "Pending Approval"),
        quotation("Q8", "jun", "80000"), quotation("Q9", "jun", "80000", docstatus=0),
    )
    saves = [(1, "Q6", "Draft"), (1, "Q6", "Draft"), (2, "Q6", None), (3, "Q8", "Draft"), (4, "Q8", "Pending Approval")]
    doc_save = table(spark, "doc_save", *[{"event_id": e, "doctype": "Quotation", "docname": n, "workflow_state": s} for e, n, s in saves])
    got = approvals.approval_bypass_audit(quotations, spark.createDataFrame(HELD, ROLE), doc_save).collect()
    assert sorted((r.name, float(r.excess), r.n_saves) for r in got) == [("Q1", 0.01, 0), ("Q6", 1.0, 2)]


def test_split_quotations_are_found_within_seven_days(spark):
    rows = [("Q1", 1, 50_000), ("Q2", 7, 25_001), ("Q3", 8, 49_999), ("Q4", 20, 75_000), ("Q5", 20, 80_000)]
    quotations = table(
        spark, "quotation",
        *[{"name": n, "owner": "jun", "party_name": "C", "docstatus": 0, "transaction_date": dt.date(2026, 1, d), "base_grand_total": Decimal(v)} for n, d, v in rows],
    )
    got = approvals.split_quotation_audit(quotations, spark.createDataFrame(HELD, ROLE)).collect()
    assert [(r.window_end.day, r.n_quotations, float(r.total_value), r.quotations) for r in got] == [(7, 2, 75_001, ["Q1", "Q2"])]


def test_scope_sizes_of_a_small_company(spark):
    held = [
        ("rest", "User", "Junior Sales - DMS"), ("rest", "User", "Junior Sales - DMS"), ("both", "User", "Senior Sales - DMS"),
        ("both", "User", "Junior Sales - Network DEPT"), ("free", "User", "Sales User"), ("idle", "User", "Junior Sales - DMS"), ("idle", "User", "CEO"),
    ]
    customers = table(
        spark, "customer_master",
        {"name": "C1", "owner": "rest", "account_manager": "rest", "sales_team": []},
        {"name": "C2", "owner": "both", "account_manager": "rest", "sales_team": []},
        {"name": "C3", "owner": "free", "account_manager": "both", "sales_team": [("SP", 1.0), ("SP", 2.0)]},
    )
    quotations = table(spark, "quotation", {"name": "Q1", "owner": "rest"}, {"name": "Q2", "owner": None, "account_manager": "E1"}, {"name": "Q3", "owner": "both", "account_manager": "E1"})
    orders = table(spark, "sales_order", {"name": "O1", "owner": "rest"})
    employee = table(spark, "employee", {"name": "E1", "user_id": "both", "sales_person": "SP", "status": "Active"})
    roles = spark.createDataFrame(held, ROLE)
    counts = scope_counts.restricted_scope_counts(roles, customers, quotations, orders).collect()
    assert sorted(map(tuple, counts)) == [("both", 2, 1, 0), ("idle", 0, 0, 0), ("rest", 2, 1, 1)]
    impact = scope_counts.visibility_switch_impact(employee, roles, customers, {"Quotation": quotations, "Sales Order": orders}).collect()
    got = {(r.user, r.doctype): tuple(r[2:]) for r in impact}
    assert len(got) == len(impact) == 12
    assert {k: v for k, v in got.items() if k[1] != "Sales Order"} == {
        # Outsiders see what no network user owns.
        ("rest", "Customer"): (2, 2, 1, 1),
        ("rest", "Quotation"): (1, 1, 0, 0),
        ("free", "Customer"): (3, 2, 0, 1),
        ("free", "Quotation"): (3, 1, 0, 2),
        # Owned and served customers; owned and managed quotations.
        ("both", "Customer"): (2, 2, 0, 0),
        ("both", "Quotation"): (1, 2, 1, 0),
        ("idle", "Customer"): (0, 3, 3, 0),
        ("idle", "Quotation"): (0, 3, 3, 0),
    }
