"""Visibility and access rules on hand-built users, employees and documents."""

from __future__ import annotations

from ledgerline.operators import access, visibility

ROLE_SCHEMA = "parent string, parenttype string, role string"
EMP_SCHEMA = "name string, user_id string, reports_to string, sales_person string"
DOC_SCHEMA = "name string, owner string, account_manager string"
CUST_SCHEMA = "name string, owner string, account_manager string, sales_team array<struct<sales_person:string, allocated_percentage:double>>"

ROLES = [
    ("mgr", "User", "Sales Manager - Network"),
    ("coord", "User", "Sales Coordinator - Network DEPT"),
    ("field", "User", "Junior Sales - Network DEPT"),
    ("prod", "User", "Product MGR - Network"),
    ("boss", "User", "CEO"),
    ("out", "User", "Sales User"),
    ("decoy", "Role Profile", "Sales Manager - Network"),
    ("Administrator", "User", "Administrator"),
]
EMPLOYEES = [
    ("E1", "mgr", None, "SP1"),
    ("E2", "field", "E1", "SP2"),
    ("E3", "coord", "E1", None),
    ("E4", "prod", None, None),
]
VIEWERS = ["Administrator", "mgr", "coord", "field", "prod", "boss", "out", "nobody"]


def _frames(spark):
    roles = spark.createDataFrame(ROLES, ROLE_SCHEMA)
    emp = spark.createDataFrame(EMPLOYEES, EMP_SCHEMA)
    docs = spark.createDataFrame(
        [("Q1", "mgr", None), ("Q2", "field", "E2"), ("Q3", "out", "E3"), ("Q4", None, "E2"), ("Q5", "decoy", None)],
        DOC_SCHEMA,
    )
    custs = spark.createDataFrame(
        [("C1", "field", None, [("SP2", 100.0)]), ("C2", "out", None, []), ("C3", "x", None, [("SP1", 50.0)])],
        CUST_SCHEMA,
    )
    return roles, emp, docs, custs


def test_outsider_scope_not_in_semantics(spark):
    roles, _, docs, _ = _frames(spark)
    got = {(r.viewer, r.name) for r in visibility.outsider_scope(spark, VIEWERS, roles, docs).collect()}
    outsiders = {"Administrator", "boss", "out", "nobody"}
    assert got == {(v, d) for v in outsiders for d in ("Q3", "Q5")}
    no_network = spark.createDataFrame([("out", "User", "Sales User")], ROLE_SCHEMA)
    got = {r.name for r in visibility.outsider_scope(spark, ["out"], no_network, docs).collect()}
    assert got == {"Q1", "Q2", "Q3", "Q4", "Q5"}


def test_sales_rules_pick_first_branch(spark):
    roles, emp, docs, _ = _frames(spark)
    rules = {r.viewer: r.rule for r in visibility.sales_rule(visibility.viewer_roles(spark, VIEWERS, roles)).collect()}
    assert rules == {
        "Administrator": "all", "boss": "all", "out": "outsider", "nobody": "outsider",
        "mgr": "team", "prod": "team", "coord": "owner_or_manager", "field": "owner_or_manager",
    }
    got = visibility.network_sales_visibility(spark, VIEWERS, emp, roles, {"Quotation": docs}).collect()
    seen = {(r.viewer, r.name) for r in got}
    assert ("field", "Q2") in seen and ("field", "Q4") in seen and ("field", "Q1") not in seen
    assert ("coord", "Q3") in seen and ("coord", "Q1") not in seen
    assert {n for v, n in seen if v == "mgr"} == {"Q1", "Q2"}


def test_customer_rules_and_no_rule_row(spark):
    roles, emp, _, custs = _frames(spark)
    got = visibility.network_customer_visibility(spark, VIEWERS, emp, roles, custs).collect()
    by_viewer: dict[str, set] = {}
    rule_of = {}
    for r in got:
        by_viewer.setdefault(r.viewer, set()).add(r.customer)
        rule_of[r.viewer] = r.rule
    assert rule_of["prod"] == "no_rule" and by_viewer["prod"] == {None}
    assert rule_of["field"] == "assigned" and by_viewer["field"] == {"C1"}
    assert rule_of["mgr"] == "team" and by_viewer["mgr"] == {"C1", "C3"}
    assert rule_of["boss"] == "all" and by_viewer["boss"] == {"C1", "C2", "C3"}


def test_quotation_access_reasons(spark):
    roles, emp, docs, _ = _frames(spark)
    got = {(r.viewer, r.name, r.ptype): (r.allowed, r.reason)
           for r in access.quotation_access(spark, VIEWERS, emp, roles, docs).collect()}
    assert got[("boss", "Q3", "delete")] == (True, "admin")
    assert got[("field", "Q2", "write")] == (True, "owner")
    assert got[("mgr", "Q2", "read")] == (True, "team")
    assert got[("mgr", "Q2", "delete")] == (False, "denied")
    assert got[("out", "Q4", "read")] == (False, "no_owner")
    assert got[("field", "Q4", "read")] == (False, "no_owner")
    assert got[("nobody", "Q1", "read")] == (False, "denied")
    assert all(a is not None and r is not None for a, r in got.values())


def test_customer_access_reasons(spark):
    roles, emp, _, custs = _frames(spark)
    got = {(r.viewer, r.name, r.ptype): (r.allowed, r.reason)
           for r in access.customer_access(spark, VIEWERS, emp, roles, custs).collect()}
    assert got[("mgr", "C2", "delete")] == (True, "admin")
    assert got[("field", "C1", "read")] == (True, "owner")
    assert got[("field", "C1", "write")] == (False, "owner")
    assert got[("field", "C3", "read")] == (False, "no_rule")
    assert got[("coord", "C1", "read")] == (False, "no_rule")
    assert got[("out", "C1", "read")] == (False, "no_rule")
