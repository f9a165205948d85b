"""A deployment's own policy flows through the rules instead of the defaults."""

from __future__ import annotations
from ledgerline.operators.roles import discount_entitlements, user_role_flags
from ledgerline.policy import DEFAULT_POLICY, Policy


def test_company_codes_drive_scoped_roles(spark):
    policy = Policy(company_codes=("ACME",))
    roles = spark.createDataFrame(
        [("a", "User", "Junior Sales - ACME"), ("b", "User", "Junior Sales - DMS"), ("c", "User", "Sales Manager - ACME")],
        "parent string, parenttype string, role string",
    )
    tiers = {r.user: r.tier for r in discount_entitlements(roles, policy).collect()}
    assert tiers == {"a": "junior", "b": "default", "c": "top"}
    flags = {r.user: r.restricted for r in user_role_flags(roles, policy).collect()}
    assert flags == {"a": True, "b": False, "c": False}
    assert DEFAULT_POLICY.restricted_roles[0] == "Junior Sales - DMS"
