"""Commercial rule thresholds on hand-built users and quotations."""

from __future__ import annotations

from decimal import Decimal as D
from ledgerline.operators.roles import discount_entitlements

ROLE_SCHEMA = "parent string, parenttype string, role string"


def _roles(spark, rows):
    return spark.createDataFrame(rows, ROLE_SCHEMA)


def _quotes(spark, rows):
    return spark.createDataFrame(
        rows,
        "name string, owner string, additional_discount_percentage decimal(9,2), discount_amount decimal(18,2), "
        "net_total decimal(18,2), workflow_state string, docstatus int, base_grand_total decimal(18,2), "
        "selling_price_list string",
    )


ROLES = [
    ("jr", "User", "Junior Sales - DMS"),
    ("both", "User", "Junior Sales - DMS"), ("both", "User", "Senior Sales - ALVOIP"),
    ("top", "User", "Sales Manager - AVTECH"),
    ("ceo", "User", "CEO"),
    ("coord", "User", "Sales Coordinator - DMS"),
    ("plainjr", "User", "Junior Sales"),
    ("plainboth", "User", "Junior Sales"), ("plainboth", "User", "Senior Sales"),
    ("profile", "Role Profile", "Sales Manager - DMS"),
    ("spaced", "User", "Junior Sales "),
]


def test_tiers_first_match_and_default(spark):
    tiers = {r.user: (r.tier, r.max_pct) for r in discount_entitlements(_roles(spark, ROLES)).collect()}
    assert tiers["jr"] == ("junior", D("5.00"))
    assert tiers["both"] == ("senior", D("10.00"))
    assert tiers["top"] == ("top", D("100.00"))
    assert tiers["ceo"] == ("default", D("0.00"))
    assert tiers["coord"] == ("coordinator", D("0.00"))
    assert "profile" not in tiers
