"""Commercial-rule jobs over a folder of sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import approvals, roles, rules, unlogged
from ledgerline.sources.snapshot import table_snapshot
from ledgerline.sources.tables import SalesTables


def blocked_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations and orders rejected for blocked-group lines of plain juniors, with the first line."""
    t = SalesTables(spark, data_dir)
    return rules.blocked_item_audit(t.quotation, t.quotation_item, t.sales_order, t.has_role)


def blocked_item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count per company of quotations the blocked-item rule rejects."""
    t = SalesTables(spark, data_dir)
    return rules.blocked_item_exposure(t.quotation, t.quotation_item, t.has_role)


def item_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    """May each owner pick each item they quoted? Company juniors may not pick blocked items."""
    t = SalesTables(spark, data_dir)
    return rules.item_permission(t.quotation, t.quotation_item, t.item_master, t.has_role)


def discount_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's discount tier with its cap and rights."""
    return roles.discount_entitlements(SalesTables(spark, data_dir).has_role)


def amount_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-discount verdict per quotation: reset, warn above a share of net total, or ok."""
    t = SalesTables(spark, data_dir)
    return rules.amount_discount_audit(t.quotation, t.has_role)


def percent_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage-discount verdict per quotation against the owner's tier."""
    t = SalesTables(spark, data_dir)
    return rules.percent_discount_audit(t.quotation, t.has_role)


def price_list_change_audit(spark: SparkSession, data_dir: str, requested: str = "1-URGENT") -> DataFrame:
    """Whether each owner may switch their quotation to an urgent price list."""
    t = SalesTables(spark, data_dir)
    return rules.price_list_change_audit(t.quotation, t.has_role, requested)


def high_discount_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations whose additional discount percentage is above the notice level."""
    return rules.high_discount_notice(SalesTables(spark, data_dir).quotation)


def discount_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All discount checks of each quotation against its owner's tier."""
    t = SalesTables(spark, data_dir)
    return rules.discount_policy_audit(t.quotation, t.has_role)


def quotation_validity(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Unsaved drafts restarted on a given date with a fresh validity."""
    return rules.quotation_validity(SalesTables(spark, data_dir).quotation, as_of)


def approval_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route drafts above the owner's limit, write the updated quotation table
    as a new snapshot, and return the routing decision per quotation."""
    t = SalesTables(spark, data_dir)
    routed = rules.route_for_approval(t.quotation, t.has_role)
    table_snapshot(rules.apply_routing(routed), "quotation_routed")
    return routed.select(
        "name", "owner", "approval_limit", "routed", "new_workflow_state", "new_docstatus"
    )


def discount_tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner tier and month, quotations reset, warned or noticed by the discount checks."""
    t = SalesTables(spark, data_dir)
    return rules.discount_tier_exposure(t.quotation, t.has_role)


def approval_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted quotations above their owner's limit that never waited for approval."""
    t = SalesTables(spark, data_dir)
    return approvals.approval_bypass_audit(t.quotation, t.has_role, t.doc_save)


def split_quotation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations to one customer within the limit that exceed it together within seven days."""
    t = SalesTables(spark, data_dir)
    return approvals.split_quotation_audit(t.quotation, t.has_role)


def unlogged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations and orders whose stored values differ from their last recorded save."""
    t = SalesTables(spark, data_dir)
    return unlogged.unlogged_changes(t.doc_save, t.quotation, t.quotation_item, t.sales_order)
