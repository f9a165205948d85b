"""Audits of the approval limit: who got round it, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import join_bounded
from ledgerline.operators.roles import approval_limits
from ledgerline.policy import DEFAULT_POLICY, Policy

PENDING = "Pending Approval"


def with_owner_limit(quotation: DataFrame, has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quotations whose owner has an approval limit, with that limit."""
    limits = approval_limits(has_role, policy).where("approval_limit is not null").withColumnRenamed("user", "owner")
    return join_bounded(quotation, limits, "owner")


def approval_bypass_audit(quotation: DataFrame, has_role: DataFrame, doc_save: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Submitted quotations above their owner's limit that were never seen waiting for approval.

    Neither the stored row nor any recorded save may show that state. Only
    the saves of such quotations are gathered; a quotation without saves counts.
    """
    above = with_owner_limit(
        quotation.where((F.col("docstatus") == 1) & ~F.col("workflow_state").eqNullSafe(PENDING)).select("name", "owner", "base_grand_total"),
        has_role, policy,
    ).where("base_grand_total > approval_limit")
    saves = doc_save.where(F.col("doctype") == "Quotation").select(F.col("docname").alias("name"), "event_id", F.col("workflow_state").eqNullSafe(PENDING).alias("pending"))
    seen = (
        saves.join(above.select("name"), "name", "left_semi")
        .distinct()
        .groupBy("name")
        .agg(F.count_distinct("event_id").alias("n_saves"), F.bool_or("pending").alias("pending"))
    )
    return (
        above.join(seen, "name", "left")
        .where("pending is null or not pending")
        .select(
            "name", "owner", "approval_limit", "base_grand_total",
            (F.col("base_grand_total") - F.col("approval_limit")).cast("decimal(18,2)").alias("excess"),
            F.coalesce("n_saves", F.lit(0)).cast("long").alias("n_saves"),
        )
    )


def split_quotation_audit(quotation: DataFrame, has_role: DataFrame, days: int = 7, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windows of `days` days in which an owner quoted one customer more than their limit, in parts within it."""
    within = with_owner_limit(
        quotation.where("docstatus in (0, 1)").select("name", "owner", "party_name", "transaction_date", "base_grand_total"), has_role, policy
    ).where("base_grand_total <= approval_limit")
    day = F.unix_date("transaction_date")
    recent = Window.partitionBy("owner", "party_name").orderBy(day).rangeBetween(1 - days, 0)
    daily = within.groupBy("owner", "party_name", "approval_limit", "transaction_date").agg(
        F.sum("base_grand_total").alias("value"), F.collect_list("name").alias("names")
    )
    windows = daily.select(
        "owner", "party_name", F.col("transaction_date").alias("window_end"), "approval_limit",
        F.sum("value").over(recent).cast("decimal(28,2)").alias("total_value"), F.flatten(F.collect_list("names").over(recent)).alias("quotations"),
    )
    return windows.where("total_value > approval_limit").select(
        "owner", "party_name", "window_end", "approval_limit", F.size("quotations").cast("long").alias("n_quotations"), "total_value",
        F.array_sort("quotations").alias("quotations"),
    )
