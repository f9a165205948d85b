"""Quote-to-order analytics over whole tables.

Every report here aggregates before it joins: line quantities are summed
per (quotation, item) or per quotation before they meet order totals, open
quotation values are summed per owner before they meet teams, and top lists
use Spark's partial top-k. Windows are partitioned by quotation and item,
never global.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import dealt, join_bounded
from ledgerline.operators.report import attach_ordered, ordered_quantity, submitted_order_lines
from ledgerline.sources.tables import order_lines

OPEN_STATUSES = ("Open", "Partially Ordered")


def _pair_join(left: DataFrame, ordered: DataFrame) -> DataFrame:
    """Attach each (quotation, item) pair's ordered quantity; NULL items match NULL.

    Joined through the per-quotation order list, so the rows keep their
    partitioning by quotation.
    """
    return attach_ordered(left, ordered)


def quotation_conversion_by_month(
    quotation: DataFrame, quotation_item: DataFrame, sales_order: DataFrame
) -> DataFrame:
    """Quoted versus ordered quantity and value per company and month.

    Over lines of submitted quotations (stored duplicates counted). Each
    (quotation, item) pair's ordered quantity counts once however many lines
    quote that item.
    """
    q = quotation.where(F.col("docstatus") == 1).select(
        F.col("name").alias("quotation_name"), "company",
        F.trunc("transaction_date", "month").alias("month"),
    )
    pairs = (
        quotation_item.select(F.col("parent").alias("quotation_name"), "item_code", "qty", "amount")
        .join(q, "quotation_name")
        .groupBy("company", "month", "quotation_name", "item_code")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    )
    pairs = _pair_join(pairs, ordered_quantity(sales_order, quotation))
    totals = pairs.groupBy("company", "month").agg(
        F.count_distinct("quotation_name").alias("n_quotations"),
        F.sum("qty").cast("decimal(28,3)").alias("quoted_qty"),
        F.sum("amount").cast("decimal(28,2)").alias("quoted_amount"),
        F.sum("ordered_qty").cast("decimal(28,3)").alias("ordered_qty"),
    )
    return totals.withColumn(
        "fill_ratio",
        F.when(F.col("quoted_qty") != 0, F.col("ordered_qty").cast("double") / F.col("quoted_qty").cast("double")),
    )


def open_quotation_backlog(
    quotation: DataFrame, quotation_item: DataFrame, sales_order: DataFrame
) -> DataFrame:
    """Open lines of submitted quotations with what is still to be ordered.

    The ordered quantity of each (quotation, item) pair is used up by that
    pair's lines in (idx, line name) order; whatever a line's quantity is
    not covered by is outstanding. Stored copies of a line count once: they
    sit next to each other in that order and are skipped after the first.
    """
    q = quotation.where(
        (F.col("docstatus") == 1) & F.col("status").isin(list(OPEN_STATUSES))
    ).select(F.col("name").alias("quotation_name"))
    lines = quotation_item.select(
        F.col("parent").alias("quotation_name"), F.col("name").alias("line_name"),
        "idx", "item_code", "qty", "rate",
    ).join(q, "quotation_name")
    pair = Window.partitionBy("quotation_name", "item_code").orderBy("idx", "line_name")
    lines = lines.withColumn("_copy", F.coalesce(F.lag("line_name").over(pair) == F.col("line_name"), F.lit(False)))
    lines = lines.where(~F.col("_copy"))
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_used_before", F.coalesce(F.sum("qty").over(before), F.lit(0)))
    lines = _pair_join(lines, ordered_quantity(sales_order, quotation))
    left_for_line = F.greatest(F.col("ordered_qty") - F.col("_used_before"), F.lit(0))
    covered = F.least(F.col("qty"), left_for_line)
    outstanding = F.greatest(F.col("qty") - covered, F.lit(0)).cast("decimal(28,3)")
    return (
        lines.withColumn("outstanding_qty", outstanding)
        .where(F.col("outstanding_qty") > 0)
        .select(
            "quotation_name", "line_name", "item_code", "outstanding_qty",
            F.round(F.col("outstanding_qty") * F.col("rate"), 2).cast("decimal(38,2)").alias("outstanding_amount"),
        )
    )


def over_ordered_lines(quotation: DataFrame, quotation_item: DataFrame, sales_order: DataFrame) -> DataFrame:
    """(quotation, item) pairs ordered beyond the quantity quoted on distinct lines."""
    names = quotation.select(F.col("name").alias("quotation_name"))
    # Copies of a line share its parent, so deduplicating by (quotation, line)
    # after the join reuses the partitioning by quotation.
    quoted = (
        dealt(quotation_item, "parent").select(F.col("parent").alias("quotation_name"), F.col("name").alias("line_name"), "item_code", "qty")
        .join(names, "quotation_name")
        .dropDuplicates(["quotation_name", "line_name"])
        .groupBy("quotation_name", "item_code")
        .agg(F.sum("qty").cast("decimal(28,3)").alias("quoted_qty"))
    )
    joined = _pair_join(quoted, ordered_quantity(sales_order, quotation))
    return joined.where(F.col("ordered_qty") > F.col("quoted_qty")).select(
        "quotation_name", "item_code", "quoted_qty", "ordered_qty",
        (F.col("ordered_qty") - F.col("quoted_qty")).cast("decimal(28,3)").alias("excess_qty"),
    )


def orphan_order_lines(sales_order: DataFrame, quotation: DataFrame) -> DataFrame:
    """Per sales order with items naming a missing quotation: orphan and direct item counts."""
    names = quotation.select(F.col("name").alias("_known"))
    items = order_lines(sales_order, "docstatus")
    joined = items.join(names, items.prevdoc_docname == names._known, "left")
    orphan = F.col("prevdoc_docname").isNotNull() & F.col("_known").isNull()
    return (
        joined.groupBy(F.col("parent").alias("name"), "docstatus")
        .agg(
            F.sum(F.when(orphan, 1).otherwise(0)).cast("long").alias("n_orphan_items"),
            F.sum(F.when(F.col("prevdoc_docname").isNull(), 1).otherwise(0)).cast("long").alias("n_direct_items"),
        )
        .where(F.col("n_orphan_items") > 0)
    )


def team_pipeline_value(team: DataFrame, quotation: DataFrame) -> DataFrame:
    """Open submitted quotation count and value owned by each user's team.

    `team` holds (user, member) pairs with distinct members per user, so a
    quotation counts once per team. Values are summed per owner first.
    """
    per_owner = (
        quotation.where((F.col("docstatus") == 1) & F.col("status").isin(list(OPEN_STATUSES)))
        .groupBy(F.col("owner").alias("member"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("base_grand_total").alias("v"))
    )
    users = team.select("user").distinct()
    totals = team.join(per_owner, "member").groupBy("user").agg(
        F.sum("n").alias("n_quotations"), F.sum("v").alias("open_value")
    )
    return users.join(totals, "user", "left").select(
        "user",
        F.coalesce("n_quotations", F.lit(0)).cast("long").alias("n_quotations"),
        F.coalesce("open_value", F.lit(0)).cast("decimal(28,2)").alias("open_value"),
    )


def approx_customers_per_item(quotation: DataFrame, quotation_item: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct quoting customers per item and month, with a relative standard error of `rsd`.

    A HyperLogLog sketch starts as a short list and grows with what it has
    seen, so the many groups with few customers take little memory.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    q = quotation.select(F.col("name").alias("parent"), "party_name", F.trunc("transaction_date", "month").alias("month"))
    return (
        dealt(quotation_item, "parent")
        .where(F.col("item_code").isNotNull())
        .select("parent", "item_code")
        .join(q, "parent")
        .groupBy("item_code", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("party_name", registers)).alias("n_customers"))
    )


def quotation_value_quantiles(quotation: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles and 95th percentile of submitted values per company."""
    probs = [0.25, 0.5, 0.75, 0.95]
    q = quotation.where((F.col("docstatus") == 1) & F.col("base_grand_total").isNotNull())
    agg = q.groupBy("company").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("base_grand_total").cast("double"), probs, accuracy).alias("_p"),
    )
    return agg.select(
        "company", "n", *[F.col("_p")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)]
    )


def top_quoted_items(quotation: DataFrame, quotation_item: DataFrame, k: int = 20) -> DataFrame:
    """The `k` items with the largest quoted amount on submitted quotations, ranked.

    Ties in amount go to the smaller item code. The limit is the report
    itself; Spark keeps a running top-k per partition and merges them.
    """
    q = quotation.where(F.col("docstatus") == 1).select(F.col("name").alias("parent"))
    per_item = (
        quotation_item.where(F.col("item_code").isNotNull())
        .select("parent", "item_code", "amount")
        .join(q, "parent")
        .groupBy("item_code")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("quoted_amount"), F.count(F.lit(1)).alias("n_lines"))
    )
    top = per_item.orderBy(F.col("quoted_amount").desc(), F.col("item_code").asc()).limit(k)
    ranking = Window.orderBy(F.col("quoted_amount").desc(), F.col("item_code").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "item_code", "quoted_amount", "n_lines")


def approval_queue(quotation: DataFrame, as_of, states: tuple[str, ...] = ("Pending Approval",)) -> DataFrame:
    """Quotations waiting for approval per company: count, value and age as of a date.

    Waiting means a workflow state in `states`; age is counted in days from
    the transaction date to `as_of`.
    """
    waiting = quotation.where(F.col("workflow_state").isin(list(states)))
    age = F.datediff(F.lit(as_of), F.col("transaction_date"))
    return waiting.groupBy("company", "workflow_state").agg(
        F.count(F.lit(1)).alias("n_waiting"),
        F.coalesce(F.sum("base_grand_total"), F.lit(0)).cast("decimal(28,2)").alias("waiting_value"),
        F.max(age).cast("int").alias("oldest_days"),
        F.avg(age).cast("double").alias("mean_days"),
    )


def quotation_aging(quotation: DataFrame, as_of) -> DataFrame:
    """Open submitted quotations past their validity, per company and owner.

    Counts the quotations whose valid_till is before `as_of`, their value,
    and the largest number of days past validity. NULL owners form a group.
    """
    overdue = quotation.where(
        (F.col("docstatus") == 1)
        & F.col("status").isin(list(OPEN_STATUSES))
        & (F.col("valid_till") < F.lit(as_of))
    )
    return overdue.groupBy("company", "owner").agg(
        F.count(F.lit(1)).alias("n_overdue"),
        F.coalesce(F.sum("base_grand_total"), F.lit(0)).cast("decimal(28,2)").alias("overdue_value"),
        F.max(F.datediff(F.lit(as_of), F.col("valid_till"))).cast("int").alias("max_days_overdue"),
    )


def sales_person_performance(
    quotation: DataFrame, sales_order: DataFrame, customer_master: DataFrame
) -> DataFrame:
    """Submitted quotation value credited to sales persons by their team share, per month.

    Each customer's sales team splits credit by allocated percentage. Per
    (sales_person, month): the quotations credited, the credited quoted value
    (base grand total times the share) and the credited value of those
    quotations that a submitted order names. Customer teams are a counted
    broadcast, so a large customer does not concentrate rows.
    """
    shares = customer_master.select(F.col("name").alias("party_name"), F.explode("sales_team").alias("st")).select(
        "party_name",
        F.col("st.sales_person").alias("sales_person"),
        # Percent to share by multiplying, which keeps decimals exact.
        (F.col("st.allocated_percentage").cast("decimal(9,4)") * F.lit(Decimal("0.01"))).alias("share"),
    ).where(F.col("sales_person").isNotNull())
    # A team may list a person twice; the quotation still counts once.
    shares = shares.groupBy("party_name", "sales_person").agg(F.sum("share").alias("share"))
    ordered = submitted_order_lines(sales_order).select(F.col("prevdoc_docname").alias("name")).distinct()
    q = (
        quotation.where(F.col("docstatus") == 1)
        .select("name", "party_name", "base_grand_total", F.trunc("transaction_date", "month").alias("month"))
        .join(ordered.withColumn("is_ordered", F.lit(True)), "name", "left")
    )
    credited = join_bounded(q, shares, "party_name").withColumn(
        "credit", F.coalesce(F.col("base_grand_total"), F.lit(0)) * F.col("share")
    )
    return credited.groupBy("sales_person", "month").agg(
        F.count(F.lit(1)).alias("n_quotations"),
        F.sum("credit").cast("decimal(28,2)").alias("credited_value"),
        F.sum(F.when(F.col("is_ordered"), F.col("credit")).otherwise(0)).cast("decimal(28,2)").alias("credited_ordered_value"),
    )
