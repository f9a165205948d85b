"""Quote-to-order report: how much of each quoted line was ordered.

The report is one lazy plan over whole tables:

* headers are left-joined to their lines (a quotation without lines keeps one
  row with NULL line columns; lines naming no quotation drop out);
* submitted order quantities are aggregated per (quotation, item) and listed
  per quotation before they meet the report rows, so every join and the
  window use the same partitioning by quotation and the lines move once;
* the header net total is shown once per quotation, on its first line in
  (idx, line name) order, with a window partitioned by quotation;
* rows come newest quotation first, then by name and line number.

Optional filters are plain predicates; header filters reach the quotation
scan and line filters the line scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import dealt
from ledgerline.sources.tables import order_lines

ORDERED_QTY_TYPE = "decimal(28,3)"

# Report columns, in the order the report shows them.
REPORT_COLUMNS = (
    "quote_state", "quotation_status", "transaction_date", "quotation_name", "customer_name",
    "price_list", "item_code", "item_group", "qty", "rate", "amount", "discount", "net_rate",
    "net_amount", "quotation_net_total", "warehouse", "ordered_qty",
)


@dataclass(frozen=True)
class ReportFilters:
    """The report's optional filters; None or '' means the filter is off.

    Header filters: quote_state (workflow state), quotation_name,
    quotation_status, customer_name, and an inclusive date range. Line
    filters: item, item_group, warehouse. Every active filter is an exact
    comparison and they are ANDed.
    """

    quote_state: str | None = None
    quotation_name: str | None = None
    quotation_status: str | None = None
    customer_name: str | None = None
    from_date: dt.date | str | None = None
    to_date: dt.date | str | None = None
    item: str | None = None
    item_group: str | None = None
    warehouse: str | None = None

    def of_headers(self) -> ReportFilters:
        """Only the header filters."""
        return replace(self, item=None, item_group=None, warehouse=None)

    def active(self) -> dict:
        return {
            f.name: getattr(self, f.name)
            for f in fields(self)
            if getattr(self, f.name) not in (None, "")
        }


def _as_date(value) -> Column:
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def filter_predicate(filters: ReportFilters) -> Column:
    """One predicate over report-row columns that ANDs the active filters."""
    by_column = {
        "quote_state": "quote_state",
        "quotation_name": "quotation_name",
        "quotation_status": "quotation_status",
        "customer_name": "customer_name",
        "item": "item_code",
        "item_group": "item_group",
        "warehouse": "warehouse",
    }
    preds: list[Column] = []
    for key, value in filters.active().items():
        if key == "from_date":
            preds.append(F.col("transaction_date") >= _as_date(value))
        elif key == "to_date":
            preds.append(F.col("transaction_date") <= _as_date(value))
        else:
            preds.append(F.col(by_column[key]) == F.lit(value))
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def report_headers(quotation: DataFrame) -> DataFrame:
    """Quotation headers under the report's column names."""
    return quotation.select(
        F.col("workflow_state").alias("quote_state"),
        F.col("status").alias("quotation_status"),
        "transaction_date",
        F.col("name").alias("quotation_name"),
        "customer_name",
        F.col("selling_price_list").alias("price_list"),
        F.col("net_total").alias("quotation_net_total"),
    )


def quotation_lines(quotation: DataFrame, quotation_item: DataFrame) -> DataFrame:
    """Headers left-joined to their lines, projected to the report's columns.

    One row per line whose parent is a quotation (stored duplicates kept),
    plus one row per quotation with no line. `quotation_net_total` is the
    header net total on every row; `line_name` and `idx` identify the line.
    """
    q = report_headers(quotation)
    qi = quotation_item.select(
        F.col("parent").alias("quotation_name"),
        F.col("name").alias("line_name"),
        "idx", "item_code", "item_group", "qty", "rate", "amount",
        F.col("distributed_discount_amount").alias("discount"),
        "net_rate", "net_amount", "warehouse",
    )
    return q.join(qi, "quotation_name", "left").select(
        "quote_state", "quotation_status", "transaction_date", "quotation_name",
        "customer_name", "price_list", "line_name", "idx", "item_code", "item_group", "qty",
        "rate", "amount", "discount", "net_rate", "net_amount", "quotation_net_total",
        "warehouse",
    )


def quotation_filter(lines: DataFrame, filters: ReportFilters) -> DataFrame:
    """Keep the report rows that pass every active filter."""
    return lines.where(filter_predicate(filters))


def submitted_order_lines(sales_order: DataFrame) -> DataFrame:
    """Items of submitted (docstatus 1) sales orders that name a source quotation."""
    return order_lines(sales_order.where(F.col("docstatus") == 1)).where(
        F.col("prevdoc_docname").isNotNull()
    )


def ordered_quantity(sales_order: DataFrame, quotation: DataFrame) -> DataFrame:
    """Submitted order quantity per (quotation, item).

    Only items whose source quotation exists count; a NULL item code forms its
    own group. Many orders are dealt by quotation before they are summed.
    """
    known = quotation.select(F.col("name").alias("prevdoc_docname"))
    return (
        dealt(submitted_order_lines(sales_order).select("prevdoc_docname", "item_code", "qty"), "prevdoc_docname")
        .join(known, "prevdoc_docname", "left_semi")
        .groupBy(F.col("prevdoc_docname").alias("quotation_name"), "item_code")
        .agg(F.sum("qty").cast(ORDERED_QTY_TYPE).alias("ordered_qty"))
    )


def ordered_by_quotation(ordered: DataFrame) -> DataFrame:
    """Per quotation, the list of (item_code, ordered_qty) pairs ordered from it.

    The list holds one entry per distinct item ordered against the quotation,
    so it is bounded by the item catalogue, not by the number of orders.
    """
    return ordered.groupBy("quotation_name").agg(
        F.collect_list(F.struct("item_code", "ordered_qty")).alias("_ordered")
    )


def attach_ordered(rows: DataFrame, ordered: DataFrame) -> DataFrame:
    """Give each report row the full ordered sum of its (quotation, item) pair.

    Item codes compare null-safely, so NULL matches NULL; rows with no pair
    get 0. Two lines with the same item both get the full sum, so adding up
    this column over such lines counts the order twice.

    The join key is the quotation alone: report rows are already partitioned
    by quotation (for the header join and the first-row window), so joining
    the per-quotation list does not move them again; the item is then matched
    inside the short list.
    """
    joined = rows.join(ordered_by_quotation(ordered), "quotation_name", "left")
    match = F.filter("_ordered", lambda o: o["item_code"].eqNullSafe(F.col("item_code")))
    qty = F.try_element_at(match, F.lit(1))["ordered_qty"]
    return joined.withColumn(
        "ordered_qty", F.coalesce(qty, F.lit(0).cast(ORDERED_QTY_TYPE)).cast(ORDERED_QTY_TYPE)
    ).drop("_ordered")


def total_once(rows: DataFrame) -> DataFrame:
    """Blank `quotation_net_total` on all but each quotation's first row.

    First means lowest (idx, line_name); a quotation without lines keeps its
    total on its one row. Stateless: reruns give the same rows.
    """
    first = Window.partitionBy("quotation_name").orderBy(
        F.col("idx").asc_nulls_first(), F.col("line_name").asc_nulls_first()
    )
    return rows.withColumn(
        "quotation_net_total",
        F.when(F.row_number().over(first) == 1, F.col("quotation_net_total")),
    )


def quotation_follow_up(
    quotation: DataFrame,
    quotation_item: DataFrame,
    sales_order: DataFrame,
    filters: ReportFilters | None = None,
) -> DataFrame:
    """The quote-to-order report, newest quotation first.

    Filters drop rows before the first-row total is chosen, so the total sits
    on the first remaining row of each quotation; ordered quantities ignore
    the line filters. Only orders of quotations that pass the header filters are
    summed.
    """
    known = quotation
    rows = quotation_lines(quotation, quotation_item)
    if filters is not None:
        rows = quotation_filter(rows, filters)
        known = quotation_filter(report_headers(quotation), filters.of_headers()).select(F.col("quotation_name").alias("name"))
    rows = total_once(rows)
    rows = attach_ordered(rows, ordered_quantity(sales_order, known))
    return rows.orderBy(
        F.col("transaction_date").desc_nulls_last(),
        F.col("quotation_name").asc_nulls_last(),
        F.col("idx").asc_nulls_first(),
        F.col("line_name").asc_nulls_first(),
    ).select(*REPORT_COLUMNS)
