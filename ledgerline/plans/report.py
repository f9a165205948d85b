"""Report jobs: each takes (spark, data_dir) and returns the result DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import report
from ledgerline.operators.report import ReportFilters
from ledgerline.sources.tables import SalesTables, scan_documents


def quotation_follow_up(spark: SparkSession, data_dir: str, filters: ReportFilters | None = None) -> DataFrame:
    """The quote-to-order report, of all quotations unless filters are given."""
    t = SalesTables(spark, data_dir)
    return report.quotation_follow_up(t.quotation, t.quotation_item, t.sales_order, filters)


def quotation_follow_up_filtered(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = ReportFilters(
        from_date=dt.date(2025, 1, 1), to_date=dt.date(2025, 6, 30), item_group="Cabling"
    ),
) -> DataFrame:
    """The report restricted to the first half of 2025 and one item group."""
    return quotation_follow_up(spark, data_dir, filters)


def quotation_filter(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = ReportFilters(
        quote_state="Approved Sales Manager", quotation_status="Ordered", warehouse="Stores - DMS"
    ),
) -> DataFrame:
    """Report rows passing the given filters, identified by quotation and line."""
    t = SalesTables(spark, data_dir)
    rows = report.quotation_filter(report.quotation_lines(t.quotation, t.quotation_item), filters)
    return rows.select("quotation_name", "line_name", "idx")


def quotation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotation headers left-joined to their lines, in the report's columns."""
    t = SalesTables(spark, data_dir)
    return report.quotation_lines(t.quotation, t.quotation_item)


def ordered_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted order quantity per (quotation, item) for existing quotations."""
    t = SalesTables(spark, data_dir)
    return report.ordered_quantity(t.sales_order, t.quotation)


def quotation_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report line with the ordered quantity of its (quotation, item) pair."""
    t = SalesTables(spark, data_dir)
    rows = report.quotation_lines(t.quotation, t.quotation_item)
    rows = report.attach_ordered(rows, report.ordered_quantity(t.sales_order, t.quotation))
    return rows.select("quotation_name", "line_name", "item_code", "ordered_qty")


def quotation_total_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quotation's net total shown on its first report row only."""
    t = SalesTables(spark, data_dir)
    rows = report.total_once(report.quotation_lines(t.quotation, t.quotation_item))
    return rows.select("quotation_name", "line_name", "idx", "quotation_net_total")


def document_list(
    spark: SparkSession,
    data_dir: str,
    company: str = "Dune Mesh Systems Co.",
    docstatus: int = 1,
) -> DataFrame:
    """Submitted quotations of one company: name, customer and grand total."""
    t = SalesTables(spark, data_dir)
    return scan_documents(
        t.quotation, ["name", "customer_name", "grand_total"], company=company, docstatus=docstatus
    )

