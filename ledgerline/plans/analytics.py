"""Quote-to-order analytics jobs over a folder of sales tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analytics, conversion_model, demand, hierarchy, quoted_items
from ledgerline.sources.tables import SalesTables


def quotation_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted versus ordered quantity and value per company and month."""
    t = SalesTables(spark, data_dir)
    return analytics.quotation_conversion_by_month(t.quotation, t.quotation_item, t.sales_order)


def open_quotation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open submitted quotation lines with the quantity and value still to be ordered."""
    t = SalesTables(spark, data_dir)
    return analytics.open_quotation_backlog(t.quotation, t.quotation_item, t.sales_order)


def over_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotation and item pairs ordered beyond the quantity quoted."""
    t = SalesTables(spark, data_dir)
    return analytics.over_ordered_lines(t.quotation, t.quotation_item, t.sales_order)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders with items naming a missing quotation."""
    t = SalesTables(spark, data_dir)
    return analytics.orphan_order_lines(t.sales_order, t.quotation)


def team_pipeline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline of every employee user's team."""
    t = SalesTables(spark, data_dir)
    users = t.employee.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("user")).distinct()
    team = hierarchy.team_members(t.employee, t.has_role, users)
    return analytics.team_pipeline_value(team, t.quotation)


def approx_customers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct quoting customers per item and month."""
    t = SalesTables(spark, data_dir)
    return analytics.approx_customers_per_item(t.quotation, t.quotation_item)


def quotation_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of submitted quotation value per company."""
    return analytics.quotation_value_quantiles(SalesTables(spark, data_dir).quotation)


def top_quoted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty items with the largest quoted amount on submitted quotations."""
    t = SalesTables(spark, data_dir)
    return analytics.top_quoted_items(t.quotation, t.quotation_item)


def quotation_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each recent submitted quotation is ordered, from a model of earlier ones."""
    t = SalesTables(spark, data_dir)
    return conversion_model.quotation_conversion_model(t.quotation, t.quotation_item, t.sales_order, t.customer_master)


def approval_queue(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Quotations waiting in Pending Approval per company, with value and age."""
    return analytics.approval_queue(SalesTables(spark, data_dir).quotation, as_of)


def quotation_aging(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Open submitted quotations past validity per company and owner."""
    return analytics.quotation_aging(SalesTables(spark, data_dir).quotation, as_of)


def sales_person_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotation value credited to each sales person by team share, per month, quoted and ordered."""
    t = SalesTables(spark, data_dir)
    return analytics.sales_person_performance(t.quotation, t.sales_order, t.customer_master)


def last_quoted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quoted line with what the customer was last quoted for its item, and the change."""
    t = SalesTables(spark, data_dir)
    return quoted_items.last_quoted_price(t.quotation, t.quotation_item)


def item_companions(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """The five items most closely associated with each item on submitted quotations."""
    t = SalesTables(spark, data_dir)
    return quoted_items.item_companions(t.quotation, t.quotation_item, t.item_master, least)


def item_demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """The quantity of each item that customers will order in each of the next six months."""
    return demand.item_demand_forecast(SalesTables(spark, data_dir).sales_order, as_of)
