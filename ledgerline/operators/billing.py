"""Billing checks over whole companies: unbilled goods and the tax return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import invoice_lines, order_lines

GAP_KEY = ("company", "customer", "item_code")


def order_billing_gap(sales_order: DataFrame, sales_invoice: DataFrame) -> DataFrame:
    """Ordered against invoiced quantity per company, customer and item, over submitted documents.

    Both sides are added up in one aggregation, which keeps groups that only
    one side has and treats lines without an item code as one group.
    """
    ordered = order_lines(sales_order.where("docstatus = 1"), "company", "customer").select(*GAP_KEY, F.col("qty").alias("ordered"), F.lit(None).alias("invoiced"))
    invoiced = invoice_lines(sales_invoice.where("docstatus = 1"), "company", "customer").select(*GAP_KEY, F.lit(None).alias("ordered"), F.col("qty").alias("invoiced"))

    def quantity(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("decimal(28,3)")

    sums = ordered.unionByName(invoiced).groupBy(*GAP_KEY).agg(
        quantity(F.sum("ordered")).alias("ordered_qty"), quantity(F.sum("invoiced")).alias("invoiced_qty")
    )
    gap = F.col("ordered_qty") - F.col("invoiced_qty")
    return sums.select("*", quantity(F.greatest(gap, F.lit(0))).alias("unbilled_qty"), quantity(F.greatest(-gap, F.lit(0))).alias("overbilled_qty"))


def invoices_with_missing_ids(sales_invoice: DataFrame, company: DataFrame) -> DataFrame:
    """Submitted invoices with `missing`: the ids that a tax invoice prints and these lack."""
    seller = company.select(F.col("name").alias("company"), F.col("custom_company_registration").alias("seller_registration"), F.col("tax_id").alias("seller_tax_id"))
    ids = {
        "custom_company_registration": "seller_registration",
        "tax_id": "seller_tax_id",
        "custom_commercial_registration": "custom_commercial_registration",
        "custom_buyer_id": "custom_buyer_id",
    }
    missing = F.filter(
        F.array(*[F.when(F.coalesce(F.col(column), F.lit("")) == "", F.lit(name)) for name, column in ids.items()]), lambda name: name.isNotNull()
    )
    # There is one row for each company of the group, so that side is small.
    return (
        sales_invoice.where("docstatus = 1")
        .join(seller, "company", "left")
        .select("name", "company", "posting_date", "currency", "net_total", "total_taxes_and_charges", missing.alias("missing"))
    )


def tax_return(invoices: DataFrame) -> DataFrame:
    """Per company, month and currency: taxed and untaxed sales, the tax, and invoices that lack an id."""
    tax = F.coalesce(F.col("total_taxes_and_charges"), F.lit(0))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    return invoices.groupBy("company", F.trunc("posting_date", "month").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        total(F.when(tax != 0, F.col("net_total"))).alias("taxed_net"),
        total(F.when(tax == 0, F.col("net_total"))).alias("untaxed_net"),
        total(F.col("total_taxes_and_charges")).alias("tax"),
        F.count_if(F.size("missing") > 0).alias("n_incomplete"),
    )
