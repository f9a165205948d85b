"""How much of each item customers will order in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import order_lines


def item_demand_forecast(sales_order: DataFrame, as_of: dt.date, months: int = 6, trend_months: int = 24) -> DataFrame:
    """(item_code, month, forecast_qty) for the `months` months from the month of `as_of` on.

    Single items are ordered too rarely to show a trend of their own. So the
    total is carried on along its straight line over the last `trend_months`
    months, and every item keeps its share of all earlier orders. Only submitted
    orders before that first month count; a NULL quantity is 0. Forecasts are
    never negative.
    """
    start = as_of.replace(day=1)
    earlier = sales_order.where((F.col("docstatus") == 1) & (F.col("transaction_date") < F.lit(start)))
    lines = order_lines(earlier, "transaction_date").where("item_code is not null")
    ago = lambda date: (F.year(date) - start.year) * 12 + F.month(date) - start.month
    sums = lines.groupBy("item_code", ago(F.col("transaction_date")).alias("at")).agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("qty"))

    # One row for each month that has orders.
    totals = {r["at"]: r["qty"] for r in sums.groupBy("at").agg(F.sum("qty").alias("qty")).collect()}
    at = range(-trend_months, 0)
    middle, mean = sum(at) / trend_months, sum(totals.get(i, 0.0) for i in at) / trend_months
    slope = sum((i - middle) * totals.get(i, 0.0) for i in at) / sum((i - middle) ** 2 for i in at)
    ordered = sum(totals.values())
    factors = [max(0.0, mean + slope * (i - middle)) / ordered if ordered > 0 else 0.0 for i in range(months)]
    return (
        sums.groupBy("item_code")
        .agg(F.greatest(F.sum("qty"), F.lit(0.0)).alias("qty"))
        .select("item_code", "qty", F.posexplode(F.array(*[F.lit(f) for f in factors])).alias("at", "factor"))
        .select("item_code", F.add_months(F.lit(start), F.col("at")).alias("month"), (F.col("qty") * F.col("factor")).alias("forecast_qty"))
    )
