"""The demand forecast on rows made up for the tests, and against two plain forecasts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.demand import item_demand_forecast
from ledgerline.sources.tables import SalesTables, order_lines
from tests.conftest import data_root
from tests.test_sales_audits import item, table

AS_OF = dt.date(2026, 7, 1)


def order(date, *items, docstatus=1):
    lines = [item("sales_order", item_code=code, qty=None if qty is None else Decimal(qty)) for code, qty in items]
    return {"name": str(date), "transaction_date": date, "docstatus": docstatus, "items": lines}


def test_steady_demand_goes_on_and_later_orders_dont_count(spark):
    months = [dt.date(2024 + i // 12, i % 12 + 1, 9) for i in range(6, 30)]
    past = [order(date, ("A", 6), ("B", 2), ("N", None), (None, 5)) for date in months]
    later = [order(AS_OF, ("A", 1000), ("new", 1)), order(dt.date(2026, 6, 1), ("draft", 9), docstatus=0)]
    got = {(r.item_code, r.month): r.forecast_qty for r in item_demand_forecast(table(spark, "sales_order", *past, *later), AS_OF).collect()}
    assert got == {(code, dt.date(2026, m, 1)): pytest.approx(qty) for code, qty in (("A", 6), ("B", 2), ("N", 0)) for m in range(7, 13)}
    assert item_demand_forecast(table(spark, "sales_order"), AS_OF).count() == 0


def test_errors_are_smaller_than_those_of_the_last_month_and_of_the_mean(spark):
    orders = SalesTables(spark, os.path.join(data_root(), "sf0.1")).sales_order
    lines = order_lines(orders.where("docstatus = 1"), "transaction_date").where("item_code is not null")
    monthly = lines.groupBy("item_code", F.trunc("transaction_date", "month").alias("month")).agg(F.sum("qty").cast("double").alias("qty")).toPandas()
    demand = monthly.pivot(index="item_code", columns="month", values="qty").fillna(0.0)
    forecast = item_demand_forecast(orders, AS_OF).toPandas().pivot(index="item_code", columns="month", values="forecast_qty")
    actual = demand.loc[forecast.index, forecast.columns]
    before = demand.loc[forecast.index, [m for m in demand.columns if m < AS_OF]]
    error = lambda guess: float(actual.sub(guess, axis=0).abs().to_numpy().mean())
    ours = float((actual - forecast).abs().to_numpy().mean())
    assert len(forecast) * 6 >= 2000 and ours < min(error(before[dt.date(2026, 6, 1)]), error(before.sum(axis=1) / 30))
