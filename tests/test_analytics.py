"""Approximate aggregates against exact values, and the conversion model."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import conversion_model
from ledgerline.plans import analytics
from ledgerline.sources.tables import SalesTables
from tests.compare import duck
from tests.conftest import data_root


def test_approx_customers_within_stated_error(spark, sf001):
    got = {(r.item_code, r.month): r.n_customers for r in analytics.approx_customers_per_item(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """SELECT qi.item_code, date_trunc('month', q.transaction_date)::DATE, count(DISTINCT q.party_name)
           FROM quotation_item qi JOIN quotation q ON q.name = qi.parent
           WHERE qi.item_code IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for item, month, n in exact:
        est = got[(item, month)]
        if n >= 100:
            assert abs(est - n) <= 0.05 * n
        else:
            assert abs(est - n) <= 2


def test_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.company: r for r in analytics.quotation_value_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT company, base_grand_total::DOUBLE FROM quotation WHERE docstatus = 1 AND base_grand_total IS NOT NULL"
    ).fetchall()
    by_company: dict[str, list[float]] = {}
    for company, value in rows:
        by_company.setdefault(company, []).append(value)
    assert set(got) == set(by_company)
    for company, values in by_company.items():
        values.sort()
        n = len(values)
        assert got[company].n == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            est = got[company][name]
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (company, name)


def _made_up_quotes(spark, n: int, seed: int):
    """Made-up quotations whose conversion depends on the discount, for the model test."""
    rng = random.Random(seed)
    quotes, lines, orders = [], [], []
    for i in range(n):
        pct = rng.choice([0, 2, 4, 6, 8, 10, 12, 14])
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(360))
        name = f"Q{i:05d}"
        quotes.append((name, f"C{i % 40}", "Co", "SAR", day, day + dt.timedelta(days=30), "Standard", "Approved",
                       1, Decimal(pct), Decimal("0"), Decimal("1000"), Decimal("150"), Decimal("1150")))
        lines.append((name, f"L{i}", 1, "ITEM", "Cabling", Decimal("1.000"), Decimal("0")))
        if rng.random() < (0.85 if pct >= 8 else 0.15):
            orders.append((f"SO{i}", 1, [(f"SOI{i}", 1, "ITEM", "Cabling", Decimal("1.000"), None, None, name)]))
    q = spark.createDataFrame(
        quotes,
        "name string, party_name string, company string, currency string, transaction_date date, valid_till date, "
        "selling_price_list string, workflow_state string, docstatus int, additional_discount_percentage decimal(9,2), "
        "discount_amount decimal(18,2), net_total decimal(18,2), total_taxes_and_charges decimal(18,2), "
        "base_grand_total decimal(18,2)",
    )
    qi = spark.createDataFrame(
        lines, "parent string, name string, idx int, item_code string, item_group string, qty decimal(18,3), "
        "discount_percentage decimal(9,2)",
    )
    so = spark.createDataFrame(
        orders,
        "name string, docstatus int, items array<struct<name:string, idx:int, item_code:string, item_group:string, "
        "qty:decimal(18,3), rate:decimal(18,2), amount:decimal(18,2), prevdoc_docname:string>>",
    )
    cm = spark.createDataFrame([(f"C{i}", "Commercial", "Riyadh") for i in range(40)],
                               "name string, customer_group string, territory string")
    return q, qi, so, cm


def _auc(pairs: list[tuple[float, float]]) -> float:
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_model_learns_a_planted_signal_on_held_out_rows(spark):
    q, qi, so, cm = _made_up_quotes(spark, 800, seed=3)
    scored = conversion_model.quotation_conversion_model(q, qi, so, cm, cutoff=dt.date(2026, 9, 1))
    labels = conversion_model.conversion_labels(q, so)
    pairs = [(r.p_ordered, r.label) for r in scored.join(labels, "name").collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert _auc(pairs) > 0.75


def test_model_scores_every_late_submitted_quotation(spark, sf001):
    scored = analytics.quotation_conversion_model(spark, sf001)
    expected = duck(sf001).execute(
        "SELECT count(*) FROM quotation WHERE docstatus = 1 AND transaction_date >= DATE '2026-07-01'"
    ).fetchone()[0]
    assert scored.count() == expected == scored.select("name").distinct().count()
    assert scored.where((F.col("p_ordered") < 0) | (F.col("p_ordered") > 1) | F.col("p_ordered").isNull()).count() == 0


def test_conversion_model_beats_the_share_of_converted_quotations(spark):
    """On real held-out rows, the mean log loss is below that of one probability for all."""
    data_dir = os.path.join(data_root(), "sf0.1")
    t = SalesTables(spark, data_dir)
    labels = conversion_model.conversion_labels(t.quotation, t.sales_order).join(t.quotation.select("name", "transaction_date"), "name")
    share = labels.where("transaction_date < '2026-07-01'").agg(F.avg("label")).first()[0]
    scored = analytics.quotation_conversion_model(spark, data_dir).join(labels, "name")

    def loss(p):
        return -F.avg(F.log(F.when(F.col("label") == 1, p).otherwise(1 - p)))

    model, constant = scored.agg(loss(F.col("p_ordered")), loss(F.lit(share))).first()
    assert model < constant - 0.003
