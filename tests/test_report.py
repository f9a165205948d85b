"""The quote-to-order report on a hand-built example, its filters and its order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators import report
from ledgerline.operators.report import ReportFilters
from ledgerline.sources.schemas import QUOTATION, QUOTATION_ITEM, SALES_ORDER


def _quotation(spark, rows):
    full = [
        (name, None, name, "Co", "SAR", day, None, "u", None, "Draft", "Open", 0, "Std", None, None, None, net,
         None, None, None, None, None, None, None, None, None)
        for name, day, net in rows
    ]
    return spark.createDataFrame(full, QUOTATION)


def _lines(spark, rows):
    full = [
        (line, parent, idx, item, None, group, "d", None, "Nos", D(qty), D("1"), D("1"), D("0"), D("0"), None,
         D("1"), D("1"))
        for line, parent, idx, item, group, qty in rows
    ]
    return spark.createDataFrame(full, QUOTATION_ITEM)


def _orders(spark, rows):
    full = [
        (name, None, None, "Co", None, None, "u", None, status, None, "SAR", D("0"), None,
         [(f"{name}-1", 1, item, None, D(qty), None, None, quotation)])
        for name, status, quotation, item, qty in rows
    ]
    return spark.createDataFrame(full, SALES_ORDER)


def _example(spark):
    q = _quotation(spark, [("X", dt.date(2024, 1, 2), D("300")), ("Y", dt.date(2024, 1, 2), D("50")),
                           ("Z", dt.date(2024, 1, 1), D("0"))])
    qi = _lines(spark, [("l1", "X", 1, "A", "G1", "1"), ("l2", "X", 2, "A", "G1", "1"), ("l3", "X", 3, "B", "G2", "1"),
                        ("l4", "Y", 1, "A", "G1", "1"), ("l5", "NOQ", 1, "A", "G1", "1")])
    so = _orders(spark, [("S1", 1, "X", "A", "2"), ("S2", 1, "X", "A", "1"), ("S3", 0, "X", "B", "5"),
                         ("S4", 2, "Y", "A", "7")])
    return q, qi, so


def test_worked_report(spark):
    q, qi, so = _example(spark)
    rows = [(r.quotation_name, r.item_code, r.quotation_net_total, r.ordered_qty)
            for r in report.quotation_follow_up(q, qi, so).collect()]
    assert rows == [
        ("X", "A", D("300.00"), D("3.000")),
        ("X", "A", None, D("3.000")),
        ("X", "B", None, D("0.000")),
        ("Y", "A", D("50.00"), D("0.000")),
        ("Z", None, D("0.00"), D("0.000")),
    ]


def test_line_filter_moves_total_to_first_remaining_row(spark):
    q, qi, so = _example(spark)
    rows = [(r.quotation_name, r.item_code, r.quotation_net_total, r.ordered_qty)
            for r in report.quotation_follow_up(q, qi, so, ReportFilters(item="B")).collect()]
    assert rows == [("X", "B", D("300.00"), D("0.000"))]


def test_empty_filters_are_skipped_and_case_matters(spark):
    q, qi, so = _example(spark)
    everything = report.quotation_follow_up(q, qi, so, ReportFilters(item="", warehouse=None)).count()
    assert everything == 5
    assert report.quotation_follow_up(q, qi, so, ReportFilters(item_group="g1")).count() == 0
    dated = report.quotation_follow_up(q, qi, so, ReportFilters(from_date="2024-01-02", to_date=dt.date(2024, 1, 2)))
    assert {r.quotation_name for r in dated.collect()} == {"X", "Y"}


def test_report_order_on_real_tables(spark, sf001):
    from ledgerline.plans.report import quotation_follow_up

    rows = quotation_follow_up(spark, sf001).select("transaction_date", "quotation_name").collect()
    keys = [(-r.transaction_date.toordinal(), r.quotation_name) for r in rows]
    assert keys == sorted(keys)
