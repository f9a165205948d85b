"""Printed-document fields: spelled amounts, tax rate and line texts."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.text import money_in_words

SMALL = ["Zero", "One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten", "Eleven",
         "Twelve", "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen", "Eighteen", "Nineteen"]
TENS = ["", "", "Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety"]
BIG = [(10**12, "Trillion"), (10**9, "Billion"), (10**6, "Million"), (1000, "Thousand"), (100, "Hundred")]


def spell(n: int) -> str:
    """Plain recursive speller used as the expected value."""
    if n < 20:
        return SMALL[n]
    if n < 100:
        return TENS[n // 10] + ("" if n % 10 == 0 else " " + SMALL[n % 10])
    for size, word in BIG:
        if n >= size:
            head, rest = divmod(n, size)
            return f"{spell(head)} {word}" + ("" if rest == 0 else " " + spell(rest))
    raise AssertionError(n)


def expected(amount: Decimal, currency: str) -> str:
    whole, cents = divmod(abs(amount) * 100, 100)
    words = spell(int(whole))
    if amount < 0:
        words = "Minus " + words
    return f"{currency} {words} and {int(cents):02d}/100"


def test_money_in_words_matches_recursive_speller(spark):
    rng = random.Random(7)
    amounts = [Decimal("1234.50"), Decimal("0"), Decimal("-5"), Decimal("1000000"), Decimal("0.07"),
               Decimal("100000"), Decimal("19.99"), Decimal("999999999999.99"), Decimal("1000000000000")]
    amounts += [Decimal(rng.randrange(-10**8, 10**13)) / 100 for _ in range(300)]
    rows = [(str(a), "SAR") for a in amounts] + [(None, "SAR")]
    df = spark.createDataFrame(rows, "amount string, currency string").select(
        "amount", money_in_words(F.col("amount").cast("decimal(18,2)"), F.col("currency")).alias("words")
    )
    for row in df.collect():
        if row.amount is None:
            assert row.words is None
        else:
            assert row.words == expected(Decimal(row.amount), "SAR"), row.amount


def test_stated_examples(spark):
    df = spark.createDataFrame([("1234.50",), ("0",), ("-5",), ("1000000",)], "a string")
    got = [r.w for r in df.select(money_in_words(F.col("a").cast("decimal(18,2)"), F.lit("SAR")).alias("w")).collect()]
    assert got == [
        "SAR One Thousand Two Hundred Thirty Four and 50/100",
        "SAR Zero and 00/100",
        "SAR Minus Five and 00/100",
        "SAR One Million and 00/100",
    ]
