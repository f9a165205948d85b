"""Scalar column expressions for printed documents.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words for 0-19 and for the tens, used to spell amounts.
ONES = (
    "", "One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten",
    "Eleven", "Twelve", "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen", "Eighteen",
    "Nineteen",
)
TENS = ("", "", "Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety")
# Names of successive groups of three digits, lowest first.
SCALES = ("", "Thousand", "Million", "Billion", "Trillion", "Quadrillion")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    return F.nullif(col, F.lit(""))


def dash(col: Column, placeholder: str = "-") -> Column:
    """The value, or a placeholder when it is NULL or empty."""
    return F.coalesce(blank_to_null(col), F.lit(placeholder))


def two_places(col: Column) -> Column:
    """A number as text with exactly two decimals, rounded half-up, no grouping."""
    return F.round(col.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")


def is_nonzero(col: Column) -> Column:
    """True for a non-NULL, non-zero number (a 'truthy' amount)."""
    return F.coalesce(col != 0, F.lit(False))


def html_escape(col: Column) -> Column:
    """Escape text for inclusion in HTML markup."""
    out = F.replace(col.cast("string"), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def _spell_under_thousand(n: int) -> str:
    """Words for 0 <= n < 1000 by the usual English rule; '' for 0."""
    hundreds, rest = divmod(n, 100)
    parts = []
    if hundreds:
        parts.append(f"{ONES[hundreds]} Hundred")
    if 0 < rest < 20:
        parts.append(ONES[rest])
    elif rest >= 20:
        tens, ones = divmod(rest, 10)
        parts.append(TENS[tens] + (f" {ONES[ones]}" if ones else ""))
    return " ".join(parts)


# Words for every three-digit group value, built from the rule above.
GROUP_WORDS = tuple(_spell_under_thousand(n) for n in range(1000))


def number_words(whole: Column) -> Column:
    """Title-case English words for a non-negative whole number, 'Zero' for 0.

    Each group of three digits is looked up in a constant 1000-entry array,
    so the expression stays shallow enough for generated code.
    """
    table = F.lit(list(GROUP_WORDS))
    groups = []
    for level in reversed(range(len(SCALES))):
        # decimal(20,0) operands keep the quotient's scale at 18 digits, so
        # dividing by a power of ten is exact and floor never rounds up.
        divisor = F.lit(10 ** (3 * level)).cast("decimal(20,0)")
        n = (F.floor(whole.cast("decimal(20,0)") / divisor) % 1000).cast("int")
        words = F.element_at(table, n + 1)
        if SCALES[level]:
            words = F.concat(words, F.lit(" " + SCALES[level]))
        groups.append(F.when(n > 0, words))
    return F.when(whole == 0, F.lit("Zero")).otherwise(F.concat_ws(" ", *groups))


def money_in_words(amount: Column, currency: Column) -> Column:
    """'<currency> <whole units in words> and <cents>/100'; negatives start with 'Minus'.

    1234.50 SAR gives 'SAR One Thousand Two Hundred Thirty Four and 50/100'.
    NULL amounts give NULL.
    """
    magnitude = F.abs(amount.cast("decimal(38,2)"))
    whole = F.floor(magnitude).cast("decimal(38,0)")
    cents = ((magnitude * 100) % 100).cast("int")
    words = number_words(whole)
    signed = F.when(amount < 0, F.concat(F.lit("Minus "), words)).otherwise(words)
    text = F.concat(
        F.coalesce(currency, F.lit("")), F.lit(" "), signed, F.lit(" and "),
        F.lpad(cents.cast("string"), 2, "0"), F.lit("/100"),
    )
    return F.when(amount.isNotNull(), text)
