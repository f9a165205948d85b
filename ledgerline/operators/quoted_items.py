"""What past quotations say about an item: its last price for a customer, and what it is quoted with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def submitted_lines(quotation: DataFrame, quotation_item: DataFrame, *fields: str) -> DataFrame:
    """Lines with an item code on submitted quotations; stored copies of a line count once.

    Copies share their quotation, so they are found where the join has put it.
    """
    headers = quotation.where("docstatus = 1").select(F.col("name").alias("parent"), "party_name", "currency", "transaction_date")
    lines = quotation_item.where("item_code is not null").select("name", "parent", "item_code", *fields)
    return lines.join(headers, "parent").dropDuplicates(["parent", "name"])


def last_quoted_price(quotation: DataFrame, quotation_item: DataFrame) -> DataFrame:
    """Every quoted line next to the customer's previous one for the same item, unit and currency.

    The previous line is from the latest earlier day; on that day the greatest
    quotation name counts, then the greatest line number and line name. It is a
    running maximum over the customer's lines for one item, so no pairs of lines
    are formed. Without a previous line its columns are NULL, and so is the
    change from a price of 0.
    """
    lines = submitted_lines(quotation, quotation_item, "idx", "uom", "net_rate").withColumn("_day", F.unix_date("transaction_date"))
    earlier = (
        Window.partitionBy("party_name", "item_code", "uom", "currency").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    )
    line = F.struct("transaction_date", "parent", "idx", "name", "net_rate")
    previous = lines.withColumn("_last", F.when(F.col("_day").isNotNull(), F.max(line).over(earlier)))
    rate = F.col("_last.net_rate")
    change = (100 * (F.col("net_rate") - rate)).cast("double") / F.when(rate != 0, rate.cast("double"))
    return previous.select(
        F.col("name").alias("line_name"),
        F.col("parent").alias("quotation_name"),
        "item_code",
        "net_rate",
        F.col("_last.parent").alias("previous_quotation"),
        F.col("_last.transaction_date").alias("previous_date"),
        rate.alias("previous_net_rate"),
        change.alias("change_pct"),
    )


def item_companions(quotation: DataFrame, quotation_item: DataFrame, item_master: DataFrame, least: int = 3, k: int = 5) -> DataFrame:
    """For each item the `k` items most often quoted with it, by the share of quotations holding either.

    Items on fewer than `least` quotations can't have companions and leave
    before pairs are formed. Pairs come from one quotation's items at a time and
    are added up before they move, so what moves is bounded by the pairs of
    items, not by quotations. Disabled items are no companions but have some.
    """
    submitted = quotation.where("docstatus = 1").select(F.col("name").alias("parent"))
    held = quotation_item.where("item_code is not null").select("parent", "item_code").join(submitted, "parent", "left_semi").distinct()
    counts = held.groupBy("item_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    items = F.array_sort(F.collect_list("item_code"))
    pairs = (
        held.join(counts.select("item_code"), "item_code", "left_semi")
        .groupBy("parent")
        .agg(items.alias("items"))
        .select("items", F.posexplode("items").alias("at", "a"))
        .select("a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n_together"))
        .where(F.col("n_together") >= least)
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "n_together")
    disabled = item_master.where("disabled").select(F.col("name").alias("companion"))
    scored = (
        both.select(F.col("pair.a").alias("item_code"), F.col("pair.b").alias("companion"), "n_together")
        .join(disabled, "companion", "left_anti")
        .join(counts, "item_code")
        .join(counts.select(F.col("item_code").alias("companion"), F.col("n").alias("m")), "companion")
        .withColumn("similarity", F.col("n_together") / (F.col("n") + F.col("m") - F.col("n_together")))
    )
    best = Window.partitionBy("item_code").orderBy(F.desc("similarity"), "companion")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_code", "rank", "companion", "n_together", "similarity")
