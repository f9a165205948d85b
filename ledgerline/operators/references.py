"""References between the sales tables that name nothing.

Each table is scanned once. Its rows give the names that others may refer to
and the references they make themselves, both as (target, value) pairs; a pair
that some reference makes and no row names is a broken link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per table: the columns that name a target, and the columns that refer to one.
# A dot leads into a list of the table.
NAMES = {
    "quotation": {"name": "quotation"},
    "customer_master": {"name": "customer"},
    "employee": {"name": "employee", "sales_person": "sales person"},
    "item_master": {"name": "item"},
    "address": {"name": "address"},
    "company": {"name": "company"},
}
REFERENCES = {
    "quotation": {"party_name": "customer", "account_manager": "employee", "company": "company"},
    "quotation_item": {"parent": "quotation", "item_code": "item"},
    "sales_order": {
        "customer": "customer", "account_manager": "employee", "company": "company",
        "items.prevdoc_docname": "quotation", "items.item_code": "item",
    },
    "sales_invoice": {
        "customer": "customer", "customer_address": "address", "shipping_address_name": "address",
        "company_address": "address", "company": "company", "items.item_code": "item",
    },
    "customer_master": {"sales_team.sales_person": "sales person"},
    "employee": {"reports_to": "employee", "company": "company"},
}


def _pairs(column: str, target: str, link: str | None) -> Column:
    """A row's values of a column, or of a field of a list, as a list of (target, value, link)."""
    outer, _, field = column.partition(".")
    values = F.transform(outer, lambda entry: entry[field]) if field else F.array(outer)
    pairs = F.transform(values, lambda v: F.struct(F.lit(target).alias("target"), v.alias("value"), F.lit(link).cast("string").alias("link")))
    return F.coalesce(pairs, F.array())


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """(link, missing_value, n_uses): every value that a reference uses and its target lacks.

    NULL and empty text refer to nothing. Copies of a quotation line, which
    have the same name, count once.
    """
    parts = []
    for table, df in tables.items():
        if table == "quotation_item":
            df = df.select("name", *REFERENCES[table]).dropDuplicates(["name"])
        lists = [_pairs(column, target, None) for column, target in NAMES.get(table, {}).items()]
        lists += [_pairs(column, target, f"{table}.{column}") for column, target in REFERENCES.get(table, {}).items()]
        parts.append(df.select(F.explode(F.concat(*lists)).alias("pair")).select("pair.*"))
    uses = reduce(DataFrame.unionByName, parts).where("value != ''").groupBy("target", "value", "link").agg(F.count(F.lit(1)).alias("n_uses"))
    return (
        uses.groupBy("target", "value")
        .agg(F.bool_or(F.col("link").isNull()).alias("named"), F.collect_list(F.struct("link", "n_uses")).alias("uses"))
        .where("not named")
        .select(F.explode("uses").alias("use"), "value")
        .select("use.link", F.col("value").alias("missing_value"), "use.n_uses")
    )
