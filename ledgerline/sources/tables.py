"""Reading the sales tables and flattening their nested line lists.

`SalesTables` is the single entry point for scans: every table is read with
its declared schema from ``<base_dir>/<name>.parquet``, so Parquet column
pruning and filter pushdown apply to whatever the operators select later.
Nested line lists (order items, invoice items, sales team entries, address
links, custom grants) are flattened with ``explode``, a narrow operation that
needs no shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class SalesTables:
    """Lazily scanned sales tables under one folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def scan_documents(df: DataFrame, fields: list[str], **equals) -> DataFrame:
    """Scan a document table with exact-equality filters and a field list.

    A value given as a list or tuple becomes an ``IN`` filter. NULL never
    matches. The filters and the field list reach the Parquet scan.
    """
    cond: Column = F.lit(True)
    for column, value in equals.items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(column).isin(list(value))
        else:
            cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond).select(*fields)


def order_lines(sales_order: DataFrame, *header_cols: str) -> DataFrame:
    """One row per sales order item, with the order name as ``parent``."""
    return sales_order.select(
        F.col("name").alias("parent"), *header_cols, F.explode("items").alias("it")
    ).select("parent", *header_cols, "it.*")


def invoice_lines(sales_invoice: DataFrame, *header_cols: str) -> DataFrame:
    """One row per sales invoice item, with the invoice name as ``parent``."""
    return sales_invoice.select(
        F.col("name").alias("parent"), *header_cols, F.explode("items").alias("it")
    ).select("parent", *header_cols, "it.*")


def sales_team_entries(customer_master: DataFrame) -> DataFrame:
    """(customer, sales_person) rows from each customer's sales team list."""
    return customer_master.select(
        F.col("name").alias("customer"), F.explode("sales_team").alias("st")
    ).select("customer", F.col("st.sales_person").alias("sales_person"))


def address_links(address: DataFrame) -> DataFrame:
    """(parent address, link_doctype, link_name) rows from each address's links."""
    return address.select(
        F.col("name").alias("parent"), F.explode("links").alias("ln")
    ).select("parent", "ln.link_doctype", "ln.link_name")


def custom_grants(doctype_registry: DataFrame) -> DataFrame:
    """Flat grant table: one row per custom grant, ``parent`` is the document type."""
    return doctype_registry.select(
        F.col("name").alias("parent"), F.explode("custom_perms").alias("g")
    ).select("parent", "g.*")
