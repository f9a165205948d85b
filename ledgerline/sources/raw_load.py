"""Loading raw sales tables with declared schemas and quarantining bad rows.

Each table is read with its declared schema and every input row is
classified by the first rule it breaks:

* ``null_key``: its key (name; event_id for saves; parent for lines) is NULL;
* ``duplicate``: it is the second or later copy of an exactly equal row;
* ``orphan_line``: a quotation line whose parent names no quotation;
* ``bad_docstatus``: a docstatus other than 0, 1 or 2.

Whole rows are neither shuffled nor cached. Copies are found by row hash: only
hashes move, and only rows whose hash occurs twice are compared in full. Lines
without a quotation are found by comparing names alone. What both give is small
and is joined back to the rows as they are read and written. Accepted rows go
once each to a clean table; quarantined rows go to a quarantine folder with
their reason and, for duplicates, the number of extra copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.joins import bounded_side
from ledgerline.sources.snapshot import new_folder, write_snapshot
from ledgerline.sources.tables import read_table

# Key column of each loadable table.
RAW_KEYS = {
    "quotation": "name",
    "quotation_item": "parent",
    "sales_order": "name",
    "sales_invoice": "name",
    "doc_save": "event_id",
}


def split_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(single, copied): rows whose hash is unique, and distinct other rows with their number of `_copies`."""
    row_hash = F.xxhash64(*df.columns)
    shared = bounded_side(df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    hashed = df.withColumn("_hash", row_hash)
    single = hashed.join(shared, "_hash", "left_anti").select(*df.columns)
    copied = hashed.join(shared, "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return single, copied


def with_reason(table: str, df: DataFrame, quotation_names: DataFrame) -> DataFrame:
    """Add `reason`: the first rule that a row breaks apart from being a copy, or 'ok'."""
    broken: list[tuple[Column, str]] = [(F.col(RAW_KEYS[table]).isNull(), "null_key")]
    columns = df.columns
    if table == "quotation_item":
        known = quotation_names.select(F.col("name").alias("parent"))
        orphans = df.select("parent").distinct().join(known, "parent", "left_anti").where("parent is not null")
        df = df.join(bounded_side(orphans.withColumn("_orphan", F.lit(True))), "parent", "left")
        broken.append((F.col("_orphan"), "orphan_line"))
    if "docstatus" in columns:
        broken.append((~F.coalesce(F.col("docstatus").isin(0, 1, 2), F.lit(False)), "bad_docstatus"))
    reason = F.coalesce(*[F.when(rule, name) for rule, name in broken], F.lit("ok"))
    return df.select(*columns, reason.alias("reason"))


def load_table(run: str, table: str, df: DataFrame, quotation_names: DataFrame) -> DataFrame:
    """Write a table's clean and quarantined rows under `run`; (table_name, outcome, reason, n_rows)."""
    single, copied = split_copies(df)
    copied = write_snapshot(copied, f"{run}/copied/{table}")
    rows = with_reason(table, single.unionByName(copied.drop("_copies")), quotation_names)
    clean = write_snapshot(rows.where("reason = 'ok'").select(*df.columns), f"{run}/clean/{table}")
    extra = copied.where("_copies > 1").select(
        *df.columns,
        F.when(F.col(RAW_KEYS[table]).isNull(), "null_key").otherwise("duplicate").alias("reason"),
        (F.col("_copies") - 1).alias("copies"),
    )
    rejected = rows.where("reason != 'ok'").select(*df.columns, "reason", F.lit(1).cast("long").alias("copies"))
    quarantine = write_snapshot(rejected.unionByName(extra), f"{run}/quarantine/{table}")
    counts = clean.select(F.lit("accepted").alias("outcome"), F.lit("ok").alias("reason"), F.lit(1).cast("long").alias("copies")).unionByName(
        quarantine.select(F.lit("quarantined").alias("outcome"), "reason", "copies")
    )
    return counts.groupBy("outcome", "reason").agg(F.sum("copies").alias("n_rows")).select(F.lit(table).alias("table_name"), "outcome", "reason", "n_rows")


def raw_document_load(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = tuple(RAW_KEYS)
) -> DataFrame:
    """Load, classify and write each table; return the per-reason row counts.

    Under a new run folder, accepted rows go to ``clean/<table>`` with the
    table's own columns, and quarantined rows to ``quarantine/<table>`` with
    their reason and, for duplicates, the number of extra copies.
    """
    run = new_folder(spark, "raw_load")
    names = read_table(spark, data_dir, "quotation").select("name")
    return reduce(DataFrame.unionByName, [load_table(run, table, read_table(spark, data_dir, table), names) for table in tables])
