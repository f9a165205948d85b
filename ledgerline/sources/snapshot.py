"""Snapshots: persisting a table as a new folder and reading it back.

Parquet has no row-level updates, so every change to a table is written as a
whole new snapshot folder; the folder that was read is never overwritten.
Folders go under the output root of the session: the `ledgerline.output.dir`
setting if present, else the cluster's checkpoint folder (a shared, reliable
location). Only a local session with neither gets a fresh temporary folder;
on a cluster that is an error, since a machine-local folder would not be
shared.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.joins import checkpoint_dir

OUTPUT_DIR_SETTING = "ledgerline.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    local = tempfile.mkdtemp(prefix="ledgerline-out-")
    spark.conf.set(OUTPUT_DIR_SETTING, local)
    return local


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder path under the output root that no earlier run has used."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a folder that must not exist yet, and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_snapshot(df: DataFrame, kind: str) -> tuple[str, DataFrame]:
    """Persist `df` as a new snapshot folder of `kind`; returns (folder, rows read back)."""
    path = new_folder(df.sparkSession, kind)
    return path, write_snapshot(df, path)
