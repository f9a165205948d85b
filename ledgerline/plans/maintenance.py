"""Maintenance jobs: snapshots, raw loads and grant rewrites.

Each job writes its result as a new snapshot folder under the session's
output root (see `ledgerline.sources.snapshot`) and returns the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import grants, handover, references
from ledgerline.policy import SYSTEM_MANAGER, scoped
from ledgerline.sources import raw_load
from ledgerline.sources.snapshot import new_folder, table_snapshot as write_table_snapshot, write_snapshot
from ledgerline.sources.tables import SalesTables, read_table, table_path


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write has_role to a new snapshot folder and return it as read back."""
    _, back = write_table_snapshot(SalesTables(spark, data_dir).has_role, "has_role")
    return back


def raw_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, quarantine bad rows, and count rows per outcome and reason."""
    return raw_load.raw_document_load(spark, data_dir)


def full_grant_roles() -> list[str]:
    """Roles whose level-0 grants a full reset rewrites."""
    return [SYSTEM_MANAGER, *scoped("Sales Master Manager"), *scoped("Sales Manager")]


def replace_grants(
    spark: SparkSession, data_dir: str, roles: list[str] | None = None, mode: str = "full"
) -> DataFrame:
    """Reset level-0 grants of the roles on ordinary types; write and return the new grants."""
    registry = SalesTables(spark, data_dir).doctype_registry
    new = grants.replace_grants(registry, roles or full_grant_roles(), mode)
    back = write_snapshot(new, new_folder(spark, "doctype_registry"))
    return grants.grant_rows(back).select(
        "parent", "role", "permlevel", "perm_type", "n_true_flags", "grant_name"
    )


def revoke_role_grants(spark: SparkSession, data_dir: str, role: str = "Junior Sales - DMS") -> DataFrame:
    """Delete every grant of `role`; write the new registry and the deleted counts."""
    registry = SalesTables(spark, data_dir).doctype_registry
    new, deleted = grants.revoke_role_grants(registry, role)
    folder = new_folder(spark, "doctype_registry")
    back = write_snapshot(new, f"{folder}/registry")
    deleted.write.mode("errorifexists").parquet(f"{folder}/deleted_counts")
    return grants.grant_rows(back).select("parent", "grant_name", "role", "permlevel")


def cascade_permission_type(
    spark: SparkSession, data_dir: str, ptype: str = "can_view_if_account_manager"
) -> DataFrame:
    """Remove a permission type from the types that declare it, with its grants there."""
    registry = SalesTables(spark, data_dir).doctype_registry
    new = grants.cascade_permission_type(registry, ptype)
    folder = new_folder(spark, "doctype_registry")
    back = write_snapshot(new, f"{folder}/registry")
    remaining = grants.grant_rows(back).select("parent", "grant_name", "role", "permlevel", "perm_type")
    return write_snapshot(remaining, f"{folder}/grants")


def revoked_grant_counts(spark: SparkSession, data_dir: str, role: str = "Junior Sales - DMS") -> DataFrame:
    """How many grants a revocation of `role` deletes, per permlevel (read only)."""
    _, deleted = grants.revoke_role_grants(SalesTables(spark, data_dir).doctype_registry, role)
    return deleted.select("role", "permlevel", F.col("n_deleted"))


def leaver_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand documents of staff who left to their nearest active superior; write the three tables anew."""
    t = SalesTables(spark, data_dir)
    docs = {"Customer": t.customer_master, "Quotation": t.quotation, "Sales Order": t.sales_order}
    folder = new_folder(spark, "handover")
    left = write_snapshot(handover.leavers(t.employee), f"{folder}/leavers")
    for table, df in zip(("customer_master", "quotation", "sales_order"), docs.values()):
        handover.with_new_owners(df, left).write.mode("errorifexists").parquet(table_path(folder, table))
    return handover.owned_by_leavers(docs, left)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that one sales table refers to and another lacks."""
    tables = {name: read_table(spark, data_dir, name) for name in references.NAMES | references.REFERENCES}
    return references.broken_links(tables)
