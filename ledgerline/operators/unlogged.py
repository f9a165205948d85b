"""Documents whose stored values aren't those of their last recorded save."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields that saves record for each document type, besides its lines.
COMPARED = {
    "Quotation": (
        "additional_discount_percentage", "base_grand_total", "discount_amount", "docstatus", "net_total",
        "selling_price_list", "workflow_state",
    ),
    "Sales Order": ("docstatus",),
}
LINE = ("idx", "item_code", "item_group", "qty", "rate")


def in_order(items: str) -> Column:
    """A document's lines, sorted, with the fields that saves record; none for NULL."""
    lines = F.transform(items, lambda line: F.struct(*[line[field].alias(field) for field in LINE]))
    return F.coalesce(F.sort_array(lines), F.array())


def stored_quotations(quotation: DataFrame, quotation_item: DataFrame) -> DataFrame:
    """Quotations with their lines; stored copies of a line count once."""
    lines = quotation_item.select("parent", "name", *LINE).dropDuplicates(["parent", "name"])
    nested = lines.groupBy(F.col("parent").alias("name")).agg(F.collect_list(F.struct(*LINE)).alias("items"))
    return quotation.select("name", *COMPARED["Quotation"]).join(nested, "name", "left")


def differing(saves: DataFrame, stored: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Last saves without a stored document, or with one that differs, and the names of the differing fields."""
    stored = stored.select(F.col("name").alias("docname"), F.struct(*fields, in_order("items").alias("items")).alias("stored"))
    differs = [
        F.when(~(in_order("last.items") if field == "items" else F.col(f"last.{field}")).eqNullSafe(F.col(f"stored.{field}")), F.lit(field))
        for field in sorted((*fields, "items"))
    ]
    missing = F.col("stored").isNull()
    changed = F.when(missing, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return (
        saves.join(stored, "docname", "left")
        .select(
            "doctype", "docname", missing.alias("missing"), changed.alias("changed"),
            F.col("last.event_id").alias("last_event_id"), F.col("last.saved_at").alias("last_saved_at"),
        )
        .where("missing or size(changed) > 0")
    )


def unlogged_changes(doc_save: DataFrame, quotation: DataFrame, quotation_item: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Saved quotations and orders that are gone or were changed without a save.

    A document's last save has the latest saved_at, then the greatest event_id,
    so redelivery and order of arrival change nothing. Lines count as the same
    in any order. Documents that were never saved give no row.
    """
    event = F.struct("event_id", "saved_at", *COMPARED["Quotation"], "items")

    def last_saves(doctype: str) -> DataFrame:
        saves = doc_save.where(F.col("doctype") == doctype)
        return saves.groupBy("doctype", "docname").agg(F.max_by(event, F.struct("saved_at", "event_id")).alias("last"))

    quotations = differing(last_saves("Quotation"), stored_quotations(quotation, quotation_item), COMPARED["Quotation"])
    return quotations.union(differing(last_saves("Sales Order"), sales_order, COMPARED["Sales Order"]))
