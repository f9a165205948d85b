"""Handing documents of staff who left to someone who can still see them.

Visibility follows a document's owner, so documents of a leaver are invisible to
most colleagues. Each goes to the leaver's heir: the nearest superior who is
active and has a user.

Heirs are found for all employees together by pointer jumping. Everyone who
can't inherit points to their manager; each round replaces a pointer by what it
points to leads to, so distances halve. Those whose chain ends without an heir
drop out, and when a round settles nobody, only cycles are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.joins import join_bounded, materialize

ACTIVE, LEFT = "Active", "Left"


def heirs(employee: DataFrame) -> DataFrame:
    """(name, heir): the user of the nearest employee from `name` upward who is active and has one."""
    inherits = F.coalesce((F.col("status") == ACTIVE) & (F.col("user_id") != ""), F.lit(False))
    chains = materialize(
        employee.select(
            "name", F.when(inherits, F.col("user_id")).alias("heir"), F.when(~inherits, F.col("reports_to")).alias("up")
        )
    )
    unsettled, before = chains.where("up is not null").count(), None
    while unsettled and unsettled != before:
        above = chains.select(F.col("name").alias("up"), F.col("heir").alias("heir_above"), F.col("up").alias("further"))
        chains = materialize(
            chains.join(above, "up", "left").select("name", F.coalesce("heir", "heir_above").alias("heir"), F.col("further").alias("up"))
        )
        unsettled, before = chains.where("up is not null").count(), unsettled
    return chains.select("name", "heir")


def leavers(employee: DataFrame) -> DataFrame:
    """(old_owner, new_owner): users whose every employee record has left, with their heir or NULL."""
    gone = (
        employee.where(F.col("user_id") != "")
        .groupBy(F.col("user_id").alias("old_owner"))
        .agg(F.min("name").alias("name"), F.bool_and(F.col("status").eqNullSafe(LEFT)).alias("left"))
        .where("left")
    )
    return gone.join(heirs(employee), "name").select("old_owner", F.col("heir").alias("new_owner"))


def owned_by_leavers(docs: dict[str, DataFrame], left: DataFrame) -> DataFrame:
    """(doctype, name, old_owner, new_owner) for every document that a leaver owns."""
    rows = None
    for doctype, df in docs.items():
        found = join_bounded(df.select("name", F.col("owner").alias("old_owner")), left, "old_owner").select(
            F.lit(doctype).alias("doctype"), "name", "old_owner", "new_owner"
        )
        rows = found if rows is None else rows.unionByName(found)
    return rows


def with_new_owners(df: DataFrame, left: DataFrame) -> DataFrame:
    """A document table in which heirs own what leavers did; documents without an heir keep their owner."""
    moved = left.where("new_owner is not null").select(F.col("old_owner").alias("owner"), "new_owner")
    return join_bounded(df, moved, "owner", "left").select(
        *[F.coalesce("new_owner", "owner").alias("owner") if c == "owner" else F.col(c) for c in df.columns]
    )
