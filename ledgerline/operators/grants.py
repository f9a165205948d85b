"""Grant maintenance: snapshot-to-snapshot rewrites of custom grants.

Custom grants live in each document type's row of the registry as a list.
Every maintenance action is a per-row rewrite of that list with
`filter`/`transform`, so it runs without a shuffle; the result is written as
a new snapshot and the snapshot that was read stays untouched. New grant
names are derived from the grant's key with `sha2`, so a rerun produces the
same names and the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerline.operators.roles import user_grants
from ledgerline.sources.schemas import CUSTOM_PERM, GRANT_FLAGS
from ledgerline.sources.tables import custom_grants


def ordinary(registry_row_istable: Column, registry_row_issingle: Column) -> Column:
    """Document types that are neither child tables nor singletons."""
    return ~F.coalesce(registry_row_istable, F.lit(False)) & ~F.coalesce(registry_row_issingle, F.lit(False))


def n_true_flags(grant: Column) -> Column:
    """How many of the fourteen flags of a grant struct are true."""
    return reduce(
        lambda acc, flag: acc + F.when(F.coalesce(grant[flag], F.lit(False)), 1).otherwise(0),
        GRANT_FLAGS,
        F.lit(0),
    )


def _new_grant(doctype: Column, role: Column) -> Column:
    key = F.concat_ws("|", doctype, role, F.lit("0"))
    fields = [
        F.concat(F.lit("GRANT-"), F.substring(F.sha2(key, 256), 1, 16)).alias("name"),
        role.alias("role"),
        F.lit(0).alias("permlevel"),
        F.lit(None).cast("string").alias("perm_type"),
    ] + [F.lit(True).alias(flag) for flag in GRANT_FLAGS]
    return F.struct(*fields).cast(CUSTOM_PERM)


def replace_grants(registry: DataFrame, roles: list[str], mode: str = "full") -> DataFrame:
    """The registry with each role's level-0 grant on ordinary types replaced.

    Old level-0 grants of the given roles on ordinary types are dropped (all
    duplicates of them); in mode 'full' one grant with every flag is added
    per role and ordinary type, in mode 'clear' none. Everything else stays.
    """
    if mode not in ("full", "clear"):
        raise ValueError(f"mode must be 'full' or 'clear', not {mode!r}")
    role_list = F.array(*[F.lit(r) for r in dict.fromkeys(roles)])
    is_ordinary = ordinary(F.col("istable"), F.col("issingle"))
    kept = F.filter(
        F.coalesce(F.col("custom_perms"), F.array().cast(ArrayType(CUSTOM_PERM))),
        lambda g: ~(is_ordinary & F.coalesce(g["permlevel"] == 0, F.lit(False))
                    & F.coalesce(F.array_contains(role_list, g["role"]), F.lit(False))),
    )
    added = F.transform(role_list, lambda r: _new_grant(F.col("name"), r))
    perms = F.when(is_ordinary & F.lit(mode == "full"), F.concat(kept, added)).otherwise(kept)
    return registry.withColumn("custom_perms", perms)


def revoke_role_grants(registry: DataFrame, role: str) -> tuple[DataFrame, DataFrame]:
    """(new registry, deleted counts per permlevel) after deleting every grant of `role`."""
    def hit(g: Column) -> Column:
        return F.coalesce(g["role"] == F.lit(role), F.lit(False))

    new = registry.withColumn("custom_perms", F.filter("custom_perms", lambda g: ~hit(g)))
    deleted = (
        registry.select(F.explode(F.filter("custom_perms", hit)).alias("g"))
        .groupBy(F.col("g.permlevel").alias("permlevel"))
        .agg(F.count(F.lit(1)).alias("n_deleted"))
        .withColumn("role", F.lit(role))
    )
    return new, deleted


def cascade_permission_type(registry: DataFrame, ptype: str | None) -> DataFrame:
    """The registry without permission type `ptype` and its grants.

    Only document types that declare `ptype` lose it and their grants of it;
    grants of that type on other document types stay. An empty or missing
    `ptype` is rejected before anything is read.
    """
    if not ptype:
        raise ValueError("a permission type name is required")
    declared = F.coalesce(F.array_contains("perm_types", F.lit(ptype)), F.lit(False))
    perms = F.filter(
        "custom_perms",
        lambda g: ~(declared & F.coalesce(g["perm_type"] == F.lit(ptype), F.lit(False))),
    )
    return registry.withColumn("custom_perms", perms).withColumn(
        "perm_types", F.array_remove("perm_types", F.lit(ptype))
    )


def grant_rows(registry: DataFrame) -> DataFrame:
    """Flat grants with their flag count: parent, grant_name, role, permlevel, perm_type, n_true_flags."""
    flat = custom_grants(registry)
    return flat.select(
        "parent",
        F.col("name").alias("grant_name"),
        "role",
        "permlevel",
        "perm_type",
        n_true_flags(F.struct(*[F.col(f) for f in GRANT_FLAGS])).alias("n_true_flags"),
    )


def effective_permissions(has_role: DataFrame, registry: DataFrame) -> DataFrame:
    """What every user may do on each document type and level through all their roles.

    A grant's flags become the bits of one number, so the grants of many roles
    merge by a bitwise or and are spelled out once at the end.
    """
    bits = reduce(
        lambda acc, flag: acc.bitwiseOR(F.when(F.col(flag[1]), F.lit(1 << flag[0])).otherwise(0)), enumerate(GRANT_FLAGS), F.lit(0)
    )
    by_role = (
        custom_grants(registry)
        .groupBy(F.col("parent").alias("doctype"), F.coalesce("permlevel", F.lit(0)).alias("permlevel"), "role")
        .agg(F.bit_or(bits).alias("bits"), F.collect_set("perm_type").alias("perm_types"))
    )
    merged = (
        user_grants(has_role).distinct()
        .join(by_role, "role")
        .groupBy("user", "doctype", "permlevel")
        .agg(F.bit_or("bits").alias("bits"), F.flatten(F.collect_list("perm_types")).alias("perm_types"), F.collect_set("role").alias("roles"))
    )
    names = F.array(*[F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.lit(flag)) for i, flag in enumerate(GRANT_FLAGS)])
    return merged.select(
        "user", "doctype", "permlevel",
        F.array_sort(F.filter(names, lambda name: name.isNotNull())).alias("actions"),
        F.array_sort(F.array_distinct("perm_types")).alias("perm_types"),
        F.array_sort("roles").alias("granting_roles"),
    )
