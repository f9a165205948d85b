"""Per-user role classification: flags, discount tiers, approval limits.

Roles are granted in `has_role` rows; only rows whose parenttype is exactly
'User' grant a user anything. Each function groups those rows by user once
(a handful of rows per user, partially aggregated before the shuffle) and
derives one row per user, so downstream rules join a small per-user table
instead of re-reading grants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.literals import literal_rows
from ledgerline.policy import (
    ADMINISTRATOR,
    CEO,
    DEFAULT_POLICY,
    NETWORK_COORDINATOR_ROLE,
    NETWORK_FIELD_ROLES,
    NETWORK_MANAGER_ROLES,
    NETWORK_PRODUCT_ROLE,
    NETWORK_ROLES,
    PLAIN_JUNIOR,
    PLAIN_SENIOR,
    PLAIN_TOP_ROLES,
    Policy,
)


def user_grants(has_role: DataFrame) -> DataFrame:
    """(user, role) rows granted to users; other parent types are ignored."""
    return has_role.where(F.col("parenttype") == "User").select(
        F.col("parent").alias("user"), "role"
    )


def _holds(roles: tuple[str, ...] | list[str]) -> Column:
    """Aggregate: does any of the user's grants name one of `roles`?"""
    return F.coalesce(F.bool_or(F.col("role").isin(list(roles))), F.lit(False))


def user_role_flags(has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per user with the role-set flags the rules test.

    restricted: a company junior or senior role. plain_junior, plain_senior,
    plain_top: the roles without a company suffix. network: any network
    department role. discount_top: the top discount tier. Also the user's
    distinct roles, sorted. Flags are never NULL.
    """
    return user_grants(has_role).groupBy("user").agg(
        _holds(policy.restricted_roles).alias("restricted"),
        _holds((PLAIN_JUNIOR,)).alias("plain_junior"),
        _holds((PLAIN_SENIOR,)).alias("plain_senior"),
        _holds(PLAIN_TOP_ROLES).alias("plain_top"),
        _holds(NETWORK_ROLES).alias("network"),
        _holds(policy.discount_top_roles).alias("discount_top"),
        F.array_sort(F.collect_set("role")).alias("roles"),
    )


def network_roles(has_role: DataFrame) -> DataFrame:
    """Per user: which network-department branches and admin roles apply.

    Feeds the visibility and access rules, which pick a branch by role.
    """
    return user_grants(has_role).groupBy("user").agg(
        _holds(NETWORK_ROLES).alias("network"),
        _holds((CEO,)).alias("ceo"),
        _holds((ADMINISTRATOR,)).alias("admin_role"),
        _holds(NETWORK_MANAGER_ROLES).alias("net_manager"),
        _holds((NETWORK_PRODUCT_ROLE,)).alias("net_product"),
        _holds((NETWORK_COORDINATOR_ROLE,)).alias("net_coordinator"),
        _holds(NETWORK_FIELD_ROLES).alias("net_field"),
    )


def discount_entitlements(has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per user with a discount tier: cap and rights, first tier matched.

    Users matching no tier's roles get the default tier.
    """
    held = user_grants(has_role).groupBy("user").agg(
        *[_holds(t.roles).alias(f"_in_{t.tier}") for t in policy.tiers]
    )
    return held.select("user", *tier_columns(policy, lambda t: F.col(f"_in_{t.tier}")))


def tier_columns(policy: Policy, matches) -> list[Column]:
    """Tier, max_pct and rights columns from per-tier match conditions.

    `matches(tier)` gives a boolean column; the first true tier wins and a
    row with none (or NULL) gets the default tier.
    """

    def pick(attr: str, cast: str | None = None) -> Column:
        default = F.lit(getattr(policy.default_tier, attr))
        expr = reduce(
            lambda acc, t: acc.when(F.coalesce(matches(t), F.lit(False)), F.lit(getattr(t, attr))),
            policy.tiers[1:],
            F.when(F.coalesce(matches(policy.tiers[0]), F.lit(False)), F.lit(getattr(policy.tiers[0], attr))),
        ).otherwise(default)
        return expr.cast(cast) if cast else expr

    return [
        pick("tier").alias("tier"),
        pick("max_pct", "decimal(9,2)").alias("max_pct"),
        pick("can_percent").alias("can_percent"),
        pick("can_fixed").alias("can_fixed"),
        pick("can_change_price_list").alias("can_change_price_list"),
    ]


def approval_limits(has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per user, the grand total above which a draft needs approval (NULL: none).

    First match over the plain roles: a top role means no limit, then the
    junior limit, then the senior limit; users with none of them have no
    limit and are left out.
    """
    held = user_grants(has_role).groupBy("user").agg(
        *[_holds(roles).alias(f"_lim{i}") for i, (roles, _) in enumerate(policy.approval_limits)]
    )
    expr = None
    for i, (_, limit) in enumerate(policy.approval_limits):
        value = F.lit(limit).cast("decimal(18,2)") if limit is not None else F.lit(None).cast("decimal(18,2)")
        cond = F.col(f"_lim{i}")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return held.select("user", expr.alias("approval_limit"))


def role_name_anomalies(has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grants whose role differs from a known role only by case or outer spaces.

    Exact-match rules silently ignore such grants. The known roles are a
    fixed list from the policy, joined by broadcast on the normalised name.
    """
    known = literal_rows(
        has_role.sparkSession, [(r, r.strip().lower()) for r in policy.known_roles], "canonical string, norm string"
    )
    return (
        has_role.select("parent", "role")
        .where(~F.col("role").isin(list(policy.known_roles)))
        .withColumn("norm", F.lower(F.trim(F.col("role"))))
        .join(F.broadcast(known), "norm")
        .select("parent", "role", "canonical")
        .distinct()
    )
