"""Grant rewrites: full reset, clearing, revocation and permission-type removal."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import grants
from ledgerline.plans import maintenance
from ledgerline.plans.sql import reference_sql
from ledgerline.sources.tables import SalesTables
from tests.compare import assert_same_multiset, duck, rows_of, sql_rows


def test_replace_grants_rows_match_reference(spark, sf001):
    got = maintenance.replace_grants(spark, sf001).drop("grant_name")
    want = sql_rows(duck(sf001), reference_sql("replace_grants_rows"))
    assert_same_multiset(rows_of(got), want)


def test_replace_grants_is_idempotent_and_names_new_grants_uniquely(spark, sf001):
    registry = SalesTables(spark, sf001).doctype_registry
    roles = maintenance.full_grant_roles()
    once = grants.replace_grants(registry, roles)
    twice = grants.replace_grants(once, roles)
    assert_same_multiset(rows_of(grants.grant_rows(once)), rows_of(grants.grant_rows(twice)))
    new = grants.grant_rows(once).where(F.col("grant_name").startswith("GRANT-"))
    assert new.count() == new.select("grant_name").distinct().count() > 0
    assert new.where(F.col("n_true_flags") != 14).count() == 0


def test_clear_mode_adds_nothing(spark, sf001):
    registry = SalesTables(spark, sf001).doctype_registry
    roles = maintenance.full_grant_roles()
    cleared = grants.grant_rows(grants.replace_grants(registry, roles, mode="clear"))
    assert cleared.where(F.col("grant_name").startswith("GRANT-")).count() == 0
    hit = cleared.where((F.col("permlevel") == 0) & F.col("role").isin(roles))
    ordinary = registry.where(~F.col("istable") & ~F.col("issingle")).select(F.col("name").alias("parent"))
    assert hit.join(ordinary, "parent").count() == 0


def test_revoke_counts_and_second_run_deletes_nothing(spark, sf001):
    registry = SalesTables(spark, sf001).doctype_registry
    role = "Junior Sales - DMS"
    before = grants.grant_rows(registry)
    new, deleted = grants.revoke_role_grants(registry, role)
    n_deleted = deleted.agg(F.sum("n_deleted")).first()[0] or 0
    assert n_deleted == before.where(F.col("role") == role).count()
    assert grants.grant_rows(new).count() == before.count() - n_deleted
    _, again = grants.revoke_role_grants(new, role)
    assert again.count() == 0


def test_cascade_rejects_empty_type(spark, sf001):
    registry = SalesTables(spark, sf001).doctype_registry
    for bad in ("", None):
        try:
            grants.cascade_permission_type(registry, bad)
        except ValueError:
            continue
        raise AssertionError("empty permission type accepted")


def test_cascade_removes_type_from_declaring_types_only(spark, sf001):
    registry = SalesTables(spark, sf001).doctype_registry
    ptype = "can_view_if_account_manager"
    new = grants.cascade_permission_type(registry, ptype)
    assert new.where(F.array_contains("perm_types", ptype)).count() == 0
    undeclared = registry.where(~F.coalesce(F.array_contains("perm_types", ptype), F.lit(False)))
    kept = grants.grant_rows(new).join(undeclared.select(F.col("name").alias("parent")), "parent")
    assert kept.where(F.col("perm_type") == ptype).count() == grants.grant_rows(undeclared).where(
        F.col("perm_type") == ptype
    ).count()
