"""Hierarchy, role, visibility and access jobs over a folder of sales tables.

Panel jobs decide for a list of viewers; by default Administrator and the twelve
executives, which covers every rule branch in a typical deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import access, grants, hierarchy, roles, scope_counts, visibility
from ledgerline.operators.visibility import default_viewers
from ledgerline.sources.tables import SalesTables


def _sales_docs(t: SalesTables) -> dict[str, DataFrame]:
    return {"Quotation": t.quotation, "Sales Order": t.sales_order}


def user_role_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user classified by the role sets the rules use."""
    return roles.user_role_flags(SalesTables(spark, data_dir).has_role)


def role_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants whose role matches a known role only after trimming spaces or ignoring case."""
    return roles.role_name_anomalies(SalesTables(spark, data_dir).has_role)


def subordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every employee, the users anywhere below them."""
    return hierarchy.subordinates(SalesTables(spark, data_dir).employee)


def managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every employee, the users up their management chain."""
    return hierarchy.managers(SalesTables(spark, data_dir).employee)


def team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's team: self, everyone below and everyone above."""
    t = SalesTables(spark, data_dir)
    return hierarchy.team_members(t.employee, t.has_role)


def team_sales_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales persons of the employees in each user's team."""
    t = SalesTables(spark, data_dir)
    return hierarchy.team_sales_persons(hierarchy.team_members(t.employee, t.has_role), t.employee)


def hierarchy_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and depth of each employee's chain, with dangling links and cycles marked."""
    return hierarchy.hierarchy_depth(SalesTables(spark, data_dir).employee)


def reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose chain returns to themselves, with the cycle length."""
    return hierarchy.reporting_cycles(SalesTables(spark, data_dir).employee)


def customer_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers each restricted sales user may list: owned or managed."""
    t = SalesTables(spark, data_dir)
    return visibility.customer_scope(t.has_role, t.customer_master)


def sales_document_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations and orders each restricted sales user may list: owned ones."""
    t = SalesTables(spark, data_dir)
    return visibility.sales_document_scope(t.has_role, _sales_docs(t))


def outsider_scope(spark: SparkSession, data_dir: str, viewers: list[str] | None = None) -> DataFrame:
    """Quotations panel viewers without a network role may list."""
    t = SalesTables(spark, data_dir)
    return visibility.outsider_scope(spark, viewers or default_viewers(), t.has_role, t.quotation)


def team_owned_scope(spark: SparkSession, data_dir: str, viewers: list[str] | None = None) -> DataFrame:
    """Quotations owned by anyone in each panel viewer's team."""
    t = SalesTables(spark, data_dir)
    return visibility.team_owned_scope(
        spark, viewers or default_viewers(), t.employee, t.has_role, t.quotation
    )


def owner_or_manager_scope(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Quotations each panel viewer owns or account-manages."""
    t = SalesTables(spark, data_dir)
    return visibility.owner_or_manager_scope(spark, viewers or default_viewers(), t.employee, t.quotation)


def team_customer_scope(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Customers owned by each panel viewer's team or served by a team sales person."""
    t = SalesTables(spark, data_dir)
    return visibility.team_customer_scope(
        spark, viewers or default_viewers(), t.employee, t.has_role, t.customer_master
    )


def assigned_customer_scope(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Customers each panel viewer owns or serves as sales person."""
    t = SalesTables(spark, data_dir)
    return visibility.assigned_customer_scope(
        spark, viewers or default_viewers(), t.employee, t.customer_master
    )


def direct_report_scope(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Quotations each panel viewer owns, or managed by them or a direct report."""
    t = SalesTables(spark, data_dir)
    return visibility.direct_report_scope(spark, viewers or default_viewers(), t.employee, t.quotation)


def network_customer_visibility(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Customers each panel viewer may list under the rule their roles select."""
    t = SalesTables(spark, data_dir)
    return visibility.network_customer_visibility(
        spark, viewers or default_viewers(), t.employee, t.has_role, t.customer_master
    )


def network_sales_visibility(
    spark: SparkSession, data_dir: str, viewers: list[str] | None = None
) -> DataFrame:
    """Quotations and orders each panel viewer may list under the rule their roles select."""
    t = SalesTables(spark, data_dir)
    return visibility.network_sales_visibility(
        spark, viewers or default_viewers(), t.employee, t.has_role, _sales_docs(t)
    )


def owner_team_check(spark: SparkSession, data_dir: str, viewers: list[str] | None = None) -> DataFrame:
    """For every panel viewer and quotation: may the viewer cancel it (owner's team or Administrator)?"""
    t = SalesTables(spark, data_dir)
    return access.owner_team_check(spark, viewers or default_viewers(), t.employee, t.has_role, t.quotation)


def quotation_access(spark: SparkSession, data_dir: str, viewers: list[str] | None = None) -> DataFrame:
    """Read, write and delete decisions with reasons for every panel viewer and quotation."""
    t = SalesTables(spark, data_dir)
    return access.quotation_access(spark, viewers or default_viewers(), t.employee, t.has_role, t.quotation)


def customer_access(spark: SparkSession, data_dir: str, viewers: list[str] | None = None) -> DataFrame:
    """Read, write and delete decisions with reasons for every panel viewer and customer."""
    t = SalesTables(spark, data_dir)
    return access.customer_access(
        spark, viewers or default_viewers(), t.employee, t.has_role, t.customer_master
    )


def restricted_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers, quotations and orders each restricted user may list."""
    t = SalesTables(spark, data_dir)
    return scope_counts.restricted_scope_counts(t.has_role, t.customer_master, t.quotation, t.sales_order)


def visibility_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents each user would gain and lose if the network rules replaced the live ones."""
    t = SalesTables(spark, data_dir)
    return scope_counts.visibility_switch_impact(t.employee, t.has_role, t.customer_master, _sales_docs(t))


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every user may do on each document type through all their roles."""
    t = SalesTables(spark, data_dir)
    return grants.effective_permissions(t.has_role, t.doctype_registry)
