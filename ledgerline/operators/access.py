"""Access decisions: may this viewer do this action to this document?

Requests are (viewer, document, action) rows. Every decision is one `when`
chain over columns joined onto the request: the viewer's roles and employee
record (a per-panel table, broadcast), the document's owner, account
manager and sales team, and whether the viewer is in the owner's team. The
first matching branch gives `allowed` and `reason`; both are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.joins import join_bounded
from ledgerline.operators import hierarchy
from ledgerline.operators.visibility import for_panel, panel_employees, viewer_roles
from ledgerline.policy import ADMINISTRATOR
from ledgerline.sources.tables import sales_team_entries

DEFAULT_ACTIONS = ("read", "write", "delete")
TEAM_ACTIONS = ("read", "write", "create", "submit", "cancel")


def owner_teams_with_viewers(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """(owner, viewer) where the viewer belongs to the owner's team.

    Teams are computed for every distinct owner and cut down to members in
    the panel, so the table is bounded by owners times panel size.
    """
    users = owners.select(F.col("owner").alias("user")).where(F.col("user").isNotNull()).distinct()
    team = hierarchy.team_members(employee, has_role, users)
    members = F.col("member").isin(list(dict.fromkeys(viewers)))
    return team.where(members).select(
        F.col("user").alias("owner"), F.col("member").alias("viewer"), F.lit(True).alias("in_team")
    )


def owner_team_check(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    quotation: DataFrame,
) -> DataFrame:
    """(viewer, name, allowed): Administrator, or a member of the owner's team.

    A quotation without owner allows only Administrator.
    """
    q = quotation.select("name", "owner")
    teams = owner_teams_with_viewers(spark, viewers, employee, has_role, q)
    requests = for_panel(q, viewers)
    joined = join_bounded(requests, teams, ["owner", "viewer"], "left")
    allowed = (F.col("viewer") == ADMINISTRATOR) | F.coalesce(F.col("in_team"), F.lit(False))
    return joined.select("viewer", "name", allowed.alias("allowed"))


def _decide(branches: list[tuple[Column, Column, str]], fallback: tuple[bool, str]) -> list[Column]:
    """`allowed` and `reason` columns from ordered (condition, allowed, reason) branches."""
    allowed = reason = None
    for cond, ok, why in branches:
        allowed = F.when(cond, ok) if allowed is None else allowed.when(cond, ok)
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    return [
        allowed.otherwise(F.lit(fallback[0])).alias("allowed"),
        reason.otherwise(F.lit(fallback[1])).alias("reason"),
    ]


def _with_actions(requests: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    return requests.withColumn("ptype", F.explode(F.array(*[F.lit(a) for a in actions])))


def quotation_access(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    quotation: DataFrame,
    actions: tuple[str, ...] = DEFAULT_ACTIONS,
) -> DataFrame:
    """(viewer, name, ptype, allowed, reason) for every panel viewer, quotation and action.

    First match: Administrator or CEO ('admin'); the owner ('owner'); a
    network manager, product manager or coordinator in the owner's team,
    for team actions ('team'); an ownerless quotation defers to the owner
    team check ('no_owner'); a network junior or senior who is the account
    manager ('account_manager'); otherwise 'denied'.
    """
    q = quotation.select("name", "owner", "account_manager")
    teams = owner_teams_with_viewers(spark, viewers, employee, has_role, q)
    who = viewer_roles(spark, viewers, has_role).join(
        panel_employees(spark, viewers, employee).select("viewer", F.col("employee").alias("viewer_employee")),
        "viewer",
        "left",
    )
    requests = _with_actions(for_panel(q, viewers), actions)
    joined = join_bounded(requests, who, "viewer", "left")
    joined = join_bounded(joined, teams, ["owner", "viewer"], "left")
    c = F.col
    in_team = F.coalesce(c("in_team"), F.lit(False))
    team_role = c("net_manager") | c("net_product") | c("net_coordinator")
    is_admin = c("viewer") == ADMINISTRATOR
    branches = [
        (is_admin | c("ceo"), F.lit(True), "admin"),
        (c("owner").isNotNull() & (c("owner") == c("viewer")), F.lit(True), "owner"),
        (team_role & c("ptype").isin(list(TEAM_ACTIONS)) & in_team, F.lit(True), "team"),
        (c("owner").isNull(), is_admin, "no_owner"),
        (
            c("net_field") & c("viewer_employee").isNotNull() & (c("viewer_employee") == c("account_manager")),
            F.lit(True),
            "account_manager",
        ),
    ]
    return joined.select("viewer", "name", "ptype", *_decide(branches, (False, "denied")))


def customer_access(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    customer_master: DataFrame,
    actions: tuple[str, ...] = DEFAULT_ACTIONS,
    is_new: bool = False,
) -> DataFrame:
    """(viewer, name, ptype, allowed, reason) for every panel viewer, customer and action.

    First match: Administrator, CEO or a network sales (master) manager
    ('admin'). For a network junior or senior: a new customer ('new'); an
    owned customer, read only ('owner'); no employee or no sales person
    ('missing_sales_person', denied); their sales person on the customer's
    sales team ('sales_team'). Otherwise 'no_rule', denied.
    """
    cust = customer_master.select("name", "owner")
    emp = panel_employees(spark, viewers, employee).select(
        "viewer", F.col("sales_person").alias("viewer_sales_person")
    )
    who = viewer_roles(spark, viewers, has_role).join(emp, "viewer", "left")
    served = join_bounded(
        sales_team_entries(customer_master),
        emp.where(F.col("viewer_sales_person").isNotNull()).select(
            "viewer", F.col("viewer_sales_person").alias("sales_person")
        ),
        "sales_person",
    ).select(F.col("customer").alias("name"), "viewer", F.lit(True).alias("on_team")).distinct()
    requests = _with_actions(for_panel(cust, viewers), actions).withColumn("is_new", F.lit(is_new))
    joined = join_bounded(requests, who, "viewer", "left")
    joined = join_bounded(joined, served, ["name", "viewer"], "left")
    c = F.col
    field = c("net_field")
    branches = [
        ((c("viewer") == ADMINISTRATOR) | c("ceo") | c("net_manager"), F.lit(True), "admin"),
        (field & c("is_new"), F.lit(True), "new"),
        (field & c("owner").isNotNull() & (c("owner") == c("viewer")), c("ptype") == "read", "owner"),
        (field & c("viewer_sales_person").isNull(), F.lit(False), "missing_sales_person"),
        (field & F.coalesce(c("on_team"), F.lit(False)), F.lit(True), "sales_team"),
    ]
    return joined.select("viewer", "name", "ptype", *_decide(branches, (False, "no_rule")))
