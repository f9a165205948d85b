"""Row visibility: which customers, quotations and orders each viewer may list.

Two kinds of input decide visibility: per-viewer facts (roles, team, own
employee record) and per-document columns (owner, account manager, sales
team). Every rule is written as equi-joins between the two, never as a
per-viewer loop:

* the live rules cover every restricted user at once;
* the role-dependent rules decide for a panel of viewers given as a list. Each
  document row is given the list of viewers who may see it, taken from the few
  rows about its owner and its manager, and that list is exploded: a narrow step
  bounded by the panel's length. No document meets a viewer whom its rule
  excludes.

Owners are heavily skewed, so per-viewer tables are broadcast after a size
check (`join_bounded`) rather than shuffled against the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.joins import bounded_side, join_bounded, materialize
from ledgerline.functions.literals import literal_rows
from ledgerline.operators import hierarchy, roles
from ledgerline.policy import ADMINISTRATOR, DEFAULT_POLICY, NETWORK_ROLES, Policy
from ledgerline.sources.tables import sales_team_entries

ROLE_FLAGS = ("network", "ceo", "admin_role", "net_manager", "net_product", "net_coordinator", "net_field")


def default_viewers() -> list[str]:
    """The default viewer panel: Administrator and the twelve executives."""
    return [ADMINISTRATOR] + [f"exec{i:02d}@corp.example" for i in range(12)]


def panel(spark: SparkSession, viewers: list[str]) -> DataFrame:
    """A one-column DataFrame of the (distinct) viewers."""
    return literal_rows(spark, [(v,) for v in dict.fromkeys(viewers)], "viewer string")


def viewer_roles(spark: SparkSession, viewers: list[str], has_role: DataFrame) -> DataFrame:
    """Per viewer of the panel: the role flags the rules branch on (never NULL)."""
    flags = roles.network_roles(has_role).withColumnRenamed("user", "viewer")
    return (
        panel(spark, viewers)
        .join(flags, "viewer", "left")
        .fillna(False, subset=list(ROLE_FLAGS))
    )


def for_panel(docs: DataFrame, viewers: list[str]) -> DataFrame:
    """Each document once per viewer of the panel, as a `viewer` column."""
    return docs.withColumn(
        "viewer", F.explode(F.array(*[F.lit(v) for v in dict.fromkeys(viewers)]))
    )


def network_users(has_role: DataFrame) -> DataFrame:
    """Users holding a network-department role (parenttype 'User')."""
    return (
        roles.user_grants(has_role)
        .where(F.col("role").isin(list(NETWORK_ROLES)))
        .select("user")
        .distinct()
    )


def owner_not_in(docs: DataFrame, users: DataFrame) -> DataFrame:
    """Documents whose owner is not among `users`, with SQL ``NOT IN`` semantics.

    A NULL owner is unknown, so it passes only when `users` is empty.
    """
    keyed = join_bounded(
        docs.where(F.col("owner").isNotNull()),
        users.select(F.col("user").alias("owner")),
        "owner",
        "left_anti",
    )
    # The number of users is one scalar subquery, computed once.
    n_users = users.select(F.count(F.lit(1))).scalar()
    unowned = docs.where(F.col("owner").isNull() & (n_users == 0))
    return keyed.unionByName(unowned)


# Live rules: every restricted user.


def restricted_users(has_role: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users with a company junior or senior role, except Administrator."""
    flags = roles.user_role_flags(has_role, policy)
    return flags.where(F.col("restricted") & (F.col("user") != ADMINISTRATOR)).select("user")


def customer_scope(
    has_role: DataFrame, customer_master: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """(user, customer) for restricted users and the customers they own or manage.

    Unrestricted users see every customer and need no rows.
    """
    users = restricted_users(has_role, policy)
    cust = customer_master.select(F.col("name").alias("customer"), "owner", "account_manager")
    owned = join_bounded(cust, users.select(F.col("user").alias("owner")), "owner").select(
        F.col("owner").alias("user"), "customer"
    )
    managed = join_bounded(
        cust, users.select(F.col("user").alias("account_manager")), "account_manager"
    ).where(F.col("owner").isNull() | (F.col("owner") != F.col("account_manager")))
    managed = managed.select(F.col("account_manager").alias("user"), "customer")
    return owned.unionByName(managed)


def sales_document_scope(
    has_role: DataFrame, docs: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """(user, doctype, name) for restricted users and the documents they own.

    `docs` maps a document type name to its table. Documents with a NULL
    owner are visible to no restricted user.
    """
    users = restricted_users(has_role, policy).select(F.col("user").alias("owner"))
    parts = [
        join_bounded(df.select("name", "owner"), users, "owner").select(
            F.col("owner").alias("user"), F.lit(doctype).alias("doctype"), "name"
        )
        for doctype, df in docs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Panel rules: one viewer list, decided together.


def outsider_scope(
    spark: SparkSession, viewers: list[str], has_role: DataFrame, docs: DataFrame
) -> DataFrame:
    """(viewer, name): viewers without a network role see documents no network user owns."""
    outsiders = viewer_roles(spark, viewers, has_role).where(~F.col("network")).select("viewer")
    visible = owner_not_in(docs.select("name", "owner"), network_users(has_role))
    return for_panel(visible, viewers).join(F.broadcast(outsiders), "viewer").select("viewer", "name")


def panel_teams(
    spark: SparkSession, viewers: list[str], employee: DataFrame, has_role: DataFrame
) -> DataFrame:
    """(viewer, member): the team of each viewer of the panel."""
    users = panel(spark, viewers).withColumnRenamed("viewer", "user")
    team = hierarchy.team_members(employee, has_role, users)
    return team.withColumnRenamed("user", "viewer")


def team_owned_scope(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """(viewer, name): documents owned by anyone in the viewer's team."""
    team = panel_teams(spark, viewers, employee, has_role).withColumnRenamed("member", "owner")
    return join_bounded(docs.select("name", "owner"), team, "owner").select("viewer", "name")


def panel_employees(spark: SparkSession, viewers: list[str], employee: DataFrame) -> DataFrame:
    """(viewer, employee, sales_person): each panel viewer's own employee record."""
    own = hierarchy.user_employee(employee).withColumnRenamed("user", "viewer")
    return panel(spark, viewers).join(own, "viewer")


def owner_or_manager_scope(
    spark: SparkSession, viewers: list[str], employee: DataFrame, docs: DataFrame
) -> DataFrame:
    """(viewer, name): documents the viewer owns or whose account manager is the viewer's employee."""
    d = docs.select("name", "owner", "account_manager")
    owned = join_bounded(
        d, panel(spark, viewers).withColumnRenamed("viewer", "owner"), "owner"
    ).select(F.col("owner").alias("viewer"), "name")
    emp = panel_employees(spark, viewers, employee).select(
        "viewer", F.col("employee").alias("account_manager")
    )
    managed = (
        join_bounded(d, emp, "account_manager")
        .where(F.col("owner").isNull() | (F.col("owner") != F.col("viewer")))
        .select("viewer", "name")
    )
    return owned.unionByName(managed)


def team_customer_scope(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    customer_master: DataFrame,
) -> DataFrame:
    """(viewer, customer): customers owned by the team or served by a team sales person."""
    team = panel_teams(spark, viewers, employee, has_role)
    by_owner = join_bounded(
        customer_master.select(F.col("name").alias("customer"), "owner"),
        team.withColumnRenamed("member", "owner"),
        "owner",
    ).select("viewer", "customer")
    persons = hierarchy.team_sales_persons(team.withColumnRenamed("viewer", "user"), employee)
    by_person = join_bounded(
        sales_team_entries(customer_master),
        persons.withColumnRenamed("user", "viewer"),
        "sales_person",
    ).select("viewer", "customer")
    return by_owner.unionByName(by_person).distinct()


def assigned_customer_scope(
    spark: SparkSession, viewers: list[str], employee: DataFrame, customer_master: DataFrame
) -> DataFrame:
    """(viewer, customer): customers the viewer owns or serves as sales person."""
    owned = join_bounded(
        customer_master.select(F.col("name").alias("customer"), "owner"),
        panel(spark, viewers).withColumnRenamed("viewer", "owner"),
        "owner",
    ).select(F.col("owner").alias("viewer"), "customer")
    persons = panel_employees(spark, viewers, employee).where(F.col("sales_person").isNotNull())
    served = join_bounded(
        sales_team_entries(customer_master), persons.select("viewer", "sales_person"), "sales_person"
    ).select("viewer", "customer")
    return owned.unionByName(served).distinct()


def direct_report_scope(
    spark: SparkSession, viewers: list[str], employee: DataFrame, docs: DataFrame
) -> DataFrame:
    """(viewer, name): owned documents, or managed by the viewer or a direct report.

    Only a viewer whose employee record has a sales person gets the managed
    branch; direct reports count only if they have a sales person too.
    """
    d = docs.select("name", "owner", "account_manager")
    owned = join_bounded(
        d, panel(spark, viewers).withColumnRenamed("viewer", "owner"), "owner"
    ).select(F.col("owner").alias("viewer"), "name")
    heads = panel_employees(spark, viewers, employee).where(F.col("sales_person").isNotNull())
    reports = employee.where(F.col("sales_person").isNotNull()).select(
        F.col("reports_to").alias("employee"), F.col("name").alias("account_manager")
    )
    managers = heads.select("viewer", F.col("employee").alias("account_manager")).unionByName(
        heads.select("viewer", "employee").join(reports, "employee").select("viewer", "account_manager")
    ).distinct()
    managed = (
        join_bounded(d, managers, "account_manager")
        .where(F.col("owner").isNull() | (F.col("owner") != F.col("viewer")))
        .select("viewer", "name")
    )
    return owned.unionByName(managed)


# Role-dependent visibility.


def _rule_column(branches: list[tuple[Column, str]], fallback: str) -> Column:
    expr = None
    for cond, rule in branches:
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr.otherwise(F.lit(fallback))


def customer_rule(flags: DataFrame) -> DataFrame:
    """(viewer, rule): the customer visibility rule that each viewer's role flags select, first match."""
    c = F.col
    branches = [
        ((c("viewer") == ADMINISTRATOR) | c("ceo"), "all"),
        (~c("network"), "outsider"),
        (c("net_manager"), "team"),
        (c("net_coordinator"), "team"),
        (c("net_field"), "assigned"),
    ]
    return flags.select("viewer", _rule_column(branches, "no_rule").alias("rule"))


def sales_rule(flags: DataFrame) -> DataFrame:
    """(viewer, rule): the quotation and order visibility rule that each viewer's role flags select."""
    c = F.col
    branches = [
        ((c("viewer") == ADMINISTRATOR) | c("ceo") | c("admin_role"), "all"),
        (~c("network"), "outsider"),
        (c("net_manager") | c("net_product"), "team"),
        (c("net_coordinator"), "owner_or_manager"),
        (c("net_field"), "owner_or_manager"),
    ]
    return flags.select("viewer", _rule_column(branches, "no_rule").alias("rule"))


def _viewers_by(key: str, pairs: DataFrame) -> DataFrame:
    """(key, by_<key>): the viewers, with their rule, who see documents with that key."""
    return bounded_side(pairs.groupBy(key).agg(F.collect_set(F.struct("viewer", "rule")).alias(f"by_{key}")))


def _viewers_under(rules: DataFrame, rule: str) -> Column:
    """All panel viewers under a rule as one list, computed once."""
    viewers = rules.where(F.col("rule") == rule)
    return viewers.agg(F.collect_list(F.struct("viewer", "rule"))).scalar()


def _seen(docs: DataFrame, rules: DataFrame, has_role: DataFrame, lookups: list[DataFrame]) -> DataFrame:
    """`docs` once for each viewer who may see them, as `viewer` and `rule`.

    Seen by everybody under 'all', by those under 'outsider' if no network user
    owns the document, and by the viewers that the lookups give. An unknown
    owner is outside only where there are no network users.
    """
    network = network_users(has_role)
    outside = F.when(F.col("owner").isNull(), network.select(F.count(F.lit(1))).scalar() == 0).otherwise(F.col("inside").isNull())
    rows = docs.join(bounded_side(network.select(F.col("user").alias("owner"), F.lit(True).alias("inside"))), "owner", "left")
    none = F.array().cast("array<struct<viewer:string,rule:string>>")
    lists = [_viewers_under(rules, "all"), F.when(outside, _viewers_under(rules, "outsider"))]
    for lookup in lookups:
        key, viewers = lookup.columns
        rows = rows.join(lookup, key, "left")
        lists.append(F.col(viewers))
    seen = F.array_distinct(F.concat(*[F.coalesce(viewers, none) for viewers in lists]))
    return rows.select("name", F.explode(seen).alias("seen")).select("seen.viewer", "seen.rule", "name")


def _team_of(rules: DataFrame, employee: DataFrame, has_role: DataFrame) -> DataFrame:
    """(user, member) for the viewers whose rule goes by their team."""
    return hierarchy.team_members(employee, has_role, rules.where("rule = 'team'").select(F.col("viewer").alias("user")))


def network_customer_visibility(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    customer_master: DataFrame,
) -> DataFrame:
    """(viewer, rule, customer): the customers each panel viewer may list.

    A viewer that no rule covers gets one row with rule 'no_rule' and a NULL
    customer: the absence of a rule denies rather than allows.
    """
    rules = customer_rule(viewer_roles(spark, viewers, has_role))
    team = materialize(_team_of(rules, employee, has_role), cut_lineage=False)
    assigned = rules.where("rule = 'assigned'")
    owners = team.select(F.col("member").alias("owner"), F.col("user").alias("viewer"), F.lit("team").alias("rule")).unionByName(
        assigned.withColumn("owner", F.col("viewer"))
    )
    persons = hierarchy.team_sales_persons(team, employee).select("sales_person", F.col("user").alias("viewer"), F.lit("team").alias("rule"))
    own = hierarchy.user_employee(employee).where("sales_person is not null").withColumnRenamed("user", "viewer")
    persons = persons.unionByName(assigned.join(own, "viewer").select("sales_person", "viewer", "rule"))

    # A team may list several sales persons of one viewer, and the owner may be in that viewer's team too.
    by_owner = _viewers_by("owner", owners)
    served = (
        customer_master.select("name", "owner", F.explode("sales_team.sales_person").alias("sales_person"))
        .join(_viewers_by("sales_person", persons), "sales_person")
        .join(by_owner, "owner", "left")
        .select("name", F.explode(F.array_except("by_sales_person", F.coalesce("by_owner", F.array()))).alias("seen"))
        .select("seen.viewer", "seen.rule", "name")
        .distinct()
    )
    seen = _seen(customer_master.select("name", "owner"), rules, has_role, [by_owner]).unionByName(served)
    none = rules.where("rule = 'no_rule'").select("viewer", "rule", F.lit(None).cast("string").alias("customer"))
    return seen.withColumnRenamed("name", "customer").unionByName(none)


def network_sales_visibility(
    spark: SparkSession,
    viewers: list[str],
    employee: DataFrame,
    has_role: DataFrame,
    docs: dict[str, DataFrame],
) -> DataFrame:
    """(viewer, rule, doctype, name): the quotations and orders each panel viewer may list."""
    rules = sales_rule(viewer_roles(spark, viewers, has_role))
    own = rules.where("rule = 'owner_or_manager'")
    owners = _team_of(rules, employee, has_role).select(F.col("member").alias("owner"), F.col("user").alias("viewer"), F.lit("team").alias("rule"))
    records = hierarchy.user_employee(employee).select(F.col("user").alias("viewer"), F.col("employee").alias("account_manager"))
    lookups = [
        _viewers_by("owner", owners.unionByName(own.withColumn("owner", F.col("viewer")))),
        _viewers_by("account_manager", own.join(records, "viewer")),
    ]
    parts = [
        _seen(df.select("name", "owner", "account_manager"), rules, has_role, lookups).select("viewer", "rule", F.lit(doctype).alias("doctype"), "name")
        for doctype, df in docs.items()
    ]
    return reduce(DataFrame.unionByName, parts)
