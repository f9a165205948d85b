"""How many documents users may list, from counts instead of lists.

Who may list a document depends on its owner, its account manager and the sales
persons of its team. Documents that agree in these form a class, and there are
about as many classes as combinations of staff, however many documents there
are. So scopes are worked out for classes, and a scope's size is the sum of its
classes' sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.joins import bounded_side, materialize
from ledgerline.operators import hierarchy, roles, visibility
from ledgerline.policy import DEFAULT_POLICY, Policy

CUSTOMER = "Customer"


def restricted_scope_counts(
    has_role: DataFrame, customer_master: DataFrame, quotation: DataFrame, sales_order: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """(user, n_customers, n_quotations, n_orders) that each restricted user may list under the live rules."""
    listed = {
        "n_customers": customer_master.select(F.explode(F.array_distinct(F.array("owner", "account_manager"))).alias("user")),
        "n_quotations": quotation.select(F.col("owner").alias("user")),
        "n_orders": sales_order.select(F.col("owner").alias("user")),
    }
    counts = reduce(DataFrame.unionByName, [df.withColumn("kind", F.lit(kind)) for kind, df in listed.items()])
    counts = counts.where("user is not null").groupBy("user").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in listed])
    return visibility.restricted_users(has_role, policy).join(counts, "user", "left").fillna(0)


def document_classes(customer_master: DataFrame, docs: dict[str, DataFrame]) -> DataFrame:
    """(class, doctype, owner, manager, persons, n): documents that no visibility rule tells apart.

    `manager` is a user for customers and an employee for other documents, as
    in the tables; `persons` are the sales persons of a customer's team.
    """
    persons = F.array_sort(F.array_distinct(F.filter(F.transform("sales_team", lambda s: s["sales_person"]), lambda p: p.isNotNull())))
    none = F.array().cast("array<string>")
    parts = [customer_master.select(F.lit(CUSTOMER).alias("doctype"), "owner", F.col("account_manager").alias("manager"), F.coalesce(persons, none).alias("persons"))]
    parts += [
        df.select(F.lit(doctype).alias("doctype"), "owner", F.col("account_manager").alias("manager"), none.alias("persons"))
        for doctype, df in docs.items()
    ]
    counted = [part.groupBy("doctype", "owner", "manager", "persons").agg(F.count(F.lit(1)).alias("n")) for part in parts]
    key = F.sha2(F.to_json(F.struct("doctype", "owner", "manager", "persons")), 256)
    return reduce(DataFrame.unionByName, counted).withColumn("class", key)


def visibility_switch_impact(
    employee: DataFrame, has_role: DataFrame, customer_master: DataFrame, docs: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """(user, doctype, n_live, n_new, n_gained, n_lost) if the network rules replaced the live ones.

    One row for every user with a role and every document type. Users who
    list everything, or everything that no network user owns, need no classes:
    their scopes' sizes are totals.
    """
    classes = materialize(document_classes(customer_master, docs))
    network = bounded_side(visibility.network_users(has_role).select(F.col("user").alias("owner"), F.lit(True).alias("inside")))
    no_network = visibility.network_users(has_role).isEmpty()
    outside = F.when(F.col("owner").isNull(), F.lit(no_network)).otherwise(F.col("inside").isNull())
    classes = materialize(classes.join(network, "owner", "left").withColumn("outside", outside).drop("inside"))
    totals = classes.groupBy("doctype").agg(F.sum("n").alias("n_all"), F.coalesce(F.sum(F.when(F.col("outside"), F.col("n"))), F.lit(0)).alias("n_outside"))

    flags = roles.network_roles(has_role).withColumnRenamed("user", "viewer")
    customer_rules = visibility.customer_rule(flags).withColumn("doctype", F.lit(CUSTOMER))
    sales_rules = visibility.sales_rule(flags).withColumn("doctype", F.explode(F.array(*map(F.lit, docs))))
    restricted = visibility.restricted_users(has_role, policy).select(F.col("user").alias("viewer"), F.lit(True).alias("restricted"))
    users = materialize(customer_rules.unionByName(sales_rules).join(restricted, "viewer", "left").fillna(False))

    # Classes in either scope, for users who don't list everything by the rule in question.
    def reached(by: str, viewers: DataFrame, rows: DataFrame = classes) -> DataFrame:
        return rows.join(bounded_side(viewers.withColumnRenamed(by, "_by")), (F.col(by) == F.col("_by")) & (rows.doctype == F.col("for"))).select("viewer", "class")

    def with_rule(rule: str) -> DataFrame:
        return users.where(F.col("rule") == rule).select("viewer", F.col("doctype").alias("for"))

    own = users.where("restricted").select("viewer", F.col("doctype").alias("for"))
    live = reached("owner", own.withColumn("owner", F.col("viewer"))).union(
        reached("manager", own.where(F.col("for") == CUSTOMER).withColumn("manager", F.col("viewer")))
    )
    teams = users.where("rule = 'team'").select(F.col("viewer").alias("user")).distinct()
    team = materialize(hierarchy.team_members(employee, has_role, teams))
    team_persons = hierarchy.team_sales_persons(team, employee).select(F.col("user").alias("viewer"), F.col("sales_person").alias("person"))
    records = hierarchy.user_employee(employee).withColumnRenamed("user", "viewer")
    served = classes.where(F.col("doctype") == CUSTOMER).select("doctype", "class", F.explode("persons").alias("person"))
    new = [
        reached("owner", with_rule("team").join(team.select(F.col("user").alias("viewer"), F.col("member").alias("owner")), "viewer")),
        reached("person", with_rule("team").join(team_persons, "viewer"), served),
        reached("owner", with_rule("assigned").withColumn("owner", F.col("viewer"))),
        reached("person", with_rule("assigned").join(records.select("viewer", F.col("sales_person").alias("person")), "viewer"), served),
        reached("owner", with_rule("owner_or_manager").withColumn("owner", F.col("viewer"))),
        reached("manager", with_rule("owner_or_manager").join(records.select("viewer", F.col("employee").alias("manager")), "viewer")),
    ]
    pairs = live.select("viewer", "class", F.lit(True).alias("live")).union(reduce(DataFrame.union, new).withColumn("live", F.lit(False)))
    n = F.col("n")
    sums = (
        pairs.groupBy("viewer", "class")
        .agg(F.bool_or("live").alias("live"), F.bool_or(~F.col("live")).alias("new"))
        .join(classes.select("class", "doctype", "n", "outside"), "class")
        .groupBy("viewer", "doctype")
        .agg(
            F.sum(F.when(F.col("live"), n)).alias("live"),
            F.sum(F.when(F.col("new"), n)).alias("new"),
            F.sum(F.when(F.col("live") & F.col("new"), n)).alias("both"),
            F.sum(F.when(F.col("live") & F.col("outside"), n)).alias("live_outside"),
        )
    )
    return (
        users.join(sums, ["viewer", "doctype"], "left")
        .join(F.broadcast(totals), "doctype", "left")
        .fillna(0)
        .withColumn("n_live", F.when(F.col("restricted"), F.col("live")).otherwise(F.col("n_all")))
        .withColumn("n_new", F.when(F.col("rule") == "all", F.col("n_all")).when(F.col("rule") == "outsider", F.col("n_outside")).otherwise(F.col("new")))
        .withColumn(
            "both",
            F.when(~F.col("restricted"), F.col("n_new"))
            .when(F.col("rule") == "all", F.col("n_live"))
            .when(F.col("rule") == "outsider", F.col("live_outside"))
            .otherwise(F.col("both")),
        )
        .select(
            F.col("viewer").alias("user"), "doctype", "n_live", "n_new",
            (F.col("n_new") - F.col("both")).alias("n_gained"), (F.col("n_live") - F.col("both")).alias("n_lost"),
        )
    )
