"""Reporting hierarchy: closures over `employee.reports_to`.

Every employee has at most one manager, so the walk up from any employee is
a single path that either reaches a top employee, falls off at a manager
name that names nobody, or runs into a cycle. All hierarchy questions are
answered from one batched walk that starts at every employee at once:

* each round joins the frontier (one row per walk still running) to a table
  of every employee's next few managers and takes up to that many steps;
* the path walked so far travels with the row as a short array, so a
  revisit (a cycle) is detected without a global "visited" table;
* the frontier is materialized each round and checkpointed every few
  rounds when the cluster names a checkpoint folder, which keeps the plan
  size bounded.

The number of rounds is the length of the longest chain divided by the
steps per round, not the number of employees. Subordinates are derived from
the same upward walk: T is below S exactly when the walk up from T reaches S.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import bounded_side, join_bounded, materialize
from ledgerline.operators.roles import user_grants


# Rounds between lineage cuts: in between, each round's frontier is persisted
# and the plan grows by one join per round.
CHECKPOINT_EVERY = 4


@dataclass(frozen=True)
class Walk:
    """Result of walking up from every employee.

    steps: (start, node, dist, node_user) for every step taken, dist >= 1.
    ends: (start, last, dist, how) for every walk, how being 'top' (NULL
    reports_to), 'dangling' (reports_to names no employee), 'cycle' (a node
    was reached twice) or 'no_user' (stopped at a node without a user).
    """

    steps: DataFrame
    ends: DataFrame


# Managers looked up per round: each round advances up to this many steps.
HOPS = 4


def manager_chains(employee: DataFrame, hops: int = HOPS) -> DataFrame:
    """(key, chain): each employee followed by up to `hops - 1` of its managers.

    Each chain entry is (name, user, parent); the chain stops early at an
    entry whose reports_to is NULL or names nobody. Built with `hops - 1`
    joins of the employee table to itself.
    """
    emp = employee.select("name", F.col("user_id").alias("user"), F.col("reports_to").alias("parent"))
    side = bounded_side(emp.select(F.col("name").alias("_k"), F.struct("name", "user", "parent").alias("_rec")))
    chains = emp.select(
        F.col("name").alias("key"),
        F.col("parent").alias("_next"),
        F.array(F.struct("name", "user", "parent")).alias("chain"),
    )
    for _ in range(hops - 1):
        chains = chains.join(side, chains._next == side._k, "left").select(
            "key",
            F.col("_rec.parent").alias("_next"),
            F.when(F.col("_rec").isNotNull(), F.array_append("chain", F.col("_rec"))).otherwise(F.col("chain")).alias("chain"),
        )
    return chains.select("key", "chain")


def walk_up(employee: DataFrame, through_users_only: bool, hops: int = HOPS) -> Walk:
    """Walk up from every employee until top, dangling link or cycle.

    With `through_users_only`, the walk does not go past a node without a
    user (the start itself may lack one); that node is still recorded.
    Each round looks up the chain starting at every running walk's next
    manager and takes up to `hops` steps, stopping inside the chain where
    the walk stops.
    """
    chains = bounded_side(manager_chains(employee, hops).withColumnRenamed("key", "parent"))
    frontier = employee.select(
        F.col("name").alias("start"),
        F.col("name").alias("cur"),
        F.col("reports_to").alias("parent"),
        F.lit(0).alias("dist"),
        F.array(F.col("name")).alias("path"),
    )
    steps: list[DataFrame] = []
    ends: list[DataFrame] = []
    rounds = 0
    while True:
        rounds += 1
        joined = frontier.join(chains, "parent", "left")
        names = F.transform("chain", lambda c: c["name"])
        # Per chain entry: does the walk stop on reaching it?
        revisits = F.transform(
            "chain", lambda c, i: F.array_contains(F.concat("path", F.slice(names, 1, i)), c["name"])
        )
        no_user = F.transform("chain", lambda c: c["user"].isNull() if through_users_only else F.lit(False))
        stops = F.transform(F.arrays_zip(revisits.alias("r"), no_user.alias("u")), lambda z: z["r"] | z["u"])
        first_stop = F.array_position(stops, True)
        size = F.size("chain")
        taken = F.when(F.col("chain").isNull(), 0).when(first_stop > 0, first_stop).otherwise(size)
        last = F.element_at("chain", F.greatest(taken, F.lit(1)).cast("int"))
        how = (
            F.when(F.col("parent").isNull(), "top")
            .when(F.col("chain").isNull() | (size == 0), "dangling")
            .when((first_stop > 0) & F.element_at(revisits, F.greatest(first_stop, F.lit(1)).cast("int")), "cycle")
            .when(first_stop > 0, "no_user")
            .when((size < hops) & last["parent"].isNull(), "top")
            .when(size < hops, "dangling")
        )
        joined = joined.select(
            "start", "cur", "dist", "path", "chain",
            taken.cast("int").alias("taken"),
            how.alias("how"),
        )
        if rounds % CHECKPOINT_EVERY == 0:
            joined = materialize(joined, cut_lineage=True)
            running = not joined.where(F.col("how").isNull()).isEmpty()
        else:
            # The probe stops at the first walk still running; the rest of the
            # round is cached as the next round reads it.
            joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
            running = not joined.where(F.col("how").isNull()).isEmpty()
        steps.append(
            joined.where(F.col("taken") > 0)
            .select("start", "dist", F.posexplode(F.slice("chain", 1, F.col("taken"))).alias("pos", "c"))
            .select(
                "start",
                F.col("c.name").alias("node"),
                (F.col("dist") + F.col("pos") + 1).alias("dist"),
                F.col("c.user").alias("node_user"),
            )
        )
        reached = F.element_at("chain", F.greatest(F.col("taken"), F.lit(1)))
        ends.append(
            joined.where(F.col("how").isNotNull()).select(
                "start",
                F.when(F.col("taken") == 0, F.col("cur")).otherwise(reached["name"]).alias("last"),
                (F.col("dist") + F.col("taken")).alias("dist"),
                "how",
            )
        )
        frontier = joined.where(F.col("how").isNull()).select(
            "start",
            F.element_at("chain", -1)["name"].alias("cur"),
            F.element_at("chain", -1)["parent"].alias("parent"),
            (F.col("dist") + F.col("taken")).alias("dist"),
            F.concat("path", F.transform("chain", lambda c: c["name"])).alias("path"),
        )
        if not running:
            break
    return Walk(steps=_union_all(steps), ends=_union_all(ends))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def managers(employee: DataFrame) -> DataFrame:
    """(employee, user) for every user up each employee's management chain.

    The chain stops at a manager without a user (not reported) or a missing
    manager; a chain that cycles back reports the start's own user.
    """
    walk = walk_up(employee, through_users_only=True)
    return (
        walk.steps.where(F.col("node_user").isNotNull())
        .select(F.col("start").alias("employee"), F.col("node_user").alias("user"))
        .distinct()
    )


def subordinates(employee: DataFrame) -> DataFrame:
    """(employee, user) for every user anywhere below each employee.

    An employee without a user hides their whole subtree; a cycle back to
    the start reports the start's own user.
    """
    walk = walk_up(employee, through_users_only=True)
    starts = employee.select(F.col("name").alias("start"), F.col("user_id").alias("user"))
    return (
        walk.steps.join(starts, "start")
        .where(F.col("user").isNotNull())
        .select(F.col("node").alias("employee"), "user")
        .distinct()
    )


def user_employee(employee: DataFrame) -> DataFrame:
    """(user, employee, sales_person): each user's employee record, lowest name if several."""
    first = Window.partitionBy("user_id").orderBy("name")
    return (
        employee.where(F.col("user_id").isNotNull())
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select(F.col("user_id").alias("user"), F.col("name").alias("employee"), "sales_person")
    )


def all_users(employee: DataFrame, has_role: DataFrame) -> DataFrame:
    """Every user known to roles or to the employee table."""
    return (
        user_grants(has_role)
        .select("user")
        .unionByName(employee.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("user")))
        .distinct()
    )


def team_members(
    employee: DataFrame, has_role: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """(user, member): the user, everyone below and everyone above them.

    A user's employee record is the lowest-named one with that user id; a user
    with none is a team of one. Peers are members only if reached otherwise.
    `users` limits the result to those users (default: every known user).
    """
    if users is None:
        users = all_users(employee, has_role)
    walk = walk_up(employee, through_users_only=True)
    starts = employee.select(F.col("name").alias("start"), F.col("user_id").alias("start_user"))
    below = (
        walk.steps.join(starts, "start")
        .where(F.col("start_user").isNotNull())
        .select(F.col("node").alias("employee"), F.col("start_user").alias("member"))
    )
    above = walk.steps.where(F.col("node_user").isNotNull()).select(
        F.col("start").alias("employee"), F.col("node_user").alias("member")
    )
    own = user_employee(employee).select("user", "employee")
    users = users.select("user").distinct()
    related = join_bounded(below.unionByName(above), users.join(own, "user"), "employee").select(
        "user", "member"
    )
    return users.select("user", F.col("user").alias("member")).unionByName(related).distinct()


def team_sales_persons(team: DataFrame, employee: DataFrame) -> DataFrame:
    """(user, sales_person) for every employee in the user's team with a sales person."""
    sp = employee.where(F.col("sales_person").isNotNull()).select(
        F.col("user_id").alias("member"), "sales_person"
    )
    return team.join(sp, "member").select("user", "sales_person").distinct()


def hierarchy_depth(employee: DataFrame) -> DataFrame:
    """Per employee: root and depth of its chain, dangling link, cycle flag."""
    walk = walk_up(employee, through_users_only=False)
    cyc = F.col("how") == "cycle"
    return walk.ends.select(
        F.col("start").alias("employee"),
        F.when(~cyc, F.col("last")).alias("root"),
        F.when(~cyc, F.col("dist")).cast("int").alias("depth"),
        (F.col("how") == "dangling").alias("dangling"),
        cyc.alias("in_cycle"),
    )


def reporting_cycles(employee: DataFrame) -> DataFrame:
    """Employees whose chain returns to themselves, with the cycle length."""
    walk = walk_up(employee, through_users_only=False)
    return walk.ends.where((F.col("how") == "cycle") & (F.col("last") == F.col("start"))).select(
        F.col("start").alias("employee"), F.col("dist").cast("int").alias("cycle_length")
    )
