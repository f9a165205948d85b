"""Connected components of a graph given as pairs, without gathering it anywhere.

A distributed union-find: every node hooks onto its smallest neighbour, the
hooks are followed one step further, and the pairs are rewritten between the
nodes reached, until no pair joins two different ones. At least half of the
nodes that still have a neighbour go in each round, so rounds grow with the
logarithm of the longest chain. A node with very many neighbours costs one
combined minimum, and the joins leave it to adaptive execution to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import discard, written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links`, named by the smallest node reached.

    `links` has two columns of comparable type; order, repeats and pairs of a
    node with itself don't matter. Rows with a null are ignored.
    """
    a, b = links.columns
    links = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a is not null and b is not null").distinct(),
        "links",
    )
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    whole, links = links, links.where("a != b")
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        hooks = written(
            ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("up")),
            "hooks",
        )
        further = hooks.select(F.col("node").alias("up"), F.col("up").alias("upper"))
        nearest, hooks = hooks, written(hooks.join(further, "up").select("node", F.col("upper").alias("up")), "hooks")
        first = hooks.select(F.col("node").alias("a"), F.col("up").alias("a_up"))
        second = hooks.select(F.col("node").alias("b"), F.col("up").alias("b_up"))
        before = [whole, nearest, names, hooks]
        whole = links = written(
            links.join(first, "a")
            .join(second, "b")
            .where("a_up != b_up")
            .select(F.greatest("a_up", "b_up").alias("a"), F.least("a_up", "b_up").alias("b"))
            .distinct(),
            "links",
        )
        names = written(
            names.join(hooks.select(F.col("node").alias("component"), "up"), "component", "left").select(
                "node", F.coalesce("up", "component").alias("component")
            ),
            "components",
        )
        for table in before:
            discard(table)
    return names
