"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but no
more than `epochs` times its own size; what a capped source can't take is
shared again by weight among the others. Documents are then repeated: the
whole part of a source's rate applies to each of its documents, and the
fraction selects some of them once more.

That selection is made in groups of about a thousand documents, so that a
source with most of the corpus is no single task's work. A group is walked
from its longest document to its shortest, and a document is taken when the
words taken so far lag behind the fraction by half its size or more. Whole
documents thus come within a few words of the target. The longest document has
nothing to lag behind yet, so the seed decides on it: it is taken with the
fraction's own chance, and those after it make up for either outcome.

Null texts have size 0 and are never repeated; a null source is a source. Rows
that share a doc_id are drawn apart, and count as often as the first of them
when documents are repeated. Documents without a doc_id enter a mix once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 1024


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of each whole text, 0 for null."""
    return documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )


def source_targets(sizes: DataFrame, weights: list[float], epochs: float) -> DataFrame:
    """(source, source_size, n_docs, target) with the water level found in closed form.

    `weights` go to the sources in code point order, null last, and repeat.
    Sources are ranked by how soon they are full; the level is the first at
    which the sources not yet full can take all that is left. The table has
    one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    ranked = (
        by_source.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(order) - 1) % len(weights)])
        .withColumn("most", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("before", F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("before")) / F.col("weight_left"))
    )
    # The first source, in this order, that the rest of the water doesn't fill.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(Window.partitionBy())
    return ranked.withColumn("level", level["level"]).select(
        "source",
        "source_size",
        "n_docs",
        F.when(F.col("fills_at") <= F.col("level"), F.col("most")).otherwise(F.col("weight") * F.col("level")).alias("target"),
    )


def repetitions(sizes: DataFrame, weights: list[float], epochs: float, seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, times): how often each document enters the mix."""
    # One row for each source; the join is left to Spark, which knows its size.
    targets = source_targets(sizes, weights, epochs).withColumnRenamed("source", "of_source")
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("whole", F.floor(rate + F.lit(1e-9)))
        .withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("group", F.pmod("draw", F.ceil(F.col("n_docs") / GROUP)))
    )
    # Negated size first, so that ascending order begins with the longest.
    member = F.struct((-F.col("size")).alias("minus"), "draw", "doc_id", "whole", "part", "source_size", "target")
    return (
        rows.groupBy("source", "group")
        .agg(F.sort_array(F.collect_list(member)).alias("members"), F.max("size").alias("longest"))
        .withColumn("luck", F.col("longest") * (F.pmod(F.xxhash64("source", "group", F.lit(seed)), F.lit(1000)) / 1000 - 0.5))
        .withColumn(
            "taken",
            F.expr(
                """aggregate(
                    members,
                    named_struct('lag', 0D, 'luck', cast(luck as double), 'extra', cast(array() as array<int>)),
                    (s, m) -> named_struct(
                        'lag', s.lag - m.minus * m.part + if(m.minus < 0 and s.lag + s.luck - m.minus * m.part >= -m.minus / 2, m.minus, 0),
                        'luck', 0D,
                        'extra', concat(s.extra, array(if(m.minus < 0 and s.lag + s.luck - m.minus * m.part >= -m.minus / 2, 1, 0)))
                    ),
                    s -> s.extra
                )"""
            ),
        )
        .select(F.explode(F.arrays_zip("members", "taken")).alias("x"))
        .select(
            F.col("x.members.doc_id").alias("doc_id"),
            (-F.col("x.members.minus")).alias("size"),
            F.col("x.members.source_size").alias("source_size"),
            F.col("x.members.target").alias("target"),
            F.when(F.col("x.members.minus") == 0, 0).otherwise(F.col("x.members.whole") + F.col("x.taken")).cast("int").alias("times"),
        )
    )


def mixed_documents(documents: DataFrame, weights: list[float], epochs: float, seed: int = 17) -> DataFrame:
    """The documents of the mix: each as many times as it enters, with its own columns."""
    times = repetitions(document_sizes(documents), weights, epochs, seed).where("times > 0").select("doc_id", "times")
    # The row travels in one column, so that its names can't clash.
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(times.dropDuplicates(["doc_id"]), "doc_id")
    repeated = rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
    return repeated.unionByName(documents.where("doc_id is null"))
