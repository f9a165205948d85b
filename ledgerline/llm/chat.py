"""Rendering logged conversations, each once and in its longest form.

A chat service that logs the whole conversation after every turn leaves a
row set for each state it went through. Such a snapshot is a prefix of a
longer conversation. Every conversation gets a chain of hashes, one for each
prefix; one whose last hash is another's earlier hash is dropped by an
anti-join, and of equal conversations the smallest id stays. What is left is
rendered as text with role markers.

Turns are taken in order of `turn`, nulls first, then role and text; repeated
rows of a conversation count once. A null role or text is an empty one. Rows
without a `conv_id` belong to no conversation and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}\n"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the ordered turns of each conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, hashes): hash i stands for the first i + 1 turns.

    Two chains with different seeds make a 128-bit hash.
    """
    step = """struct(
        xxhash64(s[size(s) - 1].a, t.role, t.text) as a,
        xxhash64(t.text, 7, t.role, s[size(s) - 1].b) as b)"""
    chain = f"""slice(aggregate(
        turns, array(struct(0L as a, 0L as b)), (s, t) -> concat(s, array({step}))), 2, size(turns))"""
    return turns.select("conv_id", F.expr(chain).alias("hashes"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_copies): conversations that are no prefix of a longer one, equal ones once."""
    hashes = prefix_hashes(turns)
    whole = hashes.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")
    )
    shorter = hashes.select(F.explode(F.expr("slice(hashes, 1, size(hashes) - 1)")).alias("hash")).distinct()
    return whole.join(shorter, "hash", "left_anti").select("conv_id", "n_copies")


def rendered_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text) of every maximal conversation."""
    turns = turn_lists(conversations)
    before, between = TURN.split("{role}")
    middle, after = between.split("{text}")
    text = F.array_join(
        F.transform("turns", lambda t: F.concat(F.lit(before), t["role"], F.lit(middle), t["text"], F.lit(after))), ""
    )
    return turns.join(maximal_conversations(turns), "conv_id").select(
        "conv_id", F.size("turns").alias("n_turns"), "n_copies", text.alias("text")
    )
