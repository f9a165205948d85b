"""Near-duplicate documents by SuperMinHash signatures of their word shingles.

A signature has `SIZE` registers. Each shingle deals itself a random permutation
of them, one register a step, and offers step number plus a random fraction to
the register that it draws; a register keeps the least offer. A shingle thus
ranks all registers instead of drawing for each alone, so their errors partly
cancel out, and dealing stops as soon as every register holds less than the
next step could offer, which long texts reach after a few steps.

Documents with equal sets are one item. Items whose signatures agree in one
of `BANDS` bands of `ROWS` registers share a bucket; sets with a similarity of
0.85 share none with a chance of 1e-6. A bucket's links are found in two turns:

* Every item is held against the bucket's first one. That finds large groups of
  near copies in one comparison an item.
* Items outside the bucket's largest component then meet all others, in blocks of
  bounded length. Only those whose signatures promise a link to another
  component bring their sets.

Every link is confirmed on the full sorted sets, and a distributed union-find
turns links into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shingle_join import shingle_set, similar, with_members
from ledgerline.llm.tables import written
from ledgerline.llm.text import ODD, mixed, pieces, word_slices

BANDS, ROWS = 24, 5
SIZE = BANDS * ROWS
# Bits of an offer's random fraction.
FRACTION = 40
# Shingles that deal at once, and most items, on average, on each side of a block.
DEALERS, BLOCK = 100_000, 1000
# Registers by which an agreement may fall short of its mean: over six standard deviations.
SLACK = 25


def signatures(members: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The registers of `count` sets, given all their members and the set that owns each."""
    least = np.full(count * SIZE, SIZE << FRACTION, np.int64)
    seeds = mixed(np.arange(1, SIZE + 1, dtype=np.uint64))
    for start in range(0, len(members), DEALERS):
        dealing, sets = members[start : start + DEALERS], owner[start : start + DEALERS]
        order = np.tile(np.arange(SIZE, dtype=np.uint8), (len(dealing), 1))
        rows = np.arange(len(dealing))
        for step in range(SIZE):
            luck = mixed(dealing[rows] + seeds[step])
            draw = step + ((luck & np.uint64(0xFFFFFF)) * np.uint64(SIZE - step) >> np.uint64(24)).astype(np.int64)
            register = order[rows, draw]
            order[rows, draw] = order[rows, step]
            offer = (step << FRACTION) + (luck >> np.uint64(64 - FRACTION)).astype(np.int64)
            np.minimum.at(least, sets[rows] * SIZE + register, offer)
            unfinished = least.reshape(count, SIZE).max(axis=1) >= (step + 1) << FRACTION
            rows = rows[unfinished[sets[rows]]]
            if not len(rows):
                break
    return least.reshape(count, SIZE)


def bands(registers: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    parts = mixed(registers.view(np.uint64)).reshape(len(registers), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * ODD + parts[:, :, i])
    return keys


def marks(registers: np.ndarray) -> np.ndarray:
    """One byte for each register: equal for equal ones, and for one in 256 others."""
    return (mixed(registers.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def promising(own: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether signatures agree so often that the sets may have the similarity."""
    return (own == others).sum(axis=-1) >= SIZE * percent / 100 - SLACK


PROFILE = "doc_id long, n long, print_a long, print_b long, marks binary, keys array<long>"


def profiles(documents: DataFrame, words: int) -> DataFrame:
    """Size, fingerprint, marks and bands of every document's shingle set; an empty set has no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, ends = word_slices(part.column(1).to_pylist())
                sets = [shingle_set(hashes[a:b], words) for a, b in zip(ends, ends[1:])]
                sizes = np.array([len(s) for s in sets])
                members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                registers = signatures(members, owner, len(sets))
                prints = np.zeros((2, len(sets)), np.uint64)
                np.add.at(prints[0], owner, members)
                np.add.at(prints[1], owner, mixed(members))
                keys = bands(registers)[sizes > 0].view(np.int64)
                bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                columns = [
                    part.column(0),
                    pa.array(sizes),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.array([m.tobytes() for m in marks(registers)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "print_a", "print_b", "marks", "keys"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, PROFILE)


def confirmed(pairs: DataFrame, items: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of some pairs (a, b) of items whose full sets are similar."""

    def keep(test: Callable) -> Callable:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                true = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
                yield batch.select(["a", "b"]).filter(pa.array(true, pa.bool_()))

        return rows

    def both_sides(table: DataFrame, column: str, rows: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            rows = rows.join(table.select(F.col("item").alias(end), F.col(column).alias(f"of_{end}")), end)
        return rows.select("a", "b", "of_a", "of_b")

    alike = keep(lambda x, y: bool(promising(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8), percent)))
    same = keep(lambda x, y: similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent))
    left = written(both_sides(items, "marks", pairs).mapInArrow(alike, "a long, b long"), "pairs")
    sets = written(with_members(left.select(F.explode(F.array("a", "b")).alias("item")).distinct(), documents, words), "sets")
    return written(both_sides(sets, "members", left).mapInArrow(same, "a long, b long"), "links")


def open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, item, component, main) for buckets that may still hold links.

    Those are the buckets whose items, but for the first, which has met all,
    lie in several components. `main` tells items of the largest one.
    """
    named = (
        buckets.where("item != first")
        .join(groups.select(F.col("node").alias("item"), "component"), "item", "left")
        .select("key", "item", F.coalesce("component", "item").alias("component"))
    )
    sizes = named.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("components"))
    return named.join(largest.where("components > 1"), "key").select(
        "key", "item", "component", (F.col("component") == F.col("largest.component")).alias("main")
    )


def blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of every bucket to blocks in which each pair outside the largest component meets once.

    One side of a block has a part of all items, the other a part of those
    outside the largest component. Small buckets share a task.
    """
    sizes = rows.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.ceil(F.count_if(~F.col("main")) / BLOCK).cast("int").alias("outer_parts")
    )
    spot = F.xxhash64("item")
    placed = rows.join(sizes, "key").withColumns({"part": F.pmod(spot, "parts").cast("int"), "outer_part": F.pmod(spot, "outer_parts").cast("int")})
    inner = placed.withColumn("outer", F.lit(False)).withColumn("outer_part", F.explode(F.expr("sequence(0, outer_parts - 1)")))
    outer = placed.where("not main").withColumn("outer", F.lit(True)).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    return inner.unionByName(outer).drop("parts", "outer_parts", "main")


def in_blocks(rows: DataFrame, tasks: int, meet: Callable, columns: str) -> DataFrame:
    """Apply `meet` to the two sides of every block; each task gets many small blocks or one large one."""
    schema = [c.split()[0] for c in columns.split(", ")]

    def each(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("part", "ascending"), ("outer_part", "ascending"), ("outer", "ascending"), ("item", "ascending")])
        where = np.stack([table[c].to_numpy() for c in ("key", "part", "outer_part")])
        cuts = np.flatnonzero(np.r_[True, (where[:, 1:] != where[:, :-1]).any(axis=0), True])
        outer, out = table["outer"].to_numpy(), []
        for start, end in zip(cuts, cuts[1:]):
            middle = start + int((~outer[start:end]).sum())
            if start < middle < end:
                out += meet(table.slice(start, middle - start), table.slice(middle, end - middle))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * len(schema))], names=schema)

    task = F.pmod(F.xxhash64("key", "part", "outer_part"), F.lit(tasks))
    return rows.withColumn("task", task).groupBy("task").applyInArrow(each, columns)


def remaining_links(rows: DataFrame, items: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components within the given buckets, each pair of components by few."""

    def matrix(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(table), SIZE)

    def candidates(inner: pa.Table, outer: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """For each item of the outer side, the places of promising ones in other components."""
        maps, component, sizes = matrix(inner), inner["component"].to_numpy(), inner["n"].to_numpy()
        for i, (own, group, n) in enumerate(zip(matrix(outer), outer["component"].to_numpy(), outer["n"].to_numpy())):
            near = np.flatnonzero((component != group) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)))
            yield i, near[promising(own, maps[near], percent)]

    def hopeful(inner: pa.Table, outer: pa.Table) -> list[tuple[int, int]]:
        found = set()
        for i, places in candidates(inner, outer):
            if len(places):
                found.add(outer["item"][i].as_py())
                found.update(inner["item"].to_numpy()[places].tolist())
        key = inner["key"][0].as_py()
        return [(key, item) for item in found]

    def links(inner: pa.Table, outer: pa.Table) -> list[tuple[int, int]]:
        ids, group, out = inner["item"].to_numpy(), {}, []

        def root(component: int) -> int:
            while component in group:
                component = group[component]
            return component

        for i, places in candidates(inner, outer):
            own, mine = np.frombuffer(outer["members"][i].as_buffer(), np.uint64), outer["component"][i].as_py()
            for j in places.tolist():
                a, b = root(mine), root(inner["component"][j].as_py())
                if a != b and similar(own, np.frombuffer(inner["members"][j].as_buffer(), np.uint64), percent):
                    group[max(a, b)] = min(a, b)
                    out.append((outer["item"][i].as_py(), int(ids[j])))
        return out

    signed = rows.join(items.select("item", "n", "marks"), "item")
    tasks = rows.count() // BLOCK + 1
    open_items = written(in_blocks(blocks(signed), tasks, hopeful, "key long, item long").distinct(), "hopeful")
    sets = written(with_members(open_items.select("item").distinct(), documents, words), "sets")
    carried = signed.join(open_items, ["key", "item"]).join(sets, "item")
    return in_blocks(blocks(carried), open_items.count() // BLOCK + 1, links, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text).

    Documents link when their sets of `words`-word shingles share at least
    `percent` of their union; component_id is the smallest doc_id that links
    lead to, and the document with that id is kept. A text with fewer words is
    one shingle; one without words has an empty set and links with nothing.
    Rows that share a doc_id are versions of one document: each is judged by its
    own text, and groups that its versions belong to may join. A row without a
    doc_id takes no part: it has no component and is kept.
    """
    rows = written(profiles(documents, words), "profiles")
    same = ["n", "print_a", "print_b"]
    numbered = rows.where("n > 0 and doc_id is not null")
    items = written(
        numbered.groupBy(same).agg(F.min("doc_id").alias("item"), F.first("marks").alias("marks"), F.first("keys").alias("keys")), "items"
    )
    each = items.select("item", F.explode("keys").alias("key"))
    shared = each.groupBy("key").agg(F.min("item").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = written(each.join(shared.drop("size"), "key"), "buckets")
    links = confirmed(buckets.where("item != first").select(F.col("first").alias("a"), F.col("item").alias("b")).distinct(), items, documents, words, percent)
    rest = written(open_buckets(buckets, connected_components(links)), "open")
    links = links.union(remaining_links(rest, items, documents, words, percent))

    groups = connected_components(links).select(F.col("node").alias("item"), "component")
    named = items.select("item", *same).join(groups, "item", "left").select(*same, F.coalesce("component", "item").alias("component"))
    # The few rows without a usable set keep to themselves.
    usable = F.expr("n > 0 and doc_id is not null")
    component = F.when(usable, F.col("component")).otherwise(F.col("doc_id"))
    return rows.join(named, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
