"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one item from the start, so exact copies
cost nothing further. An item is described by its set's size, a hashed bitmap
of the set, and its `KEYS` smallest shingle hashes. Two sets with a similarity
of t share none of these with a chance of (1 - t) ** KEYS at most: 1e-17 for
0.8, as rare as a collision of the 64-bit hashes themselves. Items that share
a key meet in one of two ways:

* Keys that few items have (`RARE` at most) form small tiles, sorted by size.
* Items most of whose keys are common (large groups of near copies, or texts
  made mostly of a passage that many share) meet in tiles banded by set size,
  cut into blocks of bounded length. Such a block carries its sets, compares
  every pair that isn't connected yet, and gives only the links that connect.

In both, sizes and the bitmaps' bit counts bound the overlap from above, and
only pairs that the bound lets through have their sorted sets intersected. The
links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import likely_in, written
from ledgerline.llm.text import mixed, ngram_hashes, pieces, word_slices

KEYS = 24
RARE = 16
# An item with this many rare or unique keys shares one of them with any true
# partner: that all are among the partner's missing shingles has a chance of 1e-7.
ENOUGH = 17
BITS = 1024
# Most members, on average, of all sets in a block.
BLOCK = 2_000_000


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word shingles; a shorter text is one shingle."""
    return np.unique(ngram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def bitmap(members: np.ndarray) -> np.ndarray:
    """The set's bitmap: one bit for each hash value modulo `BITS`."""
    bits = np.zeros(BITS, np.uint8)
    bits[(members >> np.uint64(3)).astype(np.int64) % BITS] = 1
    return np.packbits(bits).view(np.uint64)


def overlap_bound(sizes: np.ndarray, maps: np.ndarray, size: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The most that each set can share with another, from sizes and bitmaps.

    A bit that only one bitmap has stands for a member that only it has.
    """
    only_these = np.bitwise_count(maps & ~own).sum(axis=-1, dtype=np.int64)
    only_own = np.bitwise_count(own & ~maps).sum(axis=-1, dtype=np.int64)
    return np.minimum(sizes - only_these, size - only_own)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least `percent` of their union."""
    place = np.searchsorted(b, a)
    shared = int((b[np.minimum(place, len(b) - 1)] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def may_link(shared: np.ndarray, sizes: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Whether `shared` members would make two sets of these sizes similar."""
    return (100 + percent) * shared >= percent * (sizes + size)


PROFILE = {"doc_id": pa.int64(), "n": pa.int64(), "print_a": pa.int64(), "print_b": pa.int64(), "bits": pa.binary(), "keys": pa.list_(pa.int64())}
PROFILE_COLUMNS = "doc_id long, n long, print_a long, print_b long, bits binary, keys array<long>"


def profile(doc_id: int, members: np.ndarray) -> tuple:
    """A set's size, fingerprint, bitmap and smallest members; an empty set is like no other."""
    signed = members.view(np.int64)
    prints = (int(signed.sum()), int(mixed(members).view(np.int64).sum())) if len(members) else (doc_id, -1)
    return doc_id, len(members), *prints, bitmap(members).tobytes(), signed[:KEYS].tolist()


def each_set(documents: DataFrame, n: int, describe, columns: str, types: dict[str, pa.DataType]) -> DataFrame:
    """A row for each text: what `describe` makes of its doc_id and shingle set."""
    schema = pa.schema(list(types.items()))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                hashes, ends = word_slices(part.column(1).to_pylist())
                rows = [describe(i, shingle_set(hashes[a:b], n)) for i, a, b in zip(part.column(0).to_pylist(), ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sets, columns)


def with_members(items: DataFrame, documents: DataFrame, n: int) -> DataFrame:
    """(item, members): the sorted sets of the given items, from their texts."""
    texts = likely_in(documents.select("doc_id", "text"), "doc_id", items)
    sets = each_set(texts, n, lambda i, s: (i, s.tobytes()), "item long, members binary", {"item": pa.int64(), "members": pa.binary()})
    return sets.join(items, "item", "left_semi")


def _tile_pairs(percent: int):
    """Pairs of a tile that the bound lets through, smaller id first."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0).to_pylist():
                ids = np.array([m["item"] for m in members])
                sizes = np.array([m["n"] for m in members])
                maps = np.frombuffer(b"".join(m["bits"] for m in members), np.uint64).reshape(len(members), -1)
                for i in range(len(members) - 1):
                    bound = overlap_bound(sizes[i + 1 :], maps[i + 1 :], sizes[i], maps[i])
                    other = ids[i + 1 :][may_link(bound, sizes[i + 1 :], sizes[i], percent)]
                    a += np.minimum(other, ids[i]).tolist()
                    b += np.maximum(other, ids[i]).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return pairs


def rare_links(items: DataFrame, keyed: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between items that share a rare key."""
    tiles = (
        keyed.where(f"holders between 2 and {RARE}")
        .join(items.select("item", "n", "bits"), "item")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("n", "item", "bits"))).alias("members"))
        .select("members")
    )
    pairs = written(tiles.mapInArrow(_tile_pairs(percent), "a long, b long").distinct(), "pairs")
    sets = written(with_members(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct(), documents, n), "sets")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2), batch.column(3))
            true = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(true, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("item").alias("a"), F.col("members").alias("a_members")), "a")
        .join(sets.select(F.col("item").alias("b"), F.col("members").alias("b_members")), "b")
        .select("a", "b", "a_members", "b_members")
        .mapInArrow(verified, "a long, b long")
    )


def connecting_links(
    ids: np.ndarray, sizes: np.ndarray, maps: np.ndarray, sets: list[np.ndarray], first: int, percent: int
) -> list[tuple[int, int]]:
    """Links that connect a list of items, each group by few.

    Compared are the pairs of an item before place `first` with one from there
    on, or all pairs where `first` is 0. Items that are connected by now aren't
    compared again, so a group of copies takes about one intersection an item.
    """
    group, links = np.arange(len(ids)), []
    for i in range(first, len(ids)):
        others = slice(0, first or i)
        bound = overlap_bound(sizes[others], maps[others], sizes[i], maps[i])
        left = np.flatnonzero(may_link(bound, sizes[others], sizes[i], percent) & (group[others] != group[i]))
        while len(left):
            j, left = left[0], left[1:]
            if similar(sets[i], sets[j], percent):
                group[group == group[i]] = group[j]
                links.append((ids[i], ids[j]))
                left = left[group[left] != group[i]]
    return links


def common_links(items: DataFrame, keyed: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between items that have too few rare keys to be sure to meet by one.

    Where a set is so small that no similar one has more than `KEYS` members,
    all members of both are keys, and a true partner lacks no more of them than
    the similarity allows.
    """
    rare = keyed.groupBy("item").agg(F.count_if(F.col("holders") <= RARE).alias("rare"))
    open_items = items.join(rare, "item").where(
        f"rare < {ENOUGH} and not (100 * n <= {percent * KEYS} and 100 * rare > {100 - percent} * n)"
    )
    band = F.floor(F.log("n") / float(np.log(100 / percent) * 1.000001)).cast("int")
    banded = open_items.select("item", "n", "bits", band.alias("band"))
    blocks = banded.groupBy("band").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    rows = written(
        banded.join(with_members(open_items.select("item").distinct(), documents, n), "item")
        .join(blocks, "band")
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
        .drop("blocks"),
        "banded",
    )
    # Blocks are few: one for each `BLOCK` members. Similar sets lie in one band or in neighbouring ones.
    own = rows.select("band", "block").distinct()
    next_band = own.select(F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"), F.col("band").alias("to_band"), F.col("block").alias("to_block"))
    meetings = own.join(next_band, "band").where("to_band > band or to_block >= block")
    first = rows.join(meetings, ["band", "block"])
    to = rows.withColumnsRenamed({"band": "to_band", "block": "to_block"}).join(meetings, ["to_band", "to_block"])
    key = ["band", "block", "to_band", "to_block"]

    def meet(where: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
        same = where[0].as_py() == where[2].as_py() and where[1].as_py() == where[3].as_py()
        table = a if same else pa.concat_tables([a, b.rename_columns(a.column_names)])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["members"]]
        maps = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(sets), -1)
        links = connecting_links(table["item"].to_numpy(), table["n"].to_numpy(), maps, sets, 0 if same else len(a), percent)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))], names=["a", "b"])

    columns = ["item", "n", "bits", "members", *key]
    # Both sides come from one table; new names for its columns keep them apart.
    to = to.select([F.col(c).alias(f"to_{c}") for c in columns])
    return first.select(columns).groupBy(key).cogroup(to.groupBy([f"to_{c}" for c in key])).applyInArrow(meet, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (doc_id, text).

    Documents link when their sets of `words`-word shingles share at least
    `percent` of their union; component_id is the smallest doc_id that links
    lead to. A text with fewer words is one shingle; one without words has an
    empty set, links with nothing and is its own component. Rows that share a
    doc_id count as one document that has all their texts.
    """
    rows = written(each_set(documents, words, profile, PROFILE_COLUMNS, PROFILE), "profiles")
    same = ["n", "print_a", "print_b"]
    items = written(
        rows.groupBy(same).agg(F.min("doc_id").alias("item"), F.first("bits").alias("bits"), F.first("keys").alias("keys")), "items"
    )
    each_key = items.where("item is not null").select("item", F.explode("keys").alias("key"))
    keyed = written(each_key.join(each_key.groupBy("key").agg(F.count(F.lit(1)).alias("holders")), "key"), "keys")
    links = rare_links(items, keyed, documents, words, percent).union(common_links(items, keyed, documents, words, percent))
    groups = connected_components(links)
    named = items.drop("bits", "keys").join(groups.withColumnRenamed("node", "item"), "item", "left")
    return rows.join(named, same).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "item").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` without those that have a near-duplicate with a smaller doc_id in their group.

    Documents without a doc_id are compared with nothing and stay.
    """
    numbered = documents.where("doc_id is not null")
    kept = near_duplicates(numbered, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    return numbered.join(kept, "doc_id", "left_semi").unionByName(documents.where("doc_id is null"))
