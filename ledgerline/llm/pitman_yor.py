"""A hierarchical Pitman-Yor language model, and what it makes of every document.

The hierarchy has two levels of restaurants over a uniform distribution of all
known words, the end of a text and one unknown word:

* one restaurant for each context, which is the word before; a text begins
  after the end of another. Its customers are the words that follow there.
* the restaurant of all words, their parent. Its customers are the tables that
  the contexts have opened, so a word counts by the contexts it follows rather
  than by how often it does.

Who sits where is sampled by Gibbs: in each sweep the tables of every dish are
drawn anew, and then the parent's. After some sweeps the predictive
probabilities of several are averaged. What the dishes of a context share is
how attractive its next table is. That is drawn first, from a gamma
distribution; given it, the dishes are independent of each other, so those of a
frequent context can be seated in several places.

Words fall into groups by a 64-bit hash. The pairs of a context's group and a
word's group are a cell, and there are more groups where there is more text. A
cell holds its pairs as packed columns in one row and numbers its words itself.
Between sweeps only values of words travel: each group tells its cells the
values of the words that they have, and they return numbers of tables. A pair
that occurs once always has one table, so only repeated pairs are seated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerline.llm.tables import discard, written
from ledgerline.llm.text import pieces, word_hashes, words_of

END = b""  # closes every text; no word is empty
BLOCK_BYTES = 16_000_000
# Bytes of text whose pairs are a cell, on average.
CELL_BYTES = 20_000_000
# Most customers of a dish whose tables are drawn from the exact distribution.
EXACT = 1024


@dataclass(frozen=True)
class Sampling:
    """Sweeps before sampling, samples averaged, and the concentration parameter."""

    burn_in: int = 3
    samples: int = 5
    strength: float = 1.0
    seed: int = 3


def discount(once: int, twice: int) -> float:
    """The usual estimate from the numbers of dishes that one and two customers have."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


@lru_cache(maxsize=4)
def ways(d: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: the ways to seat c customers at t tables, for c up to `EXACT`."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[0, 0] = 0.0
    tables = np.arange(EXACT + 1)
    for c in range(EXACT):
        with np.errstate(divide="ignore"):
            joined = out[c] + np.log(np.where(tables <= c, np.maximum(c - d * tables, 0), 0))
        out[c + 1] = np.logaddexp(joined, np.concatenate([[-np.inf], out[c, :-1]]))
    return out


def seat(customers: np.ndarray, room: np.ndarray, p: np.ndarray, d: float, random: np.random.Generator, apart: bool = False) -> np.ndarray:
    """Draw the number of tables that each dish's customers take, given all other dishes' tables.

    `room` is strength + d * other tables, and `p` the dish's probability in the
    parent. With `apart`, `room` is the weight of any new table instead, however
    many there are. Up to `EXACT` customers the draw is from the exact distribution;
    beyond, from its limit for many customers, a negative binomial (with `apart`, a Poisson) that
    differs by less than a percent for discounts of 0.7 and more.
    """
    tables = np.minimum(customers, 1)
    many = customers > EXACT
    if many.any():
        if apart:
            extra = random.poisson(room[many] / d * p[many])
        else:
            extra = random.negative_binomial(1 + room[many] / d, 1 - np.minimum(p[many], 1 - 1e-9))
        tables[many] = np.minimum(1 + extra, customers[many])
    order = np.argsort(customers, kind="stable")
    counts, starts = np.unique(customers[order], return_index=True)
    for c, start, end in zip(counts, starts, np.append(starts[1:], len(order))):
        if 1 < c <= EXACT:
            t = np.arange(c)
            for rows in np.array_split(order[start:end], 1 + (end - start) * c // 1_000_000):
                weight = np.log(room[rows, None] + (0 if apart else d) * t).cumsum(axis=1) + np.log(p[rows, None]) * (t + 1) + ways(d)[c, 1 : c + 1]
                up_to = np.exp(weight - weight.max(axis=1, keepdims=True)).cumsum(axis=1)
                tables[rows] = 1 + (up_to < random.random((len(rows), 1)) * up_to[:, -1:]).sum(axis=1)
    return tables


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, or 64-bit patterns, with their bytes sorted by place and compressed."""
    places = np.ascontiguousarray(values).astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8)
    used = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    head = (len(values) << 8 | used).to_bytes(8, "little")
    return head + pa.compress(places[:, :used].T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The 64-bit numbers that `packed` was given, unsigned."""
    size, used = divmod(int.from_bytes(data[:8], "little"), 256)
    out = np.zeros((size, 8), np.uint8)
    if size * used:
        out[:, :used] = np.frombuffer(pa.decompress(data[8:], size * used, codec="zstd"), np.uint8).reshape(used, size).T
    return out.view(np.uint64).ravel()


def numbers(data: bytes) -> np.ndarray:
    """Packed whole numbers, signed."""
    return unpacked(data).view(np.int64)


def rising(values: np.ndarray) -> bytes:
    """Sorted numbers, packed by their differences."""
    return packed(np.diff(values.astype(np.uint64, copy=False), prepend=np.uint64(0)))


def risen(data: bytes) -> np.ndarray:
    """The numbers that `rising` was given, unsigned."""
    return np.cumsum(unpacked(data), dtype=np.uint64)


def fractions(values: np.ndarray) -> bytes:
    """Numbers packed in single precision."""
    return packed(values.astype(np.float32).ravel().view(np.uint32))


def fractions_of(data: bytes) -> np.ndarray:
    """The numbers that `fractions` was given."""
    return unpacked(data).astype(np.uint32).view(np.float32).astype(np.float64)


def row_of(values: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], schema=schema)


KINDS = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()), "array<binary>": pa.list_(pa.binary())}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns given as for Spark."""
    return pa.schema([(name, KINDS[kind]) for name, kind in (c.split(" ") for c in columns.split(", "))])


# Pairs are numbered context * number of words + word, within the words of their row.
DEALT = "i long, j long, block long, contexts binary, words binary, pairs binary, times binary"
USES = "uses binary, documents binary, doc_ids array<long>, held_out array<boolean>"
CELL = "i long, j long, contexts binary, words binary, n binary, alone_followed binary, alone_follows binary, once long, twice long"
SEATS = "i long, j long, n_contexts long, n_words long, pairs binary, customers binary, taken binary, followed binary, follows binary"
GROUP = (
    "g long, n binary, alone_followed binary, alone_follows binary, tables binary, customers binary, opened binary, history array<binary>, "
    "as_word array<long>, others array<long>, places array<binary>, kinds long, once long, twice long, all_customers long, all_tables long"
)
VALUES = "i long, j long, kind long, n binary, value binary"


def dealt_pairs(documents: DataFrame, groups: int, with_uses: bool) -> DataFrame:
    """A row for each block of texts and cell: the words and pairs there, and how often training text has each pair.

    `with_uses` adds which documents of the block use each pair; the block's first row names them.
    """
    columns = f"{DEALT}, {USES}" if with_uses else DEALT
    schema = arrow_schema(columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", BLOCK_BYTES):
                known, each = defaultdict(count().__next__), []
                end = known[END]
                for text in part.column(2).to_pylist():
                    own = [*words_of(text), END]
                    each.append(np.fromiter(map(known.__getitem__, own), np.int64, len(own)))
                tokens, document = np.concatenate(each), np.repeat(np.arange(len(each)), [len(x) for x in each])
                held_out = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                hashes = word_hashes(list(known))
                order = np.argsort(hashes)
                place = np.argsort(order)
                hashes, word = hashes[order], place[tokens]
                # Every text ends with the end token, so the token before a text's first is one.
                context = np.concatenate([[place[end]], word[:-1]])
                group = (hashes % np.uint64(groups)).astype(np.int64)
                cell = group[context] * groups + group[word]
                by_cell = np.argsort(cell.astype(np.int32), kind="stable")
                found, starts = np.unique(cell[by_cell], return_index=True)
                names = {"doc_ids": part.column(0).to_pylist(), "held_out": held_out.tolist()}
                for c, own in zip(found.tolist(), np.split(by_cell, starts[1:])):
                    contexts, at_context = np.unique(context[own], return_inverse=True)
                    words, at_word = np.unique(word[own], return_inverse=True)
                    pair = at_context * len(words) + at_word
                    by_pair = np.argsort(pair, kind="stable")
                    pair, own = pair[by_pair], own[by_pair]
                    first = np.flatnonzero(np.diff(pair, prepend=-1))
                    row = {
                        "i": c // groups, "j": c % groups, "block": block, "contexts": rising(hashes[contexts]), "words": rising(hashes[words]),
                        "pairs": rising(pair[first]), "times": packed(np.add.reduceat((~held_out[document[own]]).astype(np.int64), first)),
                    }
                    if with_uses:
                        row |= {"uses": packed(np.diff(first, append=len(pair))), "documents": packed(document[own]), **names}
                        names = {}
                    yield row_of(row, schema)
                block += 1

    return documents.select("doc_id", "held_out", "text").mapInArrow(deal, columns)


def by_cell(rows: DataFrame, groups: int) -> GroupedData:
    """Rows of each cell together. They are few and small but take long, so no task gets more than chance gives it."""
    return rows.repartition(2 * groups**2, "i", "j").groupBy("i", "j")


def by_group(rows: DataFrame, groups: int) -> GroupedData:
    """Rows of each group of words together, dealt likewise."""
    return rows.repartition(2 * groups, "g").groupBy("g")


def united(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """A cell's contexts, words, pairs and customers over all blocks, and where each row's pairs are among them."""
    own = [(risen(c), risen(w)) for c, w in zip(rows["contexts"].to_pylist(), rows["words"].to_pylist())]
    contexts, words = (np.unique(np.concatenate([x[k] for x in own])) for k in (0, 1))
    pairs = []
    for (c, w), pair in zip(own, rows["pairs"].to_pylist()):
        at_context, at_word = np.divmod(risen(pair).view(np.int64), len(w))
        pairs.append(np.searchsorted(contexts, c)[at_context] * len(words) + np.searchsorted(words, w)[at_word])
    every, place = np.unique(np.concatenate(pairs), return_inverse=True)
    times = np.concatenate([numbers(x) for x in rows["times"].to_pylist()])
    customers = np.bincount(place, times, len(every)).astype(np.int64)
    return contexts, words, every, customers, np.split(place, np.cumsum([len(x) for x in pairs])[:-1])


def counted_cells(dealt: DataFrame, n_groups: int) -> DataFrame:
    """A row for each cell with its words, their counts, and its repeated pairs, each at one table."""
    columns = CELL + SEATS.removeprefix("i long, j long")
    schema = arrow_schema(columns)

    def counted(rows: pa.Table) -> pa.Table:
        contexts, words, pairs, customers, _ = united(rows)
        context, word = np.divmod(pairs, len(words))
        once, again = customers == 1, customers > 1
        per_context = lambda which: packed(np.bincount(context[which], minlength=len(contexts)))
        per_word = lambda which: packed(np.bincount(word[which], minlength=len(words)))
        return pa.Table.from_batches([row_of({
            "i": rows["i"][0].as_py(), "j": rows["j"][0].as_py(), "contexts": rising(contexts), "words": rising(words),
            "n": packed(np.bincount(word, customers, len(words)).astype(np.int64)), "alone_followed": per_context(once), "alone_follows": per_word(once),
            "once": int(once.sum()), "twice": int((customers == 2).sum()), "n_contexts": len(contexts), "n_words": len(words),
            "pairs": rising(pairs[again]), "customers": packed(customers[again]), "taken": packed(np.zeros(again.sum(), np.int64)),
            "followed": per_context(again), "follows": per_word(again),
        }, schema)])

    return by_cell(dealt, n_groups).applyInArrow(counted, columns)


def word_groups(cells: DataFrame, n_groups: int) -> DataFrame:
    """A row for each group of words: their counts, and where the words of each of its cells are among them."""
    schema = arrow_schema(GROUP)
    none = F.lit(None).cast("binary")
    told = cells.select(F.col("i").alias("g"), F.lit(0).cast("long").alias("as_word"), F.col("j").alias("other"), F.col("contexts").alias("words"), none.alias("n"), F.col("alone_followed").alias("alone"), F.col("followed").alias("more")).union(
        cells.select("j", F.lit(1).cast("long"), "i", "words", "n", "alone_follows", "follows")
    )

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        own = [risen(r["words"]) for r in rows]
        words = np.unique(np.concatenate(own))
        places = [np.searchsorted(words, x) for x in own]
        n, alone, customers = np.zeros(len(words), np.int64), np.zeros((2, len(words)), np.int64), np.zeros(len(words), np.int64)
        for r, place in zip(rows, places):
            alone[r["as_word"]][place] += numbers(r["alone"])
            if r["as_word"]:
                n[place] += numbers(r["n"])
                customers[place] += numbers(r["alone"]) + numbers(r["more"])
        known = int((n > 0).sum())
        return pa.Table.from_batches([row_of({
            "g": rows[0]["g"], "n": packed(n), "alone_followed": packed(alone[0]), "alone_follows": packed(alone[1]), "tables": packed(np.minimum(n, 1)),
            "history": [], "as_word": [r["as_word"] for r in rows], "others": [r["other"] for r in rows], "places": [rising(x) for x in places],
            "kinds": known, "once": int((customers == 1).sum()), "twice": int((customers == 2).sum()), "all_customers": int(n.sum()), "all_tables": known,
        }, schema)])

    return by_group(told, n_groups).applyInArrow(gather, GROUP)


@dataclass(frozen=True)
class Parent:
    """The restaurant of all words: its discount, its customers and tables, and the number of known words."""

    discount: float
    customers: int
    tables: int
    kinds: int

    def chances(self, customers: np.ndarray, tables: np.ndarray, strength: float) -> np.ndarray:
        """Probabilities of words with so many customers and tables."""
        uniform = (strength + self.discount * self.tables) / (self.kinds + 1)
        return (customers - self.discount * tables + uniform) / (strength + self.customers)


def parent_seated(groups: DataFrame, cells: DataFrame, n_groups: int, parent: Parent, how: Sampling, sweep: int) -> DataFrame:
    """`groups` with the parent's tables drawn anew, for the tables that the contexts in `cells` have opened."""
    schema = arrow_schema(GROUP)
    told = cells.select(F.col("i").alias("g"), F.lit(0).cast("long").alias("as_word"), F.col("j").alias("other"), F.col("followed").alias("tables")).union(
        cells.select("j", F.lit(1).cast("long"), "i", "follows")
    )

    def draw(group: pa.Table, told: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        sums = [numbers(row["alone_followed"]), numbers(row["alone_follows"])]
        places = dict(zip(zip(row["as_word"], row["others"]), row["places"]))
        for r in told.to_pylist():
            sums[r["as_word"]][risen(places[r["as_word"], r["other"]]).view(np.int64)] += numbers(r["tables"])
        opened, customers = sums
        room = how.strength + parent.discount * (parent.tables - numbers(row["tables"]))
        random = np.random.default_rng([how.seed, 2 * sweep, row["g"]])
        tables = seat(customers, room, np.full(len(customers), 1 / (parent.kinds + 1)), parent.discount, random)
        row |= {"tables": packed(tables), "customers": packed(customers), "opened": packed(opened), "all_customers": int(customers.sum()), "all_tables": int(tables.sum())}
        if sweep > how.burn_in:
            row["history"] += [row["opened"], row["customers"], row["tables"]]
        return pa.Table.from_batches([row_of(row, schema)])

    return by_group(groups, n_groups).cogroup(by_group(told, n_groups)).applyInArrow(draw, GROUP)


def told_cells(groups: DataFrame, values: Callable[[dict], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """For each cell and role, counts and values of its words; `values` makes both from a group's row, for contexts and for words.

    Values have a row for each word.
    """
    schema = arrow_schema(VALUES)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                by_role = values(row)
                for role, other, place in zip(row["as_word"], row["others"], row["places"]):
                    n, value = (x[risen(place).view(np.int64)] for x in by_role[role])
                    i, j = (other, row["g"]) if role else (row["g"], other)
                    yield row_of({"i": i, "j": j, "kind": role, "n": packed(n), "value": fractions(value.T)}, schema)

    return groups.mapInArrow(tell, VALUES)


def contexts_seated(cells: DataFrame, groups: DataFrame, n_groups: int, d: float, parent: Parent, how: Sampling, sweep: int) -> DataFrame:
    """`cells` with the tables of all repeated pairs drawn anew."""
    schema = arrow_schema(SEATS)

    def values(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        opened, customers = numbers(row["opened"]), numbers(row["customers"])
        random = np.random.default_rng([how.seed, 2 * sweep + 1, row["g"]])
        # Only words in repeated pairs are asked for.
        pull = np.where(opened > numbers(row["alone_followed"]), random.gamma(how.strength / d + opened), 0)
        chance = np.where(customers > numbers(row["alone_follows"]), parent.chances(customers, numbers(row["tables"]), how.strength), 0)
        nothing = np.zeros(len(opened), np.int64)
        return [(nothing, pull), (nothing, chance)]

    def draw(cell: pa.Table, told: pa.Table) -> pa.Table:
        row = cell.to_pylist()[0]
        pull, chance = (fractions_of(x["value"]) for x in sorted(told.to_pylist(), key=lambda x: x["kind"]))
        context, word = np.divmod(risen(row["pairs"]).view(np.int64), row["n_words"])
        random = np.random.default_rng([how.seed, 2 * sweep + 1, row["i"], row["j"]])
        tables = seat(numbers(row["customers"]), d * pull[context], chance[word], d, random, apart=True)
        row["followed"] = packed(np.bincount(context, tables, row["n_contexts"]).astype(np.int64))
        row["follows"] = packed(np.bincount(word, tables, row["n_words"]).astype(np.int64))
        if sweep > how.burn_in:
            row["taken"] = packed(numbers(row["taken"]) + tables)
        return pa.Table.from_batches([row_of(row, schema)])

    return by_cell(cells, n_groups).cogroup(by_cell(told_cells(groups, values), n_groups)).applyInArrow(draw, SEATS)


def sampled_model(cells: DataFrame, n_groups: int, how: Sampling) -> tuple[DataFrame, DataFrame, float, list[Parent], int]:
    """Sample both levels from `counted_cells`.

    Returns the cells, the groups of words, the contexts' discount, the parent
    in each sample and the number of training tokens. The cells have each
    repeated pair's number of tables, summed over the samples; the groups'
    history has the tables that each word opened as a context, and its
    customers and tables in the parent.
    """
    total = lambda table, *names: [x or 0 for x in table.agg(*[F.sum(c) for c in names]).first()]
    d = discount(*total(cells, "once", "twice"))
    groups = written(word_groups(cells, n_groups), "words")
    n, kinds, once, twice = total(groups, "all_customers", "kinds", "once", "twice")
    parent, parents = Parent(discount(once, twice), n, kinds, kinds), []
    seats = written(cells.select(*arrow_schema(SEATS).names), "pairs")
    discard(cells)
    for sweep in range(how.burn_in + how.samples + 1):
        if sweep:
            before, seats = seats, written(contexts_seated(seats, groups, n_groups, d, parent, how, sweep), "pairs")
            discard(before)
        before, groups = groups, written(parent_seated(groups, seats, n_groups, parent, how, sweep), "words")
        discard(before)
        parent = Parent(parent.discount, *total(groups, "all_customers", "all_tables"), kinds)
        if sweep > how.burn_in:
            parents.append(parent)
    return seats, groups, d, parents, n


def scores(documents: DataFrame, how: Sampling = Sampling()) -> DataFrame:
    """Score whole texts with a model of those that aren't held out.

    `documents` has doc_id, text and held_out; a null text is empty, a null
    held_out is false. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (unigrams, one added to each count) and score,
    both log10 probabilities. Every word that training text lacks counts as the
    unknown word.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = 1 + math.isqrt(size // CELL_BYTES)
    cells = written(counted_cells(dealt_pairs(documents, n_groups, False), n_groups), "cells")
    seats, groups, d, parents, n = sampled_model(cells, n_groups, how)
    kinds = parents[0].kinds

    def values(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        times, history = numbers(row["n"]), [numbers(x) for x in row["history"]]
        rest = [how.strength + d * opened for opened in history[::3]]
        chance = [p.chances(customers, tables, how.strength) for p, customers, tables in zip(parents, history[1::3], history[2::3])]
        return [(times, np.array(rest).T), (times, np.array(chance).T)]

    model = told_cells(groups, values).union(seats.select("i", "j", F.lit(2).cast("long"), "taken", F.lit(None).cast("binary")))
    part = "block long, documents binary, tokens binary, known binary, base binary, score binary, doc_ids array<long>, held_out array<boolean>"
    part_schema = arrow_schema(part)

    def score(rows: pa.Table, model: pa.Table) -> pa.Table:
        _, words, pairs, customers, places = united(rows)
        of_context, of_word, of_pairs = sorted(model.to_pylist(), key=lambda x: x["kind"])
        context, word = np.divmod(pairs, len(words))
        own = np.where(customers == 1, 1 - d, 0.0)
        own[customers > 1] = customers[customers > 1] - d * numbers(of_pairs["n"]) / how.samples
        rest, chance = (fractions_of(x["value"]).reshape(how.samples, -1) for x in (of_context, of_word))
        for k in range(how.samples):
            own += rest[k][context] * chance[k][word] / how.samples
        each = np.log10(own / (how.strength + numbers(of_context["n"])[context]))
        times = numbers(of_word["n"])
        base = np.log10((times + 1) / (n + kinds + 1))
        out = []
        for k, place in enumerate(places):
            row = {c: rows[c][k].as_py() for c in ("block", "uses", "documents", "doc_ids", "held_out")}
            used = np.repeat(place, numbers(row.pop("uses")))
            found, at = np.unique(numbers(row["documents"]), return_inverse=True)
            total = lambda x: np.bincount(at, x, len(found))
            row |= {"documents": rising(found), "tokens": packed(np.bincount(at)), "known": packed(total(times[word[used]] > 0).astype(np.int64))}
            row |= {"base": packed(total(base[word[used]]).view(np.uint64)), "score": packed(total(each[used]).view(np.uint64))}
            out.append(row)
        return pa.Table.from_pylist(out, schema=part_schema)

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        names = next(r for r in rows if r["doc_ids"] is not None)
        size = len(names["doc_ids"])
        tokens, known = np.zeros((2, size), np.int64)
        base, score = np.zeros((2, size))
        for r in rows:
            at = risen(r["documents"]).view(np.int64)
            tokens[at] += numbers(r["tokens"])
            known[at] += numbers(r["known"])
            base[at] += unpacked(r["base"]).view(np.float64)
            score[at] += unpacked(r["score"]).view(np.float64)
        return pa.table({
            "doc_id": pa.array(names["doc_ids"], pa.int64()), "held_out": pa.array(names["held_out"], pa.bool_()), "n_tokens": tokens,
            "n_known": known, "train_tokens": np.full(size, n), "base_score": base, "score": score,
        })

    dealt = dealt_pairs(documents, n_groups, True)
    parts = by_cell(dealt, n_groups).cogroup(by_cell(model, n_groups)).applyInArrow(score, part)
    return parts.groupBy("block").applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
