"""The best documents for each of many short texts, by a search that descends two trees.

Documents and items are vectors over the items' terms. A document's coordinate
is the impact of a term in it, an item's is the term's weight, and their product
is the score. Both sides form hierarchies whose nodes hold the maximum of every
coordinate below them. So the product of two nodes is the most that any item
below the one can score on any document below the other. Where that is less than
the weakest kth best score among the node's items, the whole batch of pairs is
passed over, and no result is lost.

Tasks build a document tree for some hundred documents at a time and keep each
item's best so far from tree to tree. Items are searched in blocks of bounded
size, each in one pass over the documents. Scores are whole numbers, which
products in double precision give exactly for items of up to 300,000 terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.llm.text import pieces

# Bytes of item texts in a block, on average; items in a leaf; children of a node.
BLOCK, LEAF, FAN = 1_000_000, 16, 8
# Coordinates of a document tree's lowest level.
CELLS = 4_000_000

# Upper case to lower case; every other ASCII character but digits and letters separates terms.
_TERMS = bytes(c + 32 if chr(c).isupper() else c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def bisected(vectors: np.ndarray) -> np.ndarray:
    """An order of the rows in which neighbours are alike: halves by two unlike rows, then each half in turn."""
    out, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= FAN:
            out.append(rows)
            continue
        part = vectors[rows]
        one = part[part.sum(axis=1).argmax()]
        other = part[(part @ one).argmin()]
        leaning = part @ (one / max(np.linalg.norm(one), 1) - other / max(np.linalg.norm(other), 1))
        order = rows[np.argsort(leaning, kind="stable")]
        half = -(-len(rows) // (2 * FAN)) * FAN
        todo += [order[half:], order[:half]]
    return np.concatenate(out) if out else np.empty(0, np.int64)


def maxima(vectors: np.ndarray) -> list[np.ndarray]:
    """The levels of a tree over the rows, lowest first: each node holds its children's coordinate maxima."""
    levels = [vectors]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


class ItemNode:
    """A node of the item tree: the terms below it with their weights, and the weakest kth best score."""

    def __init__(self, places: np.ndarray, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.terms = np.unique(np.concatenate([items[i] for i in places]))
        self.top = weights[self.terms]
        self.weakest = 1.0
        self.children: list[ItemNode] = []
        if len(places) > LEAF:
            step = -(-len(places) // FAN)
            self.children = [ItemNode(places[i : i + step], items, weights, k) for i in range(0, len(places), step)]
            return
        self.places = places
        self.weights = np.zeros((len(self.terms), len(places)))
        for column, i in enumerate(places):
            rows = np.searchsorted(self.terms, items[i])
            self.weights[rows, column] = weights[items[i]]
        self.best = [(np.empty(0), np.empty(0, np.int64)) for _ in places]
        self.k = k

    def leaves(self) -> Iterator[ItemNode]:
        if self.children:
            for child in self.children:
                yield from child.leaves()
        else:
            yield self

    def meet(self, levels: list[np.ndarray], depth: int, rows: np.ndarray, ids: np.ndarray) -> None:
        """Search the documents below the nodes `rows` of a level for all items below this node."""
        rows = rows[levels[depth][np.ix_(rows, self.terms)] @ self.top >= self.weakest]
        if not len(rows):
            return
        if depth:
            rows = (rows[:, None] * FAN + np.arange(FAN)).ravel()
            depth, rows = depth - 1, rows[rows < len(levels[depth - 1])]
        if self.children:
            for child in self.children:
                child.meet(levels, depth, rows, ids)
            self.weakest = min(child.weakest for child in self.children)
        elif depth:
            self.meet(levels, depth, rows, ids)
        else:
            self.score(levels[0][np.ix_(rows, self.terms)] @ self.weights, ids[rows])

    def score(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter the documents' scores into each item's `k` best; equal scores go to the smaller id."""
        for column, (best, docs) in enumerate(self.best):
            least = best[-1] if len(best) == self.k else 1.0
            found = np.flatnonzero(scores[:, column] >= least)
            if len(found):
                best, docs = np.r_[best, scores[found, column]], np.r_[docs, ids[found]]
                first = np.lexsort((docs, -best))[: self.k]
                self.best[column] = best[first], docs[first]
        self.weakest = min(best[-1] if len(best) == self.k else 1.0 for best, _ in self.best)


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf): how many terms each document has, and how often it has those of the vocabulary."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                per_text = [terms_of(t) for t in part.column(1).to_pylist()]
                n = np.array([len(terms) for terms in per_text])
                known = np.fromiter((i for terms in per_text for i in map(vocabulary.get, terms, repeat(-1))), np.int64, n.sum())
                spots, tf = np.unique((np.repeat(np.arange(len(n)), n) * size + known)[known >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(spots, np.arange(len(n) + 1) * size).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((spots % size).astype(np.int32), tf)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), *lists], names=["doc_id", "n", "terms", "tf"])

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<long>").where("n > 0")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    rows = vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy()] = rows["df"].to_numpy()
    return out


def best_of_block(documents: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's `k` best documents for each item."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    names, size = list(items), len(vocabulary)
    terms = [np.array(sorted(map(vocabulary.get, items[i])), np.int64) for i in names]
    vectors = written(term_vectors(documents, vocabulary), "term_vectors")
    total = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    count, length = total[0], total[1] or 1
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * document_frequencies(vectors, size) + 1)))
    together = np.zeros((len(names), size), np.float32) if len(names) * size <= 4 * CELLS else None
    if together is not None:
        for row, own in zip(together, terms):
            row[own] = weights[own]
    order = np.arange(len(names)) if together is None else bisected(together)
    del together

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = ItemNode(order, terms, weights, k)
        step = max(FAN, CELLS // size)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                # A document's length counts for 90 percent, in whole percents.
                share = np.array([10 + 90 * n * count // length for n in part.column(1).to_pylist()])
                row = np.repeat(np.arange(len(part)), pa.compute.list_value_length(part.column(2)).to_numpy())
                tf = part.column(3).flatten().to_numpy()
                vectors = np.zeros((len(part), size))
                vectors[row, part.column(2).flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * share[row])
                alike = bisected(vectors)
                levels = maxima(vectors[alike])
                root.meet(levels, len(levels) - 1, np.zeros(1, np.int64), part.column(0).to_numpy()[alike])
        found = [(names[i], d, s) for leaf in root.leaves() for i, best in zip(leaf.places, leaf.best) for s, d in zip(*best)]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(map(int, c), pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best of `documents` (doc_id, text) for each of `items` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased. A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) and its
    impact in a document saturates with its count and shrinks with the
    document's length, in whole numbers throughout. Only scores above 0 count;
    equal ones rank by doc_id.

    Null and empty texts have no terms: such items get no rows, such documents
    are in none and don't count. Rows that share an item_id are one item with the
    terms of all. Documents that share a doc_id are ranked apart. Rows without an
    id are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK) + 1
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(row.item_id, set()).update(terms_of(row.text))
        terms = {item: own for item, own in terms.items() if own}
        if terms:
            found = found.union(written(best_of_block(documents, terms, k), "best"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
