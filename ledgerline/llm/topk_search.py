"""Exact search for each query's highest inner products, term at a time.

Vectors are integers after scaling. A block of candidates is turned round into
postings: for each component, the candidates that have it and its values.
Every query in a block of queries adds its weighted postings to a dense array
of scores, one component after another, and keeps its best; a second step
merges what the blocks have kept. Both sides are cut into blocks of bounded
size, so memory doesn't depend on the number of vectors. All candidates are
scored: the work is the number of queries times the number of vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blocks:
    """Most queries and candidates, on average, that meet in one task step."""

    queries: int = 2048
    candidates: int = 8192


def usable_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component as whole numbers.

    Rows with a null id, vector or component, or one that isn't finite, take
    no part. Of several vectors with one id, the smallest counts.
    """
    finite = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return embeddings.where(finite).select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers as a matrix; shorter rows end in zeros."""
    lists = column.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    length = np.asarray(lists.value_lengths())
    out = np.zeros((len(length), length.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = flat
    return out


def add_postings(scores: np.ndarray, queries: np.ndarray, candidates: np.ndarray) -> None:
    """Add all inner products to `scores`, gathered component by component."""
    for term in range(min(queries.shape[1], len(candidates))):
        posting, asking = np.flatnonzero(candidates[term]), np.flatnonzero(queries[:, term])
        if 4 * len(posting) > 3 * candidates.shape[1] and 4 * len(asking) > 3 * len(queries):
            scores += queries[:, term, None] * candidates[term]
        elif len(posting) and len(asking):
            scores[np.ix_(asking, posting)] += queries[asking, term, None] * candidates[term, posting]


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The `k` best candidates of a block for each query, ties to the smaller id."""
    asked, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    ask, give = matrix(queries["vector"]), np.ascontiguousarray(matrix(candidates["vector"]).T)
    most = float(np.abs(ask).max(initial=0)) * float(np.abs(give).max(initial=0)) * max(1, len(give))
    kind = np.int32 if most < 2**31 else np.int64
    ask, give = ask.astype(kind), give.astype(kind)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(ask), 32):  # so few that their scores stay in the processor's cache
        scores = np.zeros((len(ask[start : start + 32]), len(ids)), kind)
        add_postings(scores, ask[start : start + 32], give)
        for query, row in zip(asked[start:], scores):
            others = np.flatnonzero(ids != query)
            own = row[others]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                others = others[own >= least]
            best = others[np.lexsort((ids[others], -row[others].astype(np.int64)))[:k]]
            found.append((np.full(len(best), query), ids[best], row[best].astype(np.int64)))
    columns = [np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), (), ()))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, is_query: Column, k: int, blocks: Blocks = Blocks()) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best other vectors for each query row."""
    queries = vectors.where(is_query)
    n_candidates, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    rows, columns = max(1, -(-n_queries // blocks.queries)), max(1, -(-n_candidates // blocks.candidates))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own side, for every block of the other."""
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )

    asked = dealt(queries, "row", rows, "column", columns).groupBy("row", "column")
    given = dealt(vectors, "column", columns, "row", rows).groupBy("row", "column")
    found = asked.cogroup(given).applyInArrow(
        lambda q, c: best_of_block(q, c, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
