"""A quality score for every document from hashed word n-grams.

Words and pairs of neighbouring words are hashed into a fixed number of
features. A word is also entered by its last byte, and a pair of equal words
by that alone, so that strange punctuation and repetition tell even where the
words are new. A document's value for a feature is its share of the document's
n-grams, times `SCALE`. Logistic regression is trained by the
follow-the-regularised-leader rule, which keeps rare features at zero. The
labelled rows it learns from are a bounded sample, dealt over a few tasks;
their weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import mixed, ngram_hashes, pieces, word_hashes, words_of

FEATURES = 1 << 18
SCALE = 30.0
# Kinds of feature that aren't hashes of words: a word's last byte, and a word said twice running.
ENDING, AGAIN = np.uint64(1 << 40), mixed(np.array([1 << 41], np.uint64))[0]
# The place after all features and the constant, for the number of rows; and what a weight of one is as a whole number.
ROWS, UNIT = FEATURES + 1, 1 << 20


@dataclass(frozen=True)
class Training:
    """Sample size and the update rule's settings."""

    most_rows: int = 24_000
    tasks: int = 6
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    seed: int = 11


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, and the constant."""

    weights: np.ndarray
    constant: float


def feature_indices(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Feature numbers of each text: its words, word pairs, endings and repetitions."""
    words = [words_of(t) for t in texts]
    hashes = word_hashes([w for own in words for w in own])
    endings = np.frombuffer(b"".join(w[-1:] for own in words for w in own), np.uint8).astype(np.uint64)
    start = 0
    for own in words:
        h, ending = hashes[start : start + len(own)], endings[start : start + len(own)]
        start += len(own)
        again = h[1:][h[1:] == h[:-1]]
        every = np.concatenate([ngram_hashes(h, 1), ngram_hashes(h, 2), mixed(ending + ENDING), np.full(len(again), AGAIN)])
        yield (every >> np.uint64(20)).astype(np.int64) & (FEATURES - 1)


def counted(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's different feature numbers and how often each occurs, in half the room."""
    at, count = np.unique(indices, return_counts=True)
    return at.astype(np.int32), count.astype(np.int32)


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], int]]:
    """(`counted` features, label) of each row of text and label; only a few texts are in words at a time."""
    for batch in batches:
        for part in pieces(batch, "text", 1_000_000):
            yield from zip(map(counted, feature_indices(part.column(0).to_pylist())), part.column(1).to_pylist())


def follow_the_leader(rows: list[tuple[tuple[np.ndarray, np.ndarray], int]], how: Training) -> np.ndarray:
    """Weights of all features, the constant last, from (`counted` features, label) rows."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def leader(at: np.ndarray) -> np.ndarray:
        free = np.abs(z[at]) > how.l1
        return np.where(free, -(z[at] - np.sign(z[at]) * how.l1) / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2), 0.0)

    random = np.random.default_rng(how.seed)
    for _ in range(how.passes):
        for i in random.permutation(len(rows)):
            (features, count), label = rows[i]
            at, value = np.append(features, FEATURES), np.append(count * (SCALE / max(1, count.sum())), 1.0)
            weight = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(weight @ value, -35, 35))) - label) * value
            after = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(n[at])) * weight / how.alpha
            n[at] = after
    return leader(np.arange(FEATURES + 1))


def train(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> QualityModel:
    """Learn from the documents that `labels` (doc_id, label 0 or 1) names.

    At most `how.most_rows` labelled documents are used, chosen by a hash of
    their id. Labels other than 0 and 1 are ignored; of several labels for a
    document the smallest counts. Without labelled documents every score is
    one half.
    """
    chosen = (
        labels.select("doc_id", F.col(labels.columns[1]).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(how.seed)), "doc_id")
        .limit(how.most_rows)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(examples(batches))
        if own:
            weights = np.rint(follow_the_leader(own, how) * (len(own) * UNIT)).astype(np.int64)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, ROWS)), pa.array(np.append(weights[used], len(own)))], names=["feature", "weight"]
            )

    # Sorted, since the order in which rows arrive would change the weights;
    # added as whole numbers, since the order of adding would change a fraction.
    dealt = rows.repartition(how.tasks, F.xxhash64("doc_id")).sortWithinPartitions("doc_id").select("text", "label")
    sums = dealt.mapInArrow(fit, "feature long, weight long").groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    total = np.zeros(ROWS + 1)
    total[sums["feature"].to_numpy(np.int64)] = sums["weight"].to_numpy(np.int64)
    mean = total[:ROWS] / (max(1, total[ROWS]) * UNIT)
    return QualityModel(mean[:-1].astype(np.float32), float(mean[-1]))


def chances(texts: list[str | None], weights: np.ndarray, constant: float) -> np.ndarray:
    """Scores of several texts; a null or empty one gets that of the constant alone."""
    sums = [weights[at].sum(dtype=np.float64) * SCALE / max(1, len(at)) for at in feature_indices(texts)]
    return 1 / (1 + np.exp(-np.clip(np.array(sums) + constant, -35, 35)))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the chance that the label is 1, from the whole text."""
    sent = documents.sparkSession.sparkContext.broadcast((model.weights, model.constant))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                chance = chances(part.column(1).to_pylist(), *sent.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chance)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scores, "doc_id long, score double")


def accepted(documents: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of `documents`, with all columns, whose text scores at least `least`."""
    sent = documents.sparkSession.sparkContext.broadcast((model.weights, model.constant))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = part.column(part.schema.get_field_index("text")).to_pylist()
                yield part.filter(pa.array(chances(texts, *sent.value) >= least))

    return documents.mapInArrow(good, documents.schema)
