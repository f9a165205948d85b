"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last returns the packed pieces. Every stage's result
is written to the shared folder and read again by the next, so a lost executor
costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, mixing, packing, quality_classifier, queries, shingle_join
from ledgerline.llm.tables import corpus_table, written


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_classifier.accepted(docs, quality_classifier.train(docs, labels), queries.GOOD_QUALITY)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated lines out of the texts."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.one_of_each_group(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until each source has its share."""
    return mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, queries.EPOCHS)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("n-gram jaccard join", distinct_documents),
    ("source mix", weighted_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
