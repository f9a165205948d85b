"""Each corpus job over a folder of tables, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat,
    collocations,
    line_dedup,
    mixing,
    packing,
    pitman_yor,
    quality_classifier,
    quality_rules,
    ranked_search,
    shingle_join,
    superminhash,
    topk_search,
    url_filter,
)
from ledgerline.llm.tables import corpus_table

# Weights of the sources in code point order, repeating, and how often a
# document may enter the mix.
SOURCE_WEIGHTS, EPOCHS = [5.0, 2.0, 1.0], 3.0
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GOOD_QUALITY = 0.7
TOKENIZER = "byte_bpe_50k.json"


def _bucket(buckets: int):
    """A stable bucket of a document: the CRC-32 of its id as text, modulo `buckets`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(buckets))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences."""
    return packing.packed_documents(corpus_table(spark, base_dir, "documents"), tokenizer_path()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged conversation in its longest form, rendered."""
    return chat.rendered_conversations(corpus_table(spark, base_dir, "conversations"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page allowed or blocked by its url."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judged_urls(corpus_table(spark, base_dir, "pages"), URL_RULES, model)


def rule_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the quality rules for every document."""
    rows = quality_rules.ledger(corpus_table(spark, base_dir, "documents"))
    base = quality_rules.apply_policy(rows, quality_rules.POLICIES["repetition"], "base_kept")
    return quality_rules.apply_policy(base, quality_rules.POLICIES["strict"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("base_kept")).alias("base_failed"), "kept", "failed", "n_lines",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    sizes = mixing.document_sizes(corpus_table(spark, base_dir, "documents"))
    rows = mixing.repetitions(sizes, SOURCE_WEIGHTS, EPOCHS)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the ids is never learned from."""
    documents, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    model = quality_classifier.train(documents, labels.where(_bucket(4) != 2).select("doc_id", "quality"))
    return quality_classifier.score(documents, model).select(
        "doc_id", (_bucket(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth vector."""
    vectors = topk_search.usable_vectors(corpus_table(spark, base_dir, "embeddings"), 64)
    return topk_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return shingle_join.near_duplicates(corpus_table(spark, base_dir, "documents"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with repeated lines taken out, and how many went."""
    documents = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents, removed="n_removed")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh of the ids is never learned from."""
    documents = corpus_table(spark, base_dir, "documents").select("doc_id", "text", (_bucket(7) == 2).alias("held_out"))
    return pitman_yor.scores(documents)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.collocations(corpus_table(spark, base_dir, "documents"))


def kept_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return superminhash.near_duplicates(corpus_table(spark, base_dir, "documents"))
