"""Sampling, odd texts and values, missing ids and the whole pipeline, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import chat, mixing, packing, pitman_yor, quality_classifier, quality_rules, shingle_join, topk_search


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("discount, customers", [(0.9, 20), (0.7, 20), (0.4, 3)])
def test_tables_are_drawn_like_by_moving_one_customer_at_a_time(discount, customers):
    strength, p, random_ = 1.0, 0.1, np.random.default_rng(1)
    drawn = pitman_yor.seat(np.full(40_000, customers), np.full(40_000, strength), np.full(40_000, p), discount, random_)
    # Gibbs sampling of the seating itself, many restaurants at once.
    sizes = np.zeros((4000, customers))
    sizes[:, 0] = customers
    every, means = np.arange(len(sizes)), []
    for step in range(60 * customers):
        share = sizes.cumsum(axis=1)
        left = (share < random_.random((len(sizes), 1)) * share[:, -1:]).sum(axis=1)
        sizes[every, left] -= 1
        tables = (sizes > 0).sum(axis=1)
        weight = np.where(sizes > 0, sizes - discount, 0)
        free = np.argmin(sizes, axis=1)
        weight[every, free] = np.where(sizes[every, free] == 0, (strength + discount * tables) * p, weight[every, free])
        up_to = weight.cumsum(axis=1)
        sizes[every, (up_to < random_.random((len(sizes), 1)) * up_to[:, -1:]).sum(axis=1)] += 1
        if step > 20 * customers:
            means.append((sizes > 0).sum(axis=1).mean())
    assert drawn.mean() == pytest.approx(np.mean(means), abs=0.015)


def test_many_customers_follow_the_same_distribution():
    few, many = (
        pitman_yor.seat(np.full(20_000, c), np.full(20_000, 50.0), np.full(20_000, 0.05), 0.8, np.random.default_rng(2)).mean()
        for c in (pitman_yor.EXACT, pitman_yor.EXACT + 1)
    )
    assert few == pytest.approx(many, rel=0.02)


def test_very_long_whitespace_is_tokenised():
    from tokenizers import Tokenizer

    encoder, whole = packing.Encoder(tokenizer()), Tokenizer.from_file(tokenizer())
    for text in ("a" + " " * 1_100_000 + "b \n", "\n" * 1_100_000, "a \n  b"):
        assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_large_finite_components_take_part(spark):
    rows = spark.createDataFrame([(0, [2.0**30, 1.0]), (1, [1.0, 0.0]), (2, [-(2.0**20), 5.0])], "vec_id long, embedding array<double>")
    got = topk_search.top_k(topk_search.usable_vectors(rows, 64), F.col("vec_id") == 0, 5).collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2**36 * 64), (2, -(2**62) + 64 * 320)]


def test_the_longest_document_of_a_source_has_its_chance(spark):
    sizes = [(i, f"s{i // 100}", 500 if i % 100 == 0 else 10 + i % 7) for i in range(200)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    taken = []
    for seed in range(12):
        rows = mixing.repetitions(table, [3.0, 1.0], 3.0, seed).where("source = 's1'").collect()
        assert sum(r["size"] * r.times for r in rows) == pytest.approx(rows[0].target, abs=30)
        taken.append(next(r.times for r in rows if r.doc_id == 100))
    assert 0 < sum(taken) < 12


def test_documents_without_id_stay(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(None, text, "a"), (None, text, "a"), (1, text, "a"), (2, text, "a")], "doc_id long, text string, source string")
    assert sorted(r.doc_id or 0 for r in shingle_join.one_of_each_group(rows).collect()) == [0, 0, 1]
    assert mixing.mixed_documents(rows, [1.0], 3.0).where("doc_id is null").count() == 2


def test_rule_measurements_of_a_long_repetitive_text(spark):
    draw = random.Random(3)
    text = "\n".join(" ".join(draw.choices(["ab", "c#", "é", "long"], k=draw.randint(0, 9))) for _ in range(400))
    lines, words = text.split("\n"), text.split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    got = quality_rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.n_words == len(words) and got.word_chars == sum(map(len, words)) and got.n_symbols == text.count("#")
    assert got.n_dup_lines == sum(bool(line.strip()) and line in lines[:i] for i, line in enumerate(lines))
    assert got.n_repeat_words == len(repeated)


def test_conversations_that_begin_longer_ones_go(spark):
    draw = random.Random(6)
    talks = {c: [("user", draw.choice("ab")) for _ in range(draw.randint(1, 5))] for c in range(80)}
    turns = [(c, i, *turn, 1) for c, talk in talks.items() for i, turn in enumerate(talk)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, n_turns int")
    got = {r.conv_id: r.n_turns for r in chat.rendered_conversations(table).collect()}
    maximal = {tuple(t) for t in talks.values() if not any(len(o) > len(t) and o[: len(t)] == t for o in talks.values())}
    assert sorted(tuple(talks[c]) for c in got) == sorted(maximal)
    assert chat.rendered_conversations(table.limit(0)).count() == 0


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(900)]
    good = [(i, " ".join(draw.choices(words, k=80)) + f"\nshared footer of the site\n{i}", "en", f"s{i % 3}") for i in range(120)]
    junk = [(1000 + i, " ".join(w + "###" for w in draw.choices(words, k=80)), "en", "s0") for i in range(120)]
    copies = [(2000, good[0][1], "en", "s1"), (None, good[1][1], "en", None), (2001, None, None, None), (2002, "", "en", "s2")]
    documents = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in good + junk + copies], "doc_id long, text string, lang string, source string, n_chars long, row string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    documents.where("doc_id < 2000").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        seen[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == documents.columns
    ids = {name: [r.doc_id for r in rows.select("doc_id").collect()] for name, rows in seen.items()}
    assert {i for i in ids["quality classifier"] if i} >= set(range(1, 120)) and not any(1000 <= (i or 0) < 2000 for i in ids["quality classifier"])
    assert seen["line dedup"].where("text like '%shared footer%'").count() <= 2
    assert len(ids["n-gram jaccard join"]) == len(set(ids["n-gram jaccard join"]))
    assert set(ids["best-fit packing"]) == set(ids["source mix"])


@pytest.mark.parametrize("customers, discount", [(6, 0.7), (pitman_yor.EXACT + 1, 0.8)])
def test_dishes_are_independent_given_the_pull_of_a_new_table(customers, discount):
    strength, p, random_ = 5.0, 0.05, np.random.default_rng(4)
    among_all = pitman_yor.seat(np.full(40_000, customers), np.full(40_000, strength), np.full(40_000, p), discount, random_)
    # Drawing in turn what a new table weighs and the tables gives the same distribution.
    tables = np.ones(40_000)
    for _ in range(40):
        pull = random_.gamma(strength / discount + tables)
        tables = pitman_yor.seat(np.full(40_000, customers), discount * pull, np.full(40_000, p), discount, random_, apart=True)
    assert tables.mean() == pytest.approx(among_all.mean(), rel=0.02)


def test_language_model_in_many_cells_counts_as_in_one(spark, monkeypatch):
    # Made-up texts, some without text or id, and two with the same id.
    texts = [" ".join(f"w{(i * k) % 37}" for k in range(1, 30)) for i in range(60)] + [None, "", "w1 new"]
    rows = [(None if i == 5 else i // 2 * 2 if i < 4 else i, t, i % 7 == 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    order = lambda found: sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.base_score, r.score))
    one = order(pitman_yor.scores(table).collect())
    monkeypatch.setattr(pitman_yor, "CELL_BYTES", 1_000)
    many = order(pitman_yor.scores(table).collect())
    assert len(many) == len(texts) and [r[:5] for r in one] == [r[:5] for r in many]
    assert [r.base_score for r in one] == pytest.approx([r.base_score for r in many])
    assert sum(r.score for r in one) == pytest.approx(sum(r.score for r in many), rel=0.02)


def test_pairs_travel_in_few_bytes(spark):
    # Made-up texts of 40,000 tokens; three columns of eight bytes would be 24 a pair.
    random_ = np.random.default_rng(7)
    texts = [(i, False, " ".join(f"w{k}" for k in random_.integers(0, 300, 399))) for i in range(100)]
    table = spark.createDataFrame(texts, "doc_id long, held_out boolean, text string").coalesce(1)
    rows = pitman_yor.dealt_pairs(table, 2, False).collect()
    assert sum(len(x) for r in rows for x in r if isinstance(x, (bytes, bytearray))) < 4 * 40_000


def test_training_holds_few_texts_in_words():
    # Made-up texts; all in words at once take over 100 MB.
    texts = [" ".join(f"word{(i + k) % 50}" for k in range(1_000)) for i in range(2_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "label": [i % 2 for i in range(2_000)]})
    tracemalloc.start()
    found = sum(1 for _ in quality_classifier.examples(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2_000 and peak < 60_000_000
