"""Corpus jobs against brute force, round trips and held-out rows, on small texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, line_dedup, mixing, packing, pitman_yor, quality_classifier, quality_rules, shingle_join, topk_search, url_filter
from ledgerline.llm.components import connected_components

COLUMNS = "doc_id long, text string, source string, `_own` string, content string"
WORDS = [a + b + c for a, b, c in itertools.product(("ka", "lo", "mi", "tu"), ("ren", "sto", "vil", "ban"), ("", "ta", "dor", "es"))]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, exact and near copies, a long text, a null id and a null source."""
    base = sentence(1, 120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 60, 117)]
    texts = [None, "", "  \n\t", "one two", "ONE two", " ".join(base), " ".join(base), *near, sentence(2, 20_000)]
    texts += [sentence(i, 40) + "\n" + sentence(99, 30) for i in range(10, 40)]
    out = [(i, t, f"s{i % 4}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return [*out, (None, sentence(3, 50), "s1", None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_components_of_chains_stars_and_pairs_with_themselves(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (50, 50), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100), 50: 50}


def test_near_duplicates_match_brute_force(spark, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    # Thirty near copies, so that their shingles are common ones.
    group = sentence(7, 200).split()
    many = [(1000 + i, " ".join(group[: 6 * i] + ["other"] + group[6 * i + 1 :]), "s", "", "") for i in range(30)]
    rows = [r for r in rows if r[0] is not None] + many
    sets = {r[0]: shingles(r[1]) for r in rows}
    want = {i: i for i in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                want[a] = want[b] = min(want[a], want[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_short_text_links_with_all_longer_ones_that_contain_it(spark):
    # Made-up texts: 24 shingles, and 40 texts of 30 shingles around each, similar to it by exactly 0.8.
    rows = []
    for group in range(8):
        base = " ".join(f"g{group}w{i}" for i in range(28))
        around = [f"{' '.join(f'a{group}x{i}x{k}' for k in range(3))} {base} {' '.join(f'b{group}x{i}x{k}' for k in range(3))}" for i in range(40)]
        rows += [(100 * group + i, t, "s", "", "") for i, t in enumerate([base, *around])]
    got = shingle_join.near_duplicates(frame(spark, rows)).collect()
    assert all(r.component_id == r.doc_id // 100 * 100 for r in got)


def test_repeated_and_nearly_repeated_lines_stay_once(spark, rows):
    line = sentence(99, 30)
    extra = [(500, "short line\n" + line.replace(" ", "  ").upper(), "s", "", ""), (501, "short line\n" + line + " end", "s", "", "")]
    out = line_dedup.without_repeated_lines(frame(spark, rows + extra), removed="gone")
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows) + 2 and out.columns == [*frame(spark, rows).columns, "gone"]
    assert sum(line in (r.text or "") for r in got.values()) == 1
    assert (got[500].text, got[501].text) == ("short line", "")
    assert got[0].text is None and got[10].text == rows[10][1]


def test_near_copies_among_variants_of_a_template_stay_once(spark):
    # Made-up lines: the same beginning, an own end, and a copy of each with one other letter.
    lines = [f"{sentence(5, 14)} {sentence(1000 + i, 6)}" for i in range(300)]
    copies = [line[:20] + "#" + line[21:] for line in lines]
    table = frame(spark, [(i, t, "s", "", "") for i, t in enumerate(lines + copies)])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert all(got[300 + i] == "" for i in range(300))


def test_repeated_lines_of_few_words_or_without_spaces_stay_once(spark):
    repeated = ["版权所有，未经许可不得转载。", "無断転載を禁じます。詳しくはこちら", "All rights reserved"]
    table = frame(spark, [(i, "\n".join([*repeated, f"{i}"]), "s", "", "") for i in range(3)])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert got == {0: "\n".join([*repeated, "0"]), 1: "1", 2: "2"}


def test_lines_that_stay_match_brute_force(spark):
    """Made-up lines: variants of templates, short and blank ones, repetitions of a phrase and one very long line."""

    def grams(line):
        line = " ".join(line.lower().split())
        return Counter(line[i : i + 5] for i in range(max(1, len(line) - 4))), line

    draw = random.Random(8)
    lines = ["yes", "Yes ", "no", "}", "}", "", "", "  ", "a b c d e", "a b c d e", "word " * 3000, "word " * 40, "word " * 41, "word " * 90, sentence(77, 9000)]
    for seed in range(25):
        base = sentence(seed, draw.randint(3, 25))
        for _ in range(10):
            spots = draw.sample(range(len(base)), draw.choice([0, 1, 1, 2, 4]))
            lines.append("".join("#" if i in spots else c for i, c in enumerate(base)))
    draw.shuffle(lines)
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)]
    placed = [(i, j, line) for i, text in enumerate(texts) for j, line in enumerate(text.split("\n"))]
    group = list(range(len(placed)))
    for (a, (x, one)), (b, (y, two)) in itertools.combinations(enumerate(grams(line) for *_, line in placed), 2):
        near = min(len(one), len(two)) >= 11 and (x & y).total() >= 0.8 * (x | y).total()
        if one and (one == two or near) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    want = {i: "\n".join(line for k, (d, _, line) in enumerate(placed) if d == i and group[k] == k) for i in range(len(texts))}
    table = frame(spark, [(i, t, "s", "", "") for i, t in enumerate(texts)])
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()} == want


def test_buckets_with_the_same_lines_are_kept_once(spark):
    # Made-up lines, each with a copy that has another last letter.
    lines = [sentence(i, 30) + end for i in range(50) for end in ("a", "b")]
    table = frame(spark, [(i, t, "s", "", "") for i, t in enumerate(lines)])
    buckets = {}
    for r in line_dedup.bucket_members(line_dedup.signed_lines(table, 11)).collect():
        buckets.setdefault((r.bucket, r.first), set()).add(r.content)
    assert len(buckets) == len({frozenset(b) for b in buckets.values()}) >= 50
    assert all(len(b) > 1 and first == min(b) for (_, first), b in buckets.items())
    assert len(set().union(*buckets.values())) == 100


def test_surplus_lines_are_all_found_where_the_texts_are(spark):
    surplus = spark.createDataFrame([(i, [1, 3]) for i in range(-500, 500)], "doc_id long, places array<int>")
    likely = line_dedup.likely_surplus(surplus)
    ids = spark.range(-500, 1500).select(F.col("id").alias("doc_id"), F.lit(5).alias("n"))
    got = {r.doc_id: set(r.places) for r in ids.select("doc_id", likely(F.col("doc_id"), F.col("n")).alias("places")).collect()}
    assert all(got[i] >= {1, 3} for i in range(-500, 500))
    assert sum(map(len, got.values())) < 2000 + 100


def test_lines_taken_for_surplus_by_mistake_stay(spark, rows, monkeypatch):
    table = frame(spark, rows)
    want = sorted(line_dedup.without_repeated_lines(table, removed="gone").collect(), key=str)
    every = F.udf(lambda doc_id, n: [] if doc_id is None else list(range(n or 0)), "array<int>")
    monkeypatch.setattr(line_dedup, "likely_surplus", lambda surplus: every)
    assert sorted(line_dedup.without_repeated_lines(table, removed="gone").collect(), key=str) == want


def test_lines_just_similar_enough_share_a_bucket():
    # Made-up lines of random letters, changed in places until they are barely similar.
    draw, pairs = random.Random(4), []
    while len(pairs) < 2000:
        line = "".join(draw.choices("abcdefghijklmnop ", k=draw.randint(60, 200))).strip()
        other = list(line)
        for i in draw.sample(range(len(line)), max(1, len(line) // 45)):
            other[i] = "#"
        other = "".join(other)
        a, b = ({x[i : i + 5] for i in range(len(x) - 4)} for x in (line, other))
        if 0.8 <= len(a & b) / len(a | b) <= 0.82:
            pairs.append((line, other))
    first, second = (line_dedup.band_hashes(list(side)) for side in zip(*pairs))
    assert (first == second).any(axis=1).mean() >= 0.995


def test_mix_meets_its_targets(spark, rows):
    got = mixing.repetitions(mixing.document_sizes(frame(spark, rows)), [5.0, 2.0, 1.0], 3.0).collect()
    again = mixing.repetitions(mixing.document_sizes(frame(spark, rows)), [5.0, 2.0, 1.0], 3.0).collect()
    assert len(got) == len(rows) and Counter(got) == Counter(again)
    assert all(0 <= r.times <= 3 for r in got)
    targets = mixing.source_targets(mixing.document_sizes(frame(spark, rows)), [5.0, 2.0, 1.0], 3.0).collect()
    assert sum(r.target for r in targets) == pytest.approx(sum(r["size"] for r in got))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in got)


def test_packing_keeps_every_token_within_capacity(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [r for r in rows if r[0] is not None] + [(900, "a <|endoftext|> b", "s", "", "")]
    got = packing.packed_documents(frame(spark, rows), path).orderBy("doc_id", "piece").collect()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = [r for r in got if r.doc_id == doc_id]
        assert own[0].start == 0 and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length]))
    for _, pieces in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_best_fit_respects_every_capacity():
    import numpy as np

    lengths = np.array([5, 5, 3, 3, 2, 2, 1, 1, 1, 1])
    for rule in ("norm", "dot"):
        sequence, _ = packing.best_fit(lengths, packing.Sequences(tokens=8, documents=3, attention=40, rule=rule))
        for s in set(sequence):
            own = lengths[sequence == s]
            assert own.sum() <= 8 and len(own) <= 3 and (own**2).sum() <= 40


def test_rules_count_like_brute_force(spark, rows):
    extra = [(600, "a b c d e f a b c d e g # x\nsame line\nsame line\n \n", "s", "", "")]
    got = {r.doc_id: r for r in quality_rules.ledger(frame(spark, rows + extra)).collect()}
    assert got[600].n_repeat_words == 10 and got[600].n_dup_lines == 1 and got[600].n_symbols == 1
    assert got[0].n_words == 0 and got[0].failed & quality_rules.mask(["few_words"])
    counts = quality_rules.ablation(quality_rules.ledger(frame(spark, rows)), ("few_words",)).first()
    assert counts.n_failed == counts.n_only == 5


def test_search_matches_brute_force_with_ties(spark):
    vectors = [(i, [float(i % 7), -1.5, i / 3]) for i in range(60)] + [(60, None), (61, [1.0, None, 2.0]), (62, [math.inf, 0.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    blocks = topk_search.Blocks(queries=2, candidates=9)
    got = topk_search.top_k(topk_search.usable_vectors(table, 64), F.col("vec_id") % 20 == 0, 5, blocks).collect()
    import numpy as np

    whole = [np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for _, v in vectors[:60]]
    want = set()
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert set(map(tuple, got)) == want


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    turns = [(c, i, *t) for c, n in ((1, 1), (2, 3), (3, 3), (4, 2)) for i, t in enumerate(talk[:n])]
    turns += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in chat.rendered_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {2, 5} and got[2].n_copies == 2 and got[5].n_turns == 1
    assert got[2].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n"


def test_url_rules_and_classifier(spark):
    urls = ["http://A.example.NET/en/1?x", "http://b.net", "http://b.net/", "https://x.org/fr/#a", "no url", None, "http://new-casino-bonus.example.org/en/3"]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judged_urls(table, rules, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()]
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][:3] == ("b.net", "", None) and got[2] == ("b.net", "/", "net/", "block")
    assert got[3][2:] == ("org/fr/", "allow") and got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2:] == (None, "block")


def test_classifier_tells_unseen_junk(spark):
    good = [(i, sentence(i, 60), "s", "", "") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "###" for w in sentence(i, 60).split()), "s", "", "") for i in range(200)]
    documents = frame(spark, good + junk + [(5000, None, None, None, None)])
    labels = documents.where("doc_id % 3 != 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    got = quality_classifier.score(documents, quality_classifier.train(documents, labels)).where("doc_id % 3 = 0").collect()
    assert all((r.score > 0.5) == (r.doc_id < 1000) for r in got if r.doc_id < 5000)


def test_language_model_beats_unigrams_on_held_out_texts(spark, rows):
    # Two made-up languages: what came before tells which words may follow.
    half = len(WORDS) // 2
    texts = [" ".join(random.Random(i).choices(WORDS[:half] if i % 2 else WORDS[half:], k=50)) for i in range(400)]
    table = spark.createDataFrame([(i, t, i % 7 == 2) for i, t in enumerate([*texts, None])], "doc_id long, text string, held_out boolean")
    got = pitman_yor.scores(table).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 401 and sum(r.score for r in held) > sum(r.base_score for r in held)
    empty = next(r for r in got if r.doc_id == 400)
    assert empty.n_tokens == 1 and math.isfinite(empty.score)


def test_language_model_learns_every_context(spark):
    # Made-up pairs: 400 equally frequent words, each always followed by its own other word.
    texts = [f"left{i} right{i}" for i in range(400) for _ in range(4)]
    right = [f"left{i} right{i}" for i in range(400)]
    crossed = [f"left{i} right{(i + 1) % 400}" for i in range(400)]
    rows = [(i, t, i >= len(texts)) for i, t in enumerate(texts + right + crossed)]
    got = {r.doc_id: r.score for r in pitman_yor.scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    first = len(texts)
    assert all(got[first + i] > got[first + 400 + i] + 1 for i in range(400))


def test_word_of_one_context_is_unlikely_in_others(spark):
    # Made-up texts: two equally frequent words, one always after the same word, one after 60 others.
    texts = ["san francisco"] * 60 + [f"word{i} common" for i in range(60)] + ["new francisco", "new common"]
    table = spark.createDataFrame([(i, t, i >= 120) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in pitman_yor.scores(table).collect()}
    assert got[121] > got[120] + 0.5


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert shingle_join.near_duplicates(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert mixing.mixed_documents(none, [1.0], 3.0).count() == 0
    assert quality_rules.ledger(none).count() == 0
    assert pitman_yor.scores(none.withColumn("held_out", F.lit(False))).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.packed_documents(none, path).count() == 0
    model = quality_classifier.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_classifier.score(none, model).count() == 0
