"""SuperMinHash near-duplicates against brute force, on texts made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from ledgerline.llm import superminhash
from ledgerline.llm.text import mixed


def sentence(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in random.Random(seed).choices(range(5000), k=n)]


def brute_force(rows, percent):
    """Number of shingles and group of every row, from all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(s), group[i]) for i, s in sets.items()}


def edited(words, places):
    return " ".join("edited" + str(i) if i in places else w for i, w in enumerate(words))


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "BLOCK", 8)
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three four five", " ".join(sentence(1, 9000)), edited(sentence(1, 9000), {5, 900})]
    # A chain in which only neighbours are similar, and two templates with many variants each.
    chain = sentence(2, 200)
    texts += [edited(chain, set(range(0, 5 * 4 * i, 5))) for i in range(8)]
    for seed, size in ((3, 120), (4, 60)):
        base = sentence(seed, size)
        texts += [edited(base, {i % size, (7 * i) % size}) for i in range(40)]
    shared = " ".join(sentence(5, 100))
    texts += [shared + " " + " ".join(sentence(100 + i, 10 + i)) for i in range(40)]
    texts += texts[-5:]
    rows = list(enumerate(texts, 10))
    want = brute_force(rows, 85)
    got = superminhash.near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_id_are_kept_and_an_empty_table_is_empty(spark):
    text = " ".join(sentence(9, 50))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in superminhash.near_duplicates(rows).collect())
    assert got == [(0, None, True), (0, None, True), (1, 1, True), (2, 1, False)]
    assert superminhash.near_duplicates(rows.limit(0)).count() == 0


def test_registers_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        union = mixed(rng.integers(1, 1 << 62, 60).astype(np.uint64))
        sets = union[:55], union[5:]
        owner = np.repeat([0, 1], [len(s) for s in sets])
        a, b = superminhash.signatures(np.concatenate(sets), owner, 2)
        errors.append((a == b).mean() - 50 / 60)
    # Independent registers would vary by 0.034.
    assert abs(np.mean(errors)) < 0.007 and np.std(errors) < 0.031
