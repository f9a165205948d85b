"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(documents, items, k):
    counted = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    count, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out, wanted = [], {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, tf in counted:
            m = 10 + 90 * tf.total() * count // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in own if tf[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, block", [(4_000_000, 1_000_000), (4_000, 2_000)])
def test_best_documents_match_scoring_all(spark, monkeypatch, cells, block):
    # Small sizes give many document trees and several blocks of items.
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    rng = random.Random(5)
    vocabulary = [f"t{i}" for i in range(150)] + ["Café", "ÉTÉ", "x1", "naïve"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(most):
        return "".join(w + rng.choice([" ", "-", "\n", "_"]) for w in rng.choices(vocabulary, weights, k=rng.randrange(most)))

    documents = [(i, text(60)) for i in range(700)] + [(700, None), (701, ""), (702, "... !"), (None, "t1 t2"), (703, text(20_000))]
    documents += [(800 + i, "t5 T140 t141") for i in range(15)]
    items = [(i, text(25)) for i in range(70)] + [(70, None), (71, "unheard"), (72, "t141 t141"), (3, "t149 extra")]
    got = ranked_search.ranked_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score long"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, n long"),
    )
    assert sorted(map(tuple, got.collect())) == brute_force(documents, items, 10)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.ranked_documents(documents.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(documents, items.limit(0)).count() == 0
