"""Collocations against counting all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations


def brute_force(rows, least, percent, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {p: c for p, c in f.items() if len(p) > 2 and c >= least}
    out = []
    for (lang, *words), a in candidates.items():
        inside = [
            c for (other, *longer), c in candidates.items()
            if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * c >= percent * a for c in inside):
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


@pytest.mark.parametrize("budget", [1_000_000, 200])
def test_phrases_match_counting_all(spark, monkeypatch, budget):
    # With a small budget, frequent pairs are extended by a third word.
    monkeypatch.setattr(collocations, "BUDGET", budget)
    rng = random.Random(4)
    words = ["New", "york", "city", "of", "the", "étude", "Ärger", "a", "x\x1cy", "ÉTÉ"]
    rows = [(None, None), ("en", ""), (None, "a a a a a a\va a"), ("und", "a a, a a. . !b")]
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in rng.choices(words, range(10, 0, -1), k=rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None]), text + rng.choice(["", " out of the blue"])))
    got = collocations.collocations(spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, f string"), least=8, top=60)
    want = brute_force(rows, 8, 80, 60)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) == 180


def test_no_frequent_phrase_gives_no_rows(spark):
    rows = spark.createDataFrame([("en", "one two three"), ("en", None)], "lang string, text string")
    assert collocations.collocations(rows).count() == 0
    assert collocations.collocations(rows.limit(0)).count() == 0
