"""Phrases whose words keep company, from suffix subtrees that are built apart.

Every position of a text starts a suffix, cut off after `longest` words or at
the next punctuation mark. All suffixes together form a tree whose nodes are the
phrases, and a phrase occurs as often as the leaves below its node. The tree is
partitioned vertically: a word prefix names a subtree, prefixes are put into
groups that hold about `BUDGET` suffixes, and each group's subtrees are built by
one task from nothing but its own suffixes. Prefixes have two words; those with
more suffixes than a task should hold are extended by a third.

A phrase can't be more frequent than the words and pairs in it. So words and
pairs are counted first, and a suffix ends before the first rare one. Tasks know
the frequent ones from bit tables of bounded size, which let some rare ones
through; that costs time and never changes a count.

Words are 64-bit hashes of language and word until the result is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.llm.text import mixed, ngram_hashes, pieces, word_hashes

# Suffixes that one group of subtrees holds, on average, and the share of
# them from which a prefix is extended.
BUDGET, LARGE = 1_000_000, 0.1
# Bits of a table of frequent keys, for each key and at most.
BITS_PER_KEY, MOST_BITS = 16, 1 << 28
MARK = b"."

# Upper case to lower case; punctuation and line ends to one mark.
_FOLDED = bytearray(range(256))
_FOLDED[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
for _c in b".,;:!?\n\v\f\r":
    _FOLDED[_c] = MARK[0]
_FOLDED = bytes(_FOLDED)


def piece_words(text: str | None) -> list[bytes]:
    """The words of a text, with a mark wherever a piece of it ends."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).replace(MARK, b" . ").split(), MARK]


def _word_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Ids of all words of a batch (0 for a mark), the words, and the row of each."""
    per_text = [piece_words(t) for t in batch.column(1).to_pylist()]
    words = [w for text in per_text for w in text]
    row = np.repeat(np.arange(len(per_text)), [len(text) for text in per_text])
    language = word_hashes([l.encode() for l in batch.column(0).to_pylist()])
    hashes = word_hashes(words)
    ids = np.maximum(mixed(hashes + mixed(language)[row]), np.uint64(1))
    return np.where(hashes == word_hashes([MARK])[0], np.uint64(0), ids), words, row


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def count_words(texts: DataFrame) -> DataFrame:
    """(id, lang, word, f) for every word of every language."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, words, row = _word_ids(part)
                found, first, f = np.unique(ids, return_index=True, return_counts=True)
                found, first, f = (x[found > 0] for x in (found, first, f))
                columns = [_signed(found), part.column(0).take(pa.array(row[first])), pa.array([words[i] for i in first], pa.string()), pa.array(f)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "word", "f"])

    rows = texts.mapInArrow(counts, "id long, lang string, word string, f long")
    return rows.groupBy("id", "lang", "word").agg(F.sum("f").alias("f"))


def bit_table(keys: DataFrame) -> np.ndarray:
    """The hashes in the one column of `keys` as bits, in a table of bounded size."""
    bits = 64
    most = min(MOST_BITS, BITS_PER_KEY * keys.count())
    while bits < most:
        bits *= 2
    spot = F.col(keys.columns[0]).bitwiseAND(F.lit(bits - 1))
    cells = (
        keys.select(spot.alias("spot"))
        .groupBy(F.shiftright("spot", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def likely(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each hash is probably in a bit table; true for all that are."""
    spot = keys & np.uint64(len(table) * 64 - 1)
    return (table[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pairs(ids: np.ndarray, frequent_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and its successor, and whether both are words and likely frequent."""
    good = (ids > 0) & likely(ids, frequent_words)
    return ngram_hashes(ids, 2), good[:-1] & good[1:]


def count_pairs(texts: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """(pair, f) for the hashes of neighbouring words that are both likely frequent."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                pairs, good = _pairs(_word_ids(part)[0], frequent_words)
                found, f = np.unique(pairs[good], return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(found), pa.array(f)], names=["pair", "f"])

    return texts.mapInArrow(counts, "pair long, f long").groupBy("pair").agg(F.sum("f").alias("f"))


def suffixes(
    texts: DataFrame, frequent_words: np.ndarray, frequent_pairs: np.ndarray, large_pairs: np.ndarray, groups: int, longest: int
) -> DataFrame:
    """(group, named, w1, w2, ..., f): the suffixes that may hold a frequent phrase.

    `named` is how many words of the suffix name its subtree; a word after the
    suffix's end is 0.
    """
    names = [f"w{i + 1}" for i in range(longest)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                ids = _word_ids(part)[0]
                pairs, good = _pairs(ids, frequent_words)
                good &= likely(pairs, frequent_pairs)
                start = np.flatnonzero(good)
                good, ids = np.r_[good, np.zeros(longest, bool)], np.r_[ids, np.zeros(longest, np.uint64)]
                words, goes_on = [ids[start], ids[start + 1]], np.ones(len(start), bool)
                for i in range(2, longest):
                    goes_on = goes_on & good[start + i - 1]
                    words.append(np.where(goes_on, ids[start + i], np.uint64(0)))
                # Equal suffixes of a batch become one row.
                order = np.lexsort(words[::-1])
                words = [w[order] for w in words]
                first = np.flatnonzero(np.r_[True, np.any([w[1:] != w[:-1] for w in words], axis=0)][: len(order)])
                f = np.diff(np.r_[first, len(order)])
                prefix, words = pairs[start][order][first], [w[first] for w in words]
                long_name = likely(prefix, large_pairs)
                if longest > 2:
                    prefix = np.where(long_name, mixed(prefix + words[2]), prefix)
                group = mixed(prefix) % np.uint64(groups)
                columns = [pa.array(group.astype(np.int32)), pa.array(np.where(long_name, 3, 2).astype(np.int32)), *map(_signed, words), pa.array(f)]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "named", *names, "f"])

    return texts.mapInArrow(cut, f"group int, named int, {', '.join(f'{w} long' for w in names)}, f long")


def subtree_nodes(words: np.ndarray, named: np.ndarray, f: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of the tree of some suffixes, level by level from two words on: their words and leaf totals.

    `words` has a row for each suffix. Left out are nodes with less than
    `least` occurrences, unless they lie above the subtree's name, as then
    other groups have occurrences of them too.
    """
    order = np.lexsort(words.T[::-1])
    words, named, f = words[order], named[order], f[order]
    new = np.r_[True, words[1:, 0] != words[:-1, 0]]
    for depth in range(2, words.shape[1] + 1):
        new[1:] |= words[1:, depth - 1] != words[:-1, depth - 1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(f, first)
        kept = (words[first, depth - 1] != 0) & ((total >= least) | (named[first] > depth))
        yield words[first[kept], :depth], total[kept]


def frequent_phrases(grouped: DataFrame, longest: int, least: int) -> DataFrame:
    """(words, f) for phrases of two words or more: each group's subtrees, read from their leaves."""

    def build(table: pa.Table) -> pa.Table:
        words = np.stack([table[f"w{i + 1}"].to_numpy() for i in range(longest)], axis=1)
        levels = list(subtree_nodes(words, table["named"].to_numpy(), table["f"].to_numpy(), least))
        ends = np.cumsum(np.concatenate([[0], *(np.full(len(w), w.shape[1]) for w, _ in levels)]))
        phrases = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([w.ravel() for w, _ in levels])))
        return pa.table({"words": phrases, "f": np.concatenate([f for _, f in levels])})

    nodes = grouped.groupBy("group").applyInArrow(build, "words array<long>, f long")
    return nodes.groupBy("words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(words, a, l, r, score): each phrase cut where its parts hold together least."""
    known = phrases.union(words.select(F.array("id"), "f"))
    first, rest = (known.select(F.col("words").alias(part), F.col("f").alias(f)) for part, f in (("first", "l"), ("rest", "r")))
    cuts = (
        phrases.select("words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
        .withColumn("first", F.expr("slice(words, 1, k)"))
        .withColumn("rest", F.expr("slice(words, k + 1, size(words) - k)"))
        .join(first, "first")
        .join(rest, "rest")
        .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (l + r)"))
    )
    return cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """(words) of phrases that mostly occur within a longer one."""
    spans = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    inner = phrases.where("size(words) > 2").select(F.explode(spans).alias("words"), F.col("f").alias("longer"))
    longest = inner.groupBy("words").agg(F.max("longer").alias("longer"))
    return phrases.join(longest, "words").where(100 * F.col("longer") >= percent * F.col("f")).select("words")


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases of `documents` (text, lang).

    Texts are lower-cased (A-Z only) and cut at punctuation and line ends.
    A phrase has 2 to `longest` words and occurs `least` times or more, which
    is `a`. Its score is 2,000,000 a / (l + r), rounded down, for the cut into two
    parts, with l and r occurrences, that gives the least; n is the language's
    number of words. A phrase with `percent` of its occurrences or more inside
    one longer phrase is left out. Equal scores rank by a, then by phrase.

    A null language is `und`, a null text is empty, and every row counts, also
    repeated ones. Without a frequent phrase the result is empty.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where(
        "text is not null"
    )
    words = written(count_words(texts), "words")
    frequent = words.where(F.col("f") >= least)
    word_bits = bit_table(frequent.select("id"))
    pairs = written(count_pairs(texts, word_bits).where(F.col("f") >= least), "pairs")
    groups = int((pairs.agg(F.sum("f")).first()[0] or 0) // BUDGET) + 1
    large = bit_table(pairs.where(F.col("f") > LARGE * BUDGET).select("pair"))
    grouped = suffixes(texts, word_bits, bit_table(pairs.select("pair")), large, groups, longest)
    phrases = written(frequent_phrases(grouped, longest, least), "phrases")

    scored = weakest_cuts(phrases, frequent).join(absorbed(phrases, percent), "words", "left_anti")
    order = [F.desc("score"), F.desc("a")]
    tied = (
        scored.join(words.select(F.col("id").alias("start"), "lang"), F.expr("words[0] = start"))
        .withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("place") <= top)
    )
    best = written(tied, "best")
    spelled = (
        best.select("words", F.posexplode("words").alias("i", "id"))
        .join(words.select("id", "word"), "id")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("spelling"))
        .select("words", F.array_join("spelling.word", " ").alias("phrase"))
    )
    return (
        best.join(spelled, "words")
        .join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
