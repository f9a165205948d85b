"""Quality rules as a ledger of failure bits.

Every rule is measured once for every document. The measurements and one
integer, whose bit i says that rule i failed, are kept; a policy is a mask of
the rules that reject. Changing a policy, or asking how many documents a rule
alone costs, needs bit operations on the ledger and no second look at texts.

A null or empty text has no words and fails `few_words`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Each rule's condition for failure, in the order of its bits. All are written
# without division, so that an empty text needs no exception.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > n_letters and n_letters > 0",
}

# Versions of the policy, each a list of the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "repetition": ("few_words", "repeated_passages"),
    "strict": tuple(RULES),
}


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measurements(documents: DataFrame) -> DataFrame:
    """One row of counts for each document, over its whole text.

    `n_repeat_words` counts the words that lie in a run of five which occurs
    at least twice in the text. The runs are sorted by hash with their place;
    equal neighbours mark both places, and the marked places, in order, each
    cover five words or as many as are left before the next.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")
    rows = documents.select(
        "doc_id",
        words.alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, WHITE, " " * len(WHITE))) != "").alias("lines"),
        _without(text, WHITE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[A-Za-z]")).cast("long").alias("n_letters"),
    )
    # Each step binds its input to a name inside `transform(array(x), ...)[0]`:
    # a lambda's variable is computed once, a column could be once an element.
    repeated = F.expr(
        f"""transform(
            array(transform(words, w -> xxhash64(w))),
            h -> transform(
                array(if(size(h) < {WINDOW}, cast(array() as array<bigint>), transform(sequence(0, greatest(size(h) - {WINDOW}, 0)),
                    i -> xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4])))),
                runs -> if(size(array_distinct(runs)) = size(runs), 0L, transform(
                    array(sort_array(transform(runs, (r, i) -> struct(r, i)))),
                    s -> transform(
                        array(sort_array(transform(
                            filter(transform(s, (x, i) -> struct(x.i as at,
                                (i > 0 and s[greatest(i - 1, 0)].r = x.r) or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].r = x.r) as twice)),
                                y -> y.twice),
                            y -> y.at))),
                        p -> aggregate(
                            transform(p, (at, i) -> if(i = size(p) - 1, {WINDOW}, least({WINDOW}, p[least(i + 1, size(p) - 1)] - at))),
                            0L, (a, b) -> a + b)
                    )[0]
                )[0])
            )[0]
        )[0]"""
    )
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        "n_capitals",
        "n_letters",
    )


def ledger(documents: DataFrame) -> DataFrame:
    """Measurements and `failed`, the bits of all rules that a document fails."""
    failed = " | ".join(f"if({condition}, {1 << i}, 0)" for i, condition in enumerate(RULES.values()))
    return measurements(documents).withColumn("failed", F.expr(failed))


def apply_policy(rows: DataFrame, rules: tuple[str, ...], kept: str = "kept") -> DataFrame:
    """Add whether a ledger row passes all of `rules`."""
    return rows.withColumn(kept, F.col("failed").bitwiseAND(mask(rules)) == 0)


def ablation(rows: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it rejects."""
    policy = F.col("failed").bitwiseAND(mask(rules))
    counts = [
        F.struct(
            F.lit(r).alias("rule"),
            F.count_if(F.col("failed").bitwiseAND(mask([r])) != 0).alias("n_failed"),
            F.count_if(policy == mask([r])).alias("n_only"),
        )
        for r in rules
    ]
    return rows.agg(F.array(*counts).alias("x")).select(F.inline("x"))
