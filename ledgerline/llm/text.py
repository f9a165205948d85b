"""Words, hashes and shingle sets inside tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z are lower-cased and no other letter
is. `bytes.lower` and `bytes.split` do exactly that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of `n` neighbouring words, from the words' hashes."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = out * ODD + hashes[i : i + count]
    return mixed(out)


def word_slices(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and where each text begins and ends among them."""
    per_text = [words_of(t) for t in texts]
    ends = np.cumsum([0, *map(len, per_text)])
    return word_hashes([w for words in per_text for w in words]), ends


def pieces(batch: pa.RecordBatch, text: str, most_bytes: int = 4_000_000):
    """Cut a batch into runs of rows with at most `most_bytes` of text, or one row."""
    column = batch.column(batch.schema.get_field_index(text))
    size = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size) // most_bytes
    for start, end in zip(*(lambda cut: (np.r_[0, cut], np.r_[cut, len(run)]))(np.flatnonzero(np.diff(run)) + 1)):
        if end > start:
            yield batch.slice(start, end - start)
