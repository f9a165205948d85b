"""Packing documents into training sequences by vector best-fit.

Documents are tokenised and closed with an end token. One longer than a
sequence is cut: the rest that doesn't fill a sequence comes first, then full
sequences, which need no packing. The shorter pieces are packed, longest
first. A sequence has three capacities: tokens, documents, and attention cost
(the sum of squared lengths). Among the open sequences with room for a piece
under all three, the one whose remaining capacities fit it most closely is
chosen, by the weighted norm of what would be left or by the weighted dot
product of demand and remaining capacity.

Pieces are packed in groups dealt by hash. Each holds so many that the few
sequences it can't fill are a small share, and so few that one task's memory
is enough.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written


@dataclass(frozen=True)
class Sequences:
    """Capacities of a sequence, their weights, and how a sequence is chosen."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)
    rule: str = "norm"
    group: int = 40_000

    @property
    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.int64)


def best_fit(lengths: np.ndarray, how: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first.

    Sequences with equal remaining capacities are alike, so they are kept
    together, and a piece is compared with each kind once. Which kinds there
    are changes slowly, so they stay in arrays.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    weight, full = np.array(how.weights), how.capacity
    left = np.empty((256, 3), np.int64)
    alike: list[list[int]] = []
    place: dict[tuple[int, ...], int] = {}
    opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[at], 1, lengths[at] ** 2], np.int64)
        kinds = left[: len(alike)]
        fits = np.flatnonzero((kinds >= need).all(axis=1))
        if len(fits):
            share = (kinds[fits] - need) / full
            if how.rule == "norm":
                kind = fits[np.argmin((share**2) @ weight)]
            else:
                kind = fits[np.argmax(((kinds[fits] / full) * (need / full)) @ -weight)]
            before = kinds[kind].copy()
            chosen = alike[kind].pop()
            if not alike[kind]:  # the last kind takes the free place
                del place[tuple(before.tolist())]
                last = alike.pop()
                if kind < len(alike):
                    alike[kind], left[kind] = last, left[len(alike)]
                    place[tuple(left[kind].tolist())] = kind
        else:
            before, chosen, opened = full.copy(), opened, opened + 1
        sequence[at], offset[at] = chosen, how.tokens - before[0]
        after = before - need
        if after[0] and after[1]:
            key = tuple(after.tolist())
            if key not in place:
                if len(alike) == len(left):
                    left = np.concatenate([left, np.empty_like(left)])
                place[key] = len(alike)
                left[len(alike)] = after
                alike.append([])
            alike[place[key]].append(chosen)
    return sequence, offset


# How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoder(path: str):
    """The byte-level BPE of a tokenizer file (JSON), as a fast encoder.

    The file writes bytes as printable characters: those that are printable
    stand for themselves, the others follow from code point 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts, by the fast encoder or, where its pattern gives up, by the tokenizer itself.

    That happens in runs of about a million spaces or line ends.
    """

    def __init__(self, path: str):
        self.fast = byte_level_encoder(path)
        with open(path, encoding="utf-8") as file:
            self.file = file.read()
        self.thorough = None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            self.thorough = self.thorough or Tokenizer.from_str(self.file)
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.int64)


def tokenised_pieces(documents: DataFrame, tokenizer: str, end: int, most: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document, by whole text.

    `tokenizer` is a file's path, read where Spark starts. A null text is an
    empty one: a single piece with the end token alone.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py() or ""), end).astype("<u4")
                first = len(ids) % most or most
                cuts = [0, *range(first, len(ids), most), len(ids)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tokenise, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed(rows: DataFrame, how: Sequences = Sequences()) -> DataFrame:
    """Add sequence_id and offset to pieces of known length (doc_id, piece, length, ...).

    Lengths are at most the tokens of a sequence.
    """
    rows = written(rows, "pieces")
    groups = max(1, -(-rows.count() // how.group))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths, group = table["length"].to_numpy(), table["group"][0].as_py()
        whole = lengths == how.tokens
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        sequence[~whole], offset[~whole] = best_fit(lengths[~whole], how)
        sequence[whole] = np.arange(whole.sum()) + (sequence[~whole].max(initial=-1) + 1)
        table = table.drop_columns(["group"])
        return table.append_column("sequence_id", pa.array(sequence + (group << 40))).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", sequence_id long, offset long"
    return rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("group").applyInArrow(pack, schema)


def packed_documents(documents: DataFrame, tokenizer: str, end: int = 2, how: Sequences = Sequences()) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row for each piece."""
    return packed(tokenised_pieces(documents, tokenizer, end, how.tokens), how)
