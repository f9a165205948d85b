"""Keeping one of every group of lines that are nearly the same.

A line is compared in lower case and with single spaces. Its signature
comes from its runs of `SHINGLE` characters, which are long enough that
unrelated lines share few. Each run is hashed once and competes for one of the
signature's places; a place that no run fell to borrows from another, in an order
of its own. `BANDS` bands of `ROWS` of these minimum hashes put lines into
buckets. Edits touch more of these runs than of the shorter ones that
decide: lines with a similarity of 0.8 by those have one of about 0.73 here, and
share a bucket with a chance of 0.995 or more; unrelated lines hardly ever do. In
each bucket every line is held against the bucket's first one by the exact
Jaccard similarity of their runs of `COMPARED` characters. Where that leaves a
bucket in several groups, as with variants of a template, its lines are
compared with each other, in blocks of bounded length. A distributed union-find
joins the links. Of each group the first line stays, in order of doc_id and
place; the others go, and nothing else in a text changes.

Runs count as often as they occur, so a line that repeats itself is no copy of
one that says it once.

Equal lines are copies at any length. Lines with fewer than `min_chars`
characters have no near copies; words don't count, as many scripts don't space
them. Blank lines stay. A text may end up empty, but every document stays. Null
texts stay null. Rows that share a doc_id are one document, and rows without one
lose no lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.shingle_join import bitmap, overlap_bound
from ledgerline.llm.tables import discard, likely_in, mark_likely, written
from ledgerline.llm.text import ODD, mixed, ngram_hashes, pieces, word_hashes

SHINGLE = 7
COMPARED = 5
BANDS, ROWS = 16, 4
# Most lines, on average, of a block whose lines are all compared.
BLOCK = 500
# Lines from which bitmaps pay off.
MANY = 50
PLACES = BANDS * ROWS
# In which order each place of a signature borrows from the others.
LENDERS = np.random.default_rng(5).permuted(np.tile(np.arange(PLACES), (PLACES, 1)), axis=1)
EMPTY = np.uint32(2**32 - 1)
# The bits of a bucket's number; the lowest 16 are zero and have room for a mark.
BUCKET = np.uint64(2**64 - 2**16)
# Marked buckets that a task holds at once while it looks for shared ones.
HELD = 2_000_000
# The table of surplus lines that every task gets: its bits for each line, the bits of one of
# its parts, and the most parts, 64 MB in all.
LINE_BITS, PART_BITS, MOST_PARTS = 16, 1 << 16, 1 << 13
# Lines that a task looks up in it at once.
LOOKED_UP = 1_000_000


def plain(line: str) -> str:
    """The form in which lines are compared."""
    return " ".join(line.lower().split())


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of plain lines, and where each line's begin.

    A line shorter than a shingle is filled up with spaces.
    """
    lines = [line.ljust(SHINGLE) for line in lines]
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    count = len(points) - SHINGLE + 1
    out = np.zeros(count, np.uint32)
    for i in range(SHINGLE):
        out = out * np.uint32(0x01000193) + points[i : i + count]
    out = (out ^ (out >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    out = (out ^ (out >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    inside = np.ones(count, bool)
    for i in range(1, SHINGLE):  # these would reach into the next line
        inside[np.cumsum(length)[:-1] - i] = False
    return out[inside], np.cumsum(length - SHINGLE + 1) - (length - SHINGLE + 1)


def signatures(lines: list[str]) -> np.ndarray:
    """A row of `PLACES` minimum hashes for each plain line."""
    shingles, starts = shingle_hashes(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(starts, append=len(shingles)))
    own = np.full(len(lines) * PLACES, EMPTY)
    np.minimum.at(own, line * PLACES + shingles % np.uint32(PLACES), shingles)
    own = own.reshape(-1, PLACES)
    out = own.copy()
    row, place = np.nonzero(own == EMPTY)
    for turn in range(PLACES):
        lent = own[row, LENDERS[place, turn]]
        out[row, place] = lent
        row, place = row[lent == EMPTY], place[lent == EMPTY]
    return out


def band_hashes(lines: list[str]) -> np.ndarray:
    """A row of `BANDS` bucket numbers for each plain line."""
    if not lines:
        return np.empty((0, BANDS), np.int64)
    minima = signatures(lines).reshape(-1, BANDS, ROWS)
    bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for k in range(ROWS):
        bucket = mixed(bucket * ODD + minima[:, :, k])
    return (bucket & BUCKET).view(np.int64)


@lru_cache(maxsize=2)  # a bucket's first line is compared many times in a row
def runs(line: str) -> np.ndarray:
    """Sorted 64-bit hashes of the runs of characters by which a plain line is compared.

    A run that occurs again has another hash each time, so runs count as often as they occur.
    """
    points = np.frombuffer(line.ljust(COMPARED, "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.sort(ngram_hashes(points.astype(np.uint64), COMPARED))
    again = np.flatnonzero(out[1:] == out[:-1]) + 1
    if len(again):
        place = np.arange(len(out))
        first = place.copy()
        first[again] = 0
        out = np.sort(out + (place - np.maximum.accumulate(first)).astype(np.uint64) * ODD)
    return out


def n_runs(line: str) -> int:
    """The number of runs of a plain line."""
    return max(1, len(line) - COMPARED + 1)


def jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Similarity of two sets, given as sorted arrays."""
    both = np.concatenate([first, second])
    both.sort(kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def near_copies(a: str, b: str, least: float) -> bool:
    """Whether two plain lines are similar; their numbers of runs alone can rule that out."""
    few, many = sorted((n_runs(a), n_runs(b)))
    return few >= least * many and jaccard(runs(a), runs(b)) >= least


def connecting_pairs(lines: list[str], groups: list[int], first: int, least: float) -> list[tuple[int, int]]:
    """Places of similar plain lines that connect the given groups.

    Compared are the lines before place `first` with those from there on, or
    all where `first` is 0. Lines that are connected by now aren't compared.
    """
    sets: dict[int, np.ndarray] = {}

    def of(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = runs(lines[i])
        return sets[i]

    sizes, maps = np.array([n_runs(line) for line in lines]), None
    if len(lines) >= MANY:
        maps = np.array([bitmap(of(i)) for i in range(len(lines))])
    group, links = np.unique(groups, return_inverse=True)[1], []
    for i in range(first, len(lines)):
        others = slice(0, first or i)
        bound = np.minimum(sizes[others], sizes[i]) if maps is None else overlap_bound(sizes[others], maps[others], sizes[i], maps[i])
        may_link = bound >= (least - 1e-9) * (sizes[others] + sizes[i] - bound)
        left = np.flatnonzero(may_link & (group[others] != group[i]))
        while len(left):
            j, left = int(left[0]), left[1:]
            if jaccard(of(i), of(j)) >= least:
                group[group == group[i]] = group[j]
                links.append((i, j))
                left = left[group[left] != group[i]]
    return links


def signed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, place, content, buckets) of every line that isn't blank.

    Short lines are in no bucket, and of equal lines close to each other only the first is.
    `content` is a hash of the plain line: equal lines are one item from here on.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("content", pa.int64()), ("buckets", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 250_000):
                ids, places, lines = [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for place, line in enumerate((text or "").split("\n")):
                        line = plain(line)
                        if line:
                            ids.append(doc_id)
                            places.append(place)
                            lines.append(line)
                content = word_hashes([line.encode("utf-8", "surrogatepass") for line in lines]).view(np.int64)
                # Equal lines would only be in the same buckets again.
                new = np.zeros(len(lines), bool)
                new[np.unique(content, return_index=True)[1]] = True
                long = new & np.array([len(line) >= min_chars for line in lines], bool)
                ends = np.concatenate([[0], np.cumsum(long * BANDS)]).astype(np.int32)
                hashes = band_hashes([lines[i] for i in np.flatnonzero(long)])
                buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(content), buckets], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, place int, content long, buckets array<long>"
    )


def shared_buckets(lines: DataFrame) -> DataFrame:
    """The buckets that different lines are in.

    Most buckets hold one line. All that moves for them is one number each: the
    bucket, and in its lowest bits a mark of the line. Two lines have the same
    mark in one of 65,536 cases, and another one in their next bucket.
    """
    # About a million numbers meet in each range.
    bits = max(8, (lines.count() * BANDS >> 20).bit_length())

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def ranges() -> pa.RecordBatch:
            numbers = np.unique(np.concatenate(held))
            found, starts = np.unique(numbers >> np.uint64(64 - bits), return_index=True)
            cut = [part.tobytes() for part in np.split(numbers, starts[1:])] if len(numbers) else []
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(cut, pa.binary())], names=["range", "numbers"])

        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            bucket = batch.column(1).flatten().to_numpy().view(np.uint64)
            line = np.repeat(batch.column(0).to_numpy().view(np.uint64), sizes)
            held.append(bucket | mixed(bucket ^ line) & ~BUCKET)
            if sum(map(len, held)) >= HELD:
                yield ranges()
        if held:
            yield ranges()

    def shared(part: pa.Table) -> pa.Table:
        numbers = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in part["numbers"]])) & BUCKET
        return pa.table({"bucket": np.unique(numbers[1:][numbers[1:] == numbers[:-1]]).view(np.int64)})

    return lines.select("content", "buckets").mapInArrow(marked, "range long, numbers binary").groupBy("range").applyInArrow(shared, "bucket long")


def bucket_members(lines: DataFrame) -> DataFrame:
    """(content, bucket, first) for the buckets that several lines are in; `first` is a bucket's smallest content.

    Near copies share most of their buckets. Of the buckets that have the same
    lines, one is enough, so rows grow with the lines and not with their copies.
    """
    buckets = written(shared_buckets(lines), "buckets")
    each = lines.select("content", F.explode("buckets").alias("bucket"))
    members = written(likely_in(each, "bucket", buckets, buckets.count()).distinct(), "members")
    discard(buckets)
    different = written(
        members.groupBy("bucket")
        .agg(F.min("content").alias("first"), F.bit_xor("content").alias("print"))
        .where("first != print")  # equal for a single line
        .groupBy("first", "print")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "first"),
        "different_buckets",
    )
    needed = written(likely_in(members, "bucket", different, different.count()).join(different, "bucket").select("content", "bucket", "first"), "members")
    for table in (members, different):
        discard(table)
    return needed


def links_within_buckets(members: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between lines that share a bucket and that `links` don't connect.

    `texts` has the (content, line) of all members. A large bucket is cut into
    blocks, and every two of them meet.
    """
    groups = connected_components(links).withColumnRenamed("node", "content")
    grouped = written(
        members.join(groups, "content", "left").select("bucket", "content", F.coalesce("component", "content").alias("component")), "grouped"
    )
    # Two lines have been compared already.
    apart = (
        grouped.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("n > 2 and low != high")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    meetings = (
        grouped.join(apart, "bucket")
        .join(texts, "content")
        .withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("bucket", F.least("block", "other").alias("from"), F.greatest("block", "other").alias("to"))
        .agg(F.collect_list(F.struct("block", "content", "component", "line")).alias("lines"))
        .select("from", "to", "lines")
    )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = sorted(batch.column(2)[i].as_py(), key=lambda x: (x["block"], x["content"]))
                first = sum(x["block"] == batch.column(0)[i].as_py() for x in rows)
                if batch.column(0)[i] == batch.column(1)[i]:
                    first = 0
                elif first == 0:
                    continue
                found = connecting_pairs([plain(x["line"]) for x in rows], [x["component"] for x in rows], first, least)
                both = [pa.array([rows[pair[k]]["content"] for pair in found], pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(both, names=["a", "b"])

    return meetings.mapInArrow(connect, "a long, b long")


def similar_lines(documents: DataFrame, lines: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """(a, b): links that connect lines in a common bucket whose exact similarity is at least `least`.

    `lines` has the (doc_id, place, content) of all lines, `members` the buckets that several are in.
    """
    pairs = written(members.where("content != first").select(F.col("content").alias("a"), F.col("first").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    # One place where each content is found, and the line that stands there.
    spot = F.xxhash64("doc_id", "place")
    places = written(
        likely_in(lines.select("doc_id", "place", "content").where("doc_id is not null"), "content", wanted)
        .join(wanted, "content", "left_semi")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "place")).alias("at"))
        .select("content", "at.*")
        .withColumn("spot", spot),
        "places",
    )
    texts = likely_in(documents.select("doc_id", "text"), "doc_id", places.select("doc_id"))
    each = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).withColumn("spot", spot)
    found = written(
        likely_in(each, "spot", places.select("spot")).drop("spot").join(places.drop("spot"), ["doc_id", "place"]).select("content", "line"),
        "lines",
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([near_copies(plain(x), plain(y), least) for x, y in both], pa.bool_()))

    links = written(
        pairs.join(found.select(F.col("content").alias("a"), F.col("line").alias("a_line")), "a")
        .join(found.select(F.col("content").alias("b"), F.col("line").alias("b_line")), "b")
        .select("a", "b", "a_line", "b_line")
        .mapInArrow(verified, "a long, b long"),
        "links_to_first",
    )
    within = written(links_within_buckets(members, links, found, least), "links_within")
    for table in (pairs, places, found):
        discard(table)
    return links.union(within)


def surplus_lines(documents: DataFrame, least: float, min_chars: int) -> DataFrame:
    """(doc_id, places): the lines of each document that repeat an earlier one."""
    signed = written(signed_lines(documents, min_chars), "signed_lines")
    members = bucket_members(signed)
    # The buckets take most of the room, and only the members needed them.
    lines = written(signed.drop("buckets"), "lines")
    discard(signed)
    groups = connected_components(similar_lines(documents, lines, members, least)).withColumnRenamed("node", "content")
    discard(members)
    place = F.struct("doc_id", "place")
    # Most lines occur once and have no near copy; they move no further than this.
    repeated = written(
        lines.groupBy("content")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .join(groups, "content", "left")
        .where("component is not null or first != last")
        .select("content", F.coalesce("component", "content").alias("component"), "first", "last"),
        "repeated",
    )
    firsts = repeated.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last").drop("last")
    kept = written(repeated.select("content", "component").join(firsts, "component").select("content", "first"), "kept_lines")
    discard(repeated)
    return (
        likely_in(lines, "content", kept.select("content"), kept.count())
        .join(kept, "content")
        .where(F.struct("doc_id", "place") != F.col("first"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )


def spots(doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line's document and place."""
    return mixed(mixed(doc_ids.astype(np.int64).view(np.uint64)) + places.astype(np.uint64) * ODD)


def bits_of(spot: np.ndarray) -> np.ndarray:
    """The four bits that stand for each line in its part of the table."""
    return mixed(spot + ODD).view(np.uint16).reshape(-1, 4)


def likely_surplus(surplus: DataFrame) -> Callable[[Column, Column], Column]:
    """A function of a document's id and number of lines that gives the places of its surplus lines.

    Every task gets the lines as bits in a table of bounded size, so texts needn't
    move to meet them. All surplus lines are found, and at times another one: 1 in 400
    while the table has room, more beyond 30 million surplus lines.
    """
    lines = surplus.agg(F.sum(F.size("places"))).first()[0] or 0
    parts = min(MOST_PARTS, lines * LINE_BITS // PART_BITS + 1)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            spot = spots(np.repeat(batch.column(0).to_numpy(), sizes), batch.column(1).flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array((spot % np.uint64(parts)).astype(np.int32)), pa.array(spot.view(np.int64))], names=["part", "spot"])

    def filled(part: pa.Table) -> pa.Table:
        bits = np.zeros(PART_BITS, bool)
        bits[bits_of(part["spot"].to_numpy().view(np.uint64)).ravel()] = True
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits).tobytes()]})

    table = np.zeros((parts, PART_BITS // 8), np.uint8)
    rows = surplus.select("doc_id", "places").mapInArrow(dealt, "part int, spot long").groupBy("part").applyInArrow(filled, "part int, bits binary")
    for part, bits in rows.toLocalIterator():
        table[part] = np.frombuffer(bits, np.uint8)
    sent = surplus.sparkSession.sparkContext.broadcast(table)

    def found(doc_id: pa.Array, n_lines: pa.Array) -> pa.Array:
        ids = doc_id.fill_null(0).to_numpy()
        sizes = np.where(doc_id.is_valid().to_numpy(zero_copy_only=False), n_lines.fill_null(0).to_numpy(), 0)
        counts, places = np.zeros(len(ids), np.int64), [np.empty(0, np.int32)]
        for some in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(np.cumsum(sizes) // LOOKED_UP)) + 1):
            row = np.repeat(some, sizes[some])
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
            spot = spots(ids[row], place)
            bits = bits_of(spot)
            cells = sent.value[(spot % np.uint64(parts)).astype(np.int64)[:, None], bits >> 3]
            hit = (cells >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=1)
            counts += np.bincount(row[hit], minlength=len(ids))
            places.append(place[hit].astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(np.concatenate(places)))

    return F.arrow_udf(found, "array<int>")


def without_repeated_lines(documents: DataFrame, least: float = 0.8, min_chars: int = 11, removed: str | None = None) -> DataFrame:
    """`documents` with one line of each group left; `removed` names a column for the number taken out."""
    surplus = written(surplus_lines(documents, least, min_chars), "surplus")
    # Other columns travel in one, so that their names can't clash with those used here.
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    packed = F.struct(F.lit(0), *[F.col(f"`{c}`").alias(c) for c in others]).alias("others")
    n_lines = F.expr("octet_length(text) - octet_length(replace(text, '\n', '')) + 1")
    likely = likely_surplus(surplus)(F.col("doc_id").cast("long"), n_lines)
    misjudged = written(
        documents.where("doc_id is not null")
        .select("doc_id", likely.alias("likely"))
        .join(surplus, "doc_id", "left")
        .where(~F.col("likely").eqNullSafe(F.coalesce("places", F.array().cast("array<int>"))))
        .select("doc_id")
        .distinct(),
        "misjudged",
    )
    marked = mark_likely(documents.select("doc_id", "text", packed), "doc_id", misjudged, "marked")
    # Only the texts of misjudged documents move to meet their surplus lines.
    touched = marked.where("marked").join(surplus, "doc_id", "left")
    rest = marked.where("not marked").withColumn("places", likely)
    kept = F.expr("if(size(places) > 0, array_join(filter(split(text, '\n'), (line, i) -> not array_contains(places, i)), '\n'), text)")
    columns = {"doc_id": F.col("doc_id"), "text": kept} | {c: F.col("others").getField(c) for c in others}
    count = [F.greatest(F.size("places"), F.lit(0)).alias(removed)] if removed else []
    return touched.unionByName(rest).select(*[columns[c].alias(c) for c in documents.columns], *count)
