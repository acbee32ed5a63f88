"""Removes passages that an earlier document has already.

A window is a run of 13 words. A word goes if a window over it also occurs in a
document with a smaller id. Windows are compared through FM-indexes:

1. Every window has an anchor, the least hash among its five-word runs. Equal
   windows have equal anchors, wherever they stand. Anchors that only one document
   has need no index.
2. Neighbouring windows with the same anchor travel together as one segment, to
   the shard of their anchor. A filter of fixed size keeps back segments whose
   anchor isn't shared. Should it fill up, more segments travel; results stay the same.
3. Each shard indexes its distinct segments that share words in a row, finds all occurrences of every window
   by backward search, and takes the smallest document among them.
4. Anchors of more than CROWDED segments, as a passage in many documents has, would
   be too much for one shard. Their windows are compared one by one instead, as
   hashes, which any number of tasks share. A second filter tells these anchors; one
   that it takes for crowded by mistake has the same results.

Texts below 13 words, NULL ones and documents with a NULL id stay as they are and
remove nothing. Rows with the same id remove nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.fm_index import FMIndex
from comptoir.llm.words import WordHashes, shingle_hashes
from comptoir.sources.storage import materialize

WINDOW, ANCHOR, RUN = 13, 5, 8
#: Bits of the filter of shared anchors at most, and per anchor; and its slices.
FILTER_BITS, BITS_PER_ANCHOR, SLICES = 1 << 29, 16, 64
#: Words that a shard indexes at once; the segments of one anchor stay together.
SHARD_WORDS = 1 << 20
#: Segments that an anchor has at most to be indexed.
CROWDED = 1 << 12
FOUND = ["row", "begin", "end", "id", "anchor", "window"]


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: the anchors, first windows and ends."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, span, width = shingle_hashes(words, ANCHOR), WINDOW - ANCHOR + 1, 1
    least = hashes
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begins = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    # the least of several hashes is small: spread it over all bits again
    found = least[begins] * np.uint64(0x9E3779B97F4A7C15)
    return (found ^ (found >> np.uint64(32))).view(np.int64), begins, np.append(begins[1:], len(least))


def filter_places(anchor: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for each anchor, within its slice."""
    size = np.uint64(bits // SLICES)
    x = anchor.view(np.uint64) // np.uint64(SLICES)
    return (x % size).astype(np.int64), ((x * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)) % size).astype(np.int64)


def shared_anchors(given: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the anchors of two or more documents, and of the crowded ones among them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            runs = [counted(*anchors(hashes.of(x.split()))) for x in batch.column("text").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in runs])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *runs])), pa.array(ids, pa.int64())], names=["anchor", "id"])

    # long segments, of a few words over and over, count as several
    counted = lambda anchor, begins, ends: np.repeat(anchor, 1 + (ends - begins) // 16)
    spark = given.sparkSession
    seen = given.select("id", "text").mapInArrow(found, "anchor bigint, id bigint")
    shared = seen.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("segments"))
    shared = materialize(shared.where("low < high").select("anchor", (F.col("segments") > CROWDED).alias("crowded")), spark, "shared-anchors")
    return filter_of(shared.select("anchor")), filter_of(shared.where("crowded").select("anchor"))


def filter_of(shared: DataFrame) -> np.ndarray:
    """A row of bytes for each slice of the given anchors."""
    bits = min(FILTER_BITS, max(SLICES * 64, 1 << (BITS_PER_ANCHOR * shared.count()).bit_length()))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            own = (anchor.view(np.uint64) % np.uint64(SLICES)).astype(np.int64)
            for i in np.unique(own).tolist():
                row = slices.setdefault(i, np.zeros(bits // SLICES, np.uint8))
                for places in filter_places(anchor[own == i], bits):
                    row[places] = 1
        yield pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), pa.array([np.packbits(x).tobytes() for x in slices.values()], pa.binary())], names=["slice", "bits"])

    table = np.zeros((SLICES, bits // SLICES // 8), np.uint8)
    slice_of = F.pmod(F.col("anchor"), F.lit(SLICES))  # the same for signed and unsigned: SLICES is a power of two
    for row in shared.repartition(slice_of).mapInArrow(filled, "slice int, bits binary").toLocalIterator():  # SLICES rows
        table[row["slice"]] |= np.frombuffer(row["bits"], np.uint8)
    return table


def in_filter(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    own = (anchor.view(np.uint64) % np.uint64(SLICES)).astype(np.int64)
    first, second = filter_places(anchor, table.size * 8)
    bit = lambda at: (table[own, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
    return (bit(first) & bit(second)).astype(bool)


def segments(given: DataFrame, shared: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """(anchor, id, row, begin, words, windows): the text under each run of windows whose
    anchor may be shared; or, if it may be crowded, their hashes."""
    filters = given.sparkSession.sparkContext.broadcast((shared, crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (shared, crowded) = WordHashes(), filters.value
        for batch in batches:
            out: list[tuple] = []
            for key, row, text in zip(*(batch.column(c).to_pylist() for c in ("id", "row", "text"))):
                words = text.split()
                hashed = hashes.of(words)
                anchor, begins, ends = anchors(hashed)
                kept = in_filter(shared, anchor)
                anchor, begins, ends = anchor[kept], begins[kept], ends[kept]
                many = in_filter(crowded, anchor)
                windows = shingle_hashes(hashed, WINDOW) if many.any() else None
                for a, b, e, by_window in zip(anchor.tolist(), begins.tolist(), ends.tolist(), many.tolist()):
                    out.append((a, key, row, b, None, windows[b:e].tobytes()) if by_window else (a, key, row, b, b" ".join(words[b : e + WINDOW - 1]), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], kind) for i, kind in enumerate([pa.int64()] * 4 + [pa.binary()] * 2)], names=["anchor", "id", "row", "begin", "words", "windows"])

    return given.mapInArrow(cut, "anchor bigint, id bigint, row bigint, begin bigint, words binary, windows binary")


def repeated(ids: list[int], texts: list[bytes], hashes: WordHashes) -> list[np.ndarray]:
    """For each segment, which of its windows occur in one with a smaller id."""
    first: dict[bytes, int] = {}
    for key, text in zip(ids, texts):
        first[text] = min(key, first.get(text, key))
    split = [x.split() for x in first]
    lengths = np.array([len(x) + 1 for x in split])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(split)), lengths)
    words = hashes.of([w for x in split for w in [*x, b""]])
    windows = np.flatnonzero(np.arange(len(words)) + WINDOW < ends[owner])
    documents = np.fromiter(first.values(), np.int64, len(first))[owner]
    least = documents[windows]

    # a segment that shares no run of RUN words with another needs no index
    _, run, times = np.unique(shingle_hashes(words, RUN), return_inverse=True, return_counts=True)
    again = np.append(times[run] > 1, np.zeros(RUN - 1, bool))
    indexed = np.logical_or.reduceat(again, ends - lengths)[owner]
    if indexed.any():
        symbols = np.unique(words[indexed], return_inverse=True)[1]
        index = FMIndex(symbols)
        place = np.cumsum(indexed) - 1
        asked = np.flatnonzero(indexed[windows])
        asked = asked[index.repeats[place[windows[asked]]]]
        begin, end = index.find(symbols, place[windows[asked]], WINDOW)
        # different windows have ranges apart: each is looked through once, in order
        begin, one, which = np.unique(begin, return_index=True, return_inverse=True)
        if len(begin):
            owners = np.append(documents[indexed][index.suffixes], np.iinfo(np.int64).max)
            least[asked] = np.minimum.reduceat(owners, np.stack([begin, end[one]], 1).ravel())[::2][which]
    per_text = dict(zip(first, np.split(least, np.searchsorted(windows, ends[:-1]))))
    return [per_text[text] < key for key, text in zip(ids, texts)]


def repeated_words(cut: DataFrame) -> DataFrame:
    """(row, begin, end): words of a row that windows of earlier documents cover."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        held: list[tuple] = []
        size = 0
        for batch in batches:
            by_window = batch.column("windows").is_valid()
            yield single_windows(batch.filter(by_window))
            for segment in zip(*(c.to_pylist() for c in batch.filter(pc.invert(by_window)).columns[:5])):
                if size > SHARD_WORDS and segment[0] != held[-1][0]:
                    yield spans(held, hashes)
                    held, size = [], 0
                held.append(segment)
                size += segment[4].count(b" ") + 1
        if held:
            yield spans(held, hashes)

    # segments of crowded anchors only pass through, so they go anywhere
    dealt = cut.repartition(F.when(F.col("windows").isNull(), F.col("anchor")).otherwise(F.xxhash64("row", "begin")))
    found = materialize(dealt.sortWithinPartitions("anchor").mapInArrow(searched, "row bigint, begin bigint, end bigint, id bigint, anchor bigint, window bigint"), cut.sparkSession, "found-windows")
    windows = found.where("window IS NOT NULL")
    first = windows.groupBy("anchor", "window").agg(F.min("id").alias("first"))
    again = windows.join(first, ["anchor", "window"]).where("id > first")
    return found.where("window IS NULL").select("row", "begin", "end").unionByName(again.select("row", "begin", "end"))


def single_windows(segments: pa.RecordBatch) -> pa.RecordBatch:
    """A row for each distinct window of segments that have hashes; where it comes again
    before it has ended, as in a few words over and over, one for all these places."""
    hashes = [np.frombuffer(x, np.int64) for x in segments.column("windows").to_pylist()]
    sizes = np.array([len(x) for x in hashes], np.int64)
    each = lambda name: np.repeat(segments.column(name).to_numpy(), sizes)
    begin = each("begin") + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    window, segment = np.concatenate([np.empty(0, np.int64), *hashes]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((begin, window, segment))
    step = lambda x: np.diff(x[order])
    apart = (step(segment) != 0) | (step(window) != 0) | (step(begin) > WINDOW)
    first, last = (order[np.concatenate(x)[: len(order)]] for x in (([True], apart), (apart, [True])))
    columns = each("row")[first], begin[first], begin[last] + WINDOW, each("id")[first], each("anchor")[first], window[first]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=FOUND)


def spans(held: list[tuple], hashes: WordHashes) -> pa.RecordBatch:
    _, ids, rows, begins, texts = zip(*held)
    out: list[tuple[int, int, int]] = []
    for row, begin, gone in zip(rows, begins, repeated(ids, texts, hashes)):
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            out += [(row, begin + a, begin + b + WINDOW - 1) for a, b in edges.reshape(-1, 2).tolist()]
    return pa.RecordBatch.from_arrays([*(pa.array([x[i] for x in out], pa.int64()) for i in range(3)), *[pa.nulls(len(out), pa.int64())] * 3], names=FOUND)


def dedupe(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with `dedup`, which replaces a column of that name: struct<n_words
    bigint, n_removed bigint, kept string>, where kept has the other words with one
    space between them."""
    spark = documents.sparkSession
    row = F.xxhash64(F.col(key), F.col(text))
    given = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("bigint").alias("id"), row.alias("row"), F.col(text).cast("binary").alias("text"))
    found = repeated_words(segments(given, *shared_anchors(given)))
    found = materialize(found.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), spark, "repeated-words")

    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for words, gone in zip(((x or b"").split() for x in texts.to_pylist()), spans.to_pylist()):
            count, kept, at = len(words), [], 0
            for begin, end in sorted((x["begin"], x["end"]) for x in gone or ()):
                kept += words[at:begin]
                at = max(at, end)
            kept += words[at:]
            out.append((count, count - len(kept), b" ".join(kept)))
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], names=["n_words", "n_removed", "kept"])

    joined = documents.select(F.struct("*").alias("given"), row.alias("own")).join(found, F.col("own") == F.col("row"), "left")
    result = F.arrow_udf(removed, "n_words bigint, n_removed bigint, kept binary")(F.col("given")[text].cast("binary"), "spans")
    done = joined.select("given", result.alias("dedup"))
    names: list[Column] = [F.col("given")[c].alias(c) for c in documents.columns if c != "dedup"]
    return done.select(*names, F.struct("dedup.n_words", "dedup.n_removed", F.col("dedup.kept").cast("string").alias("kept")).alias("dedup"))
