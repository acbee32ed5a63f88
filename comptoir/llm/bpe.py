"""Byte-level BPE: texts to token ids and back.

Texts are first cut into pieces (words with their leading space, numbers, runs
of punctuation, runs of white space, English contractions); the pairs inside a
piece are then merged by rank. Pieces are found without a regular expression:

1. Code points become symbols through a class table and one look ahead.
2. Every symbol is a function on the states of a small automaton. Functions
   compose associatively, so a doubling scan gives the state before every
   character of a whole batch at once. Letters, numbers and punctuation forget
   the state within three characters, hence the scan stops after a few steps.
3. A piece starts where state and symbol say so. Each distinct piece is merged
   once per task and then looked up.

A NULL or empty text has no tokens. Texts of any length are handled whole.
Characters newer than Python's Unicode tables count as punctuation.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from comptoir.llm.words import runs

LETTER, NUMBER, OTHER, SHORT, LONG, JOINING, LAST_SPACE, SPACE, BREAK = range(9)
#: What may follow an apostrophe in one piece with it.
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")
#: Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))

#: States: a piece must start; inside a run of letters, numbers, punctuation or
#: white space; after a space that joins what follows; one or two letters of a
#: contraction to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, JOINED, ONE_LEFT, TWO_LEFT = range(8)

#: Distinct pieces that a task remembers.
KEPT_PIECES = 1 << 18
#: Pieces of so many bytes are merged one by one; and what pairs that don't merge have for a rank.
LONG_PIECE, NO_RANK = 100, 1 << 30


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece starts at it."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (FRESH if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, JOINED)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, JOINED)
    if symbol == OTHER or symbol in (SHORT, LONG) and state in (IN_OTHER, JOINED):
        return IN_OTHER, state not in (IN_OTHER, JOINED)
    if symbol in (SHORT, LONG):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (JOINED if symbol == JOINING else FRESH), True


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols compose to: their product table, which are
    constant, the state each leads to from the start, and the starts table."""
    functions = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in functions[:9]:
            composed = tuple(g[s] for s in f)
            if composed not in known:
                known[composed] = len(functions)
                functions.append(composed)
    product = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    constant = np.array([len(set(f)) == 1 for f in functions])
    starts = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])
    return product, constant, np.array([f[FRESH] for f in functions], np.uint8), starts


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where pieces start in code points; `breaks` holds the line feed put
    before each text, the first at 0. These positions are starts as well."""
    symbols = classes()[codes]
    before_text = np.flatnonzero((symbols[:-1] == SPACE) & (symbols[1:] != SPACE))
    apostrophes = np.flatnonzero(codes[:-1] == ord("'"))
    symbols[before_text] = np.where(codes[before_text] == ord(" "), JOINING, LAST_SPACE)
    following = codes[apostrophes + 1]
    symbols[apostrophes[np.isin(following, [ord(c) for c in ONE_LETTER])]] = SHORT
    second = codes[np.minimum(apostrophes + 2, len(codes) - 1)]
    for a, b in TWO_LETTERS:
        symbols[apostrophes[(following == ord(a)) & (second == ord(b))]] = LONG
    symbols[breaks] = BREAK

    product, constant, reached, starts = automaton()
    scan, width = symbols.astype(np.uint16), 1
    while len(unsettled := np.flatnonzero(~constant[scan])):
        scan[unsettled] = product[scan[unsettled - width], scan[unsettled]]
        width *= 2
    before = np.empty_like(symbols)
    before[0], before[1:] = FRESH, reached[scan[:-1]]
    return np.flatnonzero(starts[before, symbols])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger(dict):
    """Piece to its token ids, as the bytes of 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([*map(pairs.get, self.keys.tolist()), NO_RANK], np.int64)
        self.of_bytes = self.rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    def learn(self, pieces: set[str]) -> None:
        """Merges pieces not seen before, short ones together."""
        if len(self) >= KEPT_PIECES:
            self.clear()
        short: dict[str, bytes] = {}
        for piece in pieces.difference(self):
            raw = piece.encode("utf-8", "surrogatepass")
            if (whole := self.ranks.get(raw)) is not None:
                self[piece] = array("i", [whole]).tobytes()
            elif len(raw) < LONG_PIECE:
                short[piece] = raw
            else:
                self[piece] = array("i", self.merge_long(raw)).tobytes()
        if short:
            self.update(zip(short, self.merge(list(short.values()))))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """In each piece joins the pair of lowest rank, the leftmost first, until none
        is left. One turn joins one pair in every piece that still has one."""
        done: list[bytes] = [b""] * len(pieces)
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.bytes[raw]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        names = np.arange(len(pieces))
        begins = np.cumsum(lengths) - lengths
        ranks = self.of_bytes[raw.astype(np.int64) * 256 + np.append(raw[1:], 0)]
        ranks[begins + lengths - 1] = NO_RANK
        while len(names):
            lowest = np.minimum.reduceat(ranks, begins)
            ready = lowest == NO_RANK
            if ready.any():
                packed = ids.astype("<i4").tobytes()
                for name, a, n in zip(names[ready].tolist(), begins[ready].tolist(), lengths[ready].tolist()):
                    done[name] = packed[4 * a : 4 * (a + n)]
                stay = np.repeat(~ready, lengths)
                ids, ranks, names, lengths, lowest = ids[stay], ranks[stay], names[~ready], lengths[~ready], lowest[~ready]
                begins = np.cumsum(lengths) - lengths
                if not len(names):
                    break
            owner = np.repeat(np.arange(len(names)), lengths)
            found = np.flatnonzero(ranks == lowest[owner])
            left = found[np.append(True, np.diff(owner[found]) > 0)]
            ids[left] = lowest
            keep = np.ones(len(ids), bool)
            keep[left + 1] = False
            last = left + 2 == begins + lengths
            ids, ranks, lengths = ids[keep], ranks[keep], lengths - 1
            left -= np.arange(len(left))
            begins = np.cumsum(lengths) - lengths
            ranks[left] = np.where(last, NO_RANK, self.rank(ids[left], ids[np.minimum(left + 1, len(ids) - 1)]))
            before = left[left > begins]
            ranks[before - 1] = self.rank(ids[before - 1], ids[before])
        return done

    def merge_long(self, raw: bytes) -> list[int]:
        """The same for one long piece, in time that grows little faster than it does."""
        ranks, end = self.ranks, len(raw)
        after = list(range(1, end + 1))  # where the part that starts here ends
        before = list(range(-1, end))
        queue = [(rank, i) for i in range(end - 1) if (rank := ranks.get(raw[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            middle = after[i]
            if not middle or middle == end or ranks.get(raw[i : after[middle]]) != rank:
                continue
            after[i], after[middle] = after[middle], 0
            if after[i] < end:
                before[after[i]] = i
                if (rank := ranks.get(raw[i : after[after[i]]])) is not None:
                    heapq.heappush(queue, (rank, i))
            if i and (rank := ranks.get(raw[before[i] : after[i]])) is not None:
                heapq.heappush(queue, (rank, before[i]))
        ids, i = [], 0
        while i < end:
            ids.append(ranks[raw[i : after[i]]])
            i = after[i]
        return ids


@lru_cache(maxsize=1)
def merger_of(ranks_file: str) -> Merger:
    """One for all tasks that a worker runs."""
    return Merger(read_ranks(ranks_file))


@lru_cache(maxsize=4)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, x, np.uint64))) for x in (base, pow(base, -1, 1 << 64)))


def distinct_pieces(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct piece, and which of them each piece is. Pieces are
    told apart by a hash of their characters; long ones count as distinct."""
    count = 1 << int(len(codes)).bit_length()
    power, inverse = powers(count)
    weighed = (codes.astype(np.uint64) + np.uint64(0x2545F491)) ** np.uint64(2) * power[: len(codes)]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(weighed)])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    long = ends - starts >= LONG_PIECE
    hashes[long] = np.flatnonzero(long)
    return np.unique(hashes, return_index=True, return_inverse=True)[1:]


def encode_texts(texts: list[str], merger: Merger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each token's piece start (in characters
    of its text), and the number of tokens of each text."""
    joined = "\n" + "\n".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    breaks = np.cumsum(lengths) - lengths
    starts = piece_starts(codes, breaks)
    ends = np.append(starts[1:], len(codes))
    places, which = distinct_pieces(codes, starts, ends)
    pieces = [joined[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())]
    merger.learn(set(pieces))
    packed = list(map(merger.__getitem__, pieces))
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    first = np.searchsorted(starts, breaks)
    sizes = counts[which]
    sizes[first] = 0  # the line feeds between texts
    begins = (np.cumsum(counts) - counts)[which]
    at = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    offsets = starts - np.repeat(breaks + 1, np.diff(np.append(first, len(starts))))
    return np.frombuffer(b"".join(packed), "<i4")[at], np.repeat(offsets.astype(np.int32), sizes), np.add.reduceat(sizes, first)


def decode_ids(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for. An id that the vocabulary lacks is an error."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def tokens_of(ranks_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in merger_of(ranks_file).ranks.items()}


def encode_batch(texts: list[str | None], ranks_file: str) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts bit by bit, with what encode_texts() gives for them."""
    for run in runs(texts):
        given = [x or "" for x in run]
        yield given, *encode_texts(given, merger_of(ranks_file))


def count(text: Column, ranks_file: str) -> Column:
    """bigint: the number of tokens of each text; NULL has none."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.empty(0, np.int64), *(sizes for *_, sizes in encode_batch(batch.to_pylist(), ranks_file))]), pa.int64())

    return counted(text)


def encode(documents: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """`documents` with `ids` and `offsets` (arrays of int) in place of the text: its
    tokens, and for each the character of the text at which its piece starts.
    `ranks_file` must be readable on the executors."""
    others = [c for c in documents.columns if c not in (text, "ids", "offsets")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for given, ids, offsets, sizes in encode_batch(batch.column(0).to_pylist(), ranks_file):
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (ids, offsets)]
                rest = [c.slice(begin, len(given)) for c in batch.columns[1:]]
                begin += len(given)
                yield pa.RecordBatch.from_arrays([*lists, *rest], names=["ids", "offsets", *others])

    schema = StructType([StructField(x, ArrayType(IntegerType())) for x in ("ids", "offsets")] + [documents.schema[c] for c in others])
    return documents.select(text, *others).mapInArrow(encoded, schema)


def decode(ids: Column, ranks_file: str) -> Column:
    """binary: the text of a column of token ids; NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = tokens_of(ranks_file)
        for batch in batches:
            values, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_pylist()
            yield pa.array([decode_ids(values[a:b], tokens) for a, b in zip(ends, ends[1:])], pa.binary())

    return decoded(ids)
