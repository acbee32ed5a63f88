"""Repairs the structure of conversations with the fewest edits.

A conversation is whole if its roles read: maybe a system turn, then user and
assistant by turns, ending with the assistant; or if it is empty. Rows can be kept
(K), given the other role (R), deleted (D), and turns without text inserted (I).

Each row is reduced to a symbol: the role's first letter and its fault. Frequent
pairs of neighbouring symbols become rules of a grammar (Re-Pair) that all
conversations of a block share. A rule has one table: for each state before and
after, the least cost and the edits that give it. It is the min-plus product of its
two parts' tables, so that work on a passage is done once, wherever it occurs.
Edits are ropes: they share their parts, and are written out once at the end.

Rows are read in the order of their turn (NULL first, ties by role and text) as a
stream, so that a conversation of any length needs memory only for its symbols,
edits and the digests of its texts. NULL roles and texts count as one space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.storage import materialize

WHITE = r"\x20\x09-\x0D"
#: What each edit costs, and a truncated row that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LETTERS = {"s": 0, "u": 1, "a": 2}
#: Symbols: letter (s, u, a, other) + 4 if truncated; rows that must go; ends.
MUST_GO, END = 8, -1
#: Symbols that share a grammar, and the longest piece of one conversation.
BLOCK, PIECE = 100_000, 10_000


class Rope:
    """A text in parts. Its hash tells where two texts first differ without writing them out."""

    __slots__ = ("left", "right", "size", "hash", "power")
    PRIME, BASE = (1 << 61) - 1, 911_382_323

    def __init__(self, left, right=None):
        self.left, self.right = left, right
        if right is None:
            self.size, self.hash, self.power = len(left), 0, pow(self.BASE, len(left), self.PRIME)
            for letter in left:
                self.hash = (self.hash * self.BASE + ord(letter)) % self.PRIME
        else:
            self.size, self.power = left.size + right.size, left.power * right.power % self.PRIME
            self.hash = (left.hash * right.power + right.hash) % self.PRIME

    def __add__(self, other: Rope) -> Rope:
        return other if not self.size else self if not other.size else Rope(self, other)

    def __str__(self) -> str:
        parts, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.right is None:
                parts.append(rope.left)
            else:
                waiting += [rope.right, rope.left]
        return "".join(parts)

    def __lt__(self, other: Rope) -> bool:
        """By code points. Equal parts of equal length are skipped by their hashes."""
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a is b or (a.size == b.size and a.hash == b.hash):
                continue
            if a.right is None and b.right is None:
                common = min(a.size, b.size)
                if a.left[:common] != b.left[:common]:
                    return a.left < b.left
                if a.size > common:
                    mine.append(Rope(a.left[common:]))
                if b.size > common:
                    others.append(Rope(b.left[common:]))
            elif b.right is None or (a.right is not None and a.size >= b.size):
                mine += [a.right, a.left]
                others.append(b)
            else:
                others += [b.right, b.left]
                mine.append(a)
        return bool(others) and not mine


Table = dict[tuple[int, int], tuple[int, Rope]]


def better(table: Table, key: tuple[int, int], cost: int, edits: Rope) -> None:
    known = table.get(key)
    if known is None or cost < known[0] or (cost == known[0] and edits < known[1]):
        table[key] = (cost, edits)


def product(first: Table, second: Table) -> Table:
    """The cheapest way through both, for each state before and after; ties by least edits."""
    found: Table = {}
    for (start, middle), (cost, edits) in first.items():
        for end in range(4):
            if (after := second.get((middle, end))) is not None:
                total = cost + after[0]
                if (known := found.get((start, end))) is None or total <= known[0]:
                    better(found, (start, end), total, edits + after[1])
    return found


@cache
def insertions() -> Table:
    """No turn, one or two inserted; three never help."""
    none = {(s, s): (0, Rope("")) for s in range(4)}
    once = none | {(s, NEXT[s]): (INSERT, Rope("I")) for s in range(4)}
    return product(once, once)


@cache
def row_table(symbol: int) -> Table:
    """Turns inserted before a row, then the row kept, given another role or deleted."""
    table = {(s, s): (DELETE, Rope("D")) for s in range(4)}
    if symbol != MUST_GO:
        letter, extra = symbol % 4, TRUNCATED * (symbol >= 4)
        for state in range(4):
            better(table, (state, NEXT[state]), REROLE + extra, Rope("R"))
            kept = {(EMPTY, 0): SYSTEM, (USER, 2): ASSISTANT}.get((state, letter), USER if letter == 1 and state != USER else None)
            if kept is not None:
                better(table, (state, kept), KEEP + extra, Rope("K"))
    return product(insertions(), table)


def re_pair(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replaces pairs of neighbours that occur twice or more by new symbols.

    Returns the shortened sequence and the pair behind each new symbol, from
    MUST_GO + 1. Ends (END) stay apart. The most frequent pairs go first; pairs that
    can't overlap are replaced together."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        width = MUST_GO + 1 + len(rules)
        inside = (symbols[:-1] != END) & (symbols[1:] != END)
        pairs, counts = np.unique(symbols[:-1][inside] * width + symbols[1:][inside], return_counts=True)
        often = np.flatnonzero(counts > 1)
        chosen, firsts, seconds = [], set(), set()
        for pair in pairs[often[np.argsort(-counts[often], kind="stable")]].tolist():
            a, b = divmod(pair, width)
            if a not in seconds and b not in firsts and (a != b or a not in firsts):
                firsts.add(a), seconds.add(b), chosen.append(pair)
        codes = np.where(inside, symbols[:-1] * width + symbols[1:], -1)
        at = np.flatnonzero(np.isin(codes, chosen))
        # within a run of one symbol every other pair is replaced
        run = np.cumsum(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        numbers, counts = np.unique(codes[at], return_counts=True)
        numbers = numbers[counts > 1]
        if not len(numbers):
            break
        at, symbols = at[np.isin(codes[at], numbers)], symbols.copy()
        symbols[at] = width + np.searchsorted(numbers, codes[at])
        rules += [divmod(int(n), width) for n in numbers]
        symbols = np.delete(symbols, at + 1)
    return symbols, rules


def tables_of(pieces: list[bytes]) -> list[Table]:
    """The table of each sequence of symbols, by one grammar for all."""
    distinct = {piece: i for i, piece in enumerate(dict.fromkeys(pieces))}
    joined = b"".join(piece + b"\xff" for piece in distinct)
    shorter, rules = re_pair(np.frombuffer(joined, np.int8).astype(np.int64))
    tables = [row_table(symbol) for symbol in range(MUST_GO + 1)]
    for a, b in rules:
        tables.append(product(tables[a], tables[b]))
    found, current = [], None
    for symbol in shorter.tolist():
        if symbol == END:
            found.append(current)
            current = None
        else:
            current = tables[symbol] if current is None else product(current, tables[symbol])
    return [found[distinct[piece]] for piece in pieces]


class Conversation:
    """What is known of a conversation while its rows pass by."""

    def __init__(self, key):
        self.key, self.symbols, self.seen, self.letter = key, bytearray(), set(), None
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.best: Table = {(EMPTY, EMPTY): (0, Rope(""))}

    def add(self, turn, letter: str, digest: bytes, blank: bool, cut: bool) -> None:
        repeated = digest in self.seen
        self.seen.add(digest)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.letter is not None and self.letter + letter not in ("su", "ua", "au"):
            self.illegal += 1
        self.letter = letter
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut and not blank and not repeated
        self.symbols.append(MUST_GO if blank or repeated else LETTERS.get(letter, 3) + 4 * cut)

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        found = product(self.best, insertions())
        whole = {(EMPTY, EMPTY): found[EMPTY, EMPTY]}  # deleting all rows is always possible
        better(whole, (EMPTY, EMPTY), *found[EMPTY, ASSISTANT])
        cost, edits = whole[EMPTY, EMPTY]
        return self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, str(edits)


PLAN = "conv bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts faults and finds the cheapest edits of conversations whose rows come in order."""
    names, types = [x.split()[0] for x in PLAN.split(", ")], [pa.int64()] * 7 + [pa.string()]
    done: list[Conversation] = []
    current, waiting, size = None, [], 0

    def settle() -> Iterator[pa.RecordBatch]:
        nonlocal size
        if waiting:
            for (conversation, _), table in zip(waiting, tables_of([piece for _, piece in waiting])):
                conversation.best = product(conversation.best, table)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*(x.result() for x in done)), types)], names=names)
        waiting.clear(), done.clear()
        size = 0

    def cut(conversation: Conversation) -> None:
        nonlocal size
        if conversation.symbols:
            waiting.append((conversation, bytes(conversation.symbols)))
            size += len(conversation.symbols)
            conversation.symbols = bytearray()

    for batch in batches:
        for conv, *row in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "letter", "digest", "is_blank", "is_cut"))):
            if current is None or conv != current.key:
                if current is not None:
                    cut(current), done.append(current)
                    current.seen = None
                    if size >= BLOCK:
                        yield from settle()
                current = Conversation(conv)
            current.add(*row)
            if len(current.symbols) >= PIECE:
                cut(current)
                if size >= BLOCK:
                    yield from settle()
    if current is not None:
        cut(current), done.append(current)
    yield from settle()


def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of repaired conversations: each one's edits come first, then its rows."""
    names = {EMPTY: "", SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
    key, edits, at, state, digest, first = None, "", 0, EMPTY, None, True

    def put(role: str, text: str) -> None:
        nonlocal first
        digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
        first = False

    def insert() -> None:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            state, at = NEXT[state], at + 1
            put(names[state], "")

    for batch in batches:
        out = []
        for conv, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                if digest is not None:
                    insert()
                    out.append((key, digest.hexdigest()))
                key, edits, at, state, digest, first = conv, audit, 0, EMPTY, hashlib.sha256(), True
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                put(role, text)
            elif edit == "R":
                state = NEXT[state]
                put(names[state], text)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string()))], names=["conv", "repaired_sha256"])
    if digest is not None:
        insert()
        yield pa.RecordBatch.from_pydict({"conv": pa.array([key], pa.int64()), "repaired_sha256": [digest.hexdigest()]})


def repair(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)
    of each conversation of (conv_id, turn, role, text).

    A row's first fault counts: no text, role and text seen before, no full stop or
    like mark at the end. The first two must go. `audit` holds the cheapest edits,
    the least of them by code points if several cost the same; `repaired_sha256` is
    the digest of the repaired `role:text` lines."""
    spark = conversations.sparkSession
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    signs = rows.select("conv", "turn", "role", F.left("role", F.lit(1)).alias("letter"), F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).alias("digest"),
                        blank.alias("is_blank"), (~blank & ~F.col("text").rlike(f"[.!?][{WHITE}]*\\z")).alias("is_cut"), "text")
    planned = materialize(signs.repartition("conv").sortWithinPartitions(*order).drop("role", "text").mapInArrow(plan, PLAN), spark, "conversation-edits")
    texts = rows.withColumn("audit", F.lit(None).cast("string"))
    heads = planned.select("conv", F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    # an edit plan sorts before the rows of its conversation
    both = texts.unionByName(heads).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "text")
    written = both.select("conv", "audit", "role", "text").mapInArrow(write, "conv bigint, repaired_sha256 string")
    return planned.withColumnRenamed("conv", "conv_id").join(written, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
