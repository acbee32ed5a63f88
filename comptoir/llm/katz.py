"""Log-probabilities of texts by a Katz backoff model learnt from the corpus.

A token is a word, A to Z in lower case, or the end of a text, which also stands
before the first word of every text. The model looks at the token before:

- Pairs that the training texts have get Good-Turing discounted counts.
- What discounting frees goes to pairs never seen, in proportion to how frequent
  their second tokens are, by a backoff weight for each first token.
- Single tokens are discounted likewise; what that frees is the probability of
  words never seen.
- SPARE of a count more is left for the unseen, so that nothing has probability
  zero where all counts are large. All probabilities sum to exactly one.

All pairs are counted, whatever their number. Texts are taken apart into chunks of
about CHUNK tokens, and tokens and pairs are spread by hash over buckets:

1. Every chunk sends its distinct tokens and pairs to their buckets, once each.
   Buckets add up the counts of all chunks and answer with the totals, in order.
   So a frequent word or pair costs no more than one entry for each chunk.
2. With these totals chunks score what was seen. Each pair's share in the backoff
   weight of its first token is added by one chunk, which the bucket appoints.
3. Backoff weights come back to the chunks that have pairs never seen.

A NULL or empty text is its end alone. Repeated rows are scored alike, each once.
Without training texts every token is unseen, with log-probability 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from comptoir.llm.words import WordHashes, mix, runs
from comptoir.sources.storage import materialize

#: Counts up to this one are discounted.
DISCOUNTED = 5
SPARE = 0.01
#: Tokens of a chunk, entries of a bucket (about), and buckets at least.
CHUNK, BUCKET, BUCKETS = 1 << 20, 1 << 20, 64
#: No word hashes to the end: words aren't empty.
END = np.uint64(xxhash.xxh64_intdigest(b""))
#: The last bit of a key tells tokens from pairs.
TOKEN = np.uint64(1)


def discounts(seen_times: np.ndarray) -> np.ndarray:
    """By how much counts 1 to DISCOUNTED shrink (Katz's form of Good-Turing), from how
    many things were seen 0, 1, 2... times. Where these numbers are too few or too
    uneven for it, half a count is taken off, spread over all small counts."""
    n = seen_times.astype(np.float64)
    r = np.arange(1, DISCOUNTED + 1)
    if n[1 : DISCOUNTED + 2].all():
        beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        found = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if beyond < 1 else np.zeros(len(r))
        if ((found > 0) & (found < 1)).all():
            return found
    return 1 - 0.5 / r


def discounted(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return counts * np.append(np.append(1.0, factor), 1.0)[np.minimum(counts, DISCOUNTED + 1)]


def pack(numbers: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all numbers before the second ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def take_apart(key_type: pa.DataType):
    """(chunk, trained, keys, trains, lengths, words, tokens): texts in a row as places in
    a list of their distinct words, the most frequent first."""

    def chunk(held: list[tuple], number: int) -> pa.RecordBatch:
        rows, lengths, found = zip(*held)
        rows, lengths = pa.Table.from_batches(rows).combine_chunks(), np.concatenate(lengths)
        words, tokens, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        keys, trains = (pa.array([rows[c].to_pylist()], pa.list_(t)) for c, t in (("key", key_type), ("trains", pa.bool_())))
        trained = int(lengths[rows["trains"].to_numpy()].sum())
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([trained]), keys, trains, *(pa.array([pack(x)], pa.binary()) for x in (lengths, words[order], place[tokens]))],
            names=["chunk", "trained", "keys", "trains", "lengths", "words", "tokens"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size, number = WordHashes(), [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for run in runs(batch.column("text").to_pylist()):
                found = [hashes.of([*x.lower().split(), b""]) for x in run]
                held.append((batch.select(["key", "trains"]).slice(at, len(run)), np.array([len(x) for x in found]), np.concatenate(found)))
                at, size = at + len(run), size + len(held[-1][2])
                if size >= CHUNK:
                    yield chunk(held, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield chunk(held, number)

    return chunks


class Chunk:
    """A chunk's tokens, the tokens before them, and its distinct tokens and pairs."""

    def __init__(self, row: dict):
        self.lengths, self.words, self.tokens = unpack(row["lengths"], np.int64), unpack(row["words"], np.uint64), unpack(row["tokens"], np.int32)
        self.before = np.append(np.flatnonzero(self.words == END).astype(np.int32), self.tokens[:-1])
        pairs = mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens]) & ~TOKEN
        pairs, self.example, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        keys = np.concatenate([self.words | TOKEN, pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, trains: list[bool]) -> np.ndarray:
        """How often the training texts of this chunk have each key."""
        kept = np.repeat(np.array(trains, bool), self.lengths)
        words = len(self.words)
        return np.concatenate([np.bincount(self.tokens[kept], minlength=words), np.bincount(self.pair[kept], minlength=len(self.keys) - words)])[self.order]

    def answered(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Answers for `keys` as those for `words` and for pairs."""
        found = np.empty_like(answers)
        found[self.order] = answers
        return found[: len(self.words)], found[len(self.words) :]


def ask(bits: int):
    """(bucket, chunk, keys, counts): what each chunk has of each bucket."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk(row)
                counts = chunk.counts(row["trains"])
                buckets, begins = np.unique(chunk.keys >> np.uint64(64 - bits), return_index=True)
                out = [(int(b), row["chunk"], pack(np.diff(keys, prepend=np.uint64(0))), pack(own))
                       for b, keys, own in zip(buckets, np.split(chunk.keys, begins[1:]), np.split(counts, begins[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[j] for x in out], t) for j, t in enumerate((pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names=["bucket", "chunk", "keys", "counts"])

    return asked


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, bucket, counts, pairs_seen, tokens_seen): the totals for each chunk's keys
    of a bucket, below zero in the one chunk appointed for a key; and, once for each
    bucket, how many pairs and tokens were seen 0, 1, 2... times."""

    def answers(bucket: int, held: list[tuple]) -> pa.RecordBatch:
        chunks, keys, counts = zip(*held)
        ends = np.cumsum([len(x) for x in keys])[:-1]
        keys, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(which, np.concatenate(counts)).astype(np.int64)
        found = totals[which]
        found[first] *= -1
        seen = [np.bincount(np.minimum(totals[keys & TOKEN == kind], DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist() for kind in (0, 1)]
        rest = [None] * (len(chunks) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(chunks, pa.int64()), pa.array([bucket] * len(chunks), pa.int32()), pa.array([pack(x) for x in np.split(found, ends)], pa.binary()),
             *(pa.array([x, *rest], pa.list_(pa.int64())) for x in seen)], names=["chunk", "bucket", "counts", "pairs_seen", "tokens_seen"])

    held, at = [], None
    for batch in batches:
        for bucket, chunk, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if held and bucket != at:
                yield answers(at, held)
                held = []
            at = bucket
            held.append((chunk, np.cumsum(unpack(keys, np.uint64), dtype=np.uint64), unpack(counts, np.int64)))
    if held:
        yield answers(at, held)


def score_seen(total: int, pairs_seen: np.ndarray, tokens_seen: np.ndarray):
    """Scores without backoff weights: a row for each chunk, with its share in the
    weights (`shares`) and the first tokens of its pairs never seen (`wanted`; each
    such pair as text `of` and place `at` in it)."""
    pair_factor, token_factor = discounts(pairs_seen), discounts(tokens_seen)
    distinct = int(tokens_seen[1:].sum())
    never = never_seen(total, tokens_seen)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                given = batch.slice(i, 1)
                row = given.select(["lengths", "words", "tokens", "answers"]).to_pylist()[0]
                chunk = Chunk(row)
                answers = [unpack(x["counts"], np.int64) for x in sorted(row["answers"], key=lambda x: x["bucket"])]
                words, pairs = chunk.answered(np.concatenate(answers))
                words, own, pairs = np.abs(words), pairs < 0, np.abs(pairs)
                single = np.where(words > 0, discounted(words, token_factor) / (total + SPARE), never)
                of_pair = discounted(pairs, pair_factor)

                first, second = chunk.before[chunk.example[own]], chunk.tokens[chunk.example[own]]
                add = lambda x: np.bincount(first, x, len(words))
                freed, used = add(pairs[own] - of_pair[own]), add(single[second])
                shares = np.flatnonzero(np.bincount(first, minlength=len(words)))
                shares = pa.StructArray.from_arrays([pa.array(x[shares]) for x in (chunk.words.view(np.int64), words, freed, used)], names=["word", "times", "freed", "used"])

                seen, before = pairs[chunk.pair] > 0, words[chunk.before]
                score = np.log10(np.where(seen, of_pair[chunk.pair] / (before + SPARE), single[chunk.tokens]))
                base = np.log10((words + 0.1) / (total + 0.1 * (distinct + 1)))[chunk.tokens]
                begins = np.cumsum(chunk.lengths) - chunk.lengths
                sums = [np.add.reduceat(x, begins) for x in ((words > 0)[chunk.tokens].astype(np.int64), base, score)]
                open_pairs = ~seen & (before > 0)
                wanted, at = np.unique(chunk.before[open_pairs], return_inverse=True)
                of = np.repeat(np.arange(len(begins)), chunk.lengths)[open_pairs]
                one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x))
                yield pa.RecordBatch.from_arrays(
                    [given["chunk"], given["keys"], given["trains"], *map(one, (chunk.lengths, *sums, shares, chunk.words[wanted].view(np.int64), of, at))],
                    names=["chunk", "keys", "trains", "n_tokens", "n_known", "base_score", "score", "shares", "wanted", "of", "at"])

    return scored


def never_seen(total: int, tokens_seen: np.ndarray) -> float:
    """The probability of all words that no training text has."""
    r = np.arange(1, DISCOUNTED + 1)
    freed = ((1 - discounts(tokens_seen)) * r * tokens_seen[r]).sum()
    return float((freed + SPARE) / (total + SPARE))


def back_off(total: int):
    """A row for each text, with backoff weights in its score."""

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                column = {c: batch[c].slice(i, 1).flatten() for c in batch.schema.names if c != "chunk"}
                score = column["score"].to_numpy()
                if len(column["of"]):
                    weights = {x["word"]: x["weight"] for x in column["weights"].to_pylist()}
                    weights = np.array([weights[x] for x in column["wanted"].to_pylist()])
                    score = score + np.bincount(column["of"].to_numpy(), weights[column["at"].to_numpy()], len(score))
                yield pa.RecordBatch.from_arrays(
                    [column["keys"], column["trains"], column["n_tokens"], column["n_known"], pa.array(np.full(len(score), total)), column["base_score"], pa.array(score)],
                    names=["key", "trains", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return finished


def score(documents: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, trains, n_tokens, n_known, train_tokens, base_score, score) for every row.
    The model learns from the rows that `trains` holds for. `base_score` is the
    log10 probability by single counts plus 0.1, `score` the model's."""
    spark = documents.sparkSession
    given = documents.select(F.col(key).alias("key"), F.coalesce(trains, F.lit(False)).alias("trains"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = documents.schema[key].dataType
    rows = f"chunk bigint, keys array<{kind.simpleString()}>, trains array<boolean>"
    chunks = materialize(given.mapInArrow(take_apart(to_arrow_type(kind)), f"{rows.replace('bigint,', 'bigint, trained bigint,')}, lengths binary, words binary, tokens binary"), spark, "token-chunks")
    total, count = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")).first()

    bits = (max(BUCKETS, count * CHUNK // BUCKET) - 1).bit_length()
    asked = chunks.select("chunk", "trains", "lengths", "words", "tokens").mapInArrow(ask(bits), "bucket int, chunk bigint, keys binary, counts binary")
    answers = asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        add_up, "chunk bigint, bucket int, counts binary, pairs_seen array<bigint>, tokens_seen array<bigint>")
    answers = materialize(answers, spark, "token-totals")
    sizes = range(DISCOUNTED + 3)
    seen = answers.agg(*[F.coalesce(F.sum(F.col(c)[i]), F.lit(0)) for c in ("pairs_seen", "tokens_seen") for i in sizes]).first()
    pairs_seen, tokens_seen = np.array(seen).reshape(2, -1)

    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts")).alias("answers"))
    scored = chunks.drop("trained").join(answers, "chunk").mapInArrow(score_seen(total, pairs_seen, tokens_seen), (
        f"{rows}, n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>, "
        "shares array<struct<word bigint, times bigint, freed double, used double>>, wanted array<bigint>, of array<bigint>, at array<bigint>"))
    scored = materialize(scored, spark, "seen-scores")

    left = F.greatest(1 - F.sum("used"), F.lit(never_seen(total, tokens_seen)))
    weight = F.log10((F.sum("freed") + SPARE) / (F.max("times") + SPARE) / left)
    weights = scored.select(F.inline("shares")).groupBy("word").agg(weight.alias("weight"))
    weights = scored.select("chunk", F.explode("wanted").alias("word")).join(weights, "word").groupBy("chunk").agg(F.collect_list(F.struct("word", "weight")).alias("weights"))
    done = scored.drop("shares").join(weights, "chunk", "left").mapInArrow(
        back_off(total), f"key {kind.simpleString()}, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return done.withColumnRenamed("key", key)
