"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams and itself; every bag element has a
small vector, found by hash. The vectors of all words of a text are averaged and
a linear softmax tells toxic from clean. Vectors and softmax are trained together,
so a misspelling that no training text holds still scores by the n-grams it
shares with known words.

After training only the softmax's preference for each bag element matters, so a
trained model is one table of numbers of fixed size, sent to every task.

A text without words (NULL, empty, blank) scores by the model's bias alone,
which is the same low score for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import mix, runs

#: Elements of the bag table, numbers per element, and lengths of n-grams in bytes.
BUCKETS, DIMENSIONS, GRAMS = 1 << 18, 2, (3, 4, 5, 6)
#: At most so many labelled texts of each label are learnt from, chosen by hash of their key.
SAMPLE_PER_LABEL = 2_000
STEPS, BATCH, LEARNING_RATE, DECAY = 90, 500, 0.05, 0.002
#: Bag elements in fewer training texts say nothing, for they'd be learnt by heart.
COMMON = 40
#: A toxic text may hold one toxic word in a hundred, so averages are scaled up.
GAIN = 100.0
KEPT_WORDS = 1 << 19


def bag(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bag elements of all words: positions in `words`, and table entries."""
    text = np.frombuffer(b"".join([b"<" + w + b">" for w in words]), np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    prime, hashed = np.uint64(0x100000001B3), np.zeros(len(text), np.uint64)
    place = (np.arange(len(text)) - begins[owner]).astype(np.uint64)
    whole = np.add.reduceat(text * mix(place), begins)
    owners, entries = [np.arange(len(words))], [whole]
    for n in range(1, max(GRAMS) + 1):
        hashed = hashed[: len(text) - n + 1] * prime + text[n - 1 :]
        if n in GRAMS:
            inside = owner[: len(hashed)] == owner[n - 1 :]
            owners.append(owner[: len(hashed)][inside])
            entries.append(hashed[inside])
    found = np.concatenate(entries) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate(owners), (found >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """How much each bag element speaks for toxic, and the bias."""

    preference: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        owner, entry = bag(words)
        return np.bincount(owner, self.preference[entry], len(words)) / np.bincount(owner, minlength=len(words))

    def probability(self, average: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(GAIN * average + self.bias, -50, 50)))


class Batch:
    """Some labelled texts as arrays: their distinct words, and the words' bag elements."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        counts = [Counter(x.split()) for x in texts]
        words = {w: i for i, w in enumerate(dict.fromkeys(w for c in counts for w in c))}
        self.truth = np.stack([1 - toxic, toxic], 1)
        self.document = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        self.word = np.fromiter((words[w] for c in counts for w in c), np.int64, len(self.document))
        self.share = np.fromiter((n / c.total() for c in counts for n in c.values()), np.float64, len(self.document))
        self.owner, self.entry = bag(list(words))
        self.size = np.bincount(self.owner, minlength=len(words)).astype(np.float64)
        self.texts = np.bincount(self.entry, np.bincount(self.word, minlength=len(words))[self.owner], BUCKETS)

    def keep(self, common: np.ndarray) -> None:
        kept = common[self.entry]
        self.owner, self.entry = self.owner[kept], self.entry[kept]

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        words = [np.bincount(self.owner, v[self.entry], len(self.size)) / self.size for v in vectors]
        return GAIN * np.stack([np.bincount(self.document, self.share * w[self.word], len(self.truth)) for w in words], 1)

    def slopes(self, back: np.ndarray) -> np.ndarray:
        """The gradient by the vectors, from that by the averages."""
        words = [np.bincount(self.word, self.share * b[self.document], len(self.size)) / self.size for b in GAIN * back.T]
        return np.stack([np.bincount(self.entry, w[self.owner], BUCKETS) for w in words])


def train(texts: list[bytes], toxic: list[int], share: float = 0.5, seed: int = 7) -> Model:
    """Fits vectors and softmax together by gradient steps (Adam), each label
    weighing the same; the bias then allows for the `share` of toxic texts where
    scores will be used. Without texts of both labels, all texts get the one seen."""
    truth = np.array(toxic, np.float64)
    if not 0 < truth.sum() < len(truth):
        return Model(np.zeros(BUCKETS, np.float32), 50.0 if len(truth) and truth.all() else -50.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    batches = [Batch([texts[i] for i in part], truth[part]) for part in np.array_split(order, -(-len(texts) // BATCH))]
    common = sum(b.texts for b in batches) >= min(COMMON, len(texts) / 4)
    for batch in batches:
        batch.keep(common)

    weights = [rng.normal(0, 0.01, (DIMENSIONS, BUCKETS)) * common, rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    vectors, softmax, bias = weights
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    weight = 0.5 / np.array([1 - truth.mean(), truth.mean()])
    for step in range(1, STEPS + 1):
        batch = batches[step % len(batches)]
        averages = batch.averages(vectors)
        scores = averages @ softmax + bias
        chances = np.exp(scores - scores.max(1, keepdims=True))
        error = (chances / chances.sum(1, keepdims=True) - batch.truth) * (batch.truth @ weight)[:, None] / len(batch.truth)
        slopes = batch.slopes(error @ softmax.T), averages.T @ error + DECAY * softmax, error.sum(0)
        for w, (first, second), slope in zip(weights, moments, slopes):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            w -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    toward = softmax[:, 1] - softmax[:, 0]
    return Model((toward @ vectors).astype(np.float32), float(bias[1] - bias[0] + np.log(share / (1 - share))))


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Trains on labelled documents: `labels` has the key and `toxic` (0 or 1; others are
    left out). Of each label the `per_label` rows with the lowest hash of their key are used."""
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("key"), "key").limit(per_label) for x in (0, 1)]
    texts = documents.select(F.col(key).alias("key"), plain("text").alias("text"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "key").toArrow().sort_by([("key", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
    return train(rows["text"].to_pylist(), rows["toxic"].to_pylist(), min(max(share, 0.001), 0.999))


def plain(text: str) -> Column:
    return F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary")


def score(documents: DataFrame, model: Model, text: str = "text") -> Column:
    """double between 0 and 1 for each whole text: how likely it is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted, known = shared.value, {}
        for batch in batches:
            averages = []
            for run in runs(batch.to_pylist()):
                texts = [x.split() for x in run]
                if len(known) > KEPT_WORDS:
                    known.clear()
                if unknown := list(set().union(*texts).difference(known)):
                    known.update(zip(unknown, fitted.word_scores(unknown).tolist()))
                averages += [sum(map(known.__getitem__, x)) / len(x) if x else 0.0 for x in texts]
            yield pa.array(fitted.probability(np.array(averages)), pa.float64())

    return scored(plain(text))
