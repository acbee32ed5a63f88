"""Mixes sources to target weights for training.

A source's weight is its share of all tokens to the power of an exponent between
0 (all sources alike) and 1 (as they are), scaled so that weights sum to one. The
exponent is found by bisection: the smallest at which no source is repeated more
than a limit, or the one at which the weights have a given entropy.

The budget is the least number of tokens that holds every document once, so
nothing is dropped: the source that is largest for its weight is read once and
the others are repeated. Each source is dealt into blocks by hash. For every pass
the blocks are put in a new random order; whole passes take every block, the last
one only as many as the source's budget still asks for. A document's `position`
(0 to 1) orders the training stream so that any stretch of it has about the
target weights.

Tokens are those that the caller counts, by the tokenizer that the mix is for; words
if it gives no counts, which are too few for text without spaces.

A NULL source is a source of its own. Texts without tokens count as one token,
so that every document is in the mix. Repeated rows each take part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.sources.storage import materialize

#: Blocks per source. A source's budget is met to within one of its blocks.
BLOCKS, MAX_REPEATS, SEED = 1024, 2.0, 17
#: Up to so many sources the plan, a row of 40 bytes for each block, goes to every task.
FEW_SOURCES = 256


def tokens_of(text: str) -> Column:
    """Words, roughly: single spaces, line feeds and tabs end one."""
    given = F.coalesce(F.col(text), F.lit(""))
    return (F.length(given) - F.length(F.translate(given, " \n\t", "")) + 1).cast("bigint")


def weights_at(tokens: list[int], exponent: float) -> list[float]:
    largest = max(tokens)
    powers = [(t / largest) ** exponent for t in tokens]
    return [p / sum(powers) for p in powers]


def repeats(tokens: list[int], weights: list[float]) -> list[float]:
    """How often each source is read if every one is read at least once."""
    budget = max(t / w for t, w in zip(tokens, weights))
    return [budget * w / t for t, w in zip(tokens, weights)]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def find_exponent(tokens: list[int], max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """Bisects for the smallest exponent that keeps to the limit; both measures
    fall as the exponent rises. A target out of reach gives the nearest end."""
    def too_even(exponent: float) -> bool:
        weights = weights_at(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) > target_entropy
        return max(repeats(tokens, weights)) > max_repeats

    low, high = 0.0, 1.0
    if not tokens or not too_even(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def plan(documents: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None, source: str = "source", text: str = "text", seed: int = SEED, tokens: Column | None = None) -> DataFrame:
    """(source, block, repeats, weight, passes): how often each block of each
    source is read. Sources are listed on the driver, their blocks aren't."""
    size = tokens_of(text) if tokens is None else F.greatest(tokens, F.lit(1)).cast("bigint")
    sizes = documents.select(F.col(source).alias("source"), block_of(documents, seed).alias("block"), size.alias("tokens"))
    # written, so that tokens are counted once
    blocks = materialize(sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), documents.sparkSession, "source-blocks")
    blocks = blocks.groupBy("source").agg(F.collect_list(F.struct("block", "tokens")).alias("blocks"), F.sum("tokens").alias("total"))
    totals = blocks.select("source", "total").collect()
    of_source = [r["total"] for r in totals]
    weights = weights_at(of_source, find_exponent(of_source, max_repeats, target_entropy)) if of_source else []
    wanted = documents.sparkSession.createDataFrame(
        [(r["source"], w, n) for r, w, n in zip(totals, weights, repeats(of_source, weights) if of_source else [])],
        f"source {documents.schema[source].dataType.simpleString()}, weight double, passes double")
    dealt = blocks.join(wanted, blocks["source"].eqNullSafe(wanted["source"])).select(blocks["source"], "total", "weight", "passes", F.inline("blocks"))
    last = F.floor("passes")
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", last, F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # 1e-9: whole passes that rounding has left a little above a whole number
    extra = before < F.col("total") * (F.col("passes") - last) - F.col("total") * 1e-9
    chosen = dealt.withColumn("repeats", (last + extra.cast("int")).cast("int")).select("source", "block", "repeats", "weight", "passes")
    return F.broadcast(chosen) if len(totals) <= FEW_SOURCES else chosen


def block_of(documents: DataFrame, seed: int = SEED) -> Column:
    return F.pmod(F.xxhash64(*sorted(documents.columns), F.lit(seed)), F.lit(BLOCKS)).cast("int")


def mix(documents: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None, source: str = "source", text: str = "text", seed: int = SEED, tokens: Column | None = None) -> DataFrame:
    """Every document once for each time it is read, with `mix`: struct<pass int,
    repeats int, weight double, position double>, which replaces a column of that name.
    `tokens` is the number of tokens of each document."""
    chosen = plan(documents, max_repeats, target_entropy, source, text, seed, tokens)
    rows = documents.select(F.struct("*").alias("row"), F.col(source).alias("from"), block_of(documents, seed).alias("at"))
    passes = rows.join(chosen, F.col("from").eqNullSafe(F.col("source")) & (F.col("at") == F.col("block"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    block = F.pmod(F.xxhash64("block", "pass", F.lit(seed)), F.lit(1 << 30))
    within = F.pmod(F.xxhash64("row", "pass"), F.lit(1 << 20)) / (1 << 20)
    position = (F.col("pass") - 1 + (block + within) / ((1 << 30) + 1)) / F.col("repeats")
    mixed = F.struct("pass", "repeats", "weight", position.alias("position"))
    return passes.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "mix"], mixed.alias("mix"))
