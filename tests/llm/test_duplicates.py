"""Near-duplicates, repeated passages and sketches against brute force. Texts are made up."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from comptoir.llm import simhash, sketches, substrings
from comptoir.llm.neighbours import with_neighbours
from comptoir.operators.components import smallest_reachable

WORDS = [f"w{i}" for i in range(400)]


def made_texts(seed=1):
    rng = random.Random(seed)
    base = [" ".join(rng.choices(WORDS, k=rng.randrange(30, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=40))
    edited = []
    for text in base[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        edited.append(" ".join(words))
    return [None, "", "  \n", "one", "one two", "ONE two", *base, *edited, *base[:10], *(f"{x} {passage}\n{x}" for x in base[20:30]), "in. " * 3000, "in. " * 2000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, x, "de", i) for i, x in enumerate(made_texts())]
    rows += [(None, "no key", "de", 1), (None, "one", "de", 1), (3, "one", "de", 2), (7, "another text for the same key", "de", 2), (8, rows[8][1], "de", 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, dedup int").repartition(5)


def bits(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_classes_equal_brute_force(documents):
    rows = documents.collect()
    prints = [bits(r["text"]) for r in rows]
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
            root = [root[i] if r == root[j] else r for r in root]
    least = {}
    for row, r in zip(rows, root):
        if row["doc_id"] is not None:
            least[r] = min(row["doc_id"], least.get(r, row["doc_id"]))
    expected = sorted((str(r["doc_id"]), p, str(least.get(c))) for r, p, c in zip(rows, prints, root))
    found = simhash.with_classes(documents).collect()
    assert sorted((str(r["key"]), r["fingerprint"] % (1 << 64), str(r["component"])) for r in found) == expected


def test_every_pair_within_the_radius_meets():
    masks, rng = simhash.covering_masks(list(range(64)), 3), random.Random(4)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randrange(4)))
        assert any(not difference & m for m in masks)


def test_dense_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 5)
    rng = random.Random(9)
    prints = sorted({sum(1 << b for b in rng.sample(range(0, 64, 3), rng.randrange(6))) for _ in range(500)} | {1 << 62, (1 << 62) | 0xFFFF00})
    values = np.array(prints, np.uint64).view(np.int64).tolist()
    found = simhash.classes(spark.createDataFrame([(p, i) for i, p in enumerate(values)], "fingerprint bigint, key bigint")).collect()
    root = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    assert {r["fingerprint"]: r["component"] for r in found} == dict(zip(values, root))


def test_keep_first_keeps_one_whole_row_of_each_class(documents):
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    classes = {r["root"] for r in simhash.with_classes(documents).collect()}
    assert kept.count() == len(classes)
    assert simhash.keep_first(kept).count() == len(classes)
    assert simhash.keep_first(documents.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (901, 900), (5, 5)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(200)} | {900: 900, 901: 900}


def test_removed_words_equal_brute_force(documents):
    rows = documents.collect()
    first = {}
    split = [(r["text"] or "").encode().split() for r in rows]
    for row, words in zip(rows, split):
        if row["doc_id"] is not None:
            for i in range(len(words) - 12):
                window = tuple(words[i : i + 13])
                first[window] = min(row["doc_id"], first.get(window, row["doc_id"]))
    expected = []
    for row, words in zip(rows, split):
        gone = set()
        for i in range(len(words) - 12):
            if row["doc_id"] is not None and first[tuple(words[i : i + 13])] < row["doc_id"]:
                gone.update(range(i, i + 13))
        expected.append((str(row["doc_id"]), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = substrings.dedupe(documents)
    assert found.columns == ["doc_id", "text", "row", "dedup"]
    assert sorted((str(r["doc_id"]), *r["dedup"]) for r in found.collect()) == sorted(expected)
    assert sum(x[2] for x in expected) > 1000
    assert substrings.dedupe(documents.limit(0)).count() == 0


def test_a_passage_in_very_many_documents_is_never_held_at_once(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    own = lambda i, side: " ".join(f"{side}{i}x{j}" for j in range(12))
    rows = [(i, f"{own(i, 'a')} {passage} {own(i, 'b')}") for i in range(substrings.CROWDED + 500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    given = frame.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("row"), F.col("text").cast("binary").alias("text"))
    cut = substrings.segments(given, *substrings.shared_anchors(given))
    assert cut.count() > len(rows)
    assert all(r["count"] <= substrings.CROWDED for r in cut.where("words IS NOT NULL").groupBy("anchor").count().collect())
    found = {r["doc_id"]: r["dedup"] for r in substrings.dedupe(frame).collect()}
    assert found == {i: (54, 30 * (i > 0), f"{own(i, 'a')} {own(i, 'b')}" if i else text) for i, text in rows}


def test_a_window_over_and_over_is_one_row():
    columns = {"anchor": [1, 1], "id": [5, 6], "row": [7, 8], "begin": [10, 0], "windows": [np.array(x, np.int64).tobytes() for x in ([3, 4] * 50, [3])]}
    found = substrings.single_windows(pa.RecordBatch.from_pydict(columns)).to_pylist()
    assert [(r["row"], r["begin"], r["end"], r["window"]) for r in found] == [(7, 10, 121, 3), (7, 11, 122, 4), (8, 0, 13, 3)]
    assert substrings.single_windows(pa.RecordBatch.from_pydict(columns).slice(0, 0)).num_rows == 0


def test_sketches_estimate_overlap(spark):
    rng = random.Random(8)
    words = [f"x{i}" for i in range(6000)]
    rng.shuffle(words)
    pairs = [(" ".join(words[:3000]), " ".join(words[1000:4000])), ("a b", "a b"), ("", None), ("a", ""), (" ".join(words[:50]), " ".join(words[:100]))]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    made = frame.select("id", sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    found = {r["id"]: r for r in made.select("id", "a", sketches.likeness(F.col("a"), F.col("b")).alias("l"), sketches.distinct_shingles(F.col("a")).alias("n"),
                                             sketches.merge(F.array("a", "b")).alias("m")).collect()}
    assert abs(found[0]["l"]["resemblance"] - 0.5) < 0.15 and abs(found[0]["l"]["containment"] - 0.667) < 0.15
    assert abs(found[0]["n"] / 2996 - 1) < 0.3
    assert [found[i]["l"]["resemblance"] for i in (1, 2, 3)] == [1.0, 1.0, 0.0]
    assert found[4]["n"] == 46 and found[4]["l"]["resemblance"] == pytest.approx(46 / 96) and found[4]["l"]["containment"] == 1.0
    assert len(found[4]["m"]) == 96 * sketches.DIGITS and found[1]["m"] == found[1]["a"]


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_neighbours_over_a_whole_table(spark, count):
    keys = random.Random(count).sample(range(10**6), count)
    frame = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, v string").repartition(7)
    order = sorted(keys)
    for around in (False, True):
        found = {r["k"]: (r["before"] and r["before"]["v"], r["after"] and r["after"]["v"]) for r in with_neighbours(frame, ["k"], ["v"], around).collect()}
        at = lambda i: str(order[i % count]) if around or 0 <= i < count else None
        assert found == {k: (at(i - 1), at(i + 1)) for i, k in enumerate(order)}
