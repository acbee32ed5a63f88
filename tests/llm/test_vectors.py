"""Clusters and near-duplicates of vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.llm import clusters, lattice


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], l) for i, v, l in rows],
                                 "vec_id long, embedding array<float>, label int")


def clustered(rows, count, rounds):
    """Lloyd's rounds in Python's whole numbers, row by row."""
    centres = [v for _, v in sorted(rows)[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in rows]
        for i in set(at):
            own = [v for (_, v), a in zip(rows, at) if a == i]
            centres[i] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in rows}


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v, 0) for i, v in enumerate(np.float32(rng.normal(size=(120, 3)) * [0.1, 1, 30]))]
    rows += [(200 + i, rows[i % 3][1], None) for i in range(40)]  # many copies
    odd = [(300, None, 0), (301, [1, None, 2], 0), (302, [1, 2], 0), (303, [float("nan"), 0, 0], 0), (304, [float("inf"), 0, 0], 0), (305, [1e30, 0, 0], 0)]
    whole = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v, _ in rows]
    found = clusters.cluster(frame(spark, rows + odd), F.col("vec_id"), clusters=7, rounds=3, dimensions=3).collect()
    wanted = clustered(whole, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == wanted
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in wanted.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in wanted.values() if c == r["cluster"])


def test_clusters_of_few_or_no_vectors(spark):
    assert clusters.cluster(frame(spark, []), F.col("vec_id"), dimensions=2).count() == 0
    same = clusters.cluster(frame(spark, [(1, [1, 1], 0), (2, [1, 1], 0)]), F.col("vec_id"), dimensions=2).collect()
    assert [(r["cluster"], r["distance"]) for r in same] == [(0, 0), (0, 0)]


def linked(rows, least):
    """Links and classes by comparing all pairs."""
    usable = [(i, np.array(v, float), l) for i, v, l in rows if v is not None and l is not None and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, v, l in usable:
        for j, w, m in usable:
            if i != j and l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i].add(j)
    found = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            if (i := waiting.pop()) not in found:
                found[i] = start
                waiting += links[i]
    return {i: (len(links[i]), found[i]) for i in links}


@pytest.mark.parametrize("noise", [0.03, 0.12, 0.25])
def test_near_duplicate_vectors_equal_all_pairs(spark, noise, monkeypatch):
    """One group of copies holds a third of the rows; at more noise its balls leave links open."""
    monkeypatch.setattr(lattice, "BALL", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 24))
    about = lambda i, n: [centres[i] + rng.normal(size=24) * noise for _ in range(n)]
    made = [*centres[:150], *about(150, 120), *about(151, 6), *[v for i in range(40) for v in about(160 + i, 2)]]
    rows = [(int(i), v, int(i) % 2) for i, v in zip(rng.permutation(len(made)), np.float32(made))]
    found = {r[0]: (r[1], r[2]) for r in lattice.near_duplicates(frame(spark, rows)).collect()}
    wanted = linked(rows, 0.93)
    total = sum(n for n, _ in wanted.values())
    assert found.keys() == wanted.keys() and total > 1000
    assert all(found[i][0] <= wanted[i][0] for i in wanted)  # no link below the limit
    assert sum(n for n, _ in found.values()) >= 0.97 * total
    assert sum(found[i] == wanted[i] for i in wanted) >= 0.95 * len(wanted)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1, 0], 0), (2, [2, 0], 0), (3, [1, 0], 1), (4, [1, 0], None), (5, None, 0), (6, [0, 0], 0), (7, [1, None], 0),
            (8, [float("inf"), 0], 0), (9, [1, 0, 0], 0), (10, [0.93, (1 - 0.93**2) ** 0.5 - 1e-4], 0), (11, [-1, 0], 0)]
    found = {r[0]: (r[1], r[2]) for r in lattice.near_duplicates(frame(spark, rows)).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 10: (2, 1)} | {i: (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 11)}
    assert lattice.near_duplicates(frame(spark, [])).count() == 0


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    point = lattice.lattice_point(x)
    steps = lattice.neighbour_steps()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(1), 2)
    assert np.all(point.sum(1) % 2 == 0) and np.all((2 * point) % 1 == 0)
    apart = ((x - point) ** 2).sum(1)
    assert np.all(apart[:, None] <= ((x[:, None] - point[:, None] - steps) ** 2).sum(2) + 1e-12)
