"""Rows kept by key between micro-batches, against a dictionary."""

import random

from comptoir.streaming import state


def test_newest_rows_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "WHOLE_EVERY", 3)
    kept = state.KeyedRows(spark, str(tmp_path), "k long, v string")
    rng, known = random.Random(4), {}
    frame = lambda rows: spark.createDataFrame(rows, "k long, v string").coalesce(1)
    for epoch in range(8):
        assert dict(map(tuple, kept.before(epoch).collect())) == known
        gone = [k for k in known if rng.random() < 0.3]
        changed = {k: rng.choice([None, f"v{epoch}"]) for k in rng.sample(range(12), 4) if k not in gone}
        for _ in range(1 + epoch % 2):  # a replayed micro-batch changes nothing
            kept.store(epoch, frame(list(changed.items())), frame([(k, None) for k in gone]))
        known = {k: v for k, v in (known | changed).items() if k not in gone}
    assert dict(map(tuple, kept.before(8).collect())) == known and known
