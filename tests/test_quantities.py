"""Quantity caps against a direct line-by-line application (rows made up where built here)."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq

from comptoir.plans import quantities

LINES = ("purchase_id long, line_no int, patron_id long, purchased_at timestamp_ntz, article_id long, "
         "unit_price decimal(12,2), quantity int, recorded_at timestamp")


def brute(lines: pd.DataFrame, cap: int = 10):
    df = lines.drop_duplicates(["purchase_id", "line_no"])
    df = df[df.quantity.isna() | (df.quantity >= 0)].sort_values(["recorded_at", "purchase_id", "line_no"])
    state, out = {}, {}
    for r in df.itertuples():
        p, prior = state.get(r.article_id, (None, 0))
        q = None if pd.isna(r.quantity) else int(r.quantity)
        written = budget = None
        if q is not None:
            if p is None or p >= cap or p + q <= cap:
                written = min(q, cap)
            elif q <= cap:
                written = p
            else:
                written = p + q - cap
            budget = max(0, min(q, cap - prior))
            p, prior = (p or 0) + written, prior + q
        state[r.article_id] = (p, prior)
        out[(r.purchase_id, r.line_no)] = (q, written, budget)
    return out


def _lines(spark, per_article):
    rows, t0 = [], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for art, qs in per_article.items():
        for i, q in enumerate(qs):
            rows.append((art * 1000 + i, 1, 1, dt.datetime(2024, 1, 1), art, None, q, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, LINES)


def test_worked_examples(spark):
    df = _lines(spark, {1: [3, 9, 2, 12], 2: [4, 25], 3: [12, 5], 4: [9, 2, 7], 5: [0, 12], 6: [None, 12, -1, 0, 4]})
    got = {}
    for r in quantities.capped_lines(df).collect():
        got.setdefault(r.article_id, []).append((r.purchase_id, r.stored_written, r.stored_budget))
    written = {a: [w for _, w, _ in sorted(v)] for a, v in got.items()}
    budget = {a: [b for _, _, b in sorted(v)] for a, v in got.items()}
    assert written[1] == [3, 3, 2, 10] and budget[1] == [3, 7, 0, 0]
    assert written[2] == [4, 19] and budget[2] == [4, 6]
    assert written[3] == [10, 5] and budget[3] == [10, 0]
    assert written[4] == [9, 9, 7] and budget[4] == [9, 1, 0]
    assert written[5] == [0, 2], "a stored zero makes p = 0, not NULL"
    assert written[6] == [None, 10, 0, 4] and budget[6] == [None, 10, 0, 0], "negative line rejected"


def test_many_lines_per_article_match_direct_application(spark):
    import random

    rng = random.Random(5)
    per = {a: [rng.choice([None, 0, 1, 2, 3, 5, 9, 11, 14, 30]) for _ in range(rng.randint(1, 40))] for a in range(1, 30)}
    df = _lines(spark, per)
    exp = brute(df.toPandas())
    got = {(r.purchase_id, r.line_no): (r.requested, r.stored_written, r.stored_budget) for r in quantities.capped_lines(df).collect()}
    assert got == exp


def test_odd_tables(spark, odd_dir):
    exp = brute(pq.read_table(f"{odd_dir}/purchase_lines.parquet").to_pandas())
    got = {(r.purchase_id, r.line_no): (r.requested, r.stored_written, r.stored_budget)
           for r in quantities.capped_lines(spark.read.parquet(f"{odd_dir}/purchase_lines.parquet")).collect()}
    assert got == exp


def test_budget_never_exceeds_cap(spark, small_dir):
    impact = quantities.quantity_cap_impact_job(spark, small_dir).collect()
    assert impact and all(r.stored_budget <= 10 for r in impact)
