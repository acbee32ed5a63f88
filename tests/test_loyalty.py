"""Transaction-log replay and tier maintenance (logs made up for these tests where built here)."""

import datetime as dt
import unicodedata

import pandas as pd
import pyarrow.parquet as pq

from comptoir.plans import loyalty

LOG = ("log_seq long, txn_id long, action string, savepoint string, patron_id long, requested_tier string, "
       "logged_at timestamp")
PATRONS = "patron_id long, last_name string, first_name string, card_tier string, signed_up_at timestamp_ntz"
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame([(s, x, a, sp, p, r, T) for s, x, a, sp, p, r in rows], LOG)


def test_savepoint_rules(spark):
    rows = [
        # txn 1: change, savepoint A, change, rollback to A, change, commit -> seqs 1 and 5 survive
        (1, 1, "change", None, 10, "or"), (2, 1, "savepoint", "A", None, None), (3, 1, "change", None, 11, "or"),
        (4, 1, "rollback_to", "A", None, None), (5, 1, "change", None, 12, "or"), (6, 1, "commit", None, None, None),
        (7, 1, "change", None, 13, "or"),
        # txn 2: rolled back -> nothing
        (10, 2, "change", None, 10, "argent"), (11, 2, "rollback", None, None, None),
        # txn 3: open -> nothing
        (20, 3, "change", None, 10, "bronze"),
        # txn 4: savepoints A, B; rollback to A forgets B; rollback to B then does nothing; unknown name does nothing
        (30, 4, "savepoint", "A", None, None), (31, 4, "change", None, 20, "or"), (32, 4, "savepoint", "B", None, None),
        (33, 4, "change", None, 21, "or"), (34, 4, "rollback_to", "A", None, None), (35, 4, "change", None, 22, "or"),
        (36, 4, "rollback_to", "B", None, None), (37, 4, "rollback_to", "Z", None, None), (38, 4, "commit", None, None, None),
        # txn 5: a savepoint set again replaces the earlier one
        (40, 5, "savepoint", "A", None, None), (41, 5, "change", None, 30, "or"), (42, 5, "savepoint", "A", None, None),
        (43, 5, "change", None, 31, "or"), (44, 5, "rollback_to", "A", None, None), (45, 5, "commit", None, None, None),
        # txn 6: rollback to A twice keeps A
        (50, 6, "savepoint", "A", None, None), (51, 6, "change", None, 40, "or"), (52, 6, "rollback_to", "A", None, None),
        (53, 6, "change", None, 41, "or"), (54, 6, "rollback_to", "A", None, None), (55, 6, "change", None, 42, "or"),
        (56, 6, "commit", None, None, None),
    ]
    got = sorted(r.log_seq for r in loyalty.committed_transaction_changes(_log(spark, rows)).collect())
    assert got == [1, 5, 35, 41, 55]


def test_guarded_changes_move_the_counts(spark):
    patrons = spark.createDataFrame(
        [(204, "K", "k", "Bronze", None), (77, "L", "l", None, None), (310, "M", "m", "ARGENT", None), (58, "N", "n", "platine", None)], PATRONS)
    assert {r.tier: r.clients for r in loyalty.tier_counts(patrons).where("clients > 0").collect()} == {"bronze": 1, "argent": 1, "inconnue": 1}
    log = _log(spark, [(10, 6, "change", None, 58, "or"), (11, 6, "change", None, 204, "or"), (12, 6, "change", None, 204, "cuivre"),
                       (13, 6, "commit", None, None, None), (14, 9, "change", None, 310, "bronze"), (15, 9, "rollback", None, None, None)])
    counts = {r.tier: r.clients for r in loyalty.tier_counts_after_changes(patrons, log).where("clients > 0").collect()}
    assert counts == {"or": 2, "argent": 1}
    tiers = {r.patron_id: r.card_tier for r in loyalty.guard_tier_updates(patrons, log).collect()}
    assert tiers == {204: "or", 77: None, 310: "argent", 58: "or"}


def _fold(t):
    if t is None:
        return None
    f = "".join(c for c in unicodedata.normalize("NFD", t).lower() if not unicodedata.combining(c))
    return f if f in ("or", "argent", "bronze") else None


def _brute(data_dir):
    log = pq.read_table(f"{data_dir}/txn_log.parquet").to_pandas().sort_values("log_seq")
    out = []
    for _, g in log.groupby("txn_id"):
        sp, pending, end = {}, [], None
        for r in g.itertuples():
            sv = None if pd.isna(r.savepoint) else r.savepoint
            if r.action in ("commit", "rollback"):
                end = r.action
                break
            if r.action == "change":
                pending.append((r.log_seq, None if pd.isna(r.patron_id) else int(r.patron_id), None if pd.isna(r.requested_tier) else r.requested_tier))
            elif r.action == "savepoint" and sv is not None:
                sp[sv] = r.log_seq
            elif r.action == "rollback_to" and sv in sp:
                s = sp[sv]
                pending = [c for c in pending if c[0] < s]
                sp = {k: v for k, v in sp.items() if v <= s}
        if end == "commit":
            out.extend(pending)
    patrons = pq.read_table(f"{data_dir}/patrons.parquet").to_pandas()
    tiers = {r.patron_id: (None if r.card_tier is None else (_fold(r.card_tier) or "inconnue")) for r in patrons.itertuples()}
    history = []
    for seq, pid, req in sorted(out):
        if pid not in tiers:
            continue
        old = tiers[pid]
        new = None if req is None else (_fold(req) or (old if old in ("or", "argent", "bronze") else "inconnue"))
        tiers[pid] = new
        history.append((seq, pid, old, req, new))
    return sorted(out), tiers, history


def test_odd_tables_match_direct_replay(spark, odd_dir):
    committed, tiers, history = _brute(odd_dir)
    p, log = spark.read.parquet(f"{odd_dir}/patrons.parquet"), spark.read.parquet(f"{odd_dir}/txn_log.parquet")
    got = sorted((r.log_seq, r.patron_id, r.requested_tier) for r in loyalty.committed_transaction_changes(log).collect())
    assert got == committed
    assert {r.patron_id: r.card_tier for r in loyalty.guard_tier_updates(p, log).collect()} == tiers
    assert sorted(tuple(r) for r in loyalty.patron_tier_history(p, log).collect()) == sorted(history)
    counts = {}
    for t in tiers.values():
        if t is not None:
            counts[t] = counts.get(t, 0) + 1
    assert {r.tier: r.clients for r in loyalty.tier_counts_after_changes(p, log).collect()} == counts


def test_tier_as_of_bounds(spark, small_dir):
    p, log = spark.read.parquet(f"{small_dir}/patrons.parquet"), spark.read.parquet(f"{small_dir}/txn_log.parquet")
    early = {r.patron_id: r.card_tier for r in loyalty.patron_tier_as_of(p, log, dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    start = {r.patron_id: r.card_tier for r in loyalty.normalize_patron_tiers(p).collect()}
    assert early == start
    late = {r.patron_id: r.card_tier for r in loyalty.patron_tier_as_of(p, log, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert late == {r.patron_id: r.card_tier for r in loyalty.guard_tier_updates(p, log).collect()}


def test_tier_as_of_counts_only_transactions_committed_by_then(spark):
    patrons = spark.createDataFrame([(1, "A", "a", "bronze", None)], PATRONS)
    t = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, 1, "change", None, 1, "or", t(1)), (2, 2, "change", None, 1, "argent", t(2)),
         (3, 2, "commit", None, None, None, t(3)), (4, 1, "commit", None, None, None, t(5))], LOG)
    at = lambda h: loyalty.patron_tier_as_of(patrons, log, t(h)).first().card_tier
    assert (at(2), at(4), at(6)) == ("bronze", "argent", "argent")
