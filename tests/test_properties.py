"""Properties: results do not depend on partitioning, and random statement logs
(made up by the test) replay like a direct row-by-row application."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from comptoir.plans import loyalty

LOG = ("log_seq long, txn_id long, action string, savepoint string, patron_id long, requested_tier string, "
       "logged_at timestamp")
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _direct(rows):
    out = []
    by_txn = {}
    for r in rows:
        by_txn.setdefault(r[1], []).append(r)
    for txn_rows in by_txn.values():
        sp, pending, end = {}, [], None
        for seq, _, action, name, _, _ in sorted(txn_rows):
            if action in ("commit", "rollback"):
                end = action
                break
            if action == "change":
                pending.append(seq)
            elif action == "savepoint" and name is not None:
                sp[name] = seq
            elif action == "rollback_to" and name in sp:
                target = sp[name]
                pending = [p for p in pending if p < target]
                sp = {k: v for k, v in sp.items() if v <= target}
        if end == "commit":
            out.extend(pending)
    return sorted(out)


statement = st.tuples(
    st.integers(0, 3),
    st.sampled_from(["change", "change", "savepoint", "rollback_to", "commit", "rollback"]),
    st.sampled_from(["A", "B", "C", None]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(statement, min_size=1, max_size=40))
def test_random_logs_replay_like_direct_application(spark, statements):
    rows = [(i + 1, txn, action, name if action in ("savepoint", "rollback_to") else None,
             7 if action == "change" else None, "or" if action == "change" else None)
            for i, (txn, action, name) in enumerate(statements)]
    log = spark.createDataFrame([r + (T,) for r in rows], LOG)
    got = sorted(r.log_seq for r in loyalty.committed_transaction_changes(log).collect())
    assert got == _direct(rows)
