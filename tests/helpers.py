"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb

TABLES = [
    "articles", "patrons", "purchases", "purchase_lines", "store_events", "registrations",
    "article_changes", "job_roles", "companies", "technicians", "interventions", "intervention_corrections", "txn_log",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    cols, expected = duck_rows(data_dir, sql)
    assert set(cols) == set(df.columns), (cols, df.columns)
    got = sorted_rows(tuple(r[c] for c in cols) for r in df.collect())
    want = sorted_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:3]
        missing = [r for r in want if r not in got_set][:3]
        raise AssertionError(f"rows differ; only in Spark: {extra}; only in SQL: {missing}")
    return len(got)


def dealt_parts(frame) -> list[int]:
    """The numbers of partitions that the plan of `frame` asks for itself."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)]
