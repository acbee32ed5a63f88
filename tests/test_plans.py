"""Plan shape: batch jobs stay in the JVM, scans are pruned and filtered,
hot keys are reduced before the shuffle."""

import pytest

from comptoir.plans import billing, quantities, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(sales.distinct_articles_sold_job(spark, small_dir))
    assert "ReadSchema: struct<purchased_at:timestamp_ntz,article_id:bigint>" in plan or \
           "ReadSchema: struct<article_id:bigint,purchased_at:timestamp_ntz>" in plan, plan


def test_first_lines_are_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(quantities.cap_line_quantities_job(spark, small_dir))
    assert "WindowGroupLimit" in plan, plan


def test_fixed_dimensions_are_broadcast(spark, small_dir):
    from comptoir.sources.tables import read_table

    bills = billing.bill_interventions(*[read_table(spark, small_dir, n) for n in
                                         ("interventions", "technicians", "job_roles", "companies", "patrons")])
    plan = _plan(bills)
    assert plan.count("BroadcastHashJoin") >= 2


def test_period_range_join_is_an_equi_join(spark, small_dir):
    plan = _plan(sales.distinct_articles_sold_job(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "BroadcastHashJoin" in plan, plan
