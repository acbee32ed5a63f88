"""Billing on hand-worked amounts (rows made up for these tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from comptoir.plans import billing


def _frames(spark, tier, started):
    visits = spark.createDataFrame(
        [(1, 10, 100, started, started + dt.timedelta(seconds=5000)), (1, 10, 100, started, started + dt.timedelta(seconds=5000))],
        "intervention_id long, tech_id long, patron_id long, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    techs = spark.createDataFrame([(10, "Tech", "Ann", 1, 7, None)], "tech_id long, last_name string, first_name string, role_id int, company_id int, hired_at timestamp_ntz")
    roles = spark.createDataFrame([(1, "fitter", Decimal("40.00"))], "role_id int, role_name string, hourly_rate decimal(7,2)")
    firms = spark.createDataFrame([(7, "Firm", Decimal("1.15"))], "company_id int, company_name string, multiplier decimal(5,2)")
    patrons = spark.createDataFrame([(100, "Dupont", "Marie", tier, None)], "patron_id long, last_name string, first_name string, card_tier string, signed_up_at timestamp_ntz")
    return visits, techs, roles, firms, patrons


@pytest.mark.parametrize(
    "tier,may,april",
    [("or", "57.55", "54.67"), ("argent", "60.74", "57.70"), ("bronze", "62.66", "59.53"), ("argile", "63.94", "60.74"), (None, "63.94", "60.74")],
)
def test_each_step_is_rounded(spark, tier, may, april):
    for started, expected in [(dt.datetime(2023, 5, 2, 9), may), (dt.datetime(2023, 4, 3, 9), april)]:
        rows = billing.bill_interventions(*_frames(spark, tier, started)).collect()
        assert len(rows) == 1
        assert rows[0].total == Decimal(expected)
        assert rows[0].duration == "01:23:20"
        assert rows[0].client_name == "Dupont Marie"


def test_unknown_tier_can_fail_the_job(spark):
    frames = _frames(spark, "platine", dt.datetime(2023, 5, 2, 9))
    with pytest.raises(Exception):
        billing.bill_interventions(*frames, unknown_tier="error").collect()


def test_quantiles_are_observed_and_close(spark, medium_dir):
    import pyarrow.parquet as pq

    rows = {r.role_id: r for r in billing.duration_quantiles_job(spark, medium_dir).collect()}
    iv = pq.read_table(f"{medium_dir}/interventions.parquet").to_pandas().drop_duplicates("intervention_id")
    te = pq.read_table(f"{medium_dir}/technicians.parquet").to_pandas()[["tech_id", "role_id"]]
    iv = iv[iv.ended_at.notna() & (iv.ended_at >= iv.started_at)].merge(te, on="tech_id", how="left")
    iv["s"] = (iv.ended_at - iv.started_at).dt.total_seconds().astype("int64")
    for role, g in iv.groupby(iv.role_id.astype("float"), dropna=False):
        key = None if role != role else int(role)
        vals = sorted(g.s)
        n = len(vals)
        r = rows[key]
        assert r.interventions == n
        for q, got in [(0.5, r.p50_seconds), (0.9, r.p90_seconds)]:
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "quantile must be an observed value"
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_upsert_rewrites_only_touched_months(spark, small_dir):
    import glob
    import os
    import tempfile

    from pyspark.sql import functions as F

    from comptoir.sources.tables import read_table

    visits = read_table(spark, small_dir, "interventions")
    statics = [read_table(spark, small_dir, n) for n in ("technicians", "job_roles", "companies", "patrons")]
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bills")
    first = visits.where(F.col("started_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    later = visits.where(F.col("started_at") >= F.lit("2023-12-01").cast("timestamp_ntz"))
    billing.upsert_bills(spark, root, first, *statics)
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/bill_month=2022*/*.parquet")}
    billing.upsert_bills(spark, root, later, *statics)
    table = billing.upsert_bills(spark, root, later, *statics)
    assert stamps and all(os.path.getmtime(p) == t for p, t in stamps.items())
    assert sorted(table.collect()) == sorted(billing.bill_interventions_job(spark, small_dir).collect())


def test_upsert_accepts_empty_batches(spark, small_dir):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from comptoir.sources.tables import read_table

    visits = read_table(spark, small_dir, "interventions")
    statics = [read_table(spark, small_dir, n) for n in ("technicians", "job_roles", "companies", "patrons")]
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bills")
    none = visits.where(F.lit(False))
    assert billing.upsert_bills(spark, root, none, *statics).count() == 0
    billing.upsert_bills(spark, root, visits, *statics)
    table = billing.upsert_bills(spark, root, none, *statics)
    assert sorted(table.collect()) == sorted(billing.bill_interventions_job(spark, small_dir).collect())
