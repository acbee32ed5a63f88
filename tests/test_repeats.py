"""Second runs, empty sources, other clocks, keyed lookups and large numbers. All rows are made up."""

import datetime
from decimal import Decimal

import pytest

from comptoir.operators import dealing
from comptoir.plans import quantities, sales
from comptoir.sources import storage
from comptoir.sources.schemas import SCHEMAS
from comptoir.sources.tables import read_table
from comptoir.streaming import jobs
from tests.helpers import dealt_parts

LINES = "purchase_id long, line_no int, patron_id long, purchased_at timestamp_ntz, article_id long, unit_price decimal(12,2), quantity int, recorded_at timestamp"


def test_append_keeps_every_column_and_each_key_once(spark, tmp_path):
    """The first delivery lacks a column; the second has another order and a repeat."""
    path, schema = str(tmp_path / "table"), "id int, name string, n int"
    storage.append_new(spark.createDataFrame([(1, "a"), (1, "a")], "id int, name string"), path, ["id"], schema)
    storage.append_new(spark.createDataFrame([(7, 2, "b"), (7, 2, "b"), (9, 1, "x")], "n int, id int, name string"), path, ["id"], schema)
    table = storage.append_new(spark.createDataFrame([(3,)], "id int"), path, ["id"], schema)
    assert table.columns == ["id", "name", "n"]
    assert sorted(map(tuple, table.collect())) == [(1, "a", None), (2, "b", 7), (3, None, None)]
    with pytest.raises(ValueError, match="colour"):
        storage.append_new(spark.createDataFrame([(4, "red")], "id int, colour string"), path, ["id"], schema)


def test_very_large_quantities(spark):
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, i, 1, at, 7, Decimal(1), q, at) for i, q in enumerate([4, 2147483647, 2147483647, 3])]
    found = quantities.cap_line_quantities(spark.createDataFrame(rows, LINES)).collect()
    assert [r["stored"] for r in sorted(found, key=lambda r: r["line_no"])] == [4, 2147483641, 10, 3]


@pytest.fixture
def empty_dir(spark, odd_dir, tmp_path):
    """Small tables as they are, and the streamed ones without any file."""
    import os
    for name in SCHEMAS:
        source, target = os.path.join(odd_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet"
        if name in ("txn_log", "registrations", "purchase_lines", "article_changes"):
            target.mkdir()
        else:
            target.symlink_to(source)
    return str(tmp_path)


def test_streams_without_files(spark, empty_dir):
    for job in (jobs.stream_event_registration_counts_job, jobs.stream_daily_store_revenue_job, jobs.stream_cap_quantities_job,
                jobs.stream_ingest_purchase_lines_job, jobs.stream_article_audit_job):
        assert job(spark, empty_dir).count() == 0
    before = {r["tier"]: r["clients"] for r in jobs.stream_tier_counts_job(spark, empty_dir).collect()}
    assert sum(before.values()) > 0


def test_streams_keep_instants_in_any_session_zone(spark, odd_dir, tmp_path):
    """The hour that Brussels repeats in autumn: clock times there are out of order."""
    import os
    utc = datetime.timezone.utc
    times = [datetime.datetime(2023, 10, 29, 0, 50, tzinfo=utc), datetime.datetime(2023, 10, 29, 1, 10, tzinfo=utc)]
    lines = [(1, 1, 1, datetime.datetime(2023, 10, 29), 7, Decimal(1), 9, times[0]), (2, 1, 1, datetime.datetime(2023, 10, 29), 7, Decimal(1), 2, times[1])]
    changes = [(1, 900001, "insert", times[0], "a", Decimal(1), None), (2, 900001, "update", times[0], "b", Decimal(2), None)]
    spark.createDataFrame(lines, LINES).coalesce(1).write.parquet(str(tmp_path / "purchase_lines.parquet"))
    spark.createDataFrame(changes, SCHEMAS["article_changes"]).coalesce(1).write.parquet(str(tmp_path / "article_changes.parquet"))
    (tmp_path / "articles.parquet").symlink_to(os.path.join(odd_dir, "articles.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        stored = jobs.stream_cap_quantities_job(spark, str(tmp_path)).collect()
        batch = quantities.cap_line_quantities(read_table(spark, str(tmp_path), "purchase_lines")).collect()
        assert sorted(map(tuple, stored)) == sorted(map(tuple, batch))
        logged = jobs.stream_article_audit_job(spark, str(tmp_path)).selectExpr("unix_micros(operation_at) AS at").first()["at"]
        assert logged == int(times[0].timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(Session)


def test_sales_are_dealt_over_more_tasks_when_there_are_more(spark, monkeypatch):
    """300 receipts of two lines of one article, each line delivered twice."""
    monkeypatch.setattr(dealing, "ROWS_EACH", 10)
    day = "timestamp_ntz'2024-01-01' + make_dt_interval(cast(id div 4 as int))"
    lines = spark.range(1200).selectExpr("id div 4 purchase_id", "cast(id % 2 as int) line_no", "7L article_id", f"{day} purchased_at",
                                         "cast(1.5 as decimal(12,2)) unit_price", "2 quantity")
    summary = sales.article_sales_summary(lines)
    assert dealt_parts(summary) == [120, 120]
    first = datetime.datetime(2024, 1, 1)
    assert [tuple(r) for r in summary.collect()] == [(7, 600, 1200, Decimal("1800.00"), 300, first, first + datetime.timedelta(days=299))]
