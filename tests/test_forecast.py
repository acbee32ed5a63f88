"""The demand forecast against what came, and against each article's yearly mean."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from comptoir.plans import forecast
from comptoir.sources.tables import read_table
from tests.helpers import duck_rows


@pytest.mark.parametrize("weeks_earlier", [0, 12])
def test_errors_are_about_those_of_the_yearly_mean_or_less(spark, medium_dir, weeks_earlier):
    cutoff = forecast.DEFAULT_CUTOFF - timedelta(weeks=weeks_earlier)
    found = {(r[0], r[1]): r[2] for r in forecast.weekly_demand_forecast_job(spark, medium_dir, cutoff).collect()}
    _, rows = duck_rows(medium_dir, f"""
        WITH d AS (SELECT DISTINCT * FROM purchase_lines WHERE quantity > 0),
        y AS (SELECT article_id, sum(quantity) / 52 AS mean FROM d
              WHERE purchased_at < TIMESTAMP '{cutoff}' AND purchased_at >= TIMESTAMP '{cutoff}' - INTERVAL 364 DAY GROUP BY 1),
        w AS (SELECT CAST(TIMESTAMP '{cutoff}' + INTERVAL 7 DAY * i AS DATE) AS week FROM range(4) t(i))
        SELECT y.article_id, w.week, y.mean, coalesce((SELECT sum(quantity) FROM d WHERE d.article_id = y.article_id
               AND d.purchased_at >= w.week AND d.purchased_at < w.week + INTERVAL 7 DAY), 0) AS came FROM y, w""")
    assert found.keys() == {(a, w) for a, w, *_ in rows} and min(found.values()) >= 0
    own, plain = sum((found[a, w] - float(came)) ** 2 for a, w, _, came in rows), sum((mean - float(came)) ** 2 for *_, mean, came in rows)
    print(own / plain)
    assert own <= 1.05 * plain


def test_later_lines_have_no_influence(spark, small_dir):
    lines = read_table(spark, small_dir, "purchase_lines")
    before = lines.where(F.col("purchased_at") < F.lit(forecast.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    rows = lambda frame: sorted((a, w, round(u, 9)) for a, w, u in forecast.weekly_demand_forecast(frame).collect())
    assert rows(lines) == rows(before) and rows(lines)
    assert rows(lines.limit(0)) == []
