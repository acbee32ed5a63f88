"""Recommendations against what patrons bought later, and against the most popular articles."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from comptoir.plans import recommendations
from comptoir.sources.schemas import SCHEMAS
from comptoir.sources.tables import read_table

START = datetime(2024, 1, 1)


def popular_articles(bought: dict[int, set], catalog: set, n: int) -> dict[int, list]:
    """The n new articles of each patron that most patrons have."""
    buyers = {a: 0 for a in catalog}
    for articles in bought.values():
        for a in articles & catalog:
            buyers[a] += 1
    order = sorted(catalog, key=lambda a: (-buyers[a], a))
    return {p: [a for a in order if a not in articles][:n] for p, articles in bought.items()}


def by_patron(rows) -> dict[int, list]:
    found: dict[int, list] = {}
    for patron, rank, article in sorted(tuple(r) for r in rows):
        found.setdefault(patron, []).append(article)
        assert rank == len(found[patron])
    return found


def tastes(spark, patrons: int = 60):
    """Made-up lines: even patrons buy articles 0 to 19, odd ones 20 to 39, eight each."""
    rows = [(10 * p + i, 1, p, START + timedelta(hours=10 * p + i), 20 * (p % 2) + (7 * p + 3 * i * (1 + p % 3)) % 20, None, 1, START)
            for p in range(patrons) for i in range(8)]
    return spark.createDataFrame(rows, SCHEMAS["purchase_lines"])


def test_patrons_get_what_follows_their_own_articles(spark):
    catalog = spark.range(40).withColumnRenamed("id", "article_id")
    found = by_patron(recommendations.article_recommendations(tastes(spark), catalog, n=5).collect())
    own = sum(a // 20 == p % 2 for p, articles in found.items() for a in articles)
    assert len(found) == 60 and own >= 0.95 * 300


def test_few_articles_no_lines_and_later_lines(spark, small_dir):
    catalog = spark.range(22).withColumnRenamed("id", "article_id")
    lines = tastes(spark)
    found = by_patron(recommendations.article_recommendations(lines, catalog, n=30).collect())
    held = {p: {r[0] for r in lines.where(F.col("patron_id") == p).select("article_id").collect()} for p in (0, 1)}
    assert all(set(found[p]) == set(range(22)) - held[p] for p in held)
    assert recommendations.article_recommendations(lines.limit(0), catalog).collect() == []

    real = read_table(spark, small_dir, "purchase_lines")
    before = real.where(F.col("purchased_at") < F.lit(recommendations.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    catalog = read_table(spark, small_dir, "articles")
    rows = lambda frame: by_patron(recommendations.article_recommendations(frame, catalog).collect())
    assert rows(real) == rows(before)
