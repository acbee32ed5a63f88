"""Removal of personal data that is no longer needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.clock import wall_clock_literal
from comptoir.sources.storage import fresh_dir, write_and_read
from comptoir.sources.tables import read_tables

INACTIVE_SINCE = "2024-07-01 00:00:00"


def anonymize_inactive_patrons(patrons: DataFrame, purchases: DataFrame, registrations: DataFrame, interventions: DataFrame, cutoff: str = INACTIVE_SINCE) -> DataFrame:
    """All patrons; those last active before `cutoff` lose their names."""
    times = [(purchases, "purchased_at"), (registrations, "registered_at"), (interventions, "started_at")]
    seen = reduce(DataFrame.unionByName, (t.where("patron_id is not null").select("patron_id", F.col(c).alias("at")) for t, c in times))
    last = seen.groupBy("patron_id").agg(F.max("at").alias("at"))
    named = lambda column: F.when(~F.col("anonymized"), F.col(column)).alias(column)
    return (
        patrons.join(last, "patron_id", "left")
        .withColumn("last_active_at", F.greatest("signed_up_at", "at"))
        .withColumn("anonymized", F.coalesce(F.col("last_active_at") < wall_clock_literal(cutoff), F.lit(False)))
        .select("patron_id", named("last_name"), named("first_name"), "card_tier", "signed_up_at", "last_active_at", "anonymized")
    )


def anonymize_inactive_patrons_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the patrons table without the names of inactive patrons, and return it."""
    tables = read_tables(spark, data_dir, "patrons", "purchases", "registrations", "interventions")
    return write_and_read(anonymize_inactive_patrons(*tables), out_dir or fresh_dir(spark, "patrons-anonymized"))
