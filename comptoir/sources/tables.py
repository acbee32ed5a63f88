"""Readers for the Parquet tables of a data folder.

A data folder holds one `<name>.parquet` entry per table (a file or a folder of
part files). Batch reads go through `spark.read.parquet` with the declared
schema so Catalyst can push filters and prune columns into the scan. Stream
reads watch the folder and pick the table's files by glob, because a file
stream source needs a directory to watch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from comptoir.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream: new files dropped in the folder are picked up.

    A table stored as a folder of part files (the usual layout on a cluster)
    is watched directly. A table stored as a single local file is read by
    watching its parent folder with a glob on the file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)
    return reader.load(path)
