"""Where jobs write, and how.

Every job writes its result to a folder under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), then reads it back. Reading back a written
table cuts the lineage, so a lost executor recomputes from the written files
rather than from the raw inputs, and the caller gets a plan that scans Parquet.

When `spark.checkpoint.dir` is unset on a local master (a laptop or a test), a
private folder is created once per session and registered as the checkpoint
folder. On a cluster it must be set: executors don't see each other's folders.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    found = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {_CONF_KEY} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="comptoir-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(_CONF_KEY, local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist a result: 'overwrite' replaces, 'append' adds, 'ignore' creates if absent."""
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a result and return a DataFrame that scans the written files."""
    write_table(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write to a fresh folder under the shared folder and read it back."""
    return write_and_read(df, fresh_dir(spark, name))


def _existing(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return _existing(spark, path) is not None


def append_new(df: DataFrame, path: str, keys: list[str], schema: StructType | str) -> DataFrame:
    """Append one row for each key that the table does not hold yet, and return the table.

    `schema` is the table's, whatever its first delivery holds. Columns are matched by
    name; those that `df` lacks become NULL, and one that the table lacks is an error,
    since its values would be lost. Running the same append again adds nothing.
    """
    spark = df.sparkSession
    table = spark.createDataFrame([], schema)
    if unknown := set(df.columns) - set(table.columns):
        raise ValueError(f"columns that the table at {path} lacks: {sorted(unknown)}")
    new = df.dropDuplicates(keys)
    if table_exists(spark, path):
        new = new.join(spark.read.schema(table.schema).parquet(path).select(*keys).distinct(), keys, "left_anti")
    given = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema]
    write_table(new.select(*given), path, mode="append")
    return spark.read.schema(table.schema).parquet(path)


def newest_partition(spark: SparkSession, root: str, column: str) -> int | None:
    """The largest integer value of a `column=N` folder under `root` holding
    committed data files, read from the file listing (no data is scanned).
    None when the folder does not exist or holds no data yet."""
    table = _existing(spark, root)
    if table is None:
        return None
    pattern = re.compile(rf"/{re.escape(column)}=(\d+)/")
    values = [int(m.group(1)) for f in table.inputFiles() if (m := pattern.search(f))]
    return max(values) if values else None


def merge_into_partitions(spark: SparkSession, root: str, batch: DataFrame, key: str, partition: str) -> DataFrame:
    """Upsert `batch` into a table partitioned by `partition`, by `key`.

    A key must always fall in the same partition (true when the partition is
    derived from values that never change for a key). Only the partitions the
    batch touches are read and rewritten: their current rows minus the batch's
    keys, plus the batch, are written to a staging folder and then replace
    those partitions (dynamic partition overwrite). Rerunning a batch, also
    after a stop half-way, gives the same table.
    """
    incoming = materialize(batch.dropDuplicates([key]), spark, "merge-batch")
    current = _existing(spark, root)
    if current is None:
        incoming.write.mode("append").partitionBy(partition).parquet(root)  # an empty batch leaves a folder without rows
        return spark.read.schema(incoming.schema).parquet(root)
    affected = current.join(incoming.select(partition).distinct(), partition, "left_semi")
    merged = affected.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    (
        materialize(merged, spark, "merge-stage")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(root)
    )
    return spark.read.schema(incoming.schema).parquet(root)
