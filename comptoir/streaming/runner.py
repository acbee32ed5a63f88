"""Running a stream to the end of what is available, and reading its output.

Streams run with `trigger(availableNow=True)`: every file present when the
query starts is processed (in as many micro-batches as the source's rate limit
makes), then the query stops. Progress and operator state live in the
checkpoint folder, so running again with the same checkpoint resumes after the
last committed micro-batch: nothing is lost or repeated.

Append-style outputs go to the Parquet file sink, which commits each batch's
files in its own log; readers of the folder see only committed files.
Complete-mode aggregates are written per epoch with `foreachBatch`, each epoch
to its own folder, overwritten if the epoch is replayed; the latest epoch is
the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from comptoir.sources.storage import newest_partition


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def append_to_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append the rows of a stream to a Parquet folder, exactly once."""
    run_until_caught_up(stream.writeStream.format("parquet").outputMode("append").option("path", path), checkpoint)


def read_files(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The committed rows of a file sink; empty (with the stream's schema) when
    the stream has not written anything yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except Exception as exc:  # no micro-batch has written the sink yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], like.schema)
        raise


def _epoch_writer(path: str, finish=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:012d}")

    return write


def write_each_epoch(stream: DataFrame, path: str, checkpoint: str, finish=None, output_mode: str = "complete") -> None:
    """Write each epoch's full result to its own folder; `finish` may reshape it first."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(_epoch_writer(path, finish))
    run_until_caught_up(writer, checkpoint)


def read_latest_epoch(spark: SparkSession, path: str, before: DataFrame) -> DataFrame:
    """The result of the newest epoch, found from the file listing; `before` when
    the source has had no files yet."""
    newest = newest_partition(spark, path, "epoch")
    if newest is None:
        return before
    return spark.read.parquet(f"{path}/epoch={newest:012d}")
