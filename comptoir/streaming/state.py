"""Rows by key that a stream keeps between micro-batches, in files.

Each micro-batch writes the rows it has changed to its own folder, and every
WHOLE_EVERY-th one also all rows, so that no more folders than that are read.
Spark numbers micro-batches without gaps, so the folders to read follow from the
number, without listing files. A replayed micro-batch reads only folders of earlier
ones and overwrites its own: nothing is counted twice after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 16


class KeyedRows:
    """The newest row of each key. `schema` names the columns, the key first."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, *self.others = spark.createDataFrame([], schema).columns

    def _folder(self, kind: str, epoch: int) -> str:
        return f"{self.root}/{kind}/epoch={epoch:012d}"

    def before(self, epoch: int) -> DataFrame:
        """The rows as the micro-batch `epoch` finds them."""
        whole = epoch // WHOLE_EVERY * WHOLE_EVERY - 1
        folders = [self._folder("whole", whole)] * (whole >= 0) + [self._folder("changed", e) for e in range(whole + 1, epoch)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._newest(self.spark.read.schema(f"{self.schema}, written int, gone boolean").parquet(*folders))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*self.others, "gone"), "written").alias("row"))
        return newest.where("not row.gone").select(self.key, *[F.col(f"row.{c}") for c in self.others])

    def store(self, epoch: int, changed: DataFrame, gone: DataFrame | None = None) -> None:
        """Keeps changed and new rows; forgets the keys in `gone`."""
        mark = lambda rows, is_gone: rows.withColumns({"written": F.lit(epoch), "gone": F.lit(is_gone)})
        rows = mark(changed.select(self.key, *self.others), False)
        if gone is not None:
            rows = rows.unionByName(mark(gone.select(self.key), True), allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(self._folder("changed", epoch))
        if (epoch + 1) % WHOLE_EVERY == 0:
            own = self.spark.read.schema(rows.schema).parquet(self._folder("changed", epoch))
            whole = self._newest(mark(self.before(epoch), False).withColumn("written", F.lit(-1)).unionByName(own))
            mark(whole, False).write.mode("overwrite").parquet(self._folder("whole", epoch))
