"""Micro-batch state kept as batch-versioned tables.

Each micro-batch of a ``foreachBatch`` job writes its state changes and its
output under ``batch_id=<n>`` of a table in the query's checkpoint folder,
overwriting only that partition.  A replayed batch therefore rewrites the
same rows, and state "before batch n" is the union of partitions below n,
folded by the reader.  Everything stays a distributed table; only a
single-row global value (such as the greatest event time seen) is read
back per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: State is summed up after so many micro-batches.
SUM_EVERY = 16


class BatchTables:
    """Batch-versioned tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # A batch without rows leaves no file, so the columns are kept beside the table.
        rows.limit(0).write.mode("ignore").parquet(self.path(f"columns/{name}"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether any batch has written the table; a path without a scheme is on the default file system."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def before(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """Rows written by batches before ``batch_id`` (empty with ``schema`` if none)."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema + ", batch_id bigint")
        return self.all(name).where(F.col("batch_id") < batch_id)

    def state(self, name: str, batch_id: int, schema: str, fold: Callable[[DataFrame], DataFrame], current: bool = False) -> DataFrame:
        """What all batches before ``batch_id`` add up to under ``fold``, which keeps the columns (``batch_id`` included).

        With ``current``, the rows that the batch itself has written are added.

        After every few batches the sum is written, so a batch reads that and what came since, not all history.
        """
        rows = self.before(name, batch_id + current, schema)
        start = batch_id - batch_id % SUM_EVERY
        if start:
            path = self.path(f"sums/{name}/before={start}")
            if not self.exists(f"sums/{name}/before={start}/_SUCCESS"):
                self.state(name, start - 1, schema, fold).unionByName(rows.where(F.col("batch_id") == start - 1)).transform(fold).write.mode("overwrite").parquet(path)
            rows = self.spark.read.parquet(path).unionByName(rows.where(F.col("batch_id") >= start))
        return fold(rows)

    def first_arrivals(self, batch: DataFrame, batch_id: int, log: str = "") -> DataFrame:
        """Messages of a micro-batch whose ``seq`` no earlier one held: a topic may deliver copies much later.

        Only messages from before the end of earlier batches are looked up, among those of the same stretch.
        What is kept is one number per message; a replayed batch is held against earlier batches only.  A job that
        reads several logs names the ``log``.
        """
        reached = self.before("reached" + log, batch_id, "seq bigint").agg(F.max("seq")).first()[0]
        ends = batch.agg(F.min("seq"), F.max("seq")).first()
        fresh = batch
        if reached is not None and ends[0] is not None and ends[0] <= reached:
            seen = self.before("seen" + log, batch_id, "seq bigint").where(F.col("seq").between(*ends)).select("seq")
            fresh = batch.join(seen, "seq", "left_anti")
        self.write("seen" + log, fresh.select("seq").distinct(), batch_id)
        self.write("reached" + log, self.spark.range(1).select(F.lit(ends[1]).cast("bigint").alias("seq")), batch_id)
        return fresh

    def all(self, name: str) -> DataFrame:
        columns = self.spark.read.parquet(self.path(f"columns/{name}")).schema
        return self.spark.read.schema(columns).parquet(self.path(name))
