"""Lasting topics on shared storage, for jobs that follow each other without a message broker.

A topic is a folder that any number of batches add to.  A batch has a name and is there as a whole or not
at all: readers see it once Spark has marked its files complete, and a batch that is there is never
written again, so a job that runs or resumes twice publishes its messages once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


class Topic:
    """Messages (key, value) under one folder; ``value`` is the JSON text of a row."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def batches(self) -> dict[str, str]:
        """The folder of each complete batch, by name in order."""
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/attempt=*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        folders = sorted(str(status.getPath().getParent()) for status in found)
        # Two jobs may have written one batch at the same time: the first by name counts.
        return {folder.rsplit("/batch=", 1)[1].split("/")[0]: folder for folder in reversed(folders)}

    def publish(self, rows: DataFrame, batch: str, key: str | Column | None = None) -> None:
        """Add ``rows`` as the batch of that name, unless it is there."""
        if batch in self.batches():
            return
        key = F.lit(None) if key is None else F.col(key) if isinstance(key, str) else key
        rows.select(key.cast("string").alias("key"), F.to_json(F.struct(*rows.columns)).alias("value")).write.parquet(
            f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")

    def read(self, schema: T.StructType, batch: str | None = None) -> DataFrame:
        """The rows of all complete batches, or of one."""
        folders = [folder for name, folder in self.batches().items() if batch in (None, name)]
        raw = self.spark.read.schema(MESSAGE).parquet(*folders) if folders else self.spark.createDataFrame([], MESSAGE)
        return raw.select(F.from_json("value", schema).alias("row")).select("row.*")


class RoutedTopics(Topic):
    """Several topics under one folder, filled together: each row names its topic in the column ``topic_column``.

    A batch reaches all topics at once or none.  A batch without rows is kept by name only.
    """

    def __init__(self, spark: SparkSession, path: str, topic_column: str):
        super().__init__(spark, path)
        self.topic_column = topic_column

    def publish(self, rows: DataFrame, batch: str, key: str | Column | None = None) -> None:
        if batch in self.batches():
            return
        key = F.lit(None) if key is None else F.col(key) if isinstance(key, str) else key
        payload = [c for c in rows.columns if c != self.topic_column]
        messages = rows.select(self.topic_column, key.cast("string").alias("key"), F.to_json(F.struct(*payload)).alias("value"))
        messages.write.partitionBy(self.topic_column).parquet(f"{self.path}/batch={batch}/attempt={uuid.uuid4().hex}")

    def read(self, schema: T.StructType, batch: str | None = None) -> DataFrame:
        """The rows of all topics, in all complete batches or in one, after the name of the topic they are in."""
        folders = [folder for name, folder in self.batches().items() if batch in (None, name)]
        columns = T.StructType([*MESSAGE.fields, *[T.StructField(c, T.StringType()) for c in ("batch", "attempt", self.topic_column)]])
        raw = self.spark.read.schema(columns).option("basePath", self.path).parquet(*folders) if folders else self.spark.createDataFrame([], columns)
        return raw.select(self.topic_column, F.from_json("value", schema).alias("row")).select(self.topic_column, "row.*")


def publish_up_to_date(topic: Topic, messages: DataFrame, end: int | None, key: str, order: str = "seq") -> None:
    """Add the messages of a log that the topic doesn't have yet, given the log's last ``order`` value.

    Batches are named by the place in the log that they reach, so a job that stopped goes on after the last of them.
    """
    reached = max((int(name) for name in topic.batches()), default=-1)
    if end is not None and end > reached:
        topic.publish(messages.where(F.col(order) > reached), f"{end:020d}", key)
