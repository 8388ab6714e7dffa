"""Landed message topics.

A landed topic is a table ``(seq, partition, arrival, msg_key, value)``; it was
landed at least once, so a message may appear twice as identical rows with the
same ``seq``.  Readers project early and drop the copies on the narrow
projection, so the long ``value`` text is shuffled only where a job keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("seq", "partition", "arrival", "msg_key", "value")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of a data folder, read as Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic with its message columns, spread over the cluster's cores."""
    return spread(read_table(spark, data_dir, name).select(*TOPIC_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Landed topics are parsed message by message (JSON), which is the costly
    step; a few large files with one row group each would otherwise be parsed
    by a few tasks.  Large inputs already have more splits than cores and are
    left untouched, so no full-data shuffle is ever added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def once_per_seq(df: DataFrame, key: str | list[str] = "seq") -> DataFrame:
    """Keep one copy of each message.

    Copies are identical rows, so any survivor is right.  ``dropDuplicates``
    is a hash aggregate with a map-side partial step, so copies within a task
    collapse before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def drop_few_copies(messages: DataFrame, most: int = 2_000_000) -> DataFrame:
    """As ``once_per_seq``, for whole topics: only messages that have copies are shuffled.

    The numbers of these are few and go to every task; beyond ``most`` of them all messages are shuffled.
    """
    copied = messages.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("seq").alias("copied_seq"))
    if copied.limit(most + 1).count() > most:
        return once_per_seq(messages)
    has_copies = F.col("seq").eqNullSafe(F.col("copied_seq"))
    single, several = (messages.join(F.broadcast(copied), has_copies, how) for how in ("left_anti", "left_semi"))
    return single.unionByName(once_per_seq(several))


def read_topic_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder read as a stream (a Kafka topic in production)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of ``(seq, partition, arrival, msg_key, value)``.

    ``seq`` is the offset, which orders messages within a partition.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("partition"),
        F.col("timestamp").alias("arrival"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def write_kafka_topic(df: DataFrame, servers: str, topic: str | None = None, key_col: str | None = None):
    """Publish rows whose ``value`` is JSON text to Kafka (at least once).

    With ``topic`` None each row names its own destination in a ``topic``
    column, which is how routed facts reach their sinks.
    """
    out = df.select(
        (F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")).alias("key"),
        F.col("value").cast("string").alias("value"),
        *([] if topic else [F.col("topic")]),
    )
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    return writer.save()


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Rule or lookup tables loaded by SQL from a database.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions).load())
