"""Sinks: topics, serving tables and dead letters on shared storage.

A topic is a folder of Parquet files holding ``(key, value)`` with ``value``
the JSON text of a row (a Kafka topic in production: ``topics.write_kafka_topic``).
A serving table is a folder of versions and a list of those that are complete.
Loading adds a version; readers see the newest one as a whole, so each row is
there once, however often the job ran, and an empty result empties the table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def publish(df: DataFrame, path: str, key_col: str | None = None) -> None:
    """Append each row as one JSON message (at least once)."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    df.select(key.alias("key"), F.to_json(F.struct(*df.columns)).alias("value")).write.mode("append").parquet(path)


def read_messages(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Messages of a topic folder parsed back into typed rows."""
    raw = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return raw.select(F.from_json("value", schema).alias("r")).select("r.*")


def load_serving(df: DataFrame, path: str) -> int:
    """Make ``df`` the content of a serving table; returns its version."""
    version = time.time_ns()
    df.write.parquet(f"{path}/rows/{version}")
    df.sparkSession.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")
    return version


def read_serving(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest version of a serving table, or the one asked for."""
    if version is None:
        version = spark.read.schema("version long").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/rows/{version}")


def load_serving_days(df: DataFrame, path: str, day: str) -> None:
    """Make ``df`` the content of a serving table kept by the dates in its column ``day``.

    Only days whose rows differ from those served now are written; the others stay where they are.  A list of
    the load that each day comes from makes all days change at once, so a load that stops half-way changes none.
    """
    spark, load = df.sparkSession, time.time_ns()
    text = F.md5(F.to_json(F.struct(*df.columns)))
    halves = [F.sum(F.conv(F.substring(text, start, 15), 16, 10).cast("decimal(20,0)")).cast("string") for start in (1, 17)]
    df = df.persist()
    days = df.groupBy(day).agg(F.concat_ws(" ", F.count("*"), *halves).alias("digest"))
    served = _served_days(spark, path, day).withColumnRenamed("digest", "old_digest").withColumnRenamed(day, "old_day")
    same = F.col(day).eqNullSafe(F.col("old_day")) & (F.col("digest") == F.col("old_digest"))
    days = days.join(served, same, "left").select(day, "digest", F.coalesce("load", F.lit(load)).alias("load")).persist()
    new = days.where(F.col("load") == load).select(F.col(day).alias("new_day"))
    df.join(new, F.col(day).eqNullSafe(F.col("new_day")), "left_semi").hint("rebalance", day).write.partitionBy(day).parquet(f"{path}/rows/load={load}")
    days.write.parquet(f"{path}/days/{load}")
    spark.range(1).select(F.lit(load).alias("version")).write.mode("append").parquet(f"{path}/versions")
    days.unpersist()
    df.unpersist()


def _served_days(spark: SparkSession, path: str, day: str) -> DataFrame:
    """The days of a serving table, with a digest of their rows and the load that wrote them."""
    jvm = spark.sparkContext._jvm
    versions = jvm.org.apache.hadoop.fs.Path(f"{path}/versions")
    schema = f"{day} date, digest string, load long"
    if not versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(versions):
        return spark.createDataFrame([], schema)
    version = spark.read.schema("version long").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{path}/days/{version}")


def read_serving_days(spark: SparkSession, path: str, schema: T.StructType, day: str) -> DataFrame:
    """The current rows of a serving table kept by day; ``schema`` gives its columns."""
    days = _served_days(spark, path, day).select(F.col("load").alias("from_load"), F.col(day).alias("served_day"))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.LongType())])).parquet(f"{path}/rows")
    served = (F.col("load") == F.col("from_load")) & F.col(day).eqNullSafe(F.col("served_day"))
    return rows.join(F.broadcast(days), served, "left_semi").select(*schema.names)  # one row per day of the calendar


def write_dead_letters(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_keyed_table(df: DataFrame, path: str) -> None:
    """Write a keyed table (delete markers included) as a new version."""
    df.write.mode("overwrite").parquet(path)
