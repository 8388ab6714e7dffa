"""Where jobs put their results: topics, serving tables and dead letters.

Each helper writes the result and returns what was written, read back, so a
caller sees exactly what downstream consumers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import run_dir, shared_dir
from tillstream.sources import sinks
from tillstream.sources.topic_store import RoutedTopics, Topic


def lasting_topic(spark: SparkSession, name: str) -> Topic:
    """The topic that jobs publish to and follow under ``name``."""
    return Topic(spark, f"{shared_dir(spark)}/topics/{name}")


def publish_and_read(spark: SparkSession, name: str, df: DataFrame, key_col: str | None, batch: str) -> DataFrame:
    """Publish rows as one batch of a lasting topic and read that batch back.

    ``batch`` names the input version: a job that runs again on the same input publishes nothing more.
    """
    topic = lasting_topic(spark, name)
    topic.publish(df, batch, key_col)
    return topic.read(df.schema, batch)


def serve_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` the current content of the serving table ``name``; read it back."""
    path = f"{shared_dir(spark)}/serving_tables/{name}"
    return sinks.read_serving(spark, path, sinks.load_serving(df, path))


def serve_days_and_read(spark: SparkSession, name: str, df: DataFrame, day: str) -> DataFrame:
    """As ``serve_and_read``, for a table kept by the dates in column ``day``: only days that changed are written."""
    path = f"{shared_dir(spark)}/serving_tables/{name}"
    sinks.load_serving_days(df, path, day)
    return sinks.read_serving_days(spark, path, df.schema, day)


def dead_letters_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = run_dir(spark, f"dead_letters/{name}")
    sinks.write_dead_letters(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def routed_and_read(spark: SparkSession, name: str, df: DataFrame, topic_col: str, key_col: str | None, batch: str) -> DataFrame:
    """Publish each row to the lasting topic that its ``topic_col`` names; read that batch back from all topics.

    ``batch`` names the input version, as for ``publish_and_read``.
    """
    topics = RoutedTopics(spark, f"{shared_dir(spark)}/topics/{name}", topic_col)
    topics.publish(df, batch, key_col)
    return topics.read(df.drop(topic_col).schema, batch).select(*df.columns)
