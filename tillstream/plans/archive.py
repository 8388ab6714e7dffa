"""Archive and capture jobs: daily and bucketed log archives, the JSON-lines
replay file and snapshot envelopes of the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators import archive as A
from tillstream.session import run_dir, use_utc
from tillstream.sources.sinks import TOPIC_SCHEMA
from tillstream.sources.topics import once_per_seq, read_topic


def _messages(spark: SparkSession, data_dir: str, cols=("seq", "value")) -> DataFrame:
    use_utc(spark)
    return once_per_seq(read_topic(spark, data_dir, "app_log").select(*cols))


def build_day_archive(spark: SparkSession, data_dir: str) -> str:
    path = run_dir(spark, "day_archive")
    A.write_day_partitioned(_messages(spark, data_dir), path)
    return path


def day_partitioned_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages archived verbatim by event day; returns the rows per day folder."""
    path = build_day_archive(spark, data_dir)
    return A.read_day_range(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def day_range_scan(spark: SparkSession, data_dir: str, first: str = "20260305",
                   last: str = "20260311") -> DataFrame:
    """Messages of an inclusive range of daily archive folders."""
    path = build_day_archive(spark, data_dir)
    return A.read_day_range(spark, path, first, last).select("seq", "day")


def hash_bucketed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages archived verbatim into hash buckets of the device key; rows per bucket."""
    path = run_dir(spark, "bucket_archive")
    A.write_hash_bucketed(_messages(spark, data_dir, ("seq", "msg_key", "value")), path)
    return A.read_bucketed(spark, path).groupBy("bucket").agg(F.count(F.lit(1)).alias("row_count"))


def replay_log_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages written as a JSON-lines file, read back and republished line by line.

    What a line was found to hold is kept beside its message, so the file is read only once.
    """
    use_utc(spark)
    folder = run_dir(spark, "replay")
    lines = A.replayed_lines(spark, read_topic(spark, data_dir, "app_log").select("seq", "value"), f"{folder}/file")
    lines.select(F.col("seq").cast("string").alias("key"), "value", "line_no", "mid", "parsed").write.mode("overwrite").parquet(f"{folder}/topic")
    published = spark.read.schema(T.StructType([*TOPIC_SCHEMA.fields, *lines.select("line_no", "mid", "parsed").schema.fields])).parquet(f"{folder}/topic")
    return published.select("line_no", F.col("key").cast("bigint").alias("seq"), "mid", "parsed")


def cdc_snapshot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot change messages for the current content of every business table,
    published to a change topic and read back."""
    use_utc(spark)
    raw = once_per_seq(read_topic(spark, data_dir, "change_log").select("seq", "value"))
    envelopes = A.snapshot_envelopes(raw)
    topic = run_dir(spark, "snapshot_topic")
    envelopes.select(F.concat_ws(":", "source_table", F.col("row_id").cast("string")).alias("key"), "value",
                     "source_table", "row_id").write.mode("overwrite").parquet(topic)
    return spark.read.parquet(topic).select("source_table", "row_id", "value")
