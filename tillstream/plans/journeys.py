"""Jobs that read the app log and the shop's change logs together, and the history of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import facts, journeys, versions
from tillstream.plans import trade
from tillstream.plans.outputs import serve_and_read
from tillstream.plans.traffic import page_output


def dim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all dimension rows, written as a history table."""
    return serve_and_read(spark, "dim_history", versions.dim_versions(trade.changes(spark, data_dir, "dim_change_log")))


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order credited to the channel and search its buyer last came through."""
    orders = facts.orders(trade.changes(spark, data_dir)).select(F.col("id").alias("order_id"), "user_id", F.col("create_time").try_cast("bigint").alias("created_ms"))
    return journeys.order_attribution(page_output(spark, data_dir), orders.where(F.col("created_ms").isNotNull()), trade.order_detail_facts(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each sign-up date were active on each later day."""
    return journeys.retention(page_output(spark, data_dir), facts.user_sign_ups(trade.changes(spark, data_dir)))
