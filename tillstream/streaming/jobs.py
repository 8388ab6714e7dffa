"""The streaming jobs over the landed topics of a data folder, stopped and resumed on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.dims import category_hierarchy
from tillstream.plans.profiles import category_classes
from tillstream.plans.trade import merged_dims
from tillstream.session import run_dir
from tillstream.streaming import cancellations, dims, expiry, facts, logtopics, orders, profiles, province, traffic
from tillstream.streaming.demographics import profile_join_stream
from tillstream.streaming.replay import TOPIC_SCHEMA, replayed, stretches


def traffic_channel_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_result(replayed(spark, data_dir, "app_log", traffic.traffic_batch))


def cart_add_user_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.cart_user_result(replayed(spark, data_dir, "change_log", traffic.cart_user_batch))


def order_detail_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_detail_result(replayed(spark, data_dir, "change_log", orders.order_detail_batch))


def province_order_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return province.province_result(replayed(spark, data_dir, "change_log", province.province_batch))


def state_expiry_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return expiry.expiry_result(replayed(spark, data_dir, "app_log", expiry.expiry_batch))


def traffic_log_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of the six topics of the log job."""
    return logtopics.log_topics_result(replayed(spark, data_dir, "app_log", logtopics.log_topics_batch))


def order_cancel_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled order lines, each as last revised."""
    return cancellations.cancellations_result(replayed(spark, data_dir, "change_log", cancellations.cancellations_batch))


def dim_tables_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension tables after all three logs."""
    return dims.dims_result(replayed(spark, data_dir, (*dims.SOURCES, dims.RULES), dims.dims_batch, parts=3))


def route_fact_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business changes in the topics that their rules name, after both logs."""
    return facts.routed_facts_result(replayed(spark, data_dir, (facts.CHANGES, facts.RULES), facts.route_batch, parts=3))


def user_age_band_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every active user after each two minutes, under the current categories."""
    hierarchy, classes = category_hierarchy(merged_dims(spark, data_dir)).persist(), category_classes(spark, data_dir)
    tables = replayed(spark, data_dir, "app_log", lambda batch, batch_id, tables: profiles.score_batch(batch, batch_id, tables, hierarchy, classes), parts=3)
    hierarchy.unpersist()
    return profiles.latest_scores(tables)


def user_demographic_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users joined to their measurements by Spark's own stream-stream join."""
    work = run_dir(spark, "streams/demographics")
    for stretch in stretches(spark, data_dir, "change_log", 2):
        stretch.write.mode("append").parquet(f"{work}/source")
        source = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{work}/source")
        (profile_join_stream(source).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{work}/out")
