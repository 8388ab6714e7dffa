"""Log jobs: the split of the raw app log and the traffic summaries over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import as_timestamp, utc_date
from tillstream.operators import logs as L
from tillstream.operators import metrics as M
from tillstream.plans.layers import build_together, materialized, topic_inputs
from tillstream.plans.outputs import serve_and_read, serve_days_and_read
from tillstream.session import use_utc
from tillstream.sources.applog import dirty_messages, flat_log
from tillstream.sources.topics import drop_few_copies, once_per_seq, read_topic


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log layer: every log row once, typed (built once from the raw topic)."""
    use_utc(spark)
    return materialized(spark, "log_rows", topic_inputs(data_dir, "app_log"),
                        lambda: flat_log(drop_few_copies(read_topic(spark, data_dir, "app_log")), copies=False))


def page_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page layer: page rows with the repaired new-visitor flag."""
    use_utc(spark)
    return materialized(spark, "page_rows", topic_inputs(data_dir, "app_log"),
                        lambda: L.page_rows(_logs(spark, data_dir)))


def traffic_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log job: dead letters, start, error, display and action outputs
    are written beside the page output, which is returned.

    The outputs are independent jobs over the parsed log, so they are
    submitted together and share the cluster.
    """
    _logs(spark, data_dir)
    build_together(*[lambda o=output: o(spark, data_dir) for output in (
        dirty_log_quarantine, page_output, start_log_facts, error_log_facts, display_facts, action_facts)])
    return page_output(spark, data_dir)


def dirty_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event that cannot be used, verbatim."""
    use_utc(spark)
    dirty = once_per_seq(dirty_messages(read_topic(spark, data_dir, "app_log")))
    return materialized(spark, "dirty_log", topic_inputs(data_dir, "app_log"), lambda: dirty)


def _split_output(spark: SparkSession, data_dir: str, name: str, split) -> DataFrame:
    return materialized(spark, name, topic_inputs(data_dir, "app_log"), lambda: split(_logs(spark, data_dir)))


def start_log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job's start output."""
    return _split_output(spark, data_dir, "start_rows", L.start_rows)


def error_log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job's error output."""
    return _split_output(spark, data_dir, "error_rows", L.error_rows)


def display_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job's display output."""
    return _split_output(spark, data_dir, "display_rows", L.display_rows)


def action_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log job's action output."""
    return _split_output(spark, data_dir, "action_rows", L.action_rows)


def repair_new_visitor_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.repaired_flags(_logs(spark, data_dir))


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return L.event_time_rows(read_topic(spark, data_dir, "app_log"))


def first_visit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = L.first_page_per_day(L.page_rows(_logs(spark, data_dir), repair=False), keys=("mid",),
                                  carry=("page_id",))
    return firsts.select("mid", "visit_date", "seq", as_timestamp("ts").alias("et"), "page_id")


def _serve(spark: SparkSession, name: str, rows: DataFrame, data_dir: str) -> DataFrame:
    return serve_and_read(spark, name, rows)


def traffic_channel_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the page output; loads the windows into their serving table."""
    return _serve(spark, "traffic_channel_window", M.traffic_channel_window(page_output(spark, data_dir)), data_dir)


def traffic_channel_window_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic by version, channel, area and visitor flag; late events replace only the days they touch."""
    return serve_days_and_read(spark, "traffic_channel_days", M.traffic_days(traffic_channel_window(spark, data_dir)), "cur_date")


def home_detail_visitor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = M.home_detail_window(L.page_rows(_logs(spark, data_dir), repair=False))
    return _serve(spark, "home_detail_visitor_window", rows, data_dir)


def user_login_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _serve(spark, "user_login_window", M.login_window(L.page_rows(_logs(spark, data_dir), repair=False)),
                  data_dir)


def returning_login_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.returning_users(L.page_rows(_logs(spark, data_dir), repair=False))


def search_keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.keyword_tokens_rows(L.page_rows(_logs(spark, data_dir), repair=False)).select(
        "seq", "token_index", "keyword")


def keyword_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = M.keyword_window(M.keyword_tokens_rows(L.page_rows(_logs(spark, data_dir), repair=False)))
    return _serve(spark, "keyword_window_counts", rows, data_dir)


def page_path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_transitions(L.page_rows(_logs(spark, data_dir), repair=False))


def session_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_stats(_logs(spark, data_dir))


def daily_new_vs_returning_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_device_mix(page_output(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day and channel (HyperLogLog++, mergeable
    partial sketches, so cost grows with groups, not devices)."""
    pages = L.page_rows(_logs(spark, data_dir), repair=False)
    return pages.groupBy(utc_date("ts").alias("visit_date"), "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("approx_devices"))


def approx_page_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of dwell per day and page type
    (mergeable quantile sketches; rank error at most n / accuracy)."""
    pages = L.page_rows(_logs(spark, data_dir), repair=False).where(F.col("during_time").isNotNull())
    q = F.percentile_approx("during_time", [0.5, 0.95], accuracy)
    return pages.groupBy(utc_date("ts").alias("visit_date"), "page_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "visit_date", "page_id", "n", F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows a 10-second window with a 1-second watermark delay would drop as late."""
    return M.late_rows(L.page_rows(_logs(spark, data_dir), repair=False))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords holding at least 1% of a day's search tokens."""
    return M.approx_top_keywords(M.keyword_tokens_rows(L.page_rows(_logs(spark, data_dir), repair=False)))
