"""Streaming traffic and cart-user windows with exact per-row lateness.

Rows arrive in log order (``seq``).  The watermark before a row is the
greatest event time of every earlier row minus the delay; a row whose window
ends at or before it is late and left out of the counts, but still updates
the per-key state (first-visit date, latest day seen).  Spark's own watermark
moves only between micro-batches, so each micro-batch computes the per-row
watermark itself: the greatest time of earlier batches (one number kept per
batch) combined with a distributed prefix maximum inside the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import empty, utc_date, window_columns, window_start_ms
from tillstream.operators.facts import cart_additions
from tillstream.operators.logs import PAGE_COLUMNS
from tillstream.operators.state import prior_max
from tillstream.sources.applog import flat_log
from tillstream.sources.cdc import parse_changes
from tillstream.streaming.batches import BatchTables

TRAFFIC_DIMS = ["vc", "ch", "ar", "is_new"]


def _global_before(tables: BatchTables, batch_id: int):
    prev = tables.before("clock", batch_id, "max_et bigint")
    return prev.agg(F.max("max_et")).first()[0]


def _late_flags(rows: DataFrame, prev_max, size_ms: int, delay_ms: int) -> DataFrame:
    """Per-row watermark (earlier batches and earlier rows of this batch) and the late flag."""
    rows = prior_max(rows, "ts", "seq", out_col="_in_batch")
    earlier = F.greatest(F.col("_in_batch"), F.lit(prev_max).cast("bigint")) if prev_max is not None else F.col(
        "_in_batch")
    wm = earlier - delay_ms
    end = window_start_ms("ts", size_ms) + size_ms
    return rows.withColumn("late", F.coalesce(end <= wm, F.lit(False))).drop("_in_batch")


def _key_state(tables: BatchTables, name: str, batch_id: int, key: str) -> DataFrame:
    """Per key: first-visit date (from the key's first batch) and latest day seen."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.min_by("first_date", "batch_id").alias("first_date"), F.max("last_date").alias("last_date"), F.min("batch_id").alias("batch_id"))

    return tables.state(name, batch_id, f"{key} string, first_date date, last_date date", fold).drop("batch_id")


def device_first_dates(logs: DataFrame, state: DataFrame) -> DataFrame:
    """First-visit date and latest page day of each device in this batch.

    A device already in ``state`` keeps its date; for a new one its first
    log row of the batch in arrival order (page or start) fixes it: its own
    day when it says new, else the day before.
    """
    first_new = logs.groupBy("mid").agg(F.min_by(F.struct(utc_date("ts").alias("d"), "is_new"), "seq").alias(
        "f")).select(F.col("mid").alias("_fmid"), F.when(F.col("f.is_new") == "1", F.col("f.d")).otherwise(
        F.date_sub(F.col("f.d"), 1)).alias("_fd"))
    firsts = first_new.join(state, first_new["_fmid"].eqNullSafe(state["_smid"]), "left").select(
        F.col("_fmid").alias("_kmid"), F.coalesce("first_date", "_fd").alias("first_date"), "last_date")
    return firsts


def traffic_batch(batch: DataFrame, batch_id: int, tables: BatchTables, size_ms: int = 10_000,
                  delay_ms: int = 1_000) -> None:
    """One micro-batch of raw app-log messages."""
    batch = tables.first_arrivals(batch, batch_id)
    logs = flat_log(batch).select("seq", "mid", "is_new", "ts", "has_page", "has_start")
    pages = flat_log(batch).where(F.col("has_page") & ~F.col("has_start")).select(*PAGE_COLUMNS).persist()
    prev_max = _global_before(tables, batch_id)
    state = _key_state(tables, "devices", batch_id, "mid").withColumnRenamed("mid", "_smid")
    firsts = device_first_dates(logs, state).persist()
    rows = _late_flags(pages, prev_max, size_ms, delay_ms).withColumn("d", utc_date("ts"))
    rows = rows.join(firsts, rows["mid"].eqNullSafe(firsts["_kmid"]), "left").drop("_kmid")
    # latest day of the device's earlier rows: earlier batches, then earlier rows of this batch
    rows = prior_max(rows.withColumn("_dn", F.unix_date("d")), "_dn", "seq", keys=["mid"], out_col="_prev_dn")
    prev_day = F.greatest(F.unix_date("last_date"), F.col("_prev_dn"))
    rows = rows.withColumn("uv", prev_day.isNull() | (F.unix_date("d") > prev_day))
    rows = rows.withColumn("is_new", F.when((F.col("is_new") == "1") & (F.col("d") != F.col("first_date")),
                                            F.lit("0")).otherwise(F.col("is_new"))).persist()
    counted = rows.where(~F.col("late"))
    out = counted.groupBy(window_start_ms("ts", size_ms).alias("w"), *TRAFFIC_DIMS).agg(
        F.count_if("uv").alias("uv_ct"), F.count_if(empty("last_page_id")).alias("sv_ct"),
        F.count(F.lit(1)).alias("pv_ct"), F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"))
    tables.write("windows", out, batch_id)
    page_days = rows.groupBy(F.col("mid").alias("_pmid")).agg(F.max("d").alias("_pd"))
    tables.write("devices", firsts.join(page_days, firsts["_kmid"].eqNullSafe(page_days["_pmid"]), "left").select(
        F.col("_kmid").alias("mid"), "first_date", F.col("_pd").alias("last_date")), batch_id)
    batch_max = rows.agg(F.max("ts")).first()[0]
    clock = max([v for v in (prev_max, batch_max) if v is not None], default=None)
    tables.write("clock", tables.spark.createDataFrame([(clock,)], "max_et bigint"), batch_id)
    tables.write("late", rows.agg(F.count_if("late").alias("late_rows"), F.count(F.lit(1)).alias("rows")), batch_id)
    rows.unpersist()
    pages.unpersist()
    firsts.unpersist()


def traffic_result(tables: BatchTables, size_ms: int = 10_000) -> DataFrame:
    """Final window rows: per-batch partial sums added up per window and group."""
    parts = tables.all("windows")
    total = parts.groupBy("w", *TRAFFIC_DIMS).agg(*[F.sum(c).cast("bigint").alias(c)
                                                     for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")])
    return total.where(F.col("pv_ct") >= 1).select(*window_columns("w", size_ms), *TRAFFIC_DIMS, "uv_ct", "sv_ct",
                                                   "pv_ct", "dur_sum")


def late_rows_dropped(tables: BatchTables) -> int:
    return tables.all("late").agg(F.sum("late_rows")).first()[0] or 0


def cart_user_batch(batch: DataFrame, batch_id: int, tables: BatchTables, size_ms: int = 5_000,
                    delay_ms: int = 0) -> None:
    """One micro-batch of raw change messages: first cart addition of a user's day, per window."""
    adds = cart_additions(parse_changes(tables.first_arrivals(batch, batch_id))).persist()
    prev_max = _global_before(tables, batch_id)
    state = _key_state(tables, "users", batch_id, "user_id").withColumnRenamed("user_id", "_suid")
    rows = _late_flags(adds, prev_max, size_ms, delay_ms).withColumn("d", utc_date("ts"))
    rows = rows.join(state, rows["user_id"].eqNullSafe(state["_suid"]), "left").drop("_suid")
    rows = prior_max(rows.withColumn("_dn", F.unix_date("d")), "_dn", "seq", keys=["user_id"], out_col="_prev_dn")
    prev_day = F.greatest(F.unix_date("last_date"), F.col("_prev_dn"))
    rows = rows.withColumn("counted", prev_day.isNull() | (F.unix_date("d") > prev_day)).persist()
    out = rows.where(F.col("counted") & ~F.col("late")).groupBy(window_start_ms("ts", size_ms).alias("w")).agg(
        F.count(F.lit(1)).alias("cart_add_uu_ct"))
    tables.write("windows", out, batch_id)
    tables.write("users", rows.groupBy("user_id").agg(F.lit(None).cast("date").alias("first_date"),
                                                      F.max("d").alias("last_date")), batch_id)
    batch_max = rows.agg(F.max("ts")).first()[0]
    clock = max([v for v in (prev_max, batch_max) if v is not None], default=None)
    tables.write("clock", tables.spark.createDataFrame([(clock,)], "max_et bigint"), batch_id)
    tables.write("late", rows.agg(F.count_if("late").alias("late_rows"), F.count(F.lit(1)).alias("rows")), batch_id)
    rows.unpersist()
    adds.unpersist()


def cart_user_result(tables: BatchTables, size_ms: int = 5_000) -> DataFrame:
    total = tables.all("windows").groupBy("w").agg(F.sum("cart_add_uu_ct").cast("bigint").alias("cart_add_uu_ct"))
    return total.where(F.col("cart_add_uu_ct") >= 1).select(*window_columns("w", size_ms), "cart_add_uu_ct")


def run(spark: SparkSession, source: DataFrame, handler, state_dir: str, checkpoint: str, name: str):
    """Run a ``foreachBatch`` query over everything available, then stop."""
    tables = BatchTables(spark, state_dir)
    q = (source.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: handler(df, bid, tables)).trigger(availableNow=True).start())
    q.awaitTermination()
    return tables
