"""Streaming cancellations: cancelled order lines, revised until half an hour after the cancellation.

A cancellation stays open for a fixed time.  While it is, each micro-batch works out its order's lines again
from all changes captured up to the end of that time, so corrections and late coupons still count.  Then it is
forgotten, and of the changes before that only the last of each row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import ORDER_CANCELLED, cancelled_lines, order_detail
from tillstream.sources.cdc import image, parse_changes, row_changes, status_transition
from tillstream.sources.topic_store import Topic
from tillstream.sources.topics import once_per_seq
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.orders import SIDE_KEYS, _side_key

OPEN_MS = 1_805_000
#: Capture times may go back a little along the log, so state is kept somewhat longer.
SLACK_MS = 60_000
CHANGE_SCHEMA = ("seq bigint, arrival timestamp, value string, is_object boolean, db string, source_table string, "
                 "op string, before map<string,string>, after map<string,string>, ts_ms bigint")
CANCEL_SCHEMA = "cancel_seq bigint, order_id string, operate_time string, cancel_ts bigint"


def _last_before(horizon: int | None):
    """Keep every change after ``horizon`` and the last one of each row before it."""
    def fold(changes: DataFrame) -> DataFrame:
        settled = F.coalesce(F.col("ts_ms") <= F.lit(horizon).cast("bigint"), F.lit(False))
        keyed = changes.withColumn("_k", _side_key()).where(F.col("_k").isNotNull())
        return keyed.groupBy("source_table", "_k", F.when(~settled, F.col("seq")).alias("_s")).agg(F.max_by(F.struct(*changes.columns), "seq").alias("c")).select("c.*")
    return fold


def _own_copy(img: Column) -> Column:
    """A row image whose keys bear the number of the cancellation that looks at it."""
    own = F.concat(F.col("cancel_seq").cast("string"), F.lit(":"))
    return F.transform_values(img, lambda name, value: F.when(name.isin("id", "order_id", "order_detail_id"), F.concat(own, value)).otherwise(value))


def lines_at(changes: DataFrame, cancels: DataFrame, open_ms: int = OPEN_MS) -> DataFrame:
    """The lines of each cancellation's order as changes up to the end of its time make them."""
    img = image()
    of = {table: changes.where(F.col("source_table") == table).withColumn("_k", img[key]) for table, key in SIDE_KEYS.items()}
    asked = cancels.select("cancel_seq", "order_id", "cancel_ts")
    lines = of["order_detail"].select("_k", img["order_id"].alias("order_id")).distinct().join(asked, "order_id").select("_k", "cancel_seq", "cancel_ts").distinct()
    seen = of["order_info"].join(asked.withColumnRenamed("order_id", "_k"), "_k")
    for table in ("order_detail", "order_detail_activity", "order_detail_coupon"):
        seen = seen.unionByName(of[table].join(lines, "_k"))
    seen = seen.where(F.col("ts_ms") <= F.col("cancel_ts") + open_ms)
    rows = order_detail(seen.withColumn("before", _own_copy(F.col("before"))).withColumn("after", _own_copy(F.col("after"))))
    plain = {c: F.substring_index(c, ":", -1) for c in ("id", "order_id")}
    return rows.withColumn("cancel_seq", F.substring_index("id", ":", 1).cast("bigint")).withColumns(plain)


def cancellations_batch(batch: DataFrame, batch_id: int, tables: BatchTables, open_ms: int = OPEN_MS) -> None:
    """One micro-batch of raw change messages."""
    cdc = once_per_seq(parse_changes(tables.first_arrivals(batch, batch_id)).withColumn("value", F.lit(None).cast("string"))).persist()
    clock = tables.before("clock", batch_id, "ts_ms bigint").agg(F.max("ts_ms")).first()[0]
    tables.write("clock", cdc.agg(F.max("ts_ms").alias("ts_ms")), batch_id)
    tables.write("changes", row_changes(cdc).where(F.col("source_table").isin(*SIDE_KEYS)), batch_id)
    new = status_transition(cdc, "order_info", "order_status", ORDER_CANCELLED).select(
        F.col("seq").alias("cancel_seq"), F.col("after")["id"].alias("order_id"), F.col("after")["operate_time"].alias("operate_time"), F.col("ts_ms").alias("cancel_ts"))
    tables.write("cancels", new, batch_id)
    still_open = tables.before("cancels", batch_id + 1, CANCEL_SCHEMA).drop("batch_id")
    horizon = None if clock is None else clock - SLACK_MS
    if clock is not None:
        still_open = still_open.where(F.col("cancel_ts") + open_ms >= horizon)
    earlier = tables.state("changes", batch_id, CHANGE_SCHEMA, _last_before(horizon)).drop("batch_id")
    changes = earlier.unionByName(tables.before("changes", batch_id + 1, CHANGE_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id"))
    rows = cancelled_lines(lines_at(changes, still_open, open_ms).join(still_open.drop("order_id"), "cancel_seq"), open_ms, "cancel_seq")
    cancel_topic(tables).publish(rows.withColumn("revision", F.lit(batch_id)), f"{batch_id:010d}", F.concat_ws(":", "id", "ts"))
    tables.write("revised", still_open.select("cancel_seq"), batch_id)
    cdc.unpersist()


def cancel_topic(tables: BatchTables) -> Topic:
    return Topic(tables.spark, tables.path("topics/order_cancel"))


def cancellations_result(tables: BatchTables) -> DataFrame:
    """The lines of every cancellation as last revised."""
    number = F.lit(0).cast("bigint")
    none = order_detail(tables.before("changes", 0, CHANGE_SCHEMA)).select("*", number.alias("cancel_seq"), F.lit("").alias("operate_time"), number.alias("cancel_ts"))
    schema = cancelled_lines(none, OPEN_MS, "cancel_seq").withColumn("revision", number).schema
    last = tables.all("revised").groupBy("cancel_seq").agg(F.max("batch_id").alias("revision"))
    return cancel_topic(tables).read(schema).join(last, ["cancel_seq", "revision"], "left_semi").drop("cancel_seq", "revision")
