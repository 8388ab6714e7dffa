"""Streaming jobs that stop and resume on the way, against reference SQL over the whole topic."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import assert_same_as_sql, data_dir, normalized_rows
from tillstream.sources.cdc import parse_changes, row_changes
from tillstream.streaming import batches, jobs, logtopics, orders, province, reference_sql, replay
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.replay import stretches


def test_log_topics_after_stops(spark):
    folder = data_dir("sf0.001")
    assert_same_as_sql(jobs.traffic_log_split_stream(spark, folder), reference_sql.TRAFFIC_LOG_SPLIT_STREAM, folder)


def test_log_topics_take_late_copies_and_repeated_batches_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SUM_EVERY", 2)  # so that sums of state are used
    parts = stretches(spark, data_dir("sf0.001"), "app_log", 5)
    tables = {name: BatchTables(spark, str(tmp_path / name)) for name in ("once", "twice")}
    for number, part in enumerate(parts):
        logtopics.log_topics_batch(part, number, tables["once"])
        logtopics.log_topics_batch(part.union(parts[0]) if number else part, number, tables["twice"])
    logtopics.log_topics_batch(parts[4].union(parts[0]), 4, tables["twice"])
    once, twice = (logtopics.log_topics_result(t) for t in tables.values())
    assert normalized_rows(once.collect()) == normalized_rows(twice.collect())


def test_state_sums_equal_the_whole_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SUM_EVERY", 3)
    tables = BatchTables(spark, str(tmp_path))

    def fold(rows):
        return rows.groupBy("k").agg(F.sum("v").alias("v"), F.max("batch_id").alias("batch_id"))

    for number in range(8):
        state = {r.k: r.v for r in tables.state("counts", number, "k string, v long", fold).collect()}
        assert state == ({"a": number, "b": sum(range(number))} if number else {})
        tables.write("counts", spark.createDataFrame([("a", 1), ("b", number)], "k string, v long"), number)


def test_a_stretch_that_lies_in_one_file_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROW_GROUP_BYTES", 100_000)
    # Made-up messages, one file for each quarter of the log.
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f":{i}")), 256) for i in range(8)])
    spark.range(0, 8_000, 1, 4).select(
        F.col("id").alias("seq"), F.lit(0).alias("partition"), F.timestamp_seconds("id").alias("arrival"), F.lit("k").alias("msg_key"), text.alias("value")
    ).write.parquet(str(tmp_path / "app_log.parquet"))
    most = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        replay.replayed(spark, str(tmp_path), "app_log", lambda batch, number, tables: most.append(
            batch.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(most) == 4 and max(most) <= 1_000


def _change(seq: int, table: str, ts_ms: int, op: str = "c", **row: str) -> tuple:
    """A made-up change message."""
    image = {"before" if op == "d" else "after": row}
    return seq, dt.datetime(2026, 1, 1), json.dumps({"source": {"db": "shop", "table": table}, "op": op, "ts_ms": ts_ms, **image})


def _changes(spark, *rows: tuple):
    return spark.createDataFrame(rows, "seq long, arrival timestamp, value string")


LINE = {"id": "7", "order_id": "1", "sku_num": "2", "order_price": "5.00"}


def test_all_that_belongs_to_an_order_line_is_one_row_of_state(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    activity = _change(0, "order_detail_activity", 1_000, order_detail_id="7", activity_id="a", activity_rule_id="r")
    line = _change(1, "order_detail", 1_000, **LINE, split_total_amount="10.00")
    coupon = _change(2, "order_detail_coupon", 1_000, order_detail_id="7", coupon_id="c")
    orders.order_detail_batch(_changes(spark, activity, line, line, coupon), 0, tables)
    assert tables.all("sides").count() == 1 and orders.order_detail_result(tables).count() == 0
    orders.order_detail_batch(_changes(spark, _change(3, "order_info", 2_000, id="1", user_id="u", province_id="p")), 1, tables)
    found = orders.order_detail_result(tables).collect()
    assert [(r.id, r.user_id, r.province_id, r.activity_id, r.coupon_id, str(r.split_total_amount), r.ts_ms) for r in found] == [("7", "u", "p", "a", "c", "10.00", 1_000)]
    orders.order_detail_batch(_changes(spark, _change(4, "order_detail_coupon", 3_000, "d", order_detail_id="7", coupon_id="c")), 2, tables)
    assert [(r.activity_id, r.coupon_id) for r in orders.order_detail_result(tables).collect()] == [("a", None)]
    orders.order_detail_batch(_changes(spark, _change(5, "order_detail", 4_000, "d", **LINE)), 3, tables)
    assert orders.order_detail_result(tables).count() == 0


def test_filters_on_changes_parse_no_message_again(spark):
    changes = row_changes(parse_changes(_changes(spark, _change(0, "order_info", 1_000, id="1")))).where("source_table = 'order_info'").select("seq", "after")
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_province_window_takes_back_the_earlier_version_of_a_line(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path))
    province.province_batch(_changes(
        spark, _change(0, "order_info", 1_000, id="1", province_id="p"), _change(1, "order_detail", 1_000, **LINE, split_total_amount="10.00")), 0, tables)
    province.province_batch(_changes(spark, _change(2, "order_detail", 2_000, "u", **LINE, split_total_amount="12.50")), 1, tables)
    assert [(r.province_id, str(r.order_amount), r.line_count) for r in province.province_result(tables).collect()] == [("p", "12.50", 1)]
