"""No single message, and no empty log, stops a job.  All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tillstream.operators import archive, dims, facts
from tillstream.plans import trade
from tillstream.sources.cdc import parse_changes

TOPIC = "seq bigint, partition int, arrival timestamp, msg_key string, value string"
T0 = dt.datetime(2026, 3, 2)


def topic(spark, values):
    return spark.createDataFrame([(i, 0, T0, None, v) for i, v in enumerate(values)], TOPIC)


def change(table, op, before=None, after=None, ts=1_772_409_600_000):
    return json.dumps({"before": before, "after": after, "source": {"db": "shop", "table": table}, "op": op, "ts_ms": ts})


def test_odd_times_go_to_the_error_bucket(spark, tmp_path):
    good = '{"common":{"mid":"m"},"ts":1772409600000}'
    values = [good, '{"ts":1772409600}', '{"ts":1e30}', '{"ts":1e17}', '{"ts":"NaN"}', '{"ts":-1e30}', good + " trailing", "[1]", "{}", None]
    archive.write_day_partitioned(topic(spark, values), str(tmp_path))
    days = {r.seq: r.day for r in archive.read_day_range(spark, str(tmp_path)).collect()}
    assert days == {0: "20260302", 1: "20260302", **dict.fromkeys(range(2, 10), archive.ERROR_BUCKET)}


def test_replayed_lines_with_trailing_text_are_not_parsed(spark, tmp_path):
    good = '{"common":{"mid":"m"},"ts":1}'
    lines = archive.replayed_lines(spark, topic(spark, [good, good + " trailing"]), str(tmp_path / "lines"))
    assert {r.seq: r.parsed for r in lines.collect()} == {0: True, 1: False}


def test_a_line_that_breaks_off_has_no_device(spark, tmp_path):
    lines = archive.replayed_lines(spark, topic(spark, ['{"common":{"mid":"m"},"displays":[{"item"']), str(tmp_path / "lines"))
    assert [(r.mid, r.parsed) for r in lines.select("mid", "parsed").collect()] == [(None, False)]


def test_a_refund_payment_takes_the_line_that_was_paid_back(spark):
    def line(i, status, amount):
        return {"id": i, "order_id": 1, "sku_id": 5, "user_id": 9, "refund_num": 1, "refund_amount": amount, "refund_status": status}

    pay = {"id": 7, "order_id": 1, "sku_id": 5, "payment_type": "1101", "callback_time": 1_772_409_600_000}
    cdc = parse_changes(topic(spark, [
        change("order_refund_info", "c", after=line(1, "0701", "10.00")),
        change("order_refund_info", "u", line(1, "0701", "10.00"), line(1, "0705", "10.00")),
        change("order_refund_info", "c", after=line(2, "0701", "30.00")),  # still open
        change("order_info", "u", {"id": 1, "order_status": "1005"}, {"id": 1, "order_status": "1006"}),
        change("refund_payment", "u", pay | {"refund_status": "1601"}, pay | {"refund_status": "1602"})]))
    names = spark.createDataFrame([("1101", "card")], "dic_code string, dic_name string")
    assert [(r.id, str(r.refund_amount)) for r in facts.refund_payments_done(cdc, names).collect()] == [("7", "10.00")]


@pytest.fixture
def empty_folder(spark, tmp_path):
    for name in ("change_log", "dim_change_log", "rule_change_log"):
        topic(spark, []).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [trade.merge_dim_changes, trade.current_dim_rules, trade.dim_tables_from_changes, trade.order_detail_facts, trade.payment_success_facts])
def test_empty_logs_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_a_live_rule_has_a_table_before_it_has_rows(spark):
    rules = spark.createDataFrame([("sku_info", "dim_sku"), ("spu_info", "dim_spu")], "source_table string, sink_table string")
    rows = spark.createDataFrame([("dim_sku", "1", {"id": "1"})], "sink_table string, row_key string, cells map<string,string>")
    found = dims.with_empty_tables(rows, rules)
    assert {r.sink_table for r in found.collect()} == {"dim_sku", "dim_spu"} and found.where("row_key is not null").count() == 1
