"""Journeys, dimension history and streaming cancellations against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.conftest import normalized_rows
from tillstream.operators import facts, journeys
from tillstream.operators.dims import merge_dim_changes
from tillstream.operators.versions import dim_versions
from tillstream.sources.cdc import parse_changes
from tillstream.streaming import batches
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.cancellations import OPEN_MS, cancellations_batch, cancellations_result

TOPIC = "seq bigint, partition int, arrival timestamp, msg_key string, value string"
PAGE = "seq long, uid string, sid string, ch string, last_page_id string, item_type string, item string, ts long"


def change(seq, table, op, before, after, ts):
    value = {"before": before, "after": after, "source": {"db": "shop", "table": table}, "op": op, "ts_ms": ts}
    return seq, 0, dt.datetime(2026, 3, 2), None, json.dumps(value)


def test_orders_take_their_last_touch_however_old(spark):
    rng = random.Random(3)
    pages = []
    for seq in range(600):  # user 1 is hot; times tie and sessions may be missing
        search = rng.random() < 0.3
        pages.append((seq, rng.choice(["1", "1", "1", "2", "", None]), rng.choice(["s", "t", None]), rng.choice(["web", "", None]),
                      "search" if search else "home", "keyword" if search else None, rng.choice(["shoe", "hat", "", None]), rng.randint(0, 300) * 20_000))
    orders = [(str(i), rng.choice(["1", "1", "2", "3", None]), rng.randint(0, 300) * 20_000 + (10**9 if i % 5 == 0 else 0)) for i in range(60)]
    detail = spark.createDataFrame([("1", "2.50"), ("1", "1.00"), ("2", None)], "order_id string, a string").select("order_id", F.col("a").cast("decimal(16,2)").alias("split_total_amount"))
    found = journeys.order_attribution(spark.createDataFrame(pages, PAGE), spark.createDataFrame(orders, "order_id string, user_id string, created_ms long"), detail)
    got = {r.order_id: (r.touch_seq, r.ch, r.sid, r.keyword, str(r.order_amount)) for r in found.collect()}
    assert found.count() == len(orders)
    for order, user, at in orders:
        touches = sorted((p for p in pages if user and p[1] == user and p[7] <= at), key=lambda p: (p[7], p[0]))
        last = touches[-1] if touches else (None,) * 8
        words = [p[6] for p in touches if last[2] and p[2] == last[2] and p[4] == "search" and p[6]]
        assert got[order] == (last[0], last[3], last[2], words[-1] if words else None, "3.50" if order == "1" else "0.00")


def test_retention_counts_users_once_a_day(spark):
    day = 86_400_000
    start = 20_514 * day  # 2026-03-02
    pages = [(1, "1", start), (2, "1", start + 5), (3, "1", start + 3 * day), (4, "2", start + 3 * day), (5, "2", start - day), (6, None, start), (7, "9", start)]
    users = [("1", dt.datetime(2026, 3, 2, 5)), ("1", dt.datetime(2026, 3, 4)), ("2", dt.datetime(2026, 3, 2)), ("3", dt.datetime(2026, 3, 2)), ("4", None)]
    found = journeys.retention(spark.createDataFrame(pages, "seq long, uid string, ts long"), spark.createDataFrame(users, "user_id string, create_time timestamp"))
    first = dt.date(2026, 3, 2)
    assert sorted(map(tuple, found.collect())) == [(first, 0, 3, 1, 1 / 3), (first, 3, 3, 2, 2 / 3)]


def test_dimension_versions(spark):
    rows = [{"id": 1, "name": "a", "size": ""}, {"id": 1, "name": "a", "size": None}, {"id": 1, "name": "", "size": "L"}, None, None, {"id": 1, "size": "S"}, {"id": 1, "name": "b"}]
    log = [change(i, "sku_info", "d" if row is None else "u", {"id": 1}, row, 1000 * i) for i, row in enumerate(rows)]
    cdc = parse_changes(spark.createDataFrame(log, TOPIC))
    found = dim_versions(cdc).orderBy("version").collect()
    assert [(r.version, r.seq, r.cells, r.valid_to and r.valid_to.second, r.is_current) for r in found] == [
        (1, 0, {"id": "1", "name": "a"}, 2, False), (2, 2, {"id": "1", "name": "a", "size": "L"}, 3, False),
        (3, 5, {"id": "1", "size": "S"}, 6, False), (4, 6, {"id": "1", "size": "S", "name": "b"}, None, True)]
    assert [found[-1].cells] == [r.cells for r in merge_dim_changes(cdc).collect()]


def test_cancellations_are_revised_while_open(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SUM_EVERY", 2)
    minute = 60_000

    def line(amount):
        return {"id": 7, "order_id": 1, "sku_id": 5, "sku_num": 1, "order_price": amount, "split_total_amount": amount}

    order = {"id": 1, "user_id": 3, "province_id": 4, "order_status": "1001"}
    log = [change(0, "order_info", "c", None, order, 0), change(1, "order_detail", "c", None, line("5.00"), 90 * minute),
           change(2, "order_info", "u", order, order | {"order_status": "1003"}, 100 * minute),
           change(3, "order_detail", "u", line("5.00"), line("6.00"), 110 * minute),
           change(4, "order_detail_coupon", "c", None, {"id": 1, "order_detail_id": 7, "coupon_id": 8}, 130 * minute),
           change(5, "order_detail", "u", line("6.00"), line("9.00"), 131 * minute),  # too late to count
           change(6, "order_info", "u", order, order | {"order_status": "1003"}, 135 * minute), change(7, "order_detail", "d", line("9.00"), None, 300 * minute)]
    cdc = parse_changes(spark.createDataFrame(log, TOPIC)).persist()
    wanted = []
    for at in (100, 135):
        upto = cdc.where(F.col("ts_ms") <= at * minute + OPEN_MS)
        wanted += [r for r in facts.order_cancellations(cdc, facts.order_detail(upto)).collect() if r.ts == at * minute]
    tables = BatchTables(spark, str(tmp_path))
    parts = [log[:3], log[3:5], log[5:7], [log[7], log[1]]]  # with a late copy
    for number, part in enumerate([*parts, parts[-1]]):
        cancellations_batch(spark.createDataFrame(part, TOPIC), min(number, 3), tables)
    found = cancellations_result(tables).collect()
    assert [(str(r.split_total_amount), r.coupon_id) for r in sorted(found, key=lambda r: r.ts)] == [("6.00", "8"), ("9.00", "8")]
    assert normalized_rows(found) == normalized_rows(wanted)
