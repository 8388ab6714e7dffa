"""Steps and amounts of orders, coupons and favourites on made-up changes with hand-written results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tillstream.operators import facts, lifecycle
from tillstream.sources.cdc import parse_changes

TOPIC = "seq bigint, partition int, arrival timestamp, msg_key string, value string"


@pytest.fixture
def log(spark):
    def parsed(*changes):
        rows = [(i, 0, dt.datetime(2026, 3, 2), None, json.dumps({"before": b, "after": a, "source": {"db": "shop", "table": t}, "op": "u" if b and a else "d" if b else "c", "ts_ms": i}))
                for i, (t, b, a) in enumerate(changes)]
        return parse_changes(spark.createDataFrame(rows, TOPIC))
    return parsed


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_favourites_cancelled_twice_count_twice(log):
    on, off = ({"id": 1, "user_id": 2, "sku_id": 3, "is_cancel": c, "operate_time": 5000} for c in ("0", "1"))
    found = lifecycle.favourites_cancelled(log(("favor_info", None, off), ("favor_info", on, off), ("favor_info", off, off), ("favor_info", off, on), ("favor_info", on, off))).collect()
    assert sorted(r.seq for r in found) == [1, 4] and found[0].cancel_time == at(5000)


def test_time_in_previous_status(log):
    def row(order, status, ms):
        return "order_status_log", None, {"id": 1, "order_id": order, "order_status": status, "create_time": ms}

    found = lifecycle.status_log(log(row(1, "1001", 1000), row(None, "1001", 0), row(1, "1002", 4000), row(None, "9", 7), row(1, "1002", None), row(1, "1004", 9000))).orderBy("seq").collect()
    assert [(r.previous_status, r.previous_ms) for r in found] == [(None, None), (None, None), ("1001", 3000), (None, None), ("1002", None), ("1002", None)]


def test_orders_through_their_steps_and_an_audit(log):
    def order(status, ms, total="12.00"):
        return {"id": 1, "user_id": 7, "order_status": status, "create_time": 1000, "operate_time": ms, "total_amount": total, "feight_fee": "3.00", "feight_fee_reduce": "1.00"}

    line = {"id": 5, "order_id": 1, "sku_num": 1, "split_total_amount": "10.00"}
    pay = {"id": 8, "order_id": 1, "total_amount": "12.00", "payment_status": "1602"}
    cdc = log(("order_info", None, order("1001", None)), ("order_detail", None, line), ("order_info", order("1001", None), order("1002", 2000)), ("payment_info", None, pay),
              ("order_info", order("1002", 2000), order("1005", 3000)), ("order_info", order("1005", 3000), order("1002", 4000)),
              ("refund_payment", None, {"id": 9, "order_id": 1, "total_amount": "4.00", "refund_status": "1602"}), ("order_info", None, {"id": 2, "order_status": "1001"}))
    first, second = lifecycle.order_lifecycles(cdc).orderBy("order_id").collect()
    assert tuple(first) == ("1", "7", "1002", at(1000), at(2000), None, None, at(3000), None, Decimal("12.00"), Decimal("4.00"))
    assert tuple(second) == ("2", None, "1001", None, None, None, None, None, None, Decimal("0.00"), Decimal("0.00"))
    found = lifecycle.amount_audit(cdc, facts.order_detail(cdc)).collect()
    assert [tuple(r) for r in found] == [("1", "refund", Decimal("0.00"), Decimal("4.00"), Decimal("4.00"))]


def test_coupons_keep_only_lines_of_their_order(log):
    def coupon(i, order):
        return "coupon_use", None, {"id": i, "coupon_id": 4, "user_id": 7, "order_id": order, "coupon_status": "1402", "create_time": 1000}

    cdc = log(("order_info", None, {"id": 1, "user_id": 7}), *[("order_detail", None, {"id": i, "order_id": 1, "sku_id": 3, "sku_num": 1}) for i in (5, 6)],
              *[("order_detail_coupon", None, {"id": i, "order_detail_id": i, "coupon_use_id": c}) for i, c in ((5, 1), (6, 2))])
    found = lifecycle.coupon_uses(log(coupon(1, 1), coupon(2, None), coupon(3, 9)), cdc, facts.order_detail(cdc)).orderBy("coupon_use_id").collect()
    assert [(r.coupon_use_id, r.order_detail_id, r.taken_time) for r in found] == [("1", "5", at(1000)), ("2", None, at(1000)), ("3", None, at(1000))]
