"""Order-detail messages against the table as it stands after every single change.  All changes are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tillstream.operators.facts import order_detail
from tillstream.sources.topic_store import Topic

TOPIC = "seq bigint, partition int, arrival timestamp, msg_key string, value string"


@pytest.fixture(scope="module")
def log(spark) -> list[tuple]:
    """Orders, lines, activities and coupons that come, change and go in any order."""
    rng = random.Random(11)
    found, held = [], {}
    for seq in range(90):
        table, key, fields = rng.choice([
            ("order_info", "id", lambda: {"user_id": rng.randint(1, 2), "province_id": rng.randint(1, 2), "order_status": rng.randint(1, 9)}),
            ("order_detail", "id", lambda: {"order_id": rng.randint(1, 2), "sku_id": 5, "sku_num": rng.randint(1, 2), "order_price": "2.50", "create_time": 1_772_409_600_000}),
            ("order_detail_activity", "order_detail_id", lambda: {"activity_id": rng.randint(1, 2)}),
            ("order_detail_coupon", "order_detail_id", lambda: {"coupon_id": rng.randint(1, 2)})])
        i = rng.randint(1, 3)
        before = held.get((table, i))
        after = None if before and rng.random() < 0.25 else {key: i, **fields()}
        held[table, i] = after
        op = "d" if after is None else "u" if before else "c"
        value = json.dumps({"before": before, "after": after, "source": {"db": "shop", "table": table}, "op": op, "ts_ms": seq // 2})
        found.append((seq, 0, dt.datetime(2026, 3, 2), None, value))
    return found


def test_an_unfinished_batch_is_not_read_and_is_written_anew(spark, tmp_path):
    topic = Topic(spark, str(tmp_path))
    rows = spark.range(3)
    rows.select(F.lit("k").alias("key"), F.lit("{}").alias("value")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch=a/attempt=0")
    assert topic.batches() == {} and topic.read(rows.schema).count() == 0
    topic.publish(rows, "a", "id")
    topic.publish(rows, "a", "id")
    assert sorted(r.id for r in topic.read(rows.schema).collect()) == [0, 1, 2]
