"""Hand-built rows, odd ones included, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillstream.functions.text import tokenize
from tillstream.operators import archive as A
from tillstream.operators import dims as D
from tillstream.operators import logs as L
from tillstream.operators import metrics as M
from tillstream.operators import trade as TR
from tillstream.operators.state import prior_max, rank_by
from tillstream.plans import outputs
from tillstream.sources.applog import dirty_messages, flat_log
from tillstream.sources.cdc import latest_rows, parse_changes, table_changes

TOPIC = "seq bigint, partition int, arrival timestamp, msg_key string, value string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def topic(spark, values):
    rows = [(i, 0, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC)


def log_event(mid, ts, page=None, start=None, is_new="0", uid=None, **extra):
    common = {"mid": mid, "is_new": is_new}
    if uid is not None:
        common["uid"] = uid
    ev = {"common": common, "ts": ts}
    if page is not None:
        ev["page"] = page
    if start is not None:
        ev["start"] = start
    ev.update(extra)
    return json.dumps(ev)


def test_tokens_ignore_case_width_and_spaces():
    assert tokenize("  Red  WIDGET ") == ["red", "widget"]
    assert tokenize("ＲＥＤ widget") == ["red", "widget"]
    assert tokenize("手机壳 case-2") == ["手机壳", "case", "2"]
    assert tokenize("!!!") == []
    assert tokenize(None) == []


def test_dirty_log_rows_are_quarantined_verbatim(spark):
    values = [
        log_event("m1", 1772413012061, page={"page_id": "home"}),
        None,
        "<html><body>502</body></html>",
        '{"common":{"mid":"m1"},"ts":17724',          # truncated on purpose
        '{"common":"m1","ts":1772413012061}',         # common is not an object
        '{"common":{"mid":"m1"},"ts":"1772413012061"}',  # ts is text
        "[1,2]",
        "{}",
        log_event("m2", 1772413012, page={"page_id": "home"}),  # seconds
    ]
    raw = topic(spark, values)
    clean = {r.seq: r.ts for r in flat_log(raw).collect()}
    dirty = {r.seq: r.value for r in dirty_messages(raw).collect()}
    assert set(clean) == {0, 8}
    assert clean[8] == 1772413012000
    assert set(dirty) == set(range(1, 8))
    assert dirty[2] == values[2] and dirty[1] is None


def test_repair_new_visitor_is_order_free(spark):
    day = 86_400_000
    base = 1772409600000  # 2026-03-02 00:00 UTC
    events = [
        log_event("a", base + 5 * day + 10, page={"page_id": "home"}, is_new="1"),   # later '1' on another day
        log_event("a", base + 10, page={"page_id": "home"}, is_new="1"),             # first row fixes the day
        log_event("a", base + 20, page={"page_id": "home"}, is_new="1"),
        log_event("b", base + 10, start={"entry": "icon"}, is_new="0"),              # first row says not new
        log_event("b", base + 30, page={"page_id": "home"}, is_new="1"),
    ]
    shuffled = list(events)
    random.Random(7).shuffle(shuffled)
    for values in (events, shuffled):
        out = {(r.mid, r.is_new_sent, r.is_new) for r in L.repaired_flags(flat_log(topic(spark, values))).collect()}
        assert ("a", "1", "0") in out and ("a", "1", "1") in out
        assert ("b", "1", "0") in out


def change(seq, table, op, before=None, after=None, ts=1772409600000, db="shop"):
    return json.dumps({"before": before, "after": after, "source": {"db": db, "table": table}, "op": op,
                       "ts_ms": ts})


def test_merge_cells_deletes_and_empty_values(spark):
    values = [
        change(0, "sku_info", "r", after={"id": 1, "sku_name": "a", "price": "1.00"}),
        change(1, "sku_info", "u", before={"id": 1}, after={"id": 1, "sku_name": None, "price": ""}),
        change(2, "sku_info", "u", before={"id": 1}, after={"id": 1, "price": "2.50"}),
        change(3, "sku_info", "r", after={"id": 2, "sku_name": "b"}),
        change(4, "sku_info", "d", before={"id": 2, "sku_name": "b"}),
        change(5, "sku_info", "r", after={"id": 3, "sku_name": "c", "tm_id": 9}),
        change(6, "sku_info", "d", before={"id": 3}),
        change(7, "sku_info", "c", after={"id": 3, "sku_name": ""}),
        "not json",
    ]
    merged = {r.row_key: r.cells for r in D.merge_dim_changes(parse_changes(topic(spark, values))).collect()}
    assert merged["1"] == {"id": "1", "sku_name": "a", "price": "2.50"}
    assert "2" not in merged
    assert merged["3"] == {"id": "3"}  # cells before the delete are forgotten


def test_latest_rows_keep_last_and_drop_deleted(spark):
    values = [
        change(0, "order_info", "c", after={"id": 1, "order_status": "1001"}),
        change(1, "order_info", "u", before={"id": 1}, after={"id": 1, "order_status": "1002"}),
        change(2, "order_info", "c", after={"id": 2, "order_status": "1001"}),
        change(3, "order_info", "d", before={"id": 2, "order_status": "1001"}),
        change(4, "order_info", "c", after={}),
        change(5, "order_info", "c", after={"id": 9}, db="shop_audit"),
    ]
    cdc = parse_changes(topic(spark, values))
    got = {r.id: r.order_status for r in latest_rows(table_changes(cdc, "order_info"), "id", ["order_status"])
           .collect()}
    assert got == {"1": "1002"}


def test_prior_max_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(s, rng.choice(["k1", "k2", None]), rng.randint(0, 1000)) for s in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    got = {r.seq: r.prior_max for r in prior_max(df, "v", "seq", keys=["k"], block=17).collect()}
    for s, k, _ in rows:
        earlier = [v for s2, k2, v in rows if s2 < s and k2 == k]
        assert got[s] == (max(earlier) if earlier else None)
    glob = {r.seq: r.prior_max for r in prior_max(df, "v", "seq", block=50).collect()}
    assert glob[0] is None and glob[299] == max(v for s, _, v in rows if s < 299)


def test_rank_by_matches_sorted_order(spark):
    seqs = random.Random(5).sample(range(10_000), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.rank for r in rank_by(df, "seq", block=333).collect()}
    assert got == {s: i + 1 for i, s in enumerate(sorted(seqs))}


def test_hash_buckets_follow_md5_rule(spark):
    keys = ["mid_1", "MID_1", "mid_2", "abc", None, "设备"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.b for r in df.select(A.hash_bucket(F.col("k")).alias("b")).collect()]
    for k, b in zip(keys, got):
        if k is None:
            assert b == "none"
        elif k.lower() == "mid_1":
            assert b == "9001"
        else:
            assert b == f"{int(hashlib.md5(k.encode()).hexdigest()[-3:], 16) % 128:04d}"


def _line(seq, line_id, amount, ts):
    return change(seq, "order_detail", "c" if seq == 0 else "u", after={"id": line_id, "sku_id": 7,
                                                                         "split_total_amount": amount}, ts=ts)


def test_retractions_net_to_latest_version(spark):
    values = [_line(0, 1, "10.00", 1000), _line(1, 1, "12.50", 2000), _line(2, 1, "12.50", 9000),
              _line(3, 2, None, 1000), _line(4, 2, "3.00", 1500)]
    out = TR.retractions(parse_changes(topic(spark, values))).groupBy("id").agg(F.sum("amount").alias("s"))
    got = {r.id: float(r.s) for r in out.collect()}
    assert got == {"1": 12.5, "2": 3.0}


@pytest.mark.parametrize("ts", [
    [1000, 3000, 6000, 6500, 12000, 11000, 30000],
    [9000, 1000, 15000, 14000, 14000, 20001, 3000, 19000, 19001],
    random.Random(5).choices(range(60_000), k=300),
], ids=["in order", "going back", "many"])
def test_holds_match_brute_force(spark, ts):
    values = [_line(i, 1, f"{i}.00", t) for i, t in enumerate(ts)]
    got = sorted((r.hold_start_ms, r.seq) for r in TR.latest_after_delay(parse_changes(topic(spark, values)))
                 .collect())
    held, expected = [False] * len(ts), []
    for i in range(len(ts)):
        if held[i]:
            continue
        members = [j for j in range(i, len(ts)) if not held[j] and ts[j] <= ts[i] + 5000]
        for j in members:
            held[j] = True
        expected.append((ts[i], max(members, key=lambda j: (ts[j], j))))
    assert got == sorted(expected)


def test_keyword_windows_ignore_case_and_width(spark):
    base = 1772409600000
    page = {"page_id": "good_list", "last_page_id": "search", "item_type": "keyword"}
    values = [log_event("m", base + 100, page={**page, "item": "Red Tea"}),
              log_event("m", base + 200, page={**page, "item": "ｒｅｄ  TEA tea"}),
              log_event("m", base + 3100, page={**page, "item": "???"})]
    pages = L.page_rows(flat_log(topic(spark, values)), repair=False)
    got = {(r.stt, r.keyword): r.keyword_count for r in M.keyword_window(M.keyword_tokens_rows(pages)).collect()}
    assert got == {("2026-03-02 00:00:00", "red"): 2, ("2026-03-02 00:00:00", "tea"): 3}


def test_read_dim_by_keys_and_limit(spark):
    rows = [("dim_sku_info", str(i), {"id": str(i)}) for i in range(10)] + [("dim_other", "1", {"id": "1"})]
    tables = spark.createDataFrame(rows, "sink_table string, row_key string, cells map<string,string>")
    keys = spark.createDataFrame([("3",), ("3",), ("42",)], "sku_id string")
    assert [r.row_key for r in D.read_dim(tables, "dim_sku_info", keys=keys).collect()] == ["3"]
    assert [r.row_key for r in D.read_dim(tables, "dim_sku_info", limit=2).collect()] == ["0", "1"]
    assert D.dim_row_count(tables, "dim_sku_info") == 10


def test_no_message_stops_the_log_job(spark):
    """Made-up broken messages: trailing text, times that are no numbers or no dates."""
    good = '{"common":{"mid":"a"},"ts":1772409600000}'
    bad = [good + " trailing", good + "]", good + "," + good] + [
        '{"common":{"mid":"a"},"ts":%s}' % ts for ts in ('"NaN"', '"Infinity"', "1e17", "1e30", "null")]
    messages = topic(spark, [good, *bad])
    assert [r.ts for r in flat_log(messages).collect()] == [1772409600000]
    assert sorted(r.value for r in dirty_messages(messages).collect()) == sorted(bad)
    times = {r.seq: r.et for r in L.event_time_rows(messages).collect()}
    assert len(times) == 6 and sum(t is not None for t in times.values()) == 1
    assert not any(r.is_object for r in parse_changes(topic(spark, ['{"op":"c"} x', '{"op":"c"}]'])).collect())


def test_outputs_take_empty_results(spark):
    none = spark.createDataFrame([], "topic_name string, id long")
    assert outputs.routed_and_read(spark, "none", none, "topic_name", None, "first").collect() == []
    assert outputs.dead_letters_and_read(spark, "none", none).collect() == []
