"""Streaming handlers: replaying a micro-batch leaves the same final table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import normalized_rows
from tests.conftest import data_dir
from tillstream.operators.logs import PAGE_COLUMNS
from tillstream.sources.applog import flat_log
from tillstream.sources.topics import TOPIC_COLUMNS, read_topic
from tillstream.streaming import expiry as E
from tillstream.streaming import orders as O
from tillstream.streaming import traffic as TS
from tillstream.streaming.batches import BatchTables


def _batches(spark, table, parts=3):
    df = read_topic(spark, data_dir("sf0.001"), table).select(*TOPIC_COLUMNS)
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) for i in range(parts)]


def _run(spark, handler, batches, replay_last=False):
    tables = BatchTables(spark, tempfile.mkdtemp(prefix="stream-test-"))
    for i, b in enumerate(batches):
        handler(b, i, tables)
    if replay_last:
        handler(batches[-1], len(batches) - 1, tables)
        handler(batches[1], 1, tables)
    return tables


def test_traffic_replay_is_idempotent(spark):
    batches = _batches(spark, "app_log")
    once = TS.traffic_result(_run(spark, TS.traffic_batch, batches))
    twice = TS.traffic_result(_run(spark, TS.traffic_batch, batches, replay_last=True))
    assert normalized_rows(once.collect()) == normalized_rows(twice.collect())


def test_copies_in_a_later_batch_count_once(spark):
    first, middle, last = _batches(spark, "app_log")
    once = TS.traffic_result(_run(spark, TS.traffic_batch, [first, middle, last]))
    twice = TS.traffic_result(_run(spark, TS.traffic_batch, [first, middle, last.union(first)]))
    assert normalized_rows(once.collect()) == normalized_rows(twice.collect())


def test_expiring_visitor_state_returns_late_rows(spark):
    batches = _batches(spark, "app_log")
    once = E.expiry_result(_run(spark, E.expiry_batch, batches))
    sent = flat_log(read_topic(spark, data_dir("sf0.001"), "app_log")).where("has_page and not has_start").select(*PAGE_COLUMNS)
    assert sorted(r.seq for r in once.collect()) == sorted(r.seq for r in sent.select("seq").distinct().collect())
    assert once.where("late").count() > 0
    twice = E.expiry_result(_run(spark, E.expiry_batch, batches, replay_last=True))
    assert normalized_rows(once.collect()) == normalized_rows(twice.collect())


def test_order_detail_replay_is_idempotent_and_keyed(spark):
    batches = _batches(spark, "change_log")
    once = O.order_detail_result(_run(spark, O.order_detail_batch, batches))
    twice = O.order_detail_result(_run(spark, O.order_detail_batch, batches, replay_last=True))
    rows = once.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert normalized_rows(rows) == normalized_rows(twice.collect())


def test_log_split_stream_keeps_every_row_once(spark):
    from tests.conftest import duckdb_rows
    from tillstream.plans import reference_sql as R
    from tillstream.streaming import logsplit as LS

    batches = _batches(spark, "app_log")
    tables = _run(spark, LS.log_split_batch, batches, replay_last=True)
    pages = LS.log_split_output(tables, "pages").select(*[c for c in LS.L.PAGE_COLUMNS])
    # the stream repairs the flag in arrival (seq) order
    sql = ("WITH " + R.LOG_ROWS.replace("row_number() OVER (PARTITION BY mid ORDER BY ts, seq)",
                                        "row_number() OVER (PARTITION BY mid ORDER BY seq)")
           + "SELECT " + ", ".join(LS.L.PAGE_COLUMNS) + " FROM pages")
    _, want = duckdb_rows(sql, data_dir("sf0.001"))
    assert normalized_rows(pages.collect()) == normalized_rows(want)
    dirty = LS.log_split_output(tables, "dirty").collect()
    assert len({r.seq for r in dirty}) == len(dirty)


def test_dimension_tables_whichever_log_is_ahead(spark):
    from tillstream.plans import trade
    from tillstream.streaming import dims as SD

    folder = data_dir("sf0.001")
    want = normalized_rows(trade.dim_tables_from_changes(spark, folder).collect())
    logs = {name: [b.withColumn("log", F.lit(name)) for b in _batches(spark, name, 2)] for name in (*SD.SOURCES, SD.RULES)}
    dim, biz, rules = logs.values()
    for order in ([rules[0].union(rules[1]), dim[0], dim[1].union(biz[0]), biz[1]], [dim[0].union(dim[1]), biz[0], rules[0], biz[1].union(rules[1])]):
        tables = _run(spark, SD.dims_batch, order, replay_last=False)
        SD.dims_batch(order[-1], len(order) - 1, tables)  # a repeated micro-batch
        assert normalized_rows(SD.dims_result(tables).collect()) == want
        assert {r.sink_table for r in SD.live_tables(tables).collect()} == {r.sink_table for r in trade.current_dim_rules(spark, folder).collect()}


def test_fact_routing_whichever_log_is_ahead(spark):
    from tillstream.plans import trade
    from tillstream.streaming import facts as SF

    folder = data_dir("sf0.001")
    want = normalized_rows(trade.route_fact_changes(spark, folder).collect())
    logs = {name: [b.withColumn("log", F.lit(name)) for b in _batches(spark, name, 2)] for name in (SF.CHANGES, SF.RULES)}
    changes, rules = logs.values()
    copies = changes[0].union(rules[1])
    for order in ([rules[0].union(rules[1]), changes[0], changes[1].union(copies)], [changes[0], rules[0], changes[1], rules[1].union(copies)]):
        tables = _run(spark, SF.route_batch, order)
        SF.route_batch(order[-1], len(order) - 1, tables)  # a repeated micro-batch
        assert normalized_rows(SF.routed_facts_result(tables).collect()) == want
