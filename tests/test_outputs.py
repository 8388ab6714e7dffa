"""Outputs after repeated loads, empty results and messages with line breaks; all rows are made up."""

from __future__ import annotations

import datetime as dt

from tests.conftest import normalized_rows
from tillstream.operators import archive
from tillstream.plans.outputs import serve_and_read
from tillstream.session import shared_dir
from tillstream.sources import sinks
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.orders import order_detail_batch, order_detail_result

WINDOWS = "window_start string, users long"


def test_serving_table_holds_each_window_once(spark):
    path = f"{shared_dir(spark)}/serving_tables/made_up_windows"
    for rows in ([("10:00", 1)], [("10:00", 2), ("10:10", 1)], []):
        served = serve_and_read(spark, "made_up_windows", spark.createDataFrame(rows, WINDOWS))
        assert sorted(map(tuple, served.collect())) == rows
        assert sorted(map(tuple, sinks.read_serving(spark, path).collect())) == rows


def test_stream_state_takes_a_batch_without_rows(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path / "state"))
    nothing = spark.createDataFrame([], WINDOWS)
    tables.write("windows", nothing, 0)
    assert tables.before("windows", 1, WINDOWS).collect() == []
    tables.write("windows", spark.createDataFrame([("10:00", 1)], WINDOWS), 1)
    assert [tuple(r) for r in BatchTables(spark, tables.root).all("windows").collect()] == [("10:00", 1, 1)]


def test_order_stream_takes_a_first_batch_without_orders(spark, tmp_path):
    tables = BatchTables(spark, str(tmp_path / "orders"))
    batch = spark.createDataFrame([], "seq long, partition int, arrival timestamp, msg_key string, value string")
    order_detail_batch(batch, 0, tables)
    assert order_detail_result(tables).collect() == []


def test_messages_with_line_breaks_replay_unchanged(spark, tmp_path):
    values = ['{"common":\n {"mid": "m1"}}', "broken \x1en\n\x1e", '{"common": {"mid": "m2"}}', ""]
    messages = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    lines = archive.replayed_lines(spark, messages, str(tmp_path / "lines")).orderBy("line_no").collect()
    assert [(r.line_no, r.seq, r.value, r.mid) for r in lines] == [
        (i + 1, i, v, mid) for i, (v, mid) in enumerate(zip(values, ("m1", None, "m2", None)))]


def test_copies_of_a_message_become_one_line(spark, tmp_path):
    messages = spark.createDataFrame([(i % 20, f'{{"common": {{"mid": "m{i % 20}"}}}}') for i in range(60)], "seq long, value string")
    lines = archive.replayed_lines(spark, messages, str(tmp_path / "lines")).orderBy("line_no").collect()
    assert [(r.line_no, r.seq, r.mid) for r in lines] == [(i + 1, i, f"m{i}") for i in range(20)]


def test_a_late_event_rewrites_one_day(spark, tmp_path):
    path, schema = str(tmp_path / "days"), "cur_date date, ch string, users long"
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)

    def load(rows):
        before = set((tmp_path / "days").glob("rows/*/cur_date=*"))
        df = spark.createDataFrame(rows, schema)
        sinks.load_serving_days(df, path, "cur_date")
        assert normalized_rows(sinks.read_serving_days(spark, path, df.schema, "cur_date").collect()) == normalized_rows(df.collect())
        return sorted(p.name.split("=")[1] for p in set((tmp_path / "days").glob("rows/*/cur_date=*")) - before)

    rows = [(first, "web", 1), (first, None, 2), (second, "web", 3)]
    assert load(rows) == ["2026-03-02", "2026-03-03"]
    assert load(rows) == []
    assert load([*rows[:2], (second, "web", 4)]) == ["2026-03-03"]
    assert load([(first, None, 1), (first, "web", 2)]) == ["2026-03-02"]  # the second day is gone
    assert load([]) == []
