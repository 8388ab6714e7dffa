"""Streaming fact routing, while business changes and routing rules both keep arriving.

A change belongs to the rule that was live when it was captured, but that rule may arrive later than the change.
So every change is published at once by the rules known so far, and when a rule changes, the changes captured
since are routed again: a message that went to the wrong topic, or with other columns, is taken back or replaced
by one of a higher ``revision``.  Readers of a topic keep the last revision of each change, so it makes no
difference which log is ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators.dims import rule_changes
from tillstream.operators.joins import bounded_broadcast
from tillstream.plans.trade import routable_changes, route_by_rules
from tillstream.sources.cdc import parse_changes
from tillstream.sources.topic_store import RoutedTopics
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.dims import RULE_LOG_SCHEMA

CHANGES, RULES = "change_log", "rule_change_log"
HISTORY_SCHEMA = "seq bigint, source_table string, op string, img map<string,string>, ts_ms bigint"
FACT = ("source_table", "op", "data", "ts_ms")
MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source_table", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())), T.StructField("ts_ms", T.LongType()),
    T.StructField("revision", T.LongType()), T.StructField("taken_back", T.BooleanType())])


def fact_topics(tables: BatchTables) -> RoutedTopics:
    return RoutedTopics(tables.spark, tables.path("topics"), "sink_table")


def route_batch(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
    """One micro-batch of messages of both logs, named by ``log``."""
    fresh = {log: parse_changes(tables.first_arrivals(batch.where(F.col("log") == log), batch_id, log)).dropDuplicates(["seq"]) for log in (CHANGES, RULES)}
    tables.write("history", routable_changes(fresh[CHANGES]), batch_id)
    tables.write("rule_log", fresh[RULES].select(*[c.split(" ")[0] for c in RULE_LOG_SCHEMA.split(", ")]), batch_id)

    seen = tables.before("history", batch_id + 1, HISTORY_SCHEMA)
    rules = tables.before("rule_log", batch_id + 1, RULE_LOG_SCHEMA)
    known = tables.before("rule_log", batch_id, RULE_LOG_SCHEMA)
    messages = route_by_rules(seen.where(F.col("batch_id") == batch_id), rules).withColumn("taken_back", F.lit(False))
    altered = rule_changes(rules.where(F.col("batch_id") == batch_id), "table_process_dwd", ("source_table",))
    altered = altered.groupBy("source_table").agg(F.min("ts_ms").alias("since"))
    if batch_id and not altered.isEmpty():
        earlier = seen.where(F.col("batch_id") < batch_id).join(bounded_broadcast(altered, 10_000), "source_table").where(F.col("ts_ms") >= F.col("since"))
        messages = messages.unionByName(corrections(route_by_rules(earlier, known), route_by_rules(earlier, rules)))
    fact_topics(tables).publish(messages.withColumn("revision", F.lit(batch_id).cast("long")), f"{batch_id:010d}", "seq")


def corrections(published: DataFrame, right: DataFrame) -> DataFrame:
    """What turns the published messages of some changes into the right ones."""
    def sides(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("seq", "sink_table", F.struct(*FACT).alias(name))

    both = sides(published, "old").join(sides(right, "new"), ["seq", "sink_table"], "full")
    # Spark doesn't compare maps, but their text.
    differ = F.col("old").isNull() | F.col("new").isNull() | (F.to_json("old") != F.to_json("new"))
    fact = F.coalesce("new", "old")
    return both.where(differ).select("seq", "sink_table", *[fact[c].alias(c) for c in FACT], F.col("new").isNull().alias("taken_back"))


def routed_facts_result(tables: BatchTables) -> DataFrame:
    """The content of all topics: ``seq, source_table, op, sink_table, data, ts_ms``, the last revision of each change."""
    rows = fact_topics(tables).read(MESSAGE)
    last = rows.groupBy("sink_table", "seq").agg(F.max_by(F.struct(*FACT, "taken_back"), "revision").alias("m")).where("not m.taken_back")
    return last.select("seq", "m.source_table", "m.op", "sink_table", "m.data", "m.ts_ms")
