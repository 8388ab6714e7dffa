"""Streaming dimension upkeep, while rows and routing rules both keep arriving.

Every micro-batch adds what its changes mean for the tables: for each key its last delete and last change, for
each cell its last value.  These summaries belong to one version of one rule and merge in any order.  A rule
that arrives or changes is summed up over all changes seen so far, so its table also holds what was captured
before; the summaries of a rule that is gone are no longer read.  So it makes no difference which log is ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.dims import RULE_DIM_FIELDS, current_dim_rules, keep_listed
from tillstream.operators.joins import bounded_broadcast
from tillstream.sources.cdc import ROW_OPS, image, nonempty, parse_changes
from tillstream.streaming.batches import BatchTables

#: Logs whose changes go to the tables, in the order in which they count for a key that is in both.
SOURCES = ("dim_change_log", "change_log")
RULES = "rule_change_log"

ORD = "struct<log:int,seq:bigint>"
HISTORY_SCHEMA = f"source_table string, op string, img map<string,string>, ord {ORD}"
RULE_LOG_SCHEMA = "seq bigint, is_object boolean, source_table string, op string, before map<string,string>, after map<string,string>, ts_ms bigint"
LIVE_SCHEMA = ", ".join(f"{c} string" for c in RULE_DIM_FIELDS) + ", rule string"


def dims_batch(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
    """One micro-batch of messages of any of the three logs, named by ``log``."""
    fresh = {log: parse_changes(tables.first_arrivals(batch.where(F.col("log") == log), batch_id, log)).dropDuplicates(["seq"]) for log in (*SOURCES, RULES)}
    history = None
    for number, log in enumerate(SOURCES):
        rows = fresh[log].where((F.col("db") == "shop") & F.col("op").isin(*ROW_OPS) & nonempty(image())).select(
            "source_table", "op", image().alias("img"), F.struct(F.lit(number).alias("log"), "seq").alias("ord"))
        history = rows if history is None else history.unionByName(rows)
    tables.write("history", history, batch_id)
    columns = [c.split(" ")[0] for c in RULE_LOG_SCHEMA.split(", ")]
    tables.write("rule_log", fresh[RULES].select(*columns), batch_id)

    rules = current_dim_rules(tables.before("rule_log", batch_id + 1, RULE_LOG_SCHEMA)).withColumn("rule", F.sha2(F.to_json(F.struct(*RULE_DIM_FIELDS)), 256))
    tables.write("live", rules, batch_id)
    rules = tables.before("live", batch_id + 1, LIVE_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
    known = tables.before("live", batch_id, LIVE_SCHEMA).where(F.col("batch_id") == batch_id - 1).select("rule")
    new = rules.join(known, "rule", "left_anti")
    seen = tables.before("history", batch_id + 1, HISTORY_SCHEMA)
    rows = _routed(seen.where(F.col("batch_id") == batch_id), rules.join(known, "rule", "left_semi"))
    if not new.isEmpty():
        rows = rows.unionByName(_routed(seen, new))
    rows = rows.persist()
    gone = F.col("op") == "d"
    tables.write("keys", rows.groupBy("rule", "row_key").agg(
        F.max(F.when(gone, F.col("ord"))).alias("last_delete"), F.max(F.when(~gone, F.col("ord"))).alias("last_change")), batch_id)
    cells = rows.where(~gone).select("rule", "row_key", "ord", F.explode("img").alias("field", "value")).where(F.col("value") != "")
    tables.write("cells", cells.groupBy("rule", "row_key", "field").agg(F.max(F.struct("ord", "value")).alias("v")), batch_id)
    rows.unpersist()


def _routed(changes: DataFrame, rules: DataFrame) -> DataFrame:
    joined = changes.join(bounded_broadcast(rules, 10_000), "source_table")
    return joined.select("rule", F.col("img")[F.col("sink_row_key")].alias("row_key"), "op", keep_listed(F.col("img"), F.col("sink_columns")).alias("img"), "ord").where(
        F.col("row_key").isNotNull())


def live_tables(tables: BatchTables) -> DataFrame:
    """The rules, and so the tables, that are live after the last micro-batch, with or without rows."""
    live = tables.all("live")
    last = tables.all("reached" + RULES).agg(F.max("batch_id").alias("batch_id"))
    return live.join(F.broadcast(last), "batch_id").drop("batch_id")


def dims_result(tables: BatchTables) -> DataFrame:
    """``sink_table, row_key, cells`` of all live tables."""
    rules = live_tables(tables).select("rule", "sink_table")
    keys = tables.all("keys").join(rules, "rule").groupBy("sink_table", "row_key").agg(F.max("last_delete").alias("last_delete"), F.max("last_change").alias("last_change"))
    keys = keys.where(F.col("last_change").isNotNull() & (F.col("last_delete").isNull() | (F.col("last_change") > F.col("last_delete"))))
    cells = tables.all("cells").join(rules, "rule").groupBy("sink_table", "row_key", "field").agg(F.max("v").alias("v"))
    current = F.when(F.col("last_delete").isNull() | (F.col("v.ord") > F.col("last_delete")), F.struct("field", "v.value"))
    return keys.join(cells, ["sink_table", "row_key"], "left").groupBy("sink_table", "row_key").agg(F.map_from_entries(F.collect_list(current)).alias("cells"))
