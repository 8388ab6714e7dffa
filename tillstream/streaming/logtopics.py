"""The streaming log job: every app event goes to the topics of what it holds, as it arrives.

Each micro-batch is parsed once.  The new-visitor flag is repaired from the first date of each device, kept
across micro-batches in arrival order.  All messages of a micro-batch enter their topics as one batch that
bears its number, so a micro-batch that is run again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.times import utc_date
from tillstream.sources.applog import dirty_messages, flat_log
from tillstream.sources.topic_store import Topic
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.traffic import _key_state, device_first_dates

OUTPUTS = ("dirty", "err", "start", "page", "display", "action")
MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("position", T.IntegerType()), T.StructField("mid", T.StringType()),
    T.StructField("is_new", T.StringType()), T.StructField("page_id", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("value", T.StringType())])


def _messages(rows: DataFrame, **columns: Column) -> DataFrame:
    """Rows in the form of all topics; what is not given is null."""
    return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE])


def split_events(logs: DataFrame, dirty: DataFrame) -> dict[str, DataFrame]:
    """The messages of each topic: one for an error, a start or a page, one for each product shown and each action on a page."""
    common = {c: F.col(c) for c in ("seq", "mid", "is_new", "page_id")}
    on_page = logs.where(~F.col("has_start"))
    ts, first = F.col("ts"), F.lit(0)
    shown = on_page.select(*common, "ts", F.posexplode("displays").alias("position", "element"))
    done = on_page.select(*common, F.posexplode("actions").alias("position", "element"))
    element = {"position": F.col("position"), "item": F.col("element.item")}
    return {
        "dirty": _messages(dirty, seq=F.col("seq"), position=first, value=F.col("value")),
        "err": _messages(logs.where("has_err"), **common, position=first, ts=ts),
        "start": _messages(logs.where("has_start"), **common, position=first, ts=ts),
        "page": _messages(on_page.where("has_page"), **common, position=first, item=F.col("item"), ts=ts),
        "display": _messages(shown, **common, **element, ts=ts),
        "action": _messages(done, **common, **element),
    }


def log_topic(tables: BatchTables, output: str) -> Topic:
    return Topic(tables.spark, tables.path(f"topics/{output}"))


def log_topics_batch(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
    """One micro-batch of raw app-log messages."""
    batch = tables.first_arrivals(batch, batch_id)
    logs = flat_log(batch).persist()
    state = _key_state(tables, "devices", batch_id, "mid").withColumnRenamed("mid", "_smid")
    firsts = device_first_dates(logs.select("seq", "mid", "is_new", "ts"), state).persist()
    again = (F.col("is_new") == "1") & (utc_date("ts") != F.col("first_date"))
    repaired = logs.join(firsts, logs["mid"].eqNullSafe(firsts["_kmid"]), "left").withColumn("is_new", F.when(again, "0").otherwise(F.col("is_new")))
    for output, messages in split_events(repaired, dirty_messages(batch).dropDuplicates(["seq"])).items():
        log_topic(tables, output).publish(messages, f"{batch_id:010d}", "mid")
    tables.write("devices", firsts.select(F.col("_kmid").alias("mid"), "first_date", F.lit(None).cast("date").alias("last_date")), batch_id)
    firsts.unpersist()
    logs.unpersist()


def log_topics_result(tables: BatchTables) -> DataFrame:
    """Every message of all topics, with the topic's name as ``output``."""
    found = None
    for output in OUTPUTS:
        rows = log_topic(tables, output).read(MESSAGE).select(F.lit(output).alias("output"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found
