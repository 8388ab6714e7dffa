"""Streaming log split: each micro-batch of raw app events is parsed once and
written to the page, start, error, display and action outputs and the dead
letters, with the new-visitor flag repaired from per-device state kept
across batches (arrival order).  Every output is written under the batch
id, so a replayed batch rewrites its own rows: nothing is lost or repeated
after a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date
from tillstream.operators import logs as L
from tillstream.sources.applog import dirty_messages, flat_log
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.traffic import _key_state, device_first_dates

OUTPUTS = {"start": L.start_rows, "error": L.error_rows, "display": L.display_rows, "action": L.action_rows}


def log_split_batch(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
    batch = tables.first_arrivals(batch, batch_id)
    logs = flat_log(batch).persist()
    tables.write("dirty", dirty_messages(batch).dropDuplicates(["seq"]), batch_id)
    for name, split in OUTPUTS.items():
        tables.write(name, split(logs), batch_id)
    state = _key_state(tables, "devices", batch_id, "mid").withColumnRenamed("mid", "_smid")
    firsts = device_first_dates(logs.select("seq", "mid", "is_new", "ts"), state).persist()
    pages = logs.where(F.col("has_page") & ~F.col("has_start")).select(*L.PAGE_COLUMNS)
    pages = pages.join(firsts, pages["mid"].eqNullSafe(firsts["_kmid"]), "left")
    repaired = F.when((F.col("is_new") == "1") & (utc_date("ts") != F.col("first_date")), F.lit("0")).otherwise(
        F.col("is_new"))
    tables.write("pages", pages.withColumn("is_new", repaired).select(*L.PAGE_COLUMNS), batch_id)
    tables.write("devices", firsts.select(F.col("_kmid").alias("mid"), "first_date",
                                          F.lit(None).cast("date").alias("last_date")), batch_id)
    firsts.unpersist()
    logs.unpersist()


def log_split_output(tables: BatchTables, name: str = "pages") -> DataFrame:
    """One output of the stream (``pages``, ``start``, ``error``, ``display``, ``action`` or ``dirty``)."""
    return tables.all(name).drop("batch_id")
