"""First-visit and daily-visitor state with expiry.

Keyed state per device, as the classic log job configures it: the
first-visit date expires a fixed time after it was written (10 seconds by
default, so a device idle past it is seen as new again), and the latest
visit day expires a day after it was written.  Expiry is measured in event
time, so a replay gives the same flags; the state of a device is dropped
once the watermark passes its longest expiry, which bounds the state.

Every page row is returned, however late it arrives: rows pass through their
device's state in arrival order, and those behind the watermark are marked late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import MS_PER_DAY
from tillstream.operators.logs import PAGE_COLUMNS
from tillstream.operators.state import in_order
from tillstream.sources.applog import flat_log
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.traffic import _global_before, _late_flags

OUTPUT_SCHEMA = ("seq long, mid string, ts long, visit_date date, is_new_sent string, is_new string, "
                 "uv boolean, first_visit_expired boolean, late boolean")
STATE_SCHEMA = "first_day long, first_written long, last_day long, last_written long"
STATE_COLUMNS = ["first_day", "first_written", "last_day", "last_written"]

EPOCH = dt.date(1970, 1, 1)
FIRST_VISIT_TTL_MS = 10_000
DAILY_VISITOR_TTL_MS = MS_PER_DAY
JOIN_STATE_TTL_MS = 1_805_000  # cancellation join state: 30 minutes 5 seconds


def _expiring_state(first_ttl_ms: int, daily_ttl_ms: int):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Flag the rows, which come by device and ``seq``; the state of a device begins with what its first row brings."""
        device = object()
        for rows in batches:
            out = []
            for r in rows.itertuples(index=False):
                if r.mid != device:
                    device = r.mid
                    first_day, first_written, last_day, last_written = [None if pd.isna(v) else int(v) for v in r[-4:]]
                day = int(r.ts // MS_PER_DAY)
                expired = first_written is not None and r.ts - first_written > first_ttl_ms
                if first_day is None or expired:
                    first_day = day if r.is_new == "1" else day - 1
                    first_written = r.ts
                if last_written is not None and r.ts - last_written > daily_ttl_ms:
                    last_day = None
                uv = last_day is None or day > last_day
                if uv:
                    last_day, last_written = day, r.ts
                repaired = "0" if (r.is_new == "1" and day != first_day) else r.is_new
                out.append((r.seq, r.mid, r.ts, EPOCH + dt.timedelta(days=day), r.is_new, repaired,
                            uv, bool(expired), r.late, first_day, first_written, last_day, last_written))
            yield pd.DataFrame(out, columns=["seq", "mid", "ts", "visit_date", "is_new_sent", "is_new", "uv",
                                             "first_visit_expired", "late", *STATE_COLUMNS])
    return step


def expiry_batch(batch: DataFrame, batch_id: int, tables: BatchTables, first_ttl_ms: int = FIRST_VISIT_TTL_MS,
                 daily_ttl_ms: int = DAILY_VISITOR_TTL_MS, delay_ms: int = 1_000) -> None:
    """One micro-batch of raw app-log messages: first-visit repair and daily-visitor flag under expiring state."""
    pages = flat_log(tables.first_arrivals(batch, batch_id)).where(F.col("has_page") & ~F.col("has_start")).select(
        *PAGE_COLUMNS).select("seq", "mid", "is_new", "ts")
    prev_max = _global_before(tables, batch_id)
    state = tables.before("devices", batch_id, f"mid string, {STATE_SCHEMA}").groupBy(F.col("mid").alias("_smid")).agg(
        F.max_by(F.struct(*STATE_COLUMNS), "batch_id").alias("s")).select("_smid", "s.*")
    if prev_max is not None:
        state = state.where(F.greatest(F.col("first_written") + first_ttl_ms, F.col("last_written") + daily_ttl_ms)
                            > prev_max - delay_ms)
    rows = _late_flags(pages, prev_max, 1, delay_ms)
    rows = rows.join(state, rows["mid"].eqNullSafe(state["_smid"]), "left").drop("_smid")
    rows = in_order(rows, "mid").select(
        "seq", "mid", "ts", "is_new", "late", *STATE_COLUMNS).mapInPandas(
        _expiring_state(first_ttl_ms, daily_ttl_ms), f"{OUTPUT_SCHEMA}, {STATE_SCHEMA}").persist()
    tables.write("flags", rows.drop(*STATE_COLUMNS), batch_id)
    tables.write("devices", rows.groupBy("mid").agg(F.max_by(F.struct(*STATE_COLUMNS), "seq").alias("s")).select(
        "mid", "s.*"), batch_id)
    batch_max = rows.agg(F.max("ts")).first()[0]
    clock = max([v for v in (prev_max, batch_max) if v is not None], default=None)
    tables.write("clock", tables.spark.createDataFrame([(clock,)], "max_et bigint"), batch_id)
    rows.unpersist()


def expiry_result(tables: BatchTables) -> DataFrame:
    """Every page row with its flags."""
    return tables.all("flags").drop("batch_id")
