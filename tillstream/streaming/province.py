"""Streaming province order window over order-detail upserts with retractions.

Each micro-batch first upserts the order-detail facts (``streaming.orders``).
Every line the batch changed then yields a retraction of its previous
version (negated, at the previous version's time) and its new version.  The
signed rows are summed into 10-second windows per province under a
zero-delay watermark that, as in Spark's own streaming aggregation, moves
between micro-batches: a signed row whose window ends at or before the
greatest line time of earlier batches is late, dropped and counted (this is
where a retraction carrying an old time is lost).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import window_columns, window_start_ms
from tillstream.streaming.batches import BatchTables
from tillstream.streaming.orders import order_detail_batch

SIZE_MS = 10_000


def province_batch(batch: DataFrame, batch_id: int, tables: BatchTables, size_ms: int = SIZE_MS) -> None:
    order_detail_batch(batch, batch_id, tables)
    line = F.struct("batch_id", "deleted", "province_id", F.coalesce("split_total_amount", F.lit(0)).alias("amount"), "ts_ms")
    facts = tables.all("facts").where(F.col("batch_id") <= batch_id).select("id", line.alias("line"))
    is_new = F.col("line.batch_id") == batch_id
    changed = facts.groupBy("id").agg(F.max(F.when(~is_new, F.col("line"))).alias("old"), F.max(F.when(is_new, F.col("line"))).alias("new")).where("new is not null")
    versions = changed.select("id", F.explode(F.map_from_arrays(F.array(F.lit(-1), F.lit(1)), F.array("old", "new"))).alias("sign", "line"))
    signed = versions.where(~F.col("line.deleted")).select("id", "line.province_id", (F.col("sign") * F.col("line.amount")).alias("amount"), "line.ts_ms", "sign")
    clock = tables.before("clock", batch_id, "max_et bigint").agg(F.max("max_et")).first()[0]
    late = (window_start_ms("ts_ms", size_ms) + size_ms <= F.lit(clock)) if clock is not None else F.lit(False)
    flagged = signed.withColumn("late", F.coalesce(late, F.lit(False))).persist()
    out = flagged.where(~F.col("late")).groupBy(window_start_ms("ts_ms", size_ms).alias("w"), "province_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("order_amount"), F.sum("sign").alias("line_count"))
    tables.write("windows", out, batch_id)
    batch_max = flagged.agg(F.max("ts_ms")).first()[0]
    new_clock = max([v for v in (clock, batch_max) if v is not None], default=None)
    tables.write("clock", tables.spark.range(1).select(F.lit(new_clock).cast("bigint").alias("max_et")), batch_id)
    tables.write("late", flagged.agg(F.count_if("late").alias("late_rows"), F.count(F.lit(1)).alias("rows")),
                 batch_id)
    flagged.unpersist()


def province_result(tables: BatchTables, size_ms: int = SIZE_MS) -> DataFrame:
    total = tables.all("windows").groupBy("w", "province_id").agg(
        F.sum("order_amount").cast("decimal(38,2)").alias("order_amount"),
        F.sum("line_count").cast("bigint").alias("line_count"))
    return total.select(*window_columns("w", size_ms), "province_id", "order_amount", "line_count")
