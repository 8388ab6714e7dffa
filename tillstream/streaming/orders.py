"""Streaming order-detail upserts.

The join sides are kept as one keyed table: under the id of an order line the
last versions of the line, its activity and its coupon, and under the id of an
order that of the order (deletes included).  Every micro-batch adds, under its
batch id, what it changes there.  The lines a batch touches (by their own
change, their order's, their activity's or coupon's) are joined to their order
again and upserted into the result, with a tombstone where a line no longer
exists.  Replaying a batch rewrites its own partitions, so the final table is
the same after any stop and restart, and whatever the arrival order of the
sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import ORDER_DETAIL_FIELDS, ORDER_FACT_COLUMNS, order_fact
from tillstream.sources.cdc import image, parse_changes, row_changes
from tillstream.streaming.batches import BatchTables

SIDE_KEYS = {"order_detail": "id", "order_info": "id", "order_detail_activity": "order_detail_id",
             "order_detail_coupon": "order_detail_id"}
SIDE_FIELDS = {"order_detail": ORDER_DETAIL_FIELDS, "order_info": ("user_id", "province_id"),
               "order_detail_activity": ("activity_id", "activity_rule_id"), "order_detail_coupon": ("coupon_id",)}
SIDES_SCHEMA = "is_order boolean, key string, " + ", ".join(
    f"{table} struct<seq:bigint,gone:boolean,ts_ms:bigint,{','.join(f'{c}:string' for c in fields)}>" for table, fields in SIDE_FIELDS.items())


def _side_key() -> F.Column:
    img = image()
    out = F.lit(None).cast("string")
    for table, key in SIDE_KEYS.items():
        out = F.when(F.col("source_table") == table, img[key]).otherwise(out)
    return out


def _versions(changes: DataFrame) -> DataFrame:
    """Each change as a version of its side, under the id of its line or order."""
    def version(table: str) -> F.Column:
        fields = [F.col("after")[c].alias(c) for c in SIDE_FIELDS[table]]
        return F.when(F.col("source_table") == table, F.struct("seq", (F.col("op") == "d").alias("gone"), "ts_ms", *fields)).alias(table)

    rows = changes.where(F.col("source_table").isin(*SIDE_KEYS))
    return rows.select((F.col("source_table") == "order_info").alias("is_order"), _side_key().alias("key"), *map(version, SIDE_KEYS)).where(F.col("key").isNotNull())


def _last_versions(versions: DataFrame) -> DataFrame:
    """The last version of each side by ``seq``, which comes first in it; copies of a change make no difference."""
    return versions.groupBy("is_order", "key").agg(*[F.max(c).alias(c) for c in versions.columns if c not in ("is_order", "key")])


def order_detail_batch(batch: DataFrame, batch_id: int, tables: BatchTables) -> None:
    tables.write("sides", _last_versions(_versions(row_changes(parse_changes(batch)))), batch_id)
    state = tables.state("sides", batch_id, SIDES_SCHEMA, _last_versions, current=True)
    lines = state.where(~F.col("is_order")).select(
        F.col("key").alias("id"), F.col("order_detail.order_id").alias("order_id"), "order_detail", "order_detail_activity", "order_detail_coupon",
        F.col("batch_id").alias("line_batch"))
    heads = state.where("is_order").select(F.col("key").alias("order_id"), "order_info", F.col("batch_id").alias("order_batch"))
    touched = lines.join(heads, "order_id", "left").where((F.col("line_batch") == batch_id) | (F.col("order_batch") == batch_id))

    live = F.coalesce(~F.col("order_detail.gone") & ~F.col("order_info.gone"), F.lit(False))
    values = [F.when(live & ~F.col(table)["gone"], F.col(table)[c]).alias(c) for table, fields in SIDE_FIELDS.items() for c in fields]
    rows = touched.select("id", *values, F.when(live, F.col("order_detail.ts_ms")).alias("ts_ms"), (~live).alias("deleted"))
    tables.write("facts", order_fact(rows, "deleted"), batch_id)


def order_detail_result(tables: BatchTables) -> DataFrame:
    """The upserted table: per line id the row of the last batch that touched it, tombstones dropped."""
    facts = tables.all("facts")
    last = facts.groupBy("id").agg(F.max_by(F.struct(*[c for c in facts.columns if c != "id"]), "batch_id").alias(
        "r"))
    return last.where(~F.col("r.deleted")).select("id", *[F.col(f"r.{c}").alias(c) for c in ORDER_FACT_COLUMNS
                                                          if c != "id"])
