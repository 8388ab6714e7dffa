"""Database change envelopes (change data capture).

An envelope holds ``before`` and ``after`` row images, ``source`` (database,
table, log position), ``op`` (``r`` snapshot read, ``c`` insert, ``u`` update,
``d`` delete) and ``ts_ms``.  Images are parsed as ``map<string,string>``:
JSON numbers keep their text as written, so ids, decimals and epoch times
survive exactly and are typed on the first projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.text import is_one_object

_S = T.StringType()
IMAGE = T.MapType(_S, _S)

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE),
    T.StructField("after", IMAGE),
    T.StructField("source", T.StructType([
        T.StructField("db", _S), T.StructField("table", _S), T.StructField("snapshot", _S),
        T.StructField("file", _S), T.StructField("pos", T.LongType()), T.StructField("row", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
    T.StructField("op", _S),
    T.StructField("ts_ms", T.LongType()),
])

ROW_OPS = ("r", "c", "u", "d")


def parse_changes(raw: DataFrame) -> DataFrame:
    """Flatten raw change messages into ``seq, arrival, db, source_table, op,
    before, after, ts_ms, value, is_object``.

    ``is_object`` is false for null values and text that is not a JSON object;
    such rows have null envelope fields.  ``explode`` keeps the optimiser from
    pushing later filters below it, where each would parse the text once more.
    """
    whole = is_one_object(F.col("value"))
    e = F.when(whole, F.from_json(F.col("value"), ENVELOPE_SCHEMA))
    return raw.select(
        "seq",
        "arrival",
        "value",
        whole.alias("is_object"),
        F.explode(F.array(e)).alias("e"),
    ).select(
        "seq", "arrival", "value", "is_object",
        F.col("e.source.db").alias("db"),
        F.col("e.source.table").alias("source_table"),
        F.col("e.op").alias("op"),
        F.col("e.before").alias("before"),
        F.col("e.after").alias("after"),
        F.col("e.ts_ms").alias("ts_ms"),
    )


def nonempty(image: Column) -> Column:
    return F.coalesce(F.size(image) > 0, F.lit(False))


def image() -> Column:
    """The row image a change is about: ``before`` for deletes, else ``after``."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def row_changes(cdc: DataFrame, db: str = "shop", ops: Iterable[str] = ROW_OPS) -> DataFrame:
    """Changes of one database with a known op and a non-empty image.

    Snapshot tooling ops (``bootstrap-*``), other databases and unknown ops are
    dropped silently; the dirty ones are reported by ``dirty_changes``.
    """
    ops = list(ops)
    return cdc.where((F.col("db") == db) & F.col("op").isin(ops) & nonempty(image()))


def table_changes(cdc: DataFrame, table: str, db: str = "shop", ops: Iterable[str] = ROW_OPS) -> DataFrame:
    """Row changes of one source table."""
    return row_changes(cdc, db, ops).where(F.col("source_table") == table)


def field(name: str, side: str = "after") -> Column:
    return F.col(side)[name]


def status_transition(cdc: DataFrame, table: str, column: str, to: str | None = None, db: str = "shop") -> DataFrame:
    """Updates of ``table`` that really change ``column``: the old value is not
    null, the new one differs (and equals ``to`` when given)."""
    old, new = F.col("before")[column], F.col("after")[column]
    cond = (F.col("op") == "u") & old.isNotNull() & new.isNotNull() & (old != new)
    if to is not None:
        cond = cond & (new == to)
    return table_changes(cdc, table, db, ops=("u",)).where(cond)


def latest_rows(changes: DataFrame, key: str | Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Current version of each key of one table's changes.

    Per key (one image field, or several) the last change by ``seq`` wins: the
    after image of ``r``/``c``/``u`` or a delete (keyed by its before image),
    which removes the key.  One hash aggregate with a partial step, so a hot
    key never lands whole in one task.  ``columns`` are image fields lifted as
    text; the winner's ``seq``, ``ts_ms`` and ``arrival`` come along.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in columns if c not in keys]
    img = image()
    key_cols = [img[k].alias(k) for k in keys]
    payload = [F.col("op")] + [F.col("after")[c].alias(c) for c in columns]
    payload += [F.col("seq"), F.col("ts_ms"), F.col("arrival")]
    has_key = None
    for k in keys:
        c = img[k].isNotNull()
        has_key = c if has_key is None else has_key & c
    last = (
        changes.where(has_key)
        .select(*key_cols, F.struct(*payload).alias("v"), F.col("seq").alias("_ord"))
        .groupBy(*keys)
        .agg(F.max_by("v", "_ord").alias("v"))
        .where(F.col("v.op") != "d")
    )
    return last.select(
        *keys,
        *[F.col(f"v.{c}").alias(c) for c in columns],
        F.col("v.seq").alias("seq"),
        F.col("v.ts_ms").alias("ts_ms"),
        F.col("v.arrival").alias("arrival"),
    )
