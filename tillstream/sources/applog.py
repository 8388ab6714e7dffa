"""The app behaviour log: declared schema, parsing and the dirty split.

A log row is a message that parses as a JSON object holding an object
``common`` and a numeric ``ts``; everything else is dirty and kept verbatim for
the dead-letter output.  ``ts`` may be in seconds or milliseconds; ``ts_ms``
is always milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.text import is_one_object
from tillstream.functions.times import event_ms

COMMON_FIELDS = ("ar", "ba", "ch", "is_new", "md", "mid", "os", "sid", "uid", "vc")

_S = T.StringType()

LOG_SCHEMA = T.StructType([
    T.StructField("common", T.StructType([T.StructField(f, _S) for f in COMMON_FIELDS])),
    T.StructField("page", T.StructType([
        T.StructField("page_id", _S), T.StructField("last_page_id", _S), T.StructField("item", _S),
        T.StructField("item_type", _S), T.StructField("during_time", T.LongType()),
        T.StructField("from_pos_id", T.IntegerType()), T.StructField("from_pos_seq", T.IntegerType()),
        T.StructField("refer_id", _S),
    ])),
    T.StructField("start", T.StructType([
        T.StructField("entry", _S), T.StructField("loading_time", _S), T.StructField("open_ad_id", _S),
        T.StructField("open_ad_ms", _S), T.StructField("open_ad_skip_ms", _S),
    ])),
    T.StructField("err", T.StructType([T.StructField("error_code", _S), T.StructField("msg", _S)])),
    T.StructField("displays", T.ArrayType(T.StructType([
        T.StructField("item", _S), T.StructField("item_type", _S),
        T.StructField("pos_id", T.IntegerType()), T.StructField("pos_seq", T.IntegerType()),
    ]))),
    T.StructField("actions", T.ArrayType(T.StructType([
        T.StructField("action_id", _S), T.StructField("item", _S), T.StructField("item_type", _S),
        T.StructField("ts", _S),
    ]))),
    T.StructField("ts", T.DoubleType()),
])


def parse_log(raw: DataFrame) -> DataFrame:
    """Add the parsed event ``j`` and the ``is_log_row`` flag to raw messages.

    A log row is one whole JSON object with ``common`` and a number ``ts`` that is a possible time.
    """
    j = F.from_json(F.col("value"), LOG_SCHEMA)
    return raw.withColumn("j", j).withColumn(
        "is_log_row", is_one_object(F.col("value")) & F.col("j.common").isNotNull() & event_ms(F.col("j.ts")).isNotNull()
    )


def flat_log(raw: DataFrame, copies: bool = True) -> DataFrame:
    """Log rows, each message once, with every field lifted to a column.

    The message is parsed once: what is no log row is left out by ``explode``,
    which the optimiser does not push into the scan, where it would parse the
    text once more per field.  Copies are dropped on the parsed columns,
    unless ``copies`` says that there are none.  Later projections prune both
    these columns and the JSON fields parsed, so each job pays only for what
    it reads.
    """
    parsed = parse_log(raw).select("seq", "arrival", "msg_key", F.explode(F.when(F.col("is_log_row"), F.array("j"))).alias("j"))
    cols = [F.col("seq"), F.col("arrival"), F.col("msg_key")]
    cols += [F.col(f"j.common.{f}").alias(f) for f in COMMON_FIELDS]
    cols += [
        F.col("j.page.page_id").alias("page_id"),
        F.col("j.page.last_page_id").alias("last_page_id"),
        F.col("j.page.item").alias("item"),
        F.col("j.page.item_type").alias("item_type"),
        F.col("j.page.during_time").alias("during_time"),
        F.col("j.start").alias("start"),
        F.col("j.err").alias("err"),
        F.col("j.displays").alias("displays"),
        F.col("j.actions").alias("actions"),
        F.col("j.page").isNotNull().alias("has_page"),
        F.col("j.start").isNotNull().alias("has_start"),
        F.col("j.err").isNotNull().alias("has_err"),
        F.col("j.ts").alias("ts_raw"),
        event_ms(F.col("j.ts")).alias("ts"),
    ]
    rows = parsed.select(*cols)
    return rows.dropDuplicates(["seq"]) if copies else rows


def dirty_messages(raw: DataFrame) -> DataFrame:
    """Messages that are not log rows, verbatim: null, not JSON, not an object,
    no object ``common`` or no ``ts`` that is a possible time."""
    return parse_log(raw).where(~F.col("is_log_row")).select("seq", "value")


def split_dirty(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, dirty)``: flattened log rows and the verbatim dead letters."""
    return flat_log(raw), dirty_messages(raw)
