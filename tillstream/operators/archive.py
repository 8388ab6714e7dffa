"""Archives of raw messages: daily folders, hash buckets, JSON-lines replay
files and snapshot envelopes.

Files are written by every task in parallel under one folder per day or
bucket; readers prune folders by the partition column, so a day range reads
only its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillstream.functions.text import is_one_object
from tillstream.functions.times import event_ms, utc_date
from tillstream.operators.state import rank_by
from tillstream.sources.applog import LOG_SCHEMA
from tillstream.sources.topics import once_per_seq

ERROR_BUCKET = "error_bucket"
ARCHIVE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()),
                               T.StructField("day", T.StringType())])
BUCKET_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("msg_key", T.StringType()),
                              T.StructField("value", T.StringType()), T.StructField("bucket", T.StringType())])
# Keys with buckets of their own (matched in lower case); the i-th gets 9000 + i.
HOT_KEYS = ["mid_1"]


def message_day(value: Column) -> Column:
    """``yyyyMMdd`` (UTC) of a message's top-level numeric ``ts`` (seconds below
    10^10, else ms); messages that are not one object, or whose ``ts`` is no possible time, get the error bucket."""
    ms = event_ms(F.from_json(value, T.StructType([T.StructField("ts", T.DoubleType())]))["ts"])
    return F.when(is_one_object(value) & ms.isNotNull(), F.date_format(utc_date(ms), "yyyyMMdd")).otherwise(F.lit(ERROR_BUCKET))


def write_day_partitioned(messages: DataFrame, path: str) -> None:
    """Store each message verbatim (``seq``, ``value``) under ``day=yyyyMMdd``."""
    (messages.select("seq", "value", message_day(F.col("value")).alias("day"))
     .write.mode("overwrite").partitionBy("day").parquet(path))


def read_day_range(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Messages of the daily folders from ``first`` to ``last`` inclusive.

    The day is a declared string partition column, so the range prunes
    folders before any file is opened; the error folder sorts after every
    date and is never in a range.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if first is not None:
        df = df.where(F.col("day") >= first)
    if last is not None:
        df = df.where(F.col("day") <= last)
    return df


def hash_bucket(key: Column, buckets: int = 128, hot_keys=HOT_KEYS) -> Column:
    """Bucket of a key: its own bucket ``9000 + i`` for the i-th hot key,
    ``none`` for null, else the last three hex digits of its MD5 mod
    ``buckets``, as four digits."""
    h = F.conv(F.substring(F.md5(key), -3, 3), 16, 10).cast("int")
    out = F.lpad(F.pmod(h, F.lit(buckets)).cast("string"), 4, "0")
    lowered = F.lower(key)
    for i, hot in reversed(list(enumerate(hot_keys, start=1))):
        out = F.when(lowered == hot.lower(), F.lit(str(9000 + i))).otherwise(out)
    return F.when(key.isNull(), F.lit("none")).otherwise(out)


def write_hash_bucketed(messages: DataFrame, path: str, buckets: int = 128, hot_keys=HOT_KEYS) -> None:
    (messages.select("seq", "msg_key", "value", hash_bucket(F.col("msg_key"), buckets, hot_keys).alias("bucket"))
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUCKET_SCHEMA).parquet(path)


def _one_line(value: Column) -> Column:
    """A message without line breaks: each becomes a record separator (which JSON never holds) and ``n``."""
    return F.replace(F.replace(value, F.lit("\x1e"), F.lit("\x1es")), F.lit("\n"), F.lit("\x1en"))


def _as_sent(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\x1en"), F.lit("\n")), F.lit("\x1es"), F.lit("\x1e"))


def write_jsonl(messages: DataFrame, path: str) -> None:
    """One line per message in ``seq`` order: files hold consecutive ``seq``
    ranges, and part numbers follow the ranges.  Copies of a message fall into
    the same range and are dropped there, so texts are shuffled once."""
    (once_per_seq(messages.where(F.col("value").isNotNull()).repartitionByRange("seq")).sortWithinPartitions("seq")
     .select(_one_line(F.col("value")).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path))


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON-lines folder with their 1-based number across the folder.

    The position of a line is (file, split start, place in the split); split
    line counts are prefixed over one row per split, so numbering needs no
    single-task sort of the lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        _as_sent(F.col("value")).alias("value"), F.col("_metadata.file_name").alias("f"), F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("m"))
    splits = lines.groupBy("f", "b").agg(F.count(F.lit(1)).alias("n"), F.min("m").alias("m0"))
    earlier = Window.orderBy("f", "b").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("f", "b", "m0", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    j = lines.join(F.broadcast(splits), ["f", "b"])  # one row per split of a file
    return j.select((F.col("before") + F.col("m") - F.col("m0") + 1).cast("bigint").alias("line_no"), "value")


def replayed_lines(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write messages as a JSON-lines file, read it back line by line with the
    event schema and pair each line with the message it came from.  A message may be there several times."""
    write_jsonl(messages, path)
    lines = read_jsonl_lines(spark, path)
    ranked = rank_by(once_per_seq(messages.where(F.col("value").isNotNull()).select("seq")), "seq", out_col="line_no")
    out = lines.join(ranked, "line_no").select("line_no", "seq", "value", F.from_json("value", LOG_SCHEMA).alias("j"),
                                               is_one_object(F.col("value")).alias("obj"))
    parsed = F.coalesce(F.col("obj") & F.col("j.common").isNotNull(), F.lit(False))
    return out.select("line_no", "seq", F.when(parsed, F.col("j.common.mid")).alias("mid"), parsed.alias("parsed"), "value")


RAW_IMAGES = T.StructType([
    T.StructField("before", T.StringType()), T.StructField("after", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("db", T.StringType()), T.StructField("table", T.StringType())])),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
])
IMAGE_MAP = T.MapType(T.StringType(), T.StringType())


def snapshot_envelopes(raw: DataFrame, db: str = "shop") -> DataFrame:
    """Current content of every table of ``db`` as snapshot (``op='r'``) change messages.

    Per (table, id) the last change by ``seq`` wins and a delete removes the
    row.  The row image is carried as its original JSON text, so numbers,
    decimal text and epoch times are republished exactly as captured.
    """
    e = F.from_json("value", RAW_IMAGES)
    rows = raw.select("seq", e.alias("e")).select(
        "seq", F.col("e.source.db").alias("db"), F.col("e.source.table").alias("source_table"),
        F.col("e.op").alias("op"), F.col("e.before").alias("before"), F.col("e.after").alias("after"),
        F.col("e.ts_ms").alias("ts_ms"))
    img = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    img_map = F.from_json(img, IMAGE_MAP)
    rows = rows.where((F.col("db") == db) & F.col("op").isin("r", "c", "u", "d")).select(
        "seq", "source_table", "op", "after", "ts_ms", img_map["id"].alias("row_id"),
        F.coalesce(F.size(img_map) > 0, F.lit(False)).alias("nonempty")).where(
        F.col("nonempty") & F.col("row_id").isNotNull() & F.col("source_table").isNotNull())
    last = rows.groupBy("source_table", "row_id").agg(
        F.max_by(F.struct("op", "after", "ts_ms"), "seq").alias("v")).where(F.col("v.op") != "d")
    source = F.to_json(F.struct(F.lit(db).alias("db"), F.col("source_table").alias("table"),
                                F.lit("true").alias("snapshot")))
    value = F.concat(F.lit('{"before":null,"after":'), F.col("v.after"), F.lit(',"source":'), source,
                     F.lit(',"op":"r","ts_ms":'), F.coalesce(F.col("v.ts_ms"), F.lit(0)).cast("string"), F.lit("}"))
    return last.select("source_table", F.col("row_id").try_cast("bigint").alias("row_id"), value.alias("value"))
