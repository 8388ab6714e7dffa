"""Streaming demographics: user changes joined to body measurements captured
within five minutes, as a Structured Streaming stream-stream interval join.

Both sides carry a watermark on their capture time; the time-range join
condition lets Spark drop join state once the watermark passes a row's
window, so state stays bounded however long the stream runs.  The label
columns (age, decade, zodiac sign) are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.profiles import ANONYMOUS, AS_OF, USER_FIELDS, birthday_date, labels
from tillstream.sources.cdc import parse_changes, table_changes

MEASURE_FIELDS = ("height", "unit_height", "weight", "unit_weight")


def profile_join_stream(raw: DataFrame, within: str = "5 minutes", delay: str = "10 minutes",
                        as_of: str = AS_OF) -> DataFrame:
    """Pairs of (user change, measurement) from a stream of raw change messages."""
    cdc = parse_changes(raw)
    users = table_changes(cdc, "user_info", ops=("r", "c", "u")).where(F.col("after")["id"].isNotNull()).select(
        F.col("seq").alias("user_seq"), F.col("after")["id"].alias("uid"),
        *[F.col("after")[f].alias(f) for f in USER_FIELDS], "ts_ms",
        F.timestamp_millis("ts_ms").alias("user_time"))
    msgs = table_changes(cdc, "user_info_sup_msg", ops=("r", "c")).where(F.col("after")["uid"].isNotNull()).select(
        F.col("seq").alias("msg_seq"), F.col("after")["uid"].alias("msg_uid"),
        *[F.col("after")[f].alias(f) for f in MEASURE_FIELDS], F.timestamp_millis("ts_ms").alias("msg_time"))
    users = users.withWatermark("user_time", delay).dropDuplicatesWithinWatermark(["user_seq"])
    msgs = msgs.withWatermark("msg_time", delay).dropDuplicatesWithinWatermark(["msg_seq"])
    cond = ((F.col("uid") == F.col("msg_uid"))
            & (F.col("msg_time") >= F.col("user_time") - F.expr(f"INTERVAL {within}"))
            & (F.col("msg_time") <= F.col("user_time") + F.expr(f"INTERVAL {within}")))
    pairs = users.join(msgs, cond)
    out = pairs.select("user_seq", "msg_seq", "uid", F.col("name").alias("uname"), "user_level", "login_name",
                       "phone_num", "email", F.coalesce("gender", F.lit(ANONYMOUS)).alias("gender"),
                       birthday_date(F.col("birthday")).alias("birthday"), "ts_ms", *MEASURE_FIELDS)
    return out.select("user_seq", "msg_seq", "uid", "uname", "user_level", "login_name", "phone_num", "email",
                      "gender", "birthday", "ts_ms", *labels(out, as_of=as_of), *MEASURE_FIELDS)
