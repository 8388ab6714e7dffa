"""Users between the app and the shop: what led to an order, and who comes back after signing up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import as_timestamp, utc_date

#: Touches and orders of a user meet in blocks of time, so that no user's whole history is sorted in one task.
BLOCK_MS = 600_000


def with_session_keyword(pages: DataFrame) -> DataFrame:
    """Page rows with the last keyword searched so far in their session, by (ts, seq)."""
    searched = (F.col("last_page_id") == "search") & (F.col("item_type") == "keyword") & (F.col("item") != "")
    sofar = Window.partitionBy("uid", "sid").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    in_session = pages.where(F.col("sid").isNotNull()).withColumn("keyword", F.last(F.when(searched, F.col("item")), ignorenulls=True).over(sofar))
    return in_session.unionByName(pages.where(F.col("sid").isNull()).withColumn("keyword", F.lit(None).cast("string")))


def last_touches(pages: DataFrame, orders: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """``orders`` (order_id, user_id, created_ms) with ``touch``: the user's last page row up to then, or null.

    An as-of join: inside a block of time the last touch is carried over the user's rows; across blocks it is
    carried over one row per block.  Every order stays, however old its last touch.
    """
    touch = F.struct("ts", "seq", "ch", "sid", "keyword")
    touches = with_session_keyword(pages.where(F.col("uid").isNotNull())).select(F.col("uid").alias("user_id"), F.col("ts").alias("at"), F.lit(False).alias("is_order"), touch.alias("touch"))
    asked = orders.where(F.col("user_id").isNotNull()).select("user_id", F.col("created_ms").alias("at"), F.lit(True).alias("is_order"), "order_id")
    events = touches.unionByName(asked, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / block_ms))
    # Touches at the moment of the order count, so they come first.
    sofar = Window.partitionBy("user_id", "block").orderBy("at", "is_order", "touch.seq").rowsBetween(Window.unboundedPreceding, 0)
    inside = events.withColumn("inside", F.last("touch", ignorenulls=True).over(sofar)).where("is_order")
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("user_id", "block").agg(F.max("touch").alias("last"))
    blocks = blocks.select("user_id", "block", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = inside.join(blocks, ["user_id", "block"]).select("order_id", F.coalesce("inside", "before").alias("touch"))
    return orders.join(found, "order_id", "left")


def order_attribution(pages: DataFrame, orders: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per order with the channel, session and search its buyer last came through, and its amount."""
    amounts = detail.groupBy("order_id").agg(F.sum("split_total_amount").cast("decimal(38,2)").alias("amount"))
    found = last_touches(pages, orders).join(amounts, "order_id", "left")
    return found.select(
        "order_id", "user_id", as_timestamp("created_ms").alias("created_at"), F.col("touch.seq").alias("touch_seq"), as_timestamp("touch.ts").alias("touch_time"),
        "touch.ch", "touch.sid", "touch.keyword", F.coalesce("amount", F.lit(0).cast("decimal(38,2)")).alias("order_amount"))


def retention(pages: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """For each sign-up date and number of days after it: users of that date, and those active on the day.

    ``sign_ups`` has user_id and create_time; a user's first one counts.  Active days are made distinct per user
    before the join, so users with very many pages weigh no more than others.
    """
    users = sign_ups.where(F.col("user_id").isNotNull() & F.col("create_time").isNotNull()).groupBy("user_id").agg(F.to_date(F.min("create_time")).alias("register_date"))
    days = pages.select(F.col("uid").alias("user_id"), utc_date("ts").alias("day")).distinct()
    number = F.date_diff("day", "register_date")
    active = days.join(users, "user_id").where(number >= 0).groupBy("register_date", number.alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = users.groupBy("register_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohorts, "register_date").select(
        "register_date", "day_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
