"""Trade summaries over the order-line facts.

Every summary aggregates first and looks dimensions up after, so each
dimension join sees one row per (window, key) rather than one per line.
Amount sums are exact decimals; a null amount counts as 0.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillstream.functions.times import utc_date, window_columns, window_start_ms
from tillstream.operators.dims import category_hierarchy, dim_rows
from tillstream.operators.state import in_order
from tillstream.sources.cdc import table_changes
from tillstream.sources.topics import once_per_seq

SUM_MONEY = "decimal(38,2)"


def zsum(c, to: str = SUM_MONEY):
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast(to)


def sku_names(merged: DataFrame) -> DataFrame:
    """The product snowflake flattened once: SKU to SPU, trademark and three category levels."""
    sku = dim_rows(merged, "sku_info", ("sku_name", "spu_id", "tm_id", "category3_id")).withColumnRenamed(
        "id", "sku_id")
    spu = dim_rows(merged, "spu_info", ("spu_name",)).withColumnRenamed("id", "spu_id")
    tm = dim_rows(merged, "base_trademark", ("tm_name",)).withColumnRenamed("id", "tm_id")
    c3 = dim_rows(merged, "base_category3", ("name", "category2_id")).select(
        F.col("id").alias("category3_id"), F.col("name").alias("category3_name"), "category2_id")
    c2 = dim_rows(merged, "base_category2", ("name", "category1_id")).select(
        F.col("id").alias("category2_id"), F.col("name").alias("category2_name"), "category1_id")
    c1 = dim_rows(merged, "base_category1", ("name",)).select(
        F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    return (sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(c3, "category3_id", "left")
            .join(c2, "category2_id", "left").join(c1, "category1_id", "left"))


def sku_order_window(detail: DataFrame, merged: DataFrame, size_ms: int = 10_000,
                     time_col: str = "ts_ms") -> DataFrame:
    """Per window and SKU: original, activity, coupon and order amounts, with names."""
    agg = detail.groupBy(window_start_ms(time_col, size_ms).alias("w"), "sku_id").agg(
        zsum("split_original_amount", "decimal(38,4)").alias("original_amount"),
        zsum("split_activity_amount").alias("activity_reduce_amount"),
        zsum("split_coupon_amount").alias("coupon_reduce_amount"),
        zsum("split_total_amount").alias("order_amount"))
    named = agg.join(sku_names(merged), "sku_id", "left")
    return named.select(
        *window_columns("w", size_ms), F.col("tm_id").alias("trademark_id"), F.col("tm_name").alias(
            "trademark_name"), "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
        "category3_name", "sku_id", "sku_name", "spu_id", "spu_name", "original_amount", "activity_reduce_amount",
        "coupon_reduce_amount", "order_amount")


def sku_arrival_window(detail: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per window of arrival time and SKU: line count and order amount."""
    t = F.unix_millis("arrival")
    agg = detail.groupBy((t - F.pmod(t, F.lit(size_ms))).alias("w"), "sku_id").agg(
        F.count(F.lit(1)).alias("line_count"), zsum("split_total_amount").alias("order_amount"))
    return agg.select(*window_columns("w", size_ms)[:2], "sku_id", "line_count", "order_amount")


def province_names(merged: DataFrame) -> DataFrame:
    return dim_rows(merged, "base_province", ("name",)).select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"))


def province_order_window(detail: DataFrame, merged: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per window and province: order amount and exact distinct orders."""
    agg = detail.groupBy(window_start_ms("ts_ms", size_ms).alias("w"), "province_id").agg(
        F.count_distinct("order_id").alias("order_count"), zsum("split_total_amount").alias("order_amount"))
    named = agg.join(province_names(merged), "province_id", "left")
    return named.select(*window_columns("w", size_ms), "province_id", "province_name", "order_count",
                        "order_amount")


def line_versions(cdc: DataFrame) -> DataFrame:
    """Every captured version of every order line, once per message."""
    rows = table_changes(cdc, "order_detail", ops=("r", "c", "u"))
    return once_per_seq(rows.select(
        "seq", F.col("after")["id"].alias("id"), F.col("after")["sku_id"].alias("sku_id"),
        F.col("after")["split_total_amount"].try_cast("decimal(16,2)").alias("split_total_amount"), "ts_ms"))


def retractions(cdc: DataFrame) -> DataFrame:
    """Signed change stream: each new version of a line first cancels the previous one.

    The window runs per order line id, which a shop recaptures a handful of
    times, never an unbounded number.
    """
    v = line_versions(cdc).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("seq")
    prev = v.select("*", F.lag(F.struct("sku_id", "split_total_amount", "ts_ms")).over(w).alias("p"))
    plus = prev.select("seq", "id", "sku_id", F.lit(1).alias("sign"),
                       F.coalesce(F.col("split_total_amount"), F.lit(0)).cast("decimal(17,2)").alias("amount"),
                       "ts_ms")
    minus = prev.where(F.col("p").isNotNull()).select(
        "seq", "id", F.col("p.sku_id").alias("sku_id"), F.lit(-1).alias("sign"),
        (-F.coalesce(F.col("p.split_total_amount"), F.lit(0))).cast("decimal(17,2)").alias("amount"),
        F.col("p.ts_ms").alias("ts_ms"))
    return minus.unionByName(plus)


HOLD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("hold_start_ms", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("split_total_amount", T.DecimalType(16, 2)),
])


def _hold_versions(delay_ms: int):
    def holds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The holds of all lines; versions come by line and ``seq``.

        A version opens a hold only when it is beyond the end of all earlier ones, so the ends of a line's holds
        rise and the first that is late enough takes the version.
        """
        line, ends, newest = None, [], []
        for versions in batches:
            done = []
            for id, seq, ts, amount in zip(*(versions[c] for c in ("id", "seq", "ts_ms", "split_total_amount"))):
                if id != line:
                    done += newest
                    line, ends, newest = id, [], []
                at = bisect_left(ends, ts)
                if at == len(ends):
                    ends.append(ts + delay_ms)
                    newest.append((id, ts, seq, ts, amount))
                elif ts >= newest[at][3]:
                    newest[at] = (id, newest[at][1], seq, ts, amount)
            yield pd.DataFrame(done, columns=["id", "hold_start_ms", "seq", "ts_ms", "split_total_amount"])
        yield pd.DataFrame(newest, columns=["id", "hold_start_ms", "seq", "ts_ms", "split_total_amount"])
    return holds


def latest_after_delay(cdc: DataFrame, delay_ms: int = 5_000) -> DataFrame:
    """Per order line, hold versions for ``delay_ms`` from the first one and emit
    only the newest; the next version outside opens a new hold.

    Lines are dealt over the cluster by id and pass through Python in order,
    many in one batch, as most have only a handful of versions.
    """
    v = line_versions(cdc).where(F.col("id").isNotNull() & F.col("ts_ms").isNotNull())
    return in_order(v, "id").select(
        "id", "seq", "ts_ms", "split_total_amount").mapInPandas(_hold_versions(delay_ms), HOLD_SCHEMA)


def top_skus_per_day(detail: DataFrame, merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling SKUs of each day by amount, ties by SKU id.

    Two-phase top-k: rank inside each shuffle partition first, keep ``k`` per
    (day, partition), then rank those few rows per day.
    """
    agg = detail.groupBy("date_id", "sku_id").agg(zsum("split_total_amount").alias("order_amount"),
                                                  F.count(F.lit(1)).alias("line_count"))
    order = [F.col("order_amount").desc(), F.col("sku_id").asc()]
    local = agg.withColumn("_part", F.spark_partition_id()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("date_id", "_part").orderBy(*order))).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("date_id").orderBy(*order))).where(
        F.col("rank") <= k)
    names = dim_rows(merged, "sku_info", ("sku_name",)).withColumnRenamed("id", "sku_id")
    return ranked.join(names, "sku_id", "left").select(
        "date_id", F.col("rank").cast("int"), "sku_id", "sku_name", "order_amount", "line_count")


def province_net_sales(detail: DataFrame, refunds: DataFrame, merged: DataFrame) -> DataFrame:
    """Daily ordered, refunded and net amounts by province."""
    ordered = detail.select("date_id", "province_id", F.col("split_total_amount").alias("o"),
                            F.lit(None).cast("decimal(16,2)").alias("r"))
    refunded = refunds.select("date_id", "province_id", F.lit(None).cast("decimal(16,2)").alias("o"),
                              F.col("refund_amount").alias("r"))
    agg = ordered.unionByName(refunded).groupBy("date_id", "province_id").agg(
        zsum("o").alias("order_amount"), zsum("r").alias("refund_amount"))
    named = agg.join(province_names(merged), "province_id", "left")
    return named.select("date_id", "province_id", "province_name", "order_amount", "refund_amount",
                        (F.col("order_amount") - F.col("refund_amount")).cast(SUM_MONEY).alias("net_amount"))


def trade_funnel(carts: DataFrame, detail: DataFrame, pays: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per day, distinct users who added to cart, ordered, paid and asked for a refund."""
    steps = (carts.select(utc_date("ts").alias("date_id"), F.lit(1).alias("step"), "user_id")
             .unionByName(detail.select("date_id", F.lit(2).alias("step"), "user_id"))
             .unionByName(pays.select(F.to_date("callback_time").alias("date_id"), F.lit(3).alias("step"),
                                      "user_id"))
             .unionByName(refunds.select("date_id", F.lit(4).alias("step"), "user_id")))
    distinct = steps.where(F.col("date_id").isNotNull()).dropDuplicates()
    return distinct.groupBy("date_id").agg(
        F.count_if((F.col("step") == 1) & F.col("user_id").isNotNull()).alias("cart_users"),
        F.count_if((F.col("step") == 2) & F.col("user_id").isNotNull()).alias("order_users"),
        F.count_if((F.col("step") == 3) & F.col("user_id").isNotNull()).alias("paying_users"),
        F.count_if((F.col("step") == 4) & F.col("user_id").isNotNull()).alias("refund_users"))


def refund_rate_by_category(detail: DataFrame, refunds: DataFrame, merged: DataFrame) -> DataFrame:
    """Ordered and refunded amounts and refund rate per top-level category."""
    sku = dim_rows(merged, "sku_info", ("category3_id",)).select(
        F.col("id").alias("sku_id"), F.col("category3_id").try_cast("bigint").alias("c3"))
    cats = category_hierarchy(merged).select(F.col("id").alias("c3"), "category1_id", "b1name")
    sku_cat = sku.join(cats, "c3").select("sku_id", F.col("category1_id").cast("string").alias("category1_id"),
                                          F.col("b1name").alias("category1_name"))
    amounts = (detail.select("sku_id", F.col("split_total_amount").alias("o"),
                             F.lit(None).cast("decimal(16,2)").alias("r"))
               .unionByName(refunds.select("sku_id", F.lit(None).cast("decimal(16,2)").alias("o"),
                                           F.col("refund_amount").alias("r"))))
    per_sku = amounts.groupBy("sku_id").agg(zsum("o").alias("o"), zsum("r").alias("r"))
    per_cat = per_sku.join(sku_cat, "sku_id", "left").groupBy("category1_id").agg(
        F.first("category1_name", ignorenulls=True).alias("category1_name"),
        zsum("o").alias("ordered_amount"), zsum("r").alias("refunded_amount"))
    rate = F.when(F.col("ordered_amount") == 0, F.lit(None)).otherwise(
        F.col("refunded_amount").cast("double") / F.col("ordered_amount").cast("double"))
    return per_cat.select("category1_id", "category1_name", "ordered_amount", "refunded_amount",
                          rate.alias("refund_rate"))


def rating_by_sku(comments: DataFrame) -> DataFrame:
    """Review counts per SKU by rating, with the share of good ratings."""
    agg = comments.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("comment_ct"),
        F.count_if(F.col("appraise") == "1201").alias("good_ct"),
        F.count_if(F.col("appraise") == "1202").alias("fair_ct"),
        F.count_if(F.col("appraise") == "1203").alias("poor_ct"),
        F.count_if(F.col("appraise") == "1204").alias("auto_ct"))
    return agg.withColumn("good_share", F.col("good_ct").cast("double") / F.col("comment_ct").cast("double"))
