"""Detail facts from business-database changes.

Fact tables join the *latest* version of each source row (one partial
aggregate per table, ``sources.cdc.latest_rows``), so a recaptured order never
joins twice.  Ids stay text; money is ``decimal(16,2)``; epoch-millisecond
datetimes become timestamps and UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import as_timestamp, utc_date
from tillstream.sources.cdc import latest_rows, nonempty, status_transition, table_changes
from tillstream.sources.topics import once_per_seq

MONEY = "decimal(16,2)"

ORDER_DETAIL_FIELDS = ("order_id", "sku_id", "sku_name", "create_time", "sku_num", "order_price",
                       "split_total_amount", "split_activity_amount", "split_coupon_amount")
ORDER_INFO_FIELDS = ("user_id", "province_id", "create_time", "order_status", "operate_time")

ORDER_FACT_COLUMNS = ("id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
                      "activity_rule_id", "coupon_id", "date_id", "create_time", "sku_num",
                      "split_original_amount", "split_activity_amount", "split_coupon_amount",
                      "split_total_amount", "ts_ms")

# Status codes of the shop database.
ORDER_CANCELLED = "1003"
ORDER_REFUND_DONE = "1006"
PAYMENT_DONE = "1602"
REFUND_LINE_DONE = "0705"
# Rating codes of product reviews: good, fair, poor, automatic.
APPRAISE_GOOD, APPRAISE_FAIR, APPRAISE_POOR, APPRAISE_AUTO = "1201", "1202", "1203", "1204"


def money(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).try_cast(MONEY)


def ms_time(c) -> Column:
    """Epoch-millisecond text to a timestamp."""
    return as_timestamp((F.col(c) if isinstance(c, str) else c).try_cast("bigint"))


def ms_date(c) -> Column:
    return utc_date((F.col(c) if isinstance(c, str) else c).try_cast("bigint"))


def dictionary(merged_dims: DataFrame) -> DataFrame:
    """Current dictionary rows: ``dic_code, dic_name``."""
    return merged_dims.where(F.col("source_table") == "base_dic").select(
        F.col("row_key").alias("dic_code"), F.col("cells")["dic_name"].alias("dic_name"))


def order_lines(cdc: DataFrame) -> DataFrame:
    """Latest version of each order line."""
    return latest_rows(table_changes(cdc, "order_detail"), "id", ORDER_DETAIL_FIELDS)


def orders(cdc: DataFrame) -> DataFrame:
    """Latest version of each order."""
    return latest_rows(table_changes(cdc, "order_info"), "id", ORDER_INFO_FIELDS)


def order_detail(cdc: DataFrame) -> DataFrame:
    """Order lines joined to their order (inner) and their activity and coupon (left)."""
    lines = order_lines(cdc)
    heads = orders(cdc).select(F.col("id").alias("order_id"), "user_id", "province_id")
    acts = latest_rows(table_changes(cdc, "order_detail_activity"), "order_detail_id",
                       ("activity_id", "activity_rule_id")).select(
        F.col("order_detail_id").alias("id"), "activity_id", "activity_rule_id")
    coupons = latest_rows(table_changes(cdc, "order_detail_coupon"), "order_detail_id", ("coupon_id",)).select(
        F.col("order_detail_id").alias("id"), "coupon_id")
    joined = lines.join(heads, "order_id").join(acts, "id", "left").join(coupons, "id", "left")
    return order_fact(joined)


def order_fact(joined: DataFrame, *more: str) -> DataFrame:
    """The order-detail columns, typed, from the texts of an order line and what belongs to it."""
    sku_num = F.col("sku_num").try_cast("int")
    return joined.select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id", "activity_rule_id",
        "coupon_id",
        ms_date("create_time").alias("date_id"),
        ms_time("create_time").alias("create_time"),
        sku_num.alias("sku_num"),
        (sku_num.cast(MONEY) * money("order_price")).alias("split_original_amount"),
        money("split_activity_amount").alias("split_activity_amount"),
        money("split_coupon_amount").alias("split_coupon_amount"),
        money("split_total_amount").alias("split_total_amount"),
        "ts_ms",
        *more,
    )


def cart_additions(cdc: DataFrame) -> DataFrame:
    """Items added to carts: a new line adds its quantity, an update adds its increase."""
    rows = table_changes(cdc, "cart_info", ops=("c", "u")).where(nonempty(F.col("after")))
    new = F.col("after")["sku_num"].try_cast("int")
    old = F.col("before")["sku_num"].try_cast("int")
    added = F.when(F.col("op") == "c", new).otherwise(new - old)
    out = rows.select("seq", F.col("after")["id"].alias("id"), F.col("after")["user_id"].alias("user_id"),
                      F.col("after")["sku_id"].alias("sku_id"), added.alias("sku_num"), F.col("ts_ms").alias("ts"))
    return once_per_seq(out.where(F.col("sku_num") > 0))


def order_cancellations(cdc: DataFrame, detail: DataFrame, status: str = ORDER_CANCELLED,
                        within_ms: int = 1_805_000) -> DataFrame:
    """Order lines of cancelled orders captured within ``within_ms`` of the cancellation."""
    cancels = once_per_seq(status_transition(cdc, "order_info", "order_status", status).select(
        "seq", F.col("after")["id"].alias("order_id"), F.col("after")["operate_time"].alias("operate_time"),
        F.col("ts_ms").alias("cancel_ts")))
    return cancelled_lines(detail.join(cancels, "order_id"), within_ms)


def cancelled_lines(joined: DataFrame, within_ms: int, *more: str) -> DataFrame:
    """Cancellation facts from order lines beside their cancellation, for lines captured within ``within_ms`` of it."""
    return joined.where(F.abs(F.col("ts_ms") - F.col("cancel_ts")) <= within_ms).select(
        "id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id", "activity_rule_id",
        "coupon_id", ms_date("operate_time").alias("date_id"), ms_time("operate_time").alias("cancel_time"),
        "sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount",
        "split_total_amount", F.col("cancel_ts").alias("ts"), *more)


def payments_done(cdc: DataFrame) -> DataFrame:
    """Payment updates whose status really changes to paid."""
    return once_per_seq(status_transition(cdc, "payment_info", "payment_status", PAYMENT_DONE).select(
        "seq", F.col("after")["order_id"].alias("order_id"), F.col("after")["payment_type"].alias("payment_type"),
        F.col("after")["callback_time"].alias("callback_time"), "ts_ms"))


def payment_success(cdc: DataFrame, detail: DataFrame, dic: DataFrame,
                    before_ms: int | None = None, after_ms: int | None = None) -> DataFrame:
    """Paid order lines: each payment joins every line of its order and the
    name of its payment type (an unknown type drops the row).  With bounds,
    only lines captured from ``before_ms`` before to ``after_ms`` after the
    payment match."""
    pays = payments_done(cdc).withColumnRenamed("ts_ms", "pay_ts").drop("seq")
    joined = pays.join(detail.withColumnRenamed("id", "order_detail_id"), "order_id")
    if before_ms is not None:
        joined = joined.where(F.col("ts_ms").between(F.col("pay_ts") - before_ms, F.col("pay_ts") + after_ms))
    joined = joined.join(dic, joined["payment_type"] == dic["dic_code"])
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.col("payment_type").alias("payment_type_code"),
        F.col("dic_name").alias("payment_type_name"), ms_time("callback_time").alias("callback_time"),
        "sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount",
        F.col("split_total_amount").alias("split_payment_amount"), F.col("pay_ts").alias("ts_ms"))


REFUND_FIELDS = ("user_id", "order_id", "sku_id", "refund_type", "refund_num", "refund_amount",
                 "refund_reason_type", "refund_reason_txt", "refund_status", "create_time")


def order_refunds(cdc: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund requests with the order's province and the names of type and reason."""
    refunds = latest_rows(table_changes(cdc, "order_refund_info"), "id", REFUND_FIELDS)
    heads = orders(cdc).select(F.col("id").alias("order_id"), "province_id")
    types = dic.select(F.col("dic_code").alias("refund_type"), F.col("dic_name").alias("refund_type_name"))
    reasons = dic.select(F.col("dic_code").alias("refund_reason_type"),
                         F.col("dic_name").alias("refund_reason_type_name"))
    joined = refunds.join(heads, "order_id").join(types, "refund_type").join(reasons, "refund_reason_type")
    return joined.select(
        "id", "user_id", "order_id", "sku_id", "province_id", ms_date("create_time").alias("date_id"),
        ms_time("create_time").alias("create_time"), F.col("refund_type").alias("refund_type_code"),
        "refund_type_name", F.col("refund_reason_type").alias("refund_reason_type_code"),
        "refund_reason_type_name", "refund_reason_txt", F.col("refund_num").try_cast("int").alias("refund_num"),
        money("refund_amount").alias("refund_amount"), "ts_ms")


def refund_payments_done(cdc: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund payments that completed, confirmed by the refund line reaching its
    done state and the order reaching refund-done."""
    pays = once_per_seq(status_transition(cdc, "refund_payment", "refund_status", PAYMENT_DONE).select(
        "seq", F.col("after")["id"].alias("id"), F.col("after")["order_id"].alias("order_id"),
        F.col("after")["sku_id"].alias("sku_id"), F.col("after")["payment_type"].alias("payment_type_code"),
        F.col("after")["callback_time"].alias("callback_time"), "ts_ms"))
    orders_done = status_transition(cdc, "order_info", "order_status", ORDER_REFUND_DONE).select(
        F.col("after")["id"].alias("order_id")).distinct()
    # An order's SKU may have several refund lines: what was paid back belongs to the last that reached its done state.
    done = status_transition(cdc, "order_refund_info", "refund_status", REFUND_LINE_DONE).select(
        "seq", *[F.col("after")[c].alias(c) for c in ("id", "order_id", "sku_id")]).groupBy("order_id", "sku_id").agg(
        F.max_by("id", "seq").alias("refund_id"))
    lines = latest_rows(table_changes(cdc, "order_refund_info"), "id", ("user_id", "refund_num", "refund_amount")).select(
        F.col("id").alias("refund_id"), "user_id", "refund_num", "refund_amount")
    joined = (pays.join(done, ["order_id", "sku_id"])
              .join(orders_done, "order_id", "left_semi")
              .join(lines, "refund_id", "left")
              .join(dic, F.col("payment_type_code") == F.col("dic_code")))
    return joined.select(
        "id", "order_id", "sku_id", "user_id", "payment_type_code", F.col("dic_name").alias("payment_type_name"),
        ms_time("callback_time").alias("callback_time"), ms_date("callback_time").alias("date_id"),
        F.col("refund_num").try_cast("int").alias("refund_num"), money("refund_amount").alias("refund_amount"),
        "ts_ms")


def comments(cdc: DataFrame, dic: DataFrame) -> DataFrame:
    """New product reviews with the name of their rating (an unknown code drops the row)."""
    rows = once_per_seq(table_changes(cdc, "comment_info", ops=("c",)).select(
        "seq", *[F.col("after")[c].alias(c) for c in ("id", "user_id", "sku_id", "appraise", "comment_txt")],
        "ts_ms"))
    joined = rows.join(dic, rows["appraise"] == dic["dic_code"])
    return joined.select("id", "user_id", "sku_id", "appraise", F.col("dic_name").alias("appraise_name"),
                         "comment_txt", "ts_ms")


def status_changes(cdc: DataFrame) -> DataFrame:
    """Every real change of an order's status."""
    rows = status_transition(cdc, "order_info", "order_status")
    return once_per_seq(rows.select(
        "seq", F.col("after")["id"].alias("order_id"), F.col("before")["order_status"].alias("from_status"),
        F.col("after")["order_status"].alias("to_status"), ms_time(F.col("after")["operate_time"]).alias(
            "operate_time"), "ts_ms"))


def measurements(cdc: DataFrame) -> DataFrame:
    """Body measurement records as sent (no unit conversion)."""
    rows = table_changes(cdc, "user_info_sup_msg", ops=("r", "c")).where(F.col("after")["uid"].isNotNull())
    return once_per_seq(rows.select(
        "seq", F.col("after")["uid"].alias("uid"),
        *[F.col("after")[c].alias(c) for c in ("height", "unit_height", "weight", "unit_weight")],
        F.col("after")["create_ts"].try_cast("bigint").alias("create_ts"), "ts_ms"))


def payment_latency(cdc: DataFrame) -> DataFrame:
    """Time from order creation to the first confirmed payment, per paid order."""
    pays = payments_done(cdc).groupBy("order_id").agg(
        F.min_by(F.struct("callback_time", "payment_type"),
                 F.when(F.col("callback_time").try_cast("bigint").isNotNull(),
                        F.struct(F.col("callback_time").try_cast("bigint"), "seq"))).alias("p"))
    heads = orders(cdc).select(F.col("id").alias("order_id"), "user_id", "create_time")
    joined = pays.join(heads, "order_id")
    paid = F.col("p.callback_time").try_cast("bigint")
    created = F.col("create_time").try_cast("bigint")
    return joined.select("order_id", "user_id", F.col("p.payment_type").alias("payment_type"),
                         as_timestamp(created).alias("created_at"), as_timestamp(paid).alias("paid_at"),
                         (paid - created).alias("latency_ms"))


def favourites_added(cdc: DataFrame) -> DataFrame:
    """Products users added to favourites (new favourite rows)."""
    rows = table_changes(cdc, "favor_info", ops=("c",)).where(nonempty(F.col("after")))
    return once_per_seq(rows.select(
        "seq", *[F.col("after")[c].alias(c) for c in ("id", "user_id", "sku_id", "spu_id")],
        ms_time(F.col("after")["create_time"]).alias("create_time"), "ts_ms"))


def user_sign_ups(cdc: DataFrame) -> DataFrame:
    """New user accounts (user inserts), with their sign-up time and UTC date."""
    rows = table_changes(cdc, "user_info", ops=("c",)).where(nonempty(F.col("after")))
    return once_per_seq(rows.select(
        "seq", F.col("after")["id"].alias("user_id"), ms_time(F.col("after")["create_time"]).alias("create_time"),
        ms_date(F.col("after")["create_time"]).alias("date_id"), "ts_ms"))
