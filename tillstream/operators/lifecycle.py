"""What becomes of orders, coupons and favourites: the steps they went through and whether their money adds up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.facts import PAYMENT_DONE, REFUND_LINE_DONE, money, ms_time, status_changes
from tillstream.sources.cdc import latest_rows, status_transition, table_changes
from tillstream.sources.topics import once_per_seq

TOTAL = "decimal(38,2)"
#: The column that takes the time of each order status.
STEPS = {"1002": "paid_at", "1003": "cancelled_at", "1004": "finished_at", "1005": "refund_asked_at", "1006": "refunded_at"}


def _total(c: str | Column) -> Column:
    """A sum of money in which null counts as nothing."""
    return F.coalesce(F.sum(money(c)), F.lit(0)).cast(TOTAL)


def _or_zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)


def favourites_cancelled(cdc: DataFrame) -> DataFrame:
    """Favourites that users took back; one that is restored and cancelled again counts twice."""
    rows = status_transition(cdc, "favor_info", "is_cancel", "1")
    return once_per_seq(rows.select("seq", *[F.col("after")[c].alias(c) for c in ("id", "user_id", "sku_id")], ms_time(F.col("after")["operate_time"]).alias("cancel_time"), "ts_ms"))


def status_log(cdc: DataFrame) -> DataFrame:
    """Logged order statuses, each with the one before and the time between them."""
    after = F.col("after")
    rows = once_per_seq(table_changes(cdc, "order_status_log", ops=("c",)).select("seq", *[after[c].alias(c) for c in ("id", "order_id", "order_status", "create_time")], "ts_ms"))
    # Rows without an order have nothing before them; each is a group of its own.
    order = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("seq"))).orderBy("seq")
    made = F.col("create_time").try_cast("bigint")
    return rows.select("seq", "id", "order_id", "order_status", ms_time("create_time").alias("create_time"), F.lag("order_status").over(order).alias("previous_status"),
                       (made - F.lag(made).over(order)).alias("previous_ms"), "ts_ms")


def coupon_uses(coupon_cdc: DataFrame, cdc: DataFrame, detail: DataFrame) -> DataFrame:
    """Every coupon that a user has taken, beside the order lines it was spent on; one without a line stays."""
    times = {"taken_time": "create_time", "using_time": "using_time", "used_time": "used_time", "expire_time": "expire_time"}
    coupons = latest_rows(table_changes(coupon_cdc, "coupon_use"), "id", ("coupon_id", "user_id", "order_id", "coupon_status", *times.values())).select(
        F.col("id").alias("coupon_use_id"), "coupon_id", "user_id", "order_id", "coupon_status", *[ms_time(c).alias(name) for name, c in times.items()])
    named = latest_rows(table_changes(cdc, "order_detail_coupon"), "id", ("order_detail_id", "coupon_use_id")).select("coupon_use_id", "order_detail_id").distinct()
    lines = named.join(detail.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_num", "split_original_amount", "split_coupon_amount", "split_total_amount"), "order_detail_id")
    return coupons.join(lines, ["coupon_use_id", "order_id"], "left").select(
        "coupon_use_id", "coupon_id", "user_id", "order_id", "coupon_status", *times, "order_detail_id", "sku_id", "sku_num", "split_original_amount", "split_coupon_amount", "split_total_amount")


def order_lifecycles(cdc: DataFrame) -> DataFrame:
    """One row per order: its status, when it first reached each step, and the money paid and returned."""
    orders = latest_rows(table_changes(cdc, "order_info"), "id", ("user_id", "order_status", "create_time"))
    steps = status_changes(cdc).groupBy("order_id").agg(*[F.min(F.when(F.col("to_status") == status, F.col("operate_time"))).alias(name) for status, name in STEPS.items()])
    found = orders.select(F.col("id").alias("order_id"), "user_id", "order_status", ms_time("create_time").alias("created_at")).join(steps, "order_id", "left")
    for table, status, name in (("payment_info", "payment_status", "paid_amount"), ("refund_payment", "refund_status", "refunded_amount")):
        done = latest_rows(table_changes(cdc, table), "id", ("order_id", "total_amount", status)).where(F.col(status) == PAYMENT_DONE)
        found = found.join(done.groupBy("order_id").agg(_total("total_amount").alias(name)), "order_id", "left")
    return found.select("order_id", "user_id", "order_status", "created_at", *STEPS.values(), _or_zero("paid_amount").alias("paid_amount"), _or_zero("refunded_amount").alias("refunded_amount"))


def amount_audit(cdc: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders whose lines, payments or refunds differ from the amounts recorded: one row for each check that fails."""
    orders = latest_rows(table_changes(cdc, "order_info"), "id", ("total_amount", "feight_fee", "feight_fee_reduce")).select(
        F.col("id").alias("order_id"), *[F.coalesce(money(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("total_amount", "feight_fee", "feight_fee_reduce")])
    lines = detail.groupBy("order_id").agg(F.sum("split_total_amount").cast(TOTAL).alias("lines"))
    paid = latest_rows(table_changes(cdc, "payment_info"), "id", ("order_id", "payment_status")).where(F.col("payment_status") == PAYMENT_DONE).select("order_id", F.lit(True).alias("is_paid")).distinct()
    asked = latest_rows(table_changes(cdc, "order_refund_info"), "id", ("order_id", "refund_amount", "refund_status")).where(F.col("refund_status") == REFUND_LINE_DONE)
    asked = asked.groupBy("order_id").agg(_total("refund_amount").alias("asked"))
    found = orders.join(order_lifecycles(cdc).select("order_id", "paid_amount", "refunded_amount"), "order_id")
    for side in (lines, paid, asked):
        found = found.join(side, "order_id", "left")

    def check(name: str, expected: Column, actual: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), expected.cast(TOTAL).alias("expected"), actual.cast(TOTAL).alias("actual"))

    checks = F.array(
        check("lines", F.col("total_amount"), _or_zero("lines") + F.col("feight_fee") - F.col("feight_fee_reduce")),
        F.when(F.col("is_paid"), check("payment", F.col("total_amount"), F.col("paid_amount"))),
        check("refund", _or_zero("asked"), F.col("refunded_amount")))
    return found.select("order_id", F.explode(checks).alias("c")).where(F.col("c.expected") != F.col("c.actual")).select(
        "order_id", "c.*", (F.col("c.actual") - F.col("c.expected")).cast(TOTAL).alias("difference"))
