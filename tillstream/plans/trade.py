"""Change-log jobs: routing rules, dimension tables, detail facts and trade summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import dims as D
from tillstream.operators import metrics as M
from tillstream.operators import facts as X
from tillstream.operators import lifecycle as LC
from tillstream.operators import trade as TR
from tillstream.operators import upserts as U
from tillstream.operators.joins import bounded_broadcast
from tillstream.plans.layers import build_together, fingerprint, log_identity, materialized, topic_inputs
from tillstream.plans.outputs import dead_letters_and_read, lasting_topic, publish_and_read, routed_and_read, serve_and_read
from tillstream.session import use_utc
from tillstream.sources.cdc import ROW_OPS, image, nonempty, parse_changes
from tillstream.sources.topic_store import publish_up_to_date
from tillstream.sources.topics import once_per_seq, read_topic


def changes(spark: SparkSession, data_dir: str, name: str = "change_log") -> DataFrame:
    """The parsed change layer of one change log: each message once, partitioned
    by source table so a job reads only the tables it joins."""
    use_utc(spark)
    return materialized(spark, f"changes_{name}", topic_inputs(data_dir, name),
                        lambda: once_per_seq(parse_changes(read_topic(spark, data_dir, name)).drop("value")),
                        partition_by=["source_table"]).withColumn("value", F.lit(None).cast("string"))


def merged_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dimension source rows, read from the keyed dimension table (which
    keeps delete markers)."""
    use_utc(spark)
    state = materialized(spark, "dim_state", topic_inputs(data_dir, "dim_change_log"),
                         lambda: D.merge_dim_state(changes(spark, data_dir, "dim_change_log")))
    return state.where(~F.col("deleted")).select("source_table", "row_key", "cells")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.dictionary(merged_dims(spark, data_dir))


def current_dim_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.current_dim_rules(changes(spark, data_dir, "rule_change_log"))


def current_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.current_fact_rules(changes(spark, data_dir, "rule_change_log"))


def merge_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_dims(spark, data_dir)


def all_dim_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both change logs, tagged with which log each change came from."""
    dim = changes(spark, data_dir, "dim_change_log").withColumn("log", F.lit(0))
    biz = changes(spark, data_dir, "change_log").withColumn("log", F.lit(1))
    return dim.unionByName(biz)


def dim_tables_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-routed dimension tables, one folder per live rule's sink table.

    The tables are rebuilt from the whole change history under the current
    rules, so a rule that gained columns fills them for old rows, and a
    deleted rule's table is simply not there any more.
    """
    build_together(*[lambda n=name: changes(spark, data_dir, n)
                     for name in ("dim_change_log", "change_log", "rule_change_log")])
    rules = current_dim_rules(spark, data_dir)
    return materialized(spark, "dim_tables", topic_inputs(data_dir, "dim_change_log", "change_log",
                                                           "rule_change_log"),
                        lambda: D.with_empty_tables(D.dim_tables(all_dim_source_changes(spark, data_dir), rules), rules),
                        partition_by=["sink_table"]).where(F.col("row_key").isNotNull()).select("sink_table", "row_key", "cells")


def rebuild_dims_on_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink tables ever named by a rule: live or retired, columns and row count."""
    rule_cdc = changes(spark, data_dir, "rule_change_log").where(
        F.col("is_object") & (F.col("source_table") == "table_process_dim"))
    named = rule_cdc.select(F.explode(F.array(F.col("before")["sink_table"], F.col("after")["sink_table"])).alias(
        "sink_table")).where(F.col("sink_table").isNotNull()).distinct()
    rules = current_dim_rules(spark, data_dir).groupBy("sink_table").agg(
        F.array_join(F.array_sort(F.collect_set("sink_columns")), ",").alias("sink_columns"), F.lit(True).alias("live"))
    counts = dim_tables_from_changes(spark, data_dir).groupBy("sink_table").agg(F.count(F.lit(1)).alias("n"))
    out = named.join(rules, "sink_table", "left").join(counts, "sink_table",
                                                                                              "left")
    live = F.coalesce("live", F.lit(False))
    return out.select("sink_table", live.alias("live"), F.col("sink_columns").alias("columns"),
                      F.when(live, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                          "row_count"))


def dim_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU id order lines reference, looked up in the routed SKU dimension."""
    cdc = changes(spark, data_dir)
    keys = cdc.where((F.col("source_table") == "order_detail") & F.col("op").isin("c", "u")).select(F.col("after")["sku_id"].alias("sku_id")).where(
        F.col("sku_id").isNotNull()).distinct()
    sku = dim_tables_from_changes(spark, data_dir).where(F.col("sink_table") == "dim_sku_info").select(
        F.col("row_key").alias("sku_id"), "cells")
    j = keys.join(sku, "sku_id", "left")
    return j.select("sku_id", F.col("cells").isNotNull().alias("found"),
                    F.col("cells")["sku_name"].alias("sku_name"),
                    F.col("cells")["price"].try_cast("decimal(16,2)").alias("price"),
                    F.col("cells")["spu_id"].alias("spu_id"), F.col("cells")["category3_id"].alias("category3_id"))


def hashed_key_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hashed_key_rows(changes(spark, data_dir, "dim_change_log"))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.category_hierarchy(merged_dims(spark, data_dir))


def dirty_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that cannot be routed, with the reason, verbatim."""
    use_utc(spark)
    cdc = parse_changes(read_topic(spark, data_dir, "change_log"))
    op = F.col("op")
    reason = (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(op.isNull() | F.col("source_table").isNull(), F.lit("incomplete"))
        .when(~F.coalesce(F.col("db") == "shop", F.lit(False)) | ~op.isin(*ROW_OPS), F.lit(None))
        .when(~nonempty(image()), F.lit("empty_image"))
    )
    dirty = once_per_seq(cdc.select("seq", reason.alias("reason"), "value").where(F.col("reason").isNotNull()))
    return dead_letters_and_read(spark, "change_log", dirty)


def routable_changes(cdc: DataFrame) -> DataFrame:
    """Changes of the shop's tables that a fact rule may name: ``seq, source_table, op, img, ts_ms``."""
    rows = cdc.where((F.col("db") == "shop") & F.col("op").isNotNull() & ~F.col("op").startswith("bootstrap-"))
    return rows.select("seq", "source_table", "op", image().alias("img"), "ts_ms")


def route_by_rules(rows: DataFrame, rule_cdc: DataFrame) -> DataFrame:
    """Routable changes matched to the fact rule live at their time, pruned to its columns.

    The rule versions (a handful per source table and change type) are
    broadcast after a size check; each change meets at most one version.
    """
    versions = bounded_broadcast(D.fact_rule_versions(rule_cdc).where(F.col("op") != "d").drop("op"), 10_000)
    j = rows.join(versions,
                  (rows["source_table"] == versions["source_table"]) & (rows["op"] == versions["source_type"])
                  & (rows["ts_ms"] >= versions["valid_from"])
                  & (versions["valid_to"].isNull() | (rows["ts_ms"] < versions["valid_to"])))
    return j.select("seq", rows["source_table"], "op", "sink_table",
                    D.keep_listed(F.col("img"), F.col("sink_columns")).alias("data"), "ts_ms")


def route_changes(cdc: DataFrame, rule_cdc: DataFrame) -> DataFrame:
    """Business changes routed by the fact rules, each once."""
    return once_per_seq(route_by_rules(routable_changes(cdc), rule_cdc))


def route_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business changes routed by the live fact rules, written to the topic each rule names."""
    routed = route_changes(changes(spark, data_dir), changes(spark, data_dir, "rule_change_log"))
    version = fingerprint(spark, topic_inputs(data_dir, "change_log", "rule_change_log"))
    return routed_and_read(spark, "routed_facts", routed, "sink_table", "seq", version).select(
        "seq", "source_table", "op", "sink_table", "data", "ts_ms")


def order_detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-detail layer: latest order lines joined to orders, activities and coupons."""
    use_utc(spark)
    return materialized(spark, "order_detail", topic_inputs(data_dir, "change_log"),
                        lambda: X.order_detail(changes(spark, data_dir)))


def order_detail_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upsert and tombstone of the order-detail table, from its topic, brought up to date first.

    The topic belongs to this change log: when the log has grown, only messages of the new changes are added.
    """
    cdc = changes(spark, data_dir)
    topic = lasting_topic(spark, f"order_detail/{log_identity(spark, topic_inputs(data_dir, 'change_log')[0])}")
    messages = U.order_detail_messages(cdc)
    publish_up_to_date(topic, messages, cdc.agg(F.max("seq")).first()[0], "id")
    return topic.read(messages.schema)


def _published(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, key: str) -> DataFrame:
    """Facts of this version of the logs, published to their topic."""
    return publish_and_read(spark, name, rows, key, fingerprint(spark, topic_inputs(data_dir, "change_log", "dim_change_log")))


def cart_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.cart_additions(changes(spark, data_dir))


def cart_add_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart additions, published to their topic."""
    return _published(spark, data_dir, "cart_add", cart_additions(spark, data_dir), "id")


def order_cancel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = X.order_cancellations(changes(spark, data_dir), order_detail_facts(spark, data_dir))
    return _published(spark, data_dir, "order_cancel", rows, "id")


def payment_success_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid order lines, published to their topic."""
    rows = X.payment_success(changes(spark, data_dir), order_detail_facts(spark, data_dir),
                             dictionary(spark, data_dir))
    return _published(spark, data_dir, "payment_success", rows, "order_detail_id")


def payment_within_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.payment_success(changes(spark, data_dir), order_detail_facts(spark, data_dir),
                             dictionary(spark, data_dir), before_ms=1_800_000, after_ms=5_000)


def order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.order_refunds(changes(spark, data_dir), dictionary(spark, data_dir))


def order_refund_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund requests, published to their topic."""
    return _published(spark, data_dir, "order_refund", order_refunds(spark, data_dir), "id")


def refund_payment_success_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed refund payments, published to their topic."""
    rows = X.refund_payments_done(changes(spark, data_dir), dictionary(spark, data_dir))
    return _published(spark, data_dir, "refund_payment_success", rows, "id")


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.comments(changes(spark, data_dir), dictionary(spark, data_dir))


def comment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reviews, published to their topic."""
    return _published(spark, data_dir, "comment", comments(spark, data_dir), "id")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.status_changes(changes(spark, data_dir))


def user_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.measurements(changes(spark, data_dir))


def order_to_payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.payment_latency(changes(spark, data_dir))


def sku_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU order windows, loaded into their serving table."""
    rows = TR.sku_order_window(order_detail_facts(spark, data_dir), merged_dims(spark, data_dir))
    return serve_and_read(spark, "sku_order_window", rows)


def sku_order_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = X.order_lines(changes(spark, data_dir)).select("id", "arrival")
    detail = order_detail_facts(spark, data_dir).join(lines, "id")
    return TR.sku_arrival_window(detail)


def province_order_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province order windows, loaded into their serving table."""
    rows = TR.province_order_window(order_detail_facts(spark, data_dir), merged_dims(spark, data_dir))
    return serve_and_read(spark, "province_order_window", rows)


def retracted_order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.retractions(changes(spark, data_dir))


def latest_order_line_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.latest_after_delay(changes(spark, data_dir))


def sku_daily_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.top_skus_per_day(order_detail_facts(spark, data_dir), merged_dims(spark, data_dir))


def province_daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.province_net_sales(order_detail_facts(spark, data_dir), order_refunds(spark, data_dir),
                                 merged_dims(spark, data_dir))


def daily_trade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    pays = X.payment_success(changes(spark, data_dir), order_detail_facts(spark, data_dir),
                             dictionary(spark, data_dir))
    return TR.trade_funnel(cart_additions(spark, data_dir), order_detail_facts(spark, data_dir), pays,
                           order_refunds(spark, data_dir))


def refund_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.refund_rate_by_category(order_detail_facts(spark, data_dir), order_refunds(spark, data_dir),
                                      merged_dims(spark, data_dir))


def comment_rating_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.rating_by_sku(comments(spark, data_dir))


def cart_add_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users making their first cart addition of the day, per 5-second window.

    Reads the cart additions from their topic and loads the windows into a
    serving table.
    """
    rows = M.first_of_day_window(cart_add_facts(spark, data_dir), "user_id", 5_000, "cart_add_uu_ct")
    return serve_and_read(spark, "cart_add_user_window", rows)


def favor_add_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added to favourites, published to their topic."""
    return _published(spark, data_dir, "favor_add", X.favourites_added(changes(spark, data_dir)), "id")


def user_register_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New user sign-ups, published to their topic."""
    return _published(spark, data_dir, "user_register", X.user_sign_ups(changes(spark, data_dir)), "user_id")


def favor_cancel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourites that users cancelled, published to their topic."""
    return _published(spark, data_dir, "favor_cancel", LC.favourites_cancelled(changes(spark, data_dir)), "id")


def order_status_log_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged order statuses, published to their topic."""
    return _published(spark, data_dir, "order_status_log", LC.status_log(changes(spark, data_dir)), "order_id")


def coupon_use_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupons and the order lines they were spent on, published to their topic."""
    rows = LC.coupon_uses(changes(spark, data_dir, "coupon_change_log"), changes(spark, data_dir), order_detail_facts(spark, data_dir))
    return publish_and_read(spark, "coupon_use", rows, "coupon_use_id", fingerprint(spark, topic_inputs(data_dir, "change_log", "coupon_change_log")))


def order_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle of every order, kept as a serving table."""
    return serve_and_read(spark, "order_lifecycle", LC.order_lifecycles(changes(spark, data_dir)))


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return LC.amount_audit(changes(spark, data_dir), order_detail_facts(spark, data_dir))
