"""Windowed summaries (tumbling, epoch-aligned, ``[start, end)``).

Windows are computed on epoch milliseconds: ``start = ms - pmod(ms, size)``.
"First of the day" flags are partial aggregates per (key, day) rather than
windows over a key's whole history, so a hot device or user never has to fit
in one task; the flagged rows are then counted per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.functions.text import keyword_tokens
from tillstream.functions.times import empty, utc_date, window_columns, window_start_ms
from tillstream.operators.logs import first_page_per_day, login_rows, search_rows

TRAFFIC_DIMS = ("vc", "ch", "ar", "is_new")


def traffic_channel_window(pages: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Page views, daily unique devices, session starts and dwell per window
    and (app version, channel, area, new-visitor flag).

    ``pages`` are page rows with the repaired flag.  Two partial aggregates
    (per window and group, and per device-day for the first visit) are
    unioned and summed, so nothing joins back to the raw rows.
    """
    dims = list(TRAFFIC_DIMS)
    w = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_ms))
    views = pages.groupBy(w.alias("w"), *dims).agg(
        F.count(F.lit(1)).alias("pv_ct"),
        F.count_if(empty("last_page_id")).alias("sv_ct"),
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("bigint").alias("dur_sum"),
    ).withColumn("uv_ct", F.lit(0).cast("bigint"))
    firsts = first_page_per_day(pages, keys=("mid",), carry=dims)
    visitors = firsts.groupBy(window_start_ms("ts", size_ms).alias("w"), *dims).agg(
        F.count(F.lit(1)).alias("uv_ct")
    ).select("w", *dims, F.lit(0).cast("bigint").alias("pv_ct"), F.lit(0).cast("bigint").alias("sv_ct"),
             F.lit(0).cast("bigint").alias("dur_sum"), "uv_ct")
    total = views.unionByName(visitors).groupBy("w", *dims).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")]
    ).where(F.col("pv_ct") >= 1)
    return total.select(*window_columns("w", size_ms), *dims, "uv_ct", "sv_ct", "pv_ct", "dur_sum")


def traffic_days(windows: DataFrame) -> DataFrame:
    """Traffic windows added up to days; a device is counted in the first window of its day only, so visitors add up too."""
    return windows.groupBy("cur_date", *TRAFFIC_DIMS).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("uv_ct", "sv_ct", "pv_ct", "dur_sum")])


def home_detail_window(pages: DataFrame, size_ms: int = 3_000) -> DataFrame:
    """Per window, devices making their first home and first detail-page visit of the day."""
    visits = first_page_per_day(
        pages.where(F.col("page_id").isin("home", "good_detail")), keys=("mid", "page_id"), carry=())
    out = visits.groupBy(window_start_ms("ts", size_ms).alias("w")).agg(
        F.count_if(F.col("page_id") == "home").alias("home_uv_ct"),
        F.count_if(F.col("page_id") == "good_detail").alias("good_detail_uv_ct"),
    )
    return out.select(*window_columns("w", size_ms), "home_uv_ct", "good_detail_uv_ct")


def login_days(pages: DataFrame) -> DataFrame:
    """One row per (uid, login day): the day's first login and the previous login day.

    The window runs over at most one row per user and day, so even the
    busiest user is a few hundred rows a year.
    """
    firsts = first_page_per_day(login_rows(pages), keys=("uid",), carry=())
    prev = F.lag("visit_date").over(Window.partitionBy("uid").orderBy("visit_date"))
    return firsts.select("uid", F.col("visit_date").alias("login_date"), "ts", "seq",
                         prev.alias("previous_login_date"))


def returning_users(pages: DataFrame, gap_days: int = 8) -> DataFrame:
    """Per user and login day: the previous login day, the gap and whether it is a return."""
    days = login_days(pages)
    gap = F.datediff("login_date", "previous_login_date")
    return days.select("uid", "login_date", "previous_login_date", gap.alias("gap_days"),
                       F.coalesce(gap >= gap_days, F.lit(False)).alias("is_returning"))


def login_window(pages: DataFrame, size_ms: int = 3 * 3_600_000, gap_days: int = 8) -> DataFrame:
    """Daily login users and users returning after ``gap_days`` or more, per window."""
    days = login_days(pages)
    back = F.coalesce(F.datediff("login_date", "previous_login_date") >= gap_days, F.lit(False))
    out = days.groupBy(window_start_ms("ts", size_ms).alias("w")).agg(
        F.count_if(back).alias("back_ct"), F.count(F.lit(1)).alias("uu_ct"))
    return out.select(*window_columns("w", size_ms), "back_ct", "uu_ct")


def keyword_tokens_rows(pages: DataFrame) -> DataFrame:
    """One row per token of each typed search phrase: ``seq, token_index, keyword, ts``."""
    rows = search_rows(pages).select("seq", "ts", keyword_tokens("item").alias("tokens"))
    return rows.select("seq", F.posexplode("tokens").alias("token_index", "keyword"), "ts").select(
        "seq", F.col("token_index").cast("int"), "keyword", "ts")


def keyword_window(tokens: DataFrame, size_ms: int = 3_000) -> DataFrame:
    """Token counts per window and keyword; the window has no end column."""
    out = tokens.groupBy(window_start_ms("ts", size_ms).alias("w"), "keyword").agg(
        F.count(F.lit(1)).alias("keyword_count"))
    return out.select(*window_columns("w", size_ms, with_end=False), "keyword", "keyword_count")


def first_of_day_window(rows: DataFrame, key: str, size_ms: int, count_name: str) -> DataFrame:
    """Per window, how many keys make their first row of the UTC day in it."""
    firsts = first_page_per_day(rows, keys=(key,), carry=())
    out = firsts.groupBy(window_start_ms("ts", size_ms).alias("w")).agg(F.count(F.lit(1)).alias(count_name))
    return out.select(*window_columns("w", size_ms), count_name)


def daily_device_mix(pages: DataFrame) -> DataFrame:
    """Per day and channel: active devices, new ones (repaired flag) and returning ones."""
    firsts = first_page_per_day(pages, keys=("mid",), carry=("ch", "is_new"))
    return firsts.groupBy("visit_date", "ch").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if(F.col("is_new") == "1").alias("new_devices"),
        F.count_if(~(F.col("is_new") == "1") | F.col("is_new").isNull()).alias("returning_devices"),
    )


def late_rows(pages: DataFrame, size_ms: int = 10_000, delay_ms: int = 1_000, block: int = 100_000) -> DataFrame:
    """Page rows an event-time window of ``size_ms`` with ``delay_ms`` watermark
    delay would drop: the watermark before a row is the greatest event time of
    earlier rows (by ``seq``) minus the delay; a row is late when its window
    ends at or before it."""
    from tillstream.operators.state import prior_max

    rows = prior_max(pages.select("seq", F.col("ts").alias("et_ms")), "et_ms", "seq", block=block, adaptive=True)
    end = window_start_ms("et_ms", size_ms) + size_ms
    out = rows.select("seq", "et_ms", end.alias("window_end_ms"),
                      (F.col("prior_max") - delay_ms).alias("watermark_ms"))
    return out.where(F.col("window_end_ms") <= F.col("watermark_ms")).select(
        "seq", "et_ms", "window_end_ms", "watermark_ms",
        (F.col("watermark_ms") + delay_ms - F.col("et_ms")).alias("delay_ms"))


def approx_top_keywords(tokens: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords holding at least ``share`` of a day's tokens, with their counts.

    Counts are per (day, keyword) partial aggregates (exact, so well inside
    any error bound); the day total comes from the same aggregate, and the
    cut keeps only heavy hitters, so the output stays small.
    """
    per_kw = tokens.groupBy(utc_date("ts").alias("visit_date"), "keyword").agg(
        F.count(F.lit(1)).alias("approx_count"))
    totals = per_kw.groupBy("visit_date").agg(F.sum("approx_count").alias("n"))
    return per_kw.join(totals, "visit_date").where(F.col("approx_count") >= share * F.col("n")).select(
        "visit_date", "keyword", "approx_count")
