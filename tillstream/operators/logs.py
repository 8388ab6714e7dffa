"""Log layer: split raw app events into page, start, error, display and action
rows, and repair the client's new-visitor flag.

Inputs are flattened log rows (``sources.applog.flat_log``), each message
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import is_one_object
from tillstream.functions.times import as_timestamp, empty, time_unit, utc_date, event_ms
from tillstream.sources.applog import COMMON_FIELDS, parse_log
from tillstream.sources.topics import once_per_seq

PAGE_COLUMNS = ("seq", "mid", "uid", "sid", "ar", "ba", "ch", "md", "os", "vc", "is_new",
                "page_id", "last_page_id", "item", "item_type", "during_time", "ts")


def first_visit_dates(logs: DataFrame) -> DataFrame:
    """Per device, the date its first log row fixes as its first visit.

    The first row by ``(ts, seq)`` gives its own UTC date when it says
    ``is_new='1'``, else the day before (the device was seen earlier).  A
    ``min`` over a struct is a partial aggregate, so a hot device stays cheap,
    and message copies do not change it.
    """
    first = logs.groupBy("mid").agg(F.min(F.struct("ts", "seq", "is_new")).alias("f"))
    day = utc_date(F.col("f.ts"))
    return first.select(
        F.col("mid").alias("_first_mid"),
        F.when(F.col("f.is_new") == "1", day).otherwise(F.date_sub(day, 1)).alias("first_date"),
    )


def repair_new_visitor(rows: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows with ``is_new`` repaired and the sent flag kept as ``is_new_sent``.

    A ``'1'`` on any date other than the device's first-visit date becomes
    ``'0'``; ``'0'`` never changes.  The per-device dates join back null-safe
    on ``mid`` (a null mid is a device of its own); adaptive execution splits
    the partitions of a hot device.
    """
    firsts = first_visit_dates(logs.select("mid", "ts", "seq", "is_new"))
    joined = rows.join(firsts, rows["mid"].eqNullSafe(firsts["_first_mid"]), "left")
    repaired = F.when((F.col("is_new") == "1") & (utc_date("ts") != F.col("first_date")), F.lit("0")).otherwise(
        F.col("is_new"))
    return joined.withColumn("is_new_sent", F.col("is_new")).withColumn("is_new", repaired).drop(
        "_first_mid", "first_date")


def page_rows(logs: DataFrame, repair: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """The page output, with further columns if ``also`` names them: rows with ``page`` and no ``start``, with or without ``err``."""
    pages = logs.where(F.col("has_page") & ~F.col("has_start")).select(*PAGE_COLUMNS, *also)
    if repair:
        pages = repair_new_visitor(pages, logs).select(*PAGE_COLUMNS, *also)
    return pages


def repaired_flags(logs: DataFrame) -> DataFrame:
    """Every log row (start rows included) with its sent and repaired flag."""
    rows = logs.select("seq", "mid", "is_new", "ts")
    out = repair_new_visitor(rows, logs)
    return out.select("seq", "mid", "is_new_sent", "is_new",
                      (~F.col("is_new_sent").eqNullSafe(F.col("is_new"))).alias("changed"))


def start_rows(logs: DataFrame) -> DataFrame:
    """App launches, flags as sent; numeric fields read as bigint when numeric."""
    rows = logs.where("has_start").select(
        "seq", "mid", "uid", "ch", "os", "vc", "is_new",
        F.col("start.entry").alias("entry"),
        F.col("start.open_ad_id").alias("open_ad_id"),
        F.col("start.loading_time").try_cast("bigint").alias("loading_time"),
        F.col("start.open_ad_ms").try_cast("bigint").alias("open_ad_ms"),
        F.col("start.open_ad_skip_ms").try_cast("bigint").alias("open_ad_skip_ms"),
        "ts",
    )
    return rows


def error_rows(logs: DataFrame) -> DataFrame:
    """Rows with an ``err`` object; the row also continues to its own output."""
    rows = logs.where("has_err").select(
        "seq", "mid", "uid",
        F.when(F.col("has_start"), F.lit(None).cast("string")).otherwise(F.col("page_id")).alias("page_id"),
        F.col("has_start").alias("is_start"),
        F.col("err.error_code").alias("error_code"),
        F.col("err.msg").alias("msg"),
        "ts",
    )
    return rows


def display_rows(logs: DataFrame) -> DataFrame:
    """One row per product exposure of a non-start row, with its 0-based index."""
    rows = logs.where(~F.col("has_start") & (F.size("displays") > 0)).select(
        "seq", "mid", "uid", "page_id", "last_page_id", "displays", "ts")
    return rows.select(
        "seq", F.posexplode("displays").alias("display_index", "d"), "mid", "uid", "page_id", "last_page_id", "ts",
    ).select(
        "seq", F.col("display_index").cast("int"), "mid", "uid", "page_id", "last_page_id",
        F.col("d.item").alias("item"), F.col("d.item_type").alias("item_type"),
        F.col("d.pos_id").alias("pos_id"), F.col("d.pos_seq").alias("pos_seq"), "ts",
    )


def action_rows(logs: DataFrame) -> DataFrame:
    """One row per user action of a non-start row; the action's own time is kept."""
    rows = logs.where(~F.col("has_start") & (F.size("actions") > 0)).select("seq", "mid", "uid", "page_id", "actions")
    return rows.select(
        "seq", F.posexplode("actions").alias("action_index", "a"), "mid", "uid", "page_id",
    ).select(
        "seq", F.col("action_index").cast("int"), "mid", "uid", "page_id",
        F.col("a.action_id").alias("action_id"), F.col("a.item").alias("item"),
        F.col("a.item_type").alias("item_type"), F.col("a.ts").try_cast("bigint").alias("action_ts"),
    )


def event_time_rows(raw: DataFrame) -> DataFrame:
    """Every message that is a JSON object, with its time unit, event time and
    arrival lag; a message without a numeric ``ts`` has null time."""
    parsed = parse_log(raw).where(is_one_object(F.col("value"))).select(
        "seq", "arrival", F.when(event_ms("j.ts").isNotNull(), F.col("j.ts")).alias("ts_raw"))
    et_ms = event_ms("ts_raw")
    return once_per_seq(parsed.select(
        "seq",
        time_unit("ts_raw").alias("ts_unit"),
        as_timestamp(et_ms).alias("et"),
        "arrival",
        (F.unix_millis("arrival") - et_ms).alias("lag_ms"),
    ))


def first_page_per_day(pages: DataFrame, keys=("mid",), carry=("page_id",)) -> DataFrame:
    """First page row of each key and UTC day by ``(ts, seq)``: one partial
    aggregate over the rows, no sort of a device's whole history."""
    keys = list(keys)
    first = pages.groupBy(*keys, utc_date("ts").alias("visit_date")).agg(
        F.min(F.struct("ts", "seq", *carry)).alias("f"))
    return first.select(*keys, "visit_date", F.col("f.seq").alias("seq"), F.col("f.ts").alias("ts"),
                        *[F.col(f"f.{c}").alias(c) for c in carry])


def session_stats(logs: DataFrame) -> DataFrame:
    """Per session id: device, first non-empty user, entry page, span, counts and dwell."""
    rows = logs.where(F.col("sid").isNotNull()).select(
        "seq", "sid", "mid", "uid", "ts", "page_id", "during_time", "has_page", "has_start")
    order = F.struct("ts", "seq")
    is_page = F.col("has_page") & ~F.col("has_start")
    return rows.groupBy("sid").agg(
        F.min_by("mid", order).alias("mid"),
        F.min_by("uid", F.when(~empty("uid"), order)).alias("uid"),
        as_timestamp(F.min("ts")).alias("started_at"),
        as_timestamp(F.max("ts")).alias("ended_at"),
        F.min_by("page_id", F.when(is_page, order)).alias("entry_page"),
        F.count_if(is_page).alias("page_ct"),
        F.count_if(F.col("has_start")).alias("start_ct"),
        F.coalesce(F.sum(F.when(is_page, F.col("during_time"))), F.lit(0)).cast("bigint").alias("dur_sum"),
    )


def page_transitions(pages: DataFrame) -> DataFrame:
    """Daily counts of moves between page types; an empty predecessor is a session entry."""
    return pages.groupBy(
        utc_date("ts").alias("visit_date"),
        F.when(F.col("last_page_id") == "", F.lit(None)).otherwise(F.col("last_page_id")).alias("from_page"),
        F.col("page_id").alias("to_page"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def login_rows(pages: DataFrame) -> DataFrame:
    """Page rows that mark a login: a known user arriving from nowhere or the login page."""
    return pages.where(~empty("uid") & (empty("last_page_id") | (F.col("last_page_id") == "login")))


def search_rows(pages: DataFrame) -> DataFrame:
    """Result pages of a typed search: the phrase is in ``item``."""
    return pages.where((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                       & F.col("item").isNotNull())


__all__ = ["COMMON_FIELDS", "PAGE_COLUMNS", "first_visit_dates", "repair_new_visitor", "page_rows",
           "repaired_flags", "start_rows", "error_rows", "display_rows", "action_rows", "event_time_rows",
           "first_page_per_day", "session_stats", "page_transitions", "login_rows", "search_rows"]
