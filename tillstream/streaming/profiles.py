"""Streaming age-band scores: every two minutes, fresh scores for each user who was active.

The scores follow from three things that are known of a user so far: the number of records, the first system
in alphabetical order and the first searched phrase that names a category.  All three add up from parts, so a
user's profile is one row however long the history is, and a micro-batch only adds its own part to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.functions.times import window_start_ms
from tillstream.operators import logs as L
from tillstream.operators import profiles as PR
from tillstream.operators.joins import bounded_broadcast
from tillstream.sources.applog import flat_log
from tillstream.streaming.batches import BatchTables

PROFILE_SCHEMA = "uid string, pv bigint, os string, phrase string"
RECORD_SCHEMA = "ts bigint, record string"
#: Running values are worked out in stretches of so many ``seq`` numbers, so that a busy user is spread over many tasks.
BLOCK = 100_000


def _sum_up() -> list[Column]:
    return [F.sum("pv").alias("pv"), F.min("os").alias("os"), F.min("phrase").alias("phrase")]


def _profiles(tables: BatchTables, batch_id: int) -> DataFrame:
    """The profile of each user after all earlier micro-batches."""
    return tables.state("profiles", batch_id, PROFILE_SCHEMA, lambda rows: rows.groupBy("uid").agg(*_sum_up(), F.max("batch_id").alias("batch_id"))).drop("batch_id")


def first_copies(batch: DataFrame) -> DataFrame:
    """``seq, arrival, uid, os, search_item, ts, record`` of the profiling records of a micro-batch; of equal ones the first.

    Copies of a message are equal records too, so one pass drops both.
    """
    context = PR.device_search_context(L.page_rows(flat_log(batch, copies=False), repair=False, also=("arrival",)), also=("arrival",))
    values = [c for c in PR.CONTEXT_COLUMNS if c != "seq"]
    firsts = context.groupBy(*values).agg(F.min("seq").alias("seq"), F.min_by("arrival", "seq").alias("arrival"))
    return firsts.select("seq", "arrival", "uid", "os", "search_item", "ts", F.md5(F.to_json(F.struct(*values))).alias("record"))


def _new_records(sent: DataFrame, batch_id: int, tables: BatchTables) -> DataFrame:
    """Records that no earlier micro-batch held; only those from times that earlier ones reached are looked up."""
    times = sent.agg(F.min("ts"), F.max("ts")).first()
    known = tables.before("records", batch_id, RECORD_SCHEMA).where(F.col("ts").between(*times)).select("ts", "record")
    shared = known.agg(F.min("ts"), F.max("ts")).first()
    if shared[0] is None:
        return sent
    both = F.col("ts").between(*shared)
    return sent.where(~both).unionByName(sent.where(both).join(known, ["ts", "record"], "left_anti")).persist()


def phrase_categories(hierarchy: DataFrame, compare: DataFrame) -> DataFrame:
    """The level-1 category and interest class of each phrase that names a level-3 category: few rows, whatever was searched."""
    names = hierarchy.select(F.col("b3name").alias("search_item")).where("search_item is not null").distinct()
    return bounded_broadcast(PR.search_categories(names, hierarchy, compare, keys=("search_item",)).drop("matched_keyword"))


def score_batch(batch: DataFrame, batch_id: int, tables: BatchTables, hierarchy: DataFrame, compare: DataFrame, size_ms: int = 120_000) -> None:
    """Score the users of one micro-batch at the end of each window of ``arrival``.

    Running values are needed only where a user's next record lies in another window or block.  These rows are
    few even for a user with a large share of the log, and all that follows is worked out from them.
    """
    sent = first_copies(tables.first_arrivals(batch, batch_id)).persist()
    records = _new_records(sent, batch_id, tables)
    tables.write("records", records.select("ts", "record"), batch_id)
    rows = PR.with_category_phrase(records.select("seq", "arrival", "uid", "os", "search_item"), hierarchy).select(
        "seq", "uid", window_start_ms(F.unix_millis("arrival"), size_ms).alias("w"), F.floor(F.col("seq") / BLOCK).alias("block"),
        F.when(F.col("os") != "", F.col("os")).alias("os"), "phrase")

    in_block = Window.partitionBy("uid", "block").orderBy("seq")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.select("seq", "uid", "w", "block", F.count(F.lit(1)).over(so_far).alias("pv"), *[F.min(c).over(so_far).alias(c) for c in ("os", "phrase")],
                       F.lead("w").over(in_block).alias("next_w")).where("next_w is null or next_w <> w").persist()
    block_ends = F.col("next_w").isNull()

    earlier = Window.partitionBy("uid").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    running = ends.select("seq", "uid", "w", (F.col("pv") + F.coalesce(F.sum(F.when(block_ends, F.col("pv"))).over(earlier), F.lit(0))).alias("pv"),
                          *[F.least(c, F.min(c).over(earlier)).alias(c) for c in ("os", "phrase")])
    last = running.groupBy("uid", "w").agg(F.max(F.struct("seq", "pv", "os", "phrase")).alias("end")).select("uid", "w", "end.*")
    before = _profiles(tables, batch_id).select("uid", *[F.col(c).alias(f"before_{c}") for c in ("pv", "os", "phrase")])
    profile = last.join(before, "uid", "left").select(
        F.timestamp_millis("w").alias("window_start"), "uid", "seq", (F.col("pv") + F.coalesce("before_pv", F.lit(0))).alias("pv"),
        F.least("os", "before_os").alias("os"), F.least("phrase", "before_phrase").alias("search_item"),
        *[F.lit(None).cast("string").alias(c) for c in ("ch", "md", "ba")])

    scores = PR.band_scores(profile.join(phrase_categories(hierarchy, compare), "search_item", "left"), keys=("window_start", "uid", "seq"))
    tables.write("scores", scores.drop("os", "ch", "md", "ba", "search_item"), batch_id)
    tables.write("profiles", ends.where(block_ends).groupBy("uid").agg(*_sum_up()), batch_id)
    for kept in (ends, records, sent):
        kept.unpersist()


def latest_scores(tables: BatchTables) -> DataFrame:
    """The scores of each user at the end of each window; where a window went on in a later micro-batch, that one's count."""
    rows = tables.all("scores")
    columns = [c for c in rows.columns if c not in ("window_start", "uid", "batch_id")]
    last = rows.groupBy("window_start", "uid").agg(F.max_by(F.struct(*columns), "seq").alias("r"))
    return last.select("window_start", "uid", "r.*")
