"""Jobs without exact SQL: approximation bounds, brute-force twins and held-out accuracy."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream.functions.text import tokenize
from tillstream.operators import logs as L
from tillstream.plans import archive, traffic
from tillstream.sources.applog import flat_log
from tillstream.sources.topics import read_topic


def _pages(spark, folder):
    return L.page_rows(flat_log(read_topic(spark, folder, "app_log")), repair=False).select(
        "seq", "mid", "ch", "page_id", "during_time", "item", "item_type", "last_page_id",
        F.date_from_unix_date(F.floor(F.col("ts") / 86_400_000).cast("int")).alias("visit_date")).toPandas()


def test_approx_daily_visitors_within_bound(spark):
    folder = data_dir("sf0.01")
    got = traffic.approx_daily_visitors(spark, folder).toPandas()
    exact = _pages(spark, folder).groupby(["visit_date", "ch"], dropna=False)["mid"].nunique().reset_index()
    merged = exact.merge(got, on=["visit_date", "ch"], how="outer")
    assert len(merged) == len(got) == len(exact)
    for _, r in merged.iterrows():
        if r.mid < 100:
            assert abs(r.approx_devices - r.mid) <= 5
        else:
            assert abs(r.approx_devices - r.mid) <= 0.05 * r.mid


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = traffic.approx_page_duration_quantiles(spark, folder).toPandas()
    pages = _pages(spark, folder).dropna(subset=["during_time"])
    for _, r in got.iterrows():
        vals = sorted(pages[(pages.visit_date == r.visit_date) & (pages.page_id == r.page_id)].during_time)
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo, hi = bisect.bisect_left(vals, est), bisect.bisect_right(vals, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_keywords_cover_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    got = traffic.approx_top_keywords(spark, folder).toPandas()
    pages = _pages(spark, folder)
    search = pages[(pages.last_page_id == "search") & (pages.item_type == "keyword") & pages.item.notna()]
    toks = search.assign(tok=search.item.map(tokenize)).explode("tok").dropna(subset=["tok"])
    counts = toks.groupby(["visit_date", "tok"]).size().rename("exact").reset_index()
    totals = toks.groupby("visit_date").size().rename("n").reset_index()
    counts = counts.merge(totals, on="visit_date")
    must = counts[counts.exact >= 0.01 * counts.n]
    have = set(zip(got.visit_date, got.keyword))
    assert set(zip(must.visit_date, must.tok)) <= have
    allowed = counts[counts.exact >= 0.005 * counts.n].set_index(["visit_date", "tok"])
    for _, r in got.iterrows():
        row = allowed.loc[(r.visit_date, r.keyword)]
        assert abs(r.approx_count - row.exact) <= 0.001 * row.n


def test_replay_loses_and_repeats_nothing(spark):
    folder = data_dir("sf0.001")
    out = archive.replay_log_file(spark, folder).toPandas().sort_values("line_no")
    assert list(out.line_no) == list(range(1, len(out) + 1))
    assert list(out.seq) == sorted(out.seq) and out.seq.is_unique


def test_snapshot_envelopes_keep_images(spark):
    import json

    folder = data_dir("sf0.001")
    out = archive.cdc_snapshot_envelopes(spark, folder).toPandas()
    assert out.set_index(["source_table", "row_id"]).index.is_unique
    for v in out.value.head(200):
        e = json.loads(v)
        assert e["op"] == "r" and e["before"] is None and e["source"]["snapshot"] == "true"
        assert isinstance(e["after"], dict) and "id" in e["after"]
