"""Runs found by grammar compression equal those found by comparing every word with the one a period before."""

from __future__ import annotations

import random

import pytest

from tillstream.llm import periodic_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by brute force."""
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with planted repeats, small vocabularies, odd white space, null, empty and repeated rows; made up for the test."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ab " * 2_000, " ".join(["a b a a b"] * 40) + "\x0bend", "\u00e9\u00a0x y\n" * 30, "row row row your boat gently " * 8 + "down the stream"]
    for _ in range(120):
        words = [rng.choice("abcdefghij"[:rng.choice([1, 2, 3, 10])]) for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            at, n = rng.randint(0, len(words)), rng.randint(1, 25)
            words[at:at] = (words[at:at + n] * 9)[:rng.randint(0, 9 * n)]
        texts.append("  ".join(words) + " ")
    return [(i, text, "clash") for i, text in enumerate(texts)] + [(4, texts[4], "clash"), (None, texts[5], None)]


def test_runs_and_collapsed_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, result string").repartition(3)
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(rows) and sum(len(r.result.runs) for r in found) > 50
    for r in found:
        words = [w for w in (r.row.text or "").replace("\x0b", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        want = runs_of(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.result.n_words == len(words)
        assert [tuple(run) for run in r.result.runs] == want
        assert r.result.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
