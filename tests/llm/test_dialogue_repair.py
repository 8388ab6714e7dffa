"""Cheapest edits equal those of an exhaustive search, however the conversations are cut into chunks."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tillstream.llm import dialogue_repair, dialogue_reports

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least cost, then least audit, by trying all edits in order of cost; with the turns that result."""
    seen, must_go, late = set(), [], []
    for _, role, text in turns:
        shown = (text or "").strip(" \t\n\x0b\x0c\r")
        must_go.append(not shown or (role, text) in seen)
        late.append(0 if shown[-1:] in (".", "!", "?") else 3)
        seen.add((role, text))
    open_, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(open_)
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        options = [(3, "I", i, role, (role, "")) for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(open_, (cost + 4, audit + "D", i + 1, state, out))
            if not must_go[i]:
                _, role, text = turns[i]
                options += [(late[i], "K", i + 1, role or "?", (role, text)), *((late[i] + 3, "R", i + 1, r, (r, text)) for r in ("user", "assistant"))]
        for more, edit, at, role, turn in options:
            if (state, role[0]) in AFTER:
                heapq.heappush(open_, (cost + more, audit + edit, at, AFTER[state, role[0]], (*out, turn)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up turns with every fault, null fields, repeated rows and one long conversation."""
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t", None, *(f"Line {i}." for i in range(30))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    found = [(c, None if rng.random() < 0.05 else t, rng.choice(roles), rng.choice(texts), "clash") for c in range(40) for t in range(rng.randint(1, 9))]
    found += [(99, t, rng.choice(roles[:4]), rng.choice(texts) if t % 3 else f"Turn {t}.", "clash") for t in range(150)]
    found += [(None, 1, "user", "Who?", None), (None, 2, "assistant", "Me.", None)]
    return found + found[:5]


@pytest.mark.parametrize("batch", ["4", "10000"])
def test_edits_are_the_cheapest(spark, rows, batch):
    conversations: dict = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn, role, text))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kinds string").repartition(3)
        repaired = dialogue_repair.repair_conversations(table).persist()
        reports = {r.conv_id: r for r in dialogue_reports.conversation_reports(repaired).collect()}
        turns: dict = {}
        for r in dialogue_repair.repaired_turns(repaired).orderBy("part", "number", "place").collect():
            turns.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reports.keys() == conversations.keys()
    for conv, given in conversations.items():
        given.sort(key=lambda r: [(v is not None, v or 0) if i == 0 else (v is not None, v or "") for i, v in enumerate(r)])
        cost, audit, result = cheapest(given)
        assert (reports[conv].cost, reports[conv].audit) == (cost, audit)
        assert turns.get(conv, []) == result
        assert reports[conv].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()


def test_an_empty_table_has_no_conversations(spark):
    repaired = dialogue_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert dialogue_reports.conversation_reports(repaired).collect() == []


def test_counts(spark):
    turns = [(1, 3, "user", "Hi."), (1, 5, "user", " "), (1, 5, "user", "Hi."), (1, 9, "assistant", "Well")]  # made up
    r = dialogue_reports.conversation_reports(dialogue_repair.repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (4, 1, 1, 1, 2, 11, "KDDK")
