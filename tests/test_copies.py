"""Copies of messages; all rows are made up."""

from __future__ import annotations

from tillstream.sources.topics import drop_few_copies


def test_only_messages_with_copies_are_shuffled(spark):
    messages = spark.createDataFrame([(i, f"text {i}") for i in (None, 0, 1, 1, 2, 2, 2, 3, None)], "seq long, value string")
    for most in (100, 1):
        assert sorted((-1 if r.seq is None else r.seq) for r in drop_few_copies(messages, most).collect()) == [-1, 0, 1, 2, 3]
