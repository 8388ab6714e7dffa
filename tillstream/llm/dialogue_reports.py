"""One line on every repaired conversation: what was wrong with it, the edits, and a digest of the result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm.dialogue_repair import (BLANK, DELETE, DELETE_COST, DUPLICATE, INSERT, INSERT_COST, KEEP, REROLE, REROLE_COST,
                                            TRUNCATED_COST, mended)

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
IN_TURN = {"su", "ua", "au"}
COST = {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}


class _Report:
    """What is known of a conversation after some of its chunks; it holds no texts."""

    def __init__(self, conv_id):
        self.conv_id, self.counts, self.edits, self.digest = conv_id, dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
        self.initial = self.first = self.last = None
        self.distinct = 0
        self.started = False

    def add(self, turns: list, roles: list, texts: list, kinds: str, edits: str, state: int) -> None:
        for turn in turns:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        for role in roles:
            initial = (role or "")[:1]
            if self.initial is not None and self.initial + initial not in IN_TURN:
                self.counts["illegal"] += 1
            self.initial = initial
        self.counts["blank"] += kinds.count(BLANK)
        self.counts["duplicate"] += kinds.count(DUPLICATE)
        self.counts["truncated"] += sum(map(str.isupper, kinds))
        of_turns = edits.replace(INSERT, "")
        self.counts["cost"] += sum(map(COST.__getitem__, edits)) + sum(TRUNCATED_COST for k, e in zip(kinds, of_turns) if k.isupper() and e != DELETE)
        self.edits.append(edits)
        for role, text in mended(roles, texts, kinds, edits, state):
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        if self.distinct:
            self.counts["gaps"] = self.last - self.first + 1 - self.distinct
        return self.conv_id, *self.counts.values(), "".join(self.edits), self.digest.hexdigest()


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal (neighbours
    out of turn), cost, audit (all edits) and repaired_sha256 (of ``role:text`` lines) from ``repair_conversations``.

    Conversations in several chunks are read in order by one task each, chunk by chunk: a digest can't be cut.
    """
    schema = T.StructType([repaired.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    types = [pa.int64()] * len(COUNTS) + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            ids = batch.column("conv_id")
            columns = [batch.column(c).to_pylist() for c in ("turns", "roles", "texts", "kinds", "edits", "state")]
            for conv_id, *chunk in zip(ids.to_pylist(), *columns):
                if report is None or conv_id != report.conv_id:
                    done += [report] if report else []
                    report = _Report(conv_id)
                report.add(*chunk)
            if done:
                yield _batch(done, ids.type)
        if report:
            yield _batch([report], ids.type)

    def _batch(reports: list[_Report], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*(r.row() for r in reports)), [id_type, *types])], names=schema.names)

    narrow = repaired.select("conv_id", "part", "number", "loose", F.col("rows.turn").alias("turns"), F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"), "kinds", "edits", "state")
    in_order = narrow.where("loose").repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return narrow.where(~F.col("loose")).mapInArrow(run, schema).union(in_order.mapInArrow(run, schema))
