"""Mend conversations whose turns are blank, repeated, cut off or out of turn, with the cheapest edits.

Rank-convergence parallel Viterbi.  A repaired conversation may open with a system turn; then user and
assistant take turns, and the assistant has the last word.  Conversations are sorted and cut into chunks, so one
of any length is spread over tasks.  Costs to the end are computed backwards in every chunk at once, from a
guess for what follows it; chunks whose guess was wrong by more than a constant are run again until none is.
With these costs every chunk picks its edits from the front.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm.checkpoints import settled

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What was said last: nothing, a system, a user or an assistant turn; and what a new turn makes of it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost to end a conversation after each of them.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
BLANK, DUPLICATE = "xy"
_SPACE = " \t\n\x0b\x0c\r"


def _moves(kind: str) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state the edits of one turn as (edit, cost, next state), cheapest letters first.

    ``kind`` is the initial of the turn's role (o: any other), a capital if its text is cut off, or x or y if it must go.
    """
    late = TRUNCATED_COST if kind.isupper() else 0
    kept = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}.get(kind.lower(), {})
    found = []
    for state in range(4):
        moves = [(DELETE, DELETE_COST, state)]
        if kind not in (BLANK, DUPLICATE):
            moves += [(KEEP, late, kept[state])] if state in kept else []
            moves.append((REROLE, late + REROLE_COST, NEXT[state]))
        found.append(tuple(moves))
    return tuple(found)


MOVES = {kind: _moves(kind) for kind in "suaoSUAO" + BLANK + DUPLICATE}


def _before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end before a turn, for each state, from that after it."""
    costs = [min(cost + after[state] for _, cost, state in moves) for moves in MOVES[kind]]
    once = [min(c, INSERT_COST + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(min(c, INSERT_COST + once[NEXT[state]]) for state, c in enumerate(once))


def _head(kinds: str, tail: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end before a chunk, up to a constant."""
    for kind in reversed(kinds):
        tail = _before(kind, tail)
    return tuple(c - min(tail) for c in tail)


def least_edits(kinds: str, tail: tuple[int, ...] | None, state: int) -> tuple[str, int]:
    """The first in alphabetical order of the cheapest edits of a chunk entered in ``state``, and the state after it.

    ``tail`` holds the costs to the end after the chunk, or None at the end of the conversation.
    """
    costs = [tail or AT_END]
    for kind in reversed(kinds):
        costs.append(_before(kind, costs[-1]))
    edits = []
    for kind in kinds:
        now, after = costs.pop(), costs[-1]
        while True:
            options = [(edit, after[to] + cost, to) for edit, cost, to in MOVES[kind][state]]
            options.append((INSERT, now[NEXT[state]] + INSERT_COST, NEXT[state]))
            edit, _, to = min(o for o in options if o[1] == now[state])
            edits.append(edit)
            state = to
            if edit != INSERT:
                break
    while tail is None and AT_END[state]:
        edits.append(INSERT)
        state = NEXT[state]
    return "".join(edits), state


def chunks(turns: DataFrame) -> DataFrame:
    """The turns of each conversation as lists, in order: conv_id, part, number, loose, rows, kinds, keys.

    A chunk is what one batch of sorted rows holds of a conversation; (part, number) orders them.  ``kinds`` has one
    letter for each turn.  The first and last conversation of a batch are ``loose``: they may go on in another
    chunk, so the digests of their turns come along as ``keys``.
    """
    text = F.coalesce(F.rtrim(F.col("text"), F.lit(_SPACE)), F.lit(""))
    role = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    kind = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), role).otherwise(F.upper(role))
    rows = turns.select(F.struct(*[F.col(f"`{c}`") for c in turns.columns]).alias("row"), kind.alias("kind"),
                        F.md5(F.to_json(F.struct("role", "text"))).alias("key"))
    order = ["row.conv_id", "row.turn", "row.role", "row.text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not len(batch):
                continue
            row = batch.column("row")
            runs = pc.run_end_encode(row.field("conv_id"))
            ends = runs.run_ends.to_numpy().astype(np.int32)
            bounds = np.append(np.int32(0), ends)
            owner = np.repeat(np.arange(len(ends)), np.diff(bounds))
            said = batch.column("key").dictionary_encode().indices.to_numpy().astype(np.int64)
            first = np.zeros(len(batch), dtype=bool)
            first[np.unique(owner << 32 | said, return_index=True)[1]] = True
            kinds = np.array(batch.column("kind").to_pylist(), dtype="U1")
            kinds[~first & (kinds != BLANK)] = DUPLICATE
            joined = "".join(kinds.tolist())
            loose = np.zeros(len(ends), dtype=bool)
            loose[[0, -1]] = True
            keys = [batch.column("key").slice(a, b - a).to_pylist() if own else None for a, b, own in zip(bounds, ends, loose)]
            yield pa.RecordBatch.from_arrays(
                [runs.values, pa.array(np.full(len(ends), part)), pa.array(np.full(len(ends), number)), pa.array(loose),
                 pa.ListArray.from_arrays(pa.array(bounds), row), pa.array([joined[a:b] for a, b in zip(bounds, ends)]), pa.array(keys, pa.list_(pa.string()))],
                names=["conv_id", "part", "number", "loose", "rows", "kinds", "keys"])

    row = rows.schema["row"].dataType
    return rows.mapInArrow(run, T.StructType([
        T.StructField("conv_id", row["conv_id"].dataType), T.StructField("part", T.LongType()), T.StructField("number", T.LongType()),
        T.StructField("loose", T.BooleanType()), T.StructField("rows", T.ArrayType(row)), T.StructField("kinds", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType()))]))


def _without_later_copies(loose: DataFrame) -> DataFrame:
    """Loose chunks (conv, part, number, kinds), with turns marked that an earlier chunk of the conversation has."""
    turns = loose.select("conv", "part", "number", F.posexplode("keys").alias("place", "key"))
    firsts = turns.groupBy("conv", "key").agg(F.min(F.struct("part", "number")).alias("first"), F.max(F.struct("part", "number")).alias("last")).where("first < last")
    again = turns.join(firsts, ["conv", "key"]).where(F.struct("part", "number") > F.col("first"))
    again = again.groupBy("part", "number", "conv").agg(F.collect_set("place").alias("again"))
    letters = F.transform(F.split("kinds", ""), lambda kind, i: F.when((kind != BLANK) & F.array_contains("again", i), DUPLICATE).otherwise(kind))
    marked = F.when(F.col("again").isNull(), F.col("kinds")).otherwise(F.array_join(letters, ""))
    return loose.join(again, ["part", "number", "conv"], "left").select("conv", "part", "number", marked.alias("kinds"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _heads(kinds: pd.Series, tail: pd.Series) -> pd.Series:
    return pd.Series([None if k is None else _head(k, tuple(t)) for k, t in zip(kinds, tail)])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _exits(kinds: pd.Series, tail: pd.Series) -> pd.Series:
    """The state after a chunk for each state before it."""
    return pd.Series([[least_edits(k, None if t is None else tuple(t), state)[1] for state in range(4)] for k, t in zip(kinds, tail)])


def stitched(loose: DataFrame) -> DataFrame:
    """Loose chunks with what their neighbours mean for them: tail (costs after the chunk, null at the end) and state before it."""
    order = Window.partitionBy("conv").orderBy("part", "number")
    following = F.lead("head").over(order)
    guess = F.array(*[F.lit(0).cast("long")] * 4)
    end = F.array(*[F.lit(c).cast("long") for c in AT_END])
    table = _without_later_copies(loose).withColumn("tail", F.when(F.lead("part").over(order).isNull(), end).otherwise(guess))
    table = settled(table.withColumn("head", _heads("kinds", "tail")))
    while True:
        checked = table.withColumn("wanted", F.coalesce(following, end))
        wrong = F.col("wanted") != F.col("tail")
        if checked.where(wrong).isEmpty():
            break
        again = checked.withColumn("redo", F.when(wrong, F.col("kinds"))).withColumn("tail", F.col("wanted"))
        table = settled(again.withColumn("head", F.coalesce(_heads("redo", "tail"), "head")).drop("wanted", "redo"))
    table = table.withColumn("tail", F.when(following.isNotNull(), F.col("tail"))).withColumn("exits", _exits("kinds", "tail"))
    in_order = table.repartition("conv").sortWithinPartitions("conv", "part", "number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, NOTHING
        for batch in batches:
            states = []
            for name, exits in zip(batch.column("conv").to_pylist(), batch.column("exits").to_pylist()):
                if name != conv:
                    conv, state = name, NOTHING
                states.append(state)
                state = exits[state]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "number", "conv", "kinds", "tail")), pa.array(states, pa.int64())],
                                             names=["part", "number", "conv", "kinds", "tail", "state"])

    return in_order.mapInArrow(run, "part long, number long, conv string, kinds string, tail array<long>, state long")


@F.pandas_udf(T.StringType())
def _edits(kinds: pd.Series, tail: pd.Series, state: pd.Series) -> pd.Series:
    courses = [(k, None if t is None else tuple(t), int(s)) for k, t, s in zip(kinds, tail, state)]
    found = {chunk: least_edits(*chunk)[0] for chunk in set(courses)}  # many conversations take the same course
    return pd.Series([found[chunk] for chunk in courses], dtype=object)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text and any other columns).

    Result: chunks of conversations, ordered by (part, number), with conv_id, loose (false: the chunk is the whole
    conversation), rows (the turns as given), kinds (one letter a turn: initial of its role, o for others, as a capital if the text does not
    end in ``.``, ``!`` or ``?``; x if it is blank, y if the conversation has it already), state (what was said before the
    chunk) and edits: D deletes a turn, I inserts one without text, K keeps, R gives the turn the role that is due.

    Turns are taken by ``turn``, nulls first, then by role and text.  Null texts are blank, null roles are other roles, and
    turns without a conv_id are one conversation.  An empty table gives an empty result.
    """
    table = settled(chunks(turns))
    # A name that joins without null handling.
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    whole = table.where(~F.col("loose")).select("conv_id", "part", "number", "loose", "rows", "kinds", F.lit(None).cast("array<long>").alias("tail"), F.lit(NOTHING).cast("long").alias("state"))
    loose = table.where("loose").withColumn("conv", conv)
    borders = settled(stitched(loose.select("conv", "part", "number", "kinds", "keys")))
    loose = loose.drop("kinds", "keys").join(borders, ["part", "number", "conv"]).select(*whole.columns)
    return whole.union(loose).withColumn("edits", _edits("kinds", "tail", "state")).drop("tail")


def mended(roles: list, texts: list, kinds: str, edits: str, state: int) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a chunk after its edits."""
    turns = zip(roles, texts, kinds)
    for edit in edits:
        if edit == INSERT:
            state = NEXT[state]
            yield ROLES[state], ""
            continue
        role, text, kind = next(turns)
        if edit != DELETE:
            state = NEXT[state] if edit == REROLE else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[kind.lower()]
            yield (ROLES[state] if edit == REROLE else role), text


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])))
def _mended(roles: pd.Series, texts: pd.Series, kinds: pd.Series, edits: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([[{"role": r, "text": t} for r, t in mended(*chunk)] for chunk in zip(roles, texts, kinds, edits, state)])


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, part, number, place, role, text): the turns of all conversations after ``repair_conversations``, in that order."""
    turns = _mended("rows.role", "rows.text", "kinds", "edits", "state")
    return repaired.select("conv_id", "part", "number", F.posexplode(turns).alias("place", "turn")).select("conv_id", "part", "number", "place", "turn.*")
