"""Find every stretch of text whose fixed-length windows occur in an earlier document.

A window of ``length`` units (words or bytes) is looked for in levels of growing length.
First only sampled windows of about half the length count: in each full window the half window
with the least fingerprint, so equal full windows always share a sample and a few in a hundred
positions are enough.  Samples that occur once in the corpus end there.  Where a sample is
repeated, the full windows around it are compared as a whole run.  Where documents part, the
same is done with samples of four fifths of the length, and only what is left, at the very edges
of shared passages, is compared window by window.  The result is exact.

Each batch first settles what it can see itself and passes on one representative, so the
most common passage puts a few rows per batch, not one per document, on any key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts
from tillstream.llm.checkpoints import settled

#: Second and third fingerprints, independent of the default one.
_SECOND, _THIRD = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_PLACE = np.uint64((1 << 28) - 1)

#: How a run of windows is known: asked for, repeated as a whole, or to be compared window by window.
ASK, WHOLE, APART = 0, 1, 2

_COLUMNS = ("sample", "run", "doc", "row_key", "start", "n", "kind")
_TYPES = (np.int64, np.int64, np.int64, np.int64, np.int32, np.int32, np.int8)


def units(data: np.ndarray, bounds: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a piece's words or bytes, and the index of each text's first one."""
    if unit == "byte":
        return texts._BYTE_CODES[data], bounds
    starts, ends, first = texts.word_bounds(data, bounds, texts.VISIBLE)
    return texts.word_codes(data, starts, ends), first


def _runs(codes: np.ndarray, first: np.ndarray, length: int, half: int, asked: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share a sample: (text, start, number, sample code, run code).

    ``asked`` tells for every unit whether the window that starts there counts; without it all do.
    """
    last = len(codes) - length + 1
    if last <= 0:
        return (np.zeros(0, dtype=np.int64),) * 5
    at = np.arange(len(codes) - half + 1)
    samples = texts.span_codes(codes, at, at + half)
    least = (samples & ~_PLACE) | at.astype(np.uint64)
    span = length - half + 1
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:last]
    valid = np.arange(last) + length <= first[text + 1]
    if asked is not None:
        valid &= asked[:last]
    opens = valid.copy()
    opens[1:] &= ~valid[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(opens)
    ends = np.flatnonzero(valid & ~np.append(valid[1:] & ~opens[1:], False)) + 1
    whole = texts.span_codes(codes, start, ends + length - 1, _SECOND) + (place[start] - start).astype(np.uint64)
    return text[start], start - first[text[start]], ends - start, samples[place[start]].view(np.int64), whole.view(np.int64)


def _settle(t: dict[str, np.ndarray], final: bool) -> dict[str, np.ndarray]:
    """Sort the runs by sample and tell which are repeated, from what is at hand.

    A run with the same content in an earlier document is repeated as a whole.  Where a sample stands in
    different runs, the first of each is compared window by window.  Before the final call one of
    these keeps asking, for the other batches.
    """
    order = np.lexsort((t["doc"], t["run"], t["sample"]))
    for c in t:  # one by one, so that only one column is there twice
        t[c] = t[c][order]
    n = len(order)
    del order
    new_sample = np.ones(n, dtype=bool)
    new_sample[1:] = t["sample"][1:] != t["sample"][:-1]
    new_run = new_sample.copy()
    new_run[1:] |= t["run"][1:] != t["run"][:-1]
    group = np.cumsum(new_sample) - 1
    earliest = t["doc"][np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    apart = (np.bincount(group, weights=new_run) > 1) | (np.bincount(group, weights=t["kind"] == APART) > 0)
    kind = np.where(t["doc"] > earliest, WHOLE, np.where(apart[group], APART, ASK)).astype(np.int8)
    if final:
        # Runs that came as APART are already marked where they were found.
        keep = (kind != ASK) & (t["kind"] != APART)
        return {c: v[keep] for c, v in (t | {"kind": kind}).items()}
    asks = np.flatnonzero(new_sample & apart[group])  # one for each sample that stands in several runs
    return {c: np.concatenate([v, v[asks]]) for c, v in (t | {"kind": kind}).items()} | {"asks": np.concatenate([kind == ASK, np.ones(len(asks), dtype=bool)])}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, so that joins move less than half."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = pa.array([pack(t.as_buffer()) for t in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)


def _texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch, packed or not."""
    column = batch.column("text")
    if not pa.types.is_binary(column.type):
        return column
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_buffer()) for t in column], pa.large_binary()).cast(pa.large_string())


def marked_runs(docs: DataFrame, unit: str, length: int, half: int) -> DataFrame:
    """(row_key, start, n, kind) of repeated runs, from docs (row_key, doc, text).

    With a column ``marks``, only windows of the runs that are to be compared count.
    """
    marked = "marks" in docs.columns
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "row_key"))
            found = [[] for _ in _COLUMNS]
            if marked:
                row, begin, many = _apart(batch.column("marks"))
            for at, data, bounds in texts.pieces(_texts(batch)):
                asked = None
                if marked:
                    here = slice(*np.searchsorted(row, (at, at + len(bounds) - 1)))
                    if here.start == here.stop:
                        continue
                codes, first = units(data, bounds, unit)
                if marked:
                    asked = np.zeros(len(codes), dtype=bool)
                    asked[_spread(first[row[here] - at] + begin[here], many[here])] = True
                text, start, n, code, run = _runs(codes, first, length, half, asked)
                run_columns = (code, run, doc[at + text], key[at + text], start, n, np.zeros(len(n), dtype=np.int8))
                for parts, kind, column in zip(found, _TYPES, run_columns):
                    parts.append(column.astype(kind, copy=False))
            if not found[0]:
                continue
            table = {}
            for c in reversed(_COLUMNS):  # parts are let go as soon as they are joined
                table[c] = np.concatenate(found.pop())
            table = _settle(table, final=False)
            asks = table.pop("asks")
            # Marks travel with the rows of their document, questions by their sample.
            bucket = np.where(asks, table["sample"], table["row_key"]).view(np.uint64) % np.uint64(buckets)
            order = np.lexsort((table["start"], table["row_key"], ~asks, bucket))
            bucket, asks = bucket[order], asks[order]
            table = {c: table.pop(c)[order] for c in _COLUMNS}
            head = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
            ends = pa.array(np.append(head, len(bucket)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (*table.values(), asks.astype(np.int8))]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[head].astype(np.int32)), *lists], names=["bucket", *_COLUMNS, "asks"])

    def answer(table: pa.Table) -> pa.Table:
        flat = {c: pa.chunked_array([x.flatten() for x in table.column(c).chunks]).to_numpy() for c in (*_COLUMNS, "asks")}
        asks = flat.pop("asks") == 1
        answers = _settle({c: v[asks] for c, v in flat.items()}, final=True)
        return pa.table({c: np.concatenate([flat[c][~asks], answers[c]]) for c in ("row_key", "start", "n", "kind")})

    schema = "bucket int, sample array<long>, run array<long>, doc array<long>, row_key array<long>, start array<int>, n array<int>, kind array<tinyint>, asks array<tinyint>"
    return docs.mapInArrow(sample, schema).groupBy("bucket").applyInArrow(answer, "row_key long, start int, n int, kind tinyint")


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def _marks(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, number and kind of the marks of a batch."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten()
    return (np.repeat(np.arange(len(column)), counts), *(flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)))


def _apart(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start and number of the runs of a batch that are to be compared, by row."""
    row, start, n, kind = _marks(column)
    return tuple(v[kind == APART] for v in (row, start, n))


def repeated_windows(texts_and_marks: DataFrame, unit: str, length: int) -> DataFrame:
    """(row_key, start) of single windows that occur in an earlier document, among the runs to be compared."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "row_key"))
            row, start, n = _apart(batch.column("finer"))
            found = []
            for at, data, bounds in texts.pieces(_texts(batch)):
                here = (row >= at) & (row < at + len(bounds) - 1)
                if not here.any():
                    continue
                codes, first = units(data, bounds, unit)
                owner = np.repeat(row[here], n[here])
                place = _spread(start[here], n[here])
                begin = first[owner - at] + place
                found.append((texts.span_codes(codes, begin, begin + length).view(np.int64), texts.span_codes(codes, begin, begin + length, _THIRD).view(np.int64),
                              doc[owner], key[owner], place))
            if not found:
                continue
            a, b, doc_, key_, place = (np.concatenate(v) for v in zip(*found))
            order = np.lexsort((doc_, b, a))
            a, b, doc_, key_, place = (v[order] for v in (a, b, doc_, key_, place))
            new = np.ones(len(a), dtype=bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            known = doc_ > doc_[np.flatnonzero(new)][np.cumsum(new) - 1]
            # What this batch has settled needs no company: it goes by its own place.
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (np.where(known, key_, a), np.where(known, place, b), doc_, key_, place.astype(np.int32), known)],
                names=["a", "b", "doc", "row_key", "start", "known"])

    found = texts_and_marks.mapInArrow(windows, "a long, b long, doc long, row_key long, start int, known boolean")
    earliest = F.min("doc").over(Window.partitionBy("a", "b", "known"))
    return found.withColumn("earliest", earliest).where(F.col("known") | (F.col("earliest") < F.col("doc"))).select("row_key", "start")


def remove_repeats(docs: DataFrame, unit: str, length: int, half: int) -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept_sha256, kept) for every row of ``docs`` (doc_id, text).

    Removed is every unit covered by a window of ``length`` units that also starts in a document with a smaller
    doc_id, judged on the texts as given.  ``kept`` is what remains as bytes; words are joined by one space.
    Null texts are empty.  Rows that share a doc_id never remove from each other; rows without a doc_id come
    after all others.  An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    runs = F.collect_list(F.struct("start", "n", "kind"))
    marks = settled(marked_runs(rows.select("row_key", "doc", "text"), unit, length, half).groupBy("row_key").agg(runs.alias("marks")))
    # All steps below read the same columns, so that Spark moves the packed texts once for all of them.
    packed = rows.mapInArrow(_pack, T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in rows.schema]))
    marked = packed.join(marks, "row_key", "left")
    finer = marked_runs(marked, unit, length, length * 4 // 5).groupBy("row_key").agg(runs.alias("finer"))
    marked = marked.join(finer, "row_key", "left")
    single = repeated_windows(marked, unit, length)
    single = single.groupBy("row_key").agg(F.collect_list(F.struct("start", F.lit(1).alias("n"), F.lit(WHOLE).cast("tinyint").alias("kind"))).alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            marks = [np.concatenate(v) for v in zip(*(_marks(batch.column(c)) for c in ("marks", "finer", "single")))]
            row, start, n = (v[marks[3] == WHOLE] for v in marks[:3])
            order = np.argsort(row, kind="stable")
            row, start, n = row[order], start[order], n[order]
            found = []
            for at, data, bounds in texts.pieces(_texts(batch)):
                here = slice(*np.searchsorted(row, (at, at + len(bounds) - 1)))
                if unit == "byte":
                    starts, ends, first = None, None, bounds
                else:
                    starts, ends, first = texts.word_bounds(data, bounds, texts.VISIBLE)
                edges = np.zeros(first[-1] + 1, dtype=np.int64)
                begin = first[row[here] - at] + start[here]
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + n[here] + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                for a, b in zip(first[:-1], first[1:]):
                    out = gone[a:b]
                    if unit == "byte":
                        kept = data[a:b][~out].tobytes()
                    else:
                        stay = np.flatnonzero(~out) + a
                        kept = b" ".join([data[s:e].tobytes() for s, e in zip(starts[stay], ends[stay])])
                    spans = int(out[:1].sum()) + int((out[1:] & ~out[:-1]).sum())
                    found.append((int(b - a), int(out.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, t) for v, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                names=["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256", "kept"])

    return marked.join(single, "row_key", "left").mapInArrow(
        cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_units long, n_removed long, n_spans long, kept_sha256 string, kept binary")
