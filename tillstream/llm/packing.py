"""Pack documents into training sequences of one length, with no padding between them.

Concatenate and cut: the first pass turns texts into token ids and adds up each partition's
tokens; running sums over these totals say where every partition begins in the one long
stream of all tokens; the second pass cuts that stream into fixed windows.  A document that
crosses a window's border is recorded as one piece on either side.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts
from tillstream.llm.checkpoints import settled

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Texts tokenised together: what repeats among their words is tokenised once.
SHARED_BYTES = 1 << 23
#: GPT-2's rule for words: they are tokenised one by one.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer stretches without a place to cut are left to the slower of the two encoders, which copes with any length.
PLAIN_BYTES = 10_000


def _encoders(vocabulary: str):
    """The tokenizer, a faster encoder with the same vocabulary, and the bytes of each id."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(vocabulary)
    exact.encode_special_tokens = True  # their names in a text are ordinary text
    # Byte-level vocabularies write printable bytes as they are and all others, in order, as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = exact.get_added_tokens_decoder()
    ranks = {bytes(spelled[c] for c in token): i for token, i in exact.get_vocab().items() if i not in special}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return exact, tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), sizes


def _visible_before(data: np.ndarray) -> np.ndarray:
    """For every place in the bytes, and for their end, whether the character before it is surely no white space.

    Lead bytes of characters that could be white space beyond ASCII count as doubtful.
    """
    sure = np.zeros(len(data) + 1, dtype=bool)
    sure[1:] = (data > 32) & (data != 127)
    for lead, back in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3)):
        sure[back:] &= data[:len(data) + 1 - back] != lead
    return sure


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column and where each value begins, with the end of the last."""
    return (np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8),
            np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1])


def _word_ids(encoders, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of distinct words in one row, and where each word's ids begin and how many they are.

    Words that begin with a space and end visibly are encoded as one text: their tokens never join.
    """
    exact, fast, sizes = encoders
    data, at = _flat(words)
    plain = (data[at[:-1]] == 32) & _visible_before(data)[at[1:]] & (np.diff(at) < PLAIN_BYTES)
    joined, places = _flat(words.filter(pa.array(plain)))
    together = fast.encode_to_numpy(joined[places[0]:places[-1]].tobytes().decode(errors="replace"), disallowed_special=())
    ends = np.searchsorted(np.cumsum(sizes[together]), places[1:] - places[0]) + 1
    others = [w.decode(errors="replace") for w in words.filter(pa.array(~plain)).to_pylist()]
    alone = [found.ids for found in exact.encode_batch_fast(others, add_special_tokens=False)]
    n, start = np.zeros((2, len(words)), dtype=np.int64)
    n[plain] = np.diff(ends, prepend=0)
    n[~plain] = [len(ids) for ids in alone]
    start[plain] = ends - n[plain]
    start[~plain] = len(together) + np.cumsum(n[~plain]) - n[~plain]
    return np.concatenate([together, np.array([i for ids in alone for i in ids], dtype=np.uint32)]), start, n


def token_ids(encoders, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one row, each text ended by ``end_id``, and where each text's ids begin.

    Texts are cut before every space that follows a visible character: a byte-level tokenizer starts a new
    word there, whatever surrounds it.  Only distinct pieces are then tokenised.
    """
    cut = (data == 32) & _visible_before(data)[:-1]
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    cuts = np.append(np.flatnonzero(cut), len(data))
    distinct = _binary(data, cuts).dictionary_encode()
    flat, first, sizes = _word_ids(encoders, distinct.dictionary)
    chosen = distinct.indices.to_numpy()
    n = sizes[chosen]
    upto = np.append(0, np.cumsum(n))
    ids = flat[np.repeat(first[chosen] - upto[:-1], n) + np.arange(upto[-1])]
    ends = upto[np.searchsorted(cuts, bounds)]
    return np.insert(ids, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text (struct ``row``), with ``ids`` and its place in the partition.

    ``ids`` are little-endian 32-bit numbers; ``part`` is the partition and ``upto`` its tokens up to and with this row.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, upto = TaskContext.get().partitionId(), 0
        # The broadcast value is this worker's own copy: it keeps the encoders for later tasks.
        if "encoders" not in shared.value:
            shared.value["encoders"] = _encoders(shared.value["vocabulary"])
        for batch in batches:
            for first, data, bounds in texts.pieces(batch.column("text"), SHARED_BYTES):
                ids, starts = token_ids(shared.value["encoders"], data, bounds, end_id)
                rows = batch.column("row").slice(first, len(starts) - 1)
                column = _binary(ids, starts * 4).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows, column, pa.array(np.full(len(rows), part)), pa.array(starts[1:] + upto)], names=["row", "ids", "part", "upto"])
                upto += int(starts[-1])

    return packed.mapInArrow(run, T.StructType([
        T.StructField("row", packed.schema["row"].dataType), T.StructField("ids", T.BinaryType()),
        T.StructField("part", T.LongType()), T.StructField("upto", T.LongType())]))


def packed_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Every document as the pieces that training sequences hold of it.

    ``vocabulary`` is the path of a byte-level tokenizer file, read on the driver.  Result: ``row`` (the other
    columns of ``docs``), start (ids of the document before the piece), length, ids (little-endian 32-bit
    numbers), doc_tokens (``end_id`` included), sequence_id, and offset in that sequence.  All sequences are full
    but the last, so padding is less than one sequence, however many documents there are.

    A null or empty text is the end id alone.  Repeated rows are packed each; an empty table gives an empty
    result.  A text of any length is cut into as many pieces as it fills sequences.
    """
    written = settled(tokenized(docs, vocabulary, end_id, text))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = written.groupBy("part").agg(F.max("upto").alias("tokens"))
    begins = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    # One short row for each partition of the input, so this side is always small.
    placed = written.join(F.broadcast(begins), "part").select("row", "ids", (F.col("begin") + F.col("upto")).alias("end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            data, places = _flat(batch.column("ids").cast(pa.large_binary()))
            tokens = np.diff(places) // 4
            end = batch.column("end").to_numpy()
            begin = end - tokens
            n = (end - 1) // length - begin // length + 1
            owner = np.repeat(np.arange(len(end)), n)
            sequence = begin[owner] // length + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            start = np.maximum(begin[owner], sequence * length)
            stop = np.minimum(end[owner], (sequence + 1) * length)
            # The pieces of a batch follow each other without gaps, so they share its bytes.
            cuts = np.append(places[owner] + 4 * (start - begin[owner]), places[-1])
            pieces = _binary(data, cuts).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(owner)), pa.array(start - begin[owner]), pa.array(stop - start), pieces,
                 pa.array(tokens[owner]), pa.array(sequence), pa.array(start - sequence * length)],
                names=["row", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    numbers = [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    return placed.mapInArrow(run, T.StructType([T.StructField("row", written.schema["row"].dataType), *numbers[:2], T.StructField("ids", T.BinaryType()), *numbers[2:]]))


def training_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """(sequence_id, n_tokens, ids) from the pieces: each sequence's ids in order, filled up with ``pad_id``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.aggregate(parts, F.lit(b""), lambda done, new: F.concat(done, new)).alias("ids"))
    return joined.withColumn("ids", F.rpad("ids", F.lit(4 * length), F.lit(pad_id.to_bytes(4, "little"))))
