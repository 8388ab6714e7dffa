"""Near duplicates by Order MinHash, verified by banded alignment.

Every run of five words is a k-mer, labelled with its occurrence in the text.  A sketch holds the
few k-mers with the least hash values in the order of the text, so texts share sketches
when they have the same k-mers in the same order.  Documents that share one are compared
by aligning their k-mers within the band that the threshold allows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts
from tillstream.llm.checkpoints import settled
from tillstream.llm.links import components

WORDS = 5
SIMILARITY = 0.8
#: Sketches per text and k-mers per sketch: a pair at the threshold shares none with a chance of about 1 in 1000.
SKETCHES, PICKED = 12, 3
#: Texts that share a sketch are compared in blocks of about so many texts and packed bytes.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 22
#: k-mers counted at a time when two blocks are compared.
COLUMNS = 8192

_SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64)
_TURNS = np.random.default_rng(6).integers(1, 2**63, PICKED, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def labelled_kmers(codes: np.ndarray) -> np.ndarray:
    """A distinct code for each k-mer of a text's words; a text of fewer words is one k-mer.

    A k-mer's first occurrence has the same code in every text, whether or not the text repeats any.
    """
    if not len(codes):
        return codes
    k = min(WORDS, len(codes))
    at = np.arange(len(codes) - k + 1)
    kmers = texts.span_codes(codes, at, at + k)
    order = np.argsort(kmers, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = kmers[order[1:]] != kmers[order[:-1]]
    if new.all():
        return kmers
    labels = np.empty(len(order), dtype=np.uint64)
    labels[order] = at - np.flatnonzero(new)[np.cumsum(new) - 1]
    return np.where(labels, texts.mixed(kmers + labels * _STEP), kmers)


def sketches(kmers: np.ndarray) -> np.ndarray:
    """Order MinHash sketches, one code each."""
    if not len(kmers):
        return np.zeros(0, dtype=np.int64)
    picked = min(PICKED, len(kmers))
    ranks = texts.mixed(kmers[None, :] ^ _SEEDS[:, None])
    least = np.sort(np.argpartition(ranks, picked - 1, axis=1)[:, :picked], axis=1)
    return texts.mixed((kmers[least] * _TURNS[:picked]).sum(axis=1, dtype=np.uint64) ^ _SEEDS).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """k-mers aligned in order, over all of both texts; 0 where they cannot reach ``least``.

    At that similarity the texts have too few other k-mers to shift a pair beyond the band.
    """
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    i = np.flatnonzero(b[order[at]] == a)
    j = order[at[i]]
    total = len(a) + len(b)
    band = total * (1 - least) / (1 + least) + 1
    j = j[np.abs(i - j) <= band]
    if len(j) < least * (total - len(j)):
        return 0.0
    if (j[1:] < j[:-1]).any():
        ends: list[int] = []  # least last place of an ascending row of each length
        for place in j.tolist():
            at_ = bisect_left(ends, place)
            ends[at_:at_ + 1] = [place]
        return len(ends) / (total - len(ends))
    return len(j) / (total - len(j))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = texts.ASCII_LOWER[data]
    starts, ends, first = texts.word_bounds(data, bounds, texts.LETTERS)
    return texts.word_codes(data, starts, ends), first


def _node(codes: np.ndarray) -> bytes | None:
    """Identity of a text's words: 128 bits."""
    ends = np.array([len(codes)])
    return b"".join(texts.span_codes(codes, ends * 0, ends, step).tobytes() for step in (int(_STEP), 0xD6E8FEB86659FD93)) if len(codes) else None


def _sketch(column: pa.Array) -> pa.StructArray:
    nodes, found = [], []
    for _, data, bounds in texts.pieces(column):
        codes, first = _words(data, bounds)
        for a, b in zip(first[:-1], first[1:]):
            nodes.append(_node(codes[a:b]))
            found.append(sketches(labelled_kmers(codes[a:b])))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), pa.array(np.concatenate(found)))
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), lists, pa.array([pack((t or "").encode()) for t in column.to_pylist()], pa.binary())], names=["node", "sketches", "packed"])


def _kmers_of(packed: bytes) -> np.ndarray:
    text = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)
    return labelled_kmers(_words(text, np.array([0, len(text)]))[0])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similar ones of given pairs."""
    last: tuple[bytes, np.ndarray] = (b"", np.zeros(0, dtype=np.uint64))
    for batch in batches:
        similar = []
        for packed, head in zip(batch.column("packed"), batch.column("head_packed")):
            head = head.as_py()
            if head != last[0]:
                last = (head, _kmers_of(head))
            similar.append(aligned_similarity(_kmers_of(packed.as_py()), last[1]) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("head")], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _common(kmers: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many k-mers each text of ``rows`` has in common with each of ``columns``."""
    codes, owner = np.concatenate(kmers), np.repeat(np.arange(len(kmers)), [len(k) for k in kmers])
    _, code, n = np.unique(codes, return_inverse=True, return_counts=True)
    owner, code = owner[n[code] > 1], (np.cumsum(n > 1) - 1)[code[n[code] > 1]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        a, b = np.searchsorted(code, (first, first + COLUMNS))
        has = np.zeros((len(kmers), min(COLUMNS, int(code[-1]) + 1 - first)), dtype=np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        total += has[rows] @ has[columns].T
    return total


def _compare_blocks(group: pa.Table) -> pa.Table:
    """Links between texts of two blocks, or within one, that are not connected yet."""
    nodes, root = group.column("node").to_pylist(), np.unique(np.array(group.column("root").to_pylist(), dtype=object), return_inverse=True)[1]
    links = []
    if root.any():
        kmers = [_kmers_of(packed.as_py()) for packed in group.column("packed")]
        size, block = np.array([len(k) for k in kmers]), group.column("block").to_numpy()
        rows, columns = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        common = _common(kmers, rows, columns)
        near = (common >= SIMILARITY * (size[rows][:, None] + size[columns] - common) - 0.01) & (root[rows][:, None] != root[columns])
        for i, j in zip(*np.nonzero(near)):
            a, b = rows[i], columns[j]
            if root[a] != root[b] and (a < b or block[a] != block[b]) and aligned_similarity(kmers[a], kmers[b]) >= SIMILARITY:
                links.append((nodes[a], nodes[b]))
                root[root == root[b]] = root[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _connected(nodes: DataFrame) -> DataFrame:
    """(node, root) for those of ``nodes`` (node, sketches, packed) that are similar to another.

    Each text is first compared with one text of every sketch it shares, which connects most families.  Where the
    texts of a sketch are still not all connected, every two that are not are compared, block by block.
    """
    packed = nodes.select("node", "packed")
    shared = nodes.select("node", F.octet_length("packed").alias("bytes"), F.explode("sketches").alias("sketch"))
    heads = shared.groupBy("sketch").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = shared.join(heads, "sketch").where("node <> head").select("node", "head").distinct()
    found = components(pairs.join(packed, "node").join(packed.select(F.col("node").alias("head"), F.col("packed").alias("head_packed")), "head").mapInArrow(
        _compare, "a binary, b binary"))

    # A sketch of two texts is settled, and sketches with the same texts are compared once.
    members = shared.join(heads.where("n > 2").select("sketch"), "sketch").join(found, "node", "left").select("sketch", "node", "bytes", F.coalesce("root", "node").alias("root"))
    open_ = members.groupBy("sketch").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("texts"), F.sum(F.xxhash64("node") % 1000003).alias("sum"),
                                          F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES))
    open_ = open_.groupBy("n", "texts", "sum").agg(F.min("sketch").alias("sketch"), F.first(blocks).alias("blocks"))
    placed = members.select("sketch", "node", "root").join(open_.select("sketch", "blocks"), "sketch").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "sketch", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root")
    more = met.join(packed, "node").groupBy("sketch", "low", "high").applyInArrow(_compare_blocks, "a binary, b binary")
    return components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def _classes(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with the root of its class: null for a text without words."""
    sketch = T.StructType([T.StructField("node", T.BinaryType()), T.StructField("sketches", T.ArrayType(T.LongType())), T.StructField("packed", T.BinaryType())])
    rows = texts.annotate(docs, sketch, _sketch)
    nodes = settled(rows.where("result.node is not null").groupBy("result.node").agg(F.first("result.sketches").alias("sketches"), F.first("result.packed").alias("packed")))
    return rows.select("row", "result.node").join(_connected(nodes), "node", "left").select("row", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (struct ``row`` with doc_id and text) with class_id and class_size.

    Documents are linked when at least 0.8 of the runs of five words (A-Z lower-cased, punctuation left out)
    of both texts align; classes are what links connect, named by their least doc_id.  Texts with the same
    words are one node, however many there are.  Nodes that share a sketch are
    compared until all of them are connected or every two are known to differ.  Texts without words, null ones included, stay
    alone: their class is their own doc_id.  Repeated rows share a class; an empty table gives an empty result.
    """
    keyed = _classes(docs)
    classes = keyed.where("root is not null").groupBy("root").agg(F.min("row.doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return keyed.join(classes, "root", "left").select(
        "row", F.when(F.col("root").isNull(), F.col("row.doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id, with all its columns.

    A document is a doc_id with a text: other texts under the same doc_id, or without one, are judged on their
    own.  A null doc_id stays only where the class has no other; of several texts under the least doc_id, the
    one with the least SHA-256 stays.  Rows that repeat both the doc_id and the text of a document that stays are kept.
    """
    digest = F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
    document = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), digest.alias("digest"))
    members = settled(_classes(docs.select("doc_id", "text")).where("root is not null").select("root", document.alias("document")).distinct())
    stays = members.groupBy("root").agg(F.min("document").alias("stays"), F.count("*").alias("n")).where("n > 1")
    others = members.join(stays, "root").where("document <> stays").select(F.col("document.doc_id").alias("dropped"), F.col("document.digest").alias("dropped_digest"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return packed.join(others, F.col("row.doc_id").eqNullSafe(F.col("dropped")) & (digest == F.col("dropped_digest")), "left_anti").select("row.*")
