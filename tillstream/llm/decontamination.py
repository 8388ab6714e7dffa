"""Find benchmark passages in training documents with suffix arrays.

Every shard of training texts gets a suffix array of its word positions; each suffix
of each benchmark item is looked up in it by binary search, which yields the longest
verbatim matches and where they are.  Only words that occur in the benchmark can take
part in a match, so positions without a long enough run of such words stay out of the array.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts

#: Words of a match that counts; an item with fewer words must occur whole.
WINDOW = 13
#: A document is contaminated when at least one word in so many is part of a match.
ONE_IN = 20
#: Benchmark characters searched for at once; a larger benchmark is searched in several rounds.
BLOCK_CHARS = 32_000_000

#: A suffix of the benchmark is looked up in a shard only if its first words, so many, occur there together.
HEAD = 8
HEAD_BITS = 22

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("item_word", T.LongType()),
    T.StructField("doc_word", T.LongType()), T.StructField("n_words", T.LongType())])
RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])


def benchmark_suffixes(items: list[tuple[str, str]], window: int) -> SimpleNamespace:
    """The benchmark's suffixes as numbered words, cut to the window; each names its item, word and length."""
    data, bounds = _flat([text for _, text in items])
    starts, ends, first = texts.word_bounds(data, bounds, texts.LETTERS)
    codes = texts.word_codes(data, starts, ends)
    vocabulary, numbers = np.unique(codes, return_inverse=True)
    lengths = np.diff(first)
    item = np.repeat(np.arange(len(items)), lengths)
    word = np.arange(len(codes)) - np.repeat(first[:-1], lengths)
    length = np.minimum(window, lengths)[item]
    whole = word + length <= lengths[item]
    padded = np.concatenate([numbers + 1, np.zeros(window, dtype=np.int64)])
    at = np.flatnonzero(whole)
    item, word, length = item[at], word[at], length[at]
    grid = padded[at[:, None] + np.arange(window)]
    beyond = np.arange(window) >= length[:, None]
    low, high = _keys(np.where(beyond, 0, grid)), _keys(np.where(beyond, 2**32 - 1, grid))
    shortest = int(length.min()) if len(at) else 0
    short = np.flatnonzero(length < HEAD)
    long = np.flatnonzero(length >= HEAD)
    return SimpleNamespace(short=short, long=long, heads=_heads(padded, at[long]),
                           window=window, names=[name for name, _ in items], vocabulary=vocabulary, item=item, word=word,
                           length=length, low=low, high=high, shortest=shortest)


def _heads(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A small code of the first words from each position on."""
    code = np.zeros(len(at), dtype=np.uint64)
    for offset in range(HEAD):
        code = texts.mixed(code + numbers[at + offset].astype(np.uint64) + np.uint64(offset + 1))
    return (code >> np.uint64(64 - HEAD_BITS)).astype(np.int32)


def search(suffixes: SimpleNamespace, numbers: np.ndarray, doc: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, suffix) of all matches in a shard of numbered words; 0 is a word no item has."""
    n = len(numbers)
    breaks = np.where(numbers == 0, np.arange(n), n)
    run = np.minimum(np.minimum.accumulate(breaks[::-1])[::-1], ends[doc]) - np.arange(n)
    at = np.flatnonzero(run >= suffixes.shortest)
    if not len(at):
        return at, at
    offsets = np.arange(suffixes.window)
    padded = np.concatenate([numbers, np.zeros(suffixes.window, dtype=numbers.dtype)])
    keys = _keys(np.where(offsets < run[at][:, None], padded[at[:, None] + offsets], 0))
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    present = np.zeros(1 << HEAD_BITS, dtype=bool)
    present[_heads(padded, at[run[at] >= HEAD])] = True
    wanted = np.concatenate([suffixes.short, suffixes.long[present[suffixes.heads]]])
    left, right = np.searchsorted(array, suffixes.low[wanted], side="left"), np.searchsorted(array, suffixes.high[wanted], side="right")
    count = right - left
    found = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
    return at[order[left[found] + within]], wanted[found]


def _flat(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [v.encode() for v in values]
    data = texts.ASCII_LOWER[np.frombuffer(b"".join(parts), dtype=np.uint8)]
    return data, np.cumsum([0, *map(len, parts)])


def _keys(grid: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    rows = np.ascontiguousarray(grid.astype(">u4"))
    return rows.view(f"V{4 * grid.shape[1]}").ravel()


def _matches(suffixes: SimpleNamespace, texts_: pa.Array) -> pa.StructArray:
    n_words, n_hit, counts, columns = [], [], [], [[], [], [], []]
    for _, data, bounds in texts.pieces(texts_):
        data = texts.ASCII_LOWER[data]
        starts, ends, first = texts.word_bounds(data, bounds, texts.LETTERS)
        codes = texts.word_codes(data, starts, ends)
        found = np.minimum(np.searchsorted(suffixes.vocabulary, codes), max(0, len(suffixes.vocabulary) - 1))
        numbers = np.where(suffixes.vocabulary[found] == codes, found + 1, 0) if len(suffixes.vocabulary) else np.zeros(len(codes), dtype=np.int64)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        at, suffix = search(suffixes, numbers, doc, first[1:]) if suffixes.shortest else (np.zeros(0, dtype=np.int64),) * 2
        covered = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + suffixes.length[suffix], -1)
        hits = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
        # Matches of neighbouring suffixes on one diagonal are one longer match.
        item, word, length = suffixes.item[suffix], suffixes.word[suffix], suffixes.length[suffix]
        order = np.lexsort((at, at - word, item, doc[at]))
        at, item, word, length = at[order], item[order], word[order], length[order]
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (at[1:] != at[:-1] + 1) | (word[1:] != word[:-1] + 1) | (item[1:] != item[:-1]) | (doc[at[1:]] != doc[at[:-1]])
        head = np.flatnonzero(opens)
        size = np.diff(np.append(head, len(at))) - 1 + length[head]
        n_words.append(np.diff(first))
        n_hit.append(np.diff(hits[first]))
        counts.append(np.bincount(doc[at[head]], minlength=len(bounds) - 1))
        for column, values in zip(columns, (item[head], word[head], at[head] - first[doc[at[head]]], size)):
            column.append(values)
    item, word, start, size = (np.concatenate(c) for c in columns)
    names = pa.array(suffixes.names, pa.string()).take(pa.array(item))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    found = pa.StructArray.from_arrays([names, *map(pa.array, (word, start, size))], names=MATCH.names)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)), pa.ListArray.from_arrays(pa.array(bounds), found)], names=RESULT.names)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with n_words, n_hit, n_items, items_sha256, contaminated and matches.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A word is hit when it lies
    in an occurrence of ``window`` consecutive words of an item, or of a whole shorter item.  ``matches``
    lists the longest verbatim matches with their places in item and document.

    The items are broadcast, ``block_chars`` characters at a time at most: a larger benchmark is searched in
    rounds over the documents.  Null texts have no words; null item ids take part without a name.  Repeated
    rows are judged each, repeated items count once by their id, empty tables give no hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rounds = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = None
    for block in range(rounds):
        part = items if rounds == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == block)
        suffixes = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes([tuple(r) for r in part.toLocalIterator()], window))
        if found is None:
            found = texts.annotate(docs, RESULT, lambda t, s=suffixes: _matches(s.value, t)).select("row", "result.*")
        else:
            found = texts.annotate(found.select("row.*", F.struct("n_words", "n_hit", "matches").alias("earlier_matches")), RESULT,
                                   lambda t, s=suffixes: _matches(s.value, t))
            earlier = F.col("row.earlier_matches.matches")
            found = found.select(F.col("row").dropFields("earlier_matches").alias("row"), "result.n_words", "result.n_hit",
                                 F.concat(earlier, "result.matches").alias("matches"))
    if rounds > 1:  # the words hit in any round: the union of all matched spans
        spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
        union = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda s, m: F.struct(
            (s.n + F.greatest(F.lit(0), m.b - F.greatest(m.a, s.end))).alias("n"), F.greatest(s.end, m.b).alias("end")))
        found = found.withColumn("n_hit", union.n)
    names = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return found.select(
        "row", "n_words", "n_hit", F.size(names).cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that no benchmark item contaminates, with all their columns."""
    return benchmark_matches(docs, benchmark).where(~F.col("contaminated")).select("row.*")
