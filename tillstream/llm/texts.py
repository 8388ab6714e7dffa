"""Texts of an Arrow batch as flat numpy arrays, and annotation of whole rows.

Operators that need imperative work see the texts of a batch as one byte array
with bounds, in pieces of a few hundred kilobytes, so that memory depends on the piece
(or on the longest single document), never on the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 19

#: Lower case for A-Z only; every other byte stays as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Bytes of words made of letters and digits: 0-9, a-z and all non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Bytes of words parted by ASCII white space.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[32, *range(9, 14)]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def annotate(docs: DataFrame, result: T.StructType, function: Callable[[pa.Array], pa.StructArray], text: str = "text") -> DataFrame:
    """Every row of ``docs`` as struct ``row``, beside ``result``: what ``function`` makes of the batch's texts.

    Packing the row keeps extra columns out of the way, whatever their names.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            if len(rows):
                yield pa.RecordBatch.from_arrays([rows, function(rows.field(text))], names=["row", "result"])

    return packed.mapInArrow(run, T.StructType([T.StructField("row", packed.schema["row"].dataType), T.StructField("result", result)]))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of whole texts of about ``limit`` bytes; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    inside = letters[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = int(_STEP)) -> np.ndarray:
    """A 64-bit fingerprint of ``codes[start:end]`` for every span, from running sums of a rolling polynomial."""
    n = len(codes) + 1
    powers = np.full(n, np.uint64(step | 1))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(n, np.uint64(pow(step | 1, -1, 1 << 64)))
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    return span_codes(_BYTE_CODES[data], starts, ends)
