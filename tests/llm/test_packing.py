"""Packed sequences hold every token of every document once, in order."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: White space of all kinds, other scripts, names of special tokens, empty and long texts; made up for the test.
TEXTS = ["a  b   c\u3000 d \u3000x", " lead", "trail ", "x\n\n y \n z\x85 \x1c q", None, "", "don't <|endoftext|> stop", "\u00e9t\u00e9 \u4f60\u597d \U0001f600 !!",
         "x" + " " * 20_000 + "y", "word " * 30_000 + "end", "a " + "b" * 12_000, "same text", "same text", "\xa0 nbsp\xa0 x"]


def test_sequences_hold_all_tokens(spark, vocabulary):
    rows = [(i, text, f"s{i}", "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids string").repartition(3)
    pieces = packing.packed_pieces(docs, vocabulary, length=64).persist()
    exact = Tokenizer.from_file(vocabulary)
    exact.encode_special_tokens = True
    want = {i: [*exact.encode(text or "", add_special_tokens=False).ids, packing.END_ID] for i, text, *_ in rows}
    found: dict = {}
    for p in sorted(pieces.collect(), key=lambda p: p.start):
        ids = np.frombuffer(bytes(p.ids), dtype="<u4").tolist()
        assert len(ids) == p.length <= 64 and p.start == len(found.get(p.row.doc_id, [])) and p.doc_tokens == len(want[p.row.doc_id])
        found.setdefault(p.row.doc_id, []).extend(ids)
    assert found == want
    sequences = packing.training_sequences(pieces, length=64, pad_id=7).orderBy("sequence_id").collect()
    total = sum(map(len, want.values()))
    assert [s.sequence_id for s in sequences] == list(range(-(-total // 64))) and all(s.n_tokens == 64 for s in sequences[:-1])
    stream = np.frombuffer(b"".join(bytes(s.ids) for s in sequences), dtype="<u4")
    assert len(stream) == 64 * len(sequences) and (stream[total:] == 7).all()
    for p in pieces.where(F.col("row.doc_id") == 9).collect():
        at = p.sequence_id * 64 + p.offset
        assert stream[at:at + p.length].tolist() == want[9][p.start:p.start + p.length]


def test_an_empty_table_gives_no_pieces(spark, vocabulary):
    pieces = packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string"), vocabulary)
    assert pieces.collect() == [] and packing.training_sequences(pieces).collect() == []
