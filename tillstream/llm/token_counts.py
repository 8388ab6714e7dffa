"""Tokens per document under a unigram vocabulary, without tokenising each word anew.

The distinct pre-tokens of a stretch of texts form a trie.  Walking it depth first
computes the best segmentation score of every prefix once, however many words share it;
the token count at a word's last letter is stored and looked up for each occurrence.
"""

from __future__ import annotations

import math
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillstream.llm import texts

#: Texts share one trie up to so many bytes; stored counts are dropped beyond so many words.
SHARED_BYTES = 1 << 22
STORED_WORDS = 500_000
PRE_TOKEN = re.compile(r" ?\S+|\s")
SPACE = "▁"


def vocabulary_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece model, by its rank (Zipf's law)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(pieces)}


def terminal_counts(words: set[str], scores: dict[str, float], longest: int, unknown: float) -> dict[str, int]:
    """Tokens of each word in its best segmentation.

    Sorted words are the depth-first walk of their trie: what two neighbours share is computed already.
    A character that no piece covers counts as its UTF-8 bytes, each at the score ``unknown``.
    """
    counts = {}
    path = [(0.0, 0)]
    last = ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best, tokens = path[end - 1]
            best, tokens = best + n_bytes * unknown, tokens + n_bytes
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and path[start][0] + score > best:
                    best, tokens = path[start][0] + score, path[start][1] + 1
            path.append((best, tokens))
        counts[word] = path[-1][1]
        last = word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with a struct ``result``: n_pretokens and n_tokens of its whole text.

    ``vocabulary`` is the path of a SentencePiece model, read on the driver; its pieces are broadcast.  Null
    and empty texts have no tokens.  Repeated rows are counted each; an empty table gives an empty result.
    """
    scores = vocabulary_scores(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((scores, max(map(len, scores)), 2 * min(scores.values())))
    stored: dict[str, int] = {}

    def count(column: pa.Array) -> pa.StructArray:
        n_pretokens, n_tokens = [], []
        for first, _, bounds in texts.pieces(column, SHARED_BYTES):
            rows = column.slice(first, len(bounds) - 1).to_pylist()
            found = [PRE_TOKEN.findall(" " + text) if text else [] for text in rows]
            if len(stored) > STORED_WORDS:
                stored.clear()
            new = {t: SPACE + t[1:] if t[0] == " " else t for t in set().union(*found) - stored.keys()}
            counts = terminal_counts(set(new.values()), *shared.value)
            stored.update((t, counts[w]) for t, w in new.items())
            n_pretokens += map(len, found)
            n_tokens += (sum(map(stored.__getitem__, tokens)) for tokens in found)
        return pa.StructArray.from_arrays([pa.array(n_pretokens, pa.int64()), pa.array(n_tokens, pa.int64())], names=["n_pretokens", "n_tokens"])

    return texts.annotate(docs, T.StructType([T.StructField("n_pretokens", T.LongType()), T.StructField("n_tokens", T.LongType())]), count)
