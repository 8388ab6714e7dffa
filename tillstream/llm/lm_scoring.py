"""Score documents by masked pseudo-likelihood.

A small network sees two words on either side of a masked word and predicts it.
It is trained on the whole corpus: every task trains on its own documents from common
weights, and Spark averages the results by words seen.  A document's score is the sum
of the log-probabilities of all its words, each given both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts

#: Words are counted in so many hash cells.
CELLS = 1 << 17
#: Network classes: 0 outside the text, the most frequent cells one each, the other cells by frequency.
CLASSES, OWN = 64, 47
#: Places around the masked word, and the width of the hidden layer.
AROUND = (-2, -1, 1, 2)
HIDDEN = 32
BATCH = 4096
ROUNDS = 2
RATE = 0.5

SHAPES = ((len(AROUND) * CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))


def _cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = texts.ASCII_LOWER[data]
    starts, ends, first = texts.word_bounds(data, bounds, texts.VISIBLE)
    return (texts.word_codes(data, starts, ends) % np.uint64(CELLS)).astype(np.int64), first


def word_statistics(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Class of each hash cell and log-probability of the cell within its class, from all words of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in texts.pieces(batch.column(0)):
                total += np.bincount(_cells(data, bounds)[0], minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    counts = np.full(CELLS, 0.5)
    for cell, n in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    order = np.argsort(-counts, kind="stable")
    kind = np.zeros(CELLS, dtype=np.int64)
    kind[order[:OWN]] = np.arange(1, OWN + 1)
    rest = order[OWN:]
    kind[rest] = OWN + 1 + np.clip(np.log2(np.maximum(counts[rest], 1)).astype(np.int64), 0, CLASSES - OWN - 2)
    return kind, np.log(counts / np.bincount(kind, weights=counts, minlength=CLASSES)[kind]).astype(np.float32)


def _contexts(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Row of the input weights for each place around each word; class 0 beyond the text's ends."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(kinds))
    columns = []
    for k, shift in enumerate(AROUND):
        place = at + shift
        inside = (place >= first[doc]) & (place < first[doc + 1])
        columns.append(np.where(inside, kinds[np.clip(place, 0, max(0, len(kinds) - 1))], 0) + k * CLASSES)
    return np.column_stack(columns)


def _forward(weights: list[np.ndarray], contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and score of each class; tanh keeps the scores small enough to be raised as they are."""
    total = weights[0][contexts[:, 0]]
    for place in contexts.T[1:]:
        total += weights[0][place]
    hidden = np.tanh(total + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def _step(weights: list[np.ndarray], contexts: np.ndarray, kinds: np.ndarray, rate: float) -> None:
    """One gradient step on the masked words' classes."""
    hidden, scores = _forward(weights, contexts)
    error = np.exp(scores)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(kinds)), kinds] -= 1
    error /= len(kinds)
    back = (error @ weights[2].T) * (1 - hidden * hidden)
    seen = np.zeros((len(kinds), SHAPES[0][0]), dtype=np.float32)
    np.put_along_axis(seen, contexts, 1, axis=1)
    for weight, slope in zip(weights, (seen.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
        weight -= rate * slope


def _split(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
    return [p.reshape(s).astype(np.float32) for p, s in zip(np.split(flat, ends[:-1]), SHAPES)]


def train(docs: DataFrame, kind: np.ndarray, rounds: int = ROUNDS, rate: float = RATE) -> np.ndarray:
    """Weights after ``rounds`` passes over the corpus, averaged over all tasks after each."""
    flat = np.random.default_rng(11).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES))
    for done in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = flat, speed: float = rate / (1 + done)) -> Iterator[pa.RecordBatch]:
            weights, words = _split(start), 0
            for batch in batches:
                for _, data, bounds in texts.pieces(batch.column(0)):
                    cells, first = _cells(data, bounds)
                    kinds = kind[cells]
                    contexts = _contexts(kinds, first)
                    for at in range(0, len(kinds), BATCH):
                        _step(weights, contexts[at:at + BATCH], kinds[at:at + BATCH], speed * min(1.0, len(kinds[at:at + BATCH]) / BATCH))
                    words += len(kinds)
            if words:
                learnt = np.concatenate([w.ravel() for w in weights]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(learnt))), pa.array(learnt * words), pa.array(np.full(len(learnt), words))], names=["at", "total", "words"])

        averages = docs.select("text").mapInArrow(learn, "at long, total double, words long").groupBy("at").agg(F.sum("total") / F.sum("words")).collect()
        flat = flat.copy()
        for at, value in averages:
            flat[at] = value
    return flat


def score_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with a struct ``result``: n_words, log_likelihood and mean_log_likelihood.

    Null and empty texts have no words, a sum of 0 and no mean.  Repeated rows train and are scored each.  An
    empty table gives an empty result.
    """
    kind, within = word_statistics(docs)
    model = docs.sparkSession.sparkContext.broadcast((kind, within, train(docs, kind)))

    def score(column: pa.Array) -> pa.StructArray:
        kind, within, flat = model.value
        weights, words, sums = _split(flat), [], []
        for _, data, bounds in texts.pieces(column):
            cells, first = _cells(data, bounds)
            kinds = kind[cells]
            contexts = _contexts(kinds, first)
            logs = np.zeros(len(kinds) + 1)
            for at in range(0, len(kinds), BATCH):
                part = slice(at, at + BATCH)
                scores = _forward(weights, contexts[part])[1]
                chosen = scores[np.arange(len(scores)), kinds[part]] + within[cells[part]]
                logs[at + 1:at + 1 + len(scores)] = chosen - np.log(np.exp(scores).sum(axis=1))
            words.append(np.diff(first))
            sums.append(np.diff(np.cumsum(logs)[first]))
        n, total = np.concatenate(words), np.concatenate(sums)
        mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(total), mean], names=["n_words", "log_likelihood", "mean_log_likelihood"])

    return texts.annotate(docs, T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType()), T.StructField("mean_log_likelihood", T.DoubleType())]), score)
