"""Toxic documents found by a classifier chain.

Labelled categories are predicted one after the other by linear models.  Each later
model also sees the probabilities of the earlier categories; in training these are
out-of-fold predictions, so that it learns from honest ones.  The features are words
and word beginnings that Spark finds telling among the labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.llm import texts

#: At most so many labelled rows train the models, the first ones in hash order.
MAX_LABELLED = 20_000
#: Features kept for each category.
FEATURES = 160
#: A feature must occur in so many labelled documents.
MIN_DOCS = 3
FOLDS = 5
REJECT_FROM = 0.5
#: Byte lengths of word beginnings that count as features, so that unseen endings are caught.
STEMS = (4, 5)


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) for each word and word beginning; the step tells the kinds apart."""
    data = texts.ASCII_LOWER[data]
    starts, ends, first = texts.word_bounds(data, bounds, texts.LETTERS)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    codes = [texts.word_codes(data, starts, ends)]
    docs = [doc]
    for length in STEMS:
        longer = ends - starts > length
        codes.append(texts.word_codes(data, starts[longer], starts[longer] + length) + np.uint64(length))
        docs.append(doc[longer])
    return np.concatenate(docs), np.concatenate(codes).view(np.int64)


def _feature_lists(column: pa.Array) -> pa.StructArray:
    values, sizes = [], []
    for _, data, bounds in texts.pieces(column):
        doc, codes = _features(data, bounds)
        order = np.lexsort((codes, doc))
        doc, codes = doc[order], codes[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])
        values.append(codes[new])
        sizes.append(np.bincount(doc[new], minlength=len(bounds) - 1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))], names=["features"])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = _probability(x @ weights)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, x.T @ (p - y) + ridge * weights)
    return weights


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One model for each column of ``labels``; model k also takes the k earlier probabilities."""
    models = []
    fold = np.arange(len(x)) % FOLDS
    for y in labels.T:
        models.append(_fit(x, y))
        if len(models) < labels.shape[1]:
            held_out = np.zeros(len(x))
            for k in range(FOLDS):
                model = _fit(x[fold != k], y[fold != k])
                held_out[fold == k] = _probability(x[fold == k] @ model[:-1] + model[-1])
            x = np.hstack([x, held_out[:, None]])
    return models


def apply_chain(models: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of each category in turn, for each row."""
    found = []
    for model in models:
        found.append(_probability(x @ model[:-1] + model[-1]))
        x = np.hstack([x, found[-1][:, None]])
    return np.column_stack(found)


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str], max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, list[np.ndarray]]:
    """Features and models from documents and their labels; ``categories`` maps names to 0/1 SQL expressions, in chain order.

    The sample is bounded by ``max_labelled`` rows, which also bounds what is broadcast and what the driver
    fits on.  Rows without a label or id are not used.
    """
    names = list(categories)
    known = labels.select("doc_id", *[F.expr(e).cast("double").alias(n) for n, e in categories.items()]).dropna()
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), *names).limit(max_labelled))
    labelled = texts.annotate(
        docs.select("doc_id", "text").join(sample, "doc_id"),
        T.StructType([T.StructField("features", T.ArrayType(T.LongType()))]), _feature_lists)
    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(f"row.{n}").alias(n) for n in names]).first()
    counts = (
        labelled.select(F.explode("result.features").alias("feature"), *[F.col(f"row.{n}").alias(n) for n in names])
        .groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names]).where(F.col("n") >= MIN_DOCS)
    )
    chosen = set()
    for name in names:
        surplus = F.col(name) - F.col("n") * ((totals[name] or 0) / max(1, totals["n"]))
        chosen |= {r[0] for r in counts.orderBy((surplus * surplus / F.col("n")).desc(), "feature").limit(FEATURES).select("feature").collect()}
    features = np.array(sorted(chosen), dtype=np.int64)
    # In one order, however the table is partitioned, so that the same rows always give the same folds and models.
    place = F.xxhash64("row.doc_id", "row.text")
    rows = labelled.select(place, F.array(*[f"row.{n}" for n in names]), F.array_intersect("result.features", F.lit(features.tolist()))).collect() if len(features) else []
    rows.sort(key=lambda r: (r[0], r[1]))
    if not rows:
        return features, [np.append(np.zeros(len(features) + k), -30.0) for k in range(len(names))]
    x = np.zeros((len(rows), len(features)))
    for i, (_, _, present) in enumerate(rows):
        x[i, np.searchsorted(features, present)] = 1
    return features, fit_chain(x, np.array([r[1] for r in rows]))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None) -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with a struct ``result``: the probability of each category.

    By default the chain predicts low quality, then toxicity.  Null and empty texts have no features and get
    the models' base rates.  Repeated rows are scored each.  Without labelled documents all probabilities are
    about 0.  An empty table gives an empty result.
    """
    categories = categories or {"low_quality": "1 - quality", "toxic": "toxic"}
    features, models = train(docs, labels, categories)

    def probabilities(column: pa.Array) -> pa.StructArray:
        found = []
        for _, data, bounds in texts.pieces(column):
            x = np.zeros((len(bounds) - 1, len(features)))
            if len(features):
                doc, codes = _features(data, bounds)
                at = np.minimum(np.searchsorted(features, codes), len(features) - 1)
                known = features[at] == codes
                x[doc[known], at[known]] = 1
            found.append(apply_chain(models, x))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], names=list(categories))

    return texts.annotate(docs, T.StructType([T.StructField(n, T.DoubleType()) for n in categories]), probabilities)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain does not reject, with all their columns."""
    return score_toxicity(docs, labels).where(F.col("result.toxic") < REJECT_FROM).select("row.*")
