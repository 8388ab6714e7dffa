"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Each stage takes what its predecessor kept and returns a DataFrame with the columns of
``documents``; the last returns the documents in training order, once per pass.
``run`` writes every stage as Parquet under the shared folder and reads it again, so a
lost executor costs at most one stage.  Files are read in any order, so the result is sorted once more.

Null texts count as empty, and empty texts are never trained on; see each operator for repeated and odd rows.
An empty table ``documents`` gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import decontamination, exact_dedup, order_minhash, source_mixing, toxicity
from tillstream.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each class of near duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no benchmark passage contaminates."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, sources mixed to their target weights."""
    return source_mixing.training_order(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy(f"{docs.columns[-1]}.position")
