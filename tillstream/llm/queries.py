"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (decontamination, dialogue_repair, dialogue_reports, exact_dedup, lm_scoring, order_minhash, packing, periodic_runs,
                            source_mixing, substring_dedup, suffix_dedup, token_counts, toxicity, url_filter)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a curriculum over all documents takes of each, in training order."""
    sizes = _table(spark, folder, "documents").select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    mix = source_mixing.curriculum(sizes, F.col("size"))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "positions")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.benchmark_matches(documents, _table(spark, folder, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "matches")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its address."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and toxicity of each document, and whether it is rejected."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(documents, _table(spark, folder, "labels")).select(
        "row.doc_id", "result.low_quality", F.col("result.toxic").alias("toxicity"), (F.col("result.toxic") >= toxicity.REJECT_FROM).alias("toxic"))


def tokens_per_document(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document; ``vocabulary`` defaults to the 32k-piece model in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), path).select("row.doc_id", "result.*")


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of each document under a model of the whole corpus."""
    return lm_scoring.score_documents(_table(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "result.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with earlier ones in passages of 50 words or more."""
    cut = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256", "n_spans")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document shares with earlier ones in strings of 50 bytes or more."""
    cut = suffix_dedup.drop_repeated_strings(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return order_minhash.near_duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "class_id", "class_size")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences; ``vocabulary`` defaults to the 50k byte-level file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_pieces(_table(spark, folder, "documents").select("doc_id", "text"), path).select(
        "row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_summaries(documents: DataFrame) -> DataFrame:
    """What repeats itself in each document: the number of runs, the one with the most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text")).select("row.doc_id", "result.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("best.a")).alias("start"), "best.length", (-F.col("best.b")).alias("period"),
                        F.expr("1000 * best.length div -best.b").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that mend it and a digest of the result."""
    return dialogue_reports.conversation_reports(dialogue_repair.repair_conversations(turns.select("conv_id", "turn", "role", "text")))
