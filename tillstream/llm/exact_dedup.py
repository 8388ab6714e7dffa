"""Exact duplicates found by content-defined chunk recipes.

A text is cut where its own content says so, each distinct chunk gets an identifier
that is checked against a strong digest, and documents are compared by their ordered
identifier lists.  Only identifiers move between machines, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A chunk ends with the first full stop or line break after 512 characters, or at 4096.
CHUNK = "(?s).{512,4095}?[.\\n]|.{1,4096}"


def ascii_lower(text: Column) -> Column:
    """Lower case for A-Z only.  The plain function does the same, faster, where all characters are ASCII."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after lower-casing A-Z; of equal texts the greatest doc_id stays.
    Null texts count as empty, and empty texts are equal to each other.  A null doc_id never wins over
    another.  Rows repeated with the same doc_id and text count each in group_size and are all returned;
    ``kept`` then holds for each of them.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce(F.col("text"), F.lit(""))).alias("plain"))
    cut = F.when(F.col("plain") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)))
    chunks = texts.select(
        "doc_id", F.unhex(F.sha2("plain", 256)).alias("digest"),
        F.posexplode(F.transform(cut, lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("proof")))).alias("at", "chunk"),
    ).select("doc_id", "digest", "at", "chunk.id", "chunk.proof")
    # The distinct chunks: an identifier stands only if all chunks that carry it have one digest.
    catalogue = chunks.groupBy("id").agg((F.min("proof") == F.max("proof")).alias("sound"))
    verified = F.struct("id", F.when(~F.col("sound"), F.col("proof")).alias("proof"))
    recipes = (
        chunks.join(catalogue, "id").groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_set(F.struct("at", verified.alias("id")))).alias("parts"), F.count(F.when(F.col("at") == 0, 1)).alias("rows"))
        .select("doc_id", "digest", "rows", F.col("parts.id").alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"),
    ).drop("copy")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("doc_id"),
                        F.sha2(ascii_lower(F.coalesce(F.col("text"), F.lit(""))), 256).alias("text_sha256"))
    stays = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("keep"), F.col("text_sha256").alias("sha")).distinct()
    kept = keyed.join(stays, (F.col("text_sha256") == F.col("sha")) & F.col("doc_id").eqNullSafe(F.col("keep")), "left_semi")
    # Only rows repeated with one doc_id and text are left to meet here.
    return kept.dropDuplicates(["doc_id", "text_sha256"]).select("row.*")
