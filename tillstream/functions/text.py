"""Search-phrase tokens.

Phrases are normalised by NFKC, lower-cased and split into maximal runs of
Unicode letters or decimal digits, so case, full-width forms and extra spaces
do not change the tokens; a run of Chinese characters is one token.  Spark
has no Unicode normaliser, so this is an Arrow-batched pandas UDF; everything
around it stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{Nd}]+")


def tokenize(text: str | None) -> list[str]:
    """Tokens of one phrase (the per-row helper of ``keyword_tokens``)."""
    if text is None:
        return []
    return TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text).lower())


@F.pandas_udf(T.ArrayType(T.StringType()))
def _tokens(texts: pd.Series) -> pd.Series:
    return texts.map(tokenize)


def keyword_tokens(text) -> Column:
    """``array<string>`` of the tokens of a phrase column (empty for null)."""
    return _tokens(F.col(text) if isinstance(text, str) else text)


def is_one_object(value: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing but white space around it."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(alone & value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$"), F.lit(False))
