"""Remove passages that an earlier document already has, word by word.

Level-wise doubling: windows of half the length are tried first, and only those that are
repeated across the corpus are extended to the full length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.llm.repeats import remove_repeats

WINDOW_WORDS = 50


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of passages of ``window`` words or more that start in an earlier document.

    See ``repeats.remove_repeats`` for the columns and for odd rows; words are parted by ASCII white space.
    """
    return remove_repeats(docs, "word", window, window // 2)
