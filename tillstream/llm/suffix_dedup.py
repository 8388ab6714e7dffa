"""Remove byte strings that an earlier document already has.

Prefix doubling over sampled text positions: positions are sorted by the code of the string
that starts there, those that are alone drop out, and the others are ranked again by the
pair of that code and what follows, which doubles the compared length to the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.llm.repeats import remove_repeats

WINDOW_BYTES = 50


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Each document without the bytes of strings of ``window`` bytes or more that start in an earlier document.

    See ``repeats.remove_repeats`` for the columns and for odd rows.  What is kept is bytes: a cut may fall
    inside a character.
    """
    return remove_repeats(docs, "byte", window, window * 2 // 5)
