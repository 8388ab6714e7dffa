"""Find stretches of a text that repeat one passage over and over, and collapse them.

Grammar-compressed run detection.  Re-Pair replaces the most frequent pair of neighbours by a new
symbol until no pair occurs twice, so a repeated passage becomes one symbol.  A run lies across the
middle of some symbol, or between two symbols of what is left: each such border is searched once,
however often its symbol occurs, and what is found counts at every place the symbol stands for.
All texts of a batch are compressed side by side in numpy, each with words of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillstream.llm import texts

MIN_WORDS = 24
MIN_PERIODS = 3
#: Texts compressed together; a longer one is a batch of its own.
BATCH_BYTES = 1 << 22

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]), containsNull=False)
RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive numbers for equal keys, and how often each key occurs."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return number, count


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``count`` members: each member's group and its place in there."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def compressed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair over word numbers: where the remaining symbols begin, and all replaced pairs.

    Pairs are rows (symbol, start, middle, end), one for each place in the text where a symbol was made.
    In one pass every pair is replaced that no more frequent one overlaps, so passes are few.
    """
    symbols, at = words.astype(np.int64), np.arange(len(words) + 1)
    next_symbol = int(symbols.max(initial=-1)) + 1
    open_ = np.ones(max(len(words) - 1, 0), dtype=bool)  # pairs that may occur more than once
    made = []
    while True:
        place = np.flatnonzero(open_)
        number, count = _numbered(symbols[place] << 32 | symbols[place + 1])
        often = count[number]
        rank = np.zeros(len(symbols) + 1, dtype=np.int64)  # of the pair that begins here, moved by one
        rank[place + 1] = np.where(often > 1, often << 32 | number, 0)
        here = rank[1:-1]
        best = np.flatnonzero((here > 0) & (here >= rank[:-2]) & (here >= rank[2:]))
        if not len(best):
            break
        # Equal neighbours overlap (as in "a a a"): every other one is replaced.
        first = np.ones(len(best), dtype=bool)
        first[1:] = np.diff(best) > 1
        begin = np.flatnonzero(first)[np.cumsum(first) - 1]
        best = best[(np.arange(len(best)) - begin) % 2 == 0]
        number, count = _numbered(here[best])
        made.append(np.stack([number + next_symbol, at[best], at[best + 1], at[best + 2]]))
        symbols[best] = number + next_symbol
        next_symbol += len(count)
        stay = np.ones(len(symbols), dtype=bool)
        stay[best + 1] = False
        changed = np.zeros(len(symbols) + 1, dtype=bool)
        changed[best] = True
        repeated = np.append(here > 0, False)
        symbols, at, changed, repeated = symbols[stay], at[np.append(stay, True)], changed[:-1][stay], repeated[stay]
        open_ = changed[:-1] | changed[1:] | repeated[:-1]
    return at, np.concatenate(made, axis=1) if made else np.zeros((4, 0), dtype=np.int64)


class Grams:
    """Numbers for the repeated stretches of 1, 2, 4, ... words, to tell how far two places agree.

    ``levels[k][i]`` names the 2**k words from i on; a stretch that occurs once has no name (-1).
    """

    def __init__(self, words: np.ndarray):
        self.levels = [words.astype(np.int64)]
        place = np.arange(len(words))
        while len(place):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            place = place[place + step < len(words)]
            place = place[last[place + step] >= 0]
            number, count = _numbered(last[place] << 32 | last[place + step])
            again = count[number] > 1
            place = place[again]
            level = np.full(len(words), -1, dtype=np.int64)
            level[place] = number[again]
            self.levels.append(level)

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from a and from b on, or before them; a is smaller than b."""
        size = len(self.levels[0])
        total = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
            inside = (x >= 0) & (y < size)
            left = self.levels[k][np.where(inside, x, 0)]
            total += np.where(inside & (left >= 0) & (left == self.levels[k][np.where(inside, y, 0)]), 1 << k, 0)
        return total


def _across(grams: Grams, low: np.ndarray, middle: np.ndarray, high: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, ...]:
    """(border, start, period) of repeats across each border ``middle`` inside [low, high).

    The longer side of a run has at least half its words, so the words next to the border return after one
    period over half a period or more: candidates are the places where a stretch of that length returns.
    """
    size = len(grams.levels[0])
    found = []
    # Multiples of a period found before need no look: from ``skip`` to ``until``, for the words after and before a border.
    skip, until = np.zeros((2, 2, len(middle)), dtype=np.int64)
    returning = [np.flatnonzero(middle < size), np.flatnonzero(middle >= 0)]
    for k in range(2, len(grams.levels)):
        names = grams.levels[k]
        least, most = (1, 16) if k == 2 else (2 << k, 4 << k)
        places = np.flatnonzero(names >= 0)
        keys = np.sort(names[places] * (2 * size) + places)
        for back in (0, 1):
            border = returning[back]
            anchor = middle[border] - back * (1 << k)
            named = (anchor >= 0) & (names[anchor] >= 0)
            border, anchor = returning[back], anchor = border[named], anchor[named]
            period = np.full(len(border), least, dtype=np.int64)
            while len(border):
                passed = (period >= skip[back, border]) & (period <= until[back, border])
                period = np.where(passed, until[back, border] + 1, period)
                group = names[anchor] * (2 * size)
                if back:
                    at = np.searchsorted(keys, group + anchor - period, side="right") - 1
                else:
                    at = np.searchsorted(keys, group + anchor + period)
                other = keys[np.clip(at, 0, len(keys) - 1)] - group
                period = anchor - other if back else other - anchor
                more = (at >= 0) & (at < len(keys)) & (other >= 0) & (other < size) & (period < most) & (period * min_periods <= (high - low)[border])
                border, anchor, period = border[more], anchor[more], period[more]
                if not len(border):
                    break
                a = anchor - back * period
                start = np.maximum(a - grams.agree(a, a + period, back=True), low[border])
                end = np.minimum(a + period + grams.agree(a, a + period), high[border])
                good = end - start >= np.maximum(min_words, min_periods * period)
                found.append((border[good], start[good], period[good]))
                reach = (middle[border] - start if back else end - middle[border]) - period
                longer = reach > until[back, border]
                skip[back, border[longer]], until[back, border[longer]] = 2 * period[longer], reach[longer]
                period = period + 1
    return tuple(np.concatenate(v) for v in zip(*found)) if found else tuple(np.zeros((3, 0), dtype=np.int64))


def periodic_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, ...]:
    """(start, end, period) of every run, by start and period.

    ``words`` numbers the words of several texts, no number standing for words of two texts; ``first`` is where
    each text begins, and the end of the last.
    """
    nothing = np.zeros(0, dtype=np.int64)
    grams = Grams(words)
    if len(grams.levels) < 4:  # no four words occur twice
        return nothing, nothing, nothing
    at, pairs = compressed(words)
    pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
    _, one, count = np.unique(pairs[0], return_index=True, return_counts=True)
    # Borders: the middle of each distinct symbol, then those between the symbols that remain.
    left = at[1:-1]
    text = np.searchsorted(first, left, side="right")
    inside = first[text - 1] < left
    left, text = left[inside], text[inside]
    low, middle, high = (np.concatenate(v) for v in (
        (pairs[1, one], first[text - 1]), (pairs[2, one], left), (pairs[3, one], first[text])))
    border, start, period = _across(grams, low, middle, high, min_words, min_periods)
    # A symbol's runs hold at every place where it was made.
    of_symbol = border < len(one)
    symbol = border[of_symbol]
    owner, place = _spread(count[symbol])
    moved = start[of_symbol][owner] + pairs[1, one[symbol][owner] + place] - low[symbol][owner]
    start, period = np.append(start[~of_symbol], moved), np.append(period[~of_symbol], period[of_symbol][owner])
    # Parts of one run, cut off by the ends of symbols, grow to the same whole.
    start, period = np.unique(np.stack([start, period]), axis=1)
    end = start + period + grams.agree(start, start + period)
    start = start - grams.agree(start, start + period, back=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run of period 3 has period 6 too: only the smallest counts.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(start) > 0) | (np.diff(end) > 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    begin, n = starts[kept], (ends - starts)[kept]
    upto = np.append(0, np.cumsum(n + 1))
    owner, place = _spread(n + 1)
    out = np.append(data, np.uint8(32))[np.where(place < n[owner], begin[owner] + place, len(data))]
    bounds = upto[np.searchsorted(kept, first)]
    # The last space of each text with words goes.
    last = bounds[1:][np.diff(bounds) > 0] - 1
    out = np.delete(out, last)
    bounds = bounds - np.append(0, np.cumsum(np.diff(bounds) > 0))
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string())


def _search(column: pa.Array, min_words: int, min_periods: int) -> pa.StructArray:
    parts = []
    for _, data, bounds in texts.pieces(column, BATCH_BYTES):
        starts, ends, first = texts.word_bounds(data, bounds, texts.VISIBLE)
        owner, place = _spread(np.diff(first))
        codes = texts.word_codes(data, starts, ends) ^ texts.mixed(owner.astype(np.uint64) + np.uint64(1))
        words, _ = _numbered(codes)
        start, end, period = periodic_runs(words, first, min_words, min_periods)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        text = np.searchsorted(first, start, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - first[text], end - start, period)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32)), runs)
        parts.append(pa.StructArray.from_arrays([pa.array(np.diff(first)), lists, _collapsed(data, starts, ends, kept, first)], names=["n_words", "runs", "collapsed"]))
    return pa.concat_arrays(parts)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, text: str = "text") -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with a struct ``result``: n_words, runs and collapsed.

    A run is a stretch of at least ``min_words`` words in which each word equals the one a period before it, over at
    least ``min_periods`` periods, and which no neighbouring word continues; words are parted by ASCII white space.
    ``runs`` has its start (a word number from 0), length and smallest period, by start, then period.  ``collapsed``
    is the text with only the first period of each run, words joined by one space.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.  Repeated rows are searched each;
    an empty table gives an empty result.  Texts of any length are searched whole.
    """
    return texts.annotate(docs, RESULT, lambda column: _search(column, min_words, min_periods), text)
