"""Find stretches of a text that repeat with a fixed period, and keep one copy of what they repeat."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivefit.llm.words import pieces, window_hashes, word_hashes

Run = tuple[int, int, int]  # first word, number of words, period


def periodic_runs(words: np.ndarray, min_words: int, min_copies: int) -> list[Run]:
    """All runs among word hashes, by start and then period; see `collapse_runs`.

    The words are read once.  For every active lag the search knows since when
    each word equals the one `lag` words earlier.  A word that breaks the match
    ends the lag, and its run is returned if it was long enough.

    A word's earlier occurrences start new lags.  To start those between B and
    2B (B a power of two) it is enough to look at every B-th word: a run of
    three periods has one in its last period, by which time the lag has matched
    for a whole period.  A lag whose last two periods already repeat with a
    shorter active lag is a multiple of that one and isn't started.  So a text
    of n words costs about n log n steps, even if it repeats a single word.
    """
    plain, data = words.tolist(), words.tobytes()
    count, size = len(plain), words.itemsize
    since: dict[int, int] = {}  # active lag: first word of its run
    seen: dict[int, list[int]] = defaultdict(list)
    runs: list[Run] = []

    def end(lag: int, upto: int) -> None:
        start = since.pop(lag)
        if upto - start >= max(min_words, min_copies * lag):
            runs.append((start, upto - start, lag))

    for at, word in enumerate(plain):
        if since:
            for lag in [lag for lag in since if plain[at - lag] != word]:
                end(lag, at)
        before = seen[word]
        upto, step = at + 1, 1
        while before and upto % step == 0 and 2 * step <= upto and at - before[0] >= step:
            k = bisect_right(before, at - step)
            while k and (lag := at - before[k - 1]) < 2 * step:
                k -= 1
                first = upto - 2 * lag
                if first < 0:
                    break
                if lag in since or any(shorter < lag and start <= first for shorter, start in since.items()):
                    continue
                if data[first * size:(upto - lag) * size] == data[(upto - lag) * size:upto * size]:
                    while first and plain[first - 1] == plain[first - 1 + lag]:
                        first -= 1
                    since[lag] = first
            step *= 2
        before.append(at)
    for lag in list(since):
        end(lag, count)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _may_have_runs(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold some window of `size` words twice."""
    hashes = window_hashes(words, size)
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    whole = np.flatnonzero(row[:len(hashes)] == row[size - 1:size - 1 + len(hashes)])
    order = whole[np.lexsort((hashes[whole], row[whole]))]
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    found = np.zeros(len(ends), bool)
    found[row[order[1:]][again]] = True
    return found


def _collapsed(text: str, runs: list[Run]) -> str:
    """The words joined by single spaces, of each run only those of its first period."""
    words = text.encode().split()
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    if runs:
        words = [word for word, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]
    return b" ".join(words).decode()


def collapse_runs(text: str, min_words: int = 24, min_copies: int = 3) -> Column:
    """Struct of `runs`, `strongest` and `text` of a text column.

    A run is a stretch of words in which every word equals the one `period`
    words before it, for the smallest such period, and which can't be made
    longer on either side.  It counts from `min_words` words and `min_copies`
    periods on; `min_copies` is 3 at least.  `runs` lists `start`, `length` and
    `period`, counted in words from 0, by start and then period.  `strongest`
    is the run with most copies of its period (on ties the one that starts
    first, then the shorter period), null without a run.  `text` has the words
    joined by single spaces, without those that any run repeats after its
    first period.

    Words are runs of characters other than space and the control characters 9
    to 13.  A null, empty or blank text has no runs and becomes an empty text.
    """
    if min_copies < 3:
        raise ValueError("a run needs at least 3 copies of its period")
    matched = max(1, -(-min_words * (min_copies - 1) // min_copies))  # every run matches itself over so many words
    run = "struct<start: long, length: long, period: long>"

    @F.pandas_udf(f"runs array<{run}>, strongest {run}, text string")
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            column, rows = pa.array(texts, pa.large_string(), from_pandas=True), []
            for first, last in pieces(column):
                words, ends = word_hashes(column[first:last])
                at = 0
                for value, upto, worth in zip(texts[first:last], ends.tolist(), _may_have_runs(words, ends, matched)):
                    runs = periodic_runs(words[at:upto], min_words, min_copies) if worth else []
                    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None
                    named = [dict(zip(("start", "length", "period"), r)) for r in (*runs, *([best] if best else []))]
                    rows.append((named[:len(runs)], named[-1] if named else None, _collapsed(value or "", runs)))
                    at = upto
            yield pd.DataFrame(rows, columns=["runs", "strongest", "text"])

    return collapsed(F.col(text))
