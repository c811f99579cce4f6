"""Find passages that repeat themselves: stretches of words with a short period, as stuck generators write them.

A run is a stretch of consecutive words in which the words ``period`` apart
are identical, at least ``max(6, 4 * period)`` words long, that no word beside
it extends.  Its period is the smallest one it has.

Each word of a run occurs in it at least four times.  So a word that occurs
less often in a segment of a text can't be part of a run there, and splits the
segment.  The pieces are counted anew and split further until no word is too
rare; only what survives is compared with itself at every possible lag.

NULL counts as an empty text.  Texts without words have no runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
RUNS = StructType([
    StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())
])


def frequent_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the segments in which each word occurs often enough to be part of a run."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        _, kinds, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = start + np.flatnonzero(counts[kinds] < LEAST_PERIODS)
        if not len(rare):
            yield start, end
            continue
        starts, ends = np.append(start, rare + 1), np.append(rare, end)
        long_enough = ends - starts >= LEAST_WORDS
        waiting += zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many first elements of two arrays are equal, compared in growing pieces."""
    done, step, most = 0, 32, min(len(left), len(right))
    left, right = left[:most], right[:most]
    while done < most:
        differ = np.flatnonzero(left[done: done + step] != right[done: done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return most


def _scan_lags(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of all runs in a segment.

    A run of period q holds four words in a row of those at 0, q, 2q, ..., so
    only places where these are equal are looked at closely.
    """
    n = len(words)
    covered_to = np.zeros(n, dtype=np.int64)  # the furthest end of the runs found so far that hold a word
    for period in range(1, n // LEAST_PERIODS + 1):
        sampled = words[::period]
        same = sampled[1:] == sampled[:-1]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if not len(places):
            continue
        # Inside a run of a smaller period, two periods of text repeat with that period and not with a longer one.
        scanned_to = 0
        for place in places[covered_to[places] < places + 2 * period].tolist():
            if place < scanned_to:
                continue
            behind = _equal_ahead(words[place::-1], words[place + period:: -1]) - 1
            start = place - behind
            scanned_to = place + _equal_ahead(words[place: n - period], words[place + period:])
            end = scanned_to + period
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and covered_to[start] < end:
                covered_to[start:end] = np.maximum(covered_to[start:end], end)
                yield start, end - start, period


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    numbers: dict[str, int] = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    return sorted(
        (start + at, length, period)
        for start, end in frequent_segments(coded)
        for at, length, period in _scan_lags(coded[start:end])
    )


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, of each run only the first period."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return " ".join(words[i] for i in np.flatnonzero(kept))


@F.pandas_udf(RUNS)
def _runs(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = WORD.findall(text or "")
        runs = find_runs(words)
        named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
        rows.append((len(words), named, collapse(words, runs)))
    return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``n_words``, all ``runs`` (start, length, period, in words) and the ``collapsed`` text, as one struct."""
    return _runs(text)


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equals the first, then the one with the shortest period.

    NULL without runs.
    """
    def better(a: Column, b: Column) -> Column:
        # Compared as fractions, so nothing is rounded.
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (left > right) | ((left == right) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))

    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))
