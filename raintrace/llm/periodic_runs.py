"""Stretches of text that repeat with a period, found on a suffix array of the words.

Two suffixes that lie a period apart and share exactly one period of words form a square
that goes no further to the right.  Both are in one LCP interval, parted by a boundary of
that depth.  So for each boundary the suffixes of the smaller side look one depth ahead
and back, and the inverse suffix array tells whether that place is on the other side.
Each square is then extended to the left as far as its period holds, which gives a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOGETHER = 1 << 20  # suffixes looked up at once


def stretch_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each place, until all differ.

    Equal stretches have equal ranks; one more entry, -1, stands for the place after the end.
    """
    n, rank, step, found = len(words), np.unique(words, return_inverse=True)[1], 1, []
    while True:
        found.append(np.append(rank, -1))
        if rank.max() == n - 1:
            return found
        rank = np.unique(rank * (n + 1) + np.append(rank[step:] + 1, np.zeros(step, np.int64)), return_inverse=True)[1]
        step *= 2


def _shared_ahead(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on are equal."""
    size = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        size += (ranks[level][a + size] == ranks[level][b + size]).astype(np.int64) << level
    return size


def _shared_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words up to places ``a`` < ``b`` are equal."""
    size = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        left = a - size - (1 << level)
        size += ((left >= 0) & (ranks[level][left] == ranks[level][left + b - a])).astype(np.int64) << level
    return size


def _sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary between neighbours in the suffix array, where its LCP interval's two sides begin and end.

    Between suffixes of the left and the right side, this boundary is the last one of least depth.
    """
    depth = lcp.tolist()
    left, right, waiting = [0] * len(depth), [len(depth)] * len(depth), []
    for at in range(1, len(depth)):
        while waiting and depth[waiting[-1]] >= depth[at]:
            right[waiting.pop()] = at
        if waiting:
            left[at] = waiting[-1]
        waiting.append(at)
    return np.array(left), np.array(right)


def periodic_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least`` words and two periods.

    ``words`` are numbers, equal for equal words.  The period is the smallest one, and no
    neighbouring word continues it.  Rows are in the order of start, then period.
    """
    none = np.empty((0, 3), np.int64)
    if len(words) < max(least, 2):
        return none
    ranks = stretch_ranks(words)
    if 1 << (len(ranks) - 1) <= least // 2:
        return none  # a run repeats at least half of its words, and no stretch of that length occurs twice
    place = ranks[-1][:-1]
    suffixes = np.argsort(place)
    lcp = np.append(0, _shared_ahead(ranks, suffixes[:-1], suffixes[1:]))
    left, right = _sides(lcp)
    at = np.flatnonzero(lcp)
    left, right, depth = left[at], right[at], lcp[at]
    is_left = at - left <= right - at
    first, count = np.where(is_left, left, at), np.where(is_left, at - left, right - at)
    other, end = np.where(is_left, at, left), np.where(is_left, right, at)
    squares, total = [], np.cumsum(count)
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(total // TOGETHER)) + 1):
        of = np.repeat(part, count[part])
        own = suffixes[first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])]
        for partner in (own + depth[of], own - depth[of]):
            inside = (partner >= 0) & (partner < len(words))
            rank = place[np.where(inside, partner, 0)]
            hit = inside & (rank >= other[of]) & (rank < end[of])
            squares.append(np.column_stack([np.minimum(own, partner)[hit], depth[of][hit]]))
    start, period = np.concatenate(squares).T
    more = _shared_before(ranks, start, start + period)
    runs = np.column_stack([start - more, 2 * period + more, period])
    runs = runs[runs[:, 1] >= least]
    # Multiples of a period span the same run; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words a run contains after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] > 0


def with_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``documents``.

    ``runs`` lists start, length and period in words, numbered from 0; spaces, tabs and
    line breaks part words.  ``collapsed`` is the text with each run cut to its first
    period, its words joined by single spaces.  Null and empty texts have no run and
    collapse to an empty text.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = (text or "").encode().split()
            numbers: dict[bytes, int] = {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least)
            if len(runs):
                words = [w for w, repeated in zip(words, repeats(runs, len(words))) if not repeated]
            found.append(([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], b" ".join(words).decode()))
        return pd.DataFrame(found, columns=["runs", "collapsed"])

    return documents.select("doc_id", find(F.col("text")).alias("found")).select("doc_id", "found.*")
