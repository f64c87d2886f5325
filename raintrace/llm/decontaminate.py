"""Benchmark decontamination: find passages of a benchmark in documents, edits allowed.

A passage of m characters with at most e edits shares at least m + 1 - q(e + 1) of its
q-grams with the place where it stands (the q-gram lemma), and those lie on nearby
diagonals: document position minus passage position.  So shared q-grams are counted in
overlapping bands of diagonals; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8  # characters (bytes) of a q-gram, so that one fits an integer
SPAN = 1 << 20  # bytes of a document that are searched at once
LENGTH_STEP = 1.5


def normalised(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case (ASCII) with one space for white space, and where each stood."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    kept = np.flatnonzero(~(blank & np.r_[True, blank[:-1]])) if len(raw) else np.empty(0, np.int64)
    return np.where(blank[kept], 32, raw[kept]).astype(np.uint8), kept


def grams(text: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each position, as an integer."""
    if len(text) < Q:
        return np.empty(0, np.uint64)
    out = text.astype(np.uint64)
    for step in (1, 2, 4):  # pairs, then pairs of pairs, then eight
        out = out[:-step] | out[step:] << np.uint64(8 * step)
    return out


def edit_budget(length: int, share: float) -> int:
    """Edits allowed; fewer in short passages, where a quarter of the q-grams must still be shared."""
    return max(0, min(int(share * length), int(0.75 * (length + 1)) // Q - 1))


class PassageIndex:
    """The q-grams of some passages with their places."""

    def __init__(self, passages: tuple[tuple[int, str], ...], edit_share: float):
        texts = [(i, normalised(t)[0]) for i, t in passages]
        texts = [(i, t[:-1] if len(t) and t[-1] == 32 else t) for i, t in texts]
        texts = [(i, t) for i, t in texts if len(t) >= Q]
        self.ids = [i for i, _ in texts]
        self.texts = [t for _, t in texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([edit_budget(n, edit_share) for n in size], np.int64)
        self.bound = size + 1 - Q * (self.edits + 1)
        codes = np.concatenate([*map(grams, self.texts), np.empty(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(size)), size - Q + 1)[order]
        self.place = np.concatenate([*(np.arange(n - Q + 1) for n in size), np.empty(0, np.int64)])[order]
        self.bits = max(16, int(np.ceil(np.log2(16 * len(codes) + 1))))
        self.may_have = np.zeros(1 << self.bits, bool)
        self.may_have[self._slot(self.codes)] = True
        # Passages of similar length share a first test: enough known q-grams in a window.
        level = np.floor(np.log(np.maximum(size, 1)) / np.log(LENGTH_STEP)).astype(int)
        self.levels = [(int((size + self.edits)[level == k].max()), int(self.bound[level == k].min()), level == k) for k in np.unique(level)]

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def search(self, text: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """Best match per passage: {position in ids: (edits, start, end)}."""
        found: dict[int, tuple[int, int, int]] = {}
        reach = max((window for window, _, _ in self.levels), default=0)
        for start in range(0, max(1, len(text)), SPAN):
            for k, (edits, low, high) in self._search_span(text[start:start + SPAN + reach]).items():
                found[k] = min(found.get(k, (1 << 30, 0, 0)), (edits, start + low, start + high))
        return found

    def _search_span(self, text: np.ndarray) -> dict[int, tuple[int, int, int]]:
        own = grams(text)
        hits = np.flatnonzero(self.may_have[self._slot(own)]) if self.ids else np.empty(0, np.int64)
        if not len(hits):
            return {}
        if not any(len(_dense(hits, window, least)) for window, least, _ in self.levels):
            return {}
        at = np.minimum(np.searchsorted(self.codes, own[hits]), len(self.codes) - 1)
        exact = self.codes[at] == own[hits]
        hits, at = hits[exact], at[exact]
        found: dict[int, tuple[int, int, int]] = {}
        for window, least, members in self.levels:
            full = _dense(hits, window, least)  # a hit counts if it lies in a window with enough hits
            if not len(full):
                continue
            cover = np.zeros(len(hits) + 1, np.int64)
            np.add.at(cover, full, 1)
            np.add.at(cover, np.minimum(full + least, len(hits)), -1)
            dense = np.flatnonzero(np.cumsum(cover[:-1]))
            counts = self.count[at[dense]]
            total = np.repeat(np.cumsum(counts) - counts, counts)
            entry = np.repeat(self.first[at[dense]], counts) + np.arange(counts.sum()) - total
            item = self.item[entry]
            own_level = members[item]
            item = item[own_level]
            diagonal = np.repeat(hits[dense], counts)[own_level] - self.place[entry][own_level]
            width = self.edits[item] + 1
            band = (diagonal + (1 << 24)) // width
            keys = np.concatenate([item << 32 | band, item << 32 | (band - 1)])  # bands overlap by half
            keys, shared = np.unique(keys, return_counts=True)
            for key in keys[shared >= self.bound[keys >> 32]]:
                k = int(key >> 32)
                low = int(key & 0xFFFFFFFF) * int(width := self.edits[k] + 1) - (1 << 24)
                match = self._align(k, text, low, low + 2 * int(width) - 1)
                if match:
                    found[k] = min(found.get(k, match), match)
        return found

    def _align(self, k: int, text: np.ndarray, low: int, high: int) -> tuple[int, int, int] | None:
        """Fewest edits between passage k and a stretch of text, with diagonals near [low, high]."""
        passage, edits = self.texts[k], int(self.edits[k])
        low, high = low - edits, high + edits
        padded = np.zeros(high - low + len(passage) + 1, np.uint8)
        a, b = max(0, low), min(len(text), high + len(passage) + 1)
        if a >= b:
            return None
        padded[a - low:b - low] = text[a:b]
        width, size = high - low + 1, len(passage)
        # stop[d, i]: first character from i on that differs along diagonal low + d.
        differs = np.lib.stride_tricks.sliding_window_view(padded, size)[:width] != passage
        stop = np.full((width, size + 2), size)
        stop[:, :size] = np.minimum.accumulate(np.where(differs, np.arange(size), size)[:, ::-1], 1)[:, ::-1]
        diagonals = np.arange(width)
        reached, begun = stop[:, 0], low + diagonals  # of the passage without an edit, and where that began
        for used in range(edits + 1):
            if reached.max() >= size:
                d = int(np.argmax(reached >= size))
                return used, max(0, int(begun[d])), min(len(text), low + d + size)
            # One more edit: another character, one more in the text, or one less.
            options = np.stack([reached + 1, np.r_[-1, reached[:-1]], np.r_[reached[1:] + 1, -1]])
            choice = options.argmax(0)
            begun = begun[np.clip(diagonals + np.array([0, -1, 1])[choice], 0, width - 1)]
            reached = stop[diagonals, np.clip(options.max(0), 0, size + 1)]
        return None


def _dense(hits: np.ndarray, window: int, least: int) -> np.ndarray:
    """Where ``least`` hits in a row lie within ``window`` characters."""
    return np.flatnonzero(hits[least - 1:] - hits[:len(hits) - least + 1] < window) if len(hits) >= least else hits[:0]


@lru_cache(maxsize=4)
def _index(passages: tuple[tuple[int, str], ...], edit_share: float) -> PassageIndex:
    return PassageIndex(passages, edit_share)


def matches_column(passages: tuple[tuple[int, str], ...], edit_share: float):
    """A function of a text column: array of (item_id, edits, start, length) in characters."""

    @F.pandas_udf("array<struct<item_id: long, edits: int, start: int, length: int>>")
    def matches(texts: pd.Series) -> pd.Series:
        index, out = _index(passages, edit_share), []
        for text in texts:
            own, place = normalised(text)
            found = []
            for k, (edits, a, b) in sorted(index.search(own).items()):
                raw = text.encode()
                before = len(raw[:place[a]].decode(errors="ignore"))
                found.append((index.ids[k], edits, before, len(raw[place[a]:place[b - 1] + 1].decode(errors="ignore"))))
            out.append(found)
        return pd.Series(out, dtype=object)

    return matches


def benchmark_blocks(benchmark: DataFrame, block_chars: int = 4_000_000) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's passages in blocks of about ``block_chars``, one per scan of the documents."""
    known = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for n in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        yield tuple(sorted((r["item_id"], r["text"]) for r in rows))


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """(doc_id, item_id, edits, start, length): each benchmark passage that a document holds.

    A passage counts with up to ``edit_share`` of its characters edited; case and the
    amount of white space do not matter.  ``start`` and ``length`` are in characters.
    Null or empty texts hold nothing; passages below 8 characters are not looked for.
    """
    out = None
    for block in benchmark_blocks(benchmark):
        found = (documents.select("doc_id", F.explode(matches_column(block, edit_share)(F.col("text"))).alias("m"))
                 .select("doc_id", "m.*"))
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    for block in benchmark_blocks(benchmark):
        documents = documents.where(F.size(matches_column(block, edit_share)(F.col("text"))) <= 0)
    return documents
