"""Language identification by cross-parsing.

For each language, a suffix automaton holds a sample of its labelled text.  A text
is cut into the longest phrases that occur in that sample; the better the sample
fits, the fewer phrases are needed.  The language with the fewest phrases wins.

Parsing runs on many stretches of text at once: each stretch and language is one
lane, and a step moves every lane by one character through a transition table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintrace.llm.common import hash_share, held_out

STRETCH = 256  # characters a lane parses; a cut costs each language one phrase at most
MOST_LETTERS = 120  # distinct letters; rarer ones count as one
UNKNOWN = "und"


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions of the smallest automaton of all substrings; 0: none, 1: start."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in codes:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(follow), width), np.int32)
    for state, moves in enumerate(follow):
        for c, to in moves.items():
            table[state, c] = to
    return table


class LanguageModel:
    """Per language one automaton; all share an alphabet of lower-case letters."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        """``samples``: (language, text of lower-case words joined by one space)."""
        self.languages = [language for language, _ in samples]
        common = pd.Series(list("".join(text for _, text in samples)) or [" "]).value_counts(sort=True)
        alphabet = " " + "".join(sorted(set(common.index[:MOST_LETTERS]) - {" "}))
        self.width = len(alphabet) + 1  # the last code: any other letter
        self.codes = _letter_codes(self.width - 1)
        for code, letter in enumerate(alphabet):
            self.codes[ord(letter)] = code
        start, moves, self.roots = 0, [], []
        for _, text in samples:
            table = suffix_automaton(self.encode(text).tolist(), self.width)
            # A transition leads to the offset of the next state's row; row 0 of all leads nowhere.
            moves.append(np.where(table > 0, (table + start) * self.width, 0).astype(np.int32))
            self.roots.append((start + 1) * self.width)
            start += len(table)
        self.moves = np.concatenate(moves).ravel() if moves else np.zeros(self.width, np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Codes of the text's words, with one space between words; empty without letters."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
        blank = codes == 0
        codes = codes[~(blank & np.r_[True, blank[:-1]])]
        return codes[:-1] if len(codes) and codes[-1] == 0 else codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text takes in each language."""
        counts = [max(1, -(-len(t) // STRETCH)) for t in texts]
        owner = np.repeat(np.arange(len(texts)), counts)
        grid = np.zeros((len(owner), STRETCH), np.uint8)
        size = np.full(len(owner), STRETCH)
        row = 0
        for text, n in zip(texts, counts):
            grid[row:row + n].reshape(-1)[:len(text)] = text
            row += n
            size[row - 1] = len(text) - (n - 1) * STRETCH
        order = np.argsort(-size, kind="stable")  # so that the lanes in use stay together
        grid, owner = np.ascontiguousarray(grid[order].T), owner[order]
        live = len(size) - np.searchsorted(np.sort(size), np.arange(STRETCH), side="right")
        out = np.zeros((len(texts), len(self.roots)), np.int64)
        for language, root in enumerate(self.roots):
            state, begun = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for step in range(STRETCH):
                n = live[step]
                if not n:
                    break
                code = grid[step, :n]
                to = self.moves[state[:n] + code]
                broken = np.flatnonzero(to == 0)
                begun[broken] += 1  # the character that breaks a phrase begins the next
                to[broken] = self.moves[root + code[broken].astype(np.int32)]
                state[:n] = to
            out[:, language] = np.bincount(owner, begun, len(texts))
        return out


def _letter_codes(other: int) -> np.ndarray:
    """By code point: ``other`` for letters, 0 for all else."""
    points = np.frombuffer("".join(chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000)).encode("utf-32-le"), np.uint32)
    return np.array([other if chr(c).isalpha() else 0 for c in points.tolist()], np.uint8)


@lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def fit(documents: DataFrame, chars_per_language: int = 16_000, documents_per_language: int = 200) -> tuple[tuple[str, str], ...]:
    """(language, sample of its text) from labelled documents outside the held-out third.

    ``chars_per_language`` bounds the text behind each automaton; it comes from about
    ``documents_per_language`` documents, chosen by a hash of their id, in equal parts.
    Another hash of the id chooses where in the text a part begins, and parts that the
    sample has already give way to the next one of the document, so a common banner
    counts once.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return ()
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents_per_language / n))])
    begin = F.floor(hash_share(F.col("doc_id"), 11) * F.length("text")).cast("int")
    turned = F.concat(F.substring("text", begin + 1, chars_per_language), F.lit(" "), F.substring("text", F.lit(1), F.least(begin, F.lit(chars_per_language))))
    rows = (known.where(hash_share(F.col("doc_id")) < rates[F.col("lang")])
            .select("lang", "doc_id", F.substring(turned, 1, chars_per_language).alias("text")).collect())
    samples = []
    for lang in sorted(counts):
        texts = sorted({" ".join(re.findall(r"[^\W\d_]+", r["text"].lower())) for r in rows if r["lang"] == lang} - {""})
        share = max(chars_per_language // max(1, len(texts)), 80)
        sample = ""
        for t in texts:
            parts = (t[i:i + share] for i in range(0, len(t), share))
            sample += next((f"{part} " for part in parts if part not in sample), "")
        if texts:
            samples.append((lang, sample[:chars_per_language].rstrip()))
    return tuple(samples)


def predict(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text, given ``fit``'s samples.

    ``score`` is the share of phrases that the best language saves against the second.
    Texts that are null or without a letter get ``und`` and 0, as does every text
    when there was no labelled text to learn from.  Ties go to the language whose
    name sorts first.
    """

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(samples)
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            coded = ((i, model.encode(t)) for i, t in enumerate(texts) if samples and t)
            for group in _groups((i, c) for i, c in coded if len(c)):
                rows = [i for i, _ in group]
                used = model.phrases([c for _, c in group])
                names[rows] = np.array(model.languages, object)[used.argmin(1)]
                least = np.sort(used, 1)
                scores[rows] = 1 - least[:, 0] / least[:, 1] if len(samples) > 1 else 1.0
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return documents.select("doc_id", best(F.col("text")).alias("p")).select("doc_id", "p.*")


def _groups(coded: Iterable[tuple[int, np.ndarray]], size: int = 2_000_000) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Texts of about ``size`` characters together, to bound memory."""
    group, total = [], 0
    for item in coded:
        group.append(item)
        total += len(item[1])
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group
