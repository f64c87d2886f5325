"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and word beginnings, hashed.  Each chosen term has
a weight and a short vector; the product of two terms' vectors is the weight of the
pair.  So the model learns that, say, an insult next to a group's name weighs more
than either alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintrace.llm.common import labelled_sample

WORD = re.compile(r"[^\W_]+")
BUCKETS = 1 << 22
PREFIXES = (4, 5)
MOST_CACHED = 500_000  # word beginnings a task remembers before it starts anew


def word_terms(word: str) -> set[int]:
    """Hashed terms of a lower-case word: the word and its first letters."""
    return {crc32(t.encode()) % BUCKETS for t in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n))}


def terms(text: str | None) -> np.ndarray:
    """Distinct hashed terms of the whole text, sorted."""
    return np.array(sorted(set().union(*map(word_terms, set(WORD.findall((text or "").lower()))))), np.int32)


@dataclass
class FactorizationMachine:
    """Log-odds = bias + sum of weights + sum over pairs of their vectors' products."""

    chosen: np.ndarray  # sorted hashed terms
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, at: np.ndarray) -> float:
        """``at``: positions in ``chosen`` of the terms that a text has."""
        if not len(at):
            return self.bias
        v = self.factors[at]
        return float(self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum()))


def choose_terms(rows: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` terms whose presence tells most about the label (G-test)."""
    found, at = np.unique(np.concatenate([*rows, np.empty(0, np.int32)]), return_inverse=True)
    owner = np.repeat(labels, [len(r) for r in rows])
    seen = np.bincount(at, minlength=len(found)).astype(float)
    toxic = np.bincount(at, owner, len(found))
    share = labels.mean()

    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))

    gain = part(toxic, seen * share) + part(seen - toxic, seen * (1 - share))
    gain[seen < 3] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(found[best[gain[best] > 5]])


def train(rows: list[np.ndarray], labels: np.ndarray, most_terms: int = 4096, factors: int = 4,
          epochs: int = 12, rate: float = 0.15, decay: float = 2e-5, seed: int = 5) -> FactorizationMachine:
    """Fit by stochastic gradient steps with per-parameter rates (Adagrad)."""
    labels = np.asarray(labels, float)
    if len(rows) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return FactorizationMachine(np.empty(0, np.int32), float(np.log(share / (1 - share))), np.empty(0), np.empty((0, factors)))
    chosen = choose_terms(rows, labels, most_terms)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(chosen, float(np.log(labels.mean() / (1 - labels.mean()))),
                                 np.zeros(len(chosen)), rng.normal(0, 0.02, (len(chosen), factors)))
    kept = [np.flatnonzero(np.isin(chosen, r, assume_unique=True)) for r in rows]
    sum_w, sum_v, sum_b = np.full(len(chosen), 1e-2), np.full(model.factors.shape, 1e-2), 1.0
    for _ in range(epochs):
        for i in rng.permutation(len(kept)):
            at = kept[i]
            slope = 1 / (1 + np.exp(-np.clip(model.log_odds(at), -30, 30))) - labels[i]
            sum_b += slope ** 2
            model.bias -= rate * slope / np.sqrt(sum_b)
            if len(at) and abs(slope) > 1e-4:
                v = model.factors[at]
                step_w = slope + decay * model.weights[at]
                step_v = slope * (v.sum(0) - v) + decay * v
                sum_w[at] += step_w ** 2
                sum_v[at] += step_v ** 2
                model.weights[at] -= rate * step_w / np.sqrt(sum_w[at])
                model.factors[at] -= rate * step_v / np.sqrt(sum_v[at])
    return model


def fit(documents: DataFrame, labels: DataFrame, sample_size: int = 8_000) -> FactorizationMachine:
    """Learn ``labels.toxic`` from about ``sample_size`` documents outside the held-out third."""
    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    rows = labelled_sample(documents, labels, "toxic", sample_size).select("label", found(F.col("text")).alias("terms")).toPandas()
    order = np.argsort([crc32(np.asarray(t, np.int32).tobytes()) for t in rows["terms"]], kind="stable")
    return train([np.asarray(rows["terms"][i], np.int32) for i in order], rows["label"].to_numpy()[order])


def scores(texts: Iterable[str | None], model: FactorizationMachine) -> np.ndarray:
    """Probability of each text being toxic."""
    place = {int(t): i for i, t in enumerate(model.chosen)}
    beginnings: dict[str, int | None] = {}
    out = []
    for text in texts:
        at = set()
        for word in set(WORD.findall((text or "").lower())):
            at.add(place.get(crc32(word.encode()) % BUCKETS))
            for n in PREFIXES:
                if len(word) >= n:
                    start = word[:n]
                    if start not in beginnings:
                        if len(beginnings) >= MOST_CACHED:
                            beginnings.clear()
                        beginnings[start] = place.get(crc32(f"{start}*".encode()) % BUCKETS)
                    at.add(beginnings[start])
        out.append(model.log_odds(np.array(sorted(at - {None}), int)))
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def score(documents: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every whole text; null counts as empty.

    A text without a chosen term gets the score of the bias.
    """
    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(texts, model))

    return (documents.select("doc_id", toxic(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
