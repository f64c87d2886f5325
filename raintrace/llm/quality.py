"""Quality classifier: random-indexing word vectors, pooled, and a small network.

Each term has a fixed sparse random index vector.  A term's word vector is the sum of
the index vectors of its neighbours over the whole collection, so terms used alike
have similar vectors.  A document is the mean and the spread of its terms' vectors, and three counts.
A two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintrace.llm.common import labelled_sample

TERMS = 1 << 13  # hashed terms
DIM = 32
FEATURES = 2 * DIM + 3
NEIGHBOURS = 2  # words on either side
SPAN = 1000
POWERS = np.cumprod(np.full(256, 1_000_003, np.uint32), dtype=np.uint32)
MARKS = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])
KINDS = np.array([chr(c).isupper() * (c < 128) + ((48 <= c < 58) << 16) for c in range(256)], np.int64)


def index_vectors(seed: int = 3) -> np.ndarray:
    """Four entries of +1 or -1 per term, all others 0."""
    rng = np.random.default_rng(seed)
    out = np.zeros((TERMS, DIM), np.int16)
    for _ in range(4):
        out[np.arange(TERMS), rng.integers(0, DIM, TERMS)] += rng.choice(np.array([-1, 1], np.int16), TERMS)
    return out


def read_terms(text: str | None) -> np.ndarray:
    """Two hashed terms per word, as rows of (word, shape).

    Words are what ASCII white space parts.  The shape is the case of the ASCII letters,
    whether there are digits, and the last two characters where they are marks.
    """
    raw = np.frombuffer(f" {text or ''} ".encode(), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, end = edge[::2], edge[1::2]
    if not len(first):
        return np.empty((0, 2), np.int16)
    size = end - first
    place = np.arange(first[0], end[-1]) - np.repeat(first, np.diff(np.r_[first, end[-1]]))
    body = np.where(blank, 0, raw)[first[0]:end[-1]].astype(np.uint32)
    word = np.add.reduceat((body + 1) * (body > 0) * POWERS[place & 255], first - first[0])
    word ^= word >> 15
    kind = KINDS[body]  # upper case counts 1, digits 1 << 16
    counts = np.add.reduceat(kind, first - first[0])
    upper, digits = counts & 0xFFFF, counts >> 16
    last, before = raw[end - 1], raw[end - 2]
    last = np.where(MARKS[last], last, 0).astype(np.uint32)
    before = np.where((last > 0) & (size > 1) & MARKS[before], before, 0).astype(np.uint32)
    case = (upper > 0).astype(np.uint32) + (upper > 1) + 3 * (digits > 0)
    shape = (case + 1) * np.uint32(2654435761) + last * np.uint32(40503) + before * np.uint32(9973)
    shape ^= shape >> 15
    return np.stack([word % TERMS, shape % TERMS], 1).astype(np.int16)


def neighbour_sums(ids: np.ndarray, index: np.ndarray, sums: np.ndarray) -> None:
    """Add to each term's row in ``sums`` the index vectors of the words around it."""
    for start in range(0, len(ids), SPAN):  # so short that 16 bits hold each sum
        part = ids[max(0, start - NEIGHBOURS):start + SPAN + NEIGHBOURS]
        own = index[part[:, 0]] + index[part[:, 1]]
        near = np.zeros_like(own)
        for step in range(1, min(NEIGHBOURS, len(own) - 1) + 1):
            near[step:] += own[:-step]
            near[:-step] += own[step:]
        low = min(start, NEIGHBOURS)
        part, near = part[low:low + SPAN], near[low:low + SPAN]
        for column in (0, 1):
            order = np.argsort(part[:, column], kind="stable")
            ordered = part[order, column]
            at = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            sums[ordered[at]] += np.add.reduceat(near[order], at, 0)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One unit vector per hashed term, from all words of all documents.

    A task keeps one table of fixed size and sends each row once, so the shuffle
    depends on the number of tasks, not on the words.  Sums are whole numbers: their
    order does not change them.
    """
    columns = [f"v{i}" for i in range(DIM)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((TERMS, DIM), np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                for start in range(0, len(text or ""), 1_000_000):
                    neighbour_sums(read_terms(text[start:start + 1_000_000]), index, sums)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, i]) for i in range(DIM))], ["term", *columns])

    rows = (documents.select("text").mapInArrow(partial, "term long, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    out = np.zeros((TERMS, DIM), np.float32)
    out[rows["term"].to_numpy(int)] = rows[columns].to_numpy()
    out = out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)
    return out - out[rows["term"].to_numpy(int)].mean(0) if len(rows) else out


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the vectors of all terms, the logarithm of the
    number of words, the share of distinct ones and of words that repeat the last one."""
    ids = read_terms(text)
    if not len(ids):
        return np.zeros(FEATURES, np.float32)
    count = np.bincount(ids.ravel(), minlength=TERMS)
    used = np.flatnonzero(count)
    share = (count[used] / ids.size).astype(np.float32)
    rows = vectors[used]
    mean = share @ rows
    spread = np.sqrt(np.maximum(share @ rows ** 2 - mean ** 2, 0))
    word = ids[:, 0]
    counts = np.log(len(word)), (len(used) / len(word)), np.mean(word[1:] == word[:-1]) if len(word) > 1 else 0.0
    return np.concatenate([mean, spread, np.array(counts, np.float32)])


@dataclass
class Network:
    """Scaled input, one hidden layer, and log-odds divided by the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.hidden(x) @ self.w2 + self.b2) / self.temperature, -500, 500)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, rate: float = 0.01, seed: int = 11) -> Network:
    """Fit on four fifths of the rows by Adam; the rest set the temperature."""
    y = np.asarray(y, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    net = Network(x.mean(0) if len(x) else np.zeros(width), (x.std(0) if len(x) else np.zeros(width)) + 1e-3,
                  rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), float(np.log(share / (1 - share))))
    if len(y) < 10 or y.min() == y.max():
        return net  # nothing to tell apart: the labels' share for all
    test = np.arange(len(y)) % 5 == 4
    xs, ys = x[~test], y[~test]
    mean, square = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        at = rng.integers(0, len(ys), 256)
        xb = (xs[at] - net.centre) / net.scale
        h = np.tanh(xb @ net.w1 + net.b1)
        slope = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -30, 30))) - ys[at]) / len(at)
        back = np.outer(slope, net.w2) * (1 - h ** 2)
        for i, (name, g) in enumerate((("w1", xb.T @ back + 1e-4 * net.w1), ("b1", back.sum(0)), ("w2", h.T @ slope + 1e-4 * net.w2), ("b2", slope.sum()))):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g ** 2
            setattr(net, name, getattr(net, name) - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8))

    def loss(temperature: float) -> float:
        net.temperature = temperature
        p = np.clip(net.probability(x[test]), 1e-9, 1 - 1e-9)
        return -float(np.mean(y[test] * np.log(p) + (1 - y[test]) * np.log(1 - p)))

    net.temperature = min(np.geomspace(0.5, 10, 40), key=loss)
    return net


def fit(documents: DataFrame, labels: DataFrame, sample_size: int = 12_000) -> tuple[np.ndarray, Network]:
    """Word vectors from all documents; the network from about ``sample_size`` labelled
    ones outside the held-out third."""
    vectors = word_vectors(documents)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: pooled(t, vectors))

    rows = labelled_sample(documents, labels, "quality", sample_size).select("label", features(F.col("text")).alias("x")).toPandas()
    x = np.array([np.asarray(r, float) for r in rows["x"]]).reshape(-1, FEATURES)
    order = np.lexsort(x.T[:4])  # the same order on any cluster
    return vectors, train(x[order], rows["label"].to_numpy()[order])


def with_quality(documents: DataFrame, model: tuple[np.ndarray, Network], column: str = "score") -> DataFrame:
    """``documents`` and each whole text's probability of good quality; null counts as empty."""
    vectors, net = model

    @F.pandas_udf("double")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.probability(np.array([pooled(t, vectors) for t in texts]).reshape(-1, FEATURES)))

    return documents.withColumn(column, good(F.col("text")))
