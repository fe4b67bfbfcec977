"""Score the quality of texts with a small network over pooled random-indexing word vectors.

Every word has a sparse random index vector.  A word's own vector adds up the index vectors of its
neighbours in the labelled sample; words that are rare there share the vector of their shape.  A
text is the mean of its words.  A two-layer network turns it into a probability, whose temperature
is set on labelled texts that the network did not learn from.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.common import hashed_share, with_columns

TOKENS = re.compile(r"\w+|[^\w\s]+")
SIZE, SPIKES, REMEMBERED = 64, 6, 500_000


def shape(word: str) -> str:
    """What a rare word looks like: its first letter's case, all capitals, digits or marks."""
    if word.isupper() and len(word) > 1:
        return "<CAPITALS>"
    if word.isalpha():
        return "<Word>" if word[0].isupper() else "<word>"
    return "<marks " + word[0] + ">" if not word[0].isalnum() else "<mixed>"


def index_vector(word: str) -> np.ndarray:
    """A few +1 and -1 at places that depend on the word alone."""
    random = np.random.default_rng(crc32(word.encode("utf-8", "replace")))
    vector = np.zeros(SIZE, dtype=np.float32)
    vector[random.choice(SIZE, SPIKES, replace=False)] = random.choice([-1, 1], SPIKES)
    return vector


class Words:
    """Word vectors and their means over texts."""

    def __init__(self, rows: dict[str, int], vectors: np.ndarray):
        self.known, self.vectors = rows, vectors
        self.rows = dict(rows)

    def row(self, word: str) -> int:
        return self.known.get(shape(word), 0)

    def pool(self, texts: list[str | None]) -> np.ndarray:
        if len(self.rows) > len(self.known) + REMEMBERED:
            self.rows = dict(self.known)
        out = np.zeros((len(texts), SIZE), dtype=np.float32)
        for i, text in enumerate(texts):
            words = TOKENS.findall(text or "")
            if words:
                for word in set(words).difference(self.rows):
                    self.rows[word] = self.row(word)
                counts = np.bincount(np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words)))
                used = np.flatnonzero(counts)
                out[i] = counts[used] @ self.vectors[used] / len(words)
        return out


def learn_words(texts: list[str], least: int = 5, window: int = 2) -> Words:
    """Random indexing over the texts for words seen ``least`` times, and for shapes of the others."""
    counts = Counter(word for text in texts for word in TOKENS.findall(text))
    names = ["<none>", *sorted(w for w, n in counts.items() if n >= least), *sorted({shape(w) for w in counts})]
    rows = {w: i for i, w in enumerate(names)}
    index = np.stack([index_vector(w) for w in names])
    near = np.zeros_like(index)
    for text in texts:
        ids = np.array([rows[w] if w in rows else rows[shape(w)] for w in TOKENS.findall(text)], dtype=np.int64)
        for step in range(1, window + 1):
            np.add.at(near, ids[step:], index[ids[:-step]])
            np.add.at(near, ids[:-step], index[ids[step:]])
    length = np.linalg.norm(near, axis=1, keepdims=True)
    return Words(rows, index + near / np.maximum(length, 1e-9))


@dataclass
class Network:
    """tanh layer and logistic output over standardised input; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 16, epochs: int = 60, batch: int = 64, decay: float = 1e-3) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest."""
    random = np.random.default_rng(7)
    order = random.permutation(len(x))
    held, rest = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[rest].mean(axis=0), np.sqrt(x[rest].var(axis=0) + x[rest].var(axis=0).mean() + 1e-12),
                  [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    first, second, t = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(rest), max(1, len(rest) // batch)):
            t += 1
            inputs = (x[rows] - net.mean) / net.scale
            inner = np.tanh(inputs @ net.weights[0] + net.weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ net.weights[2] + net.weights[3][0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net.weights[2]) * (1 - inner ** 2)
            slopes = [inputs.T @ back + decay * net.weights[0], back.sum(axis=0), inner.T @ error + decay * net.weights[2], np.array([error.sum()])]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                net.weights[i] = net.weights[i] - 0.005 * first[i] / (1 - 0.9 ** t) / (np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)
    if len(held):
        logit = net.logits(x[held])
        loss = lambda temperature: np.logaddexp(0, np.where(y[held] > 0, -logit, logit) / temperature).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def draw_labels(labels: DataFrame, label: str = "quality", key: str = "doc_id", most_rows: int = 3000) -> DataFrame:
    """About ``most_rows`` of the labels, drawn by a hash of ``key``, so that only their texts need to be fetched."""
    labels = labels.select(key, label).dropna()
    return labels.where(hashed_share(key, most_rows, labels.count()))


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", most_rows: int = 3000,
                  most_bytes: int = 64 << 20) -> tuple[Words, Network]:
    """Fit word vectors and network on about ``most_rows`` labelled texts, drawn by a hash of ``key``.

    The driver gets these texts and no more: fewer, if they hold over ``most_bytes``.  Rows with a null
    key, text or label teach nothing; without any other row, every score is one half.
    """
    labelled = labelled.select(key, text, label).dropna()
    size = labelled.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    wanted = min(most_rows, most_bytes * size.rows // max(size.bytes, 1))
    rows = sorted(labelled.where(hashed_share(key, wanted, size.rows)).collect())
    words = learn_words([r[1] for r in rows])
    if not rows:
        return words, Network(np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return words, train(words.pool([r[1] for r in rows]).astype(np.float64), np.array([float(r[2]) for r in rows]))


def score_quality(df: DataFrame, model: tuple[Words, Network], text: str = "text", score: str = "score") -> DataFrame:
    """Append the probability that ``text`` is good; null and empty texts get that of a text without words."""
    words, network = model

    def run(texts):
        return [network.probability(words.pool(texts)).astype(np.float64)]

    return with_columns(df, text, run, [T.StructField(score, T.DoubleType())])
