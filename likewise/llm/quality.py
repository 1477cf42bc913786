"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a small network minimises the non-negative unbiased
risk. With the share ``prior`` of good texts among all, the risk of calling bad texts
good is that of the unlabelled texts less ``prior`` times that of the trusted ones. It
can't truly be negative; where the estimate falls below zero, the step goes the other
way, which keeps the network from learning the trusted texts by heart.

Every document is unlabelled text. The network starts on a sample and then takes steps along
the risk's gradient over all documents, which Spark sums from a table of their features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.texts import lists, share, slices, utf8, written

#: Trusted texts that a model is fitted on at most, and unlabelled ones that it starts on (about).
SAMPLE = 10_000
#: Steps over all documents after that.
STEPS = 12
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b".,", b"!?", b";:'\"()-", b"|<>{}[]=_\\/", b"#$%&*@^~+`", bytes(range(128, 256))]
N_FEATURES = 9 + len(_CLASSES)


def features(texts: list[bytes]) -> np.ndarray:
    """Numbers from 0 to about 1 for each text: its length, kinds of characters, and repetition; all 0 if it is empty."""
    rows = np.zeros((len(texts), N_FEATURES))
    for row, text in zip(rows, texts, strict=True):
        if not (words := text.split()):
            continue
        n, lines = len(words), [x for x in text.split(b"\n") if x]
        distinct = set(words)
        row[:9] = (
            np.log1p(n) / 10,
            min(1, len(text) / n / 20),
            len(distinct) / n,
            sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / max(1, len(lines)),
            sum(map(bytes.isupper, words)) / n,
            sum(map(bytes.istitle, words)) / n,
            sum(1 for w in words if not w[-1:].isalnum() and w[-1] < 128) / n,
            max(map(len, distinct)) ** 0.5 / 30,
        )
        row[9:] = [1 - len(text.translate(None, c)) / len(text) for c in _CLASSES]
    return np.sqrt(rows)  # so that small shares tell


@dataclass(frozen=True)
class Model:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return _sigmoid(_forward(self.weights, (features(texts) - self.mean) / self.scale)[1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d = weights
    hidden = np.tanh(x @ a + b)
    return hidden, hidden @ c + d


def _gradient(weights: tuple[np.ndarray, ...], x: np.ndarray, sign: int) -> tuple[float, list[np.ndarray]]:
    """Mean logistic loss of scoring ``x`` against the class ``sign`` (1 or -1), and its gradient."""
    hidden, z = _forward(weights, x)
    dz = -sign * _sigmoid(-sign * z) / len(x)
    dh = np.outer(dz, weights[2]) * (1 - hidden**2)
    return float(np.mean(np.logaddexp(0, -sign * z))), [x.T @ dh, dh.sum(0), hidden.T @ dz, dz.sum()]


def _slope(weights: tuple[np.ndarray, ...], good: np.ndarray, loss: float, as_bad: list[np.ndarray], prior: float) -> list[np.ndarray]:
    """Which way the non-negative risk rises; ``loss`` and its gradient ``as_bad`` are those of calling unlabelled texts bad."""
    _, as_good = _gradient(weights, good, 1)
    loss_p, p_as_bad = _gradient(weights, good, -1)
    rest = [u - prior * g for u, g in zip(as_bad, p_as_bad, strict=True)]
    if loss - prior * loss_p < 0:
        return [-n for n in rest]
    return [prior * g + n for g, n in zip(as_good, rest, strict=True)]


class _Adam:
    """Steps whose size follows each weight's recent slopes."""

    def __init__(self, weights: tuple[np.ndarray, ...], rate: float, decay: float = 1e-4) -> None:
        self.rate, self.decay, self.taken = rate, decay, 0
        self.first, self.second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def __call__(self, weights: tuple[np.ndarray, ...], slope: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        self.taken += 1
        moved = []
        for i, (w, g) in enumerate(zip(weights, slope, strict=True)):
            g = g + self.decay * w
            self.first[i] = 0.9 * self.first[i] + 0.1 * g
            self.second[i] = 0.999 * self.second[i] + 0.001 * g**2
            moved.append(w - self.rate * (self.first[i] / (1 - 0.9**self.taken)) / (np.sqrt(self.second[i] / (1 - 0.999**self.taken)) + 1e-8))
        return tuple(moved)


def start(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60, batch: int = 512) -> tuple[np.ndarray, ...]:
    """Weights fitted to standardised feature rows in small batches."""
    random = np.random.default_rng(0)
    weights = (random.normal(0, 0.3, (N_FEATURES, hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(()))
    move = _Adam(weights, rate=0.01)
    for _ in range(epochs * max(1, len(unlabelled) // batch)):
        p, u = (x[random.integers(0, len(x), batch)] for x in (good, unlabelled))
        weights = move(weights, _slope(weights, p, *_gradient(weights, u, -1), prior))
    return weights


def _table(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the features of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = features(utf8(batch.column("text"))).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(x.ravel(), [N_FEATURES] * len(x))], ["doc_id", "x"])

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    return written(docs.mapInArrow(run, "doc_id bigint, x array<float>"))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, N_FEATURES)


def _collected(rows: DataFrame) -> np.ndarray:
    """The features of a bounded sample."""
    return _matrix(rows.select("x").toArrow().column("x").combine_chunks())


def _sums(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of``, which adds up some rows' features to a few numbers, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_matrix(batch.column(0))) for batch in batches if len(batch)), np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "s"])

    found = rows.select("x").mapInArrow(run, "at int, s double").groupBy("at").agg(F.sum("s").alias("s")).orderBy("at")
    return found.toArrow().column("s").to_numpy()


def train(docs: DataFrame, good: DataFrame, prior: float, sample: int = SAMPLE, steps: int = STEPS) -> Model:
    """Learn from documents whose ids are in ``good`` (``doc_id``) and from all documents as unlabelled ones.

    Uses about ``sample`` trusted ones, chosen by id. Without any trusted text, every text scores ``prior``.
    Rows that repeat an id all count; null texts read as empty.
    """
    rows = _table(docs)
    n = rows.count()
    p = _collected(rows.join(good.where(share(good.count(), sample, "doc_id")).select("doc_id").distinct(), "doc_id", "left_semi"))
    if not len(p):
        odds = np.log(np.clip(prior, 0.01, 0.99) / (1 - np.clip(prior, 0.01, 0.99)))
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), (np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.array(odds)))
    mean, square = np.split(_sums(rows, lambda x: np.concatenate([x.sum(0), (x**2).sum(0)])) / n, 2)
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3
    p = (p - mean) / scale
    u = _collected(rows.where(share(n, sample, "doc_id")))
    # A small corpus may have no document in the sample.
    weights = start(p, (u - mean) / scale if len(u) else p, prior)
    move = _Adam(weights, rate=0.003)
    ends = np.cumsum([w.size for w in weights])[:-1]
    for _ in range(steps):

        def as_bad(x: np.ndarray, weights: tuple[np.ndarray, ...] = weights) -> np.ndarray:
            loss, slope = _gradient(weights, (x - mean) / scale, -1)
            return len(x) * np.concatenate([[loss], *(np.ravel(g) for g in slope)])

        found = _sums(rows, as_bad) / n
        slope = [g.reshape(w.shape) for g, w in zip(np.split(found[1:], ends), weights, strict=True)]
        weights = move(weights, _slope(weights, p, found[0], slope, prior))
    return Model(mean, scale, weights)


def class_prior(labels: DataFrame, label: str = "quality") -> float:
    """The estimated share of good texts: that among labelled ones (1/2 if there are none)."""
    found = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if found is None else found
