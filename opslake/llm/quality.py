"""Text quality by positive-unlabelled learning.

Only texts that someone marked as good are trusted; all other web text is
unlabelled, a mixture of good and bad. With an estimate of the share of good
texts, the risk on bad ones follows from the other two, and a small network
minimises it. That estimate of a risk can fall below zero by overfitting;
training then steps back (the non-negative risk estimator).

A text is described by how often each pair of character kinds occurs in it:
lower case, upper case, digits, spaces, line ends, non-ASCII, and each
punctuation mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import byte_slices, map_batches

#: Training takes at most this many trusted texts, and as many unlabelled ones.
SAMPLE_DOCUMENTS = 6000
HIDDEN = 16
EPOCHS = 40
BATCH = 1024
RATE = 0.01


def _kinds() -> np.ndarray:
    punctuation = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        if b in punctuation:
            kinds[b] = 7 + punctuation.index(b)
        elif b >= 128:
            kinds[b] = 1
        else:
            kinds[b] = 2 if c.islower() else 3 if c.isupper() else 4 if c.isdigit() else 5 if c == " " else 6 if c == "\n" else 0
    return kinds


KINDS = _kinds()
KIND_COUNT = int(KINDS.max()) + 1
FEATURES = KIND_COUNT * KIND_COUNT + 1


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of all pairs of character kinds, and a measure of length, for each text."""
    texts = len(offsets) - 1
    counts = np.zeros(texts * (FEATURES - 1))
    if len(data) > 1:
        kinds = KINDS[data]
        pairs = kinds[:-1] * KIND_COUNT + kinds[1:]
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        within = owner[:-1] == owner[1:]
        counts = np.bincount((owner[:-1] * (FEATURES - 1) + pairs)[within], minlength=len(counts)).astype(float)
    lengths = np.diff(offsets)[:, None]
    shares = np.sqrt(counts.reshape(texts, -1) / np.maximum(lengths - 1, 1))
    return np.concatenate([shares, np.log1p(lengths) / 10], 1).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer; its output is the probability of a good text."""

    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * self._forward(features)[1])

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.tanh(features @ w["in"] + w["in_bias"])
        return hidden, (hidden @ w["out"] + w["out_bias"])[:, 0]

    def slopes(self, features: np.ndarray, slope: np.ndarray, hidden: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of a loss whose slope at each output is given."""
        back = slope[:, None] * self.weights["out"].T * (1 - hidden * hidden)
        return {"in": features.T @ back, "in_bias": back.sum(0), "out": hidden.T @ slope[:, None], "out_bias": slope.sum(keepdims=True)}


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss."""
    random = np.random.default_rng(seed)
    size = good.shape[1]
    weights = {"in": random.normal(0, 0.3, (size, HIDDEN)), "in_bias": np.zeros(HIDDEN), "out": random.normal(0, 0.3, (HIDDEN, 1)), "out_bias": np.zeros(1)}
    model = QualityModel({k: v.astype(np.float32) for k, v in weights.items()})
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    steps = EPOCHS * max(4, -(-len(unlabelled) // BATCH))
    for step in range(1, steps + 1):
        p = good[random.integers(0, len(good), min(BATCH, len(good)))]
        u = unlabelled[random.integers(0, len(unlabelled), min(BATCH, len(unlabelled)))]
        both = np.concatenate([p, u])
        hidden, out = model._forward(both)
        chance = 0.5 + 0.5 * np.tanh(0.5 * out)
        as_bad = np.logaddexp(0, out)
        bad_risk = as_bad[len(p) :].mean() - prior * as_bad[: len(p)].mean()
        of_bad = np.concatenate([-prior * chance[: len(p)] / len(p), chance[len(p) :] / len(u)])
        if bad_risk < 0:
            slope = -of_bad
        else:
            slope = of_bad
            slope[: len(p)] += prior * (chance[: len(p)] - 1) / len(p)
        for k, g in model.slopes(both, slope.astype(np.float32), hidden).items():
            g = g + 1e-4 * model.weights[k]
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            model.weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def sampled_features(docs: DataFrame, ids: DataFrame, documents: int) -> np.ndarray:
    """Features of at most ``documents`` of the documents named in ``ids``, chosen by hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in text_features(data, offsets).astype(np.float16)], pa.binary())], ["features"])

    found = [np.frombuffer(r.features, np.float16) for r in map_batches(texts, describe, "features binary").collect()]
    return np.array(found, np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, usable: Column, documents: int = SAMPLE_DOCUMENTS) -> QualityModel | None:
    """Learn from rows where ``usable`` (an expression of ``doc_id``) holds; None without trusted texts.

    The share of good texts is estimated by their share among labelled rows.
    """
    marked = labels.where(usable & F.col("quality").isNotNull())
    prior = marked.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = sampled_features(docs, marked.where("quality = 1"), documents)
    unlabelled = sampled_features(docs, docs.where(usable), documents)
    return fit(good, unlabelled, min(prior, 0.99)) if len(good) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability of a good text, to each row.

    Null texts count as empty and get a score like any other. Without a model
    all scores are 0.5. An old column ``score`` is replaced; others stay.
    """
    base = docs.drop("score")
    if model is None:
        return base.withColumn("score", F.lit(0.5))
    text_column, columns = base.columns.index("text"), [*base.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(text_features(data, offsets)) for _, data, offsets in byte_slices(batch.column(text_column))]
            scores = np.concatenate([np.empty(0), *parts]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], columns)

    return map_batches(base, score, base.withColumn("score", F.lit(0.0)).schema)
