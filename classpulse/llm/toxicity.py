"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import fold, sampled
from classpulse.llm.texts import PLAIN, Texts, grams, keep_texts, per_text
from classpulse.sources.tables import read_table

#: log2 of the number of hashed features; one more stands for the bias.
BITS = 18
#: Single words, pairs, and pairs with one word between them.
SHAPES = ((0,), (0, 1), (0, 2))
#: Most labelled texts that a model is fitted on (about; picked by hashed id).
TRAINING_ROWS = 24_000


def features(texts: Texts, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and their rows; only those with a weight if ``weights`` is given."""
    keys, rows = texts.words(PLAIN)
    found = []
    for shape in SHAPES:
        own, at = grams(keys, rows, shape)
        own = (own >> np.uint64(64 - BITS)).astype(np.int64)
        if weights is not None:
            used = weights[own] != 0
            own, at = own[used], at[used]
        found.append(at << BITS | own)
    distinct = np.unique(np.concatenate(found))
    return distinct & (1 << BITS) - 1, distinct >> BITS


@dataclass
class Ftrl:
    """Per-coordinate FTRL-proximal state: ``z`` and the sums of squared gradients ``n``; the last one is the bias."""

    z: np.ndarray
    n: np.ndarray
    rate: float = 1.0
    smooth: float = 1.0
    l1: float = 3.0
    l2: float = 1.0

    @classmethod
    def new(cls) -> Ftrl:
        return cls(np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        small = np.abs(z) <= self.l1
        return np.where(small, 0.0, (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, found: np.ndarray, label: float) -> None:
        at = np.append(found, 1 << BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] += g * g


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", epochs: int = 4,
                 shards: int = 2) -> np.ndarray:
    """Weights of each feature and, last, the bias.

    Rows are dealt out evenly, so copies of a text do not share a shard. In
    each epoch every shard learns from the shared state in its
    own task, and the states are averaged. Null labels are left out; without
    any row all weights are 0, which scores every text 0.5.
    """

    def extract(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in Texts.chunks(batch.column(0)):
                found, rows = features(texts)
                ends = np.searchsorted(rows, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                    pa.array(labels[first:first + len(texts)].astype(float))], ["found", "label"])

    rows = labelled.filter(F.col(label).isNotNull()).select(text, F.col(label).cast("double")) \
        .repartition(shards).mapInArrow(extract, "found array<int>, label double").persist()
    state = Ftrl.new()
    for _ in range(epochs):
        def learn(batches, start=state):
            model, seen = Ftrl(start.z.copy(), start.n.copy()), False
            for batch in batches:
                for found, y in zip(batch.column(0), batch.column(1).to_pylist()):
                    model.learn(found.values.to_numpy(), y)
                    seen = True
            if seen:
                at = np.flatnonzero(model.n)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, model.z[at], model.n[at])], ["at", "z", "n"])

        parts = rows.mapInArrow(learn, "at long, z double, n double")
        mean = parts.groupBy("at").agg((F.sum("z") / shards).alias("z"), (F.sum("n") / shards).alias("n")).toArrow()
        state = Ftrl.new()
        at = mean.column("at").to_numpy()
        state.z[at], state.n[at] = mean.column("z").to_numpy(), mean.column("n").to_numpy()
    rows.unpersist()
    return state.weights().astype(np.float32)


def toxicity(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    found, rows = features(texts, weights)
    return 1 / (1 + np.exp(-(np.bincount(rows, weights[found], len(texts)) + weights[-1])))


def score_toxicity(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score (0 to 1) and prediction for every row of ``docs``; a null or empty text gets the bias alone."""

    def work(texts: Texts) -> list[np.ndarray]:
        score = toxicity(texts, weights)
        return [score, (score >= 0.5).astype(np.int32)]

    return per_text(docs, key, text, work, "score double, predicted int")


def drop_toxic(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score under 0.5, with all their columns."""
    return keep_texts(docs, text, lambda texts: toxicity(texts, weights) < 0.5)


def labelled_texts(docs: DataFrame, labels: DataFrame, folds: int = 5, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with toxicity labels for training: about ``rows`` of those outside fold 0."""
    own = labels.select("doc_id", "toxic").filter((fold(F.col("doc_id"), folds) != 0) & F.col("toxic").isNotNull())
    return docs.select("doc_id", "text").join(sampled(own, "doc_id", rows), "doc_id")


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents")
    weights = fit_toxicity(labelled_texts(docs, read_table(spark, root, "labels")))
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
