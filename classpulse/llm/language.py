"""Language of a text: the nearest of several centroids per language over weighted character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import fold, sampled
from classpulse.llm.texts import PLAIN, Texts, keep_texts, per_text
from classpulse.sources.tables import read_table

#: Hashed three-byte sequences that a vector counts.
SIZE = 4096
#: Training texts for each language (about; picked by hashed id) and centroids made of them.
TRAINING_ROWS, CENTROIDS = 500, 3
#: Bytes from which a text has the floor of that length; a shorter one says too little to be far from every language.
LENGTHS = np.array([32, 64, 128, 256, 512, 1024])
#: Share of the training texts, cut to a length, that may be under the floor before it is lowered by ``SLACK``.
OUTLIERS, SLACK = 0.01, 0.8


def counts(texts: Texts) -> np.ndarray:
    """Occurrences of each hashed three-byte sequence, lower-cased, in each text."""
    b = PLAIN[texts.data].astype(np.uint32)
    if len(b) < 3:
        return np.zeros((len(texts), SIZE), np.float32)
    codes = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    inside = rows[:-2] == rows[2:]
    return np.bincount((rows[:-2] * SIZE + codes)[inside], minlength=len(texts) * SIZE).reshape(-1, SIZE)


def vectors(texts: Texts, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times rarity; a text without sequences has a zero vector."""
    found = np.log1p(counts(texts)).astype(np.float32) * rarity
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    ascii_letter = texts.sums((texts.data | 32 >= 97) & (texts.data | 32 <= 122)) > 0
    for row in np.flatnonzero(~ascii_letter).tolist():
        own = texts.data[texts.bounds[row]:texts.bounds[row + 1]]
        ascii_letter[row] = any(map(str.isalpha, own.tobytes().decode("utf-8", "ignore")))
    return ascii_letter


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    floors: np.ndarray
    rarity: np.ndarray

    def nearest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine and whether the text is rejected: no letters, or too far from its centroid."""
        letters = has_letter(texts)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosine = vectors(texts, self.rarity) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best].astype(float), 0, 1)
        floor = self.floors[best, np.searchsorted(LENGTHS, np.diff(texts.bounds), "right")]
        return np.where(letters, self.owner[best], -1), np.where(letters, score, 0), ~letters | (score < floor)


def _cluster(found: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means."""
    centres = found[np.linspace(0, len(found) - 1, min(k, len(found))).astype(int)]
    for _ in range(rounds):
        own = (found @ centres.T).argmax(axis=1)
        sums = np.stack([found[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _floors(texts: list[Texts], centres: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Least cosine to each centroid by length: 0 for the shortest texts, then one for each of ``LENGTHS``.

    Training texts are cut to each length, as a short text has a lower cosine
    than a long one. No floor is under that of all texts together, so a
    centroid made of a few odd texts does not take in everything. Without
    texts of a length, the floors of the length before hold.
    """
    floors = np.zeros((len(centres), len(LENGTHS) + 1))
    for k, length in enumerate(LENGTHS.tolist(), 1):
        cosine = [np.zeros((0, len(centres)), np.float32)]
        for own in texts:
            starts = own.bounds[:-1][np.diff(own.bounds) >= length]
            cut = Texts(own.data[starts[:, None] + np.arange(length)].ravel(), np.arange(len(starts) + 1) * length)
            cosine.append(vectors(cut, rarity) @ centres.T)
        cosine = np.concatenate(cosine)
        if not len(cosine):
            floors[:, k] = floors[:, k - 1]
            continue
        nearest, best = cosine.argmax(axis=1), cosine.max(axis=1)
        floors[:, k] = SLACK * np.quantile(best, OUTLIERS)
        for c in np.unique(nearest):
            floors[c, k] = max(floors[c, k], SLACK * np.quantile(best[nearest == c], OUTLIERS))
    return floors


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Centroids per language from labelled texts; one task clusters one language.

    A text is rejected when its cosine is clearly under those that nearly all
    training texts of its length have to the same centroid. Null texts and
    labels, and texts too short for a sequence, are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()

    def spread(batches):
        total, n = np.zeros(SIZE), 0
        for batch in batches:
            for _, texts in Texts.chunks(batch.column(0)):
                total, n = total + (counts(texts) > 0).sum(axis=0), n + len(texts)
        yield pa.RecordBatch.from_pylist([{"n": n, "seen": total.tolist()}])

    parts = rows.select("text").mapInArrow(spread, "n long, seen array<double>").collect()
    seen = np.sum([p["seen"] for p in parts], axis=0) if parts else np.zeros(SIZE)
    rarity = np.log((1 + sum(p["n"] for p in parts)) / (1 + seen)).astype(np.float32) + 0.1

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for _, t in Texts.chunks(pa.array(group["text"], pa.string()))]
        found = np.concatenate([vectors(t, rarity) for t in texts])
        found = found[found.any(axis=1)]
        if not len(found):
            return pd.DataFrame({"lang": [], "centre": [], "floors": []})
        centres = _cluster(found, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "floors": list(_floors(texts, centres, rarity))})

    made = rows.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, floors array<double>").collect()
    made.sort(key=lambda r: r["lang"])
    languages = sorted({r["lang"] for r in made})
    return LanguageModel(languages, np.array([r["centre"] for r in made], np.float32),
                         np.array([languages.index(r["lang"]) for r in made]), np.array([r["floors"] for r in made]), rarity)


def detect_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predicted language, its cosine and whether it is rejected, for every row of ``docs``.

    A null text or one without letters is ``und`` with score 0 and rejected.
    """
    names = np.array([*model.languages, "und"], object)

    def work(texts: Texts) -> list[np.ndarray]:
        best, score, rejected = model.nearest(texts)
        return [names[best], score, rejected]

    return per_text(docs, key, text, work, "lang_pred string, score double, rejected boolean")


def drop_unknown_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are near a known language, with all their columns."""
    return keep_texts(docs, text, lambda texts: ~model.nearest(texts)[2])


def labelled_languages(docs: DataFrame, folds: int = 3, held_out: int = 1, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their languages for training: about ``rows`` per language, outside the held-out fold."""
    own = docs.select("doc_id", "text", "lang").filter((fold(F.col("doc_id"), folds) != held_out) & F.col("lang").isNotNull())
    return sampled(own, "doc_id", rows, group="lang")


def document_language(spark, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(labelled_languages(docs))
    held_out = fold(F.col("doc_id"), 3) == 1
    return detect_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
