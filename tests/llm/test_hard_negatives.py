"""Hard negatives against a plain search over all pairs, on vectors that the test makes up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from classpulse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows) -> set[tuple]:
    known = []
    for key, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known.append((key, [math.floor(256 * float(np.float32(x))) for x in vector], (label + 1) % 10 if key % 7 == 0 else label))
    found = set()
    for key, vector, label in known:
        if key % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, other) for k, v, other in known if k != key)
        for positive, k, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found |= {(key, k, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("shape", ["even", "clusters", "copies", "odd", "empty"])
def test_negatives_equal_a_search_over_all_pairs(spark, tmp_path, monkeypatch, shape):
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "GROUP", 3)
    draw = np.random.default_rng(5)
    n = 0 if shape == "empty" else 700
    vectors = draw.normal(size=(n, 8))
    if shape in ("clusters", "copies"):
        vectors = draw.normal(size=(6, 8))[draw.integers(0, 6, n)] + vectors * (0.1 if shape == "clusters" else 0)
    rows = [(k, [float(x) for x in v], int(draw.integers(0, 4)), "x") for k, v in enumerate(vectors)]
    if shape == "odd":
        rows[1:8] = [(1, None, 1, "x"), (2, [1.0] * 8, None, "x"), (3, [None] + [1.0] * 7, 1, "x"), (4, [math.nan] * 8, 1, "x"),
                     (5, [math.inf] * 8, 1, "x"), (6, [0.0] * 8, 1, "x"), (7, [3000.0] * 8, 1, "x")]
        rows[100] = (100, [0.0] * 8, 2, "x")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in hard_negatives.embedding_negatives(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows) and bool(got) == (n > 0)


def test_score_bounds_hold_for_every_pair():
    draw = np.random.default_rng(1)
    a, b, references = draw.normal(size=(40, 5)) * 9, draw.normal(size=(5, 5)) + 3, draw.normal(size=(4, 5))
    near = hard_negatives.angles(b, references)
    sizes = np.linalg.norm(b, axis=1)
    low, high = hard_negatives.score_bounds(hard_negatives.angles(a, references), np.linalg.norm(a, axis=1), near.min(axis=0), near.max(axis=0),
                                            sizes.min(), sizes.max())
    scores = a @ b.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all() and (high < np.linalg.norm(a, axis=1) * sizes.max()).any()
