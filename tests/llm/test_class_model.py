"""The class model against a plain version, and the classes of words that are not frequent."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from classpulse.llm import class_model as M

SCHEMA = "doc_id long, text string"


def made_up(texts: int, seed: int = 3) -> list[str]:
    """Sentences of an invented grammar: three kinds of words take turns, most words are rare."""
    draw = random.Random(seed)
    kinds = [[f"{stem}{k}" for k in range(900)] for stem in ("noun", "verb", "adj")]
    return [" ".join(kinds[k % 3][int(900 * draw.random() ** 2)] for k in range(60)) for _ in range(texts)]


def test_score_equals_a_plain_version(spark, monkeypatch):
    # A small held vocabulary, so that most words are joined.
    monkeypatch.setattr(M, "HELD_WORDS", 40)
    texts = [*made_up(60), None, "", "  ", "never seen words", "NOUN1 verb2"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    kept = {}
    monkeypatch.setattr(M, "count_steps", lambda lines, real=M.count_steps: kept.setdefault("lines", lines) and real(lines))
    monkeypatch.setattr(M, "class_words", lambda *a, real=M.class_words: kept.setdefault("others", real(*a)))
    got = {r.doc_id: r for r in M.score_texts(docs, docs.doc_id % 5 != 0).collect()}

    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    lines = {r.id: list(r.line) for r in kept["lines"].collect()}
    assert lines.keys() == {k for k in range(len(texts)) if k % 5}
    steps, counts, group = np.ones((M.CLASSES, M.CLASSES)), {}, {}
    for k, line in lines.items():
        assert len(line) == len(words[k])
        for before, own, word in zip([M.CLASSES - 1, *line], line, words[k]):
            steps[before, own] += 1
            counts[word] = counts.get(word, 0) + 1
            assert group.setdefault(word, own) == own
    size = {c: sum(counts[w] + 1 for w in group if group[w] == c) + 1 for c in range(M.CLASSES)}
    for k in lines:
        want = sum(np.log10(steps[b, c] / steps[b].sum() * (counts[w] + 1) / size[c])
                   for b, c, w in zip([M.CLASSES - 1, *lines[k]], lines[k], words[k]))
        assert got[k].score == pytest.approx(want)
    assert len(got) == len(texts)
    assert kept["others"].count() == len(counts) - 1 - M.OWN_WORDS


def test_rare_words_get_the_class_of_their_neighbours(spark):
    docs = spark.createDataFrame(list(enumerate(made_up(400))), SCHEMA)
    held = [r for r in M.score_texts(docs, docs.doc_id % 5 != 0).collect() if r.doc_id % 5 == 0]
    gain = (sum(r.score for r in held) - sum(r.base_score for r in held)) / sum(r.n_tokens for r in held)
    # Knowing which of the three kinds comes next is worth log10(3) = 0.48 a word.
    assert gain > 0.35


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], SCHEMA)
    assert M.score_texts(docs.limit(0), docs).count() == 0
    alone = M.score_texts(docs, docs.limit(0)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in alone) == [(1, 3, 0, 0), (2, 1, 0, 0)]
