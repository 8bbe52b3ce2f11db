"""Near-duplicate classes against a comparison of all pairs, on texts that the test makes up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from classpulse.llm import near_duplicates
from classpulse.llm.texts import Texts

SCHEMA = "doc_id long, text string"


def families(seed: int, bases: int, copies: int, apart: int, most: int) -> list[str]:
    """Texts of 100 words: ``bases`` that differ in ``apart`` words, each with copies that differ in up to ``most`` more."""
    pick, texts = random.Random(seed), []
    first = [f"w{pick.randrange(3000)}" for _ in range(100)]

    def changed(words: list[str], n: int) -> list[str]:
        at = set(pick.sample(range(100), n))
        return [f"x{pick.randrange(10**6)}" if k in at else w for k, w in enumerate(words)]

    for _ in range(bases):
        base = changed(first, apart)
        texts += [" ".join(changed(base, pick.randint(0, most))) for _ in range(copies)]
    return texts


@pytest.mark.parametrize("shape", [(1, 300, 0, 5), (6, 50, 4, 2), (60, 5, 30, 2)])
def test_linked_texts_share_a_class(spark, shape):
    texts = families(3, *shape)
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    left, right = (Texts.of([texts[k] for k in side]) for side in pairs.T)
    links = pairs[near_duplicates.similarity(left, right) >= 0.8 - 1e-9]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    together = sum(got[a] == got[b] for a, b in links.tolist())
    assert len(links) > 100 and together >= 0.99 * len(links)
    # Every class hangs together by true links.
    near = {k: set() for k in range(len(texts))}
    for a, b in links.tolist():
        near[a].add(b)
        near[b].add(a)
    for one in set(got.values()):
        seen, todo = {one}, [one]
        while todo:
            more = near[todo.pop()] - seen
            seen |= more
            todo += more
        assert {k for k, c in got.items() if c == one} <= seen


def test_no_link_inside_a_large_bucket_is_lost(spark, monkeypatch):
    """Forty unrelated pairs of near duplicates in one bucket: its centre is similar to one of the texts only."""
    one = F.struct(F.lit(1).cast("long").alias("bucket"), F.lit(1).cast("long").alias("part"))
    monkeypatch.setattr(near_duplicates, "distinct_texts",
                        lambda docs, text: docs.select(near_duplicates.form_of(text).alias("form"), F.array(one).alias("bands")))
    texts = [" ".join(f"t{k // 2}w{n}" for n in range(100 + k % 2)) for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: k - k % 2 for k in range(80)}


def test_profiles_rule_out_no_similar_texts():
    pick = random.Random(11)
    first = [f"w{pick.randrange(60)}" for _ in range(400)]
    texts = [" ".join(first[k:k + pick.randint(5, 300)] * pick.randint(1, 3)) for k in range(0, 100, 2) for _ in range(4)]
    shares = near_duplicates.profiles(Texts.of(texts))
    for k, one in enumerate(texts):
        near = np.flatnonzero(near_duplicates.similarity(Texts.of([one] * len(texts)), Texts.of(texts)) >= 0.8)
        assert set(near.tolist()) <= set(near_duplicates.may_be_similar(shares[k], shares).tolist())


def test_comparisons_grow_with_the_members_of_a_bucket(spark):
    counts = []
    for copies in (200, 800):
        docs = spark.createDataFrame(list(enumerate(families(5, 1, copies, 0, 6))), SCHEMA)
        bands = near_duplicates.distinct_texts(docs).selectExpr("form", "inline(bands)")
        counts.append(near_duplicates._pairs(near_duplicates._placed(bands)).count())
    assert counts[1] < 6 * counts[0]
