"""Benchmark leaks against a plain comparison of every item with every place of every text; all texts are made up."""

from __future__ import annotations

import random
import re

from classpulse.llm import decontamination

SCHEMA = "doc_id long, text string, form string, item string"


def words(pick: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(pick.choices(letters, k=pick.randint(3, 6))) for _ in range(n)]


def plain(texts, items) -> dict[tuple[int, int], float]:
    found = {}
    split = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
    for i, item in enumerate(re.findall(r"[^\W_]+", (t or "").lower()) for t in items):
        for d, text in enumerate(split):
            for shift in range(-len(item), len(text)):
                same = sum(0 <= shift + k < len(text) and text[shift + k] == w for k, w in enumerate(item))
                if item and same >= max(len(item) / 2, min(len(item), decontamination.LEAST)):
                    found[d, i] = max(found.get((d, i), 0), same / len(item))
    return found


def test_half_of_an_item_is_enough(spark):
    """Items of 8 to 30 words with half of their words replaced at random, some by words of other items."""
    pick = random.Random(2)
    items = [words(pick, 8 + k % 23) for k in range(230)]
    texts = []
    for item in items:
        gone = set(pick.sample(range(len(item)), len(item) // 2))
        other = pick.choice(items)
        texts.append(" ".join([*words(pick, pick.randint(0, 20)), *[pick.choice([*words(pick, 1), pick.choice(other)]) if k in gone else w
                                                                    for k, w in enumerate(item)], *words(pick, 5)]))
    items = [" ".join(i) for i in items]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.item_id): r.overlap for r in decontamination.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    want = plain(texts, items)
    assert len(want) >= len(items) and all(want.get(k) == v for k, v in got.items())
    assert len(got) >= 0.95 * len(want)
    short = [k for k in want if len(items[k[1]].split()) < 12]
    assert sum(k in got for k in short) >= 0.9 * len(short)


def test_short_items_only_drop_texts_that_are_little_else(spark):
    item = "what is the capital of that old country"
    texts = ["we went to paris in the spring", "Paris!", item, item, None, "", "went to paris"]
    docs = spark.createDataFrame([(None if k in (2, 3) else k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(1, "Paris"), (2, item), (3, None), (4, "")], "item_id long, text string")
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 4, 5, 6]
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (6, 1), (None, 2)}
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(texts)
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
