"""Personal data in texts that the tests make up; every address and number here is invented."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from classpulse.llm import personal_data as pii
from classpulse.llm.texts import Texts

SCHEMA = "doc_id long, text string, spans string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def card(pick: random.Random) -> str:
    first = "".join(pick.choices("0123456789", k=15))
    return next(first + d for d in "0123456789" if luhn(first + d))


def fits(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


@pytest.mark.parametrize("seed", range(300))
def test_plain_matches_equal_the_patterns(seed):
    pick = random.Random(seed)
    parts = ["@", ".", "-", " ", "a", "b.c", "é", "+1", "(2)", "4", "12", "255", "300", card(pick), "x@y.z", "1.2.3.4", "+1 (234) 555-7890", "\n"]
    text = "".join(pick.choices(parts, k=40))
    want = sorted(((m.start(), m.end(), list(PLAIN).index(kind)) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
                   if fits(kind, m[0])), key=lambda m: (m[0], m[2]))
    assert [m[:3] for m in pii.matches(text) if m[3]] == want


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "+1" + " " * 10**6, "a@" * 10**6, "1 " * 10**6, "@" * 10**6):
        pii.matches(text)


def test_decoding_finds_the_best_of_all_states():
    draw = np.random.default_rng(3)
    chain = pii.Chain(draw.normal(size=(pii.FEATURES, pii.STATES)), np.where(pii.Chain.allowed(), draw.normal(size=(pii.STATES, pii.STATES)), -1e4))
    bounds = np.array([0, 3, 4, 6])
    words = draw.integers(0, pii.FEATURES, (6, 4))
    got = chain.decode(words, bounds)
    for first, last in zip(bounds[:-1], bounds[1:]):
        score = chain.emit[words[first:last]].sum(axis=1)
        best = max(itertools.product(range(pii.STATES), repeat=last - first), key=lambda s: sum(score[k, x] for k, x in enumerate(s))
                   + sum(chain.move[a, b] for a, b in zip((0, *s), (*s, 0))))
        assert tuple(got[first:last]) == best
    assert len(chain.decode(words[:0], np.zeros(1, np.int64))) == 0


def test_gradient_is_that_of_the_likelihood():
    draw = np.random.default_rng(4)
    chain = pii.Chain(draw.normal(size=(pii.FEATURES, pii.STATES)) * 0.1, draw.normal(size=(pii.STATES, pii.STATES)))
    words, states = draw.integers(0, pii.FEATURES, (1, 3, 2)), np.array([[1, 2, 0]])

    def loss(c):
        score = c.emit[words[0]].sum(axis=1)
        every = [sum(score[k, x] for k, x in enumerate(s)) + sum(c.move[a, b] for a, b in zip((0, *s), (*s, 0)))
                 for s in itertools.product(range(pii.STATES), repeat=3)]
        own = sum(score[k, x] for k, x in enumerate(states[0])) + sum(c.move[a, b] for a, b in zip((0, *states[0]), (*states[0], 0)))
        return np.log(np.exp(every).sum()) - own

    emit, move = pii._gradient(chain, words, states)
    for table, change, at in ((chain.emit, emit, (words[0, 1, 0], 2)), (chain.move, move, (1, 2)), (chain.move, move, (0, 0))):
        before = loss(chain)
        table[at] += 1e-5
        assert abs((loss(chain) - before) / 1e-5 - change[at]) < 1e-3
        table[at] -= 1e-5


def made_up(seed: int) -> list[str]:
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    return [f"u{digits(2)}@m{digits(1)}.example.com", ".".join(str(pick.randint(1, 255)) for _ in range(4)), card(pick),
            f"+1 ({digits(3)}) 555-{digits(4)}"]


def test_the_chain_adds_what_runs_together(spark, tmp_path):
    """A card number right after a phone number fails as one long number; the chain still tells the two apart."""
    texts = []
    for seed in range(400):
        own = made_up(seed)
        texts.append(f"wort {own[seed % 4]}, und {seed} von {seed * 7}% é" if seed % 3 else f"in {seed} days or v{seed % 9}.{seed % 7} of it")
    joined = [f"ü {' '.join(made_up(seed)[k] for k in (3, 2))} end" for seed in range(1000, 1040)]
    odd = [None, "", "no digits", "12 34 !!", "@"]
    rows = [(k, t, "x") for k, t in enumerate([*texts, *joined, *odd])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and all(got[k].spans == "" for k in range(len(rows) - len(odd), len(rows)))
    split = [got[k].spans.split(",") for k in range(len(texts), len(texts) + len(joined))]
    right = sum(spans == ["phone:2:19", "card:20:36"] for spans in split)
    assert right >= 0.9 * len(joined)
    assert all(got[k].spans.count(":") == (2 if k % 3 else 0) for k in range(len(texts)))


@pytest.mark.parametrize("texts", [[], ["no digits at all", None, ""]])
def test_tables_without_any_personal_data(spark, tmp_path, texts):
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.spans for r in pii.document_personal_data(spark, str(tmp_path)).collect()] == [""] * len(texts)
