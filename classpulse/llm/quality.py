"""Quality rules for texts, run as a short-circuit cascade whose order is learned from a sample."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import sampled
from classpulse.llm.texts import BYTES, EXACT, Texts, grams, per_text, repeated
from classpulse.sources.tables import read_table

_SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
# Bytes that begin a character other than white space.
_CHARACTERS = (EXACT != 32) & (BYTES & 0xC0 != 0x80)
# Letters: ASCII letters, and every character beyond ASCII.
_LETTERS = np.array([b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() for b in range(256)])

#: A text fails outright with fewer words, or with more than this percentage of its words in repeated 5-word windows.
LEAST_WORDS, MOST_REPEATED = 10, 20


def word_count(texts: Texts) -> np.ndarray:
    return np.bincount(texts.words()[1], minlength=len(texts))


def word_characters(texts: Texts) -> np.ndarray:
    return texts.sums(_CHARACTERS[texts.data])


def symbols(texts: Texts) -> np.ndarray:
    return texts.sums(_SYMBOLS[texts.data])


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line, for each text."""
    starts, ends, rows = texts.spans(texts.data == 10)
    ink = np.concatenate([[0], np.cumsum(EXACT[texts.data] != 32)])
    full = ink[ends] > ink[starts]
    starts, ends, rows = starts[full], ends[full], rows[full]
    again = repeated(texts.hashes(texts.data, starts, ends), rows)[1]
    return np.bincount(rows, minlength=len(texts)), np.bincount(rows[again], minlength=len(texts))


def repeated_words(texts: Texts, window: int = 5) -> np.ndarray:
    """Words inside windows of ``window`` words that the text holds twice or more."""
    keys, rows = texts.words()
    if len(keys) < window:
        return np.zeros(len(texts), np.int64)
    inside = np.flatnonzero(rows[:len(rows) - window + 1] == rows[window - 1:])
    again = inside[repeated(*grams(keys, rows, tuple(range(window))))[0]]
    covered = np.zeros(len(keys) + 1, np.int64)
    covered[again] += 1
    covered[again + window] -= 1
    return np.bincount(rows[np.cumsum(covered)[:-1] > 0], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gives one boolean for each text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("many symbols", lambda t: 10 * symbols(t) > word_characters(t)),
    Rule("few letters", lambda t: 2 * t.sums(_LETTERS[t.data]) < word_characters(t)),
    Rule("odd word length", lambda t: np.abs(2 * word_characters(t) - 17 * word_count(t)) > 13 * word_count(t)),
    Rule("repeated lines", lambda t: (lambda n, again: 2 * again > n)(*lines(t))),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text",
                rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second of work, highest first, measured on about ``rows`` texts.

    The order changes only the work done, never which texts are kept.
    """

    def measure(batches):
        for batch in batches:
            for _, texts in Texts.chunks(batch.column(0)):
                for k, rule in enumerate(rules):
                    start = time.process_time()
                    rejected = int(rule.rejects(texts).sum())
                    yield pa.RecordBatch.from_pylist([{"rule": k, "s": time.process_time() - start, "n": rejected}])

    cost = sampled(docs, key, rows).select(text).mapInArrow(measure, "rule long, s double, n long")
    rate = {r["rule"]: r["rate"] for r in cost.groupBy("rule").agg(
        ((F.sum("n") + 0.5) / (F.sum("s") + 1e-6)).alias("rate")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -rate.get(k, 0.0))]


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Measures and verdict of every text: one row per row of ``docs``, with its key.

    Every text is measured. One that fails the base test is not kept; the
    others go through ``rules`` in their learned order, and each rule sees
    only the texts that all rules before it accepted. A null or empty text
    has no words, so it fails the base test.
    """
    ordered = order_rules(docs, rules, key, text)

    def work(texts: Texts) -> list[np.ndarray]:
        n_words, n_repeat = word_count(texts), repeated_words(texts)
        failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
        alive = np.flatnonzero(~failed)
        for rule in ordered:
            if len(alive):
                alive = alive[~rule.rejects(texts.take(alive))]
        kept = np.zeros(len(texts), bool)
        kept[alive] = True
        return [n_words, word_characters(texts), symbols(texts), lines(texts)[1], n_repeat, failed, kept]

    return per_text(docs, key, text, work, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                           "n_repeat_words long, base_failed boolean, kept boolean")


def document_quality(spark, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, root, "documents"))
