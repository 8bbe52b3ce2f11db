"""Personal data in texts: patterns for the plain cases, and a linear-chain conditional random field for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import sampled, stored
from classpulse.llm.texts import EXACT, Texts
from classpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: States of the model: outside, and first or further word of each kind.
STATES = 1 + 2 * len(KINDS)
#: Documents that the labelled table is taken from, at most and about.
TRAINING_ROWS = 20_000
#: Hashed features, steps of the fit, its step width and its penalty on large weights.
FEATURES, STEPS, WIDTH, PENALTY = 1 << 13, 120, 0.5, 1e-4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Repeats that never give back what they took keep the time in proportion to the text.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WITHIN = re.compile(r"[A-Za-z0-9+(].*[A-Za-z0-9)]", re.S)
_SAME = re.compile(r"(.)\1+")
_SHAPE = {**{c: "9" for c in range(48, 58)}, **{c: "A" for c in range(65, 91)}, **{c: "a" for c in range(97, 123)}}


def plausible(kind: str, text: str) -> bool:
    """Whether a match can be what its kind says: parts up to 255, a valid check digit, a usual number of digits."""
    if kind == "email":
        return _DOMAIN.fullmatch(text.rpartition("@")[2]) is not None and "@" in text
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and p.isdigit() and int(p) <= 255 for p in parts)
    digits = _NO_DIGIT.sub("", text)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = (int(d) * 2 for d in digits[-2::-2]) if len(digits) <= 19 else ()
    return 12 <= len(digits) <= 19 and (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap. Each at sign is looked at once, so long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def matches(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, end and kind of all pattern matches by start, then kind, and whether they are plausible."""
    found = [(start, end, 0, True) for start, end in _emails(text)]
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [(m.start(), m.end(), kind, plausible(KINDS[kind], m[0])) for m in pattern.finditer(text)]
    return sorted(found, key=lambda m: (m[0], m[2]))


@lru_cache(50_000)
def shape(word: str) -> str:
    """The word without outer punctuation; digits become 9, letters A or a. Of a word over 80 characters, both ends count."""
    inner = _WITHIN.search(word)
    return (inner[0] if inner else word).translate(_SHAPE)


def features(before: str, word: str, after: str) -> list[int]:
    """Hashed features of a word between its neighbours."""
    before, word, after = (w if len(w) <= 80 else w[:60] + w[-20:] for w in (before, word, after))
    own = shape(word)
    short, digits = _SAME.sub(r"\1", own), own.count("9")
    said = ("", own[:40], short[:40], f"{short[:20]} {digits}", str(digits), own[:2], own[-2:], _SAME.sub(r"\1", shape(before))[:20],
            _SAME.sub(r"\1", shape(after))[:20])
    return [crc32(f"{k} {x}".encode("utf-8", "replace")) % FEATURES for k, x in enumerate(said)]


class Runs:
    """Words that can be personal data, in runs of neighbours.

    A word needs a digit or an at sign for that. All others are outside for
    certain, and the chain falls apart at them without any loss.
    """

    def __init__(self, texts: Texts):
        data = EXACT[texts.data]
        self.starts, self.ends, self.rows = texts.spans(data == 32)
        marks = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data <= 57)))])
        self.at = np.flatnonzero(marks[self.ends] > marks[self.starts])
        new = np.ones(len(self.at), bool)
        new[1:] = (np.diff(self.at) > 1) | (np.diff(self.rows[self.at]) > 0)
        self.bounds = np.append(np.flatnonzero(new), len(self.at))
        self.texts = texts

    def word(self, k: int, row: int) -> str:
        """A word of the given text; empty beyond its ends."""
        if not 0 <= k < len(self.rows) or self.rows[k] != row:
            return ""
        return self.texts.data[self.starts[k]:self.ends[k]].tobytes().decode("utf-8", "replace")

    def features(self) -> np.ndarray:
        found = [features(self.word(k - 1, row), self.word(k, row), self.word(k + 1, row))
                 for k, row in zip(self.at.tolist(), self.rows[self.at].tolist())]
        return np.array(found or np.zeros((0, len(features("", "", "")))), np.int64)


class Chain:
    """Scores of features and of neighbouring states; outside stands before and after every run."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move

    @staticmethod
    def allowed() -> np.ndarray:
        """A further word of a kind follows only words of that kind."""
        state = np.arange(STATES)
        further = (state > 0) & (state % 2 == 0)
        return ~further | (state[:, None] == state) | (state[:, None] == state - 1)

    def decode(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Best states of all words by Viterbi's algorithm, a step for all runs at once."""
        score = self.emit[words].sum(axis=1)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        best, back = self.move[0] + score[first], []
        for step in range(1, sizes.max(initial=0)):
            on = np.searchsorted(-sizes, -step, "left")
            ways = best[:on, :, None] + self.move
            back.append(ways.argmax(axis=1).astype(np.uint8))
            best[:on] = ways.max(axis=1) + score[first[:on] + step]
        states = np.zeros(len(words), np.int64)
        now = (best + self.move[:, 0]).argmax(axis=1) if len(first) else np.zeros(0, np.int64)
        for step in range(sizes.max(initial=0) - 1, -1, -1):
            on = np.searchsorted(-sizes, -step, "left")
            states[first[:on] + step] = now[:on]
            if step:
                now[:on] = back[step - 1][np.arange(on), now[:on]]
        return states


def _gradient(chain: Chain, words: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus labelled counts of features and moves, for runs of equal length (run, word, feature)."""
    n, size, _ = words.shape
    score, runs = chain.emit[words].sum(axis=2), np.arange(n)

    def add(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)

    ahead, behind = [chain.move[0] + score[:, 0]], [np.broadcast_to(chain.move[:, 0], (n, STATES))]
    for k in range(1, size):
        ahead.append(add(ahead[-1][:, :, None] + chain.move, 1) + score[:, k])
        behind.append(add(chain.move + (score[:, size - k] + behind[-1])[:, None, :], 2))
    total = add(ahead[-1] + chain.move[:, 0], 1)
    emit, move = np.zeros_like(chain.emit), np.zeros_like(chain.move)
    for k in range(size):
        share = np.exp(ahead[k] + behind[size - 1 - k] - total[:, None])
        if k == 0:
            move[0] += share.sum(axis=0)
        if k == size - 1:
            move[:, 0] += share.sum(axis=0)
        else:
            both = ahead[k][:, :, None] + chain.move + (score[:, k + 1] + behind[size - 2 - k])[:, None, :]
            move += np.exp(both - total[:, None, None]).sum(axis=0)
            np.subtract.at(move, (states[:, k], states[:, k + 1]), 1)
        share[runs, states[:, k]] -= 1
        for state in range(STATES):
            emit[:, state] += np.bincount(words[:, k].ravel(), np.repeat(share[:, state], words.shape[2]), FEATURES)
    np.subtract.at(move, (0, states[:, 0]), 1)
    np.subtract.at(move, (states[:, -1], 0), 1)
    return emit, move


def train(runs: list[tuple[np.ndarray, np.ndarray]]) -> Chain:
    """Fit the chain to runs of (features by word, states) by steps along the gradient, each weight at its own rate."""
    open_moves = Chain.allowed()
    chain = Chain(np.zeros((FEATURES, STATES)), np.where(open_moves, 0.0, -1e4))
    seen = [np.full_like(chain.emit, 1e-3), np.full_like(chain.move, 1e-3)]
    groups = {}
    for words, states in runs:
        groups.setdefault(len(states), []).append((words, states))
    stacks = [tuple(map(np.stack, zip(*group))) for group in groups.values()]
    for _ in range(STEPS if runs else 0):
        emit, move = PENALTY * len(runs) * chain.emit, np.zeros_like(chain.move)
        for words, states in stacks:
            for total, part in zip((emit, move), _gradient(chain, words, states)):
                total += part
        for weights, change, past in zip((chain.emit, chain.move), (emit, np.where(open_moves, move, 0)), seen):
            change /= len(runs)
            past += change ** 2
            weights -= WIDTH * change / np.sqrt(past)
    return chain


def labelled_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """The small labelled table: runs of words from about ``rows`` texts, with ``states`` from the pattern matches.

    Where a match was not plausible, the patterns say nothing certain, as
    with a phone number that runs into a card number. Such runs are left out.
    """

    def label(batches):
        for batch in batches:
            out = []
            for _, texts in Texts.chunks(batch.column(0)):
                runs = Runs(texts)
                found = runs.features()
                for first, last in zip(runs.bounds[:-1].tolist(), runs.bounds[1:].tolist()):
                    own, row = runs.at[first:last], runs.rows[runs.at[first]]
                    words = [runs.word(k, row) for k in own.tolist()]
                    begins = np.cumsum([0, *[len(w) + 1 for w in words]])
                    marks, states = matches(" ".join(words)), np.zeros(len(words), np.int64)
                    if last - first > 20 or not all(m[3] or m[1] - m[0] < 9 for m in marks):
                        continue
                    for start, end, kind, fits in reversed(marks):
                        if fits:
                            a, b = np.searchsorted(begins, [start, end - 1], "right") - 1
                            states[a:b + 1] = 2 * kind + 2
                            states[a] = 2 * kind + 1
                    out.append({"words": found[first:last].ravel().tolist(), "states": states.tolist()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("words", pa.list_(pa.int64())), ("states", pa.list_(pa.int64()))]))

    return sampled(docs.filter(F.col(text).isNotNull()), key, rows).select(text).mapInArrow(label, "words array<long>, states array<long>")


def fit_personal_data(labelled: DataFrame) -> Chain:
    """Fit a chain to a small labelled table, in one task.

    Labelled runs are also put one after another in pairs, because any kind
    of personal data may follow any other.
    """

    def fit(batches):
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=str)
        runs = [(np.array(r["words"]).reshape(len(r["states"]), -1), np.array(r["states"])) for r in rows]
        some = [run for run in runs if run[1].any() and len(run[1]) < 8]
        mixed = [some[k] for k in np.random.default_rng(0).permutation(len(some))]
        runs += [tuple(np.concatenate(x) for x in zip(a, b)) for a, b in zip(some, mixed)]
        chain = train(runs)
        yield pa.RecordBatch.from_pydict({"emit": [chain.emit.tobytes()], "move": [chain.move.tobytes()]})

    model = labelled.coalesce(1).mapInArrow(fit, "emit binary, move binary").first()
    return Chain(np.frombuffer(model["emit"]).reshape(-1, STATES), np.frombuffer(model["move"]).reshape(-1, STATES))


def _model_spans(runs: Runs, chain: Chain) -> dict[int, list[tuple[int, int, int]]]:
    """Start, end (in bytes of the chunk) and kind of what the chain finds, by row."""
    states = chain.decode(runs.features(), runs.bounds)
    found: dict[int, list[tuple[int, int, int]]] = {}
    opens = np.flatnonzero(states > 0)
    ends = set(runs.bounds.tolist())
    for k in opens.tolist():
        row, kind, further = int(runs.rows[runs.at[k]]), int(states[k] - 1) // 2, states[k] % 2 == 0
        own = found.setdefault(row, [])
        if further and own and k not in ends:
            own[-1] = (own[-1][0], int(runs.ends[runs.at[k]]), kind)
        else:
            own.append((int(runs.starts[runs.at[k]]), int(runs.ends[runs.at[k]]), kind))
    return found


def find_spans(texts: Texts, chain: Chain) -> list[list[dict]]:
    """Spans of every text by start, then kind, in code points; those of the patterns are ``plain``."""
    runs = Runs(texts)
    more, out = _model_spans(runs, chain), [[] for _ in range(len(texts))]
    for row in np.unique(runs.rows[runs.at]).tolist():
        data = texts.data[texts.bounds[row]:texts.bounds[row + 1]].tobytes()
        text = data.decode("utf-8", "replace")
        spans = [(start, end, kind, True) for start, end, kind, fits in matches(text) if fits]
        if row in more:
            # Code points before each byte, starts of the plain spans, and how far those up to each one reach.
            points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            starts, reach = [s[0] for s in spans], [0, *accumulate((s[1] for s in spans), max)]
            for start, end, kind in more[row]:
                first, last = (int(points[at - texts.bounds[row]]) for at in (start, end))
                inner = _WITHIN.search(text[first:last])
                if inner and plausible(KINDS[kind], inner[0]):
                    a, b = first + inner.start(), first + inner.end()
                    if reach[bisect_left(starts, b)] <= a:
                        spans.append((a, b, kind, False))
        out[row] = [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, b, k, p in sorted(spans, key=lambda s: (s[0], s[2]))]
    return out


def find_personal_data(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and the ``spans`` of personal data in its whole text.

    A span has its kind, start and end in code points (end exclusive) and
    whether the patterns found it (``plain``). The chain adds spans where no
    pattern match is, if they are plausible too. Null texts and texts without
    digits and at signs have none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])

    def run(batches):
        for batch in batches:
            for first, texts in Texts.chunks(batch.column(1)):
                spans = pa.array(find_spans(texts, chain), pa.list_(span))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), spans], [key, "spans"])

    kept = docs.select(key, text)
    return kept.mapInArrow(run, f"{key} {kept.schema[0].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,plain:boolean>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end with colons between them, then a comma."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark, root: str) -> DataFrame:
    """Personal data in every document: plain matches by kind and their digest, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, fit_personal_data(stored(labelled_runs(docs), "labelled-runs")))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    return found.select("doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
