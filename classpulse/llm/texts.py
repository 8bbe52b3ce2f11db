"""Whole texts of an Arrow batch as one byte array, so that words are found and hashed for many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 250_000

# Byte tables. Words are runs of anything but the six ASCII white-space bytes;
# a table maps every separator to a space. Bytes of non-ASCII characters stay.
BYTES = np.arange(256, dtype=np.uint8)
EXACT = np.where(np.isin(BYTES, list(b" \t\n\x0b\x0c\r")), 32, BYTES).astype(np.uint8)
LOWER = np.where((EXACT >= 65) & (EXACT <= 90), EXACT + 32, EXACT).astype(np.uint8)
# As LOWER, with ASCII punctuation, symbols and control bytes as separators too.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER.tolist()], np.uint8)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the splitmix64 finaliser)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0xD1342543DE82EF95
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def grams(keys: np.ndarray, row: np.ndarray, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``offsets`` after each position, with their rows; none reach into the next text."""
    n = len(keys) - offsets[-1]
    if n <= 0:
        return keys[:0], row[:0]
    total = np.zeros(n, np.uint64)
    for k, at in enumerate(offsets):
        total = (total + keys[at:at + n]) * np.uint64(_STEP + 2 * k)
    inside = row[:n] == row[offsets[-1]:]
    return mix(total)[inside], row[:n][inside]


class Texts:
    """Some texts in a row: their bytes and where each begins; null texts are empty."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @classmethod
    def of(cls, texts: list[str | None]) -> Texts:
        return next((t for _, t in cls.chunks(pa.array(texts, pa.string()), 2**40)), cls(BYTES[:0], np.zeros(1, np.int64)))

    @classmethod
    def chunks(cls, column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
        """The texts of a string column in chunks of ``most`` bytes, each with the number of its first row."""
        if not len(column):
            return
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
            own = bounds[first:last + 1]
            yield first, cls(data[own[0]:own[-1]], own - own[0])
            first = last

    def take(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows`` only."""
        parts = [self.data[self.bounds[r]:self.bounds[r + 1]] for r in rows.tolist()]
        return Texts(np.concatenate([BYTES[:0], *parts]), np.cumsum([0, *map(len, parts)]))

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each run of bytes that are not gaps; runs end with their text."""
        edge = np.zeros(len(gap) + 1, bool)
        edge[self.bounds] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= gap[:-1]
        closes[:-1] |= gap[1:]
        starts, ends = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1
        rows = np.repeat(np.arange(len(self)), np.diff(np.searchsorted(starts, self.bounds)))
        return starts, ends, rows

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of spans of bytes, from one running sum over all bytes."""
        up, down = _powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * up[:len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])

    def words(self, table: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of every word, in order."""
        data = table[self.data]
        starts, ends, rows = self.spans(data == 32)
        return self.hashes(data, starts, ends), rows

    def endings(self, table: np.ndarray, letters: int = 3) -> np.ndarray:
        """Hash of the last ``letters`` bytes of every word, in order."""
        data = table[self.data]
        starts, ends, _ = self.spans(data == 32)
        return self.hashes(data, np.maximum(starts, ends - letters), ends)


def repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more in its row, and whether it has occurred before."""
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    own = keys ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    before[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, before


def per_text(docs: DataFrame, key: str, text: str, work: Callable[[Texts], list], fields: str) -> DataFrame:
    """One row per row of ``docs``: its key and what ``work`` returns for its text, an array for each field."""
    added = StructType.fromDDL(fields)
    schema = StructType([docs.select(key).schema[0], *added])

    def run(batches):
        for batch in batches:
            for first, texts in Texts.chunks(batch.column(1)):
                columns = [pa.array(x) for x in work(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text: str, keep: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts ``keep`` accepts."""
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            kept = [keep(texts) for _, texts in Texts.chunks(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(run, docs.schema)
