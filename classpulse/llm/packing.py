"""Packing tokenised documents into sequences of fixed length: dominance reduction, then best fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.shared import stored
from classpulse.llm.tokens import encoder, tokenizer_file
from classpulse.sources.tables import read_table

CAPACITY = 2048


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every document, ending in ``end``, cut into pieces of at most ``capacity`` ids.

    Only longer documents are cut; their first piece is the shorter one. Null
    texts are just the end. ``block`` is the writing task and ``place`` counts
    its pieces of the same length, so that pieces can be numbered later.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    last = np.uint32(end).tobytes()

    def cut(batches):
        encode, block, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        names = ["piece", "start", "length", "ids", "block", "place"]
        for batch in batches:
            for first in range(0, len(batch), 500):
                own, rows = [], []
                for row, value in enumerate(batch.column(1).slice(first, 500).to_pylist(), first):
                    ids = encode(value) + last
                    n = len(ids) // 4
                    bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        own.append(row)
                        rows.append((piece, a, b - a, ids[4 * a:4 * b], block, int(seen[b - a])))
                        seen[b - a] += 1
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), *columns], [key, *names])

    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece long, start long, length long, ids binary, block long, place long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, for any number of pieces.

    Each entry (length, rank, sequence, each, offset) says that pieces of this
    length from this rank on fill sequences from this one on, so many each,
    from this offset. First, sets that dominate all others with the same
    piece are fixed for good: a piece alone if nothing fits beside it, and a
    pair if it fills the sequence or if no two pieces fit beside the larger.
    The rest goes, by falling length, where the least room is left.
    """
    left = {size: n for size, n in counts.items() if n}
    seen = dict.fromkeys(left, 0)
    plan, rooms, sequences = [], [], 0

    def put(size: int, first: int, n: int, each: int, offset: int) -> None:
        plan.append((size, seen[size], first, each, offset))
        seen[size] += n * each
        left[size] -= n * each

    order = sorted(left, reverse=True)
    for size in order:
        while left[size]:
            others = [k for k in order if left[k] - (k == size) > 0]
            mate = next((k for k in others if k <= capacity - size), None)
            if mate is None:
                n = left[size]
                put(size, sequences, n, 1, 0)
            else:
                least = others[-1]
                second = least if left[least] - (least == size) > 1 else others[-2] if len(others) > 1 else capacity
                if mate < capacity - size and size + least + second <= capacity:
                    break
                n = left[size] // 2 if mate == size else min(left[size], left[mate])
                put(size, sequences, n, 1, 0)
                put(mate, sequences, n, 1, size)
            sequences += n
    for size in order:
        while left[size]:
            fit = min((room for room in rooms if room[0] >= size), default=None)
            if fit is None:
                fit = (capacity, sequences, -(-left[size] // (capacity // size)))
                sequences += fit[2]
            else:
                rooms.remove(fit)
            room, first, n = fit
            each = min(room // size, left[size])
            used = min(n, left[size] // each)
            put(size, first, used, each, capacity - room)
            rooms += [r for r in ((room - each * size, first, used), (room, first + used, n - used)) if r[0] and r[2]]
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``length``, ``block`` and ``place``.

    Only the number of pieces of each length, ``capacity`` numbers at most,
    reaches the driver. Every piece then finds its place from its rank among
    those of its length.
    """
    counts = stored(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_sequences({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    size, rank, first, each, offset = np.array(sorted(plan), np.int64).reshape(-1, 5).T
    keys = size << 48 | rank

    def place(batches):
        for batch in batches:
            length, own = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | own, "right") - 1
            turn = own - rank[at]
            columns = [first[at] + turn // each[at], offset[at] + turn % each[at] * length]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "block"]).withColumn("rank", F.col("earlier") + F.col("place")) \
        .drop("earlier", "block", "place")
    schema = ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document, with the checksum of its ids."""
    pieces = stored(token_pieces(docs, tokenizer or tokenizer_file()), "token-pieces")
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(narrow).select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                                       "sequence_id", "offset")


def packed_documents(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
