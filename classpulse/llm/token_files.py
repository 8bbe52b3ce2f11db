"""Files of token ids, compressed with a static range asymmetric numeral system (rANS)."""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.archive import TaskFile, open_folder
from classpulse.llm.shared import fresh_folder, stored
from classpulse.llm.tokens import encoder, tokenizer_file
from classpulse.sources.tables import read_table

#: log2 of the sum of all frequencies of a table.
SCALE = 16
#: Interleaved coder states of a block, ids in a block, and ids after which a frame is closed.
LANES, BLOCK_IDS, FRAME_IDS = 2048, 1 << 18, 1 << 21
_HEAD = struct.Struct("<4sIIII")
_BLOCK = struct.Struct("<IIII")
_MAGIC = b"RANS"


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids with a slot of their own, and the frequency of each; the first frequency is that of all other ids."""
    known, counts = np.unique(ids, return_counts=True)
    often = counts * (1 << SCALE) >= len(ids)
    known, own = known[often], np.concatenate([[max(1, counts[~often].sum())], counts[often]])
    share = 1 + own * ((1 << SCALE) - len(own)) // own.sum()
    share[share.argmax()] += (1 << SCALE) - share.sum()
    return known.astype(np.uint32), share.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of ids with one shared table."""

    def __init__(self, known: np.ndarray, share: np.ndarray):
        self.known, self.share = known, share.astype(np.uint64)
        self.below = np.cumsum(self.share) - self.share
        self.slots = np.repeat(np.arange(len(share)), share)

    def encode(self, ids: np.ndarray) -> bytes:
        """A block: sizes, checksum, final states, 16-bit words and the ids without a slot."""
        at = np.searchsorted(self.known, ids)
        held = self.known[np.minimum(at, len(self.known) - 1)] == ids if len(self.known) else np.zeros(len(ids), bool)
        symbols = np.zeros(-(-len(ids) // LANES) * LANES, np.int64)
        symbols[:len(ids)] = np.where(held, at + 1, 0)
        state, words = np.full(LANES, 1 << 16, np.uint64), []
        for row in symbols.reshape(-1, LANES)[::-1]:
            share = self.share[row]
            full = state >= share << np.uint64(32 - SCALE)
            words.append(state[full].astype(np.uint16))
            state = np.where(full, state >> np.uint64(16), state)
            whole = state // share
            state = (whole << np.uint64(SCALE)) + state - whole * share + self.below[row]
        data, others = np.concatenate(words[::-1]), ids[~held].astype(np.uint32)
        return b"".join([_BLOCK.pack(len(ids), crc32(ids.tobytes()), len(data), len(others)), state.astype(np.uint32).tobytes(),
                         data.tobytes(), others.tobytes()])

    def decode(self, block: bytes) -> np.ndarray:
        n, check, n_words, n_others = _BLOCK.unpack_from(block)
        at = _BLOCK.size
        state = np.frombuffer(block, np.uint32, LANES, at).astype(np.uint64)
        words = np.frombuffer(block, np.uint16, n_words, at + 4 * LANES).astype(np.uint64)
        others = np.frombuffer(block, np.uint32, n_others, at + 4 * LANES + 2 * n_words)
        symbols, read = np.empty((-(-n // LANES), LANES), np.int64), 0
        for row in range(len(symbols)):
            slot = state & np.uint64((1 << SCALE) - 1)
            own = symbols[row] = self.slots[slot.astype(np.int64)]
            state = self.share[own] * (state >> np.uint64(SCALE)) + slot - self.below[own]
            low = np.flatnonzero(state < 1 << 16)
            state[low] = state[low] << np.uint64(16) | words[read:read + len(low)]
            read += len(low)
        symbols = symbols.reshape(-1)[:n]
        ids = np.concatenate([[0], self.known])[symbols].astype(np.uint32)
        ids[symbols == 0] = others
        if crc32(ids.tobytes()) != check:
            raise ValueError("a block of token ids does not match its checksum")
        return ids


def encode_frame(keys: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """Some whole documents: one table, their keys and lengths, a checkpoint per block, and the blocks."""
    known, share = frequencies(ids)
    coder = Coder(known, share)
    blocks = [coder.encode(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    checkpoints = np.cumsum([0, *map(len, blocks)], dtype=np.uint64)
    return b"".join([_HEAD.pack(_MAGIC, len(keys), len(known), len(blocks), 0), known.tobytes(), share.astype(np.uint32).tobytes(),
                     np.array([k or 0 for k in keys], np.int64).tobytes(), np.array([k is None for k in keys], bool).tobytes(),
                     np.array(lengths, np.uint64).tobytes(), checkpoints.tobytes(), *blocks])


def decode_frame(frame: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Keys, lengths and all ids of a frame; each block is decoded from its checkpoint."""
    magic, docs, known, blocks, _ = _HEAD.unpack_from(frame)
    if magic != _MAGIC:
        raise ValueError("not a frame of token ids")
    parts, at = [], _HEAD.size
    for kind, n in ((np.uint32, known), (np.uint32, known + 1), (np.int64, docs), (bool, docs), (np.uint64, docs),
                    (np.uint64, blocks + 1)):
        parts.append(np.frombuffer(frame, kind, n, at))
        at += parts[-1].nbytes
    coder = Coder(parts[0], parts[1])
    places = [at + int(c) for c in parts[5]]
    ids = np.concatenate([coder.decode(frame[a:b]) for a, b in zip(places, places[1:])])
    return [None if gone else int(k) for k, gone in zip(parts[2], parts[3])], parts[4].astype(np.int64), ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 2, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the ids of all documents in ascending order of their integer keys; returns the index of all frames.

    Each file holds a range of keys, keyless documents first. Every document
    ends in ``end``; a null text is just that. ``start`` counts the ids before
    a frame, over all files.
    """
    last = np.uint32(end).tobytes()

    def write(batches):
        task, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        name, offset, frames = f"part-{task:06d}.rans", 0, []
        with TaskFile(folder, name) as out:
            keys, parts, total = [], [], 0

            def close():
                nonlocal keys, parts, total, offset
                if keys:
                    frame = encode_frame(keys, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), np.uint32))
                    out.write(frame)
                    frames.append({"task": task, "path": name, "offset": offset, "size": len(frame), "n": total})
                    offset += len(frame)
                keys, parts, total = [], [], 0

            for batch in batches:
                for at in range(0, len(batch), 500):
                    for own, value in zip(*(batch.column(c).slice(at, 500).to_pylist() for c in (0, 1))):
                        keys.append(own)
                        parts.append(encode(value) + last)
                        total += len(parts[-1]) // 4
                        if total >= FRAME_IDS:
                            close()
            close()
        if frames:
            yield pa.RecordBatch.from_pylist(frames)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = stored(docs.select(key, text).repartitionByRange(tasks, key).sortWithinPartitions(key)
                    .mapInArrow(write, "task long, path string, offset long, size long, n long"), "token-frames")
    files = frames.groupBy("task").agg(F.sum("n").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    own = F.coalesce(F.sum("n").over(Window.partitionBy("task").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return frames.withColumn("own", own).join(files, "task").select("path", "offset", "size", (F.col("base") + F.col("own")).alias("start"))


def read_token_files(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document of the indexed frames: its key, the number of ids before it, and its ids (32-bit, little-endian)."""

    def read(batches):
        system, base = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['path']}") as source:
                    keys, lengths, ids = decode_frame(source.read_at(row["size"], row["offset"]))
                ends = np.cumsum(lengths)
                data = ids.tobytes()
                for at in range(0, len(keys), 500):
                    own = slice(at, at + 500)
                    starts = (ends - lengths)[own]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[own], pa.int64()), pa.array(starts + row["start"]),
                        pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends[own])], pa.binary())], [key, "start", "ids"])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(tasks, "start").mapInArrow(read, f"`{key}` long, start long, ids binary")


def document_tokens(spark, root: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and report each document as read back."""
    folder = fresh_folder(spark, "token-files")
    index = write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file())
    return read_token_files(index, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
