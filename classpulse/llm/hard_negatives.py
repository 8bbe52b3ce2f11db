"""Hard negatives for embedding training: rows of another label that score almost as high as a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.shared import stored
from classpulse.sources.tables import read_table

#: Directions to which every row's angle is stored; a fixed number of rows picked by hashed id.
REFERENCES = 16
#: Rows whose angles are bounded together, rows in a block and anchors in a group.
WINDOW, BLOCK, GROUP = 512, 1 << 14, 1 << 14
#: Positives of an anchor and negatives of a positive.
FIRST = 5
#: Negatives score at least this percentage of the positive's score, and at most as much as it.
LEAST = 80
_NONE = np.iinfo(np.int64).min


def _matrix(column, width: int) -> np.ndarray:
    """Rows of a list column, as whole numbers; shorter ones end with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference direction; a zero vector is at right angles to all."""
    size = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(size > 0, size, 1), -1, 1))


def score_bounds(own: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of some vectors with any that have angles ``low`` to ``high`` and norms ``least`` to ``most``.

    By the triangle inequality for angles, two vectors are at least as far
    apart as their angles to any reference differ, and at most as far as
    they add up to. Both bounds are widened by more than rounding can change.
    """
    nearest = np.maximum(own - high, low - own).max(axis=1).clip(0) - 1e-6
    furthest = np.minimum(own + high, 2 * np.pi - own - low).min(axis=1).clip(0, np.pi) + 1e-6
    up, down = np.cos(nearest.clip(0)), np.cos(furthest.clip(0, np.pi))
    slack = 1 + 1e-9 * norm * most
    return norm * np.minimum(down * least, down * most) - slack, norm * np.maximum(up * least, up * most) + slack


class Rows:
    """Ids, labels, vectors and angles of some rows of the prepared table."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.vectors, self.angles = _matrix(table.column("vector"), width), _matrix(table.column("angles"), REFERENCES)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)

    def windows(self):
        """The rows in runs of similar direction, each in the order of its ids."""
        nearest = self.angles.argmin(axis=1)
        order = np.lexsort((self.ids, self.angles.min(axis=1), nearest))
        for start in range(0, len(order), WINDOW):
            own = order[start:start + WINDOW]
            yield own[np.argsort(self.ids[own], kind="stable")]

    def scores(self, at: np.ndarray, other: Rows, rows: np.ndarray) -> np.ndarray:
        """Exact inner products as whole numbers."""
        a, b = self.vectors[at], other.vectors[rows]
        if self.norms[at].max(initial=0) * other.norms[rows].max(initial=0) < 2**52:
            return (a.astype(float) @ b.astype(float).T).astype(np.int64)
        return a @ b.T


def _first(scores: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the FIRST highest fitting scores of each row; of equal scores the leftmost come first."""
    keys = np.where(fits, scores * WINDOW - np.arange(scores.shape[1]), _NONE)
    if keys.shape[1] > FIRST:
        best = np.argpartition(keys, -FIRST, axis=1)[:, -FIRST:]
    else:
        best = np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    kept = np.take_along_axis(keys, best, 1) > _NONE
    return np.nonzero(kept)[0], best[kept]


def _merged(found: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Of the columns (group, score, id, ...) found in several windows, the FIRST rows of each group."""
    columns = [np.concatenate(c) for c in zip(*found)]
    order = np.lexsort((columns[2], -columns[1], columns[0]))
    group = columns[0][order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    return [c[order[place < FIRST]] for c in columns]


def nearest_positives(anchors: Rows, rows: Rows) -> list[np.ndarray]:
    """Anchor, score and id of the highest-scoring other rows of each anchor's label."""
    known = np.full(len(anchors.ids), -np.inf)
    found = [(np.zeros(0, np.int64),) * 3]
    for own in rows.windows():
        near = rows.angles[own]
        _, most = score_bounds(anchors.angles, anchors.norms, near.min(axis=0), near.max(axis=0), rows.norms[own].min(), rows.norms[own].max())
        at = np.flatnonzero((most >= known) & np.isin(anchors.labels, rows.labels[own]))
        if not len(at):
            continue
        scores = anchors.scores(at, rows, own)
        fits = (anchors.labels[at, None] == rows.labels[own]) & (anchors.ids[at, None] != rows.ids[own])
        who, which = _first(scores, fits)
        found.append((at[who], scores[who, which], rows.ids[own[which]]))
        # With enough rows from one window, the lowest of them bounds what later windows must reach.
        full = np.bincount(who, minlength=len(at)) == FIRST
        lowest = np.full(len(at), np.inf)
        np.minimum.at(lowest, who, scores[who, which])
        known[at[full]] = np.maximum(known[at[full]], lowest[full])
    return _merged(found)


def near_misses(anchors: Rows, positives: np.ndarray, rows: Rows) -> list[np.ndarray]:
    """Anchor and positive, score and id of the first rows of other labels that score close below each positive.

    ``positives`` has the scores of an anchor's positives in its row, and
    _NONE where it has fewer. The first column returned is anchor * FIRST + positive.
    """
    there = positives != _NONE
    top = np.where(there, positives, -1).max(axis=1)
    low = np.where(there & (positives >= 0), positives, np.iinfo(np.int64).max).min(axis=1) * (LEAST / 100)
    found = [(np.zeros(0, np.int64),) * 3]
    for own in rows.windows():
        near = rows.angles[own]
        least, most = score_bounds(anchors.angles, anchors.norms, near.min(axis=0), near.max(axis=0), rows.norms[own].min(), rows.norms[own].max())
        at = np.flatnonzero((most >= low) & (least <= top))
        if not len(at):
            continue
        scores = anchors.scores(at, rows, own)
        other = anchors.labels[at, None] != rows.labels[own]
        for k in range(FIRST):
            score = positives[at, k, None]
            who, which = _first(scores, other & there[at, k, None] & (LEAST * score <= 100 * scores) & (scores <= score))
            found.append((at[who] * FIRST + k, scores[who, which], rows.ids[own[which]]))
    return _merged(found)


def _first_of(found: DataFrame, keys: list[str], score: str, other: str) -> DataFrame:
    """The FIRST rows for ``keys`` over all blocks, with their ``rank``; each block has found at most as many."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= FIRST)


def mine_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """Hard negatives of each anchor and positive: ids, scores and ``rank`` from 1.

    ``vector`` holds whole numbers, whose inner products must fit in a long. An
    anchor's positives are the FIRST other rows of its label by descending
    score, then ascending id. The negatives of a positive are the FIRST rows of
    other labels that score no more than it and at least LEAST percent of it.
    Rows with a null id, label or vector take no part; of several anchors with
    one id, the one with the largest label and vector counts; a repeated row
    counts as often as it is there.

    Anchors are held against all rows in blocks. In a block, rows of similar
    direction form windows, and an anchor is scored only against the windows
    whose angles to the reference directions allow a score that it needs.
    """
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                       F.col(vector).cast("array<long>").alias("vector"), is_anchor.alias("anchor")) \
        .filter("id is not null and label is not null and vector is not null")
    size = rows.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    picked = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(REFERENCES).select("vector").toArrow()
    references = np.zeros((REFERENCES, width))
    references[:len(picked)] = _matrix(picked.column(0), width)
    blocks, groups = -(-max(1, size["n"]) // BLOCK), -(-max(1, size["anchors"]) // GROUP)

    def measure(batches):
        for batch in batches:
            own = angles(_matrix(batch.column("vector"), width).astype(float), references)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * REFERENCES, pa.int32()), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "angles"])

    fields = "id long, label long, vector array<long>, anchor boolean, angles array<double>"
    table = stored(rows.mapInArrow(measure, fields), "angles")
    anchors = table.filter("anchor").groupBy("id").agg(F.max(F.struct("label", "vector", "angles")).alias("own")).select("id", "own.*")

    def against_all(anchors: DataFrame, work, schema: str) -> DataFrame:
        every = table.drop("anchor").withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks))) \
            .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
        asked = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))) \
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return asked.groupBy("block", "group").cogroup(every.groupBy("block", "group")).applyInArrow(work, schema)

    def positives(asked: pa.Table, every: pa.Table) -> pa.Table:
        own = Rows(asked, width)
        who, score, other = nearest_positives(own, Rows(every, width))
        return pa.table({"anchor_id": own.ids[who], "positive_id": other, "positive_score": score})

    def negatives(asked: pa.Table, every: pa.Table) -> pa.Table:
        own = Rows(asked, width)
        scores, ids = np.full((len(own.ids), FIRST), _NONE), np.zeros((len(own.ids), FIRST), np.int64)
        for k, found in enumerate(asked.column("positives").to_pylist()):
            for rank, one in enumerate(found):
                scores[k, rank], ids[k, rank] = one["positive_score"], one["positive_id"]
        pair, score, other = near_misses(own, scores, Rows(every, width))
        return pa.table({"anchor_id": own.ids[pair // FIRST], "positive_id": ids.ravel()[pair], "place": pair % FIRST, "negative_id": other,
                         "positive_score": scores.ravel()[pair], "negative_score": score})

    best = _first_of(against_all(anchors, positives, "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id")
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = stored(anchors.join(lists, "id"), "anchors")
    found = against_all(asked, negatives, "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long")
    return _first_of(found, ["anchor_id", "place"], "negative_score", "negative_id") \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark, root: str) -> DataFrame:
    """Hard negatives among the embeddings, with every hundredth id as an anchor.

    Components are rounded down to 1/256, so that scores are exact. Every
    seventh id gets the next label, which stands for wrongly labelled rows.
    Rows with a null or non-finite component take no part.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = read_table(spark, root, "embeddings").filter(finite).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return mine_negatives(rows, F.col("vec_id") % 100 == 0)
