"""Class-based bigram language model: exchange clustering, class transitions and word emissions.

The most frequent words are exchanged between classes until the class
bigrams' likelihood stops rising, together with groups of all other words by
ending. Then every other training word moves to the class that suits its own
neighbours best. Transitions are counted over the final classes of all words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import fold, stored
from classpulse.llm.texts import LOWER, Texts, mix
from classpulse.sources.tables import read_table

#: Words exchanged between classes one by one, and groups of other words by the hash of their ending. The groups give
#: the other words a first class; words that training never saw keep it.
OWN_WORDS, ENDINGS = 512, 256
CLASSES = 48
#: Most frequent words whose counts and classes every task holds; those of all others are joined.
HELD_WORDS = 1 << 17
#: Words, or contexts of words, that a task works on at once.
AT_ONCE = 1 << 17
_SLOT_BITS = 20


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Key and row of each word: its hash, with the lowest byte telling its ending."""
    keys, rows = texts.words(LOWER)
    return keys & ~np.uint64(ENDINGS - 1) | texts.endings(LOWER) >> np.uint64(56), rows


@dataclass
class Vocabulary:
    """Counts of the most frequent words, found by the leading bits of their keys; the most frequent word keeps a slot."""

    keys: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        at = (self.keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.slots[at[::-1]] = np.arange(len(self.keys), dtype=np.int32)[::-1]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each word by frequency, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.slots[(keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        return np.where(self.keys[at] == keys, at, -1)

    @staticmethod
    def items(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Number of what is clustered for each word: the word itself, or its ending."""
        own = (rank >= 0) & (rank < OWN_WORDS)
        return np.where(own, rank, OWN_WORDS + (keys & np.uint64(ENDINGS - 1)).astype(np.int64))


#: Item of the end of a text, which also stands before its first word.
END = OWN_WORDS + ENDINGS


def chain(items: np.ndarray, rows: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items with the end of each text put in, the item before each, and their rows."""
    n = np.bincount(rows, minlength=texts)
    line = np.full(len(items) + texts, END)
    line[np.arange(len(items)) + rows] = items
    return line, np.concatenate([[END], line[:-1]]), np.repeat(np.arange(texts), n + 1)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every word ``key`` in a table of one text column."""

    def count(batches):
        for batch in batches:
            found = [word_keys(t)[0] for _, t in Texts.chunks(batch.column(0))]
            keys, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each item follows each other one, over all texts; the matrix has a fixed size."""
    size = END + 1

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for _, t in Texts.chunks(batch.column(0)):
                keys, rows = word_keys(t)
                line, before, _ = chain(vocabulary.items(keys, vocabulary.find(keys)), rows, len(t))
                found.append(before * size + line)
            total += np.bincount(np.concatenate(found), minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size * size, np.int64)
    total[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(size, size)


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 6) -> np.ndarray:
    """Class of each item, each moved in turn to where the class bigrams' likelihood is highest.

    Ends when a round moves nothing. The last item, the end of a text, keeps
    the last class for itself.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    order = order[order != size - 1]
    own = np.full(size, classes - 1)
    own[order] = np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[own]
    grid = member.T @ pairs @ member
    for _ in range(rounds):
        moved = False
        for item in order.tolist():
            old, itself = own[item], float(pairs[item, item])
            after = np.bincount(own, pairs[item], classes)
            before = np.bincount(own, pairs[:, item], classes)
            after[old] -= itself
            before[old] -= itself
            grid[old] -= after
            grid[:, old] -= before
            grid[old, old] -= itself
            row, column, both = (_entropy(grid + after) - _entropy(grid), _entropy(grid + before[:, None]) - _entropy(grid),
                                 np.diag(grid))
            gain = (row.sum(axis=1) - np.diag(row) + column.sum(axis=0) - np.diag(column)
                    + _entropy(both + after + before + itself) - _entropy(both))
            for total, more in ((grid.sum(axis=1), after.sum() + itself), (grid.sum(axis=0), before.sum() + itself)):
                gain -= _entropy(total + more) - _entropy(total)
            new = int(gain[:-1].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            own[item], moved = new, moved or new != old
            grid[new] += after
            grid[:, new] += before
            grid[new, new] += itself
        if not moved:
            break
    return own


def class_words(texts: DataFrame, vocabulary: Vocabulary, own: np.ndarray, grid: np.ndarray) -> DataFrame:
    """Count ``n`` and best class of every word ``key`` outside the vocabulary, by the classes of its own neighbours.

    ``own`` is the class of each item and ``grid`` counts the class bigrams. A
    word's class gives its occurrences the highest probability, all else being
    equal. The vocabulary holds the words that occur most, so no single word
    has many rows here.
    """

    def contexts(batches):
        def counted(found):
            keys, context = (np.concatenate(x) for x in zip(*found))
            _, at, n = np.unique(mix(keys + mix(context.astype(np.uint64))), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(context[at], pa.int32()), pa.array(n)],
                                              ["key", "context", "n"])

        for batch in batches:
            found, size = [], 0
            for _, t in Texts.chunks(batch.column(0)):
                keys, rows = word_keys(t)
                rank = vocabulary.find(keys)
                line, before, _ = chain(vocabulary.items(keys, rank), rows, len(t))
                at = (np.arange(len(keys)) + rows)[rank < 0]
                found.append((keys[rank < 0], own[before[at]] * CLASSES + own[line[at + 1]]))
                size += len(at)
                if size > AT_ONCE:
                    yield counted(found)
                    found, size = [], 0
            if size:
                yield counted(found)

    smooth = grid + 1
    step = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    fit = (step[:, None, :-1] + step.T[None, :, :-1]).reshape(CLASSES * CLASSES, CLASSES - 1) - np.log(smooth.sum(axis=0)[:-1])

    def choose(batches):
        for batch in batches:
            seen = batch.column(1)
            bounds = seen.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            flat = seen.flatten()
            context, n = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            best, first = [], 0
            while first < len(seen):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + AT_ONCE, "right")) - 1)
                part = slice(bounds[first], bounds[last])
                best.append(np.add.reduceat(fit[context[part]] * n[part, None], bounds[first:last] - bounds[first]).argmax(axis=1))
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.add.reduceat(n, bounds[:-1]) if len(seen) else n),
                 pa.array(np.concatenate(best or [np.zeros(0)]), pa.int32())], ["key", "n", "class"])

    return texts.mapInArrow(contexts, "key long, context int, n long").repartition("key") \
        .groupBy("key", "context").agg(F.sum("n").alias("n")) \
        .groupBy("key").agg(F.collect_list(F.struct("context", "n")).alias("seen")) \
        .mapInArrow(choose, "key long, n long, class int")


def _lines(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Classes of the tokens of some texts as one binary value each, a byte for a token."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat.astype(np.uint8))])


def _classes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_lines``: all classes in a row and where each text begins."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def class_lines(rows: DataFrame, vocabulary: Vocabulary, classes: np.ndarray, endings: np.ndarray, others: DataFrame) -> DataFrame:
    """The class of every token of every text, stored, with the counts its words have in training.

    ``rows`` has columns id, learns, scores and text. ``classes`` are those of
    the vocabulary's words, ``others`` has the remaining training words, and
    ``endings`` the classes for words that training never saw. Adds ``line``,
    ``n_tokens``, ``n_known`` (words) and ``counted``, the sum of log10(count + 1).
    """
    known = np.log10(vocabulary.counts + 1.0)

    def look_up(batches):
        for batch in batches:
            for start, texts in Texts.chunks(batch.column(3)):
                n = len(texts)
                keys, at = word_keys(texts)
                rank = vocabulary.find(keys)
                held = rank >= 0
                bounds = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n) + 1)])
                line = np.full(bounds[-1], CLASSES - 1)
                place = np.arange(len(keys)) + at
                line[place] = endings[(keys & np.uint64(ENDINGS - 1)).astype(np.int64)]
                line[place[held]] = classes[rank[held]]
                rare = pa.StructArray.from_arrays([pa.array((place - bounds[at])[~held], pa.int32()),
                                                   pa.array(keys[~held].view(np.int64))], ["at", "key"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(at[~held], minlength=n))])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(start, n) for k in range(3)), _lines(line, bounds), pa.array(np.diff(bounds)),
                    pa.array(np.bincount(at[held], minlength=n)), pa.array(np.bincount(at[held], known[rank[held]], n).astype(float)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                    ["id", "learns", "scores", "line", "n_tokens", "n_held", "counted", "rare"])

    def put_in(batches):
        for batch in batches:
            flat, bounds = _classes(batch.column(3))
            flat, placed = flat.copy(), batch.column(7)
            found = placed.flatten()
            text = np.repeat(np.arange(len(placed)), placed.value_lengths().fill_null(0).to_numpy())
            flat[bounds[text] + found.field(0).to_numpy()] = found.field(1).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lines(flat, bounds), *batch.columns[4:7]],
                                             ["id", "learns", "scores", "line", "n_tokens", "n_known", "counted"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, learns boolean, scores boolean, line binary, n_tokens long"
    lines = rows.select("id", "learns", "scores", "text").mapInArrow(
        look_up, f"{fields}, n_held long, counted double, rare array<struct<at:int,key:bigint>>")
    lines = stored(lines.withColumn("row", F.monotonically_increasing_id()), "partly-classed")
    found = lines.select("row", F.inline("rare")).join(others, "key").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more"),
        F.collect_list(F.struct("at", "class")).alias("placed"))
    whole = lines.join(found, "row", "left").select(
        "id", "learns", "scores", "line", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("counted") + F.coalesce("more", F.lit(0.0))).alias("counted"), "placed")
    return stored(whole.mapInArrow(put_in, f"{fields}, n_known long, counted double"), "classed")


def count_steps(lines: DataFrame) -> np.ndarray:
    """How often each class follows each other one; the end of a text also stands before its first word."""

    def count(batches):
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            flat = _classes(batch.column(0))[0].astype(np.int64)
            total += np.bincount(np.concatenate([[CLASSES - 1], flat[:-1]])[:len(flat)] * CLASSES + flat, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["step", "n"])

    found = lines.select("line").mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES * CLASSES)
    total[found.column("step").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, training: DataFrame | Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under the class model and under single words, learned from ``training``.

    ``training`` is a table with a text column, or a condition that picks rows
    of ``docs``. A text is its lower-cased words and one end. A word's
    probability is that of its class after the class before, times its share
    of the class; both are smoothed by adding one, so unknown words have a
    probability too. Null and empty texts are just an end. One row per row of
    ``docs``.
    """
    own_rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.lit(True).alias("scores"),
                           (F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)).alias("learns"))
    rows = own_rows if isinstance(training, Column) else own_rows.unionByName(training.select(
        F.lit(None).cast(own_rows.schema["id"].dataType).alias("id"), F.col(text).alias("text"), F.lit(False).alias("scores"),
        F.lit(True).alias("learns")))
    learned = rows.filter("learns").select("text")
    words = stored(count_words(learned), "word-counts")
    ends = learned.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    def most_frequent(table: DataFrame, most: int) -> pa.Table:
        return table.orderBy(F.desc("n"), "key").limit(most).toArrow()

    def vocabulary_of(*tables: pa.Table) -> Vocabulary:
        keys, counts = (np.concatenate([t.column(c).to_numpy() for t in tables]) for c in ("key", "n"))
        return Vocabulary(keys.view(np.uint64), counts)

    frequent = most_frequent(words, OWN_WORDS)
    vocabulary = vocabulary_of(frequent)
    pairs = count_pairs(learned, vocabulary)
    own = exchange(pairs)
    member = np.eye(CLASSES)[own]
    others = stored(class_words(learned, vocabulary, own, member.T @ pairs @ member), "word-classes")

    # A frequent word whose slot is taken by a more frequent one is among the others.
    frequent = frequent.filter(pa.array(vocabulary.find(vocabulary.keys) >= 0))
    first = own[vocabulary.find(frequent.column("key").to_numpy().view(np.uint64))]
    held = most_frequent(others, HELD_WORDS)
    classes = np.concatenate([first, held.column("class").to_numpy()]).astype(np.int64)
    lines = class_lines(rows, vocabulary_of(frequent, held), classes, own[OWN_WORDS:END], others)

    steps = count_steps(lines.filter("learns"))
    different = np.bincount(first, minlength=CLASSES)
    for row in others.groupBy("class").count().collect():
        different[row["class"]] += row["count"]
    different[CLASSES - 1] = 1
    spread = np.log10(steps.sum(axis=0) + different + 1)
    step = np.log10((steps + 1) / (steps + 1).sum(axis=1, keepdims=True)) - spread

    def score(batches):
        for batch in batches:
            flat, bounds = _classes(batch.column(1))
            before = np.concatenate([[CLASSES - 1], flat[:-1]])[:len(flat)].astype(np.int64)
            model = np.bincount(np.repeat(np.arange(len(batch)), np.diff(bounds)), step[before, flat], len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(model.astype(float))],
                                             [key, "n_tokens", "n_known", "counted", "model"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    scored = lines.filter("scores").select("id", "line", "n_tokens", "n_known", "counted").mapInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, counted double, model double")
    counted = F.col("counted") + float(np.log10(ends + 1))
    return scored.select(
        key, "n_tokens", (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (counted + F.col("model")).alias("score"))


def document_probability(spark, root: str) -> DataFrame:
    """Log10 probability of every document, learned from those outside the held-out seventh."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
