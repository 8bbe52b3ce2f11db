"""Benchmark passages inside training texts, found with spaced seeds; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import stored
from classpulse.sources.tables import read_table

#: Word positions that each kind of seed looks at; those between them may hold any word. The last two find items of one or two words.
MASKS = ((0, 2, 3), (0, 1, 2), (0, 3, 4), (0, 2, 4), (0, 1, 6), (0,), (0, 1))
#: Share of an item's words that must stand in the text, in place, for a leak, and how many it takes at least.
OVERLAP, LEAST = 0.5, 4
#: Items of this many words need two seeds in the same alignment before they are compared with a text; shorter ones need one.
TWICE = 15
#: Bits of the filter that tells which seeds can be in the benchmark at all. Its size is fixed.
_FILTER_BITS = 1 << 22


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits of any script."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seed(words: Column, at: Column, kind: int) -> Column:
    """Hash of the words that a kind of seed looks at from position ``at`` on, counted from 0; null if they reach past the end."""
    mask = MASKS[kind]
    return F.when(at + mask[-1] < F.size(words), F.xxhash64(F.lit(kind), *[F.get(words, at + k) for k in mask]))


def _placed(words: Column) -> Column:
    """A row for every word position, counted from 0."""
    return F.explode_outer(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)))


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """Each seed of each benchmark ``item`` of ``wanted`` words, with its position and the item's length."""
    placed = items.select("item", "wanted", _placed(F.col("wanted")).alias("place"))
    length, words, at = F.size("wanted"), F.col("wanted"), F.col("place")
    seeds = [F.when(length == len(mask) if len(mask) < 3 else length > 2, _seed(words, at, kind)) for kind, mask in enumerate(MASKS)]
    return placed.select("item", length.alias("length"), "place", F.explode(F.array(*seeds)).alias("seed")).filter("seed is not null")


def _seed_filter(seeds: DataFrame) -> Column:
    """One bit for each hashed seed, as an array of 64-bit words of fixed length."""
    at = F.col("seed").bitwiseAND(_FILTER_BITS - 1)
    words = seeds.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, cast(seed & 63 as int))").alias("bit")) \
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
    every = seeds.sparkSession.range(_FILTER_BITS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                 lambda x: x["bits"]).alias("filter")).scalar()


def _may_hold(known: Column, value: Column) -> Column:
    """Whether a hash can be among those that a filter was made from."""
    word = F.get(known, F.shiftright(value.bitwiseAND(_FILTER_BITS - 1), 6).cast("int"))
    return F.getbit(word, value.bitwiseAND(63).cast("int")) == 1


def _leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks (form, item, overlap, whether the item makes up half of the text) of ``docs`` (form, text) and ``items`` (item, wanted)."""
    seeds = stored(benchmark_seeds(items), "benchmark-seeds")
    short = {row[0] for row in items.select(F.size("wanted")).filter(F.size("wanted").between(1, 2)).distinct().collect()}
    kinds = [kind for kind, mask in enumerate(MASKS) if len(mask) > 2 or len(mask) in short]
    placed = docs.select("form", words_of(F.col("text")).alias("words")).select("form", "words", _placed(F.col("words")).alias("at"))
    # Each seed is made once and then looked up; outer explodes keep the optimizer from repeating what they explode.
    hits = placed.select("form", "at", F.explode_outer(F.array(*[_seed(F.col("words"), F.col("at"), kind) for kind in kinds])).alias("seed")) \
        .filter(_may_hold(_seed_filter(seeds), F.col("seed")))
    lines = hits.join(seeds, "seed").groupBy("form", "item", "length", (F.col("at") - F.col("place")).alias("shift")).count()
    lines = stored(lines.filter((F.col("count") > 1) | (F.col("length") < TWICE)).drop("count", "length"), "aligned")
    # Only texts with an alignment are shuffled, and a few that share their place in the filter.
    hit = stored(lines.select("form").distinct(), "aligned-texts")
    may_hit = _may_hold(_seed_filter(hit.select(F.xxhash64("form").alias("seed"))), F.xxhash64("form"))
    texts = docs.filter(may_hit).join(hit, "form", "left_semi").dropDuplicates(["form"]).select("form", words_of(F.col("text")).alias("words"))
    same = F.aggregate(F.sequence(F.lit(0), F.size("wanted") - 1), F.lit(0), lambda n, i: n + F.when(
        (i + F.col("shift") >= 0) & (F.get("words", F.greatest(i + F.col("shift"), F.lit(0))) == F.get("wanted", i)), 1).otherwise(0))
    length = F.size("wanted")
    return lines.join(items, "item").join(texts, "form") \
        .select("form", "item", same.alias("same"), length.alias("length"), (2 * length >= F.size("words")).alias("most")) \
        .filter((F.col("same") >= OVERLAP * F.col("length")) & (F.col("same") >= F.least("length", F.lit(LEAST)))) \
        .groupBy("form", "item").agg(F.max(F.col("same") / F.col("length")).alias("overlap"), F.max("length").alias("length"), F.max("most").alias("most"))


def _form(text: str) -> Column:
    """Key of a text's exact content."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def _split(items: DataFrame, key: str, text: str) -> DataFrame:
    return items.select(F.col(key).alias("item"), words_of(F.col(text)).alias("wanted"))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold at least half of a benchmark item in place: key, item and share of its words.

    Seeds of every position of the items are joined with those of every
    position of the texts. A hit fixes how the two lie against each other;
    hits of one alignment are counted, and then all words of the item are
    compared, so replaced words cost only their share. At least LEAST words
    must be in place, or all of an item that has fewer. Null texts and those
    without words have no leaks. Repeated rows give repeated leaks once;
    rows without a key are reported under a null key.
    """
    leaks = _leaks(docs.select(_form(text).alias("form"), F.col(text).alias("text")), _split(items, item_key, item_text))
    found = docs.select(F.col(key), _form(text).alias("_form")).join(stored(leaks.withColumnRenamed("form", "_form"), "leaks"), "_form")
    return found.groupBy(F.col(key), F.col("item").alias(item_key)).agg(F.max("overlap").alias("overlap"))


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    An item of fewer than LEAST words, such as a name, can stand in any
    text. It counts only where it makes up at least half of the text.
    """
    leaks = _leaks(docs.select(_form(text).alias("form"), F.col(text).alias("text")), _split(items, item_key, item_text))
    leaked = stored(leaks.filter((F.col("length") >= LEAST) | F.col("most")).select("form").distinct(), "leaked")
    return docs.join(leaked, _form(text) == leaked["form"], "left_anti")


def document_leaks(spark, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
