"""Near-duplicate texts: ProbMinHash signatures of weighted shingles, banding, exact verification and classes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import stored
from classpulse.llm.texts import PLAIN, Texts, grams, mix
from classpulse.sources.tables import read_table

#: Words in a shingle and least similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: A pair of similarity 0.8 shares at least one of the bands with probability 0.99995.
BANDS, BAND_ROWS = 25, 5
#: Buckets up to this size are compared in full at once, larger ones by way of centres first.
SMALL_BUCKET = 16
#: Further places of the signature that split a large bucket into parts.
PART_ROWS = 6
#: Bins of a text's profile. More bins rule out more pairs without a look at their texts.
BINS = 512


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their rows and weights (occurrences); a shorter text is one shingle of its words in order."""
    words, at = texts.words(PLAIN)
    keys, rows = grams(words, at, tuple(range(SHINGLE)))
    n = np.bincount(at, minlength=len(texts))
    for size in range(1, SHINGLE):
        own = n[at] == size
        short, row = grams(words[own], at[own], tuple(range(size)))
        keys, rows = np.append(keys, short), np.append(rows, row)
    _, one, weight = np.unique(keys ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return keys[one], rows[one], weight


def signatures(texts: Texts, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signature of each text; two texts agree in a place with their probability Jaccard similarity.

    Each shingle arrives at random places at the times of a Poisson process
    whose rate is its weight, and every place keeps its first arrival. A
    shingle stops once its next arrival is later than the last place's.
    """
    keys, rows, weight = shingles(texts)
    first, kept = np.full(len(texts) * size, np.inf), np.zeros(len(texts) * size, np.uint64)
    key, row, rate, when = keys, rows, weight, np.zeros(len(keys))
    turn = 0
    while len(key):
        turn += 1
        draw = mix(key + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        when = when - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / rate
        place = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, when)
        won = first[place] == when
        kept[place[won]] = key[won]
        late = first.reshape(-1, size).max(axis=1)
        on = when < late[row]
        key, row, rate, when = key[on], row[on], rate[on], when[on]
    return kept.reshape(-1, size)


def similarity(left: Texts, right: Texts) -> np.ndarray:
    """Exact probability Jaccard similarity of the texts of two equally long sequences, row by row."""
    (a, i, x), (b, j, y) = shingles(left), shingles(right)
    own = np.concatenate([a ^ mix(i.astype(np.uint64) + np.uint64(1)), b ^ mix(j.astype(np.uint64) + np.uint64(1))])
    _, one, same = np.unique(own, return_index=True, return_inverse=True)
    row = np.concatenate([i, j])[one]
    x = np.bincount(same[:len(a)], x, len(one))
    y = np.bincount(same[len(a):], y, len(one))
    order = np.lexsort((x / np.maximum(y, 1e-9), row))
    row, x, y = row[order], x[order], y[order]
    # Sums over the shingles of the same pair with a smaller ratio of x to y.
    starts = np.searchsorted(row, np.arange(len(left) + 1))
    sx, sy = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(y)])
    at = np.flatnonzero((x > 0) & (y > 0))
    own = row[at]
    share = 1 / ((sx[starts[own + 1]] - sx[at]) / x[at] + (sy[at] - sy[starts[own]]) / y[at])
    return np.bincount(own, share, len(left))


def profiles(texts: Texts) -> np.ndarray:
    """Share of each text's shingles that falls into each of BINS bins by hash."""
    keys, rows, weight = shingles(texts)
    counts = np.bincount(rows * BINS + (keys % np.uint64(BINS)).astype(np.int64), weight, len(texts) * BINS).reshape(-1, BINS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def may_be_similar(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Rows of ``others`` whose texts can reach SIMILARITY with that of ``one``, judged by their profiles.

    Shingles that share a bin can only raise the similarity of two texts, so
    no similar text is left out. The common share of two profiles is an upper
    bound; so is the sum below, which is closer and takes longer.
    """
    least = SIMILARITY - 1e-4
    at = np.flatnonzero(np.minimum(one, others).sum(axis=1) >= least)
    own = others[at]
    larger = np.where(one >= own, one, 0).sum(axis=1, keepdims=True)
    smaller = np.where(one < own, own, 0).sum(axis=1, keepdims=True)
    bound = (one * own / np.maximum(larger * own + smaller * one, np.float32(1e-30))).sum(axis=1)
    return at[bound >= least]


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct text: its key ``form`` and its ``bands`` (null without words).

    A band has a hash of its places in the signature, ``bucket``, and one of
    the places after it too, ``part``, which splits large buckets.
    """

    def sign(batches):
        for batch in batches:
            for start, texts in Texts.chunks(batch.column(1)):
                found = signatures(texts)
                bucket = np.zeros((len(found), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bucket = mix(bucket + found[:, k::BAND_ROWS])
                part = bucket
                for k in range(BAND_ROWS, BAND_ROWS + PART_ROWS):
                    part = mix(part + np.roll(found, -k, axis=1)[:, ::BAND_ROWS])
                empty = np.bincount(texts.words(PLAIN)[1], minlength=len(texts)) == 0
                bands = pa.StructArray.from_arrays([pa.array(x.ravel().view(np.int64)) for x in (bucket, part)], ["bucket", "part"])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), bands, mask=pa.array(empty))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], ["form", "bands"])

    rows = docs.select(form_of(text).alias("form"), F.col(text).cast("string")).filter(F.col(text).isNotNull())
    return rows.mapInArrow(sign, "form binary, bands array<struct<bucket:bigint,part:bigint>>") \
        .groupBy("form").agg(F.first("bands").alias("bands"))


def form_of(text: str):
    """Key of a text's exact content."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def _placed(members: DataFrame) -> DataFrame:
    """Texts (form) of each bucket with its size ``n`` and ``centre``: the text with the most company in all its buckets.

    Large buckets are there a second time, split into parts that agree in
    more places and have a centre of their own.
    """
    sized = stored(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")), "bucket"), "sized-buckets")
    company = sized.groupBy("form").agg(F.sum("n").alias("company"))
    parts = sized.filter(F.col("n") > SMALL_BUCKET).select("form", F.col("part").alias("bucket"))
    every = sized.select("form", "bucket").unionByName(parts)
    centres = every.join(company, "form").groupBy("bucket") \
        .agg(F.count("*").alias("n"), F.max(F.struct("company", "form"))["form"].alias("centre")).filter("n > 1")
    return every.join(centres, "bucket")


def _pairs(placed: DataFrame) -> DataFrame:
    """Pairs to compare first: all pairs of a small bucket, and every member of a larger one with its centre.

    Their number grows with the members of a bucket, not with its square.
    """
    small = placed.filter(F.col("n") <= SMALL_BUCKET)
    full = small.select("bucket", F.col("form").alias("a")).join(small.select("bucket", F.col("form").alias("b")), "bucket")
    stars = placed.filter((F.col("n") > SMALL_BUCKET) & (F.col("form") != F.col("centre")))
    return full.select("a", "b").filter("a < b").unionByName(
        stars.select(F.least("form", "centre").alias("a"), F.greatest("form", "centre").alias("b"))).distinct()


def _compared(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """The pairs with the similarity ``near`` of their texts, which ``own`` has by ``form``."""

    def compare(batches):
        for batch in batches:
            for start, left in Texts.chunks(batch.column(2)):
                right = next(t for _, t in Texts.chunks(batch.column(3).slice(start, len(left)), 2**40))
                sides = [batch.column(k).slice(start, len(left)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*sides, pa.array(similarity(left, right))], ["a", "b", "near"])

    joined = pairs.join(own.select(F.col("form").alias("a"), F.col("text").alias("left")), "a") \
        .join(own.select(F.col("form").alias("b"), F.col("text").alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary, near double")


def _near(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """The pairs whose texts are near duplicates."""
    return stored(_compared(stored(pairs, "pairs"), own), "compared").filter(F.col("near") >= SIMILARITY - 1e-9).select("a", "b")


def _mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts of the large buckets that hold more than one class, with their class ``root`` and the bucket's size ``n``."""
    large = members.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > SMALL_BUCKET)
    known = stored(members.join(large, "bucket").join(classes, "form", "left")
                   .select("bucket", "n", "form", F.coalesce("root", "form").alias("root")), "large-buckets")
    several = known.groupBy("bucket").agg((F.min("root") != F.max("root")).alias("several")).filter("several")
    return known.join(several, "bucket", "left_semi")


def _left_pairs(mixed: DataFrame, own: DataFrame) -> DataFrame:
    """Every pair of texts of different classes in one bucket, but for those whose profiles rule them out.

    A bucket is dealt into blocks, and each task holds two blocks of it, so
    no task ever has a whole large bucket.
    """

    def profile(batches):
        for batch in batches:
            for start, texts in Texts.chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array([x.tobytes() for x in profiles(texts)], pa.binary())],
                                                 ["form", "profile"])

    def pairs(group: pa.Table) -> pa.Table:
        group = group.sort_by("root")
        root = group["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        block, first, second = (group[c].to_numpy() for c in ("block", "first", "second"))
        shares = np.frombuffer(b"".join(group["profile"].to_pylist()), np.float32).reshape(-1, BINS)
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        others, found = shares[right], [(left[:0], left[:0])]
        starts, ends = (np.searchsorted(root[right], root[left], side) for side in ("left", "right"))
        for k, start, end in zip(left.tolist(), starts.tolist(), ends.tolist()):
            # Within one block, a pair is met from the side of its smaller class only.
            for low, high in [(end, len(right))] if first[0] == second[0] else [(0, start), (end, len(right))]:
                at = right[low:high][may_be_similar(shares[k], others[low:high])]
                found.append((np.full(len(at), k), at))
        a, b = map(np.concatenate, zip(*found))
        return pa.table({"a": group["form"].take(pa.array(a)), "b": group["form"].take(pa.array(b))})

    texts = own.join(mixed.select("form").distinct(), "form", "left_semi").select("form", "text")
    blocks = F.ceil(F.greatest(F.sqrt("n") / 16, F.col("n") / 4096))
    dealt = mixed.join(texts.mapInArrow(profile, "form binary, profile binary"), "form") \
        .withColumn("block", F.pmod(F.xxhash64("form"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .select("bucket", "form", "root", "profile", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    found = dealt.groupBy("bucket", "first", "second").applyInArrow(pairs, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest member ``root`` of the connected component of every node ``form`` of links ``a``-``b``, roots left out.

    Alternates the large-star and small-star steps until nothing changes; each
    step's links are stored, so the plan stays short.
    """
    links, before = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "stars"), None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("u").alias("form"), F.col("v").alias("root"))
        before = seen
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = stored(small.unionByName(least.select("u", F.col("low").alias("v"))).distinct(), "stars")


def text_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Class ``root`` of every distinct text ``form`` that has a near duplicate other than itself.

    Texts that share a bucket are compared in full where it is small. In a
    larger one each text first meets a centre of the whole bucket and one of
    its part of it, which joins most of them. Then all pairs that are still in
    different classes are compared, unless their profiles show that they
    can't be similar.
    """
    forms = stored(distinct_texts(docs, text), "distinct-texts")
    banded = forms.filter("bands is not null").select("form", F.explode("bands").alias("band")).select("form", "band.*")
    members = stored(banded.join(banded.groupBy("bucket").count().filter("count > 1").select("bucket"), "bucket", "left_semi"), "buckets")
    own = stored(docs.select(form_of(text).alias("form"), F.col(text).alias("text"))
                 .join(members.select("form").distinct().hint("merge"), "form", "left_semi").dropDuplicates(["form"]), "compared-texts")
    classes = stored(components(_near(_pairs(stored(_placed(members), "placed")), own)), "classes")
    mixed = stored(_mixed(members, classes), "mixed-buckets")
    if mixed.isEmpty():
        return classes
    root_of = lambda side: classes.select(F.col("form").alias(side), F.col("root").alias(f"{side}_root"))
    links = _near(_left_pairs(mixed, own), own).join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
    merged = stored(components(links.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))), "merged-classes")
    moved = classes.join(merged.select(F.col("form").alias("root"), F.col("root").alias("new_root")), "root", "left")
    return moved.select("form", F.coalesce("new_root", "root").alias("root")).unionByName(merged)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of every row of ``docs``: the smallest key among its copies and near duplicates, and their number.

    Equal texts are one class, texts without words included. A null text is
    alone in a class of its own key.
    """
    keyed = docs.select(F.col(key), form_of(text).alias("form")).join(text_classes(docs, text), "form", "left") \
        .select(key, F.coalesce("root", "form").alias("root"))
    sizes = keyed.filter("root is not null").groupBy("root").agg(F.min(key).alias("class_id"), F.count("*").alias("class_size"))
    return keyed.join(sizes, "root", "left").select(
        key, F.when(F.col("root").isNull(), F.col(key)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class, that with the smallest key; all columns and null texts stay."""
    form = "_form"
    keyed = docs.withColumn(form, form_of(text))
    roots = text_classes(docs, text).withColumnRenamed("form", form)
    keepers = stored(
        keyed.filter(F.col(form).isNotNull()).groupBy(form).agg(F.min(F.struct(F.col(key).alias("key"), F.col(form))).alias("own"))
        .join(roots, form, "left").groupBy(F.coalesce("root", form).alias("root")).agg(F.min("own").alias("own"))
        .select("own.key", F.col(f"own.{form}").alias(form)), "keepers")
    near = keyed.join(keepers, (keyed[form] == keepers[form]) & keyed[key].eqNullSafe(keepers["key"]), "left_semi")
    counts = keyed.groupBy(form, key).count().filter("count > 1").select(F.col(form).alias("_again"), F.col(key).alias("_key"))
    same = (near[form] == counts["_again"]) & near[key].eqNullSafe(counts["_key"])
    once = near.join(counts, same, "left_anti")
    again = near.join(counts, same, "left_semi").dropDuplicates([form, key])
    return once.unionByName(again).unionByName(keyed.filter(F.col(form).isNull())).drop(form)


def document_classes(spark, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
