"""Text operators against plain versions of the same rules, on rows that the tests make up."""

from __future__ import annotations

import random
import re
from zlib import crc32

import numpy as np
import pytest

from classpulse.llm import (archive, class_model, decontamination, language, near_duplicates, packing, quality, token_files,
                            toxicity, url_filter)
from classpulse.llm.texts import Texts
from classpulse.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
# Made-up texts: null, empty, without letters, short, and with odd white space.
ODD = [None, "", " \n\t", "12 34 !!", "a", "one two three", "é ü ñ", "x\u00a0y z\r\nw"]


def prose(seed: int, n: int, words: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(words, k=pick.randint(2, 7))) for _ in range(n))


def table(spark, texts, lang="en"):
    """Documents with these texts, and a column that has the name of a result column."""
    return spark.createDataFrame([(k, t, lang, "s", len(t or ""), 0.5) for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("most", [1, 40, 10**6])
def test_words_are_found_and_hashed_alike_in_any_chunk(most):
    import pyarrow as pa
    texts = [*ODD, prose(1, 50), "ab ab ab\nab"]
    found = [(first + r, k) for first, t in Texts.chunks(pa.array(texts, pa.string()), most) for k, r in zip(*map(np.ndarray.tolist, t.words()))]
    plain = [(n, w) for n, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    names = {}
    assert [r for r, _ in found] == [r for r, _ in plain]
    assert all(names.setdefault(w, k) == k for (_, k), (_, w) in zip(found, plain)) and len(set(names.values())) == len(names)


def test_quality_measures_and_order(spark):
    texts = [*ODD, prose(2, 80), (prose(3, 12) + "\n") * 4, "a#b $ <c> " * 30, prose(4, 9)]
    got = {r.doc_id: r for r in quality.judge_quality(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeats = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeats))
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == want
        assert got[k].base_failed == (len(words) < 10 or 100 * len(repeats) > 20 * len(words))
    assert got[len(ODD)].kept and not got[len(ODD) + 2].kept
    slow = quality.Rule("slow", lambda t: [quality.repeated_words(t) for _ in range(30)][0] < -1)
    docs = table(spark, [prose(k, 60) for k in range(40)])
    assert quality.order_rules(docs, (slow, quality.Rule("all", lambda t: np.ones(len(t), bool))))[0].name == "all"


def test_urls_take_the_longest_rule_that_fits(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/fr/", "x://b.c.net", "http://org/fr/x?y", "http://notorg/fr/",
            None, "no url", "http://example.com/de/#a", "http://sub.example.com/fr/", "http://a.b.org/fr", ""] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = dict(url_filter.RULES)
    got = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        found = re.match(r".*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, rule, rules.get(rule, "allow"))


@pytest.mark.parametrize("seed", range(6))
def test_packing_plans_hold_every_piece_once(seed):
    pick = random.Random(seed)
    counts = {pick.randint(1, 60): pick.randint(1, 40) for _ in range(pick.randint(1, 25))}
    plan, used = sorted(packing.plan_sequences(counts, 60)), {}
    for n, (size, rank, first, each, offset) in enumerate(plan):
        last = plan[n + 1][1] if n + 1 < len(plan) and plan[n + 1][0] == size else counts[size]
        for k in range(last - rank):
            used.setdefault(first + k // each, []).append((offset + k % each * size, size))
    assert sum(map(len, used.values())) == sum(counts.values())
    for parts in used.values():
        ends = [0, *(a + b for a, b in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 60
    assert len(used) <= 1.25 * sum(k * n for k, n in counts.items()) / 60 + 1 or min(counts) > 12


def test_packed_and_stored_tokens_come_back_whole(spark, tmp_path):
    from tokenizers import Tokenizer
    content = tokenizer_file()
    plain = Tokenizer.from_str(content)
    texts = [*ODD, prose(5, 3000), "  two  spaces \n\n", prose(6, 40)]
    docs = table(spark, texts)
    ids = [np.array(plain.encode(t or "", add_special_tokens=False).ids, np.uint32) for t in texts]
    rows = packing.pack_documents(docs, content).orderBy("doc_id", "piece").collect()
    for k, own in enumerate(ids):
        own, pieces = np.append(own, np.uint32(0)), [r for r in rows if r.doc_id == k]
        assert sum(r.length for r in pieces) == len(own) and [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.ids_crc32 == crc32(own[r.start:r.start + r.length].tobytes()) for r in pieces)
    index = token_files.write_token_files(docs, str(tmp_path), content)
    read = {r.doc_id: r for r in token_files.read_token_files(index, str(tmp_path)).collect()}
    start = 0
    for k, own in enumerate(ids):
        own = np.append(own, np.uint32(2))
        assert (read[k].start, bytes(read[k].ids)) == (start, own.tobytes())
        start += len(own)


@pytest.mark.parametrize("n,ids", [(1, 1), (5000, 3), (70_000, 60_000)])
def test_coder_round_trip_and_checksum(n, ids):
    values = np.random.default_rng(n).zipf(1.3, n).clip(0, ids).astype(np.uint32)
    coder = token_files.Coder(*token_files.frequencies(values))
    block = coder.encode(values)
    assert (coder.decode(block) == values).all()
    # A deliberately damaged block.
    with pytest.raises(ValueError):
        coder.decode(block[:4] + bytes([block[4] ^ 1]) + block[5:])


def test_archives_round_trip(spark, tmp_path):
    rows = [("urn:a", "http://x/ y", b"one\r\n\r\n", "D1", None), ("urn:b", "", b"", "D2", None), ("urn:c", "u", b"one\r\n\r\n", "D1", "urn:a")]
    from pyspark.sql import functions as F
    records = spark.createDataFrame(rows, "record_id string, url string, payload binary, payload_digest string, refers_to string") \
        .withColumn("payload_digest", archive.base32_sha1(F.col("payload")))
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    index = archive.split_members(archive.write_archives(records, whole), whole, split)
    got = {r.record_id: r for r in archive.read_archives(index, split).collect()}
    assert len(got) == 3 and bytes(got["urn:a"].payload) == b"one\r\n\r\n" and bytes(got["urn:b"].payload) == b""
    assert got["urn:c"].record_type == "revisit" and got["urn:c"].refers_to == "urn:a" and got["urn:c"].payload_bytes == "7"


def test_toxic_words_are_learned(spark):
    # Made-up insults stand for toxic speech.
    texts = [prose(k, 40) + (" zzgrr zzblah" if k % 3 == 0 else "") for k in range(300)]
    labelled = spark.createDataFrame([(t, int(k % 3 == 0)) for k, t in enumerate(texts[:240])] + [(None, 1), ("x", None)], "text string, toxic int")
    weights = toxicity.fit_toxicity(labelled)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table(spark, [*texts[240:], *ODD]), weights).collect()}
    assert sum(got[k] == ((240 + k) % 3 == 0) for k in range(60)) >= 57 and len(got) == 60 + len(ODD)
    assert not toxicity.fit_toxicity(labelled.limit(0)).any()


def test_languages_are_told_apart(spark):
    one, two = [prose(k, 30, "abcde") for k in range(60)], [prose(k, 30, "klmno") for k in range(60)]
    docs = table(spark, one, "aa").unionByName(table(spark, two, "kk"))
    model = language.fit_languages(docs)
    got = {r.doc_id: r for r in language.detect_language(table(spark, [prose(99, 20, "abcde"), prose(98, 20, "klmno"), *ODD]), model).collect()}
    assert (got[0].lang_pred, got[1].lang_pred) == ("aa", "kk") and not got[0].rejected
    assert [got[k].lang_pred for k in range(2, 6)] == ["und"] * 4 and len(got) == 2 + len(ODD)
    assert language.drop_unknown_language(docs, model).count() == docs.count()
    assert language.fit_languages(docs.limit(0)).languages == []


def test_unlearned_languages_and_random_letters_are_rejected(spark):
    # Made-up languages; one training text is too short for any sequence.
    docs = table(spark, ["A.", *(prose(k, 40, "abcde") for k in range(90))], "aa") \
        .unionByName(table(spark, [prose(k, 40, "klmno") for k in range(90)], "kk"))
    model = language.fit_languages(docs)
    clean = [prose(200 + k, n, letters) for k in range(10) for n in (8, 40, 150) for letters in ("abcde", "klmno")]
    odd = [prose(300, 40, "uvwxyz"), prose(301, 40, "abcdefghijklmnopqrstuvwxyz"), "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan."]
    got = {r.doc_id: r.rejected for r in language.detect_language(table(spark, [*clean, *odd]), model).collect()}
    assert [k for k, rejected in got.items() if rejected] == [len(clean) + k for k in range(len(odd))]


def test_near_duplicates_form_classes_and_one_stays(spark):
    base = prose(7, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 8)]
    half = " ".join(base[:120] + prose(8, 80).split())
    texts = [" ".join(base), *near, " ".join(base), half, prose(9, 50), "one two", "one two", None, None, ""]
    docs = table(spark, texts)
    got = [r.class_id for r in near_duplicates.near_duplicate_classes(docs).orderBy("doc_id").collect()]
    n = len(near)
    assert got == [0] * (n + 2) + [n + 2, n + 3, n + 4, n + 4, n + 6, n + 7, n + 8]
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs.filter("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got))
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_many_near_copies_are_one_class(spark):
    # Made-up near copies: each has one to four words of the same text replaced.
    pick, base, texts = random.Random(5), prose(21, 200).split(), []
    for k in range(400):
        changed = {at: f"new{k}x{at}" for at in pick.sample(range(200), pick.randint(1, 4))}
        texts.append(" ".join(changed.get(at, word) for at, word in enumerate(base)))
    got = near_duplicates.near_duplicate_classes(table(spark, texts)).select("class_id", "class_size").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 400)]


def test_similarity_equals_the_definition():
    left, right = "a b c d e a b c d e f g", "a b c d e f g h"
    grams = lambda t: [tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)]
    x, y = grams(left), grams(right)
    both = set(x) | set(y)
    want = sum(1 / sum(max(x.count(j) / x.count(i), y.count(j) / y.count(i)) for j in both) for i in set(x) & set(y))
    assert near_duplicates.similarity(Texts.of([left]), Texts.of([right]))[0] == pytest.approx(want)


def test_short_texts_differ_by_the_order_of_their_words():
    left, right = ["man bites dog", "a b", "a b c d", "A, b"], ["dog bites man", "b a", "a c b d", "a b"]
    assert near_duplicates.similarity(Texts.of(left), Texts.of(right)).tolist() == [0, 0, 0, 1]


def test_class_model_counts_and_beats_single_words(spark):
    # Two made-up languages: which words follow each other depends on the first one.
    texts = [prose(k, 60, "abc" if k % 2 else "xyz") for k in range(200)] + ODD
    docs = table(spark, texts)
    got = {r.doc_id: r for r in class_model.score_texts(docs, docs.filter("doc_id % 5 != 0")).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = {}
    for k, own in enumerate(words):
        for w in own if k % 5 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for k, own in enumerate(words):
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert got[k].base_score == pytest.approx(base) and got[k].train_tokens == total
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(w in counts for w in own))
    held = [got[k] for k in range(0, 200, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_leaks_are_found_at_any_position_and_of_any_length(spark):
    # Made-up items of one to nine words, each after an even and an odd number of other words.
    items = [prose(30 + n, n, "klmnop") for n in range(1, 10)]
    texts = [f"{prose(50 + k, k)} {item} end" for item in items for k in (2, 3)] + [" ".join(reversed(items[4].split())), items[2]]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    whole = {(r.doc_id, r.item_id) for r in found.filter("overlap = 1").collect()}
    assert whole == {(k, k // 2) for k in range(18)} | {(19, 2)}


def test_leaks_survive_replaced_words(spark):
    item = prose(11, 30).split()
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    texts = [prose(12, 60) + " " + " ".join(item) + " end", prose(13, 50) + "\n" + " ".join(changed).upper(), prose(14, 90),
             " ".join(item[:8]) + " " + prose(15, 40), *ODD]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    docs = table(spark, texts)
    got = {r.doc_id: (r.item_id, round(r.overlap, 2)) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: (5, 1.0), 1: (5, round(sum(a == b for a, b in zip(item, changed)) / 30, 2))}
    left = decontamination.drop_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == len(texts) - 2
