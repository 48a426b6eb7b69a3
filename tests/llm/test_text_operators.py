"""The text operators against brute-force versions, round trips and held-out accuracy, on made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordlake.llm import decontaminate, language, licenses, near_duplicates, packing, quality_model, quality_rules, repair, repeated_text, tokens, url_filter
from recordlake.llm.fm_index import FMIndex
from recordlake.llm.suffix_sort import repeated_windows, sort_suffixes
from recordlake.llm.tokens import WordTokenizer, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, piece string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sentence(rng, n, words="abcdefgh"):
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with an extra column whose name some operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "é", "a" * 5000, "x " * 3000, "same text here", "same text here", "\x00\x01", "我们 今天"]


def test_suffix_order_and_repeated_windows():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(9, 80))) * rng.randint(1, 2)
        starts = np.arange(len(text) - 8)
        order = sort_suffixes(text, starts, 9).tolist()
        windows = [text[i : i + 9] for i in order]
        assert windows == sorted(windows) and sorted(order) == starts.tolist()
        times = Counter(windows)
        assert repeated_windows(text, starts, 9).tolist() == [i for i in starts if times[text[i : i + 9]] > 1]


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 4, 500)
    phrases = rng.integers(1, 5, (50, 3))
    index = FMIndex(text)
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        expected = [i for i in range(498) if (text[i : i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.mark.parametrize("most_sorted", [0, 2_000])
def test_repeated_strings_are_removed(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(repeated_text, "MOST_SORTED_RUNS", most_sorted)
    rng = random.Random(3)
    shared = [sentence(rng, 60) for _ in range(3)]
    texts = ODD + [" ".join(rng.choice([*shared, sentence(rng, 30)]) for _ in range(4)) for _ in range(12)]
    times = Counter(t.encode()[i : i + 100] for t in texts if t for i in range(len(t.encode()) - 99))
    rows = repeated_text.remove_repeats(table(spark, texts), 100).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        covered = {j for i in range(len(raw) - 99) if times[raw[i : i + 100]] > 1 for j in range(i, i + 100)}
        assert bytes(r["kept_text"]) == bytes(b for i, b in enumerate(raw) if i not in covered)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeats_do_not_depend_on_ids(spark, doc_id):
    rng = random.Random(8)
    shared = sentence(rng, 60)
    texts = [f"{sentence(rng, 40)} {shared} {sentence(rng, 40)}" for _ in range(4)]
    docs = table(spark, texts)
    kept = [{bytes(r["kept_text"]) for r in repeated_text.remove_repeats(d, 100).collect()} for d in (docs, docs.withColumn("doc_id", F.lit(doc_id).cast("long")))]
    assert kept[0] == kept[1] and all(shared.encode() not in t for t in kept[0])


def test_one_row_of_each_copied_text_stays_whatever_its_id(spark):
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 120) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (3, c), (4, d), (4, a), (4, b)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and sorted(r["text"] for r in left.collect()) == sorted([a, b, c, d])


def test_benchmark_passages_by_word_and_in_blocks(spark):
    rng = random.Random(4)
    items = [sentence(rng, n, "ab") for n in (0, 3, 10, 25)]
    texts = ODD + [f"{sentence(rng, 5)}. {items[i % 4].upper()}, {sentence(rng, 30, 'ab')}" for i in range(8)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = decontaminate.find_benchmark_text(table(spark, texts), benchmark)
    blocks = decontaminate.find_benchmark_text(table(spark, texts), benchmark, most_bytes=20)
    words = lambda t: WORD.findall((t or "").lower())
    for r, again in zip(found.orderBy("doc_id").collect(), blocks.orderBy("doc_id").collect()):
        doc, hit, who = words(texts[r["doc_id"]]), set(), set()
        for item, text in enumerate(items):
            w, size = words(text), min(10, len(words(text)))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    who.add(str(item))
        assert (r["n_words"], r["items"]) == (len(doc), sorted(who))
        assert {i for s in r["spans"] for i in range(s["first_word"], s["last_word"] + 1)} == hit
        assert {i for s in again["spans"] for i in range(s["first_word"], s["last_word"] + 1)} == hit and again["items"] == r["items"]
    cleaned = decontaminate.remove_benchmark_text(table(spark, ["keep this " + items[3] + " and this"]), benchmark).first()
    assert cleaned["text"].startswith("keep this") and cleaned["text"].endswith("and this") and items[3] not in cleaned["text"]


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    base = [sentence(rng, 300).split() for _ in range(3)]
    texts, groups = list(ODD), {}
    for g, words in enumerate(base):
        for _ in range(6):
            changed = words.copy()
            changed[rng.randrange(len(words))] = "zz"
            groups.setdefault(g, []).append(len(texts))
            texts.append(" ".join(changed))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert len(classes) == len(texts)
    for ids in groups.values():
        assert {classes[i] for i in ids} == {min(ids)}
    assert classes[6] == classes[7] == 6 and [classes[i] for i in range(5)] == [0, 1, 2, 3, 4]
    assert near_duplicates.near_duplicate_classes(table(spark, [])).isEmpty()


def test_near_copies_meet_in_a_bucket_led_by_another_text(spark, monkeypatch):
    sketch = near_duplicates.text_bands
    monkeypatch.setattr(near_duplicates, "text_bands", lambda *a: sketch(*a).withColumn("bands", F.array(F.lit(1).cast("long"))))
    rng = random.Random(6)
    passage = sentence(rng, 150)
    texts = [f"{passage} {sentence(rng, 150)}" for _ in range(30)]
    texts += [texts[3] + " zz", texts[17] + " zz"]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i for i in range(30)} | {30: 3, 31: 17}


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(6)
    hashes, weights = np.sort(rng.integers(0, 1 << 62, 400, np.uint64)), rng.random(400).astype(np.float32) + 0.5
    other = hashes.copy()
    other[:40] += np.uint64(1)
    sampler = near_duplicates.Sampler(4000)
    same = np.mean(np.array(sampler.bands(hashes, weights)) == np.array(sampler.bands(other, weights)))
    assert abs(same - near_duplicates.weighted_jaccard((hashes, weights), (other, weights)) ** near_duplicates.ROWS) < 0.06


def whole_text_ids(texts):
    from tokenizers import Tokenizer

    from recordlake.llm.tokens import tokenizer_json

    tokenizer = Tokenizer.from_str(tokenizer_json())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]


def test_token_shards_round_trip(spark, scratch_dir):
    texts = ODD + ["Don't STOP, it's 3.14. <|endoftext|> , . ok"] * 30
    repair.write_token_shards(table(spark, texts), scratch_dir + "/shards", ids_per_shard=3000)
    shards = repair.read_token_shards(spark, scratch_dir + "/shards")
    assert shards.count() > 1
    start = 0
    for r, ids in zip(repair.decode_documents(shards, with_ids=True).orderBy("doc_id").collect(), whole_text_ids(texts)):
        assert (bytes(r["ids"]), r["start"], r["n_tokens"], r["ids_crc32"]) == (ids, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_long_texts_are_encoded_in_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(repair, "BYTES_PER_TASK", 20_000)
    texts = [f"long text {i} " * 500 for i in range(40)] + [None]
    repair.write_token_shards(table(spark, texts), scratch_dir + "/shards")
    shards = repair.read_token_shards(spark, scratch_dir + "/shards")
    assert shards.select("task").distinct().count() > 5
    decoded = repair.decode_documents(shards, with_ids=True).orderBy("start").collect()
    assert [r["doc_id"] for r in decoded] == sorted(r["doc_id"] for r in decoded)
    assert [bytes(r["ids"]) for r in decoded] == whole_text_ids(texts)


def test_words_are_encoded_as_in_whole_texts():
    texts = ["a0b 10 0 00, x0. ,0 1,000.50", "e\u0301 0\u0301 \u0660 \u00bd", "Yes, YES. yes,, 0", " 0 ", None, "x\x1cy\x85z"]
    texts += ["J\u030cA j\u030ca \u00c9T\u00c9 \u00e9t\u00e9!! \u0130 \u039f\u03a3", "it's IT'S a.b <|ENDOFTEXT|> x<|endoftext|>", "a\u00a0b \u4e16\u754c \x00 ''", ""]
    assert list(WordTokenizer(tokenizer_json()).encode(pa.array(texts))) == whole_text_ids(texts)
    assert list(WordTokenizer(tokenizer_json()).encode(pa.array(texts).slice(3, 4))) == whole_text_ids(texts[3:7])
    assert list(WordTokenizer(tokenizer_json()).encode(pa.array([], pa.string()))) == []


def test_portions_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 20)
    monkeypatch.setattr(tokens, "PIECES_AT_ONCE", 2)
    monkeypatch.setattr(tokens, "KEPT_PIECES", 6)
    texts = ["one two, three four five!", None, "", "two one", "six " * 40, "one"]
    assert list(WordTokenizer(tokenizer_json()).encode(pa.array(texts))) == whole_text_ids(texts)


def test_vocabularies_that_do_not_split_at_spaces_get_whole_texts():
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    tokenizer, texts = Tokenizer.from_file(str(path)), ["Two  words", "", "\n a b"]
    whole = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    assert list(WordTokenizer(tokenizer_json(path)).encode(pa.array(texts))) == whole


def test_one_document_is_decoded_alone():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    ends = np.arange(100, 10_001, 100)
    g = repair.compress(ids, ends)
    assert len(g.symbols) < len(ids) / 5
    assert (repair.expand(g.symbols[g.ends[6] : g.ends[7]], g.pairs, g.lengths, g.first_rule) == ids[700:800]).all()


def test_frequent_pairs_are_found_though_hashes_collide():
    random_ids = np.random.default_rng(3)
    keys = random_ids.choice(random_ids.integers(0, 1 << 63, 30_000, np.uint64), 200_000)
    found = np.unique(keys)[::4]
    assert len(np.unique(repair._hashes(found))) < len(found)
    places, rules = repair._find_pairs(keys, found)
    assert places.tolist() == np.flatnonzero(np.isin(keys, found)).tolist()
    assert (found[rules] == keys[places]).all()


def test_words_of_latin_letters_have_the_ids_of_the_whole_text():
    texts = ["École ÀÉÎ Ýþ straße, ÆØÅ!! don't it's 'll a'b é'x", "K\u212a e\u0301 \u0130x ÷ × ªº", "<|endoftext|> x, <|startoftext|>", ""]
    words = tokens.WordTokenizer(tokens.tokenizer_json())
    whole = [np.array(words._tokenizer.encode(t, add_special_tokens=False).ids + [tokens.END_ID], "<u4").tobytes() for t in texts]
    assert list(words.encode(pa.array(texts))) == whole


def test_packed_sequences_hold_every_id_once(spark):
    texts = ODD + ["word " * n for n in range(1, 60)]
    rows = packing.pack_documents(table(spark, texts), capacity=64).collect()
    ids, places = whole_text_ids(texts), {}
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        assert r["start"] == 64 * r["piece"] and zlib.crc32(part) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = sum(r["length"] for r in rows)
    assert total == sum(len(i) // 4 for i in ids) and len(places) <= 1.05 * total / 64 + 1
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_language_of_unseen_texts(spark):
    rng = random.Random(7)
    texts = [(sentence(rng, 40, "abcd"), "xx") for _ in range(60)] + [(sentence(rng, 40, "cdef"), "yy") for _ in range(60)]
    rows = spark.createDataFrame(texts, "text string, lang string").withColumn("doc_id", F.monotonically_increasing_id())
    model = language.train_language_model(rows)
    fresh = [sentence(rng, 20, "abcd"), sentence(rng, 20, "cdef"), None, "12 !?", ""]
    found = [r["lang_pred"] for r in language.identify_language(table(spark, fresh), model).orderBy("doc_id").collect()]
    assert found == ["xx", "yy", "und", "und", "und"]
    empty = language.train_language_model(rows.limit(0))
    assert language.identify_language(table(spark, ["abc"]), empty).first()["lang_pred"] == "und"


def test_quality_counts(spark):
    rng = random.Random(8)
    texts = ODD + ["\n".join(rng.choice(["a b c", "d e#", " ", sentence(rng, 6)]) for _ in range(20)) for _ in range(10)]
    for r in quality_rules.apply_quality_rules(table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_license_mentions(spark):
    texts = ["Under the MIT-License.", "cc by sa, cc by", "lesser gnu gpl v3", None, "GNU Lesser General Public License v2.1"]
    rows = licenses.license_summary(licenses.scan_licenses(table(spark, texts))).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [
        (1, 2, 2, "mit"), (2, 0, 3, "cc-by"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "")
    ]
    assert [r["labels"] for r in rows] == ["mit", "cc-by,cc-by-sa", "gpl", "", "lgpl"]
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_license_lines_of_code_headers(spark):
    lines = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": "gpl,mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR Zlib": "apache,mit,zlib",
        "The code is released under the GPL.": "gpl",
        "It was released under MIT, see below": "mit",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "This library is free software; you can redistribute it and/or modify it": "lgpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        "He studied under the mit brand; available under Ruby 3": "",
    }
    rows = licenses.license_summary(licenses.scan_licenses(table(spark, list(lines)))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(lines.values())


def test_url_rules_and_held_out_sites(spark):
    classifier = url_filter.train_url_classifier(url_filter.training_urls(spark))
    urls = {
        "http://Example.COM/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.net": ("notexample.net", "", None, "allow"),
        "http://slots-casino.example.org/en/5": ("slots-casino.example.org", "/en/5", None, "block"),
        "http://library.example.org/en/5": ("library.example.org", "/en/5", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for r, expected in zip(url_filter.filter_urls(pages, classifier).orderBy("page_id").collect(), urls.values()):
        assert (r["host"], r["path"], r["rule"]) == expected[:3] and r["verdict"] == (expected[3] or r["verdict"])


def test_quality_model_on_held_out_texts_and_sparse_sites(spark):
    rng = random.Random(9)
    make = lambda good: sentence(rng, 60) + ("" if good else " rubbish")  # made up: one word marks a bad text
    rows = [(make(i % 3 > 0), i % 3 > 0) for i in range(300)]
    model = quality_model.train_quality_model(spark.createDataFrame(rows, "text string, good boolean"))
    assert np.mean([(model.probability(make(i % 2 > 0).encode()) > 0.5) == (i % 2 > 0) for i in range(100)]) > 0.95
    scored = spark.createDataFrame([("big", "p", 0.9)] * 200 + [("bad", "p", 0.1)] * 200 + [("new", None, 0.1)], "host string, path string, p double")
    sites, overall = quality_model.site_shares(scored)
    share = {r["host"]: r["path_share"] for r in sites.collect()}
    assert share["bad"] < 0.15 < share["new"] < overall < 0.85 < share["big"]
    assert quality_model.keep_good_texts(table(spark, ODD), model, "source", "lang").columns == table(spark, ODD).columns
