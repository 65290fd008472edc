"""The text operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import (decontamination, fixity, licenses, mixing, near_duplicates,
                          personal_data, quality_ledger, quotations, scoring, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, n: int) -> str:
    """Words without meaning."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), draw.integers(3, 9)))
                    for _ in range(n))


ITEM = prose(900, 40)
TEXTS = [
    prose(1, 120), prose(1, 120), prose(1, 118) + " another end", prose(2, 90), None, "", " \n\t ",
    "one two", "One  TWO\n", prose(3, 60) + " " + ITEM + " " + prose(4, 30), "é ß x " * 30,
    # A made-up address, card number, phone number and token.
    "Write to jo.doe@mail.example.com or 10.0.0.255, pay 4111 1111 1111 1111, call +1 (555) 010-9999"
    " with token = \"" + "0a1b2c3d" * 5 + "\"",
    "Some text\nReleased under the MIT License.\nmore", "line one\n" * 40, prose(5, 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", [None, "a", "b"][i % 3], 0, "clash") for i, text in enumerate(TEXTS)]
    rows += [(None, "no id here", None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_near_duplicates_equal_all_pairs(docs, none):
    settings = near_duplicates.NearDuplicateSettings(words=4)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, settings).collect()}
    sets = []
    for text in TEXTS:
        w = words_of(text)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    for i, own in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (
            len(own), label[i], label[i] == i)
    assert found[None]["kept"]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_in_a_large_group_equal_all_pairs(spark):
    """Changed copies of one text, copies of those, and texts that share only its passage."""
    draw, words = np.random.default_rng(7), prose(50, 100).split()
    texts = []
    for i in range(240):
        source = texts[int(draw.integers(len(texts)))].split() if i % 3 == 2 else words
        copy = list(source)
        for at in draw.choice(len(copy), int(draw.integers(0, 9)), replace=False):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy[:60] + prose(i, 40).split() if i % 10 == 9 else copy))
    sets = [set(zip(w, w[1:], w[2:], w[3:])) for w in map(str.split, texts)]
    label = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(a & b) >= 80 * len(a | b)]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, near_duplicates.NearDuplicateSettings(words=4))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(label))
    assert 1 < len(set(label)) < len(texts)


def test_ledger_counts_like_python(docs, none):
    for r in quality_ledger.ledger(docs).filter("doc_id is not null").collect():
        text = TEXTS[r["doc_id"]] or ""
        w = WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1
                    for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
    assert quality_ledger.ledger(none).count() == 0


def test_ablation_counts_rules_that_act_alone(docs):
    rules = quality_ledger.POLICIES[quality_ledger.CURRENT_POLICY]
    stored = quality_ledger.ledger(docs)
    bits = [r["failed_rules"] for r in stored.collect()]
    for r in quality_ledger.ablation(stored, rules).collect():
        bit = quality_ledger.policy_mask((r["rule"],))
        assert r["failing"] == sum(b & bit > 0 for b in bits)
        assert r["failing_alone"] == sum(b == bit for b in bits)


def test_mix_meets_its_targets(spark, none):
    rows = [(i, prose(i, 5 + i % 40), "en", ["a", "b", "c", None][min(i % 9, 3)], 0, "")
            for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    settings = mixing.MixSettings(group_rows=16)
    found = mixing.mix_sources(docs, settings).collect()
    taken, targets, sizes = Counter(), {}, Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert len(found) == len(rows)
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 45 and target <= 3 * sizes[source] + 1e-6
    again = mixing.mix_sources(docs.repartition(7), settings).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix_sources(none).count() == 0


def test_token_file_returns_the_tokenizers_ids(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer
    document = token_files.tokenizer_document()
    tokenizer = Tokenizer.from_str(document)
    small = token_files.TokenFileSettings(section_tokens=2000, block_tokens=700)
    token_files.write_token_file(docs, f"{tmp_path}/ids", document, small)
    start = 0
    for r in token_files.token_digests(spark, f"{tmp_path}/ids").orderBy("start").collect():
        text = "no id here" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_file(none, f"{tmp_path}/none", document)
    assert token_files.token_digests(spark, f"{tmp_path}/none").count() == 0


def test_personal_data_is_found_once_each(docs, none):
    found = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    text = TEXTS[11]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[11]["sure"]] == [
        ("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert not found[0]["sure"] and not found[4]["sure"]
    assert personal_data.personal_data(none).count() == 0


def test_long_runs_of_digits_and_letters(spark):
    # Made-up texts: zeros before an address, digits without one, and a long secret.
    zeros, secret = "0" * 5000 + "1.1.1.1", "a1B2c3D4e5" * 40
    texts = [zeros, "7" * 300_000, "1.2.3.4.5.6.7.8", "1.2.3.256", f'token = "{secret}"']
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    spans = lambda i: [(s["start"], s["end"], s["kind"]) for s in found[i]["sure"]]
    assert spans(0) == [(0, len(zeros), "ip")]
    assert spans(1) == spans(3) == []
    assert spans(2) == [(0, 7, "ip"), (8, 15, "ip")]
    assert (9, 9 + len(secret), "secret") in [s[:3] for s in personal_data.doubtful_spans(
        texts[4], [])]


def test_labelers_that_agree_are_believed():
    model = personal_data.labeler_model([("11-1", 80), ("00-0", 100), ("10-1", 8), ("01-0", 9)])
    assert model["11-1"] > 0.9 > 0.1 > model["00-0"]


def test_scores_equal_a_plain_count_and_prefer_real_spelling(docs, none):
    from pyspark.sql import functions as F
    found = {r["doc_id"]: r for r in scoring.score_documents(docs, F.col("doc_id") % 4 == 1)
             .collect()}
    counts = Counter()
    for i, text in [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id here")]:
        if i is None or i % 4 != 1:
            counts.update([*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(TEXTS):
        tokens = [*words_of(text), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(tokens), total)
        assert found[i]["score"] < 0
    assert scoring.score_documents(none, F.lit(False)).count() == 0


def test_each_block_of_texts_has_a_file_of_its_own(spark, monkeypatch):
    """Spark reads many rows of a file at once, which must not be many blocks of text."""
    from pyspark.sql import functions as F
    stored = {}

    class Watched(scoring.Workspace):
        def store(self, df, name, **options):
            stored[name] = super().store(df, name, **options)
            return stored[name]

    monkeypatch.setattr(scoring, "Workspace", Watched)
    rows = spark.createDataFrame([(i, "a few words " * 50_000) for i in range(3)],
                                 "doc_id long, text string").coalesce(1)
    scoring.score_documents(rows, F.lit(False), scoring.ScoringSettings(block_bytes=1))
    per_file = stored["blocks"].groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in per_file] == [1, 1, 1]


def plain_ppm(training, text, order=5):
    """Prediction by partial matching with exclusion, one byte at a time."""
    seen = {}
    for t in training:
        t = b"\xff" * order + t + b"\xff"
        for i in range(order, len(t)):
            for k in range(order + 1):
                seen.setdefault(t[i - k:i], Counter())[t[i]] += 1
    total, t = 0.0, b"\xff" * order + text + b"\xff"
    for i in range(order, len(t)):
        excluded = set()
        for k in range(order, -1, -1):
            left = {b: n for b, n in seen.get(t[i - k:i], {}).items() if b not in excluded}
            if left:
                total += math.log10(left.get(t[i], len(left)) / (sum(left.values()) + len(left)))
            if t[i] in left:
                break
            excluded |= left.keys()
        else:
            total -= math.log10(257 - len(excluded))
    return total


def test_scores_depend_on_the_order_of_words(spark):
    from pyspark.sql import functions as F
    texts = [prose(1, 60), prose(2, 50) + "\n é ß", None, "the cat sat on the mat " * 3,
             "the cat sat on the mat", "mat the on sat cat the", "Zq?", ""]
    found = {r["doc_id"]: r["score"] for r in scoring.score_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3),
        F.col("doc_id") >= 4).collect()}
    raw = [(t or "").lower().encode() for t in texts]
    for i, text in enumerate(raw):
        assert math.isclose(found[i], plain_ppm(raw[:4], text), rel_tol=1e-9)
    assert found[4] > found[5] + 1


def test_benchmark_items_are_found_with_changed_words(spark, docs, none):
    items = [(7, ITEM), (8, prose(901, 30)), (9, None), (None, "x y"), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = ITEM.split()
    changed[5] = changed[20] = "different"
    more = docs.unionByName(spark.createDataFrame(
        [(50, prose(6, 33) + " " + " ".join(changed), "en", "a", 0, "")], SCHEMA))
    found = decontamination.benchmark_leaks(more, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(9, 7), (50, 7)}
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0


def test_benchmark_item_is_found_in_many_copies(spark):
    texts = [ITEM] * 30 + [prose(i, 60) for i in range(40)]
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(7, ITEM)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 7) for i in range(30)}


def test_words_of_every_document_get_vectors(spark, monkeypatch):
    fitted, plain = [], decontamination.word_vectors

    def noted(texts, *more):
        fitted.append(texts.count())
        return plain(texts, *more)

    monkeypatch.setattr(decontamination, "word_vectors", noted)
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('word', id, ' and more') as text")
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert decontamination.benchmark_leaks(docs, items).count() == 0
    assert fitted == [9001]


def test_license_notice_and_its_differences(docs, none):
    found = licenses.license_statements(docs).collect()
    assert [(r["doc_id"], r["license"], r["start"]) for r in found] == [(12, "MIT", 10)]
    assert licenses.license_statements(none).count() == 0


def test_file_headers_are_found_across_line_breaks(spark):
    texts = ["/* This Source Code Form is subject to the terms of the Mozilla Public\n"
             " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
             " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint x;",
             "# This program is free software: you can redistribute it and/or modify\n"
             "# it under the terms of the GNU General Public License as published by\n"
             "# the Free Software Foundation, either version 3 of the License, or\n"
             "# (at your option) any later version.\n",
             "Released under the MIT License.\nLicensed under CC BY 4.0.\n"]
    found = licenses.license_statements(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["start"], r["missing"]) for r in found] == [
        (0, "MPL-2.0", 3, []), (1, "GPL-3.0-or-later", 2, []), (2, "MIT", 0, []),
        (2, "CC-BY-4.0", 32, [])]


def test_similar_licenses_are_told_apart(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of "
           "the GNU {}General Public License as published by the Free Software Foundation{} either "
           "version {} of the License, or (at your option) any later version.")
    texts = {gnu.format("library", ";", "Lesser ", ";", "2.1"): ["LGPL-2.1-or-later"],
             gnu.format("program", ":", "Affero ", ",", "3"): ["AGPL-3.0-or-later"],
             gnu.format("program", ":", "", ",", "3"): ["GPL-3.0-or-later"],
             gnu.format("program", ";", "", ";", "2"): ["GPL-2.0-or-later"],
             gnu.format("library", ";", "Library ", ";", "2"): [],
             "Redistribution and use in source and binary forms, with or without\nmodification, are "
             "permitted provided that the following conditions are met:": ["BSD"],
             "Permission to use, copy, modify, and/or distribute this software for any purpose with "
             "or without fee is hereby granted, provided": ["ISC"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"],
             "The author has waived all copyright and related or neighboring rights to this work":
             ["CC0-1.0"]}
    rows = licenses.license_statements(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, expected in enumerate(texts.values()):
        assert [r["license"] for r in rows if r["doc_id"] == i] == expected


def test_audit_names_each_damaged_record(spark):
    schema = "archive string, record_offset long, content string"
    rows = [(f"a{i % 3}", i * 700_000, f"record {i}") for i in range(60)]
    bad = [r for r in rows if r[1] != 5 * 700_000]
    bad[20] = (*bad[20][:2], "changed")
    bad.append(("a9", 3, "new"))
    original, replica = (spark.createDataFrame(r, schema) for r in (rows, bad))
    found = {(r["archive"], r["record_offset"], r["damage"])
             for r in fixity.damaged_records(original, replica).collect()}
    assert found == {("a2", 3_500_000, "missing"), (*bad[20][:2], "changed"), ("a9", 3, "extra")}
    assert fixity.damaged_records(original, original).count() == 0


def test_replies_are_placed_behind_what_they_quote(spark):
    # A made-up exchange; message 5 quotes nothing that anyone said.
    rows = [(1, "Is it on?"), (2, "> Is it on?\nYes.\nSince noon."), (4, None), (6, ""),
            (3, "> > is it  ON?\n> Yes.\n> Since noon.\nThanks"), (5, "> never said\nHm"), (None, "x")]
    found = {r["message_id"]: (r["conversation_id"], r["position"], r["own_text"]) for r in
             quotations.linked_conversations(spark.createDataFrame(
                 rows, "message_id long, text string")).collect()}
    assert found == {1: (1, 0, "Is it on?"), 2: (1, 1, "Yes.\nSince noon."), 3: (1, 2, "Thanks"),
                     4: (4, 0, ""), 5: (5, 0, "Hm"), 6: (6, 0, "")}


def test_partly_quoted_messages_are_linked(spark):
    # Made-up exchanges: trimmed, answered in parts, two quoted, and equal short texts.
    rows = [(1, "Lunch at noon?\nOr at one?\nBring a coat."), (2, "> Or at one?\nFine."),
            (3, "> Lunch at noon?\nNo.\n> Bring a coat.\nYes."), (4, "Who has the key?"),
            (5, "> Who has the key?\n> Fine.\nI do."), (6, "> Fine.\nThanks"),
            (7, "> I do.\nThanks"), (8, "> > I do.\n> Thanks\nWelcome"),
            (9, "> > Who has the key?\nSame question")]
    found = {r["message_id"]: r["replies_to"] for r in quotations.linked_conversations(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: None, 2: 1, 3: 1, 4: None, 5: 4, 6: 2, 7: 5, 8: 7, 9: 5}


def test_equal_openings_keep_conversations_apart(spark, monkeypatch):
    # Made-up exchanges that open with the same words.
    rows = [(1, "Good morning"), (2, "> Good morning\nHi"), (11, "Good morning"),
            (12, "> Good morning\nHello"), (13, "> > Good morning\n> Hello\nHow are you?"),
            (40, "> Good morning\nLate")]
    for size in (1_000_000, 2):
        monkeypatch.setattr(quotations, "_RANGE_ROWS", size)
        found = {r["message_id"]: r["conversation_id"] for r in quotations.linked_conversations(
            spark.createDataFrame(rows, "message_id long, text string")).collect()}
        assert found == {1: 1, 2: 1, 11: 11, 12: 11, 13: 11, 40: 11}


def test_corpus_mix_counts_each_row_by_itself(spark):
    rows = [(None if i % 2 else i, prose(i, 20 + i), "abc"[i % 3], i) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_key long")
    kept = Counter(r["source"] for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()
                   for _ in words_of(r["text"]))
    wanted = {r["source"]: r["target"] for r in mixing.mix_sources(docs).collect()}
    for source, target in wanted.items():
        assert abs(kept[source] - target) <= 110


def test_rows_without_their_own_id_are_removed_too(spark, tmp_path):
    leak = prose(3, 60) + " " + ITEM + " " + prose(4, 30)
    rows = [(None, prose(1, 90)), (None, prose(1, 90)), (5, prose(2, 90)), (5, prose(2, 90)),
            (None, leak), (None, prose(7, 90)), (6, prose(7, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    assert {(r["doc_id"], r["text"]) for r in docs.collect()} == {rows[0], rows[2], rows[6]}
    assert docs.count() == 3


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
