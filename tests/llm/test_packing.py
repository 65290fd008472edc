"""Packing texts into sequences: every token once, no gaps, few sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.pack_plans import plan_sequences
from tidemark.llm.packing import PackingSettings, pack_documents
from tidemark.llm.token_files import tokenizer_document

SCHEMA = "doc_id long, text string, length string, part string"


def held(plan, most):
    counts = np.zeros(most + 1, dtype=int)
    for filling, times in plan:
        assert times > 0 and sum(filling) <= most
        for length in filling:
            counts[length] += times
    return counts


@pytest.mark.parametrize("lengths", [
    [], [5], [64] * 3, [40] * 7, list(range(1, 65)) * 9, [33, 31] * 50 + [1, 2, 3], [1] * 1000])
def test_plan_holds_each_piece_once(lengths):
    counts = np.bincount(np.array(lengths, dtype=int), minlength=65)
    plan = plan_sequences(counts)
    assert (held(plan, 64) == counts).all()
    least = max(-(-sum(lengths) // 64), sum(length > 32 for length in lengths))
    assert sum(times for _, times in plan) <= 1.02 * least + 1


def test_packed_ids_equal_the_tokenizers(spark):
    # Texts made up for this test: long ones, repeats, null, empty and blank.
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["river", "stone", "Über", "1999", "x;y"], n))
             for n in [*rng.integers(1, 60, 80).tolist(), 700, 700]]
    texts += [None, "", " \n", texts[0]]
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)] + [(None, "no id", "", "")]
    most = 128
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_document(),
                           PackingSettings(sequence_tokens=most)).collect()
    tokenizer = Tokenizer.from_str(tokenizer_document())
    expected = set()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), most)):
            part = np.array(ids[start:start + most], dtype="<u4")
            expected.add((doc_id, piece, start, len(part), zlib.crc32(part)))
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = sum(r["length"] for r in found)
    assert len(sequences) <= 1.03 * total / most + 1
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= most


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_document()).count() == 0
