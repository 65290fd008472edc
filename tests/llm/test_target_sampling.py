"""Drawing documents like a target, against a plain version that sorts everything."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.target_sampling import SamplingSettings, sample_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string"
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text, settings):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, settings.longest_run + 1)
            for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % settings.buckets for run in runs]


def plain_sample(rows, target, settings):
    found = [features(text, settings) for _, text in rows]
    corpus = Counter(b for _, buckets in found for b in buckets)
    wanted = Counter(b for text in target for b in features(text, settings)[1])
    total, total_wanted, size = sum(corpus.values()), sum(wanted.values()), settings.buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (total + size)
                                          / ((corpus[b] + 1) * (total_wanted + size))))
            for b in corpus}
    scored = []
    for (doc_id, _), (words, buckets) in zip(rows, found, strict=True):
        weight = sum(gain[b] for b in buckets)
        name = f"{settings.seed}:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append([doc_id, len(buckets), weight, weight + noise, words])
    able = sorted((s for s in scored if s[4] >= settings.least_words),
                  key=lambda s: (-s[3], s[0] is None, s[0] or 0))
    ranks = {id(s): i for i, s in enumerate(able[:settings.percent * len(able) // 100], 1)}
    return Counter((*s[:4], ranks.get(id(s))) for s in scored)


@pytest.mark.parametrize("settings", [
    SamplingSettings(), SamplingSettings(buckets=50, longest_run=3, least_words=1, percent=100),
    SamplingSettings(percent=37, sketch_accuracy=5)])
def test_sample_equals_the_plain_version(spark, settings):
    # Texts made up for this test, with null, empty, long and repeated ones.
    rng = np.random.default_rng(8)
    words = ["stone", "River,", "ÜBER", "été", "a-b", "x1", "\t--\n", "z" * 100, "東京", "no"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(0, 60, 400)]
    rows = [*enumerate([*texts, None, "", "\x00\x7f", texts[1] * 300]), (None, texts[0] * 9),
            (None, texts[0] * 9), (3, texts[3])]
    target = [texts[5], "stone stone über", None, ""]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA)
    found = sample_like_target(docs.repartition(6), spark.createDataFrame(
        [(t,) for t in target], "text string"), settings).collect()
    assert Counter(map(tuple, found)) == plain_sample(rows, target, settings)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sample_like_target(none, none).count() == 0
    docs = spark.createDataFrame([(i, "one two " * 20, "", "") for i in range(20)], SCHEMA)
    ranks = [r["rank"] for r in sample_like_target(docs, none).collect()]
    assert sorted(r for r in ranks if r) == [1, 2]
