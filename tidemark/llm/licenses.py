"""License statements in documents, found by conditional compression.

A passage that repeats a known notice shrinks much more when the compressor may
refer to that notice.  Each candidate passage is compressed once alone and once
with every notice as a raw dictionary; the notice that saves most is then held
against the passage word by word, and the differences are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Public notices by which works state their license.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it "
                         "under the terms of the GNU General Public License as published by the "
                         "Free Software Foundation; either version 2 of the License, or (at your "
                         "option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it "
                         "under the terms of the GNU General Public License as published by the "
                         "Free Software Foundation, either version 3 of the License, or (at your "
                         "option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it "
                          "under the terms of the GNU Lesser General Public License as published "
                          "by the Free Software Foundation; either version 2.1 of the License, or "
                          "(at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it "
                          "under the terms of the GNU Affero General Public License as published "
                          "by the Free Software Foundation, either version 3 of the License, or "
                          "(at your option) any later version."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software "
                     "without specific prior written permission."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain "
                "one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


@dataclass(frozen=True)
class LicenseSettings:
    notices: tuple[tuple[str, str], ...] = NOTICES
    #: A notice has this text, in any letter case; what stands around it is a candidate passage.
    cue: str = ("licen[sc]|hereby granted|neither the name|redistribution and use|public domain|"
                "cc0|neighboring rights")
    #: Words that make a license another one; a passage that adds one to a notice isn't that notice.
    telling_words: frozenset[str] = frozenset(
        {"affero", "lesser", "library", "limited", "modified", "noncommercial", "nc", "nd", "sa"})
    #: Share of a notice's words that must stand in the passage, in order.
    least_share: float = 0.9


_WORD = re.compile(r"[\w.-]*\w")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


class _Matcher:
    def __init__(self, settings: LicenseSettings):
        self.settings = settings
        self.cue = re.compile(settings.cue, re.IGNORECASE)
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [(name, _words(text), len(text), zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(
                text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
            for name, text in settings.notices]
        self.longest = max((length for _, _, length, _ in self.known), default=0)

    def find(self, text: str) -> Iterator[dict]:
        """The notices in a text, in order; each passage is reported once."""
        done = 0
        for cue in self.cue.finditer(text):
            if cue.start() < done:
                continue
            start = max(done, cue.start() - self.longest)
            passage = text[start:cue.start() + self.longest]
            ranked = []
            for name, words, length, compressor in self.known:
                part = passage[:cue.start() - start + length].encode("utf-8", "replace")
                saved = len(self.plain.compress(part)) - len(compressor.compress(part))
                ranked.append((saved / len(part), saved, length, name, words))
            found = self._confirm(passage, cue.start() - start, sorted(ranked, reverse=True))
            if found:
                done = start + found.pop("end")
                yield found | {"start": start + found["start"]}

    def _confirm(self, passage: str, cue: int, ranked: list[tuple]) -> dict | None:
        """The notice that fits best around the cue."""
        spans = [m.span() for m in _WORD.finditer(passage)]
        own = [passage[a:b].lower() for a, b in spans]
        best = None
        for _, saved, _, name, words in ranked:
            if saved <= 0:
                break
            same = [b for b in SequenceMatcher(None, words, own, False).get_matching_blocks()
                    if b.size]
            # Single words far before the notice are not part of it.
            while len(same) > 1 and same[1].b - same[0].b > same[1].a - same[0].a + same[0].size:
                same = same[1:]
            share = sum(b.size for b in same) / len(words)
            if share < self.settings.least_share:
                continue
            first, last = same[0].b, same[-1].b + same[-1].size
            if not spans[first][0] <= cue < spans[last - 1][1]:
                continue
            held = {w for b in same for w in range(b.a, b.a + b.size)}
            kept = {w for b in same for w in range(b.b, b.b + b.size)}
            result = {"license": name, "start": spans[first][0], "end": spans[last - 1][1],
                      "saved_bytes": saved,
                      "missing": [w for i, w in enumerate(words) if i not in held],
                      "added": [own[i] for i in range(first, last) if i not in kept]}
            if self.settings.telling_words.intersection(result["added"]):
                continue
            # Of notices that hold word for word, the longer one says more.
            key = (-len(result["missing"]) - len(result["added"]), len(words))
            if best is None or key > best[0]:
                best = key, result
        return best and best[1]


_FOUND = ("doc_id long, license string, start long, saved_bytes long, missing array<string>, "
          "added array<string>")


def license_statements(docs: DataFrame, settings: LicenseSettings = LicenseSettings()) -> DataFrame:
    """One row for each license notice in each row of ``docs (doc_id, text)``.

    ``start`` counts code points; ``missing`` and ``added`` are the words by
    which the passage differs from the notice.  Null and empty texts have none.
    Repeated rows and null ids are reported like other rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(settings)
        for batch in batches:
            likely = pc.match_substring_regex(batch.column("text"), settings.cue, ignore_case=True)
            batch = batch.filter(pc.fill_null(likely, False))
            rows = [{"doc_id": doc_id} | found for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for found in matcher.find(text)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()),
                ("saved_bytes", pa.int64()), ("missing", pa.list_(pa.string())),
                ("added", pa.list_(pa.string()))]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(run, _FOUND)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_statements(read_table(spark, data_dir, "documents"))
