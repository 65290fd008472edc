"""Token-id files: documents in id order, entropy-coded in independent blocks.

A file is a Parquet table whose rows are sections.  A section holds the ids of
consecutive documents, a frequency table made from exactly these ids, and
blocks coded with it (see ``ans``).  Sections are read in parallel without
one another; a block can also be read from one of its checkpoints.  Spark's
writer commits the files, so a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ans import Table
from tidemark.llm.text import pieces
from tidemark.llm.tokens import word_encoder
from tidemark.session import work_dir
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class TokenFileSettings:
    #: Appended to each document.
    end_id: int = 1
    section_tokens: int = 1 << 20
    block_tokens: int = 1 << 18


SECTION = ("part int, section int, start long, n_tokens long, doc_ids array<bigint>, "
           "lengths array<bigint>, frequencies binary, blocks array<binary>")


class _Sections:
    """Gathers documents of one task, in order, into rows of the file."""

    def __init__(self, settings: TokenFileSettings, part: int):
        self.settings, self.part, self.number, self.start = settings, part, 0, 0
        self._clear()

    def _clear(self) -> None:
        self.doc_ids: list[int | None] = []
        self.lengths: list[np.ndarray] = []
        self.ids: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, at: np.ndarray) -> None:
        # Put the end id behind each document's ids.
        lengths = np.diff(at) + 1
        self.ids.append(np.insert(ids, at[1:], self.settings.end_id).astype(np.uint32))
        self.lengths.append(lengths)
        self.doc_ids += doc_ids.to_pylist()
        self.size += int(lengths.sum())

    def row(self) -> pa.RecordBatch:
        ids = np.concatenate(self.ids)
        table = Table.of(ids)
        step = self.settings.block_tokens
        row = {"part": self.part, "section": self.number, "start": self.start,
               "n_tokens": len(ids), "doc_ids": self.doc_ids,
               "lengths": np.concatenate(self.lengths), "frequencies": table.to_bytes(),
               "blocks": [table.encode(ids[i:i + step]) for i in range(0, len(ids), step)]}
        self.start += len(ids)
        self.number += 1
        self._clear()
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def write_token_file(docs: DataFrame, path: str, tokenizer_json: str,
                     settings: TokenFileSettings = TokenFileSettings()) -> None:
    """Write the ids of every row of ``docs (doc_id, text)`` to a new file at ``path``.

    Rows are in ascending ``doc_id`` order, null ids first and repeated ids in
    text order.  A null or empty text has the end id alone.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        sections = _Sections(settings, TaskContext.get().partitionId())
        for batch in batches:
            for piece in pieces(batch):
                sections.add(piece.column("doc_id"), *encoder.encode(piece.column("text")))
                if sections.size >= settings.section_tokens:
                    yield sections.row()
        if sections.size:
            yield sections.row()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encoded, SECTION)
     .write.option("compression", "uncompressed").parquet(path))


def read_sections(spark: SparkSession, path: str) -> DataFrame:
    """The file's sections with ``start`` counted from the beginning of the whole file."""
    stored = spark.read.schema(SECTION).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))
    # One row for each file part, a few bytes for what holds megabytes.
    return stored.join(F.broadcast(begins), "part").withColumn(
        "start", F.col("start") + F.col("begin")).drop("begin")


def section_documents(section: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(doc_id, start, ids)`` of each document in a section."""
    table = Table.from_bytes(section["frequencies"])
    lookup = table.lookup()
    ids = np.concatenate([table.decode(block, lookup) for block in section["blocks"]])
    at = 0
    for doc_id, length in zip(section["doc_ids"], section["lengths"], strict=True):
        yield doc_id, section["start"] + at, ids[at:at + length]
        at += length


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a file back: ``doc_id, start, n_tokens, ids_crc32`` of each document."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")))
                        for doc_id, start, ids in section_documents(batch.slice(i, 1).to_pylist()[0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_sections(spark, path).select(
        "start", "doc_ids", "lengths", "frequencies", "blocks").mapInArrow(
        digested, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_document(path: str | None = None) -> str:
    """The tokenizer's JSON; by default the word tokenizer in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a file and describe what reading it back gives."""
    path = f"{work_dir(spark, 'token-ids')}/documents"
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer_document())
    return token_digests(spark, path)
