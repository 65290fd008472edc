"""Packing token ids of documents into as few sequences of one length as possible.

Texts are encoded once; what is stored of a piece is its length, place and
checksum.  The counts of each length, which do not grow with the corpus, give a
plan of ways to fill a sequence (see ``pack_plans``).  Pieces of one length are
interchangeable, so they only need a number each: the n-th piece of a length
takes the n-th place that the plan has for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.pack_plans import Filling, plan_sequences
from tidemark.llm.text import pieces
from tidemark.llm.token_files import tokenizer_document
from tidemark.llm.tokens import word_encoder
from tidemark.session import Workspace
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class PackingSettings:
    sequence_tokens: int = 4096
    #: Appended to each document.
    end_id: int = 1


_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


class _Numbering:
    """Numbers a task's pieces of each length from 0."""

    def __init__(self, most: int):
        self.seen = np.zeros(most + 1, dtype=np.int64)

    def next(self, lengths: np.ndarray) -> np.ndarray:
        order = np.argsort(lengths, kind="stable")
        different, first, times = np.unique(lengths[order], return_index=True, return_counts=True)
        numbers = np.empty(len(lengths), dtype=np.int64)
        numbers[order] = (np.arange(len(lengths)) - np.repeat(first, times)
                          + np.repeat(self.seen[different], times))
        self.seen[different] += times
        return numbers


def cut_documents(docs: DataFrame, tokenizer_json: str, settings: PackingSettings) -> DataFrame:
    """The pieces of ``docs (doc_id, text)``; only documents longer than a sequence are cut.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    most = settings.sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, numbering = word_encoder(tokenizer_json), _Numbering(most)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for some in pieces(batch):
                ids, at = encoder.encode(some.column("text"))
                ids = np.insert(ids, at[1:], settings.end_id).astype("<u4")
                at = at + np.arange(len(at))
                number = -(-np.diff(at) // most)
                row = np.repeat(np.arange(len(number)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                begin = at[row] + piece * most
                lengths = np.minimum(at[row + 1], begin + most) - begin
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * a:4 * (a + n)])
                        for a, n in zip(begin.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(piece * most), pa.array(lengths), pa.array(sums, pa.int64()),
                     pa.array(np.full(len(row), part), pa.int32()),
                     pa.array(numbering.next(lengths))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(cut, _PIECES)


class _Places:
    """Where the n-th piece of each length goes.

    Every filling has an entry for each different length in it: the number of the
    first such piece, how many a sequence takes, the first sequence and the offset.
    """

    def __init__(self, plan: list[tuple[Filling, int]]):
        entries, sequence = [], 0
        for filling, times in plan:
            offset = 0
            for length in sorted(set(filling), reverse=True):
                each = filling.count(length)
                entries.append((length, each, each * times, sequence, offset))
                offset += length * each
            sequence += times
        table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5).T
        length, self.each, number, self.sequence, self.offset = table
        # Numbers go on from one length to the next, so one search finds any piece.
        self.first = np.cumsum(number) - number
        self.begin = np.zeros(length.max(initial=0) + 1, dtype=np.int64)
        self.begin[length[::-1]] = self.first[::-1]

    def of(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and the place of its first token there."""
        number = self.begin[lengths] + numbers
        entry = np.searchsorted(self.first, number, side="right") - 1
        copy, slot = np.divmod(number - self.first[entry], self.each[entry])
        return self.sequence[entry] + copy, self.offset[entry] + slot * lengths


def pack_documents(docs: DataFrame, tokenizer_json: str,
                   settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Pack the token ids of every row of ``docs (doc_id, text)`` into sequences.

    Returns for each piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Sequences have no gaps and at most ``sequence_tokens`` tokens.  A null
    or empty text has the end id alone.  Null ids and repeated rows are packed like
    other rows.  Other columns are ignored; an empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "packing")
    cut = space.store(cut_documents(docs, tokenizer_json, settings), "pieces")
    tasks = space.store(cut.groupBy("length", "part").agg(F.count("*").alias("number")), "tasks")
    counts = np.zeros(settings.sequence_tokens + 1, dtype=np.int64)
    # One row for each length.
    for length, number in tasks.groupBy("length").agg(F.sum("number")).collect():
        counts[length] = number
    places = _Places(plan_sequences(counts))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(*(batch.column(c).to_numpy() for c in ("length", "nth")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    begins = tasks.select("length", "part", F.coalesce(
        F.sum("number").over(before), F.lit(0)).alias("begin"))
    return cut.join(begins, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("begin") + F.col("nth")).alias("nth")).mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, encoded with the word tokenizer, into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_document())
