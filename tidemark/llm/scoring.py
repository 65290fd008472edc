"""Language-model scores of whole documents, learnt from a part of them.

Texts are read once.  Tasks gather them in blocks, with the hashes of each block's
different words and how often training documents use them.  Words and byte windows
are counted over all blocks, scored once each, and sent back to the blocks that use
them.  No table here has a row for each word or byte of each text, and a very frequent
one has one row for each block.

A block is one row.  Its texts are packed, and each block is stored in a file of its
own, because Spark reads many rows of a file at once: a task holds one block's texts,
however many blocks there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ppm import window_scores, windows
from tidemark.llm.text import LOWER, buffers, pieces, word_bounds, word_hashes
from tidemark.session import Workspace
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class ScoringSettings:
    #: Text that a task gathers in one block.
    block_bytes: int = 32 << 20


_BLOCK = ("block long, doc_ids array<bigint>, held_out array<boolean>, sizes array<int>, "
          "texts binary, words array<bigint>, counts array<bigint>")
#: Stands for the end of a text among the hashes of words.
_TEXT_END = 0


def _packed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> bytes:
    return pa.decompress(data, int(size), codec="zstd", asbytes=True)


def _text_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and its end, all in a row, and how many a text has."""
    hashes, words = np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    if len(data):
        starts, ends, words = word_bounds(data, at)
        hashes = word_hashes(data, starts, ends).view(np.int64)
    return np.insert(hashes, words[1:], _TEXT_END), np.diff(words) + 1


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    order = np.argsort(every)
    different, first = np.unique(every[order], return_index=True)
    return different, np.add.reduceat(np.concatenate(counts)[order], first)


class _Tally:
    """Different keys, and how often training texts have them."""

    def __init__(self):
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, keys: np.ndarray, learnt: np.ndarray) -> None:
        for part, weight in ((keys[learnt], 1), (keys[~learnt], 0)):
            different, n = np.unique(part, return_counts=True)
            self.keys.append(different)
            self.counts.append(n * weight)
        if sum(map(len, self.keys[1:])) > _GATHERED:
            self.keys, self.counts = ([x] for x in self.total())

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return _merged(self.keys, self.counts)


class _Block:
    """Lower-cased documents and a tally of their words."""

    def __init__(self):
        self.doc_ids, self.held, self.sizes, self.texts = [], [], [], []
        self.words = _Tally()
        self.size = 0

    def add(self, piece: pa.RecordBatch) -> None:
        data, at = buffers(piece.column("text"))
        data = LOWER[data]
        held = piece.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        hashes, lengths = _text_words(data, at)
        self.words.add(hashes, np.repeat(~held, lengths))
        self.doc_ids += piece.column("doc_id").to_pylist()
        self.held.append(held)
        self.sizes.append(np.diff(at))
        self.texts.append(data.tobytes())
        self.size += len(data)

    def row(self) -> pa.RecordBatch:
        words, counts = self.words.total()
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().int >> 65]), pa.array([self.doc_ids], pa.list_(pa.int64())),
            pa.array([np.concatenate(self.held)], pa.list_(pa.bool_())),
            pa.array([np.concatenate(self.sizes)], pa.list_(pa.int32())),
            pa.array([_packed(b"".join(self.texts))], pa.binary()),
            pa.array([words], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))],
            names=["block", "doc_ids", "held_out", "sizes", "texts", "words", "counts"])


def _gather(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for piece in pieces(batch):
                block.add(piece)
                if block.size >= block_bytes:
                    yield block.row()
                    block = _Block()
        if block.doc_ids:
            yield block.row()
    return run


#: Text whose words or windows are held at a time, and different ones gathered before merging.
_RUN_BYTES, _GATHERED = 1 << 19, 1 << 19


def _runs(sizes: np.ndarray, texts: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A block's texts in runs of about ``_RUN_BYTES``.

    First text, last plus one, their bytes, and where each text starts in these.
    """
    at = np.append(0, np.cumsum(sizes, dtype=np.int64))
    data = np.frombuffer(_unpacked(texts, at[-1]), dtype=np.uint8)
    # The ends count too, so many empty texts are cut as well.
    piece = (at[1:] + np.arange(len(sizes))) // _RUN_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield a, b, data[at[a]:at[b]], at[a:b + 1] - at[a]


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's different windows and how often its training texts have them."""
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = batch.column("sizes")[row].values.to_numpy()
            held = batch.column("held_out")[row].values.to_numpy(zero_copy_only=False)
            tally = _Tally()
            for a, b, data, at in _runs(sizes, batch.column("texts")[row].as_py()):
                tally.add(windows(data, at), np.repeat(~held[a:b].astype(bool), np.diff(at) + 1))
            keys, n = tally.total()
            yield pa.RecordBatch.from_arrays([
                pa.repeat(batch.column("block")[row], len(keys)), pa.array(keys), pa.array(n)],
                names=["block", "window", "n"])


def score_documents(docs: DataFrame, held_out, settings: ScoringSettings = ScoringSettings()
                    ) -> DataFrame:
    """Scores of every row of ``docs (doc_id, text)``; rows where ``held_out`` holds teach nothing.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: the log10 probability of the lower-cased words and the text's end
    by smoothed word frequencies, and of all bytes of the lower-cased text and its
    end by the byte model.  A null or empty text is its end alone.  Null ids and repeated rows are scored like other rows;
    where ``held_out`` is null, the row is learnt from.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "scoring")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("string").alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = space.store(source.mapInArrow(_gather(settings.block_bytes), _BLOCK), "blocks",
                         maxRecordsPerFile=1)
    used = blocks.select("block", F.inline(F.arrays_zip(
        F.col("words").alias("word"), F.col("counts").alias("n"))))
    words = space.store(used.groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                 F.count_if(F.col("n") > 0)).first()
    seen = space.store(blocks.select("block", "held_out", "sizes", "texts").mapInArrow(
        _count_windows, "block long, window long, n long"), "windows")
    scores = window_scores(seen.groupBy("window").agg(F.sum("n").alias("n")), space)
    sent = used.select("block", "word").join(words, "word").select(
        "block", F.col("word").alias("key"), "n", F.lit(None).cast("double").alias("score")
    ).unionByName(seen.select("block", "window").join(scores, "window").select(
        "block", F.col("window").alias("key"), F.lit(0).cast("long").alias("n"), "score"))

    def summed(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        key, n, score = (sent[c].to_numpy() for c in ("key", "n", "score"))
        is_word = np.isnan(score)
        word, window = pd.Index(key[is_word]), pd.Index(key[~is_word])
        n, score = n[is_word], score[~is_word]
        known, base = n > 0, np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        found = []
        for _, _, data, at in _runs(np.asarray(row["sizes"], dtype=np.int64), row["texts"]):
            hashes, lengths = _text_words(data, at)
            place, starts = word.get_indexer(hashes), np.cumsum(lengths) - lengths
            found.append((lengths, np.add.reduceat(known[place].astype(np.int64), starts),
                          np.add.reduceat(base[place], starts),
                          np.add.reduceat(score[window.get_indexer(windows(data, at))],
                                          at[:-1] + np.arange(len(lengths)))))
        lengths, n_known, base_score, scores = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), dtype="Int64"),
            "held_out": np.asarray(row["held_out"], dtype=bool), "n_tokens": lengths,
            "n_known": n_known, "train_tokens": tokens, "base_score": base_score,
            "score": scores})

    texts = blocks.select(F.col("block").alias("own_block"), "doc_ids", "held_out", "sizes",
                          "texts")
    return texts.groupBy("own_block").cogroup(sent.groupBy("block")).applyInPandas(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores; a fifth of the documents, chosen by id, is held out."""
    return score_documents(read_table(spark, data_dir, "documents"),
                           F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
