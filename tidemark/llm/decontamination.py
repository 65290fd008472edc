"""Documents that repeat benchmark items, found by latent semantic search.

Words are hashed to features and weighted by how few different texts have them.
A randomised singular value decomposition, summed up over the tasks, gives each
feature a short vector.  A window's vector is the sum of its words' vectors, so
a window that holds an item points the same way even if words were changed or
moved.  Every window of every document is compared with every item; what comes
close is confirmed on the words themselves: by the longest common subsequence,
and for paraphrases also by the item's end, where its answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import hashed_words, pieces
from tidemark.session import Workspace
from tidemark.sources.tables import read_table

FEATURES = 1 << 14
#: Words between the starts of neighbouring windows.
STEP = 8


@dataclass(frozen=True)
class DecontaminationSettings:
    dimensions: int = 128
    #: Items that one pass over the documents looks for.
    block_items: int = 4096
    least_cosine: float = 0.6
    #: Shares of an item's words that a document has in the same order.
    copied: float = 0.85
    paraphrased: float = 0.7


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each feature; the number after the last feature counts all texts."""
    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for batch in batches:
        for piece in pieces(batch):
            hashes, at = hashed_words(piece.column("text"))
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            total[:FEATURES] += np.bincount(
                np.unique(text * FEATURES + _features(hashes)) % FEATURES, minlength=FEATURES)
            total[FEATURES] += piece.num_rows
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["f", "n"])


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def _passages(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words, and where each text's next ``words`` words begin."""
    hashes, at = hashed_words(texts)
    features = _features(hashes)
    starts = [np.arange(a, b, words) for a, b in zip(at[:-1], at[1:], strict=True) if b > a]
    return features, np.concatenate(starts) if starts else np.zeros(0, np.int64)


def _sums(table: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the rows that each passage's words have in ``table``."""
    ends = np.append(starts[1:], len(features))
    total = table.take(features[starts], axis=0)
    for k in range(1, int((ends - starts).max())):
        more = np.flatnonzero(starts + k < ends)
        total[more] += table.take(features[starts[more] + k], axis=0)
    return total


def _summed(texts: DataFrame, function, shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices ``function(features, passage starts)`` over all texts.

    The function returns its matrix transposed, so that long columns are filled in one run.
    Tasks send the rows that they have; Spark adds them up by row number, so the
    driver gets one matrix however many tasks there are.
    """
    def rows(total: np.ndarray, kind: str) -> pa.RecordBatch:
        seen = np.flatnonzero(total.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(
            [row.tobytes() for row in total[seen].astype(kind)], pa.binary())],
            names=["row", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[::-1])
        for batch in batches:
            for piece in pieces(batch):
                features, starts = _passages(piece.column("text"), 4 * STEP)
                if len(starts):
                    total += function(features, starts)
        yield rows(np.ascontiguousarray(total.T), "<f4")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row, part in zip(batch.column("row").to_pylist(), batch.column("part"),
                                 strict=True):
                total[row] += np.frombuffer(part.as_buffer(), "<f4")
        yield rows(total, "<f8")

    total = np.zeros(shape)
    for row, part in texts.mapInArrow(run, "row long, part binary").repartition("row").mapInArrow(
            add, "row long, part binary").toLocalIterator():
        total[row] = np.frombuffer(part, "<f8")
    return total


def word_vectors(texts: DataFrame, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """A whitened vector for each feature, by randomised decomposition of the passages.

    Two passes over ``texts (text)``: the first multiplies the passages with a
    random matrix and back, which gives a basis of their strongest directions;
    the second finds how strong each direction in that basis is.
    """
    width = dimensions + 8
    made = []

    def range_of(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not made:
            # Each task draws the same numbers, which is cheaper than sending them.
            random = np.random.default_rng(0).standard_normal((FEATURES, width), np.float32)
            made.append(random * weights[:, None].astype(np.float32))
        seen = _sums(made[0], features, starts)
        passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        out = np.empty((width, FEATURES))
        for i, column in enumerate(np.ascontiguousarray(seen.T, dtype=np.float64)):
            np.multiply(np.bincount(features, column.take(passage), FEATURES), weights, out=out[i])
        return out

    rough = _summed(texts, range_of, (FEATURES, width))
    if not rough.any():
        return np.zeros((FEATURES, dimensions), np.float32)
    basis = (np.linalg.qr(rough)[0] * weights[:, None]).astype(np.float32)

    def strength(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        seen = _sums(basis, features, starts)
        return seen.T @ seen

    values, vectors = np.linalg.eigh(_summed(texts, strength, (width, width)))
    values, vectors = values[-dimensions:], vectors[:, -dimensions:]
    # Few passages have fewer directions than asked for; the rest is rounding noise.
    real = values > values[-1] * 1e-6
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)
    return (basis @ vectors * scale).astype(np.float32)


class Items:
    """Benchmark items ready to be compared: vectors by window length, and words as bits."""

    def __init__(self, ids: list[int], texts: pa.Array, vectors: np.ndarray):
        hashes, at = hashed_words(texts)
        self.words = {}
        by_length: dict[int, list[int]] = {}
        rows = []
        for i, a, b in zip(ids, at[:-1].tolist(), at[1:].tolist(), strict=True):
            if a == b:
                continue
            own: dict[int, int] = {}
            for bit, h in enumerate(hashes[a:b].tolist()):
                own[h] = own.get(h, 0) | 1 << bit
            self.words[i] = (b - a, own)
            # So many steps hold the item wherever it starts.
            by_length.setdefault(-(-(b - a + STEP - 1) // STEP), []).append(len(rows))
            vector = vectors[_features(hashes[a:b])].sum(axis=0)
            rows.append((i, vector / max(float(np.linalg.norm(vector)), 1e-12)))
        self.by_length = {
            steps: (np.array([rows[r][0] for r in own]), np.stack([rows[r][1] for r in own]).T)
            for steps, own in sorted(by_length.items())}


def common_words(item: dict[int, int], length: int, words: list[int]) -> int:
    """Bits of the item's words that a longest common subsequence with ``words`` uses."""
    free = every = (1 << length) - 1
    for word in words:
        if word in item:
            hit = free & item[word]
            free = (free + hit | free - hit) & every
    return every & ~free


def _search(vectors, items, settings: DecontaminationSettings):
    def confirmed(item_id: int, words: list[int]) -> tuple[float, bool]:
        length, item = items.value.words[item_id]
        # A common subsequence can't be longer than the item's words found in any order.
        share = sum(map(int.bit_count, map(item.get, item.keys() & words))) / length
        if share < settings.paraphrased:
            return share, False
        share = common_words(item, length, words).bit_count() / length
        if share >= settings.copied or share < settings.paraphrased:
            return share, share >= settings.copied
        end = length - max(1, length // 4)
        answer = {h: bits >> end for h, bits in item.items() if bits >> end}
        kept = common_words(answer, length - end, words).bit_count()
        return share, kept == length - end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(items.value.by_length, default=0)
        # The last row stands for no word.
        table = np.concatenate([vectors.value, np.zeros_like(vectors.value[:1])])
        for batch in batches:
            found = []
            for piece in pieces(batch):
                hashes, at = hashed_words(piece.column("text"))
                if not len(hashes) or not most:
                    continue
                # Sums of STEP words, with room between the texts for windows that reach beyond.
                steps = -(-np.diff(at) // STEP)
                first = np.cumsum(steps + most) - steps - most
                text = np.repeat(np.arange(len(steps)), steps)
                within = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
                row = first[text] + within
                place = np.full((int(steps.sum() + most * (len(steps) + 1)), STEP), FEATURES)
                word = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))
                place[np.repeat(first, np.diff(at)) + word // STEP, word % STEP] = _features(hashes)
                sums = table.take(place[:, 0], axis=0)
                for k in range(1, STEP):
                    sums += table.take(place[:, k], axis=0)
                listed = hashes.tolist()
                start_of = np.full(len(place), -1)
                start_of[row] = np.arange(len(row))
                window, length = sums.copy(), 1
                for size, (ids, targets) in items.value.by_length.items():
                    while length < size:
                        window[:-length] += sums[length:]
                        length += 1
                    near = window @ targets
                    norm = np.sqrt(np.einsum("ij,ij->i", window, window))
                    for w, i in zip(*np.nonzero(near >= settings.least_cosine
                                                * np.maximum(norm, 1e-12)[:, None]), strict=True):
                        if (own := start_of[w]) < 0:
                            continue
                        t = text[own]
                        start = max(at[t], at[t] + (within[own] - 1) * STEP)
                        share, leaks = confirmed(int(ids[i]), listed[start:min(
                            at[t + 1], start + (size + 2) * STEP)])
                        if leaks:
                            found.append((piece.column("doc_id")[int(t)].as_py(), int(ids[i]),
                                          int(start - at[t]), float(near[w, i] / norm[w]), share))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)],
                names=["doc_id", "item_id", "word", "cosine", "share"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    settings: DecontaminationSettings = DecontaminationSettings()) -> DataFrame:
    """``doc_id, item_id, word, cosine, share`` for every item that a document repeats.

    ``word`` is about where the item starts, ``share`` how much of it is there in
    the same order.  Null and empty texts repeat nothing.  Rows with the same
    document and item ids count once.  Documents without an id are searched and
    reported with a null id.  Items without an id are left out.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "decontamination")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("string").alias("text"))
    items = space.store(benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .filter("item_id is not null and text is not null").withColumn(
            "block", F.floor((F.row_number().over(Window.orderBy("item_id")) - 1)
                             / settings.block_items)), "items")
    counts = np.zeros(FEATURES + 1)
    # Copies count once, so a text that is copied often keeps its weight; no word has weight 0.
    for f, n in source.select("text").distinct().mapInArrow(
            _text_counts, "f long, n long").groupBy("f").agg(F.sum("n")).collect():
        counts[f] = n
    weights = np.log1p((counts[FEATURES] + 1) / (counts[:FEATURES] + 1))
    vectors = word_vectors(source.select("text").unionByName(items.select("text")), weights,
                           settings.dimensions)
    shared = spark.sparkContext.broadcast(vectors)
    leaks = []
    for block in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        rows = items.filter(F.col("block") == block).toPandas()
        ready = spark.sparkContext.broadcast(Items(
            rows["item_id"].tolist(), pa.array(rows["text"], pa.string()), vectors))
        leaks.append(source.mapInArrow(
            _search(shared, ready, settings),
            "doc_id long, item_id long, word long, cosine double, share double"))
    every = leaks[0]
    for more in leaks[1:]:
        every = every.unionByName(more)
    return every.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("share", "cosine", "word")).alias("best")).select(
        "doc_id", "item_id", "best.word", "best.cosine", "best.share")


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "benchmark"))
