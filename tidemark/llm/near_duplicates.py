"""Near-duplicate documents by SuperMinHash, banding, exact checks and union-find.

Documents with the same shingle set form one class, and only a class's smallest
id goes on.  Classes that share a band of signature slots are candidates.  A
bucket of candidates is not expanded into pairs: its members are first checked
against a few pivots, above all the member that shares most buckets with others.
Members that end up in that pivot's component need no further check; what is left over
is compared only with texts that share one of its rarest shingles.  Every link
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.superminhash import SLOTS, band_keys, signatures, sketch
from tidemark.llm.text import pieces, shingle_sets
from tidemark.session import Workspace
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``words`` a shingle; texts are linked from ``percent`` similarity on.

    With 64 bands of 8 slots, a pair at 80% meets in no band with a chance of
    8 in a million; each further percent of similarity makes that rarer.
    """

    words: int = 5
    percent: int = 80
    band_rows: int = 8
    #: Tasks that share the comparisons of one pivot.
    pivot_tasks: int = 64
    #: Pivots of a bucket besides the one that shares most buckets.
    more_pivots: int = 4


def _described(words: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), words)
                marks = signatures(sets)
                keys = band_keys(marks, band_rows)
                empty = np.array([not len(s) for s in sets], dtype=bool)
                per_row = np.where(empty, 0, keys.shape[1])
                starts = pa.array(np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32))
                bits = sketch(marks)
                yield pa.RecordBatch.from_arrays([
                    piece.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                             pa.binary()),
                    pa.ListArray.from_arrays(starts, pa.array(
                        keys[~empty].reshape(-1).view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bits.shape[1]),
                        pa.array(bits.reshape(-1)))],
                    names=["id", "n_shingles", "digest", "bands", "sketch"])
    return run


_DESCRIBED = ("id long, n_shingles long, digest binary, bands array<bigint>, "
              "sketch array<bigint>")


def _confirmed(words: int, percent: int):
    """Compare each row with the pivot row that comes before it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for piece in pieces(pa.RecordBatch.from_pandas(batch, preserve_index=False)):
                sets = shingle_sets(piece.column("text"), words)
                for a, b, other in zip(piece.column("pivot").to_pylist(),
                                       piece.column("id").to_pylist(), sets, strict=True):
                    if a == b:
                        pivot, own = a, other
                    elif a == pivot:
                        least = percent * max(len(own), len(other))
                        if 100 * min(len(own), len(other)) < least:
                            continue
                        both = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * both >= percent * (len(own) + len(other) - both):
                            found.append((a, b))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _confirm(pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The ``(pivot, id)`` pairs whose full shingle sets are similar enough.

    A pivot's pairs are spread over several tasks, each with the pivot's text.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(settings.pivot_tasks)).cast("int")
    pairs = pairs.select("pivot", "id", salt.alias("salt"))
    rows = pairs.unionByName(
        pairs.select("pivot", F.col("pivot").alias("id"), "salt").distinct())
    return (rows.join(texts, "id")
            .repartition("pivot", "salt")
            .sortWithinPartitions("pivot", "salt", F.col("id") != F.col("pivot"))
            .select("pivot", "id", "text")
            .mapInPandas(_confirmed(settings.words, settings.percent), "a long, b long"))


def _shingle_rows(words: int):
    """One row for each different shingle of each text; ``text`` tells rows of one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), words)
                sizes = np.array([len(s) for s in sets])
                digests = np.array([int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(),
                                                   "little", signed=True) for s in sets])
                ids = piece.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(digests, sizes)),
                    pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate(sets).view(np.int64))],
                    names=["id", "text", "size", "shingle"])
    return run


def _sharing_rare(texts: DataFrame, waiting: DataFrame, settings: NearDuplicateSettings,
                  space: Workspace) -> DataFrame:
    """``(pivot, id)`` pairs of ``waiting (id, component, apart)`` that can still be similar.

    At least one of a pair is ``apart``, and the two are in different components.  Put all
    shingles in one order, rare ones first: two sets that are 80% alike share one of their first
    20%, and what follows it is long enough for the rest of what they share.  So texts that
    only have a common passage, or copies changed too much, never meet.  No link is lost.
    """
    percent = settings.percent
    rows = space.store(texts.join(waiting, "id", "left_semi").mapInArrow(
        _shingle_rows(settings.words), "id long, text long, size long, shingle long"), "shingles")
    known = rows.groupBy("shingle").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("id", "text").orderBy("texts", "shingle")
    first = (F.col("size") * (100 - percent) / 100).cast("long") + 1
    rare = space.store(rows.join(known, "shingle").withColumn("place", F.dense_rank().over(order))
                       .filter((F.col("place") <= first) & (F.col("texts") > 1))
                       .join(waiting, "id")
                       .select("shingle", "id", "component", "apart",
                               F.col("size").alias("n"),
                               (F.col("size") - F.col("place") + 1).alias("left")), "rare")
    own = rare.filter("apart").select(
        "shingle", F.col("id").alias("pivot"), F.col("component").alias("own_component"),
        F.col("n").alias("own_n"), F.col("left").alias("own_left"))
    return own.join(rare, "shingle").filter(
        (F.col("own_component") != F.col("component"))
        & (~F.col("apart") | (F.col("pivot") < F.col("id")))
        & (F.least("left", "own_left") * (100 + percent) >= (F.col("n") + F.col("own_n")) * percent)
    ).select("pivot", "id").distinct()


def _far_apart(a: str, b: str) -> Column:
    """Whether two sketches rule out a similarity of 80%.

    Slots then differ with a chance of a fifth, and a quarter of these agree in
    the two bits kept.  The bound lies 4.5 deviations above, which a pair just
    at 80% exceeds 3 times in a million.
    """
    words = SLOTS // 64
    chance = 0.2 * 3 / 4
    bound = SLOTS * chance + 4.5 * (SLOTS * chance * (1 - chance)) ** 0.5
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]).bitwiseOR(
        F.col(a)[words + i].bitwiseXOR(F.col(b)[words + i]))) for i in range(words)),
        F.lit(0)) > int(bound)


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings(),
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to; ``kept`` holds for
    that document alone.  A text without words (or null) is linked with
    nothing.  Rows that repeat an id count as one document.  A row without an
    id is linked with nothing and kept; its component is null.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").alias("text"))
    described = space.store(
        source.mapInArrow(_described(settings.words, settings.band_rows), _DESCRIBED), "described")
    named = described.filter("id is not null and n_shingles > 0")
    classes = space.store(named.groupBy("digest").agg(F.min("id").alias("id")), "classes")

    keyed = named.select("id", "digest", F.explode("bands").alias("band")).join(
        classes, ["id", "digest"], "left_semi").select("band", "id")
    met = keyed.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = space.store(keyed.join(met, "band"), "buckets")
    degree = buckets.groupBy("id").agg(F.sum("members").alias("degree"))
    # Further pivots come first in random orders of all documents, so neighbouring buckets
    # agree on them; they join what the first pivot is too far from.
    others = [F.min(F.struct(F.xxhash64("id", F.lit(i)), "id")).getField("id")
              for i in range(settings.more_pivots)]
    chosen = space.store(buckets.join(degree, "id").groupBy("band").agg(
        F.max(F.struct("degree", "id")).getField("id").alias("pivot"),
        F.array(*others).alias("more")), "pivots")
    stars = space.store(buckets.select("band", "id").join(
        chosen.select("band", "pivot"), "band"), "stars")
    compared = buckets.select("band", "id").join(chosen.select("band", F.explode(F.array_distinct(
        F.concat(F.array("pivot"), "more"))).alias("pivot")), "band")

    texts = space.store(source.filter("id is not null").join(
        buckets.select("id").distinct(), "id", "left_semi"), "texts")
    links = space.store(_confirm(
        compared.filter("id <> pivot").select("pivot", "id").distinct(), texts, settings), "links")

    parts = components(links, space, "parts").withColumnRenamed("node", "id")
    parts = space.store(parts, "pivot-parts")
    placed = stars.join(parts, "id", "left").select(
        "band", "pivot", "id", F.coalesce("component", "id").alias("component"))
    heads = placed.filter("id = pivot").select("band", F.col("component").alias("head"))
    mixed = placed.join(heads, "band")
    apart = F.col("component") != F.col("head")
    waiting = space.store(mixed.join(mixed.filter(apart).select("band").distinct(), "band", "left_semi")
                          .groupBy("id", "component").agg(F.max(apart).alias("apart")), "waiting")
    marks = named.select("id", "sketch")
    missed = (_sharing_rare(texts, waiting, settings, space)
              .join(marks, "id")
              .join(marks.select(F.col("id").alias("pivot"), F.col("sketch").alias("own_sketch")),
                    "pivot")
              .filter(~_far_apart("own_sketch", "sketch")).select("pivot", "id").distinct())
    late = space.store(_confirm(missed, texts, settings), "late-links")
    space.drop("stars", "buckets", "texts", "waiting", "shingles", "rare")

    final = components(links.unionByName(late).unionByName(
        named.join(classes.withColumnRenamed("id", "first"), "digest")
        .select(F.col("first").alias("a"), F.col("id").alias("b"))), space, "components")
    result = described.join(final.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
    return result


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their 4-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"),
                           NearDuplicateSettings(words=4))
