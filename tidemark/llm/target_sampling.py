"""Documents drawn so that their words are spread as in a target text collection.

Words are hashed to buckets.  A bucket gains weight when the target uses it more
than the corpus does, and a document's weight is the sum over its words.  Random
noise that depends on the document's id is added, so that taking the highest scores
is drawing without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch gives a bracket
around it, exact counts show that the cutoff is inside or widen the bracket, and only
the scores in the bracket are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, buffers, pieces
from tidemark.session import Workspace
from tidemark.sources.tables import read_table

#: Letters and digits; every byte of a character beyond ASCII counts as a letter.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

_CHECKSUM = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)],
                     dtype=np.uint32)
#: Longer words are rare; their checksums are taken one by one.
_SHORT_WORD = 48


@dataclass(frozen=True)
class SamplingSettings:
    buckets: int = 10_000
    #: Features are runs of 1 up to this many words.
    longest_run: int = 1
    least_words: int = 20
    percent: int = 10
    seed: int = 2024
    #: The sketch is off by at most one in this many ranks.
    sketch_accuracy: int = 10_000


def _extend(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksums continued over the bytes from each start to its end."""
    state = ~sums
    size = ends - starts
    long = np.flatnonzero(size > _SHORT_WORD)
    left = np.flatnonzero(size <= _SHORT_WORD)
    for k in range(_SHORT_WORD):
        left = left[size[left] > k]
        if not len(left):
            break
        now = state[left]
        state[left] = _CHECKSUM[(now ^ data[starts[left] + k]) & 255] ^ (now >> 8)
    state = ~state
    for i in long.tolist():
        state[i] = zlib.crc32(data[starts[i]:ends[i]], int(sums[i]))
    return state


def feature_buckets(texts: pa.Array, settings: SamplingSettings) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features, the text each belongs to, and each text's number of words."""
    data, at = buffers(texts)
    # One byte between texts keeps their words apart.
    data = np.insert(LOWER[data], at[1:], 0)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = WORD_BYTE[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    text = np.searchsorted(at[1:] + np.arange(1, len(at)), starts, side="right")
    sums = _extend(np.zeros(len(starts), np.uint32), data, starts, ends)
    buckets, owners = [sums % settings.buckets], [text]
    for more in range(1, settings.longest_run):
        # A space, then the word that follows the run in the same text.
        last = np.flatnonzero(text[more:] == text[:-more]) if len(text) > more else text[:0]
        run = np.zeros(len(text), np.uint32)
        now = ~sums[last]
        run[last] = _extend(~(_CHECKSUM[(now ^ 32) & 255] ^ (now >> 8)), data,
                            starts[last + more], ends[last + more])
        sums = run
        buckets.append(sums[last] % settings.buckets)
        owners.append(text[last])
    return (np.concatenate(buckets).astype(np.int64), np.concatenate(owners),
            np.bincount(text, minlength=len(at) - 1))


def bucket_counts(texts: DataFrame, settings: SamplingSettings) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, dtype=np.int64)
        for batch in batches:
            for some in pieces(batch):
                total += np.bincount(feature_buckets(some.column("text"), settings)[0],
                                     minlength=settings.buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         names=["bucket", "n"])

    counts = np.zeros(settings.buckets, dtype=np.int64)
    # One row for each bucket.
    for bucket, n in texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
            counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and the corpus."""
    size = len(corpus)
    of_corpus, of_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weighted_documents(docs: DataFrame, gains: np.ndarray, settings: SamplingSettings) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document."""
    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch):
                buckets, text, words = feature_buckets(some.column("text"), settings)
                weight = np.zeros(some.num_rows, dtype=np.int64)
                np.add.at(weight, text, gains[buckets])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(words),
                     pa.array(np.bincount(text, minlength=some.num_rows)), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        weighted, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """A standard Gumbel number, in thousandths, that depends on the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def _ranked(rows: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``rows`` with ``rank`` from 1: highest score first, equal ones by id, no id last."""
    stored = space.store(rows.orderBy(
        F.col("score").desc(), F.col("doc_id").asc_nulls_last(), "row_no").withColumn(
        "place", F.monotonically_increasing_id()), name)
    # The upper bits of ``place`` number the sorted part, the lower 33 the row in it.
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    # One row for each part.
    return stored.withColumn("part", part).join(F.broadcast(begins), "part").withColumn(
        "rank", F.col("begin") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop(
        "part", "begin", "place")


def _bracket(scores: DataFrame, wanted: int, rows: int, accuracy: int) -> tuple[int, int, int]:
    """Lowest and highest score between which the ``wanted``-th highest lies.

    The third number counts the scores above the bracket.
    """
    share, margin = 1 - wanted / rows, 2 / accuracy
    while True:
        low, high = scores.agg(F.percentile_approx(
            "score", [max(share - margin, 0.0), min(share + margin, 1.0)], accuracy)).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, within = scores.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            return low, high, above
        margin *= 8


def sample_like_target(docs: DataFrame, target: DataFrame,
                       settings: SamplingSettings = SamplingSettings()) -> DataFrame:
    """Draw a share of ``docs (doc_id, text)`` that resembles ``target (text)``.

    Returns every row's ``doc_id, n_features, weight, score, rank``; ``rank`` counts the
    drawn rows from 1 by falling score and is null for the others.  A null or empty
    text has no features and weight 0.  Null ids all have the same noise.  Repeated rows
    are drawn like other rows, and other columns are ignored.  An empty target is one
    that uses all buckets alike.
    """
    space = Workspace(docs.sparkSession, "sampling")
    gains = bucket_gains(bucket_counts(docs, settings), bucket_counts(target, settings))
    scored = space.store(weighted_documents(docs, gains, settings).withColumn(
        "score", F.col("weight") + _noise(settings.seed)).withColumn(
        "row_no", F.monotonically_increasing_id()), "scores")
    long_enough = F.col("n_words") >= settings.least_words
    able = scored.filter(long_enough)
    rows = able.count()
    wanted = settings.percent * rows // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    low, high, above = _bracket(able, wanted, rows, settings.sketch_accuracy)
    last = _ranked(able.filter(F.col("score").between(low, high)).select(
        "score", "doc_id", "row_no"), space, "bracket").filter(
        F.col("rank") == wanted - above).first()

    def place(doc_id: Column, row_no: Column) -> Column:
        return F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"),
                        row_no.alias("row"))

    cutoff = place(F.lit(last["doc_id"]).cast("long"), F.lit(last["row_no"]).cast("long"))
    drawn = long_enough & ((F.col("score") > last["score"]) | (
        (F.col("score") == last["score"]) & (place(F.col("doc_id"), F.col("row_no")) <= cutoff)))
    return _ranked(scored.filter(drawn), space, "drawn").select(*shown, "rank").unionByName(
        scored.filter(~drawn).select(*shown, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are most like the benchmark's."""
    return sample_like_target(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
