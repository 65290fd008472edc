"""Exact, reproducible train/test split that does not depend on partitioning.

Each row has a text key ``k``; ``h`` is the first 8 hex digits of
``md5('<seed>:<salt>:' || k)`` as an unsigned integer.  Rows are ordered by
``(h, k)`` and the first ``ceil(share * n)`` are the test side.  Rows with
equal keys are interchangeable.

A global sort or ``row_number`` would funnel every row through one task.
Instead the cut is found by successive counting rounds whose collected
results are bounded independently of the data size:

1. rows per top-16-bit bucket of ``h`` (at most 65,536 counts);
2. rows per ``h`` inside the bucket that holds the cut (at most 65,536);
3. a running count over the keys ``k`` at the single hash value ``h*`` holding
   the cut, of which one row is fetched.

The cut falls at ``(h*, k*)`` with ``r`` of the rows keyed ``k*`` still
needed.  When only some copies of ``k*`` are needed (a repeated key), those
rows are counted per input partition and each partition marks a quota of
its own copies, so even a key holding a third of the table never lands in
one task.

The input with its ``h`` is checkpointed once into the shared folder: the
counting rounds then read it instead of re-hashing the source, and the
per-partition marking sees the same rows in the same partitions however often
a task is retried.  ``k`` is longer than the row it is made of, so it is not
stored but made again for the few rows at ``h*``.  Callers select only
the columns they need before splitting, which keeps that copy small.

``fold_of`` gives the hash-modulo folds used for cross-validation, and
``share_split`` the shuffle-free approximate split ``u < share``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import md5_bucket32
from tidemark.functions.timeutil import epoch_micros
from tidemark.session import cut_lineage
from tidemark.schema import BATCH_COLUMN, CLEAN_COLUMNS, ID_COLUMN, LANDED_COLUMN

_BUCKET_BITS = 16


def raw_row_key(df: DataFrame) -> Column:
    """Key of a raw row: customerID (NULL as ''), batch_id and landing micros, '|'-joined."""
    return F.concat_ws("|", F.coalesce(F.col(ID_COLUMN), F.lit("")),
                       F.col(BATCH_COLUMN).cast("string"),
                       epoch_micros(LANDED_COLUMN).cast("string"))


def feature_row_key(columns: Sequence[str] = CLEAN_COLUMNS,
                    cents: Sequence[str] = ("MonthlyCharges", "TotalCharges")) -> Column:
    """Key of a feature-table row: its values as decimal text joined by '|'.

    The charges are written as ``round(value * 100)`` integers, so the key
    does not depend on how an engine prints floats.
    """
    parts = []
    for c in columns:
        if c in cents:
            parts.append(F.round(F.col(c).cast("double") * 100).cast("bigint").cast("string"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def test_size(n: int, share: float) -> int:
    """Size of the test side: ``ceil(share * n)``, computed in doubles."""
    return int(math.ceil(share * n))


def find_in_counts(counts: list[tuple], need: int):
    """First item at which the running count reaches ``need``; returns (item, before)."""
    before = 0
    for item, cnt in counts:
        if before + cnt >= need:
            return item, before
        before += cnt
    raise ValueError("cut beyond the table")


def exact_split(df: DataFrame, key: Column, share: float = 0.2, seed: int = 42,
                salt: str = "split", side: str = "side") -> DataFrame:
    """Add ``side`` = 'test' for the first ``ceil(share*n)`` rows by (h, k), else 'train'."""
    keyed = cut_lineage(df.withColumn("_h", md5_bucket32(key, seed, salt)))
    buckets = sorted((r[0], r[1]) for r in keyed.groupBy(
        F.shiftright("_h", 32 - _BUCKET_BITS).alias("b")).count().collect())
    n = sum(c for _, c in buckets)
    need = test_size(n, share)
    if need <= 0:
        return keyed.withColumn(side, F.lit("train")).drop("_h")
    if need >= n:
        return keyed.withColumn(side, F.lit("test")).drop("_h")
    bucket, before = find_in_counts(buckets, need)
    in_bucket = keyed.filter(F.shiftright("_h", 32 - _BUCKET_BITS) == bucket)
    hashes = sorted((r[0], r[1]) for r in in_bucket.groupBy("_h").count().collect())
    h_cut, before_h = find_in_counts(hashes, need - before)
    left = need - before - before_h
    at_hash = keyed.filter(F.col("_h") == h_cut).groupBy("_h", key.alias("_k")).agg(
        F.count(F.lit(1)).alias("copies"))
    cut = at_hash.withColumn("up_to", F.sum("copies").over(
        Window.partitionBy("_h").orderBy("_k"))).filter(F.col("up_to") >= left).agg(
        F.min(F.struct("_k", "copies", "up_to")).alias("cut")).first()["cut"]
    k_cut, copies = cut["_k"], cut["copies"]
    take = left - (cut["up_to"] - copies)
    is_test = ((F.col("_h") < F.lit(h_cut))
               | ((F.col("_h") == F.lit(h_cut)) & (key < F.lit(k_cut))))
    labelled = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    if take == copies:
        labelled = F.when(is_test | ((F.col("_h") == F.lit(h_cut)) & (key == F.lit(k_cut))),
                          F.lit("test")).otherwise(F.lit("train"))
        return keyed.withColumn(side, labelled).drop("_h")
    hot = (F.col("_h") == F.lit(h_cut)) & (key == F.lit(k_cut))
    rest = keyed.filter(~hot).withColumn(side, labelled)
    marked = _mark_copies(keyed.filter(hot), take, side)
    return rest.unionByName(marked).drop("_h")


def _mark_copies(hot: DataFrame, take: int, side: str) -> DataFrame:
    """Mark exactly ``take`` rows of ``hot`` (all copies of one key) as test.

    Copies are counted per input partition; partition ``p`` marks its first
    ``quota[p]`` copies.  Both passes number partitions with
    ``spark_partition_id()`` on the same deterministic input, so they agree,
    and a recomputed task marks the same rows.
    """
    numbered = hot.withColumn("_p", F.spark_partition_id())
    per_part = sorted((r[0], r[1]) for r in numbered.groupBy("_p").count().collect())
    quota, left = {}, take
    for p, cnt in per_part:
        quota[p] = min(cnt, left)
        left -= quota[p]
    schema = T.StructType(numbered.schema.fields
                          + [T.StructField(side, T.StringType(), False)])

    def mark(batches):
        remaining = None
        for pdf in batches:
            if len(pdf) == 0:
                pdf[side] = []
                yield pdf
                continue
            if remaining is None:
                remaining = quota.get(int(pdf["_p"].iloc[0]), 0)
            first = min(remaining, len(pdf))
            pdf[side] = ["test"] * first + ["train"] * (len(pdf) - first)
            remaining -= first
            yield pdf

    return numbered.mapInPandas(mark, schema).drop("_p")


def fold_of(key: Column, folds: int, seed: int = 42, salt: str = "fold") -> Column:
    """Fold number ``h mod folds`` of a row key."""
    return (md5_bucket32(key, seed, salt) % F.lit(folds)).cast("int")


def share_split(key: Column, share: float = 0.2, seed: int = 42, salt: str = "split") -> Column:
    """Shuffle-free approximate split: test when ``(h + 0.5) / 2^32 < share``."""
    u = (md5_bucket32(key, seed, salt).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 32))
    return F.when(u < F.lit(share), F.lit("test")).otherwise(F.lit("train"))
