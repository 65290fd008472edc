"""Fixity audit of archive replicas with hash trees over offset ranges.

Each record's bytes are hashed.  Records whose offset falls into the same range
form a leaf range, 16 neighbouring ranges form the next one, and so on up to
one root for each archive.  Replicas are compared from the roots down; only
ranges that differ are opened, so an audit of sound copies stops at the roots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import Workspace


@dataclass(frozen=True)
class FixitySettings:
    #: Bytes of an archive that one leaf range covers.
    range_bytes: int = 1 << 20
    #: Ranges under one node of the next level, as a power of two.
    fan_bits: int = 4


def record_hashes(records: DataFrame, settings: FixitySettings) -> DataFrame:
    """``archive, record_offset, record_hash`` and the leaf range of each record."""
    offset = F.coalesce(F.col("record_offset").cast("long"), F.lit(-1))
    return records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        offset.alias("record_offset"),
        F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256).alias("record_hash"),
        F.floor(offset / settings.range_bytes).alias("node"))


def _joined(order: str, digest: str) -> Column:
    """The hash of the rows' hashes in the given order."""
    rows = F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("at"), F.col(digest).alias("digest"))))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(
        ":", r["at"].cast("string"), r["digest"])), ","), 256).alias("hash")


def _levels(hashed: DataFrame, top: int, settings: FixitySettings) -> list[DataFrame]:
    """The tree's levels, leaf ranges first, each made from the one below."""
    levels = [hashed.groupBy("archive", "node").agg(_joined("record_offset", "record_hash"))]
    for _ in range(top):
        levels.append(levels[-1].groupBy(
            "archive", F.shiftright("node", settings.fan_bits).alias("parent")).agg(
            _joined("node", "hash")).withColumnRenamed("parent", "node"))
    return levels


def damaged_records(original: DataFrame, replica: DataFrame,
                    settings: FixitySettings = FixitySettings()) -> DataFrame:
    """Where a replica differs: ``archive, record_offset, damage``.

    Both tables hold ``archive, record_offset, content``; ``damage`` is
    ``changed``, ``missing`` or ``extra``.  A null content hashes like an empty
    one, a null archive like an empty name and a null offset like -1.  Records
    that repeat an offset are compared as one set.
    """
    space = Workspace(original.sparkSession, "fixity")
    sides = [space.store(record_hashes(side, settings), name)
             for side, name in ((original, "original"), (replica, "replica"))]
    last = max(side.agg(F.max("node")).first()[0] or 0 for side in sides)
    top = -(-max(int(last), 0).bit_length() // settings.fan_bits)
    trees = [[space.store(level, f"{name}-{i}") for i, level in enumerate(_levels(
        side, top, settings))] for side, name in zip(sides, ("original", "replica"), strict=True)]
    suspects = None
    for level in range(top, -1, -1):
        ours, theirs = (tree[level] for tree in trees)
        if suspects is not None:
            # Only what lies under a differing range is compared.
            above = suspects.select("archive", F.col("node").alias("parent"))
            ours, theirs = (side.withColumn("parent", F.shiftright("node", settings.fan_bits))
                            .join(above, ["archive", "parent"], "left_semi")
                            for side in (ours, theirs))
        suspects = space.store(
            ours.select("archive", "node", "hash").join(
                theirs.select("archive", "node", F.col("hash").alias("other")),
                ["archive", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other")))
            .select("archive", "node"), f"suspects-{level}")

    def opened(side: DataFrame, name: str) -> DataFrame:
        return side.join(suspects, ["archive", "node"], "left_semi").groupBy(
            "archive", "record_offset").agg(F.sort_array(F.collect_list("record_hash")).alias(name))

    return opened(sides[0], "ours").join(
        opened(sides[1], "theirs"), ["archive", "record_offset"], "full").filter(
        ~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        "archive", "record_offset", F.when(F.col("theirs").isNull(), "missing").when(
            F.col("ours").isNull(), "extra").otherwise("changed").alias("damage"))
