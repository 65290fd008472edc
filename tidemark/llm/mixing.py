"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words by its weight, but never more than a
few times its own size.  A document is then taken ``target / size`` times on
average.  The whole part of that number is certain; the fractions are rounded
in pairs: two documents trade probability, word for word, until one of them is
surely in or out.  What a source takes thus stays within one document of its
target.  Pairs are dealt in groups of bounded size, and what each group leaves
over meets again in the next level of a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import Workspace
from tidemark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Weights go to the sources in code-point order (null last), over and over."""

    weights: tuple[float, ...] = (5, 2, 1)
    #: No source is taken more often than this on average, and no document either.
    most_times: int = 3
    #: Documents that one step of the rounding tree sees together.
    group_rows: int = 4096
    seed: int = 17


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """``sizes (source, size)`` summed by source, with ``target`` words.

    A source above its limit gives the excess to the others by weight, until
    none is above.  Sorted by limit over weight, the capped sources come first,
    so the common level of the rest is the largest of the levels that follow
    from capping the first 0, 1, 2, ... of them.
    """
    total = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in settings.weights))
    ranked = (total
              .withColumn("source_no", (F.row_number().over(by_name) - 1).cast("long"))
              .withColumn("weight", F.get(weights, F.col("source_no") % len(settings.weights)))
              .withColumn("cap", F.col("source_size") * float(settings.most_times)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before),
                                                                 F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everywhere)
                                          * F.col("weight")))
            .select("source", "source_no", "source_size", "source_rows", "target"))


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


_ROUNDED = ("source_no long, bucket long, doc_id long, size long, chance double, draw double, "
            "extra int")


def _trade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Round the rows of each (source, bucket) in pairs; ``extra`` stays null for what is left."""
    group, held = None, None
    for batch in batches:
        done = []
        for row in batch[["source_no", "bucket", "doc_id", "size", "chance", "draw"]].astype(
                {"doc_id": object}).itertuples(index=False, name=None):
            source, bucket, doc, size, p, draw = row
            if (source, bucket) != group:
                if held:
                    done.append((*group, *held, None))
                group, held = (source, bucket), None
            if p <= 1e-12 or p >= 1 - 1e-12 or not size:
                done.append((*row, int(draw < p)))
                continue
            if not held:
                held = (doc, size, p, draw)
                continue
            other, other_size, q, other_draw = held
            # q may rise by up or fall by down; p moves by as many words the other way.
            up = min(1 - q, p * size / other_size)
            down = min(q, (1 - p) * size / other_size)
            move = up if draw * (up + down) < down else -down
            q, p = q + move, p - move * other_size / size
            held = None
            for one, one_size, chance, one_draw in ((other, other_size, q, other_draw),
                                                    (doc, size, p, draw)):
                if 1e-12 < chance < 1 - 1e-12:
                    held = (one, one_size, chance, one_draw)
                else:
                    done.append((source, bucket, one, one_size, chance, one_draw,
                                 int(chance > 0.5)))
        yield _frame(done)
    if held:
        yield _frame([(*group, *held, None)])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["source_no", "bucket", "doc_id", "size", "chance", "draw",
                                        "extra"])
    return frame.astype({"doc_id": "Int64", "extra": "Int32"})


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """How often the mix takes each row of ``docs (doc_id, text, source)``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``.  A
    null or empty text has no words and adds none.  Null ids and repeated rows
    are rounded like other rows.  The result depends on the rows alone, not on
    how they are partitioned.
    """
    space = Workspace(docs.sparkSession, "mixing")
    sized = space.store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    sources = space.store(source_targets(sized, settings), "sources")
    rate = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(settings.most_times)))).otherwise(0.0)
    same_source = F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("none")
    rated = sources.select("source_no", "source_rows", rate.alias("rate"), *same_source)
    buckets = F.ceil(F.col("source_rows") / settings.group_rows)
    waiting = sized.select("doc_id", "size", *same_source).join(rated, ["name", "none"]).select(
        "source_no", F.pmod(F.xxhash64("doc_id", "size"), buckets).alias("bucket"), "doc_id",
        "size", (F.col("rate") - F.floor("rate")).alias("chance"),
        _uniform("doc_id", "size", F.lit(settings.seed)).alias("draw"))
    most = sources.agg(F.max("source_rows")).first()[0] or 0
    decided, level = [], 0
    while True:
        dealt = (waiting.repartition("source_no", "bucket")
                 .sortWithinPartitions("source_no", "bucket", F.desc("size"), "draw", "doc_id")
                 .mapInPandas(_trade, _ROUNDED))
        rounded = space.store(dealt, f"level-{level}")
        decided.append(rounded.filter("extra is not null"))
        left = rounded.filter("extra is null")
        most = -(-most // settings.group_rows)
        if most <= 1:
            break
        level += 1
        waiting = left.drop("extra").withColumn(
            "bucket", F.floor(F.col("bucket") / settings.group_rows)).withColumn(
            "draw", _uniform("doc_id", "draw", F.lit(level)))
    decided.append(left.withColumn("extra", (
        _uniform("doc_id", "draw", F.lit(-1)) < F.col("chance")).cast("int")))
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    copies = (F.floor(rate) + F.col("extra")).cast("long")
    return every.select("source_no", "doc_id", "size", "extra").join(sources, "source_no").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
