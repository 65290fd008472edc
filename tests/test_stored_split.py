"""The kept split equals a new one after rows have joined."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import split
from tidemark.plans.stored_split import StoredSplit
from tidemark.session import work_dir
from tidemark.sources import tables

IDENTITY = ["customerID", "batch_id", "recorded_at"]


def counted(df):
    return Counter(map(tuple, df.select(*IDENTITY, "side").collect()))


def test_sides_equal_a_new_split(spark, odd_dir):
    kept = StoredSplit(spark, work_dir(spark, "kept"))
    past, batch = tables.history(spark, odd_dir), tables.batch(spark, odd_dir)
    kept.add(past, "history")
    before = counted(kept.sides())
    assert before == counted(split.exact_split(past.select(*IDENTITY), split.raw_row_key(past)))
    changes = kept.add(batch, "batch")
    after, both = counted(kept.sides()), past.unionByName(batch)
    assert after == counted(split.exact_split(both.select(*IDENTITY), split.raw_row_key(both)))
    for r in changes.collect():
        if r["old_side"]:
            before[(*r[:3], r["old_side"])] -= 1
        before[(*r[:3], r["side"])] += 1
    assert +before == after
    assert changes.filter("old_side is null").count() == batch.count()
    assert changes.filter("old_side is not null").select("side").distinct().count() <= 1
    # Once more: the same answer and nothing new.
    assert kept.add(batch, "batch").count() == changes.count()
    assert counted(kept.sides()) == after


@pytest.mark.parametrize("sizes", [(0, 3), (1, 1, 1), (400, 7, 1000)])
def test_copies_of_one_row(spark, sizes):
    kept = StoredSplit(spark, work_dir(spark, "copies"))
    total = 0
    for i, size in enumerate(sizes):
        rows = spark.range(size).select(
            F.lit("same").alias("customerID"), F.lit(1).cast("long").alias("batch_id"),
            F.timestamp_seconds(F.lit(0)).alias("recorded_at"))
        total += size
        tests = kept.sides().filter("side = 'test'").count()
        changes = kept.add(rows.repartition(3), str(i))
        assert kept.sides().groupBy("side").count().filter("side = 'test'").agg(
            F.coalesce(F.sum("count"), F.lit(0))).first()[0] == split.test_size(total, 0.2)
        moved = changes.filter("old_side is not null").count()
        assert moved <= abs(split.test_size(total, 0.2) - tests)
    with pytest.raises(ValueError, match="before later rows"):
        kept.add(rows, "0")
