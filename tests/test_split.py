"""The exact hash split: sizes, disjointness, partition independence, repeated keys."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import split


def _sides(df):
    return {r["side"]: r["count"] for r in df.groupBy("side").count().collect()}


def test_exact_sizes_on_the_history(spark, small_dir):
    from tidemark.sources import tables
    hist = tables.history(spark, small_dir)
    n = hist.count()
    sides = _sides(split.exact_split(hist, split.raw_row_key(hist)))
    assert sides["test"] == math.ceil(0.2 * n) and sides["train"] + sides["test"] == n


def test_membership_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = split.exact_split(df.coalesce(1), F.col("k")).filter("side = 'test'")
    b = split.exact_split(df.repartition(9), F.col("k")).filter("side = 'test'")
    assert sorted(r[0] for r in a.select("k").collect()) == \
        sorted(r[0] for r in b.select("k").collect())


def test_repeated_key_at_the_cut_is_split_exactly(spark):
    # 3000 copies of one key plus 2000 distinct keys; the cut falls inside the copies
    # for some seeds, so several seeds are tried.
    copies = spark.range(3000).select(F.lit("hot").alias("k"))
    others = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    df = copies.unionByName(others).repartition(6)
    for seed in range(6):
        out = split.exact_split(df, F.col("k"), seed=seed)
        assert _sides(out)["test"] == 1000


def test_share_split_is_shuffle_free(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    out = df.withColumn("side", split.share_split(F.col("k")))
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_folds_cover_every_row_once(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    counts = df.groupBy(split.fold_of(F.col("k"), 3).alias("f")).count().collect()
    assert sum(r["count"] for r in counts) == 3000 and len(counts) == 3


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(alphabet="abc", min_size=0, max_size=3), min_size=1, max_size=60),
       share=st.sampled_from([0.1, 0.2, 0.5, 0.9]), seed=st.integers(0, 5))
def test_split_sizes_on_generated_keys(spark, keys, share, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    out = split.exact_split(df, F.col("k"), share=share, seed=seed)
    sides = _sides(out)
    assert sides.get("test", 0) == math.ceil(share * len(keys))
    assert sides.get("test", 0) + sides.get("train", 0) == len(keys)


def test_the_stored_copy_holds_no_key_text(spark, monkeypatch):
    """The text of all values takes more room than the row."""
    stored = []
    monkeypatch.setattr(split, "cut_lineage", lambda df: stored.append(df.columns) or df)
    rows = spark.range(20).select(F.col("id").alias("v"))
    out = split.exact_split(rows, F.concat_ws("|", F.col("v").cast("string"), F.lit("x")))
    assert stored == [["v", "_h"]] and out.columns == ["v", "side"]
    assert out.filter("side = 'test'").count() == 4
