"""Merging into a feature table stored by row hash."""

from __future__ import annotations
from tidemark.plans import cleaning
from tidemark.session import work_dir
from tidemark.sources import tables
from tidemark.sources.feature_store import HASH_COLUMN, FeatureStore, row_hash


def test_merge_adds_rows_once_and_leaves_the_stored_table_in_place(spark, small_dir):
    root = work_dir(spark, "feature-store-test")
    rows = cleaning.feature_table(spark, small_dir, tables.batch(spark, small_dir))
    store = FeatureStore(spark, root, buckets=4)
    assert store.merge(rows.limit(0)) == 0 and store.read().count() == 0
    assert store.merge(rows.unionByName(rows)) == rows.count()
    # Another session has to register the folder by itself.
    spark.sql(f"DROP TABLE {store.table}")
    again = FeatureStore(spark, root, buckets=4)
    assert again.merge(rows) == 0 and again.read().count() == rows.count()

    hashed = rows.withColumn(HASH_COLUMN, row_hash()).hint("merge")
    plan = again.held(hashed)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("SortMergeJoin"):].split("Exchange")[0]
    assert again.table in stored_side and "Bucketed: true" in stored_side
