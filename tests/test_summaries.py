"""Drift from stored counts, against the report that reads all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.plans import drift, summaries
from tidemark.schema import BATCH_COLUMN, WATCHED_COLUMNS
from tidemark.session import work_dir
from tidemark.sources import tables


def test_counts_give_the_report_of_all_rows(spark, small_dir):
    store = summaries.summary_store(spark, work_dir(spark, "counts"))
    past, batch = tables.history(spark, small_dir), tables.batch(spark, small_dir)
    store.replace_all(summaries.summarize(past))
    for _ in range(2):
        summaries.add_batch(store, batch)
    newest = batch.first()[BATCH_COLUMN]
    found = {r["feature"]: r for r in summaries.drift_of_batch(store, newest).collect()}
    expected = {r["feature"]: r for r in drift.drift_report(spark, small_dir).collect()}
    assert found.keys() == expected.keys() == set(WATCHED_COLUMNS)
    for feature, row in expected.items():
        assert found[feature]["psi"] == pytest.approx(row["psi"], rel=1e-9)
        assert found[feature][2:] == row[2:]


def test_counts_equal_plain_counting(spark, small_dir):
    found = summaries.drift_summaries(spark, small_dir).collect()
    rows = tables.history(spark, small_dir).unionByName(tables.batch(spark, small_dir))
    complete = cleaning.complete_rows(rows.drop("customerID")).select(
        BATCH_COLUMN, *WATCHED_COLUMNS).collect()
    expected = Counter((r[BATCH_COLUMN], c, float(r[c])) for r in complete for c in WATCHED_COLUMNS)
    assert {tuple(r)[:3]: r["rows"] for r in found} == expected and len(found) == len(expected)


def test_a_batch_without_complete_rows_loses_its_counts(spark, small_dir):
    store = summaries.summary_store(spark, work_dir(spark, "empty-batch"))
    batch = tables.batch(spark, small_dir)
    summaries.add_batch(store, batch)
    summaries.add_batch(store, batch.withColumn("gender", F.lit(None).cast("string")))
    assert store.read().count() == 0
