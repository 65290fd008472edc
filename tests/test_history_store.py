"""The history store: one-step publishing, stopped appends and repair."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.schema import SUBSCRIBER_SCHEMA
from tidemark.session import work_dir
from tidemark.sources.snapshots import SnapshotConflictError, SnapshotFolder


def multiset(df):
    # As text, so that NaN equals NaN.
    return Counter(map(str, df.collect()))


def rows(spark, batches):
    """Made-up subscriber rows: ``batches`` maps a batch_id to row names and their copies."""
    values = [(name, batch, None if name == "none" else float(len(name)))
              for batch, names in batches.items() for name, n in names.items() for _ in range(n)]
    some = spark.createDataFrame(values, "customerID string, batch_id long, MonthlyCharges double")
    return some.select(*(F.col(f.name) if f.name in some.columns else
                         F.lit(None).cast(f.dataType).alias(f.name) for f in SUBSCRIBER_SCHEMA))


def test_publishing_over_another_writers_snapshot_fails(spark):
    folder = SnapshotFolder(spark, work_dir(spark, "conflict"))
    start = folder.latest()
    folder.publish({"a": 1}, start)
    with pytest.raises(SnapshotConflictError):
        folder.publish({"b": 2}, start)
    folder.update(lambda held: held | {"b": 2})
    assert folder.latest().entries == {"a": 1, "b": 2}
