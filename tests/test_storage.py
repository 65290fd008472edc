"""Sinks and sources: replacement, idempotent appends, CSV fidelity, logs and models."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.sources import  metrics, models, parquet_io, tables


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tidemark-io-")


def _multiset(df):
    # Rows are compared as text so that NaN equals NaN.
    return sorted(map(str, df.groupBy(*df.columns).count().collect()))


def test_parquet_replaces_earlier_contents(spark, small_dir):
    target = os.path.join(_scratch(), "t")
    spark.range(3).write.parquet(target)
    hist = tables.history(spark, small_dir)
    back = parquet_io.replace_parquet(hist, target)
    assert back.count() == hist.count() and back.columns == hist.columns
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0


def test_metrics_log_never_duplicates_a_run(spark, small_dir):
    path = os.path.join(_scratch(), "log")
    runs = tables.model_runs(spark, small_dir)
    metrics.seed_log(runs, path)
    before = metrics.read_log(spark, path).count()
    assert metrics.log_metric(spark, path, "e", 1, "accuracy", 0.5)
    assert not metrics.log_metric(spark, path, "e", 1, "accuracy", 0.9)
    log = metrics.read_log(spark, path)
    assert log.count() == before + 1
    assert log.filter(F.col("run_id") == 1).first()["value"] == 0.5


def test_model_versions_are_never_overwritten(spark):
    from tidemark.operators import forest
    df = spark.createDataFrame([(float(i % 2), float(i), i % 2) for i in range(40)],
                               "a double, b double, y int")
    model = forest.fit_forest(df, ["a", "b"], "y", forest.ForestSettings(num_trees=3, max_depth=3))
    root = _scratch()
    models.save_version(model, root, "m", 1, spark)
    with pytest.raises(models.VersionExistsError):
        models.save_version(model, root, "m", 1, spark)
    loaded = models.load_version(root, "m", 1)
    a = forest.predict(model, df).select("prediction").collect()
    b = forest.predict(loaded, df).select("prediction").collect()
    assert a == b
