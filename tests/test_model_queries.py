"""Forest queries without reference SQL: sizes, consistency and held-out quality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.plans import cleaning, drift, training
from tidemark.schema import FEATURE_COLUMNS


def test_forest_description(spark, medium_dir):
    row = training.forest_train(spark, medium_dir).first()
    assert (row["num_trees"], row["num_features"], row["num_classes"]) == (100, 19, 2)
    assert row["total_nodes"] >= 100 and row["train_accuracy"] >= 0.85
    n = cleaning.feature_table(spark, medium_dir).count()
    assert row["train_rows"] == n - math.ceil(0.2 * n)


def test_predictions_cover_the_test_side(spark, medium_dir):
    pred = training.forest_predict(spark, medium_dir)
    n = cleaning.feature_table(spark, medium_dir).count()
    stats = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("probability") < 0) | (F.col("probability") > 1)).alias("bad_p"),
        F.count_if((F.col("probability") > 0.5) & (F.col("prediction") != 1)).alias("bad_1"),
        F.count_if((F.col("probability") < 0.5) & (F.col("prediction") != 0)).alias("bad_0"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.min(F.size("features")).alias("width")).first()
    assert stats["rows"] == math.ceil(0.2 * n)
    assert stats["bad_p"] == stats["bad_1"] == stats["bad_0"] == 0
    assert stats["acc"] >= 0.85 and stats["width"] == len(FEATURE_COLUMNS)


def test_class_metrics_bars(spark, medium_dir):
    rows = {r["class"]: r for r in training.class_metrics(spark, medium_dir).collect()}
    n = cleaning.feature_table(spark, medium_dir).count()
    assert rows[0]["support"] + rows[1]["support"] == math.ceil(0.2 * n)
    weighted = sum(r["support"] * r["f1"] for r in rows.values()) / math.ceil(0.2 * n)
    assert weighted >= 0.83 and rows[0]["recall"] >= 0.88


def test_accuracy_per_batch_bar(spark, medium_dir):
    rows = training.accuracy_per_batch(spark, medium_dir).collect()
    assert rows and all(r["accuracy"] >= 0.80 for r in rows if r["rows"] >= 200)
    assert all(r["correct"] <= r["rows"] for r in rows)


def test_refresh_with_current_trains_on_the_clean_union(spark, small_dir):
    from tidemark.sources import tables
    row = training.refresh_model_with_current(spark, small_dir).first()
    both = tables.history(spark, small_dir).unionByName(tables.batch(spark, small_dir))
    n = cleaning.feature_table(spark, small_dir, both).count()
    assert row["train_rows"] + row["test_rows"] == n
    assert row["test_rows"] == math.ceil(0.2 * n)


def test_cross_validation_folds_partition_the_table(spark, small_dir):
    rows = training.forest_cross_validate(spark, small_dir).collect()
    n = cleaning.feature_table(spark, small_dir).count()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2]
    assert sum(r["test_rows"] for r in rows) == n
    assert all(r["train_rows"] + r["test_rows"] == n for r in rows)


def test_planted_price_shift_trips_the_check(spark, small_dir):
    from tidemark.operators import cleaning as ops
    from tidemark.operators import psi
    from tidemark.schema import CLEAN_COLUMNS, WATCHED_COLUMNS
    from tidemark.sources import tables
    got = {r["feature"]: r for r in drift.drift_injection_trip(spark, small_dir).collect()}
    assert got["MonthlyCharges"]["status"] == "ok" and got["MonthlyCharges"]["drifted"]
    hist = ops.complete_rows(tables.history(spark, small_dir), CLEAN_COLUMNS)
    day = hist.filter(F.col("batch_id") == drift.INJECTION_BATCH).select(*CLEAN_COLUMNS)
    plain = {r["feature"]: r for r in psi.drift_report(
        hist.select(*CLEAN_COLUMNS), day, WATCHED_COLUMNS).collect()}
    for f in ("SeniorCitizen", "tenure"):
        assert got[f]["psi"] == plain[f]["psi"] and got[f]["status"] == plain[f]["status"]
