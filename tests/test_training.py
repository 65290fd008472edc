"""Training and scoring: exact sizes, registration, quality on the planted signal."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.operators import forest
from tidemark.plans import cleaning, training


def test_train_evaluate_sizes_and_version(spark, small_dir):
    row = training.train_evaluate(spark, small_dir).first()
    n = cleaning.feature_table(spark, small_dir).count()
    assert row["test_rows"] == math.ceil(0.2 * n)
    assert row["train_rows"] + row["test_rows"] == n
    runs = spark.read.parquet(f"{small_dir}/model_runs.parquet")
    top = runs.filter(F.col("model_name") == "subscriber churn classifier").agg(
        F.max("model_version")).first()[0]
    assert row["model_version"] == top + 1


def test_quality_at_scale_001(spark, medium_dir):
    row = training.train_evaluate(spark, medium_dir).first()
    assert row["accuracy"] >= 0.85
    assert row["accuracy"] >= row["majority_share"] + 0.03
    cm = {(r["label"], r["prediction"]): r["rows"]
          for r in training.confusion_matrix(spark, medium_dir).collect()}
    assert len(cm) == 4 and sum(cm.values()) == row["test_rows"]
    scored = training.batch_scoring(spark, medium_dir)
    share = scored.agg(F.avg((F.col("prediction") == F.col("Churn")).cast("double"))).first()[0]
    assert share >= 0.82
    ranks = {r["feature"]: r["rank"] for r in training.feature_importance(spark, medium_dir)
             .collect()}
    assert ranks["tenure"] <= 5 and ranks["Contract"] <= 5


def test_saved_model_predicts_like_the_fitted_one(spark, small_dir):
    row = training.model_roundtrip(spark, small_dir).first()
    assert row["n_equal"] == row["n_rows"] > 0


def test_retrain_gate_reports_one_row(spark, small_dir):
    rows = training.retrain_on_drift(spark, small_dir).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["action"] == "retrain") == r["drifted_any"]
    assert r["drifted_columns"] == sorted(r["drifted_columns"])


def test_the_forest_keeps_no_node_number_for_each_row_and_tree():
    """For 100 trees these numbers take more room than the rows themselves."""
    stages = forest.forest_pipeline().getStages()
    assert not stages[-1].getCacheNodeIds()


def test_the_forest_shuffles_its_input_once(spark, monkeypatch):
    """MLlib reads it several times; it is kept until the forest is fitted."""
    seen = []

    class Reader:
        def fit(self, data):
            seen.append((data, data.storageLevel.useDisk, data.count()))

    monkeypatch.setattr(forest, "forest_pipeline", lambda *_: Reader())
    forest.fit_forest(spark.range(5).select("id", (F.col("id") % 2).alias("y")), ["id"], "y")
    data, kept, rows = seen[0]
    assert kept and rows == 5
    assert not data.storageLevel.useDisk


def test_a_large_table_does_not_multiply_the_node_statistics(spark, monkeypatch):
    """Every partition shuffles its own statistics of all nodes in each pass."""
    seen = []

    class Reader:
        def fit(self, data):
            pass

    monkeypatch.setattr(forest, "forest_pipeline", lambda *_: Reader())
    monkeypatch.setattr(forest, "laid_out", lambda df, _, n: seen.append(n) or df)
    forest.fit_forest(spark.range(20_000_000).select("id", F.lit(1).alias("y")), ["id"], "y")
    assert seen == [32]
