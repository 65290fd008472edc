"""Growing a forest from counts: what is kept of a row, and the splits that are found."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidemark.operators import histogram_forest
from tidemark.operators.forest import ForestSettings, fit_forest, predict


def test_a_row_takes_the_same_room_for_any_number_of_trees(spark, monkeypatch):
    """Bag counts are drawn again when needed; kept for 100 trees they would fill the disk."""
    kept = []
    grow = histogram_forest.HistogramForestClassifier._grow

    def spy(self, chunks, *more):
        kept.append(chunks.agg(F.sum(F.length("codes"))).first()[0])
        return grow(self, chunks, *more)

    monkeypatch.setattr(histogram_forest.HistogramForestClassifier, "_grow", spy)
    rows = spark.range(500).select((F.col("id") % 7).alias("a"), (F.col("id") % 3).alias("b"),
                                   (F.col("id") % 7 > 3).cast("int").alias("y"))
    for trees in (1, 20):
        fit_forest(rows, ["a", "b"], "y", ForestSettings(num_trees=trees, max_depth=2))
    assert kept == [2 * 500, 2 * 500]


def test_classes_are_told_apart_where_their_values_part(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 100 / 8).alias("a"), F.lit(1.0).alias("same"),
        F.when(F.col("id") % 100 <= 20, 0).when(F.col("id") % 100 <= 60, 2).otherwise(1).alias("y"))
    settings = ForestSettings(num_trees=5, max_depth=6, max_bins=100)
    model = fit_forest(rows, ["a", "same"], "y", settings)
    assert predict(model, rows).filter("prediction != y").isEmpty()
    shares = model.transform(rows.filter("y = 2").limit(1)).select(vector_to_array("probability"))
    assert shares.first()[0] == [0.0, 0.0, 1.0]
    assert model.stages[-1].featureImportances.toArray().tolist() == [1.0, 0.0]
    assert {tree.numNodes for tree in model.stages[-1].trees} == {5}


def test_bag_counts_are_those_of_a_bootstrap_sample():
    counts = histogram_forest._BAG_COUNTS
    assert abs(counts.mean() - 1) < 1e-3 and abs(counts.var() - 1) < 1e-2
    assert abs(np.mean(counts == 0) - np.exp(-1)) < 1e-4
