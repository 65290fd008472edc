"""Incomplete files, odd numbers, and the forest's independence of how rows lie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.casting import number_of
from tidemark.operators.forest import ForestSettings, fit_forest
from tidemark.operators.schema_ops import MissingColumnsError
from tidemark.plans import drift
from tidemark.sources import tables


def test_a_batch_file_without_a_column_fails(spark, small_dir, tmp_path):
    tables.batch(spark, small_dir).drop("tenure").write.parquet(
        f"{tmp_path}/subscriber_batch.parquet")
    with pytest.raises(MissingColumnsError, match="tenure"):
        tables.batch(spark, str(tmp_path))


def test_forest_is_the_same_for_any_layout(spark):
    rows = spark.range(600).select(
        (F.col("id") % 7).alias("a"), (F.xxhash64("id") % 11).alias("b"),
        ((F.col("id") % 7 > 3) != (F.xxhash64("id") % 5 == 0)).cast("int").alias("label"))
    settings = ForestSettings(num_trees=5, max_depth=4, candidates="auto", least_partitions=4)
    trees = {fit_forest(layout, ["a", "b"], "label", settings).stages[-1].toDebugString.split(
        "\n", 1)[1] for layout in (rows, rows.repartition(9), rows.orderBy(F.desc("b")).coalesce(1))}
    assert len(trees) == 1


def test_infinity_survives_the_cast_of_numbers(spark):
    df = spark.createDataFrame([(float("inf"), "1e3"), (1.5, " ")], "x double, t string")
    assert [tuple(r) for r in df.select(number_of(df, "x"), number_of(df, "t")).collect()] == [
        (float("inf"), 1000.0), (1.5, None)]


def test_charge_drift_counts_what_it_cannot_compare(spark, small_dir):
    history = tables.history(spark, small_dir)
    total = F.col("TotalCharges")
    number = total.rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")
    missing = total.isNull() | total.rlike(r"^\s*NaN\s*$")
    expected = history.agg(F.count_if(missing), F.count_if(~missing & ~number)).first()
    found = {r["feature"]: r for r in drift.charge_drift(spark, small_dir).collect()}
    row = found["TotalCharges"]
    assert (row["baseline_missing"], row["baseline_unparsed"]) == tuple(expected)
    assert found["MonthlyCharges"]["baseline_unparsed"] == 0
    assert all(r["psi"] is not None and r["status"] != "null_in_baseline" for r in found.values())
