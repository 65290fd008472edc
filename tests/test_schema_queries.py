"""Schema-only queries: numeric columns and schema comparison."""

from __future__ import annotations

from tidemark.operators import schema_ops
from tidemark.plans import cleaning


def test_numeric_columns_of_the_history(spark, small_dir):
    rows = {r["column_name"]: (r["position"], r["data_type"])
            for r in cleaning.numeric_columns(spark, small_dir).collect()}
    assert rows == {"SeniorCitizen": (2, "int"), "tenure": (5, "int"),
                    "MonthlyCharges": (18, "double"), "batch_id": (21, "bigint")}


def test_schema_compare_of_matching_tables(spark, small_dir):
    rows = cleaning.schema_compare(spark, small_dir).collect()
    assert len(rows) == 23
    assert all(r["in_baseline"] and r["in_current"] and r["compatible"] for r in rows)
    assert all(r["baseline_position"] == r["current_position"] for r in rows)


def test_schema_compare_reports_missing_and_changed(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "id int, name string, v double")
    b = spark.createDataFrame([("x", 2, 3)], "name string, v int, extra int")
    rows = {r["column_name"]: r for r in schema_ops.schema_compare(a, b).collect()}
    assert not rows["id"]["in_current"] and rows["id"]["current_type"] is None
    assert not rows["extra"]["in_baseline"] and rows["extra"]["current_position"] == 2
    assert rows["name"]["compatible"] and not rows["v"]["compatible"]
    assert rows["v"]["baseline_type"] == "double" and rows["v"]["current_type"] == "int"
