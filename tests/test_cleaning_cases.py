"""Cleaning cases on single altered rows (subscriber values made up for the test)."""

from __future__ import annotations

from tidemark.operators import cleaning
from tidemark.schema import PRESET_CODEBOOKS, RAW_SCHEMA

VALID = ("1234ABCDE", "Male", 0, "Yes", "No", 12, "Yes", "No", "DSL", "No", "Yes", "No", "No",
         "Yes", "No", "Month-to-month", "Yes", "Mailed check", 55.5, "666.0", "No")
COLS = [f.name for f in RAW_SCHEMA.fields]


def _row(**changes):
    values = dict(zip(COLS, VALID))
    values.update(changes)
    return tuple(values[c] for c in COLS)


def _clean(spark, rows):
    return cleaning.clean_features(spark.createDataFrame(rows, RAW_SCHEMA), PRESET_CODEBOOKS)


def test_rows_differing_only_in_id_merge(spark):
    assert _clean(spark, [_row(), _row(customerID="9999ZZZZZ")]).count() == 1


def test_null_id_keeps_the_row(spark):
    assert _clean(spark, [_row(customerID=None)]).count() == 1


def test_null_category_drops_the_row(spark):
    assert _clean(spark, [_row(Partner=None)]).count() == 0


def test_bad_total_charges_drop_without_error(spark):
    rows = [_row(TotalCharges=v) for v in [" ", "abc", "NaN", "1,234.50", "#VALUE!", "—", ""]]
    assert _clean(spark, rows).count() == 0


def test_label_spellings_get_the_catch_all_code(spark):
    out = _clean(spark, [_row(Churn="no"), _row(Churn="No ")]).collect()
    assert {r["Churn"] for r in out} == {1}


def test_unknown_categories_get_default_codes(spark):
    r = _clean(spark, [_row(gender="?", Contract="?", PaymentMethod="?")]).first()
    assert (r["gender"], r["Contract"], r["PaymentMethod"]) == (1, 2, 3)


def test_equal_numbers_spelled_differently_merge(spark):
    assert _clean(spark, [_row(TotalCharges="15"), _row(TotalCharges="15.0")]).count() == 1


def test_catch_all_categories_merge(spark):
    out = _clean(spark, [_row(InternetService="Fiber optic"), _row(InternetService="Cable")])
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["InternetService"] == 2


def test_no_range_check_on_tenure(spark):
    assert _clean(spark, [_row(tenure=-1), _row(tenure=999)]).count() == 2


def test_feature_types(spark):
    out = _clean(spark, [_row()])
    types = dict(out.dtypes)
    assert types["MonthlyCharges"] == "float" and types["TotalCharges"] == "float"
    assert all(types[c] == "int" for c in COLS[1:] if c not in ("MonthlyCharges", "TotalCharges"))


def test_one_shuffle_and_no_python(spark, small_dir):
    from tidemark.sources import tables
    df = cleaning.clean_features(tables.history(spark, small_dir), PRESET_CODEBOOKS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
