"""PSI edge cases on small hand-built columns (values made up for the test)."""

from __future__ import annotations

import math

import pytest

from tidemark.operators import psi

R = list(range(11))
NAN = float("nan")

CASES = {
    "identity": (R, R, 0.0, False, "ok"),
    "empty_bins": (R, list(range(5, 11)), 5.465290, True, "ok"),
    "unit_scale": ([x * 1000 for x in R], [x * 1000 for x in range(5, 11)], 2.305491, True, "ok"),
    "outliers_not_counted": (R, R + [-5, 100, 100], 0.0, False, "ok"),
    "nothing_in_range": (R, [20, 30], None, False, "no_current_in_range"),
    "constant": ([5, 5, 5], [5, 6], None, False, "constant_baseline"),
    "binary_closed_last_bin": ([0, 0, 0, 0, 1], [0, 1], 0.415888, True, "ok"),
    "null_in_baseline": (R + [None], list(range(5, 11)), None, False, "null_in_baseline"),
    "null_in_current": (R, list(range(5, 11)) + [None], 5.465290, True, "ok"),
    "float_edges": ([0, 0.25, 1], [0, 0.3, 1], 0.0, False, "ok"),
    "below_threshold": (R, R + [0], 0.052510, False, "ok"),
}


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


@pytest.mark.parametrize("case", sorted(CASES))
def test_psi_vector(spark, case):
    base, cur, value, drifted, status = CASES[case]
    row = psi.drift_report(_frame(spark, base), _frame(spark, cur), ["x"]).first()
    assert row["status"] == status
    assert row["drifted"] is drifted
    if value is None:
        assert row["psi"] is None
    else:
        assert math.isclose(row["psi"], value, abs_tol=5e-7)


def test_out_of_range_counts(spark):
    row = psi.drift_report(_frame(spark, R), _frame(spark, R + [-5, 100, 100, None, NAN]),
                           ["x"]).first()
    assert (row["n_below"], row["n_above"], row["n_null"]) == (1, 2, 2)


def test_psi_of_a_table_against_itself_is_zero(spark, small_dir):
    from tidemark.operators import cleaning
    from tidemark.sources import tables
    base = cleaning.drop_incomplete(tables.history(spark, small_dir))
    rows = psi.drift_report(base, base, ["SeniorCitizen", "tenure", "MonthlyCharges"]).collect()
    assert all(abs(r["psi"]) < 1e-12 and r["psi"] >= 0 for r in rows)


def test_psi_does_not_depend_on_partitioning(spark, small_dir):
    from tidemark.operators import cleaning
    from tidemark.sources import tables
    base = cleaning.drop_incomplete(tables.history(spark, small_dir))
    cur = cleaning.drop_incomplete(tables.batch(spark, small_dir))
    cols = ["SeniorCitizen", "tenure", "MonthlyCharges"]
    a = {r["feature"]: r["psi"] for r in psi.drift_report(base, cur, cols).collect()}
    b = {r["feature"]: r["psi"] for r in psi.drift_report(
        base.repartition(7), cur.repartition(3), cols).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


def test_keyed_comparison_keeps_segments_of_either_side(spark):
    base = spark.createDataFrame([("a", float(v)) for v in R] + [("b", 1.0)], "seg string, x double")
    cur = spark.createDataFrame([("a", 3.0), ("c", 2.0)], "seg string, x double")
    rows = {r["seg"]: r for r in psi.compare(base, cur, ["x"], shared_keys=["seg"]).collect()}
    assert rows["a"]["status"] == "ok"
    assert rows["b"]["status"] == "constant_baseline"
    assert rows["c"]["status"] == "constant_baseline"
    assert rows["c"]["base_rows"] == 0 and rows["c"]["cur_rows"] == 1
