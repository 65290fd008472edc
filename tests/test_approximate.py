"""Approximate profiles against exact answers computed the slow way."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.operators import cleaning, psi
from tidemark.operators.quantile_psi import DECILES, quantile_bin_psi
from tidemark.sources import tables


def _exact_decile_psi(base, cur, column):
    values = sorted(r[0] for r in base.select(F.col(column).cast("double")).collect())
    n = len(values)
    edges = sorted({values[max(math.ceil(p * n) - 1, 0)] for p in DECILES})
    cv = [r[0] for r in cur.select(F.col(column).cast("double")).collect()]

    def shares(xs):
        counts = [0] * (len(edges) + 1)
        for x in xs:
            counts[sum(1 for e in edges if x >= e)] += 1
        s = [c / len(xs) + 1e-6 for c in counts]
        return [v / sum(s) for v in s]

    p, q = shares(values), shares(cv)
    return sum((a - b) * math.log(a / b) for a, b in zip(p, q))


def test_quantile_bin_psi_close_to_exact_deciles(spark, small_dir):
    base = cleaning.drop_incomplete(tables.history(spark, small_dir))
    cur = cleaning.drop_incomplete(tables.batch(spark, small_dir))
    got = {r["feature"]: r["psi"] for r in
           quantile_bin_psi(base, cur, ["tenure", "MonthlyCharges"]).collect()}
    for column, value in got.items():
        exact = _exact_decile_psi(base, cur, column)
        assert abs(value - exact) <= max(0.02, 0.05 * exact)


def test_psi_per_batch_rows_match_batch_sizes(spark, small_dir):
    from tidemark.plans import drift
    per = drift.psi_per_batch(spark, small_dir)
    hist = cleaning.complete_rows(tables.history(spark, small_dir), cleaning.CLEAN_COLUMNS)
    sizes = {r["batch_id"]: r["count"] for r in hist.groupBy("batch_id").count().collect()}
    got = {(r["batch_id"], r["feature"]): r["rows"] for r in per.collect()}
    assert {b for b, _ in got} == set(sizes)
    assert all(got[(b, f)] == sizes[b] for b, f in got)
    assert psi.STATUS_OK in {r["status"] for r in per.collect()}
