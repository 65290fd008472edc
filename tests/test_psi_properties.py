"""PSI on generated columns against a direct implementation of its definition."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import psi

BINS, EPS = 10, 1e-6


def brute_force(base, cur):
    """The definition, step by step, in plain Python."""
    if any(v is None or math.isnan(v) for v in base):
        return None, "null_in_baseline"
    if not base or min(base) == max(base):
        return None, "constant_baseline"
    lo, hi = min(base), max(base)
    width = (hi - lo) / BINS
    edges = [lo + i * width for i in range(BINS)] + [hi]

    def counts(values):
        c = [0] * BINS
        for x in values:
            if x is None or math.isnan(x) or x < lo or x > hi:
                continue
            c[sum(1 for e in edges[1:BINS] if e <= x)] += 1
        return c

    cb, cc = counts(base), counts(cur)
    if sum(cc) == 0:
        return None, "no_current_in_range"

    def smooth(c):
        d = [n / (edges[j + 1] - edges[j]) / sum(c) + EPS for j, n in enumerate(c)]
        return [v / sum(d) for v in d]

    p, q = smooth(cb), smooth(cc)
    return sum((a - b) * math.log(a / b) for a, b in zip(p, q)), "ok"


values = st.one_of(st.integers(-50, 50).map(float),
                   st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False))
column = st.lists(st.one_of(values, values, values, st.none(), st.just(float("nan"))),
                  min_size=0, max_size=40)
clean_column = st.lists(values, min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.one_of(clean_column, column), cur=column)
def test_psi_matches_its_definition(spark, base, cur):
    schema = "x double"
    b = spark.createDataFrame([(v,) for v in base], schema)
    c = spark.createDataFrame([(v,) for v in cur], schema)
    row = psi.drift_report(b, c, ["x"]).first()
    want, status = brute_force(base, cur)
    assert row["status"] == status
    if want is None:
        assert row["psi"] is None and row["drifted"] is False
    else:
        assert row["psi"] >= -1e-12
        assert math.isclose(row["psi"], want, rel_tol=1e-9, abs_tol=1e-12)
        assert row["drifted"] == (want > 0.1)
