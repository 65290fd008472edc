"""Equal-width bins over a baseline range [lo, hi].

Edge ``i`` is ``lo + i * ((hi - lo) / bins)`` in doubles for ``i < bins`` and
the last edge is ``hi`` exactly.  A value ``x`` with ``lo <= x <= hi`` falls
in bin ``j`` = the number of inner edges ``e_1 .. e_(bins-1)`` that are
``<= x``; so ``hi`` lands in the last bin and a value equal to an inner edge
goes to the upper bin.  ``width_bucket`` is not used: it disagrees on values
at floating-point edges and puts ``hi`` in an overflow bin.

Values outside the range get negative codes so that one integer column
carries everything a histogram needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BELOW = -1
ABOVE = -2
MISSING = -3
UNBINNED = -4  # a present value compared against a baseline that has no range


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def equal_width_edge(lo, hi, i: int, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins over [lo, hi] (double)."""
    lo_c, hi_c = _c(lo).cast("double"), _c(hi).cast("double")
    if i == bins:
        return hi_c
    return lo_c + F.lit(float(i)) * ((hi_c - lo_c) / F.lit(float(bins)))


def edges_array(lo, hi, bins: int) -> Column:
    """All ``bins + 1`` edges as ``array<double>``."""
    return F.array(*[equal_width_edge(lo, hi, i, bins) for i in range(bins + 1)])


def bin_code(x, lo, hi, bins: int) -> Column:
    """Bin of ``x`` (0 .. bins-1), or BELOW / ABOVE / MISSING / UNBINNED.

    MISSING covers NULL and NaN; BELOW and ABOVE are values outside [lo, hi];
    UNBINNED is a value met with no baseline range at all.
    """
    xc = _c(x).cast("double")
    lo_c, hi_c = _c(lo).cast("double"), _c(hi).cast("double")
    inner = [F.when(xc >= equal_width_edge(lo_c, hi_c, i, bins), 1).otherwise(0)
             for i in range(1, bins)]
    index = inner[0] if inner else F.lit(0)
    for term in inner[1:]:
        index = index + term
    return (F.when(xc.isNull() | F.isnan(xc), F.lit(MISSING))
            .when(lo_c.isNull() | hi_c.isNull(), F.lit(UNBINNED))
            .when(xc < lo_c, F.lit(BELOW))
            .when(xc > hi_c, F.lit(ABOVE))
            .otherwise(index)).cast("int")
