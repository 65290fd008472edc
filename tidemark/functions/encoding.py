"""Ordered codebook encoding: the value equal to ``codes[i]`` encodes as ``i``.

Matching is exact (case, spaces and Unicode form count); every other value,
NULL included, gets the default code.  Codes never depend on the data, which
is why this is a ``CASE`` expression rather than a fitted indexer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def codebook_code(column: Column | str, codes: Sequence[str], default_code: int) -> Column:
    """Integer code of ``column`` under an ordered codebook."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for i, value in enumerate(codes):
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if expr is None:
        return F.lit(int(default_code)).cast("int")
    return expr.otherwise(F.lit(int(default_code))).cast("int")


def binary_code(column: Column | str) -> Column:
    """Yes/no flag: exactly 'No' is 0, anything else (NULL included) is 1."""
    return codebook_code(column, ["No"], 1)


def service_code(column: Column | str) -> Column:
    """Three-valued service: exactly 'No' is 0, exactly 'Yes' is 1, else 2."""
    return codebook_code(column, ["No", "Yes"], 2)
