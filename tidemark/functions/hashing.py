"""Reproducible pseudo-random numbers computed from row content.

``rand(seed)`` and ``randomSplit`` depend on how rows are partitioned, so the
same data gives different samples on a different cluster.  Everything here is
a pure function of (seed, salt, key), so results are identical under any
partitioning and after any task is recomputed.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TWO_32 = float(2 ** 32)
_TWO_53 = float(2 ** 53)


def md5_bucket32(key: Column, seed: int, salt: str) -> Column:
    """First 8 hex digits of ``md5('<seed>:<salt>:' || key)`` as an unsigned integer.

    Returned as bigint in [0, 2^32).  The same text hashes the same way in any
    engine that offers md5, which keeps split membership checkable in SQL.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 of a row's values (all columns by default), the same for equal rows only.

    It stands for the row where rows are only compared or counted, as its 32 bytes are a
    fraction of what a subscriber row takes in a shuffle.  NULL equals NULL, NaN equals NaN
    and -0.0 equals 0.0, as in a grouping.  Columns must hold plain values, not nested ones.
    """
    parts = []
    for name in columns or df.columns:
        value, kind = F.col(f"`{name}`"), df.schema[name].dataType
        if isinstance(kind, T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(kind, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0).cast(kind)
        text = value.cast("string")
        # With its length before it, no text can pass for another split into columns.
        parts.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def uniform_draw(seed: int, salt: str, key: Column) -> Column:
    """A uniform double in (0, 1) from a 64-bit hash of (seed, salt, key).

    The top 53 bits of ``xxhash64`` give the mantissa; the half-step offset
    keeps 0 and 1 out of range so that logarithms stay finite.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), key)
    top = F.shiftrightunsigned(h, 11).cast("double")
    return (top + F.lit(0.5)) / F.lit(_TWO_53)


def uniform_int(seed: int, salt: str, key: Column, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], both bounds included."""
    u = uniform_draw(seed, salt, key)
    return (F.lit(int(lo)) + F.floor(u * F.lit(int(hi) - int(lo) + 1))).cast("int")


def gaussian_draw(seed: int, salt: str, key: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform_draw(seed, f"{salt}:u1", key)
    u2 = uniform_draw(seed, f"{salt}:u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
