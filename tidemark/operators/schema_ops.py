"""Operators on table schemas: alignment, numeric columns and schema diffs.

These read only schemas (no rows), so they cost nothing at any scale; the
results are tiny DataFrames built from the schema of the given tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


class MissingColumnsError(ValueError):
    """A batch lacks columns the target table requires."""


def align_to(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from ``df`` by exact name, in that order.

    Extra columns are dropped; a missing column raises instead of being
    filled, and types are left as they are.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"batch lacks columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def numeric_fields(schema: T.StructType) -> list[tuple[str, int, str]]:
    """(name, 0-based position, type name) of every integer, floating or decimal field."""
    return [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(schema.fields)
            if isinstance(f.dataType, _NUMERIC)]


def numeric_columns(df: DataFrame) -> DataFrame:
    """One row per numeric column of ``df``: column_name, position, data_type."""
    spark = df.sparkSession
    return spark.createDataFrame(numeric_fields(df.schema),
                                 "column_name string, position int, data_type string")


def schema_compare(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Column-by-column comparison of two schemas by exact name."""
    spark = baseline.sparkSession
    b = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(baseline.schema.fields)}
    c = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(current.schema.fields)}
    names = list(b) + [n for n in c if n not in b]
    rows = []
    for n in names:
        bi, bt = b.get(n, (None, None))
        ci, ct = c.get(n, (None, None))
        rows.append((n, n in b, n in c, bt, ct, bi, ci, n in b and n in c and bt == ct))
    return spark.createDataFrame(
        rows, "column_name string, in_baseline boolean, in_current boolean, "
              "baseline_type string, current_type string, baseline_position int, "
              "current_position int, compatible boolean")
