"""Cleaning the raw subscriber export into the integer-coded feature table.

The steps, in order:

1. drop the id and bookkeeping columns (rows that differed only in them
   become equal and later merge);
2. drop incomplete rows: NULL in any remaining column, or NaN in a floating
   column (this keeps a NULL category from receiving the default code);
3. encode categories and the label with fixed ordered codebooks (exact,
   case- and space-sensitive matching, with a catch-all code);
4. narrow both charges to 32-bit floats; a TotalCharges text that is not a
   number becomes NULL and its row is dropped;
5. keep one copy of every distinct row.

Only step 5 shuffles.  Encoding is many-to-one ('No ' and 'Maybe' share a
code, '15' and '15.0' the same float), so a single distinct at the end
removes every repeat an earlier distinct would have, and more.  Partial
aggregation merges repeated rows inside each task before the shuffle, so a
row repeated across a third of the table still costs one shuffled row per
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.casting import number_of
from tidemark.functions.encoding import binary_code, codebook_code, service_code
from tidemark.schema import (BINARY_COLUMNS, CHARGE_COLUMNS, CLEAN_COLUMNS,
                             NON_ATTRIBUTE_COLUMNS, SERVICE_COLUMNS)

Codebooks = Mapping[str, tuple[Sequence[str], int]]


def drop_columns(df: DataFrame, columns: Sequence[str] = NON_ATTRIBUTE_COLUMNS) -> DataFrame:
    """Remove columns by name, case-insensitively; unknown names are ignored."""
    wanted = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def _floating(df: DataFrame, columns: Sequence[str]) -> list[str]:
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if isinstance(kinds[c], (T.FloatType, T.DoubleType))]


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when no listed column is NULL and no floating one is NaN."""
    columns = list(columns or df.columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in _floating(df, columns):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with every listed column present (all columns by default)."""
    return df.filter(completeness(df, columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop the id and bookkeeping columns, then every incomplete row."""
    return complete_rows(drop_columns(df))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of every distinct whole row (NULL = NULL, NaN = NaN)."""
    return df.dropDuplicates()


_REPEATED_TOGETHER = 4096


def thin_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undo repeated loads: divide each row's copies by the fewest any row of its group has.

    A group is the rows that share ``keys``.  If it was loaded m times, every row in it
    occurs at least m times and a row that was exported twice 2 m times; one in m copies
    stays, rounded down.  Rows are equal if all columns are (NULL = NULL, NaN = NaN).
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    loads = copies.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
        F.min("_copies").alias("_loads"))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    kept = F.floor(F.col("_copies") / F.col("_loads"))
    # Repeated in steps, as one row may stand for any number of copies.
    step = F.explode(F.sequence(F.lit(0), kept - 1, F.lit(_REPEATED_TOGETHER)))
    some = F.least(kept - F.col("_step"), F.lit(_REPEATED_TOGETHER)).cast("int")
    return (copies.join(loads, same).select("*", step.alias("_step"))
            .select(*df.columns, F.explode(F.array_repeat(F.lit(0), some)).alias("_copy"))
            .drop("_copy"))


def encode_with(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace every codebook column by its integer code, keeping positions."""
    present = {c: cb for c, cb in codebooks.items() if c in df.columns}
    return df.withColumns({c: codebook_code(c, codes, default)
                           for c, (codes, default) in present.items()})


def encode_binary(df: DataFrame, columns: Sequence[str] = BINARY_COLUMNS) -> DataFrame:
    """Yes/no columns: exactly 'No' is 0, anything else is 1."""
    return df.withColumns({c: binary_code(c) for c in columns})


def encode_service(df: DataFrame, columns: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Three-valued columns: exactly 'No' is 0, exactly 'Yes' is 1, else 2."""
    return df.withColumns({c: service_code(c) for c in columns})


def cast_charges(df: DataFrame, columns: Sequence[str] = CHARGE_COLUMNS) -> DataFrame:
    """Both charges as 32-bit floats; text that is not a number becomes NULL."""
    return df.withColumns({c: number_of(df, c) for c in columns if c in df.columns})


def encode_features(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Steps 3 and 4 in one projection (no row is dropped here)."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    exprs = {c: codebook_code(c, codes, default) for c, (codes, default) in codebooks.items()
             if c in kinds}
    for c in CHARGE_COLUMNS:
        if c in kinds:
            exprs[c] = number_of(df, c)
    return df.withColumns(exprs)


def clean_features(raw: DataFrame, codebooks: Codebooks,
                   columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Raw subscriber rows to the distinct, integer-coded feature table."""
    attrs = complete_rows(raw.select(*columns))
    encoded = encode_features(attrs, codebooks)
    # Only failed casts can be missing after encoding: the charges.
    charges = [c for c in CHARGE_COLUMNS if c in columns]
    return complete_rows(encoded, charges).dropDuplicates()
