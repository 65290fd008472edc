"""Lenient numeric casts: text that is not a number becomes NULL, never an error.

Spark runs in ANSI mode, where ``CAST(' ' AS FLOAT)`` fails the job.  Exports
carry blanks, 'n/a', '1,234.50', '#VALUE!' and long junk in numeric text
columns, so the cast first checks the text against the number grammar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent; surrounding
# white space allowed.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"
NAN_PATTERN = r"^\s*NaN\s*$"


def plain_number_text(column: Column | str) -> Column:
    """The number a text spells, stripped of surrounding white space; NULL otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(NUMBER_PATTERN), F.regexp_extract(c, NUMBER_PATTERN, 1))


def lenient_float(column: Column | str, target: str = "float") -> Column:
    """Cast text or a number to ``target`` (float by default) without failing.

    Numeric input is narrowed directly (NaN stays NaN, NULL stays NULL).  Text
    is parsed when it spells a number, 'NaN' becomes NaN, and anything else
    becomes NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    return (F.when(c.rlike(NAN_PATTERN), F.lit(float("nan")).cast(target))
            .otherwise(plain_number_text(c).try_cast(target)))


def number_of(df: DataFrame, column: str, target: str = "float") -> Column:
    """A column of ``df`` as a number: text leniently, numbers by a plain cast.

    The plain cast keeps infinity and saves the pattern checks.
    """
    return (lenient_float(column, target) if dict(df.dtypes)[column] == "string"
            else F.col(column).cast(target))
