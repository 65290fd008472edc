"""Reading the old service's history: one text file that interrupted appends damaged.

Lines are read and judged one by one, so a large file is split over many tasks and a
broken line costs only itself.  A line with the wrong number of fields is kept as text
in a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "columnNameOfCorruptRecord": "_broken"}


@dataclass(frozen=True)
class ImportedFile:
    rows: DataFrame
    quarantine: DataFrame


def _fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``_line`` and its fields as text columns; ``_broken`` is set if their number is wrong."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", r"^\uFEFF|\r$", "").alias("line"))
    text = ", ".join(f"`{name}` string" for name in [*schema.names, "_broken"])
    # As a generator's output the fields are parsed once for each line; taken out of a struct
    # column, each field would have the line parsed again.
    return lines.filter("line != ''").select(
        F.col("line").alias("_line"), F.inline(F.array(F.from_csv("line", text, _FORMAT))))


def split_lines(spark: SparkSession, path: str, schema: T.StructType
                ) -> tuple[DataFrame, DataFrame]:
    """The typed rows of the whole lines, and the broken lines as text (``line``)."""
    parsed = _fields(spark, path, schema)
    names = F.array(*(F.col(f"`{c}`") for c in schema.names))
    is_header = F.coalesce(names == F.array(*map(F.lit, schema.names)), F.lit(False))
    # A line cut inside a quoted last field has all its fields, but leaves a quote open.
    broken = F.col("_broken").isNotNull() | (F.regexp_count("_line", F.lit('"')) % 2 == 1)
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return (parsed.filter(~broken & ~is_header).select(*typed),
            parsed.filter(broken).select(F.col("_line").alias("line")))


def import_lines(spark: SparkSession, path: str, schema: T.StructType, target: str) -> ImportedFile:
    """Import the text file or folder ``path`` into typed tables below ``target``.

    ``rows`` has one row for each whole line, repeats kept.  An empty field becomes NULL;
    so does one that is not of its column's type.  Lines that repeat the column names are
    headers, wherever they stand, and a file needs none.  Empty lines are skipped.
    ``quarantine (line)`` holds the lines with too few or too many fields or an open
    quote; a value with a line break makes two of them.
    """
    rows, broken = split_lines(spark, path, schema)
    rows.write.parquet(f"{target}/rows")
    broken.write.parquet(f"{target}/quarantine")
    return ImportedFile(spark.read.schema(schema).parquet(f"{target}/rows"),
                        spark.read.schema("line string").parquet(f"{target}/quarantine"))
