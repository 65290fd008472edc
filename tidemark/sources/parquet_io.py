"""Parquet sink that replaces earlier output, and a helper to read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.replacing import replace_folder


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing whatever the folder held; return the stored table.

    A failed write keeps the earlier table.  ``df`` may itself read from ``path``.
    """
    replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)
