"""Cleaning, encoding and shaping jobs over the raw subscriber history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casting import number_of
from tidemark.functions.encoding import codebook_code
from tidemark.operators import cleaning, schema_ops
from tidemark.schema import (BINARY_COLUMNS, BATCH_COLUMN, FEATURE_COLUMNS, ID_COLUMN,
                             LABEL_COLUMN, LANDED_COLUMN, NON_ATTRIBUTE_COLUMNS,
                             SERVICE_COLUMNS, STORED_COLUMNS)
from tidemark.sources import parquet_io, tables
from tidemark.session import work_dir

_IDENTITY = [ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN]


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with each codebook column replaced by its integer code."""
    codebooks = tables.domains(spark, data_dir).codebooks
    return cleaning.encode_with(tables.history(spark, data_dir), codebooks)


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five yes/no columns as 0 (exactly 'No') or 1, with the row identity."""
    hist = tables.history(spark, data_dir)
    return cleaning.encode_binary(hist.select(*_IDENTITY, *BINARY_COLUMNS))


def encode_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven service columns as 0 ('No'), 1 ('Yes') or 2, with the row identity."""
    hist = tables.history(spark, data_dir)
    return cleaning.encode_service(hist.select(*_IDENTITY, *SERVICE_COLUMNS))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both charges as 32-bit floats; non-numeric text becomes NULL, no row fails."""
    hist = tables.history(spark, data_dir)
    return hist.select(*_IDENTITY, number_of(hist, "MonthlyCharges").alias("MonthlyCharges"),
                       number_of(hist, "TotalCharges").alias("TotalCharges"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without its id and bookkeeping columns; every row kept."""
    return cleaning.drop_columns(tables.history(spark, data_dir), NON_ATTRIBUTE_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete history rows only, after the id and bookkeeping columns are dropped."""
    return cleaning.drop_incomplete(tables.history(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every distinct history row once the id and bookkeeping are dropped."""
    return cleaning.dedup_rows(cleaning.drop_columns(tables.history(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str, source: DataFrame | None = None
                  ) -> DataFrame:
    """The cleaned feature table of the history (or of ``source``), not yet stored."""
    codebooks = tables.domains(spark, data_dir).codebooks
    raw = source if source is not None else tables.history(spark, data_dir)
    return cleaning.clean_features(raw, codebooks)


def build_feature_table(spark: SparkSession, data_dir: str, target: str,
                        source: DataFrame | None = None) -> DataFrame:
    """Clean the raw rows, write the feature table to ``target`` and read it back."""
    return parquet_io.replace_parquet(feature_table(spark, data_dir, source), target)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history to the stored, distinct, integer-coded feature table."""
    return build_feature_table(spark, data_dir, work_dir(spark, "feature_table"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows as a 19-value feature list (column order) and the label."""
    table = feature_table(spark, data_dir)
    return table.select(
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col(LABEL_COLUMN).alias("label"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and current batch stacked by column name, every row kept."""
    hist = tables.history(spark, data_dir)
    return hist.unionByName(tables.batch(spark, data_dir)).select(*STORED_COLUMNS)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw churn spellings with their code, row count and share of the history."""
    hist = tables.history(spark, data_dir)
    codes, default = tables.domains(spark, data_dir).codebooks[LABEL_COLUMN]
    counts = hist.groupBy(F.col(LABEL_COLUMN).alias("churn_text")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = hist.count()
    return counts.select(
        "churn_text", codebook_code(F.col("churn_text"), codes, default).alias("code"),
        "rows", (F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double"))
        .alias("share"))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the history whose type holds numbers (the ones PSI can watch)."""
    return schema_ops.numeric_columns(tables.read_table(spark, data_dir, tables.HISTORY))


def schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current batch's schema against the history's, column by column."""
    return schema_ops.schema_compare(tables.read_table(spark, data_dir, tables.HISTORY),
                                     tables.read_table(spark, data_dir, tables.BATCH))


def align_batch(batch: DataFrame, history: DataFrame) -> DataFrame:
    """A new batch aligned to the history's columns (order, extras dropped, missing fail)."""
    return schema_ops.align_to(batch, history.columns)
