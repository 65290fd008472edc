"""The daily drift check from stored value counts instead of the history's rows.

Counts of each watched value are kept for every batch.  They are far fewer than the
rows and add up to those of the whole history, so a day counts only its own batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cleaning, psi
from tidemark.schema import BATCH_COLUMN, CLEAN_COLUMNS, WATCHED_COLUMNS
from tidemark.session import work_dir
from tidemark.sources import tables
from tidemark.sources.batches import BatchTable

SCHEMA = T.StructType([
    T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("rows", T.LongType())])


def summary_store(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, SCHEMA)


def summarize(rows: DataFrame) -> DataFrame:
    """The watched values of complete rows, counted for each batch."""
    complete = cleaning.complete_rows(rows.select(BATCH_COLUMN, *CLEAN_COLUMNS), CLEAN_COLUMNS)
    counts = psi.value_counts(complete, WATCHED_COLUMNS, [BATCH_COLUMN])
    # Few files for each batch, and more where one has very many values.
    return counts.hint("rebalance", BATCH_COLUMN)


def add_batch(store: BatchTable, batch: DataFrame) -> None:
    """Count ``batch`` into the store; adding it again changes nothing."""
    # A batch without complete rows has no counts, but still replaces its old ones.
    store.put(summarize(batch), [r[0] for r in batch.select(BATCH_COLUMN).distinct().collect()])


def drift_of_batch(store: BatchTable, batch_id: int) -> DataFrame:
    """The drift report of one stored batch against all others, from counts alone."""
    counts = store.read()
    return psi.drift_from_counts(counts.filter(F.col(BATCH_COLUMN) != batch_id),
                                 store.read([batch_id]), WATCHED_COLUMNS)


def drift_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored counts of the history after the newest batch has been added."""
    store = summary_store(spark, work_dir(spark, "drift-summaries"))
    store.replace_all(summarize(tables.history(spark, data_dir)))
    add_batch(store, tables.batch(spark, data_dir))
    return store.read()
