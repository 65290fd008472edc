"""Storage jobs: round trips, the partitioned history store and the metrics log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import EXPERIMENT_NAME, STORED_COLUMNS, SUBSCRIBER_SCHEMA
from tidemark.plans import training
from tidemark.session import work_dir
from tidemark.sources import csv_io, history, metrics, parquet_io, tables


def parquet_replace_roundtrip(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as Parquet over ``target``'s earlier contents and read it back."""
    return parquet_io.replace_parquet(df, target)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history written as Parquet to a new folder and read back unchanged."""
    return parquet_replace_roundtrip(tables.history(spark, data_dir),
                                     work_dir(spark, "parquet"))


def csv_replace_roundtrip(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as CSV with a header over ``target`` and read it back with its schema."""
    csv_io.write_csv(df, target)
    return csv_io.read_csv_typed(df.sparkSession, target, df.schema)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current batch published as CSV (replacing the previous file) and read back."""
    target = work_dir(spark, "current-batch")
    batch = tables.batch(spark, data_dir)
    # Publishing twice shows that a new current batch replaces the old file.
    csv_io.write_csv(batch, target)
    return csv_replace_roundtrip(batch, target)


def rotate_into(spark: SparkSession, hist: DataFrame, batch: DataFrame, root: str) -> DataFrame:
    """Build a history store from ``hist`` at ``root`` and append ``batch`` to it."""
    history.create_store(hist, root)
    history.append_batch(batch, root)
    return history.read_store(spark, root)


def rotate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current batch to the history store, keyed by batch_id."""
    return rotate_into(spark, tables.history(spark, data_dir), tables.batch(spark, data_dir),
                       work_dir(spark, "history-store"))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after batches that were appended several times are back to one copy."""
    root = work_dir(spark, "history-repair")
    history.create_store(tables.history(spark, data_dir), root)
    history.repair_store(spark, root)
    return history.read_store(spark, root)


def csv_scan_typed_files(spark: SparkSession, history_csv: str, batch_csv: str) -> DataFrame:
    """History and current batch exports read with the declared schema, tagged by source."""
    h = csv_io.read_csv_typed(spark, history_csv, SUBSCRIBER_SCHEMA)
    b = csv_io.read_csv_typed(spark, batch_csv, SUBSCRIBER_SCHEMA)
    return (h.select(F.lit("history").alias("source"), *STORED_COLUMNS)
            .unionByName(b.select(F.lit("batch").alias("source"), *STORED_COLUMNS)))


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics log after appending one new run's accuracy (twice: the rerun adds nothing).

    The log starts from the run table.  The appended run is the one-rule
    churn prediction scored on the feature table, logged under the next run
    id after the run table's highest.
    """
    path = work_dir(spark, "metrics-log")
    runs = tables.model_runs(spark, data_dir)
    metrics.seed_log(runs, path)
    run_id = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    acc = training.accuracy(spark, data_dir).first()["accuracy"]
    for _ in range(2):
        metrics.log_metric(spark, path, EXPERIMENT_NAME, run_id, "accuracy", acc)
    return metrics.read_log(spark, path)
