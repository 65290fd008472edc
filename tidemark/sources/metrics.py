"""The metrics log: one row per (run, metric), appended to and never rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "experiment string, run_id bigint, metric string, value double"


def seed_log(runs: DataFrame, path: str) -> None:
    """Start a log at ``path`` from a run table: its accuracy of every run that has one.

    A log that is already there stays as it is.
    """
    (runs.filter(F.col("accuracy").isNotNull())
     .select("experiment", F.col("run_id").cast("bigint"), F.lit("accuracy").alias("metric"),
             F.col("accuracy").cast("double").alias("value"))
     .write.mode("ignore").parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def log_metric(spark: SparkSession, path: str, experiment: str, run_id: int,
               metric: str, value: float) -> bool:
    """Append one metric row unless the (run_id, metric) pair is already logged.

    Returns True when a row was added.  The existence check is a filtered
    read of the log; existing rows are never rewritten.
    """
    existing = read_log(spark, path).filter(
        (F.col("run_id") == F.lit(int(run_id))) & (F.col("metric") == F.lit(metric)))
    if existing.limit(1).count() > 0:
        return False
    row = spark.createDataFrame([(experiment, int(run_id), metric, float(value))], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)
    return True
