"""The daily churn service over one lasting store.

A day is one job: it receives the newest batch, moves yesterday's into the history,
checks for drift, retrains and logs.  All that the next day needs is in the store:

* ``history`` and ``current``: stored batches, published in one step each;
* ``models`` and ``metrics_log``: versions are added, log rows appended;
* ``days``: what each day did.

So each day can run in a process of its own, and a day that fails can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, psi
from tidemark.operators.forest import DEFAULT, ForestSettings
from tidemark.plans import training
from tidemark.schema import BATCH_COLUMN, WATCHED_COLUMNS
from tidemark.session import work_dir
from tidemark.sources import history, metrics, tables
from tidemark.sources.snapshots import SnapshotFolder

DAY_SCHEMA = ("day int, history_rows bigint, current_rows bigint, drifted_columns array<string>, "
              "versions array<int>, log_rows bigint, accuracy double")


def open_store(past: DataFrame, runs: DataFrame, root: str) -> None:
    """Start a store from the rows of ``past`` and a log from the training runs so far."""
    history.create_store(past, f"{root}/history")
    metrics.seed_log(runs, f"{root}/metrics_log")


def receive_batch(batch: DataFrame, root: str) -> None:
    """Make ``batch`` the current one; what was current joins the history.

    Receiving the same batch again changes nothing.
    """
    spark = batch.sparkSession
    held = SnapshotFolder(spark, f"{root}/current").latest().entries
    arriving = {str(r[0]) for r in batch.select(BATCH_COLUMN).distinct().collect()}
    if held and not arriving & held.keys():
        history.append_batch(history.read_store(spark, f"{root}/current"), f"{root}/history")
    history.create_store(batch, f"{root}/current")


def drifted_columns(baseline: DataFrame, current: DataFrame) -> list[str]:
    """The watched columns whose distribution moved, complete rows compared."""
    report = psi.drift_report(cleaning.drop_incomplete(baseline),
                              cleaning.drop_incomplete(current), WATCHED_COLUMNS)
    return sorted(r["feature"] for r in report.filter("drifted").collect())


def run_day(spark: SparkSession, data_dir: str, root: str,
            settings: ForestSettings = DEFAULT) -> None:
    """Check the current batch, retrain on schedule and once more on drift, note the day.

    The history, the current batch, models and log come from the store alone;
    ``data_dir`` gives the column domains and the run table that numbers versions.  If
    the drift check fails, so does the day, before anything is trained.
    """
    past = history.read_store(spark, f"{root}/history")
    current = history.read_store(spark, f"{root}/current")
    drifted = drifted_columns(past, current)
    runs = [training.run_training(spark, data_dir, root, source=past, settings=settings)
            for _ in range(2 if drifted else 1)]
    days = SnapshotFolder(spark, f"{root}/days")
    noted = {"history_rows": past.count(), "current_rows": current.count(),
             "drifted_columns": drifted, "versions": [run.version for run in runs],
             "log_rows": metrics.read_log(spark, f"{root}/metrics_log").count(),
             "accuracy": runs[-1].accuracy}
    days.update(lambda before: before | {str(len(before) + 1): noted})


def service_report(spark: SparkSession, root: str) -> DataFrame:
    """One row for each day that the service has run."""
    days = SnapshotFolder(spark, f"{root}/days").latest().entries
    names = [part.split()[0] for part in DAY_SCHEMA.split(", ")][1:]
    return spark.createDataFrame(
        [(int(day), *(noted[c] for c in names)) for day, noted in days.items()], DAY_SCHEMA)


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two days of the service: the history's last batch, then the newest batch."""
    root = work_dir(spark, "service")
    past = tables.history(spark, data_dir)
    last = past.agg(F.max(BATCH_COLUMN)).first()[0]
    open_store(past.filter(F.col(BATCH_COLUMN) < last), tables.model_runs(spark, data_dir), root)
    for batch in (past.filter(F.col(BATCH_COLUMN) == last), tables.batch(spark, data_dir)):
        receive_batch(batch, root)
        run_day(spark, data_dir, root)
    return service_report(spark, root)
