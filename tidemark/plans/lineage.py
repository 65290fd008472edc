"""Which history rows each logged training run could have learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.operators.lineage import first_known_points, known_totals
from tidemark.schema import BATCH_COLUMN, CHARGE_COLUMNS, CLEAN_COLUMNS, LANDED_COLUMN
from tidemark.session import cut_lineage
from tidemark.sources import tables


def run_lineage(runs: DataFrame, hist: DataFrame, codebooks: cleaning.Codebooks) -> DataFrame:
    """Per run: rows it knew, rows meant for it that landed too late, and its feature rows.

    ``feature_rows`` is the size of the feature table that cleaning gives from the known
    rows.  A run without ``history_through`` knew nothing.
    """
    rows = cut_lineage(hist.groupBy(BATCH_COLUMN, LANDED_COLUMN).agg(
        F.count(F.lit(1)).alias("weight")), "landed-rows")
    per_batch = rows.groupBy(BATCH_COLUMN).agg(F.sum("weight").alias("weight"))
    meant = per_batch.join(runs.select("run_id", "history_through"),
                           F.col(BATCH_COLUMN) <= F.col("history_through")).groupBy("run_id").agg(
        F.sum("weight").alias("meant_rows"))
    complete = cleaning.complete_rows(hist.select(*CLEAN_COLUMNS, BATCH_COLUMN, LANDED_COLUMN),
                                      CLEAN_COLUMNS)
    cleaned = cleaning.complete_rows(cleaning.encode_features(complete, codebooks), CHARGE_COLUMNS)
    features = cut_lineage(first_known_points(cleaned, CLEAN_COLUMNS), "first-known")
    asked = ("run_id", "history_through", "started_at")
    totals = (runs.join(meant, "run_id", "left")
              .join(known_totals(rows, runs, *asked, "known_rows"), "run_id", "left")
              .join(known_totals(features, runs, *asked, "feature_rows"), "run_id", "left")
              .fillna(0, ["meant_rows", "known_rows", "feature_rows"]))
    return totals.select("run_id", "model_version", "known_rows",
                         (F.col("meant_rows") - F.col("known_rows")).alias("missed_rows"),
                         "feature_rows",
                         (F.col("train_rows") + F.col("test_rows")).alias("logged_rows"))


def training_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged runs with what each could have learned from the history."""
    return run_lineage(tables.model_runs(spark, data_dir), tables.history(spark, data_dir),
                       tables.domains(spark, data_dir).codebooks)
