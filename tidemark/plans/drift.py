"""Drift jobs over the subscriber tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  The numeric jobs watch the raw numeric
columns (SeniorCitizen, tenure, MonthlyCharges) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casting import number_of
from tidemark.operators import cleaning, psi, split
from tidemark.operators.categorical import categorical_psi as _categorical_psi
from tidemark.operators.quantile_psi import quantile_bin_psi as _quantile_bin_psi
from tidemark.operators.synthesis import perturb_gaussian
from tidemark.schema import (BATCH_COLUMN, CATEGORY_COLUMNS, CHARGE_COLUMNS, CLEAN_COLUMNS,
                             FEATURE_COLUMNS, ID_COLUMN, LANDED_COLUMN, WATCHED_COLUMNS)
from tidemark.session import cut_lineage
from tidemark.sources import tables

FIRST_QUARTER = (20260101, 20260331)
SECOND_QUARTER = (20260401, 20260630)


def _complete_sides(spark: SparkSession, data_dir: str):
    base = cleaning.drop_incomplete(tables.history(spark, data_dir))
    cur = cleaning.drop_incomplete(tables.batch(spark, data_dir))
    return base, cur


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per watched column of the complete current batch against the complete history."""
    base, cur = _complete_sides(spark, data_dir)
    return psi.drift_report(base, cur, WATCHED_COLUMNS)


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten equal-width bins of each watched column over the complete history."""
    base = cleaning.drop_incomplete(tables.history(spark, data_dir))
    return psi.bin_edges(base, WATCHED_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current counts per bin of each watched column, empty bins kept."""
    base, cur = _complete_sides(spark, data_dir)
    return psi.histogram(base, cur, WATCHED_COLUMNS)


def bin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed bin shares of both sides and each bin's PSI term."""
    base, cur = _complete_sides(spark, data_dir)
    return psi.bin_distribution(base, cur, WATCHED_COLUMNS)


def _between(df: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    return df.filter(F.col(BATCH_COLUMN).between(*bounds))


def quarter_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the second quarter's complete history rows against the first quarter's."""
    hist = tables.history(spark, data_dir)
    base = cleaning.drop_incomplete(_between(hist, FIRST_QUARTER))
    cur = cleaning.drop_incomplete(_between(hist, SECOND_QUARTER))
    return psi.drift_report(base, cur, WATCHED_COLUMNS).select(
        "feature", "psi", "drifted", "status")


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: did any watched column of the current batch drift?"""
    return psi.drift_verdict(drift_report(spark, data_dir))


def drift_check_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of all 19 encoded features, cleaned history against the cleaned batch."""
    codebooks = tables.domains(spark, data_dir).codebooks
    # The cleaned history is read twice (range, then counts): clean it once.
    base = cut_lineage(cleaning.clean_features(tables.history(spark, data_dir), codebooks))
    cur = cleaning.clean_features(tables.batch(spark, data_dir), codebooks)
    return psi.drift_report(base, cur, FEATURE_COLUMNS)


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI over raw category frequencies of the fifteen text category columns."""
    return _categorical_psi(tables.history(spark, data_dir), tables.batch(spark, data_dir),
                            CATEGORY_COLUMNS)


def psi_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every daily batch of the history against the whole history."""
    hist = cleaning.complete_rows(tables.history(spark, data_dir), CLEAN_COLUMNS)
    base = hist.select(*CLEAN_COLUMNS)
    stats = psi.compare(base, hist, WATCHED_COLUMNS, current_keys=[BATCH_COLUMN])
    return stats.select(BATCH_COLUMN, "feature", F.col("cur_rows").alias("rows"),
                        "psi", "drifted", "status")


def psi_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per contract type, each segment's history against its current rows."""
    base, cur = _complete_sides(spark, data_dir)
    stats = psi.compare(base.withColumnRenamed("Contract", "segment"),
                        cur.withColumnRenamed("Contract", "segment"),
                        WATCHED_COLUMNS, shared_keys=["segment"])
    return stats.select("segment", "feature", F.col("base_rows").alias("baseline_rows"),
                        F.col("cur_rows").alias("current_rows"), "psi", "drifted", "status")


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest batch against the history's training side, per watched column.

    The training side is the raw history without its exact 20% hash-chosen
    test side; the raw rows keep their NULLs, so a column with a missing
    value reports ``null_in_baseline`` rather than a score.
    """
    hist = tables.history(spark, data_dir)
    needed = hist.select(ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN, *WATCHED_COLUMNS)
    train = split.exact_split(needed, split.raw_row_key(needed)).filter(F.col("side") == "train")
    return psi.drift_report(train, tables.batch(spark, data_dir), WATCHED_COLUMNS)


def quantile_bin_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI over ten equal-frequency bins from approximate baseline deciles."""
    base, cur = _complete_sides(spark, data_dir)
    return _quantile_bin_psi(base, cur, ["tenure", "MonthlyCharges"])


INJECTION_BATCH = 20260629


def drift_injection_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant a price shift in one history batch and show the drift check flags it."""
    hist = cleaning.complete_rows(tables.history(spark, data_dir), CLEAN_COLUMNS)
    base = hist.select(*CLEAN_COLUMNS)
    day = hist.filter(F.col(BATCH_COLUMN) == INJECTION_BATCH)
    shifted = perturb_gaussian(day, "MonthlyCharges", 15.0, 125.0, center=110.0, seed=42)
    return psi.drift_report(base, shifted.select(*CLEAN_COLUMNS), WATCHED_COLUMNS).select(
        "feature", "psi", "drifted", "status")


def _week_start(batch_id) -> "F.Column":
    from tidemark.functions.timeutil import batch_day
    day = batch_day(batch_id)
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def psi_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each watched column per week (Monday start) against the first quarter.

    Slow drift that no single day shows builds up week over week; the
    baseline is fixed, so the weekly values are comparable with each other.
    """
    hist = tables.history(spark, data_dir)
    base = cleaning.drop_incomplete(_between(hist, FIRST_QUARTER))
    weeks = (cleaning.complete_rows(hist, CLEAN_COLUMNS)
             .select(_week_start(F.col(BATCH_COLUMN)).alias("week_start"), *CLEAN_COLUMNS))
    stats = psi.compare(base, weeks, WATCHED_COLUMNS, current_keys=["week_start"])
    return stats.select("week_start", "feature", F.col("cur_rows").alias("rows"),
                        "psi", "drifted", "status")


def retrain_decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily batch: how many watched columns drifted against the history, and the action.

    Replays the service's retrain gate over every batch of the history: a
    batch with any drifted column would have triggered a retrain.
    """
    per = psi_per_batch(spark, data_dir)
    return per.groupBy(BATCH_COLUMN).agg(
        F.max("rows").alias("rows"),
        F.count_if("drifted").alias("n_drifted"),
        F.array_sort(F.collect_list(F.when(F.col("drifted"), F.col("feature"))))
        .alias("drifted_columns")).withColumn(
        "action", F.when(F.col("n_drifted") > 0, F.lit("retrain")).otherwise(F.lit("none")))


def _charges(df: DataFrame) -> DataFrame:
    """Both charges as doubles with ``*_missing`` and ``*_unparsed`` flags; odd values are NULL."""
    for c in CHARGE_COLUMNS:
        value = number_of(df, c, "double")
        finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
        df = df.withColumns({
            f"{c}_value": F.when(finite, value),
            f"{c}_missing": F.col(c).isNull() | (value.isNotNull() & ~finite),
            f"{c}_unparsed": F.col(c).isNotNull() & value.isNull()})
    return df.select(*(F.col(f"{c}_value").alias(c) for c in CHARGE_COLUMNS),
                     *(f"{c}_{flag}" for c in CHARGE_COLUMNS for flag in ("missing", "unparsed")))


def charge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of both charges between history and batch over their finite numbers.

    TotalCharges is exported as text; values that are missing or spell no number
    are counted for each side and not compared.
    """
    sides = {"baseline": _charges(tables.history(spark, data_dir)),
             "current": _charges(tables.batch(spark, data_dir))}
    reports = []
    for c in CHARGE_COLUMNS:
        report = psi.drift_report(*(side.filter(F.col(c).isNotNull()) for side in sides.values()),
                                  [c])
        for name, side in sides.items():
            odd = side.agg(F.count_if(f"{c}_missing").alias(f"{name}_missing"),
                           F.count_if(f"{c}_unparsed").alias(f"{name}_unparsed"))
            report = report.join(odd.withColumn("feature", F.lit(c)), "feature", "left")
        reports.append(report)
    return reports[0].unionByName(reports[1]).drop("n_null")
