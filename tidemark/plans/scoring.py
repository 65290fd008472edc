"""Scoring single subscribers of a batch with the stored churn model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casting import number_of
from tidemark.operators import forest
from tidemark.operators.cleaning import Codebooks, encode_features
from tidemark.plans import training
from tidemark.schema import (BATCH_COLUMN, CHARGE_COLUMNS, FEATURE_COLUMNS, ID_COLUMN,
                             LANDED_COLUMN)
from tidemark.sources import tables

_IDENTITY = [ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN]


def _first_unusable(rows: DataFrame) -> Column:
    """The first feature that is missing, or a charge that is not a number; else NULL."""
    def missing(c: str) -> Column:
        number = number_of(rows, c)
        return number.isNull() | F.isnan(number) if c in CHARGE_COLUMNS else F.col(c).isNull()

    return F.coalesce(*(F.when(missing(c), F.lit(c)) for c in FEATURE_COLUMNS))


def score_rows(rows: DataFrame, model: PipelineModel, codebooks: Codebooks) -> DataFrame:
    """Churn prediction for every raw subscriber row, whatever its label.

    Returns ``customerID, batch_id, recorded_at, unusable, prediction, probability``.  No
    row is dropped or merged.  ``unusable`` names the first feature without a usable
    value; such a row has no prediction.
    """
    usable = F.col("unusable").isNull()
    marked = rows.select(*_IDENTITY, *FEATURE_COLUMNS, _first_unusable(rows).alias("unusable"))
    # The model takes no missing values; what it says of such rows is not used.
    encoded = encode_features(marked, codebooks).withColumns(
        {c: F.when(usable, F.col(c)).otherwise(0) for c in FEATURE_COLUMNS})
    scored = forest.predict(model, encoded)
    return scored.select(
        *_IDENTITY, "unusable",
        F.when(usable, (F.col("probability") > 0.5).cast("int")).alias("prediction"),
        F.when(usable, F.col("probability")).alias("probability"))


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest batch scored row by row with the model stored for this history."""
    return score_rows(tables.batch(spark, data_dir), training.stored_model(spark, data_dir).model,
                      tables.domains(spark, data_dir).codebooks)
