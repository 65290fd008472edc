"""Random-forest churn classifier on MLlib, and its evaluation operators.

Category codes are used as ordered numbers.  Settings: 100 trees, seed 42,
bootstrap samples, Gini impurity, 4 candidate features per split (the floor
of the square root of 19).  Trees are grown from counts that Spark adds up (see
``histogram_forest``) into MLlib's model; prediction is a narrow ``transform``;
every metric is an aggregate over predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.histogram_forest import HistogramForestClassifier
from tidemark.schema import FEATURE_COLUMNS, LABEL_COLUMN

VECTOR = "_features"


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 10
    seed: int = 42
    candidates: str = "4"
    max_bins: int = 32
    min_instances: int = 1
    #: Node sums that a task gathers in one pass over the rows.
    memory_mb: int = 256
    # These change the bootstrap samples, so they are settings and don't follow the machine.
    least_partitions: int = 32
    partition_rows: int = 1_000_000


DEFAULT = ForestSettings()


def forest_pipeline(features: Sequence[str] = FEATURE_COLUMNS, label: str = LABEL_COLUMN,
                    settings: ForestSettings = DEFAULT) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    forest = HistogramForestClassifier(
        labelCol=label, featuresCol=VECTOR, numTrees=settings.num_trees,
        maxDepth=settings.max_depth, seed=settings.seed,
        featureSubsetStrategy=settings.candidates, impurity="gini", bootstrap=True,
        subsamplingRate=1.0, maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances, maxMemoryInMB=settings.memory_mb)
    return Pipeline(stages=[assembler, forest])


def laid_out(df: DataFrame, columns: Sequence[str], partitions: int) -> DataFrame:
    """The same rows in the same partitions and order, however ``df`` holds them.

    Bagging draws by partition and position, so this makes a refit on the same
    rows return the same trees on any machine.
    """
    return df.repartition(partitions, *columns).sortWithinPartitions(*columns)


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
               label: str = LABEL_COLUMN, settings: ForestSettings = DEFAULT) -> PipelineModel:
    partitions = max(settings.least_partitions, -(-train.count() // settings.partition_rows))
    data = laid_out(train, [*features, label], partitions).withColumn(
        label, F.col(label).cast("double"))
    # The input is read twice, and each time would shuffle and sort the table anew.
    data.persist()
    try:
        return forest_pipeline(features, label, settings).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction`` (int) and ``probability`` (of class 1, double)."""
    scored = model.transform(df)
    return (scored.withColumn("prediction", F.col("prediction").cast("int"))
            .withColumn("probability", F.get(vector_to_array("probability"), 1))
            .drop(VECTOR, "rawPrediction"))


def accuracy_of(predicted: DataFrame, label: str = LABEL_COLUMN,
                prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy (NULL when there are no rows)."""
    return predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def majority_share(df: DataFrame, label: str = LABEL_COLUMN) -> float | None:
    """Share of the most frequent label value (labels are few, so this is small)."""
    rows = df.groupBy(label).count().collect()
    total = sum(r["count"] for r in rows)
    return max(r["count"] for r in rows) / total if total else None


def confusion(predicted: DataFrame, label: str = "label",
              prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) over {0, 1} x {0, 1}, empty pairs included."""
    spark = predicted.sparkSession
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)],
                                 "label int, prediction int")
    counts = predicted.groupBy(F.col(label).cast("int").alias("label"),
                               F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["label", "prediction"], "left").fillna(0, ["rows"])


def class_metrics(predicted: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support of each class 0 and 1."""
    cm = confusion(predicted, label, prediction)
    rows = []
    for c in (0, 1):
        tp = F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("rows")))
        pred_c = F.sum(F.when(F.col("prediction") == c, F.col("rows")))
        support = F.sum(F.when(F.col("label") == c, F.col("rows")))
        rows.append(cm.agg(F.lit(c).alias("class"), F.coalesce(support, F.lit(0)).alias("support"),
                           F.coalesce(tp, F.lit(0)).alias("tp"),
                           F.coalesce(pred_c, F.lit(0)).alias("pred")))
    per = rows[0].unionByName(rows[1])
    precision = F.try_divide(F.col("tp").cast("double"), F.when(F.col("pred") > 0, F.col("pred")))
    recall = F.try_divide(F.col("tp").cast("double"),
                          F.when(F.col("support") > 0, F.col("support")))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall")))
    return per.select(F.col("class").cast("int"), F.col("support").cast("bigint"),
                      "precision", "recall", f1.alias("f1"))


def forest_stage(model: PipelineModel):
    return model.stages[-1]


def describe(model: PipelineModel, train_rows: int, train_accuracy: float, spark) -> DataFrame:
    """One row describing a fitted forest."""
    forest = forest_stage(model)
    total_nodes = sum(t.numNodes for t in forest.trees)
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.numFeatures, forest.numClasses, int(train_rows),
          int(total_nodes), float(train_accuracy))],
        "num_trees int, num_features int, num_classes int, train_rows bigint, "
        "total_nodes bigint, train_accuracy double")


def importances(model: PipelineModel, features: Sequence[str], spark) -> DataFrame:
    """Mean decrease in impurity per feature, normalised to sum to 1, with rank."""
    values = forest_stage(model).featureImportances.toArray()
    pairs = sorted(zip(features, (float(v) for v in values)), key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")
