"""Training, scoring and model-evaluation jobs for the churn forest.

One training run:

1. clean the raw rows and store the feature table (Parquet, replaced);
2. split it exactly 80/20 by the seeded row hash and store the split, which
   cuts the lineage before the forest reads the data many times;
3. fit the forest on the train side, score the test side;
4. register the model under the next version of its name and append the
   run's accuracy to the metrics log.

Scoring jobs load a stored model version instead of refitting.  A registry in the
shared folder says which model was trained from which history, so this also works in
a later process.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleaning, forest, split
from tidemark.operators.forest import ForestSettings
from tidemark.plans import cleaning as cleaning_jobs
from tidemark.plans import drift as drift_jobs
from tidemark.schema import (BATCH_COLUMN, CLEAN_COLUMNS, EXPERIMENT_NAME, FEATURE_COLUMNS,
                             LABEL_COLUMN, MODEL_NAME)
from tidemark.session import cut_lineage, shared_root, work_dir
from tidemark.sources import metrics, models, tables
from tidemark.sources.feature_store import FeatureStore

RESULT_SCHEMA = ("train_rows bigint, test_rows bigint, accuracy double, "
                 "majority_share double, model_version int")


@dataclass
class TrainingRun:
    root: str
    model: PipelineModel
    version: int
    sided: DataFrame
    train_rows: int
    test_rows: int
    accuracy: float
    majority_share: float | None

    @property
    def train(self) -> DataFrame:
        return self.sided.filter(F.col("side") == "train").drop("side")

    @property
    def test(self) -> DataFrame:
        return self.sided.filter(F.col("side") == "test").drop("side")

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.train_rows, self.test_rows, self.accuracy, self.majority_share,
              self.version)], RESULT_SCHEMA)


def split_table(table: DataFrame, target: str) -> DataFrame:
    """Exact 80/20 split of a stored feature table, stored at ``target``."""
    sided = split.exact_split(table, split.feature_row_key())
    sided.write.mode("overwrite").parquet(target)
    return table.sparkSession.read.schema(sided.schema).parquet(target)


def _side_counts(sided: DataFrame) -> dict[str, int]:
    return {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}


def save_and_log(runs: DataFrame, root: str, model: PipelineModel, accuracy_: float) -> int:
    """Save a model under the next version of its name and append its accuracy to the log."""
    spark = runs.sparkSession
    version = max(models.next_version(runs, MODEL_NAME),
                  models.last_stored_version(spark, f"{root}/models", MODEL_NAME) + 1)
    models.save_version(model, f"{root}/models", MODEL_NAME, version, spark)
    log_path = f"{root}/metrics_log"
    metrics.seed_log(runs, log_path)
    known = runs.select("run_id").union(metrics.read_log(spark, log_path).select("run_id"))
    run_id = (known.agg(F.max("run_id")).first()[0] or 0) + 1
    metrics.log_metric(spark, log_path, EXPERIMENT_NAME, run_id, "accuracy", accuracy_)
    return version


def run_training(spark: SparkSession, data_dir: str, root: str,
                 source: DataFrame | None = None,
                 settings: ForestSettings = forest.DEFAULT) -> TrainingRun:
    """Clean, split, fit, score, register and log one training run under ``root``.

    Models and the metrics log in ``root`` outlive the run: the next run there
    registers the next version and adds to the same log.
    """
    table = cleaning_jobs.build_feature_table(spark, data_dir, f"{root}/features", source)
    sided = split_table(table, f"{root}/split")
    counts = _side_counts(sided)
    train = sided.filter(F.col("side") == "train").drop("side")
    test = sided.filter(F.col("side") == "test").drop("side")
    model = forest.fit_forest(train, settings=settings)
    acc = forest.accuracy_of(forest.predict(model, test)).first()["accuracy"]
    majority = forest.majority_share(test)
    version = save_and_log(tables.model_runs(spark, data_dir), root, model, acc)
    return TrainingRun(root, model, version, sided, counts.get("train", 0),
                       counts.get("test", 0), acc, majority)


def _registry(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/model-registry"


def _history_identity(spark: SparkSession, data_dir: str) -> str:
    """What tells a history from another or changed one without reading it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        tables.table_path(data_dir, tables.HISTORY))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size, status = files.getContentSummary(path), files.getFileStatus(path)
    text = (f"{status.getPath()}|{size.getLength()}|{size.getFileCount()}"
            f"|{status.getModificationTime()}")
    return hashlib.md5(text.encode()).hexdigest()


def _register(spark: SparkSession, data_dir: str, run: TrainingRun) -> None:
    """Let later jobs, in this process or another, find the run by its history."""
    models.register(spark, _registry(spark), _history_identity(spark, data_dir), {
        "root": run.root, "version": run.version, "train_rows": run.train_rows,
        "test_rows": run.test_rows, "accuracy": run.accuracy,
        "majority_share": run.majority_share})


def stored_model(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The newest model trained on this history, loaded from its saved version.

    If the shared folder has none yet, one is trained first.
    """
    known = models.find_registered(spark, _registry(spark), _history_identity(spark, data_dir))
    if not known or not models.is_stored(
            spark, f"{known['root']}/models", MODEL_NAME, known["version"]):
        run = run_training(spark, data_dir, work_dir(spark, "train"))
        _register(spark, data_dir, run)
        known = models.find_registered(spark, _registry(spark),
                                       _history_identity(spark, data_dir))
    return TrainingRun(
        model=models.load_version(f"{known['root']}/models", MODEL_NAME, known["version"]),
        sided=spark.read.parquet(f"{known['root']}/split"), **known)


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table 80/20, fit the forest, score, register and log."""
    run = run_training(spark, data_dir, work_dir(spark, "train"))
    _register(spark, data_dir, run)
    return run.result(spark)


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh: rebuild the feature table from history, then train on it."""
    return run_training(spark, data_dir, work_dir(spark, "refresh")).result(spark)


def refresh_model_with_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from history plus the current batch, cleaned as one table."""
    both = tables.history(spark, data_dir).unionByName(tables.batch(spark, data_dir))
    return run_training(spark, data_dir, work_dir(spark, "refresh-current"),
                        source=both).result(spark)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check; retrain from history only when a watched column drifted."""
    report = drift_jobs.drift_check(spark, data_dir)
    # One row per watched column: bounded by the number of columns.
    rows = report.select("feature", "drifted").collect()
    drifted = sorted(r["feature"] for r in rows if r["drifted"])
    schema = ("drifted_any boolean, drifted_columns array<string>, action string, "
              "model_version int, accuracy double")
    if drifted:
        run = run_training(spark, data_dir, work_dir(spark, "retrain"))
        return spark.createDataFrame([(True, drifted, "retrain", run.version, run.accuracy)],
                                     schema)
    return spark.createDataFrame([(False, [], "none", None, None)], schema)


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the train side and describe it: trees, nodes, train accuracy."""
    run = run_training(spark, data_dir, work_dir(spark, "train"))
    train_acc = forest.accuracy_of(forest.predict(run.model, run.train)).first()["accuracy"]
    return forest.describe(run.model, run.train_rows, train_acc, spark)


def _as_feature_list(df: DataFrame) -> DataFrame:
    return df.select(F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
                     .alias("features"), F.col(LABEL_COLUMN).alias("label"),
                     "prediction", "probability")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and probability of churn for every held-out feature-table row."""
    run = stored_model(spark, data_dir)
    return _as_feature_list(forest.predict(run.model, run.test))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows counted by true and predicted class."""
    return forest.confusion(forest_predict(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class on the held-out rows."""
    return forest.class_metrics(forest_predict(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 features ranked by mean decrease in impurity."""
    return forest.importances(stored_model(spark, data_dir).model, FEATURE_COLUMNS, spark)


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored model and predict churn for every cleaned row of the newest batch."""
    run = stored_model(spark, data_dir)
    cleaned = cleaning_jobs.feature_table(spark, data_dir, tables.batch(spark, data_dir))
    return forest.predict(run.model, cleaned).select(*CLEAN_COLUMNS, "prediction",
                                                     "probability")


def accuracy_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the stored model on every daily batch, each cleaned on its own."""
    run = stored_model(spark, data_dir)
    codebooks = tables.domains(spark, data_dir).codebooks
    hist = tables.history(spark, data_dir)
    complete = cleaning.complete_rows(hist.select(BATCH_COLUMN, *CLEAN_COLUMNS), CLEAN_COLUMNS)
    encoded = cleaning.encode_features(complete, codebooks)
    per_batch = cleaning.complete_rows(encoded, ["MonthlyCharges", "TotalCharges"]).dropDuplicates()
    scored = forest.predict(run.model, per_batch)
    return scored.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col(LABEL_COLUMN)).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the one-rule prediction 'month-to-month contracts churn'."""
    table = cleaning_jobs.feature_table(spark, data_dir)
    rule = F.when(F.col("Contract") == 0, F.lit(1)).otherwise(F.lit(0))
    return forest.accuracy_of(table.withColumn("prediction", rule))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model as a new version, load it back, and compare predictions."""
    root = work_dir(spark, "roundtrip")
    table = cleaning_jobs.build_feature_table(spark, data_dir, f"{root}/features")
    sided = split_table(table, f"{root}/split")
    model = forest.fit_forest(sided.filter(F.col("side") == "train").drop("side"))
    version = models.next_version(tables.model_runs(spark, data_dir), MODEL_NAME)
    models.save_version(model, f"{root}/models", MODEL_NAME, version, spark)
    loaded = models.load_version(f"{root}/models", MODEL_NAME, version)
    # Both models score the same stored rows in one projection.
    both = forest.predict(model, table).withColumnRenamed("prediction", "a").drop("probability")
    both = forest.predict(loaded, both).withColumnRenamed("prediction", "b")
    return both.agg(F.lit(version).cast("int").alias("model_version"),
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("a") == F.col("b")).alias("n_equal"))


def forest_cross_validate(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated accuracy over hash-assigned folds of the feature table."""
    root = work_dir(spark, "cv")
    table = cleaning_jobs.build_feature_table(spark, data_dir, f"{root}/features")
    folded = table.withColumn("fold", split.fold_of(split.feature_row_key(), folds))
    results = []
    for f in range(folds):
        train = folded.filter(F.col("fold") != f)
        test = folded.filter(F.col("fold") == f)
        model = forest.fit_forest(train.drop("fold"))
        row = forest.accuracy_of(forest.predict(model, test)).first()
        results.append((f, train.count(), row["rows"], row["accuracy"]))
    return spark.createDataFrame(
        results, "fold int, train_rows bigint, test_rows bigint, accuracy double")


DEPTHS = (5, 10, 20, 30)


def forest_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the forest at several depth limits."""
    run = stored_model(spark, data_dir)
    results = []
    for depth in DEPTHS:
        settings = ForestSettings(max_depth=depth)
        model = forest.fit_forest(run.train, settings=settings)
        acc = forest.accuracy_of(forest.predict(model, run.test)).first()["accuracy"]
        results.append((depth, run.train_rows, run.test_rows, acc))
    return spark.createDataFrame(
        results, "max_depth int, train_rows bigint, test_rows bigint, accuracy double")


def model_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """History-only model against one that also learns the batch, on held-out batch rows."""
    run = stored_model(spark, data_dir)
    root = work_dir(spark, "compare")
    batch_table = cleaning_jobs.build_feature_table(
        spark, data_dir, f"{root}/batch_features", tables.batch(spark, data_dir))
    batch_sided = split_table(batch_table, f"{root}/batch_split")
    b_train = batch_sided.filter(F.col("side") == "train").drop("side")
    b_test = batch_sided.filter(F.col("side") == "test").drop("side")
    with_batch = forest.fit_forest(run.train.unionByName(b_train))
    n_test = b_test.count()
    out = []
    for name, model, n_train in (("history_only", run.model, run.train_rows),
                                 ("with_batch", with_batch, run.train_rows + b_train.count())):
        acc = forest.accuracy_of(forest.predict(model, b_test)).first()["accuracy"]
        out.append((name, n_train, n_test, acc))
    return spark.createDataFrame(
        out, "model string, train_rows bigint, test_rows bigint, accuracy double")


def history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw history row with its side of the exact, seeded 80/20 split."""
    hist = tables.history(spark, data_dir).select("customerID", BATCH_COLUMN, "recorded_at")
    sided = split.exact_split(hist, split.raw_row_key(hist))
    return sided.select("customerID", BATCH_COLUMN, "recorded_at", "side")


def merge_into_feature_table(table_path: str, rows: DataFrame) -> int:
    """Append the cleaned ``rows`` that the stored feature table does not hold yet.

    The stored table is only scanned: rows it already holds are found with a
    semi-join, for which Spark broadcasts the stored batch if its bytes allow, then
    the batch's remaining rows are appended.  Returns the number of rows added.
    """
    spark = rows.sparkSession
    batch = cut_lineage(rows.select(*CLEAN_COLUMNS).dropDuplicates())
    table = spark.read.schema(batch.schema).parquet(table_path)
    held = table.join(batch, CLEAN_COLUMNS, "left_semi")
    # Stored before the append, so the rows written never depend on a
    # re-read of the table they are being added to.
    fresh = cut_lineage(batch.join(held, CLEAN_COLUMNS, "left_anti"), "merge-new-rows")
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(table_path)
    return added


def feature_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned current batch to the stored feature table (twice: the rerun adds nothing)."""
    path = f"{work_dir(spark, 'feature-merge')}/features"
    cleaning_jobs.build_feature_table(spark, data_dir, path)
    cleaned_batch = cleaning_jobs.feature_table(spark, data_dir, tables.batch(spark, data_dir))
    for _ in range(2):
        merge_into_feature_table(path, cleaned_batch)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def merge_by_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned current batch to a feature table stored by row hash, without moving it."""
    store = FeatureStore(spark, work_dir(spark, "feature-store"))
    store.merge(cleaning_jobs.feature_table(spark, data_dir))
    store.merge(cleaning_jobs.feature_table(spark, data_dir, tables.batch(spark, data_dir)))
    return store.read()
