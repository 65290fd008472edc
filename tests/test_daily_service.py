"""Jobs that find in storage what earlier ones left, also in another process."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.processes import run_later
from tidemark.operators import cleaning
from tidemark.operators.forest import ForestSettings
from tidemark.plans import scoring, service, training
from tidemark.schema import BATCH_COLUMN, FEATURE_COLUMNS
from tidemark.session import shared_root, work_dir
from tidemark.sources import tables

SMALL = ForestSettings(num_trees=3, max_depth=3)


@pytest.fixture
def quick_forest(monkeypatch):
    """Training jobs that fit three shallow trees."""
    fit = training.forest.fit_forest
    monkeypatch.setattr(training.forest, "fit_forest",
                        lambda train, settings=None, **other: fit(train, settings=SMALL, **other))


def test_a_later_process_scores_without_fitting(spark, small_dir, quick_forest):
    found = scoring.score_subscribers(spark, small_dir)
    batch = tables.batch(spark, small_dir)
    assert found.count() == batch.count()
    here = found.agg(F.sum("probability"), F.sum("prediction"), F.count("unusable")).first()
    printed = run_later(shared_root(spark), f"""
from pyspark.sql import functions as F
from tidemark.operators import forest
from tidemark.plans import scoring
def refuse(*_, **__):
    raise AssertionError("fitted again")
forest.fit_forest = refuse
found = scoring.score_subscribers(spark, {small_dir!r})
print(list(found.agg(F.sum("probability"), F.sum("prediction"), F.count("unusable")).first()))
""")
    there = json.loads(printed.strip().splitlines()[-1])
    assert there == pytest.approx(list(here))


def test_rows_without_a_usable_value_name_the_column(spark, small_dir, quick_forest):
    whole = cleaning.complete_rows(tables.batch(spark, small_dir)).filter(
        "TotalCharges rlike '^[0-9]+$'").limit(1)
    changes = {"tenure": F.lit(None).cast("int"), "MonthlyCharges": F.lit(float("nan")),
               "TotalCharges": F.lit(" "), "Churn": F.lit(None).cast("string")}
    model = training.stored_model(spark, small_dir).model
    codebooks = tables.domains(spark, small_dir).codebooks
    for column, value in changes.items():
        scored = scoring.score_rows(whole.withColumn(column, value), model, codebooks).first()
        usable = column not in FEATURE_COLUMNS
        assert scored["unusable"] == (None if usable else column)
        assert (scored["prediction"] is not None) == (scored["probability"] is not None) == usable
    # With several at fault, the first in table order is named.
    both = whole.withColumns({"TotalCharges": F.lit("n/a"), "gender": F.lit(None).cast("string")})
    assert scoring.score_rows(both, model, codebooks).first()["unusable"] == "gender"


def test_the_second_day_builds_on_the_stored_first(spark, small_dir):
    root = work_dir(spark, "service-test")
    past, batch = tables.history(spark, small_dir), tables.batch(spark, small_dir)
    last = past.agg(F.max(BATCH_COLUMN)).first()[0]
    runs = tables.model_runs(spark, small_dir)
    service.open_store(past.filter(F.col(BATCH_COLUMN) < last), runs, root)
    for _ in range(2):
        service.receive_batch(past.filter(F.col(BATCH_COLUMN) == last), root)
    service.run_day(spark, small_dir, root, SMALL)
    run_later(shared_root(spark), f"""
from tidemark.operators.forest import ForestSettings
from tidemark.plans import service
from tidemark.sources import tables
service.receive_batch(tables.batch(spark, {small_dir!r}), {root!r})
service.run_day(spark, {small_dir!r}, {root!r}, ForestSettings(num_trees=3, max_depth=3))
""")
    one, two = sorted(service.service_report(spark, root).collect(), key=lambda r: r["day"])
    logged = runs.filter("accuracy is not null").count()
    known = runs.agg(F.max("model_version")).first()[0]
    last_rows = past.filter(F.col(BATCH_COLUMN) == last).count()
    assert (one["history_rows"], one["current_rows"]) == (past.count() - last_rows, last_rows)
    assert (two["history_rows"], two["current_rows"]) == (past.count(), batch.count())
    versions = [*one["versions"], *two["versions"]]
    assert versions == list(range(known + 1, known + 1 + len(versions)))
    assert two["drifted_columns"] == ["MonthlyCharges"] and len(two["versions"]) == 2
    assert two["log_rows"] == logged + len(versions)


def test_retraining_follows_the_drift_check(spark, small_dir, quick_forest):
    # Copies of the tables with complete rows; the second batch repeats the history.
    past = cleaning.complete_rows(tables.history(spark, small_dir))
    drifted = cleaning.complete_rows(tables.batch(spark, small_dir))
    for batch, action in ((drifted, "retrain"), (past, "none")):
        folder = work_dir(spark, "tables")
        past.write.parquet(tables.table_path(folder, tables.HISTORY))
        batch.write.parquet(tables.table_path(folder, tables.BATCH))
        for name in (tables.DOMAINS, tables.MODEL_RUNS):
            tables.read_table(spark, small_dir, name).write.parquet(tables.table_path(folder, name))
        row = training.retrain_on_drift(spark, folder).first()
        assert row["action"] == action and (row["model_version"] is not None) == (
            action == "retrain")


def test_refresh_trains_on_the_whole_history(spark, small_dir, quick_forest):
    row = training.refresh_model(spark, small_dir).first()
    table = cleaning.clean_features(tables.history(spark, small_dir),
                                    tables.domains(spark, small_dir).codebooks).count()
    assert row["train_rows"] + row["test_rows"] == table
    assert row["test_rows"] == -(-table // 5)
