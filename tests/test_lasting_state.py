"""What one job stores is there for the next one."""

from __future__ import annotations

from tidemark.operators.forest import ForestSettings
from tidemark.plans import training
from tidemark.session import work_dir
from tidemark.sources import metrics

SMALL = ForestSettings(num_trees=3, max_depth=3)


def test_second_training_in_one_root_adds_a_version_and_a_log_row(spark, small_dir):
    root = work_dir(spark, "lasting")
    first = training.run_training(spark, small_dir, root, settings=SMALL)
    logged = {tuple(r) for r in metrics.read_log(spark, f"{root}/metrics_log").collect()}
    second = training.run_training(spark, small_dir, root, settings=SMALL)
    after = {tuple(r) for r in metrics.read_log(spark, f"{root}/metrics_log").collect()}
    assert second.version == first.version + 1
    assert logged < after and len(after) == len(logged) + 1
