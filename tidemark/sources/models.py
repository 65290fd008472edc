"""The model store: fitted pipelines saved under ``root/<name>/<version>``.

A version is written once; saving over an existing version fails.  Version
numbers continue from the training-run log.  A registry beside the models says what
each was trained on, so that a job in another process finds and loads it.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.snapshots import SnapshotFolder


class VersionExistsError(RuntimeError):
    """The requested model version is already stored."""


def _slug(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]+", "_", name.strip())


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_slug(name)}/{int(version)}"


def next_version(runs: DataFrame, name: str) -> int:
    """One more than the highest registered version of ``name`` (1 if none)."""
    row = runs.filter(F.col("model_name") == F.lit(name)).agg(
        F.max("model_version").alias("v")).first()
    return int(row["v"]) + 1 if row and row["v"] is not None else 1


def _folder(spark, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark, path: str) -> bool:
    files, p = _folder(spark, path)
    return files.exists(p)


def is_stored(spark, root: str, name: str, version: int) -> bool:
    return _exists(spark, version_path(root, name, version))


def last_stored_version(spark, root: str, name: str) -> int:
    """The highest version of ``name`` that the store at ``root`` holds (0 if none)."""
    files, p = _folder(spark, f"{root.rstrip('/')}/{_slug(name)}")
    if not files.exists(p):
        return 0
    names = (status.getPath().getName() for status in files.listStatus(p))
    return max((int(n) for n in names if n.isdigit()), default=0)


def save_version(model: PipelineModel, root: str, name: str, version: int, spark) -> str:
    """Save ``model`` as ``version`` of ``name``; never overwrites."""
    path = version_path(root, name, version)
    if _exists(spark, path):
        raise VersionExistsError(path)
    model.write().save(path)
    return path


def load_version(root: str, name: str, version: int) -> PipelineModel:
    return PipelineModel.load(version_path(root, name, version))


def register(spark, registry: str, trained_on: str, details: dict) -> None:
    """Record ``details`` of the newest model that was trained on ``trained_on``."""
    SnapshotFolder(spark, registry).update(lambda known: known | {trained_on: details})


def find_registered(spark, registry: str, trained_on: str) -> dict | None:
    """The details registered for ``trained_on``, if there are any."""
    return SnapshotFolder(spark, registry).latest().entries.get(trained_on)
