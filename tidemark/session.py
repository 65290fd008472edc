"""Session helpers and the shared working folder.

Jobs that write tables (feature table, history store, metrics log, model
store, streaming sinks and checkpoints) place them under one shared folder.
That folder is the cluster's ``spark.checkpoint.dir``; the helpers below read
it from the running session.  Only a local-mode session without that setting
gets a fresh scratch folder of its own (this is what tests do).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so that shuffles are coalesced and skewed
    partitions split at run time; timestamps are interpreted in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    A local-mode session without ``spark.checkpoint.dir`` gets a new scratch
    folder, registered as its checkpoint folder.  On a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique sub-folder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "tidemark writes its tables and checkpoints there")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = 32) -> Iterator[None]:
    """Let partitioned writes inside the block keep up to ``most`` files open in a task.

    Otherwise a task sorts all its rows by partition first, and so holds them decoded, at
    many times their stored size.  A task that meets more partitions sorts the rest.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Workspace:
    """Tables that one run of a job stores between its steps.

    They lie in a new folder under the shared one, so a lost executor costs a
    re-read and not a re-computation.  ``drop`` removes a table as soon as no
    later step reads it; only tables stored through this object can be dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self._stored: set[str] = set()

    def store(self, df, name: str, form: str = "parquet", **options):
        """Write ``df`` as the table ``name`` and return the stored rows.

        ``options`` are those of the writer for ``form``.
        """
        path = f"{self.root}/{name}"
        df.write.format(form).options(**{"compression": "zstd", **options}).save(path)
        self._stored.add(name)
        return self.spark.read.schema(df.schema).format(form).load(path)

    def drop(self, *names: str) -> None:
        """Remove tables stored earlier in this run."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name not in self._stored:
                raise KeyError(f"{name} was not stored in this run")
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._stored.remove(name)


def cut_lineage(df, name: str = "stage"):
    """Store ``df`` as a Parquet table in the shared folder and read it back.

    Used where a plan is read several times (ranges then counts, counting
    rounds of a split) so that it is computed once, and so that a retried
    task reads the same stored rows instead of re-running the upstream plan.
    The stored copy is columnar, so later reads prune columns and push
    filters like any table scan.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
