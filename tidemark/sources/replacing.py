"""Replacing a stored folder only once its successor is complete."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Put what ``write(folder)`` writes in the place of ``path``.

    Where ``path`` exists, the new files are written to a hidden folder beside it, and the
    two change places by renaming.  If writing fails, the old folder stays as it was.  It is
    kept, also after a success, under the hidden name that is returned, because running jobs
    may still read it; whoever runs the store deletes it.  Two jobs that replace one folder
    at once are not kept apart.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = fs_path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        write(path)
        return None
    mark = uuid.uuid4().hex
    fresh, previous = (fs_path(target.getParent(), f".{target.getName()}-{kind}-{mark}")
                       for kind in ("new", "replaced"))
    write(fresh.toString())
    if not files.rename(target, previous):
        raise OSError(f"{path} could not be set aside; the new table is complete in {fresh}")
    if not files.rename(fresh, target):
        files.rename(previous, target)
        raise OSError(f"{path} could not be replaced; the new table is complete in {fresh}")
    return previous.toString()
