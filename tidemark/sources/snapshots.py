"""Folders whose readers see all of a change or nothing of it.

``files`` holds what writers wrote, each writer in new folders of its own.
``snapshots`` holds small numbered JSON files; the one with the highest number says
which folders are live.  A writer first completes its files and then publishes the
next snapshot by one rename.  A writer that stops earlier changes nothing: its files
are never listed.  ``unlisted`` names such leftovers, so that whoever runs the store
can delete them; the library itself deletes no earlier run's files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


class SnapshotConflictError(RuntimeError):
    """Another writer has published since the snapshot that this one started from."""


@dataclass(frozen=True)
class Snapshot:
    """A published state: what each key stands for, usually a folder."""

    number: int = 0
    entries: dict[str, Any] = field(default_factory=dict)


class SnapshotFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def names(self, folder: str) -> list[str]:
        """What a folder below the root holds, hidden and marker files left out."""
        path = self._path(folder)
        found = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(name for name in (one.getPath().getName() for one in found)
                      if not name.startswith((".", "_")))

    def latest(self) -> Snapshot:
        """The newest published state; number 0 and no entries before the first one."""
        number = max((int(n) for n in self.names("snapshots") if n.isdigit()), default=0)
        if not number:
            return Snapshot()
        stream = self._files.open(self._path(f"snapshots/{number}"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Snapshot(number, json.loads(text))

    def new_folder(self) -> str:
        """A name below the root that no other writer uses."""
        return f"files/{uuid.uuid4().hex}"

    def publish(self, entries: dict[str, Any], after: Snapshot) -> Snapshot:
        """Make ``entries`` the newest state, unless ``after`` is not the newest any more."""
        number = after.number + 1
        draft, final = self._path(f"snapshots/.{uuid.uuid4().hex}"), self._path(
            f"snapshots/{number}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(entries, indent=1).encode()))
        finally:
            stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            self._files.delete(draft, False)
            raise SnapshotConflictError(f"{self.root} already has snapshot {number}")
        return Snapshot(number, entries)

    def update(self, change: Callable[[dict[str, Any]], dict[str, Any]],
               attempts: int = 10) -> Snapshot:
        """Publish ``change(entries)``, starting over when another writer was faster."""
        for _ in range(attempts - 1):
            latest = self.latest()
            try:
                return self.publish(change(dict(latest.entries)), latest)
            except SnapshotConflictError:
                continue
        latest = self.latest()
        return self.publish(change(dict(latest.entries)), latest)

    def unlisted(self) -> list[str]:
        """Writers' folders that the newest state does not use."""
        live = {str(entry).split("/")[1] for entry in self.latest().entries.values()
                if str(entry).startswith("files/")}
        return [f"{self.root}/files/{name}" for name in self.names("files") if name not in live]
