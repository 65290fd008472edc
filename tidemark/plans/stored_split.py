"""A training/test split that is kept and moved on when rows join.

The rule is that of ``operators.split``: rows in the order of their seeded hash and key,
the first share of them on the test side.  What is stored is each row's hash, sorted,
how many rows each hash range has, and the last row of the test side.  When rows join,
the counts tell where the new boundary lies, and only rows near it or between the old
and the new one are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import md5_bucket32
from tidemark.operators.split import find_in_counts, raw_row_key, test_size
from tidemark.schema import BATCH_COLUMN, ID_COLUMN, LANDED_COLUMN
from tidemark.session import work_dir
from tidemark.sources import tables
from tidemark.sources.snapshots import SnapshotFolder

_IDENTITY = f"{ID_COLUMN} string, {BATCH_COLUMN} long, {LANDED_COLUMN} timestamp"
_ROWS = f"{_IDENTITY}, h long, k string, load int, row_no long"
_ORDER = ["h", "k", "load", "row_no"]
_CHANGES = f"{_IDENTITY}, old_side string, side string"
#: Rows are counted by the upper half of their 32-bit hash.
_RANGE_BITS = 16


def _place(values: list | None = None) -> Column:
    """A row's place in the order, or that of a stored boundary."""
    if values is None:
        return F.struct(*_ORDER)
    kinds = ("long", "string", "int", "long")
    return F.struct(*(F.lit(v).cast(kind).alias(c)
                      for v, kind, c in zip(values, kinds, _ORDER, strict=True)))


def _up_to(boundary: list | None) -> Column:
    if boundary is None:
        return F.lit(False)
    # The plain condition on the hash lets the scan skip files.
    return (F.col("h") <= boundary[0]) & (_place() <= _place(boundary))


class StoredSplit:
    """The split stored at ``root``; every change is published in one step."""

    def __init__(self, spark: SparkSession, root: str, share: float = 0.2, seed: int = 42):
        self.spark, self.share, self.seed = spark, share, seed
        self.folder = SnapshotFolder(spark, root)

    def _stored(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.root}/{folder}" for folder in folders))

    def _store(self, rows: DataFrame) -> str:
        folder = self.folder.new_folder()
        rows.write.parquet(f"{self.folder.root}/{folder}")
        return folder

    def sides(self) -> DataFrame:
        """Every stored row with its side."""
        state = self.folder.latest().entries
        rows = self._stored(state.get("rows", []), _ROWS)
        return rows.select(ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN, F.when(
            _up_to(state.get("boundary")), "test").otherwise("train").alias("side"))

    def add(self, rows: DataFrame, name: str) -> DataFrame:
        """Let ``rows`` join under a name of their own; return what that changes.

        The result has each new row with its ``side`` and no ``old_side``, and every
        older row that had to change sides.  Adding the newest name again changes
        nothing and returns the same.
        """
        before = self.folder.latest()
        state = before.entries or {"names": [], "rows": [], "counts": [], "boundary": None}
        if name in state["names"]:
            if name != state["names"][-1]:
                raise ValueError(f"{name} joined the split before later rows did")
            return self._stored([state["changes"]], _CHANGES)
        keyed = rows.select(ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN, raw_row_key(rows).alias("k"))
        # The row number also splits the rows of one key over several tasks.
        new = self._store(keyed.select(
            ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN,
            md5_bucket32(F.col("k"), self.seed, "split").cast("long").alias("h"), "k",
            F.lit(len(state["names"])).alias("load"),
            F.monotonically_increasing_id().alias("row_no"))
            .repartitionByRange("h", "row_no").sortWithinPartitions("h", "row_no"))
        added = self._stored([new], _ROWS)
        counted = self._store(added.groupBy(
            F.shiftright("h", 32 - _RANGE_BITS).alias("range")).agg(F.count("*").alias("rows")))
        everything = {"names": [*state["names"], name], "rows": [*state["rows"], new],
                      "counts": [*state["counts"], counted]}
        boundary = self._boundary(everything)
        old = state["boundary"]
        moved_to = "test" if (old or [-1]) < (boundary or [-1]) else "train"
        moved = self._stored(state["rows"], _ROWS).filter(
            _up_to(boundary) & ~_up_to(old) if moved_to == "test" else
            _up_to(old) & ~_up_to(boundary))
        identity = [ID_COLUMN, BATCH_COLUMN, LANDED_COLUMN]
        changes = self._store(added.select(
            *identity, F.lit(None).cast("string").alias("old_side"),
            F.when(_up_to(boundary), "test").otherwise("train").alias("side")).unionByName(
            moved.select(*identity, F.lit("train" if moved_to == "test" else "test").alias(
                "old_side"), F.lit(moved_to).alias("side"))))
        self.folder.publish(everything | {"boundary": boundary, "changes": changes}, before)
        return self._stored([changes], _CHANGES)

    def _boundary(self, state: dict) -> list | None:
        """The place of the last test row; each step looks only into the part that holds it."""
        ranges = sorted(map(tuple, self._stored(state["counts"], "range long, rows long").groupBy(
            "range").agg(F.sum("rows")).collect()))
        need = test_size(sum(n for _, n in ranges), self.share)
        if not need:
            return None
        part, before = find_in_counts(ranges, need)
        need -= before
        width = 32 - _RANGE_BITS
        rows = self._stored(state["rows"], _ROWS).filter(
            F.col("h").between(part << width, ((part + 1) << width) - 1))
        # Hashes of a range, keys of a hash, and tasks that numbered a key's copies.
        found = []
        for step in ([F.col("h")], [F.col("k")], [F.col("load"), F.shiftright("row_no", 33)]):
            value, before = find_in_counts(sorted(
                (tuple(r)[:-1], r["count"]) for r in rows.groupBy(*step).count().collect()), need)
            need -= before
            rows = rows.filter(reduce(Column.__and__, map(Column.__eq__, step, value)))
            found += value
        last = rows.select("row_no").orderBy("row_no").offset(need - 1).first()[0]
        return [*found[:3], last]


def split_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes in the stored split of the history when the newest batch joins."""
    split = StoredSplit(spark, work_dir(spark, "stored-split"))
    split.add(tables.history(spark, data_dir), "history")
    return split.add(tables.batch(spark, data_dir), "newest batch")
