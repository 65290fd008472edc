"""A stored feature table laid out by row hash, so that merging rows does not shuffle it.

Rows lie in a fixed number of buckets by the hash of all their columns.  New rows are
dealt to the same buckets and meet only stored rows with an equal hash; what is not there
yet is appended.  The stored table is read, never moved or rewritten.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import CLEAN_COLUMNS
from tidemark.session import cut_lineage

HASH_COLUMN = "row_hash"


def row_hash() -> Column:
    """Equal for equal feature rows; adding 0 makes -0.0 the same as 0.0."""
    return F.xxhash64(*(F.col(c) + F.lit(0) for c in CLEAN_COLUMNS))


class FeatureStore:
    """The feature table at ``root`` in ``buckets`` parts.

    The number belongs to the store: opened with another one, the folder holds another,
    empty store.  Choose it so that a bucket's rows fit one task, as it can't change later.
    A catalog table describes the layout; each session registers it anew.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.path = f"{root.rstrip('/')}/buckets-{buckets}"
        self.table = f"tidemark_features_{md5(self.path.encode()).hexdigest()}"

    def _register(self, rows: DataFrame) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
                       f"CLUSTERED BY ({HASH_COLUMN}) INTO {self.buckets} BUCKETS "
                       f"LOCATION '{location}'")

    def held(self, rows: DataFrame) -> DataFrame:
        """Stored rows whose hash some of ``rows`` (with their hash) have."""
        self._register(rows)
        return self.spark.table(self.table).join(
            rows.select(HASH_COLUMN), HASH_COLUMN, "left_semi")

    def merge(self, rows: DataFrame) -> int:
        """Add the feature rows that the store does not hold yet; return how many."""
        new = cut_lineage(rows.select(*CLEAN_COLUMNS).dropDuplicates()
                          .withColumn(HASH_COLUMN, row_hash()), "merge-rows")
        # Rows of equal hash can differ, so the few that met are compared as a whole.
        # Stored before the append, which must not change what it reads.
        fresh = cut_lineage(new.join(self.held(new), new.columns, "left_anti"), "merge-new-rows")
        added = fresh.count()
        if added:
            fresh.repartition(self.buckets, HASH_COLUMN).write.insertInto(self.table)
        return added

    def read(self) -> DataFrame:
        """All stored feature rows; the store must have been merged into in this session."""
        return self.spark.table(self.table).select(*CLEAN_COLUMNS)
