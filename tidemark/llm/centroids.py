"""Clusters of vectors around centroids, with the nearest centroid found by sorted lists.

For every component the centroids are sorted by their value there.  From a
vector's own value the lists are walked outward in step, nearest first, and each
centroid met is measured exactly.  One that no list has shown yet differs in every
component by at least as much as the entry reached there, so once the squares of
these differences add up to more than the best distance, the search ends.

Components are whole numbers, so sums and distances are exact and do not depend on
the order in which tasks add them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import Workspace
from tidemark.sources.tables import read_table

#: Squares of differences of 64 such components fit into 64 bits.
LARGEST = 1 << 27
_STEP_ROWS = 4096


@dataclass(frozen=True)
class ClusterSettings:
    clusters: int = 40
    dimensions: int = 64
    rounds: int = 5
    #: Components are multiplied by this and rounded down.
    scale: int = 256
    seed: int = 2


class SortedCentroids:
    """Centroids in one sorted list for each component."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        ends = np.full((centroids.shape[1], 1), 4 * LARGEST)
        self.values = np.hstack([-ends, np.sort(centroids, axis=0).T, ends])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest centroid and the squared distance; ties go to the smaller number."""
        number = np.empty(len(points), dtype=np.int64)
        distance = np.empty(len(points), dtype=np.int64)
        dimension = np.arange(points.shape[1])
        after = np.stack([np.searchsorted(values, column) for values, column in
                          zip(self.values, points.T, strict=True)], axis=1)
        before = after - 1
        known = np.full((len(points), len(self.centroids)), np.iinfo(np.int64).max)
        seen = np.zeros(known.shape, dtype=bool)
        row = np.arange(len(points))
        while len(row):
            below = points - self.values[dimension, before]
            above = self.values[dimension, after] - points
            down = below <= above
            met = self.order[dimension, np.where(down, before, after) - 1]
            before, after = before - down, after + ~down
            new = np.zeros(known.shape, dtype=bool)
            new[np.arange(len(row))[:, None], met] = True
            at, centroid = np.nonzero(new & ~seen)
            known[at, centroid] = np.square(points[at] - self.centroids[centroid]).sum(axis=1)
            seen |= new
            best = known.min(axis=1)
            frontier = np.square(np.minimum(below, above)).sum(axis=1)
            done = (frontier > best) | seen.all(axis=1)
            number[row[done]], distance[row[done]] = known[done].argmin(axis=1), best[done]
            row, points, before, after, known, seen = (
                part[~done] for part in (row, points, before, after, known, seen))
        return number, distance


def whole_vectors(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    """``vec_id`` and the scaled ``components`` (32-bit, little-endian) of usable vectors.

    Vectors of another length, and those with a null or non-finite component, are
    left out.  Scaled values beyond ``LARGEST`` either way count as ``LARGEST``.
    """
    size = settings.dimensions

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False))
            values = pc.list_flatten(batch.column("embedding"))
            # A null becomes NaN here.
            values = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                whole = np.floor(values[usable] * settings.scale).clip(-LARGEST, LARGEST)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(usable)),
                 pa.array([one.tobytes() for one in whole.astype("<i4")], pa.binary())],
                names=["vec_id", "components"])

    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        scaled, "vec_id long, components binary")


def _points(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a batch as numbers, a few thousand at a time, and the first one's place."""
    column = batch.column("components")
    for start in range(0, batch.num_rows, _STEP_ROWS):
        raw = b"".join(column.slice(start, _STEP_ROWS).to_pylist())
        yield start, np.frombuffer(raw, "<i4").reshape(-1, size).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean, rounded down, of the vectors nearest to it."""
    shape = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        total, rows = np.zeros(shape, dtype=np.int64), np.zeros(shape[0], dtype=np.int64)
        for batch in batches:
            for _, points in _points(batch, shape[1]):
                cluster, _ = lists.nearest(points)
                np.add.at(total, cluster, points)
                rows += np.bincount(cluster, minlength=shape[0])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(rows, shape[1]))],
            names=["place", "total", "rows"])

    moved = centroids.copy()
    # One row for each component of each centroid.
    for place, total, rows in vectors.select("components").mapInArrow(
            added, "place long, total long, rows long").groupBy("place").agg(
            F.sum("total"), F.sum("rows")).collect():
        if rows:
            moved[divmod(place, shape[1])] = total // rows
    return moved


def cluster_vectors(vectors: DataFrame, settings: ClusterSettings = ClusterSettings()) -> DataFrame:
    """Cluster ``vectors (vec_id, embedding)`` and describe each usable vector's cluster.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    The first centroids are vectors drawn by a hash of their id, a null id counting as
    an empty one.  With fewer usable vectors than clusters there are as many clusters
    as vectors; without any there are no rows.  Repeated rows are clustered like other
    rows, and other columns are ignored.
    """
    space = Workspace(vectors.sparkSession, "clusters")
    usable = space.store(whole_vectors(vectors, settings), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(
        F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(drawn, "components").limit(settings.clusters).select(
        "components").collect()
    centroids = np.frombuffer(b"".join(r[0] for r in first), "<i4").reshape(
        -1, settings.dimensions).astype(np.int64)
    for _ in range(settings.rounds if len(centroids) else 0):
        centroids = _moved(usable, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            for start, points in _points(batch, settings.dimensions):
                cluster, distance = lists.nearest(points)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(start, len(points)),
                     pa.array(cluster, pa.int32()), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"])

    members = space.store(usable.mapInArrow(
        assigned, "vec_id long, cluster int, distance long"), "members")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    described = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(
        ",".join(map(str, one)).encode()).hexdigest())
        for i, one in enumerate(centroids.tolist()) if i in inertia]
    # One row for each cluster.
    return members.join(F.broadcast(vectors.sparkSession.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")),
        "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                          "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
