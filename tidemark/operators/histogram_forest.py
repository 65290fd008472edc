"""MLlib's random forest classifier with another way to fit it, for tables of any length.

MLlib keeps a bag count for each row and tree, which for 100 trees takes many times the
room of the rows.  Here a row is kept as one small code for each feature, and its bag
counts are drawn anew whenever they are needed, always the same.  Trees grow level by
level: tasks count classes by node, feature and code, Spark adds the counts up by tree,
and each tree's best splits follow from its sums.  The fitted model is MLlib's own.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import Workspace

_CHUNK_ROWS = 1 << 16
#: Nodes of one tree whose sums are added up together.
_JOB_NODES = 1024
#: Every task sends sums of all nodes, so more tasks would only send more.
_PASS_TASKS = 64
#: No code is larger, so rows stay where they are.
_STAY = 1 << 20


def _bag_counts() -> np.ndarray:
    """How often a bootstrap sample has a row, for each of 65,536 equally likely draws."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


_BAG_COUNTS = _bag_counts()


class _Tree:
    """Nodes by number, children after their parents; a right child follows its left one."""

    def __init__(self, classes: int):
        self.feature = np.zeros(0, np.int64)
        self.cut = self.child = self.feature
        self.gain = np.zeros(0)
        self.counts = np.zeros((0, classes))
        self.add(np.zeros((1, classes)))

    def add(self, counts: np.ndarray) -> np.ndarray:
        """Add leaves with these class counts and return their numbers."""
        new = len(self.gain) + np.arange(len(counts))
        self.feature = np.append(self.feature, np.zeros_like(new))
        self.cut = np.append(self.cut, np.full_like(new, _STAY))
        self.child = np.append(self.child, new)
        self.gain = np.append(self.gain, np.full(len(new), -1.0))
        self.counts = np.concatenate([self.counts, counts])
        return new

    def split(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Apply the splits found for ``nodes`` and return the new nodes."""
        classes = self.counts.shape[1]
        sides = found[:, 3:].reshape(-1, 2, classes)
        self.counts[nodes] = sides.sum(axis=1)
        apart = found[:, 0] >= 0
        nodes, found = nodes[apart], found[apart]
        new = self.add(sides[apart].reshape(-1, classes))
        self.feature[nodes], self.cut[nodes] = found[:, 0], found[:, 1]
        self.gain[nodes], self.child[nodes] = found[:, 2], new[::2]
        return new

    def prune(self) -> None:
        """Take back splits, from the leaves on, whose two sides predict the same class."""
        predicted = self.counts.argmax(axis=1)
        inner = self.gain > 0
        right = self.child + inner
        alike = predicted[self.child] == predicted[right]
        while (found := inner & alike & ~inner[self.child] & ~inner[right]).any():
            inner &= ~found
        kept = np.zeros(len(inner), bool)
        kept[0] = True
        # Parents come first, so one walk through the numbers reaches every node that is left.
        for node in np.flatnonzero(inner).tolist():
            kept[self.child[node]:self.child[node] + 2] = kept[node]
        number = np.cumsum(kept) - 1
        self.gain = np.where(inner, self.gain, -1.0)[kept]
        self.child = number[self.child][kept]
        self.feature, self.cut = self.feature[kept], self.cut[kept]
        self.counts = self.counts[kept]


@dataclass
class _Job:
    """Nodes of one level of a tree, each with the features that it may be split by."""

    number: int
    tree: int
    nodes: np.ndarray
    #: A row for each choice, a column for each node.
    choices: np.ndarray
    widths: np.ndarray

    def __post_init__(self):
        width = self.widths[self.choices]
        self.begin = np.cumsum(width, axis=1) - width
        self.sizes = width.sum(axis=1)

    def count(self, tree: _Tree, level: int, codes: np.ndarray, bag: np.ndarray) -> np.ndarray:
        """Rows of a chunk by choice, node and code."""
        n = len(bag)
        row = np.flatnonzero(bag)
        node = np.zeros(len(row), np.int64)
        feature = tree.feature * n
        for _ in range(level):
            node = tree.child.take(node) + (codes.take(feature.take(node) + row)
                                            > tree.cut.take(node))
        slots = np.full(len(tree.gain), -1)
        slots[self.nodes] = np.arange(len(self.nodes))
        slot = slots.take(node)
        live = np.flatnonzero(slot >= 0)
        slot, row = slot.take(live), row.take(live)
        times = bag.take(row)
        return np.concatenate([
            np.bincount(begin.take(slot) + codes.take((choice * n).take(slot) + row), times, size)
            for choice, begin, size in zip(self.choices, self.begin, self.sizes, strict=True)])

    def best(self, sums: np.ndarray, classes: int, least: int) -> np.ndarray:
        """For each node: feature (-1: none), cut, gain, and class counts left and right."""
        found = np.zeros((len(self.nodes), 3 + 2 * classes))
        found[:, 0] = -1
        place = np.arange(self.widths.max())
        every = np.arange(len(found))
        for choice, begin, block in zip(self.choices, self.begin, np.split(
                sums, np.cumsum(self.sizes)[:-1]), strict=True):
            inside = place < self.widths[choice][:, None]
            counts = np.where(inside, block.take(begin[:, None] + place, mode="clip"), 0)
            left = counts.reshape(len(found), -1, classes).cumsum(axis=1)
            total = left[:, -1:]
            right = total - left
            # Gini impurity times rows.
            mixed = [side.sum(2) - (side ** 2).sum(2) / np.maximum(side.sum(2), 1)
                     for side in (total, left, right)]
            gain = (mixed[0] - mixed[1] - mixed[2]) / np.maximum(total.sum(2), 1)
            gain[(left.sum(2) < least) | (right.sum(2) < least)] = 0
            cut = gain.argmax(axis=1)
            gain = gain[every, cut]
            undecided = found[:, 0] < 0
            found[undecided, 3:3 + classes] = total[undecided, 0]
            better = np.flatnonzero(gain > np.maximum(found[:, 2], 1e-12))
            cut = cut[better]
            found[better] = np.column_stack([
                choice[better], (cut + 1) * classes - 1, gain[better],
                left[better, cut], right[better, cut]])
        return found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each feature, the label last."""
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return np.vstack([values.reshape(batch.num_rows, -1).T, batch.column("y").to_numpy()])


def _rounded_up(values: np.ndarray) -> np.ndarray:
    """Keep 10 binary digits, so that a column has few different values."""
    part, power = np.frexp(values)
    return np.ldexp(np.ceil(part * 1024) / 1024, power)


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        if batch.num_rows:
            for column, values in enumerate(_rounded_up(_matrix(batch))):
                different, times = np.unique(values, return_counts=True)
                for value, n in zip(different.tolist(), times.tolist(), strict=True):
                    seen[column, value] += n
    rows = [(column, value, n) for (column, value), n in seen.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int32(), pa.float64(), pa.int64()))], names=["feature", "value", "n"])


def _thresholds(values: np.ndarray, times: np.ndarray, most: int) -> np.ndarray:
    """Values that cut a column into at most ``most`` ranges of about equally many rows."""
    if len(values) > most:
        before = np.cumsum(times)
        ends = np.searchsorted(before, before[-1] * np.arange(1, most) / most)
        values = values[np.unique(np.append(ends, len(values) - 1))]
    return values[:-1]


def _coded(thresholds: list[np.ndarray], classes: int, kind: str):
    """Turn rows into chunks of codes ``range * classes + label``, feature by feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([np.concatenate(held, axis=1).tobytes()], pa.binary())],
                names=["part", "chunk", "codes"])

        for batch in batches:
            if not batch.num_rows:
                continue
            *columns, label = _matrix(batch)
            ranges = np.stack([np.searchsorted(cuts, x)
                               for cuts, x in zip(thresholds, columns, strict=True)])
            held.append((ranges * classes + label.astype(np.int64)).astype(kind))
            size += batch.num_rows
            if size >= _CHUNK_ROWS:
                yield chunk()
                number, held, size = number + 1, [], 0
        if size:
            yield chunk()
    return run


class HistogramForestClassifier(RandomForestClassifier):
    """Takes MLlib's parameters and returns MLlib's model; always bootstraps whole samples."""

    def _choices(self, features: int) -> int:
        given = self.getFeatureSubsetStrategy()
        if given == "auto":
            return features if self.getNumTrees() == 1 else math.ceil(math.sqrt(features))
        return min(int(given), features)

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"),
                              F.col(self.getLabelCol()).cast("double").alias("y"))
        # A column has at most 512 values for each power of two.
        counted = rows.mapInArrow(_value_counts, "feature int, value double, n long").groupBy(
            "feature", "value").agg(F.sum("n").alias("n")).toPandas().sort_values("value")
        if counted.empty:
            raise ValueError("a forest can't be fitted without rows")
        *columns, labels = [(own["value"].to_numpy(), own["n"].to_numpy())
                            for _, own in counted.groupby("feature")]
        classes = max(2, int(labels[0].max()) + 1)
        thresholds = [_thresholds(*column, self.getMaxBins()) for column in columns]
        widths = np.array([(len(cuts) + 1) * classes for cuts in thresholds])
        kind = "<u1" if widths.max() <= 256 else "<u4"
        chunks = rows.mapInArrow(_coded(thresholds, classes, kind),
                                 "part int, chunk int, codes binary").persist()
        try:
            trees = self._grow(chunks.coalesce(_PASS_TASKS), widths, classes, kind)
        finally:
            chunks.unpersist()
        return self._model(dataset.sparkSession, trees, thresholds, classes)

    def _grow(self, chunks: DataFrame, widths: np.ndarray, classes: int, kind: str) -> list[_Tree]:
        trees = [_Tree(classes) for _ in range(self.getNumTrees())]
        open_nodes = [np.zeros(1, np.int64) for _ in trees]
        random = np.random.default_rng(self.getSeed() % (1 << 63))
        least, choices = self.getMinInstancesPerNode(), self._choices(len(widths))
        most = max(_JOB_NODES, (self.getMaxMemoryInMB() << 20) // (8 * choices * int(widths.max())))
        for level in range(self.getMaxDepth()):
            passes: list[list[_Job]] = [[]]
            for t, nodes in enumerate(open_nodes):
                for a in range(0, len(nodes), _JOB_NODES):
                    own = nodes[a:a + _JOB_NODES]
                    if sum(len(job.nodes) for job in passes[-1]) + len(own) > most:
                        passes.append([])
                    order = random.random((len(own), len(widths))).argsort(axis=1)
                    passes[-1].append(_Job(len(passes[-1]), t, own, order[:, :choices].T, widths))
            open_nodes = [np.zeros(0, np.int64) for _ in trees]
            for jobs in filter(None, passes):
                for number, best in self._best_splits(
                        chunks, trees, jobs, level, classes, kind, least):
                    tree = trees[jobs[number].tree]
                    new = tree.split(jobs[number].nodes, np.frombuffer(best).reshape(
                        -1, 3 + 2 * classes))
                    counts = tree.counts[new]
                    new = new[(counts.max(axis=1) < counts.sum(axis=1))
                              & (counts.sum(axis=1) >= 2 * least)]
                    open_nodes[jobs[number].tree] = np.append(open_nodes[jobs[number].tree], new)
        return trees

    def _best_splits(self, chunks: DataFrame, trees: list[_Tree], jobs: list[_Job], level: int,
                     classes: int, kind: str, least: int) -> list[tuple[int, bytes]]:
        """One pass over the rows: the best splits of all nodes in ``jobs``."""
        shared = chunks.sparkSession.sparkContext.broadcast((trees, jobs))
        seed = self.getSeed() % (1 << 63)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, jobs = shared.value
            sums = [np.zeros(job.sizes.sum()) for job in jobs]
            for batch in batches:
                for part, chunk, codes in zip(*(batch.column(i) for i in range(3)), strict=True):
                    codes = np.frombuffer(codes.as_buffer(), kind)
                    place = (part.as_py(), chunk.as_py())
                    for job, total in zip(jobs, sums, strict=True):
                        draws = np.random.default_rng((seed, job.tree, *place)).integers(
                            0, 1 << 16, len(codes) // len(job.widths), np.uint16)
                        total += job.count(trees[job.tree], level, codes, _BAG_COUNTS.take(draws))
            for job, total in zip(jobs, sums, strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([job.number], pa.int32()),
                     pa.array([total.astype("<u4").tobytes()], pa.binary())], names=["job", "sums"])

        def choose(sums: pd.DataFrame) -> pd.DataFrame:
            job = shared.value[1][int(sums["job"].iloc[0])]
            total = np.zeros(job.sizes.sum())
            for own in sums["sums"]:
                total += np.frombuffer(own, "<u4")
            return pd.DataFrame({"job": [job.number],
                                 "best": [job.best(total, classes, least).tobytes()]})

        found = chunks.mapInArrow(count, "job int, sums binary").groupBy("job").applyInPandas(
            choose, "job int, best binary").collect()
        shared.unpersist()
        return sorted((row["job"], bytes(row["best"])) for row in found)

    def _model(self, spark, trees: list[_Tree], thresholds: list[np.ndarray],
               classes: int) -> RandomForestClassificationModel:
        """Write the trees as MLlib saves a model, and load it."""
        tables = []
        for t, tree in enumerate(trees):
            tree.prune()
            n = tree.counts.sum(axis=1)
            inner = tree.gain > 0
            tables.append(pa.table({
                "treeID": np.full(len(n), t, np.int32), "id": np.arange(len(n), dtype=np.int32),
                "prediction": tree.counts.argmax(axis=1).astype(np.float64),
                "impurity": 1 - ((tree.counts / np.maximum(n, 1)[:, None]) ** 2).sum(axis=1),
                "n": n.astype(np.int64), "gain": tree.gain,
                "left": np.where(inner, tree.child, -1).astype(np.int32),
                "feature": np.where(inner, tree.feature, -1).astype(np.int32),
                "threshold": np.array([
                    thresholds[f][cut // classes] if split else 0.0 for f, cut, split in zip(
                        tree.feature.tolist(), tree.cut.tolist(), inner.tolist(), strict=True)]),
                **{f"class_{c}": tree.counts[:, c] for c in range(classes)}}))
        inner = F.col("feature") >= 0
        nodes = spark.createDataFrame(pa.concat_tables(tables)).select("treeID", F.struct(
            "id", "prediction", "impurity",
            F.array(*[f"class_{c}" for c in range(classes)]).alias("impurityStats"),
            F.col("n").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
            F.when(inner, F.col("left") + 1).otherwise(-1).alias("rightChild"),
            F.struct(F.col("feature").alias("featureIndex"),
                     F.when(inner, F.array("threshold")).otherwise(
                         F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories")).alias("split")).alias("nodeData"))

        def about(kind: str, uid: str, *params: str, **more) -> str:
            own = ("featuresCol", "labelCol", "impurity", "maxDepth", "maxBins", "seed",
                   "minInstancesPerNode", *params)
            return json.dumps({
                "class": f"org.apache.spark.ml.classification.{kind}ClassificationModel",
                "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                "paramMap": {name: self.getOrDefault(name) for name in own},
                "defaultParamMap": {}, "numFeatures": len(thresholds), "numClasses": classes,
                **more})

        space = Workspace(spark, "forest")
        space.store(nodes, "data")
        space.store(spark.createDataFrame(
            [(t, about("DecisionTree", f"{self.uid}_{t}"), 1.0) for t in range(len(trees))],
            "_1 int, _2 string, _3 double"), "treesMetadata")
        space.store(spark.createDataFrame([(about(
            "RandomForest", self.uid, "numTrees", "featureSubsetStrategy",
            numTrees=len(trees)),)], "value string").coalesce(1),
            "metadata", "text", compression="none")
        model = RandomForestClassificationModel.load(space.root)
        space.drop("data", "treesMetadata", "metadata")
        return model
