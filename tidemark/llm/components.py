"""Connected components of an undirected graph held in a table of edges.

Every task first contracts the edges it sees with a union-find, which leaves
at most one edge per node.  Large-star and small-star rounds then merge what
the tasks found; they never gather a node's neighbours in one place, and the
number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import Workspace

_MOST_ROUNDS = 50


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for start in range(0, len(nodes), 100_000):
        part = nodes[start:start + 100_000]
        yield pd.DataFrame({"a": part, "b": [parent[x] for x in part]}, dtype="int64")


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both if large else both.filter("b < a")
    least = known.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    moved = known.join(least, "a")
    moved = (moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             if large else
             moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
             .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``(node, component)`` for every node that ``edges (a, b)`` touch.

    The component is its smallest node.  Repeated edges, loops and an empty
    table are fine; edges with a null end are ignored.
    """
    clean = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter(
        "a is not null and b is not null and a <> b")
    current = space.store(clean.mapInPandas(_contract, "a long, b long"), f"{name}-0")
    seen = None
    for i in range(1, _MOST_ROUNDS):
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        following = space.store(_star(_star(current, large=True), large=False), f"{name}-{i}")
        space.drop(f"{name}-{i - 1}")
        current = following
    else:
        raise RuntimeError("the components did not settle")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
