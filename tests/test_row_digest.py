"""Digests that stand for whole rows where rows are compared or counted (values made up)."""

from __future__ import annotations

from tidemark.functions.hashing import row_digest


def test_digests_tell_rows_apart_as_grouping_does(spark):
    rows = spark.createDataFrame(
        [("a", "b", 1.0), ("ab", "", 1.0), ("a1:b", None, 1.0), (None, "a1:b", 1.0),
         ("-", None, 1.0), (None, "-", 1.0), ("", None, 1.0), (None, None, 1.0), ("é", "e", 1.0),
         ("a", "b", None), ("a", "b", float("nan")), ("a", "b", float("nan")), ("a", "b", 0.0),
         ("a", "b", -0.0)], "x string, y string, z double")
    by_digest = rows.select(row_digest(rows)).distinct().count()
    assert by_digest == rows.dropDuplicates().count() == 12
