"""Replacing stored tables: complete or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.session import work_dir
from tidemark.sources.parquet_io import replace_parquet


@pytest.mark.parametrize("replace", [replace_parquet])
def test_a_failed_write_keeps_the_old_table(spark, replace):
    path = f"{work_dir(spark, 'replace-test')}/table"
    first = spark.range(100)
    assert replace(first, path).count() == 100
    stops = first.select(F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped for this test")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped for this test"):
        replace(stops, path)
    assert spark.read.format("parquet" if replace is replace_parquet else "csv").load(
        path).count() >= 100
    assert replace(spark.range(7), path).count() == 7


def test_a_table_can_be_replaced_by_rows_read_from_it(spark):
    path = f"{work_dir(spark, 'replace-test')}/table"
    stored = replace_parquet(spark.range(10), path)
    assert sorted(r[0] for r in replace_parquet(stored.filter("id > 6"), path).collect()) == [7, 8, 9]
