"""What was known at a moment: running totals over batch day and landing time.

A row is known to a reader who asks for batches up to some day at some moment if its
batch is not later than that day and it had landed by then.  Totals for any number of
readers come from weighted points ``(batch_id, recorded_at, weight)``, so the rows are
grouped once and never repeated for each reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schema import BATCH_COLUMN, LANDED_COLUMN


def first_known_points(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points whose known weights add up to the number of different known ``keys``.

    Of each distinct row only the copies count that landed before all copies in earlier
    batches.  Each gets weight 1; weight -1, where it and the one before are both known,
    makes the row count once.
    """
    first = rows.groupBy(*keys, BATCH_COLUMN).agg(F.min(LANDED_COLUMN).alias(LANDED_COLUMN))
    before = Window.partitionBy(*keys).orderBy(BATCH_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1)
    steps = first.select(BATCH_COLUMN, LANDED_COLUMN, F.min(LANDED_COLUMN).over(before).alias(
        "earlier")).filter(F.col("earlier").isNull() | (F.col(LANDED_COLUMN) < F.col("earlier")))
    added = F.struct(F.col(LANDED_COLUMN).alias("at"), F.lit(1).alias("weight"))
    again = F.struct(F.col("earlier").alias("at"), F.lit(-1).alias("weight"))
    return (steps.select(BATCH_COLUMN, F.inline(F.filter(
        F.array(added, again), lambda point: point["at"].isNotNull())))
        .groupBy(BATCH_COLUMN, F.col("at").alias(LANDED_COLUMN))
        .agg(F.sum("weight").alias("weight")))


def known_totals(points: DataFrame, readers: DataFrame, key: str, through: str, moment: str,
                 name: str) -> DataFrame:
    """``key, name``: the summed weight of the points that each reader knows.

    A point is known if its batch_id is at most ``through`` and it landed before
    ``moment``.  Whole days before the moment's day are compared as totals by batch and
    day; only points of the moment's own day are compared one by one.  Readers that know
    nothing are left out.
    """
    day = F.date_trunc("day", LANDED_COLUMN)
    asked = readers.select(key, F.col(through).alias("_through"), F.col(moment).alias("_moment"),
                           F.date_trunc("day", moment).alias("_day"))
    by_day = points.groupBy(BATCH_COLUMN, day.alias("day")).agg(F.sum("weight").alias("weight"))
    in_reach = F.col(BATCH_COLUMN) <= F.col("_through")
    earlier = by_day.join(asked, in_reach & (F.col("day") < F.col("_day")))
    same_day = points.withColumn("day", day).join(
        asked, (F.col("day") == F.col("_day")) & in_reach
        & (F.col(LANDED_COLUMN) < F.col("_moment")))
    return earlier.select(key, "weight").unionByName(same_day.select(key, "weight")).groupBy(
        key).agg(F.sum("weight").alias(name))
