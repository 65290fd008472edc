"""PSI over category frequencies, for text columns the numeric check never watches.

Categories are the distinct raw values seen on either side, compared exactly,
NULL being one category.  With ``a_v`` and ``b_v`` the shares of baseline and
current rows holding ``v``: ``p_v = (a_v + eps) / sum(a + eps)``, ``q_v``
likewise, and ``psi = sum((p_v - q_v) * ln(p_v / q_v))``.

Both sides are unpivoted to (column, value) and counted in one aggregate
(partially aggregated per task), so the shuffle carries one row per distinct
(column, value) per task however skewed the values are.  The rest runs on
that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_counts(baseline: DataFrame, current: DataFrame,
                    columns: Sequence[str]) -> DataFrame:
    """Per (feature, value): rows on each side."""
    columns = list(columns)

    def tagged(df, side):
        return (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
                .unpivot([], columns, "feature", "value").withColumn("side", F.lit(side)))

    both = tagged(baseline, 0).unionByName(tagged(current, 1))
    return both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == 0).alias("n_base"),
        F.count_if(F.col("side") == 1).alias("n_cur"))


def categorical_psi(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                    eps: float = 1e-6, threshold: float = 0.1) -> DataFrame:
    """One row per column: psi, drifted and the number of categories."""
    counts = category_counts(baseline, current, columns)
    # One row per column, so a column's values need not meet in one task.
    totals = counts.groupBy("feature").agg(
        F.sum("n_base").alias("all_base"), F.sum("n_cur").alias("all_cur"),
        (1 + eps * F.count(F.lit(1))).alias("mass"))
    shares = (counts.join(F.broadcast(totals), "feature")
              .withColumn("a", F.try_divide(F.col("n_base").cast("double"), F.col("all_base")))
              .withColumn("b", F.try_divide(F.col("n_cur").cast("double"), F.col("all_cur"))))
    smoothed = (shares
                .withColumn("p", (F.col("a") + eps) / F.col("mass"))
                .withColumn("q", (F.col("b") + eps) / F.col("mass")))
    terms = smoothed.withColumn("t", (F.col("p") - F.col("q")) * F.ln(F.col("p") / F.col("q")))
    result = terms.groupBy("feature").agg(
        F.sum("t").alias("psi_sum"),
        F.sum("n_base").alias("nb"), F.sum("n_cur").alias("nc"),
        F.count(F.lit(1)).cast("int").alias("n_categories"))
    psi = F.when((F.col("nb") > 0) & (F.col("nc") > 0), F.col("psi_sum"))
    return result.select(
        "feature", psi.alias("psi"),
        F.coalesce(psi > F.lit(threshold), F.lit(False)).alias("drifted"), "n_categories")
