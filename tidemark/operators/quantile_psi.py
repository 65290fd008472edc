"""PSI over equal-frequency bins taken from approximate baseline quantiles.

Edges are the baseline's 0.1 .. 0.9 quantiles from ``percentile_approx``
(a mergeable sketch: one pass, no sort), duplicates removed.  Bins are
``(-inf, e_1), [e_1, e_2), ..., [e_last, +inf)``; per side the bin shares
plus ``eps`` are renormalised and compared as usual.  The edges are a few
numbers per column, so they are collected and applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def quantile_edges(baseline: DataFrame, columns: Sequence[str],
                   probabilities: Sequence[float] = DECILES,
                   accuracy: int = 20_000) -> dict[str, list[float]]:
    """Sorted distinct approximate quantiles per column (NaN and NULL ignored)."""
    aggs = [F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")),
                                       F.col(c).cast("double")),
                                list(probabilities), accuracy).alias(c) for c in columns]
    row = baseline.agg(*aggs).first()
    return {c: sorted(set(v for v in (row[c] or []) if v is not None)) for c in columns}


def _bin(x, edges: list[float]):
    if not edges:
        return F.lit(0)
    total = None
    for e in edges:
        term = F.when(x >= F.lit(float(e)), 1).otherwise(0)
        total = term if total is None else total + term
    return total


def quantile_bin_psi(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                     eps: float = 1e-6, threshold: float = 0.1,
                     probabilities: Sequence[float] = DECILES) -> DataFrame:
    """One row per column: psi, drifted and the number of bins used."""
    columns = list(columns)
    edges = quantile_edges(baseline, columns, probabilities)

    def coded(df, side):
        return (df.select(*[_bin(F.col(c).cast("double"), edges[c]).alias(c) for c in columns])
                .unpivot([], columns, "feature", "bin").withColumn("side", F.lit(side)))

    counts = (coded(baseline, 0).unionByName(coded(current, 1))
              .groupBy("feature", "bin")
              .agg(F.count_if(F.col("side") == 0).alias("nb"),
                   F.count_if(F.col("side") == 1).alias("nc")))
    spark = baseline.sparkSession
    grid = spark.createDataFrame(
        [(c, b) for c in columns for b in range(len(edges[c]) + 1)], "feature string, bin int")
    full = grid.join(counts, ["feature", "bin"], "left").fillna(0, ["nb", "nc"])
    per = full.groupBy("feature").agg(
        F.collect_list(F.struct("bin", "nb", "nc")).alias("cells"),
        F.sum("nb").alias("tb"), F.sum("nc").alias("tc"),
        F.count(F.lit(1)).cast("int").alias("bins"))
    p = F.transform("cells", lambda s: F.try_divide(s["nb"].cast("double"), F.col("tb")) + eps)
    q = F.transform("cells", lambda s: F.try_divide(s["nc"].cast("double"), F.col("tc")) + eps)
    per = per.withColumn("p", p).withColumn("q", q)
    total = F.aggregate
    per = (per.withColumn("p", F.transform("p", lambda v: v / total("p", F.lit(0.0),
                                                                    lambda a, b: a + b)))
           .withColumn("q", F.transform("q", lambda v: v / total("q", F.lit(0.0),
                                                                 lambda a, b: a + b))))
    terms = F.zip_with("p", "q", lambda a, b: (a - b) * F.ln(a / b))
    psi = F.when((F.col("tb") > 0) & (F.col("tc") > 0),
                 F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))
    return per.select("feature", psi.alias("psi"),
                      F.coalesce(psi > F.lit(threshold), F.lit(False)).alias("drifted"), "bins")
