"""Population Stability Index over equal-width bins of the baseline range.

Definition, with B bins and smoothing ``eps``:

1. ``lo``, ``hi``: minimum and maximum of the baseline column (NULL and NaN
   ignored).  Edges ``e_i = lo + i*((hi-lo)/B)`` for ``i < B``, ``e_B = hi``.
2. A value counts in bin ``j`` when ``lo <= x <= hi`` and exactly ``j`` inner
   edges are ``<= x``; other values, NULL and NaN are not counted.
3. Per side, ``d_j = c_j / (e_(j+1) - e_j) / sum(c) + eps`` and
   ``p_j = d_j / sum(d)`` (``q`` likewise for the current side).
4. ``psi = sum((p_j - q_j) * ln(p_j / q_j))``; ``drifted = psi > threshold``.

``status`` explains a NULL psi: ``null_in_baseline`` (the baseline column has
NULL or NaN), ``constant_baseline`` (no baseline value, or ``lo = hi``),
``no_current_in_range`` (no current value is counted), else ``ok``.

Execution: the baseline range is one global aggregate (one row per column,
so collecting it is bounded by the number of columns).  Each side is then
turned into one integer bin code per column and counted with a single
grouped aggregate; partial aggregation keeps the shuffle at
``groups x columns x (B + 4)`` rows whatever the table size.  The PSI
arithmetic runs on those small rows with array functions.  Comparisons can
be keyed (per batch, per segment): keyed baselines join their bounds to the
rows on the key, a global baseline uses literal edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.binning import ABOVE, BELOW, MISSING, bin_code
from tidemark.session import cut_lineage

STATUS_OK = "ok"
STATUS_NULL_BASELINE = "null_in_baseline"
STATUS_CONSTANT = "constant_baseline"
STATUS_NO_CURRENT = "no_current_in_range"

@dataclass(frozen=True)
class PsiSettings:
    bins: int = 10
    eps: float = 1e-6
    threshold: float = 0.1


DEFAULT = PsiSettings()

# Columns binned by one aggregate: the generated method of many more is too long for the
# JVM to compile.
_BINNED_TOGETHER = 6


def _as_double(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])


def column_bounds(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, column): lo, hi (NaN and NULL ignored), rows and missing count.

    Columns: ``*keys, feature, lo, hi, n_rows, n_missing``.
    """
    keys = list(keys)
    values = _as_double(df, keys, columns).unpivot(keys, list(columns), "feature", "x")
    valid = F.when(~F.isnan("x"), F.col("x"))
    return (values.groupBy(*keys, "feature")
            .agg(F.min(valid).alias("lo"), F.max(valid).alias("hi"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("x").isNull() | F.isnan("x")).alias("n_missing")))


def global_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Bounds of an unkeyed baseline in one aggregate, as {column: (lo, hi, missing)}."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        valid = F.when(~F.isnan(x), x)
        aggs += [F.min(valid).alias(f"lo{i}"), F.max(valid).alias(f"hi{i}"),
                 F.count_if(x.isNull() | F.isnan(x)).alias(f"m{i}")]
    aggs.append(F.count(F.lit(1)).alias("n"))
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"], row[f"m{i}"], row["n"])
            for i, c in enumerate(columns)}


def _bounds_frame(spark, bounds: dict[str, tuple]) -> DataFrame:
    rows = [(c, lo, hi, n, m) for c, (lo, hi, m, n) in bounds.items()]
    return spark.createDataFrame(
        rows, "feature string, lo double, hi double, n_rows bigint, n_missing bigint")


def _code_columns(columns, bins, lo_of, hi_of):
    return [bin_code(F.col(c), lo_of(c), hi_of(c), bins).alias(c) for c in columns]


def bin_code_counts(df: DataFrame, columns: Sequence[str], bins: int, *,
                    keys: Sequence[str] = (), literal_bounds: dict | None = None,
                    keyed_bounds: DataFrame | None = None,
                    bound_keys: Sequence[str] = ()) -> DataFrame:
    """Count bin codes per (keys, column): ``*keys, feature, code, n``.

    Bounds come either as literals (an unkeyed baseline) or as a DataFrame
    keyed by ``bound_keys`` (a subset of ``keys``) that is joined to the rows.
    """
    keys = list(keys)
    if len(columns) > _BINNED_TOGETHER:
        parts = [bin_code_counts(df, columns[i:i + _BINNED_TOGETHER], bins, keys=keys,
                                 literal_bounds=literal_bounds, keyed_bounds=keyed_bounds,
                                 bound_keys=bound_keys)
                 for i in range(0, len(columns), _BINNED_TOGETHER)]
        return reduce(DataFrame.unionByName, parts)
    if literal_bounds is not None:
        codes = _code_columns(columns, bins,
                              lambda c: F.lit(literal_bounds[c][0]).cast("double"),
                              lambda c: F.lit(literal_bounds[c][1]).cast("double"))
        coded = df.select(*keys, *codes)
    else:
        bound_keys = list(bound_keys)
        wide = (keyed_bounds.groupBy(*bound_keys).pivot("feature", list(columns))
                .agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")))
        joined = df.select(*keys, *columns).join(wide, bound_keys, "left")
        codes = _code_columns(columns, bins, lambda c: F.col(f"{c}_lo"),
                              lambda c: F.col(f"{c}_hi"))
        coded = joined.select(*keys, *codes)
    return (coded.unpivot(keys, list(columns), "feature", "code")
            .groupBy(*keys, "feature", "code").agg(F.count(F.lit(1)).alias("n")))


def _count_arrays(counts: DataFrame, keys: Sequence[str], bins: int, prefix: str) -> DataFrame:
    """Fold (code, n) rows into a per-(keys, feature) bin-count array plus tallies."""
    m = F.map_from_entries(F.collect_list(F.struct("code", "n")))
    grouped = counts.groupBy(*keys, "feature").agg(m.alias("m"), F.sum("n").alias("rows"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                      lambda j: F.coalesce(F.element_at("m", j), F.lit(0).cast("bigint")))

    def tally(code):
        return F.coalesce(F.element_at("m", F.lit(code)), F.lit(0).cast("bigint"))

    return grouped.select(*keys, "feature", arr.alias(f"{prefix}_counts"),
                          F.col("rows").alias(f"{prefix}_rows"),
                          tally(BELOW).alias(f"{prefix}_below"),
                          tally(ABOVE).alias(f"{prefix}_above"),
                          tally(MISSING).alias(f"{prefix}_missing"))


def _edges(bins: int) -> Column:
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return F.transform(F.sequence(F.lit(0), F.lit(bins)),
                       lambda i: F.when(i == F.lit(bins), F.col("hi"))
                       .otherwise(F.col("lo") + i.cast("double") * width))


def _smoothed(counts: Column, widths: Column, eps: float, bins: int) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)
    d = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                    lambda j: F.try_divide(F.try_divide(F.get(counts, j).cast("double"),
                                                        F.get(widths, j)), total) + F.lit(eps))
    d_sum = F.aggregate(d, F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.transform(d, lambda x: x / d_sum))


def finish(stats: DataFrame, settings: PsiSettings = DEFAULT) -> DataFrame:
    """PSI and its parts from per-comparison statistics.

    ``stats`` holds ``lo, hi, base_missing, base_counts, cur_counts,
    cur_below, cur_above, cur_missing`` per row.  Adds ``edges, p, q,
    contributions, psi, drifted, status, n_below, n_above, n_null``.
    """
    bins = settings.bins
    base_total = F.aggregate("base_counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    cur_total = F.aggregate("cur_counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    status = (F.when(F.col("base_missing") > 0, F.lit(STATUS_NULL_BASELINE))
              .when(F.col("lo").isNull() | F.col("hi").isNull() | (F.col("lo") >= F.col("hi"))
                    | (base_total == 0), F.lit(STATUS_CONSTANT))
              .when(cur_total == 0, F.lit(STATUS_NO_CURRENT))
              .otherwise(F.lit(STATUS_OK)))
    out = (stats.withColumn("edges", F.when(F.col("lo").isNotNull() & F.col("hi").isNotNull(),
                                            _edges(bins)))
           .withColumn("widths", F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                                             lambda j: F.get("edges", j + 1) - F.get("edges", j)))
           .withColumn("status", status))
    ranged = (F.col("lo") < F.col("hi")) & (F.col("base_missing") == 0)
    out = (out.withColumn("p", F.when(ranged, _smoothed(F.col("base_counts"), F.col("widths"),
                                                        settings.eps, bins)))
           .withColumn("q", F.when(ranged, _smoothed(F.col("cur_counts"), F.col("widths"),
                                                     settings.eps, bins))))
    out = out.withColumn("contributions", F.zip_with(
        "p", "q", lambda a, b: (a - b) * F.ln(a / b)))
    psi = F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b)
    out = out.withColumn("psi", F.when(F.col("status") == STATUS_OK, psi))
    return (out.withColumn("drifted", F.coalesce(F.col("psi") > F.lit(settings.threshold),
                                                 F.lit(False)))
            .withColumn("n_below", F.coalesce("cur_below", F.lit(0).cast("bigint")))
            .withColumn("n_above", F.coalesce("cur_above", F.lit(0).cast("bigint")))
            .withColumn("n_null", F.coalesce("cur_missing", F.lit(0).cast("bigint"))))


def _empty_counts(bins: int) -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), bins)


def compare(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
            settings: PsiSettings = DEFAULT, *, current_keys: Sequence[str] = (),
            shared_keys: Sequence[str] = ()) -> DataFrame:
    """Per-comparison PSI statistics of ``columns`` (see :func:`finish`).

    * No keys: one comparison of the whole baseline with the whole current.
    * ``current_keys``: the whole baseline against each current group (for
      example every daily batch); bounds are global.  Groups without rows
      are absent.
    * ``shared_keys``: both sides grouped by the same key (for example a
      segment); each group's bounds come from its own baseline rows, and
      every key present on either side gets a row.

    Returns ``*keys, feature, lo, hi, base_rows, cur_rows`` plus the columns
    :func:`finish` adds.
    """
    columns = list(columns)
    bins = settings.bins
    current_keys, shared_keys = list(current_keys), list(shared_keys)
    if current_keys and shared_keys:
        raise ValueError("use either current_keys or shared_keys")
    spark = baseline.sparkSession
    if not shared_keys:
        bounds = global_bounds(baseline, columns)
        # One row per watched column: small by construction.
        bounds_df = _bounds_frame(spark, bounds)
        base = bin_code_counts(baseline, columns, bins, literal_bounds=bounds)
        cur = bin_code_counts(current, columns, bins, keys=current_keys, literal_bounds=bounds)
        base_side = bounds_df.join(_count_arrays(base, [], bins, "base"), ["feature"], "left")
        cur_arr = _count_arrays(cur, current_keys, bins, "cur")
        if current_keys:
            stats = cur_arr.join(F.broadcast(base_side), ["feature"], "inner")
        else:
            stats = base_side.join(cur_arr, ["feature"], "left")
    else:
        # Small (keys x columns rows) and read up to four times: store it once.
        keyed = cut_lineage(column_bounds(baseline, columns, shared_keys), "psi-bounds")
        base = bin_code_counts(baseline, columns, bins, keys=shared_keys,
                               keyed_bounds=keyed, bound_keys=shared_keys)
        cur = bin_code_counts(current, columns, bins, keys=shared_keys,
                              keyed_bounds=keyed, bound_keys=shared_keys)
        on = shared_keys + ["feature"]
        stats = (_count_arrays(base, shared_keys, bins, "base")
                 .join(_count_arrays(cur, shared_keys, bins, "cur"), on, "full")
                 .join(keyed, on, "left"))
    return finish(_filled(stats, bins), settings)


def _filled(stats: DataFrame, bins: int) -> DataFrame:
    """Zeros where one side of a comparison has no rows."""
    zero = F.lit(0).cast("bigint")
    return stats.withColumns({
        "base_counts": F.coalesce("base_counts", _empty_counts(bins)),
        "cur_counts": F.coalesce("cur_counts", _empty_counts(bins)),
        "base_rows": F.coalesce("base_rows", zero), "cur_rows": F.coalesce("cur_rows", zero),
        "base_missing": F.coalesce("base_missing", zero)})


REPORT_COLUMNS = ["feature", "psi", "drifted", "status", "n_below", "n_above", "n_null"]


def drift_report(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                 settings: PsiSettings = DEFAULT) -> DataFrame:
    """One row per watched column: psi, drifted, status and out-of-range counts."""
    return compare(baseline, current, columns, settings).select(*REPORT_COLUMNS)


def value_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """How often each value occurs per (keys, column): ``*keys, feature, value, rows``.

    Such counts add up: those of two tables are those of both together.
    """
    values = _as_double(df, keys, columns).unpivot(list(keys), list(columns), "feature", "value")
    # Adding zero turns -0.0 into 0.0.
    return values.groupBy(*keys, "feature", (F.col("value") + 0.0).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))


def drift_from_counts(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                      settings: PsiSettings = DEFAULT) -> DataFrame:
    """What :func:`drift_report` gives, from both sides' ``feature, value, rows``."""
    valid = F.when(~F.isnan("value"), F.col("value"))
    found = baseline.groupBy("feature").agg(F.min(valid).alias("lo"), F.max(valid).alias("hi"))
    watched = baseline.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    # One row for each watched column.
    bounds = F.broadcast(watched.join(found, "feature", "left"))

    def side(counts: DataFrame, prefix: str) -> DataFrame:
        codes = counts.join(bounds, "feature").groupBy(
            "feature", bin_code("value", "lo", "hi", settings.bins).alias("code")).agg(
            F.sum("rows").alias("n"))
        return _count_arrays(codes, [], settings.bins, prefix)

    stats = bounds.join(side(baseline, "base"), "feature", "left").join(
        side(current, "cur"), "feature", "left")
    return finish(_filled(stats, settings.bins), settings).select(*REPORT_COLUMNS)


def drift_verdict(report: DataFrame) -> DataFrame:
    """One row: has any column drifted?  False when nothing is watched."""
    return report.agg(
        F.coalesce(F.max(F.col("drifted").cast("int")) > 0, F.lit(False)).alias("drifted_any"),
        F.count(F.lit(1)).cast("int").alias("n_watched"),
        F.coalesce(F.sum(F.col("drifted").cast("int")), F.lit(0)).cast("int").alias("n_drifted"))


def bin_edges(baseline: DataFrame, columns: Sequence[str],
              settings: PsiSettings = DEFAULT) -> DataFrame:
    """Per column: the baseline's lo, hi and the ``bins + 1`` edges."""
    bounds = _bounds_frame(baseline.sparkSession, global_bounds(baseline, columns))
    return bounds.select(
        "feature", "lo", "hi",
        F.when(F.col("lo").isNotNull() & F.col("hi").isNotNull(),
               _edges(settings.bins)).alias("edges"))


def _per_bin(stats: DataFrame, bins: int) -> DataFrame:
    return stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))


def histogram(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
              settings: PsiSettings = DEFAULT) -> DataFrame:
    """Per (column, bin): edges and both sides' counts; empty bins kept."""
    stats = compare(baseline, current, columns, settings).filter(F.col("lo") < F.col("hi"))
    b = F.col("bin")
    return _per_bin(stats, settings.bins).select(
        "feature", b.cast("int").alias("bin"),
        F.get("edges", b).alias("bin_lo"), F.get("edges", b + 1).alias("bin_hi"),
        F.get("base_counts", b).alias("n_baseline"), F.get("cur_counts", b).alias("n_current"))


def bin_distribution(baseline: DataFrame, current: DataFrame, columns: Sequence[str],
                     settings: PsiSettings = DEFAULT) -> DataFrame:
    """Per (column, bin): smoothed proportions p, q and the bin's PSI term."""
    stats = compare(baseline, current, columns, settings).filter(F.col("lo") < F.col("hi"))
    b = F.col("bin")
    return _per_bin(stats, settings.bins).select(
        "feature", b.cast("int").alias("bin"), F.get("p", b).alias("p"),
        F.get("q", b).alias("q"), F.get("contributions", b).alias("contribution"))
