"""Chart statistics: Spark reduces a full table to the small table a chart draws."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.functions.scalars import normal_density
from tabstat.operators.ordering import exact_quantiles
from tabstat.operators.stats import long_values


def equal_bin(x: F.Column, lo: F.Column, hi: F.Column, bins: int) -> F.Column:
    """Bin 1..bins of ``x`` on equal widths from ``lo`` to ``hi``; bins are
    ``[a, b)`` except the last, which includes ``hi``; a constant axis puts
    everything in bin 1."""
    raw = F.floor((x - lo) / ((hi - lo) / F.lit(float(bins)))) + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).cast("int")


def histogram(df: DataFrame, col: str, edges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts on fixed, equally spaced ``edges``, optionally per group.

    Bins are ``[a, b)`` and the last one is closed; values outside the edges
    are dropped.  Every bin of every group appears, empty bins with 0: the
    bin grid is generated per group with ``sequence``, not a cross join.
    """
    edges = list(edges)
    lo, hi, nb = float(edges[0]), float(edges[-1]), len(edges) - 1
    width = (hi - lo) / nb
    x = F.col(col)
    inside = df.where(x.isNotNull() & (x >= lo) & (x <= hi))
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(nb)).cast("int")
    counts = inside.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(nb))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def density_histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """``n_bin / (n * width)`` on equal bins from min to max, with the mean
    as a marker in every row.  A constant column gives one bin with NULL
    density.  The range is one small aggregate read back as four numbers."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean_x")).first()
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, n_bin bigint, density double, mean double"
    if not st or st["n"] == 0:
        return spark.createDataFrame([], schema)
    n, lo, hi, mean_x = st["n"], st["lo"], st["hi"], st["mean_x"]
    if hi == lo:
        return spark.createDataFrame([(1, lo, hi, n, None, mean_x)], schema)
    w = (hi - lo) / bins
    binned = vals.groupBy(equal_bin(F.col("x"), F.lit(lo), F.lit(hi), bins).alias("bin")).agg(F.count(F.lit(1)).alias("n_bin"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
        F.coalesce(F.col("n_bin"), F.lit(0)).cast("bigint").alias("n_bin"),
        (F.coalesce(F.col("n_bin"), F.lit(0)) / F.lit(n * w)).alias("density"),
        F.lit(mean_x).alias("mean"),
    )


def kernel_density(
    df: DataFrame,
    col: str,
    points: int = 512,
    cut: float = 3.0,
    bins_per_bandwidth: int = 200,
    support: float = 9.0,
) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced grid points from
    ``min - cut*h`` to ``max + cut*h``, with Silverman's bandwidth
    ``h = 0.9 * min(sd, IQR/1.34) * n^(-1/5)`` (interpolated quartiles).

    Exact summation over every value for every grid point is quadratic, so
    values are first counted on a fine grid of width ``h / bins_per_bandwidth``
    (one partial aggregation into a table whose size does not grow with n)
    and each occupied cell adds its kernel mass, at the mean of its values,
    to the grid points within ``support * h``.  Both approximations are far
    below 1e-6 relative.
    """
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    schema = "point int, x double, density double, bandwidth double"
    if not st or st["n"] < 2:
        return spark.createDataFrame([], schema)
    q = {r["pct"]: r["value"] for r in exact_quantiles(vals.withColumn("_g", F.lit(1)), ["_g"], "value", [25, 75], "linear").collect()}
    n, lo, hi = st["n"], st["lo"], st["hi"]
    h = silverman_bandwidth(st["sd"], q[75.0] - q[25.0], n)
    if not h > 0:
        return spark.createDataFrame([], schema)
    g0 = lo - cut * h
    step = (hi - lo + 2 * cut * h) / (points - 1)
    cell = h / bins_per_bandwidth
    cells = vals.groupBy(F.floor((F.col("value") - F.lit(lo)) / F.lit(cell)).alias("c")).agg(
        F.count(F.lit(1)).alias("w"), F.avg("value").alias("center")
    )
    reach = support * h
    first = F.greatest(F.ceil((F.col("center") - F.lit(reach + g0)) / F.lit(step)), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("center") + F.lit(reach - g0)) / F.lit(step)), F.lit(points - 1)).cast("int")
    contrib = cells.select("w", "center", F.explode(F.sequence(first, last)).alias("k"))
    x = F.lit(g0) + F.col("k") * F.lit(step)
    dens = contrib.groupBy("k").agg(F.sum(F.col("w") * normal_density((x - F.col("center")) / F.lit(h))).alias("_s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("k"))
    return grid.join(dens, "k", "left").select(
        (F.col("k") + 1).cast("int").alias("point"),
        (F.lit(g0) + F.col("k") * F.lit(step)).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(n * h)).alias("density"),
        F.lit(h).alias("bandwidth"),
    )


def box_stats(long_df: DataFrame, group_cols: Sequence[str], method: str = "linear") -> DataFrame:
    """Quartiles, mean, whisker ends and outlier counts per group of a long
    ``(group..., value)`` table.  Whiskers reach the furthest values within
    1.5 IQR of the quartiles (Tukey)."""
    group_cols = list(group_cols)
    vals = long_df.where(F.col("value").isNotNull())
    q = exact_quantiles(vals, group_cols, "value", [25, 50, 75], method)
    wide = q.groupBy(*group_cols).pivot("pct", [25.0, 50.0, 75.0]).agg(F.first("value"))
    wide = wide.select(*group_cols, F.col("`25.0`").alias("q1"), F.col("`50.0`").alias("median"), F.col("`75.0`").alias("q3"))
    wide = wide.withColumns(
        {"_lf": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "_uf": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}
    )
    joined = vals.join(wide, group_cols)
    v = F.col("value")
    return joined.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.avg(v).alias("mean"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("_lf")).alias("n_outliers_low"),
        F.count_if(v > F.col("_uf")).alias("n_outliers_high"),
    )


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x over complete pairs, with the range of x
    it is drawn over and Pearson's r (NULL when a side is constant)."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.when((F.stddev_samp(x) > 0) & (F.stddev_samp(y) > 0), F.covar_samp(x, y) / (F.stddev_samp(x) * F.stddev_samp(y))).alias("r"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )


def scatter_grid(df: DataFrame, xs: Sequence[str], y: str, bins: int = 20) -> DataFrame:
    """Each ``x`` against ``y`` as 2-D bin counts over pairwise-complete rows;
    each axis is cut into equal bins over that pair's own range."""
    long = df.select(
        F.col(y).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in xs])).alias("_kv"),
    ).select("_kv.column_name", "_kv.x", "_y")
    pairs = long.where(F.col("x").isNotNull() & F.col("_y").isNotNull())
    ranges = pairs.groupBy("column_name").agg(
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.min("_y").alias("y_lo"), F.max("_y").alias("y_hi")
    )
    binned = pairs.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        equal_bin(F.col("x"), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        equal_bin(F.col("_y"), F.col("y_lo"), F.col("y_hi"), bins).alias("y_bin"),
    )
    return binned.groupBy("column_name", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def silverman_bandwidth(sd: float, iqr: float, n: int) -> float:
    spread = min(sd, iqr / 1.34)
    if spread <= 0:
        spread = max(sd, iqr / 1.34)
    return 0.9 * spread * math.pow(n, -0.2)


__all__ = [
    "box_stats",
    "density_histogram",
    "equal_bin",
    "histogram",
    "kernel_density",
    "scatter_grid",
    "silverman_bandwidth",
    "trend_line",
]
