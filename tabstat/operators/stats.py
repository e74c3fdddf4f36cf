"""Descriptive statistics and tests over long ``(group, value)`` tables.

Wide columns are first unpivoted to ``(column_name, value)`` so one
aggregation serves every column.  Order statistics use the balanced ranking
of :mod:`tabstat.operators.ordering`; everything else is a single partial
aggregation, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.functions.distributions import t_p_value
from tabstat.functions.scalars import normal_log_cdf, normal_log_upper_tail, normal_quantile
from tabstat.operators.aggregates import unpivot_columns
from tabstat.operators.ordering import exact_quantiles, prefix_sums, top_k_per_group, value_counts, values_at_ranks


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column_name, value)`` with NULL values dropped."""
    return unpivot_columns(df, cols, keep).where(F.col("value").isNotNull())


def every_column(stats: DataFrame, cols: Sequence[str], counts: Sequence[str] = ()) -> DataFrame:
    """``stats`` with a row for each of ``cols``: one without values has
    ``counts`` 0 and everything else NULL."""
    names = stats.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").fillna(0, list(counts)) if counts else names.join(stats, "column_name", "left")


def _wide_quantiles(long_df: DataFrame, group: str, pcts: Sequence[float], method: str, names: Sequence[str]) -> DataFrame:
    q = exact_quantiles(long_df, [group], "value", pcts, method)
    return q.groupBy(group).pivot("pct", [float(p) for p in pcts]).agg(F.first("value")).select(
        group, *[F.col(f"`{float(p)}`").alias(n) for p, n in zip(pcts, names)]
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, min, interpolated quartiles (type 7), mean, max and the
    sample standard deviation (NULL when n < 2)."""
    with_nulls = unpivot_columns(df, cols)
    basic = with_nulls.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("sd"),
    )
    quart = _wide_quantiles(with_nulls.where(F.col("value").isNotNull()), "column_name", [25, 50, 75], "linear", ["q1", "median", "q3"])
    return basic.join(quart, "column_name", "left").select("column_name", "n", "min", "q1", "median", "mean", "q3", "max", "sd")


def quantiles_linear(df: DataFrame, cols: Sequence[str], pcts: Sequence[float]) -> DataFrame:
    """Interpolated quantiles (Hyndman-Fan type 7) per column."""
    return exact_quantiles(long_values(df, cols), ["column_name"], "value", pcts, "linear")


def quantiles_averaged(df: DataFrame, cols: Sequence[str], pcts: Sequence[float]) -> DataFrame:
    """Quantiles under the averaging definition (type 2) per column; a
    column without values gets NULL quantiles."""
    q = exact_quantiles(long_values(df, cols), ["column_name"], "value", pcts, "averaged")
    grid = df.sparkSession.createDataFrame([(c, float(p)) for c in cols for p in pcts], "column_name string, pct double")
    return grid.join(q.drop("n"), ["column_name", "pct"], "left")


def quantiles_approx(df: DataFrame, cols: Sequence[str], pcts: Sequence[int], relative_error: float = 0.001) -> DataFrame:
    """Percentiles within a rank error of ``relative_error * n`` per column,
    from a mergeable quantile sketch: one pass, bounded memory per task."""
    long = long_values(df, cols)
    acc = int(round(1.0 / relative_error))
    arr = F.percentile_approx("value", [p / 100.0 for p in pcts], acc)
    q = long.groupBy("column_name").agg(arr.alias("_q"))
    pct = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(int(p)).alias("pct")) for i, p in enumerate(pcts)])).alias("p")
    return every_column(q, cols).select("column_name", "_q", pct).select("column_name", "p.pct", F.get("_q", F.col("p.i")).alias("value"))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts, sums, spread and shape of each column.

    Skewness and kurtosis are the sample statistics (Joanes and Gill's G1 and
    G2), derived from Spark's population moments; a statistic whose divisor
    is zero is NULL.  The IQR uses the averaging quartiles.
    """
    long = unpivot_columns(df, cols)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.sum("value").alias("total"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("_var"),
        F.sum(F.col("value") * F.col("value")).alias("uss"),
        F.max("value").alias("_max"),
        F.min("value").alias("_min"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    n = F.col("n").cast("double")
    var = F.when(F.col("n") >= 2, F.col("_var"))
    sd = F.sqrt(var)
    g1 = F.when((F.col("n") >= 3) & (F.col("_var") > 0), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(
        (F.col("n") >= 4) & (F.col("_var") > 0),
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    out = agg.select(
        "column_name",
        "n",
        "n_missing",
        "total",
        "mean",
        var.alias("variance"),
        sd.alias("std_dev"),
        F.try_divide(sd, F.sqrt(n)).alias("std_error"),
        "uss",
        F.when(F.col("n") == 1, 0.0).otherwise(var * (n - 1)).alias("css"),
        F.try_divide(F.lit(100.0) * sd, F.col("mean")).alias("cv"),
        (F.col("_max") - F.col("_min")).alias("value_range"),
        g1.alias("skewness"),
        g2.alias("kurtosis"),
    )
    quart = _wide_quantiles(long.where(F.col("value").isNotNull()), "column_name", [25, 75], "averaged", ["_q1", "_q3"])
    out = out.join(quart, "column_name", "left").withColumn("iqr", F.col("_q3") - F.col("_q1"))
    return out.select(
        "column_name", "n", "n_missing", "total", "mean", "variance", "std_dev", "std_error", "uss", "css", "cv",
        "value_range", "iqr", "skewness", "kurtosis",
    )


def location_tests(df: DataFrame, cols: Sequence[str], mu0: float = 0.0) -> DataFrame:
    """Student's t, sign and Wilcoxon signed-rank statistics against ``mu0``.

    Signed ranks use mid-ranks of ``|x - mu0|``: distinct magnitudes are
    counted (a heavily repeated value collapses in the map-side aggregate),
    their rank ranges come from balanced running sums of the counts, and
    ``S = sum over magnitudes of n_positive * mid-rank - m(m + 1)/4``.
    """
    long = long_values(df, cols).withColumn("d", F.col("value") - F.lit(mu0))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("_mean"),
        F.stddev_samp("d").alias("_sd"),
        F.count_if(F.col("d") > 0).alias("_pos"),
        F.count_if(F.col("d") < 0).alias("_neg"),
    )
    mags = (
        long.where(F.col("d") != 0)
        .groupBy("column_name", F.abs("d").alias("a"))
        .agg(F.count(F.lit(1)).alias("w"), F.count_if(F.col("d") > 0).alias("npos"))
    )
    ranked = prefix_sums(mags, ["column_name"], ["a"], {"_last": F.col("w")})
    mid = (F.col("_last") - F.col("w") + 1 + F.col("_last")) / 2.0
    sr = ranked.groupBy("column_name").agg(F.sum(F.col("npos") * mid).alias("_wplus"), F.sum("w").alias("_m"))
    out = basic.join(sr, "column_name", "left")
    n = F.col("n").cast("double")
    t = F.try_divide(F.col("_mean"), F.col("_sd") / F.sqrt(n))
    m = F.coalesce(F.col("_m"), F.lit(0)).cast("double")
    out = out.select(
        "column_name",
        t.alias("t_stat"),
        (F.col("n") - 1).cast("bigint").alias("df"),
        ((F.col("_pos") - F.col("_neg")) / 2.0).alias("sign_m"),
        (F.coalesce(F.col("_wplus"), F.lit(0.0)) - m * (m + 1) / 4.0).alias("signed_rank_s"),
    )
    tested = out.withColumn("p_t", t_p_value(F.col("t_stat"), F.col("df"))).select(
        "column_name", "t_stat", "df", "p_t", "sign_m", "signed_rank_s"
    )
    return every_column(tested, cols)


def normality_tests(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov D, Cramer-von Mises W2 and Anderson-Darling A2
    against a normal law with the sample mean and deviation.

    With sorted values x(1..n) and z(i) = Phi((x(i) - m)/s), each statistic
    is a sum or maximum of per-position terms.  Tied values share z, so each
    distinct value contributes its whole run of positions a..b in closed
    form: KS ``max(b/n - z, z - (a-1)/n)``; CvM
    ``w (z - (a+b-1)/(2n))^2 + (w^3 - w)/(12 n^2)``; AD (re-indexed so the
    pair term z(n+1-i) becomes a per-position ln(1 - z(i)) term)
    ``w (a+b-1) ln z + w (2n+1-a-b) ln(1-z)``.  Logs of the normal law are
    taken in log space, so far tails never give ln(0).
    """
    long = long_values(df, cols)
    params = long.groupBy("column_name").agg(F.avg("value").alias("m"), F.stddev_samp("value").alias("s"))
    counted = value_counts(long, ["column_name"], "value").join(F.broadcast(params), "column_name")
    wz = F.try_divide(F.col("value") - F.col("m"), F.col("s"))
    rows = counted.withColumns({"_lz": normal_log_cdf(wz), "_lq": normal_log_upper_tail_signed(wz)})
    z = F.exp("_lz")
    a, b, w = F.col("first_rank").cast("double"), F.col("last_rank").cast("double"), F.col("w").cast("double")
    n = F.col("n").cast("double")
    terms = rows.select(
        "column_name",
        "n",
        "s",
        F.greatest(b / n - z, z - (a - 1) / n).alias("_d"),
        (w * F.pow(z - (a + b - 1) / (2 * n), 2) + (w * w * w - w) / (12 * n * n)).alias("_w"),
        (w * (a + b - 1) * F.col("_lz") + w * (2 * n + 1 - a - b) * F.col("_lq")).alias("_a"),
    )
    agg = terms.groupBy("column_name").agg(
        F.first("n").alias("n"), F.first("s").alias("s"), F.max("_d").alias("_dmax"), F.sum("_w").alias("_wsum"), F.sum("_a").alias("_asum")
    )
    ok = (F.col("n") >= 2) & (F.col("s") > 0)
    nn = F.col("n").cast("double")
    tested = agg.select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("_dmax")).alias("ks_d"),
        F.when(ok, F.lit(1.0) / (12 * nn) + F.col("_wsum")).alias("cvm_w2"),
        F.when(ok, -nn - F.col("_asum") / nn).alias("ad_a2"),
    )
    return every_column(tested, cols, ["n"])


def normal_log_upper_tail_signed(x: Column) -> Column:
    """``ln(1 - Phi(x))`` for any sign of x."""
    return F.when(x >= 0, normal_log_upper_tail(x)).otherwise(F.log1p(-F.exp(normal_log_upper_tail(-x))))


def extreme_values(df: DataFrame, cols: Sequence[str], key: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest and ``n`` highest values of each column with their row
    ids; equal values are ordered by id.  Per-group rank filters are planned
    with a partial limit before the shuffle."""
    long = long_values(df, cols, [key])
    low = top_k_per_group(long, ["column_name"], [F.col("value").asc(), F.col(key).asc()], n).withColumn("side", F.lit("lowest"))
    high = top_k_per_group(long, ["column_name"], [F.col("value").desc(), F.col(key).asc()], n).withColumn("side", F.lit("highest"))
    return low.unionByName(high).select("column_name", "side", "rank_no", key, "value")


def normal_qq(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Ordered values against normal scores ``Phi^-1((i - 3/8)/(n + 1/4))``,
    thinned to the ranks ``round(1 + (n - 1) j / (points - 1))`` (all ranks
    when n <= points)."""
    long = long_values(df, cols)
    counted = value_counts(long, ["column_name"], "value")
    sizes = counted.groupBy("column_name").agg(F.first("n").alias("n"))
    j = F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    grid = sizes.select("column_name", "n", j.alias("j"))
    grid = grid.select(
        "column_name",
        F.when(F.col("n") <= points, F.col("j") + 1)
        .otherwise(F.floor(F.lit(1.0) + (F.col("n") - 1) * F.col("j") / F.lit(float(points - 1)) + F.lit(0.5)))
        .cast("long")
        .alias("want_rank"),
        "n",
    ).where(F.col("want_rank") <= F.col("n"))
    kept = values_at_ranks(counted, grid.select("column_name", "want_rank"), ["column_name"], "value")
    kept = kept.join(F.broadcast(sizes), "column_name")
    score = normal_quantile((F.col("want_rank") - F.lit(0.375)) / (F.col("n") + F.lit(0.25)))
    return kept.select("column_name", F.col("want_rank").cast("bigint").alias("rank_no"), "value", score.alias("normal_score"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over complete pairs; NULL when either side is constant
    (built from covariance, so a constant column never divides by zero)."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("r"),
    )


def correlate_with(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Correlation of each column with ``target`` over pairwise-complete
    rows, with n, the two-sided p-value of r = 0 and a rank by ``|r|``."""
    long = df.select(
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_kv"),
    ).select("_kv.column_name", "_kv.x", "_y")
    pairs = long.where(F.col("x").isNotNull() & F.col("_y").isNotNull())
    agg = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "_y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("_y").alias("_sy"),
    )
    r = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    out = agg.select("column_name", "n", F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))
    out = every_column(out, cols, ["n"])
    t = F.col("r") * F.sqrt(F.try_divide((F.col("n") - 2).cast("double"), F.lit(1.0) - F.col("r") * F.col("r")))
    out = out.withColumn("p_value", F.when(F.abs(F.col("r")) >= 1, F.lit(0.0)).otherwise(t_p_value(t, F.col("n") - 2)))
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("column_name"))
    return out.withColumn("rank_no", F.row_number().over(w).cast("int")).select("column_name", "n", "r", "p_value", "rank_no")


def summarize_table(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Whole-table summary: per numeric column min, interpolated quartiles,
    mean, max and missing count; per text column the count of each level."""
    desc = describe_numeric(df, numeric)
    missing = unpivot_columns(df, numeric).groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("n_missing"))
    num = desc.join(missing, "column_name", "right").select(
        "column_name",
        F.lit("numeric").alias("kind"),
        F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("bigint").alias("n"),
        "min", "q1", "median", "mean", "q3", "max", "n_missing",
    )
    levels = (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in text])).alias("_kv"))
        .select("_kv.column_name", "_kv.level")
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lev = levels.select(
        "column_name",
        F.lit("level").alias("kind"),
        "level",
        "n",
        *[F.lit(None).cast("double").alias(c) for c in ("min", "q1", "median", "mean", "q3", "max")],
        F.lit(None).cast("bigint").alias("n_missing"),
    )
    return num.unionByName(lev)
