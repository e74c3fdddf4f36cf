"""Price series: compounding daily log returns, final outcomes and the
scenario statistics read from them.

Returns form a long table ``(series_id, scenario, step, log_return)``; any
number of series and scenarios is handled in one job, and no path is ever
held as an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.functions.scalars import normal_cdf, round_half_even
from tabstat.operators.ordering import top_k_per_group

SERIES_KEY = ("series_id", "scenario")


def clean_returns(returns: DataFrame) -> DataFrame:
    """One row per (series, scenario, step): repeated deliveries count once
    and a missing return counts as 0 (no trade, price unchanged)."""
    dedup = returns.groupBy(*SERIES_KEY, "step").agg(F.first("log_return", ignorenulls=True).alias("log_return"))
    return dedup.withColumn("log_return", F.coalesce(F.col("log_return"), F.lit(0.0)))


def unique_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*SERIES_KEY).agg(F.first("start_price").alias("start_price"))


def compound_prices(returns: DataFrame, starts: DataFrame) -> DataFrame:
    """``price[t] = round(start * exp(sum of log returns up to t), 2)`` (halves
    to even), plus a step-0 row holding the start price.  Rounded prices
    never feed the next step.  One window per series: a path has a few hundred
    steps, so millions of series spread evenly."""
    clean = clean_returns(returns)
    path = Window.partitionBy(*SERIES_KEY).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    run = clean.withColumn("_cum", F.sum("log_return").over(path))
    st = unique_starts(starts)
    steps = run.join(st, list(SERIES_KEY)).select(
        *SERIES_KEY, "step", round_half_even(F.col("start_price") * F.exp("_cum"), 2).alias("price")
    )
    origin = st.select(*SERIES_KEY, F.lit(0).alias("step"), F.col("start_price").alias("price"))
    return origin.unionByName(steps)


def series_outcomes(returns: DataFrame, starts: DataFrame, periods: int = 252) -> DataFrame:
    """Final price and annual yield of every series, from one aggregation per
    series (no path is materialised).  The yield
    ``ln(final / start) * periods / (n_prices - 1)`` uses the rounded final
    price and is NULL for a series with only its start price."""
    clean = clean_returns(returns)
    totals = clean.groupBy(*SERIES_KEY).agg(F.sum("log_return").alias("_total"), F.count(F.lit(1)).alias("_steps"))
    st = unique_starts(starts)
    out = st.join(totals, list(SERIES_KEY), "left")
    final = round_half_even(F.col("start_price") * F.exp(F.coalesce(F.col("_total"), F.lit(0.0))), 2)
    n_prices = (F.coalesce(F.col("_steps"), F.lit(0)) + 1).cast("int")
    out = out.select(*SERIES_KEY, "start_price", final.alias("final_price"), n_prices.alias("n_prices"))
    yld = F.when(
        F.col("n_prices") > 1,
        round_half_even(F.ln(F.try_divide(F.col("final_price"), F.col("start_price"))) * F.lit(float(periods)) / (F.col("n_prices") - 1), 4),
    )
    return out.withColumn("annual_yield", yld)


def return_volatility(returns: DataFrame, periods: int = 252) -> DataFrame:
    """``n_returns`` and ``annual_volatility`` per series: the sample deviation of
    its daily log returns over a year of ``periods`` days, NULL below two returns."""
    n = F.count(F.lit(1))
    deviation = F.when(n > 1, F.stddev_samp("log_return") * F.lit(float(periods)) ** 0.5)
    return clean_returns(returns).groupBy(*SERIES_KEY).agg(n.cast("int").alias("n_returns"), deviation.alias("annual_volatility"))


def deepest_fall(prices: DataFrame) -> DataFrame:
    """``max_drawdown`` per series of ``(series_id, scenario, step, price)``: the
    largest share lost since an earlier peak, 0 for one that never falls and
    NULL for one that does not start above 0."""
    path = Window.partitionBy(*SERIES_KEY).orderBy("step")
    fallen = prices.withColumn("_fall", 1 - F.try_divide(F.col("price"), F.max("price").over(path)))
    return fallen.groupBy(*SERIES_KEY).agg(F.when(F.min_by("price", "step") > 0, F.max("_fall")).alias("max_drawdown"))


def outlook(returns: DataFrame, starts: DataFrame, rise: float = 1.25, fall: float = 1.2, days: int = 252, strike: float = 1.125, call_days: int = 150) -> DataFrame:
    """Exact chances of each series' price when its days to come are independent
    and normal with the mean and deviation of its own log returns.

    ``prob_above`` and ``prob_below``: the price after ``days`` is above ``rise``
    times the last one, or below it divided by ``fall``.  ``call_payoff``: mean payoff
    after ``call_days`` of a call at ``strike`` times the last price, not discounted.
    They are NULL below two returns or for a price that is not above 0."""
    own = clean_returns(returns).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_n"), F.avg("log_return").alias("_m"), F.stddev_samp("log_return").alias("_s"))
    last = series_outcomes(returns, starts).select(*SERIES_KEY, F.col("final_price").alias("last_price"))

    def exceeds(n: int, level: float, shift: Column = F.lit(0.0)) -> Column:
        """Odds that the log price has risen by more than ``ln(level)`` after ``n`` days."""
        above = F.col("_m") * n + shift - F.log(F.lit(level))
        return F.when(F.col("_s") > 0, normal_cdf(above / (F.col("_s") * F.sqrt(F.lit(float(n)))))).otherwise((above > 0).cast("double"))

    variance = F.col("_s") * F.col("_s") * call_days
    payoff = F.col("last_price") * (F.exp(F.col("_m") * call_days + variance / 2) * exceeds(call_days, strike, variance) - strike * exceeds(call_days, strike))
    below = F.when(F.col("_s") > 0, 1 - exceeds(days, 1 / fall)).otherwise((F.col("_m") * days < -F.log(F.lit(fall))).cast("double"))
    known = (F.col("_n") > 1) & (F.col("last_price") > 0)
    return last.join(own, list(SERIES_KEY), "left").select(
        *SERIES_KEY, "last_price",
        F.when(known, exceeds(days, rise)).alias("prob_above"), F.when(known, below).alias("prob_below"), F.when(known, payoff).alias("call_payoff"),
    )


def annualized_yield(prices: DataFrame, periods: int = 252) -> DataFrame:
    """Per series, ``round(ln(last / first) * periods / (n - 1), 4)`` over a
    price table ``(series_id, scenario, step, price)``; NULL when n is 1."""
    g = prices.groupBy(*SERIES_KEY).agg(
        F.min_by("price", "step").alias("_first"), F.max_by("price", "step").alias("_last"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        *SERIES_KEY,
        F.when(F.col("n") > 1, round_half_even(F.ln(F.try_divide(F.col("_last"), F.col("_first"))) * F.lit(float(periods)) / (F.col("n") - 1), 4)).alias(
            "annual_yield"
        ),
    )


def scenario_yields(outcomes: DataFrame, by: Sequence[str] = ("scenario",)) -> DataFrame:
    return outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_series"), round_half_even(F.avg("annual_yield"), 4).alias("mean_yield")
    )


def threshold_shares(outcomes: DataFrame, above: float, below: float, by: Sequence[str] = ("scenario",)) -> DataFrame:
    """Share of series ending strictly above ``above`` and strictly below
    ``below``; a price equal to a level counts in neither."""
    n = F.count(F.lit(1))
    return outcomes.groupBy(*by).agg(
        n.alias("n_series"),
        round_half_even(F.count_if(F.col("final_price") > above) / n, 4).alias("share_above"),
        round_half_even(F.count_if(F.col("final_price") < below) / n, 4).alias("share_below"),
    )


def paired_win_rate(a: DataFrame, b: DataFrame, key: str = "series_id") -> DataFrame:
    """Share of keys present on both sides where A's final price is strictly
    greater than B's; NULL without pairs."""
    pairs = a.select(key, F.col("final_price").alias("_a")).join(b.select(key, F.col("final_price").alias("_b")), key)
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        round_half_even(F.try_divide(F.count_if(F.col("_a") > F.col("_b")).cast("double"), F.count(F.lit(1)).cast("double")), 4).alias(
            "win_rate"
        ),
    )


def expected_call_payoff(outcomes: DataFrame, strike: float, by: Sequence[str] = ("scenario",)) -> DataFrame:
    """Mean of ``max(final - strike, 0)``, undiscounted and unrounded."""
    priced = outcomes.where(F.col("final_price").isNotNull())
    return priced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.greatest(F.col("final_price") - F.lit(float(strike)), F.lit(0.0))).alias("expected_payoff"),
    )


def best_series(outcomes: DataFrame, by: Sequence[str] = ("scenario",)) -> DataFrame:
    """The series ending highest per scenario (ties to the smallest id)."""
    top = top_k_per_group(outcomes, list(by), [F.col("final_price").desc_nulls_last(), F.col("series_id").asc()], 1)
    return top.select(*by, "series_id", "start_price", "final_price")
