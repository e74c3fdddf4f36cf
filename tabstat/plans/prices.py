"""Price series jobs: compounded paths, outcomes and scenario statistics.

Daily log returns arrive late and repeated; every job first keeps one
return per (series, scenario, step) and treats a missing return as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.scalars import round_half_even
from tabstat.operators.charts import histogram
from tabstat.operators.ordering import exact_quantiles
from tabstat.operators.series import (
    best_series,
    compound_prices,
    deepest_fall,
    expected_call_payoff,
    outlook,
    paired_win_rate,
    return_volatility,
    scenario_yields,
    series_outcomes,
    threshold_shares,
)
from tabstat.sources.tables import load_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "daily_returns"), load_table(spark, folder, "series_starts")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final price and annual yield of every series."""
    return series_outcomes(*_inputs(spark, folder))


def price_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price path of every series, rounded to cents."""
    return compound_prices(*_inputs(spark, folder))


def price_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of a strong rise or fall of every series within a year, and a call's expected payoff."""
    return outlook(*_inputs(spark, folder))


def price_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Annual volatility and deepest fall from an earlier peak of every series."""
    returns, starts = _inputs(spark, folder)
    falls = deepest_fall(compound_prices(returns, starts))
    report = falls.join(return_volatility(returns), ["series_id", "scenario"], "left").fillna(0, ["n_returns"])
    return report.select("series_id", "scenario", "n_returns", "annual_volatility", "max_drawdown")


def price_series_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final price and annualised yield of every series."""
    return outcomes(spark, folder)


def price_scenario_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Series count and mean annual yield per scenario."""
    return scenario_yields(outcomes(spark, folder))


def price_threshold_shares(spark: SparkSession, folder: str, start: float = 120.0, upper: float = 150.0, lower: float = 100.0) -> DataFrame:
    """Shares of series (started at ``start``) ending above ``upper`` and below ``lower``."""
    o = outcomes(spark, folder).where(F.col("start_price") == F.lit(start))
    return threshold_shares(o, upper, lower)


def price_paired_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of series ids where scenario A ends strictly above scenario B."""
    o = outcomes(spark, folder)
    return paired_win_rate(o.where(F.col("scenario") == "A"), o.where(F.col("scenario") == "B"))


def price_expected_call_payoff(spark: SparkSession, folder: str, start: float = 200.0, strike: float = 225.0) -> DataFrame:
    """Undiscounted expected call payoff at ``strike`` for series started at ``start``."""
    o = outcomes(spark, folder).where(F.col("start_price") == F.lit(start))
    return expected_call_payoff(o, strike)


def price_best_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series ending highest in each scenario."""
    return best_series(outcomes(spark, folder))


FINAL_PRICE_EDGES = tuple(float(50 * i) for i in range(32))


def price_final_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Final prices per scenario on 50-wide bins from 0 to 1550."""
    return histogram(outcomes(spark, folder), "final_price", FINAL_PRICE_EDGES, ["scenario"])


def price_final_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated 10th to 90th percentiles of final prices per scenario."""
    q = exact_quantiles(outcomes(spark, folder), ["scenario"], "final_price", [10, 25, 50, 75, 90], "linear")
    return q.select("scenario", F.col("pct").cast("int").alias("pct"), round_half_even("value", 2).alias("value"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_CLEAN = """
clean AS (
  SELECT series_id, scenario, step, coalesce(first(log_return ORDER BY log_return NULLS LAST), 0) AS log_return
  FROM daily_returns GROUP BY series_id, scenario, step
),
starts AS (SELECT series_id, scenario, first(start_price) AS start_price FROM series_starts GROUP BY series_id, scenario)"""

PRICE_PATHS_SQL = f"""
WITH {_CLEAN.strip()},
run AS (
  SELECT series_id, scenario, step,
         sum(log_return) OVER (PARTITION BY series_id, scenario ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM clean
)
SELECT s.series_id, s.scenario, 0 AS step, s.start_price AS price FROM starts s
UNION ALL
SELECT r.series_id, r.scenario, r.step, round_even(s.start_price * exp(r.cum) * 100, 0) / 100 AS price
FROM run r JOIN starts s USING (series_id, scenario)
"""

_OUTCOMES = f"""
WITH {_CLEAN.strip()},
tot AS (SELECT series_id, scenario, sum(log_return) AS total, count(*) AS steps FROM clean GROUP BY ALL),
o0 AS (
  SELECT s.series_id, s.scenario, s.start_price,
         round_even(s.start_price * exp(coalesce(t.total, 0)) * 100, 0) / 100 AS final_price,
         (coalesce(t.steps, 0) + 1)::INT AS n_prices
  FROM starts s LEFT JOIN tot t USING (series_id, scenario)
),
o AS (
  SELECT *, CASE WHEN n_prices > 1 THEN round_even(ln(final_price / start_price) * 252 / (n_prices - 1) * 10000, 0) / 10000 END AS annual_yield
  FROM o0
)"""

PRICE_SERIES_OUTCOMES_SQL = _OUTCOMES + "\nSELECT series_id, scenario, start_price, final_price, n_prices, annual_yield FROM o"

PRICE_SCENARIO_YIELDS_SQL = _OUTCOMES + """
SELECT scenario, count(*)::BIGINT AS n_series, round_even(avg(annual_yield) * 10000, 0) / 10000 AS mean_yield FROM o GROUP BY scenario
"""

PRICE_THRESHOLD_SHARES_SQL = _OUTCOMES + """
SELECT scenario, count(*)::BIGINT AS n_series,
  round_even(count(*) FILTER (WHERE final_price > 150) / count(*) * 10000, 0) / 10000 AS share_above,
  round_even(count(*) FILTER (WHERE final_price < 100) / count(*) * 10000, 0) / 10000 AS share_below
FROM o WHERE start_price = 120 GROUP BY scenario
"""

PRICE_PAIRED_WIN_RATE_SQL = _OUTCOMES + """
SELECT count(*)::BIGINT AS n_pairs,
  round_even(count(*) FILTER (WHERE a.final_price > b.final_price) / nullif(count(*), 0) * 10000, 0) / 10000 AS win_rate
FROM o a JOIN o b ON a.series_id = b.series_id AND a.scenario = 'A' AND b.scenario = 'B'
"""

PRICE_EXPECTED_CALL_PAYOFF_SQL = _OUTCOMES + """
SELECT scenario, count(*)::BIGINT AS n_series, avg(greatest(final_price - 225, 0)) AS expected_payoff
FROM o WHERE start_price = 200 GROUP BY scenario
"""

PRICE_BEST_SERIES_SQL = _OUTCOMES + """
SELECT scenario, series_id, start_price, final_price FROM o
QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY final_price DESC NULLS LAST, series_id) = 1
"""

PRICE_FINAL_HISTOGRAM_SQL = _OUTCOMES + """,
bins AS (SELECT DISTINCT scenario, unnest(range(1, 32)) AS bin FROM o),
c AS (
  SELECT scenario, least(floor(final_price / 50) + 1, 31)::INT AS bin, count(*) AS n
  FROM o WHERE final_price >= 0 AND final_price <= 1550 GROUP BY ALL
)
SELECT b.scenario, b.bin::INT AS bin, (50 * (b.bin - 1))::DOUBLE AS bin_start, (50 * b.bin)::DOUBLE AS bin_end,
       coalesce(c.n, 0)::BIGINT AS n
FROM bins b LEFT JOIN c USING (scenario, bin)
"""

PRICE_FINAL_PERCENTILES_SQL = _OUTCOMES + """,
q AS (
  SELECT scenario, quantile_cont(final_price, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs FROM o GROUP BY scenario
)
SELECT scenario, ([10, 25, 50, 75, 90])[i]::INT AS pct, round_even(qs[i] * 100, 0) / 100 AS value
FROM q, range(1, 6) t(i)
"""

PRICE_RISK_REPORT_SQL = """
WITH r AS (SELECT series_id, scenario, step, coalesce(max(log_return), 0) AS log_return FROM daily_returns GROUP BY ALL),
p AS (
  SELECT series_id, scenario, step, log_return,
    round_even(100 * start_price * exp(sum(log_return) OVER (PARTITION BY series_id, scenario ORDER BY step)), 0) / 100 AS price
  FROM r JOIN series_starts USING (series_id, scenario)
  UNION ALL SELECT series_id, scenario, 0, NULL, start_price FROM series_starts
),
f AS (SELECT *, 1 - price / nullif(max(price) OVER (PARTITION BY series_id, scenario ORDER BY step), 0) AS fall FROM p)
SELECT series_id, scenario, count(log_return)::INT AS n_returns,
  CASE WHEN count(log_return) > 1 THEN stddev_samp(log_return) * sqrt(252) END AS annual_volatility,
  CASE WHEN arg_min(price, step) > 0 THEN max(fall) END AS max_drawdown
FROM f GROUP BY series_id, scenario
"""
