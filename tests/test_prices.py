"""Price series jobs against DuckDB reference SQL, plus worked examples."""

from __future__ import annotations

import math

import pytest

from sqlcheck import assert_matches_sql
from tabstat.plans import prices as P

CASES = [
    ("price_paths", P.PRICE_PATHS_SQL),
    ("price_series_outcomes", P.PRICE_SERIES_OUTCOMES_SQL),
    ("price_scenario_yields", P.PRICE_SCENARIO_YIELDS_SQL),
    ("price_threshold_shares", P.PRICE_THRESHOLD_SHARES_SQL),
    ("price_paired_win_rate", P.PRICE_PAIRED_WIN_RATE_SQL),
    ("price_expected_call_payoff", P.PRICE_EXPECTED_CALL_PAYOFF_SQL),
    ("price_best_series", P.PRICE_BEST_SERIES_SQL),
    ("price_final_histogram", P.PRICE_FINAL_HISTOGRAM_SQL),
    ("price_final_percentiles", P.PRICE_FINAL_PERCENTILES_SQL),
    ("price_risk_report", P.PRICE_RISK_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd), sql, odd)


def test_histogram_edges_example(spark):
    from tabstat.operators.charts import histogram

    df = spark.createDataFrame([(0.0,), (50.0,), (1550.0,), (1551.0,)], "final_price double")
    rows = {r["bin"]: r["n"] for r in histogram(df, "final_price", P.FINAL_PRICE_EDGES).collect()}
    assert len(rows) == 31
    assert rows[1] == 1 and rows[2] == 1 and rows[31] == 1 and sum(rows.values()) == 3


def test_call_payoff_example(spark):
    from tabstat.operators.series import expected_call_payoff

    df = spark.createDataFrame([("A", 200.0), ("A", 225.0), ("A", 250.0)], "scenario string, final_price double")
    assert expected_call_payoff(df, 225).first()["expected_payoff"] == pytest.approx(25 / 3)


def test_threshold_example(spark):
    from tabstat.operators.series import threshold_shares

    df = spark.createDataFrame([("A", 200.0), ("A", 225.0), ("A", 250.0)], "scenario string, final_price double")
    r = threshold_shares(df, 225, 225).first()
    assert r["share_above"] == pytest.approx(0.3333) and r["share_below"] == pytest.approx(0.3333)


def test_paths_partition_invariant(spark, odd):
    a = sorted(P.price_paths(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = sorted(P.price_paths(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_deepest_fall_example(spark):
    from tabstat.operators.series import deepest_fall

    paths = {1: (100.0, 120.0, 90.0, 130.0, 117.0), 2: (5.0, 5.0, 6.0), 3: (0.0, 0.0)}
    rows = [(i, "A", t, p) for i, path in paths.items() for t, p in enumerate(path)]
    got = deepest_fall(spark.createDataFrame(rows, "series_id long, scenario string, step int, price double")).collect()
    assert {r["series_id"]: r["max_drawdown"] for r in got} == {1: 0.25, 2: 0.0, 3: None}


def test_outlook_example(spark):
    """Two returns with the example's mean and deviation; certain, short and worthless series."""
    from tabstat.operators.series import outlook

    mean, spread = 0.11 / 252, 0.4 / 252**0.5 / 2**0.5
    paths = {1: (mean - spread, mean + spread), 2: (0.001, 0.001), 3: (0.5,), 4: (0.1, 0.2), 5: ()}
    rows = [(i, "A", t + 1, r) for i, path in paths.items() for t, r in enumerate(path)]
    returns = spark.createDataFrame(rows, "series_id long, scenario string, step int, log_return double")
    start = {1: 200 / math.exp(2 * mean), 4: 0.0}
    starts = spark.createDataFrame([(i, "A", start.get(i, 100.0)) for i in paths], "series_id long, scenario string, start_price double")
    got = {r["series_id"]: tuple(r)[2:] for r in outlook(returns, starts).collect()}
    assert got[1] == pytest.approx((200.0, 0.3886, 0.2324, 27.0041), abs=5e-5)
    assert got[2] == pytest.approx((100.2, 1.0, 0.0, 100.2 * (math.exp(0.15) - 1.125)))
    assert [got[i][1:] for i in (3, 4, 5)] == [(None, None, None)] * 3
