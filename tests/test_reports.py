"""Reports without reference SQL: laws and direct recomputation."""

from __future__ import annotations

import pytest

from sqlcheck import duck
from tabstat.operators.linear import ols_fit
from tabstat.plans import homes as H
from tabstat.plans import insurance as I
from tabstat.plans import production as PR

SPARK_NAMES = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DECIMAL(18,2)": "decimal(18,2)", "TIMESTAMP": "timestamp_ntz"}


def test_column_profile_matches_stored_schemas(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in PR.table_column_profile(spark, odd).collect()}
    con = duck(odd)
    for table in ("production_facts", "home_listings", "cover_plots", "daily_returns"):
        cols = con.execute(f"DESCRIBE {table}").fetchall()
        for pos, (name, dtype, *_rest) in enumerate(cols, start=1):
            r = got[(table, name)]
            assert r["position"] == pos and r["data_type"] == SPARK_NAMES[dtype]
            want_role = "temporal" if dtype == "TIMESTAMP" else "categorical" if dtype == "VARCHAR" else "numeric"
            assert r["role"] == want_role


def test_top_correlated_models(spark, sf01):
    rows = {r["model"]: r for r in H.home_zestimate_ols_top_correlated(spark, sf01).collect()}
    ranking = [r["column_name"] for r in H.home_zestimate_correlations(spark, sf01).orderBy("rank_no").collect()]
    assert rows["top3"]["predictors"] == ranking[:3] and rows["top5"]["predictors"] == ranking[:5]
    clean = H._numeric_listings(H.listings(spark, sf01))
    fit = ols_fit(clean, "zestimate", ranking[:5])
    assert rows["top5"]["n"] == fit.n and rows["top5"]["r2"] == pytest.approx(fit.r2)
    assert sorted(r["rank_no"] for r in rows.values()) == [1, 2]


def test_gap_statistic_laws(spark, sf01):
    rows = sorted(I.insurance_gap_statistic(spark, sf01).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 11))
    assert sum(r["is_chosen"] for r in rows) == 1
    for r in rows:
        assert r["gap"] == pytest.approx(r["expected_log_wss"] - r["log_wss"])
        assert r["std_error"] >= 0
    chosen = next(r["k"] for r in rows if r["is_chosen"])
    for a, b in zip(rows, rows[1:]):
        if a["k"] < chosen:
            assert a["gap"] < b["gap"] - b["std_error"]
