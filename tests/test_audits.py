"""Comparable sales, unusual charges, hot spells and the kept cover model."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sqlcheck import assert_matches_sql
from tabstat.plans import homes as H
from tabstat.plans import insurance as I
from tabstat.sources.tables import load_table
from tabstat.streaming import jobs as J


def test_comparable_sales_match_all_pairs(spark, odd):
    assert_matches_sql(H.home_comparable_sales(spark, odd), H.HOME_COMPARABLE_SALES_SQL, odd)


def test_sales_are_not_sent_whole_to_every_task(spark):
    homes = [(i, "house", f"1/{1 + i % 28}/2015", 100.0 + i, 1.0, 45.0 + i / 1000, 9.0) for i in range(60)]
    raw = spark.createDataFrame(homes, "zpid long, usecode string, lastsolddate string, lastsoldprice double, finishedsqft double, latitude double, longitude double")
    plan = H.comparable_sales(raw, 5)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_comparables_at_one_place_and_far_away(spark):
    """Ties go to the later sale, then the lower id; the far side of the globe is still found."""
    rows = [(i, "condo", 10.0, 179.999, f"01/{1 + i // 4:02d}/2020", 100.0 + i, 1.0) for i in range(12)]
    rows += [(50, "condo", -10.0, -0.001, "01/04/2020", 7.0, 1.0), (51, "condo", 10.0, -179.999, "12/31/2020", 9.0, 2.0), (52, "farm", 10.0, 179.999, "01/09/2020", 9.0, 2.0)]
    raw = spark.createDataFrame(rows + rows[:3], "zpid bigint, usecode string, latitude double, longitude double, lastsolddate string, lastsoldprice double, finishedsqft double")
    got = {r["zpid"]: r for r in H.comparable_sales(raw, 5).collect()}
    assert len(got) == 15 and got[0]["n_comparables"] == got[52]["n_comparables"] == 0 and got[52]["price_ratio"] is None
    assert (got[4]["n_comparables"], got[4]["comparable_value"]) == (4, 101.5)
    assert got[8]["comparable_value"] == np.median([104, 105, 106, 107, 100]) and got[8]["farthest_m"] == 0
    assert got[50]["n_comparables"] == 5 and got[50]["farthest_m"] > 19_000_000
    assert got[51]["farthest_m"] == 219 and got[51]["comparable_value"] == 2 * np.median([108, 109, 110, 111, 104])


def test_unusual_charges_match_models_without_each_policy(spark, odd):
    df = load_table(spark, odd, "insurance_policies")
    policies = df.dropDuplicates(["policy_id"]).where("charges > 0").orderBy("policy_id").toPandas()
    x = np.column_stack([np.ones(len(policies)), policies[["age", "bmi", "children"]], *[policies[f] == v for f in I.FACTORS for v in sorted(policies[f].unique())[1:]]]).astype(float)
    y = np.log(policies.charges.to_numpy())
    got = I.charge_audit(df.union(df.limit(20))).orderBy("policy_id").toPandas()
    assert got.policy_id.tolist() == policies.policy_id.tolist()
    inverse = np.linalg.inv(x.T @ x)
    for i in range(0, len(y), 50):
        others = np.arange(len(y)) != i
        b, sse, *_ = np.linalg.lstsq(x[others], y[others], rcond=None)
        s = np.sqrt(sse[0] / (len(y) - 1 - x.shape[1]))
        e = y[i] - x[i] @ (inverse @ x.T @ y)
        assert got.deviation[i] == pytest.approx(e / (s * np.sqrt(1 - x[i] @ inverse @ x[i])))
    ranked = got.sort_values("rank_no")
    assert ranked.rank_no.tolist() == list(range(1, len(y) + 1)) and ranked.deviation.abs().is_monotonic_decreasing


def test_too_few_policies_have_no_deviation(spark, odd):
    few = load_table(spark, odd, "insurance_policies").dropDuplicates(["policy_id"]).limit(3)
    assert [(r["rank_no"], r["deviation"]) for r in I.charge_audit(few).orderBy("policy_id").collect()] == [(1, None), (2, None), (3, None)]


def test_hot_spells_match_sql(spark, odd):
    assert_matches_sql(J.motor_hot_spells(spark, odd), J.MOTOR_HOT_SPELLS_SQL, odd)


def test_late_readings_split_and_join_spells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "BLOCK_READINGS", 3)
    schema = "profile_id int, reading_id bigint, pm double"
    source, store = str(tmp_path / "source"), str(tmp_path / "store")
    os.mkdir(source)

    def arrive(name: str, *readings) -> dict:
        rows = [(1, i, pm) for i, pm in readings]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/motor_readings-{name}.parquet")
        J.hot_spells_stream(J.file_stream(spark, source, "motor_readings", 1, spark.createDataFrame([], schema).schema), store, 0.0, 2)
        return {(r["first_reading_id"], r["last_reading_id"]): (r["n_readings"], r["peak_pm"], r["mean_pm"]) for r in J.spells_from_log(spark, store).collect()}

    assert arrive("a", (1, 2.0), (2, None), (3, 3.0), (4, 0.0), (5, 2.0)) == {(1, 3): (2, 3.0, 2.5), (5, 5): (1, 2.0, 2.0)}
    assert arrive("b", (9, 1.0), (5, 2.0)) == {(1, 3): (2, 3.0, 2.5), (5, 9): (2, 2.0, 1.5)}
    assert arrive("c", (7, -1.0), (10, 4.0)) == {(1, 3): (2, 3.0, 2.5), (5, 5): (1, 2.0, 2.0), (9, 10): (2, 4.0, 2.5)}
    assert arrive("d", (8, None)) == {(1, 3): (2, 3.0, 2.5), (5, 5): (1, 2.0, 2.0), (9, 10): (2, 4.0, 2.5)}
