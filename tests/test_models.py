"""Invariants of the fitted models: planted signal, quality floors, laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sqlcheck import duck
from tabstat.operators.forest import grow_forest, score_forest
from tabstat.plans import insurance as I


@pytest.fixture(scope="module")
def folder(sf01):
    return sf01


def test_insurance_exact_split(spark, folder):
    parts = I.insurance_exact_split(spark, folder).collect()
    n = len(parts)
    assert n == duck(folder).execute("SELECT count(*) FROM insurance_policies").fetchall()[0][0]
    assert sum(r["part"] == "train" for r in parts) == int(0.7 * n)


def test_insurance_ols_matches_numpy(spark, folder):
    got = {r["term"]: r for r in I.insurance_log_charges_ols(spark, folder).collect()}
    train = I.train_rows(spark, folder).toPandas()
    X = np.column_stack(
        [
            np.ones(len(train)), train.age, train.sex == "male", train.bmi, train.children, train.smoker == "yes",
            train.region == "northwest", train.region == "southeast", train.region == "southwest",
        ]
    ).astype(float)
    beta, *_ = np.linalg.lstsq(X, np.log(train.charges), rcond=None)
    terms = ["intercept", "age", "sexmale", "bmi", "children", "smokeryes", "regionnorthwest", "regionsoutheast", "regionsouthwest"]
    for t, b in zip(terms, beta):
        assert got[t]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_insurance_tree_laws(spark, folder):
    seg = {r["node_id"]: r for r in I.insurance_tree_segments(spark, folder).collect()}
    for nid, r in seg.items():
        if not r["is_leaf"]:
            left, right = seg[2 * nid], seg[2 * nid + 1]
            assert left["n_rows"] + right["n_rows"] == r["n_rows"]
            assert r["deviance"] >= left["deviance"] + right["deviance"] - 1e-9
        assert r["fitted_charges"] == pytest.approx(math.exp(r["fitted_log"]))
    reg = I.insurance_tree_regress(spark, folder).first()
    assert "smoker" in reg["variables_used"]
    test = I.test_rows(spark, folder).toPandas()
    assert reg["test_mse"] < np.var(np.log(test.charges))
    pruned = I.insurance_pruned_tree_predict(spark, folder).collect()
    assert len({r["predicted"] for r in pruned}) <= 6
    cv = I.insurance_tree_size_cv(spark, folder).collect()
    assert min(r["n_leaves"] for r in cv) == 1
    assert max(r["n_leaves"] for r in cv) == reg["n_leaves"]


def test_insurance_forest_laws(spark, folder):
    imp = I.insurance_forest_importance(spark, folder).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert {r["predictor"] for r in imp if r["rank_no"] <= 2} == {"smoker", "age"}
    perm = I.insurance_permutation_importance(spark, folder).collect()
    assert {r["predictor"] for r in perm if r["rank_no"] <= 2} == {"smoker", "age"}
    board = {r["model"]: r for r in I.insurance_model_leaderboard(spark, folder).collect()}
    assert set(board) == {"linear", "pruned_tree", "forest"}
    test = I.test_rows(spark, folder).toPandas()
    assert board["forest"]["mse"] < np.var(np.log(test.charges))


@pytest.mark.parametrize("query", ["insurance_forest_regress", "insurance_forest_importance", "insurance_permutation_importance", "insurance_model_leaderboard"])
def test_forest_does_not_depend_on_storage(spark, folder, monkeypatch, query):
    """The same policies and seed give the same forest, in however many parts the policies lie."""
    monkeypatch.setattr(I, "FOREST_TREES", 20)
    train, known, found = I.train_rows(spark, folder), dict(I._CACHE), []
    for parts in (1, 5):
        monkeypatch.setattr(I, "_CACHE", {k: v for k, v in known.items() if k[-1] != "forest"})
        monkeypatch.setattr(I, "train_rows", lambda *_: train.repartition(parts, "policy_id"))
        rows = getattr(I, query)(spark, folder).collect()
        found.append(sorted([round(v, 9) if isinstance(v, float) else v for v in r] for r in rows))
    assert found[0] == found[1]


def test_forest_grows_with_the_bins_not_with_the_rows(spark):
    """Trees find the steps of a number and the set of levels, and have no more leaves than there are cells."""
    rows = spark.range(4000).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 5).cast("double").alias("level"))
    rows = rows.withColumn("y", F.when(F.col("level").isin(1, 3), 10.0).otherwise(0.0) + F.when(F.col("x") > 2, 1.0).otherwise(0.0))
    rows = VectorAssembler(inputCols=["x", "level"], outputCol="features").transform(rows)
    forest = grow_forest(rows, "features", "y", [False, True], trees=12, tried=2)
    told = score_forest(forest, rows, "features").select("y", "prediction").collect()
    assert len(told) == 4000 and all(r["prediction"] == pytest.approx(r["y"]) for r in told)
    assert forest.trees.count() == 12 and forest.trees.selectExpr("max(size(feature))").first()[0] < 2 * 7 * 5


def test_insurance_kmeans_laws(spark, folder):
    km = I.insurance_kmeans(spark, folder).collect()
    assert [r["cluster"] for r in sorted(km, key=lambda r: r["charges"])] == [1, 2]
    pts = I.cluster_points(spark, folder).toPandas()
    assert sum(r["size"] for r in km) == len(pts)
    centres = np.array([[r[c] for c in I.CLUSTER_COLUMNS] for r in sorted(km, key=lambda r: r["cluster"])])
    X = pts[list(I.CLUSTER_COLUMNS)].to_numpy(float)
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    for j in range(2):
        assert np.allclose(X[own == j].mean(axis=0), centres[j], rtol=1e-6)
    wss = {r["k"]: r["wss"] for r in I.insurance_wss_curve(spark, folder).collect()}
    assert wss[1] == pytest.approx(((X - X.mean(axis=0)) ** 2).sum(), rel=1e-9)
    assert all(wss[k] <= wss[1] for k in wss)


def test_kept_results_follow_a_rewritten_table(spark, folder, tmp_path):
    policies = spark.read.parquet(f"{folder}/insurance_policies.parquet")
    for n in (20, 30):
        policies.limit(n).write.mode("overwrite").parquet(f"{tmp_path}/insurance_policies.parquet")
        assert I.insurance_exact_split(spark, str(tmp_path)).count() == n


def test_projection_matches_numpy(spark, folder):
    got = I.insurance_cluster_projection(spark, folder).toPandas().sort_values("policy_id", kind="stable")
    pts = I.cluster_points(spark, folder).toPandas()
    X = pts[list(I.CLUSTER_COLUMNS)].to_numpy(float)
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(X, rowvar=False))
    v = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    pcs = Z @ v
    assert np.allclose(np.sort(got.pc1.to_numpy()), np.sort(pcs[:, 0]), atol=1e-8)
    assert np.allclose(np.sort(got.pc2.to_numpy()), np.sort(pcs[:, 1]), atol=1e-8)
