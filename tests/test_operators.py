"""Operators on small tables built by the tests, with odd rows included."""

from __future__ import annotations

import math
import os
import tempfile
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.functions import distributions as D
from tabstat.functions import scalars as S
from tabstat.operators import aggregates as A
from tabstat.operators import ordering as O
from tabstat.operators import relational as R
from tabstat.operators.charts import histogram
from tabstat.operators.features import split_exact, split_random
from tabstat.operators.models import design_matrix


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.015,), (1.005,), (2.5,), (-2.5,), (None,)], "x double")
    r = df.select(S.round_half_even("x", 2).alias("e"), S.round_half_up("x", 0).alias("u")).collect()
    assert [x["e"] for x in r[:2]] == [round(1.015, 2), round(1.005, 2)]
    assert [x["u"] for x in r[2:4]] == [3.0, -3.0]
    assert r[4]["e"] is None


def test_dates_and_amounts(spark):
    df = spark.createDataFrame([("6/2/1998",), ("06/02/1998",), ("13/45/2015",), ("unknown",), ("",), (None,)], "s string")
    days = [r[0] for r in df.select(S.date_number(S.parse_date("s"))).collect()]
    assert days[0] == days[1] == 10379 and days[2:] == [None, None, None, None]
    amt = spark.createDataFrame([(1234567.8,), (None,)], "x double").select(S.format_amount("x")).collect()
    assert amt[0][0] == "1,234,567.80" and amt[1][0] is None


def test_normal_functions(spark):
    nd = NormalDist()
    xs = [-40.0, -6.0, -1.3, 0.0, 0.7, 3.0, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(S.normal_cdf("x"), S.normal_log_cdf("x")).collect()
    for x, (c, lc) in zip(xs, got):
        assert c == pytest.approx(nd.cdf(x), rel=1e-9, abs=1e-15)
        if x > -30:
            assert lc == pytest.approx(math.log(nd.cdf(x)), rel=1e-9, abs=1e-12)
    assert got[0][1] < -700
    ps = [1e-6, 0.01, 0.3, 0.5, 0.9, 0.999]
    q = spark.createDataFrame([(p,) for p in ps], "p double").select(S.normal_quantile("p")).collect()
    for p, (v,) in zip(ps, q):
        assert v == pytest.approx(nd.inv_cdf(p), abs=1e-8 * max(1, abs(nd.inv_cdf(p))))


def test_t_and_f_tails():
    assert D.t_two_sided_p(np.array([2.0]), np.array([10.0]))[0] == pytest.approx(0.07338803, abs=1e-7)
    assert D.t_two_sided_p(np.array([0.0]), np.array([5.0]))[0] == pytest.approx(1.0)
    assert D.t_two_sided_p(np.array([1.96]), np.array([1e6]))[0] == pytest.approx(0.04999579, abs=1e-6)
    assert D.f_upper_p(np.array([3.0]), np.array([2.0]), np.array([20.0]))[0] == pytest.approx(1.3 ** -10, rel=1e-9)


def test_prefix_sums_match_pandas_and_partitioning(spark, many_ranges):
    rng = np.random.default_rng(0)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b"]) if rng.random() < 0.9 else None, int(i), float(rng.integers(0, 9)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    a = O.prefix_sums(df, ["g"], ["k"], {"cs": F.col("v")}).toPandas()
    b = O.prefix_sums(df.repartition(1), ["g"], ["k"], {"cs": F.col("v")}).toPandas()
    ref = {}
    want = {}
    for g, k, v in sorted(rows, key=lambda r: r[1]):
        ref[g] = ref.get(g, 0.0) + v
        want[(g, k)] = ref[g]
    for frame in (a, b):
        got = {(None if g is None else g, k): cs for g, k, cs in frame[["g", "k", "cs"]].itertuples(index=False)}
        assert got == want


def test_running_mean_nulls_and_flags(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, None), (1, 3, 5.0), (2, 1, 4.0), (None, 1, 2.0)], "z int, id int, p double")
    rows = {(r["z"], r["id"]): r for r in O.running_mean(df, ["z"], ["id"], "p").collect()}
    assert rows[(1, 1)]["running_mean"] == 10.0 and rows[(1, 2)]["running_sum"] is None and rows[(1, 3)]["running_sum"] is None
    assert rows[(1, 3)]["running_n"] == 3 and rows[(1, 3)]["is_last"] and rows[(1, 1)]["is_first"]
    assert rows[(None, 1)]["is_first"] and rows[(None, 1)]["is_last"]


def test_quantiles_worked_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, 20, 21, 50]] + [(None,)], "x double")
    lin = {r["pct"]: r["value"] for r in O.exact_quantiles(df, [], "x", [0, 25, 50, 100], "linear").collect()}
    avg = {r["pct"]: r["value"] for r in O.exact_quantiles(df, [], "x", [0, 25, 50, 100], "averaged").collect()}
    assert lin == {0.0: 1.0, 25.0: 2.75, 50.0: 7.0, 100.0: 50.0}
    assert avg == {0.0: 1.0, 25.0: 2.5, 50.0: 7.0, 100.0: 50.0}
    heavy = spark.createDataFrame([(5.0,)] * 900 + [(float(i),) for i in range(100)], "x double")
    med = O.exact_quantiles(heavy, [], "x", [50], "linear").first()["value"]
    assert med == float(np.percentile([5.0] * 900 + list(range(100)), 50))


def test_class_means_and_frequencies(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 3.0), (None, 7.0)], "c string, p double")
    rows = {(r["row_type"], r["level"]): r for r in A.class_means(df, "c", "p").collect()}
    assert rows[(1, "a")]["freq"] == 2 and rows[(1, "a")]["avg_price"] == 1.0
    assert rows[(0, None)]["freq"] == 3 and rows[(0, None)]["avg_price"] == 2.0
    freq = {(r["column_name"], r["level"]): r["n"] for r in A.frequency_table(df, ["c", "p"]).collect()}
    assert freq[("c", "a")] == 2 and ("c", None) not in freq and freq[("p", "7.0")] == 1
    assert A.mode_value(df, "c").first()["c"] == "a"
    strict = {r["c"]: r["mean"] for r in A.group_mean_strict(df, ["c"], "p").collect()}
    assert strict["a"] is None and strict["b"] == 3.0


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "x", 2.0, 0.0), (2, None, 4.0, 2.0), (3, "y", None, 1.0)], "id int, s string, a double, b double")
    assert R.filter_equals(df, s="x").count() == 1
    ratios = [r["r"] for r in R.derive_ratio(df, "a", "b", "r").orderBy("id").collect()]
    assert ratios == [None, 2.0, None]
    train = df.where("id = 2")
    assert sorted(r["id"] for r in R.holdout_rows(df, train, ["id"]).collect()) == [1, 3]
    assert R.select_columns(df, slice(1, 3), {"s": "t"}).columns == ["t", "a"]


def test_histogram_and_splits(spark):
    df = spark.createDataFrame([(float(v), i) for i, v in enumerate([-1, 0, 49.9, 50, 100, 101])], "x double, id long")
    h = {r["bin"]: r["n"] for r in histogram(df, "x", [0.0, 50.0, 100.0]).collect()}
    assert h == {1: 2, 2: 2}
    big = spark.range(2000).withColumnRenamed("id", "key")
    ex = split_exact(big, "key", 0.7, 3)
    assert ex.where("part = 'train'").count() == 1400
    assert sorted(ex.collect()) == sorted(split_exact(big.repartition(7), "key", 0.7, 3).collect())
    rs = split_random(big, "key", 0.8, 3)
    assert sorted(rs.collect()) == sorted(split_random(big.repartition(5), "key", 0.8, 3).collect())


def test_design_matrix_drops_first_level(spark):
    df = spark.createDataFrame([(1.0, "b", 2.0), (2.0, "a", 1.0), (3.0, "c", 0.5), (4.0, "a", 3.0)], "y double, f string, x double")
    out = design_matrix(df, "y ~ f + x")
    attrs = out.schema["features"].metadata["ml_attr"]["attrs"]
    names = sorted(a["name"] for group in attrs.values() for a in group)
    assert names == ["f_b", "f_c", "x"]
