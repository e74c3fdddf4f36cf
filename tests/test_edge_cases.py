"""Constant columns, empty inputs and single rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabstat.operators import charts, ordering, stats
from tabstat.operators.features import min_max_scale


def test_constant_column(spark):
    df = spark.createDataFrame([(i, 5.0, float(i)) for i in range(10)], "id int, c double, x double")
    m = stats.moments(df, ["c"]).first()
    assert m["variance"] == 0.0 and m["skewness"] is None and m["kurtosis"] is None
    r = {x["column_name"]: x for x in stats.correlate_with(df, "x", ["c", "id"]).collect()}
    assert r["c"]["r"] is None and r["c"]["rank_no"] == 2 and abs(r["id"]["r"] - 1.0) < 1e-12
    h = charts.density_histogram(df, "c").collect()
    assert len(h) == 1 and h[0]["bin"] == 1 and h[0]["density"] is None and h[0]["n_bin"] == 10
    assert min_max_scale(df, ["c"]).where(F.col("c").isNotNull()).count() == 0
    n = stats.normality_tests(df, ["c"]).first()
    assert n["ks_d"] is None and n["ad_a2"] is None
    g = charts.scatter_grid(df, ["c"], "x", 20).collect()
    assert {r["x_bin"] for r in g} == {1} and sum(r["n"] for r in g) == 10


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "g string, k long, v double")
    assert ordering.prefix_sums(empty, ["g"], ["k"], {"s": F.col("v")}).count() == 0
    assert ordering.exact_quantiles(empty, ["g"], "v", [50], "linear").count() == 0
    one = spark.createDataFrame([("a", 1, 3.0)], "g string, k long, v double")
    q = ordering.exact_quantiles(one, ["g"], "v", [0, 50, 100], "averaged").collect()
    assert {r["value"] for r in q} == {3.0}
    d = stats.describe_numeric(one, ["v"]).first()
    assert d["n"] == 1 and d["sd"] is None and d["median"] == 3.0
    allnull = spark.createDataFrame([(None,), (None,)], "v double")
    qa = stats.quantiles_averaged(allnull, ["v"], [50]).collect()
    assert len(qa) == 1 and qa[0]["value"] is None
    assert stats.describe_numeric(allnull, ["v"]).first()["n"] == 0
