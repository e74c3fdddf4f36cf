"""Home listing jobs: reference SQL, brute-force statistics and laws."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from sqlcheck import assert_matches_sql, duck
from tabstat.plans import homes as H

CASES = [
    ("home_listings_ingest", H.HOME_LISTINGS_INGEST_SQL),
    ("home_price_by_zipcode", H.HOME_PRICE_BY_ZIPCODE_SQL),
    ("home_price_by_use_rooms", H.HOME_PRICE_BY_USE_ROOMS_SQL),
    ("home_price_by_zipcode_strict", H.HOME_PRICE_BY_ZIPCODE_STRICT_SQL),
    ("home_running_price_mean", H.HOME_RUNNING_PRICE_MEAN_SQL),
    ("home_class_means", H.HOME_CLASS_MEANS_SQL),
    ("home_bar_counts", H.HOME_BAR_COUNTS_SQL),
    ("home_price_quantiles", H.HOME_PRICE_QUANTILES_SQL),
    ("home_price_extremes", H.HOME_PRICE_EXTREMES_SQL),
    ("home_price_moments", H.HOME_PRICE_MOMENTS_SQL),
    ("home_price_box_stats", H.HOME_PRICE_BOX_STATS_SQL),
    ("home_scatter_matrix", H.HOME_SCATTER_MATRIX_SQL),
    ("home_market_report", H.HOME_MARKET_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(H, name)(spark, odd), sql, odd, digits=5)


def test_correlations_match_sql_and_p_values(spark, odd):
    got = H.home_zestimate_correlations(spark, odd)
    assert_matches_sql(got.drop("p_value"), H.HOME_ZESTIMATE_CORRELATIONS_SQL, odd, digits=6)
    for r in got.collect():
        if r["r"] is not None and abs(r["r"]) < 1:
            assert 0.0 <= r["p_value"] <= 1.0


def _prices(odd):
    con = duck(odd)
    out = {}
    for c in ("lastsoldprice", "zestimate"):
        out[c] = np.array([v for (v,) in con.execute(f"SELECT {c} FROM home_listings WHERE {c} IS NOT NULL").fetchall()], float)
    return out


def test_location_tests_brute_force(spark, odd):
    got = {r["column_name"]: r for r in H.home_price_location_tests(spark, odd).collect()}
    for c, x in _prices(odd).items():
        n = len(x)
        t = x.mean() / (x.std(ddof=1) / math.sqrt(n))
        assert got[c]["t_stat"] == pytest.approx(t, rel=1e-9)
        assert got[c]["df"] == n - 1
        assert got[c]["sign_m"] == ((x > 0).sum() - (x < 0).sum()) / 2
        nz = x[x != 0]
        a = np.abs(nz)
        order = np.argsort(a, kind="stable")
        ranks = np.empty(len(a))
        ranks[order] = np.arange(1, len(a) + 1)
        for v in np.unique(a):
            ranks[a == v] = ranks[a == v].mean()
        m = len(nz)
        s = ranks[nz > 0].sum() - m * (m + 1) / 4
        assert got[c]["signed_rank_s"] == pytest.approx(s, rel=1e-12)


def test_normality_brute_force(spark, odd):
    got = {r["column_name"]: r for r in H.home_price_normality(spark, odd).collect()}
    nd = NormalDist()
    for c, x in _prices(odd).items():
        x = np.sort(x)
        n = len(x)
        z = np.array([nd.cdf(v) for v in (x - x.mean()) / x.std(ddof=1)])
        i = np.arange(1, n + 1)
        d = max(np.max(i / n - z), np.max(z - (i - 1) / n))
        w = 1 / (12 * n) + np.sum((z - (2 * i - 1) / (2 * n)) ** 2)
        a = -n - np.sum((2 * i - 1) * (np.log(z) + np.log(1 - z[::-1]))) / n
        assert got[c]["ks_d"] == pytest.approx(d, abs=1e-6)
        assert got[c]["cvm_w2"] == pytest.approx(w, rel=1e-4)
        assert got[c]["ad_a2"] == pytest.approx(a, rel=1e-4)


def test_normal_qq_brute_force(spark, odd):
    got = H.home_price_normal_qq(spark, odd).collect()
    nd = NormalDist()
    for c, x in _prices(odd).items():
        x = np.sort(x)
        n = len(x)
        ranks = sorted({int(math.floor(1 + (n - 1) * j / 199 + 0.5)) for j in range(200)})
        rows = sorted((r["rank_no"], r["value"], r["normal_score"]) for r in got if r["column_name"] == c)
        assert [r[0] for r in rows] == ranks
        for i, v, s in rows:
            assert v == x[i - 1]
            assert s == pytest.approx(nd.inv_cdf((i - 0.375) / (n + 0.25)), abs=1e-8)


def test_approx_quantiles_within_rank_error(spark, odd):
    got = H.home_price_quantiles_approx(spark, odd).collect()
    for c, x in _prices(odd).items():
        x = np.sort(x)
        n = len(x)
        rows = sorted((r["pct"], r["value"]) for r in got if r["column_name"] == c)
        assert [p for p, _ in rows] == list(range(1, 100))
        prev = -np.inf
        for p, v in rows:
            target = math.ceil(n * p / 100)
            lo = np.searchsorted(x, v, "left") + 1
            hi = np.searchsorted(x, v, "right")
            assert lo - n / 1000 - 1 <= target <= hi + n / 1000 + 1
            assert v >= prev
            prev = v


def test_ols_matches_numpy(spark, odd):
    got = {r["term"]: r for r in H.home_zestimate_ols(spark, odd).collect()}
    con = duck(odd)
    rows = np.array(
        con.execute(
            "SELECT zestimate, lastsoldprice, finishedsqft, bathrooms, bedrooms, yearbuilt FROM home_listings "
            "WHERE zestimate IS NOT NULL AND lastsoldprice IS NOT NULL AND finishedsqft IS NOT NULL "
            "AND bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND yearbuilt IS NOT NULL"
        ).fetchall(),
        float,
    )
    y, X = rows[:, 0], np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (len(y) - 6)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    for term, b, s in zip(["intercept", *H.MODEL_FIVE], beta, se):
        assert got[term]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term]["std_error"] == pytest.approx(s, rel=1e-5)
        assert 0 <= got[term]["p_value"] <= 1


def test_ols_compare_ranks_by_adjusted_r2(spark, odd):
    rows = {r["model"]: r for r in H.home_zestimate_ols_compare(spark, odd).collect()}
    assert set(rows) == {"three", "five"}
    for r in rows.values():
        assert r["adj_r2"] == pytest.approx(1 - (1 - r["r2"]) * (r["n"] - 1) / (r["n"] - r["p"] - 1))
    best = max(rows.values(), key=lambda r: r["adj_r2"])
    assert best["rank_no"] == 1


def test_moments_worked_example(spark):
    from tabstat.operators.stats import moments

    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10, 20, 21, 50]], "x double")
    r = moments(df, ["x"]).first()
    assert r["skewness"] == pytest.approx(1.73041, abs=1e-5)
    assert r["kurtosis"] == pytest.approx(3.11246, abs=1e-5)
    assert r["iqr"] == pytest.approx(20.5 - 2.5)


def test_new_houses_are_scored_by_column_name(spark, sf01):
    con = duck(sf01)
    columns = ["lastsoldprice", "finishedsqft", "bathrooms", "bedrooms", "yearbuilt"]
    known = con.execute(f"SELECT zestimate, {', '.join(columns)} FROM home_listings").df().dropna().to_numpy(float)
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(known)), known[:, 1:]]), known[:, 0], rcond=None)[0]
    scored = H.home_zestimate_scoring(spark, sf01).toPandas()
    assert len(scored) == spark.read.parquet(f"{sf01}/new_houses.parquet").count()
    assert np.allclose(scored.predicted, beta[0] + scored[columns].to_numpy() @ beta[1:], rtol=1e-6, equal_nan=True)


def test_damaged_records_are_set_aside_with_their_text(spark, tmp_path):
    """The export is made up: sound records with commas, quotes and a line break, and three damaged ones."""
    sound = ['"1 A St, ""rear"""', '"x\ny"', '""', "1.5", "", "900", "13/45/2015", "1e5", "1", "2", '" N "', "", '"House"', "1950", "", "40817", "7"]
    damaged = [sound[:-1], [*sound, "8"], [*sound[:3], "n/a", *sound[4:]]]
    header = ",".join(f.split()[0] for f in H.LISTING_EXPORT.split(", "))
    (tmp_path / "export.csv").write_text("\n".join([header, *(",".join(r) for r in [sound, *damaged, sound])]) + "\n")
    got = H.load_listing_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "store")).collect()
    want = ('1 A St, "rear"', "x\ny", None, 1.5, None, 900.0, "13/45/2015", 1e5, 1.0, 2.0, " N ", None, "House", 1950.0, None, 40817, 7)
    assert list(map(tuple, got)) == [want, want]
    kept = [r["record"].rstrip("\n") for r in spark.read.parquet(str(tmp_path / "store" / "damaged")).collect()]
    assert sorted(kept) == sorted(",".join(r) for r in damaged)
