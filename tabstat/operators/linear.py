"""Ordinary least squares from one distributed cross-product aggregation.

The fit needs only the (p+1) x (p+1) matrix of centred cross products, which
Spark computes in two passes of partial aggregation (means, then centred
sums of products, for numerical stability).  Only that small matrix reaches
the driver, where NumPy solves it; the result is model-sized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.distributions import f_upper_p, t_two_sided_p


@dataclass
class OlsFit:
    """A fitted linear model: one entry per term, intercept first."""

    terms: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    n: int
    p: int
    sse: float
    sst: float
    centre: np.ndarray  # mean of each predictor
    inverse: np.ndarray  # of the centred cross products of the predictors

    @property
    def df_resid(self) -> int:
        return self.n - self.p - 1

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def residual_se(self) -> float:
        return float(np.sqrt(self.sse / self.df_resid)) if self.df_resid > 0 else float("nan")

    @property
    def f_value(self) -> float:
        if self.df_resid <= 0 or self.p == 0 or self.sse <= 0:
            return float("nan")
        return ((self.sst - self.sse) / self.p) / (self.sse / self.df_resid)

    @property
    def f_p_value(self) -> float:
        return float(f_upper_p(self.f_value, self.p, self.df_resid))

    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.terms, map(float, self.estimate)))


def indicator_terms(df: DataFrame, factor: str, levels: Sequence[str] | None = None) -> dict[str, Column]:
    """Indicator columns ``<factor><level>`` for every level but the first in
    text order (the base level), as a model formula expands a factor.  Levels
    are read from the data when not given (a distinct over one column)."""
    if levels is None:
        levels = sorted(r[0] for r in df.select(factor).where(F.col(factor).isNotNull()).distinct().collect())
    return {f"{factor}{lv}": F.when(F.col(factor).isNull(), F.lit(None)).otherwise((F.col(factor) == F.lit(lv)).cast("double")) for lv in levels[1:]}


def ols_fit(df: DataFrame, y: Column | str, predictors: dict[str, Column] | Sequence[str]) -> OlsFit:
    """Least squares of ``y`` on the predictors with an intercept.  Rows with
    a NULL in ``y`` or any predictor are dropped."""
    if not isinstance(predictors, dict):
        predictors = {c: F.col(c) for c in predictors}
    names = list(predictors)
    yc = F.col(y) if isinstance(y, str) else y
    cols = ["_y", *[f"_x{i}" for i in range(len(names))]]
    data = df.select(yc.cast("double").alias("_y"), *[e.cast("double").alias(f"_x{i}") for i, e in enumerate(predictors.values())]).dropna()
    first = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    means = np.array([first[c] if first[c] is not None else 0.0 for c in cols], dtype=float)
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, means)]
    prods = []
    k = len(cols)
    for i in range(k):
        for j in range(i, k):
            prods.append(F.sum(centred[i] * centred[j]).alias(f"s_{i}_{j}"))
    second = data.agg(*prods).first()
    S = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = second[f"s_{i}_{j}"]
            S[i, j] = S[j, i] = 0.0 if v is None else float(v)
    p = len(names)
    sxx, sxy, syy = S[1:, 1:], S[1:, 0], S[0, 0]
    xbar, ybar = means[1:], means[0]
    if p:
        inv = np.linalg.pinv(sxx)
        beta = inv @ sxy
    else:
        inv, beta = np.zeros((0, 0)), np.zeros(0)
    intercept = ybar - float(xbar @ beta) if p else ybar
    sse = max(float(syy - beta @ sxy), 0.0) if p else float(syy)
    df_resid = n - p - 1
    sigma2 = sse / df_resid if df_resid > 0 else float("nan")
    se_b = np.sqrt(np.maximum(np.diag(inv), 0.0) * sigma2) if p else np.zeros(0)
    se_0 = float(np.sqrt(sigma2 * (1.0 / n + (xbar @ inv @ xbar if p else 0.0)))) if n > 0 else float("nan")
    est = np.concatenate([[intercept], beta])
    se = np.concatenate([[se_0], se_b])
    with np.errstate(divide="ignore", invalid="ignore"):
        t = est / se
    pv = t_two_sided_p(t, np.full(t.shape, float(df_resid)))
    return OlsFit(["intercept", *names], est, se, t, pv, n, p, sse, float(syy), xbar, inv)


def _f(v) -> float | None:
    v = float(v)
    return None if np.isnan(v) or np.isinf(v) else v


def coefficient_table(spark: SparkSession, fit: OlsFit, extra: dict[str, object] | None = None) -> DataFrame:
    """``(term, estimate, std_error, t_value, p_value)`` rows of a fit, in
    term order; ``extra`` adds constant columns (such as a model name)."""
    extra = extra or {}
    rows = [
        (*extra.values(), term, _f(b), _f(s), _f(t), _f(pv))
        for term, b, s, t, pv in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    schema = ", ".join([*(f"{k} string" for k in extra), "term string", "estimate double", "std_error double", "t_value double", "p_value double"])
    return spark.createDataFrame(rows, schema)


def fit_summary_row(name: str, fit: OlsFit) -> tuple:
    return (name, fit.n, fit.p, _f(fit.r2), _f(fit.adj_r2), _f(fit.residual_se), _f(fit.f_value))


def compare_fits(spark: SparkSession, fits: dict[str, OlsFit]) -> DataFrame:
    """One row per model with its fit statistics, ranked by adjusted R²
    (ties by model name)."""
    rows = [fit_summary_row(name, fit) for name, fit in fits.items()]
    order = sorted(range(len(rows)), key=lambda i: (-(rows[i][4] if rows[i][4] is not None else -np.inf), rows[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(*row, rank[i]) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        rows, "model string, n bigint, p int, r2 double, adj_r2 double, residual_se double, f_value double, rank_no int"
    )


def score_linear(df: DataFrame, coefs: dict[str, float], name: str = "predicted", terms: dict[str, Column] | None = None) -> DataFrame:
    """``intercept + sum(b * x)`` with columns matched by term name, so the
    column order of ``df`` never matters; a NULL input gives NULL."""
    terms = terms or {}
    expr = F.lit(float(coefs.get("intercept", 0.0)))
    for term, b in coefs.items():
        if term == "intercept":
            continue
        x = terms.get(term, F.col(term))
        expr = expr + F.lit(float(b)) * x.cast("double")
    return df.withColumn(name, expr)


def residuals(df: DataFrame, y: str, fits: dict[str, OlsFit], terms: dict[str, Column] | None = None) -> DataFrame:
    """``(model, residual)``: ``y`` minus the fitted value for every row that a
    model can score, all models in one pass over ``df``.  Rows with a NULL in
    ``y`` or a model's predictors have no residual of it, as in its fit."""
    scored = df
    for name, fit in fits.items():
        scored = score_linear(scored, fit.coefficients(), f"_fitted_{name}", terms)
    each = [F.struct(F.lit(name).alias("model"), (F.col(y) - F.col(f"_fitted_{name}")).alias("residual")) for name in fits]
    return scored.select(F.explode(F.array(*each)).alias("_r")).select("_r.*").where(F.col("residual").isNotNull())


def studentized_residuals(df: DataFrame, y: str, fit: OlsFit, terms: dict[str, Column], fitted: str = "fitted", name: str = "deviation") -> DataFrame:
    """Add the fitted value and the residual of ``y`` in units of its own standard
    error, which is taken from the same model fitted without the row itself.

    One pass over ``df`` suffices: leaving a row out changes the squared error by
    ``e^2 / (1 - h)``, ``h`` being the row's leverage.  NULL where the model follows
    the row exactly, or where the other rows leave no degree of freedom or no error."""
    scored = score_linear(df, fit.coefficients(), fitted, terms)
    apart = [terms[t].cast("double") - F.lit(float(m)) for t, m in zip(fit.terms[1:], fit.centre)]
    leverage = F.lit(1.0 / max(fit.n, 1))
    for i, a in enumerate(apart):
        leverage = leverage + a * a * float(fit.inverse[i, i])
        for j in range(i):
            leverage = leverage + a * apart[j] * float(2 * fit.inverse[i, j])
    rank = int(np.linalg.matrix_rank(fit.inverse, hermitian=True)) if fit.p else 0
    df_other = fit.n - rank - 2
    if df_other <= 0:
        return scored.withColumn(name, F.lit(None).cast("double"))
    free = 1 - F.col("_leverage")
    error = F.col(y) - F.col(fitted)
    other = (F.lit(float(fit.sse)) - error * error / free) / df_other
    told = F.when((free > 1e-9) & (other > 1e-12 * fit.sst / fit.n), error / F.sqrt(other * free))
    return scored.withColumn("_leverage", leverage).withColumn(name, told).drop("_leverage")


def level_equations(spark: SparkSession, fit: OlsFit, factor: str, levels: Sequence[str]) -> DataFrame:
    """One equation per factor level: the level's indicator estimate folded
    into the intercept, slopes unchanged."""
    coefs = fit.coefficients()
    indicators = {f"{factor}{lv}" for lv in levels}
    rows = []
    for lv in levels:
        shift = coefs.get(f"{factor}{lv}", 0.0)
        for term, b in coefs.items():
            if term in indicators:
                continue
            rows.append((lv, term, b + shift if term == "intercept" else b))
    return spark.createDataFrame(rows, f"{factor} string, term string, coefficient double")


def ols_top_correlated(df: DataFrame, target: str, ranked: list[str], k: int) -> tuple[list[str], OlsFit]:
    """Least squares of ``target`` on the first ``k`` columns of ``ranked``
    (columns ordered by the strength of their correlation with the target)."""
    chosen = list(ranked[:k])
    return chosen, ols_fit(df, target, chosen)
