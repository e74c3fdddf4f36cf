"""Tail probabilities of the t and F laws.

They are applied to a handful of result rows (one per model term, per
column tested), through Arrow-batched pandas UDFs, so plans stay lazy.  The
regularised incomplete beta function is evaluated by its continued fraction
(modified Lentz), vectorised with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 3e-16


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 400) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < _EPS
        if done.all():
            break
    return h


def regularized_beta(x, a, b) -> np.ndarray:
    """``I_x(a, b)`` for arrays of equal shape; NaN where undefined."""
    x, a, b = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(x, a, b))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        xm, am, bm = x[mid], a[mid], b[mid]
        lg = np.vectorize(math.lgamma)
        front = np.exp(lg(am + bm) - lg(am) - lg(bm) + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = np.clip(res, 0.0, 1.0)
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value of Student's t statistic on ``df`` degrees of freedom."""
    t, df = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(t, df))
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    p = regularized_beta(x, df / 2.0, np.full(x.shape, 0.5))
    p[np.isinf(t) & (df > 0)] = 0.0
    return p


def f_upper_p(f, d1, d2) -> np.ndarray:
    """Upper tail probability of the F law with (d1, d2) degrees of freedom."""
    f, d1, d2 = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(f, d1, d2))
    with np.errstate(invalid="ignore", divide="ignore"):
        x = d2 / (d2 + d1 * f)
    return regularized_beta(x, d2 / 2.0, d1 / 2.0)


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


def t_p_value(t: Column, df: Column) -> Column:
    """Column form of :func:`t_two_sided_p`; NULL where t or df is NULL."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), _t_p_udf(t.cast("double"), df.cast("double")))
