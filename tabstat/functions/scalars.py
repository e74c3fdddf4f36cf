"""Scalar Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_transform(c: ColumnOrName) -> Column:
    """Natural logarithm; input of 0 or less gives NULL."""
    c = _c(c)
    return F.when(c > 0, F.ln(c))


def exp_transform(c: ColumnOrName) -> Column:
    """Inverse of :func:`log_transform`."""
    return F.exp(_c(c))


def round_half_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round ``10^digits * x`` to the nearest integer, halves to even, as
    NumPy's ``round`` does on doubles."""
    scale = float(10**digits)
    return F.bround(_c(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_up(c: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` places, halves away from zero, on the double's own
    value: ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``."""
    c = _c(c)
    scale = float(10**digits)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def parse_date(c: ColumnOrName, fmt: str = "M/d/yyyy") -> Column:
    """Month/day/year text to a date; one- or two-digit months and days both
    parse, and impossible or empty text gives NULL."""
    return F.try_to_date(_c(c), fmt)


def date_number(c: ColumnOrName) -> Column:
    """A date as days since 1970-01-01, for correlating dates as numbers."""
    return F.unix_date(_c(c))


def format_amount(c: ColumnOrName, digits: int = 2) -> Column:
    """Thousands separators and fixed decimals, e.g. ``1,234,567.80``.

    The value is first rounded half away from zero, so the display never
    disagrees with a rounded figure."""
    return F.format_number(round_half_up(c, digits), digits)


# Coefficients of Hart's rational approximation of the normal tail
# (algorithm 5666, 1968), accurate to double precision for |x| < 7.07, with a
# continued fraction beyond: numerator n0..n6 and denominator d0..d7, highest
# power first.
_HART_NUM = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376)
_HART_DEN = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
_HART_CUT = 7.07106781186547
_SQRT_2PI = math.sqrt(2.0 * math.pi)
_LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def _horner_desc(coefs, x: Column) -> Column:
    acc = F.lit(coefs[0])
    for k in coefs[1:]:
        acc = acc * x + F.lit(k)
    return acc


def normal_log_upper_tail(c: ColumnOrName) -> Column:
    """``ln(1 - Phi(x))`` for x >= 0, computed in log space so that far tails
    do not underflow to ``ln(0)``."""
    x = _c(c)
    central = F.ln(_horner_desc(_HART_NUM, x) / _horner_desc(_HART_DEN, x))
    b = x + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        b = x + F.lit(k) / b
    tail = -F.ln(b) - F.lit(_LOG_SQRT_2PI)
    return -(x * x) / F.lit(2.0) + F.when(x < _HART_CUT, central).otherwise(tail)


def normal_log_cdf(c: ColumnOrName) -> Column:
    """``ln(Phi(x))``, accurate in both tails."""
    x = _c(c)
    return F.when(x < 0, normal_log_upper_tail(-x)).otherwise(F.log1p(-F.exp(normal_log_upper_tail(x))))


def normal_cdf(c: ColumnOrName) -> Column:
    """Standard normal distribution function Phi."""
    x = _c(c)
    upper = F.exp(normal_log_upper_tail(F.abs(x)))
    return F.when(x < 0, upper).otherwise(F.lit(1.0) - upper)


# Rational approximation of the normal quantile function by P. J. Acklam
# (relative error below 1.15e-9): numerator a1..a6, denominator b1..b5, tail
# numerator c1..c6, tail denominator d1..d4, and the lower break point.
_ACK_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_ACK_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
_ACK_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_ACK_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_ACK_LOW = 0.02425


def normal_quantile(c: ColumnOrName) -> Column:
    """Inverse standard normal distribution function for 0 < p < 1."""
    p = _c(c)
    q = p - F.lit(0.5)
    r = q * q
    central = _horner_desc(_ACK_A, r) * q / (_horner_desc(_ACK_B, r) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.ln(p))
    lower = _horner_desc(_ACK_C, ql) / (_horner_desc(_ACK_D, ql) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.ln(F.lit(1.0) - p))
    upper = -_horner_desc(_ACK_C, qu) / (_horner_desc(_ACK_D, qu) * qu + F.lit(1.0))
    return (
        F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
        .when(p < _ACK_LOW, lower)
        .when(p > 1 - _ACK_LOW, upper)
        .otherwise(central)
    )


def normal_density(c: ColumnOrName) -> Column:
    x = _c(c)
    return F.exp(-(x * x) / F.lit(2.0) - F.lit(_LOG_SQRT_2PI))
