"""Normal and Student t distributions for the significance tests.

The normal CDF is a Column expression (Hart's double-precision rational
approximation, as given by West, 2005), so it stays JVM-side. The t tail and
quantile need the regularised incomplete beta function and run as pandas UDFs;
they are only ever applied to one row per experiment and metric.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Coefficients of Hart's approximation (West 2005, figure 2): numerator,
# denominator, and the continued-fraction tail beyond 7.07106781186547.
_HART_N = (0.0352624965998911, 0.700383064443688, 6.37396220353165,
           33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376)
_HART_D = (0.0883883476483184, 1.75566716318264, 16.064177579207,
           86.7807322029461, 296.564248779674, 637.333633378831,
           793.826512519948, 440.413735824752)


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function of ``x``."""
    z = F.abs(x)
    e = F.exp(-z * z / F.lit(2.0))
    num = F.lit(_HART_N[0])
    for c in _HART_N[1:]:
        num = num * z + F.lit(c)
    den = F.lit(_HART_D[0])
    for c in _HART_D[1:]:
        den = den * z + F.lit(c)
    central = e * num / den
    frac = z + F.lit(1.0) / (z + F.lit(2.0) / (z + F.lit(3.0) / (z + F.lit(4.0) / (z + F.lit(0.65)))))
    tail = e / frac / F.lit(2.506628274631)
    lower = F.when(z > 37, F.lit(0.0)).when(z < 7.07106781186547, central).otherwise(tail)
    return F.when(x.isNull(), None).when(x > 0, F.lit(1.0) - lower).otherwise(lower)


def normal_quantile(p: float) -> float:
    """Exact standard normal quantile of a plain probability."""
    return NormalDist().inv_cdf(p)


def approx_normal_quantile(p: float) -> float:
    """Abramowitz and Stegun 26.2.23 rational approximation of the quantile.

    Used by sample-size planning, which is defined on this approximation.
    """
    if p < 0.5:
        return -approx_normal_quantile(1.0 - p)
    t = math.sqrt(-2.0 * math.log(1.0 - p))
    return t - (2.515517 + 0.802853 * t + 0.010328 * t * t) / (
        1.0 + 1.432788 * t + 0.189269 * t * t + 0.001308 * t ** 3)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or not (df > 0):
        return float("nan")
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the two-sided tail."""
    if df is None or not (df > 0) or not (0.0 < p < 1.0):
        return float("nan")
    if p == 0.5:
        return 0.0
    target = 2.0 * (1.0 - p) if p > 0.5 else 2.0 * p
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    q = (lo + hi) / 2.0
    return q if p > 0.5 else -q


def _nan_to_none(values) -> pd.Series:
    s = pd.Series(values, dtype="float64")
    return s.where(np.isfinite(s), None)


@pandas_udf(DoubleType())
def t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of Student's t, vectorised over Arrow batches."""
    return _nan_to_none([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else math.nan
                         for a, b in zip(t, df)])


@pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of Student's t, vectorised over Arrow batches."""
    return _nan_to_none([t_quantile(a, b) if pd.notna(a) and pd.notna(b) else math.nan
                         for a, b in zip(p, df)])
