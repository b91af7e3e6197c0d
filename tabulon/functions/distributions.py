"""Tail probabilities of test statistics (Student's t, F), as vectorised pandas UDFs.

Both come from the regularised incomplete beta function ``I_x(a, b)``,
evaluated with its continued fraction (modified Lentz method) on numpy arrays.
These UDFs run on aggregated rows only (one per test or per group), never on
the raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.session import ship_package

_TINY = 1e-300
_EPS = 1e-15
_lgamma = np.frompyfunc(math.lgamma, 1, 1)
#: Beyond so many degrees of freedom the tails are taken from the chi-square distribution, to
#: which they tend: there the fraction needs too many steps and loses digits.
LARGE_DOF = 1e7
#: Most numerator degrees of freedom for which that is exact to about ten digits.
SMALL_DOF = 100


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    limit = int(200 + 20 * math.sqrt(float(np.max(np.maximum(a, b))))) if len(a) else 0
    for m in range(1, min(limit, 400_000) + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < _EPS):
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta ``I_x(a, b)`` for arrays (NaN where an input is NaN)."""
    a, b, x = (np.asarray(v, dtype="float64") for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbeta = (_lgamma(am + bm) - _lgamma(am) - _lgamma(bm)).astype("float64")
        front = np.exp(lbeta + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _continued_fraction(am[direct], bm[direct], xm[direct]) / am[direct]
        if (~direct).any():
            nd = ~direct
            res[nd] = 1.0 - front[nd] * _continued_fraction(bm[nd], am[nd], 1.0 - xm[nd]) / bm[nd]
        out[mid] = np.clip(res, 0.0, 1.0)
    return out


def _chi2_upper(dof: float, u: float) -> float:
    """Upper tail probability at ``2 u`` of the chi-square distribution with a whole number of degrees of freedom."""
    if u <= 0:
        return 1.0
    if math.isinf(u):
        return 0.0
    b, p = (0.5, math.erfc(math.sqrt(u))) if dof % 2 else (1.0, math.exp(-u))
    while b < dof / 2:
        p += math.exp(b * math.log(u) - u - math.lgamma(b + 1.0))
        b += 1.0
    return min(p, 1.0)


_chi2_upper_all = np.frompyfunc(_chi2_upper, 2, 1)


def t_two_sided_p(t, dof) -> np.ndarray:
    """Two-sided tail probability of Student's t, which is the upper tail of F at ``t^2`` with (1, dof)."""
    return f_upper_p(np.square(np.asarray(t, dtype="float64")), 1.0, dof)


def f_upper_p(f, d1, d2) -> np.ndarray:
    """Upper tail probability of the F distribution: ``I_{d2/(d2+d1 f)}(d2/2, d1/2)``."""
    f, d1, d2 = (np.asarray(v, dtype="float64") for v in np.broadcast_arrays(f, d1, d2))
    with np.errstate(invalid="ignore", divide="ignore"):
        large = np.isfinite(d2) & (d2 > LARGE_DOF) & (d1 >= 1) & (d1 <= SMALL_DOF) & (d1 % 1 == 0) & ~np.isnan(f)
        x = np.where(np.isinf(f), 0.0, d2 / (d2 + d1 * f))
        p = betainc(np.where(large, np.nan, d2 / 2.0), d1 / 2.0, x)
        u = (d2 / 2.0 + (d1 / 2.0 - 1.0) / 2.0) * np.log1p(d1 * f / d2)
    p[large] = _chi2_upper_all(d1[large], u[large]).astype("float64")
    return p


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(t_two_sided_p(t.to_numpy(dtype="float64", na_value=np.nan), dof.to_numpy(dtype="float64", na_value=np.nan)))


@F.pandas_udf(T.DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series(
        f_upper_p(
            f.to_numpy(dtype="float64", na_value=np.nan),
            d1.to_numpy(dtype="float64", na_value=np.nan),
            d2.to_numpy(dtype="float64", na_value=np.nan),
        )
    )


def _ship() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def t_test_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of ``t`` with ``dof`` degrees of freedom (NULL when either is NULL)."""
    _ship()
    return F.when(t.isNotNull() & dof.isNotNull(), _t_p_udf(t.cast("double"), dof.cast("double")))


def f_test_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail p-value of ``f`` with ``(d1, d2)`` degrees of freedom (NULL when any is NULL)."""
    _ship()
    return F.when(f.isNotNull() & d1.isNotNull() & d2.isNotNull(), _f_p_udf(f.cast("double"), d1.cast("double"), d2.cast("double")))
