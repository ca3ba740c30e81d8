"""Tail probabilities, quantiles and t-test power, vectorised with NumPy.

These run inside Arrow-batched pandas UDFs on *aggregated* rows (one row per
experiment, metric or segment), never on fact rows. Spark has no ``erf``,
``lgamma`` or Student t distribution of its own, so the statistical operators
reduce their data to sufficient statistics first and then call these helpers.

Everything here depends only on NumPy and the standard library.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()
_FPMIN = 1e-300


def _arr(x) -> np.ndarray:
    return np.asarray(x, dtype=float)


def erfc(x) -> np.ndarray:
    return np.frompyfunc(math.erfc, 1, 1)(_arr(x)).astype(float)


def lgamma(x) -> np.ndarray:
    return np.frompyfunc(math.lgamma, 1, 1)(_arr(x)).astype(float)


def norm_sf(z) -> np.ndarray:
    """Upper tail of the standard normal, accurate far into the tail."""
    return 0.5 * erfc(_arr(z) / math.sqrt(2.0))


def norm_cdf(z) -> np.ndarray:
    return norm_sf(-_arr(z))


def norm_two_sided_p(z) -> np.ndarray:
    """Two-sided normal p-value ``P(|Z| >= |z|)``; NaN stays NaN."""
    z = np.abs(_arr(z))
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    out[ok] = erfc(z[ok] / math.sqrt(2.0))
    out[np.isinf(z)] = 0.0
    return out


def norm_ppf(p) -> np.ndarray:
    """Standard normal quantile; NaN outside (0, 1)."""
    p = _arr(p)
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    if ok.any():
        out[ok] = np.frompyfunc(_STD_NORMAL.inv_cdf, 1, 1)(p[ok]).astype(float)
    return out


def chi2_1df_sf(x) -> np.ndarray:
    """Upper tail of chi-square with one degree of freedom."""
    x = _arr(x)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & (x >= 0)
    out[ok] = erfc(np.sqrt(x[ok] / 2.0))
    return out


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, itmax: int = 20000, eps: float = 1e-15) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _FPMIN, _FPMIN, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, itmax + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d_new = 1.0 + aa * d
        d_new = np.where(np.abs(d_new) < _FPMIN, _FPMIN, d_new)
        c_new = 1.0 + aa / c
        c_new = np.where(np.abs(c_new) < _FPMIN, _FPMIN, c_new)
        d_new = 1.0 / d_new
        h_new = h * d_new * c_new
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d_new = 1.0 + aa * d_new
        d_new = np.where(np.abs(d_new) < _FPMIN, _FPMIN, d_new)
        c_new = 1.0 + aa / c_new
        c_new = np.where(np.abs(c_new) < _FPMIN, _FPMIN, c_new)
        d_new = 1.0 / d_new
        delta = d_new * c_new
        h_new = h_new * delta
        d = np.where(active, d_new, d)
        c = np.where(active, c_new, c)
        h = np.where(active, h_new, h)
        active = active & (np.abs(delta - 1.0) >= eps)
        if not active.any():
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta ``I_x(a, b)`` for a, b > 0 and x in [0, 1]."""
    a, b, x = np.broadcast_arrays(_arr(a), _arr(b), _arr(x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        lbt = lgamma(ai + bi) - lgamma(ai) - lgamma(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        bt = np.exp(lbt)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            res[direct] = bt[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - bt[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = np.clip(res, 0.0, 1.0)
    return out


def t_sf(t, df) -> np.ndarray:
    """Upper tail ``P(T > t)`` of Student t with ``df`` degrees of freedom."""
    t, df = np.broadcast_arrays(_arr(t), _arr(df))
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    if ok.any():
        tt, dd = t[ok], df[ok]
        half_tail = 0.5 * betainc(dd / 2.0, 0.5, dd / (dd + tt * tt))
        out[ok] = np.where(tt > 0, half_tail, 1.0 - half_tail)
    inf = np.isinf(t) & np.isfinite(df) & (df > 0)
    out[inf] = np.where(t[inf] > 0, 0.0, 1.0)
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value ``P(|T| >= |t|)``."""
    t, df = np.broadcast_arrays(_arr(t), _arr(df))
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    if ok.any():
        tt, dd = t[ok], df[ok]
        out[ok] = betainc(dd / 2.0, 0.5, dd / (dd + tt * tt))
    out[np.isinf(t) & np.isfinite(df) & (df > 0)] = 0.0
    return out


def t_pdf(t, df) -> np.ndarray:
    t, df = np.broadcast_arrays(_arr(t), _arr(df))
    logc = lgamma((df + 1.0) / 2.0) - lgamma(df / 2.0) - 0.5 * np.log(df * math.pi)
    return np.exp(logc - (df + 1.0) / 2.0 * np.log1p(t * t / df))


def t_ppf(p, df) -> np.ndarray:
    """Student t quantile, by safeguarded Newton steps on :func:`t_sf`."""
    p, df = np.broadcast_arrays(_arr(p), _arr(df))
    out = np.full(p.shape, np.nan)
    ok = np.isfinite(p) & np.isfinite(df) & (df > 0) & (p > 0) & (p < 1)
    if not ok.any():
        return out
    pp, dd = p[ok], df[ok]
    upper = pp > 0.5
    q = np.where(upper, 1.0 - pp, pp)  # tail probability on the far side
    z = norm_ppf(1.0 - q)
    # Cornish-Fisher start, then Newton on the upper tail P(T > x) = q.
    g1 = (z ** 3 + z) / 4.0
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0
    x = z + g1 / dd + g2 / dd ** 2
    x = np.where(np.isfinite(x) & (x > 0), x, z)
    lo = np.zeros_like(x)
    hi = np.full_like(x, np.inf)
    for _ in range(200):
        f = t_sf(x, dd) - q
        lo = np.where(f > 0, x, lo)
        hi = np.where(f < 0, x, hi)
        step = f / np.maximum(t_pdf(x, dd), 1e-300)
        nx = x + step
        bad = ~np.isfinite(nx) | (nx <= lo) | (nx >= hi)
        mid = np.where(np.isfinite(hi), 0.5 * (lo + hi), 2.0 * x + 1.0)
        nx = np.where(bad, mid, nx)
        done = np.abs(nx - x) <= 1e-13 * np.maximum(1.0, np.abs(x))
        x = nx
        if done.all():
            break
    out[ok] = np.where(upper, x, -x)
    return out


# --- power of the equal-arm two-sample t-test -------------------------------

_GRID_POINTS = 4001


def _chi_weights(df: float) -> tuple[np.ndarray, np.ndarray]:
    """Quadrature nodes ``s = sqrt(V / df)`` and weights for ``V ~ chi2(df)``.

    Integrates over ``u = ln V`` where the density is smooth and unimodal;
    the weights are normalised numerically so they sum to one.
    """
    sd = math.sqrt(2.0 / df)
    left = min(1.0 + 80.0 / df, 40.0 * sd)
    right = min(40.0 * sd, math.log1p(200.0 / df) + 1.0)
    centre = math.log(df)
    u = np.linspace(centre - left, centre + right, _GRID_POINTS)
    logw = (df / 2.0) * u - np.exp(u) / 2.0
    w = np.exp(logw - logw.max())
    w[0] *= 0.5
    w[-1] *= 0.5
    w /= w.sum()
    s = np.exp(0.5 * (u - centre))
    return s, w


def _power_one(d: float, n: float, alpha: float, two_sided: bool = True) -> float:
    if not (np.isfinite(d) and np.isfinite(n) and np.isfinite(alpha)) or n < 2 or not 0 < alpha < 1:
        return float("nan")
    df = 2.0 * n - 2.0
    delta = abs(d) * math.sqrt(n / 2.0)
    crit = float(t_ppf(1.0 - alpha / 2.0 if two_sided else 1.0 - alpha, df))
    s, w = _chi_weights(df)
    upper = norm_sf(crit * s - delta)
    if not two_sided:
        return float(np.dot(w, upper))
    lower = norm_sf(crit * s + delta)
    return float(np.dot(w, upper + lower))


def ttest_power(d, n, alpha, two_sided: bool = True) -> np.ndarray:
    """Power of the two-sided (or one-sided) two-sample t-test with ``n`` per arm.

    With ``df = 2n - 2``, noncentrality ``d * sqrt(n / 2)`` and ``c`` the
    ``1 - alpha/2`` t quantile, power is ``P(T > c) + P(T < -c)`` for a
    noncentral t variable ``T``, computed as an expectation of normal tails
    over the chi distribution of the pooled standard error.
    """
    d, n, alpha = np.broadcast_arrays(_arr(d), _arr(n), _arr(alpha))
    return np.array([_power_one(float(a), float(b), float(c), two_sided) for a, b, c in zip(d.ravel(), n.ravel(), alpha.ravel())]).reshape(d.shape)


def _required_n_one(d: float, alpha: float, power: float, two_sided: bool = True) -> float:
    if not (np.isfinite(d) and np.isfinite(alpha) and np.isfinite(power)) or d == 0 or not 0 < alpha < 1 or not 0 < power < 1:
        return float("nan")
    d = abs(d)
    za = float(norm_ppf(1.0 - alpha / 2.0 if two_sided else 1.0 - alpha))
    zb = float(norm_ppf(power))
    start = 2.0 * ((za + zb) / d) ** 2 + za * za / 4.0  # Guenther (1981)
    m = max(2, int(math.ceil(start)))
    if _power_one(d, m, alpha, two_sided) >= power:
        while m > 2 and _power_one(d, m - 1, alpha, two_sided) >= power:
            m -= 1
        return float(m)
    step = 1
    lo = m
    while _power_one(d, m, alpha, two_sided) < power:
        lo = m
        m += step
        step *= 2
    hi = m
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if _power_one(d, mid, alpha, two_sided) >= power:
            hi = mid
        else:
            lo = mid
    return float(hi)


def required_n(d, alpha, power, two_sided: bool = True) -> np.ndarray:
    """Smallest equal arm size ``n >= 2`` whose t-test power reaches ``power``."""
    d, alpha, power = np.broadcast_arrays(_arr(d), _arr(alpha), _arr(power))
    return np.array([_required_n_one(float(a), float(b), float(c), two_sided) for a, b, c in zip(d.ravel(), alpha.ravel(), power.ravel())]).reshape(d.shape)


def _mde_one(n: float, alpha: float, power: float) -> float:
    if not (np.isfinite(n) and np.isfinite(alpha) and np.isfinite(power)) or n < 2 or not 0 < alpha < 1 or not 0 < power < 1:
        return float("nan")
    za = float(norm_ppf(1.0 - alpha / 2.0))
    zb = float(norm_ppf(power))
    guess = (za + zb) * math.sqrt(2.0 / n)

    def f(x: float) -> float:
        return _power_one(x, n, alpha) - power

    lo, hi = guess * 0.5, guess * 1.5
    while f(lo) > 0:
        lo *= 0.5
    while f(hi) < 0:
        hi *= 2.0
    flo, fhi = f(lo), f(hi)
    side = 0
    for _ in range(200):  # Illinois variant of regula falsi
        x = (lo * fhi - hi * flo) / (fhi - flo)
        fx = f(x)
        if fx == 0 or abs(hi - lo) < 1e-13 * x:
            return x
        if fx > 0:
            hi, fhi = x, fx
            if side == 1:
                flo *= 0.5
            side = 1
        else:
            lo, flo = x, fx
            if side == -1:
                fhi *= 0.5
            side = -1
    return 0.5 * (lo + hi)


def minimum_detectable_d(n, alpha, power) -> np.ndarray:
    """Standardised effect ``d > 0`` at which the two-sided power equals ``power``."""
    n, alpha, power = np.broadcast_arrays(_arr(n), _arr(alpha), _arr(power))
    return np.array([_mde_one(float(a), float(b), float(c)) for a, b, c in zip(n.ravel(), alpha.ravel(), power.ravel())]).reshape(n.shape)
