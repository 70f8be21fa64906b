"""Tail probabilities and test tables used inside tasks (NumPy and ``math`` only)."""

from __future__ import annotations

import math

import numpy as np

Z95 = 1.959963985  # two-sided 95% standard normal quantile


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf_1(x: float) -> float:
    """Survival function of chi-square with one degree of freedom."""
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def chi2_sf_2(x: float) -> float:
    """Survival function of chi-square with two degrees of freedom."""
    return math.exp(-max(x, 0.0) / 2.0)


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def f_cdf(x: float, d1: float, d2: float) -> float:
    if x <= 0:
        return 0.0
    return betainc(d1 / 2.0, d2 / 2.0, d1 * x / (d1 * x + d2))


# MacKinnon (1994) response surface for the p-value of the Dickey-Fuller
# t-statistic with a constant, one series: polynomial coefficients in tau,
# lowest power first, for the small-p and the large-p branch.
ADF_P_SMALL = (2.1659, 1.4412, 0.038269)
ADF_P_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74

# MacKinnon (2010) critical values of the Dickey-Fuller test with a constant:
# b0 + b1/N + b2/N^2 + b3/N^3 at the 1%, 5% and 10% levels.
ADF_CRIT = {
    "1": (-3.43035, -6.5393, -16.786, -79.433),
    "5": (-2.86154, -2.8903, -4.234, -40.040),
    "10": (-2.56677, -1.5384, -2.809, 0.0),
}

# KPSS level-stationarity critical values at 10%, 5%, 2.5% and 1%
# (Kwiatkowski et al. 1992, constant only).
KPSS_CRIT = (0.347, 0.463, 0.574, 0.739)
# The same for stationarity around a trend (constant and time).
KPSS_TREND_CRIT = (0.119, 0.146, 0.176, 0.216)
KPSS_LEVELS = (0.10, 0.05, 0.025, 0.01)


def adf_p_value(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_P_SMALL if tau <= ADF_TAU_STAR else ADF_P_LARGE
    return norm_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def adf_critical(level: str, nobs: int) -> float:
    b = ADF_CRIT[level]
    return b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3


def kpss_p_value(stat: float, critical: tuple[float, ...] = KPSS_CRIT) -> float:
    """Linear interpolation in a KPSS table, clipped to [0.01, 0.10]."""
    return float(np.interp(stat, critical, KPSS_LEVELS))


def finite(x) -> float | None:
    """``x`` as a float, or None when it is missing, NaN or infinite."""
    if x is None:
        return None
    x = float(x)
    return x if math.isfinite(x) else None
