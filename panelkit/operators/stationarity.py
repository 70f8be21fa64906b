"""Unit-root (augmented Dickey-Fuller) and stationarity (KPSS) tests per series.

Spark groups the panel by series key and hands each series, as one small
pandas frame, to a NumPy kernel on the executors (``applyInPandas``).  The
ADF lag search fits ``max_lag + 1`` least-squares regressions on a common
sample, which has no practical expression in SQL; the kernel does the whole
series in one pass and returns one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelkit.functions import stats
from panelkit.session import kernel_partitions, ship_package

TEST_FIELDS = [
    ("n", T.IntegerType()),
    ("adf_statistic", T.DoubleType()), ("adf_p_value", T.DoubleType()),
    ("adf_used_lag", T.IntegerType()), ("adf_nobs", T.IntegerType()),
    ("adf_crit_1", T.DoubleType()), ("adf_crit_5", T.DoubleType()), ("adf_crit_10", T.DoubleType()),
    ("kpss_statistic", T.DoubleType()), ("kpss_p_value", T.DoubleType()),
    ("kpss_lags", T.IntegerType()),
    ("kpss_crit_10", T.DoubleType()), ("kpss_crit_5", T.DoubleType()),
    ("kpss_crit_2_5", T.DoubleType()), ("kpss_crit_1", T.DoubleType()),
]

ORDER_FIELDS = [("n", T.IntegerType()), ("d", T.IntegerType()), ("trend_statistic", T.DoubleType()),
                ("trend_p_value", T.DoubleType()), ("trend_lags", T.IntegerType())]
NEGLIGIBLE = 1e-9  # spreads and residuals below this share of the largest value count as zero


def _ols_t(X: np.ndarray, z: np.ndarray, j: int) -> float | None:
    """t-ratio of coefficient ``j`` in the least-squares fit of ``z`` on ``X``."""
    N, p = X.shape
    if N <= p:
        return None
    X = X / _column_scale(X)  # the ratio does not depend on the columns' units
    q, r = np.linalg.qr(X)
    if np.min(np.abs(np.diag(r))) < 1e-12 * max(1.0, np.max(np.abs(np.diag(r)))):
        return None
    beta = np.linalg.solve(r, q.T @ z)
    resid = z - X @ beta
    s2 = float(resid @ resid) / (N - p)
    rinv = np.linalg.inv(r)
    var = s2 * float(rinv[j] @ rinv[j])
    if var <= 0:
        return None
    return float(beta[j] / math.sqrt(var))


def _column_scale(X: np.ndarray) -> np.ndarray:
    """The largest absolute value of each column, 1 for a column of zeros."""
    largest = np.abs(X).max(axis=0, initial=0.0)
    return np.where(largest > 0, largest, 1.0)


def _ssr(X: np.ndarray, z: np.ndarray) -> float:
    X = X / _column_scale(X)
    beta, *_ = np.linalg.lstsq(X, z, rcond=None)
    resid = z - X @ beta
    return float(resid @ resid)


def adf(y: np.ndarray, max_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC.

    Regress ``dy[t]`` on a constant, ``y[t-1]`` and ``k`` lagged differences.
    Every ``k <= max_lag`` is compared on the common sample of
    ``n - 1 - max_lag`` rows by ``N ln(SSR/N) + 2 * regressors`` (the smaller
    ``k`` wins a tie); the winner is refitted on its own ``n - 1 - k`` rows and
    the statistic is the t-ratio of ``y[t-1]``.
    """
    n = len(y)
    none = {"adf_statistic": None, "adf_p_value": None, "adf_used_lag": None, "adf_nobs": None,
            "adf_crit_1": None, "adf_crit_5": None, "adf_crit_10": None}
    if max_lag is None:
        max_lag = min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)
    if max_lag < 0:
        return none
    dy = np.diff(y)

    def design(k: int, start: int):
        t = np.arange(start, n - 1)
        cols = [np.ones(len(t)), y[t]] + [dy[t - j] for j in range(1, k + 1)]
        return np.column_stack(cols), dy[t]

    best_k, best_ic = 0, math.inf
    for k in range(max_lag + 1):
        X, z = design(k, max_lag)
        N = len(z)
        if N <= X.shape[1]:
            continue
        ssr = _ssr(X, z)
        ic = N * math.log(ssr / N) + 2 * X.shape[1] if ssr > 0 else -math.inf
        if ic < best_ic:
            best_k, best_ic = k, ic
    X, z = design(best_k, best_k)
    N = len(z)
    tau = _ols_t(X, z, 1)
    out = dict(none)
    out["adf_used_lag"] = best_k
    out["adf_nobs"] = N
    if N > 0:
        out["adf_crit_1"] = stats.adf_critical("1", N)
        out["adf_crit_5"] = stats.adf_critical("5", N)
        out["adf_crit_10"] = stats.adf_critical("10", N)
    if tau is not None and math.isfinite(tau):
        out["adf_statistic"] = tau
        out["adf_p_value"] = stats.adf_p_value(tau)
    return out


def _autocov(e: np.ndarray, k: int) -> float:
    return float(e[k:] @ e[:len(e) - k]) / len(e)


def _kpss_statistic(e: np.ndarray) -> tuple[float | None, int]:
    """KPSS statistic of residuals ``e`` and its lags, chosen as in Hobijn et al. (1998)."""
    n = len(e)
    m = int(math.floor(n ** (2.0 / 9.0)))
    g = [_autocov(e, k) for k in range(0, min(m, n - 1) + 1)]
    s0 = g[0] + 2.0 * sum(g[1:m + 1])
    s1 = 2.0 * sum(k * g[k] for k in range(1, len(g)))
    lags = min(n - 1, int(math.floor(1.1447 * ((s1 / s0) ** 2 * n) ** (1.0 / 3.0)))) if s0 != 0 else n - 1
    s2 = _autocov(e, 0) + 2.0 * sum((1.0 - k / (lags + 1.0)) * _autocov(e, k)
                                    for k in range(1, lags + 1))
    S = np.cumsum(e)
    return (float(S @ S) / (n * n * s2) if s2 > 0 else None), lags


def kpss(y: np.ndarray) -> dict:
    """KPSS test of stationarity around a level."""
    out = dict.fromkeys(["kpss_statistic", "kpss_p_value", "kpss_lags", "kpss_crit_10",
                         "kpss_crit_5", "kpss_crit_2_5", "kpss_crit_1"])
    if len(y) < 2 or np.all(y == y[0]):
        return out
    stat, lags = _kpss_statistic(y - y.mean())
    if stat is None:
        return out
    out.update(kpss_statistic=stat, kpss_p_value=stats.kpss_p_value(stat), kpss_lags=lags,
               kpss_crit_10=stats.KPSS_CRIT[0], kpss_crit_5=stats.KPSS_CRIT[1],
               kpss_crit_2_5=stats.KPSS_CRIT[2], kpss_crit_1=stats.KPSS_CRIT[3])
    return out


def kpss_trend(y: np.ndarray) -> dict:
    """KPSS test of stationarity around a straight line; nulls for points on a line or n < 3.

    Residuals below a billionth of the largest value are rounding, not a departure from the line.
    """
    out = dict.fromkeys(["trend_statistic", "trend_p_value", "trend_lags"])
    n = len(y)
    if n < 3:
        return out
    t = np.arange(n) - (n - 1) / 2.0
    e = y - y.mean()
    e = e - t * (t @ e) / (t @ t)
    if np.abs(e).max() <= NEGLIGIBLE * np.abs(y).max():
        return out
    stat, lags = _kpss_statistic(e)
    if stat is not None:
        out.update(trend_statistic=stat, trend_p_value=stats.kpss_p_value(stat, stats.KPSS_TREND_CRIT), trend_lags=lags)
    return out


def integration_order(y: np.ndarray, most: int = 2, level: float = 0.05) -> int | None:
    """The least number of differences after which the series is constant or passes :func:`kpss`.

    None if even ``most`` differences do not do; fewer than three values never pass.
    """
    least = NEGLIGIBLE * np.abs(y).max(initial=0.0)
    for d in range(most + 1):
        z = np.diff(y, d)
        if len(z) >= 3:
            p = None if np.ptp(z) <= least else kpss(z)["kpss_p_value"]
            if np.ptp(z) <= least or (p is not None and p >= level):
                return d
    return None


def test_series(y: np.ndarray) -> dict:
    return {"n": len(y), **adf(y), **kpss(y)}


def _by_series(panel: DataFrame, keys: str | Sequence[str], time: str, value: str, fields: list,
               measure: Callable[[np.ndarray], dict]) -> DataFrame:
    """One row per series with what ``measure`` says of its non-null values in time order."""
    k = [keys] if isinstance(keys, str) else list(keys)
    key_fields = [f for f in panel.schema.fields if f.name in k]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields]
                          + [T.StructField(n, t) for n, t in fields])
    names = [f.name for f in schema.fields]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.sort_values(time)[value].dropna()
        row = {c: pdf[c].iloc[0] for c in k}
        row.update(measure(values.to_numpy(dtype=float)))
        return pd.DataFrame([[row[c] for c in names]], columns=names)

    ship_package(panel.sparkSession)
    data = panel.select(*k, time, value)
    data = data.repartition(kernel_partitions(panel.sparkSession), *k)
    return data.groupBy(*k).applyInPandas(kernel, schema)


def stationarity_tests(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
                       value: str = "value") -> DataFrame:
    """ADF and KPSS results, one row per series, on its non-null values in time order."""
    return _by_series(panel, keys, time, value, TEST_FIELDS, test_series)


def integration_orders(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
                       value: str = "value") -> DataFrame:
    """Per series: values used, differences needed before modelling, and KPSS around a trend."""
    return _by_series(panel, keys, time, value, ORDER_FIELDS,
                      lambda y: {"n": len(y), "d": integration_order(y), **kpss_trend(y)})
