"""ARIMA(0,1,1) by exact maximum likelihood for every series of a panel.

The model is ``dy[t] = e[t] + theta * e[t-1]`` with no constant.  The exact
Gaussian likelihood of the ``m = n - 1`` differences comes from the
innovations recursion, starting at ``a = 0``, ``f = 1 + theta^2``::

    v = dy - a          fitted = y[t-1] + a      SS += v^2 / f     LD += ln f
    a <- theta v / f    f <- 1 + theta^2 - theta^2 / f
    sigma2 = SS / m     loglik = -(m/2)(ln 2 pi + 1 + ln sigma2) - LD / 2

``theta`` is the multiple of 0.0001 in [-1, 1] with the greatest
log-likelihood (the smaller on a tie).  The search evaluates the recursion for
a whole vector of candidate values at once: a 0.01 grid, then 0.001 and
0.0001 grids around every local maximum that comes close to the best.

Spark groups the panel by series key and runs one NumPy kernel per series
(``applyInPandas``); the kernel returns the model row with the fitted path as
arrays, from which residuals, forecasts, coefficient tables and diagnostics
are plain selects and explodes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import stats
from panelkit.functions.periods import add_months_keep_end, add_quarters
from panelkit.session import kernel_partitions, ship_package

GRID = 10000  # theta is searched on multiples of 1 / GRID
TASKS = 8      # tasks for each core, so that none runs long on a panel of very many series
LN2PI = math.log(2.0 * math.pi)

MODEL_FIELDS = [
    ("status", T.StringType()),
    ("p", T.IntegerType()), ("d", T.IntegerType()), ("q", T.IntegerType()),
    ("theta", T.DoubleType()), ("sigma2", T.DoubleType()), ("loglik", T.DoubleType()),
    ("aic", T.DoubleType()), ("bic", T.DoubleType()), ("hqic", T.DoubleType()),
    ("nobs", T.IntegerType()),
    ("last_ts", T.DateType()), ("last_value", T.DoubleType()),
    ("state_a", T.DoubleType()), ("state_f", T.DoubleType()),
    ("se_theta", T.DoubleType()), ("se_sigma2", T.DoubleType()),
    ("ljung_box", T.DoubleType()), ("ljung_box_p", T.DoubleType()),
    ("jarque_bera", T.DoubleType()), ("jarque_bera_p", T.DoubleType()),
    ("het_ratio", T.DoubleType()), ("het_p", T.DoubleType()),
    ("skew", T.DoubleType()), ("kurtosis", T.DoubleType()),
    ("path_ts", T.ArrayType(T.DateType())), ("path_value", T.ArrayType(T.DoubleType())),
    ("path_fitted", T.ArrayType(T.DoubleType())), ("path_resid", T.ArrayType(T.DoubleType())),
    ("path_std_resid", T.ArrayType(T.DoubleType())),
]

MODEL_COLUMNS = ["p", "d", "q", "theta", "sigma2", "loglik", "aic", "bic", "hqic", "nobs",
                 "status"]


def loglik_grid(dy: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Exact log-likelihood of the differences for each candidate ``theta``."""
    m = len(dy)
    a = np.zeros_like(theta)
    f = 1.0 + theta * theta
    ss = np.zeros_like(theta)
    ld = np.zeros_like(theta)
    t2 = theta * theta
    for x in dy:
        v = x - a
        ss += v * v / f
        ld += np.log(f)
        a = theta * v / f
        f = 1.0 + t2 - t2 / f
    with np.errstate(divide="ignore"):
        return -(m / 2.0) * (LN2PI + 1.0 + np.log(ss / m)) - ld / 2.0


def _grid(lo: int, hi: int, step: int) -> np.ndarray:
    return np.arange(max(lo, -GRID), min(hi, GRID) + 1, step, dtype=np.int64)


def _local_maxima(ks: np.ndarray, ll: np.ndarray, slack: float) -> list[int]:
    best = np.max(ll)
    out = []
    for i in range(len(ks)):
        left = ll[i - 1] if i > 0 else -np.inf
        right = ll[i + 1] if i + 1 < len(ks) else -np.inf
        if ll[i] >= left and ll[i] >= right and ll[i] >= best - slack:
            out.append(int(ks[i]))
    return out


def search_theta(dy: np.ndarray) -> int:
    """The grid index ``k`` (theta = k / 10000) of greatest log-likelihood."""
    ks = _grid(-GRID, GRID, 100)
    ll = loglik_grid(dy, ks / GRID)
    if not np.any(np.isfinite(ll)):
        return -GRID
    cands = _local_maxima(ks, np.nan_to_num(ll, nan=-np.inf), slack=5.0)
    ks = np.unique(np.concatenate([_grid(c - 100, c + 100, 10) for c in cands]))
    ll = np.nan_to_num(loglik_grid(dy, ks / GRID), nan=-np.inf)
    cands = _local_maxima(ks, ll, slack=1.0)
    ks = np.unique(np.concatenate([_grid(c - 10, c + 10, 1) for c in cands]))
    ll = np.nan_to_num(loglik_grid(dy, ks / GRID), nan=-np.inf)
    return int(ks[int(np.argmax(ll))])


def ma1_filter(y: np.ndarray, theta: float) -> dict:
    """Run the recursion at ``theta``: fitted path, likelihood, final state, OPG errors."""
    dy = np.diff(y)
    m = len(dy)
    a, f = 0.0, 1.0 + theta * theta
    da, df = 0.0, 2.0 * theta
    t2 = theta * theta
    vs, fs, dvs, dfs, fitted = (np.empty(m) for _ in range(5))
    for t in range(m):
        v = dy[t] - a
        dv = -da
        vs[t], fs[t], dvs[t], dfs[t] = v, f, dv, df
        fitted[t] = y[t] + a
        na = theta * v / f
        nda = (v + theta * dv) / f - theta * v * df / (f * f)
        nf = 1.0 + t2 - t2 / f
        ndf = 2.0 * theta - 2.0 * theta / f + t2 * df / (f * f)
        a, da, f, df = na, nda, nf, ndf
    ss = float(np.sum(vs * vs / fs))
    sigma2 = np.float64(ss / m)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        loglik = -(m / 2.0) * (LN2PI + 1.0 + np.log(sigma2)) - float(np.sum(np.log(fs))) / 2.0
        std = vs / np.sqrt(sigma2 * fs)
        # per-observation scores of l_t = -ln(2 pi sigma2 f)/2 - v^2 / (2 sigma2 f)
        g_theta = -0.5 * dfs / fs - vs * dvs / (sigma2 * fs) + vs * vs * dfs / (2 * sigma2 * fs * fs)
        g_sigma = -0.5 / sigma2 + vs * vs / (2 * sigma2 * sigma2 * fs)
    return {"m": m, "v": vs, "f": fs, "fitted": fitted, "std": std, "sigma2": float(sigma2),
            "loglik": float(loglik), "a": a, "f_last": f, "scores": np.column_stack([g_theta, g_sigma])}


def opg_errors(scores: np.ndarray) -> list[float | None]:
    """Standard errors from the inverse of the sum of the scores' outer products.

    ``scores`` has one row per value and one column per parameter.  All are None if
    the matrix is singular.
    """
    none = [None] * scores.shape[1]
    if not np.all(np.isfinite(scores)):
        return none
    opg = scores.T @ scores
    size = np.sqrt(np.diag(opg))
    if not np.all(size > 0):
        return none
    try:
        scaled = opg / np.outer(size, size)  # whether it is singular does not depend on the data's units
        if np.linalg.cond(scaled) > 1e14:
            return none
        cov = np.linalg.inv(scaled) / np.outer(size, size)
    except np.linalg.LinAlgError:
        return none
    return [stats.finite(math.sqrt(x)) if x > 0 else None for x in np.diag(cov)]


def residual_diagnostics(std: np.ndarray) -> dict:
    """Ljung-Box (lag 1), Jarque-Bera, heteroskedasticity ratio, skew and kurtosis."""
    out = dict.fromkeys(["ljung_box", "ljung_box_p", "jarque_bera", "jarque_bera_p",
                         "het_ratio", "het_p", "skew", "kurtosis"])
    s = std[np.isfinite(std)] if np.all(np.isfinite(std)) else None
    if s is None or len(s) < 2:
        return out
    m = len(s)
    e = s - s.mean()
    den = float(e @ e)
    if den > 0:
        r1 = float(e[1:] @ e[:-1]) / den
        lb = m * (m + 2) * r1 * r1 / (m - 1)
        out["ljung_box"], out["ljung_box_p"] = lb, stats.chi2_sf_1(lb)
        m2 = den / m
        skew = float(np.mean(e ** 3)) / m2 ** 1.5
        kurt = float(np.mean(e ** 4)) / (m2 * m2)
        jb = m / 6.0 * (skew * skew + (kurt - 3.0) ** 2 / 4.0)
        out.update(skew=skew, kurtosis=kurt, jarque_bera=jb, jarque_bera_p=stats.chi2_sf_2(jb))
    h = int(round(m / 3.0))
    if h >= 1:
        first = float(np.sum(s[:h] ** 2))
        last = float(np.sum(s[m - h:] ** 2))
        if first > 0:
            ratio = last / first
            c = stats.f_cdf(ratio, h, h)
            out["het_ratio"], out["het_p"] = ratio, 2.0 * min(c, 1.0 - c)
    return out


def fit_series(ts: np.ndarray, y: np.ndarray) -> dict:
    """Fit one series (values in time order, no nulls); see the module docstring."""
    n = len(y)
    row = dict.fromkeys(f for f, _ in MODEL_FIELDS)
    row.update(p=0, d=1, q=1)
    if n < 3:
        row["status"] = "too_short"
        return row
    k = search_theta(np.diff(y))
    theta = k / GRID
    r = ma1_filter(y, theta)
    m, ll = r["m"], r["loglik"]
    npar = 2
    se_t, se_s = opg_errors(r["scores"])
    fin = stats.finite
    row.update(
        status="ok", theta=theta, sigma2=fin(r["sigma2"]), loglik=fin(ll),
        aic=fin(-2 * ll + 2 * npar), bic=fin(-2 * ll + npar * math.log(m)),
        hqic=fin(-2 * ll + 2 * npar * math.log(math.log(m))) if m > 1 else None,
        nobs=m, last_ts=ts[-1], last_value=float(y[-1]), state_a=fin(r["a"]),
        state_f=fin(r["f_last"]), se_theta=se_t, se_sigma2=se_s,
        path_ts=list(ts),
        path_value=[float(x) for x in y],
        path_fitted=[0.0] + [fin(x) for x in r["fitted"]],
        path_resid=[float(y[0])] + [fin(x) for x in r["v"]],
        path_std_resid=[None] + [fin(x) for x in r["std"]],
    )
    row.update(residual_diagnostics(r["std"]))
    return row


def fit_ma1(panel: DataFrame, keys: str | Sequence[str], time: str = "ts",
            value: str = "value") -> DataFrame:
    """Model table of ARIMA(0,1,1) fits, one row per series (null values dropped).

    Series with fewer than three values get status ``too_short`` and null
    numbers.  The table carries the fitted path as arrays (``path_*``) and the
    final filter state, which :func:`residuals` and :func:`forecast` read.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    key_fields = [f for f in panel.schema.fields if f.name in k]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields]
                          + [T.StructField(n, t) for n, t in MODEL_FIELDS])
    names = [f.name for f in schema.fields]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        known = pdf[pdf[value].notna()].sort_values(time)
        res = fit_series(known[time].to_numpy(), known[value].to_numpy(dtype=float))
        res.update({c: pdf[c].iloc[0] for c in k})
        return pd.DataFrame([[res[c] for c in names]], columns=names)

    ship_package(panel.sparkSession)
    data = panel.select(*k, time, value)
    data = data.repartition(TASKS * kernel_partitions(panel.sparkSession), *k)
    return data.groupBy(*k).applyInPandas(kernel, schema)


def residuals(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per fitted observation: value, one-step fitted value and residuals.

    The first row of each series has fitted 0, residual equal to the value,
    null standardised residual and ``burn_in`` true.
    """
    z = F.arrays_zip(F.col("path_ts").alias("ts"), F.col("path_value").alias("value"),
                     F.col("path_fitted").alias("fitted"), F.col("path_resid").alias("resid"),
                     F.col("path_std_resid").alias("std_resid"))
    return (models.where(F.col("status") == "ok")
            .select(*keys, F.posexplode(z).alias("_i", "_r"))
            .select(*keys, "_r.ts", "_r.value", "_r.fitted", "_r.resid", "_r.std_resid",
                    (F.col("_i") == 0).alias("burn_in")))


def forecast(models: DataFrame, keys: Sequence[str], steps: int = 20,
             dates: str = "quarter_start") -> DataFrame:
    """Flat forecast with standard error and 95% interval for ``steps`` periods.

    ``mean = y_last + a``, ``se = sqrt(sigma2 (f + (h - 1)(1 + theta)^2))``.
    ``dates`` is ``quarter_start`` (the start of the h-th quarter after the last
    date) or ``months_keep_end`` (3h calendar months later, month ends kept).
    """
    h = F.col("step")
    ts = add_quarters("last_ts", h) if dates == "quarter_start" else \
        add_months_keep_end("last_ts", h * 3)
    se = F.sqrt(F.col("sigma2") * (F.col("state_f")
                                   + (h - 1) * F.pow(F.lit(1.0) + F.col("theta"), 2)))
    mean = F.col("last_value") + F.col("state_a")
    return (models.where(F.col("status") == "ok")
            .select(*keys, "theta", "sigma2", "state_f", "last_value", "state_a", "last_ts",
                    F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
            .select(*keys, "step", ts.alias("ts"), "theta", mean.alias("mean"), se.alias("se"),
                    (mean - F.lit(stats.Z95) * se).alias("lower"),
                    (mean + F.lit(stats.Z95) * se).alias("upper")))


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.apply(lambda x: None if x is None or not math.isfinite(x)
                   else stats.norm_two_sided_p(float(x)))


def coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coefficient table: estimate, OPG standard error, z, p-value and 95% interval."""
    params = F.explode(F.array(
        F.struct(F.lit("ma.L1").alias("parameter"), F.col("theta").alias("estimate"),
                 F.col("se_theta").alias("std_err")),
        F.struct(F.lit("sigma2").alias("parameter"), F.col("sigma2").alias("estimate"),
                 F.col("se_sigma2").alias("std_err"))))
    rows = (models.where(F.col("status") == "ok").select(*keys, params.alias("c"))
            .select(*keys, "c.parameter", "c.estimate", "c.std_err"))
    return coefficient_table(rows, keys)


def coefficient_table(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add z, p-value and 95% interval to ``(keys, parameter, estimate, std_err)``."""
    t = rows.withColumn("z", F.when(F.col("std_err") > 0, F.col("estimate") / F.col("std_err")))
    return t.select(*keys, "parameter", "estimate", "std_err", "z",
                    _two_sided_p("z").alias("p_value"),
                    (F.col("estimate") - F.lit(stats.Z95) * F.col("std_err")).alias("lower"),
                    (F.col("estimate") + F.lit(stats.Z95) * F.col("std_err")).alias("upper"))
