"""Automatic ARIMA(p,1,q) with a time trend: order choice by AIC, and forecasts.

Model, for the differences ``z[t] = y[t] - y[t-1]`` (``t = 1..m``)::

    z[t] = sum_i phi_i z[t-i] + beta * t + e[t] + sum_j theta_j e[t-j]

The trend enters the differenced equation with no constant, so it is
quadratic in levels.  Every order with ``p, q <= 5`` is fitted by exact maximum
likelihood (:mod:`panelkit.functions.arma`) and compared by
``AIC = -2 loglik + 2 (p + q + 2)``.  Fits that do not converge or have an
inverse AR or MA root of modulus above 0.99 are discarded.  The lowest AIC
wins, ties to the smaller ``p + q`` and then the smaller ``p``.

Spark deals the series over all cores, one row each, and a kernel
(``mapInPandas``) fits the orders of many series together, as the filter takes
each step for all models at once.  The model row carries the fitted path, the
residual diagnostics and the filter's last state, so coefficient tables,
residuals and forecasts need no second pass over the panel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import arma, stats
from panelkit.functions.periods import add_quarters
from panelkit.operators import arima
from panelkit.session import kernel_partitions, ship_package

MAX_P = MAX_Q = arma.MOST
ORDERS = [(p, q) for p in range(MAX_P + 1) for q in range(MAX_Q + 1)]
TOGETHER = 128      # series fitted in one run of the filter
SPARE_VALUES = 7    # differences an order needs beyond its AR and MA terms

_number, _numbers = T.DoubleType(), T.ArrayType(T.DoubleType())
MODEL_FIELDS = [
    ("status", T.StringType()), ("p", T.IntegerType()), ("d", T.IntegerType()), ("q", T.IntegerType()),
    ("trend", T.StringType()), ("trend_coef", _number), ("ar", _numbers), ("ma", _numbers),
    ("sigma2", _number), ("loglik", _number), ("aic", _number), ("bic", _number),
    ("nobs", T.IntegerType()), ("n", T.IntegerType()), ("last_ts", T.DateType()), ("last_value", _number),
    ("std_err", _numbers), ("state", _numbers), ("state_cov", _numbers),
    *[f for f in arima.MODEL_FIELDS if f[0].startswith("path_")],
    *[(name, _number) for name in arima.residual_diagnostics(np.zeros(0))],
]


def _roots_ok(coef: np.ndarray, limit: float = 0.99) -> bool:
    """True when every inverse root of ``1 - sum c_i L^i`` lies within ``limit``."""
    if len(coef) == 0 or not np.any(coef):
        return True
    inv = np.roots(np.concatenate([[1.0], -coef]))
    return bool(np.all(np.abs(inv) <= limit))


def fit_orders(series: Sequence[np.ndarray]) -> list[list[dict]]:
    """For each series of differences, the fit of every order that it is long enough for."""
    jobs = [(i, p, q) for i, z in enumerate(series) for p, q in ORDERS if len(z) > p + q + SPARE_VALUES]
    out: list[list[dict]] = [[] for _ in series]
    if not jobs:
        return out
    ps, qs = np.array([j[1] for j in jobs]), np.array([j[2] for j in jobs])
    fit = arma.fit([series[i] for i, _, _ in jobs], ps, qs)
    for c, (i, p, q) in enumerate(jobs):
        m, ll, s2 = len(series[i]), float(fit["loglik"][c]), float(fit["sigma2"][c])
        phi, theta = fit["phi"][:p, c], fit["theta"][:q, c]
        status = "ok"
        if not math.isfinite(ll) or s2 <= 1e-20 * float(np.mean(series[i] ** 2)):
            status = "failed"
        elif not (_roots_ok(phi) and _roots_ok(-theta)):
            status = "non_stationary_or_non_invertible"
        elif not fit["converged"][c]:
            status = "not_converged"
        out[i].append({
            "p": p, "q": q, "status": status, "trend_coef": float(fit["beta"][c]), "ar": phi.tolist(),
            "ma": theta.tolist(), "sigma2": s2, "loglik": ll, "aic": -2 * ll + 2 * (p + q + 2),
            "bic": -2 * ll + math.log(m) * (p + q + 2), "nobs": m, "state": fit["state"][:, c].tolist(),
            "state_cov": fit["state_cov"][:, :, c].ravel().tolist(), "v": fit["v"][:m, c], "f": fit["f"][:m, c]})
    return out


def choose(fits: list[dict]) -> dict | None:
    """The usable fit of lowest AIC, ties to the smaller ``p + q`` and then the smaller ``p``."""
    return min((f for f in fits if f["status"] == "ok"), key=lambda f: (f["aic"], f["p"] + f["q"], f["p"]),
               default=None)


def _describe(y: np.ndarray, days: list, fit: dict) -> dict:
    """The fitted path, coefficient errors and residual diagnostics of the chosen fit."""
    z, v = np.diff(y), fit.pop("v")
    std = v / np.sqrt(fit["sigma2"] * fit.pop("f"))
    gradient = arma.scores(z, np.array(fit["ar"]), np.array(fit["ma"]), fit["trend_coef"], fit["sigma2"])
    return {**fit, "std_err": arima.opg_errors(gradient), "path_ts": days, "path_value": y.tolist(),
            "path_fitted": [0.0, *(y[1:] - v).tolist()], "path_resid": [float(y[0]), *v.tolist()],
            "path_std_resid": [None, *std.tolist()], **arima.residual_diagnostics(std)}


def auto_arima(panel: DataFrame, keys: Sequence[str], time: str = "ts",
               value: str = "value") -> DataFrame:
    """The chosen model per series, on its non-null values in time order.

    A series with no usable fit, even one without values, gets one row with
    status ``no_model``.  ``std_err`` follows the order trend, AR, MA, ``sigma2``.
    """
    k = list(keys)
    points = F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))))
    rows = (panel.select(*k, time, value).repartition(kernel_partitions(panel.sparkSession), *k)
            .groupBy(*k).agg(F.filter(points, lambda x: x["v"].isNotNull()).alias("_p"))
            .select(*k, F.col("_p.t").alias("_t"), F.col("_p.v").alias("_y")))
    schema = T.StructType([f for f in rows.schema.fields if f.name in k]
                          + [T.StructField(n, t) for n, t in MODEL_FIELDS])
    names = schema.names

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.iloc[np.argsort(pdf["_y"].map(len), kind="stable")]  # a run takes as many steps as its longest series
            for start in range(0, len(pdf), TOGETHER):
                few = pdf.iloc[start:start + TOGETHER].to_dict("records")
                values = [np.asarray(row["_y"], dtype=float) for row in few]
                diffs = [np.diff(y) if np.isfinite(y).all() else y[:0] for y in values]
                out = []
                for row, y, fits in zip(few, values, fit_orders(diffs), strict=True):
                    best = choose(fits)
                    out.append({**{c: row[c] for c in k}, "status": "no_model", "d": 1, "trend": "t", "n": len(y),
                                "last_ts": row["_t"][-1] if len(y) else None, "last_value": y[-1] if len(y) else None,
                                **(_describe(y, list(row["_t"]), best) if best else {})})
                yield pd.DataFrame([[r.get(c) for c in names] for r in out], columns=names)

    ship_package(panel.sparkSession)
    return rows.mapInPandas(kernel, schema)


def coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coefficient table of the chosen models: ``drift``, ``ar.L*``, ``ma.L*`` and ``sigma2``."""
    names = F.concat(F.array(F.lit("drift")),
                     F.transform("ar", lambda _, i: F.concat(F.lit("ar.L"), (i + 1).cast("string"))),
                     F.transform("ma", lambda _, i: F.concat(F.lit("ma.L"), (i + 1).cast("string"))),
                     F.array(F.lit("sigma2")))
    table = F.arrays_zip(names.alias("parameter"), F.concat(F.array("trend_coef"), "ar", "ma", F.array("sigma2"))
                         .alias("estimate"), F.col("std_err").alias("std_err"))
    rows = models.where(F.col("status") == "ok").select(*keys, F.explode(table).alias("c")).select(*keys, "c.*")
    return arima.coefficient_table(rows, keys)


def forecast_path(model: dict, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard error of the level forecast for ``steps`` periods.

    The filter's last state gives the expected deviations from the trend line.  The
    error of step ``h`` adds up that state's uncertainty and the later shocks.
    """
    phi, theta = np.zeros((arma.MOST, 1)), np.zeros(arma.MOST)
    phi[:len(model["ar"]), 0], theta[:len(model["ma"])] = model["ar"], model["ma"]
    level, slope = (float(x[0]) for x in arma.trend_line(phi, np.array([float(model["trend_coef"])])))
    step = np.eye(arma.STATES, k=1)
    step[:arma.MOST, 0] = phi[:, 0]
    shock = np.concatenate([[1.0], theta])
    state = np.asarray(model["state"], dtype=float)
    cov = np.asarray(model["state_cov"], dtype=float).reshape(arma.STATES, arma.STATES)
    m, total, later = int(model["n"]) - 1, float(model["last_value"]), 0.0
    row, reach = np.eye(arma.STATES)[0], np.zeros(arma.STATES)
    means, variances = np.empty(steps), np.empty(steps)
    for h in range(steps):
        total += row @ state + level + slope * (m + h + 1)
        reach = reach + row
        means[h], variances[h] = total, reach @ cov @ reach + later
        later += (reach @ shock) ** 2
        row = row @ step
    return means, np.sqrt(float(model["sigma2"]) * variances)


def forecast(models: DataFrame, keys: Sequence[str], steps: int = 20) -> DataFrame:
    """Forecast rows ``(keys, step, ts, mean, se, lower, upper)`` of the ok models.

    ``ts`` is the start of the h-th quarter after the last observation.
    """
    k = list(keys)
    need = ["ar", "ma", "trend_coef", "n", "state", "state_cov", "last_value", "sigma2"]
    src = (models.where(F.col("status") == "ok").select(*k, "last_ts", *need)
           .repartition(kernel_partitions(models.sparkSession), *k))
    key_fields = [f for f in src.schema.fields if f.name in k]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + [
        T.StructField("last_ts", T.DateType()), T.StructField("step", T.IntegerType()),
        T.StructField("mean", T.DoubleType()), T.StructField("se", T.DoubleType())])

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                means, se = forecast_path(row, steps)
                for h in range(steps):
                    out.append([row[c] for c in k]
                               + [row["last_ts"], h + 1, float(means[h]), float(se[h])])
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    fc = src.mapInPandas(kernel, schema)
    return (fc.select(*k, "step", add_quarters("last_ts", "step").alias("ts"), "mean", "se",
                      (F.col("mean") - F.lit(stats.Z95) * F.col("se")).alias("lower"),
                      (F.col("mean") + F.lit(stats.Z95) * F.col("se")).alias("upper")))
