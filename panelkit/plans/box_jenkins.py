"""The Box-Jenkins study of many series in one job.

Describe (decomposition, rolling statistics), identify (stationarity tests),
estimate (ARIMA(0,1,1)), check (residuals, their density, actual against
fitted) and forecast (20 quarters with a 95% band).  The input panel is
persisted once because every step reads it, and the model table is persisted
because residuals, density, forecast and the timeline all derive from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators import arima, correlogram, series, stationarity
from panelkit.plans.tables import publish, publish_all

FITTED_FROM = dt.date(2012, 1, 1)


def actual_vs_fitted(resid: DataFrame, keys: Sequence[str], start=FITTED_FROM) -> DataFrame:
    """Observed and one-step fitted values from ``start`` on (model fitted on all rows)."""
    return (resid.where(F.col("ts") >= F.lit(start))
            .select(*keys, "ts", F.col("value").alias("actual"), "fitted"))


def value_range(avf: DataFrame, keys: Sequence[str], pad: float = 0.05) -> DataFrame:
    """Joint range of actual and fitted values, and the bounds padded by ``pad``."""
    g = avf.groupBy(*keys).agg(F.least(F.min("actual"), F.min("fitted")).alias("lo"),
                               F.greatest(F.max("actual"), F.max("fitted")).alias("hi"))
    return g.select(*keys, "lo", "hi", (F.col("lo") * (1 - pad)).alias("lower_bound"),
                    (F.col("hi") * (1 + pad)).alias("upper_bound"))


def forecast_timeline(panel: DataFrame, fc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History (non-null rows) followed by the forecast and its band, tagged by ``kind``."""
    hist = (panel.where(F.col("value").isNotNull())
            .select(*keys, F.lit("history").alias("kind"), "ts", "value",
                    F.lit(None).cast("double").alias("lower"),
                    F.lit(None).cast("double").alias("upper")))
    fut = fc.select(*keys, F.lit("forecast").alias("kind"), "ts", F.col("mean").alias("value"),
                    "lower", "upper")
    return hist.unionByName(fut)


def box_jenkins(panel: DataFrame, keys: Sequence[str], out_dir: str | None = None,
                steps: int = 20, start=FITTED_FROM) -> dict[str, DataFrame]:
    """All tables of the study, keyed by name; written under ``out_dir`` when given.

    Tables: ``decomposition``, ``rolling``, ``stationarity``, ``models``,
    ``residuals``, ``residual_density``, ``actual_vs_fitted``, ``forecast``
    and ``timeline``.
    """
    keys = list(keys)
    panel = panel.persist()
    models = arima.fit_ma1(panel, keys)
    if out_dir:
        models = publish(models, f"{out_dir}/models")
    else:
        models = models.persist()
    resid = arima.residuals(models, keys)
    fc = arima.forecast(models, keys, steps)
    tables = {
        "decomposition": series.seasonal_decompose(panel, 4, keys=keys),
        "rolling": series.rolling(panel, 12, keys=keys),
        "stationarity": stationarity.stationarity_tests(panel, keys),
        "models": models,
        "residuals": resid,
        "residual_density": correlogram.kde(resid, keys=keys, value="resid"),
        "actual_vs_fitted": actual_vs_fitted(resid, keys, start),
        "forecast": fc,
        "timeline": forecast_timeline(panel, fc, keys),
    }
    if out_dir:
        written = publish_all({n: df for n, df in tables.items() if n != "models"}, out_dir)
        tables = {name: (df if name == "models" else written[name])
                  for name, df in tables.items()}
        # every table now reads its written copy, so the cached input can go
        panel.unpersist()
    return tables


def earnings_report(tables: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Actual and fitted rows from 2012 on, then the 20 forecast rows, per series."""
    act = tables["actual_vs_fitted"].select(
        *keys, F.lit("actual").alias("kind"), F.lit(None).cast("int").alias("step"), "ts",
        F.col("actual").alias("value"), "fitted", F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"))
    fc = tables["forecast"].select(
        *keys, F.lit("forecast").alias("kind"), F.col("step").cast("int"), "ts",
        F.col("mean").alias("value"), F.lit(None).cast("double").alias("fitted"),
        "lower", "upper")
    return act.unionByName(fc)
