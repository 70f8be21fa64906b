"""Forecast accuracy on held-out values.

The last values of every series are hidden from the fit: the model sees nulls in
their place, so they cannot influence it.  Its forecasts are then put beside them.
Fitting runs once per series in the ARIMA kernel; hiding, pairing and the error
measures are Spark windows, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators import arima
from panelkit.plans.tables import publish
from panelkit.session import run_dir


def hold_out(panel: DataFrame, keys: Sequence[str], steps: int = 20) -> tuple[DataFrame, DataFrame]:
    """ARIMA(0,1,1) fitted without each series' last ``steps`` values, and those values with forecasts.

    The first table has one row per series with ``n_train``, 0 if fewer than three values
    are left to fit.  The second has ``(keys, step, ts, value, mean, lower, upper)``.
    """
    k = list(keys)
    known = F.col("value").isNotNull()
    latest = Window.partitionBy(*k).orderBy(F.when(known, F.col("ts")).desc_nulls_last())
    ranked = panel.select(*k, "ts", "value").withColumn("_rank", F.row_number().over(latest))
    train = ranked.withColumn("value", F.when(F.col("_rank") > steps, F.col("value")))
    models = publish(arima.fit_ma1(train, k), f"{run_dir(panel.sparkSession, 'backtest')}/models")
    held = (ranked.where(known & (F.col("_rank") <= steps))
            .select(*k, (F.lit(steps + 1) - F.col("_rank")).alias("step"), "ts", "value"))
    forecast = arima.forecast(models, k, steps).select(*k, "step", "mean", "lower", "upper")
    trained = F.when(F.col("status") == "ok", F.col("nobs") + 1).otherwise(0)
    return models.select(*k, trained.alias("n_train")), held.join(forecast, [*k, "step"])


def forecast_errors(models: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Error measures of every series' forecasts, null for series that were not fitted.

    ``r2`` is null if the held-out values are all equal, ``msle`` (the mean squared
    difference of ``ln(1 + x)``) if any value or forecast is negative.  ``coverage``
    is the share of values within the forecast interval.
    """
    y, f = F.col("value"), F.col("mean")
    error = y - f
    logs = F.log1p(F.greatest(y, F.lit(0.0))) - F.log1p(F.greatest(f, F.lit(0.0)))
    scores = pairs.groupBy(*keys).agg(
        F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.median(F.abs(error)).alias("median_ae"),
        F.when(F.min(y) < F.max(y), 1.0 - F.avg(error * error) / F.var_pop(y)).alias("r2"),
        F.when(F.min(F.least(y, f)) >= 0, F.avg(logs * logs)).alias("msle"),
        F.avg(y.between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage"))
    return models.join(scores, list(keys), "left")
