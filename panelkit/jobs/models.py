"""Jobs for correlograms, stationarity tests and ARIMA models.

Workbook jobs key series by ``(workbook, series)``; landed-panel jobs key by
``code`` and keep quarterly codes only.  Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.periods import add_quarters
from panelkit.jobs.core import WORKBOOK_KEYS, _out, _quarterly_panel, _workbook_series
from panelkit.operators import arima, correlogram, stationarity
from panelkit.operators import auto_arima as auto
from panelkit.plans import backtest
from panelkit.plans import box_jenkins as bj
from panelkit.plans.tables import publish, publish_all

ADF_COLUMNS = ["statistic", "p_value", "used_lag", "nobs", "crit_1", "crit_5", "crit_10"]
DIAGNOSTICS = ["ljung_box", "ljung_box_p", "jarque_bera", "jarque_bera_p", "het_ratio", "het_p", "skew", "kurtosis"]
KPSS_COLUMNS = ["statistic", "p_value", "lags", "crit_10", "crit_5", "crit_2_5", "crit_1"]


def _series(spark, data_dir):
    return _workbook_series(spark, data_dir, drop_null=True)


def _models(spark, data_dir):
    # null values go along, so that a series without any still gets its row
    return arima.fit_ma1(_workbook_series(spark, data_dir), WORKBOOK_KEYS)


# --- correlograms and density -----------------------------------------------

def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation function with Bartlett band of every workbook series."""
    return correlogram.acf(_series(spark, data_dir), WORKBOOK_KEYS)


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation function with band of every workbook series."""
    return correlogram.pacf(_series(spark, data_dir), WORKBOOK_KEYS)


def acf_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation function of every quarterly landed series."""
    return correlogram.acf(_quarterly_panel(spark, data_dir), "code")


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of every workbook series' values, 1,000 points."""
    return correlogram.kde(_series(spark, data_dir), WORKBOOK_KEYS)


# --- stationarity -----------------------------------------------------------

def _tests(spark, data_dir):
    return stationarity.stationarity_tests(_workbook_series(spark, data_dir), WORKBOOK_KEYS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test (lag by AIC) of every workbook series."""
    t = _tests(spark, data_dir)
    return t.select(*WORKBOOK_KEYS, *[F.col(f"adf_{c}").alias(c) for c in ADF_COLUMNS])


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPSS level-stationarity test (automatic lags) of every workbook series."""
    t = _tests(spark, data_dir)
    return t.select(*WORKBOOK_KEYS, *[F.col(f"kpss_{c}").alias(c) for c in KPSS_COLUMNS])


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tests of every workbook series as labelled ``(test, metric, value)`` rows."""
    t = _tests(spark, data_dir)
    labels = {"crit_1": "crit_1%", "crit_5": "crit_5%", "crit_10": "crit_10%",
              "crit_2_5": "crit_2.5%"}
    entries = [F.struct(F.lit("adf").alias("test"), F.lit(labels.get(c, c)).alias("metric"),
                        F.col(f"adf_{c}").cast("double").alias("value")) for c in ADF_COLUMNS]
    entries += [F.struct(F.lit("kpss").alias("test"), F.lit(labels.get(c, c)).alias("metric"),
                         F.col(f"kpss_{c}").cast("double").alias("value")) for c in KPSS_COLUMNS]
    return (t.select(*WORKBOOK_KEYS, F.explode(F.array(*entries)).alias("e"))
            .select(*WORKBOOK_KEYS, "e.test", "e.metric", "e.value"))


def stationarity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF and KPSS of every quarterly landed series, one row per code."""
    t = stationarity.stationarity_tests(_quarterly_panel(spark, data_dir), "code")
    return t.select("code", "n", "adf_statistic", "adf_p_value", "adf_used_lag",
                    "kpss_statistic", "kpss_p_value", "kpss_lags")


def integration_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every quarterly landed series must be differenced, and KPSS around a trend."""
    return stationarity.integration_orders(_quarterly_panel(spark, data_dir), "code")


# --- ARIMA(0,1,1) -----------------------------------------------------------

def arima_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ARIMA(0,1,1) model table of every workbook series, written as a table."""
    models = _models(spark, data_dir).select(*WORKBOOK_KEYS, *arima.MODEL_COLUMNS)
    return publish(models, f"{_out(spark, out_dir, 'arima_fit')}/models")


def arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step fitted values and residuals of every workbook series' model."""
    return arima.residuals(_models(spark, data_dir), WORKBOOK_KEYS)


def arima_forecast(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """20-quarter forecasts with 95% intervals of every workbook series."""
    return (arima.forecast(_models(spark, data_dir), WORKBOOK_KEYS, steps)
            .select(*WORKBOOK_KEYS, "step", "ts", "mean", "se", "lower", "upper"))


def arima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table (estimate, OPG error, z, p, interval) of every model."""
    return arima.coefficients(_models(spark, data_dir), WORKBOOK_KEYS)


def arima_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual diagnostics of every model: Ljung-Box, Jarque-Bera, heteroskedasticity."""
    return (_models(spark, data_dir).where(F.col("status") == "ok")
            .select(*WORKBOOK_KEYS, *DIAGNOSTICS))


def arima_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of every model's residuals, burn-in row included."""
    resid = arima.residuals(_models(spark, data_dir), WORKBOOK_KEYS)
    return correlogram.kde(resid, keys=WORKBOOK_KEYS, value="resid")


def actual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and one-step fitted values from 2012 on, model fitted on all rows."""
    resid = arima.residuals(_models(spark, data_dir), WORKBOOK_KEYS)
    return bj.actual_vs_fitted(resid, WORKBOOK_KEYS)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint range of actual and fitted values from 2012 on, padded by 5%."""
    resid = arima.residuals(_models(spark, data_dir), WORKBOOK_KEYS)
    return bj.value_range(bj.actual_vs_fitted(resid, WORKBOOK_KEYS), WORKBOOK_KEYS)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and 20-quarter forecast with band of every workbook series.

    The forecast rows are dated like ``future_periods``: the quarters after the
    series' last row, whether or not that row has a value.
    """
    rows = _workbook_series(spark, data_dir)
    panel = rows.where(F.col("value").isNotNull())
    fc = arima.forecast(arima.fit_ma1(panel, WORKBOOK_KEYS), WORKBOOK_KEYS)
    last = rows.groupBy(*WORKBOOK_KEYS).agg(F.max("ts").alias("_last"))
    fc = (fc.drop("ts").join(last, WORKBOOK_KEYS)
          .withColumn("ts", add_quarters("_last", "step")).drop("_last"))
    return bj.forecast_timeline(panel, fc, WORKBOOK_KEYS)


def box_jenkins_earnings(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The Box-Jenkins study of every workbook's earnings; all tables are written.

    Returns actual/fitted rows from 2012 on and the 20-quarter forecast per
    workbook.
    """
    earn = _series(spark, data_dir).where(F.col("series") == "earn").drop("series", "row_no")
    tables = bj.box_jenkins(earn, ["workbook"], _out(spark, out_dir, "box_jenkins_earnings"))
    return bj.earnings_report(tables, ["workbook"])


def forecast_all_series(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """ARIMA(0,1,1) fit and 20-quarter forecast of every quarterly landed series.

    Writes the model table and the forecast table.  Dates step by three
    calendar months from the last date, so period-end series stay at month end.
    """
    base = _out(spark, out_dir, "forecast_all_series")
    panel = _quarterly_panel(spark, data_dir).where(F.col("value").isNotNull())
    models = publish(arima.fit_ma1(panel, "code"), f"{base}/models")
    fc = arima.forecast(models, ["code"], 20, dates="months_keep_end")
    return publish(fc.select("code", "step", "ts", "theta", "mean", "se", "lower", "upper"),
                   f"{base}/forecast")


def forecast_backtest(spark: SparkSession, data_dir: str, steps: int = 20,
                      out_dir: str | None = None) -> DataFrame:
    """How well ARIMA(0,1,1) would have predicted the last 20 quarters of every landed series.

    Writes the held-out values beside their forecasts.
    """
    models, pairs = backtest.hold_out(_quarterly_panel(spark, data_dir), ["code"], steps)
    base = _out(spark, out_dir, "forecast_backtest")
    return backtest.forecast_errors(models, publish(pairs, f"{base}/held_out"), ["code"])


# --- automatic ARIMA ----------------------------------------------------------

AUTO_COLUMNS = ["p", "d", "q", "trend", "trend_coef", "ar", "ma", "sigma2", "loglik", "aic", "bic",
                "nobs", "status"]


def auto_arima(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lowest-AIC ARIMA(p,1,q) with time trend (p, q <= 5) of every workbook series."""
    models = auto.auto_arima(_workbook_series(spark, data_dir), WORKBOOK_KEYS)
    return publish(models.select(*WORKBOOK_KEYS, *AUTO_COLUMNS),
                   f"{_out(spark, out_dir, 'auto_arima')}/models")


def auto_arima_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coefficient table of every workbook series' chosen ARIMA.

    Writes the models, their one-step fitted values and residuals, and the residual
    diagnostics that show whether they fit.
    """
    base = _out(spark, out_dir, "auto_arima_summary")
    models = publish(auto.auto_arima(_workbook_series(spark, data_dir), WORKBOOK_KEYS), f"{base}/models")
    publish_all({"residuals": arima.residuals(models, WORKBOOK_KEYS),
                 "diagnostics": models.where(F.col("status") == "ok").select(*WORKBOOK_KEYS, *DIAGNOSTICS)}, base)
    return auto.coefficients(models, WORKBOOK_KEYS)


def auto_arima_forecast(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """20-quarter forecasts, trend carried forward, from every series' chosen ARIMA."""
    models = auto.auto_arima(_workbook_series(spark, data_dir), WORKBOOK_KEYS)
    return auto.forecast(models, WORKBOOK_KEYS, steps)


def box_jenkins_unemployment(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The Box-Jenkins study of every workbook's unemployment with an automatic ARIMA.

    Describes, tests and checks the ARIMA(0,1,1) fit as the earnings study
    does (all tables written), chooses an ARIMA(p,1,q) with trend by AIC and
    forecasts 20 quarters from it.  Returns actual/fitted rows from 2012 on
    and the automatic model's forecast rows per workbook.
    """
    base = _out(spark, out_dir, "box_jenkins_unemployment")
    unemp = _series(spark, data_dir).where(F.col("series") == "unemp").drop("series", "row_no")
    tables = bj.box_jenkins(unemp, ["workbook"], base)
    models = publish(auto.auto_arima(unemp, ["workbook"]), f"{base}/auto_models")
    fc = publish(auto.forecast(models, ["workbook"]), f"{base}/auto_forecast")
    return bj.earnings_report({**tables, "forecast": fc}, ["workbook"])
