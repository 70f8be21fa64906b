"""Jobs whose results no SQL states, on small tables worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelkit.jobs import core, models
from panelkit.operators import arima, fetch_plan, series
from panelkit.plans import backtest
from panelkit.plans import box_jenkins as bj
from panelkit.sources.landed import SCHEMAS


def quarters(n: int, year: int = 2010) -> list[dt.date]:
    return [dt.date(year + i // 4, 1 + 3 * (i % 4), 1) for i in range(n)]


@pytest.fixture(scope="module")
def workbooks(spark, tmp_path_factory) -> str:
    """One workbook whose earnings have values in 24 quarters and whose unemployment has none."""
    walk = 100 + np.cumsum(np.random.default_rng(3).normal(size=24))
    rows = [("w", "Sheet2", i + 1, f"{t.year} Q{t.month // 3 + 1}", float(v), None)
            for i, (t, v) in enumerate(zip(quarters(24), walk, strict=True))]
    folder = str(tmp_path_factory.mktemp("workbooks"))
    spark.createDataFrame(rows, SCHEMAS["sheet_rows"]).write.parquet(f"{folder}/sheet_rows.parquet")
    return folder


def test_a_series_without_values_keeps_its_rows(spark, workbooks):
    fits = {r.series: r for r in models.arima_fit(spark, workbooks).collect()}
    assert (fits["unemp"].status, fits["unemp"].theta, fits["earn"].status) == ("too_short", None, "ok")
    for test in (models.adf_test, models.kpss_test):
        rows = {r.series: r for r in test(spark, workbooks).collect()}
        assert set(rows) == {"earn", "unemp"} and rows["unemp"].statistic is None and rows["earn"].statistic is not None
    report = models.stationarity_report(spark, workbooks)
    assert {(r.series, r["count"]) for r in report.groupBy("series").count().collect()} == {("earn", 14), ("unemp", 14)}
    chosen = {r.series: r.status for r in models.auto_arima(spark, workbooks).collect()}
    assert chosen == {"earn": "ok", "unemp": "no_model"}


def test_fitted_values_ranges_and_timeline(spark, workbooks):
    earn = {r.ts: r.value for r in core.workbook_panel(spark, workbooks).where("series = 'earn'").collect()}
    days = sorted(earn)
    y = np.array([earn[t] for t in days])
    one = arima.ma1_filter(y, arima.search_theta(np.diff(y)) / arima.GRID)
    fitted = dict(zip(days[1:], one["fitted"], strict=True))
    shown = {r.ts: r for r in models.actual_vs_fitted(spark, workbooks).collect()}
    assert sorted(shown) == days[8:]  # from 2012 on
    assert all(r.actual == earn[t] and r.fitted == pytest.approx(fitted[t]) for t, r in shown.items())
    both = [*y[8:], *one["fitted"][7:]]
    bounds = models.value_range(spark, workbooks).first()
    assert (bounds.lo, bounds.hi) == pytest.approx((min(both), max(both)))
    assert (bounds.lower_bound, bounds.upper_bound) == pytest.approx((min(both) * 0.95, max(both) * 1.05))
    mean = y[-1] + one["a"]
    theta, s2 = arima.search_theta(np.diff(y)) / arima.GRID, one["sigma2"]
    width = [1.959963985 * np.sqrt(s2 * (one["f_last"] + (h - 1) * (1 + theta) ** 2)) for h in range(1, 21)]
    ahead = models.arima_forecast(spark, workbooks).orderBy("step").collect()
    assert [r.ts for r in ahead] == quarters(20, 2016) and [r.step for r in ahead] == list(range(1, 21))
    assert [r.mean for r in ahead] == pytest.approx([mean] * 20)
    assert [r.mean - r.lower for r in ahead] == pytest.approx(width) and [r.upper - r.mean for r in ahead] == pytest.approx(width)
    timeline = models.forecast_timeline(spark, workbooks).orderBy("ts").collect()
    assert [r.kind for r in timeline] == ["history"] * 24 + ["forecast"] * 20
    assert [r.value for r in timeline] == pytest.approx([*y, *[mean] * 20]) and timeline[23].lower is None
    study = models.box_jenkins_earnings(spark, workbooks).orderBy("ts").collect()
    assert [r.value for r in study] == pytest.approx([*y[8:], *[mean] * 20])
    assert [r.fitted for r in study[:16]] == pytest.approx(list(one["fitted"][7:])) and study[16].upper == pytest.approx(mean + width[0])


def test_unemployment_study_forecasts_from_the_chosen_model(spark, tmp_path):
    rows = [("w", "Sheet2", i + 1, f"{t.year}Q{t.month // 3 + 1}", None, float(i * (i + 1)) / 2 + (-1) ** i)
            for i, t in enumerate(quarters(40, 2006))]
    spark.createDataFrame(rows, SCHEMAS["sheet_rows"]).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    study = models.box_jenkins_unemployment(spark, str(tmp_path)).orderBy("ts").collect()
    ahead = {(r.ts): r for r in models.auto_arima_forecast(spark, str(tmp_path)).collect()}
    assert [r.ts for r in study] == quarters(36, 2012)
    assert [r.value for r in study[:16]] == [r[5] for r in rows[24:]]
    for r in study[16:]:
        assert (r.value, r.lower, r.upper) == pytest.approx((ahead[r.ts].mean, ahead[r.ts].lower, ahead[r.ts].upper))
    # differences grow by one each quarter, and the trend carries that on
    assert study[-1].value == pytest.approx(59 * 60 / 2, rel=0.02)


def test_summary_of_chosen_models(spark, workbooks, tmp_path):
    table = models.auto_arima_summary(spark, workbooks, str(tmp_path)).collect()
    model = models.auto_arima(spark, workbooks).where("status = 'ok'").first()
    estimates = {r.parameter: r.estimate for r in table}
    assert len(table) == model.p + model.q + 2
    assert estimates["drift"] == model.trend_coef and estimates["sigma2"] == model.sigma2
    for r in table:
        assert r.lower == pytest.approx(r.estimate - 1.959963985 * r.std_err) and r.z == pytest.approx(r.estimate / r.std_err)
    residuals = spark.read.parquet(f"{tmp_path}/residuals").orderBy("ts").collect()
    assert len(residuals) == 24 and all(r.value == pytest.approx(r.fitted + r.resid) for r in residuals)
    assert spark.read.parquet(f"{tmp_path}/diagnostics").count() == 1


def test_backtest_hides_the_held_out_values(spark):
    y = 50 + np.cumsum(np.random.default_rng(6).normal(size=40))
    days = quarters(40)
    changed = np.concatenate([y[:20], 1000 + np.arange(20.0)])
    data = {"a": y, "b": changed, "short": y[:22], "flat": np.concatenate([y[:20], np.full(20, y[19])])}
    rows = [(c, t, float(v)) for c, vs in data.items() for t, v in zip(days, vs, strict=False)]
    panel = spark.createDataFrame([*rows, ("a", dt.date(2030, 1, 1), None), ("none", days[0], None)],
                                  "code string, ts date, value double")
    fitted, pairs = backtest.hold_out(panel, ["code"])
    ahead = {c: [(r.mean, r.lower, r.upper) for r in pairs.where(f"code = '{c}'").orderBy("step").collect()] for c in "ab"}
    assert len(ahead["a"]) == 20 and ahead["a"] == ahead["b"]
    errors = {r.code: r for r in backtest.forecast_errors(fitted, pairs, ["code"]).collect()}
    assert {c: r.n_train for c, r in errors.items()} == {"a": 20, "b": 20, "short": 0, "flat": 20, "none": 0}
    assert errors["short"].mse is None and errors["none"].coverage is None and errors["flat"].r2 is None
    f = np.array([m for m, _, _ in ahead["a"]])
    got, e = errors["a"], y[20:] - f
    assert (got.mse, got.mae, got.median_ae) == pytest.approx((np.mean(e ** 2), np.mean(abs(e)), np.median(abs(e))))
    assert got.r2 == pytest.approx(1 - np.sum(e ** 2) / np.sum((y[20:] - y[20:].mean()) ** 2))
    assert got.msle == pytest.approx(np.mean((np.log1p(y[20:]) - np.log1p(f)) ** 2))
    assert got.coverage == np.mean([lo <= v <= hi for v, (_, lo, hi) in zip(y[20:], ahead["a"], strict=True)])


def test_missing_ranges_by_hand(spark):
    def day(n: int) -> dt.date:
        return dt.date(2020, 1, 1) + dt.timedelta(n)

    def at(n: int) -> dt.datetime:
        return dt.datetime.combine(day(n), dt.time(12))

    fetches = spark.createDataFrame(
        [(1, "a", day(0), day(9), at(50), "ok"), (2, "a", day(10), day(19), at(50), "ok"), (3, "a", day(15), day(24), at(51), "ok"),
         (4, "a", day(30), day(90), at(40), "ok"), (5, "a", day(0), day(90), at(100), "error"), (6, "b", day(5), day(2), at(50), "ok")],
        "fetch_id long, code string, requested_start date, requested_end date, fetched_at timestamp_ntz, status string")
    needed = spark.createDataFrame(
        [("a", day(5), day(28)), ("a", day(26), day(45)), ("a", day(60), None), ("b", None, day(3)), ("b", None, day(3)),
         ("c", day(7), day(6)), ("d", day(99), day(500)), ("e", day(101), None)], "code string, start_date date, end_date date")
    got = {(r.code, (r.first_day - day(0)).days, (r.last_day - day(0)).days, r.last_status)
           for r in fetch_plan.missing_ranges(needed, fetches).collect()}
    # fetch 4 ran on day 40, so it could not cover later days
    assert got == {("a", 25, 29, "error"), ("a", 41, 45, "error"), ("a", 60, 100, "error"), ("b", 0, 3, "ok"), ("d", 99, 100, None)}


def test_quarters_of_any_frequency(spark):
    rows = [("daily", dt.date(2020, 1, 2), 1.0), ("daily", dt.date(2020, 3, 31), 4.0), ("daily", dt.date(2020, 3, 30), None),
            ("annual", dt.date(2019, 1, 1), 7.0), ("annual", dt.date(2020, 1, 1), 9.0), ("end", dt.date(2020, 6, 30), 3.0),
            ("empty", dt.date(2020, 5, 1), None)]
    got = series.to_quarters(spark.createDataFrame(rows, "code string, ts date, value double")).collect()
    assert {tuple(r) for r in got} == {
        ("daily", dt.date(2020, 1, 1), 2.5, 2), ("annual", dt.date(2019, 1, 1), 7.0, 1), ("annual", dt.date(2020, 1, 1), 9.0, 1),
        ("end", dt.date(2020, 4, 1), 3.0, 1), ("empty", dt.date(2020, 4, 1), None, 0)}


def test_timeline_keeps_history_without_nulls(spark):
    panel = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1.0), ("a", dt.date(2020, 4, 1), None)], "code string, ts date, value double")
    ahead = spark.createDataFrame([("a", dt.date(2020, 7, 1), 2.0, 1.5, 2.5)], "code string, ts date, mean double, lower double, upper double")
    assert [tuple(r) for r in bj.forecast_timeline(panel, ahead, ["code"]).orderBy("ts").collect()] == [
        ("a", "history", dt.date(2020, 1, 1), 1.0, None, None), ("a", "forecast", dt.date(2020, 7, 1), 2.0, 1.5, 2.5)]
