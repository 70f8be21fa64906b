"""Row-position operators on small panels built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from panelkit.functions.periods import add_months_keep_end, add_quarters, quarter_start
from panelkit.operators import series

D0 = dt.date(2000, 1, 1)


def q(i):
    """Start of the i-th quarter after 2000Q1."""
    return (pd.Timestamp(D0) + pd.DateOffset(months=3 * i)).date()


def panel(spark, data: dict[str, list]):
    rows = [(code, q(i), None if v is None else float(v)) for code, vals in data.items()
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "code string, ts date, value double")


def by_code(df, col):
    pdf = df.toPandas().sort_values(["code", "ts"])
    return {c: [None if pd.isna(x) else x for x in g[col]] for c, g in pdf.groupby("code")}


def test_interpolate_forward_and_both(spark):
    p = panel(spark, {"a": [None, 10, None, None, 16, None], "nulls": [None, None],
                      "one": [5], "healthy": [1, 2, 3]})
    fwd = by_code(series.interpolate(p), "value")
    both = by_code(series.interpolate(p, both_ends=True), "value")
    assert fwd["a"] == [None, 10, 12, 14, 16, 16]
    assert both["a"] == [10, 10, 12, 14, 16, 16]
    assert fwd["nulls"] == [None, None] and both["nulls"] == [None, None]
    assert fwd["one"] == [5] and fwd["healthy"] == [1, 2, 3]
    flags = by_code(series.interpolate(p, both_ends=True), "filled")
    assert flags["a"] == [True, False, True, True, False, True]
    assert flags["nulls"] == [False, False]


def test_nearest_observation_ties_go_later(spark):
    rows = [("a", dt.date(2014, 12, 31), 50.0), ("a", dt.date(2015, 1, 2), 80.0),
            ("b", dt.date(2015, 1, 1), None), ("b", dt.date(2015, 4, 1), 5.0)]
    p = spark.createDataFrame(rows, "code string, ts date, value double")
    got = {r.code: (r.ts, r.value, r.distance_days)
           for r in series.nearest_observation(p, "2015-01-01").collect()}
    assert got["a"] == (dt.date(2015, 1, 2), 80.0, 1)
    assert got["b"] == (dt.date(2015, 1, 1), None, 0)


def test_rebase_scale_invariance_and_zero_base(spark):
    rows = []
    for i in range(8):
        rows += [("a", q(56 + i), 2.0 + i), ("a3", q(56 + i), 3 * (2.0 + i)),
                 ("zero", q(56 + i), 0.0 if q(56 + i) == dt.date(2015, 1, 1) else 1.0)]
    p = spark.createDataFrame(rows, "code string, ts date, value double")
    got = by_code(series.rebase(p, "2015-01-01"), "index")
    assert got["a"] == pytest.approx(got["a3"])
    assert got["a"][4] == pytest.approx(100.0)
    assert all(v is None for v in got["zero"])


def test_rolling_window_rules(spark):
    p = panel(spark, {"a": list(range(1, 14)), "gap": [1] * 5 + [None] + [1] * 10,
                      "const": [4.0] * 12})
    out = series.rolling(p, 12)
    mean, std = by_code(out, "mean"), by_code(out, "std")
    assert mean["a"][:11] == [None] * 11
    assert mean["a"][11:] == [6.5, 7.5]
    assert std["a"][11:] == pytest.approx([3.605551] * 2, abs=1e-6)
    assert all(v is None for v in mean["gap"][:15]) and mean["gap"][16 - 1] is None
    assert std["const"][11] == 0.0


def test_seasonal_decompose_exact_case(spark):
    y = [13, 11, 10, 18, 21, 19, 18, 26, 29, 27, 26, 34]
    p = panel(spark, {"a": y, "short": y[:7], "hole": y[:5] + [None] + y[6:]})
    out = series.seasonal_decompose(p, 4)
    trend, seas, resid = by_code(out, "trend"), by_code(out, "seasonal"), by_code(out, "resid")
    assert trend["a"][:2] == [None, None] and trend["a"][-2:] == [None, None]
    assert trend["a"][2:-2] == pytest.approx([14, 16, 18, 20, 22, 24, 26, 28])
    assert seas["a"] == pytest.approx([3, -1, -4, 2] * 3)
    assert [r for r in resid["a"] if r is not None] == pytest.approx([0.0] * 8, abs=1e-12)
    assert all(v is None for v in trend["short"] + seas["hole"] + resid["hole"])


def test_components_add_back(spark):
    y = [5.0, 7.0, 3.0, 9.0, 6.0, 8.5, 2.0, 10.0, 7.5, 9.0, 4.0, 11.0, 8.0]
    out = series.seasonal_decompose(panel(spark, {"a": y}), 4).toPandas().dropna()
    assert (out.trend + out.seasonal + out.resid - out.value).abs().max() < 1e-9


def test_difference(spark):
    got = by_code(series.difference(panel(spark, {"a": [10, 12, None, 14]})), "diff")
    assert got["a"] == [None, 2, None, None]


def test_quarter_labels_and_stepping(spark):
    rows = [("2012 Q1",), ("2020Q4",), ("2012 Q5",), (None,), (" 2006 Q2 ",), ("1997 Q0",),
            ("Note: free text",), ("2012  Q3",)]
    df = spark.createDataFrame(rows, "label string")
    got = [r.ts for r in df.select(quarter_start("label").alias("ts")).collect()]
    assert got == [dt.date(2012, 1, 1), dt.date(2020, 10, 1), None, None, dt.date(2006, 4, 1),
                   None, None, dt.date(2012, 7, 1)]
    steps = spark.createDataFrame([(dt.date(2021, 1, 1), 1), (dt.date(2021, 1, 1), 20),
                                   (dt.date(2020, 3, 31), 1), (dt.date(2020, 2, 29), 1)],
                                  "ts date, h int")
    out = steps.select(add_quarters("ts", "h").alias("q"),
                       add_months_keep_end("ts", steps.h * 3).alias("m")).collect()
    assert out[0].q == dt.date(2021, 4, 1) and out[1].q == dt.date(2026, 1, 1)
    assert out[2].m == dt.date(2020, 6, 30) and out[3].m == dt.date(2020, 5, 31)


def test_result_ignores_row_order_and_partitions(spark):
    vals = [None, 3.0, None, 7.0, 8.0, None, None, 2.0]
    p = panel(spark, {"a": vals, "b": [1.0, None, 4.0]})
    one = series.interpolate(p).toPandas().sort_values(["code", "ts"]).reset_index(drop=True)
    shuffled = series.interpolate(p.repartition(5).orderBy("value")).toPandas() \
        .sort_values(["code", "ts"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(one, shuffled)
    assert not math.isnan(one.value.iloc[1])


def test_future_periods_start_and_end_labels(spark):
    p = spark.createDataFrame([("a", dt.date(2021, 1, 1), 1.0), ("b", dt.date(2020, 11, 30), 2.0)],
                              "code string, ts date, value double")
    start = {(r.code, r.step): r.ts for r in series.future_periods(p).collect()}
    assert start[("a", 1)] == dt.date(2021, 4, 1) and start[("a", 20)] == dt.date(2026, 1, 1)
    assert start[("b", 1)] == dt.date(2021, 1, 1)
    end = {(r.code, r.step): r.ts for r in series.future_periods(p, label="end").collect()}
    assert end[("a", 1)] == dt.date(2021, 6, 30) and end[("b", 2)] == dt.date(2021, 6, 30)
    months = {(r.code, r.step): r.ts for r in series.future_periods(p, months=1, steps=2).collect()}
    assert months[("b", 1)] == dt.date(2020, 12, 1)
