"""Autocorrelations, partial autocorrelations and densities against NumPy brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from panelkit.operators import correlogram as cg


def frame(spark, data):
    rows = [(k, dt.date(2000, 1, 1) + dt.timedelta(days=i), None if v is None else float(v))
            for k, vals in data.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "code string, ts date, value double")


def brute_acf(y):
    e = np.asarray(y, float) - np.mean(y)
    n = len(e)
    k = min(math.ceil(10 * math.log10(n)), n // 2)
    return np.array([e[j:] @ e[:n - j] for j in range(k + 1)]) / (e @ e)


def test_acf_exact_case_and_edge_series(spark):
    data = {"a": [1, 2, 3, 4, 5], "const": [2, 2, 2], "one": [1], "nulls": [None, None],
            "b": [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4]}
    out = cg.acf(frame(spark, data)).toPandas()
    assert set(out.code) == {"a", "b"}
    a = out[out.code == "a"].sort_values("lag")
    assert list(a.acf) == pytest.approx([1.0, 0.4, -0.1])
    b = out[out.code == "b"].sort_values("lag")
    r = brute_acf(data["b"])
    assert list(b.acf) == pytest.approx(list(r))
    n = len(data["b"])
    band = [0.0] + [1.959963985 * math.sqrt((1 + 2 * sum(r[1:k] ** 2)) / n)
                    for k in range(1, len(r))]
    assert list(b.upper - b.acf) == pytest.approx(band)


def test_pacf_matches_yule_walker(spark):
    y = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3, 2, 3, 8, 4]
    out = cg.pacf(frame(spark, {"a": [1, 2, 3, 4, 5], "b": y})).toPandas()
    a = out[out.code == "a"].sort_values("lag")
    assert list(a.pacf) == pytest.approx([1.0, 0.4, -0.309524], abs=1e-6)
    r = brute_acf(y)
    b = out[out.code == "b"].sort_values("lag")
    for k in range(1, len(r)):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(R, r[1:k + 1])
        assert b.pacf.iloc[k] == pytest.approx(phi[-1])


def test_kde_exact_case(spark):
    out = cg.kde(frame(spark, {"a": [-1, 0, 1], "flat": [1, 1, 1], "pair": [0, None, 2]})).toPandas()
    assert set(out.code) == {"a", "pair"}
    a = out[out.code == "a"].sort_values("point")
    assert len(a) == 1000 and a.x.iloc[0] == -2.0 and a.x.iloc[-1] == 2.0
    h = 1.0 * 3 ** -0.2
    assert h == pytest.approx(0.802742, abs=1e-6)
    e = np.array([-1.0, 0.0, 1.0])
    for i in (0, 250, 999):
        x = a.x.iloc[i]
        want = np.mean(np.exp(-0.5 * ((x - e) / h) ** 2)) / (h * math.sqrt(2 * math.pi))
        assert a.density.iloc[i] == pytest.approx(want)
    at0 = np.mean(np.exp(-0.5 * (e / h) ** 2)) / (h * math.sqrt(2 * math.pi))
    assert at0 == pytest.approx(0.318156, abs=1e-6)
