"""Tests and models against independent NumPy calculations and exact cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelkit.functions import arma, stats
from panelkit.operators import arima, auto_arima, stationarity

Y = np.array([10, 12, 11, 14, 13, 15, 18, 16], dtype=float)


def dense_loglik(dy, theta):
    """MA(1) Gaussian log-likelihood from the dense covariance matrix."""
    m = len(dy)
    cov = np.eye(m) * (1 + theta ** 2) + (np.eye(m, k=1) + np.eye(m, k=-1)) * theta
    sign, logdet = np.linalg.slogdet(cov)
    quad = dy @ np.linalg.solve(cov, dy)
    s2 = quad / m
    return -(m / 2) * (math.log(2 * math.pi) + 1 + math.log(s2)) - logdet / 2


def test_ma1_fixed_theta_exact_case():
    r = arima.ma1_filter(Y, -0.5)
    assert r["sigma2"] == pytest.approx(4.792833, abs=1e-6)
    assert r["loglik"] == pytest.approx(-15.561329, abs=1e-6)
    assert Y[-1] + r["a"] == pytest.approx(15.973266, abs=1e-6)
    se = [math.sqrt(r["sigma2"] * (r["f_last"] + (h - 1) * 0.25)) for h in (1, 2, 3)]
    assert se == pytest.approx([2.189266, 2.447671, 2.681288], abs=1e-6)


@pytest.mark.parametrize("theta", [-0.9, -0.3, 0.0, 0.4, 0.95])
def test_ma1_recursion_equals_dense_likelihood(theta):
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=30))
    assert arima.ma1_filter(y, theta)["loglik"] == pytest.approx(dense_loglik(np.diff(y), theta))


def test_theta_search_finds_grid_optimum():
    rng = np.random.default_rng(7)
    for _ in range(5):
        e = rng.normal(size=60)
        y = np.cumsum(e[1:] + rng.uniform(-0.9, 0.9) * e[:-1])
        k = arima.search_theta(np.diff(y))
        grid = np.arange(-10000, 10001)
        ll = arima.loglik_grid(np.diff(y), grid / 10000)
        assert k == grid[int(np.argmax(ll))]


def test_seeded_ma1_recovers_theta():
    rng = np.random.default_rng(11)
    e = rng.normal(size=3001)
    y = np.cumsum(e[1:] + 0.5 * e[:-1])
    fit = arima.fit_series(np.arange(len(y)), y)
    assert fit["theta"] == pytest.approx(0.5, abs=0.06)


def test_fit_statuses_and_residual_rows():
    short = arima.fit_series(np.arange(2), np.array([1.0, 2.0]))
    assert short["status"] == "too_short" and short["theta"] is None
    fit = arima.fit_series(np.arange(8), Y)
    assert fit["path_fitted"][0] == 0.0 and fit["path_resid"][0] == Y[0]
    assert fit["path_std_resid"][0] is None
    assert fit["aic"] == pytest.approx(-2 * fit["loglik"] + 4)


def test_opg_standard_errors_match_numeric_scores():
    rng = np.random.default_rng(5)
    e = rng.normal(size=81)
    y = np.cumsum(e[1:] - 0.4 * e[:-1])
    theta = arima.search_theta(np.diff(y)) / 10000
    r = arima.ma1_filter(y, theta)
    s2 = r["sigma2"]

    def obs_ll(th, sig2):
        q = arima.ma1_filter(y, th)
        return -0.5 * np.log(2 * np.pi * sig2 * q["f"]) - q["v"] ** 2 / (2 * sig2 * q["f"])

    h = 1e-6
    g_t = (obs_ll(theta + h, s2) - obs_ll(theta - h, s2)) / (2 * h)
    g_s = (obs_ll(theta, s2 + h) - obs_ll(theta, s2 - h)) / (2 * h)
    assert np.allclose(r["scores"][:, 0], g_t, atol=1e-5)
    assert np.allclose(r["scores"][:, 1], g_s, atol=1e-5)


def test_adf_matches_lstsq_and_exact_case():
    res = stationarity.adf(Y, max_lag=0)
    assert res["adf_statistic"] == pytest.approx(-1.356573, abs=1e-6)
    assert res["adf_nobs"] == 7
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=80))
    res = stationarity.adf(y)
    k = res["adf_used_lag"]
    dy = np.diff(y)
    t = np.arange(k, len(y) - 1)
    X = np.column_stack([np.ones(len(t)), y[t]] + [dy[t - j] for j in range(1, k + 1)])
    beta, ssr, *_ = np.linalg.lstsq(X, dy[t], rcond=None)
    s2 = ssr[0] / (len(t) - X.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    assert res["adf_statistic"] == pytest.approx(beta[1] / se)
    assert res["adf_crit_5"] == pytest.approx(-2.86154 - 2.8903 / len(t) - 4.234 / len(t) ** 2
                                              - 40.040 / len(t) ** 3)


def test_adf_p_value_branches_meet():
    for tau in (-3.43035, -2.86154, -2.56677):
        assert stats.adf_p_value(tau) == pytest.approx({-3.43035: 0.01, -2.86154: 0.05,
                                                        -2.56677: 0.10}[tau], abs=2e-3)
    assert abs(stats.adf_p_value(-1.6100001) - stats.adf_p_value(-1.6099999)) < 1e-3
    assert stats.adf_p_value(-19) == 0.0 and stats.adf_p_value(3) == 1.0


def test_kpss_exact_cases():
    y = np.arange(1, 6, dtype=float)
    assert stationarity.kpss(y)["kpss_lags"] == 1
    assert stationarity.kpss(y)["kpss_statistic"] == pytest.approx(0.371429, abs=1e-6)
    e = y - y.mean()
    assert float(np.cumsum(e) @ np.cumsum(e)) / (25 * np.mean(e * e)) == pytest.approx(0.52)
    assert stationarity.kpss(np.array([3.0, 3.0, 3.0]))["kpss_statistic"] is None
    assert stats.kpss_p_value(10.0) == 0.01 and stats.kpss_p_value(0.0) == 0.10


def test_f_distribution_and_chi_square_tails():
    assert stats.f_cdf(1.0, 4, 4) == pytest.approx(0.5)
    # F(2, 2) has cdf x / (1 + x)
    assert stats.f_cdf(3.0, 2, 2) == pytest.approx(0.75)
    assert stats.chi2_sf_1(3.841458820694124) == pytest.approx(0.05)
    assert stats.chi2_sf_2(5.991464547107979) == pytest.approx(0.05)


def test_residual_diagnostics_formulas():
    rng = np.random.default_rng(9)
    s = rng.normal(size=40)
    d = arima.residual_diagnostics(s)
    m = len(s)
    e = s - s.mean()
    r1 = (e[1:] @ e[:-1]) / (e @ e)
    assert d["ljung_box"] == pytest.approx(m * (m + 2) * r1 ** 2 / (m - 1))
    skew = np.mean(e ** 3) / np.mean(e ** 2) ** 1.5
    kurt = np.mean(e ** 4) / np.mean(e ** 2) ** 2
    assert d["skew"] == pytest.approx(skew) and d["kurtosis"] == pytest.approx(kurt)
    h = round(m / 3)
    assert d["het_ratio"] == pytest.approx(np.sum(s[-h:] ** 2) / np.sum(s[:h] ** 2))


def padded(coef) -> np.ndarray:
    out = np.zeros((arma.MOST, 1))
    out[:len(coef), 0] = coef
    return out


def dense_arma_loglik(z, phi, theta, beta):
    """Gaussian log-likelihood from the covariance matrix of the ARMA process around its line."""
    m, far = len(z), 3000
    psi = np.zeros(far)
    psi[0] = 1.0
    for j in range(1, far):
        psi[j] = (theta[j - 1] if j <= len(theta) else 0.0) + sum(phi[i] * psi[j - 1 - i] for i in range(min(j, len(phi))))
    gamma = np.array([psi[:far - k] @ psi[k:] for k in range(m)])
    cov = gamma[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    line = np.zeros(m + far)  # what the equation gives without shocks, long after its start
    for t in range(m + far):
        line[t] = beta * (t + 1 - far) + sum(phi[i] * line[t - 1 - i] for i in range(min(t, len(phi))))
    u = z - line[far:]
    quad = u @ np.linalg.solve(cov, u)
    return -(m / 2) * (math.log(2 * math.pi) + 1 + math.log(quad / m)) - np.linalg.slogdet(cov)[1] / 2


@pytest.mark.parametrize("phi,theta,beta", [([], [], 0.1), ([0.6], [], 0.01), ([], [0.5, -0.2], 0.0), ([0.5, -0.3, 0.2], [0.4, 0.1], 0.02),
                                            ([0.3, 0.1, 0, 0, 0.2], [0.1, 0, 0.3, 0, 0.2], 0.02)])
def test_kalman_filter_equals_dense_likelihood(phi, theta, beta):
    z = np.cumsum(np.random.default_rng(1).normal(size=40)) * 0.3
    got = arma.likelihood(z[:, None], np.array([40]), padded(phi), padded(theta), np.array([beta]))
    assert got["loglik"][0] == pytest.approx(dense_arma_loglik(z, phi, theta, beta), rel=1e-9)


@pytest.mark.parametrize("phi", [0.5, 0.99999])
def test_fitted_errors_give_the_exact_likelihood_close_to_a_unit_root(phi):
    z, m = np.cumsum(np.random.default_rng(4).normal(size=(30, 2)), axis=0), np.array([30, 12])
    z[12:, 1] = 0.0
    x = np.zeros((2 * arma.MOST + 1, 2))
    x[0] = phi / math.sqrt(1 - phi ** 2)
    got = (arma._errors(x, z, m, np.ones(2)) ** 2).sum(axis=0)
    for i, n in enumerate(m):
        u = z[:n, i]
        squares = u[0] ** 2 * (1 - phi ** 2) + np.sum((u[1:] - phi * u[:-1]) ** 2)
        assert got[i] == pytest.approx(squares * (1 - phi ** 2) ** (-1 / n), rel=1e-9)


def test_kalman_filter_equals_the_moving_average_recursion():
    short, long = np.diff(Y), np.random.default_rng(2).normal(size=50)
    z = np.zeros((50, 2))
    z[:7, 0], z[:, 1] = short, long
    theta = np.hstack([padded([-0.5])] * 2)
    got = arma.likelihood(z, np.array([7, 50]), np.zeros((arma.MOST, 2)), theta, np.zeros(2))
    for i, values in enumerate((short, long)):
        one = arima.ma1_filter(np.concatenate([[0.0], np.cumsum(values)]), -0.5)
        assert got["loglik"][i] == pytest.approx(one["loglik"]) and got["sigma2"][i] == pytest.approx(one["sigma2"])
        assert got["state"][0, i] == pytest.approx(one["a"]) and got["state_cov"][0, 0, i] == pytest.approx(one["f_last"])


def test_fit_reaches_the_grid_maximum_and_scores_are_zero_there():
    rng = np.random.default_rng(13)
    e = rng.normal(size=121)
    z = e[1:] + 0.6 * e[:-1]
    fit = arma.fit([z], np.array([0]), np.array([1]), trend=False)
    theta = arima.search_theta(z) / 10000
    assert fit["theta"][0, 0] == pytest.approx(theta, abs=1e-3) and fit["converged"][0] and fit["beta"][0] == 0.0
    g = arma.scores(z, np.array([]), fit["theta"][:1, 0], 0.0, float(fit["sigma2"][0]))
    assert g[:, 1:].sum(axis=0) == pytest.approx([0, 0], abs=0.05)
    one = arima.ma1_filter(np.concatenate([[0.0], np.cumsum(z)]), float(fit["theta"][0, 0]))
    assert np.allclose(g[:, 1:], one["scores"], atol=1e-5)


def test_auto_arima_seeded_series_recover_parameters():
    rng = np.random.default_rng(4)
    n, beta = 600, 0.002
    e = rng.normal(size=n + 1)
    ar = np.zeros(n)
    ma = np.zeros(n)
    for t in range(n):
        ar[t] = (0.6 * ar[t - 1] if t else 0.0) + beta * (t + 1) + e[t + 1]
        ma[t] = beta * (t + 1) + e[t + 1] + 0.5 * e[t]
    ar_fits, ma_fits = ({(f["p"], f["q"]): f for f in fits} for fits in auto_arima.fit_orders([ar, ma]))
    assert ar_fits[1, 0]["ar"][0] == pytest.approx(0.6, abs=0.07)
    assert ma_fits[0, 1]["ma"][0] == pytest.approx(0.5, abs=0.08)
    assert ma_fits[0, 1]["trend_coef"] == pytest.approx(beta, abs=0.001)
    assert len(ar_fits) == 36 and auto_arima.choose(list(ar_fits.values()))["p"] >= 1
    # the trend-only model is least squares through the origin
    t = np.arange(1, n + 1.0)
    assert ma_fits[0, 0]["trend_coef"] == pytest.approx(float(ma @ t / (t @ t)))


def test_auto_arima_forecast_integrates_trend():
    settled = np.zeros((arma.STATES, arma.STATES))
    settled[0, 0] = 1.0
    model = {"ar": [], "ma": [], "trend_coef": 0.5, "n": 11, "state": np.zeros(arma.STATES), "state_cov": settled.ravel(),
             "last_value": 100.0, "sigma2": 4.0}
    mean, se = auto_arima.forecast_path(model, 3)
    # differences 0.5 * (10 + h) added to the last level; a random walk's error grows as sqrt(h)
    assert list(mean) == pytest.approx([105.5, 111.5, 118.0])
    assert list(se) == pytest.approx([2.0, 2.0 * math.sqrt(2), 2.0 * math.sqrt(3)])


def test_forecast_from_the_filter_equals_the_moving_average_formula():
    one = arima.ma1_filter(Y, -0.5)
    k = arma.likelihood(np.diff(Y)[:, None], np.array([7]), padded([]), padded([-0.5]), np.zeros(1))
    model = {"ar": [], "ma": [-0.5], "trend_coef": 0.0, "n": 8, "state": k["state"][:, 0], "last_value": Y[-1],
             "state_cov": k["state_cov"][:, :, 0].ravel(), "sigma2": one["sigma2"]}
    mean, se = auto_arima.forecast_path(model, 3)
    assert list(mean) == pytest.approx([15.973266] * 3, abs=1e-6)
    assert list(se) == pytest.approx([2.189266, 2.447671, 2.681288], abs=1e-6)


def test_trend_stationarity_and_integration_order_by_hand():
    y = np.array([1, 2, 4, 7, 9, 8, 6, 5, 4, 6, 9, 13], dtype=float)
    got = stationarity.kpss_trend(y)
    assert got["trend_statistic"] == pytest.approx(0.094434, abs=1e-6)
    assert (got["trend_p_value"], got["trend_lags"], stationarity.integration_order(y)) == (0.1, 1, 0)
    line = 1e6 + 0.1 * np.arange(40)
    assert stationarity.kpss_trend(line)["trend_statistic"] is None and stationarity.integration_order(line) == 1
    assert stationarity.integration_order(np.arange(60.0) ** 2) == 2
    assert stationarity.integration_order(np.arange(60.0) ** 3) is None
    assert stationarity.integration_order(np.array([1.0, 1.0])) is None
    assert stationarity.integration_order(np.array([1.0, 1.0, 1.0])) == 0
    shifted = stationarity.kpss_trend(y + 1000)
    assert shifted["trend_statistic"] == pytest.approx(got["trend_statistic"])
