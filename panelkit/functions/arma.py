"""Exact likelihood of ARMA models with a time trend, for many models at once.

The model of a series ``z[1..m]`` is ::

    z[t] = sum_i phi_i z[t-i] + beta * t + e[t] + sum_j theta_j e[t-j]

so ``z`` varies around a straight line as a stationary ARMA process.  A Kalman
filter in state-space form gives each value's prediction error ``v`` and its
variance ``f`` (in units of ``sigma2``), from which the exact Gaussian likelihood
follows.  A model observed without noise makes the filter cheap: after each
value the first state is known, so the covariance update needs no AR terms.
Fitting needs the errors only, not the states, and finds them with still less work.

Arrays hold one model per column and all models take each step together, so the
cost of a step is shared by hundreds of models.  With ``sigma2`` at its best value,
the log-likelihood is ``-m/2 ln(sum r^2)`` plus a constant for
``r = v / sqrt(f) * exp(mean(ln f) / 2)``.  Fitting is therefore a non-linear
least-squares problem and uses Levenberg-Marquardt steps.  Parameters are partial
autocorrelations on an unbounded scale, so every step is stationary and invertible.
"""

from __future__ import annotations

import math

import numpy as np

MOST = 5           # highest AR and MA order
STATES = MOST + 1
NEAR_UNIT = 20.0   # a partial autocorrelation of 0.999 on the unbounded scale: a root at the unit circle
FAR_FROM_UNIT = 1e4  # an AR process with less variance than this, for shocks of variance 1, is far from a unit root
MOST_TRIES = 10    # ever shorter steps that a model tries before it stops
FEW = 2000         # models whose derivatives are taken in one run
LN2PI = math.log(2.0 * math.pi)


def trend_line(phi: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level at time 0 and slope of the line that the series varies around."""
    rest = 1.0 - phi.sum(axis=0)
    slope = beta / rest
    return -slope * (np.arange(1, len(phi) + 1) @ phi) / rest, slope


def _start_covariance(phi: np.ndarray, shock: np.ndarray) -> np.ndarray:
    """Covariance of the stationary state: the sum of all past shocks, doubled up."""
    n = phi.shape[1]
    step = np.zeros((n, STATES, STATES))
    step[:, :MOST, 0] = phi.T
    step[:, np.arange(STATES - 1), np.arange(1, STATES)] = 1.0
    total = np.einsum("in,jn->nij", shock, shock)
    for _ in range(30):
        total = total + step @ total @ step.transpose(0, 2, 1)
        step = step @ step
    return total.transpose(1, 2, 0)


def kalman(z: np.ndarray, length: np.ndarray, phi: np.ndarray, theta: np.ndarray, beta: np.ndarray) -> dict:
    """Prediction errors ``v`` and variances ``f`` of every model, and the state after its last value.

    ``z`` has one series per column, ``length`` its number of values; entries past it
    get ``v = 0`` and ``f = 1``.  ``phi`` and ``theta`` have :data:`MOST` rows.
    """
    m, n = z.shape
    level, slope = trend_line(phi, beta)
    shock = np.vstack([np.ones(n), theta])
    noise = shock[:-1, None] * shock[None, :-1]
    edge = shock[-1] * shock
    ar = np.vstack([phi, np.zeros(n)])
    a, P = np.zeros((STATES, n)), _start_covariance(phi, shock)
    v, f = np.zeros((m, n)), np.ones((m, n))
    last_a, last_P = np.zeros_like(a), np.zeros_like(P)
    for t in range(m):
        u = z[t] - level - slope * (t + 1)
        v[t], f[t] = u - a[0], P[0, 0]
        gain = P[:, 0] / f[t]
        after = a[1:] + gain[1:] * v[t]
        a = ar * u
        a[:-1] += after
        P_next = np.empty_like(P)
        P_next[:-1, :-1] = P[1:, 1:] - gain[1:, None] * P[None, 0, 1:] + noise
        P_next[-1], P_next[:, -1] = edge, edge
        P = P_next
        ends = length == t + 1
        if ends.any():
            last_a[:, ends], last_P[:, :, ends] = a[:, ends], P[:, :, ends]
    past = np.arange(m)[:, None] >= length
    v[past], f[past] = 0.0, 1.0
    return {"v": v, "f": f, "state": last_a, "state_cov": last_P, "level": level, "slope": slope}


def _from_partial(x: np.ndarray) -> np.ndarray:
    """AR coefficients of partial autocorrelations given on an unbounded scale."""
    r = x / np.sqrt(1.0 + x * x)
    phi = np.zeros_like(r)
    for k in range(len(r)):
        phi[:k] = phi[:k] - r[k] * phi[:k][::-1]
        phi[k] = r[k]
    return phi


def _ar_covariances(x: np.ndarray) -> np.ndarray:
    """Autocovariances, up to lag ``2 * MOST``, of the AR process whose partial autocorrelations ``x`` gives."""
    r = x / np.sqrt(1.0 + x * x)
    cov = np.empty((2 * MOST + 1, x.shape[1]))
    cov[0] = np.prod(1.0 + x * x, axis=0)
    phi, rest = np.zeros_like(r), cov[0].copy()
    for k in range(MOST):
        cov[k + 1] = r[k] * rest + (phi[:k] * cov[1:k + 1][::-1]).sum(axis=0)
        phi[:k] = phi[:k] - r[k] * phi[:k][::-1]
        phi[k] = r[k]
        rest /= 1.0 + x[k] * x[k]
    for k in range(MOST + 1, len(cov)):
        cov[k] = (phi * cov[k - MOST:k][::-1]).sum(axis=0)
    return cov


def _covariances(x: np.ndarray, phi: np.ndarray, shock: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Autocovariances of the ARMA process up to lag ``MOST - 1``; ``pairs`` are those of its MA part."""
    ar = _ar_covariances(x)
    cov = np.stack([pairs[0] * ar[k] + sum(pairs[d] * (ar[k + d] + ar[abs(k - d)]) for d in range(1, STATES))
                    for k in range(MOST)])
    # near the unit circle these sums cancel; there the covariance of the state is added up
    near = np.flatnonzero(~(ar[0] < FAR_FROM_UNIT))
    if len(near):
        state = _start_covariance(phi[:, near], shock[:, near])[:, 0]
        for k in range(MOST):
            cov[k, near] = state[0]
            state = np.vstack([phi[:, near] * state[0] + state[1:], np.zeros(len(near))])
    return cov


def _errors(x: np.ndarray, z: np.ndarray, length: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The scaled prediction errors whose sum of squares is to be least.

    They are those of :func:`kalman`, found with less work: beyond the first values, what the
    AR terms leave depends on the last :data:`MOST` shocks only.  The covariance matrix of all
    values is then a narrow band, which is factorised row by row.
    """
    m, n = z.shape
    with np.errstate(all="ignore"):
        phi, theta = _from_partial(x[:MOST]), -_from_partial(x[MOST:-1])
        level, slope = trend_line(phi, x[-1] * scale)
        shock = np.vstack([np.ones(n), theta])
        weight = shock.copy()  # of the past shocks in a value
        for k in range(1, STATES):
            weight[k] += (phi[:k] * weight[:k][::-1]).sum(axis=0)
        pairs = np.stack([(shock[:STATES - d] * shock[d:]).sum(axis=0) for d in range(STATES)])
        mixed = np.stack([(weight[:STATES - d] * shock[d:]).sum(axis=0) for d in range(STATES)])
        start = _covariances(x[:MOST], phi, shock, pairs)
        u, v, f = np.empty((m, n)), np.empty((m, n)), np.empty((m, n))
        factor = np.zeros((STATES, MOST, n))  # of the last rows: entry d - 1 is the one d columns before the diagonal
        row, line = np.empty((MOST, n)), level.copy()
        for t in range(m):
            line += slope
            np.subtract(z[t], line, out=u[t])
            v[t], f[t] = u[t], start[0] if t < MOST else pairs[0]
            if t >= MOST:
                v[t] -= np.einsum("in,in->n", phi, u[t - MOST:t][::-1])
            wide, own = min(t, MOST), factor[t % STATES]
            for d in range(wide, 0, -1):
                cov = start if t < MOST else mixed if t - d < MOST else pairs
                if d < wide:
                    np.einsum("in,in->n", row[d:wide], factor[(t - d) % STATES, :wide - d], out=row[d - 1])
                    np.subtract(cov[d], row[d - 1], out=row[d - 1])
                else:
                    row[d - 1] = cov[d]
                np.divide(row[d - 1], f[t - d], out=own[d - 1])
            if wide:
                f[t] -= np.einsum("in,in->n", row[:wide], own[:wide])
                v[t] -= np.einsum("in,in->n", own[:wide], v[t - wide:t][::-1])
        for t in range(length.min(), m):
            past = t >= length
            v[t, past], f[t, past] = 0.0, 1.0
        size = np.exp(np.log(np.prod(f, axis=0)) / length / 2.0)
        np.sqrt(f, out=f)
        v /= f
        v *= size
        return v


def fit(series: list[np.ndarray], p: np.ndarray, q: np.ndarray, trend: bool = True, most_steps: int = 60) -> dict:
    """Maximum-likelihood ``phi``, ``theta`` and ``beta`` of every series and its orders ``p, q``.

    ``converged`` tells whether the steps became negligible before ``most_steps``.  A fit
    that reaches the edge of the stationary or invertible region stops there.
    """
    n = len(series)
    length = np.array([len(s) for s in series])
    z = np.zeros((length.max(), n))
    for i, s in enumerate(series):
        z[:len(s), i] = s
    time = np.arange(1.0, len(z) + 1)[:, None] * (np.arange(len(z))[:, None] < length)
    size = np.sqrt((z * z).sum(axis=0) / length)
    scale = np.where(size > 0, size, 1.0) / length
    order = np.arange(MOST)[:, None]
    active = np.vstack([order < p, order < q, np.full((1, n), trend)])
    x = np.zeros((2 * MOST + 1, n))
    if trend:
        x[-1] = (time * z).sum(axis=0) / (time * time).sum(axis=0) / scale
    r = _errors(x, z, length, scale)
    ssr = (r * r).sum(axis=0)
    damp, going, h = np.full(n, 1e-2), np.ones(n, dtype=bool), 1e-6
    H, g = np.zeros((n, len(x), len(x))), np.zeros((n, len(x)))
    steps, tries, moved_on = np.zeros(n, dtype=int), np.zeros(n, dtype=int), np.ones(n, dtype=bool)
    # every model goes at its own pace: one looks for a shorter step while others take their next one
    while True:
        on = np.flatnonzero(going & ~(moved_on & (steps == most_steps)))
        if not len(on):
            break
        new = on[moved_on[on]]
        for few in np.array_split(new, len(new) // FEW + 1):
            # derivatives by differences: every parameter of every model moved a little, all in one run
            which, col = np.nonzero(active[:, few])
            moved = x[:, few[col]].copy()
            moved[which, np.arange(len(col))] += h
            J = np.zeros((len(few), len(x), len(z)))
            if len(col):
                J[col, which] = ((_errors(moved, z[:, few[col]], length[few[col]], scale[few[col]]) - r[:, few[col]]) / h).T
            H[few], g[few] = J @ J.transpose(0, 2, 1), (J @ r[:, few].T[:, :, None])[:, :, 0]
        steps[new] += 1
        tries[new] = 0
        A, diagonal = H[on], np.einsum("nii->ni", H[on])
        np.einsum("nii->ni", A)[:] += damp[on, None] * diagonal + np.where(diagonal > 0, 1e-12 * diagonal, 1.0)
        usable = np.isfinite(A).all(axis=(1, 2)) & np.isfinite(g[on]).all(axis=1)
        step = np.zeros((len(on), len(x)))
        step[usable] = np.linalg.solve(A[usable], -g[on][usable][:, :, None])[:, :, 0]
        tried = x[:, on] + step.T
        r_new = _errors(tried, z[:, on], length[on], scale[on])
        ssr_new = (r_new * r_new).sum(axis=0)
        better = ssr_new < ssr[on]
        i, rest = on[better], on[~better]
        edge = np.abs(tried[:-1, better]).max(axis=0) > NEAR_UNIT
        going[i] = (ssr[i] - ssr_new[better] > 1e-8 * ssr[i]) & ~edge
        x[:, i], r[:, i], ssr[i] = tried[:, better], r_new[:, better], ssr_new[better]
        damp[i] = np.maximum(damp[i] / 10.0, 1e-10)
        damp[rest] *= 10.0
        tries[rest] += 1
        moved_on[on] = better
        going[rest[tries[rest] == MOST_TRIES]] = False  # no step lowers the sum any more
    phi, theta, beta = _from_partial(x[:MOST]), -_from_partial(x[MOST:-1]), x[-1] * scale
    return {"phi": phi, "theta": theta, "beta": beta, "converged": ~going, **likelihood(z, length, phi, theta, beta)}


def likelihood(z: np.ndarray, length: np.ndarray, phi: np.ndarray, theta: np.ndarray, beta: np.ndarray) -> dict:
    """The output of :func:`kalman` with the best ``sigma2`` and the log-likelihood at it."""
    with np.errstate(all="ignore"):
        k = kalman(z, length, phi, theta, beta)
        sigma2 = (k["v"] ** 2 / k["f"]).sum(axis=0) / length
        loglik = -length / 2.0 * (LN2PI + 1.0 + np.log(sigma2)) - np.log(k["f"]).sum(axis=0) / 2.0
    return {**k, "sigma2": sigma2, "loglik": loglik}


def scores(z: np.ndarray, phi: np.ndarray, theta: np.ndarray, beta: float, sigma2: float) -> np.ndarray:
    """Gradient of each value's log density, given the values before it, in ``beta, phi, theta, sigma2``.

    For one series; ``phi`` and ``theta`` have as many entries as the model.
    """
    p, q, m = len(phi), len(theta), len(z)
    size = math.sqrt(float(z @ z) / m) or 1.0
    h = np.array([1e-5 * size / m] + [1e-5] * (p + q))
    at = np.concatenate([[beta], phi, theta])[:, None] + np.hstack([np.diag(h), -np.diag(h)])
    full = np.zeros((2, MOST, at.shape[1]))
    full[0, :p], full[1, :q] = at[1:p + 1], at[p + 1:]
    k = kalman(np.repeat(z[:, None], at.shape[1], axis=1), np.full(at.shape[1], m), full[0], full[1], at[0])
    density = -0.5 * np.log(k["f"]) - k["v"] ** 2 / (2.0 * sigma2 * k["f"])
    moved = (density[:, :len(h)] - density[:, len(h):]) / (2.0 * h)
    here = np.zeros((2, MOST, 1))
    here[0, :p, 0], here[1, :q, 0] = phi, theta
    k = kalman(z[:, None], np.array([m]), here[0], here[1], np.array([beta]))
    in_sigma = -0.5 / sigma2 + k["v"] ** 2 / (2.0 * sigma2 ** 2 * k["f"])
    return np.hstack([moved, in_sigma])
