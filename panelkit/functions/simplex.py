"""Weights on the simplex: non-negative, summing to one, closest to a target.

Everything rests on one non-negative least-squares routine.  The weights that
minimise ``|D w|^2 + l2 |w|^2`` are the solution ``u`` of ``min |(D, 1') u - (0, 1)|``
over ``u >= 0``, scaled to sum to one: for any sum ``s`` of ``u`` the first part is
``s^2`` times the objective, so the direction of the best ``u`` is the best ``w``.

Without a penalty several weights can be equally good (more donors than dates,
or donors that are combinations of others).  Those weights form a polytope, and
the one of least ``|w|^2`` is taken: a least-distance problem, which the same
routine solves.  The result therefore does not depend on the donors' order.
"""

from __future__ import annotations

import numpy as np


def nonnegative_least_squares(A: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` minimising ``|A x - b|`` (the active-set method of Lawson and Hanson)."""
    n = A.shape[1]
    x = np.zeros(n)
    used = np.zeros(n, dtype=bool)
    tol = 1e-13 * max(1.0, float(np.abs(A).max(initial=0.0))) * max(1.0, float(np.abs(b).max(initial=0.0)))
    for _ in range(30 * n + 30):
        gain = A.T @ (b - A @ x)
        gain[used] = -np.inf
        j = int(np.argmax(gain))
        if used.all() or gain[j] <= tol:
            break
        used[j] = True
        while True:
            z = np.zeros(n)
            z[used] = np.linalg.lstsq(A[:, used], b, rcond=None)[0]
            low = used & (z <= 0)
            if not low.any():
                break
            # go as far towards z as all entries stay non-negative, then drop those at zero
            room = x[low] / np.maximum(x[low] - z[low], 1e-300)
            x = x + room.min() * (z - x)
            used &= x > 1e-15
            x[~used] = 0.0
            if not used.any():
                break
        if not used.any():
            break
        x = z
    return x


def _least_norm(D: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The weights of least ``|w|^2`` among those with the same ``D w`` as ``w``."""
    A = np.vstack([D, np.ones(D.shape[1])])
    _, size, rows = np.linalg.svd(A)
    rank = int(np.sum(size > 1e-10 * size[0]))
    free = rows[rank:].T  # directions along which D w and the sum stay as they are
    if not free.shape[1]:
        return w
    start = w - free @ (free.T @ w)
    # least |z| with start + free z >= 0
    E = np.vstack([free.T, -start - 1e-13])
    f = np.zeros(len(E))
    f[-1] = 1.0
    r = E @ nonnegative_least_squares(E, f) - f
    if abs(r[-1]) < 1e-12:
        return w
    v = np.clip(start + free @ (-r[:-1] / r[-1]), 0.0, None)
    v /= v.sum()
    same = np.abs(D @ (v - w)).max(initial=0.0) <= 1e-9
    return v if same and v @ v <= w @ w else w


def simplex_weights(D: np.ndarray, l2: float = 0.0) -> np.ndarray:
    """``w >= 0`` with ``sum w = 1`` minimising ``|D w|^2 + l2 |w|^2``; of equals, the least ``|w|``.

    ``D`` has one row per date and one column per donor.
    """
    J = D.shape[1]
    if l2 > 0:
        D = np.vstack([D, np.sqrt(l2) * np.eye(J)])
    D = D / max(float(np.abs(D).max(initial=0.0)), 1e-300)
    target = np.zeros(len(D) + 1)
    target[-1] = 1.0
    u = nonnegative_least_squares(np.vstack([D, np.ones(J)]), target)
    w = u / u.sum()
    return w if l2 > 0 else _least_norm(D, w)
