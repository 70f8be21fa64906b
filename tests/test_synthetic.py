"""Synthetic-control weights: exact cases, brute force and the study job on built panels."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from panelkit.functions.simplex import simplex_weights
from panelkit.plans.synthetic_control import synthetic_control


def q_of(D, lam=0.0):
    D = np.asarray(D, dtype=float)
    return D.T @ D + lam * np.eye(D.shape[1])


def test_exact_cases():
    donors = np.array([[100, 100], [110, 100], [100, 110]], dtype=float)
    treated = np.array([100, 107.5, 102.5])
    D = treated[:, None] - donors
    Q = q_of(D)
    w = simplex_weights(D)
    assert list(w) == pytest.approx([0.75, 0.25]) and float(w @ Q @ w) == pytest.approx(0, abs=1e-9)
    Q2 = q_of(D, 100.0)
    w2 = simplex_weights(D, 100.0)
    assert list(w2) == pytest.approx([0.625, 0.375]) and float(w2 @ Q2 @ w2) == pytest.approx(56.25)
    D3 = np.array([100, 120, 90.0])[:, None] - donors
    Q3 = q_of(D3)
    w3 = simplex_weights(D3)
    assert list(w3) == pytest.approx([1.0, 0.0]) and float(w3 @ Q3 @ w3) == pytest.approx(200)


def brute(Q, steps=200):
    """Grid search over the simplex for two or three donors."""
    J = len(Q)
    best = np.inf
    for c in itertools.product(range(steps + 1), repeat=J - 1):
        if sum(c) > steps:
            continue
        w = np.array(list(c) + [steps - sum(c)]) / steps
        best = min(best, float(w @ Q @ w))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_weights_reach_the_minimum(seed):
    rng = np.random.default_rng(seed)
    J = 3
    D = rng.normal(size=(int(rng.integers(2, 8)), J)) + rng.normal(size=J)
    lam = float(rng.choice([0.0, 1.0, 100.0]))
    Q = q_of(D, lam)
    w = simplex_weights(D, lam)
    assert w.min() >= 0 and w.sum() == pytest.approx(1.0)
    assert float(w @ Q @ w) <= brute(Q) + 1e-9
    # KKT: the gradient is smallest, and equal, on the support
    g = 2 * Q @ w
    assert g.min() >= g[w > 1e-9].max() - 1e-6


def test_equal_minimisers_give_the_least_norm_in_any_order():
    rng = np.random.default_rng(8)
    assert simplex_weights(np.ones((3, 4))) == pytest.approx([0.25] * 4)
    # donor 3 repeats donor 0: half the weight each is the smallest way to share it
    D = np.array([[1.0, -1.0, 4.0, 1.0]])
    w = simplex_weights(D)
    best = min((np.array([a, b, c, 1 - a - b - c]) for a, b, c in itertools.product(np.arange(0, 1.0001, 0.02), repeat=3)
                if a + b + c <= 1 and abs(a - b + 4 * c + 1 - a - b - c) < 1e-9), key=lambda x: x @ x)
    assert w @ w <= best @ best + 1e-9 and D @ w == pytest.approx(0.0, abs=1e-9)
    D = rng.normal(size=(3, 9))
    order = rng.permutation(9)
    assert simplex_weights(D[:, order]) == pytest.approx(simplex_weights(D)[order], abs=1e-8)


def test_many_donors_and_collinear():
    rng = np.random.default_rng(1)
    D = rng.normal(size=(10, 15))
    D[:, 3] = D[:, 2]
    Q = q_of(D)
    w = simplex_weights(D)
    g = 2 * Q @ w
    assert w.min() >= 0 and w.sum() == pytest.approx(1.0)
    assert g.min() >= g[w > 1e-9].max() - 1e-6


def test_weight_norm_shrinks_with_penalty():
    rng = np.random.default_rng(2)
    D = rng.normal(size=(12, 4))
    norms = [np.linalg.norm(simplex_weights(D, lam)) for lam in (0, 1, 10, 100, 1e4)]
    assert all(a >= b - 1e-9 for a, b in zip(norms, norms[1:]))
    assert simplex_weights(D, 1e8) == pytest.approx(np.full(4, 0.25), abs=1e-4)


def quarters(n, start=dt.date(2010, 1, 1)):
    return [dt.date(start.year + (start.month - 1 + 3 * i) // 12, (start.month - 1 + 3 * i) % 12 + 1, 1)
            for i in range(n)]


def test_study_job_statuses_and_paths(spark):
    ts = quarters(12)
    base = ts[4]
    rows = []
    # every unit is 100 on the base date and treated = 0.75 * d1 + 0.25 * d2,
    # so the indexed fit is perfect
    for i, t in enumerate(ts):
        d1, d2 = 100.0 + (i - 4), 100.0 + 2 * (i - 4)
        rows += [("T", t, 0.75 * d1 + 0.25 * d2), ("D1", t, d1), ("D2", t, d2),
                 ("DN", t, None if i == 2 else d1)]
    panel = spark.createDataFrame(rows, "code string, ts date, value double")
    studies = spark.createDataFrame([
        (1, "T", ["D1", "D2", "T", "D1"], ts[8], 6, 0.0, base, ts[0], ts[-1]),
        (2, "T", ["D1", "MISSING"], ts[8], 6, 0.0, base, ts[0], ts[-1]),
        (3, "T", ["T"], ts[8], 6, 0.0, base, ts[0], ts[-1]),
        (4, "T", ["D1"], dt.date(2000, 1, 1), 6, 0.0, base, ts[0], ts[-1]),
        (5, "T", ["D1", "D2"], ts[8], 6, 50.0, base, ts[0], ts[-1]),
        (6, "T", ["DN", "D2"], ts[8], 8, 0.0, base, ts[0], ts[-1]),
    ], "study_id bigint, treated string, donors array<string>, treatment_date date, n_pre int, "
       "l2 double, base_date date, start_date date, end_date date")
    out = synthetic_control(panel, studies)
    status = {r.study_id: r.status for r in out["status"].collect()}
    assert status == {1: "ok", 2: "missing_series", 3: "no_donors", 4: "no_pre_rows", 5: "ok",
                      6: "ok"}
    w = {(r.study_id, r.donor): r.weight for r in out["weights"].collect()}
    assert w[(1, "D1")] == pytest.approx(0.75, abs=1e-6) and w[(1, "D2")] == pytest.approx(0.25, abs=1e-6)
    assert (2, None) in w and w[(2, None)] is None
    paths = out["paths"].where("study_id = 1").toPandas()
    assert len(paths) == 12 and paths.gap.abs().max() < 1e-6
    assert set(paths[paths.ts < ts[8]].period) == {"pre"}
    summary = {r.study_id: r for r in out["summary"].collect()}
    assert summary[1].pre_rmse == pytest.approx(0, abs=1e-6) and summary[1].n_post == 4
    # study 6: the donor gap at 2010Q3 is filled by position before indexing
    g6 = out["grid"].where("study_id = 6 AND code = 'DN'").toPandas()
    assert g6["index"].notna().all()


STUDY = ("study_id bigint, treated string, donors array<string>, treatment_date date, n_pre int, "
         "l2 double, base_date date, start_date date, end_date date")
