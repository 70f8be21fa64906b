"""Refits of synthetic-control studies: placebo tests and sensitivity to the set-up.

A synthetic control gives one effect and no error.  Two checks say how much it
is worth.  The placebo test puts every donor in the treated unit's place: the
effect is unusual only if few donors, which had no treatment, show one as large
against their fit.  The sensitivity table refits the study with another window,
another penalty and without each single donor.

Both work on the study grid of :mod:`panelkit.operators.synthetic`.  All refits
of a study share its grid, some hundred dates by a few units, so each study is
one small task (``applyInPandas``) that returns one row per refit; paths and
weights travel as arrays and are laid out by plain selects.  When several
weights are equally good, the one of least sum of squares is taken, so results
do not depend on the order in which a study lists its donors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.simplex import simplex_weights
from panelkit.session import kernel_partitions, ship_package

PERFECT_FIT = 1e-6  # a pre-treatment error below this counts as zero

PLACEBO_SCHEMA = ("study_id long, code string, role string, pre_rmse double, post_rmse double, "
                  "ts array<date>, index array<double>, gap array<double>")
SENSITIVITY_SCHEMA = ("study_id long, n_pre int, l2 double, dropped string, n_pre_used int, "
                      "pre_rmse double, post_mean_gap double, donor array<string>, weight array<double>")


def _rmse(gap: np.ndarray) -> float | None:
    return float(np.sqrt(np.mean(gap * gap))) if len(gap) else None


def _by_study(grid: DataFrame, status: DataFrame, schema: str,
              refit: Callable[[dict], list[list]]) -> DataFrame:
    """Run ``refit`` on every study with status ``ok`` and two donors or more.

    ``refit`` gets the study as arrays: ``ts``, ``window`` and ``post`` by date,
    ``values`` by date and unit, ``codes`` with the treated unit first, and ``l2``.
    """
    donors = grid.groupBy("study_id").agg(
        F.count_distinct(F.when(F.col("role") == "donor", F.col("code"))).alias("_donors"))
    ok = (status.where(F.col("status") == "ok").select("study_id")
          .join(donors.where(F.col("_donors") >= 2), "study_id").select("study_id"))
    rows = (grid.join(ok, "study_id", "left_semi")
            .select("study_id", "code", "role", "ts", "index", "in_window", "l2",
                    (F.col("ts") >= F.col("treatment_date")).alias("post"))
            .repartition(kernel_partitions(grid.sparkSession), "study_id"))
    names = T.StructType.fromDDL(schema).names

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        treated = pdf[pdf["role"] == "treated"].sort_values("ts")
        first = treated["code"].iloc[0]
        codes = [first, *sorted(set(pdf["code"]) - {first})]
        wide = pdf.pivot(index="ts", columns="code", values="index").sort_index()[codes]
        study = {"ts": treated["ts"].to_numpy(), "window": treated["in_window"].to_numpy(dtype=bool),
                 "post": treated["post"].to_numpy(dtype=bool), "values": wide.to_numpy(dtype=float),
                 "codes": codes, "l2": float(pdf["l2"].iloc[0])}
        study_id = pdf["study_id"].iloc[0]
        return pd.DataFrame([[study_id, *row] for row in refit(study)], columns=names)

    ship_package(grid.sparkSession)
    return rows.groupBy("study_id").applyInPandas(kernel, schema)


def placebo_fits(grid: DataFrame, status: DataFrame) -> DataFrame:
    """One row per study and unit: its fit on the other donors, with its path of gaps.

    The treated unit (role ``treated``) is fitted on all donors, each donor (role
    ``placebo``) on the other donors.  ``gap`` is the unit's index minus its
    synthetic index; ``post_rmse`` is null without dates from treatment on.
    """
    def refit(s: dict) -> list[list]:
        out = []
        for unit, code in enumerate(s["codes"]):
            others = [j for j in range(1, len(s["codes"])) if j != unit]
            apart = s["values"][:, [unit]] - s["values"][:, others]
            gap = apart @ simplex_weights(apart[s["window"]], s["l2"])
            out.append([code, "placebo" if unit else "treated", _rmse(gap[s["window"]]), _rmse(gap[s["post"]]),
                        list(s["ts"]), s["values"][:, unit].tolist(), gap.tolist()])
        return out

    return _by_study(grid, status, PLACEBO_SCHEMA, refit)


def placebo_gaps(fits: DataFrame) -> DataFrame:
    """The gap of every study, unit and date."""
    dates = F.arrays_zip("ts", "index", "gap")
    return (fits.select("study_id", "code", "role", F.explode(dates).alias("d"))
            .select("study_id", "code", "role", "d.ts", "d.index", "d.gap"))


def placebo_test(fits: DataFrame) -> DataFrame:
    """Each unit's error after treatment over its error before, and how rare that ratio is.

    ``p_value`` is the share of the study's units whose ratio is at least this
    unit's, itself included.  A perfect fit before treatment has no ratio.
    """
    ratio = F.when(F.col("pre_rmse") >= PERFECT_FIT, F.col("post_rmse") / F.col("pre_rmse"))
    study = Window.partitionBy("study_id")
    as_large = F.count("ratio").over(study.orderBy(F.col("ratio").desc()))  # ties are counted in
    return (fits.select("study_id", "code", "role", "pre_rmse", "post_rmse", ratio.alias("ratio"))
            .withColumn("p_value", F.when(F.col("ratio").isNotNull(), as_large / F.count("ratio").over(study))))


def sensitivity_fits(grid: DataFrame, status: DataFrame, windows: Sequence[int] = (20, 40),
                     penalties: Sequence[float] = (0.0, 100.0)) -> DataFrame:
    """One row per study, window length, penalty and dropped donor (null: none), with weights.

    The window is the latest ``n_pre`` dates before treatment, or all of them if
    there are fewer (``n_pre_used``).  ``post_mean_gap`` is the mean of treated
    minus synthetic index from treatment on.
    """
    def refit(s: dict) -> list[list]:
        apart = s["values"][:, [0]] - s["values"][:, 1:]
        donors = s["codes"][1:]
        before = np.flatnonzero(~s["post"])
        out = []
        for n_pre in windows:
            window = before[-n_pre:]
            for l2 in penalties:
                for left_out in (None, *donors):
                    used = [j for j, code in enumerate(donors) if code != left_out]
                    w = simplex_weights(apart[np.ix_(window, used)], l2)
                    gap = apart[:, used] @ w
                    error = _rmse(gap[window])
                    effect = float(gap[s["post"]].mean()) if s["post"].any() else None
                    out.append([n_pre, l2, left_out, len(window), error if error >= PERFECT_FIT else 0.0,
                                effect, [donors[j] for j in used], w.tolist()])
        return out

    return _by_study(grid, status, SENSITIVITY_SCHEMA, refit)


def sensitivity_weights(fits: DataFrame) -> DataFrame:
    """The donor weights of every refit, one row each."""
    return (fits.select("study_id", "n_pre", "l2", "dropped", F.explode(F.arrays_zip("donor", "weight")).alias("w"))
            .select("study_id", "n_pre", "l2", "dropped", "w.donor", "w.weight"))
