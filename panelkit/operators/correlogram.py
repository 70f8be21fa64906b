"""Autocorrelation, partial autocorrelation and kernel density per series.

Each series (null values dropped) is gathered once into a sorted value
array by a grouped aggregate; the statistics are then evaluated on that
array with Spark's higher-order functions, inside the JVM.  A series is
bounded by its time span, so the array stays small however many series the
panel holds.  The partial autocorrelation runs the Durbin-Levinson recursion
on the short autocorrelation array as a fold, also in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.stats import Z95
from panelkit.session import kernel_partitions


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def _spread(panel: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Non-null values dealt by series over all cores.

    The arrays are small in bytes but heavy in compute, so merging partitions by size
    would leave the work to one task.  The aggregation by series reuses this shuffle.
    """
    return (panel.where(F.col(value).isNotNull())
            .repartition(kernel_partitions(panel.sparkSession), *keys))


def series_arrays(panel: DataFrame, keys: Sequence[str], time: str = "ts",
                  value: str = "value") -> DataFrame:
    """One row per series: ``y``, its non-null values ordered by time."""
    pts = F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))))
    return (_spread(panel, keys, value).groupBy(*keys).agg(pts.alias("_pts"))
            .select(*keys, F.transform("_pts", lambda p: p["v"]).alias("y")))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def acf_arrays(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n`` and ``r``, the autocorrelations at lags 0 to min(ceil(10 log10 n), n // 2).

    ``r[k] = sum e[t] e[t-k] / sum e[t]^2`` with ``e = y - mean(y)``.  Series
    with fewer than two values or a constant value are dropped.
    """
    n = F.size("y")
    out = (arrays.withColumn("n", n)
           .where((F.col("n") >= 2) & (F.array_min("y") < F.array_max("y")))
           .withColumn("_mean", _sum(F.col("y")) / F.col("n"))
           .withColumn("_e", F.transform("y", lambda x: x - F.col("_mean")))
           .withColumn("_den", F.aggregate("_e", F.lit(0.0), lambda a, x: a + x * x))
           .withColumn("nlags", F.least(F.ceil(F.log10(F.col("n")) * 10).cast("int"),
                                        (F.col("n") / 2).cast("int"))))
    e = F.col("_e")
    r = F.transform(
        F.sequence(F.lit(0), F.col("nlags")),
        lambda k: F.aggregate(F.sequence(k, F.col("n") - 1), F.lit(0.0),
                              lambda acc, i: acc + F.get(e, i) * F.get(e, i - k)) / F.col("_den"))
    return out.withColumn("r", r).drop("_mean", "_e", "_den")


def acf(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
        value: str = "value") -> DataFrame:
    """Autocorrelation by lag with Bartlett's band, one row per series and lag.

    ``band[k] = z * sqrt((1 + 2 * sum_{0<j<k} r[j]^2) / n)``, 0 at lag 0;
    ``lower``/``upper`` are ``acf -/+ band``.
    """
    k = _keys(keys)
    a = acf_arrays(series_arrays(panel, k, time, value), k)
    band = F.transform(
        F.col("r"),
        lambda x, i: F.when(i == 0, F.lit(0.0)).otherwise(
            F.lit(Z95) * F.sqrt((F.lit(1.0) + 2.0 * F.aggregate(
                F.slice(F.col("r"), 2, F.greatest(i - 1, F.lit(0))), F.lit(0.0),
                lambda acc, y: acc + y * y)) / F.col("n"))))
    z = a.select(*k, F.posexplode(F.arrays_zip(F.col("r").alias("r"), band.alias("b"))))
    return z.select(*k, F.col("pos").cast("int").alias("lag"), F.col("col.r").alias("acf"),
                    (F.col("col.r") - F.col("col.b")).alias("lower"),
                    (F.col("col.r") + F.col("col.b")).alias("upper"))


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations ``r[0..K]`` (``pacf[0] = 1``)."""
    K = len(r) - 1
    out = np.full(K + 1, np.nan)
    out[0] = 1.0
    phi = np.zeros(0)
    for k in range(1, K + 1):
        num = r[k] - (phi @ r[k - 1:0:-1] if k > 1 else 0.0)
        den = 1.0 - (phi @ r[1:k] if k > 1 else 0.0)
        if den == 0 or not math.isfinite(den):
            break
        kk = num / den
        phi = np.concatenate([phi - kk * phi[::-1], [kk]])
        out[k] = kk
    return out


def durbin_levinson_expr(r: Column) -> Column:
    """The Durbin-Levinson recursion as a Spark expression over the array ``r``.

    The fold state holds the order-(k-1) coefficients ``phi`` and the partial
    autocorrelations so far; step k appends
    ``kk = (r[k] - sum phi[i] r[k-1-i]) / (1 - sum phi[i] r[i+1])`` and updates
    ``phi[i] <- phi[i] - kk * phi[k-2-i]``.
    """
    empty = F.array().cast("array<double>")
    init = F.struct(empty.alias("phi"), F.array(F.lit(1.0)).alias("out"))

    def step(st, k):
        phi = st["phi"]
        num = F.get(r, k) - F.aggregate(
            F.sequence(F.lit(0), k - 2), F.lit(0.0),
            lambda acc, i: acc + F.coalesce(F.get(phi, i) * F.get(r, k - 1 - i), F.lit(0.0)))
        den = F.lit(1.0) - F.aggregate(
            F.sequence(F.lit(0), k - 2), F.lit(0.0),
            lambda acc, i: acc + F.coalesce(F.get(phi, i) * F.get(r, i + 1), F.lit(0.0)))
        kk = F.when(den != 0, num / den)
        new_phi = F.concat(F.transform(phi, lambda x, i: x - kk * F.get(phi, k - 2 - i)),
                           F.array(kk))
        return F.struct(new_phi.alias("phi"), F.concat(st["out"], F.array(kk)).alias("out"))

    k_max = F.size(r) - 1
    return F.when(k_max >= 1, F.aggregate(F.sequence(F.lit(1), F.greatest(k_max, F.lit(1))),
                                          init, step)["out"]).otherwise(F.array(F.lit(1.0)))


def pacf(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
         value: str = "value") -> DataFrame:
    """Partial autocorrelation by lag (Yule-Walker on the sample ACF), band ``z/sqrt(n)``."""
    k = _keys(keys)
    a = acf_arrays(series_arrays(panel, k, time, value), k)
    z = a.select(*k, "n", F.posexplode(durbin_levinson_expr(F.col("r"))))
    band = F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.lit(Z95) / F.sqrt(F.col("n")))
    return z.select(*k, F.col("pos").cast("int").alias("lag"), F.col("col").alias("pacf"),
                    (F.col("col") - band).alias("lower"), (F.col("col") + band).alias("upper"))


def kde(panel: DataFrame, keys: str | Sequence[str] = "code", value: str = "value",
        points: int = 1000, time: str = "ts") -> DataFrame:
    """Gaussian kernel density of each series' values on an even grid.

    The grid runs from ``min - range/2`` to ``max + range/2`` with ``points``
    points, ends included; the bandwidth is Scott's rule,
    ``h = stddev_samp * n^(-1/5)``.  Series with fewer than two values or no
    spread give no rows.  Each grid point folds over the series' value array
    in the JVM inside the series' own row, so the work is ``points x n`` per
    series with neither a shuffle of pairs nor a copy of the values per point.
    """
    k = _keys(keys)
    stats = (_spread(panel, k, value).groupBy(*k)
             .agg(F.collect_list(value).alias("_e"), F.count(value).alias("_n"),
                  F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                  F.stddev_samp(value).alias("_sd"))
             .where((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")) & (F.col("_sd") > 0)))
    rng = F.col("_hi") - F.col("_lo")
    a, b = F.col("_lo") - rng / 2, F.col("_hi") + rng / 2
    step = (b - a) / float(points - 1)
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda i: F.when(i == points - 1, b).otherwise(i * step + a))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    norm = F.col("_n") * h * math.sqrt(2 * math.pi)
    dens = F.transform(
        F.col("_x"),
        lambda x: F.aggregate("_e", F.lit(0.0),
                              lambda acc, e: acc + F.exp(F.lit(-0.5) * F.pow((x - e) / h, 2))) / norm)
    out = (stats.withColumn("_x", grid).withColumn("_d", dens)
           .select(*k, F.posexplode(F.arrays_zip(F.col("_x").alias("x"), F.col("_d").alias("d")))))
    return out.select(*k, F.col("pos").cast("int").alias("point"), F.col("col.x").alias("x"),
                      F.col("col.d").alias("density"))
