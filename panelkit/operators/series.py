"""Row-position operators on a long panel ``(keys..., ts, value)``.

Every operator orders each series by ``ts`` inside
``Window.partitionBy(*keys)``, so one shuffle by the series key serves the
whole chain and consecutive windows on the same key reuse that partitioning.
Gaps and windows count rows, not elapsed time, as in the analyses these
operators reproduce; align and fill a panel onto a regular grid first when
elapsed time matters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def to_panel(df: DataFrame, time: str, measures: Sequence[str], keys: Sequence[str] = (),
             series: str = "series", value: str = "value") -> DataFrame:
    """Long panel ``(keys..., series, ts, value)`` from one column per measure.

    ``time`` becomes ``ts``; each measure column becomes the rows of one
    series; NaN becomes null.
    """
    k = list(keys)
    cols = [F.col(m).cast("double").alias(m) for m in measures]
    long = df.select(*k, F.col(time).alias("ts"), *cols).unpivot(
        [*k, "ts"], list(measures), series, "_v")
    return long.select(*k, series, "ts", F.nanvl("_v", F.lit(None).cast("double")).alias(value))


def interpolate(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
                value: str = "value", both_ends: bool = False,
                flag: str | None = "filled") -> DataFrame:
    """Fill nulls on the straight line between neighbours, by row position.

    A null between two non-null values takes the value on the line between
    them, by position.  Trailing nulls take the last non-null value.  Leading
    nulls stay null unless ``both_ends``, when they take the first non-null
    value.  An all-null series stays null.  ``flag`` names a boolean column
    that is true where a null was set (None to omit it).

    The next non-null value comes from a running window in descending order,
    not a frame ending at ``unboundedFollowing``, which would cost quadratic
    time in the series length.
    """
    k = _keys(keys)
    asc = Window.partitionBy(*k).orderBy(F.col(time).asc())
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = (Window.partitionBy(*k).orderBy(F.col(time).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    point = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("pos"),
                                                      F.col(value).alias("v")))
    out = (
        panel.withColumn("_pos", F.row_number().over(asc))
        .withColumn("_prev", F.last(point, ignorenulls=True).over(run_asc))
        .withColumn("_next", F.last(point, ignorenulls=True).over(run_desc))
    )
    line = (F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
            * (F.col("_pos") - F.col("_prev.pos")) / (F.col("_next.pos") - F.col("_prev.pos")))
    fill = F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), line) \
        .when(F.col("_prev").isNotNull(), F.col("_prev.v"))
    if both_ends:
        fill = fill.otherwise(F.col("_next.v"))
    filled = F.coalesce(F.col(value), fill)
    if flag:
        out = out.withColumn(flag, F.col(value).isNull() & filled.isNotNull())
    return out.withColumn(value, filled).drop("_pos", "_prev", "_next")


def nearest_order(time: str | Column, target) -> Column:
    """Sort key that puts the row nearest ``target`` first; a tie goes to the later date."""
    t = F.col(time) if isinstance(time, str) else time
    d = F.datediff(t, _date(target))
    return F.struct(F.abs(d).alias("dist"), (-d).alias("later"))


def nearest_observation(panel: DataFrame, target, keys: str | Sequence[str] = "code",
                        time: str = "ts", value: str = "value") -> DataFrame:
    """Per series, the row whose date is nearest ``target`` (either side, no limit).

    A tie goes to the later date, and the row is chosen by date even when its
    value is null.  ``distance_days`` is the absolute distance.  An aggregate,
    so it combines map-side before the shuffle.
    """
    k = _keys(keys)
    d = F.datediff(F.col(time), _date(target))
    best = F.min_by(F.struct(F.col(time).alias("t"), F.col(value).alias("v"), F.abs(d).alias("dd")),
                    nearest_order(time, target))
    return (panel.groupBy(*k).agg(best.alias("_b"))
            .select(*k, F.col("_b.t").alias(time), F.col("_b.v").alias(value),
                    F.col("_b.dd").cast("int").alias("distance_days")))


def rebase(panel: DataFrame, base_date, keys: str | Sequence[str] = "code", time: str = "ts",
           value: str = "value", scale: float = 100.0, out: str = "index") -> DataFrame:
    """Index every series to ``scale`` at the one row nearest ``base_date``.

    The base is that row's value (tie to the later date), not a yearly mean.
    ``out`` is null where the value is null, and for the whole series when the
    base is null or 0.  ``base_date`` may be a date, an ISO string or a column
    (one base date per row, constant within a series).
    """
    k = _keys(keys)
    whole = Window.partitionBy(*k)
    base = F.min_by(F.col(value), nearest_order(time, base_date)).over(whole)
    return (panel.withColumn("_base", base)
            .withColumn(out, F.when(F.col("_base") != 0,
                                    F.col(value) / F.col("_base") * F.lit(float(scale))))
            .drop("_base"))


def slice_dates(panel: DataFrame, start=None, end=None, time: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end``; a missing bound is open.

    A plain filter, so Spark pushes it to the scan when the panel is read
    from files.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time) >= _date(start))
    if end is not None:
        cond = cond & (F.col(time) <= _date(end))
    return panel.where(cond)


def in_range(time: str | Column, start: str | Column, end: str | Column) -> Column:
    """``start <= ts <= end`` with null bounds open (bounds given as columns)."""
    t = F.col(time) if isinstance(time, str) else time
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (s.isNull() | (t >= s)) & (e.isNull() | (t <= e))


def split_at(panel: DataFrame, treatment_date, time: str = "ts", out: str = "period") -> DataFrame:
    """Label rows ``pre`` (strictly before the treatment date) or ``post``."""
    return panel.withColumn(out, F.when(F.col(time) < _date(treatment_date), F.lit("pre"))
                            .otherwise(F.lit("post")))


def series_coverage(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
                    value: str = "value") -> DataFrame:
    """First and last date, row count, null count and first/last dated value per series."""
    k = _keys(keys)
    has = F.col(value).isNotNull()
    return panel.groupBy(*k).agg(
        F.min(time).alias("first_ts"), F.max(time).alias("last_ts"),
        F.count(F.lit(1)).alias("n_obs"), F.count_if(~has).alias("n_null"),
        F.min(F.when(has, F.col(time))).alias("first_value_ts"),
        F.max(F.when(has, F.col(time))).alias("last_value_ts"),
    )


def difference(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
               value: str = "value", out: str = "diff") -> DataFrame:
    """First difference ``y[t] - y[t-1]``; null on the first row or next to a null."""
    w = Window.partitionBy(*_keys(keys)).orderBy(time)
    return panel.withColumn(out, F.col(value) - F.lag(value).over(w))


def rolling(panel: DataFrame, window: int = 12, keys: str | Sequence[str] = "code",
            time: str = "ts", value: str = "value", mean: str | None = "mean",
            std: str | None = "std") -> DataFrame:
    """Trailing mean and sample standard deviation over ``window`` rows.

    Both are null unless all ``window`` rows exist and are non-null.
    """
    w = (Window.partitionBy(*_keys(keys)).orderBy(time)
         .rowsBetween(-(window - 1), Window.currentRow))
    full = F.count(value).over(w) == window
    out = panel
    if mean:
        out = out.withColumn(mean, F.when(full, F.avg(value).over(w)))
    if std:
        out = out.withColumn(std, F.when(full, F.stddev_samp(value).over(w)))
    return out


def seasonal_decompose(panel: DataFrame, period: int = 4, keys: str | Sequence[str] = "code",
                       time: str = "ts", value: str = "value") -> DataFrame:
    """Classical additive decomposition into ``trend``, ``seasonal`` and ``resid``.

    The trend is a centred moving average (half weights at both ends for an
    even period).  The seasonal effect is the per-phase mean of
    ``value - trend`` minus the mean of the phase means, the phase being the
    zero-based row position modulo ``period``.  A series with a null value or
    fewer than two full cycles gets null components.  All windows share the
    series partitioning, so the operator costs one shuffle.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(time)
    whole = Window.partitionBy(*k)
    half = period // 2
    if period % 2 == 0:
        terms = [F.lag(value, half).over(w) * 0.5, F.lead(value, half).over(w) * 0.5]
        terms += [F.lag(value, i).over(w) for i in range(1, half)]
        terms += [F.lead(value, i).over(w) for i in range(1, half)]
    else:
        terms = [F.lag(value, i).over(w) for i in range(1, half + 1)]
        terms += [F.lead(value, i).over(w) for i in range(1, half + 1)]
    total = F.col(value)
    for t in terms:
        total = total + t
    ok = (F.count(F.lit(1)).over(whole) >= 2 * period) & \
         (F.count(value).over(whole) == F.count(F.lit(1)).over(whole))
    out = (panel.withColumn("_phase", (F.row_number().over(w) - 1) % period)
           .withColumn("trend", F.when(ok, total / float(period))))
    detr = F.col(value) - F.col("trend")
    means = [F.avg(F.when(F.col("_phase") == p, detr)).over(whole) for p in range(period)]
    for p, m in enumerate(means):
        out = out.withColumn(f"_pm{p}", m)
    centre = sum((F.col(f"_pm{p}") for p in range(period)), F.lit(0.0)) / float(period)
    phase_mean = F.element_at(F.array(*[F.col(f"_pm{p}") for p in range(period)]),
                              (F.col("_phase") + 1).cast("int"))
    out = out.withColumn("seasonal", F.when(ok, phase_mean - centre))
    out = out.withColumn("resid", F.col(value) - F.col("trend") - F.col("seasonal"))
    return out.drop("_phase", *[f"_pm{p}" for p in range(period)])


def to_quarters(panel: DataFrame, keys: str | Sequence[str] = "code", time: str = "ts",
                value: str = "value") -> DataFrame:
    """Any series, daily to annual, as one row per calendar quarter in which it has rows.

    ``value`` is the plain mean of the quarter's non-null values (null if there
    are none) and ``n_values`` counts them.  Rows are dated by the quarter's first
    day.  Quarters without rows are not added and nothing is filled, so an annual
    series keeps one row a year.
    """
    k = _keys(keys)
    quarter = F.trunc(time, "quarter")
    return (panel.groupBy(*k, quarter.alias("_quarter"))
            .agg(F.avg(value).alias(value), F.count(value).cast("int").alias("n_values"))
            .select(*k, F.col("_quarter").alias(time), value, "n_values"))


_PERIOD_UNIT = {1: "month", 3: "quarter", 12: "year"}


def future_periods(panel: DataFrame, keys: str | Sequence[str] = "code", steps: int = 20,
                   months: int = 3, label: str = "start", time: str = "ts") -> DataFrame:
    """The next ``steps`` periods after each series' last date, as ``(keys, step, ts)``.

    Periods are ``months`` long (1, 3 or 12).  ``label="start"`` dates each
    period by its first day, ``label="end"`` by its last day; step 1 is the
    period after the one holding the last date.
    """
    k = _keys(keys)
    last = panel.groupBy(*k).agg(F.max(time).alias("_last"))
    start = F.add_months(F.trunc("_last", _PERIOD_UNIT[months]), F.col("step") * months)
    ts = start if label == "start" else F.date_sub(F.add_months(start, months), 1)
    return (last.select(*k, "_last", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
            .select(*k, "step", ts.alias(time)))
