"""Indexed comparisons: several series put on one set of dates and rebased.

A comparison is a list of member series (``comparison_members``).  The
first member, by position, that has data in the comparison's date range is
the anchor: its dates become the comparison's dates, other members are put on
them (absent dates become null, dates the anchor lacks are dropped), gaps are
filled by position and every member is indexed to 100 at the date nearest the
base date.

Members are a small table per comparison but the member table as a whole
grows with the number of comparisons, so no side is forced into a broadcast;
Spark broadcasts by measured size and otherwise shuffles by code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.donor_search import compare_blocks
from panelkit.operators.series import in_range, interpolate, nearest_order
from panelkit.session import ship_package

MEMBER_KEY = ["comparison_id", "position"]
BLOCK_COMPARISONS = 4096   # comparisons that look for a substitute in one task
BLOCK_SERIES = 2048        # series they are compared with there
FEW_COMPARISONS = 256      # comparisons whose dates are counted at once
FEW_SERIES = 512           # series whose dates are counted at once
SUBSTITUTE_SCHEMA = "comparison_id long, area_code string, candidate string, n_dates int"


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per ``(comparison_id, position)``; repeated member rows are copies."""
    return members.dropDuplicates(MEMBER_KEY)


def display_name(label: str = "label", code: str = "code"):
    """The label without surrounding white space; the code when it is null or blank."""
    trimmed = F.regexp_replace(F.col(label), r"(?U)^\s+|\s+\z", "")
    return F.when(trimmed.isNull() | (trimmed == ""), F.col(code)).otherwise(trimmed)


def area_name(name: str):
    """An area's name for comparison: lower case, without surrounding white space."""
    return F.lower(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+\z", ""))


def read_series(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's panel rows within its comparison's inclusive date range.

    Null bounds are open; null values are kept; codes match exactly.
    """
    m = distinct_members(members).select("comparison_id", "position", "code", "start_date",
                                         "end_date")
    return (m.join(panel, "code")
            .where(in_range("ts", "start_date", "end_date"))
            .select("comparison_id", "position", "code", "ts", "value"))


def load_report(panel: DataFrame, members: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per member: ``loaded`` or ``missing``, the observation count, and why.

    A missing member carries the message of its code's latest fetch (by
    ``fetched_at``, then ``fetch_id``), null if the code was never fetched.
    One missing member never affects the others.
    """
    m = distinct_members(members)
    counts = read_series(panel, members).groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("n_obs"))
    last_msg = (fetches.groupBy("code")
                .agg(F.max_by(F.col("message"), F.struct("fetched_at", "fetch_id")).alias("last_message")))
    out = (m.select(*MEMBER_KEY, "code").join(counts, MEMBER_KEY, "left")
           .join(last_msg, "code", "left")
           .withColumn("n_obs", F.coalesce("n_obs", F.lit(0)).cast("long")))
    loaded = F.col("n_obs") > 0
    return out.select(*MEMBER_KEY, "code",
                      F.when(loaded, F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
                      "n_obs", F.when(~loaded, F.col("last_message")).alias("message"))


def load_issues(panel: DataFrame, members: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every missing member (see :func:`load_report`) with its code's latest fetch error.

    ``n_members`` and ``n_missing`` count the members of the comparison, ``n_fetches``
    the fetches of the code.  The error is the latest one, even if a later fetch
    succeeded; its columns are null if there was none.
    """
    report = load_report(panel, members, fetches)
    missing = F.col("status") == "missing"
    counts = report.groupBy("comparison_id").agg(F.count(F.lit(1)).cast("int").alias("n_members"),
                                                 F.count_if(missing).cast("int").alias("n_missing"))
    error = F.struct(F.col("fetch_id").alias("error_fetch_id"), F.col("fetched_at").alias("error_at"),
                     "http_status", "message")
    history = fetches.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max_by(error, F.when(F.col("status") == "error", F.struct("fetched_at", "fetch_id"))).alias("_e"))
    return (report.where(missing).select(*MEMBER_KEY, "code").join(counts, "comparison_id")
            .join(history, "code", "left")
            .select(*MEMBER_KEY, "code", "n_members", "n_missing",
                    F.coalesce("n_fetches", F.lit(0).cast("long")).alias("n_fetches"), "_e.*"))


def most_dates(comparisons: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """For each comparison the series with values on most of its ``days``, the smaller code on a tie.

    Its ``own`` series do not count.  All dates are counted in one matrix product.
    """
    found = []
    if len(comparisons) and len(series):
        area, ids = comparisons["area_code"].iloc[0], comparisons["comparison_id"].to_numpy()
        days = np.unique(np.concatenate(list(comparisons["days"])))
        series = series.sort_values("code")
        for start in range(0, len(series), FEW_SERIES):
            few = series.iloc[start:start + FEW_SERIES]
            codes, day = few["code"].to_numpy(dtype=object), np.concatenate(list(few["days"]))
            number, at = np.repeat(np.arange(len(few)), few["days"].map(len)), np.searchsorted(days, day)
            shared = days[np.minimum(at, len(days) - 1)] == day
            has = np.zeros((len(days), len(few)), dtype=np.float32)
            has[at[shared], number[shared]] = 1.0
            for first in range(0, len(ids), FEW_COMPARISONS):
                some = comparisons.iloc[first:first + FEW_COMPARISONS]
                wanted = np.zeros((len(some), len(days)), dtype=np.float32)
                for i, own_days in enumerate(some["days"]):
                    wanted[i, np.searchsorted(days, own_days)] = 1.0
                counts = wanted @ has
                for i, own in enumerate(some["own"]):
                    at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                    counts[i, at[codes[at] == own]] = 0.0
                best = counts.argmax(axis=1)
                found += [(ids[first + i], area, codes[j], int(counts[i, j])) for i, j in enumerate(best) if counts[i, j] > 0]
    return pd.DataFrame(found, columns=["comparison_id", "area_code", "candidate", "n_dates"])


def substitutes(panel: DataFrame, members: DataFrame, series_meta: DataFrame, areas: DataFrame) -> DataFrame:
    """For every missing member, another series of its area that can stand in for it.

    The member's label names the area (case and outer white space do not matter).
    Candidates are the area's series with the measure of a loaded member that are
    not members themselves; the one with values on most of the comparison's dates
    (``n_dates``) is taken, the smaller code on a tie.  Without one, ``substitute``
    is null and ``n_dates`` 0.  ``panel`` must hold the members and the candidates.
    """
    own = distinct_members(members)
    rows = read_series(panel, members)
    loaded = rows.select(*MEMBER_KEY).distinct()
    missing = own.join(loaded, MEMBER_KEY, "left_anti").select(*MEMBER_KEY, "code", "label")
    catalog = series_meta.select(F.col("code").alias("candidate"), "measure", "area_code")
    measures = (own.join(loaded, MEMBER_KEY).select("comparison_id", F.col("code").alias("candidate"))
                .join(catalog, "candidate").select("comparison_id", "measure").distinct())
    named = areas.select("area_code", area_name("area_name").alias("_area"))
    places = missing.withColumn("_area", area_name("label")).join(named, "_area").select(*MEMBER_KEY, "area_code")
    dates = anchor_dates(rows).groupBy("comparison_id").agg(F.collect_set(F.unix_date("ts")).alias("days"))
    asked = (places.select("comparison_id", "area_code").distinct().join(measures, "comparison_id")
             .join(dates, "comparison_id")
             .join(own.groupBy("comparison_id").agg(F.collect_set("code").alias("own")), "comparison_id"))
    series = (panel.where(F.col("value").isNotNull()).groupBy("code").agg(F.collect_list(F.unix_date("ts")).alias("days"))
              .join(catalog.withColumnRenamed("candidate", "code"), "code"))
    ship_package(panel.sparkSession)
    found = compare_blocks(asked, series, ["area_code", "measure"], ("comparison_id", "code"),
                           (BLOCK_COMPARISONS, BLOCK_SERIES), most_dates, SUBSTITUTE_SCHEMA)
    best = (places.join(found, ["comparison_id", "area_code"]).groupBy(*MEMBER_KEY)
            .agg(F.min(F.struct((-F.col("n_dates")).alias("fewest"), "candidate")).alias("b")))
    return (missing.join(best, MEMBER_KEY, "left")
            .select(*MEMBER_KEY, "code", F.col("b.candidate").alias("substitute"),
                    F.coalesce(-F.col("b.fewest"), F.lit(0)).alias("n_dates")))


def label_series(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Panel rows of catalogued codes with their display name, all dates.

    An inner join: panel codes in no comparison and members without panel
    rows give nothing.
    """
    m = distinct_members(members).select(*MEMBER_KEY, "code", display_name().alias("series"))
    return m.join(panel, "code").select(*MEMBER_KEY, "series", "code", "ts", "value")


def anchor_dates(rows: DataFrame) -> DataFrame:
    """The dates of every comparison: those of its first loaded member (rows: :func:`read_series`)."""
    anchor = rows.groupBy("comparison_id").agg(F.min("position").alias("position"))
    return rows.join(anchor, MEMBER_KEY).select("comparison_id", "ts")


def align_to_anchor(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Every loaded member on the dates of its comparison's anchor.

    Output ``(comparison_id, position, code, series, base_date, ts, value)``;
    ``value`` is null where the member has no panel row on an anchor date.
    Comparisons without a loaded member give no rows.
    """
    rows = read_series(panel, members)
    loaded = rows.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("_n"))
    dates = anchor_dates(rows)
    m = (distinct_members(members)
         .select(*MEMBER_KEY, "code", display_name().alias("series"), "base_date")
         .join(loaded.select(*MEMBER_KEY), MEMBER_KEY))
    grid = m.join(dates, "comparison_id")
    # a member's own date range decides whether it loads, not which of its values exist
    return (grid.join(panel.select("code", "ts", "value"), ["code", "ts"], "left")
            .select(*MEMBER_KEY, "code", "series", "base_date", "ts", "value"))


def to_wide(rows: DataFrame, name: str, value: str, out: str) -> DataFrame:
    """One row per ``(comparison_id, ts)`` with a map from member name to value.

    When two members share a name, the lower position wins; map entries are
    sorted by name so the layout is deterministic.
    """
    best = (rows.groupBy("comparison_id", "ts", name)
            .agg(F.min_by(F.col(value), F.col("position")).alias("_v")))
    return (best.groupBy("comparison_id", "ts")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col(name).alias("k"), F.col("_v").alias("v"))))).alias(out)))


def indexed_comparison(panel: DataFrame, members: DataFrame, scale: float = 100.0) -> DataFrame:
    """Aligned, forward-filled members indexed to ``scale`` at the base date.

    Gaps are filled by position (trailing nulls take the last value, leading
    nulls stay null).  The base is the filled value on the comparison date
    nearest the member's ``base_date`` (tie to the later date); the index is
    null where the value is, and for the whole member when the base is null
    or 0.
    """
    aligned = align_to_anchor(panel, members)
    filled = interpolate(aligned, keys=MEMBER_KEY, flag=None)
    whole = Window.partitionBy(*MEMBER_KEY)
    base = F.min_by(F.col("value"), nearest_order("ts", F.col("base_date"))).over(whole)
    return (filled.withColumn("_base", base)
            .withColumn("index", F.when(F.col("_base") != 0,
                                        F.col("value") / F.col("_base") * F.lit(float(scale))))
            .select(*MEMBER_KEY, "series", "code", "ts", "value", "index"))


def indexed_wide(indexed: DataFrame) -> DataFrame:
    """The index table as one row per comparison and date, with ``n_members``."""
    wide = to_wide(indexed, "series", "index", "indexes")
    n = indexed.groupBy("comparison_id").agg(
        F.countDistinct("position").cast("int").alias("n_members"))
    return wide.join(n, "comparison_id").select("comparison_id", "ts", "indexes", "n_members")


def comparison_latest(indexed: DataFrame) -> DataFrame:
    """Per member, the latest date with a non-null index and that index, ranked.

    ``rank`` orders the members of a comparison by index, highest first,
    nulls last, ties by position.
    """
    last = (indexed.groupBy(*MEMBER_KEY, "series")
            .agg(F.max_by(F.struct(F.col("ts"), F.col("index")),
                          F.when(F.col("index").isNotNull(), F.col("ts"))).alias("_l"),
                 F.count("index").alias("_n")))
    last = last.select(*MEMBER_KEY, "series",
                       F.when(F.col("_n") > 0, F.col("_l.ts")).alias("ts"),
                       F.when(F.col("_n") > 0, F.col("_l.index")).alias("index"))
    w = Window.partitionBy("comparison_id").orderBy(F.col("index").desc_nulls_last(),
                                                    F.col("position"))
    return last.withColumn("rank", F.row_number().over(w).cast("int"))
