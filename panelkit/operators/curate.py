"""Curation of landed observations into the current panel.

A series is fetched many times: the same ``(code, ts)`` arrives from many
fetches, late periods are revised between fetches, some fetches land twice
and a few rows are exact copies.  The current panel keeps, per ``(code, ts)``,
the row of the latest successful fetch: greatest ``fetched_at``, then
``loaded_at``, then ``fetch_id``.

Plan shape.  The rows of successful fetches are dealt once, by code and year of
``ts`` (:func:`landed_rows`), and reduced where they are: first to one row per
``(code, ts, fetch_id)``, then to one per ``(code, ts)``.  A fetch brings few rows of
a date but many of a year, so rows that are alike travel together and compress
well.  A code fetched very often is spread over as many tasks as it has years.
Nothing is combined before the shuffle: most rows are the only one of their key
in a file, and combining them would only fill the memory of the reading tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANEL_COLUMNS = ["code", "ts", "value", "fetch_id", "fetched_at", "n_fetches"]
CODE_SHARES = 16   # shares of a code's rows when rows are picked by code


def clean_value(col: str | Column = "value") -> Column:
    """A parse glitch stored as NaN becomes SQL null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def ok_fetches(fetches: DataFrame) -> DataFrame:
    """Successful fetches with the columns curation needs."""
    return fetches.where(F.col("status") == "ok").select("fetch_id", "fetched_at")


def landed_rows(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """Observation rows of successful fetches with ``fetched_at`` and ``year``, dealt by code and year; NaN is null.

    Aggregates whose keys include both columns need no other shuffle.
    """
    rows = observations.select("fetch_id", "code", "ts", clean_value("value").alias("value"), "loaded_at")
    return rows.join(ok_fetches(fetches), "fetch_id").withColumn("year", F.year("ts")).repartition("code", "year")


def of_codes(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """The observation rows of the given codes.

    The rows of a code are split by fetch into :data:`CODE_SHARES` shares, so that a code
    fetched very often is not picked by one task.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(CODE_SHARES - 1)))
    wanted = codes.select("code").distinct().withColumn("_share", shares)
    return (observations.withColumn("_share", F.pmod(F.hash("fetch_id"), F.lit(CODE_SHARES)))
            .join(wanted, ["code", "_share"], "left_semi").select(observations.columns))


def curate_panel(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """The current panel with provenance.

    One row per ``(code, ts)`` among observations of fetches with status
    ``ok``: ``value`` (NaN as null, a null kept when it is the latest),
    ``fetch_id`` and ``fetched_at`` of the winning row, and ``n_fetches``, the
    number of distinct fetches that delivered the key.  Rows of unknown or
    failed fetches are left out.  Exact copies and re-landed fetches count
    once.
    """
    # Both aggregates keep structs, so Spark sorts the rows once, for both, and then streams
    # them: no table of keys has to fit in memory.
    per_fetch = (
        landed_rows(observations, fetches).groupBy("code", "year", "ts", "fetch_id", "fetched_at")
        .agg(F.max(F.struct("loaded_at", "value")).alias("last"))
        .select("code", "year", "ts", "fetch_id", "fetched_at", "last.*")
    )
    per_key = (
        per_fetch.groupBy("code", "year", "ts")
        .agg(
            F.max(F.struct("fetched_at", "loaded_at", "fetch_id", "value")).alias("w"),
            F.count(F.lit(1)).cast("int").alias("n_fetches"),
        )
    )
    return per_key.select(
        "code", "ts", F.col("w.value").alias("value"), F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"), "n_fetches")


def current_panel(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """The current panel as ``(code, ts, value)``: the input of panel operators.

    The rows of :func:`curate_panel`, found without counting fetches.
    """
    latest = F.max(F.struct("fetched_at", "loaded_at", "fetch_id", "value")).alias("w")
    return (landed_rows(observations, fetches).groupBy("code", "year", "ts").agg(latest)
            .select("code", "ts", F.col("w.value").alias("value")))


def quarantine_observations(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """Landed observation rows grouped into identical copies, each with a reason.

    Returns one row per distinct landed row with ``copies`` (how many times it
    landed) and ``reason`` (null when the row is acceptable), so accepted and
    rejected outputs both derive from one aggregation.  Reasons, the first
    that applies: ``unknown_fetch``, ``failed_fetch``, ``code_mismatch``,
    ``nan_value``.  Copies beyond the first of an otherwise acceptable row are
    rejected as ``duplicate`` by :func:`rejected_rows`.

    Grouping identical rows aggregates map-side, so a row repeated very many
    times is counted without gathering its copies in one task.
    """
    f = fetches.select("fetch_id", F.col("code").alias("fetch_code"), "status")
    grouped = (
        observations.groupBy("fetch_id", "code", "ts", "value", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    flagged = grouped.join(f, "fetch_id", "left")
    reason = (
        F.when(F.col("status").isNull(), F.lit("unknown_fetch"))
        .when(F.col("status") == "error", F.lit("failed_fetch"))
        .when(~F.col("code").eqNullSafe(F.col("fetch_code")), F.lit("code_mismatch"))
        .when(F.isnan("value"), F.lit("nan_value"))
    )
    return flagged.select("fetch_id", "code", "ts", "value", "loaded_at", "copies",
                          reason.alias("reason"))


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """Every rejected row copy with its reason (input: :func:`quarantine_observations`).

    All copies of a row with a reason are output with it; of k identical
    acceptable rows, k - 1 are output as ``duplicate``.
    """
    n_out = F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    return (
        flagged.where(n_out > 0)
        .select("fetch_id", "code", "ts", "value", "loaded_at",
                F.coalesce("reason", F.lit("duplicate")).alias("reason"),
                F.explode(F.sequence(F.lit(1), n_out.cast("int"))).alias("_copy"))
        .drop("_copy")
    )


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """One copy of every acceptable row (input: :func:`quarantine_observations`)."""
    return (flagged.where(F.col("reason").isNull())
            .select("fetch_id", "code", "ts", "value", "loaded_at"))


def revisions(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """First and current value of every ``(code, ts)`` across successful fetches.

    The first value is that of the earliest fetch (least ``fetched_at``, then
    ``loaded_at``, then ``fetch_id``), the current one that of the latest, as
    in :func:`curate_panel`; NaN is null.  ``revision`` is current minus first
    when both are non-null.  Same plan as the curation itself.
    """
    row = F.struct("loaded_at", "value")
    per_fetch = (landed_rows(observations, fetches).groupBy("code", "year", "ts", "fetch_id", "fetched_at")
                 .agg(F.max(row).alias("last"), F.min(row).alias("first"))
                 .select("code", "year", "ts", "fetch_id", "fetched_at", "last.*",
                         F.col("first.loaded_at").alias("first_loaded_at"), F.col("first.value").alias("first_value")))
    per_key = per_fetch.groupBy("code", "year", "ts").agg(
        F.min(F.struct("fetched_at", F.col("first_loaded_at").alias("loaded_at"), "fetch_id",
                       F.col("first_value").alias("value"))).alias("f"),
        F.max(F.struct("fetched_at", "loaded_at", "fetch_id", "value")).alias("l"),
        F.count(F.lit(1)).cast("int").alias("n_fetches"))
    return per_key.select(
        "code", "ts", F.col("f.value").alias("first_value"), F.col("l.value").alias("value"),
        (F.col("l.value") - F.col("f.value")).alias("revision"), "n_fetches")


def revision_summary(rev: DataFrame) -> DataFrame:
    """Per code: dates, revised dates, mean and largest absolute revision, last revised date.

    A date counts as revised when its first and current values are both
    non-null and differ.  The mean is over the dates fetched more than once; it is
    null if there are none.
    """
    revised = F.col("revision").isNotNull() & (F.col("revision") != 0)
    return rev.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("n_fetches") > 1).alias("n_refetched"),
        F.count_if(revised).alias("n_revised"),
        F.avg(F.when(F.col("n_fetches") > 1, F.abs("revision"))).alias("mean_abs_revision"),
        F.max(F.abs("revision")).alias("max_abs_revision"),
        F.max(F.when(revised, F.col("ts"))).alias("last_revised_ts"))


def panel_history(observations: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every value that each ``(code, ts)`` has had, with the time it was valid.

    At any moment a key has the value of its highest-ranked row (ranked as in
    :func:`curate_panel`) among those landed until then.  One row per longest
    period with one value, null counting as a value: ``version`` from 1,
    ``valid_from`` included, ``valid_to`` excluded and null for the current value.
    The rows valid at a moment are the panel as it was then.

    Rows of a key that landed together are reduced to the one that ranks highest.  A
    key then holds one row per landing, and the windows over it run row by row, so
    even a date fetched very often never has to fit in memory.
    """
    landed = (landed_rows(observations, fetches).groupBy("code", "year", "ts", "loaded_at")
              .agg(F.max(F.struct("fetched_at", "loaded_at", "fetch_id", "value")).alias("best")))
    by_time = Window.partitionBy("code", "year", "ts").orderBy("loaded_at")
    valid = landed.select("code", "year", "ts", "loaded_at", F.max("best").over(by_time)["value"].alias("value"))
    changed = F.lag(F.lit(1)).over(by_time).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(by_time))
    periods = valid.withColumn("_changed", changed).where("_changed")
    return periods.select("code", "ts", F.row_number().over(by_time).alias("version"), "value",
                          F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(by_time).alias("valid_to"))
