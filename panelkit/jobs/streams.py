"""Incremental and streaming curation jobs.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.jobs.core import _out
from panelkit.plans import upsert
from panelkit.sources import read_table
from panelkit.streaming import panel_stream

PANEL_COLUMNS = ["code", "ts", "value", "fetch_id", "fetched_at", "n_fetches"]


def _landed(data_dir: str, name: str) -> str:
    """Where a stream reads a table: a pattern for this one name, as only a pattern may stand for a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel; an empty table if nothing has landed yet."""
    panel = upsert.stored_panel(spark, store)
    if panel is None:
        return spark.createDataFrame([], "code string, ts date, value double, fetch_id bigint, "
                                         "fetched_at timestamp_ntz, n_fetches int")
    return panel.select(*PANEL_COLUMNS)


def upsert_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 runs: int = 4) -> DataFrame:
    """Replay the landed history as ``runs`` upsert runs split by ``loaded_at``.

    Each run merges the observations landed since the previous one into the
    stored panel, as the scheduled job does; the stored table after the last
    run is returned.  Processing a long backfill in runs bounds the work of
    each merge.
    """
    store = _out(spark, out_dir, "upsert_panel")
    obs = read_table(spark, data_dir, "observations")
    fetches = read_table(spark, data_dir, "fetches")
    lo, hi = obs.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is not None:
        step = (hi - lo) / runs
        for i in range(1, runs):
            upsert.upsert_run(spark, store, obs, fetches, until=lo + step * i)
    upsert.upsert_run(spark, store, obs, fetches, until=None)
    return _stored_panel(spark, store)


def stream_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current panel maintained by the observation stream (checkpointed)."""
    base = _out(spark, out_dir, "stream_panel")
    fetches = read_table(spark, data_dir, "fetches")
    q = panel_stream.start_panel_stream(spark, _landed(data_dir, "observations"), fetches,
                                        f"{base}/store", f"{base}/checkpoint")
    q.awaitTermination()
    return _stored_panel(spark, f"{base}/store")


def stream_load_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest request status of every code, maintained from the fetch stream."""
    base = _out(spark, out_dir, "stream_load_status")
    q = panel_stream.start_load_status_stream(spark, _landed(data_dir, "fetches"),
                                              f"{base}/store", f"{base}/checkpoint")
    q.awaitTermination()
    return panel_stream.latest_status(spark, f"{base}/store")
