"""Incremental maintenance of the stored current panel.

Every run merges newly landed observations into the stored panel and writes the
result as a new version, a folder ``run-<run>-<attempt>`` with these tables:

``landed``  the run's rows, one per ``(code, ts, fetch_id)``, without those of failed fetches
``again``   the fetches among them of which an earlier run has merged rows (not in the first version)
``panel``   the current panel after the run
``mark``    one row with the time up to which the run read, written last

A version counts once its mark is there.  A run stopped half-way thus leaves nothing
visible, and running it again starts from the last whole version.  The same merge
serves micro-batches of a stream, with the batch id as the run id.

``n_fetches`` stays exact because a run counts only keys that no earlier run has
landed.  Observations may land before the row of their fetch does: they wait in
``landed`` without a ``fetched_at``, and every later run tries them again.

Ranking is by ``fetched_at``, then ``loaded_at``, then ``fetch_id``, so the result does
not depend on the order or grouping in which rows arrive.

Rows are dealt by code and year of ``ts``, as in :mod:`panelkit.operators.curate`.

Readers need the panel of the last version and the landed keys of all; older panels
may be deleted at any time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.curate import clean_value
from panelkit.plans.tables import folders_with, publish

KEY = ["code", "ts", "fetch_id"]
RANKED = ["fetched_at", "loaded_at", "fetch_id", "value"]


def versions(spark: SparkSession, store: str) -> dict[int, str]:
    """Run id -> folder of every whole version, oldest first."""
    marked = folders_with(spark, f"{store}/run-*/mark/part-*")
    found = {int(f.rsplit("/run-", 1)[1].split("-")[0]): f.removesuffix("/mark") for f in marked}
    return dict(sorted(found.items()))


def stored_panel(spark: SparkSession, store: str) -> DataFrame | None:
    """The panel as of the last whole version (None before the first one)."""
    done = versions(spark, store)
    return spark.read.parquet(f"{done[max(done)]}/panel") if done else None


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, fetches: DataFrame, run: int,
                until: dt.datetime | None = None) -> bool:
    """Merge landed observation rows ``batch`` into the stored panel as run ``run``.

    Returns False (and changes nothing) when the run has been merged before.
    Rows of failed fetches are skipped and NaN becomes null.  ``until`` is the time up to
    which the batch was read; without it, the latest ``loaded_at`` found.
    """
    done = versions(spark, store)
    if run in done:
        return False
    version = f"{store}/run-{run:08d}-{uuid.uuid4().hex[:8]}"
    rows = batch.select(*KEY, clean_value("value").alias("value"), "loaded_at")
    if done:
        last = spark.read.parquet(f"{done[max(done)]}/landed")
        rows = rows.unionByName(last.where("fetched_at is null").select(rows.columns))
    (rows.join(fetches.select("fetch_id", "fetched_at", "status"), "fetch_id", "left")
     .where("status is null or status = 'ok'")
     .withColumn("year", F.year("ts")).repartition("code", "year")
     .groupBy("code", "year", "ts", "fetch_id", "fetched_at").agg(F.max(F.struct("loaded_at", "value")).alias("last"))
     .select(*KEY, "fetched_at", "last.*")
     .write.parquet(f"{version}/landed"))
    landed = spark.read.parquet(f"{version}/landed")

    ranked = landed.where("fetched_at is not null")
    best = F.struct(*RANKED).alias("best")
    parts = ranked.select("code", "ts", best, F.lit(1).alias("n"))
    if done:
        # most fetches land in one run; only the rows of the others can have been counted before
        earlier = spark.read.parquet(*(f"{folder}/landed" for folder in done.values())).where("fetched_at is not null")
        again = publish(ranked.select("fetch_id").distinct().join(earlier.select("fetch_id").distinct(), "fetch_id"),
                        f"{version}/again")
        added = (ranked.join(again, "fetch_id", "left_semi").select(KEY)
                 .join(earlier.join(again, "fetch_id", "left_semi"), KEY, "left_anti"))
        panel = spark.read.parquet(f"{done[max(done)]}/panel")
        parts = (ranked.join(again.withColumn("_again", F.lit(True)), "fetch_id", "left")
                 .select("code", "ts", best, F.when(F.col("_again"), 0).otherwise(1).alias("n"))
                 .unionByName(added.select("code", "ts", F.lit(1).alias("n")), allowMissingColumns=True)
                 .unionByName(panel.select("code", "ts", best, F.col("n_fetches").alias("n"))))
    (parts.withColumn("year", F.year("ts")).repartition("code", "year").groupBy("code", "year", "ts")
     .agg(F.max("best").alias("best"), F.sum("n").cast("int").alias("n_fetches"))
     .select("code", "ts", *(F.col(f"best.{c}").alias(c) for c in RANKED), "n_fetches")
     .write.parquet(f"{version}/panel"))

    until_found = F.lit(until).cast("timestamp_ntz") if until else F.max("loaded_at")
    landed.agg(until_found.alias("until")).coalesce(1).write.parquet(f"{version}/mark")
    return True


def upsert_run(spark: SparkSession, store: str, observations: DataFrame, fetches: DataFrame,
               until: dt.datetime | None = None) -> bool:
    """One run of the upsert job: merge the observations landed since the last run.

    Rows at the last mark are read again, as more of them may have landed since; those
    already merged are recognised by their keys.  With ``until``, later rows are left to
    the next run.
    """
    done = versions(spark, store)
    batch = observations
    if done:
        mark = spark.read.parquet(*(f"{folder}/mark" for folder in done.values())).agg(F.max("until")).first()[0]
        if mark is not None:
            batch = batch.where(F.col("loaded_at") >= F.lit(mark))
    if until is not None:
        batch = batch.where(F.col("loaded_at") <= F.lit(until))
    return merge_batch(spark, store, batch, fetches, max(done, default=-1) + 1, until)
