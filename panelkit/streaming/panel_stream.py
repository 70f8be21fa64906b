"""Streaming maintenance of the current panel and of fetch status per code.

``stream_panel`` reads landed observation files as a stream and merges every
micro-batch into the stored panel with :func:`panelkit.plans.upsert.merge_batch`,
using the batch id as the run id.  Spark's checkpoint records which files each
batch consumed, and a batch replayed after a failure finds its version and is
skipped, so a restart from the checkpoint neither loses nor double counts.
Late rows (landed days after their fetch) are simply merged: ranking by
``fetched_at``, ``loaded_at`` and ``fetch_id`` decides, not arrival order.

``stream_load_status`` is a stateful streaming aggregation per code over the
fetch stream; the state lives in the checkpoint, and every micro-batch
publishes the complete status table as a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import upsert
from panelkit.sources.landed import FETCHES, OBSERVATIONS
from panelkit.plans.tables import folders_with, publish

STATUS = ("code string, fetch_id bigint, fetched_at timestamp_ntz, status string, http_status int, "
          "message string, n_requests bigint, n_errors bigint, last_ok_at timestamp_ntz")


def start_panel_stream(spark: SparkSession, source_dir: str, fetches: DataFrame, store: str,
                       checkpoint: str, pattern: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Start the panel stream over the observation files in ``source_dir``.

    ``pattern`` restricts the files read (a glob such as ``observations*.parquet``);
    ``files_per_batch`` bounds the size of a micro-batch.  With
    ``available_now`` the query processes what has landed and stops.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(batch.sparkSession, store, batch, fetches, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def load_status_aggregate(fetch_stream: DataFrame) -> DataFrame:
    """Latest request status per code, with request and error counts."""
    last = F.max(F.struct("fetched_at", "fetch_id", "status", "http_status", "message"))
    return fetch_stream.groupBy("code").agg(
        last.alias("_l"), F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).cast("long").alias("n_errors"),
        F.max(F.when(F.col("status") == "ok", F.col("fetched_at"))).alias("last_ok_at"))


def start_load_status_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                             pattern: str | None = None, available_now: bool = True):
    """Start the load-status stream over the fetch files in ``source_dir``."""
    reader = spark.readStream.schema(FETCHES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    agg = load_status_aggregate(reader.parquet(source_dir))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("code", F.col("_l.fetch_id").alias("fetch_id"),
                           F.col("_l.fetched_at").alias("fetched_at"),
                           F.col("_l.status").alias("status"),
                           F.col("_l.http_status").alias("http_status"),
                           F.col("_l.message").alias("message"), "n_requests", "n_errors",
                           "last_ok_at")
        publish(out, f"{store}/status/batch-{batch_id:08d}")

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_status(spark: SparkSession, store: str) -> DataFrame:
    """The status table of the latest micro-batch written in full; empty before the first one."""
    written = folders_with(spark, f"{store}/status/batch-*/_SUCCESS")
    return spark.read.schema(STATUS).parquet(written[-1]) if written else spark.createDataFrame([], STATUS)
