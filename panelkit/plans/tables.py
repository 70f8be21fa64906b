"""Writing job outputs as tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later steps start from
    files on the shared storage instead of recomputing the plan, and survive
    the loss of the executors that computed it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_all(tables: dict[str, DataFrame], out_dir: str,
                workers: int = 4) -> dict[str, DataFrame]:
    """Write independent tables as ``<out_dir>/<name>``, several at a time.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run their stages side by side, so small tables do not
    leave most cores idle while one of them is written.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = {name: pool.submit(publish, df, f"{out_dir}/{name}")
                   for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of all files that match ``pattern``, sorted, each once."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted({file.getPath().getParent().toString() for file in files})
