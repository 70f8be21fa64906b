"""Landed series files: observations for chosen codes within a date range.

Two layouts are read.  ``parquet``: the long observation table
``(code, ts, value, ...)``.  ``fred_csv``: one CSV per code named
``<code>.csv`` with a header and two columns, the date and the value, where
``.`` marks a missing figure, as statistics sources publish them.  Both
return ``(code, ts, value)``; the code and date filters are plain predicates,
so Spark pushes them to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.curate import clean_value

CSV_SCHEMA = T.StructType([T.StructField("date", T.StringType()),
                           T.StructField("raw", T.StringType())])


def read_series_files(spark: SparkSession, path: str, codes: list[str] | None = None,
                      start: str | dt.date | None = None, end: str | dt.date | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Observations ``(code, ts, value)`` of ``codes`` with ``start <= ts <= end``."""
    if fmt == "parquet":
        df = spark.read.parquet(path).select("code", "ts", clean_value("value").alias("value"))
    elif fmt == "fred_csv":
        raw = (spark.read.schema(CSV_SCHEMA).option("header", "true")
               .option("pathGlobFilter", "*.csv").csv(path))
        code = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)
        df = raw.select(code.alias("code"), F.try_to_date(F.trim("date")).alias("ts"),
                        F.expr("try_cast(trim(raw) AS DOUBLE)").alias("value"))
        df = df.where(F.col("ts").isNotNull())
    else:
        raise ValueError(f"unknown series file format {fmt!r}")
    if codes is not None:
        df = df.where(F.col("code").isin(list(codes)))
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        df = df.where(F.col("ts") <= F.lit(dt.date.fromisoformat(str(end))))
    return df
