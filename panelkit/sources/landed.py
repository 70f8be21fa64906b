"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps the job independent of what a writer
happened to infer, lets Spark prune columns at the scan, and fails early when
a landed file changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AREAS = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

SERIES_META = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("seasonal_adjustment", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("requested_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("client", T.StringType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("ts", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

COMPARISON_MEMBERS = T.StructType([
    T.StructField("comparison_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("base_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

STUDIES = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("treated", T.StringType()),
    T.StructField("donors", T.ArrayType(T.StringType())),
    T.StructField("treatment_date", T.DateType()),
    T.StructField("n_pre", T.IntegerType()),
    T.StructField("l2", T.DoubleType()),
    T.StructField("base_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("year_quarter", T.StringType()),
    T.StructField("earn", T.DoubleType()),
    T.StructField("unemp", T.DoubleType()),
])

SCHEMAS = {
    "areas": AREAS,
    "series_meta": SERIES_META,
    "fetches": FETCHES,
    "observations": OBSERVATIONS,
    "comparison_members": COMPARISON_MEMBERS,
    "studies": STUDIES,
    "sheet_rows": SHEET_ROWS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema.

    A table is either ``<name>.parquet`` (a file or a folder of part files)
    inside ``data_dir``.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
