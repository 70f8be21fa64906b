"""Quarterly workbooks: rows of a sheet turned into a long panel.

``sheet_rows`` holds one row per sheet row as read from the workbooks
(``workbook, sheet, row_no, year_quarter, earn, unemp``).  The earnings and
unemployment series of a workbook live on one sheet; labels are free text
that usually names a quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.periods import quarter_start

MEASURES = ("earn", "unemp")


def parse_quarter(rows: DataFrame, label: str = "year_quarter", out: str = "ts") -> DataFrame:
    """Add the first day of the quarter each row's label names (null if none)."""
    return rows.withColumn(out, quarter_start(label))


def workbook_panel(rows: DataFrame, sheet: str = "Sheet2",
                   measures: tuple[str, ...] = MEASURES, drop_null: bool = False) -> DataFrame:
    """Long panel ``(workbook, series, ts, value, row_no)`` of one sheet.

    Rows whose label is not a quarter (notes, blanks, bad labels) are dropped.
    When a workbook lists a quarter twice, the row with the greatest
    ``row_no`` (the later, corrected copy) wins for every measure.  Null
    values are kept unless ``drop_null``.  The de-duplication is an
    aggregate, so it combines map-side.
    """
    dated = (rows.where(F.col("sheet") == sheet)
             .select("workbook", "row_no", quarter_start("year_quarter").alias("ts"), *measures)
             .where(F.col("ts").isNotNull()))
    latest = (dated.groupBy("workbook", "ts")
              .agg(F.max_by(F.struct("row_no", *measures), F.col("row_no")).alias("r")))
    stacked = latest.select(
        "workbook", "ts", F.col("r.row_no").alias("row_no"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("series"), F.col(f"r.{m}").alias("value"))
                            for m in measures])).alias("m"))
    out = stacked.select("workbook", F.col("m.series").alias("series"), "ts",
                         F.col("m.value").alias("value"), "row_no")
    if drop_null:
        out = out.where(F.col("value").isNotNull())
    return out
