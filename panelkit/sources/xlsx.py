"""Reading worksheets out of a folder of ``.xlsx`` workbooks.

Spark lists and reads the files (``binaryFile``); each workbook is decoded on
an executor by a small helper that opens the zip package, resolves the named
sheet through the workbook relations and reads its cells (shared strings,
inline strings, numbers and booleans).  The first row of the sheet is the
header; every later row becomes one output row numbered from 1, with the
columns of the declared schema taken by header name and cast to their types.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

_CELL = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    for s in book.findall("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            target = targets[s.get(f"{{{NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def sheet_rows(content: bytes, sheet: str) -> list[list]:
    """The cell values of one sheet as a list of rows (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return []
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))
                      for si in sst.findall("m:si", NS)]
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.findall("m:sheetData/m:row", NS):
        cells = {}
        for c in row.findall("m:c", NS):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            elif kind == "b" and v is not None:
                val = v.text == "1"
            elif v is not None and v.text is not None:
                val = v.text if kind == "str" else float(v.text)
            else:
                val = None
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return None
    return value


def read_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of sheet ``sheet`` of every workbook under ``path``.

    Output: ``workbook`` (file path), ``sheet``, ``row_no`` (1-based data row)
    and the fields of ``schema``, matched to header cells by name (a missing
    header gives nulls).  Workbooks without the sheet give no rows.
    """
    out_schema = T.StructType([T.StructField("workbook", T.StringType()),
                               T.StructField("sheet", T.StringType()),
                               T.StructField("row_no", T.IntegerType())] + list(schema.fields))
    fields = list(schema.fields)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for file, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [None if h is None else str(h).strip() for h in rows[0]]
                where = {f.name: header.index(f.name) if f.name in header else None for f in fields}
                for i, row in enumerate(rows[1:], start=1):
                    vals = [_convert(row[where[f.name]] if where[f.name] is not None
                                     and where[f.name] < len(row) else None, f.dataType)
                            for f in fields]
                    out.append([file, sheet, i] + vals)
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(decode, out_schema)


WORKBOOK_SCHEMA = T.StructType([
    T.StructField("Year_Quarter", T.StringType()),
    T.StructField("Earn", T.DoubleType()),
    T.StructField("Unemp", T.DoubleType()),
])


def read_quarterly_workbooks(spark: SparkSession, path: str, sheet: str = "Sheet2") -> DataFrame:
    """Quarterly workbooks in the layout of ``sheet_rows`` (label, earnings, unemployment)."""
    rows = read_workbooks(spark, path, sheet, WORKBOOK_SCHEMA)
    return rows.select("workbook", "sheet", "row_no", F.col("Year_Quarter").alias("year_quarter"),
                       F.col("Earn").alias("earn"), F.col("Unemp").alias("unemp"))
