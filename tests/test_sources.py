"""Workbook and series-file sources: round trips through files written here.

The workbooks and series files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile


from panelkit.operators import series
from panelkit.sources import workbooks as wb
from panelkit.sources.series_files import read_series_files
from panelkit.sources.xlsx import read_quarterly_workbooks

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
      'package/2006/content-types"><Default Extension="xml" ContentType="application/xml"/></Types>')
BOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="rId1"/><sheet name="Sheet2" sheetId="2" r:id="rId2"/>'
        '</sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')


def sheet_xml(rows):
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')


def write_book(path, sheet2_rows):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml([["other"], ["x"]]))
        z.writestr("xl/worksheets/sheet2.xml", sheet_xml(sheet2_rows))


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    header = ["Year_Quarter", "Earn", "Unemp"]
    write_book(os.path.join(folder, "a.xlsx"),
               [header, ["2012 Q1", 500.5, 7.1], ["2012Q2", None, 7.3], ["Note: text", None, None],
                ["2012 Q5", 1.0, 2.0], ["2012 Q2", 510.0, 7.2]])
    write_book(os.path.join(folder, "b.xlsx"), [header, [" 1999 Q4 ", 300, 5]])
    rows = read_quarterly_workbooks(spark, folder)
    got = sorted((os.path.basename(r.workbook), r.row_no, r.year_quarter, r.earn, r.unemp)
                 for r in rows.collect())
    assert got == [("a.xlsx", 1, "2012 Q1", 500.5, 7.1), ("a.xlsx", 2, "2012Q2", None, 7.3),
                   ("a.xlsx", 3, "Note: text", None, None), ("a.xlsx", 4, "2012 Q5", 1.0, 2.0),
                   ("a.xlsx", 5, "2012 Q2", 510.0, 7.2), ("b.xlsx", 1, " 1999 Q4 ", 300.0, 5.0)]
    panel = wb.workbook_panel(rows).where("series = 'earn'").collect()
    by = {(os.path.basename(r.workbook), r.ts): (r.value, r.row_no) for r in panel}
    assert by[("a.xlsx", dt.date(2012, 4, 1))] == (510.0, 5)
    assert by[("b.xlsx", dt.date(1999, 10, 1))] == (300.0, 1)
    assert len(by) == 3


def test_series_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="series-")
    with open(os.path.join(folder, "GDPX.csv"), "w") as f:
        f.write("observation_date,GDPX\n2015-01-01,100.5\n2015-04-01,.\n2015-07-01,101.0\n")
    with open(os.path.join(folder, "OTHER.csv"), "w") as f:
        f.write("DATE,OTHER\n2015-01-01,3\n")
    got = read_series_files(spark, folder, codes=["GDPX"], start="2015-02-01", fmt="fred_csv")
    assert sorted((r.code, r.ts, r.value) for r in got.collect()) == [
        ("GDPX", dt.date(2015, 4, 1), None), ("GDPX", dt.date(2015, 7, 1), 101.0)]
    pq = os.path.join(folder, "obs.parquet")
    spark.createDataFrame([("A", dt.date(2015, 1, 1), float("nan")), ("B", dt.date(2015, 1, 1), 1.0)],
                          "code string, ts date, value double").write.parquet(pq)
    got = read_series_files(spark, pq, codes=["A"], end="2015-12-31").collect()
    assert [(r.code, r.value) for r in got] == [("A", None)]


def test_to_panel(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0, float("nan")),
                                (dt.date(2020, 4, 1), None, 2.0)], "date date, Earn double, Unemp double")
    got = sorted((r.series, r.ts, r.value) for r in series.to_panel(df, "date", ["Earn", "Unemp"]).collect())
    assert got == [("Earn", dt.date(2020, 1, 1), 1.0), ("Earn", dt.date(2020, 4, 1), None),
                   ("Unemp", dt.date(2020, 1, 1), None), ("Unemp", dt.date(2020, 4, 1), 2.0)]
