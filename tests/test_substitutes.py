"""Substitutes for missing members, on made-up series."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from panelkit.operators import comparison


def test_only_the_best_series_of_a_block_leaves_it(monkeypatch):
    monkeypatch.setattr(comparison, "FEW_SERIES", 2)
    series = pd.DataFrame({"code": ["D", "A", "C", "B"], "days": [[1, 2, 3], [9], [1, 2, 7], [2, 3]]})
    asked = pd.DataFrame({"comparison_id": [1, 2, 3], "area_code": "X", "days": [[1, 2, 3], [1, 2, 3], [5]],
                          "own": [["Z"], ["D"], ["Z"]]})
    found = comparison.most_dates(asked, series).groupby("comparison_id")[["n_dates", "candidate"]].apply(
        lambda g: min((-n, c) for n, c in g.to_numpy()))
    assert dict(found) == {1: (-3, "D"), 2: (-2, "B")}
    assert len(comparison.most_dates(asked, series)) == 4  # one for each comparison and two series, at most


def test_substitute_has_a_value_on_most_dates(spark):
    day = [dt.date(2020, 1 + 3 * i, 1) for i in range(4)]
    panel = spark.createDataFrame([(c, t, v) for c, n in (("L", 4), ("S1", 2), ("S2", 3), ("S3", 3)) for t, v in
                                   [(t, 1.0 if i < n else None) for i, t in enumerate(day)]], "code string, ts date, value double")
    members = spark.createDataFrame([(1, 0, "L", "x", None, None), (1, 1, "M", " NORTH ", None, None), (1, 2, "N", None, None, None)],
                                    "comparison_id long, position int, code string, label string, start_date date, end_date date")
    meta = spark.createDataFrame([("L", "gdp", "A0"), ("S1", "gdp", "A1"), ("S2", "gdp", "A1"), ("S3", "gdp", "A1")],
                                 "code string, measure string, area_code string")
    areas = spark.createDataFrame([("A1", "North")], "area_code string, area_name string")
    got = comparison.substitutes(panel, members, meta, areas).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "M", "S2", 3), (1, 2, "N", None, 0)]
