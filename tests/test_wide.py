"""Wide comparison layouts against their long forms, rebuilt in pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from panelkit.jobs import core
from panelkit.operators import comparison as cmp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_to_wide_matches_long_rows(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    long = cmp.align_to_anchor(core._member_panel(spark, data), core._members(spark, data)).toPandas()
    wide = core.to_wide(spark, data).toPandas()
    want = {}
    for (cid, ts), g in long.sort_values("position").groupby(["comparison_id", "ts"]):
        m = {}
        for row in g.itertuples():
            if row.series not in m:
                m[row.series] = None if pd.isna(row.value) else row.value
        want[(cid, ts)] = m
    got = {(r.comparison_id, r.ts): {k: (None if v is None or pd.isna(v) else v)
                                     for k, v in dict(r.values).items()}
           for r in wide.itertuples()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indexed_wide_matches_index_rows(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    idx = core.indexed_comparison(spark, data).toPandas()
    wide = core.indexed_comparison_wide(spark, data).toPandas()
    n = idx.groupby("comparison_id").position.nunique().to_dict()
    want = {}
    for (cid, ts), g in idx.sort_values("position").groupby(["comparison_id", "ts"]):
        m = {}
        for row in g.itertuples():
            m.setdefault(row.series, None if pd.isna(row.index) else row.index)
        want[(cid, ts)] = (m, n[cid])
    got = {(r.comparison_id, r.ts): ({k: (None if v is None or pd.isna(v) else v)
                                      for k, v in dict(r.indexes).items()}, r.n_members)
           for r in wide.itertuples()}
    assert got.keys() == want.keys()
    for key, (m, nm) in want.items():
        assert got[key][1] == nm
        assert got[key][0].keys() == m.keys()
        for s, v in m.items():
            assert (v is None and got[key][0][s] is None) or got[key][0][s] == pytest.approx(v)
