"""Writing job outputs as tables."""

from __future__ import annotations

import tempfile

from panelkit.plans.tables import publish_all


def test_publish_all_writes_each_table_and_reads_it_back(spark):
    out = tempfile.mkdtemp(prefix="tables-")
    tables = {"evens": spark.range(0, 100, 2), "odds": spark.range(1, 100, 2),
              "empty": spark.range(0)}
    written = publish_all(tables, out, workers=2)
    assert set(written) == set(tables)
    for name, df in tables.items():
        assert sorted(r.id for r in written[name].collect()) == sorted(r.id for r in df.collect())
    assert spark.read.parquet(f"{out}/odds").count() == 50
