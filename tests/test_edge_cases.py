"""Series and tables at the edge: no values, large values, other date ranges, other file layouts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.periods import quarter_start
from panelkit.jobs import streams
from panelkit.operators import arima, comparison, stationarity
from panelkit.operators.auto_arima import ORDERS
from panelkit.session import kernel_partitions


def quarters(n: int) -> list[dt.date]:
    return [dt.date(2000 + i // 4, 1 + 3 * (i % 4), 1) for i in range(n)]


@pytest.fixture(scope="module")
def panel(spark):
    walk = np.cumsum(np.random.default_rng(4).normal(size=80))
    rows = [("small", t, float(v)) for t, v in zip(quarters(80), walk, strict=True)]
    rows += [("large", t, float(v) * 1e12) for t, v in zip(quarters(80), walk, strict=True)]
    rows += [("none", t, None) for t in quarters(5)]
    return spark.createDataFrame(rows, "code string, ts date, value double")


def test_every_series_has_a_row_and_units_do_not_matter(panel):
    tests = {r["code"]: r for r in stationarity.stationarity_tests(panel).collect()}
    assert set(tests) == {"small", "large", "none"}
    assert tests["none"]["adf_statistic"] is None
    assert tests["large"]["adf_statistic"] == pytest.approx(tests["small"]["adf_statistic"], rel=1e-6)
    fits = {r["code"]: r for r in arima.fit_ma1(panel, "code").collect()}
    assert fits["none"]["status"] == "too_short"


def test_every_order_is_tried():
    assert len(ORDERS) == 36


def test_members_keep_their_values_outside_their_own_range(spark):
    days = quarters(4)
    panel = spark.createDataFrame([(c, t, float(i)) for c in "ab" for i, t in enumerate(days)],
                                  "code string, ts date, value double")
    members = spark.createDataFrame(
        [(1, 0, "A", "a", days[0], days[0], days[3]), (1, 1, "\u00a0 B\u00a0", "b", days[0], days[2], days[3])],
        "comparison_id long, position int, label string, code string, base_date date, start_date date, end_date date")
    rows = comparison.align_to_anchor(panel, members).where("position = 1").orderBy("ts").collect()
    assert [r["value"] for r in rows] == [0.0, 1.0, 2.0, 3.0]
    assert {r["series"] for r in rows} == {"B"}


def test_a_label_with_a_line_break_is_no_quarter(spark):
    rows = spark.createDataFrame([("2012 Q1",), ("2012 Q1\n",)], "label string").select(quarter_start("label"))
    assert [r[0] for r in rows.collect()] == [dt.date(2012, 1, 1), None]


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("observations", "fetches"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for stream in (streams.stream_panel, streams.stream_load_status):
        assert sorted(map(str, stream(spark, str(tmp_path)).collect())) == sorted(map(str, stream(spark, sf0001).collect()))


def test_mean_revision_counts_only_dates_fetched_again(spark):
    from panelkit.operators.curate import revision_summary

    rows = [("A", "2024-01-01", 0.0, 1), ("A", "2024-02-01", -3.0, 2), ("A", "2024-03-01", 1.0, 3), ("B", "2024-01-01", 0.0, 1)]
    got = revision_summary(spark.createDataFrame(rows, "code string, ts string, revision double, n_fetches int"))
    assert {r["code"]: (r["n_dates"], r["n_revised"], r["mean_abs_revision"], r["max_abs_revision"]) for r in got.collect()} == \
        {"A": (3, 2, 2.0, 3.0), "B": (1, 0, None, 0.0)}


def test_array_work_is_spread_over_tasks(spark):
    from panelkit.operators.correlogram import kde, series_arrays

    panel = spark.range(4000).selectExpr("cast(id % 40 as string) code", "id ts", "cast(id * id % 101 as double) value")
    for result in (kde(panel, points=5), series_arrays(panel, ["code"])):
        assert result.select(F.spark_partition_id().alias("task")).distinct().count() > 1


def test_arima_fits_are_spread_over_more_tasks_than_cores(spark):
    panel = spark.range(400).selectExpr("id AS code", "DATE'2020-01-01' AS ts", "1.0D AS value")
    tasks = arima.fit_ma1(panel, "code").select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 2 * kernel_partitions(spark)
