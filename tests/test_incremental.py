"""Curation laws, quarantine reasons, incremental runs and the streamed panel.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from panelkit.operators import curate
from panelkit.plans import upsert
from panelkit.sources.landed import FETCHES, OBSERVATIONS
from panelkit.streaming import panel_stream

T0 = dt.datetime(2024, 1, 1)


def fetch_rows():
    h = dt.timedelta(hours=1)
    return [
        (1, "A", dt.date(2000, 1, 1), dt.date(2024, 1, 1), T0, "ok", 200, None, "job"),
        (2, "A", dt.date(2000, 1, 1), dt.date(2024, 1, 1), T0 + h, "ok", 200, None, "job"),
        (3, "A", dt.date(2000, 1, 1), dt.date(2024, 1, 1), T0 + 2 * h, "error", 500, "boom", "job"),
        (4, "B", dt.date(2000, 1, 1), dt.date(2024, 1, 1), T0 + h, "ok", 200, None, "job"),
        (5, "B", dt.date(2000, 1, 1), dt.date(2024, 1, 1), T0 + h, "ok", 200, None, "job"),
    ]


def obs_rows():
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 4, 1)
    L = T0 + dt.timedelta(days=1)
    late = T0 + dt.timedelta(days=10)
    return [
        (1, "A", d1, 1.0, L), (1, "A", d2, 2.0, L),
        (1, "A", d2, 2.0, L),                                 # exact copy
        (2, "A", d1, 1.5, L), (2, "A", d2, float("nan"), L),  # revision, parse glitch
        (1, "A", d1, 1.1, late),                              # fetch 1 landed again later
        (3, "A", d1, 9.0, L),                                 # failed fetch
        (9, "A", d1, 9.0, L),                                 # unknown fetch
        (4, "B", d1, 4.0, late), (5, "B", d1, 5.0, L),        # same fetched_at: loaded_at decides
        (4, "Z", d1, 7.0, L),                                 # code differs from its fetch
    ]


def frames(spark):
    return (spark.createDataFrame(obs_rows(), OBSERVATIONS),
            spark.createDataFrame(fetch_rows(), FETCHES))


def as_dict(df):
    return {(r.code, r.ts): (r.value, r.fetch_id, r.n_fetches) for r in df.collect()}


def test_curate_rules(spark):
    obs, fetches = frames(spark)
    got = as_dict(curate.curate_panel(obs, fetches))
    assert got[("A", dt.date(2020, 1, 1))] == (1.5, 2, 2)
    assert got[("A", dt.date(2020, 4, 1))] == (None, 2, 2)
    assert got[("B", dt.date(2020, 1, 1))] == (4.0, 4, 2)
    assert got[("Z", dt.date(2020, 1, 1))] == (7.0, 4, 1)
    assert len(got) == 4


def test_curate_ignores_repeats_and_order(spark):
    obs, fetches = frames(spark)
    base = as_dict(curate.curate_panel(obs, fetches))
    more = obs.unionByName(obs.limit(3)).repartition(7).orderBy("value")
    assert as_dict(curate.curate_panel(more, fetches)) == base


def test_quarantine_reasons_and_multiset_law(spark):
    obs, fetches = frames(spark)
    flagged = curate.quarantine_observations(obs, fetches)
    rej = curate.rejected_rows(flagged).toPandas()
    acc = curate.accepted_rows(flagged).toPandas()
    reasons = sorted(rej.reason)
    assert reasons == ["code_mismatch", "duplicate", "failed_fetch", "nan_value", "unknown_fetch"]
    key = ["fetch_id", "code", "ts", "loaded_at"]
    both = pd.concat([rej.drop(columns="reason"), acc]).sort_values(key).reset_index(drop=True)
    inp = obs.toPandas().sort_values(key).reset_index(drop=True)
    assert both[key].equals(inp[key])


def test_upsert_runs_equal_curation_whatever_the_split(spark):
    obs, fetches = frames(spark)
    want = as_dict(curate.curate_panel(obs, fetches))
    for cuts in ([], [T0 + dt.timedelta(days=2)], [T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=5)],
                 [T0, T0 + dt.timedelta(days=2)]):   # the first run finds nothing landed
        store = tempfile.mkdtemp(prefix="upsert-")
        for c in cuts:
            upsert.upsert_run(spark, store, obs, fetches, until=c)
            upsert.upsert_run(spark, store, obs, fetches, until=c)   # a rerun changes nothing
        upsert.upsert_run(spark, store, obs, fetches)
        got = as_dict(upsert.stored_panel(spark, store))
        assert got == want, cuts


def test_upsert_counts_a_fetch_once_however_its_rows_are_split(spark):
    obs, fetches = frames(spark)
    store = tempfile.mkdtemp(prefix="upsert-")
    # One run per landed fetch; fetch 1 lands again in the last run.
    slices = ["fetch_id = 1 and loaded_at < '2024-01-05'", "fetch_id = 2", "fetch_id in (3, 9)",
              "fetch_id in (4, 5)", "fetch_id = 1 and loaded_at > '2024-01-05'"]
    for run, cond in enumerate(slices):
        assert upsert.merge_batch(spark, store, obs.where(cond), fetches, run)
    assert as_dict(upsert.stored_panel(spark, store)) == as_dict(curate.curate_panel(obs, fetches))


def test_upsert_looks_for_counted_rows_only_in_fetches_that_landed_before(spark):
    day, at = dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)
    fetches = spark.createDataFrame([(n, at, "ok") for n in (1, 2, 3)], "fetch_id long, fetched_at timestamp_ntz, status string")
    store = tempfile.mkdtemp(prefix="upsert-")
    for run, ids in enumerate([(1, 2), (2, 3)]):
        rows = [(n, "A", day, 1.0, at + dt.timedelta(days=run)) for n in ids]
        batch = spark.createDataFrame(rows, "fetch_id long, code string, ts date, value double, loaded_at timestamp_ntz")
        assert upsert.merge_batch(spark, store, batch, fetches, run)
    assert [r.fetch_id for r in spark.read.parquet(f"{upsert.versions(spark, store)[1]}/again").collect()] == [2]
    assert [r.n_fetches for r in upsert.stored_panel(spark, store).collect()] == [3]


def test_upsert_applies_observations_that_land_before_their_fetch_row(spark):
    obs, fetches = frames(spark)
    store = tempfile.mkdtemp(prefix="upsert-")
    upsert.upsert_run(spark, store, obs, fetches.where("fetch_id not in (2, 5)"))
    assert as_dict(upsert.stored_panel(spark, store))[("A", dt.date(2020, 1, 1))] == (1.1, 1, 1)
    upsert.upsert_run(spark, store, obs.limit(0), fetches.where("fetch_id <> 5"))
    upsert.upsert_run(spark, store, obs.limit(0), fetches)
    assert as_dict(upsert.stored_panel(spark, store)) == as_dict(curate.curate_panel(obs, fetches))


def test_upsert_resumes_after_a_stop(spark):
    obs, fetches = frames(spark)
    store = tempfile.mkdtemp(prefix="upsert-")
    upsert.upsert_run(spark, store, obs, fetches, until=T0 + dt.timedelta(days=2))
    # a stopped run: it wrote its rows and a panel, but no mark
    first = upsert.versions(spark, store)[0]
    for table in ("landed", "panel"):
        spark.read.parquet(f"{first}/{table}").limit(1).write.parquet(f"{store}/run-00000001-stopped/{table}")
    assert upsert.merge_batch(spark, store, obs, fetches, 0) is False
    upsert.upsert_run(spark, store, obs, fetches)
    assert as_dict(upsert.stored_panel(spark, store)) == as_dict(curate.curate_panel(obs, fetches))


def test_stream_restart_from_checkpoint(spark):
    obs, fetches = frames(spark)
    src = tempfile.mkdtemp(prefix="stream-src-")
    base = tempfile.mkdtemp(prefix="stream-")
    pdf = obs.toPandas()
    early = pdf[pdf.loaded_at <= T0 + dt.timedelta(days=2)]
    late = pdf[pdf.loaded_at > T0 + dt.timedelta(days=2)]
    spark.createDataFrame(early, OBSERVATIONS).write.parquet(os.path.join(src, "part1"))
    files1 = [f for f in os.listdir(os.path.join(src, "part1")) if f.endswith(".parquet")]
    os.makedirs(os.path.join(src, "in"))
    for f in files1:
        os.link(os.path.join(src, "part1", f), os.path.join(src, "in", "a-" + f))
    q = panel_stream.start_panel_stream(spark, os.path.join(src, "in"), fetches, f"{base}/store",
                                        f"{base}/ckpt")
    q.awaitTermination()
    spark.createDataFrame(late, OBSERVATIONS).write.parquet(os.path.join(src, "part2"))
    for f in os.listdir(os.path.join(src, "part2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, "part2", f), os.path.join(src, "in", "b-" + f))
    q = panel_stream.start_panel_stream(spark, os.path.join(src, "in"), fetches, f"{base}/store",
                                        f"{base}/ckpt")
    q.awaitTermination()
    got = as_dict(upsert.stored_panel(spark, f"{base}/store"))
    assert got == as_dict(curate.curate_panel(obs, fetches))


def test_load_status_stream(spark):
    _, fetches = frames(spark)
    src = tempfile.mkdtemp(prefix="fetch-src-")
    fetches.write.parquet(os.path.join(src, "f"))
    base = tempfile.mkdtemp(prefix="status-")
    assert panel_stream.latest_status(spark, f"{base}/s").count() == 0
    q = panel_stream.start_load_status_stream(spark, os.path.join(src, "f"), f"{base}/s", f"{base}/c")
    q.awaitTermination()
    got = {r.code: r for r in panel_stream.latest_status(spark, f"{base}/s").collect()}
    assert got["A"].status == "error" and got["A"].message == "boom"
    assert got["A"].n_requests == 3 and got["A"].n_errors == 1
    assert got["A"].last_ok_at == T0 + dt.timedelta(hours=1)
    assert got["B"].fetch_id == 5


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_curation_deals_rows_once(spark):
    obs, fetches = frames(spark)
    fetches = fetches.hint("broadcast")
    for job in (curate.curate_panel, curate.current_panel):
        assert len(_shuffles(job(obs, fetches))) == 1


def test_revisions_deal_rows_once(spark):
    obs, fetches = frames(spark)
    fetches = fetches.hint("broadcast")
    assert len(_shuffles(curate.revisions(obs, fetches))) == 1


def test_history_deals_rows_once(spark):
    obs, fetches = frames(spark)
    fetches = fetches.hint("broadcast")
    assert len(_shuffles(curate.panel_history(obs, fetches))) == 1


def test_rows_of_a_busy_code_are_picked_by_many_tasks(spark):
    obs = spark.range(20000).selectExpr("id as fetch_id", "if(id < 19000, 'A', 'B') as code")
    codes = spark.createDataFrame([("A",), ("A",), ("C",)], "code string")
    picked = curate.of_codes(obs.hint("merge"), codes.hint("merge"))
    assert picked.columns == obs.columns and picked.count() == 19000
    assert any("_share" in line for line in _shuffles(picked))


def test_stored_rows_of_a_code_and_year_stay_together(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    obs = spark.createDataFrame([(1, "A", day, 1.0, T0) for day in days], OBSERVATIONS)
    store, setting = tempfile.mkdtemp(), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        upsert.upsert_run(spark, store, obs, frames(spark)[1])
    finally:
        spark.conf.set(setting, before)
    (folder,) = upsert.versions(spark, store).values()
    for table in ("landed", "panel"):
        files = spark.read.parquet(f"{folder}/{table}").selectExpr("input_file_name() as file")
        assert files.count() == 100 and files.distinct().count() == 1
