"""Jobs over the current panel, comparisons and workbook series.

Each takes ``(spark, data_dir)`` and returns a DataFrame; see
:mod:`panelkit.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import comparison as cmp
from panelkit.operators import curate, fetch_plan as plan, series
from panelkit.plans.tables import publish, publish_all
from panelkit.session import run_dir
from panelkit.sources import read_table
from panelkit.sources import workbooks as wb

WORKBOOK_KEYS = ["workbook", "series"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def _panel(spark: SparkSession, data_dir: str, codes: DataFrame | None = None) -> DataFrame:
    """The current panel; with ``codes``, only of those codes.

    Restricting to the codes a job references happens before curation, so the
    aggregation (and, for a table partitioned by code, the scan) only touches
    the rows the job needs.
    """
    obs = read_table(spark, data_dir, "observations")
    if codes is not None:
        obs = curate.of_codes(obs, codes)
    return curate.current_panel(obs, read_table(spark, data_dir, "fetches"))


def _quarterly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel restricted to codes catalogued with frequency ``Q``."""
    meta = read_table(spark, data_dir, "series_meta").where(F.col("frequency") == "Q")
    return _panel(spark, data_dir, meta.select("code"))


def _workbook_series(spark: SparkSession, data_dir: str, drop_null: bool = False) -> DataFrame:
    return wb.workbook_panel(read_table(spark, data_dir, "sheet_rows"), drop_null=drop_null)


# --- curation ---------------------------------------------------------------

def curate_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current panel with provenance, written as a table.

    Unknown and failed fetches are quarantined out; per ``(code, ts)`` the
    latest landed row wins (``fetched_at``, then ``loaded_at``, then
    ``fetch_id``), and ``n_fetches`` counts the distinct fetches of the key.
    """
    panel = curate.curate_panel(read_table(spark, data_dir, "observations"),
                                read_table(spark, data_dir, "fetches"))
    return publish(panel, f"{_out(spark, out_dir, 'curate_panel')}/panel")


def quarantine_observations(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Rejected observation rows with their reason; accepted rows go to a clean table."""
    base = _out(spark, out_dir, "quarantine")
    flagged = publish(curate.quarantine_observations(read_table(spark, data_dir, "observations"),
                                                     read_table(spark, data_dir, "fetches")),
                      f"{base}/_flagged")
    written = publish_all({"clean": curate.accepted_rows(flagged),
                           "quarantine": curate.rejected_rows(flagged)}, base)
    return written["quarantine"]


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each series' published figures moved between fetches.

    Per code: dated rows, rows fetched more than once, rows whose first and
    current values differ, the mean and largest absolute revision and the
    latest revised date.
    """
    rev = curate.revisions(read_table(spark, data_dir, "observations"),
                           read_table(spark, data_dir, "fetches"))
    return curate.revision_summary(rev)


def panel_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value each series and date has had and when it was valid, written as a table.

    The rows valid at a moment reproduce the panel that an earlier comparison,
    study or forecast was made from.
    """
    history = curate.panel_history(read_table(spark, data_dir, "observations"),
                                   read_table(spark, data_dir, "fetches"))
    return publish(history, f"{_out(spark, out_dir, 'panel_history')}/history")


def quarterly_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed series, whatever its frequency, by calendar quarter; written as a table."""
    return publish(series.to_quarters(_panel(spark, data_dir)),
                   f"{_out(spark, out_dir, 'quarterly_panel')}/panel")


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges still to fetch so that every comparison and study has its data."""
    needed = plan.needed_ranges(_members(spark, data_dir), read_table(spark, data_dir, "studies"))
    return plan.missing_ranges(needed, read_table(spark, data_dir, "fetches"))


# --- panel operators --------------------------------------------------------

def interpolate_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series filled by position; the end carries the last value forward."""
    return series.interpolate(_panel(spark, data_dir)).select("code", "ts", "value", "filled")


def interpolate_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series filled by position, both ends taking the nearest value."""
    return (series.interpolate(_panel(spark, data_dir), both_ends=True)
            .select("code", "ts", "value", "filled"))


def nearest_observation(spark: SparkSession, data_dir: str, target: str = "2015-01-01") -> DataFrame:
    """Per series, the observation nearest ``target``."""
    return series.nearest_observation(_panel(spark, data_dir), target)


def rebase(spark: SparkSession, data_dir: str, base_date: str = "2015-01-01",
           scale: float = 100.0) -> DataFrame:
    """Every series as an index, ``scale`` at the row nearest ``base_date``."""
    return (series.rebase(_panel(spark, data_dir), base_date, scale=scale)
            .select("code", "ts", "value", "index"))


def slice_dates(spark: SparkSession, data_dir: str, start: str = "2011-03-01",
                end: str | None = None) -> DataFrame:
    """Observations of every series from ``start`` (to ``end``) inclusive."""
    return series.slice_dates(_panel(spark, data_dir), start, end).select("code", "ts", "value")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last date, counts and missing values of every landed series."""
    return series.series_coverage(_panel(spark, data_dir))


def rebase_panel(spark: SparkSession, data_dir: str, base_date: str = "2015-01-01",
                 out_dir: str | None = None) -> DataFrame:
    """Every landed series filled both ways and indexed to 100 at ``base_date``."""
    filled = series.interpolate(_panel(spark, data_dir), both_ends=True, flag=None)
    indexed = series.rebase(filled, base_date).select("code", "ts", "value", "index")
    return publish(indexed, f"{_out(spark, out_dir, 'rebase_panel')}/indexed_panel")


def rolling_stats_panel(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-row mean and sample deviation of every quarterly series."""
    return (series.rolling(_quarterly_panel(spark, data_dir), window)
            .select("code", "ts", "value", "mean", "std"))


def decompose_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive decomposition (period 4) of every quarterly series."""
    return (series.seasonal_decompose(_quarterly_panel(spark, data_dir), 4)
            .select("code", "ts", "value", "trend", "seasonal", "resid"))


# --- comparisons ------------------------------------------------------------

def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comparison_members")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared folder and read back.

    Jobs that read a derived table several times (the panel of the codes a
    set of comparisons or studies references) would otherwise rescan and
    re-curate the observation table once per read; the written table is
    columnar, survives the loss of executors and cuts the lineage.
    """
    return publish(df, f"{run_dir(df.sparkSession, name)}/table")


def _member_panel(spark: SparkSession, data_dir: str, stage: bool = False) -> DataFrame:
    """The current panel of the codes the comparisons reference.

    ``stage`` writes it once for jobs that read it several times.
    """
    panel = _panel(spark, data_dir, _members(spark, data_dir))
    return staged(panel, "member_panel") if stage else panel


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comparison member's observations within its date range."""
    return cmp.read_series(_member_panel(spark, data_dir), _members(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison member: loaded or missing, observation count, last message."""
    return cmp.load_report(_member_panel(spark, data_dir), _members(spark, data_dir),
                           read_table(spark, data_dir, "fetches"))


def comparison_load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comparison's missing members with their latest fetch error."""
    return cmp.load_issues(_member_panel(spark, data_dir), _members(spark, data_dir),
                           read_table(spark, data_dir, "fetches"))


def substitute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in for every missing comparison member: same area, same measure, most dates.

    Only members and series of the named areas are curated.
    """
    members, meta = _members(spark, data_dir), read_table(spark, data_dir, "series_meta")
    areas = read_table(spark, data_dir, "areas")
    named = (areas.select("area_code", cmp.area_name("area_name").alias("_area"))
             .join(members.select(cmp.area_name("label").alias("_area")), "_area", "left_semi"))
    codes = members.select("code").unionByName(meta.join(named, "area_code", "left_semi").select("code"))
    return cmp.substitutes(staged(_panel(spark, data_dir, codes), "substitute_panel"), members, meta, areas)


def label_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of every comparison's catalogued codes with display names."""
    return cmp.label_series(_member_panel(spark, data_dir), _members(spark, data_dir))


def align_to_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded member of a comparison on the dates of its anchor."""
    return (cmp.align_to_anchor(_member_panel(spark, data_dir, stage=True), _members(spark, data_dir))
            .select("comparison_id", "position", "code", "ts", "value"))


def to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comparison as one row per anchor date with a value per member label."""
    aligned = cmp.align_to_anchor(_member_panel(spark, data_dir, stage=True), _members(spark, data_dir))
    return cmp.to_wide(aligned, "series", "value", "values")


def indexed_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index series (100 at the base date) of every comparison's loaded members.

    Writes the index table and the member load report, so a missing member
    is reported while the rest of its comparison is still indexed.
    """
    base = _out(spark, out_dir, "indexed_comparison")
    panel = _member_panel(spark, data_dir, stage=True)
    members = _members(spark, data_dir)
    written = publish_all({
        "load_report": cmp.load_report(panel, members, read_table(spark, data_dir, "fetches")),
        "index": cmp.indexed_comparison(panel, members)}, base)
    return written["index"]


def indexed_comparison_wide(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The comparison index table published wide: one row per comparison and date."""
    base = _out(spark, out_dir, "indexed_comparison_wide")
    indexed = cmp.indexed_comparison(_member_panel(spark, data_dir, stage=True), _members(spark, data_dir))
    return publish(cmp.indexed_wide(indexed), f"{base}/wide")


def comparison_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comparison member's latest index value and date, ranked."""
    indexed = cmp.indexed_comparison(_member_panel(spark, data_dir, stage=True), _members(spark, data_dir))
    return cmp.comparison_latest(indexed)


# --- workbooks --------------------------------------------------------------

def parse_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook row with the first day of the quarter its label names."""
    rows = read_table(spark, data_dir, "sheet_rows")
    return wb.parse_quarter(rows).select("workbook", "sheet", "row_no", "year_quarter", "ts")


def workbook_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every workbook's quarterly sheet as a long earnings/unemployment panel table."""
    return publish(_workbook_series(spark, data_dir),
                   f"{_out(spark, out_dir, 'workbook_panel')}/panel")


def rolling_mean(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-quarter mean of every workbook series."""
    return (series.rolling(_workbook_series(spark, data_dir), window, keys=WORKBOOK_KEYS, std=None)
            .select(*WORKBOOK_KEYS, "ts", "value", "mean"))


def rolling_std(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-quarter sample standard deviation of every workbook series."""
    return (series.rolling(_workbook_series(spark, data_dir), window, keys=WORKBOOK_KEYS, mean=None)
            .select(*WORKBOOK_KEYS, "ts", "value", "std"))


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive decomposition (period 4) of every workbook series."""
    return (series.seasonal_decompose(_workbook_series(spark, data_dir), 4, keys=WORKBOOK_KEYS)
            .select(*WORKBOOK_KEYS, "ts", "value", "trend", "seasonal", "resid"))


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First difference of every workbook series."""
    return (series.difference(_workbook_series(spark, data_dir), keys=WORKBOOK_KEYS)
            .select(*WORKBOOK_KEYS, "ts", "diff"))


def future_periods(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """The next ``steps`` quarter starts after each workbook series' last date."""
    return series.future_periods(_workbook_series(spark, data_dir), WORKBOOK_KEYS, steps)
