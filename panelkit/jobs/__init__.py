"""Published queries: one function per job, each taking ``(spark, data_dir)``.

The jobs live in the modules of this package by subject: ``core`` (curation,
panel operators, comparisons, workbook series) and the modules added beside it.

``data_dir`` is the folder holding the landed tables (``observations``,
``fetches``, ``series_meta``, ``comparison_members``, ``studies``,
``sheet_rows``; see :mod:`panelkit.sources.landed`).  Each function returns
the job's result as a DataFrame.  Jobs that store tables write them to
``out_dir`` when given, otherwise to a new folder under the session's shared
folder (``spark.checkpoint.dir``).

Some jobs have a reference statement in SQL beside their code
(``<name>.sql`` in this folder), written against the landed tables as views;
:func:`reference_sql` returns it with the shared curated-panel definition
filled in.  The tests run those statements in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Shared common-table expressions, spliced into statements at ``{name}``.
_CTES = {"panel": "current_panel_cte", "workbook": "workbook_series_cte",
         "indexed": "indexed_comparison_cte", "units": "study_units_cte",
         "decompose": "decompose_cte", "acf": "acf_cte"}


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with the shared CTEs expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    for marker, file in _CTES.items():
        text = text.replace("{" + marker + "}", (_HERE / f"{file}.sql").read_text().strip())
    return text


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    shared = set(_CTES.values())
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
