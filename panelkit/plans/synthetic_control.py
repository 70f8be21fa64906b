"""The synthetic-control job over a table of studies.

The two analyses it reproduces differ only in window length and ridge
penalty, so they are two rows of one ``studies`` table and run in one job.
The study grid is persisted because statuses, the design, the solve and the
paths all read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.operators import synthetic as scm
from panelkit.plans.tables import publish


def synthetic_control(panel: DataFrame, studies: DataFrame, out_dir: str | None = None,
                      ridge: bool = True) -> dict[str, DataFrame]:
    """Weights (with a status per study), actual and synthetic paths, and fit summary."""
    grid = scm.study_grid(panel, studies)
    grid = publish(grid, f"{out_dir}/grid") if out_dir else grid.persist()
    status = scm.study_status(studies, grid)
    weights = scm.solve_weights(scm.donor_design(grid, status), status, ridge=ridge)
    if out_dir:
        weights = publish(weights, f"{out_dir}/weights")
    paths = scm.synthetic_paths(grid, weights)
    if out_dir:
        paths = publish(paths, f"{out_dir}/paths")
    return {"grid": grid, "status": status, "weights": weights, "paths": paths,
            "summary": scm.fit_summary(paths)}
