"""Disclosure risk auditing and estimation of withheld yearly trips from the published totals.

Totals constrain cells only within a *slice*: the motive-by-mode grid for one population, region and period.
A slice has at most ``n_motives * n_modes`` cells regardless of table size, so the facts are shuffled once,
by slice, and all iterations then run inside the tasks, vectorised over thousands of slices at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.analytics.selection import filter_matched_facts
from starcube.model import MODE, MOTIVE, PERIOD, SEGMENT_COLUMNS
from starcube.shipping import register_pickle_by_value
from starcube.sources.tables import StarSchema

register_pickle_by_value(__name__)


def audit_disclosure_risk(star: StarSchema) -> DataFrame:
    """Return the round in which each withheld value can be derived, or null if it is never exposed.

    Each round exposes every value that is the only unknown in a complete row or column of the grid.
    """
    solver = partial(
        _compute_exposure_rounds,
        star.dimension(MOTIVE).count(),
        star.dimension(MODE).count(),
    )
    return _solve_slices(
        _get_slices_with_withheld_cells(star),
        solver,
        "fact_id string, exposed_in_round int",
    )


def estimate_by_raking(star: StarSchema, sweeps: int = 20) -> DataFrame:
    """Estimate the withheld interior cells of complete slices by iterative proportional fitting to the totals."""
    n_cells = star.dimension(MOTIVE).count() * star.dimension(MODE).count()
    complete_slices = _get_slices_with_withheld_cells(star).where(
        f"size(cells) >= {n_cells}"
    )
    solver = partial(_rake, star.codes.all_motives, star.codes.all_modes, sweeps)
    return _solve_slices(
        complete_slices, solver, "fact_id string, estimated_trips double"
    )


def _get_slices_with_withheld_cells(star: StarSchema) -> DataFrame:
    # Integer hundredths sum exactly as doubles, so a zero residual has no floating-point error.
    cell_sql = f"struct(fact_id, {MOTIVE.column} AS motive, {MODE.column} AS mode, double(trips_yearly * 100) AS cents)"
    return (
        filter_matched_facts(star.estimates, star, MOTIVE, MODE)
        .groupBy(*SEGMENT_COLUMNS, PERIOD.column)
        .agg(
            F.expr(f"collect_list({cell_sql}) AS cells"),
            F.expr("bool_or(trips_yearly IS NULL) AS has_gaps"),
        )
        .where("has_gaps")
        .select("cells")
    )


def _solve_slices(
    slices: DataFrame, solver: Callable[[pd.DataFrame], pa.RecordBatch], schema: str
) -> DataFrame:
    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = pa.RecordBatch.from_struct_array(
                batch["cells"].flatten()
            ).to_pandas()
            yield solver(
                cells.assign(slice=batch["cells"].value_parent_indices().to_numpy())
            )

    return slices.mapInArrow(solve_batches, schema)


def _assign_group_ids(cells: pd.DataFrame, group_column: str) -> np.ndarray:
    """Return a group ID for each cell, grouping by slice and ``group_column`` (motive or mode)."""
    return cells.groupby(["slice", group_column]).ngroup().to_numpy()


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values`` over each cell's group, aligned with the input."""
    return np.bincount(group_ids, weights=values)[group_ids]


def _compute_exposure_rounds(
    n_motives: int, n_modes: int, cells: pd.DataFrame
) -> pa.RecordBatch:
    constraints = []
    for group_column, member_column, n_members in (
        ("motive", "mode", n_modes),
        ("mode", "motive", n_motives),
    ):
        group_ids = _assign_group_ids(cells, group_column)
        constraints.append(
            (
                group_ids,
                cells.groupby(group_ids)[member_column].transform("nunique").to_numpy()
                == n_members,
            )
        )

    is_withheld = cells["cents"].isna().to_numpy()
    exposure_rounds = np.zeros(len(cells), dtype=np.int32)
    while True:
        is_unknown = is_withheld & (exposure_rounds == 0)
        is_derivable = is_unknown & np.any(
            [
                is_complete & (_sum_by_group(group_ids, is_unknown) == 1)
                for group_ids, is_complete in constraints
            ],
            axis=0,
        )
        if not is_derivable.any():
            break
        exposure_rounds[is_derivable] = exposure_rounds.max() + 1
    nullable_rounds = pa.array(exposure_rounds, mask=exposure_rounds == 0)
    return pa.record_batch(
        {"fact_id": cells["fact_id"], "exposed_in_round": nullable_rounds}
    ).filter(is_withheld)


def _rake(
    all_motives: str, all_modes: str, sweeps: int, cells: pd.DataFrame
) -> pa.RecordBatch:
    is_known = cells["cents"].notna().to_numpy()
    scaled_trips = cells["cents"].fillna(0).to_numpy()
    is_total_motive = (cells["motive"] == all_motives).to_numpy()
    is_total_mode = (cells["mode"] == all_modes).to_numpy()
    needs_estimate = ~(is_known | is_total_motive | is_total_mode)

    constraints = []
    for group_column, is_total in (
        ("motive", is_total_mode),
        ("mode", is_total_motive),
    ):
        group_ids = _assign_group_ids(cells, group_column)
        residual = (
            np.maximum(
                _sum_by_group(
                    group_ids, np.where(is_total, scaled_trips, -scaled_trips)
                ),
                0,
            )
            / 100
        )
        has_total = _sum_by_group(group_ids, is_total & is_known) > 0
        constraints.append(
            (
                group_ids[needs_estimate],
                residual[needs_estimate],
                has_total[needs_estimate],
            )
        )

    estimates = np.ones(needs_estimate.sum())
    for group_ids, residual, has_total in constraints * sweeps:
        group_sums = _sum_by_group(group_ids, estimates)
        np.divide(
            estimates * residual,
            group_sums,
            out=estimates,
            where=has_total & (group_sums > 0),
        )
    return pa.record_batch(
        {
            "fact_id": pa.array(cells["fact_id"]).filter(needs_estimate),
            "estimated_trips": estimates,
        }
    )
