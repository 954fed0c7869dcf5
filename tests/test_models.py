"""Test jobs with no SQL equivalent against brute-force results or their accuracy guarantees."""

from collections import defaultdict

import numpy as np
import pytest

from starcube.cli import get_jobs
from starcube.plans import models, quality_sql
from tests.awkward_data import build_edge_case_tables
from tests.builders import make_stored_fact, write_tables
from tests.comparison import assert_close, sort_rows, collect_sorted, run_sql
from tests.parallel import run_concurrently

ESTIMATES = "(FROM fact_mobility WHERE margin_key = 'EST')"


def run_query(data_dir, query):
    return collect_sorted(run_sql(data_dir, query))


def load_grids(data_dir):
    """Return all motive keys, all mode keys, and a (motive, mode) -> (fact_id, trips) mapping for each slice."""
    motives, modes = (
        [key for (key,) in run_query(data_dir, f"SELECT member_key FROM {table}")]
        for table in ("dim_travel_motives", "dim_travel_modes")
    )
    slices = defaultdict(dict)
    columns = "travel_motive_key, travel_mode_key, fact_id, trips_yearly, population_key, region_key, period_key"
    for motive, mode, fact_id, trips, *slice_key in run_query(
        data_dir, f"SELECT {columns} FROM {ESTIMATES}"
    ):
        if motive in motives and mode in modes:
            slices[tuple(slice_key)][motive, mode] = fact_id, trips
    return motives, modes, slices.values()


def check_withheld_cell_exposure(result, data_dir):
    motives, modes, slices = load_grids(data_dir)
    lines = [[(a, b) for b in modes] for a in motives] + [
        [(a, b) for a in motives] for b in modes
    ]
    expected = []
    for grid in slices:
        complete_lines = [
            set(line) for line in lines if all(cell in grid for cell in line)
        ]
        withheld = {cell for cell, (_, trips) in grid.items() if trips is None}
        iteration = 1
        while exposed := {
            cell
            for line in complete_lines
            if len(line & withheld) == 1
            for cell in line & withheld
        }:
            expected += [(grid[cell][0], iteration) for cell in exposed]
            withheld, iteration = withheld - exposed, iteration + 1
        expected += [(grid[cell][0], None) for cell in withheld]
    assert result == sort_rows(expected)


def check_withheld_cell_raking(result, data_dir):
    motives, modes, slices = load_grids(data_dir)
    inner_cells = [(a, b) for a in motives for b in modes if a != "0000" and b != "V00"]
    cells_by_total = {
        (a, "V00"): [cell for cell in inner_cells if cell[0] == a]
        for a in motives
        if a != "0000"
    }
    cells_by_total |= {
        ("0000", b): [cell for cell in inner_cells if cell[1] == b]
        for b in modes
        if b != "V00"
    }
    expected = []
    for grid in (grid for grid in slices if len(grid) == len(motives) * len(modes)):
        estimates = {cell: 1.0 for cell in inner_cells if grid[cell][1] is None}
        for total_cell, cells in list(cells_by_total.items()) * 20:
            withheld = [cell for cell in cells if cell in estimates]
            estimated_sum = sum(estimates[cell] for cell in withheld)
            if grid[total_cell][1] is not None and estimated_sum:
                remainder = max(
                    grid[total_cell][1] - sum(grid[cell][1] or 0 for cell in cells), 0
                )
                estimates |= {
                    cell: estimates[cell] * float(remainder) / estimated_sum
                    for cell in withheld
                }
        expected += [(grid[cell][0], estimate) for cell, estimate in estimates.items()]
    assert_close(result, sort_rows(expected))


def check_approx_distance_quantiles(result, data_dir):
    groups = run_query(
        data_dir,
        f"""SELECT travel_motive_key, travel_mode_key, period_key, list(distance_yearly) FROM {ESTIMATES}
            WHERE distance_yearly IS NOT NULL GROUP BY ALL""",
    )
    assert [row[:4] for row in result] == [
        (*keys, len(values)) for *keys, values in groups
    ]
    for row, (*_, values) in zip(result, groups):
        for probability, quantile in zip((0.1, 0.5, 0.9), row[4:]):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * len(values) - 1
            )


def check_approx_distinct_cells(result, data_dir):
    exact_rows = run_query(data_dir, quality_sql.EXACT_DISTINCT_CELLS)
    assert [row[:2] for row in result] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(result, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def check_approx_frequent_codes(result, data_dir):
    estimates = {(column, code): n_rows for column, code, n_rows in result}
    assert len(estimates) == len(result)
    for column, code, n_rows, share in run_query(
        data_dir, quality_sql.EXACT_CODE_COUNTS
    ):
        if share >= 0.01 or (column, code) in estimates:
            assert share >= 0.005
            assert abs(estimates.pop((column, code)) - n_rows) <= 0.005 * n_rows / share
    assert not estimates


def load_segment_profiles(data_dir):
    means = run_query(
        data_dir,
        f"""SELECT population_key, region_key, travel_mode_key, avg(trips_yearly) FROM {ESTIMATES}
            WHERE travel_motive_key = '0000' AND travel_mode_key <> 'V00' AND trips_yearly >= 0 GROUP BY ALL""",
    )
    modes = sorted({mode for _, _, mode, _ in means})
    vectors = defaultdict(lambda: np.zeros(len(modes)))
    for population, region, mode, mean in means:
        vectors[population, region][modes.index(mode)] = mean
    return {
        segment: vector / vector.sum()
        for segment, vector in vectors.items()
        if vector.any()
    }


def check_similar_segments(result, data_dir):
    vectors = load_segment_profiles(data_dir)
    neighbours = defaultdict(dict)
    n_hits = 0
    for population, region, neighbour, distance in result:
        neighbours[population, region][neighbour] = distance
    for (population, region), vector in vectors.items():
        exact_distances = {
            r: np.linalg.norm(vector - other)
            for (p, r), other in vectors.items()
            if p == population
        }
        del exact_distances[region]
        actual = neighbours.pop((population, region), {})
        assert len(actual) == min(5, len(exact_distances))
        assert actual == pytest.approx(
            {neighbour: exact_distances[neighbour] for neighbour in actual}
        )
        n_hits += sum(
            distance <= sorted(exact_distances.values())[:5][-1] + 1e-12
            for distance in actual.values()
        )
    assert not neighbours and n_hits >= 0.9 * len(result)


def check_segment_clusters(result, data_dir):
    profiles = load_segment_profiles(data_dir)
    assert [row[:2] for row in result] == sorted(profiles)
    if not result:
        return
    vectors = np.array([profiles[row[:2]] for row in result])
    clusters = np.array([row[2] for row in result])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = [
        vectors[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)
    ]
    distances = np.stack(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[clusters, np.arange(len(result))]
    assert [row[3] for row in result] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-12) >= 0.95
    if len(result) > 100:
        assert (assigned_distances**2).sum() <= 0.3 * (
            (vectors - vectors.mean(axis=0)) ** 2
        ).sum()


def check_impute_missing_trips(result, data_dir):
    expected = run_query(
        data_dir,
        f"""SELECT fact_id, role, trips_yearly,
                   coalesce(avg(seen) OVER (PARTITION BY travel_motive_key, travel_mode_key), avg(seen) OVER ())
            FROM (SELECT *, CASE WHEN trips_yearly IS NULL THEN 'missing' WHEN fact_id[1] IN ('0', '1') THEN 'held_out'
                            END AS role, if(role IS NULL, trips_yearly, NULL) AS seen FROM {ESTIMATES})
            QUALIFY role IS NOT NULL""",
    )
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert all(0 <= predicted < np.inf for *_, predicted in result)
    model_errors, baseline_errors = (
        [
            abs(float(actual) - predicted)
            for _, role, actual, predicted in rows
            if role == "held_out"
        ]
        for rows in (result, expected)
    )
    if len(model_errors) >= 1_000:
        assert np.mean(model_errors) <= 0.8 * np.mean(baseline_errors)


@pytest.fixture(scope="module")
def results(request, spark, data_folders):
    yield from run_concurrently(
        request,
        lambda data, name: collect_sorted(get_jobs()[name](spark, data_folders[data])),
    )


def test_held_out_values_do_not_leak_into_predictions(spark, data_folders, tmp_path):
    facts = build_edge_case_tables()["fact_mobility"]
    for fact in facts:
        if fact["fact_id"][0] in "01" and fact["trips_yearly"] is not None:
            fact["trips_yearly"] += 1_000
    before, after = (
        collect_sorted(
            models.impute_missing_trips(spark, data_dir), "fact_id", "predicted_trips"
        )
        for data_dir in (
            data_folders["awkward"],
            write_tables(tmp_path, fact_mobility=facts),
        )
    )
    assert before == after


def test_similar_segments_recall_when_population_exceeds_leaf_size(spark, tmp_path):
    trips = np.random.default_rng(9).integers(1, 10_000, (3_300, 4))
    facts = [
        make_stored_fact(
            region_key=str(region), travel_mode_key=f"M{mode}", trips_yearly=n_trips
        )
        for (region, mode), n_trips in np.ndenumerate(trips)
    ]
    neighbours = collect_sorted(
        models.similar_segments(spark, write_tables(tmp_path, fact_mobility=facts))
    )
    profiles = trips / trips.sum(axis=1, keepdims=True)
    fifth_nearest = [
        np.sort(np.linalg.norm(profiles - profile, axis=1))[5] for profile in profiles
    ]
    assert len(neighbours) == 5 * len(profiles)
    assert (
        np.mean(
            [
                distance <= fifth_nearest[int(region)] + 1e-12
                for _, region, _, distance in neighbours
            ]
        )
        >= 0.9
    )
