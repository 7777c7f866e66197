"""Test trip repair by injecting synthetic faults into clean trips."""

import json
import math
from itertools import pairwise

import numpy as np
import pytest

from hextrail.models.context import ContextModel
from hextrail.models.repair import repair_spikes
from hextrail.operators.trip_reports import find_swapped_axes
from hextrail.operators.trips import valid_trips
from hextrail.plans import imputation, inputs
from hextrail.plans.inputs_sql import DISTINCT_TRIPS, parse_polylines_sql
from tests import brute_force
from tests.support import fetch_sql_rows

METRES_PER_DEGREE = np.array([111320 * 0.753, 111320])


def _trips(tables: str) -> dict[int, np.ndarray]:
    rows = fetch_sql_rows(
        tables,
        f"SELECT trip_id, polyline FROM {parse_polylines_sql(DISTINCT_TRIPS)} WHERE status = 'valid'",
    )
    return {
        trip_id: np.array([point[:2] for point in json.loads(polyline)], float)
        for trip_id, polyline in rows
    }


def _compute_hop_distances(points: np.ndarray) -> list[float]:
    return [math.dist(*pair) for pair in pairwise(points * METRES_PER_DEGREE)]


def _find_spikes(points: np.ndarray) -> list[int]:
    distances = _compute_hop_distances(points)
    return [
        pos
        for pos in range(len(points))
        if distances and min(distances[max(0, pos - 1) : pos + 1]) > 750
    ]


def _create_trips_df(spark, trips: dict[int, np.ndarray]):
    rows = [(trip_id, json.dumps(points.tolist())) for trip_id, points in trips.items()]
    return valid_trips(spark.createDataFrame(rows, "trip_id bigint, polyline string"))


@pytest.fixture(scope="module")
def clean_trips(city_tables) -> dict[int, np.ndarray]:
    trips = _trips(city_tables).items()
    return {
        trip_id: points
        for trip_id, points in trips
        if len(points) > 12
        and max(_compute_hop_distances(points)) < 500
        and points[0, 0] < 0
    }


def test_injected_spikes_are_restored_near_original_points(
    spark, city_tables, clean_trips
):
    corrupted_trips = {
        trip_id: points.copy() for trip_id, points in clean_trips.items()
    }
    for points in corrupted_trips.values():
        points[[0, 4, 8, 9]] += [[0.05, 0], [0, -0.03], [0.04, 0.04], [-0.06, 0]]
    examples_df, vocabulary = inputs.read_encoded_corpus(spark, city_tables)
    rows = repair_spikes(
        ContextModel.fit(examples_df),
        vocabulary,
        _create_trips_df(spark, corrupted_trips),
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (trip_id, pos) for trip_id in sorted(corrupted_trips) for pos in (0, 4, 8, 9)
    ]
    errors = [
        math.dist(
            [row.lon, row.lat] * METRES_PER_DEGREE,
            clean_trips[row.trip_id][row.pos] * METRES_PER_DEGREE,
        )
        for row in rows
    ]
    assert np.median(errors) < 150 and max(errors) < 750
    assert np.mean([row.method == "model" for row in rows]) > 0.8


def test_all_spikes_are_reported_and_repaired_points_are_not_spikes(spark, tables):
    trips = _trips(tables)
    rows = imputation.repair_gps_spikes(spark, tables).collect()
    assert (
        sorted(row[:2] for row in rows)
        == [
            (trip_id, pos)
            for trip_id in sorted(trips)
            for pos in _find_spikes(trips[trip_id])
        ]
        != []
    )
    assert all(
        (row.method == "none")
        == (len(_find_spikes(trips[row.trip_id])) == len(trips[row.trip_id]))
        for row in rows
    )
    repairs = [row for row in rows if row.method != "none"]
    for row in repairs:
        trips[row.trip_id][row.pos] = row.lon, row.lat
        assert row.cell == brute_force.find_nearest_cell(row.lon, row.lat)
    assert not [row for row in repairs if row.pos in _find_spikes(trips[row.trip_id])]


def test_detects_swapped_axes_without_false_positives(spark, city_tables, clean_trips):
    corrupted_trips = {
        trip_id: points[:, ::-1] if trip_id % 7 == 0 else points
        for trip_id, points in clean_trips.items()
    }
    detected = find_swapped_axes(
        _create_trips_df(spark, corrupted_trips),
        inputs.read_saved_vocabulary(spark, city_tables),
    ).collect()
    assert all(row.trip_id % 7 == 0 for row in detected)
    assert len(detected) >= 0.98 * sum(trip_id % 7 == 0 for trip_id in corrupted_trips)
