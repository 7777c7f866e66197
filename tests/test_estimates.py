"""Test sketch and bootstrap estimates against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hextrail.operators.sketches import cell_growth, daily_cell_sketches
from hextrail.plans import corpus, inputs, predictions, trips
from hextrail.plans.inputs_sql import DISTINCT_TRIPS, TRIP_HOPS, trip_points_sql
from hextrail.plans.trips_sql import TRIP_MEASURES
from tests import brute_force
from tests.support import fetch_sql_rows


def _assert_growth_is_close(rows, tables: str) -> None:
    daily_cells = fetch_sql_rows(
        tables,
        f"""WITH {trip_points_sql(DISTINCT_TRIPS, "[9, 11, 13]")}
        SELECT resolution, start_ts::DATE, list(cell)
        FROM points WHERE start_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    cumulative_cells = defaultdict(set)
    for row, (resolution, day, cells) in zip(sorted(rows), daily_cells, strict=True):
        cumulative_cells[resolution] |= set(cells)
        assert row[:2] == (resolution, day)
        assert row[2:] == pytest.approx(
            (len(set(cells)), len(cumulative_cells[resolution])), rel=0.05, abs=2
        )


def test_approx_vocab_growth_is_close_to_exact_counts(spark, tables):
    _assert_growth_is_close(trips.approx_vocab_growth(spark, tables).collect(), tables)


def test_daily_sketches_of_overlapping_loads_merge_without_double_counting(
    spark, city_tables
):
    trips_df = inputs.read_valid_trips(spark, city_tables)
    first_sketches_df, second_sketches_df = (
        daily_cell_sketches(trips_df.filter(f"trip_id % 3 <> {remainder}"))
        for remainder in (0, 1)
    )
    _assert_growth_is_close(
        cell_growth(first_sketches_df.unionByName(second_sketches_df)).collect(),
        city_tables,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    hops = fetch_sql_rows(
        tables,
        f"WITH {trip_points_sql(DISTINCT_TRIPS)}, {TRIP_HOPS} SELECT hop_m FROM hops WHERE hop_m >= 0",
    )
    measures = fetch_sql_rows(
        tables, f"SELECT length_m, duration_s / 15 + 1 FROM ({TRIP_MEASURES})"
    )
    values_by_measure = {
        "hop_m": sorted(hop for (hop,) in hops),
        "length_m": sorted(length for length, _ in measures),
        "n_points": sorted(n_points for _, n_points in measures),
    }
    rows = trips.approx_trip_quantiles(spark, tables).collect()
    assert len(rows) == 15
    for row in rows:
        values = values_by_measure[row.measure_name]
        quantile = row.per_mille / 1000
        min_rank = max(1, math.floor((quantile - 0.0005) * len(values)))
        max_rank = min(len(values), math.ceil((quantile + 0.0005) * len(values)) + 1)
        assert row.n_values == len(values)
        assert (
            values[min_rank - 1] - 1e-6 <= row.estimate <= values[max_rank - 1] + 1e-6
        )


@pytest.mark.parametrize("folder", ["awkward_tables", "large_tables"])
def test_heavy_hitters_include_frequent_trigrams_and_exclude_rare_ones(
    spark, request, folder
):
    tables = request.getfixturevalue(folder)
    sequences = brute_force.sequences(tables).values()
    exact_counts = Counter(
        tuple(tokens[pos : pos + 3])
        for tokens in sequences
        for pos in range(len(tokens) - 2)
    )
    total = exact_counts.total()
    heavy_hitters = {
        row[:3]: row for row in corpus.approx_heavy_contexts(spark, tables).collect()
    }
    assert {
        trigram for trigram, n in exact_counts.items() if n >= total / 1000
    } <= heavy_hitters.keys()
    for trigram, row in heavy_hitters.items():
        assert row.n_triples == total
        assert (
            exact_counts[trigram]
            >= total / 2000
            >= abs(row.n_estimate - exact_counts[trigram])
        )


def test_confidence_intervals_match_reference_bootstrap(spark, tables):
    prediction_log = fetch_sql_rows(
        tables,
        "SELECT DISTINCT example_id, model_name, label_id, pred_id FROM prediction_log ORDER BY ALL",
    )
    intervals = {
        row[:2]: row
        for row in predictions.metric_confidence_intervals(spark, tables).collect()
    }
    rng = np.random.default_rng(4)
    for model_name in {row[1] for row in prediction_log}:
        pairs = np.array(
            [row[2:] for row in prediction_log if row[1] == model_name], dtype=object
        )
        bootstrap_metrics = np.array(
            [
                brute_force.metrics(*rng.choice(pairs, len(pairs)).T.tolist())
                for _ in range(1500)
            ]
        )
        for metric, index in (("accuracy", 0), ("weighted_f1", 3)):
            row, values = (
                intervals.pop((model_name, metric)),
                bootstrap_metrics[:, index],
            )
            assert row.n_scored == len(pairs)
            assert row.metric_value == pytest.approx(
                brute_force.metrics(*pairs.T.tolist())[index]
            )
            assert 0 <= row.ci_low <= row.ci_high <= 1
            tolerance = values.std() / 2 + 1 / len(pairs)
            assert [row.ci_low, row.ci_high] == pytest.approx(
                np.quantile(values, [0.025, 0.975]), abs=tolerance
            )
    assert not intervals
