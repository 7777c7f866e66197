"""Compare path searches on the cell transition graph with a dynamic programming reference implementation."""

import math
import random
from collections import defaultdict
from functools import cache, partial
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hextrail.operators import paths as paths_module
from hextrail.operators.components import cell_components
from hextrail.operators.paths import ANY_LENGTH, find_shortest_paths
from hextrail.plans import feed, imputation, inputs
from hextrail.plans.feed_sql import INTERPOLATE_TRACK_GAPS
from hextrail.plans.imputation_sql import ENCLOSED_SPANS
from hextrail.plans.inputs_sql import TRACKS
from hextrail.plans.streams_sql import TRACK_GAPS
from hextrail.plans.trips_sql import CELL_GRAPH_COMPONENTS, CELLS_TO_SEQUENCE
from hextrail.sources.files import VersionedOutput
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows


def _compute_path_cost(costs: dict[str, dict[str, float]], cells: list[str]) -> float:
    return sum(costs[source][target] for source, target in pairwise(cells))


def _count_known_transitions(tables: str) -> dict[tuple[str, str], int]:
    known_cells = brute_force.read_known_cells(tables)
    return {
        pair: n
        for pair, n in brute_force.count_transitions(tables).items()
        if known_cells.issuperset(pair)
    }


def _run_cheapest_paths(
    spark, costs: dict[str, dict[str, float]], queries: list[tuple], **options
) -> list:
    edges = [
        (source, target, cost)
        for source, targets in costs.items()
        for target, cost in targets.items()
    ]
    return find_shortest_paths(
        spark.createDataFrame(
            edges, "from_cell string, to_cell string, cost double"
        ).coalesce(2),
        spark.createDataFrame(
            queries * 2, "from_cell string, to_cell string, n_moves int"
        ).coalesce(2),
        **options,
    ).collect()


@pytest.fixture
def rounds(monkeypatch) -> list:
    """Record the path segments from each Spark search round; the last entry is the path reconstruction round."""
    search_regions = paths_module._search_regions
    results = []
    monkeypatch.setattr(
        paths_module,
        "_search_regions",
        lambda *args, **kwargs: results.append(search_regions(*args, **kwargs))
        or results[-1],
    )
    return results


def _make_path_graph(r: int, length: int) -> dict[str, dict[str, float]]:
    return {
        f"9_{q}_{r}": {
            f"9_{target_q}_{r}": 1.0
            for target_q in (q - 1, q + 1)
            if 0 <= target_q <= length
        }
        for q in range(length + 1)
    }


def test_search_rounds_scale_with_regions_not_edges(spark, rounds):
    (path,) = _run_cheapest_paths(
        spark, _make_path_graph(0, 500), [("9_0_0", "9_500_0", ANY_LENGTH)]
    )
    assert (path.cost, path.via) == (500, [f"9_{q}_0" for q in range(1, 500)])
    *search_rounds, _ = rounds
    assert (
        2 < len(search_rounds) <= 5
    ), "a look at the target, the three regions, and a last exit that proves no gain"
    assert all(
        segments_df.filter(f"kind = {paths_module._EXIT} AND via IS NOT NULL").isEmpty()
        for segments_df in search_rounds
    )


def test_search_terminates_early_for_unreachable_target(spark, rounds):
    costs = (
        _make_path_graph(0, 5000)
        | _make_path_graph(5, 5000)
        | {"9_3_1": {"9_3_0": 1.0}}
    )
    assert (
        _run_cheapest_paths(
            spark,
            costs,
            [
                ("9_0_0", target, ANY_LENGTH)
                for target in ("9_3_1", "9_0_5", "9_9999_9")
            ],
        )
        == []
    )
    assert len(rounds) <= 2


def test_search_terminates_early_for_upstream_target_on_one_way_path(spark, rounds):
    one_way = {f"9_{q}_1": {f"9_{q - 1}_1": 1.0} for q in range(1, 3000)} | {
        "9_0_1": {"9_0_0": 1.0}
    }
    queries = [("9_0_0", target, ANY_LENGTH) for target in ("9_5_1", "9_1500_1")]
    assert (
        _run_cheapest_paths(spark, _make_path_graph(0, 5000) | one_way, queries) == []
    )
    assert len(rounds) <= 2


@pytest.mark.parametrize("exact_length", [False, True])
@pytest.mark.parametrize("tile_bits", [8, 2])
def test_finds_shortest_paths_within_and_across_regions(spark, tile_bits, exact_length):
    rng = random.Random(5)
    cells = [f"9_{q}_0" for q in range(9)]
    # Cover zero-cost cycles, a sink, a cell with no incoming edges, and a cell missing from the graph.
    costs = {
        cell: {
            target: rng.choice([0.0, 0.5, 1.0, 4.0])
            for target in rng.sample(cells[:7], 2)
        }
        for cell in [*cells[:6], cells[7]]
    }
    queries = list(
        product(cells, cells, [1, 2, 4] if exact_length else [1, 2, ANY_LENGTH])
    )
    paths = _run_cheapest_paths(
        spark, costs, queries, exact_length=exact_length, tile_bits=tile_bits
    )

    expected = {}
    for source, target, n_moves in queries:
        lengths = [n_moves] if exact_length else range(min(n_moves, 9) + 1)
        min_cost = min(
            brute_force.compute_min_path_costs(costs, source, length).get(
                target, math.inf
            )
            for length in lengths
        )
        if min_cost < math.inf:
            expected[source, target, n_moves] = min_cost
    assert_same_rows(
        [tuple(path[:4]) for path in paths],
        [(*key, cost) for key, cost in expected.items()],
    )
    for path in paths:
        if exact_length or path.from_cell != path.to_cell:
            assert (
                _compute_path_cost(costs, [path.from_cell, *path.via, path.to_cell])
                == path.cost
            )
        assert len(path.via) + 1 == path.n_moves or (
            len(path.via) < path.n_moves and not exact_length
        )


def test_masked_spans_decode_to_most_likely_path_of_same_length(spark, tables):
    costs = brute_force.compute_transition_costs(_count_known_transitions(tables))
    known_cells = brute_force.read_known_cells(tables)
    spans = sorted(
        span
        for span in fetch_sql_rows(tables, ENCLOSED_SPANS)
        if known_cells.issuperset(span[3:])
    )
    rows = sorted(imputation.decode_mask_spans(spark, tables).collect())
    for row, (*key, source, target) in zip(rows, spans, strict=True):
        assert list(row[:3]) == key
        min_cost = brute_force.compute_min_path_costs(
            costs, source, row.span_len + 1
        ).get(target)
        if min_cost is None:
            assert row.filling is None and row.log_prob is None
        else:
            imputed_cells = row.filling.split(" ")
            assert len(imputed_cells) == row.span_len
            assert (
                -row.log_prob
                == pytest.approx(min_cost)
                == _compute_path_cost(costs, [source, *imputed_cells, target])
            )


def test_densify_fills_jumps_with_shortest_paths(spark, tables):
    transitions = {
        pair: n
        for pair, n in _count_known_transitions(tables).items()
        if brute_force.steps(*pair) == 1
    }
    costs = brute_force.compute_transition_costs(transitions)
    original_sequences = dict(fetch_sql_rows(tables, CELLS_TO_SEQUENCE))
    get_min_costs = cache(partial(brute_force.least_costs, costs))
    rows = imputation.densify_trips(spark, tables).collect()
    assert sorted(row.trip_id for row in rows) == sorted(original_sequences)
    for row in rows:
        cells = original_sequences[row.trip_id].split(" ")
        dense_cells = row.dense_sequence.split(" ")
        jump_costs, start = [], 0
        for source, target in pairwise(cells):
            end = start + 1
            if brute_force.steps(source, target) >= 2:
                jump_costs.append(min_cost := get_min_costs(source).get(target))
                if min_cost is not None:
                    end = dense_cells.index(target, start)
                    assert _compute_path_cost(
                        costs, dense_cells[start : end + 1]
                    ) == pytest.approx(min_cost)
            assert (dense_cells[start], dense_cells[end]) == (source, target)
            start = end
        filled_jump_costs = [cost for cost in jump_costs if cost is not None]
        assert dense_cells[start:] == cells[-1:]
        assert (row.n_jumps, row.n_closed) == (len(jump_costs), len(filled_jump_costs))
        assert row.total_cost == pytest.approx(sum(filled_jump_costs))


def test_gap_imputation_fills_every_timestamp_and_writes_complete_tracks(
    spark, tables, tmp_path
):
    rows = feed.impute_track_gaps(spark, tables, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in fetch_sql_rows(tables, INTERPOLATE_TRACK_GAPS)
    )
    assert all(
        row.cell == brute_force.find_nearest_cell(row.lon, row.lat) for row in rows
    )
    completed_df = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/completed_tracks").current()
    )
    observed_df = completed_df.filter(~F.col("is_inserted"))
    sql = f"WITH {TRACKS} SELECT trip_id, ts, lon, lat, cell FROM tracks"
    assert_matches_sql(
        observed_df.select("trip_id", "ts", "lon", "lat", "cell"), tables, sql
    )


def test_gap_imputation_matches_without_broadcast(spark, awkward_tables, request):
    expected = feed.impute_track_gaps(spark, awkward_tables).collect()
    request.getfixturevalue("tiny_broadcasts")
    assert_same_rows(feed.impute_track_gaps(spark, awkward_tables).collect(), expected)


def test_gap_imputation_uses_transitions_observed_in_corpus(spark, large_tables):
    imputed_cells = defaultdict(list)
    for row in sorted(feed.impute_track_gaps(spark, large_tables).collect()):
        imputed_cells[row.trip_id, row.gap_start].append(row.cell)
    transitions = brute_force.count_transitions(large_tables)
    is_plausible = [
        all(
            cell == next_cell or (cell, next_cell) in transitions
            for cell, next_cell in pairwise(
                [source, *imputed_cells[trip_id, start], target]
            )
        )
        for trip_id, start, _, source, target in fetch_sql_rows(
            large_tables, TRACK_GAPS
        )
        if (trip_id, start) in imputed_cells
    ]
    assert len(is_plausible) >= 2000
    assert sum(is_plausible) / len(is_plausible) >= 0.97


def test_connected_components_merge_across_tile_levels(spark, city_tables):
    components_df = cell_components(
        inputs.read_valid_trips(spark, city_tables), tile_bits=1
    )
    assert_matches_sql(components_df, city_tables, CELL_GRAPH_COMPONENTS)
