"""Compare reachability via the boundary nodes of hierarchical tiles with a brute-force search from every cell."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hextrail.functions.grid import Point
from hextrail.functions.tiles import cell_to_tile
from hextrail.functions.world_grid import WorldGrid
from hextrail.operators import reachability
from hextrail.operators.reachability import label_reachable
from tests import brute_force

_CELL_PAIR_SCHEMA = "from_cell string, to_cell string"


def _run_label_reachable(
    spark, edges: list[tuple], pairs: list[tuple], **options
) -> list[tuple]:
    dfs = (
        spark.createDataFrame(rows, _CELL_PAIR_SCHEMA).coalesce(2)
        for rows in (edges, pairs)
    )
    return sorted(map(tuple, label_reachable(*dfs, **options).collect()))


def _brute_force_reachability(edges: list[tuple], cells: list[str]) -> list[tuple]:
    costs = {
        cell: {target: 1.0 for source, target in edges if source == cell}
        for cell in cells
    }
    reachable_from = {cell: brute_force.least_costs(costs, cell) for cell in cells}
    return sorted(
        (source, target, source == target or target in reachable_from[source])
        for source, target in product(cells, cells)
    )


@pytest.mark.parametrize(("tile_bits", "spacing"), [(8, 1), (2, 1), (0, 90)])
def test_random_directed_graph_matches_brute_force(spark, tile_bits, spacing):
    rng = random.Random(tile_bits)
    cell_ids = {
        (q, r): f"9_{q * spacing}_{r * spacing}"
        for q, r in product(range(-6, 6), repeat=2)
    }
    edges = [
        (cell_ids[source], cell_ids[target])
        for source, target in product(cell_ids, cell_ids)
        if source != target
    ]
    edges = [
        edge
        for edge in edges
        if rng.random() < (0.33 if brute_force.steps(*edge) == spacing else 0.0003)
    ]
    expected = _brute_force_reachability(edges, list(cell_ids.values()))
    assert 0.1 < sum(reachable for *_, reachable in expected) / len(expected) < 0.9
    assert (
        _run_label_reachable(
            spark, edges, [row[:2] for row in expected], tile_bits=tile_bits
        )
        == expected
    )


def test_long_paths_are_contracted_to_boundary_nodes_between_passes(spark, monkeypatch):
    move_to_boundary = reachability._moved_to_gates
    max_edge_counts = []

    def record_max_edges_per_tile(pairs_df, edges_df):
        max_edge_counts.append(
            edges_df.groupBy("tile").count().agg(F.max("count")).first()[0]
        )
        return move_to_boundary(pairs_df, edges_df)

    monkeypatch.setattr(reachability, "_moved_to_gates", record_max_edges_per_tile)
    two_way, one_way = ([f"9_{q}_{r}" for q in range(20_000)] for r in (0, 1))
    edges = [
        *pairwise(two_way),
        *pairwise(two_way[::-1]),
        *pairwise(one_way),
        (one_way[-1], two_way[-1]),
    ]
    pairs = [(one_way[0], two_way[0]), (two_way[0], one_way[-1])]
    assert _run_label_reachable(spark, edges, pairs) == [
        (*pairs[1], False),
        (*pairs[0], True),
    ]
    assert len(max_edge_counts) > 2
    assert max(max_edge_counts) < len(edges) / 50


def test_tiling_supports_world_grid_cells(spark):
    points_df = spark.range(40).select(
        (F.col("id") * 0.7).alias("lon"), F.lit(48.0).alias("lat")
    )
    cells_df = WorldGrid().with_cell(points_df, Point.columns(), "cell")
    cells, tiles = zip(
        *cells_df.select("cell", cell_to_tile("cell", 8)).collect(), strict=True
    )
    edges = [*pairwise(cells), (cells[25], cells[10])]
    assert len(set(tiles)) > 10
    assert _run_label_reachable(
        spark, edges, list(product(cells, cells))
    ) == _brute_force_reachability(edges, cells)


def test_handles_nulls_duplicates_self_loops_and_unknown_cells(spark, tiny_broadcasts):
    edges = [("9_0_0", "9_1_0")] * 2 + [
        ("9_1_0", "9_1_0"),
        ("9_1_0", None),
        (None, "9_0_0"),
        ("9_1_0", "no cell"),
    ]
    pairs = [("9_0_0", "no cell")] * 2 + [
        ("9_1_0", "9_0_0"),
        ("9_7_7", "9_7_7"),
        ("9_0_0", "9_7_7"),
        (None, "9_0_0"),
    ]
    assert _run_label_reachable(spark, edges, pairs) == [
        ("9_0_0", "9_7_7", False),
        ("9_0_0", "no cell", True),
        ("9_1_0", "9_0_0", False),
        ("9_7_7", "9_7_7", True),
    ]


def test_handles_empty_edges_and_empty_pairs(spark):
    assert _run_label_reachable(spark, [], [("9_0_0", "9_1_0")]) == [
        ("9_0_0", "9_1_0", False)
    ]
    assert _run_label_reachable(spark, [("9_0_0", "9_1_0")], []) == []
