"""Tests for converting H3 cell ids to coordinates, and for path search and imputation on H3 cells."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hextrail.functions.grid import Point
from hextrail.functions.tiles import spatial_sort_key, cell_to_tile
from hextrail.functions.world_cells import (
    get_cell_centre,
    get_cell_neighbours,
    cell_to_parent,
)
from hextrail.functions.world_grid import WorldGrid
from hextrail.models.context import ContextModel
from hextrail.models.stepwise import fill_stepwise
from hextrail.operators.masking import encode_requests
from hextrail.operators.paths import ANY_LENGTH, find_shortest_paths
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans import trips
from tests.support import assert_same_rows
from tests.test_grids import PENTAGONS


def _make_cell_id(base_cell: int, digits: tuple[int, ...]) -> str | None:
    """Return the H3 id for a base cell and digits, or None if it falls in a pentagon's deleted subsequence."""
    if base_cell in PENTAGONS and next(filter(None, digits), 0) == 1:
        return None
    return f"{1 << 59 | len(digits) << 52 | base_cell << 45 | int(''.join(map(str, digits)).ljust(15, '7'), 8):x}"


def _locate_cell_centres(spark, cell_ids: list[str], resolution: int) -> dict:
    grid = WorldGrid(resolution)
    df = spark.createDataFrame([(cell,) for cell in cell_ids], "cell string")
    centres_df = df.withColumns(
        {
            "centre": get_cell_centre("cell", grid),
            "neighbours": get_cell_neighbours("cell", grid),
        }
    )
    return {
        row.cell: row
        for row in centres_df.withColumn(
            "back", grid.cells_of("array(centre)")[0]
        ).collect()
    }


def _compute_angular_distance(point1, point2) -> float:
    (lon1, lat1), (lon2, lat2) = map(math.radians, point1), map(math.radians, point2)
    sin_half_dlon = math.sin((lon1 - lon2) / 2)
    sin_half_dlat = math.sin((lat1 - lat2) / 2)
    return 2 * math.asin(
        math.sqrt(sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2)
    )


def _make_antimeridian_route(spark, n_points: int) -> list[str]:
    """Return the cells along a synthetic route that crosses the antimeridian."""
    lon = F.pmod(F.col("id") * 0.0001 + 359.97, F.lit(360)) - 180
    cells_df = WorldGrid().with_cell(
        spark.range(n_points), Point(lon, F.lit(-16.8)), "cell"
    )
    return list(dict.fromkeys(row.cell for row in sorted(cells_df.collect())))


def test_reference_cell_has_expected_centre_parent_and_neighbours(spark):
    (row,) = _locate_cell_centres(spark, ["8928308280fffff"], 9).values()
    assert row.centre == pytest.approx((-122.4184593, 37.7767023), abs=1e-7)
    assert row.neighbours == [
        f"89283082{middle}ffff" for middle in ("803", "807", "80b", "83b", "873", "877")
    ]
    ancestors_df = spark.range(1).select(
        cell_to_parent(F.lit(row.cell)),
        cell_to_parent(F.lit(row.cell), 99),
        cell_to_parent(F.lit("x")),
    )
    assert ancestors_df.first() == ("8828308281fffff", "8029fffffffffff", None)


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_all_coarse_cells_round_trip_and_have_symmetric_neighbours(spark, resolution):
    cell_ids = (
        _make_cell_id(base, digits)
        for base in range(122)
        for digits in product(range(7), repeat=resolution)
    )
    cells = _locate_cell_centres(spark, list(filter(None, cell_ids)), resolution)
    assert all(row.back == cell for cell, row in cells.items())
    assert Counter(
        len(set(row.neighbours) - {cell}) for cell, row in cells.items()
    ) == {5: 12, 6: len(cells) - 12}
    assert all(
        cell in cells[other].neighbours
        for cell, row in cells.items()
        for other in row.neighbours
    )


@pytest.mark.parametrize("resolution", [9, 14])
def test_fine_cell_topology_is_consistent_including_pentagons_and_face_edges(
    spark, resolution
):
    rng = random.Random(resolution)
    samples = [
        (0,) * (resolution - n) + tuple(rng.choices(range(7), k=n))
        for n in (0, 1, 2, 3, resolution)
    ]
    cells = _locate_cell_centres(
        spark,
        list(
            filter(
                None,
                (
                    _make_cell_id(base, digits)
                    for base in range(122)
                    for digits in samples
                ),
            )
        ),
        resolution,
    )
    neighbours = _locate_cell_centres(
        spark,
        list({other for row in cells.values() for other in row.neighbours}),
        resolution,
    )
    spacing = (3 - math.sqrt(5)) / 2 / 7 ** (resolution / 2)
    assert all(row.back == cell for cell, row in (cells | neighbours).items())
    for cell, row in cells.items():
        assert all(cell in neighbours[other].neighbours for other in row.neighbours)
        assert all(
            0.6
            < _compute_angular_distance(row.centre, neighbours[other].centre) / spacing
            < 1.001
            for other in row.neighbours
        )


def test_every_visited_cell_is_located_and_jumps_are_bridged_by_neighbours(
    spark, tables
):
    cells = {
        row.cell: row for row in trips.locate_global_cells(spark, tables).collect()
    }
    visits = sorted(set(trips.assign_global_cells(spark, tables, "lonlat").collect()))
    assert cells.keys() == {visit.cell for visit in visits}
    transitions = Counter(
        (src.cell, dst.cell)
        for src, dst in pairwise(visits)
        if dst.pos and src.cell != dst.cell
    )
    bridges = trips.bridge_global_jumps(spark, tables).collect()
    assert {row[:2]: row.n_jumps for row in bridges} == {
        (src, dst): n
        for (src, dst), n in transitions.items()
        if dst not in cells[src].neighbours
    }
    assert any(row.via for row in bridges)
    for row in (row for row in bridges if row.via is not None):
        steps = list(pairwise([row.from_cell, *row.via, row.to_cell]))
        assert all(
            dst in cells[src].neighbours and (src, dst) in transitions
            for src, dst in steps
        )
        assert list(zip(row.lons, row.lats, strict=True)) == [
            cells[cell][1:3] for cell in row.via
        ]


def test_shortest_paths_and_stepwise_fills_cross_h3_tile_boundaries(spark):
    route = _make_antimeridian_route(spark, 600)
    cells_df = spark.createDataFrame(
        [(cell,) for cell in route], "cell string"
    ).coalesce(1)
    assert (
        2
        <= cells_df.select(cell_to_tile("cell", 4)).distinct().count()
        < len(route) / 3
    )
    edges_df = spark.createDataFrame(
        [(*pair, 1.0) for pair in pairwise(route)], ["from_cell", "to_cell", "cost"]
    )
    query_df = spark.createDataFrame(
        [(route[0], route[-1], ANY_LENGTH)],
        "from_cell string, to_cell string, n_moves int",
    )
    assert (
        find_shortest_paths(edges_df.coalesce(1), query_df.coalesce(1), tile_bits=4)
        .first()
        .via
        == route[1:-1]
    )

    vocabulary = Vocabulary.build(cells_df)
    trip_df = spark.createDataFrame([(" ".join(route),)], ["trajectory_sequence"])
    model = ContextModel.fit(vocabulary.encode_texts(trip_df))
    request_df = spark.createDataFrame(
        [(1, route[0] + " [MASK]" * (len(route) - 1))],
        ["request_id", "masked_sequence"],
    )
    fills_df = fill_stepwise(
        model, vocabulary, encode_requests(request_df, vocabulary), tile_bits=4
    )
    assert_same_rows(
        vocabulary.decode(fills_df, "token_id", "cell").select("mask_pos", "cell"),
        enumerate(route[1:], 1),
    )


def test_spatial_sort_key_groups_planar_cells_into_square_tiles(spark):
    cells_df = spark.createDataFrame(
        [(f"9_{q}_{r}", q, r) for q in range(-4, 4) for r in range(8)],
        ["cell", "q", "r"],
    )
    tiles = [
        (row.q // 2, row.r // 2)
        for row in cells_df.orderBy(spatial_sort_key("cell")).collect()
    ]
    assert all(len(set(tiles[start : start + 4])) == 1 for start in range(0, 64, 4))
