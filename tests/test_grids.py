import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.world_grid import WorldGrid
from hextrail.plans.trips import assign_global_cells
from hextrail.plans.trips_sql import ASSIGN_CELLS
from tests import brute_force
from tests.support import as_tuples, fetch_sql_rows, write_table

# Widely published H3 examples, as (latitude, longitude, resolution, cell).
PUBLISHED_CELLS = [
    (0.0, 0.0, 0, "8075fffffffffff"),
    (45.0, 40.0, 2, "822d57fffffffff"),
    (20.0, 123.0, 2, "824b9ffffffffff"),
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (52.516262, 13.377704, 8, "881f1d4887fffff"),
    (0.0, 0.0, 9, "89754e64993ffff"),
    (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (55.71290588, 37.79506683, 15, "8f11aa6a38826f6"),
]
# H3 pentagon base cells.
PENTAGONS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def test_point_maps_to_cell_with_nearest_centre(spark):
    rng = random.Random(2)
    points = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90), rng.randrange(16))
        for _ in range(5000)
    ]
    points += [(0.0, 0.0, 9), (-0.0, 1e-9, 9), (180.0, 90.0, 15), (-180.0, -90.0, 0)]
    grid = DEFAULT_GRID.at(F.col("resolution"))
    indexed_df = spark.createDataFrame(
        points, "lon double, lat double, resolution int"
    ).withColumn("cell", grid.cell_of(Point.columns()))
    for row in indexed_df.withColumn(
        "of_centre", grid.cell_of(grid.centre(Hex.named("cell")))
    ).collect():
        assert (
            row.cell
            == row.of_centre
            == brute_force.find_nearest_cell(row.lon, row.lat, row.resolution)
        )


def test_is_cell_name_accepts_only_canonical_names(spark):
    names = [
        "9_-1_0",
        "8_1_0",
        "9_01_0",
        "9_1",
        "9_1_0_0",
        "9_−1_0",
        "9_1_0\t",
        "[UNK]",
        "",
        None,
    ]
    names_df = spark.createDataFrame([(name,) for name in names], "text string")
    assert as_tuples(names_df.where(DEFAULT_GRID.is_cell_name("text"))) == [("9_-1_0",)]


@pytest.mark.parametrize("grid", [HexGrid, WorldGrid])
def test_rejects_out_of_range_resolution(grid):
    with pytest.raises(ValueError, match="Resolution"):
        grid(16)


@pytest.mark.parametrize(("lat", "lon", "resolution", "cell"), PUBLISHED_CELLS)
def test_world_grid_matches_published_cells_for_scalar_and_array_input(
    spark, lat, lon, resolution, cell
):
    grid = WorldGrid(resolution)
    df = spark.range(1, numPartitions=1).select(
        F.lit(lon).alias("lon"), F.lit(lat).alias("lat")
    )
    df = grid.with_cell(
        df.withColumn("points", F.array(F.struct("lon", "lat"))),
        Point.columns(),
        "cell",
    )
    assert tuple(df.select("cell", grid.cells_of("points")).first()) == (cell, [cell])


@pytest.mark.parametrize("resolution", [1, 2])
def test_world_grid_tiles_the_whole_sphere(spark, resolution):
    """An incorrect rotation between icosahedron faces would produce split, missing or invalid cells."""
    n_points = 300_000
    n_cells = 2 + 120 * 7**resolution
    fibonacci_lattice_df = spark.range(n_points).select(
        (F.col("id") * 137.50776405 % 360 - 180).alias("lon"),
        F.degrees(F.asin((F.col("id") + 0.5) * 2 / n_points - 1)).alias("lat"),
    )
    points = (
        WorldGrid(resolution)
        .with_cell(fibonacci_lattice_df, Point.columns(), "cell")
        .toArrow()
        .to_pandas()
    )
    lon = np.radians(points.pop("lon"))
    lat = np.radians(points.pop("lat"))
    points = points.assign(
        x=np.cos(lat) * np.cos(lon), y=np.cos(lat) * np.sin(lon), z=np.sin(lat)
    )
    centroid_offsets = points[["x", "y", "z"]] - points.groupby("cell").transform(
        "mean"
    )

    assert points["cell"].nunique() == n_cells
    assert np.linalg.norm(centroid_offsets, axis=1).max() < 1.5 * np.sqrt(4 / n_cells)
    h3_indexes = [int(cell, 16) for cell in points["cell"].unique()]
    assert {index >> 45 & 127 for index in h3_indexes if index >> 42 & 7 == 1} == set(
        range(122)
    ) - PENTAGONS


def test_assigns_global_cell_to_every_point_in_both_axis_orders(spark, small_tables):
    rows = assign_global_cells(spark, small_tables).collect()
    expected_points = Counter(
        row[:2] for row in fetch_sql_rows(small_tables, ASSIGN_CELLS)
    )
    most_common_base_cell = {}
    for axis_order in ("lonlat", "latlon"):
        matching_rows = [row for row in rows if row.axis_order == axis_order]
        assert (
            Counter((row.trip_id, row.pos) for row in matching_rows) == expected_points
        )
        most_common_base_cell[axis_order] = Counter(
            int(row.cell, 16) >> 45 & 127 for row in matching_rows
        ).most_common(1)[0][0]
    # Base cells are numbered from north to south, and swapping the axes moves the city south of the equator.
    assert most_common_base_cell["lonlat"] < 61 <= most_common_base_cell["latlon"]


def test_validates_coordinates_per_axis_order(spark, tmp_path):
    write_table(
        tmp_path,
        "trips",
        [
            (1, 1, None, None, "[[37.7759,-122.4179]]"),
            (2, 1, None, None, "[[-122.4179,37.7759]]"),
        ],
    )
    expected = [
        (1, 0, "latlon", "8928308280fffff"),
        (2, 0, "lonlat", "8928308280fffff"),
    ]
    assert sorted(assign_global_cells(spark, str(tmp_path)).collect()) == expected
    assert assign_global_cells(spark, str(tmp_path), "latlon").collect() == expected[:1]
