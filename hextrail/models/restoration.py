"""Reconstruct the missing coordinates of sparsely sampled trips.

Taxis travelling between the same two places deviate from the straight line in similar ways, because
they take the same turns and wait at the same lights. The model is the mean deviation per cell pair
at several resolutions. Fine-resolution estimates with few samples are shrunk towards coarser ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import (
    collect_in_order,
    codegen_barrier,
    element_at_offset,
)
from hextrail.functions.draws import is_held_out
from hextrail.functions.grid import DEFAULT_GRID, METRES_PER_DEGREE, HexGrid, Point
from hextrail.operators.joins import asked_for, explode_settings, prepare_lookup_table
from hextrail.operators.trip_shapes import SPIKE_METRES
from hextrail.scratch import checkpoint

# Keeping every eighth point gives one point every two minutes.
STRIDE = 8

_RESOLUTIONS = (8, 9, 10)
# Weight, in segments, of the coarser estimate when used as the prior for the next finer resolution.
_PRIOR_WEIGHT = 2.0
_SEGMENT_KEY = ["resolution", "span", "west_q", "west_r", "east_q", "east_r"]
_AXES = ("lon", "lat")


def _normalise_direction(segments: DataFrame) -> DataFrame:
    """Label each segment's endpoints ``west`` and ``east`` so that both directions share statistics."""
    eastward = F.col("start.lon") <= F.col("end.lon")
    west = F.when(eastward, F.col("start")).otherwise(F.col("end"))
    east = F.when(eastward, F.col("end")).otherwise(F.col("start"))
    return segments.withColumns({"eastward": eastward, "west": west, "east": east})


def _offset_from_west(offset: Column) -> Column:
    """Convert an offset from a segment's start to an offset from its western endpoint, or vice versa."""
    return F.when(F.col("eastward"), offset).otherwise(F.col("span") - offset)


def _interpolate_point(offset: Column) -> Point:
    return Point.of("start").towards(Point.of("end"), offset / F.col("span"))


def split_into_segments(trips: DataFrame, stride: int, every: int) -> DataFrame:
    """Split valid trips into segments of up to ``stride`` steps, starting at intervals of ``every`` points.

    Each segment has a ``pos``, a ``span`` in points, a ``start``, an ``end`` and at least one interior point.
    """
    last_pos = F.size("points") - 1
    return (
        trips.withColumn("pos", F.explode(F.sequence(F.lit(0), last_pos, F.lit(every))))
        .withColumn("span", F.least(F.lit(stride), last_pos - F.col("pos")))
        .filter(F.col("span") >= 2)
        .withColumns(
            {
                "start": element_at_offset("points", 0),
                "end": element_at_offset("points", F.col("span")),
            }
        )
    )


class DeviationModel:
    """Mean deviation of segments from linear interpolation, by offset from the western endpoint."""

    def __init__(
        self,
        trips: DataFrame,
        stride: int = STRIDE,
        resolutions: Sequence[int] = _RESOLUTIONS,
        grid: HexGrid = DEFAULT_GRID,
    ):
        """Fit on all segments of fully sampled trips, excluding segments with GPS spikes."""
        self._offsets = range(1, stride)
        self._resolutions = resolutions
        self._grid = grid
        segments = _normalise_direction(
            split_into_segments(trips.select("points"), stride, every=1)
        )
        interior_points = F.slice("points", F.col("pos") + 2, F.col("span") - 1)
        west_to_east = F.when(F.col("eastward"), interior_points).otherwise(
            F.reverse(interior_points)
        )
        segments = segments.select(
            codegen_barrier("span", "west", "east", west_to_east.alias("inner"))
        )

        def compute_deviations(axis: str) -> Column:
            line_sql = f"west.{axis} + (east.{axis} - west.{axis}) / span"
            exprs = (
                F.expr(f"get(inner, {offset - 1}).{axis} - ({line_sql} * {offset})")
                for offset in self._offsets
            )
            return F.array(*exprs).alias(axis)

        deviations = segments.select(
            codegen_barrier("span", "west", "east", *map(compute_deviations, _AXES))
        )
        max_deviation = F.greatest(
            *(F.abs(fn(axis)) for axis in _AXES for fn in (F.array_min, F.array_max))
        )
        self._stretches = deviations.filter(
            max_deviation <= SPIKE_METRES / METRES_PER_DEGREE
        )

    def restore(self, segments: DataFrame) -> DataFrame:
        """Estimate ``lon`` and ``lat`` at each interior ``offset`` from the endpoints. Segments must be distinct."""
        queries = self._keyed(checkpoint(_normalise_direction(segments)))
        sums = [
            F.array(
                *(F.sum(F.get(axis, offset - 1)) for offset in self._offsets)
            ).alias(axis)
            for axis in _AXES
        ]
        stats_agg = F.struct(F.count("*").alias("n"), *sums).alias("evidence")
        stats = asked_for(
            self._keyed(self._stretches).groupBy(*_SEGMENT_KEY).agg(stats_agg),
            queries,
            _SEGMENT_KEY,
        )
        with_stats = (
            queries.join(prepare_lookup_table(stats), _SEGMENT_KEY, "left")
            .groupBy(*segments.columns, "eastward")
            .agg(
                F.array_compact(collect_in_order("evidence", "resolution")).alias(
                    "coarse_to_fine"
                )
            )
        )
        offset = F.col("offset")

        def estimate_deviation(axis: str) -> Column:
            def update_estimate(prior: Column, finer_stats: Column) -> Column:
                total = F.element_at(finer_stats[axis], _offset_from_west(offset))
                return (total + prior * _PRIOR_WEIGHT) / (
                    finer_stats["n"] + _PRIOR_WEIGHT
                )

            return F.aggregate("coarse_to_fine", F.lit(0.0), update_estimate)

        interpolated = _interpolate_point(offset)
        estimate = Point(
            interpolated.lon + estimate_deviation("lon"),
            interpolated.lat + estimate_deviation("lat"),
        )
        interior_points = with_stats.withColumn(
            "offset", F.explode(F.sequence(F.lit(1), F.col("span") - 1))
        )
        return interior_points.select(*segments.columns, "offset", *estimate.aliased())

    def _keyed(self, segments: DataFrame) -> DataFrame:
        grid = self._grid.at(F.col("resolution"))
        return explode_settings(segments, "resolution", self._resolutions).select(
            "*",
            *grid.locate(Point.of("west")).aliased("west_"),
            *grid.locate(Point.of("east")).aliased("east_"),
        )


def backtest_thinning(
    trips: DataFrame, stride: int = STRIDE, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Downsample the held-out trips, restore them with a model fitted on the rest, and return per-point errors."""
    model = DeviationModel(trips.filter(~is_held_out("trip_id")), stride, grid=grid)
    downsampled = split_into_segments(
        trips.filter(is_held_out("trip_id")), stride, every=stride
    ).select(
        "trip_id",
        "pos",
        "span",
        "start",
        "end",
        F.slice("points", F.col("pos") + 1, F.col("span")).alias("truth"),
    )
    offset = F.col("offset")
    ground_truth = Point.of(F.get("truth", offset))
    return model.restore(downsampled).select(
        "trip_id",
        (F.col("pos") + offset).alias("pos"),
        "lon",
        "lat",
        grid.distance(ground_truth, Point.columns()).alias("error_m"),
        grid.distance(ground_truth, _interpolate_point(offset)).alias("line_error_m"),
    )
