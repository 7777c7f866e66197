"""Replace GPS spikes with physically plausible taxi positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, array_positions
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.tokens import MASK_TOKEN, tokens_of
from hextrail.models.base import MaskModel, rank_cells
from hextrail.operators.ranking import first_per_group
from hextrail.operators.trip_shapes import SPIKE_METRES, mask_spikes
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

# Caps both the interpolation step and a repair's offset from its interpolated point, so neighbours stay within SPIKE_METRES.
_TOLERANCE_METRES = SPIKE_METRES / 3 - 1


def repair_spikes(
    model: MaskModel,
    vocabulary: Vocabulary,
    trips: DataFrame,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return a replacement, never itself a spike, for each spike in valid trips. Trips are deduplicated by ``trip_id``.

    ``method`` is ``model`` for the centre of the most likely cell near the line between the nearest non-spike
    points, with its ``score``; ``line`` for the interpolated point, if the model predicts no such cell;
    and ``none``, with null coordinates, if every point in the trip is a spike.
    """
    masked = mask_spikes(trips, grid=grid, keep=["points"]).filter("n_spikes > 0")
    masked = checkpoint(masked.dropDuplicates(["trip_id"]))
    interpolated = checkpoint(_interpolate_spikes(masked, grid))
    ranked = rank_cells(
        model, vocabulary, masked.withColumnRenamed("trip_id", "request_id")
    )
    ranked = ranked.withColumnsRenamed({"request_id": "trip_id", "mask_pos": "pos"})

    key_cols = ["trip_id", "pos"]
    line_point = Point.columns("line_")
    candidates = interpolated.join(
        ranked.select(
            *key_cols, "rank_no", "score", *grid.centre(Hex.named("cell")).aliased()
        ),
        key_cols,
    )
    best = first_per_group(
        candidates.filter(
            grid.distance(line_point, Point.columns()) <= _TOLERANCE_METRES
        ),
        key_cols,
        ["rank_no"],
    )
    point = Point(F.coalesce("lon", line_point.lon), F.coalesce("lat", line_point.lat))
    method = (
        F.when(F.col("lon").isNotNull(), "model")
        .when(line_point.lon.isNotNull(), "line")
        .otherwise("none")
    )
    repaired = interpolated.join(best.drop("line_lon", "line_lat"), key_cols, "left")
    return repaired.select(
        *key_cols,
        grid.cell_of(point).alias("cell"),
        *point.aliased(),
        "score",
        method.alias("method")
    )


def _interpolate_spikes(masked: DataFrame, grid: HexGrid) -> DataFrame:
    """Interpolate each spike from its nearer non-spike neighbour towards the other, capping the distance per step."""
    positions = array_positions(tokens_of("masked_sequence"), MASK_TOKEN)
    spikes = masked.select(
        "trip_id", explode_with_position(positions, "pos", "spike_no")
    )
    run_window = Window.partitionBy("trip_id", F.col("pos") - F.col("spike_no"))
    spikes = spikes.withColumns(
        {
            "before": F.min("pos").over(run_window) - 1,
            "after": F.max("pos").over(run_window) + 1,
        }
    )
    spikes_by_trip = spikes.groupBy("trip_id").agg(
        F.collect_list(F.struct("pos", "before", "after")).alias("spikes")
    )

    endpoints = [
        F.struct(
            F.get("points", index_col).isNull().alias("absent"),
            F.abs(F.col(index_col) - F.col("pos")).alias("steps"),
            F.get("points", index_col).alias("point"),
        )
        for index_col in ("before", "after")
    ]
    near = Point.of("near.point")
    far = Point.of(F.coalesce("far.point", "near.point"))
    step_fraction = F.least(
        1 / (F.col("after") - F.col("before")),
        F.try_divide(F.lit(_TOLERANCE_METRES), grid.distance(near, far)),
    )
    return (
        masked.join(spikes_by_trip, "trip_id")
        .select("trip_id", "points", F.inline("spikes"))
        .withColumns({"near": F.least(*endpoints), "far": F.greatest(*endpoints)})
        .select(
            "trip_id",
            "pos",
            *near.towards(far, F.col("near.steps") * step_fraction).aliased("line_")
        )
    )
