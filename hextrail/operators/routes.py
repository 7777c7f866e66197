"""Impute jumps, masked spans and feed gaps using a corpus's cell transition graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import (
    projection_barrier,
    explode_with_position,
    element_at_offset,
)
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.tokens import join_tokens
from hextrail.functions.world_cells import get_cell_centres, get_cell_neighbours
from hextrail.functions.world_grid import WorldGrid
from hextrail.operators.corpus import with_probability
from hextrail.operators.joins import LookupTable
from hextrail.operators.paths import ANY_LENGTH, PATH_KEY, find_shortest_paths
from hextrail.operators.reachability import ENDPOINT_COLUMNS, label_reachable
from hextrail.operators.tracks import timestamp_in_gap, interpolate_gaps
from hextrail.operators.trip_shapes import find_jumps
from hextrail.scratch import checkpoint

# GPS spikes and missing points leave rare but very long moves in a corpus. The penalty per skipped cell
# exceeds the cost of an ordinary move, so that these moves are never used as shortcuts.
_SKIPPED_CELL_COST = 3.0


def _steps() -> Column:
    return Hex.named("from_cell").steps_to(Hex.named("to_cell"))


def _with_cost(pair_counts: DataFrame) -> DataFrame:
    """Add the negative log transition probability as ``cost``, so that the shortest path is the most likely."""
    return with_probability(pair_counts).withColumn("cost", -F.log("probability"))


def decode_spans(spans: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Return each span's most likely ``filling`` of the same length given the pair counts, and its ``log_prob``."""
    spans = checkpoint(spans.withColumn("n_moves", F.col("span_len") + 1))
    paths = find_shortest_paths(_with_cost(pair_counts), spans, exact_length=True)
    return (
        LookupTable(paths, PATH_KEY)
        .join(spans, ["request_id"], "left")
        .select(
            "request_id",
            "start_pos",
            "span_len",
            join_tokens("via").alias("filling"),
            (0.0 - F.col("cost")).alias("log_prob"),
        )
    )


def densify(
    trips: DataFrame, pair_counts: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return each valid trip's cell sequence, filling jumps with the most likely path of adjacent cells."""
    trips = checkpoint(trips.select("trip_id", "points"))
    jumps = checkpoint(
        find_jumps(trips, grid).select("trip_id", "pos", "from_cell", "to_cell")
    )
    jumps = jumps.withColumn("n_moves", F.lit(ANY_LENGTH))
    paths = find_shortest_paths(_with_cost(pair_counts.filter(_steps() == 1)), jumps)

    def with_sort_key(sort_key: Column, text: Column) -> Column:
        return F.struct(sort_key.alias("place"), text.alias("text"))

    imputed_segment = with_sort_key(F.col("pos") * 2 + 1, join_tokens("via"))
    imputations = (
        LookupTable(paths, PATH_KEY)
        .join(jumps, ["trip_id"], "left")
        .groupBy("trip_id")
        .agg(
            F.count("*").cast("int").alias("n_jumps"),
            F.count("cost").cast("int").alias("n_closed"),
            F.sum("cost").alias("total_cost"),
            F.collect_list(F.when(F.col("via").isNotNull(), imputed_segment)).alias(
                "chains"
            ),
        )
    )
    cells = F.transform(
        "points",
        lambda point, pos: with_sort_key(pos * 2, grid.cell_of(Point.of(point))),
    )
    dense_tokens = F.sort_array(F.concat(cells, F.coalesce("chains", F.array())))[
        "text"
    ]
    return (
        trips.join(imputations, "trip_id", "left")
        .fillna(0, ["n_jumps", "n_closed", "total_cost"])
        .select(
            "trip_id",
            "n_jumps",
            "n_closed",
            "total_cost",
            join_tokens(dense_tokens).alias("dense_sequence"),
        )
    )


def unroutable_jumps(
    trips: DataFrame, pair_counts: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the jumps in valid trips that ``densify`` cannot fill, counted per cell pair as ``n_jumps``.

    ``has_way_back`` is true if a path of adjacent cells exists in the reverse direction.
    """
    jumps = checkpoint(
        find_jumps(trips.select("points"), grid)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("n_jumps"))
    )
    bidirectional_pairs = jumps.select(*ENDPOINT_COLUMNS).union(
        jumps.select(*reversed(ENDPOINT_COLUMNS))
    )
    reachability = label_reachable(
        pair_counts.filter(_steps() == 1), bidirectional_pairs
    )
    unroutable = jumps.join(
        reachability.filter("NOT reachable"), ENDPOINT_COLUMNS, "left_semi"
    )
    return unroutable.join(
        reachability.toDF(*reversed(ENDPOINT_COLUMNS), "has_way_back"), ENDPOINT_COLUMNS
    )


def bridge_world_jumps(pair_counts: DataFrame, grid: WorldGrid) -> DataFrame:
    """Find the most likely path of adjacent world grid cells for each non-adjacent pair in ``pair_counts``.

    Adjacent pairs form the graph's edges. Each path is returned as cells and their centres, or null if none exists.
    """
    is_adjacent = F.array_contains(
        get_cell_neighbours("from_cell", grid), F.col("to_cell")
    )
    moves = checkpoint(
        pair_counts.filter("from_cell <> to_cell").withColumn("touch", is_adjacent)
    )
    # Jumps and edges share lineage, so re-alias the columns with ``toDF`` to avoid an ambiguous self-join.
    jumps = (
        moves.filter("NOT touch")
        .toDF(*moves.columns)
        .withColumn("n_moves", F.lit(ANY_LENGTH))
    )
    paths = find_shortest_paths(_with_cost(moves.filter("touch")), jumps).withColumn(
        "centres", get_cell_centres("via", grid)
    )
    return jumps.join(paths, PATH_KEY, "left").selectExpr(
        "from_cell",
        "to_cell",
        "n_transitions AS n_jumps",
        "cost",
        "via",
        "centres.lon AS lons",
        "centres.lat AS lats",
    )


def impute_gaps(
    gaps: DataFrame, pair_counts: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Impute each gap's missing points along the most likely route that fits within its duration.

    Extra time steps are allocated in proportion to each cell's dwell time in the corpus. Gaps with no
    feasible route fall back to linear interpolation.
    """
    pair_counts = checkpoint(pair_counts).filter(
        grid.is_cell_name("from_cell") & grid.is_cell_name("to_cell")
    )
    is_move = F.col("from_cell") != F.col("to_cell")
    edges = _with_cost(pair_counts.filter(is_move)).withColumn(
        "cost", F.col("cost") + (_steps() - 1) * _SKIPPED_CELL_COST
    )
    n_moves = F.sum(F.when(is_move, F.col("n_transitions")).otherwise(0))
    dwell_times = pair_counts.groupBy(F.col("from_cell").alias("cell")).agg(
        ((F.sum("n_transitions") - n_moves + 1) / (n_moves + 1)).alias(
            "stays_per_visit"
        )
    )
    endpoints = {
        f"{endpoint}_cell": grid.cell_of(Point.columns(f"{endpoint}_"))
        for endpoint in ("from", "to")
    }
    gaps = checkpoint(
        gaps.withColumns({**endpoints, "n_moves": F.col("n_missing") + 1})
    )
    paths = LookupTable(find_shortest_paths(edges, gaps), PATH_KEY)

    columns = ["trip_id", "ts", "gap_start", "lon", "lat"]
    routed_points = _interpolate_visit_points(
        _assign_visit_steps(paths.join(gaps, ["trip_id"]), dwell_times), grid
    )
    linear_points = interpolate_gaps(paths.join(gaps, ["trip_id"], "left_anti"))
    points = routed_points.select(*columns).unionByName(linear_points.select(*columns))
    return points.withColumn("cell", grid.cell_of(Point.columns()))


def _assign_visit_steps(routed_gaps: DataFrame, dwell_times: DataFrame) -> DataFrame:
    """Return one row per cell of each gap's route, with its time step range ``first_step`` to ``last_step``.

    Step 0 is the ping before the gap and step ``n_moves`` the ping after it. Every cell gets at least one step.
    """
    last_cell = F.array_remove(F.array("to_cell"), F.col("from_cell"))
    visits = (
        routed_gaps.withColumn(
            "route",
            projection_barrier(F.concat(F.array("from_cell"), "via", last_cell)),
        )
        .select("*", explode_with_position("route", "cell"))
        .withColumns(
            {
                "previous_cell": element_at_offset("route", -1),
                "next_cell": element_at_offset("route", 1),
                "n_spare": F.col("n_moves") + 1 - F.size("route"),
            }
        )
        .drop("route", "via")
    )
    visits = (
        LookupTable(dwell_times, ["cell"])
        .join(visits, ["trip_id"], "left")
        .fillna(1.0, ["stays_per_visit"])
    )
    gap_window = Window.partitionBy("trip_id", "gap_start")
    cumulative_fraction = F.sum("stays_per_visit").over(
        gap_window.orderBy("pos")
    ) / F.sum("stays_per_visit").over(gap_window)
    timed_visits = visits.withColumn(
        "last_step",
        F.col("pos") + F.rint(F.col("n_spare") * cumulative_fraction).cast("int"),
    )
    return timed_visits.withColumn(
        "first_step", F.lag("last_step", 1, -1).over(gap_window.orderBy("pos")) + 1
    )


def _interpolate_visit_points(visits: DataFrame, grid: HexGrid) -> DataFrame:
    """Linearly interpolate one point per missing step between each cell's entry and exit points."""
    cell = Hex.columns()

    def get_boundary_point(other_cell: Hex, fallback: Point) -> Point:
        inset_point = grid.centre(cell).towards(
            grid.centre(other_cell), 0.49 / cell.steps_to(other_cell)
        )
        return Point(
            F.coalesce(inset_point.lon, fallback.lon),
            F.coalesce(inset_point.lat, fallback.lat),
        )

    visits_with_coords = visits.select(
        "*",
        *Hex.named("cell").aliased(),
        *Hex.named("previous_cell").aliased("previous_"),
        *Hex.named("next_cell").aliased("next_"),
    )
    crossings = visits_with_coords.select(
        "*",
        *get_boundary_point(Hex.columns("previous_"), Point.columns("from_")).aliased(
            "entry_"
        ),
        *get_boundary_point(Hex.columns("next_"), Point.columns("to_")).aliased(
            "exit_"
        ),
    )
    step = F.col("step")
    entry_step = F.greatest(F.col("first_step") - 0.5, F.lit(0))
    exit_step = F.least(F.col("last_step") + 0.5, "n_moves")
    point = Point.columns("entry_").towards(
        Point.columns("exit_"), (step - entry_step) / (exit_step - entry_step)
    )
    return (
        crossings.withColumn("step", F.explode(F.sequence("first_step", "last_step")))
        .filter(step.between(1, F.col("n_missing")))
        .select(
            "trip_id", "gap_start", timestamp_in_gap(step).alias("ts"), *point.aliased()
        )
    )
