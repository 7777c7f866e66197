"""Query plans for the raw trip export: parsing, cell assignment, vocabulary, statistics and maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.grid import HexGrid, Point
from hextrail.functions.polylines import AXIS_ORDERS, EMPTY, parse_polyline
from hextrail.functions.tokens import TRAINING_LENGTH, is_cell_id
from hextrail.functions.world_cells import (
    get_cell_centre,
    get_cell_neighbours,
    cell_to_parent,
)
from hextrail.functions.world_grid import WorldGrid
from hextrail.jobs.ingest import UploadStore, load_with_inferred_types
from hextrail.jobs.revisions import SequenceStore
from hextrail.operators import sketches, trip_reports, trip_shapes
from hextrail.operators.components import cell_components
from hextrail.operators.corpus import count_pairs, count_tokens
from hextrail.operators.routes import bridge_world_jumps
from hextrail.operators.trips import (
    cell_visits,
    count_cells,
    parse_trips,
    explode_trip_points,
    with_sequence,
    with_unique_key,
)
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans.inputs import (
    read_corpus,
    read_distinct_valid_trips,
    resolve_output_path,
    read_raw_trips,
    save_and_reload,
    read_saved_vocabulary,
    read_valid_trips,
)
from hextrail.scratch import new_scratch_path, stored
from hextrail.sources.stored_table import StoredTable
from hextrail.sources.tables import Tables
from hextrail.sources.vocab_json import read_vocab_json, write_vocab_json


def select_polyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each raw row's trip id and polyline, adding a surrogate key that is unique even for duplicate rows."""
    return with_unique_key(
        read_raw_trips(spark, tables_dir).select("trip_id", "polyline"), "trip_key"
    )


def parse_polylines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each polyline into coordinate arrays and a status of valid, empty or invalid."""
    is_empty = F.col("status") == EMPTY
    coord_cols = [
        F.when(is_empty, F.array()).otherwise(F.col(f"points.{axis}")).alias(f"{axis}s")
        for axis in ("lon", "lat")
    ]
    return parse_trips(read_raw_trips(spark, tables_dir)).select(
        "trip_id", "status", *coord_cols
    )


def drop_empty_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop empty and invalid trips, and return the point count of each remaining row."""
    return read_valid_trips(spark, tables_dir).select(
        "trip_id", F.size("points").alias("n_points")
    )


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point to a cell of the planar hexagonal grid."""
    return cell_visits(read_valid_trips(spark, tables_dir)).select(
        "trip_id", "pos", "cell"
    )


def explode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode trips into one row per cell visit, with the taxi id and visit timestamp."""
    visits = cell_visits(read_valid_trips(spark, tables_dir))
    return visits.select(
        "trip_id", "taxi_id", trip_shapes.timestamp_at("pos").alias("visit_ts"), "cell"
    )


def assign_global_cells(
    spark: SparkSession, tables_dir: str, axis_order: str | None = None
) -> DataFrame:
    """Assign each point to an H3 cell, parsing coordinates in ``axis_order``, or in both orders by default.

    Trips are validated separately for each axis order. Vocabularies that were built with swapped axes
    contain the cells of the ``latlon`` order.
    """
    parsed_polylines = [
        F.struct(
            F.lit(order).alias("axis_order"),
            parse_polyline(F.col("polyline"), order).alias("points"),
        )
        for order in ([axis_order] if axis_order else AXIS_ORDERS)
    ]
    trips = read_raw_trips(spark, tables_dir).select(
        "trip_id", F.inline_outer(F.array(*parsed_polylines))
    )
    points = explode_trip_points(trips.filter(F.col("points").isNotNull())).select(
        "trip_id", "pos", "axis_order", "point.*"
    )
    return WorldGrid().with_cell(points, Point.columns(), "cell").drop("lon", "lat")


def locate_global_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each visited H3 cell with its centre, parent cell and edge-adjacent neighbours."""
    grid = WorldGrid()
    points = explode_trip_points(
        read_valid_trips(spark, tables_dir).select("points")
    ).select("point.*")
    cells = grid.with_cell(points, Point.columns(), "cell").select("cell").distinct()
    return cells.withColumn("centre", get_cell_centre("cell", grid)).select(
        "cell",
        "centre.*",
        cell_to_parent("cell").alias("parent_cell"),
        get_cell_neighbours("cell", grid).alias("neighbours"),
    )


def bridge_global_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute the most likely path of adjacent cells wherever trips skip H3 cells, as ids and coordinates."""
    sequences = with_sequence(read_distinct_valid_trips(spark, tables_dir), WorldGrid())
    return bridge_world_jumps(
        count_pairs(stored(sequences.select("trajectory_sequence"))), WorldGrid()
    )


def cells_to_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each valid row to a space-separated sequence of cell tokens."""
    return with_sequence(read_valid_trips(spark, tables_dir)).select(
        "trip_id", "trajectory_sequence"
    )


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the points in each cell."""
    return count_cells(read_valid_trips(spark, tables_dir))


def trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the total, empty and invalid rows in the export."""
    return parse_trips(read_raw_trips(spark, tables_dir)).agg(
        *trip_reports.trip_counts(F.col("status"))
    )


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum number of points per valid row."""
    return read_valid_trips(spark, tables_dir).agg(
        *trip_reports.length_summary(F.size("points"))
    )


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the export's trip counts, vocabulary size and trip lengths in one row."""
    return trip_reports.summarise_export(parse_trips(read_raw_trips(spark, tables_dir)))


def build_vocab(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign dense ids to the special tokens and all visited cells, and save the vocabulary table."""
    vocabulary = Vocabulary.build(cell_counts(spark, tables_dir))
    return save_and_reload(vocabulary.table, output_dir, "vocabulary").withColumn(
        "is_special", ~is_cell_id("token_id")
    )


def vocab_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cell tokens and total tokens in the export's vocabulary."""
    vocab_df = Vocabulary.build(cell_counts(spark, tables_dir)).table
    return vocab_df.agg(
        F.count_if(is_cell_id("token_id")).alias("n_cells"),
        F.count("*").alias("vocab_size"),
    )


def encode_fine_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode training examples on cells a few metres wide, using a dedicated vocabulary that can reach millions of tokens."""
    trips = read_valid_trips(spark, tables_dir)
    grid = HexGrid(resolution=14)
    vocabulary = Vocabulary.build(count_cells(trips, grid=grid))
    examples = vocabulary.encode_texts(
        with_sequence(trips, grid), max_len=TRAINING_LENGTH
    )
    return examples.select("trip_id", F.col("ids").alias("input_ids"), "n_tokens")


def extend_vocab(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend a JSON copy of the saved vocabulary with the export's new cells, preserving existing ids."""
    vocab_dir = output_dir or new_scratch_path(spark, "vocab")
    write_vocab_json(
        read_saved_vocabulary(spark, tables_dir), f"{vocab_dir}/vocab.json"
    )
    base_vocab = read_vocab_json(spark, f"{vocab_dir}/vocab.json")
    extended_vocab = base_vocab.extend(cell_counts(spark, tables_dir))
    write_vocab_json(extended_vocab, f"{vocab_dir}/extended_vocab.json")
    is_new = F.col("token_id") >= base_vocab.id_limit
    return extended_vocab.table.withColumns(
        {"saved_id": F.when(~is_new, F.col("token_id")), "is_new": is_new}
    )


def resolution_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare vocabulary size and spatial precision across resolutions 7 to 11."""
    return trip_reports.sweep_resolutions(read_valid_trips(spark, tables_dir))


def vocab_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily out-of-vocabulary counts and rates against the saved vocabulary."""
    return trip_reports.coverage_by_day(
        read_valid_trips(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def weekly_cell_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the drift of each week's cell distribution from the training corpus."""
    return trip_reports.drift_by_week(
        read_distinct_valid_trips(spark, tables_dir),
        count_tokens(read_corpus(spark, tables_dir)),
    )


def approx_vocab_growth(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct cell counts at three resolutions.

    Daily sketches are added to those in ``output_dir``, so incremental runs do not need historical trips.
    """
    table = StoredTable(
        spark,
        resolve_output_path(spark, output_dir, "sketches"),
        sketches.DAILY_SKETCH_SCHEMA,
    )
    table.commit(
        table.next_version(),
        sketches.daily_cell_sketches(read_valid_trips(spark, tables_dir)),
    )
    return sketches.cell_growth(table.read())


def approx_trip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of trip length and hop distance, for setting length limits and spike thresholds."""
    return sketches.trip_quantiles(read_distinct_valid_trips(spark, tables_dir))


def trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each trip's duration, distance driven, detour ratio and longest hop."""
    return trip_shapes.measure_trips(read_valid_trips(spark, tables_dir)).distinct()


def mask_gps_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mask GPS outliers in each trip's sequence so they can be imputed."""
    return trip_shapes.mask_spikes(read_distinct_valid_trips(spark, tables_dir))


def detect_cell_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hops that skip cells, and report whether the trip was flagged as having missing data."""
    was_flagged = F.col("missing_data").eqNullSafe(True).alias("was_flagged")
    jumps = trip_shapes.find_jumps(read_valid_trips(spark, tables_dir))
    return jumps.select(
        "trip_id", "pos", "from_cell", "to_cell", "n_steps", "distance_m", was_flagged
    ).distinct()


def detect_swapped_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find trips that were likely logged latitude first and would add spurious cells to the vocabulary."""
    return trip_reports.find_swapped_axes(
        read_valid_trips(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    ).distinct()


def detect_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the location and length of stops lasting at least three minutes."""
    return trip_shapes.find_stops(read_valid_trips(spark, tables_dir)).distinct()


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trip counts and median duration for each pair of origin and destination cells."""
    return trip_shapes.count_flows(read_valid_trips(spark, tables_dir))


def cell_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the cell graph's connected components, including isolated cells. Routes cannot be imputed between them."""
    return cell_components(read_valid_trips(spark, tables_dir))


def ingest_trip_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV lines into a typed table and a quarantine table, and return each line's status."""
    store = UploadStore(spark, output_dir or new_scratch_path(spark, "uploads"))
    store.load(Tables(spark, tables_dir).read("trip_csv_lines"))
    lines = store.trips.read().unionByName(
        store.quarantine.read(), allowMissingColumns=True
    )
    return lines.select("file_name", "line_no", "status", "trip_id", "n_points")


def infer_trip_schema(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV lines with schema inference, and return each column's per-file and merged type."""
    lines = Tables(spark, tables_dir).read("trip_csv_lines")
    return load_with_inferred_types(
        lines, resolve_output_path(spark, output_dir, "typed_uploads")
    )


def _build_revised_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> SequenceStore:
    tables = Tables(spark, tables_dir)
    store = SequenceStore(spark, output_dir or new_scratch_path(spark, "revisions"))
    store.initialise(tables.read_distinct("trips"))
    store.merge(tables.read("trip_revisions"))
    return store


def merge_trip_revisions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updated, late-arriving and deleted trips into the stored sequences, and return the result."""
    return _build_revised_store(spark, tables_dir, output_dir).sequences()


def refresh_cell_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored cell counts from the revisions, and return the cells whose counts differ from the export's."""
    store = _build_revised_store(spark, tables_dir, output_dir)
    store.refresh_counts()
    return store.count_changes(since=0)
