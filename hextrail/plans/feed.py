"""Plans over the stored position feed: trip assembly, gap filling and per-cell statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.grid import DEFAULT_GRID, Point
from hextrail.operators import tracks
from hextrail.operators.corpus import count_pairs
from hextrail.operators.routes import impute_gaps
from hextrail.plans.inputs import (
    read_corpus,
    read_track_hops,
    read_track_points,
    resolve_output_path,
    save_and_reload,
)
from hextrail.scratch import checkpoint
from hextrail.sources.csv_files import write_csv
from hextrail.sources.files import VersionedOutput


def assemble_trips(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed into trips with cell sequences, and also write the trips as CSV for preprocessing."""
    trips = checkpoint(tracks.assemble_tracks(read_track_points(spark, tables_dir)))
    with VersionedOutput(
        spark, resolve_output_path(spark, output_dir, "trips")
    ).new() as path:
        write_csv(trips.select("trip_id", "taxi_id", "start_ts", "polyline"), path)
    return trips.drop("polyline")


def interpolate_track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearly interpolate the points missing from gaps in the feed."""
    return tracks.interpolate_gaps(
        tracks.find_fillable_gaps(read_track_hops(spark, tables_dir))
    )


def impute_track_gaps(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the points missing from gaps in the feed, imputed along routes observed in the corpus.

    Also writes the completed tracks, where ``is_inserted`` distinguishes imputed points from observed ones.
    """
    points = read_track_points(spark, tables_dir)
    imputed = impute_gaps(
        tracks.find_fillable_gaps(tracks.track_hops(points)),
        count_pairs(read_corpus(spark, tables_dir)),
    )
    observed = points.drop("taxi_id").withColumn(
        "cell", DEFAULT_GRID.cell_of(Point.columns())
    )
    completed = imputed.unionByName(observed, allowMissingColumns=True)
    completed = completed.withColumn("is_inserted", F.col("gap_start").isNotNull())
    written = save_and_reload(completed, output_dir, "completed_tracks")
    return written.filter("is_inserted").drop("is_inserted")


def signal_loss_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cells with GPS signal loss, such as in tunnels, where imputation is needed most."""
    return tracks.find_signal_loss_cells(read_track_hops(spark, tables_dir))


def cell_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the average driving speed per cell and hour of day."""
    return tracks.speed_by_hour(read_track_hops(spark, tables_dir))
