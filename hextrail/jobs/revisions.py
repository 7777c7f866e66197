"""Incrementally maintain stored sequences and cell counts as trips are inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.grid import DEFAULT_GRID, HexGrid
from hextrail.operators.corpus import explode_tokens
from hextrail.operators.ranking import first_per_group
from hextrail.operators.trips import parse_trips, valid_trips, with_sequence
from hextrail.scratch import checkpoint
from hextrail.sources.stored_table import StoredTable

_SEQUENCES_SCHEMA = "trip_id bigint, revised_at timestamp_ntz, revision_id bigint, trajectory_sequence string"


class SequenceStore:
    """Stores each trip's current cell sequence and the total point count per cell.

    A merge writes only the changed trips. A deleted trip remains as a tombstone row with a null
    sequence, so a late-arriving older revision cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, grid: HexGrid = DEFAULT_GRID):
        self._grid = grid
        self._trips = StoredTable(
            spark, f"{folder}/sequences", _SEQUENCES_SCHEMA, ["trip_id"]
        )
        self.counts = StoredTable(
            spark, f"{folder}/cell_counts", "cell string, n_points bigint", ["cell"]
        )

    def initialise(self, trips: DataFrame) -> None:
        """Store distinct raw trips as version 0. Does nothing if the store is already initialised."""
        self._trips.commit(0, with_sequence(valid_trips(trips), self._grid))

    def sequences(self) -> DataFrame:
        """Return the trips that currently have a sequence. ``revision_id`` is null for unrevised trips."""
        return (
            self._trips.read()
            .filter(F.col("trajectory_sequence").isNotNull())
            .drop("revised_at")
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest revision per trip, regardless of arrival order. Ties go to the highest revision ID."""
        applied = (
            self._trips.read()
            .filter(F.col("revision_id").isNotNull())
            .drop("trajectory_sequence")
        )
        candidates = revisions.withColumn("is_new", F.lit(True)).unionByName(
            applied.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        order_by = [F.desc("revised_at"), F.desc("revision_id"), "is_new"]
        updates = first_per_group(candidates, ["trip_id"], order_by).filter("is_new")
        parsed = parse_trips(
            updates.withColumn(
                "polyline", F.when(~F.col("is_deleted"), F.col("polyline"))
            )
        )
        self._trips.commit(
            self._trips.next_version(), with_sequence(parsed, self._grid)
        )

    def refresh_counts(self) -> None:
        """Incrementally update the counts to the latest sequences version, using only the changed trips."""
        for version in range(self.counts.next_version(), self._trips.next_version()):
            added = self._trips.written_by(version)
            replaced = self._trips.read(version - 1).join(added, "trip_id", "left_semi")
            deltas = added.withColumn("sign", F.lit(1)).unionByName(
                replaced.withColumn("sign", F.lit(-1))
            )
            updated = checkpoint(
                explode_tokens(deltas)
                .groupBy(F.col("token").alias("cell"))
                .agg(F.sum("sign").alias("change"))
                .filter(F.col("change") != 0)
                .join(self.counts.read(), "cell", "left")
                .select(
                    "cell",
                    (F.coalesce("n_points", F.lit(0)) + F.col("change")).alias(
                        "n_points"
                    ),
                )
            )
            self.counts.commit(
                version,
                updated.filter("n_points > 0"),
                deleted_keys=updated.filter("n_points = 0"),
            )

    def count_changes(self, since: int) -> DataFrame:
        """Return the cells whose current stored count differs from their count at version ``since``."""
        before = self.counts.read(since).withColumnRenamed("n_points", "n_before")
        after = self.counts.read().withColumnRenamed("n_points", "n_after")
        return (
            before.join(after, "cell", "full").fillna(0).filter("n_before <> n_after")
        )
