"""Streaming preprocessing of trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import truncate_array
from hextrail.functions.grid import DEFAULT_GRID, HexGrid
from hextrail.functions.polylines import INVALID
from hextrail.functions.tokens import TRAINING_LENGTH, UNKNOWN_ID
from hextrail.operators.trips import parse_trips, with_sequence
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint
from hextrail.sources.stored_table import StoredTable
from hextrail.sources.tables import SCHEMAS
from hextrail.streaming.runtime import StreamJob, deduplicate_stream

_SEQUENCES_SCHEMA = (
    "trip_id bigint, trajectory_sequence string, input_ids array<bigint>, n_unknown int"
)


def preprocessing_job(
    trips: DataFrame, vocabulary: Vocabulary, folder: str, grid: HexGrid = DEFAULT_GRID
) -> StreamJob:
    """Append each valid trip's sequence and training ids once; invalid trips go to ``quarantine``."""
    sequences_table = StoredTable(
        trips.sparkSession, f"{folder}/sequences", _SEQUENCES_SCHEMA
    )
    quarantine_table = StoredTable(
        trips.sparkSession, f"{folder}/quarantine", SCHEMAS["trips"]
    )
    is_invalid = F.col("status") == INVALID

    def process_batch(batch_df: DataFrame, version: int) -> None:
        parsed_df = with_sequence(parse_trips(batch_df), grid).drop("points")
        parsed_df = checkpoint(
            parsed_df.withColumn("polyline", F.when(is_invalid, F.col("polyline")))
        )
        quarantine_table.commit(version, parsed_df.filter(is_invalid))
        encoded_df = vocabulary.encode_texts(parsed_df).withColumns(
            {
                "input_ids": truncate_array("ids", TRAINING_LENGTH),
                "n_unknown": F.col("n_tokens")
                - F.size(F.array_remove("ids", UNKNOWN_ID)),
            }
        )
        sequences_table.commit(version, encoded_df)

    return StreamJob(
        deduplicate_stream(trips, "trips"), folder, sequences_table, process_batch
    )
