"""DuckDB reference queries for round trips through the pipeline's interchange files."""

from hextrail.plans.trips_sql import BUILD_VOCAB

TRIP_POLYLINES = "SELECT trip_id, polyline FROM trips"

ALL_SEQUENCES = "SELECT seq_id, trajectory_sequence FROM cell_sequences"

SEQUENCES_WITH_TOKENS = f"{ALL_SEQUENCES} WHERE trajectory_sequence <> ''"

EXPORT_VOCABULARY = f"SELECT token, token_id FROM ({BUILD_VOCAB})"
