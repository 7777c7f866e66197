"""The Parquet input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

READ_PARTITIONS_SETTING = "spark.hextrail.readPartitions"

SCHEMAS = {
    "trips": "trip_id bigint, taxi_id bigint, start_ts timestamp_ntz, missing_data boolean, polyline string",
    "trip_revisions": (
        "revision_id bigint, trip_id bigint, revised_at timestamp_ntz, is_deleted boolean, polyline string"
    ),
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "gps_pings": (
        "ping_id bigint, taxi_id bigint, trip_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
        "lon double, lat double"
    ),
    "cell_sequences": "seq_id bigint, trajectory_sequence string",
    "mask_requests": "request_id bigint, requested_at timestamp_ntz, masked_sequence string",
    "prediction_log": (
        "example_id bigint, model_name string, logged_at timestamp_ntz, mask_pos int, label_id bigint, "
        "pred_id bigint, score double"
    ),
    "saved_vocab": "token_id bigint, token string",
    "encoder_tokens": "token_id bigint, embedding array<float>, bias float",
    "encoder_matrices": "matrix_name string, row_no bigint, weights array<float>",
}

# Rows with the same values in these columns are duplicates.
PRIMARY_KEYS = {
    "trips": ["trip_id"],
    "gps_pings": ["ping_id"],
    "mask_requests": ["request_id"],
    "prediction_log": ["example_id", "model_name"],
}

# Evenly distributed keys for tables with a whole trip per row, where compute costs far more than I/O.
_REPARTITION_KEYS = {
    "trips": "trip_id",
    "trip_csv_lines": "line_no",
    "cell_sequences": "seq_id",
    "mask_requests": "request_id",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that stores each table as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read the table with its declared schema, without repartitioning or deduplicating."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table, repartitioning it if it has a repartition key and ``READ_PARTITIONS_SETTING`` is set.

        The shuffle is worthwhile when there are fewer row groups than cores, since Spark cannot split a row group.
        """
        df = self.scan(name)
        n_partitions = self.spark.conf.get(READ_PARTITIONS_SETTING, None)
        return (
            df.repartition(int(n_partitions), _REPARTITION_KEYS[name])
            if n_partitions and name in _REPARTITION_KEYS
            else df
        )

    def read_distinct(self, name: str) -> DataFrame:
        """Read the table and deduplicate it by primary key."""
        return self.read(name).dropDuplicates(PRIMARY_KEYS[name])
