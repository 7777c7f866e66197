"""Input readers and output helpers shared by the plans."""

from pyspark.sql import DataFrame, SparkSession

from hextrail.operators.tracks import track_hops, deduplicate_track_points
from hextrail.operators.trips import valid_trips
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import new_scratch_path, stored
from hextrail.sources.files import VersionedOutput
from hextrail.sources.tables import Tables


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir/name``, or a new path in the shared scratch space if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def save_and_reload(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as a new version under the path from ``resolve_output_path`` and read it back."""
    with VersionedOutput(
        df.sparkSession, resolve_output_path(df.sparkSession, output_dir, name)
    ).new() as path:
        return stored(df, path)


def read_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("trips")


def read_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips with a valid polyline, keeping duplicates."""
    return valid_trips(read_raw_trips(spark, tables_dir))


def read_distinct_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips with a valid polyline, dropping duplicates."""
    return valid_trips(Tables(spark, tables_dir).read_distinct("trips"))


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("cell_sequences")


def read_saved_vocabulary(spark: SparkSession, tables_dir: str) -> Vocabulary:
    return Vocabulary(Tables(spark, tables_dir).read("saved_vocab"))


def read_encoded_corpus(
    spark: SparkSession, tables_dir: str, max_len: int | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return the encoded non-empty sequences (``seq_id``, ``n_tokens``, ``ids``) and the vocabulary used."""
    vocabulary = read_saved_vocabulary(spark, tables_dir)
    examples = vocabulary.encode_texts(read_corpus(spark, tables_dir), max_len=max_len)
    return examples.drop("trajectory_sequence"), vocabulary


def read_mask_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read_distinct("mask_requests")


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read_distinct("prediction_log")


def read_track_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_track_points(Tables(spark, tables_dir).read("gps_pings"))


def read_track_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_hops(read_track_points(spark, tables_dir))
