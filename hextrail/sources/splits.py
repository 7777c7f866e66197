"""Corpus storage partitioned by split, so reading one split scans only its own files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.operators.sampling import SplitSizes
from hextrail.scratch import stored
from hextrail.sources import files

_SCHEMA = "seq_id string, trip_id string, trajectory_sequence string, split_name string"


def write_splits(sequences: DataFrame, sizes: SplitSizes, folder: str) -> DataFrame:
    """Write unmasked sequences as a new version partitioned by ``split_name``, and return the written rows.

    ``seq_id`` is stored as a string because sequences without a source id use a hash instead.
    """
    spark = sequences.sparkSession
    id_cols = [
        F.col(name).cast("string")
        for name in ("seq_id", "trip_id")
        if name in sequences.columns
    ]
    with files.VersionedOutput(spark, folder).new() as path:
        df = stored(
            sequences.select(*id_cols, "trajectory_sequence", "split_name"),
            path,
            partition_by="split_name",
        )
        files.write_json(spark, f"{path}/_sizes.json", sizes._asdict())
    return df


def read_splits(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the named splits (default: all). Raise ``FileNotFoundError`` if the saved row count does not match."""
    path = files.VersionedOutput(spark, folder).current("saved splits")
    sizes = files.read_json(
        spark, files.require_path(spark, f"{path}/_sizes.json", "saved splits")
    )
    names = names or tuple(name.removeprefix("n_") for name in sizes)
    df = (
        spark.read.schema(_SCHEMA)
        .parquet(path)
        .filter(F.col("split_name").isin(*names))
    )
    if (n_found := df.count()) != (
        n_saved := sum(sizes[f"n_{name}"] for name in names)
    ):
        raise FileNotFoundError(
            f"The {', '.join(names)} split at {path} has {n_found} of its {n_saved} sequences"
        )
    return df
