"""Split a directory of sequence files into training files and a hold-out file for external use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.draws import DEFAULT_SEED
from hextrail.functions.tokens import has_tokens
from hextrail.operators.sampling import (
    EVAL,
    TEST,
    TRAIN,
    SplitSizes,
    assign_splits,
    with_sampling_keys,
)
from hextrail.scratch import expiring_tables
from hextrail.sources import files
from hextrail.sources.csv_files import (
    SEQUENCE_HEADER,
    read_sequences_csv,
    write_csv,
    write_one_csv,
)

_SPLIT_PATHS = {TRAIN: "train", EVAL: "eval", TEST: "test.csv"}


def split_files(
    spark: SparkSession, source: str, folder: str, seed: int = DEFAULT_SEED
) -> SplitSizes:
    """Split non-empty sequences 95/4/1 into train, eval and test, assigning duplicates independently.

    Writes a new output version under ``folder`` with the CSV directories ``train`` and ``eval``, a single
    ``test.csv`` file, and ``sizes.json``. The split does not depend on row order or input file layout.
    """
    with expiring_tables(spark), files.VersionedOutput(spark, folder).new() as path:
        texts = (
            read_sequences_csv(spark, source)
            .select("trajectory_sequence")
            .filter(has_tokens("trajectory_sequence"))
        )
        labelled, sizes = assign_splits(with_sampling_keys(texts), seed=seed)
        for name, subpath in _SPLIT_PATHS.items():
            split_df = (
                labelled.filter(F.col("split_name") == name)
                .select("trajectory_sequence")
                .toDF(SEQUENCE_HEADER)
            )
            (write_one_csv if name == TEST else write_csv)(
                split_df, f"{path}/{subpath}"
            )
        files.write_json(spark, f"{path}/sizes.json", sizes._asdict())
    return sizes


def read_split_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each split's sequences from the latest output version in ``folder``."""
    path = files.VersionedOutput(spark, folder).current("split files")
    return {
        name: read_sequences_csv(spark, f"{path}/{subpath}")
        for name, subpath in _SPLIT_PATHS.items()
    }
