"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and its result is written to Parquet and read back.
Filter stages pass rows through unchanged, including any extra columns. Every stage treats null text as
empty, processes long texts without truncation, passes null ids through, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hextrail.llm import plans
from hextrail.llm.decontamination import drop_contaminated
from hextrail.llm.exact_dedup import drop_duplicates
from hextrail.llm.packing import pack_pieces
from hextrail.llm.simhash import drop_near_duplicates
from hextrail.scratch import expiring_tables, new_scratch_path, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a severity model fitted on the labelled documents in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    return plans.fit_severity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id, even if rows are identical."""
    return drop_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash fingerprint, within a Hamming distance of 3.

    Each group keeps one row with the smallest id, even if rows are identical.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark"), window=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and sequence position. Drop extra columns."""
    packed_df = pack_pieces(plans.training_pieces(docs), plans.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, saving each result by stage name in a new ``output_dir``."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = plans.read_table(spark, sf_dir)
    for name, stage in STAGES:
        with expiring_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
