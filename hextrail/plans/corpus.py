"""Plans over the corpus of cell sequences: encoding, splitting, masking, batching and route analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.tokens import PAD_ID, TRAINING_LENGTH, has_tokens, tokens_of
from hextrail.jobs.batches import export_batches
from hextrail.operators.corpus import (
    explode_tokens,
    transition_graph,
    truncation_report,
)
from hextrail.operators.masking import apply_mlm_masking, mask_one_word
from hextrail.operators.sampling import (
    assign_splits,
    assign_batches,
    pad_to_batch_width,
)
from hextrail.operators.sketches import find_frequent_triples
from hextrail.operators.subroutes import find_frequent_subroutes
from hextrail.plans.inputs import (
    read_corpus,
    read_encoded_corpus,
    read_saved_vocabulary,
)
from hextrail.scratch import new_scratch_path
from hextrail.sources import files
from hextrail.sources.splits import write_splits


def tokenize_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each sequence into one row per token, with its position."""
    return explode_tokens(read_corpus(spark, tables_dir)).select(
        "seq_id", "pos", "token"
    )


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per token in each sequence, with its id from the saved vocabulary."""
    return read_saved_vocabulary(spark, tables_dir).encode(
        tokenize_sequences(spark, tables_dir), "token", "token_id"
    )


def encode_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each sequence as a training example containing the ids of its first 128 tokens."""
    examples, _ = read_encoded_corpus(spark, tables_dir, TRAINING_LENGTH)
    return examples.select("seq_id", F.col("ids").alias("input_ids"), "n_tokens")


def pad_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly assign training examples to batches of 32 and pad each batch to its longest example."""
    examples = encode_dataset(spark, tables_dir).withColumn(
        "n_ids", F.size("input_ids")
    )
    padded = pad_to_batch_width(assign_batches(examples), {"input_ids": PAD_ID})
    return padded.select("seq_id", "batch_id", "n_ids", "input_ids", "attention_mask")


def split_dataset(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the corpus into exactly 95% train, 4% eval and 1% test, and write each split."""
    base_dir = output_dir or new_scratch_path(spark, "splits")
    labelled, sizes = assign_splits(
        read_corpus(spark, tables_dir).filter(has_tokens("trajectory_sequence"))
    )
    written = write_splits(labelled, sizes, f"{base_dir}/splits")
    files.write_json(spark, f"{base_dir}/split_sizes.json", sizes._asdict())
    n_tokens = F.size(tokens_of("trajectory_sequence")).alias("n_tokens")
    return written.select(F.col("seq_id").cast("bigint"), "split_name", n_tokens)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the sequences in each non-empty split."""
    labelled, _ = assign_splits(
        read_corpus(spark, tables_dir).filter(has_tokens("trajectory_sequence"))
    )
    return labelled.groupBy("split_name").agg(F.count("*").alias("n_sequences"))


def mlm_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply MLM masking to 15% of the cells in the training examples, keeping the original ids as labels."""
    corrupted = apply_mlm_masking(
        *read_encoded_corpus(spark, tables_dir, TRAINING_LENGTH)
    )
    return corrupted.select(
        "seq_id", F.size("ids").alias("n_ids"), "input_ids", "labels"
    )


def mask_one_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build evaluation examples by masking one uniformly sampled cell in each sequence."""
    return mask_one_word(read_corpus(spark, tables_dir))


def export_training_batches(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split, encode, mask and pad the corpus, and write the batches for an external trainer."""
    with files.VersionedOutput(
        spark, output_dir or new_scratch_path(spark, "batches")
    ).new() as path:
        splits = export_batches(
            read_corpus(spark, tables_dir),
            read_saved_vocabulary(spark, tables_dir),
            path,
        )
    split_dfs = [
        df.withColumn("split_name", F.lit(name)) for name, df in splits.items()
    ]
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), split_dfs
    )
    return df.select(
        "seq_id",
        "split_name",
        "n_ids",
        "batch_id",
        "input_ids",
        "labels",
        "attention_mask",
    )


def truncation_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the sequences truncated, and the tokens and cells lost, at each length limit."""
    return truncation_report(
        read_corpus(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def cell_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the directed graph of transitions between known cells, with counts and probabilities."""
    return transition_graph(
        read_corpus(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def frequent_subroutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subroutes that occur in at least 1% of the sequences, with no maximum length."""
    return find_frequent_subroutes(
        read_corpus(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def approx_heavy_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent token triples (heavy hitters) using a fixed-size sketch."""
    return find_frequent_triples(read_corpus(spark, tables_dir))
