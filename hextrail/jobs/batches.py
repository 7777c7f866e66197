"""Export a corpus as ready-to-use batches for an external trainer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.draws import DEFAULT_SEED
from hextrail.functions.tokens import PAD_ID, TRAINING_LENGTH, has_tokens
from hextrail.operators.masking import IGNORED_LABEL, apply_mlm_masking
from hextrail.operators.sampling import (
    EVAL,
    TEST,
    TRAIN,
    assign_splits,
    assign_batches,
    pad_to_batch_width,
)
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint, stored


def export_batches(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    seed: int = DEFAULT_SEED,
    epoch: int = 0,
) -> dict[str, DataFrame]:
    """Write each split to its own Parquet directory under ``folder`` and return the written splits.

    The train and eval splits are masked and padded, with each batch's rows contiguous in one file. The test
    split keeps its unmasked text. Changing ``epoch`` changes the batching and masking, but not the splits.
    """
    labelled, _ = assign_splits(
        sequences.filter(has_tokens("trajectory_sequence")), seed=seed
    )
    examples = vocabulary.encode_texts(labelled, max_len=TRAINING_LENGTH).withColumn(
        "n_ids", F.size("ids")
    )

    def build_batches(df: DataFrame) -> DataFrame:
        masked = apply_mlm_masking(
            assign_batches(df, seed=seed, epoch=epoch),
            vocabulary,
            seed=seed,
            epoch=epoch,
        )
        padded = pad_to_batch_width(
            masked, {"input_ids": PAD_ID, "labels": IGNORED_LABEL}
        )
        return padded.select(
            "seq_id", "n_ids", "batch_id", "input_ids", "labels", "attention_mask"
        )

    split_name = F.col("split_name")
    held_out = checkpoint(examples.filter(split_name != TRAIN))
    splits = {
        TRAIN: build_batches(examples.filter(split_name == TRAIN)),
        EVAL: build_batches(held_out.filter(split_name == EVAL)),
        TEST: held_out.filter(split_name == TEST).select(
            "seq_id", "n_ids", "trajectory_sequence"
        ),
    }
    return {name: stored(df, f"{folder}/{name}") for name, df in splits.items()}
