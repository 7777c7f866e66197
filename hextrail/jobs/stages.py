"""The preprocessing, pretraining and evaluation stages of the pipeline. Each stage returns its metrics."""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hextrail.functions.arrays import truncate_array
from hextrail.functions.tokens import (
    EVALUATION_LENGTH,
    SPECIAL_TOKENS,
    TRAINING_LENGTH,
    has_tokens,
    has_words,
    join_tokens,
    tokens_of,
    split_on_whitespace,
)
from hextrail.jobs.workspace import Settings, Workspace
from hextrail.models.base import predict
from hextrail.models.store import fit_model, load_model, save_model
from hextrail.operators.corpus import count_tokens
from hextrail.operators.masking import mask_id_at, random_position
from hextrail.operators.metrics import weighted_metrics
from hextrail.operators.ranking import number_duplicates
from hextrail.operators.sampling import EVAL, TRAIN, assign_splits, with_sampling_keys
from hextrail.operators.trip_reports import length_summary, trip_counts
from hextrail.operators.trips import parse_trips, row_hash, with_sequence
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint, stored
from hextrail.sources.csv_files import (
    read_plain_csv,
    read_sequences_csv,
    read_trips_csv,
    write_csv,
)
from hextrail.sources.files import VersionedOutput
from hextrail.sources.splits import read_splits, write_splits
from hextrail.sources.vocab_json import read_vocab_json, write_vocab_json


def preprocess(workspace: Workspace, settings: Settings) -> dict[str, Any]:
    """Convert raw trip files to cell sequences and build a vocabulary.

    Trip metrics are collected during the write, so polylines are parsed only once. The new sequences
    supersede the previous run's output only after the write completes, and no files are deleted.
    """
    parsed = parse_trips(
        read_trips_csv(workspace.spark, workspace.trips),
        settings.axis_order,
        settings.strict,
    )
    observation = Observation()
    observed = parsed.observe(
        observation,
        *trip_counts(F.col("status")),
        *length_summary(F.array_size("points"))
    )
    sequences = with_sequence(
        observed.filter(F.col("points").isNotNull()), settings.cell_grid()
    )
    with VersionedOutput(workspace.spark, workspace.sequence_folder).new() as path:
        write_csv(sequences.select("trip_id", "trajectory_sequence"), path)

    # Assigning IDs scans the cells twice, to pick range bounds and to sort. Checkpoint to aggregate them only once.
    cells = checkpoint(
        count_tokens(read_preprocessed(workspace)).select(F.col("token").alias("cell"))
    )
    vocabulary = Vocabulary.build(cells)
    write_vocab_json(vocabulary, workspace.vocabulary)
    return {
        **observation.get,
        "n_cells": vocabulary.size - len(SPECIAL_TOKENS),
        "vocab_size": vocabulary.size,
    }


def read_preprocessed(workspace: Workspace) -> DataFrame:
    """Read each trip's ``trip_id`` and ``trajectory_sequence`` from the latest preprocessing output."""
    return read_plain_csv(
        workspace.spark,
        workspace.sequences,
        "trip_id bigint, trajectory_sequence string",
    )


def pretrain(workspace: Workspace, settings: Settings) -> dict[str, Any]:
    """Split the sequences, save the splits and fit a model on the train split only.

    If the workspace specifies a hold-out file, skip splitting and train on all sequences.
    """
    vocabulary = read_vocab_json(workspace.spark, workspace.vocabulary)
    sequences = read_sequences_csv(workspace.spark, workspace.sequences).filter(
        has_tokens("trajectory_sequence")
    )
    if "seq_id" not in sequences.columns:
        sequences = with_sampling_keys(sequences)
    if workspace.holdout:
        return fit_and_save(workspace, settings, vocabulary, sequences)

    labelled, sizes = assign_splits(sequences, seed=settings.seed)
    splits = write_splits(labelled, sizes, workspace.splits)
    train, held_out = (
        splits.filter(F.col("split_name") == name) for name in (TRAIN, EVAL)
    )
    return sizes._asdict() | fit_and_save(
        workspace, settings, vocabulary, train, held_out
    )


def fit_and_save(
    workspace: Workspace,
    settings: Settings,
    vocabulary: Vocabulary,
    train: DataFrame,
    held_out: DataFrame | None = None,
) -> dict[str, Any]:
    """Fit and save a model on the truncated ``train`` sequences. Neural models report ``losses`` per cycle."""
    examples = vocabulary.encode_texts(train, max_len=TRAINING_LENGTH)
    if held_out is not None:
        held_out = vocabulary.encode_texts(held_out, max_len=TRAINING_LENGTH)
    model, history = fit_model(
        settings.model,
        examples,
        vocabulary,
        workspace.training,
        settings.recipe(),
        held_out,
    )
    save_model(model, vocabulary, workspace.model, workspace.grid(settings))
    return {"losses": [report._asdict() for report in history]}


def evaluate(workspace: Workspace, settings: Settings) -> dict[str, Any]:
    """Predict one masked token per held-out sequence with the saved model and return the metrics.

    A hold-out file may come from an external source, so it is tokenized on any whitespace.
    """
    spark = workspace.spark
    column = "trajectory_sequence"
    model, vocabulary = load_model(
        spark, workspace.model, settings.model, workspace.grid(settings)
    )
    if workspace.holdout:
        held_out = read_sequences_csv(spark, workspace.holdout).filter(
            has_words(column)
        )
        tokens = split_on_whitespace(column)
    else:
        held_out = read_splits(spark, workspace.splits, settings.split)
        tokens = tokens_of(column)
    if "seq_id" not in held_out.columns:
        held_out = held_out.withColumn("seq_id", row_hash(held_out))

    truncated = held_out.select(
        "seq_id",
        join_tokens(truncate_array(tokens, EVALUATION_LENGTH)).alias("kept_sequence"),
    )
    trials = number_duplicates(truncated).withColumn(
        "trial", F.concat_ws("-", "seq_id", F.nullif("copy_no", F.lit(0)))
    )
    examples = vocabulary.encode_texts(trials, "kept_sequence")
    masked = mask_id_at(
        examples, random_position(F.size("ids"), "trial", settings.seed)
    )
    predictions = vocabulary.decode(predict(model, masked), "pred_id", "pred_cell")
    output_columns = [
        "seq_id",
        "mask_pos",
        "label_id",
        "pred_id",
        "pred_cell",
        "score",
        "kept_sequence",
    ]
    with VersionedOutput(spark, workspace.predictions).new() as path:
        saved_predictions = stored(predictions.select(*output_columns), path)
    return weighted_metrics(saved_predictions).first().asDict()


def read_predictions(workspace: Workspace) -> DataFrame:
    """Read each sequence's masked position, label and prediction from the latest evaluation."""
    return workspace.spark.read.parquet(
        VersionedOutput(workspace.spark, workspace.predictions).current("predictions")
    )
