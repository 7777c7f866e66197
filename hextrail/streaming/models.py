"""Streaming jobs for incremental training, inference and model monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.tokens import is_cell_id
from hextrail.models.base import rank_cells
from hextrail.models.context import extract_context_windows
from hextrail.models.store import load_model
from hextrail.operators.metrics import is_correct
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint
from hextrail.sources.stored_table import StoredTable
from hextrail.streaming.runtime import StreamJob, deduplicate_stream

_CONTEXT_COLUMNS = ["left_id", "right_id"]
_COUNTS_SCHEMA = "left_id bigint, right_id bigint, token_id bigint, n bigint"
_MODEL_SCHEMA = (
    "left_id bigint, right_id bigint, best_id bigint, n_best bigint, n_total bigint"
)
_PREDICTIONS_SCHEMA = (
    "request_id bigint, mask_pos int, cell string, backoff_level int, score double"
)
_METRICS_SCHEMA = "model_name string, period_start timestamp_ntz, n_scored bigint, n_failed bigint, n_correct bigint, accuracy double"


def context_model_job(
    sequences: DataFrame, vocabulary: Vocabulary, folder: str
) -> StreamJob:
    """Maintain the most frequent cell id per (left, right) context, matching a batch fit on all sequences so far.

    Full counts are stored alongside the model, since any id may later become the most frequent. Each
    micro-batch reads only the buckets for its own contexts and upserts only those contexts.
    """
    spark = sequences.sparkSession
    counts_table = StoredTable(
        spark,
        f"{folder}/counts",
        _COUNTS_SCHEMA,
        [*_CONTEXT_COLUMNS, "token_id"],
        bucket_by=_CONTEXT_COLUMNS,
    )
    model_table = StoredTable(spark, f"{folder}/model", _MODEL_SCHEMA, _CONTEXT_COLUMNS)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        contexts_df = extract_context_windows(vocabulary.encode_texts(batch_df)).filter(
            is_cell_id("token_id")
        )
        incoming_df = checkpoint(
            contexts_df.groupBy(*counts_table.key).agg(F.count("*").alias("n"))
        )
        existing_df = counts_table.matching(incoming_df, _CONTEXT_COLUMNS, version - 1)
        merged_df = checkpoint(
            existing_df.unionByName(incoming_df)
            .groupBy(*counts_table.key)
            .agg(F.sum("n").alias("n"))
        )
        counts_table.commit(version, merged_df)
        top_cells_df = merged_df.groupBy(*_CONTEXT_COLUMNS).agg(
            F.max_by("token_id", F.struct("n", -F.col("token_id"))).alias("best_id"),
            F.max("n").alias("n_best"),
            F.sum("n").alias("n_total"),
        )
        model_table.commit(version, top_cells_df)

    return StreamJob(sequences, folder, model_table, process_batch)


def fill_masks_job(requests: DataFrame, model_folder: str, folder: str) -> StreamJob:
    """Append a saved model's top predicted cell for every mask, processing each request once.

    ``backoff_level`` is null for models that have no backoff levels.
    """
    model, vocabulary = load_model(requests.sparkSession, model_folder)
    predictions_table = StoredTable(
        requests.sparkSession, f"{folder}/answers", _PREDICTIONS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        predictions_table.commit(version, rank_cells(model, vocabulary, batch_df, 1))

    return StreamJob(
        deduplicate_stream(requests, "mask_requests"),
        folder,
        predictions_table,
        process_batch,
    )


def prediction_metrics_job(
    predictions: DataFrame,
    folder: str,
    window_duration: str = "6 hours",
    slide_duration: str = "1 hour",
) -> StreamJob:
    """Maintain each served model's accuracy and failure count over sliding windows."""
    metrics_df = (
        deduplicate_stream(predictions, "prediction_log")
        .groupBy(
            "model_name",
            F.window("logged_at", window_duration, slide_duration)["start"].alias(
                "period_start"
            ),
        )
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(F.col("pred_id").isNull()).alias("n_failed"),
            F.count_if(is_correct()).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_scored"))
    )
    table = StoredTable(
        predictions.sparkSession,
        f"{folder}/metrics",
        _METRICS_SCHEMA,
        ["model_name", "period_start"],
    )
    return StreamJob(metrics_df, folder, table, output_mode="update")
