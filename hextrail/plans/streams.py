"""Plans that backfill a streaming job by replaying a table, and return the job's output table.

Rerunning with the same ``output_dir`` resumes an interrupted backfill from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from hextrail.models.context import ContextModel
from hextrail.models.store import save_model
from hextrail.plans.inputs import read_encoded_corpus, read_saved_vocabulary
from hextrail.scratch import new_scratch_path
from hextrail.sources.tables import Tables
from hextrail.streaming.models import (
    context_model_job,
    fill_masks_job,
    prediction_metrics_job,
)
from hextrail.streaming.pings import (
    cell_counts_job,
    sessions_job,
    track_gaps_job,
    unknown_cells_job,
)
from hextrail.streaming.runtime import replay
from hextrail.streaming.trips import preprocessing_job


def _replay_table(
    spark: SparkSession, tables_dir: str, table_name: str, output_dir: str | None
) -> tuple[DataFrame, str]:
    job_dir = output_dir or new_scratch_path(spark, "stream")
    return replay(Tables(spark, tables_dir), table_name, job_dir), job_dir


def stream_preprocess_trips(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert incoming trips to cell sequences and training ids, processing each trip exactly once."""
    trips, job_dir = _replay_table(spark, tables_dir, "trips", output_dir)
    return preprocessing_job(
        trips, read_saved_vocabulary(spark, tables_dir), job_dir
    ).drain()


def stream_cell_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly ping counts per cell from the GPS stream."""
    return cell_counts_job(
        *_replay_table(spark, tables_dir, "gps_pings", output_dir)
    ).drain()


def stream_taxi_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each taxi's pings by inactivity gap, without relying on trip ids."""
    return sessions_job(
        *_replay_table(spark, tables_dir, "gps_pings", output_dir)
    ).drain()


def stream_track_gaps(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect track gaps that need imputation as pings arrive."""
    return track_gaps_job(
        *_replay_table(spark, tables_dir, "gps_pings", output_dir)
    ).drain()


def stream_unknown_cells(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for out-of-vocabulary cells visited by several taxis, for example on a new road."""
    pings, job_dir = _replay_table(spark, tables_dir, "gps_pings", output_dir)
    return unknown_cells_job(
        pings, read_saved_vocabulary(spark, tables_dir), job_dir
    ).drain()


def stream_context_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a model that predicts a cell from its left and right neighbours as sequences arrive."""
    sequences, job_dir = _replay_table(spark, tables_dir, "cell_sequences", output_dir)
    return context_model_job(
        sequences, read_saved_vocabulary(spark, tables_dir), job_dir
    ).drain()


def stream_fill_masks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a context model, then use it to serve incoming fill-mask requests."""
    requests, job_dir = _replay_table(spark, tables_dir, "mask_requests", output_dir)
    examples, vocabulary = read_encoded_corpus(spark, tables_dir)
    save_model(ContextModel.fit(examples), vocabulary, f"{job_dir}/model")
    return fill_masks_job(requests, f"{job_dir}/model", job_dir).drain()


def stream_prediction_metrics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each served model's accuracy and failure count over six-hour sliding windows."""
    return prediction_metrics_job(
        *_replay_table(spark, tables_dir, "prediction_log", output_dir)
    ).drain()
