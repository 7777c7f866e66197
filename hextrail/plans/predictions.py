"""Plans that compute metrics and error diagnostics from the prediction log of served models."""

from pyspark.sql import DataFrame, SparkSession

from hextrail.operators import diagnostics
from hextrail.operators.bootstrap import bootstrap_intervals
from hextrail.operators.corpus import count_tokens
from hextrail.operators.metrics import class_metrics, weighted_metrics
from hextrail.plans.inputs import read_corpus, prediction_log, read_saved_vocabulary


def decode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the logged label and prediction ids to tokens."""
    vocabulary = read_saved_vocabulary(spark, tables_dir)
    with_label_tokens = vocabulary.decode(
        prediction_log(spark, tables_dir), "label_id", "label_token"
    )
    decoded = vocabulary.decode(with_label_tokens, "pred_id", "pred_token")
    return decoded.select("example_id", "model_name", "label_token", "pred_token")


def prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's accuracy and weighted precision, recall and F1."""
    return weighted_metrics(prediction_log(spark, tables_dir), "model_name")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's exact-match accuracy."""
    return prediction_metrics(spark, tables_dir).select("model_name", "accuracy")


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean per-class precision, weighted by class support."""
    return prediction_metrics(spark, tables_dir).select(
        "model_name", "weighted_precision"
    )


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean per-class recall, weighted by class support."""
    return prediction_metrics(spark, tables_dir).select("model_name", "weighted_recall")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's mean per-class F1, weighted by class support."""
    return prediction_metrics(spark, tables_dir).select("model_name", "weighted_f1")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and cell, to locate errors geographically."""
    metrics = class_metrics(prediction_log(spark, tables_dir), "model_name")
    decoded = read_saved_vocabulary(spark, tables_dir).decode(
        metrics, "token_id", "token"
    )
    return decoded.select(
        "model_name",
        "token_id",
        "token",
        *metrics.drop("model_name", "token_id").columns
    )


def top_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's 50 most frequently confused cell pairs."""
    return diagnostics.commonest_confusions(
        prediction_log(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def error_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each model's prediction error in metres, which exact-match accuracy does not capture."""
    return diagnostics.errors_in_metres(
        prediction_log(spark, tables_dir), read_saved_vocabulary(spark, tables_dir)
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of models on the examples that both scored."""
    return diagnostics.compare_models_mcnemar(prediction_log(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each model's calibration, with coverage and accuracy at each acceptance threshold."""
    return diagnostics.calibration(prediction_log(spark, tables_dir))


def accuracy_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accuracy by mask position, to detect degradation beyond the training length of 128."""
    return diagnostics.accuracy_per_position_band(prediction_log(spark, tables_dir))


def accuracy_by_cell_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's accuracy by cell frequency in the corpus, to measure degradation on rare cells."""
    return diagnostics.accuracy_per_frequency_band(
        prediction_log(spark, tables_dir),
        count_tokens(read_corpus(spark, tables_dir)),
        read_saved_vocabulary(spark, tables_dir),
    )


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's accuracy and weighted F1."""
    return bootstrap_intervals(prediction_log(spark, tables_dir))
