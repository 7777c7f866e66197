"""Classification metrics: accuracy, plus per-class and support-weighted precision, recall and F1.

Predictions have ``label_id`` and ``pred_id`` columns. A null prediction counts as incorrect and is not
assigned to any class. A metric with a zero denominator is 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.numbers import divide_or_zero, sum_or_zero

METRIC_NAMES = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def is_correct() -> Column:
    return F.col("label_id").eqNullSafe(F.col("pred_id"))


def confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` per group, label and prediction, which is enough to derive a large log's metrics."""
    return predictions.groupBy(*keys, "label_id", "pred_id").agg(
        F.count("*").alias("n")
    )


def explode_classes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct non-null class in its label and prediction, as ``token_id``."""
    classes = F.array("label_id", F.nullif("pred_id", "label_id"))
    return df.withColumn("token_id", F.explode(classes)).filter(
        F.col("token_id").isNotNull()
    )


def class_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute counts, precision, recall and F1 for each group and ``token_id``."""
    counts = (
        explode_classes(predictions)
        .groupBy(*keys, "token_id")
        .agg(
            F.count_if(F.col("label_id") == F.col("token_id")).alias("n_labelled"),
            F.count_if(F.col("pred_id") == F.col("token_id")).alias("n_predicted"),
            F.count_if(is_correct()).alias("n_correct"),
        )
    )
    return counts.withColumns(
        {
            "class_precision": divide_or_zero("n_correct", "n_predicted"),
            "class_recall": divide_or_zero("n_correct", "n_labelled"),
            "class_f1": divide_or_zero(
                F.col("n_correct") * 2, F.col("n_labelled") + F.col("n_predicted")
            ),
        }
    )


def weighted_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_scored``, ``n_failed`` and the four metrics per group, or overall if no ``keys`` are given."""
    n_scored = sum_or_zero("n_labelled")

    def weighted_average(metric: str) -> Column:
        weighted_sum = F.sum(F.col("n_labelled") * F.col(f"class_{metric}"))
        return divide_or_zero(weighted_sum, n_scored).alias(f"weighted_{metric}")

    # Support-weighted recall equals accuracy, because each weight cancels that class's denominator.
    accuracy = divide_or_zero(F.sum("n_correct"), n_scored)
    return (
        class_metrics(predictions, *keys)
        .groupBy(*keys)
        .agg(
            n_scored.alias("n_scored"),
            (n_scored - sum_or_zero("n_predicted")).alias("n_failed"),
            accuracy.alias("accuracy"),
            weighted_average("precision"),
            accuracy.alias("weighted_recall"),
            weighted_average("f1"),
        )
    )
