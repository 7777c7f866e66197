"""Poisson bootstrap confidence intervals for accuracy and weighted F1.

Except for very small samples, sampling with replacement is equivalent to giving each row a
Poisson(1) weight. The ``n`` rows of a confusion matrix entry then have a total weight of Poisson(n),
so the cost scales with the size of the confusion matrix rather than the prediction log.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.draws import DEFAULT_SEED
from hextrail.operators.metrics import confusion_counts, explode_classes

# Replicate 0 keeps the observed counts, so it gives the exact metric values.
_OBSERVED_REPLICATE = 0
_GROUPS_PER_PARTITION = 4
_PARTIAL_SUMS_SCHEMA = "model_name string, replicate int, n_scored bigint, accuracy double, weighted_f1 double"


def bootstrap_intervals(
    predictions: DataFrame,
    confidence: float = 0.95,
    n_replicates: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the observed value and equal-tailed ``confidence`` interval for each model and metric."""
    n_groups = _GROUPS_PER_PARTITION * int(
        predictions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entry_seed = F.xxhash64(F.lit(seed), "model_name", "label_id", "pred_id")
    counts = explode_classes(confusion_counts(predictions, "model_name")).select(
        "model_name",
        F.pmod(F.xxhash64("token_id"), F.lit(n_groups)).alias("class_group"),
        "token_id",
        "n",
        F.shiftrightunsigned(entry_seed, 1).alias("seed"),
        (F.col("label_id") == F.col("token_id")).alias("is_label"),
        F.col("pred_id").eqNullSafe(F.col("token_id")).alias("is_prediction"),
    )

    def resample(class_counts: pd.DataFrame) -> pd.DataFrame:
        return _resample_classes(class_counts, n_replicates)

    replicate_metrics = (
        counts.repartition(
            predictions.sparkSession.sparkContext.defaultParallelism,
            "model_name",
            "class_group",
        )
        .groupBy("model_name", "class_group")
        .applyInPandas(resample, _PARTIAL_SUMS_SCHEMA)
        .unpivot(
            ["model_name", "replicate", "n_scored"],
            ["accuracy", "weighted_f1"],
            "metric",
            "mass",
        )
        .groupBy("model_name", "metric", "replicate")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.try_divide(F.sum("mass"), F.sum("n_scored")).alias("value"),
        )
    )
    is_observed = F.col("replicate") == _OBSERVED_REPLICATE
    resampled_value = F.when(~is_observed, F.col("value"))
    tail_probability = (1.0 - confidence) / 2
    return replicate_metrics.groupBy("model_name", "metric").agg(
        F.max(F.when(is_observed, F.col("n_scored"))).alias("n_scored"),
        F.max(F.when(is_observed, F.col("value"))).alias("metric_value"),
        F.percentile(resampled_value, tail_probability).alias("ci_low"),
        F.percentile(resampled_value, 1.0 - tail_probability).alias("ci_high"),
    )


def _resample_classes(counts: pd.DataFrame, n_replicates: int) -> pd.DataFrame:
    """Compute per-replicate partial sums of the row count and metric numerators for a group of one model's classes.

    A confusion matrix entry can affect two classes, which may be processed in different tasks. Each
    entry has its own seed, so both tasks draw identical weights.
    """
    n_scored, n_correct, weighted_f1_sum = np.zeros((3, n_replicates + 1))
    observed_counts, seeds, is_label, is_prediction = (
        counts[name].to_numpy() for name in ("n", "seed", "is_label", "is_prediction")
    )
    for class_rows in counts.groupby("token_id").indices.values():
        support, n_predicted, true_positives = np.zeros((3, n_replicates + 1))
        for row in class_rows:
            weights = np.random.default_rng(seeds[row]).poisson(
                observed_counts[row], n_replicates + 1
            )
            weights[_OBSERVED_REPLICATE] = observed_counts[row]
            if is_label[row]:
                support += weights
            if is_prediction[row]:
                n_predicted += weights
            if is_label[row] and is_prediction[row]:
                true_positives += weights
        n_scored += support
        n_correct += true_positives
        weighted_f1_sum += (
            support * 2 * true_positives / np.maximum(support + n_predicted, 1)
        )
    return pd.DataFrame(
        {
            "model_name": counts["model_name"].iat[0],
            "replicate": np.arange(n_replicates + 1),
            "n_scored": n_scored.astype(np.int64),
            "accuracy": n_correct,
            "weighted_f1": weighted_f1_sum,
        }
    )
