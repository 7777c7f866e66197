"""Error analysis for served models, based on a prediction log with one row per example and ``model_name``.

``model_name`` is a very hot key, so every report first aggregates the log to counts. Window
functions and joins run only on those counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid
from hextrail.functions.numbers import sum_or_zero
from hextrail.functions.tokens import TRAINING_LENGTH
from hextrail.operators.metrics import confusion_counts, is_correct
from hextrail.operators.ranking import percentiles_from_counts, top_per_group
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

SCORE_BINS = 10
POSITION_BAND = 32


def _accuracy_counts() -> list[Column]:
    return [F.count("*").alias("n_scored"), F.count_if(is_correct()).alias("n_correct")]


def _accuracy() -> Column:
    return (F.col("n_correct") / F.col("n_scored")).alias("accuracy")


def _with_cells(confusions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``label_cell`` and ``pred_cell``, which are null for ids that are not cell ids."""
    for prefix in ("label", "pred"):
        cells = vocabulary.cells.toDF(f"{prefix}_cell", f"{prefix}_id")
        confusions = confusions.join(cells, f"{prefix}_id", "left")
    return confusions


def commonest_confusions(
    predictions: DataFrame, vocabulary: Vocabulary, k: int = 50
) -> DataFrame:
    """Return each model's ``k`` most frequent misclassifications between known cells."""
    confusions = checkpoint(confusion_counts(predictions, "model_name"))
    label_counts = confusions.groupBy("model_name", "label_id").agg(
        F.sum("n").alias("n_labelled")
    )
    errors = _with_cells(confusions.filter(~is_correct()), vocabulary).dropna(
        subset=["label_cell", "pred_cell"]
    )
    return (
        top_per_group(errors, ["model_name"], [F.desc("n"), "label_id", "pred_id"], k)
        .join(label_counts, ["model_name", "label_id"])
        .select(
            "model_name",
            "rank_no",
            "label_cell",
            "pred_cell",
            F.col("n").alias("n_errors"),
            Hex.named("label_cell").steps_to(Hex.named("pred_cell")).alias("n_steps"),
            (F.col("n") / F.col("n_labelled")).alias("label_share"),
        )
    )


def errors_in_metres(
    predictions: DataFrame, vocabulary: Vocabulary, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the mean and exact percentiles of the distance between predicted and true cells for each model."""
    label_cell = Hex.named("label_cell")
    predicted_cell = Hex.named("pred_cell")
    error_counts = (
        _with_cells(confusion_counts(predictions, "model_name"), vocabulary)
        .groupBy(
            "model_name",
            grid.centre_distance(label_cell, predicted_cell).alias("error_m"),
            (label_cell.steps_to(predicted_cell) <= 1).alias("is_near"),
        )
        .agg(F.sum("n").alias("n"))
    )
    n, error = F.col("n"), F.col("error_m")
    n_located = sum_or_zero(F.when(error.isNotNull(), n))
    report = percentiles_from_counts(
        error_counts,
        ["model_name"],
        "error_m",
        {"p90_m": 90, "p99_m": 99},
        n_located.alias("n_located"),
        (F.sum(n) - n_located).alias("n_unlocated"),
        F.try_divide(F.sum(n * error), n_located).alias("mean_m"),
        F.try_divide(sum_or_zero(F.when(F.col("is_near"), n)), n_located).alias(
            "near_share"
        ),
    )
    return report.select(
        "model_name",
        "n_located",
        "n_unlocated",
        "mean_m",
        "p90_m",
        "p99_m",
        "near_share",
    )


def compare_models_mcnemar(predictions: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and z-score for each model pair, over the examples both scored.

    Examples are first grouped by which models predicted them correctly, so model pairs are generated
    once per outcome pattern rather than once per example.
    """
    outcome = F.struct("model_name", is_correct().alias("is_right"))
    patterns = (
        predictions.groupBy("example_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("outcomes"))
        .groupBy("outcomes")
        .agg(F.count("*").alias("n"))
    )
    later_models = F.slice("outcomes", F.col("pos") + 2, F.size("outcomes"))
    pairs = patterns.select("*", F.posexplode("outcomes").alias("pos", "a")).withColumn(
        "b", F.explode(later_models)
    )
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    conditions = {
        "n_both": a_correct & b_correct,
        "n_only_a": a_correct & ~b_correct,
        "n_only_b": ~a_correct & b_correct,
        "n_neither": ~a_correct & ~b_correct,
    }
    contingency = pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        *(
            sum_or_zero(F.when(condition, F.col("n"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    only_a = F.col("n_only_a")
    only_b = F.col("n_only_b")
    return contingency.withColumn(
        "z_score", F.try_divide(only_a - only_b, F.sqrt(only_a + only_b))
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per model and 0.1-wide confidence bin, plus coverage and accuracy at or above each bin."""
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)
    ).cast("int")
    bins = (
        predictions.filter(
            F.col("pred_id").isNotNull() & F.col("score").between(0.0, 1.0)
        )
        .groupBy("model_name", score_bin.alias("score_bin"))
        .agg(*_accuracy_counts(), F.avg("score").alias("mean_score"))
    )
    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy(F.desc("score_bin"))
    n_accepted = F.sum("n_scored").over(cumulative_window)
    return bins.select(
        "model_name",
        "score_bin",
        "n_scored",
        "mean_score",
        _accuracy(),
        (n_accepted / F.sum("n_scored").over(model_window)).alias("accepted_share"),
        (F.sum("n_correct").over(cumulative_window) / n_accepted).alias(
            "accepted_accuracy"
        ),
    )


def accuracy_per_position_band(
    predictions: DataFrame, training_length: int = TRAINING_LENGTH
) -> DataFrame:
    """Compute accuracy per model and 32-position band, alongside the model's accuracy within the training length."""
    position = F.col("mask_pos")
    in_training_range = position < training_length
    band_start = position - F.pmod(position, F.lit(POSITION_BAND))
    bands = predictions.groupBy("model_name", band_start.alias("from_pos")).agg(
        *_accuracy_counts(),
        F.count_if(in_training_range).alias("n_trained"),
        F.count_if(in_training_range & is_correct()).alias("n_trained_correct"),
    )
    model_window = Window.partitionBy("model_name")
    trained_accuracy = F.try_divide(
        F.sum("n_trained_correct").over(model_window),
        F.sum("n_trained").over(model_window),
    )
    return bands.select(
        "model_name",
        "from_pos",
        "n_scored",
        "n_correct",
        _accuracy(),
        trained_accuracy.alias("trained_accuracy"),
    )


def accuracy_per_frequency_band(
    predictions: DataFrame, token_counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each model's accuracy by label frequency in the corpus, bucketed by powers of ten."""
    power_of_ten = F.rpad(
        F.lit("1"), F.length(F.col("n_tokens").cast("string")), "0"
    ).cast("bigint")
    bands = token_counts.join(vocabulary.cells, "token").select(
        F.col("token_id").alias("label_id"), power_of_ten.alias("min_frequency")
    )
    return (
        predictions.groupBy("model_name", "label_id")
        .agg(*_accuracy_counts())
        .join(bands, "label_id", "left")
        .fillna(0, ["min_frequency"])
        .groupBy("model_name", "min_frequency")
        .agg(
            F.count("*").alias("n_labels"),
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_correct").alias("n_correct"),
        )
        .select("*", _accuracy())
    )
