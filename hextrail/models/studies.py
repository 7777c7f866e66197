"""Held-out evaluation and hyperparameter tuning for count-based imputation.

Each evaluation reads the corpus once for all folds or settings instead of refitting in a loop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, element_at_offset
from hextrail.functions.draws import is_held_out
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.numbers import sum_or_zero
from hextrail.functions.tokens import is_cell_id
from hextrail.models.backoff import (
    CONTEXT_KEY,
    count_contexts,
    with_candidates,
    explode_backoff_contexts,
)
from hextrail.models.context import LEVELS, ContextModel, count_context_windows
from hextrail.operators.corpus import explode_tokens
from hextrail.operators.joins import (
    explode_settings,
    prepare_lookup_table,
    fill_missing_settings,
)
from hextrail.operators.ranking import exact_median, first_per_group
from hextrail.operators.trips import explode_trip_points
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint


def _count_positions_where(condition: Column) -> Column:
    """Count the positions matching ``condition``, where each row represents ``n`` positions."""
    return sum_or_zero(F.when(condition, F.col("n")))


def cross_validate(examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate the context model on folds split by ``seq_id`` and return ranking metrics per fold.

    A fold's training counts are the total counts minus its own. The widest context resolves most
    positions, and only the remainder back off to narrower contexts.
    """
    fold_no = F.pmod("seq_id", F.lit(n_folds)).cast("int").alias("fold_no")
    ranked = checkpoint(
        _rank_in_widest_context(count_context_windows(examples, fold_no), n_folds)
    )
    backoff_levels, rank = LEVELS[1:], F.col("rank")
    out_of_fold_counts = [
        _count_positions_where(F.col("fold_no") != fold) for fold in range(n_folds)
    ]
    train_counts = (
        explode_backoff_contexts(ranked.filter(is_cell_id("token_id")), backoff_levels)
        .groupBy(*CONTEXT_KEY, "token_id")
        .agg(F.array(*out_of_fold_counts).alias("by_fold"))
        .select(
            *CONTEXT_KEY, "token_id", explode_with_position("by_fold", "n", "fold_no")
        )
        .filter(F.col("n") > 0)
    )
    top_five = F.slice(
        F.array_distinct(F.concat("ids_ahead", "candidates.token_id")), 1, 5
    )
    backed_off = with_candidates(
        ranked.filter(rank.isNull()), train_counts, backoff_levels, 5, by=["fold_no"]
    )
    return (
        backed_off.select(
            "fold_no", "n", F.array_position(top_five, F.col("token_id")).alias("rank")
        )
        .unionByName(ranked.filter(rank.isNotNull()).select("fold_no", "n", "rank"))
        .groupBy("fold_no")
        .agg(
            F.sum("n").alias("n_scored"),
            _count_positions_where(rank == 1).alias("n_first"),
            _count_positions_where(rank >= 1).alias("n_in_five"),
            (sum_or_zero(F.try_divide("n", rank)) / F.sum("n")).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def _rank_in_widest_context(window_counts: DataFrame, n_folds: int) -> DataFrame:
    """Count positions (``n``) by fold, token id, nearest neighbours and level-0 ``rank`` (0 if outside the top five).

    If backing off could still put the id in the top five, ``rank`` is null and ``ids_ahead`` holds the
    level-0 candidates. Scored positions and training counts share the same rows, so one shuffle by context
    serves both. Skew is limited because even a hot context has only one row per id and fold.
    """
    fold_no = F.col("fold_no")
    is_cell = is_cell_id("token_id")
    is_seen = F.col("n_outside") > 0
    # Sequences without an id form a null fold, which neither uses nor contributes training counts.
    fold_counts = [
        F.struct(
            F.lit(fold).cast("int").alias("fold_no"),
            _count_positions_where(fold_no.eqNullSafe(fold)).alias("n"),
            _count_positions_where(is_cell & (fold_no != fold)).alias("n_outside"),
        )
        for fold in [*range(n_folds), None]
    ]
    window_spec = Window.partitionBy(*LEVELS[0], "fold_no")
    is_top_five = is_seen & (F.col("place") <= 5)
    needs_backoff = is_cell & ~is_seen & (F.size("listed_ids") < 5)
    return (
        window_counts.repartition(*LEVELS[0])
        .groupBy(*LEVELS[0], "token_id")
        .agg(F.array(*fold_counts).alias("folds"))
        .select(*LEVELS[0], "token_id", F.inline_outer("folds"))
        .filter(is_seen | (F.col("n") > 0))
        .withColumn(
            "place",
            F.row_number().over(window_spec.orderBy(F.desc("n_outside"), "token_id")),
        )
        .withColumn(
            "listed_ids",
            F.collect_list(F.when(is_top_five, F.col("token_id"))).over(window_spec),
        )
        .filter(F.col("n") > 0)
        .withColumn(
            "rank",
            F.when(is_top_five, F.col("place")).when(needs_backoff, None).otherwise(0),
        )
        .withColumn("ids_ahead", F.when(needs_backoff, F.sort_array("listed_ids")))
        .groupBy("fold_no", *LEVELS[1], "token_id", "rank", "ids_ahead")
        .agg(F.sum("n").alias("n"))
    )


def tune(
    examples: DataFrame,
    first_levels: Sequence[int] = (0, 1, 2),
    min_totals: Sequence[int] = (1, 3, 10),
) -> tuple[DataFrame, ContextModel]:
    """Grid-search ``first_level`` and ``min_total``, returning a held-out accuracy report and the best model.

    Ties are broken in favour of higher values, which need a smaller model.
    """
    window_counts = checkpoint(
        count_context_windows(examples, is_held_out("seq_id").alias("is_held_out"))
    )
    train_counts = count_contexts(window_counts.filter(~F.col("is_held_out")), LEVELS)
    held_out = with_candidates(
        window_counts.filter("is_held_out"),
        train_counts,
        LEVELS,
        1,
        min_total=min(min_totals),
    )

    def is_eligible(candidate: Column) -> Column:
        level = candidate["backoff_level"]
        has_support = (candidate["n_total"] >= F.col("min_total")) | (
            level == len(LEVELS) - 1
        )
        return (level >= F.col("first_level")) & has_support

    prediction = F.get(F.filter("candidates", is_eligible), 0)["token_id"]
    scores = (
        explode_settings(
            explode_settings(held_out, "first_level", first_levels),
            "min_total",
            min_totals,
        )
        .groupBy("first_level", "min_total")
        .agg(F.sum("n"), _count_positions_where(prediction == F.col("token_id")))
    )
    results = {(level, total): (0, 0) for level in first_levels for total in min_totals}
    results |= {
        (level, total): (n_scored, n_correct)
        for level, total, n_scored, n_correct in scores.collect()
    }
    best_params = max(results, key=lambda params: (results[params], params))
    report = examples.sparkSession.createDataFrame(
        [
            (*params, *result, params == best_params)
            for params, result in results.items()
        ],
        "first_level int, min_total int, n_scored bigint, n_correct bigint, is_best boolean",
    )
    return report, ContextModel(train_counts, *best_params)


def score_baselines(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Score baselines that predict the previous cell, the next cell and the most frequent cell.

    Each pair of equal neighbours is one hit for ``previous`` and one for ``next``, so those two
    always tie. ``trip_accuracy`` weights each position by the inverse of its sequence length.
    """
    weight = 1.0 / F.size("tokens")
    is_repeat = F.col("token") == element_at_offset("tokens", -1)
    token_stats = (
        explode_tokens(sequences)
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.sum(weight).alias("weight"),
            F.count_if(is_repeat).alias("n_repeats"),
            F.sum(F.when(is_repeat, weight)).alias("repeat_weight"),
            F.count_if(F.col("pos") == 0).alias("n_sequences"),
        )
    )
    is_cell = is_cell_id("token_id")
    frequency_key = F.when(is_cell, F.struct("n", -F.col("token_id")))
    repeats = F.sum(F.when(is_cell, F.col("n_repeats"))), F.sum(
        F.when(is_cell, F.col("repeat_weight"))
    )
    most_frequent = F.max_by("n", frequency_key), F.max_by("weight", frequency_key)
    baseline_rows = [
        F.struct(
            F.lit(name).alias("baseline"),
            sum_or_zero("n").alias("n_scored"),
            F.coalesce(hits, F.lit(0)).alias("n_correct"),
            (F.coalesce(hit_weight, F.lit(0.0)) / F.sum("n_sequences")).alias(
                "trip_accuracy"
            ),
        )
        for name, (hits, hit_weight) in {
            "previous": repeats,
            "next": repeats,
            "commonest": most_frequent,
        }.items()
    ]
    totals = vocabulary.encode(token_stats, "token", "token_id").agg(
        F.array(*baseline_rows).alias("rows")
    )
    return totals.select(F.inline_outer("rows"))


def score_by_context_distance(
    examples: DataFrame,
    vocabulary: Vocabulary,
    distances: Sequence[int] = (1, 2, 4, 8, 16),
) -> DataFrame:
    """Compute the held-out accuracy of predicting a cell from the tokens ``reach`` positions to either side."""
    distance = F.col("reach")
    context_key = ["reach", "left_id", "right_id"]
    counts = checkpoint(
        explode_settings(
            examples.select("*", explode_with_position("ids", "token_id")),
            "reach",
            distances,
        )
        .filter((F.col("pos") >= distance) & (F.col("pos") + distance < F.size("ids")))
        .withColumns(
            {
                "left_id": element_at_offset("ids", -distance),
                "right_id": element_at_offset("ids", distance),
            }
        )
        .groupBy(is_held_out("seq_id").alias("is_held_out"), *context_key, "token_id")
        .agg(F.count("*").alias("n"))
    )
    train_counts = counts.filter(~F.col("is_held_out") & is_cell_id("token_id"))
    predictions = first_per_group(
        train_counts, context_key, [F.desc("n"), "token_id"]
    ).select(*context_key, F.col("token_id").alias("guess_id"))
    scored = counts.filter("is_held_out").join(
        predictions.hint("merge"), context_key, "left"
    )
    scored = vocabulary.decode(
        vocabulary.decode(scored, "token_id", "cell"), "guess_id", "guess"
    )
    report = scored.groupBy("reach").agg(
        F.sum("n").alias("n_scored"),
        _count_positions_where(F.col("guess_id").isNotNull()).alias("n_guessed"),
        _count_positions_where(F.col("guess_id") == F.col("token_id")).alias(
            "n_correct"
        ),
        _count_positions_where(
            Hex.named("cell").steps_to(Hex.named("guess")) <= 1
        ).alias("n_near"),
    )
    return fill_missing_settings(report, "reach", distances)


def score_by_resolution(
    trips: DataFrame,
    resolutions: Sequence[int] = (8, 9, 10),
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Compute held-out accuracy and median error per resolution, predicting each cell from the previous and next."""
    grid = grid.at(F.col("resolution"))
    points = explode_trip_points(
        trips.select("trip_id", "points"), before=-1, after=1
    ).dropna(subset=["before", "after"])
    point_cells = explode_settings(points, "resolution", resolutions).select(
        "trip_id",
        "resolution",
        "point",
        *grid.locate(Point.of("before")).aliased("before_"),
        *grid.locate(Point.of("after")).aliased("after_"),
        *grid.locate(Point.of("point")).aliased(),
    )
    context_key = ["resolution", "before_q", "before_r", "after_q", "after_r"]
    cell = Hex.columns()
    train_counts = (
        point_cells.filter(~is_held_out("trip_id"))
        .groupBy(*context_key, "q", "r")
        .count()
    )
    predictions = first_per_group(
        train_counts, context_key, [F.desc("count"), grid.name(cell)]
    ).select(*context_key, *cell.aliased("guess_"))
    predicted_cell = Hex(
        F.coalesce("guess_q", "before_q"), F.coalesce("guess_r", "before_r")
    )
    scored = checkpoint(
        point_cells.filter(is_held_out("trip_id"))
        .join(prepare_lookup_table(predictions), context_key, "left")
        .select(
            "resolution",
            F.col("guess_q").isNull().alias("is_unseen"),
            (cell.steps_to(predicted_cell) == 0).alias("is_correct"),
            grid.distance(Point.of("point"), grid.centre(predicted_cell)).alias(
                "error_m"
            ),
        )
    )
    counts = scored.groupBy("resolution").agg(
        F.count("*").alias("n_scored"),
        F.count_if("is_unseen").alias("n_unseen"),
        F.count_if("is_correct").alias("n_correct"),
    )
    report = counts.join(
        exact_median(scored, ["resolution"], "error_m", "median_error_m"), "resolution"
    )
    return fill_missing_settings(report, "resolution", resolutions)
