"""Token and transition counts for a corpus of cell sequences.

Counts are aggregated by token text before joining to the vocabulary, so a hot cell is reduced to
one row and cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, element_at_offset
from hextrail.functions.numbers import sum_or_zero
from hextrail.functions.tokens import has_tokens, tokens_of
from hextrail.operators.joins import (
    explode_settings,
    fill_missing_settings,
    with_group_total,
)
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

LENGTH_LIMITS = (64, 128, 256, 500)


def with_tokens(
    sequences: DataFrame, text_column: str = "trajectory_sequence"
) -> DataFrame:
    """Drop sequences without tokens and replace the text column with a ``tokens`` array."""
    return (
        sequences.filter(has_tokens(text_column))
        .withColumn("tokens", tokens_of(text_column))
        .drop(text_column)
    )


def explode_tokens(sequences: DataFrame) -> DataFrame:
    """Return one row per ``token`` and ``pos``, keeping the ``tokens`` array for neighbour lookups."""
    return with_tokens(sequences).select("*", explode_with_position("tokens", "token"))


def count_tokens(sequences: DataFrame) -> DataFrame:
    """Count occurrences (``n_tokens``) of each ``token``, including out-of-vocabulary tokens."""
    return (
        explode_tokens(sequences).groupBy("token").agg(F.count("*").alias("n_tokens"))
    )


def _consecutive_pairs() -> Column:
    n_pairs = F.size("tokens") - 1
    return F.arrays_zip(
        F.slice("tokens", 1, n_pairs).alias("from_cell"),
        F.slice("tokens", 2, n_pairs).alias("to_cell"),
    )


def count_pairs(sequences: DataFrame) -> DataFrame:
    """Count ``n_transitions`` per (``from_cell``, ``to_cell``) bigram, including out-of-vocabulary tokens."""
    pairs = explode_tokens(sequences).select(
        F.col("token").alias("from_cell"),
        element_at_offset("tokens", 1).alias("to_cell"),
    )
    return (
        pairs.dropna()
        .groupBy("from_cell", "to_cell")
        .agg(F.count("*").alias("n_transitions"))
    )


def with_probability(pairs: DataFrame) -> DataFrame:
    """Add the transition ``probability``, normalised over the given pairs with the same ``from_cell``."""
    with_totals = with_group_total(
        checkpoint(pairs), ["from_cell"], "n_transitions", "n_leaving"
    )
    return with_totals.withColumn(
        "probability", F.col("n_transitions") / F.col("n_leaving")
    ).drop("n_leaving")


def transition_graph(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the count, sequence count and probability of each transition between known cells, including self-loops.

    Each sequence's pairs are sorted within its row to flag the first occurrence of each pair. This
    counts distinct sequences without shuffling their ids.
    """
    pairs = (
        with_tokens(sequences)
        .select(F.sort_array(_consecutive_pairs()).alias("pairs"))
        .select("pairs", explode_with_position("pairs", "pair"))
        .select(
            "pair.*",
            (~F.col("pair").eqNullSafe(element_at_offset("pairs", -1))).alias(
                "is_first"
            ),
        )
    )
    counts = pairs.groupBy("from_cell", "to_cell").agg(
        F.count("*").alias("n_transitions"), F.count_if("is_first").alias("n_sequences")
    )
    return with_probability(vocabulary.keep_known(counts, "from_cell", "to_cell"))


def truncation_report(
    sequences: DataFrame, vocabulary: Vocabulary, limits: Sequence[int] = LENGTH_LIMITS
) -> DataFrame:
    """Count the sequences truncated, and the tokens and known cells lost, at each length limit."""
    lengths = (
        with_tokens(sequences)
        .groupBy(F.size("tokens").alias("length"))
        .agg(F.count("*").alias("n"))
    )
    min_positions = (
        explode_tokens(sequences)
        .groupBy("token")
        .agg(F.min("pos").alias("earliest_pos"))
    )
    stats = lengths.unionByName(
        vocabulary.keep_known(min_positions, "token"), allowMissingColumns=True
    )
    excess = F.col("length") - F.col("max_len")
    report = (
        explode_settings(stats, "max_len", limits)
        .groupBy("max_len")
        .agg(
            sum_or_zero("n").alias("n_sequences"),
            sum_or_zero(F.col("n") * F.col("length")).alias("n_tokens"),
            sum_or_zero(F.when(excess > 0, F.col("n"))).alias("n_cut"),
            sum_or_zero(F.when(excess > 0, F.col("n") * excess)).alias("n_lost_tokens"),
            F.count_if(F.col("earliest_pos") >= F.col("max_len")).alias("n_lost_cells"),
        )
    )
    return fill_missing_settings(report, "max_len", limits)
