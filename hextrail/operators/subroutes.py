"""Frequent subroute mining over a corpus of cell sequences."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import (
    collect_in_order,
    projection_barrier,
    explode_with_position,
)
from hextrail.functions.tokens import is_cell_id, join_tokens
from hextrail.operators.corpus import with_tokens
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

_MIN_SUBROUTE_LENGTH = 3
_FIRST_PASS_LENGTH = 6
_GROWTH_PER_PASS = 3


def find_frequent_subroutes(
    sequences: DataFrame, vocabulary: Vocabulary, support_divisor: int = 100
) -> DataFrame:
    """Return subroutes of three or more known cells found in at least ``1 / support_divisor`` of the sequences.

    Consecutive duplicate cells are collapsed, and a subroute must occur in at least two sequences.
    Length is unbounded: each pass triples the maximum length and extends only the frequent subroutes
    that reached the previous maximum, until none remain.
    """
    collapsed_tokens = F.filter(
        "tokens", lambda token, pos: ~token.eqNullSafe(F.get("tokens", pos - 1))
    )
    routes = with_tokens(sequences).select("seq_id", collapsed_tokens.alias("cells"))
    routes = checkpoint(vocabulary.encode_arrays(routes, "cells").drop("cells"))
    min_sequences = max(2, -(-routes.count() // support_divisor))

    frequent_by_pass, prefixes = [], None
    min_len = _MIN_SUBROUTE_LENGTH
    max_len = _FIRST_PASS_LENGTH
    while prefixes is None or not prefixes.isEmpty():
        counts = _count_subroutes(routes, prefixes, min_len, max_len)
        frequent_by_pass.append(
            checkpoint(counts.filter(F.col("n_sequences") >= min_sequences))
        )
        prefixes = (
            frequent_by_pass[-1]
            .filter(F.size("stretch") == max_len)
            .select(F.col("stretch").alias("stem"))
        )
        min_len = max_len + 1
        max_len = max_len * _GROWTH_PER_PASS

    cells = reduce(DataFrame.unionByName, frequent_by_pass).select(
        "*", explode_with_position("stretch", "token_id")
    )
    return (
        vocabulary.decode(cells, "token_id", "cell")
        .groupBy("stretch", "n_sequences")
        .agg(join_tokens(collect_in_order("cell", "pos")).alias("subroute"))
        .select("subroute", F.size("stretch").alias("n_cells"), "n_sequences")
    )


def _count_subroutes(
    routes: DataFrame, prefixes: DataFrame | None, min_len: int, max_len: int
) -> DataFrame:
    """Count the sequences containing each subroute in the length range, filtered by ``prefixes`` if given.

    Identical windows of up to ``max_len`` cells are pre-aggregated before being exploded into their
    prefixes. A route can repeat a subroute only by revisiting its first cell, so only those windows
    retain the sequence id for deduplication.
    """
    cell = F.col("cell")
    is_revisited = F.array_position("ids", cell) + F.array_position(
        "reversed_ids", cell
    ) <= F.size("ids")
    windows = (
        routes.withColumn("reversed_ids", projection_barrier(F.reverse("ids")))
        .select("*", explode_with_position("ids", "cell"))
        .filter(F.col("pos") + min_len <= F.size("ids"))
        .select(
            F.slice("ids", F.col("pos") + 1, min_len - 1).alias("stem"),
            F.slice("ids", F.col("pos") + 1, max_len).alias("window"),
            F.when(is_revisited, F.col("seq_id")).alias("owner"),
        )
    )
    if prefixes is not None:
        windows = windows.join(prepare_lookup_table(prefixes), "stem", "left_semi")
    return (
        windows.groupBy("window", "owner")
        .agg(F.count("*").alias("n"))
        .withColumn("length", F.explode(F.sequence(F.lit(min_len), F.size("window"))))
        .withColumn("stretch", F.slice("window", 1, F.col("length")))
        .filter(is_cell_id(F.array_min("stretch")))
        .groupBy("stretch", "owner")
        .agg(F.sum("n").alias("n"))
        .groupBy("stretch")
        .agg(
            F.sum(F.when(F.col("owner").isNull(), F.col("n")).otherwise(1)).alias(
                "n_sequences"
            )
        )
    )
