"""Count token ids in contexts of several widths, and look them up with backoff from the widest observed context.

``levels`` lists the id columns that form the context at each backoff level, starting at level 0. The last
level has no columns, so every query has a fallback.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position
from hextrail.functions.tokens import is_cell_id
from hextrail.operators.joins import LookupTable, asked_for
from hextrail.operators.ranking import top_per_group
from hextrail.scratch import checkpoint

Levels = Sequence[Sequence[str]]

CONTEXT_KEY = ["backoff_level", "context"]
NO_CONTEXT = ""

# Upper bound on the size of a row holding one context and one candidate.
_ROW_BYTES = 160


def explode_backoff_contexts(rows: DataFrame, levels: Levels) -> DataFrame:
    """Explode each row by ``backoff_level``, adding that level's ``context`` as space-separated ids."""
    contexts = [
        F.concat_ws(" ", *(F.col(name).cast("string") for name in level))
        for level in levels
    ]
    return rows.select(
        "*", explode_with_position(F.array(*contexts), "context", "backoff_level")
    )


def count_contexts(
    window_counts: DataFrame, levels: Levels, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up counts ``n`` keyed by ``token_id`` and all id columns to counts per cell id, level and context."""
    contexts = explode_backoff_contexts(
        window_counts.filter(is_cell_id("token_id")), levels
    )
    return contexts.groupBy(*by, *CONTEXT_KEY, "token_id").agg(F.sum("n").alias("n"))


def top_k_per_context(
    counts: DataFrame, k: int, by: Sequence[str] = (), min_total: int | None = None
) -> DataFrame:
    """Return the ``k`` most frequent ids per context, with their ``rank_no``.

    This is sufficient for the top ``k`` across all levels, because fewer than ``k`` of a level's ids can
    already have been selected at lower levels. Setting ``min_total`` adds each context's ``n_total`` and
    filters out contexts below that threshold, except for the empty context.
    """
    keys = [*by, *CONTEXT_KEY]
    top_k = top_per_group(counts, keys, [F.desc("n"), "token_id"], k)
    if min_total is None:
        return top_k
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("n_total"))
    eligible_contexts = totals.filter(
        (F.col("n_total") >= min_total) | (F.col("context") == NO_CONTEXT)
    )
    return top_k.join(eligible_contexts.hint("merge"), keys)


def with_candidates(
    questions: DataFrame,
    counts: DataFrame,
    levels: Levels,
    k: int,
    by: Sequence[str] = (),
    min_total: int | None = None,
) -> DataFrame:
    """Add a ``candidates`` array with the top ``k`` ids of each of a row's contexts, sorted best first.

    Input rows must be distinct. Ids are not deduplicated across levels.
    """
    keys = [*by, *CONTEXT_KEY]
    questions = checkpoint(questions)
    queries = explode_backoff_contexts(questions, levels)
    query_bytes = questions.count() * len(levels) * _ROW_BYTES
    top_k = top_k_per_context(
        checkpoint(asked_for(counts, queries, keys, query_bytes)), k, by, min_total
    )
    candidate = F.struct(
        "backoff_level", "rank_no", *top_k.drop(*keys, "rank_no").columns
    ).alias("candidate")
    return (
        LookupTable(top_k.select(*keys, candidate), keys, k * query_bytes)
        .join(queries, questions.columns, "left")
        .groupBy(*questions.columns)
        .agg(F.sort_array(F.collect_list("candidate")).alias("candidates"))
    )
