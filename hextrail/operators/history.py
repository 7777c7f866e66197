"""Imputation of masked spans from historical trips with the same boundary tokens and span length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.broadcasts import fits_broadcast
from hextrail.functions.arrays import (
    collect_in_order,
    explode_with_position,
    element_at_offset,
)
from hextrail.functions.draws import is_held_out
from hextrail.functions.tokens import join_tokens, tokens_of
from hextrail.operators.corpus import explode_tokens, with_tokens
from hextrail.operators.joins import LookupTable, explode_settings, salted_join
from hextrail.operators.ranking import first_per_group
from hextrail.operators.vocabulary import Vocabulary
from hextrail.operators.votes import VoteCounter
from hextrail.scratch import checkpoint, stored

_PATTERN_KEY = ["from_cell", "span_len", "to_cell"]
# Span lengths in tokens, covering 30 seconds to 4 minutes.
BACKTEST_SPANS = (2, 4, 8, 16)


def fill_from_history(spans: DataFrame, sequences: DataFrame) -> DataFrame:
    """Fill each span with the most frequent corpus subsequence that has the same length and boundary tokens."""
    spans = checkpoint(spans)
    top_filling = F.min(F.struct((-F.col("n")).alias("rank"), "filling", "n"))
    best_fillings = (
        _count_fillings(spans, sequences)
        .groupBy(*_PATTERN_KEY)
        .agg(
            top_filling["filling"].alias("filling"),
            top_filling["n"].alias("n_best"),
            F.sum("n").alias("n_matches"),
        )
    )
    return (
        LookupTable(best_fillings, _PATTERN_KEY)
        .join(spans, ["request_id"], "left")
        .fillna(0, ["n_best", "n_matches"])
        .select("request_id", "start_pos", "span_len", "filling", "n_best", "n_matches")
    )


def vote_per_position(
    spans: DataFrame, sequences: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the most frequent in-vocabulary ``cell`` in matching trips for each ``place`` of each distinct span.

    Voting per position predicts more cells correctly than using the most frequent subsequence. Positions with
    no votes fall back to the nearest in-vocabulary boundary token, then to the vocabulary's first cell.
    """
    spans = checkpoint(spans)
    positions = spans.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("span_len") - 1))
    )
    keys = [*_PATTERN_KEY, "place"]
    votes = _count_votes(spans, sequences, vocabulary)
    relative_pos = (F.col("place") + 0.5) / F.col("span_len")
    fallbacks = F.stack(
        F.lit(3),
        "from_cell",
        (1 - relative_pos) / 2,
        "to_cell",
        relative_pos / 2,
        "first_cell",
        F.lit(0.0),
    ).alias("cell", "n")
    targets = (
        positions.select(*keys)
        .distinct()
        .withColumn("first_cell", vocabulary.cells.agg(F.min("token")).scalar())
    )
    totals = (
        votes.unionByName(targets.select(*keys, fallbacks))
        .groupBy(*keys, "cell")
        .agg(F.sum("n").alias("n"))
    )
    top_cells = first_per_group(
        vocabulary.keep_known(totals, "cell"), keys, [F.desc("n"), "cell"]
    )
    return LookupTable(top_cells.drop("n"), keys).join(positions, spans.columns)


def backtest_spans(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Mask the middle of each held-out sequence at several span lengths and fill it using training set votes.

    ``n_correct`` counts correctly predicted cells. ``n_copy_correct`` is the same count for a baseline that
    copies the nearest boundary token.
    """
    trial_keys = ["seq_id", "span_len", "start_pos"]
    test_spans = (
        explode_settings(
            with_tokens(sequences.filter(is_held_out("seq_id"))),
            "span_len",
            BACKTEST_SPANS,
        )
        .filter(F.col("span_len") <= F.size("tokens") - 2)
        .withColumn("start_pos", F.shiftright(F.size("tokens") - F.col("span_len"), 1))
    )
    boundaries = {
        "from_cell": element_at_offset("tokens", -1, "start_pos"),
        "to_cell": element_at_offset("tokens", F.col("span_len"), "start_pos"),
    }
    training = sequences.filter(~is_held_out("seq_id"))
    predictions = vote_per_position(
        test_spans.withColumns(boundaries).drop("tokens"), training, vocabulary
    )

    true_cells = F.slice("tokens", F.col("start_pos") + 1, F.col("span_len"))
    ground_truth = test_spans.select(
        *trial_keys, explode_with_position(true_cells, "truth", "place")
    )
    baseline = F.when(
        F.col("place") * 2 < F.col("span_len"), F.col("from_cell")
    ).otherwise(F.col("to_cell"))
    return (
        predictions.join(
            vocabulary.keep_known(ground_truth, "truth"), [*trial_keys, "place"], "left"
        )
        .groupBy(*trial_keys)
        .agg(
            join_tokens(collect_in_order("cell", "place")).alias("filling"),
            F.count_if(F.col("cell") == F.col("truth")).cast("int").alias("n_correct"),
            F.count_if(baseline == F.col("truth")).cast("int").alias("n_copy_correct"),
        )
    )


def _count_votes(
    spans: DataFrame, sequences: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return partial counts ``n`` that sum to the matches per span pattern, ``place`` and in-vocabulary ``cell``."""
    counter = VoteCounter(spans.select(*_PATTERN_KEY).distinct(), vocabulary)
    if counter.fits_broadcast():
        return counter.count(sequences)
    fillings = _count_fillings(spans, sequences)
    return fillings.select(
        *_PATTERN_KEY,
        explode_with_position(F.split("filling", " "), "cell", "place"),
        "n"
    )


def _count_fillings(spans: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the match count ``n`` per span pattern and ``filling``.

    Only the span lengths requested for each start token are checked, and strings are built only for matches.
    """
    patterns = checkpoint(spans.select(*_PATTERN_KEY).distinct())
    lengths = patterns.groupBy("from_cell").agg(
        F.collect_set("span_len").alias("span_lens")
    )
    starts = explode_tokens(sequences).withColumnRenamed("token", "from_cell")

    def explode_span_ends(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("span_len", F.explode("span_lens"))
        end_offset = F.col("span_len") + 1
        in_bounds = exploded.filter(F.col("pos") + end_offset < F.size("tokens"))
        return in_bounds.withColumn("to_cell", element_at_offset("tokens", end_offset))

    def attach_tokens(positions: DataFrame, *columns: str) -> DataFrame:
        """Add ``tokens``, grouping positions by sequence first so that the join does not duplicate sequences."""
        grouped = positions.groupBy("seq_id").agg(
            F.collect_list(F.struct("pos", *columns)).alias("places")
        )
        return with_tokens(sequences.join(grouped, "seq_id")).select(
            "seq_id", "tokens", F.inline_outer("places")
        )

    if fits_broadcast(patterns):
        return _count_broadcast_matches(
            explode_span_ends(starts.join(F.broadcast(lengths), "from_cell")), patterns
        )
    matched_starts = salted_join(
        starts.select("seq_id", "pos", "from_cell"), lengths, ["from_cell"], ["seq_id"]
    )
    candidates = explode_span_ends(
        attach_tokens(matched_starts, "from_cell", "span_lens")
    )
    candidates = stored(candidates.select("seq_id", "pos", *_PATTERN_KEY))
    matches = attach_tokens(
        salted_join(candidates, patterns, _PATTERN_KEY, ["seq_id"], "left_semi"),
        *_PATTERN_KEY
    )
    filling = join_tokens(F.slice("tokens", F.col("pos") + 2, F.col("span_len")))
    return matches.groupBy(*_PATTERN_KEY, filling.alias("filling")).agg(
        F.count("*").alias("n")
    )


def _count_broadcast_matches(candidates: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the match count ``n`` per pattern and ``filling`` when the patterns are small enough to broadcast.

    Candidates are joined on their pattern hash, and matches are grouped by a single string that includes the
    boundary tokens. Patterns are parsed from that string after aggregation, so a hash collision never merges
    counts: at worst, the result includes a pattern that no span requested.
    """
    pattern_hashes = F.broadcast(patterns.select(_pattern_hash()))
    matches = candidates.select("*", _pattern_hash()).join(
        pattern_hashes, "pattern_hash", "left_semi"
    )
    # Unlike ``array_join``, ``concat_ws`` preallocates its output buffer.
    subsequence = F.concat_ws(
        " ", F.slice("tokens", F.col("pos") + 1, F.col("span_len") + 2)
    )
    counts = matches.groupBy(subsequence.alias("stretch")).agg(F.count("*").alias("n"))
    span_len = F.size("tokens") - 2
    return counts.withColumn("tokens", tokens_of("stretch")).select(
        F.element_at("tokens", 1).alias("from_cell"),
        span_len.alias("span_len"),
        F.element_at("tokens", -1).alias("to_cell"),
        join_tokens(F.slice("tokens", 2, span_len)).alias("filling"),
        "n",
    )


def _pattern_hash() -> Column:
    return F.xxhash64("from_cell", F.col("span_len").cast("bigint"), "to_cell").alias(
        "pattern_hash"
    )
