"""Predict how a trip continues after its recording ends, using only the preceding cells.

Each step ahead has its own backoff counts. Direct multi-step forecasting avoids the compounding
errors of recursive forecasting, and takes a single join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, element_at_offset
from hextrail.functions.draws import is_held_out
from hextrail.functions.tokens import START_ID
from hextrail.models.backoff import count_contexts, with_candidates
from hextrail.operators.joins import explode_settings

# Four points are one minute of driving.
HORIZON = 4

_HISTORY_COLUMNS = ("last_id", "came_from_id")
_LEVELS = (_HISTORY_COLUMNS, ("last_id",), ("came_from_id",), ())
# If a taxi stays in a cell for more than this many points, that cell is also used as its previous cell.
_LOOK_BACK = 8
# Trip endings differ from mid-trip driving: taxis slow down and turn off the main road. A real ending
# is therefore weighted about as much as all other positions of a typical trip combined.
_ENDING_WEIGHT = 40


def _build_history_columns() -> list[Column]:
    """Build columns for the cell at ``pos`` and the previous distinct cell, which indicates the taxi's heading."""
    last_id = element_at_offset("ids", 0)
    lagged_ids = (
        F.coalesce(element_at_offset("ids", -lag), F.lit(START_ID))
        for lag in range(1, _LOOK_BACK + 1)
    )
    previous_id = F.coalesce(
        *(F.nullif(token_id, last_id) for token_id in lagged_ids), last_id
    )
    return [last_id.alias("last_id"), previous_id.alias("came_from_id")]


class ContinuationModel:
    """Predicts the most frequent cell id ``steps_ahead`` positions after a given cell and heading."""

    def __init__(self, examples: DataFrame, horizon: int = HORIZON):
        """Fit on every position in ``ids`` that is followed by at least ``horizon`` more."""
        self._steps = range(1, horizon + 1)
        n_remaining = F.size("ids") - 1 - F.col("pos")
        weight = F.when(n_remaining == horizon, _ENDING_WEIGHT).otherwise(1)
        positions = examples.select("ids", explode_with_position("ids", "id")).filter(
            n_remaining >= horizon
        )
        history_counts = (
            explode_settings(
                positions.select("ids", "pos", *_build_history_columns()),
                "steps_ahead",
                self._steps,
            )
            .groupBy(
                *_HISTORY_COLUMNS,
                "steps_ahead",
                element_at_offset("ids", F.col("steps_ahead")).alias("token_id")
            )
            .agg(F.sum(weight).alias("n"))
        )
        self.counts = count_contexts(history_counts, _LEVELS, by=["steps_ahead"])

    def predict(self, prefixes: DataFrame) -> DataFrame:
        """Predict ``pred_id`` for each ``steps_ahead`` after ``ids`` ends. The other columns must form a unique key."""
        key_columns = [name for name in prefixes.columns if name != "ids"]
        histories = prefixes.withColumn("pos", F.size("ids") - 1).select(
            *key_columns, *_build_history_columns()
        )
        queries = explode_settings(histories, "steps_ahead", self._steps)
        candidates = with_candidates(
            queries, self.counts, _LEVELS, 1, by=["steps_ahead"]
        )
        return candidates.select(
            *key_columns,
            "steps_ahead",
            F.get("candidates.token_id", 0).alias("pred_id")
        )


def backtest_endings(examples: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Truncate the held-out sequences and predict their endings with a model fitted on the remaining sequences."""
    eligible_examples = examples.filter(F.col("n_tokens") > horizon)
    model = ContinuationModel(eligible_examples.filter(~is_held_out("seq_id")), horizon)
    prefixes = eligible_examples.filter(is_held_out("seq_id")).select(
        "seq_id",
        F.slice("ids", 1, F.size("ids") - horizon).alias("ids"),
        F.slice("ids", -horizon, horizon).alias("hidden_ids"),
    )
    label_id = F.element_at("hidden_ids", F.col("steps_ahead")).alias("label_id")
    return model.predict(prefixes).select("seq_id", "steps_ahead", label_id, "pred_id")
