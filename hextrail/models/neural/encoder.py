"""Scoring and fine-tuning for a single-layer attention encoder stored as two tables."""

from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.broadcasts import estimate_size_in_bytes
from hextrail.functions.numbers import integer_divide
from hextrail.functions.tokens import EVALUATION_LENGTH
from hextrail.models.neural.attention import MATRIX_NAMES, AttentionNetwork
from hextrail.models.neural.scoring import Scorer
from hextrail.models.neural.training import CycleReport, TrainingConfig, train
from hextrail.models.neural.weights import SHARED_GROUP, assign_token_groups
from hextrail.operators.vocabulary import Vocabulary
from hextrail.sources.tables import Tables

# Pretrained weights need a lower learning rate than randomly initialised ones.
FINE_TUNING_CONFIG = TrainingConfig(learning_rate=0.01)


class SavedEncoder:
    """A pretrained attention encoder backed by two tables.

    ``tokens`` has ``token_id``, ``embedding`` and ``bias``, and may be of any size. ``matrices`` has the rows of
    P, Q, K and V, which are sent to every task and must fit within ``max_matrix_bytes``.
    """

    kind = "encoder"
    max_len = EVALUATION_LENGTH

    def __init__(
        self, tokens: DataFrame, matrices: DataFrame, max_matrix_bytes: int = 256 << 20
    ):
        if estimate_size_in_bytes(matrices) > max_matrix_bytes:
            raise ValueError(
                f"The encoder's matrices take more than max_matrix_bytes, {max_matrix_bytes:,}"
            )
        self._tokens, self._matrix_rows = tokens, matrices
        self._matrices = _read_and_validate_matrices(matrices, self.max_len)
        self._width = self._matrices.shape[1]

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, settings: dict[str, Any] | None = None
    ) -> "SavedEncoder":
        tables = Tables(spark, folder)
        return cls(tables.scan("encoder_tokens"), tables.scan("encoder_matrices"))

    def write(self, folder: str) -> dict[str, Any]:
        tables = Tables(self._tokens.sparkSession, folder)
        self._tokens.write.parquet(tables.path("encoder_tokens"))
        self._matrix_rows.write.parquet(tables.path("encoder_matrices"))
        return {}

    def checked_against(self, vocabulary: Vocabulary) -> "SavedEncoder":
        """Return ``self`` if each id has exactly one embedding of the right width; otherwise raise ``ValueError``."""
        width = self._width
        embedding_widths = self._tokens.select(
            "token_id", F.size("embedding").alias("width")
        )
        token_stats = (
            vocabulary.table.unionByName(embedding_widths, allowMissingColumns=True)
            .groupBy("token_id")
            .agg(
                F.count("token").alias("n_tokens"),
                F.count("width").alias("n_rows"),
                F.max("width").alias("width"),
            )
        )
        if invalid_row := token_stats.filter(
            f"n_tokens <> 1 OR n_rows <> 1 OR width <> {width}"
        ).first():
            raise ValueError(
                f"Every vocabulary id needs exactly one embedding of width {width}, but found {invalid_row}"
            )
        return self

    def rank(self, masked: DataFrame, k: int) -> DataFrame:
        """See ``MaskModel``. ``score`` is the double-precision probability over all tokens, including special ones."""
        tokens = self._tokens.select(
            "token_id",
            F.col("embedding").cast("array<double>"),
            F.col("bias").cast("double"),
        )
        network = self._network(tokens.count())
        return Scorer(
            tokens,
            network.vocab_size,
            self._width,
            partial(network.states, self._matrices),
        ).rank(masked, k)

    def all_weights(self) -> DataFrame:
        """Return ``matrix_name``, ``row_no`` and ``weights`` for P, Q, K and V, plus ``E`` and ``bias`` by token id."""
        tokens = self._tokens.selectExpr(
            "stack(2, 'E', token_id, embedding, 'bias', token_id, array(bias))"
        )
        rows = self._matrix_rows.select("matrix_name", "row_no", "weights").union(
            tokens
        )
        return rows.withColumn("weights", F.col("weights").cast("array<double>"))

    def trained_further(
        self,
        examples: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        config: TrainingConfig = FINE_TUNING_CONFIG,
        held_out: DataFrame | None = None,
        group_size: int = 4096,
    ) -> tuple["SavedEncoder", list[CycleReport]]:
        """Fine-tune all weights on ``ids`` and return the new encoder and its loss history; see ``train``.

        A single task cannot score a very large vocabulary, so cells are split into spatial groups of ``group_size``.
        A microbatch's softmax covers only its labels' groups and its input ids (Jean et al., 2015). With one group,
        this equals the full softmax.
        """
        weights = self.checked_against(vocabulary)._as_weights(
            assign_token_groups(vocabulary, group_size)
        )
        network = self._network(vocabulary.size)
        trained_weights, history = train(
            network, weights, examples, vocabulary, config, folder, held_out
        )
        return self._with_weights(trained_weights), history

    def _as_weights(self, groups: DataFrame) -> DataFrame:
        matrix_index = F.instr(F.lit(MATRIX_NAMES), F.col("matrix_name")) - 1
        matrices = self._matrix_rows.filter(
            F.col("matrix_name").isin(*MATRIX_NAMES)
        ).select(
            matrix_index * self._width + F.col("row_no") - len(self._matrices),
            F.lit(SHARED_GROUP),
            F.array_append("weights", F.lit(0).cast("float")),
        )
        tokens = self._tokens.select(
            "token_id", F.array_append("embedding", F.col("bias"))
        ).toDF("row_no", "values")
        return groups.join(tokens, "row_no").union(matrices)

    def _with_weights(self, weights: DataFrame) -> "SavedEncoder":
        weight_vector = F.slice("values", 1, self._width)
        row_index = F.col("row_no") + len(self._matrices)
        matrix_index = F.least(
            integer_divide(row_index, self._width), F.lit(len(MATRIX_NAMES) - 1)
        ).cast("int")
        matrices = weights.filter("row_no < 0").select(
            F.get(F.lit(list(MATRIX_NAMES)), matrix_index).alias("matrix_name"),
            (row_index - matrix_index * self._width).alias("row_no"),
            weight_vector.alias("weights"),
        )
        tokens = weights.filter("row_no >= 0").select(
            "row_no", weight_vector, F.get("values", self._width)
        )
        return SavedEncoder(tokens.toDF("token_id", "embedding", "bias"), matrices)

    def _network(self, vocab_size: int) -> AttentionNetwork:
        return AttentionNetwork(
            vocab_size, self._width, n_positions=len(self._matrices) - 3 * self._width
        )


def _read_and_validate_matrices(matrices: DataFrame, n_positions: int) -> np.ndarray:
    """Collect and stack the matrices in ``MATRIX_NAMES`` order. Raise ``ValueError`` on inconsistent shapes."""
    rows = sorted(matrices.select("matrix_name", "row_no", "weights").collect())
    widths = {len(row.weights) for row in rows}
    if len(widths) != 1:
        raise ValueError("An encoder's matrices must have one width")
    (width,) = widths
    stacked_rows = []
    for name in MATRIX_NAMES:
        matrix_rows = [row for row in rows if row.matrix_name == name]
        n_rows = max(len(matrix_rows), n_positions) if name == "P" else width
        if [row.row_no for row in matrix_rows] != list(range(n_rows)):
            raise ValueError(
                f"Matrix {name} must have each of the rows 0 to {n_rows - 1} once"
            )
        stacked_rows += [row.weights for row in matrix_rows]
    return np.array(stacked_rows)
