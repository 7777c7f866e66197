"""Protocols for masked-cell models, and model-agnostic imputation steps."""

from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import collect_in_order
from hextrail.functions.tokens import MASK_TOKEN, split_on_masks
from hextrail.operators.masking import encode_requests
from hextrail.operators.vocabulary import Vocabulary


class MaskModel(Protocol):
    """A fitted model that ranks cells for masked positions."""

    # Maximum number of leading tokens the model reads from a sequence; ``None`` if unlimited.
    max_len: int | None

    def rank(self, masked: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` cell ids for each of a row's ``mask_positions`` in its ``ids``.

        The other columns of ``masked`` must uniquely identify a row. They are passed through, and ``mask_pos``,
        ``rank_no``, ``token_id`` and ``score`` are added. Ties are broken by the lowest id.
        """


class StorableModel(MaskModel, Protocol):
    """A model that can be saved, and loaded again by its ``kind``."""

    kind: str

    def write(self, folder: str) -> dict[str, Any]:
        """Write the model's tables under ``folder``, and return the settings needed to read them."""


def get_passthrough_columns(masked: DataFrame) -> list[str]:
    """Return the columns that ``MaskModel.rank`` passes through unchanged."""
    return [name for name in masked.columns if name not in ("ids", "mask_positions")]


def predict(model: MaskModel, masked: DataFrame) -> DataFrame:
    """Return the top-ranked cell id for each mask as ``pred_id``."""
    return (
        model.rank(masked, 1).withColumnRenamed("token_id", "pred_id").drop("rank_no")
    )


def rank_cells(
    model: MaskModel, vocabulary: Vocabulary, requests: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most likely cells for each mask in ``masked_sequence``. Requests must be distinct."""
    ranked = model.rank(encode_requests(requests, vocabulary, model.max_len), k)
    return vocabulary.decode(
        ranked.filter(F.col("token_id").isNotNull()), "token_id", "cell"
    )


def fill_requests(
    model: MaskModel, vocabulary: Vocabulary, requests: DataFrame
) -> DataFrame:
    """Replace each mask in a request's text with its most likely cell. Requests must be distinct.

    Masks beyond the model's ``max_len`` are left unfilled, as are all masks if the model has no cells.
    """
    predictions = rank_cells(model, vocabulary, requests, 1)
    fills = predictions.groupBy("request_id").agg(
        collect_in_order("cell", "mask_pos").alias("fills")
    )

    def prepend_fill(segment: Column, index: Column) -> Column:
        fill = F.coalesce(F.get("fills", index - 1), F.lit(MASK_TOKEN))
        return F.when(index > 0, F.concat(fill, segment)).otherwise(segment)

    return (
        requests.join(fills, "request_id", "left")
        .withColumn("pieces", split_on_masks("masked_sequence"))
        .select(
            "request_id",
            F.coalesce(F.array_size("pieces") - 1, F.lit(0)).alias("n_masks"),
            F.array_join(F.transform("pieces", prepend_fill), "").alias(
                "filled_sequence"
            ),
        )
    )
