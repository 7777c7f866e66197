"""Score masks by comparing a hidden state with every token embedding, for a vocabulary of any size.

Embeddings that fit the broadcast limit are broadcast, so scoring needs no shuffle. Otherwise, each row
is joined to the embeddings it needs and the vocabulary is scored block by block. In both cases, tasks
emit only the top-k scores per mask.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hextrail.broadcasts import get_max_broadcast_bytes
from hextrail.functions.arrays import collect_in_order
from hextrail.functions.tokens import FIRST_CELL_ID
from hextrail.models.neural.batches import (
    Batch,
    to_list_array,
    to_matrix,
    flatten,
    rebatch,
)
from hextrail.operators.joins import salted_join
from hextrail.operators.ranking import top_per_group
from hextrail.scratch import checkpoint, new_scratch_path

# Maps embeddings and a batch to the hidden states of the batch's targets.
HiddenStateFn = Callable[[np.ndarray, Batch], np.ndarray]

_LOGITS_PER_BLOCK = 1 << 18
_MIN_IDS_PER_BLOCK = 8
_SEQUENCE_COLUMNS = ("ids", "mask_positions")
_RANK_FIELDS = "rank_no int, token_id bigint, logit double, log_total double"


class _OutputLayer(NamedTuple):
    """Output weights sorted by token id. A token's logit is ``state . embedding + bias``."""

    ids: np.ndarray
    embeddings: np.ndarray
    bias: np.ndarray


class Scorer:
    """Full-softmax scorer. ``tokens`` has ``token_id``, ``embedding`` and ``bias``; their types set the precision."""

    def __init__(
        self, tokens: DataFrame, n_tokens: int, width: int, state_fn: HiddenStateFn
    ):
        self._tokens, self._states = tokens, state_fn
        ids_per_block = get_max_broadcast_bytes(tokens.sparkSession) // (
            8 * (width + 2)
        )
        self._n_blocks = math.ceil(n_tokens / max(ids_per_block, _MIN_IDS_PER_BLOCK))

    def rank(self, masked: DataFrame, k: int) -> DataFrame:
        """See ``MaskModel``. ``score`` is the probability over all tokens, including special tokens."""
        masked = masked.filter(F.size("mask_positions") > 0)
        ranked = (
            self._at_once(masked, k)
            if self._n_blocks == 1
            else self._in_blocks(checkpoint(masked), k)
        )
        return ranked.withColumn(
            "score", F.exp(F.col("logit") - F.col("log_total"))
        ).drop("logit", "log_total")

    @cached_property
    def _whole_layer(self) -> Broadcast:
        return _broadcast_layer(self._tokens)

    def _at_once(self, masked: DataFrame, k: int) -> DataFrame:
        state_fn = self._states
        layer_broadcast = self._whole_layer

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layer = _OutputLayer(*layer_broadcast.value)
            for rows in rebatch(batches, 256):
                yield _rank_states(
                    explode_masks(rows),
                    state_fn(layer.embeddings, build_batch(rows, layer.ids)),
                    layer,
                    k,
                )

        return masked.mapInArrow(score_partition, mask_schema(masked, _RANK_FIELDS))

    def _in_blocks(self, masked: DataFrame, k: int) -> DataFrame:
        spark = masked.sparkSession
        schema = mask_schema(masked, _RANK_FIELDS)
        states = checkpoint(compute_states_by_join(masked, self._tokens, self._states))
        blocks_path = new_scratch_path(spark, "blocks")
        for block in range(self._n_blocks):
            layer_broadcast = _broadcast_layer(
                self._tokens.filter(F.pmod("token_id", F.lit(self._n_blocks)) == block)
            )
            _rank_stored_states(states, layer_broadcast, k, schema).write.parquet(
                f"{blocks_path}/{block}"
            )
            layer_broadcast.destroy()

        mask_window = Window.partitionBy(*mask_key_columns(masked))
        block_total = F.when(
            F.col("rank_no") == 1, F.exp(F.col("log_total") - F.col("peak"))
        )
        merged = (
            spark.read.schema(schema)
            .parquet(f"{blocks_path}/*")
            .withColumn("peak", F.max("log_total").over(mask_window))
            .withColumn(
                "log_total", F.col("peak") + F.log(F.sum(block_total).over(mask_window))
            )
        )
        return top_per_group(
            merged.drop("peak"),
            mask_key_columns(masked),
            [F.desc("logit"), "token_id"],
            k,
        )


def compute_states_by_join(
    masked: DataFrame, tokens: DataFrame, state_fn: HiddenStateFn
) -> DataFrame:
    """Compute each mask's hidden ``state``, joining each row to only the ``embedding`` values it needs from ``tokens``."""
    key_cols = masked.drop(*_SEQUENCE_COLUMNS).columns
    required_ids = F.array_union(F.sequence(F.lit(0), F.lit(FIRST_CELL_ID - 1)), "ids")
    row_embeddings = (
        salted_join(
            masked.select(*key_cols, F.explode(required_ids).alias("token_id")),
            tokens,
            ["token_id"],
            key_cols,
        )
        .groupBy(*key_cols)
        .agg(collect_in_order("embedding", "token_id").alias("embeddings"))
    )

    def compute_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rebatch(batches, 1):
            token_ids = np.union1d(np.arange(FIRST_CELL_ID), flatten(row["ids"])[0])
            states = state_fn(
                to_matrix(row["embeddings"].flatten()), build_batch(row, token_ids)
            )
            yield explode_masks(row.drop_columns("embeddings")).append_column(
                "state", to_list_array(states)
            )

    joined = masked.join(row_embeddings.hint("merge"), key_cols)
    return joined.mapInArrow(compute_states, mask_schema(masked, "state array<double>"))


def build_batch(rows: pa.RecordBatch, vocab_ids: np.ndarray) -> Batch:
    (ids, offsets), (positions, mask_offsets) = flatten(rows["ids"]), flatten(
        rows["mask_positions"]
    )
    return Batch(
        np.searchsorted(vocab_ids, ids),
        offsets,
        positions + np.repeat(offsets[:-1], np.diff(mask_offsets)),
    )


def mask_key_columns(masked: DataFrame) -> list[str]:
    return [*masked.drop(*_SEQUENCE_COLUMNS).columns, "mask_pos"]


def mask_schema(masked: DataFrame, fields: str) -> StructType:
    return StructType(
        [
            *masked.drop(*_SEQUENCE_COLUMNS).schema,
            *StructType.fromDDL(f"mask_pos int, {fields}"),
        ]
    )


def explode_masks(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per mask, with the passthrough columns and its ``mask_pos``."""
    passthrough = rows.drop_columns(list(_SEQUENCE_COLUMNS)).take(
        pc.list_parent_indices(rows["mask_positions"])
    )
    return passthrough.append_column("mask_pos", rows["mask_positions"].flatten())


def explode_ranks(
    masks: pa.RecordBatch, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per mask and ``rank_no``. Each matrix has a column per rank, or one column shared by all ranks."""
    n_masks, k = shape = np.broadcast_shapes(
        *(matrix.shape for matrix in columns.values())
    )
    columns = {"rank_no": np.arange(1, k + 1, dtype=np.int32), **columns}
    rank_columns = [
        np.broadcast_to(matrix, shape).ravel() for matrix in columns.values()
    ]
    repeated = masks.take(np.repeat(np.arange(n_masks), k))
    return pa.record_batch(
        [*repeated.columns, *rank_columns], [*masks.column_names, *columns]
    )


def _broadcast_layer(tokens: DataFrame) -> Broadcast:
    table = tokens.toArrow().sort_by("token_id")
    layer = (
        table["token_id"].to_numpy(),
        to_matrix(table["embedding"]),
        table["bias"].to_numpy(),
    )
    return tokens.sparkSession.sparkContext.broadcast(layer)


def _rank_stored_states(
    states: DataFrame, layer_broadcast: Broadcast, k: int, schema: StructType
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layer = _OutputLayer(*layer_broadcast.value)
        for rows in batches:
            yield _rank_states(
                rows.drop_columns("state"), to_matrix(rows["state"]), layer, k
            )

    return states.mapInArrow(score_partition, schema)


def _rank_states(
    masks: pa.RecordBatch, states: np.ndarray, layer: _OutputLayer, k: int
) -> pa.RecordBatch:
    """Score each mask's state and apply ``_rank_logits``, in chunks small enough to keep the logits in CPU cache."""
    chunk_size = max(1, _LOGITS_PER_BLOCK // len(layer.ids))
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(states), chunk_size)
    )
    return pa.concat_batches(
        [
            _rank_logits(
                masks[chunk],
                states[chunk] @ layer.embeddings.T + layer.bias,
                layer.ids,
                k,
            )
            for chunk in chunks
        ]
    )


def _rank_logits(
    masks: pa.RecordBatch, logits: np.ndarray, ids: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each mask's top ``k`` cell ids and logits, with the log-sum-exp of the logits over all ids.

    ``logits`` has one row per mask and one column per id in the sorted ``ids``, and is modified in place.
    """
    max_logits = logits.max(axis=1, keepdims=True)
    shifted = logits - max_logits
    log_totals = max_logits + np.log(
        np.exp(shifted, out=shifted).sum(axis=1, keepdims=True), dtype=np.float64
    )
    n_specials = np.searchsorted(ids, FIRST_CELL_ID)
    cell_logits = logits[:, n_specials:]
    rows = np.arange(len(logits))
    k = min(k, len(ids) - n_specials)
    top_indices = np.empty((len(rows), k), np.int64)
    top_logits = np.empty((len(rows), k))
    for rank in range(k):
        top_indices[:, rank] = max_indices = cell_logits.argmax(axis=1)
        top_logits[:, rank] = cell_logits[rows, max_indices]
        cell_logits[rows, max_indices] = -np.inf
    return explode_ranks(
        masks,
        {
            "token_id": ids[n_specials + top_indices],
            "logit": top_logits,
            "log_total": log_totals,
        },
    )
