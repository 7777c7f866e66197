"""Distributed gradient computation for batches of any size.

A batch is split into microbatches (``lots``) of a few hundred examples, one row per microbatch. Any task can compute
a microbatch's gradient from only the weight rows it needs. Gradients are summed within each task, then across tasks
by a Spark aggregation. They are added as fixed-point integers, so the sum is bitwise identical for any partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.broadcasts import get_max_broadcast_bytes
from hextrail.functions.tokens import PAD_ID
from hextrail.models.neural.batches import Batch, to_list_array
from hextrail.models.neural.lots import unpack_microbatch
from hextrail.models.neural.weights import Weights, max_row_bytes
from hextrail.operators.joins import salted_join
from hextrail.session import get_shuffle_partitions

# Gradients and losses are multiplied by this factor and rounded to integers before aggregation.
FIXED_POINT_SCALE = 1 << 20
METRIC_COLUMNS = ("n_sequences", "n_picked", "loss")

_SCHEMA = "row_no bigint, gradient array<bigint>, n_sequences bigint, n_picked bigint, loss bigint"
_LOGITS_PER_CHUNK = 1 << 24
_BYTES_PER_REDUCE_TASK = 4 << 20


class TrainableNetwork(Protocol):
    """The shape, loss and gradient of a network whose weights are a table of ``n_rows`` rows.

    Implementations must be dataclasses. The rows before ``first_embedding_row`` hold the layer weights.
    """

    width: int
    n_rows: int
    first_embedding_row: int

    def gradient(
        self, weights: Weights, batch: Batch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the summed cross-entropy at the batch's targets and its gradient with respect to ``weights.values``.

        Ids and labels are given as indices into the token rows of ``weights``.
        """

    def loss(self, weights: Weights, batch: Batch, labels: np.ndarray) -> float:
        """Return the same loss as ``gradient``, without the backward pass."""


class _PartialGradient(NamedTuple):
    """Fixed-point partial sums of the gradient of ``row_nos`` and of the ``METRIC_COLUMNS`` over some microbatches."""

    row_nos: np.ndarray
    gradient: np.ndarray
    figures: np.ndarray

    def as_rows(self) -> pa.RecordBatch:
        metrics = zip(METRIC_COLUMNS, self.figures, strict=True)
        padded_metrics = {
            name: np.pad([value], (0, len(self.row_nos) - 1)) for name, value in metrics
        }
        return pa.record_batch(
            {
                "row_no": self.row_nos,
                "gradient": to_list_array(self.gradient),
                **padded_metrics,
            }
        )


_GradientFn = Callable[[Weights, pa.RecordBatch], _PartialGradient]


@contextmanager
def summed_gradient(
    network: TrainableNetwork,
    weights: DataFrame,
    lots: DataFrame,
    n_tasks: int,
    figures_only: bool = False,
) -> Iterator[DataFrame]:
    """Yield the summed ``gradient`` per ``row_no`` in use. Sum each of the ``METRIC_COLUMNS`` to get that metric.

    ``lots`` holds microbatch rows from ``pack_lot``, each with a unique ``lot`` number. Weights within the broadcast
    limit are broadcast and released when the context exits; larger weights are joined. Both paths give the same sum.
    With ``figures_only``, no gradient is computed and a single zero-gradient row holds the metrics.
    """
    spark = lots.sparkSession
    weights = weights.select("row_no", "group_no", "values")
    gradient_fn = partial(
        _compute_microbatch_gradient, network, figures_only=figures_only
    )
    n_bytes = network.n_rows * max_row_bytes(network.width)
    if n_bytes > get_max_broadcast_bytes(spark):
        yield _summed(
            _compute_gradients_by_join(gradient_fn, weights, lots, n_tasks),
            network.width,
        )
        return
    broadcast_weights = spark.sparkContext.broadcast(
        tuple(Weights.of(weights.toArrow()))
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _sum_partition_gradients(
            gradient_fn, Weights(*broadcast_weights.value), batches
        )

    # Each map task writes one shuffle block per reducer, so use only as many reducers as the data size requires.
    n_reducers = min(
        1 + math.ceil(n_tasks * n_bytes / _BYTES_PER_REDUCE_TASK),
        get_shuffle_partitions(spark),
    )
    try:
        partial_sums = _dealt(
            lots.drop("distinct_ids", "distinct_labels"), n_tasks
        ).mapInArrow(process_partition, _SCHEMA)
        yield _summed(partial_sums.repartition(n_reducers, "row_no"), network.width)
    finally:
        broadcast_weights.destroy()


def _dealt(rows: DataFrame, n_tasks: int) -> DataFrame:
    return rows.repartitionById(n_tasks, F.pmod("lot", F.lit(n_tasks)).cast("int"))


def _compute_gradients_by_join(
    gradient_fn: _GradientFn, weights: DataFrame, lots: DataFrame, n_tasks: int
) -> DataFrame:
    def look_up_weights(ids_col: str) -> DataFrame:
        # Always include the padding token, because its group contains the shared rows.
        required_ids = F.array_union(ids_col, F.array(F.lit(PAD_ID)))
        return salted_join(
            lots.select("lot", F.explode(required_ids).alias("row_no")),
            weights,
            ["row_no"],
            ["lot"],
        )

    def process_microbatch(lot: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.table(
            gradient_fn(
                Weights.of(rows), lot.combine_chunks().to_batches()[0]
            ).as_rows()
        )

    label_groups = (
        look_up_weights("distinct_labels").select("lot", "group_no").distinct()
    )
    group_weights = salted_join(label_groups, weights, ["group_no"], ["lot"])
    # Both sides of the cogroup derive from ``lots``, so rename one ``lot`` column to avoid an ambiguous reference.
    required_weights = group_weights.unionByName(
        look_up_weights("distinct_ids")
    ).withColumnRenamed("lot", "for_lot")
    required_weights = required_weights.repartition(n_tasks, "for_lot").groupBy(
        "for_lot"
    )
    return (
        lots.repartition(n_tasks, "lot")
        .groupBy("lot")
        .cogroup(required_weights)
        .applyInArrow(process_microbatch, _SCHEMA)
    )


def _sum_partition_gradients(
    gradient_fn: _GradientFn, weights: Weights, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the gradients of a partition's microbatches. The result is never larger than the weights."""
    total = np.zeros(weights.values.shape, np.int64)
    metrics = np.zeros(len(METRIC_COLUMNS), np.int64)
    is_used = np.zeros(len(total), bool)
    for microbatch in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        partial_gradient = gradient_fn(weights, microbatch)
        indices = np.searchsorted(weights.row_nos, partial_gradient.row_nos)
        total[indices] += partial_gradient.gradient
        metrics += partial_gradient.figures
        is_used[indices] = True
    if is_used.any():
        yield _PartialGradient(
            weights.row_nos[is_used], total[is_used], metrics
        ).as_rows()


def _compute_microbatch_gradient(
    network: TrainableNetwork, weights: Weights, lot: pa.RecordBatch, figures_only: bool
) -> _PartialGradient:
    (ids, offsets, targets), labels = unpack_microbatch(lot)
    weights = weights.needed_for(ids, labels)
    row_nos = weights.row_nos[:1] if figures_only else weights.row_nos
    token_indices = weights.token_places(ids)
    loss = 0.0
    gradient = np.zeros((len(row_nos), network.width + 1))
    chunk_size = max(1, _LOGITS_PER_CHUNK // len(weights.row_nos))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(targets), chunk_size)
    ):
        batch = Batch(token_indices, offsets, targets[chunk])
        label_indices = weights.token_places(labels[chunk])
        if figures_only:
            loss += network.loss(weights, batch, label_indices)
        else:
            chunk_loss, chunk_gradient = network.gradient(weights, batch, label_indices)
            loss = loss + chunk_loss
            gradient = gradient + chunk_gradient

    metrics = np.array(
        [len(offsets) - 1, len(targets), round(loss * FIXED_POINT_SCALE)]
    )
    return _PartialGradient(
        row_nos, np.rint(gradient * FIXED_POINT_SCALE).astype(np.int64), metrics
    )


def _summed(gradients: DataFrame, width: int) -> DataFrame:
    sums = ", ".join(f"sum(gradient[{column}])" for column in range(width + 1))
    totals = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
    return gradients.groupBy("row_no").agg(
        F.expr(f"array({sums})").alias("gradient"), *totals
    )
