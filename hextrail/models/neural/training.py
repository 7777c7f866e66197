"""Synchronous distributed training with Adam (Kingma and Ba, 2015) on large batches.

Each step sums one batch's gradient across all tasks and joins it to a table of the weights and the
optimiser's two moments. A larger corpus mainly increases the batch size, adding microbatches but only
a few steps. The model depends only on the config and the examples, not on core count or partitioning.
"""

import logging
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hextrail.functions.draws import DEFAULT_SEED, seeded_hash
from hextrail.functions.numbers import sum_or_zero, integer_divide
from hextrail.models.neural.gradients import (
    METRIC_COLUMNS,
    FIXED_POINT_SCALE,
    TrainableNetwork,
    summed_gradient,
)
from hextrail.models.neural.lots import MICROBATCH_SCHEMA, pack_lot
from hextrail.models.neural.weights import WEIGHTS_SCHEMA
from hextrail.operators.joins import LookupTable, explode_settings
from hextrail.operators.masking import apply_mlm_masking
from hextrail.operators.ranking import RandomOrder
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint, new_scratch_table_path, stored
from hextrail.session import get_shuffle_partitions
from hextrail.sources import files

_LOG = logging.getLogger(__name__)

_MAX_CHECKPOINTS = 2
_MIN_STEPS = 8
_MEAN_DECAY, _SQUARE_DECAY = 0.6, 0.9
# Adam's epsilon. Gradients are batch sums, so one far smaller than a single example's should have almost no effect.
_GRADIENT_FLOOR = 0.1
# Unlike embeddings, dense layers affect every prediction, so they use a lower learning rate.
_LAYER_LR_SCALE = 0.15
# Number of examples in a batch that are sorted together by location before being split into microbatches.
_SORT_BLOCK_SIZE = 1 << 16
# Extra tasks mitigate stragglers, but launching one costs as much as several microbatches. Tasks are
# therefore budgeted per epoch: an epoch with many steps runs a single task per core per step.
_TASKS_PER_EPOCH = 256
_STATE_SCHEMA = f"{WEIGHTS_SCHEMA}, mean array<double>, square array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``learning_rate`` is constant for half the steps, then decays linearly to 0.

    If ``steps`` per epoch is unset, it grows with the cube root of the example count: 10 for 20,000 and
    about 330 for a billion. Steps are grouped into equal cycles of at most ``save_every``, and each epoch's cycles
    into ``reports`` equal intervals. ``lot_size`` is the microbatch size, the smallest unit of work for a task.
    """

    epochs: int = 1
    learning_rate: float = 0.05
    steps: int | None = None
    reports: int = 1
    save_every: int = 5
    lot_size: int = 256
    seed: int = DEFAULT_SEED

    def schedule(self, n_examples: int) -> tuple[int, int]:
        """Return the number of cycles per epoch and steps per cycle."""
        steps = self.steps or max(_MIN_STEPS, math.ceil(math.cbrt(n_examples) / 3))
        cycles = self.reports * math.ceil(steps / (self.reports * self.save_every))
        return cycles, math.ceil(steps / cycles)


class CycleReport(NamedTuple):
    """One cycle's training counts, and mean cross-entropy per target position on training and held-out examples."""

    cycle_no: int
    epoch: int
    n_sequences: int
    n_picked: int
    train_loss: float | None
    eval_loss: float | None = None


def train(
    network: TrainableNetwork,
    weights: DataFrame,
    examples: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
    checkpoint_dir: str,
    held_out: DataFrame | None = None,
) -> tuple[DataFrame, list[CycleReport]]:
    """Train the ``weights`` table on ``ids`` with MLM masking. Rows that share a ``seq_id`` must be exact duplicates.

    ``train_loss`` is measured on each target just before its update. With ``held_out`` examples, the last
    cycle of each reporting interval also records their ``eval_loss``, always with the same masking.

    Weights and moments are checkpointed under ``checkpoint_dir`` after every cycle, retaining the last two. If the
    latest matches this run's settings and inputs, training resumes from it with the same result as an uninterrupted run.
    """
    spark = examples.sparkSession
    zeros = F.array_repeat(F.lit(0.0), network.width + 1)
    state = checkpoint(weights.withColumns({"mean": zeros, "square": zeros}))
    examples = checkpoint(examples.select("seq_id", "ids"))
    hashes = examples.select(F.hash("seq_id", "ids").alias("hash")).union(
        state.select(F.hash("row_no", "values"))
    )
    (digest,) = hashes.agg(F.sum("hash")).first()
    run_fingerprint = {
        **asdict(network),
        **asdict(config),
        "inputs": digest,
        "measured": held_out is not None,
    }

    group_lookup = LookupTable(
        state.select("row_no", "group_no"), ["row_no"], max_bytes=16 * network.n_rows
    )
    order = _build_shuffle_order(examples, config)
    n_cycles, cycle_steps = config.schedule(order.size)
    epoch_steps = n_cycles * cycle_steps
    microbatches_path = new_scratch_table_path(spark)
    step = F.expr(
        f"epoch * {epoch_steps} + ((rank + 1) * {epoch_steps} - 1) div {order.size}"
    )
    epoch_examples = explode_settings(
        examples.withColumn("rank", order.rank()), "epoch", range(config.epochs)
    )
    _build_microbatches(
        epoch_examples, step, group_lookup, vocabulary, config
    ).write.parquet(microbatches_path, partitionBy="step")
    if held_out is not None:
        held_out_order = _build_shuffle_order(held_out, config)
        held_out = held_out.withColumns(
            {"rank": held_out_order.rank(), "epoch": F.lit(0)}
        )
        held_out = stored(
            _build_microbatches(held_out, F.lit(0), group_lookup, vocabulary, config)
        )

    def get_task_count(n_examples: float) -> int:
        return _tasks_per_step(
            spark, math.ceil(n_examples / config.lot_size), epoch_steps
        )

    checkpoints = files.VersionedOutput(spark, checkpoint_dir, keep=_MAX_CHECKPOINTS)
    history = []
    progress = (
        files.read_json(spark, f"{checkpoints.current()}/progress.json")
        if checkpoints.exists()
        else {}
    )
    if progress.get("task") == run_fingerprint:
        history = [CycleReport(*report) for report in progress["history"]]
        state = spark.read.schema(_STATE_SCHEMA).parquet(
            f"{checkpoints.current()}/state"
        )
        _LOG.info("Resuming after %d cycles", len(history))

    for cycle_no in range(len(history), config.epochs * n_cycles):
        state = state.withColumns(
            dict.fromkeys(METRIC_COLUMNS, F.lit(0).cast("bigint"))
        )
        steps = range(cycle_no * cycle_steps, (cycle_no + 1) * cycle_steps)
        with checkpoints.new() as path:
            for step_no in steps:
                # With fewer examples than steps, some steps have no partition.
                existing_paths = [
                    step_path
                    for step_path in [f"{microbatches_path}/step={step_no}"]
                    if files.exists(spark, step_path)
                ]
                microbatches = spark.read.schema(MICROBATCH_SCHEMA).parquet(
                    *existing_paths
                )
                rate = config.learning_rate * min(
                    1, 2 - 2 * step_no / (config.epochs * epoch_steps)
                )
                with summed_gradient(
                    network,
                    state,
                    microbatches,
                    get_task_count(order.size / epoch_steps),
                ) as gradient:
                    state = _adam_step(network, state, gradient, step_no, rate)
                    state = (
                        stored(state, f"{path}/state")
                        if step_no == steps[-1]
                        else checkpoint(state)
                    )
            report = CycleReport(
                cycle_no, cycle_no // n_cycles, *_summarise_metrics(state)
            )
            if (
                held_out is not None
                and (cycle_no + 1) % (n_cycles // config.reports) == 0
            ):
                with summed_gradient(
                    network,
                    state,
                    held_out,
                    get_task_count(held_out_order.size),
                    figures_only=True,
                ) as eval_metrics:
                    report = report._replace(
                        eval_loss=_summarise_metrics(eval_metrics)[-1]
                    )
            history.append(report)
            files.write_json(
                spark,
                f"{path}/progress.json",
                {"task": run_fingerprint, "history": history},
            )
        _LOG.info("Finished %s", report)
    return state.select(*weights.columns), history


def _tasks_per_step(spark: SparkSession, n_lots: int, epoch_steps: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(_TASKS_PER_EPOCH / (epoch_steps * n_cores))
    return max(1, min(n_lots, get_shuffle_partitions(spark), n_waves * n_cores))


def _build_shuffle_order(examples: DataFrame, config: TrainingConfig) -> RandomOrder:
    return RandomOrder(examples, seeded_hash(config.seed, "part", "seq_id"), "seq_id")


def _build_microbatches(
    ranked: DataFrame,
    step: Column,
    group_lookup: LookupTable,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> DataFrame:
    """Mask examples that have ``rank`` and ``epoch`` columns, and pack each ``step``'s examples into microbatches.

    A microbatch holds trips that start near each other, so it needs few weight groups even on a large map.
    """
    with_groups = group_lookup.join(
        ranked.withColumn("row_no", F.get("ids", 0)), ["seq_id"], "left"
    )
    with_groups = with_groups.withColumns(
        {"step": step, "bundle": integer_divide(F.col("rank"), _SORT_BLOCK_SIZE)}
    )
    position = (
        F.row_number().over(
            Window.partitionBy("step", "bundle").orderBy("group_no", "rank")
        )
        - 1
    )
    microbatch_id = F.col("bundle") * math.ceil(
        _SORT_BLOCK_SIZE / config.lot_size
    ) + integer_divide(position, config.lot_size)
    # Masking is CPU-heavy relative to its input size, so these partitions must not be coalesced by size.
    numbered = with_groups.repartition(
        get_shuffle_partitions(ranked.sparkSession), "step", "bundle"
    ).withColumn("lot", microbatch_id)
    return (
        apply_mlm_masking(numbered, vocabulary, seed=config.seed, epoch=F.col("epoch"))
        .select("step", "bundle", "lot", "rank", "input_ids", "labels")
        .groupBy("step", "bundle", "lot")
        .applyInArrow(pack_lot, f"step bigint, {MICROBATCH_SCHEMA}")
    )


def _adam_step(
    network: TrainableNetwork,
    state: DataFrame,
    gradient: DataFrame,
    step_no: int,
    rate: float,
) -> DataFrame:
    """Apply one Adam update to the weights and moments, and add this step's metrics to the running totals."""

    def build_moment_expr(moment: str, decay: float, grad_term: str) -> str:
        updated = f"zip_with({moment}, gradient, (old, g) -> {decay}D * old + {1 - decay}D * {grad_term})"
        return f"coalesce({updated}, transform({moment}, old -> {decay}D * old)) AS {moment}"

    moments = state.toDF(
        *(
            f"{name}_before" if name in METRIC_COLUMNS else name
            for name in state.columns
        )
    )
    moments = moments.join(gradient.hint("merge"), "row_no", "left").selectExpr(
        "row_no",
        "group_no",
        "values",
        build_moment_expr("mean", _MEAN_DECAY, f"g / {FIXED_POINT_SCALE}"),
        build_moment_expr("square", _SQUARE_DECAY, f"pow(g / {FIXED_POINT_SCALE}, 2)"),
        *(f"{name}_before + coalesce({name}, 0) AS {name}" for name in METRIC_COLUMNS),
    )
    mean_correction, square_correction = (
        1 - decay ** (step_no + 1) for decay in (_MEAN_DECAY, _SQUARE_DECAY)
    )
    step_size = f"if(row_no < {network.first_embedding_row}, {_LAYER_LR_SCALE}D, 1) * {rate / mean_correction}D"
    update = f"{step_size} * mean[i] / (sqrt(square[i] / {square_correction}D) + {_GRADIENT_FLOOR}D)"
    return moments.withColumn(
        "values", F.expr(f"transform(values, (value, i) -> float(value - {update}))")
    )


def _summarise_metrics(rows: DataFrame) -> tuple[int, int, float | None]:
    """Return the sequence count, target count and mean loss."""
    n_sequences, n_targets, loss = rows.agg(*map(sum_or_zero, METRIC_COLUMNS)).first()
    return (
        n_sequences,
        n_targets,
        loss / FIXED_POINT_SCALE / n_targets if n_targets else None,
    )
