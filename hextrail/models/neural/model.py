"""A ``MaskModel`` backed by a trained window network that finds the top-k cells without scoring every cell.

Weights that fit the broadcast limit are broadcast, so the search needs no shuffle. Otherwise, masks are
shuffled to cell groups in two passes: the most likely group first, then every group that could still reach the top k.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hextrail.broadcasts import get_max_broadcast_bytes, broadcast_with_worker_cache
from hextrail.functions.tokens import FIRST_CELL_ID
from hextrail.models.neural.batches import to_matrix, rebatch, log_softmax
from hextrail.models.neural.network import WindowNetwork
from hextrail.models.neural.scoring import (
    build_batch,
    explode_masks,
    explode_ranks,
    mask_key_columns,
    mask_schema,
    compute_states_by_join,
)
from hextrail.models.neural.search import CellGroupIndex
from hextrail.models.neural.weights import WEIGHTS_SCHEMA, Weights, max_row_bytes
from hextrail.operators.joins import LookupTable, cogroup_in_lots
from hextrail.operators.ranking import top_per_group
from hextrail.scratch import checkpoint

_RANK_FIELDS = "rank_no int, token_id bigint, log_prob double, n_logits bigint"
_ROWS_PER_BATCH = 4096
_LOGITS_PER_CHUNK = 1 << 21


class NetworkModel:
    """A network architecture and its weights table."""

    kind = "neural"
    max_len = None

    def __init__(self, network: WindowNetwork, weights: DataFrame):
        self.network, self.weights = network, weights

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, settings: dict[str, Any]
    ) -> "NetworkModel":
        return cls(
            WindowNetwork(**settings),
            spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights"),
        )

    def write(self, path: str) -> dict[str, Any]:
        self.weights.write.parquet(f"{path}/weights")
        return asdict(self.network)

    def rank(self, masked: DataFrame, k: int) -> DataFrame:
        """See ``MaskModel``. ``score`` is the probability over all cells; ``n_logits`` counts logits computed per mask."""
        network = self.network
        k = min(k, self.network.vocab_size - FIRST_CELL_ID)
        masked = masked.filter((F.size("mask_positions") > 0) & F.lit(k > 0))
        can_broadcast = network.n_rows * max_row_bytes(
            network.width
        ) <= get_max_broadcast_bytes(masked.sparkSession)
        ranked = (
            self._in_place(masked, k)
            if can_broadcast
            else self._by_visits(checkpoint(masked), k)
        )
        return ranked.withColumn("score", F.exp("log_prob")).drop("log_prob")

    @property
    def _masks_at_once(self) -> int:
        return _LOGITS_PER_CHUNK // max(
            self.network.group_size, self.network.hidden_width
        )

    @cached_property
    def _whole_network(self) -> Callable[[], tuple]:
        network = self.network

        def unpack(columns: tuple[np.ndarray, ...]) -> tuple:
            weights = Weights(*columns[:2], columns[2].astype(float))
            layers, groups, _ = network.parts(weights.values)
            return layers, groups, network.embeddings(weights), CellGroupIndex(weights)

        return broadcast_with_worker_cache(
            self.weights.sparkSession, tuple(Weights.of(self.weights.toArrow())), unpack
        )

    def _in_place(self, masked: DataFrame, k: int) -> DataFrame:
        network = self.network
        load_network = self._whole_network
        chunk_size = self._masks_at_once

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            layers, groups, embeddings, cell_index = load_network()
            for rows in rebatch(batches, _ROWS_PER_BATCH):
                masks, batch = explode_masks(rows), build_batch(
                    rows, np.arange(network.vocab_size)
                )
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(masks), chunk_size)
                ):
                    states = network.states(
                        layers, embeddings, batch._replace(targets=batch.targets[chunk])
                    )
                    top_k, n_logits = cell_index.best_first(states, groups, k)
                    yield _to_ranked_batch(masks[chunk], *top_k, n_logits[:, None])

        return masked.mapInArrow(search_partition, mask_schema(masked, _RANK_FIELDS))

    def _by_visits(self, masked: DataFrame, k: int) -> DataFrame:
        network = self.network
        key_cols = mask_key_columns(masked)
        chunk_size = self._masks_at_once
        # Safe to collect: the shared rows grow only with the square root of the vocabulary size.
        shared_weights = Weights.of(self.weights.filter("row_no < 0").toArrow())
        layers, groups, _ = network.parts(shared_weights.values.astype(float))
        states = checkpoint(
            compute_states_by_join(
                masked, self._embeddings(), partial(network.states, layers)
            )
        )

        def select_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Select each mask's most likely group or, given a ``floor`` threshold, all other groups that meet it."""
            for rows in rebatch(batches, chunk_size):
                log_probs = log_softmax(to_matrix(rows["state"]), groups)
                selected = np.arange(len(groups)) == log_probs.argmax(
                    axis=1, keepdims=True
                )
                if "floor" in rows.column_names:
                    selected = ~selected & (
                        log_probs >= rows["floor"].to_numpy()[:, None]
                    )
                mask_indices, group_nos = np.nonzero(selected)
                queries = (
                    rows.select([*key_cols, "state"])
                    .take(mask_indices)
                    .append_column("group_no", pa.array(group_nos))
                )
                yield queries.append_column(
                    "group_log_prob", pa.array(log_probs[selected])
                )

        def search_group(queries: pa.Table, weight_rows: pa.Table) -> pa.Table:
            (
                queries,
            ), cell_index = queries.combine_chunks().to_batches(), CellGroupIndex(
                Weights.of(weight_rows)
            )
            group_no = queries["group_no"][0].as_py()
            log_probs = queries["group_log_prob"].to_numpy()
            top_k = cell_index.cells_of(
                group_no, to_matrix(queries["state"]), log_probs
            ).best(k)
            return pa.table(
                _to_ranked_batch(
                    queries.select(key_cols), *top_k, np.array(len(weight_rows))
                )
            )

        def run_search_pass(mask_states: DataFrame) -> DataFrame:
            schema = StructType(
                [
                    *states.schema,
                    *StructType.fromDDL("group_no bigint, group_log_prob double"),
                ]
            )
            queries = mask_states.mapInArrow(select_groups, schema).withColumn(
                "tiles", F.array("group_no")
            )
            cogrouped = cogroup_in_lots(
                queries,
                self.weights.withColumn("tile", F.col("group_no")),
                key_cols,
                chunk_size,
            )
            return cogrouped.applyInArrow(
                search_group, mask_schema(masked, _RANK_FIELDS)
            )

        first_pass = checkpoint(run_search_pass(states))
        thresholds = first_pass.filter(F.col("rank_no") == k).select(
            *key_cols, F.col("log_prob").alias("floor")
        )
        candidates = first_pass.union(
            run_search_pass(
                states.join(thresholds.hint("merge"), key_cols, "left").fillna(
                    -np.inf, ["floor"]
                )
            )
        )
        n_cell_logits = F.sum(F.when(F.col("rank_no") == 1, F.col("n_logits"))).over(
            Window.partitionBy(*key_cols)
        )
        candidates = candidates.withColumn("n_logits", n_cell_logits + len(groups))
        return top_per_group(candidates, key_cols, [F.desc("log_prob"), "token_id"], k)

    def _embeddings(self) -> DataFrame:
        """Compute ``WindowNetwork.embeddings`` as a DataFrame of ``token_id`` and ``embedding``."""
        network = self.network
        rows = self.weights.withColumn(
            "own", F.slice("values", 1, network.width).cast("array<double>")
        )
        groups = rows.filter(F.col("row_no").between(-network.n_groups, -1))
        groups = groups.select(
            (F.col("row_no") + network.n_groups).alias("group_no"),
            F.col("own").alias("of_group"),
        )
        lookup = LookupTable(
            groups, ["group_no"], network.n_groups * max_row_bytes(network.width)
        )
        embedding = F.coalesce(F.zip_with("own", "of_group", lambda x, y: x + y), "own")
        tokens = lookup.join(rows.filter("row_no >= 0"), ["row_no"], "left")
        return tokens.select(
            F.col("row_no").alias("token_id"), embedding.alias("embedding")
        )


def _to_ranked_batch(
    masks: pa.RecordBatch, ids: np.ndarray, log_probs: np.ndarray, n_logits: np.ndarray
) -> pa.RecordBatch:
    return explode_ranks(
        masks, {"token_id": ids, "log_prob": log_probs, "n_logits": n_logits}
    )
