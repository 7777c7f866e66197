"""Fill a request's masks greedily in confidence order, using each fill as context for the next.

Masks are prioritised by lowest backoff level, then highest count, then lowest position. Masks outside each
other's context windows form independent clusters. The model's predictions are partitioned by map tile, and
each task fills whole clusters using the tiles of the surrounding cells. Regardless of its number of masks,
a cluster only needs another iteration if its fills land in a tile that was not loaded for it.
"""

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hextrail.functions.tiles import cell_to_tile
from hextrail.functions.tokens import MASK_ID
from hextrail.models.context import (
    LEVELS,
    NEIGHBOUR_OFFSETS,
    ContextModel,
    extract_mask_context_windows,
)
from hextrail.operators.joins import LookupTable, cogroup_in_lots
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

_CONTEXT_RADIUS = max(NEIGHBOUR_OFFSETS.values())
_LEVEL_OFFSETS = [[NEIGHBOUR_OFFSETS[name] for name in level] for level in LEVELS]
_TILE_BITS = 6
_CLUSTERS_PER_TASK = 20_000
_ROWS_PER_BATCH = 1024
_LOOKUP_CACHE_SIZE = 1 << 14

# Field order sorts fills from most to least confident. ``more_tiles`` is empty once a cluster's fills are final.
_FILL_TYPE = pa.struct(
    {
        "backoff_level": pa.int32(),
        "rarity": pa.int64(),
        "mask_pos": pa.int32(),
        "token_id": pa.int64(),
    }
)
_ATTEMPT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "cluster": pa.int64(),
        "fills": pa.list_(_FILL_TYPE),
        "more_tiles": pa.list_(pa.int64()),
    }
)
_CLUSTER_KEY = ["request_id", "cluster"]

# Maps a ``level:context`` key to its prediction's (count, token id, tile), or None for an unseen context.
_LookupFn = Callable[[bytes], tuple[int, ...] | None]


def fill_stepwise(
    model: ContextModel,
    vocabulary: Vocabulary,
    requests: DataFrame,
    tile_bits: int = _TILE_BITS,
) -> DataFrame:
    """Return the ``token_id``, backoff level and 1-based fill order ``round_no`` of each mask in encoded requests."""
    tiles = LookupTable(
        vocabulary.table.select("token_id", cell_to_tile("token", tile_bits)).toDF(
            "id", "tile"
        ),
        ["id"],
    )

    def with_tile(
        df: DataFrame, token_id: Column, salt_columns: list[str]
    ) -> DataFrame:
        return tiles.join(df.withColumn("id", token_id), salt_columns).drop("id")

    # Assign each context to the tile of its highest id, which is a cell id if it has any. Special tokens share a tile.
    max_id = F.array_max(
        F.transform(F.split("context", " "), lambda text: text.try_cast("bigint"))
    )
    guesses = with_tile(
        model.best_guesses(), F.col("token_id"), ["context"]
    ).withColumnRenamed("tile", "guess_tile")
    guesses = with_tile(guesses, F.coalesce(max_id, F.lit(MASK_ID)), ["context"])
    key = F.concat_ws(":", F.col("backoff_level").cast("string"), "context").cast(
        "binary"
    )
    guesses = checkpoint(
        guesses.select("tile", key.alias("key"), "n", "token_id", "guess_tile")
    )

    request_window = Window.partitionBy("request_id").orderBy("mask_pos")
    is_cluster_start = (
        F.col("mask_pos") - F.lag("mask_pos").over(request_window) > _CONTEXT_RADIUS
    )
    masks = extract_mask_context_windows(requests).withColumn("opens", is_cluster_start)
    masks = masks.withColumn("cluster", F.count_if("opens").over(request_window))
    tiled = with_tile(
        masks,
        F.explode(F.array_distinct(F.array(F.lit(MASK_ID), *NEIGHBOUR_OFFSETS))),
        _CLUSTER_KEY,
    )
    mask = F.struct("mask_pos", *NEIGHBOUR_OFFSETS)
    clusters = tiled.groupBy(*_CLUSTER_KEY).agg(
        F.collect_set(mask).alias("masks"), F.collect_set("tile").alias("tiles")
    )

    attempts = []
    while True:
        cogrouped = cogroup_in_lots(clusters, guesses, _CLUSTER_KEY, _CLUSTERS_PER_TASK)
        attempts.append(
            checkpoint(
                cogrouped.applyInArrow(
                    _fill_clusters, from_arrow_schema(_ATTEMPT_SCHEMA)
                )
            )
        )
        unfinished = attempts[-1].where(F.size("more_tiles") > 0)
        if unfinished.isEmpty():
            break
        required_tiles = F.concat("tiles", "more_tiles").alias("tiles")
        clusters = checkpoint(
            clusters.join(unfinished, _CLUSTER_KEY).select(
                *_CLUSTER_KEY, "masks", required_tiles
            )
        )

    # A k-way merge that always takes the most confident next fill equals a sort by each cluster's running max key.
    return (
        reduce(DataFrame.union, attempts)
        .select(*_CLUSTER_KEY, F.posexplode("fills").alias("step", "fill"))
        .withColumn(
            "least_sure",
            F.max("fill").over(Window.partitionBy(*_CLUSTER_KEY).orderBy("step")),
        )
        .withColumn(
            "round_no",
            F.row_number().over(
                Window.partitionBy("request_id").orderBy("least_sure", "step")
            ),
        )
        .select(
            "request_id",
            "fill.mask_pos",
            "round_no",
            "fill.token_id",
            "fill.backoff_level",
        )
    )


def _fill_clusters(clusters: pa.Table, guesses: pa.Table) -> pa.Table:
    """Fill each cluster's masks. If a cluster needs tiles that were not loaded, return only its missing tiles."""
    lookup = _build_prediction_lookup(guesses)

    def try_fill(cluster: dict) -> dict:
        fills = list(_fill_by_confidence(cluster["masks"], lookup))
        missing = {tile for *_, tile in fills[:-1]}.difference(cluster["tiles"])
        return cluster | {
            "fills": [] if missing else [fill[:-1] for fill in fills],
            "more_tiles": sorted(missing),
        }

    attempts = (
        list(map(try_fill, batch.to_pylist()))
        for batch in clusters.to_batches(_ROWS_PER_BATCH)
    )
    return pa.Table.from_batches(
        [pa.RecordBatch.from_pylist(rows, _ATTEMPT_SCHEMA) for rows in attempts],
        _ATTEMPT_SCHEMA,
    )


def _build_prediction_lookup(guesses: pa.Table) -> _LookupFn:
    """Build a binary-search lookup over a NumPy array of keys. Python objects would use many times the memory."""
    max_key_len = pc.max(pc.binary_length(guesses["key"])).as_py() or 1
    keys = np.empty(len(guesses), f"S{max_key_len}")
    for start in range(0, len(keys), _ROWS_PER_BATCH):
        keys[start : start + _ROWS_PER_BATCH] = (
            guesses["key"].slice(start, _ROWS_PER_BATCH).to_numpy()
        )
    order = np.argsort(keys, kind="stable")
    columns = guesses.select(["n", "token_id", "guess_tile"]).columns

    @lru_cache(_LOOKUP_CACHE_SIZE)
    def lookup(key: bytes) -> tuple[int, ...] | None:
        index = (
            keys.searchsorted(key, sorter=order)
            if len(key) <= max_key_len
            else len(keys)
        )
        if index == len(keys) or keys[row := order[index]] != key:
            return None
        return tuple(column[row].as_py() for column in columns)

    return lookup


def _fill_by_confidence(
    masks: list[dict[str, int]], lookup: _LookupFn
) -> Iterator[tuple[int, ...]]:
    """Yield one cluster's fills in greedy order as (backoff level, negated count, position, token id, tile)."""
    ids = {
        mask["mask_pos"] + offset: mask[name]
        for mask in masks
        for name, offset in NEIGHBOUR_OFFSETS.items()
    }

    def predict(pos: int) -> tuple[int, ...] | None:
        for level, offsets in enumerate(_LEVEL_OFFSETS):
            context = " ".join([str(ids[pos + offset]) for offset in offsets])
            if entry := lookup(f"{level}:{context}".encode()):
                return level, -entry[0], pos, *entry[1:]
        return None

    pending = {
        mask["mask_pos"]: prediction
        for mask in masks
        if (prediction := predict(mask["mask_pos"]))
    }
    heap = sorted(pending.values())
    while heap:
        _, _, pos, token_id, _ = best = heapq.heappop(heap)
        if pending.get(pos) != best:
            continue
        yield pending.pop(pos)
        ids[pos] = token_id
        for neighbour_pos in pending.keys() & range(
            pos - _CONTEXT_RADIUS, pos + _CONTEXT_RADIUS + 1
        ):
            pending[neighbour_pos] = predict(neighbour_pos)
            heapq.heappush(heap, pending[neighbour_pos])
