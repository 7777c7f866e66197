"""Pack documents into fixed-length training sequences, splitting only those that exceed the length.

Pieces are sorted by length and assigned round-robin to lots (independent bin packing subproblems) of bounded
size, so every lot has the same length distribution. Each lot is optimized by an island-model genetic algorithm,
with one Spark group per island. Between epochs, a shuffle migrates each island's best packing to the next
island in a ring topology. The best packing for each lot is selected at the end.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hextrail.functions.columns import get_quoted_columns
from hextrail.llm import buffers
from hextrail.llm.documents import doc_id, text_bytes
from hextrail.llm.genetic import Island
from hextrail.llm.tokenizing import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from hextrail.operators.ranking import with_global_row_number
from hextrail.scratch import stored
from hextrail.session import get_shuffle_partitions

_INDIVIDUAL_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "packing": pa.list_(pa.int32()),
        # Lower is better. The last two elements, the source island and the rank within it, are only tiebreakers.
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings. The same settings produce the same packing on any cluster."""

    lot_size: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 60
    seed: int = 42


DEFAULT_SEARCH_CONFIG = SearchConfig()


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), the ``start`` offset in the document, ``length``, and ``ids`` as
    little-endian uint32. A null or empty text produces only ``end_id``. A long text is encoded in full, using
    about seven times its size in memory. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input produces an empty result. Other columns are ignored; no shuffle is needed.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    return documents.select(doc_id(), text_bytes().alias("bytes")).mapInArrow(
        partial(_encode_pieces, encoder=encoder, end_id=end_id, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    No sequence exceeds ``capacity``, and no lot uses more sequences than best-fit decreasing would. Every
    row, including duplicates, is assigned exactly once; ties on length are broken by id. A length that is null
    or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and other columns are passed through. Empty input produces an empty result.
    """
    payload = F.struct(*get_quoted_columns(pieces.drop("sequence_id", "offset"))).alias(
        "row"
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("int"))
    length = length.otherwise(
        F.raise_error(f"A piece must have 1 to {capacity} tokens")
    ).alias("length")
    pieces = stored(
        pieces.select(
            payload,
            length,
            "doc_id",
            "piece",
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    ranked = with_global_row_number(
        pieces.drop("row"), ["length", "doc_id", "piece", "row_no"], "rank"
    )

    short_pieces = ranked.where(F.col("length") < capacity)
    n_short = short_pieces.count()
    n_lots = max(1, math.ceil(n_short / config.lot_size))
    lengths = F.sort_array(F.collect_list("length")).alias("lengths")
    lots = short_pieces.groupBy((F.col("rank") % n_lots).alias("lot")).agg(lengths)
    # A lot has no more bins than items, so these sequence ids stay below the ranks of the full-length pieces.
    bin_assignments = (
        _find_best_packings(lots, n_lots, capacity, config)
        .select("lot", F.posexplode("packing").alias("item", "bin"))
        .selectExpr(
            f"bigint(item) * {n_lots} + lot AS rank",
            f"bigint(bin) * {n_lots} + lot AS sequence_id",
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    placements = (
        ranked.join(bin_assignments, "rank", "left")
        .withColumn("sequence_id", F.coalesce("sequence_id", "rank"))
        .select(
            "row_no",
            "sequence_id",
            (cumulative_length - F.col("length")).alias("offset"),
        )
    )
    return pieces.join(placements, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus their ``doc_ids`` and ``lengths``.

    Null and duplicate document ids are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _encode_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[part]
        for input_batch in batches
        for part in buffers.slice_by_text_size(input_batch["bytes"], ENCODE_BATCH_BYTES)
    ):
        token_ids, doc_offsets = encoder().encode(batch["bytes"], end_id)
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        rows = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = buffers.expand_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            0, doc_offsets[rows + 1] - (n_pieces[rows] - 1 - piece_idx) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[rows],
                "length": np.diff(piece_offsets),
                "ids": buffers.binary_array(token_ids.astype("<u4"), piece_offsets),
            }
        )


def _find_best_packings(
    lots: DataFrame, n_lots: int, capacity: int, config: SearchConfig
) -> DataFrame:
    individuals = lots.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    )
    # Islands are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them.
    n_partitions = min(
        n_lots * config.islands, get_shuffle_partitions(lots.sparkSession)
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(n_partitions, "lot", "island").groupBy(
            "lot", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_fn(capacity, config, epoch),
            from_arrow_schema(_INDIVIDUAL_SCHEMA),
        )
    return individuals.groupBy("lot").agg(F.min_by("packing", "cost").alias("packing"))


def _make_epoch_fn(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve(individuals: pa.Table) -> pa.Table:
        """Return an island's next population, plus a copy of its best individual to migrate to the next island."""
        lot_id = individuals["lot"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, lot_id, island_id, epoch]),
        )
        if epoch:
            rows_by_cost = sorted(
                range(len(individuals)), key=individuals["cost"].to_pylist().__getitem__
            )
            population = [
                individuals["packing"][row].values.to_numpy().astype(np.int64)
                for row in rows_by_cost
            ]
        else:
            population = island.found(config.population)
        records = [
            {
                "lot": lot_id,
                "island": island_id,
                "lengths": lengths,
                "packing": packing,
                "cost": [*island.cost(packing), island_id, rank],
            }
            for rank, packing in enumerate(
                island.evolve(population, config.population, config.generations)
            )
        ]
        return pa.Table.from_pylist(
            [*records, records[0] | {"island": (island_id + 1) % config.islands}],
            _INDIVIDUAL_SCHEMA,
        )

    return evolve
