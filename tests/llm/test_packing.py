import math
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from hextrail.llm import plans
from hextrail.llm.genetic import Island
from hextrail.llm.packing import (
    SearchConfig,
    tokenize_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from hextrail.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    many_small_tasks,
    read_rows,
)
from tests.llm.test_token_files import BYTE_BPE, encode_with_reference
from tests.support import assert_same_rows

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_expected_chunks(rows: list[Document], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, ids in (
        (doc_id, encode_with_reference(BYTE_BPE, text, 0)) for doc_id, text in rows
    ):
        boundaries = [0, *reversed(range(len(ids) // 4, 0, -capacity))]
        chunks += [
            (doc_id, i, start, end - start, ids[4 * start : 4 * end])
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]
    return chunks


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (
        zip(*sorted(chunks), strict=True) for chunks in sequences.values()
    ):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def generate_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill bins of capacity 1,000, an optimum that greedy packing misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_crossover_injects_donor_bins_and_unassigns_remaining_items_of_conflicting_bins():
    island = Island(np.array([6, 4, 2, 3, 9]), 10, np.random.default_rng(0))
    assert island.cross(
        host=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 1, 2])
    ).tolist() == [3, 3, -1, -1, 2]


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(80).tolist()
    chunks_df = create_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        CHUNKS_SCHEMA,
    )
    search_config = SearchConfig(lot_size=120)
    rows = pack_pieces(chunks_df, 1000, search_config).collect()
    assert count_gapless_sequences(rows, 1000) < best_fit_decreasing(lengths, 1000)
    with many_small_tasks(spark):
        assert sorted(
            pack_pieces(chunks_df.repartition(7), 1000, search_config).collect()
        ) == sorted(rows)


@pytest.mark.parametrize(
    ("rows", "capacity"),
    [(EDGE_CASE_DOCUMENTS, 128), (EDGE_CASE_DOCUMENTS[:4], 1), ([], 128)],
    ids=["odd", "all full", "empty"],
)
def test_edge_cases_are_chunked_packed_and_assembled_losslessly(spark, rows, capacity):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_df(spark, rows), resolve_tokenizer_path(BYTE_BPE), 0, capacity
        ),
        capacity,
        SearchConfig(lot_size=6),
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in packed_rows],
        compute_expected_chunks(rows, capacity),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(packed_rows, capacity) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(SparkRuntimeException, match="1 to 10 tokens"):
        pack_pieces(create_df(spark, [(1, 0, length)], CHUNKS_SCHEMA), 10)


def test_plan_packs_all_chunks_with_near_optimal_sequence_count(spark, city_tables):
    rows = plans.packed_pieces(spark, city_tables).collect()
    expected = compute_expected_chunks(read_rows(city_tables), 2048)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    lengths = [row.length for row in rows]
    assert count_gapless_sequences(rows, 2048) <= min(
        best_fit_decreasing(lengths, 2048), math.ceil(sum(lengths) / 2048) + 2
    )
