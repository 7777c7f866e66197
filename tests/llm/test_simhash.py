import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hextrail.llm import plans
from hextrail.llm.components import EDGES_SCHEMA, with_connected_component
from hextrail.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    to_lower_bytes,
    many_small_tasks,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

ALL_BITS = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = to_lower_bytes(text).split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_all_pairs_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if ((src ^ dst) & ALL_BITS).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def brute_force(rows: list[Document]) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = find_all_pairs_components(
        {fingerprint for _, fingerprint in fingerprints}, 3
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def test_edge_cases_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(9, 3000)),
        (21, generate_text(9, 3000) + " more"),
        (22, "a\x0bB"),
        (23, "A b"),
        (24, "a\xa0b"),
    ]
    documents_df = create_df(spark, rows)
    expected = brute_force(rows)
    actual = find_near_duplicates(documents_df).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual],
        expected,
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        doc_id for doc_id, _, component_id in set(expected) if doc_id == component_id
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "group_limit"), [(1, 1024), (3, 1024), (3, 6), (5, 1024), (4, 45)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, group_limit
):
    rng, fingerprints = random.Random(distance), set()
    for flippable_bits in (
        range(64),
        range(64),
        range(32),
        range(32, 64),
        range(26, 38),
    ):
        fingerprint = rng.getrandbits(64)
        for _ in range(60):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(flippable_bits, rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, group_limit).collect()
    assert find_connected_components(fingerprints, edges) == find_all_pairs_components(
        fingerprints, distance
    )


def test_finds_components_of_long_chains_and_star_without_broadcasts(
    spark, tiny_broadcasts
):
    edges = [(node, node + 1) for node in range(120) if node != 50] + [
        (500, node) for node in range(200, 400)
    ]
    with many_small_tasks(spark):
        rows = with_connected_component(
            spark.range(501), "id", spark.createDataFrame(edges, EDGES_SCHEMA)
        ).collect()
    min_nodes = {component: node for node, component in sorted(rows, reverse=True)}
    assert {
        node: min_nodes[component] for node, component in rows
    } == find_connected_components(range(501), edges)


def test_near_duplicates_plan_matches_brute_force(spark, city_tables):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force(read_rows(city_tables))
    ]
    assert_same_rows(plans.near_duplicates(spark, city_tables), expected)
