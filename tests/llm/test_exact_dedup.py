from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hextrail.llm import exact_dedup, plans, plans_sql
from hextrail.llm.documents import split_by_bitmap_filter
from hextrail.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    to_lower_bytes,
    run_sql,
)
from tests.support import as_tuples, assert_same_rows, get_physical_plan


def brute_force(rows: list[Document], choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[to_lower_bytes(text)].append(doc_id)
    results = []
    for doc_ids in groups.values():
        canonical_id = choose(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        results += [
            (doc_id, canonical_id, len(doc_ids), i == doc_ids.index(canonical_id))
            for i, doc_id in enumerate(doc_ids)
        ]
    return results


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_brute_force(spark, keep, choose):
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS)
    expected = brute_force(EDGE_CASE_DOCUMENTS, choose)
    assert_same_rows(
        find_duplicates(documents_df, keep).drop("digest", "key"), expected
    )
    deduplicated_df = drop_duplicates(documents_df, keep)
    assert deduplicated_df.columns == documents_df.columns
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in expected if row[3]
    )
    assert {to_lower_bytes(row.text) for row in rows} == {
        to_lower_bytes(text) for _, text in EDGE_CASE_DOCUMENTS
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicates(create_df(spark, [])).collect() == []


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"T{doc_id % 70}")
        for doc_id in range(600)
    ]
    duplicates_df = find_duplicates(
        create_df(spark, rows).repartition(9),
        digest=lambda text: F.length(text) % 2,
        checksum=F.isnull,
    )
    assert_same_rows(duplicates_df.drop("digest", "key"), brute_force(rows, min))


def test_handles_mix_of_hash_collisions_duplicates_and_unique_texts(spark):
    rows = list(enumerate(["a", "b", "A", "cc", "CC", "ddd", "", None]))
    duplicates_df = find_duplicates(
        create_df(spark, rows), digest=F.length, checksum=F.length
    )
    assert_same_rows(duplicates_df.drop("digest", "key"), brute_force(rows, min))


def test_find_duplicates_does_not_shuffle_text_column(spark):
    plan = (
        find_duplicates(create_df(spark, EDGE_CASE_DOCUMENTS[:7]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        "text#" in line
        for line in plan.splitlines()
        if "Exchange" in line or "Join" in line
    )


def test_runs_are_merged_pairwise_in_binomial_tree_order(spark, monkeypatch):
    original_merge = exact_dedup._merge_partners
    sizes_by_round = []

    def merge_spy(*args):
        merged_df = original_merge(*args)
        assert (
            "SortMergeJoin" in get_physical_plan(merged_df)
            and "text" not in merged_df.columns
        )
        sizes_by_round.append(
            dict(
                merged_df.filter("keeper.key.doc_id % 2 = 0")
                .select("run", "group_size")
                .collect()
            )
        )
        return merged_df

    monkeypatch.setattr(exact_dedup, "_merge_partners", merge_spy)
    text = F.expr("if(id % 2 = 0, 'hot', string(id))")
    documents_df = (
        spark.range(110, numPartitions=11).select("id", text).toDF("doc_id", "text")
    )
    assert_same_rows(
        find_duplicates(documents_df).drop("digest", "key"),
        brute_force(documents_df.collect(), min),
    )
    assert sizes_by_round == [
        {0: 10, 2: 10, 4: 10, 6: 10, 8: 10, 10: 5},
        {0: 20, 4: 20, 8: 15},
        {0: 40, 8: 15},
        {0: 55},
    ]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    unmatched, matched = (
        {key for (key,) in df.collect()}
        for df in split_by_bitmap_filter(spark.range(9000), "id", spark.range(1000))
    )
    assert (
        set(range(1000)) <= matched
        and len(matched) < 1010
        and unmatched == set(range(9000)) - matched
    )


def test_undersized_bitmap_filter_does_not_change_results(spark, tiny_broadcasts):
    rows = [(doc_id, f"T{doc_id % 150}") for doc_id in range(250)] * 2
    assert_same_rows(
        drop_duplicates(create_df(spark, rows)).select("doc_id", "text"), rows[:150]
    )


def test_report_matches_reference_sql(spark, city_tables):
    assert_same_rows(
        plans.exact_duplicates(spark, city_tables),
        as_tuples(run_sql(city_tables, plans_sql.EXACT_DUPLICATES)),
    )
