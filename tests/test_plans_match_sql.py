"""Compare each exact-result plan with its reference SQL and check its physical plan for forbidden operators."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hextrail.plans import corpus, feed, imputation, models, trips
from tests.plans_with_sql import SQL_BY_PLAN
from tests.support import assert_matches_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

PLANS_WITH_LOOKUPS = [
    corpus.cell_transitions,
    corpus.encode_dataset,
    corpus.frequent_subroutes,
    feed.signal_loss_by_cell,
    imputation.fill_mask_topk,
    imputation.fill_spans_from_history,
    models.accuracy_by_resolution,
    trips.cell_graph_components,
    trips.extend_vocab,
    trips.vocab_coverage_by_day,
]


def _assert_plan_matches_sql(spark, tables: str, plan) -> None:
    result_df = plan(spark, tables)
    assert_matches_sql(result_df, tables, SQL_BY_PLAN[plan])
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in FORBIDDEN_OPERATORS if operator in physical_plan
    ]


@pytest.fixture(scope="module")
def checks(spark, request) -> dict[tuple, Future]:
    """Run the selected test cases concurrently, since a single plan leaves most cores idle on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    table_dirs = {
        case["folder"]: request.getfixturevalue(case["folder"]) for case in cases
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["folder"], case["plan"]): pool.submit(
                _assert_plan_matches_sql,
                spark,
                table_dirs[case["folder"]],
                case["plan"],
            )
            for case in cases
        }


@pytest.mark.parametrize("folder", ["empty_tables", "awkward_tables", "city_tables"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_its_sql(checks, folder, plan):
    checks[folder, plan].result()


@pytest.mark.parametrize("plan", PLANS_WITH_LOOKUPS)
def test_plan_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, awkward_tables, tiny_broadcasts, plan
):
    assert_matches_sql(plan(spark, awkward_tables), awkward_tables, SQL_BY_PLAN[plan])
