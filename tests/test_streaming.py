"""Streams that are stopped at the worst moment must lose and double nothing when they resume."""

import pytest
from pyspark.errors import StreamingQueryException

from hextrail.plans import streams
from hextrail.plans.inputs_sql import DISTINCT_TRIPS, parse_polylines_sql
from hextrail.sources.stored_table import StoredTable
from hextrail.sources.tables import SCHEMAS
from hextrail.streaming.runtime import deduplicate_stream
from tests.plans_with_sql import SQL_BY_PLAN
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "plan", [plan for plan in SQL_BY_PLAN if plan.__module__ == streams.__name__]
)
def test_a_stream_resumes_after_a_stop_between_two_commits(
    spark, awkward_tables, tmp_path, monkeypatch, plan
):
    commit = StoredTable.commit

    def stop_after_the_second_batch_is_stored(table, version, *rows, **more):
        commit(table, version, *rows, **more)
        if version == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoredTable, "commit", stop_after_the_second_batch_is_stored)
        plan(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(
        plan(spark, awkward_tables, str(tmp_path)), awkward_tables, SQL_BY_PLAN[plan]
    )
    assert not list(
        tmp_path.rglob("*.delta")
    ), "state must be in RocksDB, not on the heap"

    if plan is streams.stream_preprocess_trips:
        quarantine = StoredTable(
            spark, f"{tmp_path}/quarantine", SCHEMAS["trips"]
        ).read()
        invalid = f"SELECT * EXCLUDE (points, status) FROM {parse_polylines_sql(DISTINCT_TRIPS)} WHERE status = 'invalid'"
        assert_matches_sql(quarantine, awkward_tables, invalid)


def test_repeats_are_told_by_their_exact_keys_and_only_those_reach_python(spark):
    # Neighbouring ids of this size are equal as doubles.
    distinct = [(2**60, "a"), (2**60 + 1, "b"), (None, "c")]
    trips = spark.createDataFrame(
        distinct * 4, "trip_id bigint, polyline string"
    ).coalesce(1)
    kept = deduplicate_stream(trips, "trips")
    assert_same_rows(kept, distinct)
    (python_step,) = (
        step
        for step in kept._jdf.queryExecution().sparkPlan().toString().split("\n")
        if "Arrow" in step
    )
    assert "polyline" not in python_step
