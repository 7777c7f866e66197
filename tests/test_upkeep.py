"""Tests that upload ingestion and revision merges are idempotent and independent of batching and order."""

from datetime import datetime

from pyspark.sql import functions as F

from hextrail.jobs.ingest import UploadStore
from hextrail.jobs.revisions import SequenceStore
from hextrail.operators.corpus import count_tokens
from hextrail.plans.trips import ingest_trip_files
from hextrail.plans.trips_sql import (
    INGEST_TRIP_FILES,
    MERGE_TRIP_REVISIONS,
    REFRESH_CELL_COUNTS,
)
from hextrail.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows


def test_ingestion_casts_types_assigns_keys_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    store = UploadStore(spark, str(tmp_path))
    store.load(
        Tables(spark, awkward_tables).read("trip_csv_lines").filter("line_no < 11")
    )
    assert_matches_sql(
        ingest_trip_files(spark, awkward_tables, str(tmp_path)),
        awkward_tables,
        INGEST_TRIP_FILES,
    )

    trips = {row.trip_key: row for row in store.trips.read().collect()}
    assert [trips[key].note for key in ("1", "2", "3")] == [
        "two bags, one dog",
        'said "left"',
        "a\\",
    ]
    parsed = [
        (row.taxi_id, row.start_ts, row.missing_data)
        for row in (trips["quoted.csv:2"], trips["quoted.csv:3"])
    ]
    assert parsed == [(7, datetime(2025, 3, 9, 2, 30), True), (None, None, None)]
    reasons = {
        row.line_text: (row.status, row.reason)
        for row in store.quarantine.read().collect()
    }
    assert (
        reasons['6,x"y,[]']
        == reasons['8,,"[[1,2']
        == ("malformed", "a quote is misplaced or stays open")
    )
    assert (
        reasons["9,[]"]
        == reasons["10,,[],more"]
        == ("malformed", "the field count differs from the header's")
    )
    assert (
        reasons['4,,""']
        == reasons["12"]
        == ("invalid", "the polyline is absent or invalid")
    )


def test_revision_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    store = SequenceStore(spark, str(tmp_path))
    store.initialise(tables.read_distinct("trips"))
    for batch in (2, 0, 1, 2):
        store.merge(
            tables.read("trip_revisions").filter(F.col("revision_id") % 3 == batch)
        )
        if batch == 0:
            store.refresh_counts()
    store.refresh_counts()

    assert_matches_sql(store.sequences(), awkward_tables, MERGE_TRIP_REVISIONS)
    assert_matches_sql(
        store.count_changes(since=0), awkward_tables, REFRESH_CELL_COUNTS
    )
    assert_same_rows(store.counts.read(), count_tokens(store.sequences()))
    assert store.counts.written_by(4).count() == 0
