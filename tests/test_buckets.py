"""Test that a small batch scans only the matching buckets of a stored model or table, with unchanged results."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.models import backoff
from hextrail.models.base import rank_cells
from hextrail.models.store import load_model
from hextrail.plans import inputs, models, streams
from hextrail.plans.imputation_sql import FILL_MASK_TOPK
from hextrail.session import temporary_settings
from hextrail.sources.buckets import ROWS_PER_BUCKET_SETTING
from hextrail.sources.stored_table import StoredTable
from tests.plans_with_sql import SQL_BY_PLAN
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows


def _count_scanned_rows(rows: DataFrame) -> int:
    """Execute the query and sum the ``numOutputRows`` metric across its Parquet scans."""
    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = rows.select("*")
        rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def _override_rows_per_bucket(spark, n_rows: int):
    with temporary_settings(spark, {ROWS_PER_BUCKET_SETTING: str(n_rows)}):
        yield


def test_small_batch_prunes_saved_model_buckets(
    spark, city_tables, tmp_path, monkeypatch
):
    with _override_rows_per_bucket(spark, 1500):
        hourly_stats = models.model_reads_by_hour(
            spark, city_tables, str(tmp_path)
        ).collect()
    batch_stats = min(hourly_stats, key=lambda row: (row.n_masks, row.hour_start))
    model, vocabulary = load_model(spark, f"{tmp_path}/model")
    batch_df = inputs.read_mask_requests(spark, city_tables).filter(
        f"string(requested_at) LIKE '{batch_stats.hour_start:%Y-%m-%d %H}%'"
    )

    original_asked_for = backoff.asked_for
    scanned_dfs = []
    monkeypatch.setattr(
        backoff,
        "asked_for",
        lambda *args: scanned_dfs.append(args[0]) or original_asked_for(*args),
    )
    ranked = (
        rank_cells(model, vocabulary, batch_df)
        .select("request_id", "mask_pos", "rank_no", "cell")
        .collect()
    )
    reference_rows = fetch_sql_rows(city_tables, FILL_MASK_TOPK)
    request_ids = {row.request_id for row in ranked}
    assert_same_rows(
        ranked, [row[:4] for row in reference_rows if row[0] in request_ids]
    )
    assert (
        5 * sum(row.n_masks for row in hourly_stats) == len(reference_rows)
        and len(ranked) == 5 * batch_stats.n_masks
    )
    assert (
        list(map(_count_scanned_rows, scanned_dfs)) == [batch_stats.n_counts_read]
        and batch_stats.share_read < 0.2
    )


def test_bucketed_table_upserts_deletes_and_compacts_commits_of_any_size(
    spark, tmp_path
):
    table = StoredTable(
        spark,
        str(tmp_path),
        "id bigint, value int",
        ["id"],
        merge_every=3,
        bucket_by=["id"],
    )
    commits, expected = [
        ((0, 320), (0, 0)),
        ((5, 40), (0, 3)),
        ((7, 8), (5, 6)),
        ((0, 0), (9, 10)),
    ], {}
    keys = (1, 5, 7, 9, 300, 999)
    keys_df = spark.createDataFrame([(key,) for key in keys], "id int").coalesce(1)
    for version, (upsert_range, delete_range) in enumerate(commits):
        with _override_rows_per_bucket(spark, 20):
            table.commit(
                version,
                spark.range(*upsert_range).withColumn("value", F.lit(version)),
                spark.range(*delete_range),
            )
        expected = {
            key: value
            for key, value in expected.items()
            if key not in range(*delete_range)
        }
        expected |= dict.fromkeys(range(*upsert_range), version)
        assert_same_rows(
            table.matching(keys_df, ["id"]),
            [row for row in expected.items() if row[0] in keys],
        )
    assert_same_rows(table.read(), expected.items())
    assert table.matching(keys_df.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize(
    ("plan", "n_rows"),
    [(streams.stream_context_model, 600), (streams.stream_unknown_cells, 12)],
)
def test_streaming_key_lookup_avoids_full_table_scan(
    spark, city_tables, monkeypatch, plan, n_rows
):
    original_matching = StoredTable.matching
    lookup_calls = []
    monkeypatch.setattr(
        StoredTable,
        "matching",
        lambda *args: lookup_calls.append(args) or original_matching(*args),
    )
    with _override_rows_per_bucket(spark, n_rows):
        assert_matches_sql(plan(spark, city_tables), city_tables, SQL_BY_PLAN[plan])
    table, _, join_keys, _ = lookup_calls[-1]
    single_key_df = spark.createDataFrame(table.read().take(1), table.schema)
    assert (
        0
        < _count_scanned_rows(original_matching(table, single_key_df, join_keys))
        < _count_scanned_rows(table.read()) / 3
    )
