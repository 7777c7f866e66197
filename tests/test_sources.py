"""Tests for file I/O, stored tables and scratch space. Input files are synthetic, some deliberately malformed."""

import json
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hextrail.functions.tokens import SPECIAL_TOKENS
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import expiring_tables, new_scratch_path, get_scratch_root, stored
from hextrail.session import temporary_settings
from hextrail.sources import files
from hextrail.sources.csv_files import (
    read_csv,
    read_sequences_csv,
    read_trips_csv,
    read_upload_lines,
    write_csv,
)
from hextrail.sources.stored_table import StoredTable
from hextrail.sources.tables import READ_PARTITIONS_SETTING, Tables
from hextrail.sources.vocab_json import read_vocab_json, write_vocab_json
from tests.support import as_tuples, assert_same_rows

SPECIAL_TOKEN_IDS = {token: token_id for token_id, token in enumerate(SPECIAL_TOKENS)}


def test_trip_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'trip_id,note,POLYLINE\n1,"said ""polyline"", twice","[[1,2]]"\n2,polyline,[]\n'
    )
    (tmp_path / "b +[1]%.csv").write_text(
        '﻿"Polyline","TRIP_ID"\r\n"[[3,4]]","3"\r\n"","n/a"\r\n'
    )
    (tmp_path / "c.csv").write_text(
        ',time [s],time [s],POLYLINE\n0,17,17,"[[5,6]]"\n1,18,18,\n'
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "c.csv.tmp").write_text("POLYLINE\n[]\n")
    expected = [
        (1, "[[1,2]]"),
        (2, "[]"),
        (3, "[[3,4]]"),
        (None, ""),
        (None, "[[5,6]]"),
        (None, None),
    ]
    assert_same_rows(read_trips_csv(spark, str(tmp_path)), expected)
    assert_same_rows(read_trips_csv(spark, str(tmp_path / "c.csv")), expected[4:])


def test_missing_polyline_column_or_directory_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("trip_id\n1\n")
    with pytest.raises(ValueError, match="a.csv has no column 'polyline'"):
        read_trips_csv(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No trip files"):
        read_trips_csv(spark, str(tmp_path / "nowhere"))


def test_read_sequences_keeps_duplicates_and_skips_non_csv_files(spark, tmp_path):
    for name in ("part-0.csv", "part-1.csv", "notes.txt", "_SUCCESS"):
        (tmp_path / name).write_text("Trajectory_Sequence\na b\n")
    assert as_tuples(read_sequences_csv(spark, str(tmp_path))) == [("a b",), ("a b",)]


def test_csv_round_trips_multiline_values(spark, tmp_path):
    df = spark.createDataFrame(
        [("[\n]", "a\r\nb c")], "polyline string, trajectory_sequence string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), "trajectory_sequence", ["polyline"]), df
    )


def test_files_split_across_partitions_keep_header_and_line_numbers(spark, tmp_path):
    uploads = {
        "a.csv": ["POLYLINE,TRIP_ID", "", *(f"[],{n}" for n in range(900))],
        "b.csv": ["trip_id,polyline", "900,[]"],
    }
    for name, lines in uploads.items():
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert_same_rows(
            read_trips_csv(spark, str(tmp_path)), [(n, "[]") for n in range(901)]
        )
        expected = [
            (name, line_no, line)
            for name, lines in uploads.items()
            for line_no, line in enumerate(lines, 1)
        ]
        assert_same_rows(read_upload_lines(spark, str(tmp_path)), expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_vocab_json_allows_commas_in_tokens(spark, tmp_path):
    (tmp_path / "vocab.json").write_text(
        json.dumps(entries := {**SPECIAL_TOKEN_IDS, "a,b": 5, "},": 6})
    )
    assert (
        dict(read_vocab_json(spark, str(tmp_path / "vocab.json")).entries()) == entries
    )


def test_vocabulary_round_trips_as_standard_json(spark, tmp_path):
    entries = {**SPECIAL_TOKEN_IDS, "8928308280fffff": 9, '{"雨": 1}': 6, " ": 5}
    (tmp_path / "vocab.json").write_text(json.dumps(entries))
    cells_df = spark.createDataFrame([("a,b",), (" ",)], ["cell"])
    extended_vocab = read_vocab_json(spark, str(tmp_path / "vocab.json")).extend(
        cells_df
    )
    write_vocab_json(extended_vocab, str(tmp_path / "vocab.json"))
    assert json.loads((tmp_path / "vocab.json").read_text()) == {**entries, "a,b": 10}
    assert dict(read_vocab_json(spark, str(tmp_path / "vocab.json")).entries()) == {
        **entries,
        "a,b": 10,
    }


@pytest.mark.parametrize(
    "text",
    [
        json.dumps({**SPECIAL_TOKEN_IDS, "a": 5, "b": 5}),
        json.dumps({**SPECIAL_TOKEN_IDS, "[MASK]": 7}),
        json.dumps({**SPECIAL_TOKEN_IDS, "a": "five"}),
        json.dumps({**SPECIAL_TOKEN_IDS, "a": 57})[:-2],
        "",
    ],
)
def test_invalid_vocab_json_is_rejected(spark, tmp_path, text):
    (tmp_path / "vocab.json").write_text(text)
    with pytest.raises(ValueError, match="not a usable JSON object"):
        read_vocab_json(spark, str(tmp_path / "vocab.json"))


def test_vocabulary_from_empty_input_contains_special_tokens(spark):
    assert (
        dict(Vocabulary.build(spark.createDataFrame([], "cell string")).entries())
        == SPECIAL_TOKEN_IDS
    )


def test_stored_table_upserts_deletes_and_compacts(spark, tmp_path):
    table, expected, snapshots = (
        StoredTable(
            spark, str(tmp_path), "id bigint, value int", ["id"], merge_every=2
        ),
        {},
        [],
    )
    assert table.read().count() == 0
    id_ranges = [((0, 5), (0, 0)), ((3, 7), (0, 4)), ((0, 1), (6, 9)), ((9, 9), (4, 5))]
    for version, (upserted, deleted) in enumerate(id_ranges * 2):
        table.commit(
            version,
            spark.range(*upserted).withColumn("value", F.lit(version)),
            spark.range(*deleted),
        )
        expected = {
            key: value for key, value in expected.items() if key not in range(*deleted)
        }
        expected |= dict.fromkeys(range(*upserted), version)
        snapshots.append(list(expected.items()))
    for version, rows in enumerate(snapshots):
        assert_same_rows(table.read(version), rows)
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 1


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), "id bigint", merge_every=2)
    table.commit(0, spark.range(2))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", simulate_crash)
        table.commit(1, spark.range(2, 4))
    assert table.read().count() == 2
    for _ in range(2):
        table.commit(1, spark.range(2, 4))
    assert_same_rows(table.read(), spark.range(4))


def test_versioned_output_ignores_incomplete_versions_and_prunes_only_its_own(
    spark, tmp_path
):
    def write_version(output: files.VersionedOutput, value: int) -> None:
        with output.new() as path:
            files.write_json(spark, f"{path}/value.json", value)

    write_version(files.VersionedOutput(spark, str(tmp_path)), 0)
    output = files.VersionedOutput(spark, str(tmp_path), keep=2)
    for value in (1, 2, 3):
        write_version(output, value)
    with pytest.raises(InterruptedError), output.new():
        raise InterruptedError
    assert files.read_json(spark, f"{output.current()}/value.json") == 3
    assert sorted(
        json.loads(path.read_text()) for path in tmp_path.glob("*/value.json")
    ) == [0, 2, 3]


def test_overlapping_temporary_settings_apply_until_last_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as stack:
        with temporary_settings(spark, {config_key: "7"}):
            stack.enter_context(temporary_settings(spark, {config_key: "7"}))
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_root(spark)
    yarn_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(yarn_session)


def test_expiring_tables_deletes_only_its_own_scratch_tables(spark):
    df = spark.range(3, numPartitions=1)

    def exists(table_df) -> bool:
        return files.exists(spark, table_df.inputFiles()[0])

    preexisting_df = stored(df)
    with expiring_tables(spark):
        outer_df = stored(df)
        with pytest.raises(InterruptedError), expiring_tables(spark):
            inner_df = stored(df)
            raise InterruptedError
        assert exists(outer_df) and not exists(inner_df)
        result_df = stored(outer_df, new_scratch_path(spark, "result"))
    assert exists(preexisting_df) and not exists(outer_df)
    assert_same_rows(result_df, df)


def test_table_is_repartitioned_on_read_only_when_configured(spark, large_tables):
    tables = Tables(spark, large_tables)
    assert tables.read("trips").sameSemantics(tables.scan("trips"))
    with temporary_settings(spark, {READ_PARTITIONS_SETTING: "5"}):
        assert (
            tables.read("trips").select(F.spark_partition_id()).distinct().count() == 5
        )
        assert tables.read("gps_pings").sameSemantics(tables.scan("gps_pings"))
