"""Test CSV records that span lines and blocks. The files are synthetic, and some are deliberately malformed."""

import csv
import io
import random

import pytest

from hextrail.session import temporary_settings
from hextrail.sources import csv_records
from hextrail.sources.csv_files import (
    read_csv,
    read_sequences_csv,
    read_trips_csv,
    write_csv,
    write_one_csv,
)
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_TEXTS = [
    *(
        "a b\nc d",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        " ",
        "\t",
        "",
        '"',
        '""',
        ",",
        '","\n"',
        "\\",
        '\\"',
        "#",
    ),
    *(
        "\0",
        "\N{SYMBOL FOR LINE FEED}",
        "\N{SYMBOL FOR CARRIAGE RETURN}",
        "﻿",
        "雨 \x85\U0001f600",
    ),
    *("Trajectory_Sequence", "x\nTrajectory_Sequence\ny"),
]


def _parse_with_csv_module(text: str, columns: list[str]) -> list[tuple]:
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    rows = (
        dict(zip(map(str.lower, header), record, strict=False)) for record in records
    )
    return [tuple(row.get(column, "") for column in columns) for row in rows]


def _override_block_size(spark, n_bytes: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    return temporary_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    )


def test_edge_case_strings_round_trip_as_standard_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_TEXTS], "Trajectory_Sequence string"
    ).coalesce(3)
    write_csv(df, str(tmp_path / "parts"))
    write_one_csv(df, str(tmp_path / "one.csv"))
    for name in ("parts", "one.csv"):
        assert_same_rows(read_sequences_csv(spark, str(tmp_path / name)), df)
    assert_same_rows(
        _parse_with_csv_module(
            (tmp_path / "one.csv").read_bytes().decode(), ["trajectory_sequence"]
        ),
        df,
    )


def test_multi_block_files_are_split_across_tasks_and_match_csv_module(
    spark, tmp_path, monkeypatch
):
    rng, well_formed = random.Random(0), io.StringIO()
    records = [
        [n, rng.choice(EDGE_CASE_TEXTS), "a,b\n" * rng.choice([0, 0, 1, 3])]
        for n in range(300)
    ]
    csv.writer(well_formed).writerows(
        [["A", "two\nlines", "B"], *records, [300, "", "no quote\n" * 700], *records]
    )
    file_contents = {
        "well_formed.csv": well_formed.getvalue(),
        "noise.csv": "\nb,c,a\r"
        + "".join(
            rng.choices(['"', '"', ",", "\n", "\n", "\r\n", "\r", " ", "é"], k=9000)
        ),
        "cut_off.csv": 'b\n1\n"never\nclosed',
        "plain.csv": "a,b\n1,2\na,b\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(f"{text}.".encode())
    original_prefix_scan = csv_records._prefix_scan
    block_states = {}
    monkeypatch.setattr(
        csv_records,
        "_prefix_scan",
        lambda summaries: block_states.update(original_prefix_scan(summaries))
        or block_states,
    )
    with _override_block_size(spark, 1500):
        df = read_csv(spark, str(tmp_path), "b", ["a", "c"]).fillna("")
    assert_same_rows(
        df,
        [
            row
            for text in file_contents.values()
            for row in _parse_with_csv_module(f"{text}.", ["a", "c", "b"])
        ],
    )
    assert len(block_states) > 15 and {
        starts_in_quotes for starts_in_quotes, _ in block_states.values()
    } == {False, True}


def test_single_line_records_are_read_without_python_udf_or_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text('NOTE,POLYLINE\n5" nail,"[[1,2]]"\n"x"y,""\n')
    df = read_csv(spark, str(tmp_path), "polyline", ["note"])
    assert_same_rows(df, [('5" nail', "[[1,2]]"), ("xy", "")])
    assert "FileScan text" in get_physical_plan(df) and not {
        "Exchange",
        "MapInArrow",
    } & set(get_physical_plan(df).split())


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text('POLYLINE\n"[[1,2\n' + "[]\n" * 1000)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 2000)
    with pytest.raises(ValueError, match="a.csv stays open"):
        read_trips_csv(spark, str(tmp_path))


def test_missing_file_or_header_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Trajectory_Sequence\na b\n")
    with pytest.raises(FileNotFoundError, match="No file ending in .csv"):
        read_trips_csv(spark, str(tmp_path))
    (tmp_path / "held_out.csv").write_text("")
    for path in (tmp_path, tmp_path / "held_out.csv"):
        with pytest.raises(ValueError, match="has a header"):
            read_sequences_csv(spark, str(path))
    (tmp_path / "held_out.csv").write_text("Trajectory_Sequence\n")
    assert read_sequences_csv(spark, str(tmp_path)).collect() == []
