"""Tests for the preprocessing, pretraining and evaluation stages and the files passed between them."""

import csv
import io
import json
import math
from collections import Counter
from itertools import pairwise
from statistics import variance

import pytest

from hextrail.__main__ import main
from hextrail.functions.tokens import SPECIAL_TOKENS
from hextrail.jobs import stages as stage_functions
from hextrail.jobs.runner import run
from hextrail.jobs.splitting import read_split_files, split_files
from hextrail.jobs.workspace import Settings, Workspace
from hextrail.models.store import load_model
from hextrail.plans import feed, imputation, stages, trips
from hextrail.plans.trips_sql import CELL_COUNTS, CELLS_TO_SEQUENCE, CORPUS_STATS
from hextrail.sources.csv_files import read_sequences_csv
from hextrail.sources.splits import read_splits
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    fetch_sql_rows,
)


def _get_run_ids(workspace: Workspace) -> list[str | None]:
    return [
        workspace.report(stage).get("run_id")
        for stage in ("preprocessing", "pretraining", "evaluation")
    ]


def test_preprocessing_reports_stats_saves_vocabulary_and_can_be_rerun(
    spark, awkward_tables, tmp_path
):
    report = stages.preprocess(spark, awkward_tables, str(tmp_path)).first().asDict()
    assert report == pytest.approx(
        run_sql(awkward_tables, CORPUS_STATS).drop_columns("n_points").to_pylist()[0]
    )
    cells = sorted(cell for cell, _ in fetch_sql_rows(awkward_tables, CELL_COUNTS))
    expected = {
        token: token_id for token_id, token in enumerate([*SPECIAL_TOKENS, *cells])
    }
    assert json.loads((tmp_path / "vocab.json").read_text()) == expected
    assert_matches_sql(
        stages.preprocess_trips(spark, awkward_tables, str(tmp_path)),
        awkward_tables,
        CELLS_TO_SEQUENCE,
    )


@pytest.mark.parametrize(
    ("lines", "sequences"),
    [
        # Synthetic trips: a duplicate, a missing id, and empty, null and malformed polylines.
        (
            ['1,"[[0,0]]"'] * 2 + [',"[[0,0]]"', "2,[]", "3,", '4,"[[0,"'],
            [(1, "9_0_0")] * 2 + [(None, "9_0_0")],
        ),
        ([], []),
    ],
)
def test_cells_are_materialized_before_building_vocabulary(
    spark, tmp_path, monkeypatch, lines, sequences
):
    original_build = stage_functions.Vocabulary.build
    plans = []
    monkeypatch.setattr(
        stage_functions.Vocabulary,
        "build",
        lambda df: plans.append(get_physical_plan(df)) or original_build(df),
    )
    (tmp_path / "trips.csv").write_text("\n".join(["TRIP_ID,POLYLINE", *lines]))
    workspace = Workspace(spark, str(tmp_path / "work"), str(tmp_path / "trips.csv"))
    assert run("preprocessing", workspace)["n_trips"] == len(lines)
    assert_same_rows(stage_functions.read_preprocessed(workspace), sequences)
    tokens = [*SPECIAL_TOKENS, *{cell for _, cell in sequences}]
    assert json.loads((tmp_path / "work/vocab.json").read_text()) == {
        token: n for n, token in enumerate(tokens)
    }
    assert not {"Exchange", "FileScan"} & set(plans[0].split())


def test_training_uses_only_truncated_train_split_sequences(
    spark, large_tables, tmp_path
):
    rows = stages.pretrain_model(spark, large_tables, str(tmp_path)).collect()
    ids = {
        seq_id: sequence[:128]
        for seq_id, sequence in brute_force.encode_sequences(large_tables).items()
    }
    n_held_out = math.ceil(len(ids) / 20)
    n_test = math.ceil(n_held_out / 5)
    sizes = {
        "train": len(ids) - n_held_out,
        "eval": n_held_out - n_test,
        "test": n_test,
    }
    assert Counter(row.split_name for row in rows) == sizes
    assert {row.seq_id: row.n_ids for row in rows} == {
        seq_id: len(sequence) for seq_id, sequence in ids.items()
    }

    eval_rows = [row for row in rows if row.split_name == "eval"]
    assert all(
        row.label_id is None and row.pred_id is None
        for row in rows
        if row.split_name != "eval"
    )
    assert all(
        row.label_id == ids[row.seq_id][row.n_ids // 2] and row.pred_id >= 5
        for row in eval_rows
    )
    baseline_hits = sum(
        row.n_ids > 1 and ids[row.seq_id][row.n_ids // 2 - 1] == row.label_id
        for row in eval_rows
    )
    assert sum(row.pred_id == row.label_id for row in eval_rows) > baseline_hits

    model, _ = load_model(spark, f"{tmp_path}/model", "context")
    train_token_counts = Counter(
        i
        for row in rows
        if row.split_name == "train"
        for i in ids[row.seq_id]
        if i >= 5
    )
    assert (
        dict(model.counts.filter("backoff_level = 4").select("token_id", "n").collect())
        == train_token_counts
    )


def test_evaluation_metrics_match_saved_predictions(spark, city_tables, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    report = stages.evaluate_model(spark, city_tables, str(tmp_path)).first()
    rows = stage_functions.read_predictions(workspace).collect()
    ids = brute_force.encode_sequences(city_tables)
    test_rows = stages.holdout_store(spark, city_tables).collect()
    assert sorted(int(row.seq_id) for row in rows) == sorted(
        row.seq_id for row in test_rows
    )
    assert all(
        row.mask_pos < 500 and row.label_id == ids[int(row.seq_id)][row.mask_pos]
        for row in rows
    )
    metrics = brute_force.metrics(
        [row.label_id for row in rows], [row.pred_id for row in rows]
    )
    assert report == pytest.approx((len(rows), *metrics))
    assert (
        json.loads((tmp_path / "reports/evaluation.json").read_text())["figures"][
            "accuracy"
        ]
        == report.accuracy
    )
    with pytest.raises(ValueError, match="kind 'context', not neural"):
        run("evaluation", workspace, Settings(model="neural"))


def test_blank_and_edge_case_sequences_are_split_and_evaluated_normally(
    spark, awkward_tables
):
    assert stages.pretrain(spark, awkward_tables).collect() == [(95, 4, 2)]
    rows = stages.evaluate(spark, awkward_tables).collect()
    ids = brute_force.encode_sequences(awkward_tables)
    assert [row.label_id for row in rows] == [
        ids[row.seq_id][row.mask_pos] for row in rows
    ]
    assert [row.pred_id for row in rows] == [
        brute_force.vocabulary(awkward_tables)[row.pred_cell] for row in rows
    ]
    assert len(rows) == 2


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    workspace = Workspace(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stage_functions, "save_model", simulate_crash)
        stages.run_all_stages(spark, awkward_tables, str(tmp_path))
    interrupted_run_ids = _get_run_ids(workspace)
    with pytest.raises(RuntimeError, match="pretraining was stopped"):
        run("evaluation", workspace)

    report = stages.run_all_stages(spark, awkward_tables, str(tmp_path)).first()
    completed_run_ids = _get_run_ids(workspace)
    assert (
        completed_run_ids[0] == interrupted_run_ids[0]
        and completed_run_ids[1] != interrupted_run_ids[1]
    )
    n_valid = len(fetch_sql_rows(awkward_tables, CELLS_TO_SEQUENCE))
    assert (report.n_train, report.n_eval + report.n_test) == (
        n_valid * 19 // 20,
        math.ceil(n_valid / 20),
    )

    (export_dir,) = tmp_path.glob("exports/trips/*/*/")
    metrics = run(
        "all", Workspace(spark, str(tmp_path), str(export_dir)), Settings(split="eval")
    )
    assert metrics["n_scored"] == report.n_eval
    assert _get_run_ids(workspace)[:2] == completed_run_ids[:2]


def test_invalid_options_and_missing_files_raise(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown mode"):
        run("everything", workspace)
    with pytest.raises(ValueError, match="Unknown model kind"):
        Settings(model="forest")
    required_inputs = {
        "evaluation": "saved model",
        "pretraining": "vocabulary",
        "preprocessing": "trip files",
    }
    for mode, missing in required_inputs.items():
        with pytest.raises(FileNotFoundError, match=f"No {missing} at"):
            run(mode, workspace)


def test_cli_runs_neural_model_on_h3_cells_without_trip_ids(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("hextrail.__main__.build_session", lambda: spark)
    # Synthetic trips in (lat, lon) order.
    polyline = json.dumps([[37.775938728915946, -122.41795063018799]] * 9)
    (tmp_path / "export.csv").write_text(
        "CALL_TYPE,POLYLINE\n" + f'A,"{polyline}"\n' * 40 + "B,[]\n"
    )
    options = [
        "--grid",
        "h3",
        "--axis-order",
        "latlon",
        "--model",
        "neural",
        "--seed",
        "0",
    ]
    main([str(tmp_path / "work"), "--trips", str(tmp_path / "export.csv"), *options])
    metrics = json.loads(capsys.readouterr().out)
    assert [
        metrics[name]
        for name in ("n_trips", "n_empty", "n_train", "n_test", "accuracy")
    ] == [41, 1, 38, 1, 1.0]
    assert (
        json.loads((tmp_path / "work/vocab.json").read_text())["8928308280fffff"] == 5
    )


def test_assembled_trips_can_be_preprocessed(spark, awkward_tables, tmp_path):
    assembled_df = feed.assemble_trips(spark, awkward_tables, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    run("preprocessing", workspace)
    expected_df = assembled_df.select(
        assembled_df.trip_id.cast("string"), "trajectory_sequence"
    )
    assert_same_rows(read_sequences_csv(spark, workspace.sequences), expected_df)


def _compute_self_transition_rate(sequences) -> float:
    return sum(
        prev == curr for cells in sequences for prev, curr in pairwise(cells)
    ) / sum(map(len, sequences))


def test_both_evaluations_beat_previous_cell_baseline(spark, large_tables):
    trip_sequences = [
        text.split(" ") for _, text in fetch_sql_rows(large_tables, CELLS_TO_SEQUENCE)
    ]
    for plan, sequences in (
        (stages.evaluate_model, brute_force.sequences(large_tables).values()),
        (stages.run_all_stages, trip_sequences),
    ):
        report = plan(spark, large_tables).first()
        assert report.n_test >= 100 and report.accuracy > _compute_self_transition_rate(
            sequences
        )


def test_h3_run_beats_previous_cell_baseline_and_saves_grid_config(
    spark, large_tables, tmp_path
):
    rows = stages.run_global_stages(spark, large_tables, str(tmp_path)).collect()
    assert Counter(row.trip_id for row in rows) == Counter(
        key for key, _ in fetch_sql_rows(large_tables, CELLS_TO_SEQUENCE)
    )
    assert all(
        (row.pred_cell is None) == (row.mask_pos is None) == (row.split_name != "test")
        for row in rows
    )
    hits = [
        row.trajectory_sequence.split()[row.mask_pos] == row.pred_cell
        for row in rows
        if row.split_name == "test"
    ]
    assert len(hits) == math.ceil(math.ceil(len(rows) / 20) / 5) >= 100
    assert sum(hits) / len(hits) > _compute_self_transition_rate(
        [row.trajectory_sequence.split() for row in rows]
    )

    grid = Workspace(spark, str(tmp_path)).grid(Settings())
    assert (grid["grid"], grid["resolution"], grid["axis_order"]) == ("h3", 9, "lonlat")
    with pytest.raises(ValueError, match="model of the grid"):
        load_model(spark, f"{tmp_path}/model", grid=grid | {"axis_order": "latlon"})


def test_modified_input_with_same_file_size_is_reprocessed(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "work"), str(tmp_path / "trips.csv"))
    for n_cells in (1, 9):
        # Synthetic single-point trips.
        (tmp_path / "trips.csv").write_text(
            "POLYLINE\n" + "".join(f'"[[{n % n_cells},41]]"\n' for n in range(30))
        )
        assert run("all", workspace)["n_cells"] == n_cells


def test_preprocessing_keeps_unrelated_files_and_previous_output_on_failure(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "trips.csv"))
    unrelated_file = tmp_path / "sequences/notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    # Synthetic trips; the second export is deliberately malformed.
    (tmp_path / "trips.csv").write_text('POLYLINE\n"[[0,0]]"\n')
    run("preprocessing", workspace)
    (tmp_path / "trips.csv").write_text('POLYLINE\n"[[0,"\n')
    with pytest.raises(Exception, match="Invalid polyline"):
        run("preprocessing", workspace, Settings(strict=True))
    assert read_sequences_csv(spark, workspace.sequences).collect() == [(None, "9_0_0")]
    assert unrelated_file.read_text() == "mine"


def test_workspace_is_reusable_unless_test_split_is_missing(
    spark, awkward_tables, tmp_path
):
    for plan in (stages.write_sequences, stages.evaluate_model):
        first_df, second_df = (
            plan(spark, awkward_tables, str(tmp_path)) for _ in range(2)
        )
        assert_same_rows(first_df, second_df)
    for part_file in tmp_path.glob("splits/*/split_name=test/*.parquet"):
        part_file.unlink()
    with pytest.raises(
        FileNotFoundError, match="test split .* has 0 of its 2 sequences"
    ):
        run("evaluation", Workspace(spark, str(tmp_path)))


def test_existing_input_files_are_read_in_place(spark, tmp_path):
    # Synthetic output files from a previous run.
    inputs = {
        "sequences": ("train.csv", "Trajectory_Sequence\n" + "a b c\n" * 3),
        "vocabulary": (
            "tokens.txt",
            json.dumps({token: n for n, token in enumerate([*SPECIAL_TOKENS, *"cba"])}),
        ),
        "holdout": (
            "held_out.csv",
            'Trajectory_Sequence\na b c\na b c\n" a\tb  c "\n" "\n',
        ),
    }
    for name, text in inputs.values():
        (tmp_path / name).write_text(text)
    workspace = Workspace(
        spark,
        str(tmp_path / "work"),
        **{param: str(tmp_path / name) for param, (name, _) in inputs.items()},
    )
    metrics = run("all", workspace)
    assert (metrics["n_scored"], metrics["accuracy"]) == (3, 1.0)
    with pytest.raises(ValueError, match="would overwrite"):
        run("preprocessing", workspace)
    assert all((tmp_path / name).read_text() == text for name, text in inputs.values())
    (tmp_path / "held_out.csv").write_text("cells\na b c\n")
    with pytest.raises(ValueError, match="no column 'trajectory_sequence'"):
        run("evaluation", workspace)


def test_every_nonblank_holdout_sequence_gets_a_prediction(spark, tables):
    rows = stages.evaluate_holdout_file(spark, tables).collect()
    ids = brute_force.vocabulary(tables)
    texts = fetch_sql_rows(
        tables, "SELECT trajectory_sequence FROM cell_sequences WHERE seq_id % 20 = 0"
    )
    truncated_texts = [
        b" ".join(text.encode().split()[:500]).decode() for (text,) in texts if text
    ]
    assert Counter(row.kept_sequence for row in rows) == Counter(
        filter(None, truncated_texts)
    )
    assert all(
        row.label_id == ids.get(row.kept_sequence.split(" ")[row.mask_pos], 1)
        and row.pred_id >= 5
        for row in rows
    )


def test_duplicate_sequences_are_assigned_to_splits_independently(spark, tmp_path):
    # Synthetic sequences: 200 copies each of 50 routes, without ids.
    texts = [f"a r{n % 50} b" for n in range(10_000)]
    results = []
    for folder, parts in (
        ("given", [texts]),
        ("reordered", [sorted(texts)[:777], sorted(texts)[777:]]),
    ):
        (tmp_path / folder).mkdir()
        for part_no, part in enumerate(parts):
            (tmp_path / folder / f"{part_no}.csv").write_text(
                "\n".join(["Trajectory_Sequence", *part])
            )
        assert split_files(spark, str(tmp_path / folder), str(tmp_path / "out")) == (
            9500,
            400,
            100,
        )
        splits = read_split_files(spark, str(tmp_path / "out"))
        results.append({name: Counter(df.collect()) for name, df in splits.items()})
    assert results[0] == results[1] and [
        counts.total() for counts in results[0].values()
    ] == [9500, 400, 100]
    # The held-out count per route is hypergeometric, with mean 10 and variance 9.3.
    assert (
        len(results[0]["test"]) > 35
        and 5 < variance((results[0]["eval"] + results[0]["test"]).values()) < 16
    )

    (tmp_path / "vocab.json").write_text(
        json.dumps({token: n for n, token in enumerate([*SPECIAL_TOKENS, "a"])})
    )
    workspace = Workspace(spark, str(tmp_path), sequences=str(tmp_path / "given"))
    run("pretraining", workspace)
    test_df = read_splits(spark, workspace.splits, "test").select("trajectory_sequence")
    assert Counter(test_df.collect()) == results[0]["test"]


def test_split_files_contain_all_sequences_and_test_split_is_single_file(
    spark, tables, tmp_path
):
    rows = stages.split_sequence_files(spark, tables, str(tmp_path)).collect()
    assert Counter(text for text, _ in rows) == Counter(
        map(" ".join, brute_force.sequences(tables).values())
    )
    n_held_out = math.ceil(len(rows) / 20)
    sizes = Counter(row.split_name for row in rows)
    assert (sizes["train"], sizes["test"]) == (
        len(rows) - n_held_out,
        math.ceil(n_held_out / 5),
    )
    (test_file,) = tmp_path.glob("split_files/*/test.csv")
    header, *records = csv.reader(
        io.StringIO(test_file.read_bytes().decode(), newline="")
    )
    assert header == ["Trajectory_Sequence"]
    assert sorted(records) == sorted([text] for text, name in rows if name == "test")
    assert json.loads(test_file.with_name("sizes.json").read_text()) == {
        f"n_{name}": n for name, n in sizes.items()
    }


@pytest.mark.parametrize(
    "plan", [trips.build_vocab, imputation.impute_masked, feed.assemble_trips]
)
def test_rerunning_plan_in_same_directory_is_idempotent(
    spark, awkward_tables, tmp_path, plan
):
    first_df, second_df = (plan(spark, awkward_tables, str(tmp_path)) for _ in range(2))
    assert_same_rows(first_df, second_df)
