"""Entry point for running a single pipeline stage or all three in order."""

import logging
import uuid
from collections.abc import Callable
from typing import Any

from hextrail.jobs import stages
from hextrail.jobs.workspace import GRID_SETTINGS, Settings, Workspace, check_choice
from hextrail.scratch import expiring_tables
from hextrail.sources import files

_LOG = logging.getLogger(__name__)

Stage = Callable[[Workspace, Settings], dict[str, Any]]

PREPROCESSING, PRETRAINING, EVALUATION, ALL = MODES = (
    "preprocessing",
    "pretraining",
    "evaluation",
    "all",
)

# Stages in execution order, each with the settings that affect its output.
_STAGES = {
    PREPROCESSING: (stages.preprocess, (*GRID_SETTINGS, "strict")),
    PRETRAINING: (
        stages.pretrain,
        ("model", "seed", "epochs", "steps", "loss_reports"),
    ),
    EVALUATION: (stages.evaluate, ("model", "seed", "split")),
}


def run(
    mode: str, workspace: Workspace, settings: Settings | None = None
) -> dict[str, Any]:
    """Run the stage named by ``mode``, or all stages, and return their metrics.

    A named stage always runs. ``all`` resumes from the first stage that has not completed with the
    same settings and input, and skips preprocessing if sequences or a vocabulary are provided.
    """
    check_choice("mode", mode, MODES)
    settings = settings or Settings()
    if mode == PREPROCESSING and workspace.has_given_corpus:
        raise ValueError(
            "Preprocessing would overwrite the given sequences or vocabulary"
        )
    metrics: dict[str, Any] = {}
    for stage in list(_STAGES)[workspace.has_given_corpus :] if mode == ALL else [mode]:
        stage_fn, setting_names = _STAGES[stage]
        origin = {
            "input": _get_input_fingerprint(stage, workspace),
            **{name: getattr(settings, name) for name in setting_names},
        }
        report = workspace.report(stage)
        if mode == ALL and report.get("finished") and report["origin"] == origin:
            _LOG.info("Keeping the results of %s", stage)
            metrics |= report["figures"]
        else:
            metrics |= run_with_report(stage, stage_fn, workspace, settings, origin)
    return metrics


def run_with_report(
    stage: str,
    stage_fn: Stage,
    workspace: Workspace,
    settings: Settings,
    origin: dict[str, Any],
) -> dict[str, Any]:
    """Run a stage and return its metrics. Its report is marked unfinished until the stage succeeds."""
    _LOG.info("Running %s", stage)
    report = {"run_id": uuid.uuid4().hex, "origin": origin, "finished": False}
    workspace.write_report(stage, report)
    with expiring_tables(workspace.spark):
        metrics = stage_fn(workspace, settings)
    workspace.write_report(stage, report | {"figures": metrics, "finished": True})
    return metrics


def _get_input_fingerprint(stage: str, workspace: Workspace) -> dict[str, str | None]:
    """Return the file fingerprints and upstream run ID used to detect changes to a stage's input."""
    run_ids = {}
    if stage == PREPROCESSING:
        inputs = {"trip files": workspace.trips}
    else:
        upstream = MODES[MODES.index(stage) - 1]
        report = workspace.report(upstream)
        if report and not report["finished"]:
            raise RuntimeError(
                f"Cannot run {stage}: {upstream} was stopped before it finished"
            )
        run_ids[upstream] = report.get("run_id")
        inputs = {"hold-out file": workspace.holdout} if workspace.holdout else {}
        if stage == PRETRAINING:
            inputs |= {
                "vocabulary": workspace.vocabulary,
                "sequence files": workspace.sequences,
            }
    spark = workspace.spark
    return run_ids | {
        name: files.fingerprint(spark, files.require_path(spark, path, name))
        for name, path in inputs.items()
    }
