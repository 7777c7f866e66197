"""Fit, save and load models by kind. A saved model includes the vocabulary and grid that define its token ids."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hextrail.models.base import StorableModel
from hextrail.models.context import ContextModel
from hextrail.models.neural.encoder import SavedEncoder
from hextrail.models.neural.model import NetworkModel
from hextrail.models.neural.network import WindowNetwork, initialize_weights
from hextrail.models.neural.training import CycleReport, TrainingConfig, train
from hextrail.operators.vocabulary import Vocabulary
from hextrail.sources import files
from hextrail.sources.tables import SCHEMAS

TRAINABLE_KINDS = (ContextModel.kind, NetworkModel.kind)

_MODEL_CLASSES = {
    model.kind: model for model in (ContextModel, NetworkModel, SavedEncoder)
}


def check_trainable(kind: str) -> None:
    if kind not in TRAINABLE_KINDS:
        raise ValueError(
            f"Unknown model kind {kind!r}; choose from {', '.join(TRAINABLE_KINDS)}"
        )


def fit_model(
    kind: str,
    examples: DataFrame,
    vocabulary: Vocabulary,
    checkpoint_dir: str,
    config: TrainingConfig | None = None,
    held_out: DataFrame | None = None,
) -> tuple[StorableModel, list[CycleReport]]:
    """Fit a model with the default architecture on ``ids``. Networks also save checkpoints and report their losses."""
    check_trainable(kind)
    if kind == ContextModel.kind:
        return ContextModel.fit(examples), []
    network = WindowNetwork(vocabulary.id_limit)
    config = config or TrainingConfig()
    weights = initialize_weights(network, vocabulary, config.seed)
    weights, history = train(
        network, weights, examples, vocabulary, config, checkpoint_dir, held_out
    )
    return NetworkModel(network, weights), history


def save_model(
    model: StorableModel,
    vocabulary: Vocabulary,
    folder: str,
    grid: dict[str, Any] | None = None,
) -> None:
    """Save the model as a new version in ``folder``. Jobs that loaded an earlier version can keep running.

    ``grid`` holds the settings used to map points to the vocabulary's cells, if known.
    """
    spark = vocabulary.table.sparkSession
    with files.VersionedOutput(spark, folder).new() as path:
        vocabulary.table.write.parquet(f"{path}/vocabulary")
        files.write_json(
            spark,
            f"{path}/model.json",
            {"kind": model.kind, "grid": grid, "settings": model.write(path)},
        )


def load_model(
    spark: SparkSession,
    folder: str,
    kind: str | None = None,
    grid: dict[str, Any] | None = None,
) -> tuple[StorableModel, Vocabulary]:
    """Load the latest model and its vocabulary from ``folder``, validating ``kind`` and ``grid`` if given."""
    path = files.VersionedOutput(spark, folder).current("saved model")
    metadata = files.read_json(
        spark, files.require_path(spark, f"{path}/model.json", "saved model")
    )
    if metadata["kind"] not in _MODEL_CLASSES or kind not in (None, metadata["kind"]):
        raise ValueError(
            f"{folder} holds a model of kind {metadata['kind']!r}, not {kind or ' or '.join(_MODEL_CLASSES)}"
        )
    if grid and metadata.get("grid") not in (None, grid):
        raise ValueError(
            f"{folder} holds a model of the grid {metadata['grid']}, not {grid}"
        )
    tokens = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        files.require_path(spark, f"{path}/vocabulary", "vocabulary")
    )
    return _MODEL_CLASSES[metadata["kind"]].read(
        spark, path, metadata["settings"]
    ), Vocabulary(tokens)
