"""Run settings and the working directory shared by the pipeline stages."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hextrail.functions.draws import DEFAULT_SEED
from hextrail.functions.grid import DEFAULT_GRID, DEFAULT_RESOLUTION, HexGrid
from hextrail.functions.polylines import AXIS_ORDERS
from hextrail.functions.world_grid import WorldGrid
from hextrail.models.neural.training import TrainingConfig
from hextrail.models.store import check_trainable
from hextrail.operators.sampling import EVAL, TEST
from hextrail.sources import files

GRIDS = ("planar", "h3")
# Settings that determine how points map to grid cells.
GRID_SETTINGS = ("grid", "resolution", "lon_scale", "axis_order")


def check_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"Unknown {name} {value!r}; choose from {', '.join(choices)}")


@dataclass(frozen=True)
class Settings:
    """User-configurable settings, validated on construction so that invalid values fail fast."""

    model: str = "context"
    resolution: int = DEFAULT_RESOLUTION
    seed: int = DEFAULT_SEED
    grid: str = "planar"
    lon_scale: float = DEFAULT_GRID.lon_scale
    axis_order: str = "lonlat"
    strict: bool = False
    split: str = TEST
    epochs: int = TrainingConfig.epochs
    steps: int | None = TrainingConfig.steps
    loss_reports: int = TrainingConfig.reports

    def __post_init__(self) -> None:
        check_trainable(self.model)
        check_choice("grid", self.grid, GRIDS)
        check_choice("axis order", self.axis_order, AXIS_ORDERS)
        check_choice("held-out split", self.split, (TEST, EVAL))
        self.cell_grid()
        if min(self.epochs, self.loss_reports) < 1 or (
            self.steps is not None and self.steps < 1
        ):
            raise ValueError("Epochs, steps and loss reports must each be at least 1")

    def recipe(self) -> TrainingConfig:
        return TrainingConfig(
            epochs=self.epochs,
            steps=self.steps,
            reports=self.loss_reports,
            seed=self.seed,
        )

    def cell_grid(self) -> HexGrid | WorldGrid:
        return (
            WorldGrid(self.resolution)
            if self.grid == "h3"
            else HexGrid(self.resolution, self.lon_scale)
        )


class Workspace:
    """Paths of the pipeline artifacts under ``directory``.

    Raw ``trips``, or a previous run's ``sequences``, ``vocabulary`` and ``holdout`` file, may be
    given as external paths, which are treated as read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        trips: str | None = None,
        sequences: str | None = None,
        vocabulary: str | None = None,
        holdout: str | None = None,
    ):
        self.spark = spark
        self._trip_folder = trips or f"{directory}/trips"
        self.has_given_corpus = bool(sequences or vocabulary)
        self.sequence_folder = sequences or f"{directory}/sequences"
        self.vocabulary = vocabulary or f"{directory}/vocab.json"
        self.holdout = holdout
        self.splits = f"{directory}/splits"
        self.training = f"{directory}/training"
        self.model = f"{directory}/model"
        self.predictions = f"{directory}/predictions"
        self._reports = f"{directory}/reports"

    @property
    def trips(self) -> str:
        return files.VersionedOutput(self.spark, self._trip_folder).current_or_folder()

    @property
    def sequences(self) -> str:
        """Path to the latest version of the sequence files, or to the folder itself if it is unversioned."""
        return files.VersionedOutput(
            self.spark, self.sequence_folder
        ).current_or_folder()

    def report(self, stage: str) -> dict[str, Any]:
        """Return the stage's latest report, or an empty dict if the stage has never started."""
        path = f"{self._reports}/{stage}.json"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def grid(self, settings: Settings) -> dict[str, Any]:
        """Return the grid settings recorded during preprocessing, falling back to ``settings``."""
        origin = (
            {}
            if self.has_given_corpus
            else self.report("preprocessing").get("origin", {})
        )
        return {
            name: origin.get(name, getattr(settings, name)) for name in GRID_SETTINGS
        }

    def write_report(self, stage: str, report: dict[str, Any]) -> None:
        files.write_json(self.spark, f"{self._reports}/{stage}.json", report)
