"""``pyspark.ml`` pipeline stages for imputation, with standard support for fitting, tuning and persistence.

A pipeline of ``CellSequencer``, ``CellMasker`` and ``CellImputer`` turns polylines into imputed trips,
and ``FillEvaluator`` scores it for a ``CrossValidator``. Every stage preserves all input rows and columns.
"""

from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier, replace_at
from hextrail.functions.columns import get_quoted_columns, make_unique_column_name
from hextrail.functions.polylines import parse_polyline
from hextrail.functions.tokens import MASK_TOKEN, SPECIAL_TOKENS, join_tokens, tokens_of
from hextrail.jobs.workspace import Settings, check_choice
from hextrail.models.base import StorableModel, fill_requests
from hextrail.models.context import ContextModel
from hextrail.models.store import fit_model, load_model, save_model
from hextrail.operators.corpus import count_tokens
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.masking import random_position
from hextrail.operators.metrics import METRIC_NAMES, weighted_metrics
from hextrail.operators.sampling import with_sampling_keys
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import new_scratch_path
from hextrail.sources.vocab_json import read_vocab_json

_DEFAULTS = {
    "polylineCol": "polyline",
    "sequenceCol": "trajectory_sequence",
    "maskedCol": "masked_sequence",
    "filledCol": "filled_sequence",
    "grid": Settings.grid,
    "resolution": Settings.resolution,
    "lonScale": Settings.lon_scale,
    "axisOrder": Settings.axis_order,
    "seed": Settings.seed,
    "kind": Settings.model,
    "epochs": Settings.epochs,
    "maxLen": 0,
    "vocabularyPath": "",
    "metricName": "accuracy",
}
_CONVERTERS = {
    str: TypeConverters.toString,
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
}


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, _CONVERTERS[type(_DEFAULTS[name])])


class _KeywordParamsStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments to the constructor or ``setParams``."""

    sequenceCol = _make_param(
        "sequenceCol", "the column of complete trips, as cells separated by spaces"
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**{param.name: _DEFAULTS[param.name] for param in self.params})
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def _values(self, *names: str) -> list[Any]:
        return [self.getOrDefault(name) for name in names]


class _HasMaskedCol(_KeywordParamsStage):
    maskedCol = _make_param(
        "maskedCol", "the column of trips with [MASK] for each missing cell"
    )


class _HasFilledCol(_HasMaskedCol):
    filledCol = _make_param("filledCol", "the column of trips with their masks filled")


class CellSequencer(_KeywordParamsStage, Transformer):
    """Adds a column with each polyline's cell sequence, or null if the polyline is empty or invalid."""

    polylineCol = _make_param(
        "polylineCol", "the column of polylines, as [[lon,lat],...]"
    )
    grid = _make_param("grid", "planar for one region, or h3 for the worldwide index")
    resolution = _make_param("resolution", "the cell size, from 0 (largest) to 15")
    lonScale = _make_param("lonScale", "the cosine of the planar grid's latitude")
    axisOrder = _make_param("axisOrder", "lonlat or latlon")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        grid, resolution, lon_scale, axis_order = self._values(
            "grid", "resolution", "lonScale", "axisOrder"
        )
        cell_grid = Settings(
            grid=grid, resolution=resolution, lon_scale=lon_scale, axis_order=axis_order
        ).cell_grid()
        (polyline_col, sequence_col), points_col = self._values(
            "polylineCol", "sequenceCol"
        ), make_unique_column_name(dataset, "points")
        parsed = dataset.withColumn(
            points_col,
            projection_barrier(parse_polyline(F.col(polyline_col), axis_order)),
        )
        return parsed.withColumn(
            sequence_col, join_tokens(cell_grid.cells_of(points_col))
        ).drop(points_col)


class CellMasker(_HasMaskedCol, Transformer):
    """Adds a copy of each sequence with one cell masked, chosen deterministically from its text; null if it has no cells."""

    seed = _make_param("seed", "decides which cell is hidden")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sequence_col, masked_col, seed = self._values(
            "sequenceCol", "maskedCol", "seed"
        )
        tokens = tokens_of(sequence_col)
        position_col = make_unique_column_name(dataset, "position")
        with_position = dataset.withColumn(
            position_col,
            projection_barrier(
                random_position(F.array_size(tokens), sequence_col, seed)
            ),
        )
        masked_tokens = replace_at(tokens, F.col(position_col), F.lit(MASK_TOKEN))
        return with_position.withColumn(masked_col, join_tokens(masked_tokens)).drop(
            position_col
        )


class CellImputer(_HasFilledCol, Estimator):
    """Fits a model on complete trips to impute missing cells."""

    kind = _make_param(
        "kind", "context for neighbour counts, or neural for the window network"
    )
    vocabularyPath = _make_param(
        "vocabularyPath",
        "a JSON vocabulary; without one, all tokens of the trips are cells",
    )
    maxLen = _make_param(
        "maxLen", "how many leading cells of a trip to learn from; 0 for all"
    )
    epochs = _make_param("epochs", "a network's passes over the trips")
    seed = _make_param("seed", "decides a network's first weights, batches and masks")

    def _fit(self, dataset: DataFrame) -> "CellImputerModel":
        kind, vocab_path, max_len, epochs, seed = self._values(
            "kind", "vocabularyPath", "maxLen", "epochs", "seed"
        )
        spark = dataset.sparkSession
        training_config = Settings(model=kind, epochs=epochs, seed=seed).recipe()
        sequences = dataset.select(self.getOrDefault("sequenceCol")).toDF(
            "trajectory_sequence"
        )
        if kind != ContextModel.kind:
            sequences = with_sampling_keys(sequences)
        cells = (
            count_tokens(sequences)
            .filter(~F.col("token").isin(*SPECIAL_TOKENS))
            .withColumnRenamed("token", "cell")
        )
        vocabulary = (
            read_vocab_json(spark, vocab_path)
            if vocab_path
            else Vocabulary.build(cells)
        )

        scratch_dir = new_scratch_path(spark, "imputer")
        examples = vocabulary.encode_texts(sequences, max_len=max_len or None)
        model, _ = fit_model(
            kind, examples, vocabulary, f"{scratch_dir}/training", training_config
        )
        save_model(model, vocabulary, f"{scratch_dir}/model")
        return self._copyValues(
            CellImputerModel(*load_model(spark, f"{scratch_dir}/model"))
        )


class CellImputerModel(_HasFilledCol, Model):
    """Adds a column with every mask replaced by its most likely cell. Identical trips are imputed only once."""

    def __init__(
        self,
        model: StorableModel | None = None,
        vocabulary: Vocabulary | None = None,
        **params: Any,
    ):
        super().__init__(**params)
        self.model, self.vocabulary = model, vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (masked_col, filled_col), join_key = self._values(
            "maskedCol", "filledCol"
        ), make_unique_column_name(dataset, "request_id")
        trips = dataset.drop(filled_col)
        keyed = trips.withColumn(
            join_key,
            F.when(F.col(masked_col).contains(MASK_TOKEN), F.sha2(masked_col, 256)),
        )
        requests = (
            keyed.select(join_key, masked_col)
            .dropna()
            .distinct()
            .toDF("request_id", "masked_sequence")
        )
        imputed = (
            fill_requests(self.model, self.vocabulary, requests)
            .drop("n_masks")
            .toDF(join_key, filled_col)
        )
        joined = keyed.join(prepare_lookup_table(imputed), join_key, "left")
        return joined.select(
            *get_quoted_columns(trips),
            F.coalesce(filled_col, masked_col).alias(filled_col),
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.model, self.instance.vocabulary, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> CellImputerModel:
        loaded = super().load(path)
        loaded.model, loaded.vocabulary = load_model(self.sparkSession, f"{path}/model")
        return loaded


class FillEvaluator(_HasFilledCol, Evaluator):
    """Compares imputed cells with the ground truth at all masked positions. The metric is NaN if there are no masks."""

    metricName = _make_param("metricName", ", ".join(METRIC_NAMES))

    def _evaluate(self, dataset: DataFrame) -> float:
        metric_name, *input_cols = self._values(
            "metricName", "maskedCol", "sequenceCol", "filledCol"
        )
        check_choice("metric", metric_name, METRIC_NAMES)
        cells = dataset.select(
            F.inline(F.arrays_zip(*map(tokens_of, input_cols))).alias(
                "given", "label_id", "pred_id"
            )
        )
        metrics = weighted_metrics(cells.filter(F.col("given") == MASK_TOKEN)).first()
        return metrics[metric_name] if metrics.n_scored else float("nan")
