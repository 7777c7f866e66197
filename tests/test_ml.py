"""Test the ``pyspark.ml`` pipeline stages."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from hextrail.ml import CellMasker, CellImputer, CellSequencer, FillEvaluator
from hextrail.plans import inputs
from hextrail.plans.trips_sql import CELLS_TO_SEQUENCE
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows


def test_reloaded_pipeline_runs_end_to_end_and_preserves_rows(
    spark, awkward_tables, tmp_path
):
    trips_df = inputs.read_raw_trips(spark, awkward_tables).withColumns(
        dict.fromkeys(["points", "request_id"], F.lit("mine"))
    )
    stages = [
        CellSequencer(),
        CellMasker(seed=1),
        CellImputer(filledCol="whole", maxLen=128),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(trips_df).save(f"{tmp_path}/fitted")
    filled_df = (
        PipelineModel.load(f"{tmp_path}/fitted").transform(trips_df).checkpoint()
    )
    assert_same_rows(filled_df.select(*trips_df.columns), trips_df)
    assert_matches_sql(
        filled_df.select("trip_id", "trajectory_sequence").dropna(),
        awkward_tables,
        CELLS_TO_SEQUENCE,
    )

    rows = (
        filled_df.select("trajectory_sequence", "masked_sequence", "whole")
        .dropna(how="all")
        .collect()
    )
    aligned_tokens = [
        triple for row in rows for triple in zip(*map(str.split, row), strict=True)
    ]
    labels, _, predictions = zip(
        *(triple for triple in aligned_tokens if triple[1] == "[MASK]"), strict=True
    )
    assert len(labels) == len(rows) and "[MASK]" not in predictions
    assert all(
        label == token == prediction
        for label, token, prediction in aligned_tokens
        if token != "[MASK]"
    )
    evaluator, (accuracy, *_, f1) = FillEvaluator(
        filledCol="whole"
    ), brute_force.metrics(labels, predictions)
    assert evaluator.evaluate(filled_df) == pytest.approx(accuracy)
    assert evaluator.evaluate(
        filled_df, {evaluator.metricName: "weighted_f1"}
    ) == pytest.approx(f1)
    assert math.isnan(evaluator.evaluate(filled_df.limit(0)))


def test_imputer_supports_tuning_with_train_validation_split(spark, city_tables):
    imputer = CellImputer()
    param_grid = ParamGridBuilder().addGrid(imputer.maxLen, [2, 128]).build()
    tuner = TrainValidationSplit(
        estimator=imputer,
        estimatorParamMaps=param_grid,
        evaluator=FillEvaluator(),
        seed=0,
    )
    short_seq_accuracy, long_seq_accuracy = tuner.fit(
        CellMasker().transform(inputs.read_corpus(spark, city_tables))
    ).validationMetrics
    assert short_seq_accuracy < long_seq_accuracy


def test_neural_model_save_load_round_trip(spark, awkward_tables, tmp_path):
    fitted = CellImputer(kind="neural").fit(
        inputs.read_corpus(spark, awkward_tables).drop("seq_id")
    )
    fitted.save(str(tmp_path / "model"))
    reloaded = type(fitted).load(str(tmp_path / "model"))
    requests_df = inputs.read_mask_requests(spark, awkward_tables)
    assert reloaded.model.kind == "neural"
    assert_same_rows(reloaded.transform(requests_df), fitted.transform(requests_df))
    with pytest.raises(ValueError, match="Unknown model kind"):
        CellImputer(kind="forest").fit(requests_df)
