"""Test that plans without a reference SQL query also handle empty input tables."""

import pytest

from hextrail.plans import feed, imputation, models, stages, trips


@pytest.mark.parametrize(
    "plan",
    [
        feed.impute_track_gaps,
        imputation.densify_trips,
        imputation.fill_masks_stepwise,
        imputation.repair_gps_spikes,
        models.evaluate_span_filling,
        models.fit_neural_model,
        models.model_reads_by_hour,
        stages.evaluate_holdout_file,
        stages.run_global_stages,
        stages.split_sequence_files,
        trips.bridge_global_jumps,
        trips.locate_global_cells,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, plan):
    assert plan(spark, empty_tables).collect() == []
