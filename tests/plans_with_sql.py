"""Map each plan with an exactly specified result to its reference SQL query."""

from hextrail.plans import (
    corpus,
    corpus_sql,
    feed,
    feed_sql,
    imputation,
    imputation_sql,
    models,
    models_sql,
    predictions,
    predictions_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
    trips,
    trips_sql,
)

SQL_BY_PLAN = {
    stages.read_trips_csv: stages_sql.TRIP_POLYLINES,
    stages.write_sequences: stages_sql.ALL_SEQUENCES,
    stages.read_sequences: stages_sql.SEQUENCES_WITH_TOKENS,
    stages.vocab_store: stages_sql.EXPORT_VOCABULARY,
    stages.preprocess_trips: trips_sql.CELLS_TO_SEQUENCE,
    trips.parse_polylines: trips_sql.PARSE_POLYLINES,
    trips.drop_empty_trips: trips_sql.DROP_EMPTY_TRIPS,
    trips.assign_cells: trips_sql.ASSIGN_CELLS,
    trips.explode_cells: trips_sql.EXPLODE_CELLS,
    trips.cells_to_sequence: trips_sql.CELLS_TO_SEQUENCE,
    trips.cell_counts: trips_sql.CELL_COUNTS,
    trips.trip_count: trips_sql.TRIP_COUNT,
    trips.length_stats: trips_sql.LENGTH_STATS,
    trips.corpus_stats: trips_sql.CORPUS_STATS,
    trips.build_vocab: trips_sql.BUILD_VOCAB,
    trips.vocab_stats: trips_sql.VOCAB_STATS,
    trips.encode_fine_cells: trips_sql.FINE_CELL_IDS,
    trips.extend_vocab: trips_sql.EXTEND_VOCAB,
    trips.resolution_sweep: trips_sql.RESOLUTION_SWEEP,
    trips.vocab_coverage_by_day: trips_sql.VOCAB_COVERAGE_BY_DAY,
    trips.weekly_cell_drift: trips_sql.WEEKLY_CELL_DRIFT,
    trips.trip_measures: trips_sql.TRIP_MEASURES,
    trips.mask_gps_spikes: trips_sql.MASK_GPS_SPIKES,
    trips.detect_cell_jumps: trips_sql.DETECT_CELL_JUMPS,
    trips.detect_swapped_axes: trips_sql.DETECT_SWAPPED_AXES,
    trips.detect_stops: trips_sql.DETECT_STOPS,
    trips.origin_destination_flows: trips_sql.ORIGIN_DESTINATION_FLOWS,
    trips.cell_graph_components: trips_sql.CELL_GRAPH_COMPONENTS,
    trips.ingest_trip_files: trips_sql.INGEST_TRIP_FILES,
    trips.infer_trip_schema: trips_sql.INFERRED_TYPES,
    trips.merge_trip_revisions: trips_sql.MERGE_TRIP_REVISIONS,
    trips.refresh_cell_counts: trips_sql.REFRESH_CELL_COUNTS,
    corpus.tokenize_sequences: corpus_sql.TOKENIZE_SEQUENCES,
    corpus.encode_tokens: corpus_sql.ENCODE_TOKENS,
    corpus.encode_dataset: corpus_sql.ENCODE_DATASET,
    corpus.split_sizes: corpus_sql.SPLIT_SIZES,
    corpus.truncation_loss: corpus_sql.TRUNCATION_LOSS,
    corpus.cell_transitions: corpus_sql.CELL_TRANSITIONS,
    corpus.frequent_subroutes: corpus_sql.FREQUENT_SUBROUTES,
    models.fit_context_model: models_sql.FIT_CONTEXT_MODEL,
    models.model_store: models_sql.CONTEXT_MODEL_SIZE,
    models.cross_validate_context_model: models_sql.CROSS_VALIDATE_CONTEXT_MODEL,
    models.tune_context_model: models_sql.TUNE_CONTEXT_MODEL,
    models.baseline_accuracy: models_sql.BASELINE_ACCURACY,
    models.accuracy_by_sparsity: models_sql.ACCURACY_BY_SPARSITY,
    models.accuracy_by_resolution: models_sql.ACCURACY_BY_RESOLUTION,
    imputation.fill_mask_topk: imputation_sql.FILL_MASK_TOPK,
    imputation.impute_masked: imputation_sql.IMPUTE_MASKED,
    imputation.impute_with_pipeline: imputation_sql.FILLED_REQUESTS,
    imputation.fill_spans_from_history: imputation_sql.FILL_SPANS_FROM_HISTORY,
    imputation.find_unroutable_jumps: imputation_sql.UNROUTABLE_JUMPS,
    predictions.decode_ids: predictions_sql.DECODE_IDS,
    predictions.prediction_metrics: predictions_sql.PREDICTION_METRICS,
    predictions.accuracy: predictions_sql.ACCURACY,
    predictions.weighted_precision: predictions_sql.WEIGHTED_PRECISION,
    predictions.weighted_recall: predictions_sql.WEIGHTED_RECALL,
    predictions.weighted_f1: predictions_sql.WEIGHTED_F1,
    predictions.per_class_metrics: predictions_sql.PER_CLASS_METRICS,
    predictions.top_confusions: predictions_sql.TOP_CONFUSIONS,
    predictions.error_distance: predictions_sql.ERROR_DISTANCE,
    predictions.compare_models: predictions_sql.COMPARE_MODELS,
    predictions.score_calibration: predictions_sql.SCORE_CALIBRATION,
    predictions.accuracy_by_position: predictions_sql.ACCURACY_BY_POSITION,
    predictions.accuracy_by_cell_frequency: predictions_sql.ACCURACY_BY_CELL_FREQUENCY,
    feed.assemble_trips: feed_sql.ASSEMBLE_TRIPS,
    feed.interpolate_track_gaps: feed_sql.INTERPOLATE_TRACK_GAPS,
    feed.signal_loss_by_cell: feed_sql.SIGNAL_LOSS_BY_CELL,
    feed.cell_speed_by_hour: feed_sql.CELL_SPEED_BY_HOUR,
    streams.stream_preprocess_trips: streams_sql.PREPROCESSED_TRIPS,
    streams.stream_cell_counts: streams_sql.HOURLY_CELL_COUNTS,
    streams.stream_taxi_sessions: streams_sql.TAXI_SESSIONS,
    streams.stream_track_gaps: streams_sql.TRACK_GAPS,
    streams.stream_unknown_cells: streams_sql.UNKNOWN_CELL_ALERTS,
    streams.stream_context_model: streams_sql.BETWEEN_NEIGHBOURS_MODEL,
    streams.stream_fill_masks: imputation_sql.BEST_FILLS,
    streams.stream_prediction_metrics: streams_sql.SLIDING_METRICS,
}
