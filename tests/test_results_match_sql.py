"""Compare every job that can be expressed in plain SQL with its reference query, run in DuckDB."""

import pytest

from tests.helpers import force_large_table_paths, assert_same_rows, run_sql
from wearcast.plans import (
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
)
from wearcast.streaming import jobs as streaming
from wearcast.streaming import jobs_sql as streaming_sql

# Jobs whose plan changes when a group or a lookup table is too large for one task.
ADAPTIVE_JOB_QUERIES = {
    ingest.explore_training_files: ingest_sql.TRAINING_FILE_STATISTICS,
    ingest.ingest_reading_files: ingest_sql.LINE_STATUSES,
    ingest.load_truth_files: ingest_sql.TRUTH_PER_UNIT,
    ingest.load_prediction_files: ingest_sql.PREDICTION_ROWS,
    ingest.check_dataset_files: ingest_sql.DATASET_READINESS,
    features.label_remaining_life: features_sql.FAILURE_LABELS,
    features.label_service_histories: features_sql.SERVICE_LABELS,
    features.rolling_channel_stats: features_sql.ROLLING_STATISTICS,
    features.channel_differences: features_sql.DIFFERENCES,
    features.running_channel_stats: features_sql.RUNNING_STATISTICS,
    features.last_reading_per_unit: features_sql.LAST_KNOWN_VALUES,
    features.zscore_per_fleet: features_sql.FLEET_ZSCORES,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    profiling.describe_channels: profiling_sql.CHANNEL_SUMMARY,
    profiling.audit_unit_histories: profiling_sql.HISTORY_FAULTS,
    profiling.trace_degradation_curves: profiling_sql.DEGRADATION_CURVES,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    evaluation.error_by_horizon: evaluation_sql.ERROR_BY_HORIZON,
    evaluation.list_unevaluated_units: evaluation_sql.UNEVALUATED_UNITS,
    evaluation.age_only_baseline: evaluation_sql.AGE_ONLY_ESTIMATES,
    diagnostics.evaluate_prediction_files: diagnostics_sql.DATASET_ACCURACY,
    diagnostics.pair_by_position: diagnostics_sql.POSITIONAL_PAIRS,
}
ALL_JOB_QUERIES = {
    **ADAPTIVE_JOB_QUERIES,
    ingest.load_whitespace_readings: ingest_sql.WHITESPACE_READINGS,
    exports.export_predictions_csv: exports_sql.LATEST_PREDICTIONS,
    exports.export_sorted_readings: exports_sql.NUMBERED_READINGS,
    exports.upsert_current_readings: exports_sql.CURRENT_READINGS,
    features.zscore_with_training_stats: features_sql.TRAINING_SCALED_ZSCORES,
    features.impute_with_training_means: features_sql.MEAN_FILLED_READINGS,
    features.fit_feature_catalog: features_sql.FEATURE_CATALOG,
    profiling.preview_readings: profiling_sql.FIRST_READINGS,
    profiling.count_missing_values: profiling_sql.MISSING_VALUE_COUNTS,
    profiling.find_dead_channels: profiling_sql.CHANNEL_VERDICTS,
    profiling.compare_label_ranges: profiling_sql.LABEL_RANGES,
    profiling.measure_channel_drift: profiling_sql.CHANNEL_DRIFT,
    profiling.screen_channels_for_life_signal: profiling_sql.SINGLE_CHANNEL_FITS,
    profiling.correlate_channels: profiling_sql.CHANNEL_CORRELATIONS,
    evaluation.actual_vs_predicted: evaluation_sql.ACTUAL_VS_PREDICTED,
    evaluation.rank_logged_models: evaluation_sql.MODEL_RANKING,
    evaluation.best_model_per_fleet: evaluation_sql.FLEET_MODEL_RANKING,
    evaluation.residual_stats: evaluation_sql.RESIDUAL_STATISTICS,
    evaluation.most_urgent_units: evaluation_sql.MOST_URGENT_UNITS,
    streaming.stream_ingest_reading_files: streaming_sql.CURRENT_TEST_READINGS,
    streaming.stream_unit_state: streaming_sql.UNIT_STATES,
    streaming.stream_daily_channel_health: streaming_sql.DAILY_CHANNEL_HEALTH,
    streaming.stream_model_accuracy: streaming_sql.LIVE_LEADERBOARD,
}


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", ALL_JOB_QUERIES, ids=job_name)
def test_job_matches_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, ALL_JOB_QUERIES[job]))


@pytest.mark.parametrize("job", ADAPTIVE_JOB_QUERIES, ids=job_name)
def test_job_matches_sql_when_groups_are_split_and_joins_salted(
    spark, awkward_data, job
):
    with force_large_table_paths(spark):
        assert_same_rows(
            job(spark, awkward_data), run_sql(awkward_data, ADAPTIVE_JOB_QUERIES[job])
        )
