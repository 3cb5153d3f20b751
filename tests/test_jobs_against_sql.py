"""Compare the output of every deterministic job with its DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, run_sql
from tidemark.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    labelling,
    labelling_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    registry,
    registry_sql,
    serving,
    serving_sql,
    validation,
    validation_sql,
)
from tidemark.streaming import feeds, feeds_sql, monitors, monitors_sql

REFERENCE_SQL = {
    evaluation.evaluate_model: evaluation_sql.LATEST_MODEL_METRICS,
    evaluation.compare_stored_models: evaluation_sql.METRICS_BY_MODEL,
    evaluation.segment_metrics: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.threshold_sweep: evaluation_sql.METRICS_BY_THRESHOLD,
    evaluation.production_metrics: evaluation_sql.WEEKLY_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION,
    experiments.class_weights: experiments_sql.CLASS_WEIGHTS,
    features.fit_preprocessor: features_sql.ENCODED_COLUMNS,
    features.impute_missing: features_sql.IMPUTED_ROWS,
    features.standard_scale: features_sql.SCALED_ROWS,
    features.onehot_encode: features_sql.ONEHOT_ROWS,
    features.assemble_feature_vectors: features_sql.FEATURE_VECTORS,
    features.transform_logged_inputs: features_sql.ENCODED_LOGGED_INPUTS,
    features.group_rare_categories: features_sql.ROWS_WITH_RARE_GROUPED,
    feeds.stream_score_requests: feeds_sql.SERVED_LOG,
    feeds.stream_ingest_deliveries: ingestion_sql.CLEAN_FEATURE_ROWS,
    feeds.stream_dedup_log: feeds_sql.AUDIT_LOG,
    feeds.stream_outcome_join: feeds_sql.PREDICTION_OUTCOME_PAIRS,
    ingestion.ingest_deliveries: ingestion_sql.INGESTED_ROWS,
    ingestion.ingestion_report: ingestion_sql.FEATURE_FILE_SUMMARIES,
    ingestion.infer_csv_schema: ingestion_sql.INFERRED_COLUMNS,
    ingestion.quarantine_csv_lines: ingestion_sql.INVALID_LINES,
    ingestion.normalize_targets: ingestion_sql.NORMALIZED_TARGETS,
    ingestion.import_json_logs: ingestion_sql.IMPORTED_RECORDS,
    labelling.align_features_targets: labelling_sql.ALIGNED_ROWS,
    labelling.unmatched_rows: labelling_sql.UNMATCHED_ROWS,
    labelling.duplicate_groups: labelling_sql.DUPLICATE_GROUPS,
    labelling.upsert_outcomes: labelling_sql.CURRENT_LABELS,
    labelling.merge_feedback_rows: labelling_sql.TRAINING_ROWS_WITH_FEEDBACK,
    monitoring.monitor_drift: monitoring_sql.DRIFT_RESULTS,
    monitoring.unseen_categories: monitoring_sql.UNSEEN_VALUES,
    monitoring.snapshot_baseline: monitoring_sql.BASELINE_DISTRIBUTIONS,
    monitoring.daily_drift: monitoring_sql.DRIFT_BY_DAY,
    monitoring.caller_drift: monitoring_sql.DRIFT_BY_CALLER,
    monitoring.load_drift: monitoring_sql.DRIFT_BY_LOAD,
    monitoring.confidence_drift: monitoring_sql.SCORE_DRIFT_BY_WEEK,
    monitoring.categorical_drift: monitoring_sql.CATEGORICAL_DRIFT_BY_WEEK,
    monitoring.drift_any_table: monitoring_sql.EVENT_DRIFT,
    monitors.stream_prediction_monitor: monitors_sql.DAILY_PREDICTIONS,
    monitors.stream_hourly_traffic: monitors_sql.HOURLY_TRAFFIC,
    monitors.stream_drift: monitors_sql.DRIFT_BY_WINDOW,
    monitors.stream_input_quality: monitors_sql.DAILY_INPUT_QUALITY,
    profiling.null_profile: profiling_sql.NULLS_BY_LOAD,
    profiling.numeric_profile: profiling_sql.NUMERIC_PROFILE,
    profiling.outlier_rows: profiling_sql.OUTLIERS,
    profiling.value_shares: profiling_sql.VALUE_SHARES,
    profiling.target_balance: profiling_sql.CLASS_BALANCE_BY_LOAD,
    profiling.segment_profile: profiling_sql.PROFILE_BY_COUNTRY,
    profiling.incremental_profile: profiling_sql.CUMULATIVE_PROFILE_BY_LOAD,
    profiling.profile_any_table: profiling_sql.LINEITEM_PROFILE,
    registry.register_runs: registry_sql.REGISTERED_ARTIFACTS,
    registry.registry_missing: registry_sql.MISSING_ARTIFACTS,
    registry.run_reports_long: registry_sql.REPORTED_METRICS,
    registry.metrics_history: registry_sql.METRIC_TRENDS,
    registry.current_model_runs: registry_sql.SERVING_RUNS,
    serving.score_requests: serving_sql.SCORING_RESPONSES,
    serving.score_feature_table: serving_sql.FEATURE_TABLE_SCORES,
    serving.request_violations: serving_sql.VIOLATIONS,
    serving.accepted_requests: serving_sql.ACCEPTED_REQUESTS,
    serving.rejections_by_caller: serving_sql.REJECTIONS_BY_CALLER,
    serving.rescore_logged_inputs: serving_sql.REPLAYED_DECISIONS,
    serving.explain_predictions: serving_sql.TOP_REASONS,
    serving.export_json_logs: serving_sql.EXPORTED_RECORDS,
    serving.compact_prediction_log: serving_sql.COMPACTED_DAYS,
    validation.validate_dataset: validation_sql.VALIDATION_METRICS,
    validation.validate_deliveries: validation_sql.DELIVERY_VALIDATION_RESULTS,
    validation.load_quality_gate: validation_sql.LOAD_VALIDATION_RESULTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL, ids=lambda job: job.__name__
)


def assert_job_matches_sql(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), run_sql(REFERENCE_SQL[job], data_dir))


@parametrize_jobs
def test_sample_tables(spark, job, sample_dir):
    assert_job_matches_sql(spark, job, sample_dir)


@parametrize_jobs
def test_edge_case_tables_with_large_data_plans(
    spark, job, awkward_dir, large_data_plans, far_time_zone
):
    assert_job_matches_sql(spark, job, awkward_dir)


@parametrize_jobs
def test_empty_tables(spark, job, empty_dir):
    assert_job_matches_sql(spark, job, empty_dir)
