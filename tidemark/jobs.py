"""Registry of CLI jobs, grouped by model lifecycle stage."""

from tidemark.plans import (
    any_csv,
    estimates,
    evaluation,
    experiments,
    features,
    ingestion,
    labelling,
    lifecycle,
    monitoring,
    profiling,
    registry,
    serving,
    training,
    validation,
)
from tidemark.streaming import feeds, monitors, retraining

JOBS = {
    "ingest": (
        ingestion.ingest_deliveries,
        any_csv.ingest_any_csv,
        ingestion.ingestion_report,
        ingestion.infer_csv_schema,
        ingestion.quarantine_csv_lines,
        ingestion.normalize_targets,
        ingestion.import_json_logs,
    ),
    "label": (
        labelling.align_features_targets,
        labelling.unmatched_rows,
        labelling.duplicate_groups,
        labelling.upsert_outcomes,
        labelling.merge_feedback_rows,
    ),
    "profile and validate": (
        validation.validate_dataset,
        validation.validate_deliveries,
        validation.load_quality_gate,
        profiling.null_profile,
        profiling.numeric_profile,
        profiling.outlier_rows,
        profiling.value_shares,
        profiling.target_balance,
        profiling.segment_profile,
        profiling.incremental_profile,
        profiling.profile_any_table,
    ),
    "prepare features": (
        features.fit_preprocessor,
        features.impute_missing,
        features.standard_scale,
        features.onehot_encode,
        features.assemble_feature_vectors,
        features.transform_logged_inputs,
        features.group_rare_categories,
    ),
    "train": (
        lifecycle.run_lifecycle,
        training.train_classifier,
        training.retrain_on_drift,
        training.retrain_with_feedback,
        experiments.stratified_split,
        experiments.class_weights,
        experiments.logistic_coefficients,
        experiments.cross_validate_classifier,
        experiments.regularization_search,
        experiments.retrain_backtest,
    ),
    "evaluate": (
        evaluation.evaluate_model,
        evaluation.compare_stored_models,
        evaluation.segment_metrics,
        evaluation.threshold_sweep,
        evaluation.production_metrics,
        evaluation.roc_curve,
        evaluation.calibration_bins,
    ),
    "register": (
        registry.register_runs,
        registry.registry_missing,
        registry.run_reports_long,
        registry.metrics_history,
        registry.current_model_runs,
    ),
    "serve": (
        serving.score_requests,
        serving.request_violations,
        serving.accepted_requests,
        serving.rejections_by_caller,
        serving.score_feature_table,
        serving.rescore_logged_inputs,
        serving.explain_predictions,
        serving.compact_prediction_log,
        serving.export_json_logs,
    ),
    "monitor": (
        monitoring.monitor_drift,
        monitoring.monitor_json_logs,
        monitoring.snapshot_baseline,
        monitoring.daily_drift,
        monitoring.caller_drift,
        monitoring.segment_drift_exact,
        monitoring.load_drift,
        monitoring.rolling_baseline_drift,
        monitoring.confidence_drift,
        monitoring.categorical_drift,
        monitoring.unseen_categories,
        monitoring.drift_any_table,
    ),
    "estimate": (
        estimates.approx_numeric_profile,
        estimates.approx_cardinality,
        estimates.approx_frequent_values,
        estimates.approx_drift,
        estimates.approx_roc_auc,
    ),
    "stream": (
        feeds.stream_ingest_deliveries,
        feeds.stream_score_requests,
        feeds.stream_dedup_log,
        feeds.stream_outcome_join,
        monitors.stream_prediction_monitor,
        monitors.stream_hourly_traffic,
        monitors.stream_drift,
        monitors.stream_input_quality,
        retraining.stream_retrain_and_swap,
    ),
}
