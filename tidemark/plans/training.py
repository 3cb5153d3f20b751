"""Jobs that train the classifier and publish it with its preprocessor and drift baseline."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import ConfigurationError, TrainingError
from tidemark.functions.sql import literal_rows
from tidemark.operators import metrics
from tidemark.operators.classifier import Classifier, TrainingSet
from tidemark.operators.preprocess import MOST_FREQUENT, Preprocessor, fit_preprocessor
from tidemark.operators.sampling import SEED, TEST_SIZE, stratified_split
from tidemark.operators.scoring import DECISION_THRESHOLD, Model
from tidemark.plans.classes import as_ingestion_entries
from tidemark.plans.features import write_feature_metadata
from tidemark.plans.labelling import (
    IS_POSITIVE,
    read_features_and_targets,
    read_feedback_training_rows,
    stored_labelled_rows,
    read_stored_training_rows,
)
from tidemark.plans.monitoring import monitor_drift
from tidemark.plans.validation import build_validation_report
from tidemark.session import run_concurrently, materialize_as_parquet
from tidemark.sources.folders import resolve_output_folder
from tidemark.sources.models import ModelStore, ModelVersion, save_preprocessor
from tidemark.spec import INCOME


def write_training_data_artifacts(
    features_df: DataFrame, targets_df: DataFrame, version: ModelVersion
) -> None:
    """Write a model version's drift baseline, validation report and ingestion report from its exact training data."""
    validation_report, _ = run_concurrently(
        features_df.sparkSession,
        lambda: build_validation_report(
            features_df, targets_df, INCOME, version.folder
        ),
        lambda: version.baseline.overwrite(features_df.drop(INCOME.target)),
    )
    summary = {
        "status": "success",
        "rows": validation_report["structure"]["rows"],
        "columns": validation_report["structure"]["columns"],
        "duplicates_detected": validation_report["quality"]["duplicates"],
        "null_values_per_column": validation_report["quality"]["null_counts"],
    }
    version.folder.write_report(
        "ingestion_report",
        summary | as_ingestion_entries(validation_report["target_analysis"]),
    )


def write_preprocessor_artifacts(
    preprocessor: Preprocessor, fit_df: DataFrame, version: ModelVersion
) -> None:
    save_preprocessor(preprocessor, version.folder)
    write_feature_metadata(preprocessor, fit_df.count(), version.folder)


def save_and_evaluate_classifier(
    classifier: Classifier,
    eval_df: DataFrame,
    split_name: str,
    version: ModelVersion,
    **extra_metadata: float,
) -> Model:
    """Save and reload a classifier, then record its metrics on ``eval_df``, the split named by ``split_name``."""
    version.terms.overwrite(classifier.terms)
    model = version.load(INCOME)
    predictions_df = model.with_probability(eval_df).selectExpr(
        IS_POSITIVE, f"p_high > {DECISION_THRESHOLD} AS predicted"
    )
    eval_metrics = metrics.compute_decision_metrics(predictions_df).first()
    version.folder.write_report(
        "training_metrics",
        {**metrics.build_metrics_report(eval_metrics), "measured_on": split_name},
    )
    metadata = {
        "model_type": "LogisticRegression",
        "target_classes": INCOME.classes,
        **classifier.facts,
    }
    version.folder.write_report(
        "training_metadata",
        metadata | extra_metadata | {f"n_{split_name}_samples": eval_metrics.n_rows},
    )
    return model


def train_on_split(
    split_df: DataFrame,
    preprocessor: Preprocessor,
    version: ModelVersion,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> Model:
    """Fit the model on the 'train' split, save it, and evaluate it on the 'validation' split."""
    classifier = TrainingSet(
        split_df.where("split = 'train'"), preprocessor, INCOME
    ).fit(model_id=version.model_id)
    validation_df = split_df.where("split = 'validation'")
    return save_and_evaluate_classifier(
        classifier,
        validation_df,
        "validation",
        version,
        test_size=test_size,
        random_state=seed,
    )


def train_on_full_dataset(train_df: DataFrame, version: ModelVersion) -> None:
    """Fit the preprocessor and classifier on all materialized rows, and save both with their reports to ``version``."""

    def train() -> None:
        preprocessor = fit_preprocessor(train_df, INCOME.features)
        classifier = TrainingSet(train_df, preprocessor, INCOME).fit(
            model_id=version.model_id
        )
        write_preprocessor_artifacts(preprocessor, train_df, version)
        save_and_evaluate_classifier(classifier, train_df, "train", version)

    run_concurrently(
        train_df.sparkSession,
        train,
        lambda: write_training_data_artifacts(train_df, train_df, version),
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    null_policy: str = MOST_FREQUENT,
    fit_scope: str = "all",
) -> DataFrame:
    """Train, evaluate and publish a class-balanced logistic regression using a stratified split of the labelled rows.

    The preprocessor is fitted on all feature rows by default. Use ``fit_scope='train'`` to fit it on the training
    split only and avoid data leakage into the validation metrics. Returns every labelled row, scored by the
    published model.
    """
    if fit_scope not in ("all", "train"):
        raise ConfigurationError(
            f"fit_scope must be 'all' or 'train', not {fit_scope!r}."
        )
    store, (features_df, targets_df) = ModelStore(
        resolve_output_folder(spark, output_dir)
    ), read_features_and_targets(spark, data_dir)
    version = store.draft()
    labelled_df = stored_labelled_rows(spark, data_dir)
    split_df, full_data_preprocessor = run_concurrently(
        spark,
        lambda: stratified_split(
            materialize_as_parquet(labelled_df),
            INCOME.target,
            ["row_id"],
            test_size,
            seed,
        ),
        lambda: (
            fit_preprocessor(features_df, INCOME.features, null_policy)
            if fit_scope == "all"
            else None
        ),
    )
    fit_df = (
        features_df if full_data_preprocessor else split_df.where("split = 'train'")
    )
    preprocessor = full_data_preprocessor or fit_preprocessor(
        fit_df, INCOME.features, null_policy
    )
    model, *_ = run_concurrently(
        spark,
        lambda: train_on_split(split_df, preprocessor, version, test_size, seed),
        lambda: write_preprocessor_artifacts(preprocessor, fit_df, version),
        lambda: write_training_data_artifacts(features_df, targets_df, version),
    )
    store.publish(version)
    return model.score(split_df).select(
        "row_id", "income", "split", "p_high", "prediction"
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    min_gap: float = 0.0,
) -> DataFrame:
    """Run the drift monitor and publish a new preprocessor, classifier and baseline only if drift is detected.

    Drift is measured against the baseline published in ``output_dir``, if any. If retraining fails, the error is
    reported and raised, and the previous version remains active. Returns the labelled rows scored by the new model.
    """
    folder = resolve_output_folder(spark, output_dir)
    model_dir = folder.path if ModelStore(folder).current() else None
    drift_results = monitor_drift(
        spark, data_dir, folder.path, model_dir, log_dir, min_gap=min_gap
    ).collect()
    report = {
        "drifted_features": [
            result.feature for result in drift_results if result.status == "drift"
        ]
    }
    if not report["drifted_features"]:
        folder.write_report("retrain_report", {"status": "not_needed", **report})
        return literal_rows(
            spark, [], "row_id BIGINT, income STRING, split STRING, p_high DOUBLE"
        )
    try:
        scored_df = train_classifier(spark, data_dir, folder.path)
    except Exception as error:
        folder.write_report(
            "retrain_report", {"status": "failed", "error": str(error), **report}
        )
        raise TrainingError(
            f"Retraining failed and the earlier version stays in force: {error}"
        ) from error
    folder.write_report("retrain_report", {"status": "success", **report})
    return scored_df.drop("prediction")


def retrain_with_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the stored rows plus production requests with a reported income, so the model adapts to drift.

    Publishes the preprocessor, classifier and new baseline as one version, and returns the scored training rows.
    """
    store = ModelStore(resolve_output_folder(spark, output_dir))
    feedback_df = read_feedback_training_rows(spark, data_dir)
    train_df = materialize_as_parquet(
        read_stored_training_rows(spark, data_dir).unionByName(feedback_df)
    )
    version = store.draft()
    train_on_full_dataset(train_df, version)
    store.publish(version)
    return (
        version.load(INCOME)
        .with_probability(train_df)
        .select("origin", "source_id", "income", "p_high")
    )
