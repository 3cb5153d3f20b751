"""Classifier experiment jobs: splits, class weights, coefficients, cross-validation, tuning and backtests."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, literal, literal_rows
from tidemark.operators import labels, logs, metrics, sampling
from tidemark.operators.classifier import Classifier, TrainingSet
from tidemark.operators.preprocess import fit_preprocessor, fit_preprocessors
from tidemark.operators.rules import count_classes
from tidemark.operators.sampling import SEED, TEST_SIZE
from tidemark.plans.labelling import IS_POSITIVE, stored_labelled_rows
from tidemark.plans.training import (
    save_and_evaluate_classifier,
    write_preprocessor_artifacts,
    write_training_data_artifacts,
)
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import resolve_output_folder
from tidemark.sources.models import ModelStore
from tidemark.sources.tables import Table
from tidemark.spec import INCOME


def _compute_roc_auc(classifier: Classifier, rows: DataFrame) -> float | None:
    scored = (
        classifier.model(INCOME)
        .with_probability(rows, "score")
        .selectExpr("score", IS_POSITIVE)
    )
    return metrics.compute_score_metrics(scored).first().roc_auc


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Create and store a reproducible random train/test split of the labelled rows, with exact sizes per class."""
    folder = resolve_output_folder(spark, output_dir)
    targets = read_table(spark, data_dir, "person_targets")
    split = sampling.stratified_split(
        targets, INCOME.target, ["row_id"], test_size, seed
    )
    stored_split = (
        Table(folder / "splits", ["split"], gather=False).overwrite(split).read()
    )
    sizes = count_classes(stored_split, INCOME.target, ["split"])
    Table(folder / "split_sizes", file_format="json").overwrite(
        sizes.selectExpr(f"{literal(test_size)} AS test_size", f"{seed} AS seed", "*")
    )
    return stored_split


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a balanced class weight, so all classes contribute equally to training."""
    return sampling.with_class_weights(
        read_table(spark, data_dir, "person_targets"), INCOME.target
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on all labelled rows and return each encoded column's coefficient, or no rows if a class is missing."""
    preprocessor = fit_preprocessor(
        read_table(spark, data_dir, "person_features"), INCOME.features
    )
    training_set = TrainingSet(
        stored_labelled_rows(spark, data_dir), preprocessor, INCOME
    )
    if not training_set.has_both_classes:
        return literal_rows(
            spark, [], "feature STRING, category STRING, coefficient DOUBLE"
        )
    classifier = training_set.fit()
    resolve_output_folder(spark, output_dir).write_report(
        "solver_report", classifier.facts
    )
    return classifier.terms.selectExpr("feature", "category", "weight AS coefficient")


def cross_validate_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold scores and store per-fold metrics, refitting the preprocessor and model for each fold."""
    labelled = materialize(stored_labelled_rows(spark, data_dir))
    folds_df = materialize(
        sampling.stratified_folds(labelled, INCOME.target, ["row_id"], n_folds, seed)
    )
    train_filters = {fold: f"fold != {fold}" for fold in range(n_folds)}
    preprocessors = fit_preprocessors(folds_df, INCOME.features, train_filters)

    def score_held_out_fold(fold: int) -> DataFrame:
        classifier = TrainingSet(
            folds_df.where(train_filters[fold]), preprocessors[fold], INCOME
        ).fit()
        scored = classifier.model(INCOME).with_probability(
            folds_df.where(f"fold = {fold}")
        )
        return scored.select("row_id", "income", "fold", "p_high")

    fold_scores = run_concurrently(
        spark, *(partial(score_held_out_fold, fold) for fold in train_filters)
    )
    scores = materialize(reduce(DataFrame.unionByName, fold_scores))
    fold_metrics = metrics.compute_score_metrics(
        scores.selectExpr("fold", "p_high AS score", IS_POSITIVE), ["fold"]
    )
    Table(resolve_output_folder(spark, output_dir) / "fold_metrics").overwrite(
        fold_metrics
    )
    return scores


def regularization_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_values: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    validation_loads: int = 3,
) -> DataFrame:
    """Tune the inverse regularisation strength and publish the model with the best validation ROC AUC.

    Each candidate is trained on the older loads and validated on the latest ``validation_loads`` loads.
    """
    load_dates = (
        read_table(spark, data_dir, "person_features").select("load_date").distinct()
    )
    latest_loads, labelled = run_concurrently(
        spark,
        load_dates.orderBy("load_date", ascending=False)
        .limit(validation_loads)
        .collect,
        lambda: materialize(stored_labelled_rows(spark, data_dir)),
    )
    is_held_out = (
        f"load_date >= {literal(latest_loads[-1].load_date if latest_loads else None)}"
    )
    train_df = labelled.where(f"NOT {is_held_out}")
    validation_df = labelled.where(is_held_out)
    preprocessor = fit_preprocessor(train_df, INCOME.features)
    training_set, n_validation = run_concurrently(
        spark, lambda: TrainingSet(train_df, preprocessor, INCOME), validation_df.count
    )
    store = ModelStore(resolve_output_folder(spark, output_dir))
    version = store.draft()

    def run_trial(c: float) -> tuple[Classifier | None, float | None]:
        if not training_set.has_both_classes:
            return None, None
        classifier = training_set.fit(c, version.model_id)
        return classifier, _compute_roc_auc(classifier, validation_df)

    trials = dict(
        zip(
            c_values,
            run_concurrently(spark, *(partial(run_trial, c) for c in c_values)),
        )
    )
    auc_by_c = {c: roc_auc for c, (_, roc_auc) in trials.items() if roc_auc is not None}
    best_c = min(auc_by_c, key=lambda c: (-auc_by_c[c], c), default=None)
    if best_c is not None:
        classifier, roc_auc = trials[best_c]
        run_concurrently(
            spark,
            lambda: save_and_evaluate_classifier(
                classifier,
                validation_df,
                "validation",
                version,
                validation_roc_auc=roc_auc,
            ),
            lambda: write_preprocessor_artifacts(preprocessor, train_df, version),
            lambda: write_training_data_artifacts(train_df, train_df, version),
        )
        store.publish(version)
    sizes = {"n_train": training_set.n_rows, "n_validation": n_validation}
    results = (
        {"c": c, **sizes, "roc_auc": auc_by_c.get(c), "best": c == best_c}
        for c in trials
    )
    return literal_rows(
        spark,
        results,
        "c DOUBLE, n_train BIGINT, n_validation BIGINT, roc_auc DOUBLE, best BOOLEAN",
    )


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining every Monday on only the labels available at that time, and return the weekly ROC AUC."""
    columns = [*INCOME.features, INCOME.target]
    weekly_labels = labels.get_weekly_labels(
        read_table(spark, data_dir, "outcomes"), INCOME
    )
    requests = logs.deduplicate_requests(
        read_table(spark, data_dir, "prediction_log"), *INCOME.features, logs.WEEK_EXPR
    )
    stored_df, labelled_requests = run_concurrently(
        spark,
        lambda: materialize(stored_labelled_rows(spark, data_dir).select(*columns)),
        lambda: materialize(requests.join(weekly_labels, "request_id")),
    )
    latest_labelled = labelled_requests.where("replaced_in IS NULL")
    n_test = dict(latest_labelled.groupBy("week_start").count().collect())
    # The week columns are null for stored rows, so IS NOT FALSE includes them in every training set.
    train_filters = {
        week: f"(greatest(week_start, reported_in) < {literal(week)} AND replaced_in >= {literal(week)}) IS NOT FALSE"
        for week in n_test
    }
    combined_df = stored_df.unionByName(labelled_requests, allowMissingColumns=True)
    preprocessors = (
        fit_preprocessors(combined_df, INCOME.features, train_filters)
        if train_filters
        else {}
    )

    def backtest_week(week: date) -> dict[str, object]:
        training_set = TrainingSet(
            combined_df.where(train_filters[week]).select(*columns),
            preprocessors[week],
            INCOME,
        )
        test_df = latest_labelled.where(f"week_start = {literal(week)}")
        roc_auc = (
            _compute_roc_auc(training_set.fit(), test_df)
            if training_set.has_both_classes
            else None
        )
        return {
            "week_start": week,
            "n_train": training_set.n_rows,
            "n_test": n_test[week],
            "roc_auc": roc_auc,
        }

    results = run_concurrently(
        spark, *(partial(backtest_week, week) for week in sorted(n_test))
    )
    return literal_rows(
        spark, results, "week_start DATE, n_train BIGINT, n_test BIGINT, roc_auc DOUBLE"
    )
