"""Compare the training jobs with a dense, fully converged reference model and check their published artifacts."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import DenseModel
from tests.made_up import HIGH, LOW
from tests.support import rows_by_key, collect_rows, run_sql, read_result_table
from tidemark.errors import TrainingError
from tidemark.operators import classifier
from tidemark.plans import (
    evaluation,
    experiments,
    features,
    registry,
    serving,
    training,
)
from tidemark.sources.folders import Folder
from tidemark.sources.models import ModelStore, load_preprocessor

TABLES = made_up.make_edge_case_tables()
LABELLED_ROWS = brute_force.get_labelled_rows(TABLES)


def get_published_model(spark, output):
    return ModelStore(Folder(spark, output)).current()


def load_registered_reports(spark, output) -> dict:
    entries = rows_by_key(registry.register_runs(spark, output), "artifact")
    return {name: json.loads(entry["payload"]) for name, entry in entries.items()}


def assert_reports_match_model(spark, output, n_rows: int):
    """Assert that the published version can be registered and that its reports match its dataset's row count."""
    reports = load_registered_reports(spark, output)
    assert (
        len(reports) == 6
        and reports["feature_engineering_metadata"]["n_rows"] == n_rows
    )
    assert (
        reports["ingestion_report"]["rows"]
        == reports["validation_report"]["structure"]["rows"]
        == n_rows
    )


def assert_predictions_match(model: DenseModel, rows: list[dict]):
    assert np.abs(model.predict(rows) - [row["p_high"] for row in rows]).max() < 1e-3


def write_single_class_tables(folder, **extra_tables):
    tables = made_up.make_labelled_tables(60)
    targets = [row | {"income": LOW} for row in tables["person_targets"]]
    return made_up.write_tables(
        folder, **tables | {"person_targets": targets}, **extra_tables
    )


@pytest.mark.parametrize("fit_scope", ["all", "train"])
def test_training_converges_and_publishes_all_artifacts(
    spark, awkward_dir, output, fit_scope
):
    scores = rows_by_key(
        training.train_classifier(spark, awkward_dir, output, fit_scope=fit_scope),
        "row_id",
    )
    rows = [row | scores[row["row_id"]] for row in LABELLED_ROWS]
    train, validation = (
        [row for row in rows if row["split"] == split]
        for split in ("train", "validation")
    )
    assert len(scores) == len(rows) and len(validation) == math.ceil(len(rows) / 5)
    assert_predictions_match(
        DenseModel(TABLES["person_features"] if fit_scope == "all" else train, train),
        rows,
    )

    version = get_published_model(spark, output)
    confusion_counts = Counter((row["income"], row["prediction"]) for row in validation)
    matrix = [
        [confusion_counts[actual, predicted] for predicted in (LOW, HIGH)]
        for actual in (LOW, HIGH)
    ]
    assert (
        version.folder.read_json("training_metrics.json")["confusion_matrix"] == matrix
    )
    metadata = version.folder.read_json("training_metadata.json")
    assert (metadata["n_train_samples"], metadata["n_validation_samples"]) == (
        len(train),
        len(validation),
    )
    assert (metadata["test_size"], metadata["random_state"], metadata["converged"]) == (
        0.2,
        42,
        True,
    )
    assert version.baseline.read().count() == len(TABLES["person_features"])
    assert load_preprocessor(version.folder).width + 1 == version.terms.read().count()
    rescored = rows_by_key(
        serving.score_feature_table(spark, awkward_dir, model_dir=output), "row_id"
    )
    assert all(
        rescored[row_id]["p_high"] == pytest.approx(row["p_high"])
        for row_id, row in scores.items()
    )


def test_null_encoded_as_category_is_predictive(spark, tmp_path, output):
    tables = made_up.make_labelled_tables(200)
    for row, target in zip(*tables.values()):
        row["race"] = None if target["income"] == HIGH else "a"
    data_dir = made_up.write_tables(tmp_path, **tables)
    features.fit_preprocessor(
        spark,
        made_up.write_tables(tmp_path / "other", **made_up.make_labelled_tables(60)),
        output,
    )
    training.train_classifier(spark, data_dir, output, null_policy="category")
    assert_reports_match_model(spark, output, 200)
    assert (
        evaluation.evaluate_model(spark, data_dir, model_dir=output).first().roc_auc
        > 0.999
    )


def test_training_requires_both_classes(spark, tmp_path, output):
    data_dir = write_single_class_tables(tmp_path)
    with pytest.raises(TrainingError, match=HIGH):
        training.train_classifier(spark, data_dir, output)
    assert get_published_model(spark, output) is None
    assert experiments.logistic_coefficients(spark, data_dir).count() == 0
    search_results = experiments.regularization_search(spark, data_dir)
    assert [(row.roc_auc, row.best) for row in search_results.collect()] == [
        (None, False)
    ] * 4


def test_coefficients_minimize_the_objective(spark, sample_dir, output):
    tables = {
        name: collect_rows(run_sql(f"FROM {name}", sample_dir))
        for name in ("person_features", "person_targets")
    }
    reference = DenseModel(
        tables["person_features"], brute_force.get_labelled_rows(tables)
    )
    fitted_terms = rows_by_key(
        experiments.logistic_coefficients(spark, sample_dir, output),
        "feature",
        "category",
    )
    assert set(fitted_terms) == set(reference.columns)
    coefficients = np.array(
        [fitted_terms[column]["coefficient"] for column in reference.columns]
    )
    assert reference.objective(coefficients) <= reference.objective(
        reference.coefficients
    ) * (1 + 1e-5)
    report = json.loads((output / "solver_report.json").read_text())
    assert (report["solver"], report["converged"]) == ("l-bfgs", True)


def test_cross_validation_excludes_held_out_fold_from_training(
    spark, awkward_dir, output
):
    scores = rows_by_key(
        experiments.cross_validate_classifier(spark, awkward_dir, output), "row_id"
    )
    rows = [row | scores[row["row_id"]] for row in LABELLED_ROWS]
    fold_metrics = rows_by_key(
        read_result_table(spark, output / "fold_metrics"), "fold"
    )
    assert len(scores) == len(rows) and sorted(fold_metrics) == [0, 1, 2, 3, 4]
    for fold, metrics in fold_metrics.items():
        held_out, train = (
            [row for row in rows if (row["fold"] == fold) == in_fold]
            for in_fold in (True, False)
        )
        assert_predictions_match(DenseModel(train, train), held_out)
        assert metrics["roc_auc"] == pytest.approx(
            brute_force.roc_auc(held_out, [row["p_high"] for row in held_out])
        )


def test_regularization_search_publishes_the_best_model(spark, awkward_dir, output):
    cutoff_date = sorted({row["load_date"] for row in TABLES["person_features"]})[-3]
    train, validation = (
        [row for row in LABELLED_ROWS if (row["load_date"] >= cutoff_date) == is_recent]
        for is_recent in (False, True)
    )
    results = rows_by_key(
        experiments.regularization_search(spark, awkward_dir, output), "c"
    )
    assert sorted(results) == [0.01, 0.1, 1, 10]
    for c, result in results.items():
        expected = brute_force.roc_auc(
            validation, DenseModel(train, train, c).predict(validation)
        )
        assert (result["n_train"], result["n_validation"]) == (
            len(train),
            len(validation),
        )
        assert result["roc_auc"] == pytest.approx(expected, abs=1e-3)
    best_c = max(sorted(results), key=lambda c: results[c]["roc_auc"])
    assert [c for c in results if results[c]["best"]] == [best_c]
    assert (
        get_published_model(spark, output).folder.read_json("training_metadata.json")[
            "c"
        ]
        == best_c
    )
    assert_reports_match_model(spark, output, len(train))


def test_retraining_with_feedback(spark, awkward_dir, output, large_data_plans):
    requests_with_inputs = [
        row
        for row in brute_force.deduplicate_requests(TABLES["prediction_log"])
        if row["inputs"]
    ]
    feedback = brute_force.with_latest_labels(requests_with_inputs, TABLES["outcomes"])
    expected = {("stored", r["row_id"]): r for r in LABELLED_ROWS} | {
        ("feedback", r["request_id"]): r for r in feedback
    }
    scores = rows_by_key(
        training.retrain_with_feedback(spark, awkward_dir, output),
        "origin",
        "source_id",
    )
    assert {key: row["income"] for key, row in scores.items()} == {
        key: row["income"] for key, row in expected.items()
    }
    rows = [row | scores[key] for key, row in expected.items()]
    assert_predictions_match(DenseModel(rows, rows), rows)
    assert get_published_model(spark, output).baseline.read().count() == len(rows)
    assert_reports_match_model(spark, output, len(rows))


def test_backtest_uses_point_in_time_labels(spark, awkward_dir):
    requests = brute_force.deduplicate_requests(TABLES["prediction_log"])
    outcomes = TABLES["outcomes"]
    labelled_requests = brute_force.with_latest_labels(requests, outcomes)
    weeks = rows_by_key(experiments.retrain_backtest(spark, awkward_dir), "week_start")
    assert sum(week["n_test"] for week in weeks.values()) == len(labelled_requests)
    for week_start, week in weeks.items():
        start = datetime.combine(week_start, time(), UTC)
        prior_requests = [row for row in requests if row["predicted_at"] < start]
        train = LABELLED_ROWS + brute_force.with_latest_labels(
            prior_requests, [r for r in outcomes if r["reported_at"] < start]
        )
        test = [
            row
            for row in labelled_requests
            if start <= row["predicted_at"] < start + timedelta(7)
        ]
        assert (week["n_train"], week["n_test"]) == (len(train), len(test))
        expected = brute_force.roc_auc(test, DenseModel(train, train).predict(test))
        assert week["roc_auc"] == pytest.approx(expected, abs=0.005)


def test_backtest_applies_label_corrections_without_a_join_per_week(
    spark, tmp_path, monkeypatch, capsys
):
    week_hours = 7 * 24
    log = [
        made_up.make_log_record(i, week_hours * i + 1, made_up.person(i, age=200 + i))
        for i in range(4)
    ]
    label_events = [
        (0, 2, LOW),
        (0, week_hours, HIGH),
        (0, 2 * week_hours + 1, HIGH),
        (0, 2 * week_hours + 2, LOW),
        (1, 2 * week_hours, HIGH),
    ]
    outcomes = [
        made_up.make_outcome(*event)
        for event in [*label_events, (2, 1, LOW), (3, 4 * week_hours, HIGH)]
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        **made_up.make_labelled_tables(0),
        prediction_log=log,
        outcomes=outcomes,
    )
    weekly_labels = []

    def training_set_spy(df, *args):
        df.explain()
        weekly_labels.append(
            sorted((row.age - 200, row.income) for row in df.collect())
        )
        return classifier.TrainingSet(df, *args)

    monkeypatch.setattr(experiments, "TrainingSet", training_set_spy)
    assert [
        row.n_test for row in experiments.retrain_backtest(spark, data_dir).collect()
    ] == [1] * 4
    assert sorted(weekly_labels) == sorted(
        [[], [(0, LOW)], [(0, HIGH)], [(0, LOW), (1, HIGH), (2, LOW)]]
    )
    assert "Exchange" not in capsys.readouterr().out


def test_solver_converges_quickly_with_high_cardinality_features(
    spark, tmp_path, output
):
    tables = made_up.make_labelled_tables(1200)
    for i, row in enumerate(tables["person_features"]):
        row |= {
            "occupation": f"job {i % 500}",
            "relationship": row["marital_status"],
            "education": row["workclass"],
        }
    reference = DenseModel(
        tables["person_features"], brute_force.get_labelled_rows(tables)
    )
    terms_df = experiments.logistic_coefficients(
        spark, made_up.write_tables(tmp_path, **tables), output
    )
    fitted_terms = rows_by_key(terms_df, "feature", "category")
    coefficients = np.array(
        [fitted_terms[column]["coefficient"] for column in reference.columns]
    )
    assert reference.objective(coefficients) <= reference.objective(
        reference.coefficients
    ) * (1 + 1e-6)
    assert json.loads((output / "solver_report.json").read_text())["iterations"] <= 20


def test_drift_triggers_retraining_and_failure_keeps_previous_version(
    spark, tmp_path, output
):
    def read_status():
        return json.loads((output / "retrain_report.json").read_text())["status"]

    tables = made_up.make_labelled_tables(150)
    stable_log = [made_up.make_log_record(i, i, made_up.person(i)) for i in range(150)]
    drifted_log = [
        made_up.make_log_record(i, i, made_up.person(i, age=85)) for i in range(150)
    ]

    stable_dir = made_up.write_tables(
        tmp_path / "calm", **tables, prediction_log=stable_log
    )
    assert training.retrain_on_drift(spark, stable_dir, output).count() == 0
    assert (read_status(), get_published_model(spark, output)) == ("not_needed", None)

    drifted_dir = made_up.write_tables(
        tmp_path / "drifted", **tables, prediction_log=drifted_log
    )
    scores = rows_by_key(
        training.retrain_on_drift(spark, drifted_dir, output), "row_id"
    )
    rows = [
        row | scores[row["row_id"]] for row in brute_force.get_labelled_rows(tables)
    ]
    assert_predictions_match(
        DenseModel(rows, [row for row in rows if row["split"] == "train"]), rows
    )
    assert (read_status(), get_published_model(spark, output).model_id) == (
        "success",
        1,
    )

    with pytest.raises(TrainingError):
        training.retrain_on_drift(
            spark,
            write_single_class_tables(tmp_path / "broken", prediction_log=drifted_log),
            output,
        )
    assert (read_status(), get_published_model(spark, output).model_id) == ("failed", 1)
    assert get_published_model(spark, output).baseline.read().count() == 150
    assert read_result_table(spark, output / "drift_history").count() == 3 * 6
