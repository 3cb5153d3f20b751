"""Tests for small cases with hand-computed results, and for the jobs' documented side outputs."""

import json

import pytest

from tests import made_up
from tests.made_up import HIGH, LOW
from tests.support import rows_by_key, read_result_table
from tidemark.plans import (
    evaluation,
    features,
    ingestion,
    labelling,
    monitoring,
    registry,
    serving,
    validation,
)
from tidemark.spec import INCOME
from tidemark.streaming import feeds


def approx_rows(df, *columns):
    return [
        pytest.approx(tuple(row))
        for row in df.select(*columns).orderBy(*columns).collect()
    ]


@pytest.fixture
def served_dir(tmp_path):
    """Logged predictions with scores 0.875, 0.75, 0.75 and 0.25; the first two have positive labels."""
    predictions = [
        (HIGH, 0.875, HIGH),
        (HIGH, 0.75, HIGH),
        (HIGH, 0.75, LOW),
        (LOW, 0.75, LOW),
    ]
    log = [
        made_up.make_log_record(i, 0, None, prediction=predicted, probability=p)
        for i, (predicted, p, _) in enumerate(predictions)
    ]
    outcomes = [
        made_up.make_outcome(i, 1, label) for i, (_, _, label) in enumerate(predictions)
    ]
    return made_up.write_tables(
        tmp_path, prediction_log=log + log[:1], outcomes=outcomes
    )


def test_roc_curve_with_tied_scores(spark, served_dir):
    actual = approx_rows(
        evaluation.roc_curve(spark, served_dir),
        "point",
        "score",
        "tp",
        "fp",
        "tpr",
        "fpr",
        "area",
    )
    assert actual == [
        (1, 0.875, 1, 0, 0.5, 0, 0),
        (2, 0.75, 2, 1, 1, 0.5, 0.375),
        (3, 0.25, 2, 2, 1, 1, 0.875),
    ]


def test_calibration_bins(spark, served_dir):
    actual = approx_rows(
        evaluation.calibration_bins(spark, served_dir),
        "prediction",
        "bin",
        "n",
        "accuracy",
    )
    assert actual == [(LOW, 15, 1, 1), (HIGH, 15, 2, 0.5), (HIGH, 17, 1, 1)]


@pytest.fixture
def shifted_dir(tmp_path):
    """A training baseline with ages 20, 30, 40 and 50 and races a, a, a and b, plus a drifted prediction log."""
    baseline = [
        {"row_id": i, "age": 20 + 10 * i, "race": race} for i, race in enumerate("aaab")
    ]
    requests = [(1, 30, "a"), (1, 60, "b"), (2, 10, "b"), (None, 99, "c")]
    log = [
        made_up.make_log_record(i, 0, {"age": age, "race": race}, caller_id=caller)
        for i, (caller, age, race) in enumerate(requests)
    ]
    return made_up.write_tables(tmp_path, person_features=baseline, prediction_log=log)


def test_caller_drift(spark, shifted_dir):
    actual = approx_rows(
        monitoring.caller_drift(spark, shifted_dir),
        "caller_id",
        "feature",
        "n1",
        "n2",
        "ks_stat",
    )
    assert actual == [(1, "age", 4, 2, 0.5), (2, "age", 4, 1, 1)]


def test_categorical_drift(spark, shifted_dir):
    race_df = monitoring.categorical_drift(spark, shifted_dir).where("feature = 'race'")
    assert approx_rows(race_df, "n1", "n2", "distance", "unseen_share") == [
        (4, 4, 0.5, 0.25)
    ]


def test_reasons_are_ranked_by_absolute_contribution(spark, tmp_path):
    columns = "feature", "category", "fill", "center", "scale", "weight"
    terms = [
        ("age", None, 0, 40, 10, 2),
        ("sex", "a", 0, 0, 1, -3),
        ("hours_per_week", None, 45, 40, 5, 0.5),
    ]
    model = [
        {"model_id": 1, **dict(zip(columns, term))}
        for term in [*terms, ("intercept", None, 1, 0, 1, 9)]
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        model_terms=model,
        person_features=[{"row_id": 1, "age": 50, "sex": "a"}],
    )
    actual = approx_rows(
        serving.explain_predictions(spark, data_dir),
        "reason_rank",
        "feature",
        "contribution",
    )
    assert actual == [(1, "sex", -3), (2, "age", 2), (3, "hours_per_week", 0.5)]


def test_metrics_history_and_unreadable_reports(spark, tmp_path, output):
    # The second payload is deliberately truncated.
    payloads = ['{"recall": 0.9}', '{"recall": 1', '{"recall": 0.7}', '{"recall": 0.8}']
    artifacts = [
        made_up.artifact("m", run, "training_metrics", payload)
        for run, payload in enumerate(payloads, 1)
    ]
    data_dir = made_up.write_tables(tmp_path, run_artifacts=artifacts)
    history_df = registry.metrics_history(spark, data_dir)
    actual = approx_rows(
        history_df,
        "run_id",
        "previous_run_id",
        "previous_value",
        "best_before",
        "regressed",
    )
    assert actual == [
        (1, None, None, None, None),
        (3, 1, 0.9, 0.9, True),
        (4, 3, 0.7, 0.9, False),
    ]
    registry.run_reports_long(spark, data_dir, output)
    assert list(
        rows_by_key(
            read_result_table(spark, output / "unreadable_reports"),
            "run_id",
            "artifact",
        )
    ) == [(2, "training_metrics")]


# Maps each capital_gain JSON literal to its exact integer value, or None if it is not an integer.
NUMBER_CASES = {
    "9007199254740993.0": 9007199254740993,
    "9223372036854775807.0": 9223372036854775807,
    "9.007199254740993e15": 9007199254740993,
    "4503599627370497.5": None,
    "37.0000000000000001": None,
}


def test_request_parsing_preserves_numeric_precision(spark, tmp_path, output):
    template = json.dumps(
        made_up.person(capital_gain="NUMBER", occupation='1.5, "2e3"]')
    )
    requests = [
        made_up.make_request(i, template.replace('"NUMBER"', literal))
        for i, literal in enumerate(NUMBER_CASES)
    ]
    data_dir = made_up.write_tables(
        tmp_path, api_requests=requests, model_terms=made_up.model(1)
    )
    expected = [
        (i, value, '1.5, "2e3"]')
        for i, value in enumerate(NUMBER_CASES.values())
        if value
    ]
    for job in (serving.accepted_requests, feeds.stream_score_requests):
        actual_df = job(spark, data_dir, output).select(
            "request_id", "capital_gain", "occupation"
        )
        assert sorted(actual_df.collect()) == expected
    violations = sorted(serving.request_violations(spark, data_dir).collect())
    assert violations == [(3, "capital_gain", "type"), (4, "capital_gain", "type")]
    assert serving.score_requests(spark, data_dir).where("accepted").count() == 3
    assert serving.rejections_by_caller(spark, data_dir).first().n_rejected == 2

    record = read_result_table(spark, output / "served_predictions").first()
    hyphenated = {
        "education-num",
        "marital-status",
        "capital-gain",
        "capital-loss",
        "hours-per-week",
        "native-country",
    }
    assert hyphenated <= set(
        read_result_table(spark, output / "accepted_requests").columns
    ) & set(record.input.asDict())
    assert record.output.timestamp_utc > record.received_at


def test_log_import_preserves_numeric_precision(spark, tmp_path):
    records = ", ".join(
        f'{{"input": {{"capital-gain": {x}}}, "output": {{"probability": 0.1}}}}'
        for x in NUMBER_CASES
    )
    data_dir = made_up.write_tables(
        tmp_path, log_files=[{"file_id": 1, "json_text": f"[{records}]"}]
    )
    imported = ingestion.import_json_logs(spark, data_dir).orderBy("position").collect()
    assert [(row.capital_gain, row.probability) for row in imported] == [
        (value, 0.1) for value in NUMBER_CASES.values()
    ]


@pytest.mark.parametrize("inline", [True, False])
def test_reports_list_all_classes_and_features_with_nulls(
    spark, tmp_path, output, monkeypatch, inline
):
    monkeypatch.setattr("tidemark.plans.classes.INLINE_BYTES", 2**20 * inline)
    labels = [f"label {i:03d}" for i in range(150)]
    tables = made_up.make_delivery(1, 150, sex="NA")
    tables["target_lines"] = made_up.make_file_lines(1, ["income", *labels])
    ingestion.ingest_deliveries(spark, made_up.write_tables(tmp_path, **tables), output)
    validation.validate_dataset(spark, output, output)
    for name in ("delivery_classes", "ingestion_classes", "validation_classes"):
        assert approx_rows(
            read_result_table(spark, output / name), "label", "n", "share"
        ) == [(x, 1, 0.0067) for x in labels]

    ingestion_report, validation_report = (
        json.loads((output / f"{x}_report.json").read_text())
        for x in ("ingestion", "validation")
    )
    delivery_report = read_result_table(spark, output / "delivery_reports").first()
    class_lists = [
        delivery_report.target_classes,
        ingestion_report["target_classes"],
        validation_report["target_analysis"]["classes"],
    ]
    assert (
        class_lists == [labels if inline else None] * 3
        and ingestion_report["n_target_classes"] == 150
    )
    assert (
        "nulls_over_20: Null in more than 20% of the rows: sex (100%)."
        in validation_report["errors"]
    )


def test_writes_encoded_column_names(spark, shifted_dir, output):
    for job in (
        features.fit_preprocessor,
        features.assemble_feature_vectors,
        features.onehot_encode,
    ):
        job(spark, shifted_dir, output)
    expected_columns = [(0, "age", None), (1, "race", "a"), (2, "race", "b")]
    for name in ("encoded_columns", "vector_columns"):
        assert (
            approx_rows(
                read_result_table(spark, output / name),
                "position",
                "feature",
                "category",
            )
            == expected_columns
        )
    onehot_columns_df = read_result_table(spark, output / "onehot_columns").where(
        "category IS NOT NULL"
    )
    assert approx_rows(onehot_columns_df, "position", "feature", "category") == [
        (5, "race", "a"),
        (6, "race", "b"),
    ]
    assert (
        json.loads((output / "original_feature_order.json").read_text())
        == INCOME.features
    )


def test_writes_excluded_rows_and_file_reports(spark, tmp_path, output):
    targets = [
        {"row_id": 1, "income": LOW},
        {"row_id": 2},
        {"row_id": 4, "income": HIGH},
    ]
    lines = made_up.make_file_lines(
        7, [made_up.HEADER, *[made_up.make_feature_line(race="NA")] * 2, "too,short"]
    )
    tables = {
        "person_features": [{"row_id": i} for i in (1, 2, 3)],
        "person_targets": targets,
        "feature_lines": lines,
    }
    labelling.align_features_targets(
        spark, made_up.write_tables(tmp_path, **tables), output
    )
    excluded_rows = approx_rows(
        read_result_table(spark, output / "rows_left_out"), "row_id", "problem"
    )
    assert excluded_rows == [(2, "null_target"), (3, "no_target"), (4, "no_features")]

    ingestion.ingestion_report(spark, tmp_path, output)
    report = read_result_table(spark, output / "feature_file_reports").first()
    assert (report.n_rows, report.n_quarantined, report.duplicates, report.nulls) == (
        2,
        1,
        1,
        {"race": 2},
    )
