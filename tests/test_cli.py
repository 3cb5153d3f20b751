"""CLI tests, from raw file ingestion through drift detection."""

import json

import pytest

from tests import made_up
from tests.support import read_result_table
from tidemark.cli import EXIT_FAILED, EXIT_RETRAIN, build_parser, main
from tidemark.jobs import JOBS
from tidemark.sources.folders import Folder
from tidemark.sources.models import ModelStore


def run_cli(*arguments) -> int:
    return main([str(argument) for argument in arguments])


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job in (job for jobs in JOBS.values() for job in jobs):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    arguments = "regularization_search in --output-dir out --c-values 0.5 2 --validation-loads 1".split()
    options = build_parser().parse_args(arguments)
    assert (options.c_values, options.validation_loads) == ([0.5, 2.0], 1)


def test_failed_validation_writes_report_and_exits_with_error(
    spark, awkward_dir, tmp_path, output, capsys
):
    assert (
        run_cli("validate_dataset", awkward_dir, "--output-dir", output) == EXIT_FAILED
    )
    assert "unexpected_classes" in capsys.readouterr().err
    report = json.loads((output / "validation_report.json").read_text())
    assert (report["status"], report["structure"]["dtypes"]["age"]) == (
        "failed",
        "bigint",
    )
    assert (
        report["target_analysis"]["classes"] == ["<=50K", ">50K", "other"]
        and report["timestamp_utc"]
    )

    valid_dir = made_up.write_tables(tmp_path, **made_up.make_labelled_tables(50))
    assert run_cli("validate_dataset", valid_dir, "--output-dir", output) == 0


def test_end_to_end_from_csv_ingestion_to_retraining(spark, tmp_path):
    raw_dir, queue_dir, training_dir, serving_dir = (
        tmp_path / name for name in ("raw", "queue", "trained", "served")
    )
    files = made_up.make_delivery(0, 150)
    files["feature_lines"][9]["line_text"] = "too,short"
    made_up.write_csv_files(raw_dir, files)
    assert run_cli("ingest_deliveries", raw_dir, "--output-dir", training_dir) == 0
    for stage in (
        "validate_dataset",
        "fit_preprocessor",
        "train_classifier",
        "evaluate_model",
        "register_runs",
    ):
        assert run_cli(stage, training_dir, "--output-dir", training_dir) == 0
    assert (
        json.loads((training_dir / "ingestion_report.json").read_text())["rows"] == 149
    )
    assert (
        json.loads((training_dir / "evaluation_metrics.json").read_text())["roc_auc"]
        > 0.85
    )
    assert read_result_table(spark, training_dir / "registry").count() == 7

    def serve_and_monitor(requests):
        made_up.write_tables(queue_dir, api_requests=requests)
        assert (
            run_cli(
                "score_requests",
                queue_dir,
                "--output-dir",
                serving_dir,
                "--model-dir",
                training_dir,
            )
            == 0
        )
        return run_cli(
            "monitor_drift",
            training_dir,
            "--output-dir",
            serving_dir,
            "--log-dir",
            serving_dir,
            "--exact",
        )

    assert serve_and_monitor([made_up.make_valid_request(i) for i in range(100)]) == 0
    drifted_requests = [
        made_up.make_request(100 + i, json.dumps(made_up.person(i, age=88)))
        for i in range(100)
    ]
    assert serve_and_monitor(drifted_requests) == EXIT_RETRAIN
    assert (
        run_cli(
            "retrain_on_drift",
            training_dir,
            "--output-dir",
            training_dir,
            "--log-dir",
            serving_dir,
        )
        == 0
    )
    assert ModelStore(Folder(spark, training_dir)).current().model_id == 2
