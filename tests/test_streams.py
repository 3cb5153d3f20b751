"""Streaming jobs match the batch results for any input order and batching, even after a failure between commits."""

import json
import random
from unittest.mock import patch

import pytest

from tests import made_up
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    read_result_table,
)
from tests.test_jobs_against_sql import REFERENCE_SQL
from tidemark.plans import serving
from tidemark.plans.ingestion_sql import INVALID_LINES
from tidemark.sources.catalog import stream_table
from tidemark.sources.folders import Folder
from tidemark.sources.models import ModelStore
from tidemark.sources.tables import Table
from tidemark.streaming import feeds, monitors, retraining
from tidemark.streaming.runner import deduplicate_requests, run_stream

TABLES = made_up.make_edge_case_tables()
STREAM_SOURCES = ["feature_lines", "api_requests", "prediction_log", "outcomes"]


def make_micro_batches(n_batches: int) -> list[dict]:
    """Shuffle and split each source so that duplicates and matching join rows land in different micro-batches."""
    shuffled = {
        name: random.Random(0).sample(TABLES[name], len(TABLES[name]))
        for name in STREAM_SOURCES
    }
    return [
        {name: rows[i::n_batches] for name, rows in shuffled.items()}
        for i in range(n_batches)
    ]


@pytest.mark.parametrize(
    ("job", "interrupted_table"),
    [
        (feeds.stream_ingest_deliveries, "quarantined_lines"),
        (feeds.stream_score_requests, "quarantined_requests"),
        (feeds.stream_dedup_log, "audit_log"),
        (feeds.stream_outcome_join, "prediction_outcomes"),
        (monitors.stream_prediction_monitor, "prediction_monitor"),
        (monitors.stream_drift, "window_drift"),
        (monitors.stream_input_quality, "input_quality"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_stream_matches_reference_sql_after_mid_batch_failure(
    spark, job, interrupted_table, tmp_path, output, stop_before_commit
):
    data_dir = made_up.write_tables(
        tmp_path, **{name: TABLES[name] for name in ("person_features", "model_terms")}
    )
    first_batch, *later_batches = make_micro_batches(3)
    made_up.write_tables(tmp_path, **first_batch)
    job(spark, data_dir, output)
    for tables in later_batches:
        made_up.write_tables(tmp_path, **tables)
    with stop_before_commit(interrupted_table):
        job(spark, data_dir, output, files_per_batch=1)
    result = job(spark, data_dir, output, files_per_batch=1)
    assert_same_rows(result, run_sql(REFERENCE_SQL[job], data_dir))

    if job is feeds.stream_ingest_deliveries:
        assert_same_rows(
            read_result_table(spark, output / "quarantined_lines"),
            run_sql(INVALID_LINES, data_dir),
        )
    if job is feeds.stream_score_requests:
        violations = read_result_table(
            spark, output / "quarantined_requests"
        ).selectExpr("request_id", "inline(violations)")
        assert_same_rows(
            violations, run_sql(REFERENCE_SQL[serving.request_violations], data_dir)
        )
    if job is monitors.stream_drift:
        drifted = {
            row["window_start"]
            for row in collect_rows(result)
            if row["status"] == "drift"
        }
        assert (
            drifted
            and rows_by_key(
                read_result_table(spark, output / "retrain_windows"), "window_start"
            ).keys()
            == drifted
        )


def test_hourly_traffic_counts_late_and_future_dated_rows(spark, tmp_path, output):
    def process_batch(*ids_and_hours):
        log = [
            made_up.make_log_record(i, hours, None, prediction=made_up.LOW)
            for i, hours in ids_and_hours
        ]
        hourly_traffic = monitors.stream_hourly_traffic(
            spark, made_up.write_tables(tmp_path, prediction_log=log), output
        )
        return [
            row["n"] for _, row in sorted(rows_by_key(hourly_traffic, "hour").items())
        ]

    assert process_batch((1, 0), (2, 200), (3, 24 * 365)) == [1, 1, 1]
    assert process_batch((1, 0), (4, 0.5), (2, 200), (5, 200.5)) == [2, 2, 1]
    assert process_batch((6, 0), (4, 0.5)) == [3, 2, 1]


@pytest.mark.parametrize(
    "job",
    [feeds.stream_score_requests, feeds.stream_dedup_log],
    ids=lambda job: job.__name__,
)
def test_micro_batches_do_not_read_output_tables(spark, tmp_path, output, job):
    for tables in make_micro_batches(3):
        made_up.write_tables(tmp_path, **tables)
    data_dir = made_up.write_tables(tmp_path, model_terms=TABLES["model_terms"])
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        job(spark, data_dir, output, files_per_batch=1)
    assert read_spy.call_count == 1


def test_state_store_disk_preallocation_is_disabled(spark, tmp_path, output):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed_values = []
    data_dir = made_up.write_tables(
        tmp_path, api_requests=[made_up.make_valid_request(1)]
    )

    def record_conf(batch_df, _):
        observed_values.append(batch_df.sparkSession.conf.get(conf_key, None))

    requests = deduplicate_requests(stream_table(spark, data_dir, "api_requests", 1))
    run_stream(requests, record_conf, Folder(spark, output), "settings", None)
    assert observed_values == ["false"] and spark.conf.get(conf_key, None) is None


def test_scoring_stream_deduplicates_without_extra_shuffle(
    spark, tmp_path, output, capsys
):
    anonymous = made_up.make_valid_request(2) | {"caller_id": None}
    requests = [
        made_up.make_valid_request(1),
        anonymous,
        made_up.make_request(3, None),
        made_up.make_request(4, ""),
    ]
    requests += [
        made_up.make_valid_request(5) | {"request_id": None, "received_at": None}
    ]
    data_dir = made_up.write_tables(
        tmp_path, model_terms=made_up.model(1), api_requests=3 * requests
    )
    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        predictions = feeds.stream_score_requests(spark, data_dir, output)
    assert rows_by_key(predictions, "request_id").keys() == {1, 2, None}
    assert rows_by_key(
        read_result_table(spark, output / "quarantined_requests"), "request_id"
    ).keys() == {3, 4}
    for call in append_spy.call_args_list:
        call.args[1].explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Exchange" not in plans


def test_scoring_stream_checkpoints_batch_only_after_parsing(spark, tmp_path, output):
    data_dir = made_up.write_tables(
        tmp_path,
        model_terms=made_up.model(1),
        api_requests=[made_up.make_valid_request(1)],
    )
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        feeds.stream_score_requests(spark, data_dir, output)
    assert [
        "violations" in call.args[0].columns for call in checkpoint_spy.call_args_list
    ] == [True]


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_replaying_already_written_batch_updates_dedup_state(
    spark, tmp_path, output, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    requests = [made_up.make_valid_request(1), made_up.make_request(2, None)]
    original_answer = serving.ScoringService.answer
    data_dir = made_up.write_tables(
        tmp_path, model_terms=made_up.model(1), api_requests=requests
    )

    def answer_then_fail(*args):
        original_answer(*args)
        raise RuntimeError("stopped on purpose")

    with patch.object(
        serving.ScoringService, "answer", answer_then_fail
    ), pytest.raises(Exception, match="on purpose"):
        feeds.stream_score_requests(spark, data_dir, output)
    for later_requests in ([], [*requests, made_up.make_valid_request(3)]):
        made_up.write_tables(tmp_path, api_requests=later_requests)
    predictions = feeds.stream_score_requests(
        spark, data_dir, output, files_per_batch=1
    )
    assert rows_by_key(predictions, "request_id").keys() == {1, 3}
    assert rows_by_key(
        read_result_table(spark, output / "quarantined_requests"), "request_id"
    ).keys() == {2}


def test_streaming_and_batch_jobs_can_share_a_log(spark, tmp_path, output):
    made_up.write_tables(tmp_path, model_terms=made_up.model(1))
    stream_job = feeds.stream_score_requests
    batch_job = serving.score_requests
    for request_id, job in enumerate([stream_job, batch_job, stream_job]):
        predictions = job(
            spark,
            made_up.write_tables(
                tmp_path, api_requests=[made_up.make_valid_request(request_id)]
            ),
            output,
        )
    assert sorted(row.request_id for row in predictions.collect()) == [0, 1, 2]


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "prediction_log.parquet").mkdir()
    assert feeds.stream_dedup_log(spark, str(tmp_path)).count() == 0
    assert monitors.stream_prediction_monitor(spark, str(tmp_path)).count() == 0


def make_daily_traffic(first_id: int, day: int, **overrides) -> dict:
    ids = range(first_id, first_id + 120)
    return {
        "outcomes": [
            made_up.make_outcome(
                i, 24 * day + 1, made_up.make_income_label(made_up.person(i % 120), i)
            )
            for i in ids
        ],
        "prediction_log": [
            made_up.make_log_record(i, 24 * day, made_up.person(i % 120, **overrides))
            for i in ids
        ],
    }


def test_running_scorer_switches_to_retrained_model(spark, tmp_path, output):
    tables = {
        **made_up.make_labelled_tables(120),
        "model_terms": made_up.model(4),
        "api_requests": [],
        "prediction_log": [],
    }
    data_dir = made_up.write_tables(tmp_path, **tables)
    folder = Folder(spark, output)
    sources = (
        stream_table(spark, data_dir, name, 10)
        for name in ("api_requests", "prediction_log")
    )
    scorer, retrainer = retraining.start_self_retraining_service(
        *sources, data_dir, folder, "100 milliseconds"
    )

    def process_batch(query, **tables):
        made_up.write_tables(tmp_path, **tables)
        # Wait twice: the first call can return early if a trigger listed the directory just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        stable = make_daily_traffic(0, 0)
        drifted = make_daily_traffic(120, 1, age=85)
        drifted_again = make_daily_traffic(240, 2, age=88)
        for request_id, traffic in enumerate([stable, drifted, drifted_again]):
            process_batch(retrainer, **traffic)
            process_batch(
                scorer,
                api_requests=[
                    made_up.make_valid_request(0),
                    made_up.make_valid_request(request_id),
                ],
            )
    finally:
        scorer.stop()
        retrainer.stop()

    predictions = rows_by_key(retraining.read_served_predictions(folder), "request_id")
    assert [predictions[i]["model_id"] for i in range(3)] == [4, 5, 5]
    assert ModelStore(folder).current().baseline.read().count() == 3 * 120
    new_model_scores = rows_by_key(
        serving.score_feature_table(spark, data_dir, model_dir=output), "row_id"
    )
    assert predictions[1]["probability"] == pytest.approx(
        new_model_scores[1]["probability"]
    )

    made_up.write_tables(tmp_path, api_requests=[made_up.make_valid_request(3)])
    assert (
        rows_by_key(
            retraining.stream_retrain_and_swap(spark, data_dir, output), "request_id"
        )[3]["model_id"]
        == 5
    )


@pytest.mark.parametrize(
    "case",
    ["early in a backlog", "beside a future-dated row", "in the served requests"],
)
def test_drift_in_any_window_or_source_triggers_retraining(
    spark, tmp_path, output, case
):
    drifted = make_daily_traffic(0, 0, age=85)["prediction_log"]
    traffic_by_case = {
        "early in a backlog": {
            "prediction_log": drifted + make_daily_traffic(120, 30)["prediction_log"]
        },
        "beside a future-dated row": {
            "prediction_log": [
                *drifted,
                made_up.make_log_record(999, 24 * 365, made_up.person()),
            ]
        },
        "in the served requests": {
            "api_requests": [
                made_up.make_request(row["request_id"], json.dumps(row["inputs"]))
                for row in drifted
            ]
        },
    }
    tables = {
        **made_up.make_labelled_tables(120),
        "model_terms": made_up.model(4),
        "api_requests": [],
        "prediction_log": [],
    }
    retraining.stream_retrain_and_swap(
        spark, made_up.write_tables(tmp_path, **tables | traffic_by_case[case]), output
    )
    assert ModelStore(Folder(spark, output)).current().model_id == 5


def test_new_drift_triggers_retraining_only_with_new_labels(spark, tmp_path, output):
    folder = Folder(spark, output)
    later_traffic = make_daily_traffic(120, 30, age=20)

    def run_and_get_state(**tables):
        retraining.stream_retrain_and_swap(
            spark, made_up.write_tables(tmp_path, **tables), output
        )
        return (
            ModelStore(folder).current().model_id,
            folder.read_json("retrain_report.json")["status"],
        )

    tables = {
        **made_up.make_labelled_tables(120),
        "model_terms": made_up.model(4),
        "api_requests": [],
    }
    assert run_and_get_state(**tables, **make_daily_traffic(0, 0, age=85)) == (
        5,
        "success",
    )
    assert run_and_get_state(prediction_log=later_traffic["prediction_log"][1:]) == (
        5,
        "nothing_new",
    )
    assert run_and_get_state(**later_traffic) == (6, "success")


def test_failed_retraining_does_not_stop_the_service(spark, tmp_path, output):
    tables = made_up.make_labelled_tables(120) | {
        "person_targets": [],
        "model_terms": made_up.model(4),
    }
    traffic = {
        "prediction_log": make_daily_traffic(0, 0, age=85)["prediction_log"],
        "api_requests": [made_up.make_valid_request(1)],
    }
    predictions = retraining.stream_retrain_and_swap(
        spark, made_up.write_tables(tmp_path, **tables, **traffic), output
    )
    assert [row.model_id for row in predictions.collect()] == [4]
    assert Folder(spark, output).read_json("retrain_report.json")["status"] == "failed"
