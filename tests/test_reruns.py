"""Tests for rerunning jobs into the same output folder: with unchanged input, new input, and after an interruption."""

import json
import random
from unittest.mock import patch

import pytest

from tests import made_up
from tests.made_up import HIGH, LOW
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    read_result_table,
)
from tests.test_jobs_against_sql import REFERENCE_SQL
from tidemark.operators import profile
from tidemark.plans import (
    evaluation,
    ingestion,
    labelling,
    monitoring,
    profiling,
    registry,
    serving,
    validation,
)
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder

TABLES = made_up.make_edge_case_tables()


@pytest.fixture(scope="module")
def earlier_dir(spark, tmp_path_factory):
    """Write an earlier snapshot of the edge-case tables, with about a third of the rows missing."""
    rng = random.Random(0)
    tables = {
        name: [row for row in rows if rng.random() < 0.67]
        for name, rows in TABLES.items()
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("earlier"),
        **tables | {"model_terms": TABLES["model_terms"]},
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_deliveries,
        ingestion.quarantine_csv_lines,
        ingestion.import_json_logs,
        labelling.align_features_targets,
        labelling.merge_feedback_rows,
        evaluation.production_metrics,
        serving.score_requests,
        serving.request_violations,
        serving.score_feature_table,
        serving.rescore_logged_inputs,
        serving.compact_prediction_log,
        registry.run_reports_long,
        registry.current_model_runs,
        monitoring.daily_drift,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_with_additional_input_matches_fresh_run(
    spark, job, earlier_dir, awkward_dir, output
):
    job(spark, earlier_dir, output)
    assert_same_rows(
        job(spark, awkward_dir, output), run_sql(REFERENCE_SQL[job], awkward_dir)
    )


def test_corrected_delivery_overwrites_only_its_own_output(spark, tmp_path, output):
    for delivery_id in (1, 2):
        made_up.write_tables(
            tmp_path / "first", **made_up.make_delivery(delivery_id, 5, age="old")
        )
    ingestion.ingest_deliveries(spark, tmp_path / "first", output)
    repaired_dir = made_up.write_tables(
        tmp_path / "repaired", **made_up.make_delivery(2, 4)
    )
    assert ingestion.ingest_deliveries(spark, repaired_dir, output).count() == 4
    assert {
        row["delivery_id"]
        for row in collect_rows(read_result_table(spark, output / "quarantined_lines"))
    } == {1}
    reports = rows_by_key(
        read_result_table(spark, output / "delivery_reports"), "delivery_id"
    )
    assert [(reports[i]["rows"], reports[i]["quarantined_lines"]) for i in (1, 2)] == [
        (0, 5),
        (4, 0),
    ]


def test_corrected_load_is_removed_from_quarantine(spark, tmp_path, output):
    def count_output_rows():
        table_names = "validated_rows", "quarantined_rows", "load_verdicts"
        return [read_result_table(spark, output / name).count() for name in table_names]

    tables = made_up.make_labelled_tables(100, n_loads=2)
    mismatched_tables = tables | {"person_targets": tables["person_targets"][1:]}
    validation.load_quality_gate(
        spark, made_up.write_tables(tmp_path / "first", **mismatched_tables), output
    )
    assert count_output_rows() == [50, 50, 2]
    validation.load_quality_gate(
        spark, made_up.write_tables(tmp_path / "repaired", **tables), output
    )
    assert count_output_rows() == [100, 0, 2]


def test_incremental_profile_reads_only_new_appended_or_reloaded_loads(
    spark, tmp_path, awkward_dir, output
):
    rows = TABLES["person_features"]
    loads = sorted({row["load_date"] for row in rows})

    def append_and_profile(new_rows, **options):
        data_dir = made_up.write_tables(tmp_path, person_features=new_rows)
        with patch.object(profile, "moments", wraps=profile.moments) as moments_spy:
            profiling.incremental_profile(spark, data_dir, output, **options)
        return sorted(
            {
                row.load_date
                for call in moments_spy.call_args_list
                for row in call.args[0].collect()
            }
        )

    assert append_and_profile(
        [row for row in rows if row["load_date"] > loads[2]] + rows[:1]
    ) == [loads[0], *loads[3:]]
    assert (
        append_and_profile([row for row in rows[1:] if row["load_date"] <= loads[2]])
        == loads[:3]
    )
    assert append_and_profile([]) == []
    assert append_and_profile([], reload=[loads[4].isoformat()]) == [loads[4]]
    result_df = profiling.incremental_profile(spark, tmp_path, output)
    assert_same_rows(
        result_df, run_sql(REFERENCE_SQL[profiling.incremental_profile], awkward_dir)
    )


def test_resubmitted_delivery_is_revalidated(spark, tmp_path, output):
    def process_delivery(job, name, **overrides):
        job(
            spark,
            made_up.write_tables(
                tmp_path / name, **made_up.make_delivery(1, 40, **overrides)
            ),
            output,
        )
        return read_table(spark, output, "person_features").count()

    assert process_delivery(validation.validate_deliveries, "broken", sex="NA") == 0
    assert process_delivery(ingestion.ingest_deliveries, "repaired") == 40
    assert process_delivery(ingestion.ingest_deliveries, "broken again", race="NA") == 0
    assert spark.read.parquet(f"{output}/features").count() == 40


def test_repeated_export_exposes_no_duplicates_to_direct_file_readers(
    spark, awkward_dir, output
):
    counts = [
        serving.export_json_logs(spark, awkward_dir, output).count() for _ in range(2)
    ]
    lines = [
        line
        for file in (output / "json_log").rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert counts == [len(lines), spark.read.json(f"{output}/json_log").count()]


def test_label_merge_is_order_independent_idempotent_and_resumable(
    spark, awkward_dir, output, stop_before_commit
):
    outcomes_df = read_table(spark, awkward_dir, "outcomes")
    batches = [
        outcomes_df.where(f"pmod(hash(reported_at, income), 3) = {i}") for i in range(3)
    ]

    def open_store():
        return labelling.LabelStore(Folder(spark, output))

    open_store().merge(batches[2])
    labels_before = rows_by_key(open_store().read(), "request_id")
    with stop_before_commit("labels"):
        open_store().merge(batches[0])
    assert rows_by_key(open_store().read(), "request_id") == labels_before
    for batch in (batches[0], batches[2], batches[1]):
        open_store().merge(batch)
    assert_same_rows(
        open_store().read(),
        run_sql(REFERENCE_SQL[labelling.upsert_outcomes], awkward_dir),
    )


def test_corrected_label_updates_training_row(spark, tmp_path, output):
    log = [made_up.make_log_record(7, 0, made_up.person())]
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_labelled_tables(0), prediction_log=log
    )
    for hours, income in enumerate([HIGH, LOW]):
        made_up.write_tables(
            tmp_path, outcomes=[made_up.make_outcome(7, hours, income)]
        )
        assert [
            row.income
            for row in labelling.merge_feedback_rows(spark, data_dir, output).collect()
        ] == [income]


def test_compaction_is_lossless_and_resumable(
    spark, earlier_dir, awkward_dir, output, stop_before_commit
):
    def assert_compacted_log_matches(data_dir):
        compacted_df = read_result_table(spark, output / "compacted_log")
        assert_same_rows(
            compacted_df.drop("day"),
            read_table(spark, data_dir, "prediction_log").distinct().toArrow(),
        )
        assert (
            len(compacted_df.inputFiles())
            == compacted_df.select("day").distinct().count()
        )

    serving.compact_prediction_log(spark, earlier_dir, output)
    with stop_before_commit("compacted_log"):
        serving.compact_prediction_log(spark, awkward_dir, output)
    assert_compacted_log_matches(earlier_dir)
    serving.compact_prediction_log(spark, awkward_dir, output)
    assert_compacted_log_matches(awkward_dir)
    files = set((output / "compacted_log").rglob("*.parquet"))
    serving.compact_prediction_log(spark, awkward_dir, output)
    assert set((output / "compacted_log").rglob("*.parquet")) == files


def test_registered_runs_are_immutable_and_rejected_runs_can_be_retried(
    spark, tmp_path, output, stop_before_commit
):
    artifacts = made_up.make_training_run("m", 1) + made_up.make_training_run(
        "m", 2, without="training_metadata"
    )
    data_dir = made_up.write_tables(tmp_path, run_artifacts=artifacts)
    initial = rows_by_key(
        registry.register_runs(spark, data_dir, output), "run_id", "artifact"
    )
    assert [
        (row.run_id, row.artifact)
        for row in read_result_table(spark, output / "refused_runs").collect()
    ] == [(2, "training_metadata")]

    late_artifacts = [
        made_up.artifact("m", 1, "preprocessor", "new", 5),
        made_up.artifact("m", 2, "training_metadata", "{}"),
    ]
    made_up.write_tables(tmp_path, run_artifacts=late_artifacts)
    with stop_before_commit("registry"):
        registry.register_runs(spark, data_dir, output)
    assert {
        row.run_id for row in read_result_table(spark, output / "registry").collect()
    } == {1}

    updated = rows_by_key(
        registry.register_runs(spark, data_dir, output), "run_id", "artifact"
    )
    assert (
        len(initial) == 6
        and len(updated) == 12
        and all(updated[key] == row for key, row in initial.items())
    )
    assert read_result_table(spark, output / "refused_runs").count() == 0
    entries = rows_by_key(
        read_result_table(spark, output / "registry"), "run_id", "artifact"
    )
    metadata = json.loads(entries[2, "run_metadata"]["payload"])
    assert (
        metadata["run_id"] == 2
        and len(metadata["registered_artifacts"]) == 6
        and metadata["timestamp_utc"]
    )
