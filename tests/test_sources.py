"""Tests for result tables, raw file ingestion and the shared checkpoint directory."""

import csv
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import made_up
from tests.support import assert_same_rows, rows_by_key, run_sql, read_result_table
from tidemark.errors import ConfigurationError, MissingInputError, WriteConflictError
from tidemark.functions.sql import literal_rows
from tidemark.plans import evaluation, ingestion, serving
from tidemark.plans.ingestion_sql import INGESTED_ROWS
from tidemark.session import CHECKPOINT_DIR, new_scratch_path, get_shared_dir
from tidemark.sources.files import join_quoted_lines, read_numbered_lines
from tidemark.sources.folders import CommitLog, Folder
from tidemark.sources.tables import Table


def rows(spark, *values):
    return literal_rows(
        spark, (dict(zip("kpv", row)) for row in values), "k INT, p STRING, v STRING"
    )


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = Table(Folder(spark, output), ["p"])
    table.overwrite(
        rows(
            spark,
            (1, "a/b=%", "old"),
            (2, "x", "old"),
            (3, "07", "old"),
            (4, None, "old"),
        )
    )
    unaffected_files = list(output.glob("p=07/*.parquet"))
    table.upsert(rows(spark, (1, "x", "new"), (4, None, "new"), (5, "c", "new")), ["k"])
    assert collect_sorted_rows(spark.read.parquet(str(output)).select(*"kpv")) == [
        (1, "x", "new"),
        (2, "x", "old"),
        (3, "07", "old"),
        (4, None, "new"),
        (5, "c", "new"),
    ]
    assert (
        list(output.glob("p=07/*.parquet")) == unaffected_files
        and len(list(output.glob("p=*"))) == 4
    )


@pytest.mark.parametrize("partitions_in_filter", [1000, 1])
def test_insert_new_skips_existing_keys(
    spark, output, monkeypatch, partitions_in_filter
):
    monkeypatch.setattr(
        "tidemark.sources.tables._PARTITIONS_IN_FILTER", partitions_in_filter
    )
    table = Table(Folder(spark, output), ["p"]).insert_new(
        rows(spark, (1, "a", "first")), ["k"]
    )
    table.insert_new(rows(spark, (1, "a", "again"), (2, "b", "second")), ["k"])
    assert collect_sorted_rows(read_result_table(spark, output)) == [
        (1, "a", "first"),
        (2, "b", "second"),
    ]


def test_replaced_files_are_archived_outside_table_directory(spark, output):
    table = Table(Folder(spark, output)).overwrite(rows(spark, (1, "a", "old")))
    (old_file,) = output.glob("*.parquet")
    table.overwrite(rows(spark))
    assert collect_sorted_rows(spark.read.parquet(str(output))) == []
    assert len(list((output.parent / "_replaced").rglob(old_file.name))) == 1


@pytest.mark.parametrize(("change", "n_renames"), [("replace", 6), ("append", 3)])
def test_next_write_recovers_from_failure_at_any_rename(
    spark, tmp_path, monkeypatch, change, n_renames
):
    old = [(1, "a", "old"), (2, "b", "old")]
    new = [(3, "a", "new"), (4, "b", "new")]
    move = Folder.move_to

    def write(table):
        return (
            table.upsert(rows(spark, *new), ["k"])
            if change == "replace"
            else table.append(rows(spark, *new), "b-1")
        )

    for fail_at in range(n_renames):
        table = Table(Folder(spark, tmp_path / str(fail_at)), ["p"]).overwrite(
            rows(spark, *old)
        )
        moves = iter([move] * fail_at)
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                Folder,
                "move_to",
                lambda source, target, moves=moves: next(moves)(source, target),
            )
            write(table)
        assert collect_sorted_rows(write(table).read()) == old + new


def test_publishing_existing_file_raises_write_conflict(spark, output):
    folder = Folder(spark, output)
    folder.publish_json("note.json", "first")
    with pytest.raises(WriteConflictError):
        folder.publish_json("note.json", "second")
    assert folder.read_json("note.json") == "first"


def test_latest_commit_is_found_for_any_log_length(spark, output):
    log = CommitLog(Folder(spark, output))
    assert log.latest() == (0, {})
    for version in range(1, 11):
        log.add(version, {"number": version})
        assert log.latest() == (version, {"number": version})


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a.txt": [f"line {i}" * (i % 4) for i in range(500)],
        "b.txt": ["x", "", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8-sig")
    actual = rows_by_key(
        read_numbered_lines(spark, Folder(spark, tmp_path).matches("*.txt")),
        "path",
        "line_no",
    )
    assert {
        (Path(path).name, line_no): row["line_text"]
        for (path, line_no), row in actual.items()
    } == {
        (name, line_no): line
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    }


def test_records_match_csv_module_with_malformed_quotes(
    spark, tmp_path, large_data_plans
):
    # Synthetic data: one file with deliberately misplaced quotes and one with an unterminated quote.
    text = "".join(random.Random(0).choices('ab,,""\n', k=1500)) + '\nx"\n'
    (tmp_path / "stray.csv").write_text(text)
    (tmp_path / "open.csv").write_text('"a\nb"\n"c\nd\n')
    records_df = join_quoted_lines(
        read_numbered_lines(spark, Folder(spark, tmp_path).matches("*.csv"))
    )
    actual = [(Path(path).stem, *rest) for path, *rest in sorted(records_df.collect())]
    assert actual[:3] == [("open", 0, '"a\nb"'), ("open", 1, '"c'), ("open", 2, "d")]
    parsed = [
        (record_no, next(csv.reader([record]))) for _, record_no, record in actual[3:]
    ]
    assert parsed == list(enumerate(csv.reader(io.StringIO(text))))


def test_quoted_newline_preserves_label_alignment(spark, tmp_path):
    tables = made_up.make_delivery(0, 12)
    tables["feature_lines"][2]["line_text"] = made_up.make_feature_line(
        occupation="two\nlines"
    )
    made_up.write_csv_files(tmp_path / "files", tables)
    ingested = rows_by_key(
        ingestion.ingest_deliveries(spark, tmp_path / "files"), "line_no"
    )
    labels = {
        line["line_no"]: line["line_text"][3:-1] for line in tables["target_lines"][1:]
    }
    assert {line_no: row["income"] for line_no, row in ingested.items()} == labels
    assert ingested[2]["occupation"] == "two\nlines"


def test_log_import_distinguishes_same_named_files_and_skips_imported_records(
    spark, tmp_path, output
):
    def import_log(folder, *ages):
        (tmp_path / folder).mkdir(exist_ok=True)
        records = [
            {"input": {"age": age}, "output": {"timestamp_utc": "2025-02-01T10:00:00Z"}}
            for age in ages
        ]
        (tmp_path / folder / "log.json").write_text(json.dumps(records))
        return sorted(
            row.age
            for row in ingestion.import_json_logs(
                spark, tmp_path / folder, output
            ).collect()
        )

    assert import_log("one server", 20) == [20]
    assert import_log("another", 30) == [20, 30]
    assert import_log("another", 30, 31) == [20, 30, 31]
    assert import_log("another", 40) == [20, 30, 31, 40]


def test_csv_file_ingestion_matches_line_table_ingestion(spark, tmp_path, output):
    for delivery_id in (3, 12):
        tables = made_up.make_delivery(delivery_id, 20, occupation='Fitter "B", senior')
        made_up.write_tables(tmp_path / "tables", **tables)
        made_up.write_csv_files(tmp_path / "files" / str(delivery_id), tables)
    made_up.write_csv_files(
        tmp_path / "files" / "13", {"feature_lines": tables["feature_lines"]}
    )
    made_up.write_csv_files(
        tmp_path / "files" / "14", {"target_lines": tables["target_lines"]}
    )
    ingested_df = ingestion.ingest_deliveries(spark, tmp_path / "files", output)
    assert_same_rows(ingested_df, run_sql(INGESTED_ROWS, tmp_path / "tables"))

    files = sorted(output.glob("delivery_reports/delivery_id=*/*.json"))
    reports = {
        file.parent.name.split("=")[1]: json.loads(file.read_text()) for file in files
    }
    statuses = {delivery: report["status"] for delivery, report in reports.items()}
    assert statuses == {
        "3": "success",
        "12": "success",
        "13": "no_targets_file",
        "14": "no_features_file",
    }
    assert [reports["3"][name] for name in ("rows", "columns", "target_classes")] == [
        20,
        14,
        ["<=50K", ">50K"],
    ]


def test_json_log_files_are_imported_or_quarantined(spark, tmp_path, output):
    # Synthetic data: a valid log and a deliberately truncated copy.
    log = json.dumps(
        [
            {
                "input": {"hours-per-week": 40},
                "output": {"timestamp_utc": "2025-02-01T10:00:00Z"},
            }
        ],
        indent=4,
    )
    (tmp_path / "whole.json").write_text(log)
    (tmp_path / "cut.json").write_text(log[:-3])
    assert [
        row.hours_per_week
        for row in ingestion.import_json_logs(spark, tmp_path, output).collect()
    ] == [40]
    assert [
        row.problem
        for row in read_result_table(spark, output / "quarantined_log_files").collect()
    ] == ["not_a_json_array"]


def test_errors_identify_missing_inputs_and_models(spark, tmp_path):
    with pytest.raises(MissingInputError, match="features.csv"):
        ingestion.ingest_deliveries(spark, tmp_path)
    with pytest.raises(MissingInputError, match="model_terms"):
        evaluation.evaluate_model(spark, tmp_path)
    data_dir = made_up.write_tables(tmp_path, model_terms=[], api_requests=[])
    with pytest.raises(MissingInputError, match="no stored model"):
        serving.score_requests(spark, data_dir)
    with pytest.raises(MissingInputError, match="No model has been published"):
        serving.score_requests(spark, data_dir, model_dir=data_dir)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_DIR) + "/"
    )


def test_cluster_without_shared_dir_raises_configuration_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)
