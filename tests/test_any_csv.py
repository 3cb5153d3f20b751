"""Tests for header-based CSV ingestion. All input files are synthetic."""

import csv
import json
import re
from collections import Counter, defaultdict

import pytest

from tests import made_up
from tests.support import (
    assert_same_rows,
    rows_by_key,
    collect_rows,
    run_sql,
    read_result_table,
)
from tidemark.functions.text import MISSING_TOKENS, WHITE_SPACE
from tidemark.plans.any_csv import ingest_any_csv
from tidemark.plans.ingestion import ingest_deliveries
from tidemark.plans.ingestion_sql import INGESTED_ROWS


def read_csv_files(data_dir: str, table_name: str) -> dict[int, dict[int, list[str]]]:
    files = defaultdict(dict)
    for line in collect_rows(run_sql(f"FROM {table_name}", data_dir)):
        files[line["delivery_id"]][line["line_no"]] = next(
            csv.reader([line["line_text"]])
        ) or [""]
    return files


def get_clean_field(fields: list[str], position: int) -> str | None:
    field = fields[position] if position < len(fields) else ""
    return None if field in MISSING_TOKENS else field.strip(WHITE_SPACE)


def get_data_columns(header: list[str]) -> list[tuple[int, str]]:
    return [
        (position, name)
        for position, name in enumerate(header)
        if name and not name.startswith("Unnamed")
    ]


def infer_typed_values(values: dict[int, str | None]) -> dict[int, tuple]:
    if all(re.fullmatch("-?[0-9]{1,18}", value or "") for value in values.values()):
        return {
            line: ("int64", int(value), None, None) for line, value in values.items()
        }
    if all(
        value is None or re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", value)
        for value in values.values()
    ):
        return {
            line: ("float64", None, value and float(value), None)
            for line, value in values.items()
        }
    return {line: ("object", None, None, value) for line, value in values.items()}


def brute_force_cells(data_dir: str) -> Counter:
    cells = Counter()
    target_files = read_csv_files(data_dir, "target_lines")
    for delivery, lines in read_csv_files(data_dir, "feature_lines").items():
        header, candidates = lines.pop(0, None), get_data_columns(
            target_files[delivery].pop(0, [])
        )
        target = [column for column in candidates if column[1] == "income"][
            :1
        ] or candidates
        if header is None or len(target) != 1:
            continue
        for position, name in get_data_columns(header):
            values = {
                line: get_clean_field(fields, position)
                for line, fields in lines.items()
                if len(fields) == len(header)
            }
            cells.update(
                (delivery, "features", line, position, name, *cell)
                for line, cell in infer_typed_values(values).items()
            )
        for line, fields in target_files[delivery].items():
            label = get_clean_field(fields, target[0][0])
            cells[
                delivery,
                "targets",
                line,
                *target[0],
                "object",
                None,
                None,
                label and label.replace(".", ""),
            ] += 1
    return cells


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_cells_match_csv_module(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert Counter(
        tuple(row.values()) for row in collect_rows(ingest_any_csv(spark, data_dir))
    ) == brute_force_cells(data_dir)


def test_reports_irregular_headers_and_rerun_with_new_schema(spark, tmp_path, output):
    def ingest_delivery(dir_name, delivery_id, feature_lines):
        targets = made_up.make_file_lines(delivery_id, ["pay", "a", "b.", "b"])
        tables = {
            "feature_lines": made_up.make_file_lines(delivery_id, feature_lines),
            "target_lines": targets,
        }
        cells_df = ingest_any_csv(
            spark, made_up.write_tables(tmp_path / dir_name, **tables), output
        )
        return {
            tuple(row)
            for row in cells_df.where("file = 'features'")
            .select("delivery_id", "column_name")
            .collect()
        }

    irregular_lines = [
        "x y,Unnamed: 1,X Y,line_no",
        "7,0,1.5,a",
        "007,1,1.50,a",
        "8,2,,b",
        "short",
    ]
    assert ingest_delivery("first", 1, irregular_lines) == {
        (1, "x y"),
        (1, "X Y"),
        (1, "line_no"),
    }
    (table_path,) = (output / "csv_rows").glob("features-*")
    expected_dtypes = [("x y", "bigint"), ("X Y.1", "double"), ("line_no.1", "string")]
    assert spark.read.parquet(str(table_path)).dtypes[1:-1] == expected_dtypes
    report = rows_by_key(
        read_result_table(spark, output / "csv_delivery_reports"), "delivery_id"
    )[1]
    metrics = [
        report[name]
        for name in (
            "rows",
            "columns",
            "duplicates_detected",
            "target_classes",
            "nulls_over_20",
        )
    ]
    assert metrics == [
        3,
        3,
        1,
        ["a", "b"],
        [{"feature": "X Y", "n_null": 1, "null_pct": 33.333}],
    ]
    assert [
        row.reason
        for row in read_result_table(spark, output / "csv_quarantined_lines").collect()
    ] == ["too_few_fields"]
    assert json.loads((output / "csv_ingestion_report.json").read_text())[
        "target_classes"
    ] == ["a", "b"]

    assert ingest_delivery("second", 2, ["z", "1"]) == {
        (1, "x y"),
        (1, "X Y"),
        (1, "line_no"),
        (2, "z"),
    }
    assert ingest_delivery("first again", 1, ["z", "2"]) == {(1, "z"), (2, "z")}
    assert read_result_table(spark, output / "csv_quarantined_lines").count() == 0


def test_ingests_reordered_columns_without_index_by_header(spark, tmp_path, output):
    tables = made_up.make_delivery(1, 20)
    expected = run_sql(
        INGESTED_ROWS, made_up.write_tables(tmp_path / "usual", **tables)
    )
    for line in tables["feature_lines"]:
        line["line_text"] = ",".join(line["line_text"].split(",")[:0:-1])
    tables["feature_lines"] += made_up.make_file_lines(2, ["age,sex", "40,a"])
    data_dir = made_up.write_tables(tmp_path / "reordered", **tables)
    assert_same_rows(
        ingest_deliveries(spark, data_dir, output, by_header=True), expected
    )
    assert [
        row.reason
        for row in read_result_table(spark, output / "quarantined_lines").collect()
    ] == ["missing_column"]
