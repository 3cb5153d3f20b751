"""Helpers for comparing results and running DuckDB reference queries."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the keys are unique."""
    rows = collect_rows(result)
    indexed_rows = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(indexed_rows) == len(rows)
    return indexed_rows


def read_result_table(spark, path) -> DataFrame:
    """Read a result table with the standard Spark reader, using its stored schema."""
    schema = StructType.fromJson(json.loads((Path(path) / "_schema").read_text()))
    file_format = "json" if any(Path(path).rglob("part-*.json")) else "parquet"
    return spark.read.load(str(path), file_format, schema).select(
        *(f"`{name}`" for name in schema.names)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Floats use a tolerance and are not sort keys."""
    assert actual.columns == expected.schema.names

    def collect_sorted_rows(result) -> list[list]:
        rows = (list(row.values()) for row in collect_rows(result))
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float | list)
            ],
        )

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first:\n{differences[0][0]}\n{differences[0][1]}"
    assert len(actual_rows) == len(expected_rows)
