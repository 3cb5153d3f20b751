"""Helpers for safely embedding identifiers and literals in Spark SQL strings."""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

# The dollar sign is escaped because Spark substitutes ${...} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can contain hyphens, dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(value: str | bool | int | float | date | None) -> str:
    """Format a value as a SQL literal. Floats keep their full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[Any]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def collection_literal(value: Any, data_type: str) -> str:
    """Encode a list or dictionary as a single expression that the optimizer constant-folds into a literal."""
    return f"from_json({literal(json.dumps(value, default=str))}, {literal(data_type)})"


def array_of(items: Iterable[str], element_type: str) -> str:
    """Build an array expression that has the given element type even when it is empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row. The conditions must not evaluate to null."""
    return " + ".join(f"int({condition})" for condition in conditions) or "0"


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression once per row.

    Predicate pushdown inlines a projected expression into every pushed filter, but Catalyst never pushes a filter
    below the generator that produces its input. Use at most once per ``select``, as a top-level expression.
    """
    return f"explode(array({expression}))"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods that do not accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that can be evaluated without a Python worker. Missing keys become null."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(list(rows), default=str)
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
