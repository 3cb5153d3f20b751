"""Read prediction logs from the nested table, which may contain duplicate requests, and from whole-file JSON."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tidemark.functions import documents
from tidemark.functions.sql import (
    literal,
    evaluate_once,
    quote_identifier,
    quote_identifiers,
)
from tidemark.functions.times import iso_utc, utc_day, utc_week
from tidemark.spec import DatasetSpec, hyphenated

DAY_EXPR = f"{utc_day('predicted_at')} AS day"
WEEK_EXPR = f"{utc_week('predicted_at')} AS week_start"
LATE_EXPR = (
    "unix_micros(logged_at) - unix_micros(predicted_at) > 3600 * 1000000L AS late"
)
VALID_PROBABILITY = "probability BETWEEN 0 AND 1"


def filter_date_range(
    log_df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter predictions to an inclusive range of UTC dates, in a form that supports predicate pushdown."""

    def to_utc_midnight(day: date) -> str:
        return f"TIMESTAMP'{day.isoformat()}T00:00:00Z'"

    filtered_df = log_df.where(f"predicted_at >= {to_utc_midnight(start_date)}")
    return (
        filtered_df.where(f"predicted_at < {to_utc_midnight(end_date + timedelta(1))}")
        if end_date
        else filtered_df
    )


def select_with_inputs(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select request_id and the given expressions, which may reference log columns and input features."""
    return log_df.select("*", "inputs.*").selectExpr("request_id", *columns)


def deduplicate_requests(
    log_df: DataFrame,
    *columns: str,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per request, with the given expressions over the log's columns and input features.

    Rows sharing a request_id are exact duplicates, so only the selected columns are shuffled, after map-side
    deduplication. ``gather`` applies a repartition the caller already needs, by a subset of those columns. It also
    co-locates duplicates, so no separate shuffle is required.
    """
    selected_df = select_with_inputs(log_df, *columns)
    return (gather(selected_df) if gather else selected_df).distinct()


def get_scored_requests(
    log_df: DataFrame, spec: DatasetSpec, *columns: str
) -> DataFrame:
    """Return requests with a valid confidence, converted to ``score``, the probability of the positive class."""
    score_expr = f"if(prediction = {literal(spec.positive)}, probability, 1 - probability) AS score"
    return deduplicate_requests(log_df.where(VALID_PROBABILITY), score_expr, *columns)


def as_json_records(log_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return one row per request, with its day and the ``input`` and ``output`` structs of the JSON log format."""
    input_fields = ", ".join(
        f"{quote_identifier(name)} AS {quote_identifier(hyphenated(name))}"
        for name in spec.features
    )
    return deduplicate_requests(
        log_df,
        "predicted_at",
        "prediction",
        "probability",
        *quote_identifiers(spec.features),
    ).selectExpr(
        "request_id",
        f"struct({input_fields}) AS input",
        f"struct(prediction, probability, {iso_utc('predicted_at')} AS timestamp_utc) AS output",
        DAY_EXPR,
    )


def as_prediction_log(imported_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Convert JSON log records to the schema the monitoring jobs read, treating each record as a separate request."""
    return imported_df.selectExpr(
        "xxhash64(file_id, position) AS request_id",
        "predicted_at",
        f"struct({', '.join(quote_identifiers(spec.features))}) AS inputs",
        "prediction",
        "probability",
    )


def parse_log_files(files_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse each (file_id, json_text) into one typed row per record, or one row with a ``problem`` if it is unreadable.

    Values are read as strings first, so a malformed value affects only its own column.
    """
    input_fields = ", ".join(
        f"{quote_identifier(hyphenated(name))} STRING" for name in spec.features
    )
    output_fields = "prediction STRING, probability STRING, timestamp_utc STRING"
    record_schema = (
        f"STRUCT<input STRUCT<{input_fields}>, output STRUCT<{output_fields}>>"
    )
    records_expr = documents.parse_strict_json("json_text", f"ARRAY<{record_schema}>")
    elements_expr = documents.parse_strict_json("json_text", "ARRAY<STRING>")
    fallback_expr = f"transform({elements_expr}, element -> from_json(element, {literal(record_schema)}))"

    def build_feature_expr(name: str) -> str:
        field_path = f"record.input.{quote_identifier(hyphenated(name))}"
        return f"{documents.parse_bigint(field_path) if name in spec.numeric else field_path} AS {quote_identifier(name)}"

    return (
        files_df.selectExpr(
            "file_id",
            f"{evaluate_once(documents.quote_non_integers('json_text'))} AS json_text",
        )
        .selectExpr(
            "file_id",
            "json_text IS NULL AS is_null",
            f"{evaluate_once(f'coalesce({records_expr}, {fallback_expr})')} AS records",
        )
        .selectExpr(
            "file_id",
            "records",
            evaluate_once(
                "CASE WHEN is_null THEN 'null_document' WHEN records IS NULL THEN 'not_a_json_array' END"
            )
            + " AS problem",
        )
        .selectExpr(
            "file_id", "problem", "posexplode_outer(records) AS (position, record)"
        )
        .where("position IS NOT NULL OR problem IS NOT NULL")
        .selectExpr(
            "file_id",
            "position",
            *map(build_feature_expr, spec.features),
            "record.output.prediction",
            f"{documents.parse_double('record.output.probability')} AS probability",
            f"{documents.parse_timestamp('record.output.timestamp_utc')} AS predicted_at",
            "problem",
        )
    )
