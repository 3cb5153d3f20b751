"""The input contract for scoring requests: every feature must be present, correctly typed and within range."""

from pyspark.sql import DataFrame

from tidemark.functions import documents
from tidemark.functions.sql import (
    exprs,
    literal,
    evaluate_once,
    quote_identifier,
    quote_identifiers,
)
from tidemark.spec import DatasetSpec, hyphenated

ENVELOPE_COLUMNS = ["request_id", "caller_id", "received_at"]


def validate_requests(requests: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse each JSON body into typed features, and add ``accepted``, ``malformed`` and ``violations``.

    A violation is a (field, rule) pair. Only rejected requests keep their body. An invalid body never fails the job.

    Fields are first parsed as strings, which is fast but cannot distinguish a missing key from a null, or 5 from "5".
    The few bodies where that matters are parsed again as VARIANT.
    """
    range_checks = {
        name: f"{quote_identifier(name)} BETWEEN {low} AND {high}"
        for name, (low, high) in spec.ranges.items()
    }

    def build_parse_expr(field_type: str, body_column: str = "body") -> str:
        fields = ", ".join(
            f"{name} {field_type}" for name in quote_identifiers(spec.features)
        )
        return documents.parse_strict_json(body_column, f"STRUCT<{fields}>")

    def build_violation_expr(name: str) -> str:
        field = quote_identifier(name)
        type_mismatch = (
            f"{field} IS NULL"
            if name in spec.numeric
            else f"schema_of_variant(sent.{field}) != 'STRING'"
        )
        return f"""
            CASE WHEN text.{field} IS NULL THEN if(sent.{field} IS NULL, 'missing', 'null')
                 WHEN {type_mismatch} THEN 'type'
                 WHEN NOT {range_checks.get(name, "true")} THEN 'range' END"""

    string_exprs = {name: f"text.{quote_identifier(name)}" for name in spec.features}
    typed_exprs = string_exprs | {
        name: documents.parse_bigint(string_exprs[name]) for name in spec.numeric
    }
    fast_path_check = " AND ".join(
        [
            *(f"{name} IS NOT NULL" for name in quote_identifiers(spec.features)),
            *(
                f"NOT {documents.may_be_non_string(name)}"
                for name in quote_identifiers(spec.text)
            ),
            *range_checks.values(),
        ]
    )
    feature_exprs = ", ".join(
        f"{typed_exprs[name]} AS {quote_identifier(name)}" for name in spec.features
    )
    field_checks = ", ".join(
        f"struct({literal(name)} AS field, {build_violation_expr(name)} AS rule)"
        for name in spec.features
    )
    malformed_violations = "array(struct('body' AS field, 'malformed' AS rule))"
    slow_path_violations = f"""
        transform(array({build_parse_expr("VARIANT")}), sent ->
            if(sent IS NULL, {malformed_violations}, filter(array({field_checks}), check -> check.rule IS NOT NULL)))[0]"""
    return (
        requests.selectExpr(
            *ENVELOPE_COLUMNS,
            "body",
            f"{evaluate_once(documents.quote_non_integers('body'))} AS exact",
        )
        .selectExpr(
            *ENVELOPE_COLUMNS,
            "body",
            f"{evaluate_once(build_parse_expr('STRING', 'exact'))} AS text",
        )
        .selectExpr("*", f"inline(array(struct({feature_exprs})))")
        .selectExpr("*", f"{evaluate_once(fast_path_check)} AS plainly_valid")
        .selectExpr(
            "*",
            f"{evaluate_once(f'if(plainly_valid, array(), {slow_path_violations})')} AS violations",
        )
        .selectExpr(
            *ENVELOPE_COLUMNS,
            *quote_identifiers(spec.features),
            "size(violations) = 0 AS accepted",
            "get(violations, 0).rule <=> 'malformed' AS malformed",
            "violations",
            "if(accepted, NULL, body) AS body",
        )
    )


def select_accepted_rows(
    validated: DataFrame, spec: DatasetSpec, deduplicate: bool = True
) -> DataFrame:
    """Return valid requests with their typed features, deduplicated by default."""
    accepted = validated.where("accepted").selectExpr(
        *ENVELOPE_COLUMNS, *quote_identifiers(spec.features)
    )
    return accepted.distinct() if deduplicate else accepted


def select_rejected_rows(validated: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Return invalid requests with their original body and violations, deduplicated by default."""
    rejected = validated.where("NOT accepted").selectExpr(
        *ENVELOPE_COLUMNS, "body", "violations"
    )
    return rejected.distinct() if deduplicate else rejected


def compute_rejection_rates(validated: DataFrame) -> DataFrame:
    """Compute total, rejected and malformed request counts, rejection rate and last rejection time per caller."""
    return (
        validated.select(*ENVELOPE_COLUMNS, "accepted", "malformed")
        .distinct()
        .groupBy("caller_id")
        .agg(
            *exprs(
                "count(*) AS n_requests",
                "count_if(NOT accepted) AS n_rejected",
                "count_if(malformed) AS n_malformed",
                "count_if(NOT accepted) / count(*) AS rejection_rate",
                "max(if(accepted, NULL, received_at)) AS last_rejected_at",
            )
        )
    )


def as_log_records(scored: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Nest scored requests into ``input`` and ``output`` structs. ``input`` uses the training files' column names."""
    input_fields = ", ".join(
        f"{quote_identifier(name)} AS {quote_identifier(hyphenated(name))}"
        for name in spec.features
    )
    return scored.selectExpr(
        *ENVELOPE_COLUMNS,
        "model_id",
        f"struct({input_fields}) AS input",
        "struct(prediction, probability, current_timestamp() AS timestamp_utc) AS output",
    )


def as_prediction_log(records: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Convert nested log records to the schema the monitoring jobs read, keeping received_at and model_id."""
    input_fields = ", ".join(
        f"input.{quote_identifier(hyphenated(name))} AS {quote_identifier(name)}"
        for name in spec.features
    )
    return records.selectExpr(
        *ENVELOPE_COLUMNS,
        "model_id",
        "output.timestamp_utc AS predicted_at",
        "output.timestamp_utc AS logged_at",
        f"struct({input_fields}) AS inputs",
        "output.prediction",
        "output.probability",
    )
