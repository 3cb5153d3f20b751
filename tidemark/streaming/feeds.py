"""Append-only streaming jobs for feature deliveries, scoring requests, the audit log and late-arriving outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import deliveries, labels, logs
from tidemark.plans.serving import ScoringService
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import (
    FEATURE_COLUMNS_DDL,
    ensure_min_partitions,
    stream_table,
)
from tidemark.sources.folders import resolve_output_folder
from tidemark.sources.ingested import IngestedTables
from tidemark.sources.models import load_active_model
from tidemark.sources.tables import Table
from tidemark.spec import INCOME
from tidemark.streaming.runner import FILES_PER_BATCH, deduplicate_requests, run_stream

# Maximum delay between a prediction and its reported outcome for the two to be joined.
OUTCOME_DAYS = 14


def stream_ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse incoming feature lines, appending valid rows to the features table and quarantining invalid lines."""
    folder = resolve_output_folder(spark, output_dir)
    tables = IngestedTables(folder)

    def ingest_batch(lines: DataFrame, batch_name: str) -> None:
        parsed = materialize(
            deliveries.parse_feature_lines(ensure_min_partitions(lines), INCOME)
        )
        run_concurrently(
            spark,
            lambda: tables.features.append(
                deliveries.select_valid_rows(parsed), batch_name
            ),
            lambda: tables.quarantine.append(
                deliveries.select_invalid_lines(parsed), batch_name
            ),
        )

    run_stream(
        stream_table(spark, data_dir, "feature_lines", files_per_batch),
        ingest_batch,
        folder,
        "ingest",
        interval,
    )
    return tables.features.read_as(
        f"delivery_id BIGINT, line_no BIGINT, {FEATURE_COLUMNS_DDL}"
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate, score and log each request exactly once, using the latest model as of stream startup."""
    folder = resolve_output_folder(spark, output_dir)
    service = ScoringService(folder, has_copies=False)
    model = load_active_model(spark, data_dir, model_dir, INCOME)
    requests = deduplicate_requests(
        stream_table(spark, data_dir, "api_requests", files_per_batch)
    )
    run_stream(
        requests,
        lambda batch, batch_name: service.answer(batch, model, batch_name),
        folder,
        "scoring",
        interval,
        reads_once=True,
    )
    return service.predictions().select(
        "request_id", "received_at", "inputs.*", "prediction", "probability"
    )


def stream_dedup_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate the at-least-once prediction feed into a flat audit table, flagging late records."""
    folder = resolve_output_folder(spark, output_dir)
    audit_table = Table(folder / "audit_log", ["day"])
    columns = [
        "caller_id",
        "predicted_at",
        *INCOME.features,
        "prediction",
        "probability",
        logs.LATE_EXPR,
        logs.DAY_EXPR,
    ]
    log = stream_table(spark, data_dir, "prediction_log", files_per_batch)
    run_stream(
        deduplicate_requests(logs.select_with_inputs(log, *columns)),
        audit_table.append,
        folder,
        "audit",
        interval,
    )
    return audit_table.read_as(
        f"request_id BIGINT, caller_id BIGINT, predicted_at TIMESTAMP, {FEATURE_COLUMNS_DDL}, "
        "prediction STRING, probability DOUBLE, late BOOLEAN"
    )


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join each prediction to the ground-truth incomes reported within two weeks of it, for live evaluation.

    Both sides are buffered in the state store, so they can arrive in either order and arbitrarily late.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = Table(folder / "prediction_outcomes")
    log, outcomes = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("prediction_log", "outcomes")
    )
    max_delay_micros = timedelta(OUTCOME_DAYS) // timedelta(microseconds=1)
    joined = (
        labels.get_valid_reports(outcomes, INCOME)
        .join(
            deduplicate_requests(
                log.select("request_id", "predicted_at", "prediction")
            ),
            "request_id",
        )
        .where(
            f"unix_micros(reported_at) - unix_micros(predicted_at) BETWEEN 0 AND {max_delay_micros}"
        )
        .selectExpr("*", "prediction = income AS correct")
    )
    run_stream(joined, table.append, folder, "pairing", interval)
    return table.read_as(
        "request_id BIGINT, reported_at TIMESTAMP, income STRING, "
        "predicted_at TIMESTAMP, prediction STRING, correct BOOLEAN"
    )
