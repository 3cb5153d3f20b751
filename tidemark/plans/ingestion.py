"""Jobs that ingest delivered CSV files and legacy JSON logs into typed tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, literal
from tidemark.functions.text import MISSING_TOKENS
from tidemark.functions.times import utc_now
from tidemark.operators import deliveries, logs, rules
from tidemark.operators.deliveries import DELIVERY_KEY, LINE_KEY
from tidemark.operators.lookups import Lookup
from tidemark.plans.classes import (
    as_ingestion_entries,
    write_class_distribution,
    write_class_counts_by_delivery,
)
from tidemark.session import run_concurrently, materialize
from tidemark.sources.files import CSV_FILES, read_lines, read_log_files
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.ingested import IngestedTables
from tidemark.sources.tables import Table
from tidemark.spec import INCOME


def ingest_into(
    folder: Folder,
    data_dir: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    by_header: bool = False,
) -> IngestedTables:
    """Ingest the deliveries in ``data_dir`` into ``folder``, replacing any existing output for those deliveries."""
    spark = folder.spark
    tables = IngestedTables(folder)
    feature_lines = read_lines(spark, data_dir, "feature_lines")
    target_lines = read_lines(spark, data_dir, "target_lines", required=False)

    def parse_features() -> DataFrame:
        return materialize(
            deliveries.parse_feature_lines(
                feature_lines, INCOME, missing_tokens, by_header
            )
        )

    def parse_targets() -> tuple[Lookup, DataFrame]:
        columns = deliveries.find_target_columns(target_lines, INCOME)
        lines = deliveries.parse_target_lines(
            target_lines, columns, INCOME, missing_tokens
        )
        return columns, materialize(
            lines.where("target_column IS NOT NULL").select(*LINE_KEY, INCOME.target)
        )

    parsed, (target_columns, labels) = run_concurrently(
        spark, parse_features, parse_targets
    )
    features = target_columns.attach(deliveries.select_valid_rows(parsed), "semi")
    delivery_ids = feature_lines.select(DELIVERY_KEY).union(
        target_lines.select(DELIVERY_KEY)
    )

    def write_reports() -> None:
        counts = materialize(rules.count_classes(labels, INCOME.target, DELIVERY_KEY))
        file_stats, class_counts, class_distribution = run_concurrently(
            spark,
            lambda: materialize(deliveries.summarize_feature_files(parsed, INCOME)),
            lambda: write_class_counts_by_delivery(
                counts, folder / "delivery_classes", delivery_ids
            ),
            lambda: write_class_distribution(counts, folder / "ingestion_classes"),
        )
        reports = materialize(
            _build_delivery_reports(
                file_stats, target_lines, target_columns.facts, class_counts
            )
        )
        summary, _ = run_concurrently(
            spark,
            lambda: _build_summary_report(reports),
            lambda: tables.reports.upsert(reports, DELIVERY_KEY),
        )
        folder.write_report(
            "ingestion_report", summary | as_ingestion_entries(class_distribution)
        )

    run_concurrently(
        spark,
        lambda: tables.features.upsert(features, DELIVERY_KEY, delivery_ids),
        lambda: tables.targets.upsert(labels, DELIVERY_KEY, delivery_ids),
        lambda: tables.quarantine.upsert(
            deliveries.select_invalid_lines(parsed), DELIVERY_KEY, delivery_ids
        ),
        write_reports,
    )
    return tables


def _build_summary_report(reports: DataFrame) -> dict[str, Any]:
    metrics = ("rows", "duplicates_detected", "quarantined_lines")
    sum_exprs = [f"sum({name}) AS {name}" for name in metrics]
    sum_exprs += [
        f"sum(null_values_per_column[{literal(name)}]) AS {name}"
        for name in INCOME.features
    ]
    aggregated = reports.groupBy("status").agg(*exprs("count(*) AS n", *sum_exprs))
    by_status = {row.status: row.asDict() for row in aggregated.collect()}
    ingested = by_status.get("success", {})
    return {
        "status": "success" if ingested else "failed",
        "deliveries": {status: totals["n"] for status, totals in by_status.items()},
        "columns": len(INCOME.features),
        **{name: ingested.get(name, 0) for name in metrics},
        "null_values_per_column": {
            name: ingested[name] for name in INCOME.features if ingested.get(name)
        },
    }


def _build_delivery_reports(
    file_stats: DataFrame,
    target_lines: DataFrame,
    target_columns: DataFrame,
    class_counts: DataFrame,
) -> DataFrame:
    return (
        file_stats.join(
            target_lines.groupBy(DELIVERY_KEY).agg(
                *exprs("count(*) AS n_target_lines")
            ),
            DELIVERY_KEY,
            "full",
        )
        .join(target_columns, DELIVERY_KEY, "left")
        .join(class_counts, DELIVERY_KEY, "left")
        .selectExpr(
            "delivery_id",
            f"{literal(utc_now())} AS timestamp_utc",
            """CASE WHEN n_lines IS NULL THEN 'no_features_file'
                    WHEN n_target_lines IS NULL THEN 'no_targets_file'
                    WHEN target_column IS NULL THEN 'no_target_column' ELSE 'success' END AS status""",
            "nvl(n_rows, 0) AS rows",
            f"{len(INCOME.features)} AS columns",
            "nvl(duplicates, 0) AS duplicates_detected",
            "nvl(nulls, map()) AS null_values_per_column",
            "target_column",
            "if(n_classes IS NULL, array(), classes) AS target_classes",
            "nvl(n_classes, 0) AS n_target_classes",
            "nvl(n_quarantined, 0) AS quarantined_lines",
            "nvl(n_lines, 0) AS feature_lines",
            "nvl(n_target_lines, 0) AS target_lines",
        )
    )


def validate_ingested_deliveries(
    tables: IngestedTables, df: DataFrame, subset: Lookup | None = None
) -> DataFrame:
    """Run the data quality rules on each delivery, optionally limited to ``subset``, and upsert the results."""
    file_stats = tables.reports.read().selectExpr(
        "delivery_id",
        "if(status = 'success', rows, 0) AS n_rows",
        "feature_lines != target_lines AS row_mismatch",
    )
    if subset:
        file_stats = subset.attach(file_stats, "semi")
        df = subset.narrow(df)
    counts = rules.count_classes(df, INCOME.target, DELIVERY_KEY)
    results = rules.validate_batches(file_stats, df, counts, INCOME, "delivery_id")
    return tables.verdicts.upsert(
        results.select("delivery_id", *rules.VALIDATION_RESULT_COLUMNS), DELIVERY_KEY
    ).read()


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    also_missing: Sequence[str] = (),
    by_header: bool = False,
) -> DataFrame:
    """Parse delivered features and targets files into clean, typed, labelled rows.

    Writes features, targets, quarantined lines and a JSON report per delivery. A rerun replaces a delivery's output,
    and revalidates it if the folder has validation results. A delivery with a missing file or target column yields no
    rows, and its report gives the reason. ``also_missing`` lists additional null tokens, such as '?'. Features are
    read by position after a leading index column, or by name if ``by_header`` is set.
    """
    tables = ingest_into(
        resolve_output_folder(spark, output_dir),
        data_dir,
        (*MISSING_TOKENS, *also_missing),
        by_header,
    )
    if tables.verdicts.exists:
        key_dfs = (
            read_lines(spark, data_dir, name, required=False).select(DELIVERY_KEY)
            for name in CSV_FILES
        )
        validate_ingested_deliveries(
            tables,
            tables.rows(),
            Lookup(DataFrame.union(*key_dfs).distinct(), DELIVERY_KEY),
        )
    return tables.rows()


def ingestion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each features file's valid rows, invalid lines, duplicates and nulls without ingesting it."""
    parsed = deliveries.parse_feature_lines(
        read_lines(spark, data_dir, "feature_lines"), INCOME
    )
    summaries = materialize(deliveries.summarize_feature_files(parsed, INCOME))
    reports = Table(
        resolve_output_folder(spark, output_dir) / "feature_file_reports",
        DELIVERY_KEY,
        "json",
    )
    reports.upsert(
        summaries.selectExpr(f"{literal(utc_now())} AS timestamp_utc", "*"),
        DELIVERY_KEY,
    )
    return summaries.selectExpr(
        "delivery_id",
        "n_rows",
        "n_quarantined",
        "duplicates",
        "transform(map_entries(nulls), entry -> concat(entry.key, '=', entry.value)) AS null_counts",
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each features file's column names and types from all its lines, and flag unnamed index columns."""
    return deliveries.infer_column_types(read_lines(spark, data_dir, "feature_lines"))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid feature lines with their rejection reason so that the sender can fix them.

    A rerun replaces a delivery's entries, and clears them once it has no invalid lines.
    """
    lines = read_lines(spark, data_dir, "feature_lines")
    invalid = deliveries.select_invalid_lines(
        deliveries.parse_feature_lines(lines, INCOME)
    )
    return (
        IngestedTables(resolve_output_folder(spark, output_dir))
        .quarantine.upsert(invalid, DELIVERY_KEY, lines)
        .read()
    )


def normalize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each targets file's target column and normalize its labels."""
    lines = read_lines(spark, data_dir, "target_lines")
    return deliveries.parse_target_lines(
        lines, deliveries.find_target_columns(lines, INCOME), INCOME
    )


def imported_predictions_table(folder: Folder) -> Table:
    return Table(folder / "imported_predictions", ["day"])


def parse_and_quarantine_logs(log_files: DataFrame, folder: Folder) -> DataFrame:
    """Parse JSON logs into typed records, listing unparseable files in a quarantine table."""
    parsed = materialize(logs.parse_log_files(log_files, INCOME))
    invalid_files = parsed.where("problem IS NOT NULL").select("file_id", "problem")
    Table(folder / "quarantined_log_files").upsert(
        invalid_files, ["file_id"], log_files
    )
    return parsed.where("problem IS NULL").drop("problem")


def import_json_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten prediction logs stored as JSON arrays into a typed table partitioned by day.

    Unparseable files are listed in a quarantine table. Previously imported records are skipped.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = parse_and_quarantine_logs(
        read_log_files(spark, data_dir), folder
    ).selectExpr("*", logs.DAY_EXPR)
    return (
        imported_predictions_table(folder)
        .insert_new(records, ["file_id", "position"])
        .read()
        .drop("day")
    )
