"""Data validation jobs that apply quality rules to decide whether data is fit for training."""

from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.errors import QualityGateError
from tidemark.functions.sql import exprs, literal_rows
from tidemark.functions.stats import percent
from tidemark.operators import labels, profile, rules
from tidemark.operators.lookups import Lookup
from tidemark.plans.classes import write_class_distribution
from tidemark.plans.ingestion import ingest_into, validate_ingested_deliveries
from tidemark.plans.labelling import read_features_and_targets
from tidemark.session import run_concurrently, materialize
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME, DatasetSpec

_VALIDATION_STATS_SCHEMA = "row_mismatch BOOLEAN, max_null_pct DOUBLE, min_share DOUBLE, classes_as_expected BOOLEAN"


def _profile_target(
    targets: DataFrame, spec: DatasetSpec, folder: Folder
) -> tuple[Row, dict[str, Any]]:
    counts = materialize(rules.count_classes(targets, spec.target))
    return rules.compute_class_balance(counts, spec).first(), write_class_distribution(
        counts, folder / "validation_classes"
    )


def build_validation_report(
    features: DataFrame, targets: DataFrame, spec: DatasetSpec, folder: Folder
) -> dict[str, Any]:
    """Profile the features and target, apply the quality rules, then write and return the validation report."""
    spark, features = features.sparkSession, features.select(*spec.features)
    null_pct_expr = f"{percent('n_null', '(n + n_null)')} AS null_pct"
    profiles, n_duplicates, n_targets, (balance, class_report) = run_concurrently(
        spark,
        lambda: profile.profile_columns(features)
        .selectExpr("*", null_pct_expr)
        .collect(),
        lambda: profile.count_duplicates(features, spec.features),
        targets.count,
        lambda: _profile_target(targets, spec, folder),
    )
    profiles.sort(key=lambda column: spec.features.index(column.feature))
    n_rows = profiles[0].n + profiles[0].n_null
    null_pcts = {
        column.feature: column.null_pct for column in profiles if column.null_pct
    }
    stats = balance.asDict() | {
        "row_mismatch": n_rows != n_targets,
        "max_null_pct": max(null_pcts.values(), default=0),
    }
    result = rules.apply_rules(
        literal_rows(spark, [stats], _VALIDATION_STATS_SCHEMA)
    ).first()
    messages = {rule.name: rule.explain(null_pcts) for rule in rules.RULES}
    null_counts = {
        column.feature: column.n_null for column in profiles if column.n_null
    }
    report = {
        "status": "success" if result.passed else "failed",
        "errors": [messages[name] for name in result.errors],
        "warnings": [messages[name] for name in result.warnings],
        "quality_score_over_100": result.score,
        "structure": {
            "rows": n_rows,
            "targets": n_targets,
            "columns": len(profiles),
            "dtypes": dict(features.dtypes),
        },
        "quality": {
            "null_percentage": null_pcts,
            "null_counts": null_counts,
            "duplicates": n_duplicates,
        },
        "statistics": {
            "numeric": {
                c.feature: {
                    "min": c.min_value,
                    "max": c.max_value,
                    "mean": c.mean,
                    "outliers": c.outliers,
                }
                for c in profiles
                if c.kind == "numeric"
            },
            "categorical": {
                c.feature: {"cardinality": c.cardinality, "rare": c.rare}
                for c in profiles
                if c.kind == "text"
            },
        },
        "target_analysis": {
            **class_report,
            "imbalance_ratio": balance.imbalance_ratio,
            "entropy": balance.entropy,
        },
    }
    folder.write_report("validation_report", report)
    return report


def _extract_report_metrics(
    report: dict[str, Any],
) -> dict[str, dict[str, float | None]]:
    """Return a validation report's metrics, keyed by subject and metric name."""
    n_rows = report["structure"]["rows"]
    quality = report["quality"]
    target = report["target_analysis"]
    metrics = {
        feature: {
            "null_pct": quality["null_percentage"].get(feature, 0 if n_rows else None),
            **stats,
        }
        for stats_by_feature in report["statistics"].values()
        for feature, stats in stats_by_feature.items()
    }
    metrics[INCOME.target] = {
        "imbalance_ratio": target["imbalance_ratio"],
        "entropy": target["entropy"],
    }
    metrics["table"] = {
        "rows": n_rows,
        "duplicates": quality["duplicates"],
        "warnings": len(report["warnings"]),
        "errors": len(report["errors"]),
        "score": report["quality_score_over_100"],
        "passed": int(not report["errors"]),
    }
    return metrics


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Profile the features and targets, apply the quality rules, and compute a score and pass/fail status.

    Returns (subject, metric, value) rows whether or not validation passes. With ``enforce`` (the CLI default),
    a failed quality gate raises ``QualityGateError`` instead, after the JSON report has been written.
    """
    folder = resolve_output_folder(spark, output_dir)
    report = build_validation_report(
        *read_features_and_targets(spark, data_dir), INCOME, folder
    )
    if enforce and report["errors"]:
        raise QualityGateError(
            f"Validation failed; see {folder.path}. " + " ".join(report["errors"])
        )
    rows = (
        {"subject": subject, "metric": metric, "value": value}
        for subject, metrics in _extract_report_metrics(report).items()
        for metric, value in metrics.items()
    )
    return literal_rows(spark, rows, "subject STRING, metric STRING, value DOUBLE")


def validate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the files and validate each delivery separately, so its sender knows if it will be used for training."""
    tables = ingest_into(resolve_output_folder(spark, output_dir), data_dir)
    return validate_ingested_deliveries(tables, tables.rows())


def load_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each load separately, then promote the loads that pass and quarantine the rest.

    Validation results are written before any data rows. A rerun replaces a load's result and its rows in both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    load_key = ["load_date"]
    features, targets = read_features_and_targets(spark, data_dir)
    joined_df = labels.join_targets(
        features, targets.selectExpr("*", "true AS paired"), "row_id", "left"
    )
    counts = materialize(
        joined_df.groupBy("load_date", INCOME.target, "paired").agg(
            *exprs("count(*) AS n")
        )
    )
    load_stats = counts.groupBy(load_key).agg(
        *exprs("sum(n) AS n_rows", "bool_or(paired IS NULL) AS row_mismatch")
    )
    results_df = rules.validate_batches(
        load_stats, features, counts.where("income IS NOT NULL"), INCOME, "load_date"
    )
    results_lookup = Lookup(
        results_df.select("load_date", *rules.VALIDATION_RESULT_COLUMNS), load_key
    )
    Table(folder / "load_verdicts").upsert(results_lookup.facts, load_key)

    def upsert_loads(condition: str, table_name: str) -> None:
        filtered_df = (
            results_lookup.attach(features).where(condition).select(features.columns)
        )
        filtered_df = labels.join_targets(filtered_df, targets, "row_id", "left")
        Table(folder / table_name, load_key).upsert(
            filtered_df, load_key, results_lookup.facts
        )

    run_concurrently(
        spark,
        lambda: upsert_loads("passed", "validated_rows"),
        lambda: upsert_loads("NOT passed", "quarantined_rows"),
    )
    return results_lookup.facts
