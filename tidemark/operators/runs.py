"""Operations on training run artifacts: (model_name, run_id, artifact, written_at, payload)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions import documents
from tidemark.functions.sql import exprs, literal, literals, evaluate_once
from tidemark.operators.running import running_maxima
from tidemark.session import materialize, stage

RUN_KEY = ["model_name", "run_id"]

# Artifacts required to register a run, in the order they are checked.
REQUIRED_ARTIFACTS = (
    "preprocessor",
    "training_metrics",
    "training_metadata",
    "feature_engineering_metadata",
    "validation_report",
    "ingestion_report",
)
OPTIONAL_ARTIFACTS = ("evaluation_metrics",)
RUN_METADATA = "run_metadata"

TRACKED_METRICS = ("accuracy", "precision", "recall", "f1_score")
_MATRIX_CELLS = {"tn": "$[0][0]", "fp": "$[0][1]", "fn": "$[1][0]", "tp": "$[1][1]"}
_IS_REQUIRED = f"artifact IN ({literals(REQUIRED_ARTIFACTS)})"


def get_latest_artifacts(artifacts: DataFrame) -> DataFrame:
    """Return the latest version of each artifact per run, even if its payload is null."""
    return artifacts.groupBy(*RUN_KEY, "artifact").agg(
        *exprs(
            "max(written_at) AS written_at", "max_by(payload, written_at) AS payload"
        )
    )


def _latest_version_matches(artifact: str, condition: str) -> str:
    """Build a per-run aggregate that checks the condition on an artifact's latest version; null if it is absent."""
    artifact_filter = f"artifact = {literal(artifact)}"
    return f"max_by(if({artifact_filter}, ({condition}) IS TRUE, NULL), if({artifact_filter}, written_at, NULL))"


def find_missing_artifacts(artifacts: DataFrame) -> DataFrame:
    """Return one row per run and missing required artifact, without shuffling payloads."""
    presence_checks = ", ".join(
        f"struct({literal(name)} AS artifact, {_latest_version_matches(name, 'payload IS NOT NULL')} AS present)"
        for name in REQUIRED_ARTIFACTS
    )
    return (
        artifacts.groupBy(*RUN_KEY)
        .agg(*exprs(f"array({presence_checks}) AS checks"))
        .selectExpr(
            *RUN_KEY,
            "posexplode(filter(checks, check -> check.present IS NOT TRUE)) AS (position, gap)",
        )
        .selectExpr(
            *RUN_KEY,
            "gap.artifact",
            "if(gap.present IS NULL, 'absent', 'null_payload') AS reason",
            "position = 0 AS is_first",
        )
    )


def build_registry_entries(
    artifacts: DataFrame, registered_at: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Return the required and ``optional`` artifacts of every complete run, plus a metadata document for each."""
    selected_df = artifacts.where(
        f"artifact IN ({literals([*REQUIRED_ARTIFACTS, *optional])})"
    )
    run_window = f"OVER (PARTITION BY {', '.join(RUN_KEY)})"
    timestamp_literal = literal(registered_at)
    metadata_json = f"to_json(struct(model_name, run_id, {timestamp_literal} AS timestamp_utc, present AS registered_artifacts))"
    metadata_struct = f"struct({literal(RUN_METADATA)} AS artifact, timestamp({timestamp_literal}) AS written_at, {metadata_json} AS payload)"
    artifact_struct = "struct(artifact, written_at, payload)"
    return (
        get_latest_artifacts(selected_df)
        .where("payload IS NOT NULL")
        .selectExpr(
            "*",
            f"sort_array(collect_list(artifact) {run_window}) AS present",
            f"count_if({_IS_REQUIRED}) {run_window} AS n",
        )
        .where(f"n = {len(REQUIRED_ARTIFACTS)}")
        .selectExpr(
            *RUN_KEY,
            f"inline(if(artifact = present[0], array({artifact_struct}, {metadata_struct}), array({artifact_struct})))",
        )
    )


def parse_reports(artifacts: DataFrame) -> DataFrame:
    """Parse each JSON artifact's latest version into ``report``, a map of its top-level keys; null if unparseable."""
    report_expr = documents.parse_strict_json("payload", "MAP<STRING, VARIANT>")
    latest_df = get_latest_artifacts(artifacts.where("artifact != 'preprocessor'"))
    return latest_df.selectExpr(
        *RUN_KEY, "artifact", "written_at", f"{evaluate_once(report_expr)} AS report"
    )


def extract_report_metrics(reports: DataFrame) -> DataFrame:
    """Extract the top-level numeric values and the four cells of a 2x2 confusion matrix from parsed reports."""

    def extract_path(path: str) -> str:
        return f"try_variant_get(content, '{path}', 'VARIANT')"

    matrix_entries = ", ".join(
        f"'confusion_matrix.{cell}', {documents.json_number(extract_path(path))}"
        for cell, path in _MATRIX_CELLS.items()
    )
    has_no_extra_cells = " AND ".join(
        f"{extract_path(path)} IS NULL" for path in ("$[2]", "$[0][2]", "$[1][2]")
    )
    return (
        reports.selectExpr(
            *RUN_KEY, "artifact", "posexplode(report) AS (position, name, content)"
        )
        .selectExpr(
            "*",
            f"if(name = 'confusion_matrix' AND {has_no_extra_cells}, map({matrix_entries}), NULL) AS matrix",
        )
        .selectExpr(
            *RUN_KEY,
            "artifact",
            "position",
            f"""explode(if(forall(map_values(matrix), cell -> cell IS NOT NULL),
                           matrix, map(name, {documents.json_number("content")}))) AS (metric, value)""",
        )
        .where("value IS NOT NULL")
        .groupBy(*RUN_KEY, "artifact", "metric")
        .agg(*exprs("max_by(value, position) AS value"))
    )


def compute_metric_trends(artifacts: DataFrame) -> DataFrame:
    """Compare each run's validation metrics with the previous and best earlier values for that model and metric."""
    report_schema = (
        "STRUCT<" + ", ".join(f"{name} VARIANT" for name in TRACKED_METRICS) + ">"
    )
    metric_entries = ", ".join(
        f"{literal(name)}, {documents.json_number(f'report.{name}')}"
        for name in TRACKED_METRICS
    )
    metrics_df = (
        get_latest_artifacts(artifacts.where("artifact = 'training_metrics'"))
        .selectExpr(
            *RUN_KEY,
            f"{evaluate_once(documents.parse_strict_json('payload', report_schema))} AS report",
        )
        .selectExpr(*RUN_KEY, f"explode(map({metric_entries})) AS (metric, value)")
        .where("value IS NOT NULL")
        .selectExpr("*", "struct(run_id, value) AS run")
    )
    return running_maxima(
        stage(metrics_df), ["model_name", "metric"], ["run_id"], ["run", "value"]
    ).selectExpr(
        *RUN_KEY,
        "metric",
        "value",
        "run_before.run_id AS previous_run_id",
        "run_before.value AS previous_value",
        "value_before AS best_before",
        "value < run_before.value AS regressed",
    )


def select_serving_runs(artifacts: DataFrame) -> DataFrame:
    """Select the two latest runs per model that are complete, validated and not stale.

    A run is stale if its preprocessor was written after its classifier was trained: the two no longer match.
    """
    status_expr = (
        documents.parse_strict_json("payload", "STRUCT<status STRING>") + ".status"
    )
    is_complete = " AND ".join(
        _latest_version_matches(name, "payload IS NOT NULL")
        for name in REQUIRED_ARTIFACTS
    )
    runs = materialize(
        artifacts.groupBy(*RUN_KEY)
        .agg(
            *exprs(
                f"({is_complete}) IS TRUE AS complete",
                _latest_version_matches(
                    "validation_report", f"{status_expr} = 'success'"
                )
                + " AS validated",
                "max(if(artifact = 'preprocessor', written_at, NULL)) AS fitted_at",
                "max(if(artifact = 'training_metadata', written_at, NULL)) AS trained_at",
            )
        )
        .selectExpr(
            *RUN_KEY,
            "complete",
            "complete AND fitted_at > trained_at AS stale",
            "complete AND validated AND NOT stale AS servable",
        )
    )
    run_counts = runs.groupBy("model_name").agg(
        *exprs(
            "count(*) AS n_runs",
            *(
                f"count_if({name}) AS n_{name}"
                for name in ("complete", "stale", "servable")
            ),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most two runs per model.
    serving_runs = (
        runs.where("servable")
        .selectExpr(
            *RUN_KEY,
            "row_number() OVER (PARTITION BY model_name ORDER BY run_id DESC) AS recency",
        )
        .where("recency <= 2")
        .groupBy("model_name")
        .agg(
            *exprs(
                "max(run_id) AS current_run_id",
                "max(if(recency = 2, run_id, NULL)) AS rollback_run_id",
            )
        )
    )
    return run_counts.join(serving_runs, "model_name", "left")
