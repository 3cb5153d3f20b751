"""DuckDB reference queries for the expected output of the registry jobs."""

from tidemark.operators.runs import REQUIRED_ARTIFACTS
from tidemark.plans.common_sql import feature_names_table, utc

_LATEST_ARTIFACT_CTES = f"""
    WITH latest AS (
        SELECT model_name, run_id, artifact, {utc("written_at")}, payload,
               if(json_valid(payload), payload, 'null') AS document
        FROM run_artifacts
        QUALIFY row_number() OVER (PARTITION BY model_name, run_id, artifact ORDER BY written_at DESC) = 1),
    required AS (
        SELECT *, bool_and(payload IS NOT NULL) OVER (PARTITION BY model_name, run_id) AS complete
        FROM (SELECT DISTINCT model_name, run_id, feature AS artifact, place FROM latest, {feature_names_table(REQUIRED_ARTIFACTS)})
        LEFT JOIN latest USING (model_name, run_id, artifact))"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

REGISTERED_ARTIFACTS = f"""{_LATEST_ARTIFACT_CTES}
    SELECT model_name, run_id, artifact, written_at, payload FROM required WHERE complete"""

MISSING_ARTIFACTS = f"""{_LATEST_ARTIFACT_CTES}
    SELECT model_name, run_id, artifact, if(written_at IS NULL, 'absent', 'null_payload') AS reason,
           place = min(place) OVER (PARTITION BY model_name, run_id) AS is_first
    FROM required WHERE payload IS NULL"""

REPORTED_METRICS = f"""{_LATEST_ARTIFACT_CTES},
    members AS (
        SELECT model_name, run_id, artifact, unnest(json_keys(document)) AS metric,
               unnest(json_extract(document, '$.*')) AS content
        FROM latest WHERE artifact != 'preprocessor'),
    matrices AS (
        SELECT *, json_extract(content, '$[*][*]') AS cells FROM members
        WHERE metric = 'confusion_matrix' AND json_array_length(content, '$[*]') = [2, 2])
    SELECT model_name, run_id, artifact, metric, try_cast(content AS DOUBLE) AS value
    FROM members WHERE json_type(content) IN {_NUMBER_TYPES}
    UNION ALL
    SELECT model_name, run_id, artifact, metric || '.' || unnest(['tn', 'fp', 'fn', 'tp']),
           try_cast(unnest(cells) AS DOUBLE)
    FROM matrices WHERE list_bool_and([json_type(cell) IN {_NUMBER_TYPES} FOR cell IN cells])"""

METRIC_TRENDS = f"""
    SELECT model_name, run_id, metric, value,
           lag(run_id) OVER w AS previous_run_id, lag(value) OVER w AS previous_value,
           max(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
           value < previous_value AS regressed
    FROM ({REPORTED_METRICS})
    WHERE artifact = 'training_metrics' AND metric IN ('accuracy', 'precision', 'recall', 'f1_score')
    WINDOW w AS (PARTITION BY model_name, metric ORDER BY run_id)"""

SERVING_RUNS = f"""{_LATEST_ARTIFACT_CTES},
    runs AS (
        SELECT model_name, run_id, complete,
               complete AND max(written_at) FILTER (artifact = 'preprocessor')
                          > max(written_at) FILTER (artifact = 'training_metadata') AS stale,
               complete AND NOT stale
                   AND bool_or(artifact = 'validation_report' AND (document ->> '$.status') = 'success') AS servable
        FROM required GROUP BY model_name, run_id, complete)
    SELECT model_name, count(*) AS n_runs, count(*) FILTER (complete) AS n_complete, count(*) FILTER (stale) AS n_stale,
           count(*) FILTER (servable) AS n_servable, max(run_id) FILTER (servable) AS current_run_id,
           (list(run_id ORDER BY run_id DESC) FILTER (servable))[2] AS rollback_run_id
    FROM runs GROUP BY model_name"""
