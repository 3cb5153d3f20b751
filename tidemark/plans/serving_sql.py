"""DuckDB reference queries for the expected output of the serving jobs."""

from tidemark.plans.common_sql import (
    CONTRIBUTION,
    FEATURES,
    LOGGED_REQUESTS,
    LATEST_MODEL_TERMS,
    each,
    feature_names_table,
    with_predictions,
    utc,
)
from tidemark.spec import INCOME

_VALIDATION_CTES = f"""
    WITH requests AS (
        SELECT request_id, caller_id, {utc("received_at")}, if(json_valid(body), body, 'null') AS document,
               json_type(document) != 'OBJECT' AS malformed
        FROM (SELECT DISTINCT * FROM api_requests)),
    fields AS (
        SELECT request_id, feature, feature IN ({each("'{0}'", INCOME.numeric)}) AS is_numeric,
               json_type(document, '$.' || feature) AS kind, json_extract_string(document, '$.' || feature) AS text,
               try_cast(regexp_extract(text, '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT) AS number
        FROM requests, {feature_names_table(INCOME.features)} WHERE NOT malformed),
    violations AS (
        SELECT request_id, 'body' AS field, 'malformed' AS rule FROM requests WHERE malformed
        UNION ALL
        SELECT request_id, feature,
               CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null'
                    WHEN if(is_numeric, number IS NULL, kind != 'VARCHAR') THEN 'type'
                    WHEN feature = 'age' AND number NOT BETWEEN 17 AND 90 THEN 'range'
                    WHEN feature = 'education_num' AND number NOT BETWEEN 1 AND 16 THEN 'range' END AS rule
        FROM fields WHERE rule IS NOT NULL)"""

_TYPED_FEATURES = ", ".join(
    f"max({'number' if name in INCOME.numeric else 'text'}) FILTER (feature = '{name}') AS {name}"
    for name in INCOME.features
)

VIOLATIONS = f"{_VALIDATION_CTES} SELECT * FROM violations"

ACCEPTED_REQUESTS = f"""{_VALIDATION_CTES}
    SELECT request_id, caller_id, received_at, {_TYPED_FEATURES}
    FROM requests JOIN fields USING (request_id) ANTI JOIN violations USING (request_id) GROUP BY ALL"""

REJECTIONS_BY_CALLER = f"""{_VALIDATION_CTES}
    SELECT caller_id, count(*) AS n_requests, count(*) FILTER (rejected) AS n_rejected,
           count(*) FILTER (malformed) AS n_malformed, n_rejected / n_requests AS rejection_rate,
           max(received_at) FILTER (rejected) AS last_rejected_at
    FROM (SELECT *, request_id IN (SELECT request_id FROM violations) AS rejected FROM requests) GROUP BY caller_id"""

SCORING_RESPONSES = f"""
    WITH valid AS ({ACCEPTED_REQUESTS})
    SELECT request_id, queue.caller_id, p IS NOT NULL AS accepted, new_prediction AS prediction,
           new_probability AS probability
    FROM (SELECT DISTINCT request_id, caller_id FROM api_requests) queue
    LEFT JOIN {with_predictions("valid", "request_id")} USING (request_id)"""

FEATURE_TABLE_SCORES = f"""
    SELECT row_id, model_id, p AS p_high, new_prediction AS prediction, new_probability AS probability
    FROM {with_predictions("person_features", "row_id")}"""

REPLAYED_DECISIONS = f"""
    SELECT request_id, prediction AS old_prediction, new_prediction, new_probability,
           prediction != new_prediction AS flipped
    FROM {with_predictions(LOGGED_REQUESTS, "request_id")} WHERE has_inputs"""

TOP_REASONS = f"""
    SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, place)::INT AS reason_rank,
           feature, contribution
    FROM (SELECT row_id, feature, place, coalesce(sum({CONTRIBUTION}), 0) AS contribution
          FROM person_features, (FROM {feature_names_table(INCOME.features)} LEFT JOIN {LATEST_MODEL_TERMS} USING (feature)) GROUP BY ALL)
    QUALIFY reason_rank <= 3"""

COMPACTED_DAYS = f"""
    SELECT day, count(*) AS n_requests, count(*) FILTER (logged_at::DATE > day) AS n_late,
           count(DISTINCT caller_id) AS n_callers, min(predicted_at) AS first_at, max(predicted_at) AS last_at,
           sum(copies - 1)::BIGINT AS n_dropped
    FROM {LOGGED_REQUESTS} GROUP BY day"""

EXPORTED_RECORDS = f"SELECT request_id, {FEATURES}, prediction, probability, predicted_at FROM {LOGGED_REQUESTS}"
