"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from tidemark.plans.common_sql import LOGGED_REQUESTS, NULL_PCT, TEXT_VALUES, unpivot
from tidemark.plans.monitoring_sql import (
    LOGGED_NUMERIC_VALUES,
    ks_tests_against_baseline,
)
from tidemark.plans.profiling_sql import NUMERIC_PROFILE
from tidemark.spec import INCOME

DAILY_PREDICTIONS = f"""
    SELECT day, prediction, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY day) AS class_rate,
           avg(probability) FILTER (probability BETWEEN 0 AND 1) AS mean_confidence, count(*) FILTER (late) AS n_late
    FROM {LOGGED_REQUESTS} GROUP BY day, prediction"""

HOURLY_TRAFFIC = f"""
    SELECT date_trunc('hour', predicted_at) AS hour, prediction, count(*) AS n,
           avg(probability) FILTER (probability BETWEEN 0 AND 1) AS mean_confidence
    FROM {LOGGED_REQUESTS} GROUP BY ALL"""

_WINDOWED = f"(SELECT day - range::INT AS window_start, feature, value FROM {LOGGED_NUMERIC_VALUES}, range(7))"

DRIFT_BY_WINDOW = f"SELECT * EXCLUDE (drifted) FROM {ks_tests_against_baseline(_WINDOWED, 'window_start')}"

DAILY_INPUT_QUALITY = f"""
    WITH logged AS {LOGGED_REQUESTS},
    known AS (SELECT feature, list(DISTINCT value) AS categories FROM {TEXT_VALUES} WHERE value IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT day, feature, value IS NULL AS is_null, n > 0 AS has_limits,
               value < lower_fence OR value > upper_fence AS unusual
        FROM {LOGGED_NUMERIC_VALUES} JOIN ({NUMERIC_PROFILE}) USING (feature)
        UNION ALL
        SELECT day, feature, value IS NULL, categories IS NOT NULL, NOT list_contains(categories, value)
        FROM {unpivot("logged", INCOME.text, "day")} LEFT JOIN known USING (feature))
    SELECT day, feature, n_rows AS n, n_null, {NULL_PCT} AS null_pct,
           CASE WHEN null_pct > 20 THEN 'error' WHEN null_pct > 5 THEN 'warning' ELSE 'ok' END AS level, n_unusual
    FROM (SELECT day, feature, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null,
                 if(bool_or(has_limits), count(*) FILTER (unusual), NULL) AS n_unusual
          FROM judged GROUP BY ALL)"""
