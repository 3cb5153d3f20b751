"""DuckDB reference queries for the expected output of the monitoring jobs."""

from tidemark.plans.common_sql import (
    LOGGED_REQUESTS,
    NUMERIC_VALUES,
    TEXT_VALUES,
    ks_tests,
    feature_names_table,
    unpivot,
    value_shares,
)
from tidemark.spec import INCOME

_LOGGED_TEXT_VALUES = unpivot(
    "logged", INCOME.text, "caller_id, predicted_at, week_start"
)
LOGGED_NUMERIC_VALUES = f"(WITH logged AS {LOGGED_REQUESTS} FROM {unpivot('logged', INCOME.numeric, 'caller_id, day, week_start')})"
_NULL_PLACEHOLDERS = (
    f"(SELECT feature, NULL AS value FROM {feature_names_table(INCOME.numeric)})"
)


def ks_tests_against_baseline(samples: str, group_col: str) -> str:
    """Build SQL for KS tests comparing the full baseline with each group of a long-format table."""
    return ks_tests(
        f"(FROM {NUMERIC_VALUES}, (SELECT DISTINCT {group_col} FROM {samples}))",
        samples,
        f"{group_col}, feature",
    )


DRIFT_RESULTS = f"""
    SELECT * EXCLUDE (drifted), bool_or(drifted) OVER () AS retrain
    FROM {ks_tests(f"(FROM {NUMERIC_VALUES} UNION ALL BY NAME {_NULL_PLACEHOLDERS})", LOGGED_NUMERIC_VALUES, "feature")}"""

BASELINE_DISTRIBUTIONS = f"""
    SELECT feature, value, n, sum(n) OVER (PARTITION BY feature ORDER BY value)::BIGINT AS cum_n,
           cum_n / sum(n) OVER (PARTITION BY feature) AS cum_share
    FROM {value_shares(NUMERIC_VALUES)}"""

_CALENDAR = f"(SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM {LOGGED_REQUESTS})"

DRIFT_BY_DAY = f"""
    SELECT * EXCLUDE (drifted), bool_or(drifted) OVER (PARTITION BY day) AS day_drifted
    FROM {ks_tests_against_baseline(f"(FROM {LOGGED_NUMERIC_VALUES} UNION ALL BY NAME FROM {_CALENDAR}, {_NULL_PLACEHOLDERS})", "day")}"""

DRIFT_BY_WEEK = f"FROM {ks_tests_against_baseline(LOGGED_NUMERIC_VALUES, 'week_start')} WHERE status != 'no_data'"

DRIFT_BY_CALLER = f"""
    SELECT * EXCLUDE (status) FROM {ks_tests_against_baseline(LOGGED_NUMERIC_VALUES, "caller_id")}
    WHERE caller_id IS NOT NULL AND status != 'no_data'"""

_EARLIER_LOADS = f"""(
    SELECT loads.load_date, feature, value
    FROM (SELECT DISTINCT load_date FROM person_features) loads
    JOIN {NUMERIC_VALUES} numbers ON numbers.load_date < loads.load_date)"""

DRIFT_BY_LOAD = f"""
    SELECT * EXCLUDE (drifted) FROM {ks_tests(_EARLIER_LOADS, NUMERIC_VALUES, "load_date, feature")}
    WHERE load_date > (SELECT min(load_date) FROM person_features)"""

SCORE_DRIFT_BY_WEEK = f"""
    WITH this_week AS (SELECT week_start, score AS value FROM {LOGGED_REQUESTS}),
    last_week AS (SELECT week_start + 7 AS week_start, value FROM this_week)
    SELECT * EXCLUDE (status) FROM {ks_tests("last_week", "this_week", "week_start")}
    JOIN (SELECT week_start, avg(value) AS mean_before FROM last_week GROUP BY ALL) USING (week_start)
    JOIN (SELECT week_start, avg(value) AS mean_now FROM this_week GROUP BY ALL) USING (week_start)
    WHERE status != 'no_data'"""

CATEGORICAL_DRIFT_BY_WEEK = f"""
    WITH logged AS {LOGGED_REQUESTS},
    counts AS (
        SELECT week_start, feature, value, count(value) FILTER (side = 1) AS a, count(value) FILTER (side = 2) AS b
        FROM (SELECT week_start, feature, value, 1 AS side FROM {TEXT_VALUES}, (SELECT DISTINCT week_start FROM logged)
              UNION ALL SELECT week_start, feature, value, 2 FROM {_LOGGED_TEXT_VALUES})
        GROUP BY ALL)
    SELECT week_start, feature, n1, n2, sum(abs(a / nullif(n1, 0) - b / nullif(n2, 0))) / 2 AS distance,
           if(n1 > 0, sum(if(a = 0, b, 0)) / nullif(n2, 0), NULL) AS unseen_share
    FROM (SELECT *, (sum(a) OVER w)::BIGINT AS n1, (sum(b) OVER w)::BIGINT AS n2
          FROM counts WINDOW w AS (PARTITION BY week_start, feature))
    GROUP BY week_start, feature, n1, n2"""

UNSEEN_VALUES = f"""
    WITH logged AS {LOGGED_REQUESTS}
    FROM (SELECT feature, value, count(*) AS n_requests, count(DISTINCT caller_id) AS n_callers,
                 min(predicted_at) AS first_seen, max(predicted_at) AS last_seen,
                 count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
          FROM {_LOGGED_TEXT_VALUES} WHERE value IS NOT NULL GROUP BY feature, value)
    ANTI JOIN {TEXT_VALUES} USING (feature, value)"""

_EVENT_VALUES = (
    "SELECT event_type, if(isfinite(value), value, NULL) AS value FROM events"
)
_BEFORE, _AFTER = (
    f"({_EVENT_VALUES} WHERE ts {comparison} TIMESTAMP '2024-01-21')"
    for comparison in ("<", ">=")
)

EVENT_DRIFT = (
    f"SELECT * EXCLUDE (drifted) FROM {ks_tests(_BEFORE, _AFTER, 'event_type')}"
)
