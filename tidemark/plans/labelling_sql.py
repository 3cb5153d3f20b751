"""DuckDB reference queries for the labelling jobs."""

from tidemark.plans.common_sql import (
    FEATURES,
    LABELLED_ROWS,
    LATEST_LABELS,
    LOGGED_REQUESTS,
    OUTCOME_REPORTS,
)

ALIGNED_ROWS = """
    SELECT *, (income = '>50K')::INT AS is_high
    FROM person_features JOIN person_targets USING (row_id) WHERE income IS NOT NULL"""

UNMATCHED_ROWS = """
    SELECT coalesce(f.row_id, t.row_id) AS row_id,
           CASE WHEN t.row_id IS NULL THEN 'no_target' WHEN f.row_id IS NULL THEN 'no_features'
                ELSE 'null_target' END AS problem,
           load_date, income,
           (SELECT count(*) FROM person_features) = (SELECT count(*) FROM person_targets) AS counts_equal
    FROM person_features f FULL JOIN person_targets t ON f.row_id = t.row_id
    WHERE f.row_id IS NULL OR income IS NULL"""

DUPLICATE_GROUPS = f"""
    SELECT min(row_id) AS first_row_id, count(*) AS n_rows, count(DISTINCT load_date) AS n_loads,
           count(*) FILTER (income = '<=50K') AS n_low, count(*) FILTER (income = '>50K') AS n_high,
           n_low > 0 AND n_high > 0 AS conflicting
    FROM person_features LEFT JOIN person_targets USING (row_id) GROUP BY {FEATURES} HAVING count(*) > 1"""

CURRENT_LABELS = f"""
    SELECT request_id, income, reported_at, n_reports, revised
    FROM {LATEST_LABELS}
    JOIN (SELECT request_id, count(*) AS n_reports, count(DISTINCT income) > 1 AS revised FROM {OUTCOME_REPORTS} GROUP BY ALL)
    USING (request_id)"""

TRAINING_ROWS_WITH_FEEDBACK = f"""
    SELECT 'stored' AS origin, row_id AS source_id, {FEATURES}, income FROM {LABELLED_ROWS}
    UNION ALL
    SELECT 'feedback', request_id, {FEATURES}, income FROM {LOGGED_REQUESTS} JOIN {LATEST_LABELS} USING (request_id)
    WHERE has_inputs"""
