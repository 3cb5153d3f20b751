"""DuckDB SQL for the expected output of the append-only streams after all input is processed."""

from tidemark.plans.common_sql import (
    FEATURES,
    LOGGED_REQUESTS,
    OUTCOME_REPORTS,
    with_predictions,
)
from tidemark.plans.serving_sql import ACCEPTED_REQUESTS

SERVED_LOG = f"""
    WITH valid AS ({ACCEPTED_REQUESTS})
    SELECT request_id, received_at, {FEATURES}, new_prediction AS prediction, new_probability AS probability
    FROM {with_predictions("valid", "request_id")}"""

AUDIT_LOG = f"SELECT request_id, caller_id, predicted_at, {FEATURES}, prediction, probability, late FROM {LOGGED_REQUESTS}"

PREDICTION_OUTCOME_PAIRS = f"""
    SELECT request_id, reported_at, income, predicted_at, prediction, prediction = income AS correct
    FROM {OUTCOME_REPORTS} JOIN {LOGGED_REQUESTS} USING (request_id)
    WHERE reported_at BETWEEN predicted_at AND predicted_at + INTERVAL 14 DAY"""
