"""DuckDB reference queries for the evaluation jobs."""

from tidemark.plans.common_sql import (
    ACCURACY,
    F1_SCORE,
    LABELLED_ROWS,
    LATEST_LABELS,
    LOGGED_REQUESTS,
    PRECISION,
    RECALL,
    unpivot,
    ratio_or_zero,
    with_predictions,
)

_SCORED = with_predictions(LABELLED_ROWS, "row_id")
_SERVED = f"(SELECT *, score AS p FROM {LOGGED_REQUESTS} JOIN {LATEST_LABELS} USING (request_id) WHERE score IS NOT NULL)"


def _confusion_aggregates(predicted_positive: str) -> str:
    return f"""
        count(*) FILTER (income = '<=50K' AND NOT {predicted_positive}) AS tn,
        count(*) FILTER (income = '<=50K' AND {predicted_positive}) AS fp,
        count(*) FILTER (income = '>50K' AND NOT {predicted_positive}) AS fn,
        count(*) FILTER (income = '>50K' AND {predicted_positive}) AS tp"""


def _metrics_query(table: str, group_by: str) -> str:
    """Return a subquery of confusion counts and ROC AUC per group. AUC uses the positive class's sum of mid-ranks."""
    return f"""(
        SELECT {group_by}, {_confusion_aggregates("p > 0.5")},
               (sum(mid_rank) FILTER (income = '>50K') - (tp + fn) * (tp + fn + 1) / 2)
                   / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p)
                            + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mid_rank FROM {table})
        GROUP BY {group_by})"""


LATEST_MODEL_METRICS = f"""
    SELECT model_id, tn + fp + fn + tp AS n_rows, tn, fp, fn, tp, {ACCURACY}, {PRECISION}, {RECALL}, {F1_SCORE}, roc_auc
    FROM (SELECT model_id, coalesce(COLUMNS(['tn', 'fp', 'fn', 'tp']), 0), roc_auc
          FROM (SELECT max(model_id) AS model_id FROM model_terms)
          LEFT JOIN {_metrics_query(_SCORED, "model_id")} USING (model_id))"""

METRICS_BY_MODEL = f"""
    WITH scores AS {with_predictions(LABELLED_ROWS, "row_id", "model_terms")},
    differences AS (
        SELECT model_id, count(*) FILTER (new_prediction != newest) AS n_disagree
        FROM (SELECT *, arg_max(new_prediction, model_id) OVER (PARTITION BY row_id) AS newest FROM scores)
        GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY f1_score DESC, model_id DESC)::INT AS f1_rank
    FROM (SELECT model_id, tn, fp, fn, tp, {ACCURACY}, {F1_SCORE}, roc_auc, n_disagree
          FROM (SELECT model_id, coalesce(COLUMNS(['tn', 'fp', 'fn', 'tp', 'n_disagree']), 0), roc_auc
                FROM (SELECT DISTINCT model_id FROM model_terms)
                LEFT JOIN {_metrics_query("scores", "model_id")} USING (model_id) LEFT JOIN differences USING (model_id)))"""

METRICS_BY_SEGMENT = f"""
    WITH scores AS {_SCORED}
    SELECT feature AS attribute, value, tn, fp, fn, tp, {ratio_or_zero("tp + fp", "tn + fp + fn + tp")} AS selection_rate,
           {PRECISION}, {RECALL}, {ratio_or_zero("fp", "fp + tn")} AS false_positive_rate, roc_auc
    FROM {_metrics_query(unpivot("scores", ["sex", "race", "native_country"], "p, income"), "feature, value")}"""

METRICS_BY_THRESHOLD = f"""
    SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold_pct) = 1 AS best
    FROM (SELECT range::INT AS threshold_pct, {_confusion_aggregates("p > range / 100")}, {PRECISION}, {RECALL}, {F1_SCORE}
          FROM range(1, 100) LEFT JOIN {_SCORED} ON true GROUP BY range)"""

WEEKLY_METRICS = f"""
    SELECT week_start, count(*) AS n_requests, count(income) AS n_labelled, {_confusion_aggregates("prediction = '>50K'")},
           {ACCURACY}, {PRECISION}, {RECALL}, {F1_SCORE}
    FROM {LOGGED_REQUESTS} LEFT JOIN {LATEST_LABELS} USING (request_id) GROUP BY week_start"""

WEEKLY_ROC_AUC = f"""
    SELECT week_start, tp + fn AS n_positive, tn + fp AS n_negative, roc_auc FROM {_metrics_query(_SERVED, "week_start")}"""

ROC_CURVE = f"""
    WITH counts AS (
        SELECT DISTINCT score, count(*) FILTER (income = '>50K') OVER (ORDER BY score DESC) AS tp,
                               count(*) FILTER (income = '<=50K') OVER (ORDER BY score DESC) AS fp
        FROM {_SERVED}),
    points AS (
        SELECT row_number() OVER (ORDER BY score DESC) AS point, *,
               if(max(fp) OVER () > 0, tp / nullif(max(tp) OVER (), 0), NULL) AS tpr,
               if(max(tp) OVER () > 0, fp / nullif(max(fp) OVER (), 0), NULL) AS fpr
        FROM counts),
    strips AS (
        SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS strip
        FROM points WINDOW w AS (ORDER BY point))
    SELECT * EXCLUDE (strip), sum(strip) OVER (ORDER BY point) AS area FROM strips"""

CALIBRATION = f"""
    SELECT prediction, least(floor(20 * probability), 19)::INT AS bin, count(*) AS n,
           count(*) FILTER (prediction = income) AS n_correct, avg(probability) AS mean_confidence,
           n_correct / n AS accuracy
    FROM {_SERVED} GROUP BY prediction, bin"""
