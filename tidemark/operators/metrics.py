"""Classification metrics. Input rows have a ``score`` and a boolean ground-truth label, ``positive``."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row

from tidemark.functions.sql import exprs, literal_rows, quote_identifiers
from tidemark.functions.stats import ratio_or_zero
from tidemark.operators.running import (
    repartition_by_row_count,
    running_sums,
    with_range_ids,
)
from tidemark.operators.scoring import DECISION_THRESHOLD
from tidemark.session import stage

CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]
RATES = {
    "accuracy": ratio_or_zero("tn + tp", "tn + fp + fn + tp"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1_score": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
    "selection_rate": ratio_or_zero("tp + fp", "tn + fp + fn + tp"),
    "false_positive_rate": ratio_or_zero("fp", "fp + tn"),
}
STANDARD_RATES = ["accuracy", "precision", "recall", "f1_score"]


def with_rates(confusion_counts: DataFrame) -> DataFrame:
    """Add all ``RATES`` to confusion counts. A rate whose denominator is zero is 0."""
    return confusion_counts.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in RATES.items())
    )


def _count_classes(
    df: DataFrame, by: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    count_exprs = [
        "count_if(positive) AS positives",
        "count_if(NOT positive) AS negatives",
    ]
    return df.groupBy(*quote_identifiers(by)).agg(
        *exprs(*count_exprs, *(f"sum({name}) AS {name}" for name in sum_columns))
    )


def _confusion_aggregates(prediction_expr: str) -> list[str]:
    """Return SQL aggregates that compute the confusion matrix of a boolean prediction from class counts."""
    return [
        f"nvl(sum(if({prediction_expr}, 0, negatives)), 0) AS tn",
        f"nvl(sum(if({prediction_expr}, negatives, 0)), 0) AS fp",
        f"nvl(sum(if({prediction_expr}, 0, positives)), 0) AS fn",
        f"nvl(sum(if({prediction_expr}, positives, 0)), 0) AS tp",
    ]


def compute_decision_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_rows, confusion counts and rates for a boolean ``predicted``. Null labels count only in n_rows."""
    counts = df.selectExpr(
        "*", "int(positive) AS positives", "int(NOT positive) AS negatives"
    )
    return with_rates(
        counts.groupBy(*quote_identifiers(by)).agg(
            *exprs("count(*) AS n_rows", *_confusion_aggregates("predicted"))
        )
    )


def _negatives_before(by: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(quote_identifiers(by))}" if by else ""
    cumulative_window = (
        f"OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    )
    return f"sum(negatives) {cumulative_window} - negatives AS negatives_before"


def compute_score_metrics(
    df: DataFrame, by: Sequence[str] = (), sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, rates, the exact ``roc_auc`` and the totals of ``sum_columns`` per group.

    AUC is the probability that a positive outranks a negative, with ties counted as half. It is null unless both
    classes are present. Pairs are counted within each score range, then across ranges using the range totals.
    """
    scores = stage(
        df.selectExpr(*quote_identifiers(by), "score", "positive", *sum_columns)
    )
    # A single-score range may hold most of the table but needs no sorting, so spread it across tasks to avoid skew.
    is_tied_range = "_range % 2 = 1"
    partition_keys = ["_range", "_part", *by]
    salted = with_range_ids(scores, by, ["score"]).selectExpr(
        "*", f"if({is_tied_range}, spark_partition_id(), 0) AS _part"
    )
    counts = _count_classes(
        repartition_by_row_count(salted, scores.size, partition_keys),
        [*partition_keys, "score"],
        sum_columns,
    )
    range_totals = (
        counts.selectExpr("*", _negatives_before(partition_keys, "score"))
        .groupBy("_range", *quote_identifiers(by))
        .agg(
            *exprs(
                *_confusion_aggregates(f"score > {DECISION_THRESHOLD}"),
                "sum(positives * (negatives_before + negatives / 2)) AS wins",
                *(
                    f"sum({name}) AS {name}"
                    for name in ["positives", "negatives", *sum_columns]
                ),
            )
        )
    )
    u_statistic = f"sum(double(positives) * negatives_before + if({is_tied_range}, positives * (negatives / 2), wins))"
    ranked = range_totals.selectExpr("*", _negatives_before(by, "_range"))
    summary = ranked.groupBy(*quote_identifiers(by)).agg(
        *exprs(
            *(f"nvl(sum({name}), 0) AS {name}" for name in CONFUSION_COLUMNS),
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS roc_auc",
            *(f"sum({name}) AS {name}" for name in sum_columns),
        )
    )
    return with_rates(summary)


def compute_roc_curve(df: DataFrame) -> DataFrame:
    """Return one ROC point per distinct score, numbered by descending score, with the cumulative AUC."""
    counts = stage(_count_classes(df, ["score"]).selectExpr("*", "1L AS points"))
    has_both_classes = "positives_total > 0 AND negatives_total > 0"
    points = running_sums(
        counts, [], ["-score"], ["positives", "negatives", "points"]
    ).selectExpr(
        "points_before + 1 AS point",
        "score",
        "positives_before + positives AS tp",
        "negatives_before + negatives AS fp",
        f"if({has_both_classes}, tp / positives_total, NULL) AS tpr",
        f"if({has_both_classes}, fp / negatives_total, NULL) AS fpr",
        f"if({has_both_classes}, negatives / negatives_total * (tp - positives / 2) / positives_total, NULL) AS strip",
    )
    return running_sums(stage(points), [], ["point"], ["strip"]).selectExpr(
        "point", "score", "tp", "fp", "tpr", "fpr", "strip_before + strip AS area"
    )


def compute_metrics_by_threshold(df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at each whole-percent threshold (1 to 99); ``best`` marks the highest F1.

    Rows are pre-aggregated by the number of thresholds they exceed, which leaves at most 100 rows.
    """
    nearest_pct = "int(score * 100 + 0.5)"
    binned = df.selectExpr(
        f"{nearest_pct} - int(score <= {nearest_pct} / 100) AS exceeded", "positive"
    )
    placeholder = literal_rows(
        df.sparkSession, [{"exceeded": 0}], "exceeded INT, positive BOOLEAN"
    )
    threshold_metrics = with_rates(
        _count_classes(binned.unionByName(placeholder), ["exceeded"])
        .selectExpr("*", "explode(sequence(1, 99)) AS threshold_pct")
        .groupBy("threshold_pct")
        .agg(*exprs(*_confusion_aggregates("exceeded >= threshold_pct")))
    )
    best_threshold_expr = "min_by(threshold_pct, (-f1_score, threshold_pct)) AS winner"
    return (
        threshold_metrics.selectExpr(
            "collect_list(struct(*)) AS thresholds", best_threshold_expr
        )
        .selectExpr("inline(thresholds)", "winner")
        .selectExpr("* EXCEPT (winner)", "threshold_pct = winner AS best")
    )


def compute_calibration(df: DataFrame, n_bins: int) -> DataFrame:
    """Compute mean confidence and accuracy (from ``correct``) per ``prediction`` and ``probability`` bin."""
    return df.groupBy(
        "prediction",
        *exprs(f"int(least(floor({n_bins} * probability), {n_bins - 1})) AS bin"),
    ).agg(
        *exprs(
            "count(*) AS n",
            "count_if(correct) AS n_correct",
            "avg(probability) AS mean_confidence",
            "count_if(correct) / count(*) AS accuracy",
        )
    )


def build_metrics_report(metrics: Row) -> dict[str, Any]:
    """Convert a metrics row to a report dict. Confusion matrix rows are the true labels, negative class first."""
    rates = {
        name: value
        for name, value in metrics.asDict().items()
        if name in (*STANDARD_RATES, "roc_auc")
    }
    return rates | {
        "confusion_matrix": [[metrics.tn, metrics.fp], [metrics.fn, metrics.tp]]
    }
