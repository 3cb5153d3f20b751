"""Jobs that evaluate stored models on labelled rows, and served predictions against delayed ground-truth labels."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import MissingInputError
from tidemark.functions.sql import literal, literal_rows
from tidemark.operators import labels, logs, metrics, profile
from tidemark.operators.metrics import CONFUSION_COLUMNS, STANDARD_RATES
from tidemark.operators.scoring import DECISION_THRESHOLD, Model, load_model
from tidemark.plans.labelling import (
    IS_POSITIVE,
    read_features_and_targets,
    with_outcomes,
)
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import ModelStore, load_active_model
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

AUDITED_ATTRIBUTES = ("sex", "race", "native_country")


def _score_stored_rows(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Score rows before joining the labels, so the join shuffles one score per row instead of all features."""
    features, targets = read_features_and_targets(spark, data_dir)
    scored = model.with_probability(features, "score")
    return labels.get_labelled_rows(scored, targets, "row_id", INCOME).selectExpr(
        "*", IS_POSITIVE
    )


def write_evaluation_report(
    scored: DataFrame, model_id: int, folder: Folder
) -> DataFrame:
    """Compute standard metrics from ``score`` and ``positive``, write them to a report and return them as one row."""
    metrics_df = metrics.compute_score_metrics(scored).selectExpr(
        f"{model_id}L AS model_id",
        "tn + fp + fn + tp AS n_rows",
        *CONFUSION_COLUMNS,
        *STANDARD_RATES,
        "roc_auc",
    )
    result = metrics_df.first()
    folder.write_report(
        "evaluation_metrics",
        {"model_id": model_id, **metrics.build_metrics_report(result)},
    )
    return literal_rows(folder.spark, [result.asDict()], metrics_df.schema)


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all labelled rows with the latest stored model and record its confusion matrix, rates and ROC AUC.

    If the model was published in the output folder, the report is also written to its version folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = load_active_model(spark, data_dir, model_dir, INCOME)
    result = write_evaluation_report(
        _score_stored_rows(spark, data_dir, model), model.model_id, folder
    )
    if folder.path == Folder(spark, model_dir or data_dir).path and (
        version := ModelStore(folder).current()
    ):
        version.folder.write_report(
            "evaluation_metrics", folder.read_json("evaluation_metrics.json")
        )
    return result


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored models by F1 on the same labelled rows and count their disagreements with the latest model."""
    terms = read_table(spark, data_dir, "model_terms")
    ids = sorted(
        (row.model_id for row in terms.select("model_id").distinct().collect()),
        reverse=True,
    )
    if not ids:
        raise MissingInputError("There is no stored model to compare.")
    models = run_concurrently(
        spark, *(partial(load_model, terms, model_id, INCOME) for model_id in ids)
    )
    labelled = materialize(
        _score_stored_rows(spark, data_dir, models[0]).withColumnRenamed(
            "score", "newest_score"
        )
    )
    disagreement_expr = f"int((score > {DECISION_THRESHOLD}) != (newest_score > {DECISION_THRESHOLD})) AS n_disagree"

    # Use one plan branch per model: a single projection would generate a method too large for the JVM to compile.
    def score_with_model(model: Model) -> DataFrame:
        model_scores = model.with_probability(labelled, "score")
        return model_scores.selectExpr(
            f"{model.model_id}L AS model_id", "score", "positive", disagreement_expr
        )

    scored = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(score_with_model, model) for model in models)
        ),
    )
    # Null-label placeholder rows don't affect the metrics, but give each model a result even with no labelled rows.
    scored = scored.unionByName(
        literal_rows(
            spark, ({"model_id": i, "n_disagree": 0} for i in ids), scored.schema
        )
    )
    metrics_df = metrics.compute_score_metrics(
        scored, ["model_id"], ["n_disagree"]
    ).selectExpr(
        "model_id",
        *CONFUSION_COLUMNS,
        "accuracy",
        "f1_score",
        "roc_auc",
        "n_disagree",
        "0 AS f1_rank",
    )
    ranking = sorted(
        metrics_df.collect(), key=lambda row: (row.f1_score, row.model_id), reverse=True
    )
    return literal_rows(
        spark,
        (m.asDict() | {"f1_rank": rank} for rank, m in enumerate(ranking, 1)),
        metrics_df.schema,
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the latest model's classification metrics separately for each sex, race and country."""
    scored = _score_stored_rows(
        spark, data_dir, load_active_model(spark, data_dir, model_dir, INCOME)
    )
    by_segment = profile.unpivot_columns(
        scored, AUDITED_ATTRIBUTES, ["score", "positive"]
    )
    rates = ["selection_rate", "precision", "recall", "false_positive_rate"]
    metrics_df = metrics.compute_score_metrics(by_segment, ["feature", "value"])
    return metrics_df.selectExpr(
        "feature AS attribute", "value", *CONFUSION_COLUMNS, *rates, "roc_auc"
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the latest model's precision, recall and F1 at each decision threshold from 1% to 99%."""
    scored = _score_stored_rows(
        spark, data_dir, load_active_model(spark, data_dir, model_dir, INCOME)
    )
    sweep = metrics.compute_metrics_by_threshold(scored)
    return sweep.select(
        "threshold_pct", *CONFUSION_COLUMNS, "precision", "recall", "f1_score", "best"
    )


def production_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly metrics for served predictions and upsert by week, so late-arriving labels update past results."""
    predicted_expr = f"prediction = {literal(INCOME.positive)} AS predicted"
    requests = logs.deduplicate_requests(
        read_table(spark, data_dir, "prediction_log"), logs.WEEK_EXPR, predicted_expr
    )
    weekly_df = metrics.compute_decision_metrics(
        with_outcomes(spark, data_dir, requests, "left"), ["week_start"]
    ).selectExpr(
        "week_start",
        "n_rows AS n_requests",
        "tn + fp + fn + tp AS n_labelled",
        *CONFUSION_COLUMNS,
        *STANDARD_RATES,
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "production_metrics")
        .upsert(weekly_df, ["week_start"])
        .read()
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC of served predictions, with one point per distinct score."""
    requests = logs.get_scored_requests(
        read_table(spark, data_dir, "prediction_log"), INCOME
    )
    return metrics.compute_roc_curve(with_outcomes(spark, data_dir, requests))


def calibration_bins(spark: SparkSession, data_dir: str, n_bins: int = 20) -> DataFrame:
    """Compare the confidence of served predictions with their observed accuracy in each calibration bin."""
    log = read_table(spark, data_dir, "prediction_log").where(logs.VALID_PROBABILITY)
    labelled = with_outcomes(
        spark, data_dir, logs.deduplicate_requests(log, "prediction", "probability")
    )
    return metrics.compute_calibration(
        labelled.selectExpr("*", "prediction = income AS correct"), n_bins
    )
