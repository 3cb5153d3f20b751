"""Low-cost monitoring jobs for production traffic, built on sketches with documented error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tidemark.functions.sql import exprs
from tidemark.functions.times import week_start
from tidemark.operators import logs, sketches
from tidemark.operators.profile import RARE_SHARE_THRESHOLD
from tidemark.plans.labelling import with_outcomes
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import resolve_output_folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}

# Critical value of the scaled Kolmogorov-Smirnov statistic at the 5% level, and the margin for approximation error.
KS_CRITICAL_VALUE = 1.3581
KS_ERROR_MARGIN = 0.01


def _read_log_since(spark: SparkSession, data_dir: str, since: str | None) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log")
    return logs.filter_date_range(log, date.fromisoformat(since)) if since else log


def approx_numeric_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Estimate weekly quartiles and tail percentiles of the logged numeric inputs by merging stored daily sketches.

    Rank error is within 0.5%. If ``since`` is set, sketches for earlier dates are reused.
    """
    requests = logs.deduplicate_requests(
        _read_log_since(spark, data_dir, since), logs.DAY_EXPR, *INCOME.numeric
    )
    sketch_table = Table(resolve_output_folder(spark, output_dir) / "quantile_sketches")
    sketch_table.upsert(
        sketches.build_quantile_sketches(requests, INCOME.numeric, ["day"]), ["day"]
    )
    daily_sketches = sketch_table.read().selectExpr(
        "*", f"{week_start('day')} AS week_start"
    )
    return sketches.estimate_quantiles(daily_sketches, ["week_start"], QUANTILES)


def approx_cardinality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Estimate each feature's daily and cumulative distinct counts to detect growth in encoding width.

    Relative error is within 5%. If ``since`` is set, sketches for earlier dates are reused.
    """
    inputs = _read_log_since(spark, data_dir, since).selectExpr(
        logs.DAY_EXPR, "inputs.*"
    )
    sketch_table = Table(resolve_output_folder(spark, output_dir) / "distinct_sketches")
    sketch_table.upsert(
        sketches.build_distinct_sketches(inputs, INCOME.features, ["day"]), ["day"]
    )
    return sketches.estimate_distinct_counts_over_time(sketch_table.read())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that account for at least 1% of production traffic, without counting the long tail."""
    requests = logs.deduplicate_requests(
        read_table(spark, data_dir, "prediction_log"), *INCOME.text
    )
    return sketches.find_frequent_values(requests, INCOME.text, RARE_SHARE_THRESHOLD)


def approx_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_baseline: bool = False,
) -> DataFrame:
    """Check each week for drift, reporting 'unsure' when approximation error could change the result.

    The baseline quantile grids are stored and reused unless ``refresh_baseline`` is set.
    """
    baseline = Table(resolve_output_folder(spark, output_dir) / "baseline_grids")
    if refresh_baseline or not baseline.exists:
        baseline.overwrite(
            sketches.build_quantile_grids(
                read_table(spark, data_dir, "person_features"), INCOME.numeric
            )
        )
    baseline_grids = baseline.read().selectExpr(
        "feature", "n AS n1", "grid AS baseline_grid"
    )
    requests = logs.deduplicate_requests(
        read_table(spark, data_dir, "prediction_log"), logs.WEEK_EXPR, *INCOME.numeric
    )
    ks_threshold = f"{KS_CRITICAL_VALUE} * sqrt((n1 + n) / (double(n1) * n))"
    return (
        sketches.build_quantile_grids(requests, INCOME.numeric, ["week_start"])
        .join(broadcast(baseline_grids), "feature")
        .selectExpr(
            "week_start",
            "feature",
            "n1",
            "n AS n2",
            f"{sketches.grid_ks_stat('baseline_grid', 'grid')} AS ks_estimate",
            f"""CASE WHEN ks_estimate > {ks_threshold} + {KS_ERROR_MARGIN} THEN 'drift'
                     WHEN ks_estimate < {ks_threshold} - {KS_ERROR_MARGIN} THEN 'ok' ELSE 'unsure' END AS verdict""",
        )
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly ROC AUC of served predictions to within 0.003, without sorting the scores."""
    requests = logs.get_scored_requests(
        read_table(spark, data_dir, "prediction_log"), INCOME, logs.WEEK_EXPR
    )
    grids = sketches.build_quantile_grids(
        with_outcomes(spark, data_dir, requests), ["score"], ["week_start", "positive"]
    )
    weekly_grids = grids.groupBy("week_start").agg(
        *exprs(
            "sum(if(positive, n, 0)) AS n_positive",
            "sum(if(positive, 0, n)) AS n_negative",
            "max(if(positive, grid, NULL)) AS positives",
            "max(if(positive, NULL, grid)) AS negatives",
        )
    )
    return weekly_grids.selectExpr(
        "week_start",
        "n_positive",
        "n_negative",
        f"{sketches.grid_auc('positives', 'negatives')} AS auc_estimate",
    )
