"""Jobs that detect drift between the training data and production inputs."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from tidemark.functions.sql import (
    collection_literal,
    exprs,
    literal,
    literal_rows,
    literals,
    quote_identifier,
)
from tidemark.functions.times import utc_now
from tidemark.operators import drift, logs
from tidemark.operators.drift import SIGNIFICANCE_LEVEL
from tidemark.operators.lookups import Lookup
from tidemark.operators.profile import (
    pad_with_zero_counts,
    unpivot_columns,
    null_counts,
    value_counts,
)
from tidemark.operators.running import GroupsBySize, running_sums
from tidemark.plans.ingestion import (
    imported_predictions_table,
    parse_and_quarantine_logs,
)
from tidemark.plans.serving import ScoringService
from tidemark.session import materialize, materialize_as_parquet, stage
from tidemark.sources.catalog import read_table, read_table_or_empty
from tidemark.sources.files import read_log_files
from tidemark.sources.folders import CommitLog, Folder, resolve_output_folder
from tidemark.sources.models import load_active_baseline
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

KS_RESULT_COLUMNS = ["n1", "n2", "ks_stat", "p_value"]

_METHOD_IF_TESTED = "if(ks_stat IS NULL, NULL, method) AS method"
_DAILY_RESULT_SCHEMA = """
    day DATE, baseline_day DATE, n_tested INT, max_ks_stat DOUBLE, drifted_features ARRAY<STRING>, retrain BOOLEAN"""


def _read_production_log(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Read served and imported predictions from ``log_dir``, or prediction_log if unset. A missing log is empty."""
    if log_dir is None:
        return read_table_or_empty(spark, data_dir, "prediction_log")
    folder = Folder(spark, log_dir)
    served = ScoringService(folder).predictions()
    imported = imported_predictions_table(folder)
    if not imported.exists:
        return served
    return served.unionByName(
        logs.as_prediction_log(imported.read(), INCOME), allowMissingColumns=True
    )


def _count_logged_values(
    log: DataFrame,
    *group_exprs: str,
    nulls: bool = False,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Count the numeric input values of deduplicated requests, grouped by ``group_exprs``.

    ``gather`` co-locates each group in one partition, so deduplication and counting need no further shuffle.
    """
    requests = logs.deduplicate_requests(
        log, *group_exprs, *INCOME.numeric, gather=gather
    )
    group_cols = requests.columns[1 : 1 + len(group_exprs)]
    return value_counts(
        requests, INCOME.numeric, group_cols, nulls, by_sorting=gather is not None
    )


def _count_daily_values(log: DataFrame) -> DataFrame:
    """Materialize value counts by day. A feature that is entirely null on a day gets a zero count for that day."""
    return materialize_as_parquet(
        drift.zero_null_counts(_count_logged_values(log, logs.DAY_EXPR, nulls=True))
    )


def _baseline_counts(
    spark: SparkSession, data_dir: str, model_dir: str | None, *group_cols: str
) -> DataFrame:
    return value_counts(
        load_active_baseline(spark, data_dir, model_dir), INCOME.numeric, group_cols
    )


def _record_retrain_decision(results: DataFrame, history: Table) -> DataFrame:
    """Set ``retrain`` on every per-feature result if any feature drifted, and append the results to ``history``."""
    results = results.withColumnRenamed("drifted", "retrain")
    feature_rows = sorted(
        results.collect(), key=lambda row: INCOME.numeric.index(row.feature)
    )
    decision = {"retrain": any(row.retrain for row in feature_rows)}
    decision_df = literal_rows(
        results.sparkSession,
        (row.asDict() | decision for row in feature_rows),
        results.schema,
    )
    history.append(decision_df.selectExpr("current_timestamp() AS checked_at", "*"))
    return decision_df


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    log_dir: str | None = None,
    significance: float = SIGNIFICANCE_LEVEL,
    min_gap: float = 0.0,
    exact: bool = False,
) -> DataFrame:
    """Test every numeric feature of the logged inputs against the baseline, and decide whether to retrain.

    ``retrain`` is true if any feature drifted; the CLI then exits with status 3. The results are appended to the
    drift history. A KS statistic below ``min_gap`` never counts as drift. With ``exact``, small samples get exact
    p-values.
    """
    baseline = pad_with_zero_counts(
        _baseline_counts(spark, data_dir, model_dir), INCOME.numeric
    )
    ks_stats = drift.compute_ks_stats(
        baseline, _count_logged_values(_read_production_log(spark, data_dir, log_dir))
    )
    results = drift.with_drift_status(ks_stats, exact, significance, min_gap)
    history = Table(resolve_output_folder(spark, output_dir) / "drift_history")
    return _record_retrain_decision(
        results.select("feature", *KS_RESULT_COLUMNS, "status", "drifted"), history
    )


def monitor_json_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Test the inputs in raw JSON prediction logs against the baseline, and decide whether to retrain.

    Logs are read from ``log_dir``, defaulting to ``data_dir``. Missing logs are treated as no data, and unparseable
    files are listed in a quarantine table. Small samples get exact p-values. The CLI exits with status 3 on drift.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = parse_and_quarantine_logs(
        read_log_files(spark, log_dir or data_dir, required=False), folder
    )
    baseline = pad_with_zero_counts(
        _baseline_counts(spark, data_dir, model_dir), INCOME.numeric
    )
    drift_df = drift.with_drift_status(
        drift.compute_ks_stats(baseline, value_counts(records, INCOME.numeric)),
        exact=True,
    )
    results = drift_df.selectExpr(
        "feature",
        "n1",
        "n2",
        "ks_stat",
        _METHOD_IF_TESTED,
        "p_value",
        "status",
        "drifted",
    )
    return _record_retrain_decision(results, Table(folder / "json_log_drift_history"))


def snapshot_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the training features and each numeric feature's exact distribution under the next run id."""
    folder = resolve_output_folder(spark, output_dir) / "baselines"
    snapshots = CommitLog(folder)
    run_id = snapshots.latest()[0] + 1
    run_folder = folder / f"run-{run_id}"
    features = (
        Table(run_folder / "features")
        .overwrite(read_table(spark, data_dir, "person_features"))
        .read()
    )
    cumulative_counts = running_sums(
        stage(value_counts(features, INCOME.numeric)), ["feature"], ["value"], ["n"]
    )
    distributions = Table(run_folder / "distributions").overwrite(
        cumulative_counts.selectExpr(
            "feature",
            "value",
            "n",
            "n_before + n AS cum_n",
            "cum_n / n_total AS cum_share",
        )
    )
    snapshots.add(run_id, {"run_id": run_id, "timestamp_utc": utc_now()})
    return distributions.read()


def daily_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Test each day's inputs against the baseline, to see when drift began and which days lack data.

    The output covers every day in the log's date range; a rerun replaces the stored rows for those days.
    """
    counts = _count_daily_values(_read_production_log(spark, data_dir))
    date_spine = counts.selectExpr(
        "explode(sequence(min(day), max(day))) AS day"
    ).selectExpr(
        "day", f"explode(array({literals(INCOME.numeric)})) AS feature", "0L AS n"
    )
    samples = counts.where("n > 0").unionByName(date_spine, allowMissingColumns=True)
    ks_stats = drift.compute_ks_against_baseline(
        _baseline_counts(spark, data_dir, model_dir), samples, ["day"]
    )
    results = drift.with_drift_status(ks_stats).selectExpr(
        "day",
        "feature",
        *KS_RESULT_COLUMNS,
        "status",
        "bool_or(drifted) OVER (PARTITION BY day) AS day_drifted",
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "daily_drift", ["day"])
        .upsert(results, ["day"])
        .read()
    )


def caller_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Test each known caller's inputs against the baseline, to trace drift to its source.

    A low-volume caller is counted and sorted in one task, which emits only values where the CDF difference can peak.
    """
    log = _read_production_log(spark, data_dir).where("caller_id IS NOT NULL")
    baseline = stage(_baseline_counts(spark, data_dir, model_dir))
    callers = GroupsBySize(log, ["caller_id"], len(INCOME.numeric))
    small_counts = _count_logged_values(
        callers.small, "caller_id", gather=callers.gather
    )
    large_counts = _count_logged_values(callers.large, "caller_id")
    samples = drift.possible_peaks(baseline, small_counts, ["caller_id"]).unionByName(
        large_counts, allowMissingColumns=True
    )
    ks_stats = drift.compute_ks_against_baseline(baseline.rows, samples, ["caller_id"])
    return drift.with_drift_status(ks_stats.where("n1 > 0")).select(
        "caller_id", "feature", *KS_RESULT_COLUMNS, "drifted"
    )


def segment_drift_exact(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    segment: str = "native_country",
) -> DataFrame:
    """Test for drift within each segment, with exact p-values where the samples are small."""
    baseline = _baseline_counts(spark, data_dir, model_dir, segment).where(
        f"{segment} IS NOT NULL"
    )
    logged = _count_logged_values(_read_production_log(spark, data_dir), segment).where(
        f"{segment} IS NOT NULL"
    )
    ks_stats = drift.compute_ks_stats(baseline, logged, [segment]).where(
        "ks_stat IS NOT NULL"
    )
    return drift.with_drift_status(ks_stats, exact=True).select(
        segment, "feature", *KS_RESULT_COLUMNS, "method", "drifted"
    )


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each training load against all earlier loads, to catch distribution shift before training."""
    features = read_table(spark, data_dir, "person_features")
    load_dates = sorted(
        day for (day,) in features.select("load_date").distinct().collect()
    )
    filter_pairs = {
        day: (f"load_date < {literal(day)}", f"load_date = {literal(day)}")
        for day in load_dates[1:]
    }
    counts = value_counts(features, INCOME.numeric, ["load_date"], nulls=True)
    results = drift.with_drift_status(
        drift.compute_pairwise_ks(counts, filter_pairs, "load_date")
    )
    return results.select("load_date", "feature", *KS_RESULT_COLUMNS, "status")


def _results_until_first_drift(
    days: Sequence[date], ks_results: list[Row], baseline_day: date | None
) -> list[dict]:
    """Return daily results up to and including the first drift; later days were tested against a stale baseline."""
    results = []
    for day in days:
        by_feature = {
            row.feature: row
            for row in ks_results
            if row.day == day and row.ks_stat is not None
        }
        drifted = [
            name
            for name in INCOME.numeric
            if name in by_feature and by_feature[name].drifted
        ]
        results.append(
            {
                "day": day,
                "baseline_day": baseline_day,
                "n_tested": len(by_feature),
                "max_ks_stat": max(
                    (row.ks_stat for row in by_feature.values()), default=None
                ),
                "drifted_features": drifted,
                "retrain": bool(drifted),
            }
        )
        if drifted:
            break
    return results


def _next_baseline_day(result: Row | None) -> date | None:
    return result and (result.day if result.retrain else result.baseline_day)


def rolling_baseline_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    look_ahead: int = 14,
) -> DataFrame:
    """Backfill daily drift results, resetting the baseline to a day's inputs whenever that day drifts.

    Each day depends on earlier results. The log is aggregated once, and every day is tested against the previous
    one in a single pass, which covers each day that follows a drift. Otherwise, an iteration tests the next
    ``look_ahead`` days against the active baseline and keeps the results through the first drift. Every iteration
    is persisted, and a rerun resumes after the last one.
    """
    history = Table(
        resolve_output_folder(spark, output_dir) / "rolling_drift"
    ).recover()
    latest = (
        history.read_as(_DAILY_RESULT_SCHEMA).orderBy("day", ascending=False).first()
    )
    log = _read_production_log(spark, data_dir)
    counts = _count_daily_values(
        logs.filter_date_range(log, _next_baseline_day(latest) or latest.day)
        if latest
        else log
    )
    days = sorted(day for (day,) in counts.select("day").distinct().collect())
    pending = [day for day in days if not latest or day > latest.day]
    next_day_map = collection_literal(
        {str(day): next_day for day, next_day in pairwise(days)}, "MAP<STRING, DATE>"
    )
    previous_counts = counts.withColumn(
        "day", expr(f"{next_day_map}[string(day)]")
    ).where("day IS NOT NULL")
    day_over_day = drift.with_drift_status(
        drift.compute_ks_stats(previous_counts, counts, ["day"])
    ).collect()
    training_counts = value_counts(
        read_table(spark, data_dir, "person_features"), INCOME.numeric
    )

    while pending:
        baseline_day = _next_baseline_day(latest)
        batch_days = pending[:look_ahead]
        baseline = (
            counts.where(f"day = {literal(baseline_day)} AND n > 0")
            if baseline_day
            else training_counts
        )
        ks_stats = drift.compute_ks_against_baseline(
            baseline, counts.where(f"day IN ({literals(batch_days)})"), ["day"]
        )
        results = _results_until_first_drift(
            batch_days, drift.with_drift_status(ks_stats).collect(), baseline_day
        )
        while results[-1]["retrain"] and len(results) < len(pending):
            results += _results_until_first_drift(
                [pending[len(results)]], day_over_day, results[-1]["day"]
            )
        history.append(literal_rows(spark, results, _DAILY_RESULT_SCHEMA))
        latest, pending = Row(**results[-1]), pending[len(results) :]
    return history.read_as(_DAILY_RESULT_SCHEMA)


def confidence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the served scores for week-over-week drift, an early warning that needs no labels."""
    scores = logs.get_scored_requests(
        _read_production_log(spark, data_dir), INCOME, logs.WEEK_EXPR
    )
    current_counts = materialize(value_counts(scores, ["score"], ["week_start"]))
    previous_counts = current_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "* EXCEPT (week_start)"
    )
    ks_stats = drift.compute_ks_stats(
        previous_counts, current_counts, ["week_start"]
    ).where("ks_stat IS NOT NULL")
    return drift.with_drift_status(ks_stats).selectExpr(
        "week_start",
        *KS_RESULT_COLUMNS,
        "drifted",
        "mean1 AS mean_before",
        "mean2 AS mean_now",
    )


def categorical_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the weekly drift of each categorical feature's distribution from the baseline."""
    requests = logs.deduplicate_requests(
        _read_production_log(spark, data_dir), logs.WEEK_EXPR, *INCOME.text
    )
    weekly_counts = value_counts(requests, INCOME.text, ["week_start"], nulls=True)
    baseline = value_counts(
        load_active_baseline(spark, data_dir, model_dir), INCOME.text
    )
    return drift.compute_categorical_drift(baseline, weekly_counts, ["week_start"])


def unseen_categories(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List the categories seen in production but not in training, which the encoder silently maps to zeros."""
    log = _read_production_log(spark, data_dir)
    baseline = value_counts(
        load_active_baseline(spark, data_dir, model_dir), INCOME.text
    )
    input_values = unpivot_columns(
        log.select("*", "inputs.*"),
        INCOME.text,
        ["request_id", "caller_id", "predicted_at"],
    )
    unseen = (
        Lookup(baseline.drop("n"), ["feature", "value"])
        .attach(input_values.where("value IS NOT NULL"), "anti")
        .distinct()
        .groupBy("feature", "value")
        .agg(
            *exprs(
                "count(*) AS n_requests",
                "count(DISTINCT caller_id) AS n_callers",
                "min(predicted_at) AS first_seen",
                "max(predicted_at) AS last_seen",
            )
        )
    )
    non_null_flags = logs.deduplicate_requests(
        log, *(f"nvl2({name}, true, NULL) AS {name}" for name in INCOME.text)
    )
    feature_totals = null_counts(non_null_flags, INCOME.text).selectExpr(
        "feature", "n_rows - n_null AS n_values"
    )
    return unseen.join(broadcast(feature_totals), "feature").selectExpr(
        "* EXCEPT (n_values)", "n_requests / n_values AS share"
    )


def drift_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    column: str = "value",
    segment: str = "event_type",
    time_column: str = "ts",
    cutoff: str = "2024-01-21T00:00:00Z",
) -> DataFrame:
    """Test a numeric column of any table for drift per segment, comparing rows before ``cutoff`` with the rest."""
    df = read_table(spark, data_dir, table)
    cutoff_expr = (
        f"CAST({literal(cutoff)} AS {df.schema[time_column].dataType.simpleString()})"
    )

    def count_values(comparison: str) -> DataFrame:
        filtered_df = df.where(
            f"{quote_identifier(time_column)} {comparison} {cutoff_expr}"
        )
        return drift.zero_null_counts(
            value_counts(filtered_df, [column], [segment], nulls=True)
        )

    ks_stats = drift.compute_ks_stats(count_values("<"), count_values(">="), [segment])
    return drift.with_drift_status(ks_stats).select(
        quote_identifier(segment), *KS_RESULT_COLUMNS, "status"
    )
