"""Streaming monitors that maintain daily metrics for the prediction feed; late rows update the days they belong to."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, literal
from tidemark.functions.stats import percent
from tidemark.operators import drift, logs, profile
from tidemark.operators.lookups import CategoryLookup
from tidemark.operators.rules import NULL_ERROR_PCT, NULL_WARNING_PCT
from tidemark.plans.monitoring import KS_RESULT_COLUMNS
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import stream_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import load_active_baseline
from tidemark.sources.tables import Table
from tidemark.spec import INCOME
from tidemark.streaming.runner import (
    FILES_PER_BATCH,
    DailyTotals,
    deduplicate_requests,
    run_stream,
    expand_dates,
)

DRIFT_WINDOW_DAYS = 7

_CONFIDENCE = f"if({logs.VALID_PROBABILITY}, probability, NULL) AS confidence"


def _read_prediction_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int, *columns: str
) -> DataFrame:
    """Stream the deduplicated prediction feed with a day column, reading only the requested columns."""
    log = stream_table(spark, data_dir, "prediction_log", files_per_batch)
    return deduplicate_requests(logs.select_with_inputs(log, logs.DAY_EXPR, *columns))


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the daily prediction volume, class rate, mean confidence and late record count."""

    def summarize(requests: DataFrame) -> DataFrame:
        aggs = (
            "count(*) AS n",
            "count(confidence) AS n_valid",
            "sum(confidence) AS total",
            "count_if(late) AS n_late",
        )
        return requests.groupBy("day", "prediction").agg(*exprs(*aggs))

    folder = resolve_output_folder(spark, output_dir)
    counts = DailyTotals(folder / "prediction_counts", ["prediction"], summarize)
    monitor_table = Table(folder / "prediction_monitor")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        daily_metrics = counts.read(counts.add(batch, batch_name)).selectExpr(
            "day",
            "prediction",
            "n",
            "n / sum(n) OVER (PARTITION BY day) AS class_rate",
            "try_divide(total, n_valid) AS mean_confidence",
            "n_late",
        )
        monitor_table.upsert(daily_metrics, ["day"])

    feed = _read_prediction_stream(
        spark, data_dir, files_per_batch, "prediction", _CONFIDENCE, logs.LATE_EXPR
    )
    run_stream(feed, process_batch, folder, "prediction_monitor", interval)
    return monitor_table.read_as(
        "day DATE, prediction STRING, n BIGINT, class_rate DOUBLE, mean_confidence DOUBLE, n_late BIGINT"
    )


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    memory: str = "7 days",
) -> DataFrame:
    """Compute hourly prediction counts and mean confidence with bounded state.

    ``memory`` is how long a request id stays in the deduplication state after it arrives. The watermark uses
    processing time rather than event time, so no row is dropped as late and a bad timestamp cannot affect other rows.
    The trade-off is that a duplicate arriving after its state expires is counted again;
    ``stream_prediction_monitor`` retains its state indefinitely.
    """

    def summarize(requests: DataFrame) -> DataFrame:
        aggs = (
            "count(*) AS n",
            "count(confidence) AS n_valid",
            "sum(confidence) AS total",
        )
        return requests.groupBy("day", "hour", "prediction").agg(*exprs(*aggs))

    folder = resolve_output_folder(spark, output_dir)
    counts = DailyTotals(folder / "hourly_counts", ["hour", "prediction"], summarize)
    traffic_table = Table(folder / "hourly_traffic")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        hourly_totals = counts.read(counts.add(batch, batch_name))
        hourly_metrics = hourly_totals.selectExpr(
            "hour", "prediction", "n", "try_divide(total, n_valid) AS mean_confidence"
        )
        traffic_table.upsert(hourly_metrics, ["hour"])

    log = stream_table(spark, data_dir, "prediction_log", files_per_batch)
    hour_expr = "timestamp_seconds(unix_seconds(predicted_at) - pmod(unix_seconds(predicted_at), 3600)) AS hour"
    feed = logs.select_with_inputs(
        log,
        logs.DAY_EXPR,
        hour_expr,
        "prediction",
        _CONFIDENCE,
        "current_timestamp() AS arrived_at",
    )
    requests = feed.withWatermark("arrived_at", memory).dropDuplicatesWithinWatermark(
        ["request_id"]
    )
    run_stream(requests, process_batch, folder, "hourly", interval)
    return traffic_table.read_as(
        "hour TIMESTAMP, prediction STRING, n BIGINT, mean_confidence DOUBLE"
    )


class WindowedDrift:
    """Maintains daily value counts of the numeric inputs and tests seven-day sliding windows for drift."""

    def __init__(self, folder: Folder):
        def summarize(requests: DataFrame) -> DataFrame:
            return drift.zero_null_counts(
                profile.value_counts(requests, INCOME.numeric, ["day"], nulls=True)
            )

        self._counts = DailyTotals(folder, ["feature", "value"], summarize)

    def test(
        self, batch: DataFrame, batch_name: str, baseline_counts: DataFrame
    ) -> DataFrame:
        """Add a batch to the daily counts and run KS tests on every affected window against the baseline counts."""
        end_offset = DRIFT_WINDOW_DAYS - 1
        window_starts = expand_dates(
            self._counts.add(batch, batch_name), -end_offset, 0
        )
        daily_counts = self._counts.read(expand_dates(window_starts, 0, end_offset))
        results = drift.with_drift_status(
            drift.compute_ks_by_window(
                baseline_counts, daily_counts, window_starts, DRIFT_WINDOW_DAYS
            )
        )
        return materialize(
            results.select("window_start", "feature", *KS_RESULT_COLUMNS, "status")
        )


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Test every seven-day window of the feed against the baseline, and record the windows that require retraining.

    Value counts are stored per day. Each batch retests only the windows that contain one of its days.
    """
    folder = resolve_output_folder(spark, output_dir)
    window_key = ["window_start"]
    baseline_counts = materialize(
        profile.value_counts(
            load_active_baseline(spark, data_dir, model_dir), INCOME.numeric
        )
    )
    detector = WindowedDrift(folder / "input_counts")
    drift_table = Table(folder / "window_drift")
    retrain_table = Table(folder / "retrain_windows")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        drift_results = detector.test(batch, batch_name, baseline_counts)
        drifted = drift_results.where("status = 'drift'").groupBy(window_key)
        retrain_windows = drifted.agg(
            *exprs("sort_array(collect_list(feature)) AS drifted_features")
        )
        run_concurrently(
            spark,
            lambda: drift_table.upsert(drift_results, window_key, drift_results),
            lambda: retrain_table.upsert(retrain_windows, window_key, drift_results),
        )

    run_stream(
        _read_prediction_stream(spark, data_dir, files_per_batch, *INCOME.numeric),
        process_batch,
        folder,
        "drift",
        interval,
    )
    return drift_table.read_as(
        "window_start DATE, feature STRING, n1 BIGINT, n2 BIGINT, ks_stat DOUBLE, p_value DOUBLE, status STRING"
    )


class InputLimits:
    """Detects numeric outliers and unseen categories using the training data's outlier fences and category values."""

    def __init__(self, baseline: DataFrame):
        category_counts = profile.value_counts(baseline, INCOME.text).selectExpr(
            "feature", "value AS category", "1 AS value", "n"
        )
        fences, known_categories = run_concurrently(
            baseline.sparkSession,
            lambda: profile.compute_outlier_fences(baseline, INCOME.numeric),
            lambda: materialize(category_counts),
        )
        cardinalities = dict(known_categories.groupBy("feature").count().collect())
        self._categories = CategoryLookup(known_categories, cardinalities)
        self._known = {name: f"_known{i}" for i, name in enumerate(cardinalities)}
        self._unusual = {
            name: f"{flag} IS NULL" for name, flag in self._known.items()
        } | {
            name: f"{name} NOT BETWEEN {literal(lower)} AND {literal(upper)}"
            for name, (lower, upper) in fences.items()
        }

    def classify(self, requests: DataFrame) -> DataFrame:
        """Replace each feature value with a boolean flagging outliers and unseen categories. Nulls are preserved."""
        flags = (
            f"nvl2({name}, {self._unusual.get(name, 'false')}, NULL) AS {name}"
            for name in INCOME.features
        )
        return self._categories.attach(requests, self._known).selectExpr(
            "request_id", "day", *flags
        )

    def summarize(self, classified: DataFrame) -> DataFrame:
        """Aggregate counts by day and feature. n_unusual is null for features with no values in the training data."""
        count_structs = ", ".join(
            f"struct({literal(name)} AS feature, count(*) AS n, count_if({name} IS NULL) AS n_null, "
            f"if({literal(name in self._unusual)}, count_if({name}), NULL) AS n_unusual)"
            for name in INCOME.features
        )
        return (
            classified.groupBy("day")
            .agg(*exprs(f"array({count_structs}) AS counts"))
            .selectExpr("day", "inline(counts)")
        )


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count nulls, outliers and unseen categories per day, using the training data as the baseline."""
    folder = resolve_output_folder(spark, output_dir)
    limits = InputLimits(load_active_baseline(spark, data_dir, model_dir))
    counts = DailyTotals(folder / "quality_counts", ["feature"], limits.summarize)
    quality_table = Table(folder / "input_quality")

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        daily_metrics = counts.read(
            counts.add(limits.classify(batch), batch_name)
        ).selectExpr(
            "*",
            f"{percent('n_null', 'n')} AS null_pct",
            f"""CASE WHEN null_pct > {NULL_ERROR_PCT} THEN 'error'
                     WHEN null_pct > {NULL_WARNING_PCT} THEN 'warning' ELSE 'ok' END AS level""",
        )
        quality_table.upsert(daily_metrics, ["day"])

    run_stream(
        _read_prediction_stream(spark, data_dir, files_per_batch, *INCOME.features),
        process_batch,
        folder,
        "input_quality",
        interval,
    )
    return quality_table.read_as(
        "day DATE, feature STRING, n BIGINT, n_null BIGINT, null_pct DOUBLE, level STRING, n_unusual BIGINT"
    )
