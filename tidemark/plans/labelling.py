"""Jobs that join features to labels and keep reported outcomes up to date."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import literal
from tidemark.operators import labels, logs
from tidemark.operators.lookups import Lookup
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import read_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

IS_POSITIVE = f"{labels.is_positive(INCOME)} AS positive"
LABEL_BUCKETS = 16


def read_features_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "person_features"), read_table(
        spark, data_dir, "person_targets"
    )


def stored_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows that have a valid class label."""
    return labels.get_labelled_rows(
        *read_features_and_targets(spark, data_dir), "row_id", INCOME
    )


def with_outcomes(
    spark: SparkSession, data_dir: str, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its latest reported income and add the ``positive`` flag."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return labels.with_current_labels(requests, outcomes, INCOME, how).selectExpr(
        "*", IS_POSITIVE
    )


def read_stored_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored labelled rows as training rows, with their load date as ``period``."""
    labelled = stored_labelled_rows(spark, data_dir)
    return labels.as_training_rows(
        labelled, "stored", "row_id", INCOME, "load_date AS period"
    )


def read_feedback_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged requests that have inputs and a reported label as training rows, with their week as ``period``."""
    log = read_table(spark, data_dir, "prediction_log").where("inputs IS NOT NULL")
    labelled = with_outcomes(
        spark,
        data_dir,
        logs.deduplicate_requests(log, *INCOME.features, logs.WEEK_EXPR),
    )
    return labels.as_training_rows(
        labelled, "feedback", "request_id", INCOME, "week_start AS period"
    )


def _find_unmatched_rows(features: DataFrame, targets: DataFrame) -> DataFrame:
    return labels.find_unmatched_rows(features, targets, "row_id", INCOME).select(
        "row_id", "problem", "load_date", "income"
    )


def align_features_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join features to labels on row_id and write the result partitioned by load date, plus an unmatched rows table."""
    folder, (features, targets) = resolve_output_folder(
        spark, output_dir
    ), read_features_and_targets(spark, data_dir)
    encoded = targets.where("income IS NOT NULL").selectExpr(
        "*", f"int({labels.is_positive(INCOME)}) AS is_high"
    )
    joined = labels.join_targets(features, encoded, "row_id")
    labelled_table, _ = run_concurrently(
        spark,
        lambda: Table(folder / "labelled_rows", ["load_date"]).overwrite(joined),
        lambda: Table(folder / "rows_left_out").overwrite(
            _find_unmatched_rows(features, targets)
        ),
    )
    return labelled_table.read()


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows missing features, a target row or a label, which a row count check alone can miss."""
    features, targets = read_features_and_targets(spark, data_dir)
    n_features, n_targets = run_concurrently(spark, features.count, targets.count)
    return _find_unmatched_rows(features, targets).selectExpr(
        "*", f"{literal(n_features == n_targets)} AS counts_equal"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of rows with identical features, ignoring row_id, and flag those with conflicting labels."""
    return labels.find_duplicate_groups(
        *read_features_and_targets(spark, data_dir), "row_id", "load_date", INCOME
    )


class LabelStore:
    """Storage for each request's current label and its deduplicated outcome reports.

    Labels are always recomputed from a request's full report history, so merges are idempotent and order-independent,
    and a merge that failed between the two table writes can be completed by retrying it. Both tables are partitioned
    into hash buckets of request_id. The first merge fixes the bucket count; a batch touches only its own buckets.
    """

    def __init__(self, folder: Folder, n_buckets: int = LABEL_BUCKETS):
        if not folder.has("label_buckets.json"):
            folder.publish_json("label_buckets.json", n_buckets)
        self._bucket = f"pmod(hash(request_id), {folder.read_json('label_buckets.json')}) AS bucket"
        self._reports = Table(folder / "outcome_reports", ["bucket"])
        self._labels = Table(folder / "labels", ["bucket"])

    def merge(self, outcomes: DataFrame) -> None:
        reports = materialize(
            labels.get_valid_reports(outcomes, INCOME).selectExpr("*", self._bucket)
        )
        self._reports.insert_new(reports, reports.columns)
        request_ids = Lookup(reports.select("request_id").distinct(), ["request_id"])
        history = request_ids.narrow(self._reports.read_beside(reports))
        # Join after aggregating to avoid skew from requests with very many reports.
        updates = labels.get_current_labels(history, INCOME).join(
            request_ids.facts, "request_id", "semi"
        )
        self._labels.upsert(
            updates.selectExpr("*", self._bucket), ["bucket", "request_id"]
        )

    def read(self) -> DataFrame:
        return self._labels.read().drop("bucket")


def upsert_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
    buckets: int = LABEL_BUCKETS,
) -> DataFrame:
    """Upsert outcome reports and corrections into the table of each request's current ground-truth income.

    Reports are merged in ``n_batches`` time windows, each committed separately. A new table gets ``buckets``
    partitions; choose enough that a single partition is quick to rewrite.
    """
    outcomes = read_table(spark, data_dir, "outcomes")
    store = LabelStore(resolve_output_folder(spark, output_dir), buckets)
    min_ts, max_ts = outcomes.selectExpr(
        *(f"nvl(unix_micros({agg}(reported_at)), 0)" for agg in ("min", "max"))
    ).first()
    interval = (max_ts - min_ts) // n_batches + 1
    for start in range(min_ts, max_ts + 1, interval):
        in_window = f"reported_at >= timestamp_micros({start}) AND reported_at < timestamp_micros({start + interval})"
        store.merge(outcomes.where(in_window))
    return store.read()


def merge_feedback_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored labelled rows and the labelled production requests into the next training table.

    If a request's label was corrected since the last merge, its existing row is updated.
    """
    table = Table(
        resolve_output_folder(spark, output_dir) / "training_rows", ["origin", "period"]
    )
    training_df = read_stored_training_rows(spark, data_dir).unionByName(
        read_feedback_training_rows(spark, data_dir)
    )
    return table.upsert(training_df, ["origin", "source_id"]).read().drop("period")
