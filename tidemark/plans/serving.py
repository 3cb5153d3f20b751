"""Jobs that validate scoring requests, score rows and maintain the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import exprs, literal_rows
from tidemark.functions.times import utc_day, utc_week
from tidemark.operators import logs, requests
from tidemark.operators.lookups import Lookup
from tidemark.operators.scoring import Model
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import SCHEMAS, read_table, ensure_min_partitions
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import load_active_model
from tidemark.sources.tables import Table
from tidemark.spec import INCOME, hyphenated

_RECEIVED_DAY = f"{utc_day('received_at')} AS day"
_RECEIVED_WEEK = f"{utc_week('received_at')} AS week"


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        ensure_min_partitions(read_table(spark, data_dir, "api_requests")), INCOME
    )


class ScoringService:
    """Scores request batches, writing a log partitioned by day received and a quarantine table partitioned by week.

    Each request is stored once, even with late or duplicate delivery. Batch jobs deduplicate against the request IDs
    in the tables. Streaming jobs track IDs in their own state and name their batches, so they only need to read the
    tables if a batch job has also written to them. Set ``has_copies=False`` to skip the deduplication shuffles when
    no batch contains duplicate requests.
    """

    def __init__(self, folder: Folder, has_copies: bool = True):
        self._folder = folder
        self._has_copies = has_copies
        self.log = Table(folder / "served_predictions", ["day"])
        self.quarantine = Table(folder / "quarantined_requests", ["week"])

    def _store(self, table: Table, df: DataFrame, batch_name: str | None) -> None:
        batch_write_marker = f"_batch_writes/{table.folder.name}"
        if batch_name is None:
            self._folder.write_report(batch_write_marker, {})
        if self._folder.has(f"{batch_write_marker}.json"):
            table.insert_new(df, ["request_id"])
        else:
            table.append(df, batch_name)

    def answer(
        self, batch_df: DataFrame, model: Model, batch_name: str | None = None
    ) -> None:
        validated_df = materialize(
            requests.validate_requests(ensure_min_partitions(batch_df), INCOME)
        )
        accepted_df = requests.select_accepted_rows(
            validated_df, INCOME, self._has_copies
        )
        log_records = requests.as_log_records(model.score(accepted_df), INCOME)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._store(
                self.log, log_records.selectExpr("*", _RECEIVED_DAY), batch_name
            ),
            lambda: self.reject(validated_df, batch_name),
        )

    def reject(self, validated_df: DataFrame, batch_name: str | None = None) -> None:
        rejected_df = requests.select_rejected_rows(validated_df, self._has_copies)
        self._store(
            self.quarantine, rejected_df.selectExpr("*", _RECEIVED_WEEK), batch_name
        )

    def predictions(self) -> DataFrame:
        """Return the log in the prediction_log schema plus received_at and model_id; empty before the first batch."""
        if not self.log.exists:
            schema = (
                f"{SCHEMAS['prediction_log']}, received_at TIMESTAMP, model_id BIGINT"
            )
            return literal_rows(self.log.folder.spark, [], schema)
        return requests.as_prediction_log(self.log.read(), INCOME)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate queued requests, score and log the valid ones with the latest model, and quarantine the rest.

    Returns the response for every request recorded in the output folder. Reruns do not log duplicates.
    """
    service = ScoringService(resolve_output_folder(spark, output_dir))
    service.answer(
        read_table(spark, data_dir, "api_requests"),
        load_active_model(spark, data_dir, model_dir, INCOME),
    )
    scored_df = service.log.read().selectExpr(
        "request_id",
        "caller_id",
        "true AS accepted",
        "output.prediction",
        "output.probability",
    )
    rejected_df = service.quarantine.read().selectExpr(
        "request_id", "caller_id", "false AS accepted"
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def request_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid requests with their bodies and return one row per rule violation."""
    service = ScoringService(resolve_output_folder(spark, output_dir))
    service.reject(_read_validated_requests(spark, data_dir))
    return service.quarantine.read().selectExpr("request_id", "inline(violations)")


def accepted_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid requests into typed rows and store them with the training files' hyphenated column names."""
    column_mapping = {name: hyphenated(name) for name in INCOME.features}
    accepted_df = requests.select_accepted_rows(
        _read_validated_requests(spark, data_dir), INCOME
    )
    table = Table(resolve_output_folder(spark, output_dir) / "accepted_requests")
    return (
        table.overwrite(accepted_df.withColumnsRenamed(column_mapping))
        .read()
        .toDF(*accepted_df.columns)
    )


def rejections_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rejection counts and rates per caller. Anonymous callers form one group."""
    return requests.compute_rejection_rates(_read_validated_requests(spark, data_dir))


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the full feature table with the latest model. A rerun overwrites that model's scores for each load."""
    model = load_active_model(spark, data_dir, model_dir, INCOME)
    partition_cols = ["model_id", "load_date"]
    scored_df = model.score(read_table(spark, data_dir, "person_features"))
    table = Table(resolve_output_folder(spark, output_dir) / "scores", partition_cols)
    table.upsert(
        scored_df.select(
            "row_id", *partition_cols, "p_high", "prediction", "probability"
        ),
        partition_cols,
    )
    return table.read().where(f"model_id = {model.model_id}").drop("load_date")


def rescore_logged_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore logged inputs with the latest model and flag the predictions that would change."""
    model = load_active_model(spark, data_dir, model_dir, INCOME)
    partition_cols = ["model_id", "day"]
    log_df = read_table(spark, data_dir, "prediction_log").where("inputs IS NOT NULL")
    # Deduplicate after scoring so that the shuffle operates on narrow rows.
    rescored_df = model.score(
        log_df.selectExpr(
            "request_id", "prediction AS old_prediction", logs.DAY_EXPR, "inputs.*"
        )
    ).selectExpr(
        *partition_cols,
        "request_id",
        "old_prediction",
        "prediction AS new_prediction",
        "probability AS new_probability",
        "prediction != old_prediction AS flipped",
    )
    table = Table(
        resolve_output_folder(spark, output_dir) / "replayed_predictions",
        partition_cols,
    ).upsert(rescored_df.distinct(), partition_cols)
    return table.read().where(f"model_id = {model.model_id}").drop(*partition_cols)


def explain_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n_reasons: int = 3
) -> DataFrame:
    """Return the top contributing features for each row's score. Positive contributions favour the positive class."""
    model = load_active_model(spark, data_dir, model_dir, INCOME)
    return model.explain(
        read_table(spark, data_dir, "person_features"), "row_id", n_reasons
    )


def compact_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the append-only log, compact it into a few files per day, and return daily statistics.

    Only partitions with new requests are rewritten, merging the new rows with the existing ones.
    """
    log_df = read_table(spark, data_dir, "prediction_log").selectExpr(
        "*", logs.DAY_EXPR
    )
    compacted_table = Table(
        resolve_output_folder(spark, output_dir) / "compacted_log", ["day"]
    ).recover()
    merged_df = log_df
    if compacted_table.exists:
        new_ids = compacted_table.not_stored(
            materialize(log_df.select("request_id", "day").distinct()), ["request_id"]
        )
        affected_days = Lookup(new_ids.select("day").distinct(), ["day"])
        merged_df = affected_days.attach(log_df, "semi").unionByName(
            compacted_table.read_beside(affected_days.facts)
        )
    compacted_df = compacted_table.replace_partitions(merged_df.distinct()).read()
    daily_stats = compacted_df.groupBy("day").agg(
        *exprs(
            "count(*) AS n_requests",
            f"count_if({utc_day('logged_at')} > day) AS n_late",
            "count(DISTINCT caller_id) AS n_callers",
            "min(predicted_at) AS first_at",
            "max(predicted_at) AS last_at",
        )
    )
    return daily_stats.join(
        log_df.groupBy("day").agg(*exprs("count(*) AS n_logged")), "day", "left"
    ).selectExpr(
        "* EXCEPT (n_logged)", "greatest(n_logged - n_requests, 0) AS n_dropped"
    )


def export_json_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log as JSON Lines partitioned by day, for tools that consume input and output records.

    A rerun overwrites the partitions it exports. Returns the records read back from the export, flattened.
    """
    json_records = logs.as_json_records(
        read_table(spark, data_dir, "prediction_log"), INCOME
    )
    export_table = Table(
        resolve_output_folder(spark, output_dir) / "json_log", ["day"], "json"
    ).upsert(json_records, ["day"])
    flattened_df = export_table.read().selectExpr("request_id", "input.*", "output.*")
    renamed_df = flattened_df.toDF(
        "request_id", *INCOME.features, "prediction", "probability", "predicted_at"
    )
    return renamed_df.selectExpr(
        "* EXCEPT (predicted_at)", "timestamp(predicted_at) AS predicted_at"
    )
