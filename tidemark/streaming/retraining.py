"""A scoring service with automatic retraining: two streams that share only the serving log and the model store."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.errors import TrainingError
from tidemark.functions.sql import quote_identifier
from tidemark.functions.times import utc_day
from tidemark.operators import labels, logs
from tidemark.operators.profile import value_counts
from tidemark.operators.scoring import Model, load_latest_model
from tidemark.plans.labelling import read_stored_training_rows
from tidemark.plans.serving import ScoringService
from tidemark.plans.training import train_on_full_dataset
from tidemark.session import materialize, materialize_as_parquet
from tidemark.sources.catalog import read_table, read_table_or_empty, stream_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import ModelStore
from tidemark.sources.tables import Table
from tidemark.spec import INCOME, hyphenated
from tidemark.streaming.monitors import DRIFT_WINDOW_DAYS, WindowedDrift
from tidemark.streaming.runner import (
    FILES_PER_BATCH,
    await_streams,
    deduplicate_requests,
    expand_dates,
    start_stream,
)

logger = logging.getLogger(__name__)


class HotSwapScorer:
    """Scores each batch with a single model, switching to newly published models between batches."""

    def __init__(self, folder: Folder, initial_model: Model):
        self._service = ScoringService(folder)
        self._store = ModelStore(folder)
        self._model = initial_model

    def __call__(self, requests: DataFrame, batch_name: str) -> None:
        published = self._store.current()
        if published and published.model_id > self._model.model_id:
            logger.info(
                "Switching from model %d to model %d.",
                self._model.model_id,
                published.model_id,
            )
            self._model = published.load(INCOME)
        self._service.answer(requests, self._model, batch_name)


class DriftRetrainer:
    """Tests the windows affected by each batch against the active baseline, and publishes a new model on drift.

    The new model is trained on the stored rows plus every request seen so far with a reported income. Windows that
    overlap one already handled by retraining are ignored, so each distribution shift causes only one retraining. If
    the training data is identical to the active model's, drift is reported but the model is not replaced.
    """

    def __init__(self, folder: Folder, data_dir: str, initial_model: Model):
        self._folder = folder
        self._data_dir = data_dir
        self._lowest_id = initial_model.model_id + 1
        self._store = ModelStore(folder)
        self._requests = Table(folder / "monitored_requests")
        self._windows = WindowedDrift(folder / "monitored_counts")
        self._checks = Table(folder / "drift_checks")
        self._baselines: dict[int | None, DataFrame] = {}

    def __call__(self, requests: DataFrame, batch_name: str) -> None:
        self._requests.append(requests, batch_name)
        drift_results = self._windows.test(
            requests, batch_name, self._baseline_counts()
        )
        self._checks.upsert(drift_results, ["window_start"])
        drifted_windows = {
            start
            for (start,) in drift_results.where("status = 'drift'")
            .select("window_start")
            .collect()
        }
        handled_windows = set(
            map(
                date.fromisoformat,
                self._store.announcement().get("answered_windows", []),
            )
        )
        if pending_windows := drifted_windows - expand_dates(
            handled_windows, 1 - DRIFT_WINDOW_DAYS, DRIFT_WINDOW_DAYS - 1
        ):
            self._retrain(pending_windows, handled_windows)

    def _baseline_counts(self) -> DataFrame:
        """Return the active baseline's value counts, computed once per model."""
        version = self._store.current()
        model_id = version and version.model_id
        if model_id not in self._baselines:
            spark = self._folder.spark
            baseline = (
                version.baseline.read()
                if version
                else read_table(spark, self._data_dir, "person_features")
            )
            self._baselines = {
                model_id: materialize(value_counts(baseline, INCOME.numeric))
            }
        return self._baselines[model_id]

    def _retrain(self, pending_windows: set[date], handled_windows: set[date]) -> None:
        spark = self._folder.spark
        report = {"window_starts": sorted(pending_windows)}
        outcomes = read_table_or_empty(spark, self._data_dir, "outcomes")
        labelled = labels.with_current_labels(self._requests.read(), outcomes, INCOME)
        feedback = labels.as_training_rows(
            labelled, "feedback", "request_id", INCOME, "day AS period"
        )
        training_df = materialize_as_parquet(
            read_stored_training_rows(spark, self._data_dir).unionByName(feedback)
        )
        checksum = training_df.selectExpr(
            "string(nvl(sum(CAST(xxhash64(*) AS DECIMAL(28))), 0))"
        ).first()[0]
        if checksum == self._store.announcement().get("rows_checksum"):
            self._folder.write_report(
                "retrain_report", {"status": "nothing_new", **report}
            )
            return
        version = self._store.draft(self._lowest_id)
        try:
            train_on_full_dataset(training_df, version)
        except TrainingError as error:
            logger.error("Retraining failed; the service keeps its model. %s", error)
            self._folder.write_report(
                "retrain_report", {"status": "failed", "error": str(error), **report}
            )
            return
        self._store.publish(
            version,
            answered_windows=sorted(handled_windows | pending_windows),
            rows_checksum=checksum,
        )
        self._folder.write_report("retrain_report", {"status": "success", **report})


def _stream_served_inputs(folder: Folder) -> DataFrame:
    """Stream request_id, the features and the day received from the serving log."""
    log_folder = ScoringService(folder).log.folder
    fields = ", ".join(
        f"{quote_identifier(hyphenated(c.name))} {c.dataType.simpleString()}"
        for c in INCOME.schema
    )
    reader = folder.spark.readStream.schema(
        f"request_id BIGINT, received_at TIMESTAMP, input STRUCT<{fields}>"
    )
    # Use a glob so the stream can start before the scorer has written any files.
    records = reader.parquet(f"{log_folder.path}/day=*").selectExpr(
        "request_id", "input.*", utc_day("received_at")
    )
    return records.toDF("request_id", *INCOME.features, "day")


def start_self_retraining_service(
    requests: DataFrame,
    log: DataFrame,
    data_dir: str,
    folder: Folder,
    interval: str | None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scoring stream on the requests and the retraining stream on the prediction feed and serving log."""
    initial_model = load_latest_model(
        read_table(folder.spark, data_dir, "model_terms"), INCOME
    )
    logged_inputs = logs.select_with_inputs(
        log.where("inputs IS NOT NULL"), *INCOME.features, logs.DAY_EXPR
    )
    inputs = deduplicate_requests(
        logged_inputs.unionByName(_stream_served_inputs(folder))
    )
    return (
        start_stream(
            deduplicate_requests(requests),
            HotSwapScorer(folder, initial_model),
            folder,
            "scoring",
            interval,
        ),
        start_stream(
            inputs,
            DriftRetrainer(folder, data_dir, initial_model),
            folder,
            "retraining",
            interval,
        ),
    )


def read_served_predictions(folder: Folder) -> DataFrame:
    """Return every scored request with the id of the model that scored it."""
    predictions = ScoringService(folder).predictions()
    return predictions.select(
        "request_id", "received_at", "model_id", "prediction", "probability"
    )


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score requests, retrain in the background on drift, and switch the running scorer to each new model.

    The two streams run independently. Without an ``interval`` they stop after processing the available input, so a
    second pass checks the requests scored in the first pass for drift.
    """
    folder = resolve_output_folder(spark, output_dir)
    for _ in range(1 if interval else 2):
        feeds = (
            stream_table(spark, data_dir, name, files_per_batch)
            for name in ("api_requests", "prediction_log")
        )
        await_streams(
            *start_self_retraining_service(*feeds, data_dir, folder, interval)
        )
    return read_served_predictions(folder)
