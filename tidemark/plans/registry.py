"""Jobs that register training runs, compare them and choose the one to serve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import utc_now
from tidemark.operators import runs
from tidemark.operators.runs import RUN_KEY
from tidemark.session import run_concurrently, materialize
from tidemark.sources.catalog import has_table, read_table
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.models import ModelStore
from tidemark.sources.tables import Table


class ModelRegistry:
    """Stores registered runs as immutable model versions and tracks rejected runs.

    A run's artifacts and metadata are written as rows of a single file, so each run is registered atomically.
    """

    def __init__(self, folder: Folder):
        self.entries = Table(folder / "registry")
        self.refused = Table(folder / "refused_runs")

    def register(self, artifacts: DataFrame, optional: Sequence[str] = ()) -> None:
        """Register new, complete runs and record the first missing artifact of each incomplete run."""
        first_missing = (
            runs.find_missing_artifacts(artifacts).where("is_first").drop("is_first")
        )

        def append_new_entries() -> None:
            entries = runs.build_registry_entries(artifacts, utc_now(), optional)
            if self.entries.recover().exists:
                entries = self.entries.not_stored(
                    materialize(entries), RUN_KEY
                ).repartition(*RUN_KEY)
            self.entries.append(entries)

        run_concurrently(
            artifacts.sparkSession,
            append_new_entries,
            lambda: self.refused.upsert(first_missing, RUN_KEY, artifacts),
        )


def register_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    optional: Sequence[str] = (),
    model_name: str = "income",
) -> DataFrame:
    """Copy complete runs into the registry, reject incomplete runs, and return the registered artifacts.

    ``optional`` lists artifacts to store in addition to the required ones. If ``data_dir`` has no run_artifacts table
    but is the output folder of a training job, its published version is treated as a single run of ``model_name``.
    """
    version = (
        None
        if has_table(spark, data_dir, "run_artifacts")
        else ModelStore(Folder(spark, data_dir)).current()
    )
    artifacts = (
        version.artifacts(model_name)
        if version
        else read_table(spark, data_dir, "run_artifacts")
    )
    registry = ModelRegistry(resolve_output_folder(spark, output_dir))
    registry.register(artifacts, optional)
    return registry.entries.read().where(f"artifact != '{runs.RUN_METADATA}'")


def registry_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing required artifacts that prevent each run from being registered."""
    return runs.find_missing_artifacts(read_table(spark, data_dir, "run_artifacts"))


def run_reports_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON reports of all runs into a stored long-format metrics table, and record unreadable reports."""
    folder = resolve_output_folder(spark, output_dir)
    artifacts = read_table(spark, data_dir, "run_artifacts")
    reports = materialize(runs.parse_reports(artifacts))
    unreadable_reports = reports.where("report IS NULL").drop("report")
    metrics_table, _ = run_concurrently(
        spark,
        lambda: Table(folder / "run_metrics").upsert(
            runs.extract_report_metrics(reports), RUN_KEY, artifacts
        ),
        lambda: Table(folder / "unreadable_reports").upsert(
            unreadable_reports, RUN_KEY, artifacts
        ),
    )
    return metrics_table.read()


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's validation metrics with the previous run and the best earlier run to detect regressions."""
    return runs.compute_metric_trends(read_table(spark, data_dir, "run_artifacts"))


def current_model_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each model's serving and rollback runs, skipping incomplete, failed or stale runs."""
    serving_runs = runs.select_serving_runs(
        read_table(spark, data_dir, "run_artifacts")
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "current_runs")
        .upsert(serving_runs, ["model_name"])
        .read()
    )
