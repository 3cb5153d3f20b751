"""SparkSession setup, size thresholds, and the shared checkpoint directory used to truncate lineage."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import ConfigurationError

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Config keys for the thresholds at which an operator switches from its small-data plan to its large-data plan.
WINDOW_ROWS = "spark.tidemark.windowRows"
TASK_ROWS = "spark.tidemark.taskRows"
BROADCAST_BYTES = "spark.tidemark.broadcastBytes"
INLINE_CATEGORIES = "spark.tidemark.inlineCategories"
DEFAULT_LIMITS = {
    WINDOW_ROWS: 250_000,
    TASK_ROWS: 500_000,
    BROADCAST_BYTES: 32 * 1024 * 1024,
    INLINE_CATEGORIES: 256,
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured value of a size limit, or its default."""
    return int(spark.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlsplit(configured_dir).path not in current_dir
    ):
        checkpoint_dir = configured_dir or _get_temp_dir(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tidemark-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet: slower to write, but readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "columns")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame and its row count, which operators use to choose a plan."""

    rows: DataFrame
    size: int


def stage(rows: DataFrame) -> MaterializedFrame:
    """Materialize and count the rows."""
    materialized_df = materialize(rows)
    return MaterializedFrame(materialized_df, materialized_df.count())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first failure.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
