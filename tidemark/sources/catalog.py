"""Input table catalog. Each table is a Parquet file or directory named ``<name>.parquet`` in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import MissingInputError
from tidemark.functions.sql import literal_rows
from tidemark.sources.folders import Folder
from tidemark.sources.ingested import IngestedTables
from tidemark.spec import INCOME

FEATURE_COLUMNS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in INCOME.schema
)
_LINES_SCHEMA = "delivery_id BIGINT, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "feature_lines": _LINES_SCHEMA,
    "target_lines": _LINES_SCHEMA,
    "person_features": f"row_id BIGINT, load_date DATE, {FEATURE_COLUMNS_DDL}",
    "person_targets": "row_id BIGINT, income STRING",
    "api_requests": "request_id BIGINT, caller_id BIGINT, received_at TIMESTAMP, body STRING",
    "prediction_log": (
        "request_id BIGINT, caller_id BIGINT, predicted_at TIMESTAMP, logged_at TIMESTAMP, "
        f"inputs STRUCT<{FEATURE_COLUMNS_DDL}>, prediction STRING, probability DOUBLE"
    ),
    "outcomes": "request_id BIGINT, reported_at TIMESTAMP, income STRING",
    "log_files": "file_id BIGINT, json_text STRING",
    "model_terms": (
        "model_id BIGINT, feature STRING, category STRING, fill DOUBLE, center DOUBLE, scale DOUBLE, weight DOUBLE"
    ),
    "run_artifacts": "run_id BIGINT, model_name STRING, artifact STRING, written_at TIMESTAMP, payload STRING",
}

_INGESTED_TABLE_READERS = {
    "person_features": IngestedTables.person_features,
    "person_targets": IngestedTables.person_targets,
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}.parquet")


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not has_table(spark, data_dir, name):
        raise MissingInputError(f"{data_dir} has no table {name}.parquet.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    person_features and person_targets can also be read from an ingestion job's output directory.
    """
    if name in _INGESTED_TABLE_READERS and not has_table(spark, data_dir, name):
        ingested = IngestedTables(Folder(spark, data_dir))
        if ingested.features.exists:
            return _INGESTED_TABLE_READERS[name](ingested)
    _require_table(spark, data_dir, name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet (e.g. the log of a new service)."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return literal_rows(spark, [], SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. Use a glob so single-file tables work too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions so expensive parsing uses every core. Other inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
