"""Materialize intermediate tables in shared storage so they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import changed_settings, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back. The shuffle files are no longer needed, so Spark deletes them immediately."""
    spark = df.sparkSession
    with changed_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that persists until the shared directory is cleaned up."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "corpus"))


class Scratch:
    """A context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, f"{self._path}/{next(self._numbers)}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
