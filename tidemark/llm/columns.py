"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

VALID_TEXT = "make_valid_utf8(nvl(text, ''))"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MEBIBYTE = 2**20


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column with the same name."""
    name = unique_column_name(df)
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def limit_batch_bytes(df: DataFrame) -> None:
    """Cap Arrow batches at 8 MiB unless already configured, since word arrays use more memory than their text."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 8 * MEBIBYTE)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], dict],
    schema_ddl: str,
    input_expr: str = VALID_TEXT,
    slice_bytes: int = MEBIBYTE // 2,
) -> DataFrame:
    """Apply ``compute`` to slices of the SQL expression ``input_expr`` and add the columns it returns, keyed by name.

    ``schema_ddl`` declares their names and types. Only ``input_expr`` is sent to Python, and there is no shuffle.
    """
    limit_batch_bytes(df)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_slice(values: pa.Array) -> pa.StructArray:
        columns = compute(values)
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_batch(values: pa.Array) -> pa.Array:
        step = math.ceil(len(values) * slice_bytes / max(values.nbytes, 1))
        return pa.concat_arrays(
            [
                compute_slice(values.slice(start, step))
                for start in range(0, len(values), step)
            ]
        )

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate the call in a downstream filter.
    return with_struct_fields(
        df, arrow_udf(compute_batch, schema).asNondeterministic()(expr(input_expr))
    )
