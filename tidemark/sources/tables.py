"""Result tables stored as plain Parquet or JSON directories in Spark's standard layout, readable by any tool.

Spark's built-in overwrite deletes old files before the new ones are committed, so an interrupted job loses data.
To avoid this, new data is written to a staging directory and then renamed into the table. Replaced data is moved to
``_replaced/<table>/``, outside the table, and must be cleaned up manually.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.errors import MissingInputError
from tidemark.functions.sql import (
    literal_rows,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.operators.lookups import Lookup
from tidemark.session import materialize
from tidemark.sources.folders import Folder

# Schema sidecar file. Column types cannot be reliably inferred from partition paths, JSON or an empty table.
_SCHEMA = "_schema"
# Maximum number of partitions to list in a partition-pruning filter.
_PARTITIONS_IN_FILTER = 1000


class Table:
    """A single-writer table stored under ``<folder>/<partition column>=<value>/``. Key columns must not be null.

    With ``gather``, rows are rebalanced before writing to avoid small files and to split skewed partitions across
    tasks. Tables with only a few partitions can skip this shuffle.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        gather: bool = True,
    ):
        self.folder = folder
        self._partition_by = list(partition_by)
        self._format = file_format
        self._gather = gather
        self._incoming = folder.parent / "_incoming" / folder.name
        self._replaced = folder.parent / "_replaced" / folder.name

    @property
    def exists(self) -> bool:
        return self.folder.has(_SCHEMA)

    def read(self) -> DataFrame:
        if not self.exists:
            raise MissingInputError(f"There is no table in {self.folder.path}.")
        return self._load(self.folder)

    def _load(self, folder: Folder) -> DataFrame:
        schema = StructType.fromJson(folder.read_json(_SCHEMA))
        return folder.spark.read.load(folder.path, self._format, schema).selectExpr(
            *quote_identifiers(schema.names)
        )

    def read_as(self, schema: str) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist yet."""
        empty_df = literal_rows(self.folder.spark, [], schema)
        return (
            self.read().selectExpr(*quote_identifiers(empty_df.columns))
            if self.exists
            else empty_df
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        if not self._partition_by:
            return self.read()
        partitions = df.select(*self._partition_by).distinct()
        partition_expr = f"to_json(array({', '.join(f'string({quote_identifier(name)})' for name in self._partition_by)}))"
        partition_values = [
            value
            for (value,) in partitions.selectExpr(partition_expr).take(
                _PARTITIONS_IN_FILTER + 1
            )
        ]
        if len(partition_values) > _PARTITIONS_IN_FILTER:
            return Lookup(partitions, self._partition_by).attach(self.read(), "semi")
        return self.read().where(
            f"{partition_expr} IN ({literals(partition_values or [None])})"
        )

    def not_stored(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet.

        ``df`` must be materialized, and rows with the same key must belong to the same partition. Existing keys are
        first filtered to those in ``df``, so a small batch does not shuffle the table's history.
        """
        if not self.exists:
            return df
        existing_keys = Lookup(df.select(*key_cols).distinct(), key_cols).narrow(
            self.read_beside(df).select(*key_cols)
        )
        return df.join(existing_keys, list(key_cols), "anti").selectExpr(
            *quote_identifiers(df.columns)
        )

    def overwrite(self, df: DataFrame) -> "Table":
        """Replace the entire table with ``df``."""
        return self.recover()._publish(self._stage(df), "table")

    def append(self, df: DataFrame, idempotency_key: str | None = None) -> "Table":
        """Append rows. Appends with the same ``idempotency_key``, such as a micro-batch ID, are applied only once."""
        if idempotency_key is None:
            return self.recover()._publish(self._stage(df), "rows")
        if not self.recover()._incoming.has(idempotency_key):
            self._stage(df, "/rows").parent.move_to(self._incoming / idempotency_key)
        if (self._incoming / idempotency_key).has("rows"):
            (self._incoming / idempotency_key / "rows").merge_into(self.folder)
        return self

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> "Table":
        """Insert the rows whose key is not in the table yet."""
        return self.append(
            self.not_stored(materialize(df), key_cols) if self.recover().exists else df
        )

    def replace_partitions(
        self, df: DataFrame, scope: DataFrame | None = None
    ) -> "Table":
        """Overwrite the partitions present in ``df`` and drop any others present in ``scope``."""
        if not self._partition_by or not self.recover().exists:
            return self.overwrite(df)
        staging_dir = self._stage(df)
        if scope is not None:
            staged_partitions = self._load(staging_dir).select(*self._partition_by)
            stale_partitions = scope.select(*self._partition_by).subtract(
                staged_partitions.distinct()
            )
            stale_values = materialize(
                stale_partitions.selectExpr(
                    *(f"string({name}) AS {name}" for name in self._partition_by)
                )
            )
            for partition in stale_values.toLocalIterator():
                if self.folder.has(
                    name := self.folder.partition_name(partition.asDict())
                ):
                    (self.folder / name).move_to(
                        self._replaced / f"{staging_dir.name}-emptied" / name
                    )
        return self._publish(staging_dir, "partitions")

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], scope: DataFrame | None = None
    ) -> "Table":
        """Upsert ``df`` on ``key_cols``, rewriting only the affected partitions.

        ``scope``, if given, must contain every key to replace: those in ``df``, plus any whose rows should be deleted.
        """
        if set(key_cols) == set(self._partition_by) or not self.recover().exists:
            return self.replace_partitions(df, scope)
        key_cols, df = list(key_cols), materialize(df)
        keys = (df if scope is None else scope).select(*key_cols).distinct()
        affected = (
            keys
            if set(self._partition_by) <= set(key_cols)
            else self.read().join(keys, key_cols, "semi").unionByName(df)
        )
        return self.replace_partitions(
            df.unionByName(self.read_beside(affected).join(keys, key_cols, "anti")),
            affected,
        )

    def _stage(self, df: DataFrame, subdir: str = "") -> Folder:
        staging_dir = self._incoming / f"{uuid.uuid4().hex}{subdir}"
        output_df = (
            df.hint("rebalance", *self._partition_by)
            if self._partition_by and self._gather
            else df
        )
        output_df.write.format(self._format).partitionBy(self._partition_by).save(
            staging_dir.path
        )
        staging_dir.write_json(_SCHEMA, df.schema.jsonValue())
        return staging_dir

    def _publish(self, staging_dir: Folder, commit_type: str) -> "Table":
        """Commit a staged append (``rows``) or overwrite (``partitions`` or ``table``) with a single rename."""
        staging_dir.move_to(
            self._incoming / "ready" / commit_type
            if self.folder.has("")
            else self.folder
        )
        return self.recover()

    def recover(self) -> "Table":
        """Apply any pending commit by renaming its files into place, resuming where an interrupted job left off."""
        if not self._incoming.has("ready"):
            return self
        ready_dir = self._incoming / "ready"
        if ready_dir.has("rows"):
            (ready_dir / "rows").merge_into(self.folder)
        for commit_type, depth in (
            ("table", 0),
            ("partitions", len(self._partition_by)),
        ):
            if ready_dir.has(commit_type):
                (ready_dir / commit_type).swap_into(
                    self.folder, ready_dir / "old", depth
                )
        ready_dir.move_to(self._replaced / uuid.uuid4().hex)
        return self
