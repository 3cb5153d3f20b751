"""Directory operations and I/O for small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession

from tidemark.errors import WriteConflictError
from tidemark.functions.times import utc_now
from tidemark.session import new_scratch_path


class Folder:
    """A local, HDFS or object-store path. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.removesuffix(self.name) or ".")

    def _locate(self, name: str) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def has(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        file_system, path = self._locate(pattern)
        return [
            entry.getPath().toString() for entry in file_system.globStatus(path) or ()
        ]

    def _entries(self) -> Iterator[tuple[str, bool]]:
        """Return a (name, is_dir) pair for each directory entry."""
        file_system, path = self._locate("")
        return (
            (entry.getPath().getName(), entry.isDirectory())
            for entry in file_system.listStatus(path)
        )

    def partition_name(self, values: Mapping[str, str | None]) -> str:
        """Return the relative path that Spark writes to for the given partition values."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return "/".join(
            catalog_utils.getPartitionPathString(column, value)
            for column, value in values.items()
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this file or directory. The target must not exist yet."""
        (file_system, source), (_, destination) = self._locate(""), target._locate("")
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise WriteConflictError(f"{target.path} was written by another job.")

    def merge_into(self, target: "Folder") -> None:
        """Recursively move files into ``target``, skipping any that already exist. Safe to retry if interrupted."""
        if not target.has(""):
            return self.move_to(target)
        for name, is_dir in self._entries():
            if is_dir or not target.has(name):
                (self / name).merge_into(target / name)

    def swap_into(self, target: "Folder", backup: "Folder", depth: int) -> None:
        """Move the directories at ``depth`` into ``target``, backing up those they replace. Safe to retry."""
        if depth == 0:
            if target.has(""):
                target.move_to(backup)
            return self.move_to(target)
        for name, is_dir in self._entries():
            if is_dir:
                (self / name).swap_into(target / name, backup / name, depth - 1)

    def read_json(self, name: str) -> Any:
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        content = json.dumps(document, indent=2, default=str).encode()
        file_system, path = self._locate(name)
        stream = file_system.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_report(self, name: str, report: dict[str, Any]) -> None:
        """Write the report to ``<name>.json`` with a UTC timestamp."""
        self.write_json(f"{name}.json", {"timestamp_utc": utc_now(), **report})

    def publish_json(self, name: str, document: Any) -> None:
        """Atomically create a JSON file. The file must not exist yet."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, document)
        (self / temp_name).move_to(self / name)


class CommitLog:
    """A log of JSON commits numbered consecutively from 1, where the latest is current. Assumes a single writer."""

    def __init__(self, folder: Folder):
        self._folder = folder / "_commits"

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its document, or ``(0, {})``. Binary search keeps this cheap for long logs."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low, self._folder.read_json(self._name(low)) if low else {}

    def add(self, version: int, document: dict[str, Any]) -> None:
        self._folder.publish_json(self._name(version), document)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new path under the shared directory."""
    return Folder(spark, output_dir or new_scratch_path(spark, "output"))
