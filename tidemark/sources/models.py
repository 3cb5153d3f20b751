"""Preprocessor persistence, and a versioned store that publishes each model with its preprocessor and baseline."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import MissingInputError
from tidemark.functions.sql import literal_rows
from tidemark.functions.times import utc_now
from tidemark.operators.preprocess import CategoryEncoding, Preprocessor, NumericScaling
from tidemark.operators.runs import OPTIONAL_ARTIFACTS, REQUIRED_ARTIFACTS
from tidemark.operators.scoring import Model, load_model, load_latest_model
from tidemark.sources.catalog import SCHEMAS, read_table
from tidemark.sources.folders import CommitLog, Folder
from tidemark.sources.tables import Table
from tidemark.spec import DatasetSpec


def save_preprocessor(preprocessor: Preprocessor, folder: Folder) -> None:
    """Write the per-feature state as JSON and the potentially high-cardinality categories as a table."""
    Table(folder / "categories").overwrite(preprocessor.categories)
    state = {
        "numeric": preprocessor.numeric,
        "text": preprocessor.text,
        "null_policy": preprocessor.null_policy,
        "scalings": {
            name: scaling._asdict() for name, scaling in preprocessor.scalings.items()
        },
        "codings": {
            name: encoding._asdict() for name, encoding in preprocessor.codings.items()
        },
    }
    folder.write_report("preprocessor", state)


def load_preprocessor(folder: Folder) -> Preprocessor:
    if not folder.has("preprocessor.json"):
        raise MissingInputError(f"There is no saved preprocessor in {folder.path}.")
    state = folder.read_json("preprocessor.json")
    return Preprocessor(
        state["numeric"],
        state["text"],
        state["null_policy"],
        {
            name: NumericScaling(**scaling)
            for name, scaling in state["scalings"].items()
        },
        {
            name: CategoryEncoding(**encoding)
            for name, encoding in state["codings"].items()
        },
        Table(folder / "categories").read(),
    )


@dataclass(frozen=True)
class ModelVersion:
    """A directory containing one model's terms, preprocessor, drift baseline and reports."""

    model_id: int
    folder: Folder

    @property
    def terms(self) -> Table:
        return Table(self.folder / "terms")

    @property
    def baseline(self) -> Table:
        return Table(self.folder / "baseline")

    def load(self, spec: DatasetSpec) -> Model:
        return load_model(self.terms.read(), self.model_id, spec)

    def artifacts(self, model_name: str) -> DataFrame:
        """Return this version's JSON artifacts as run_artifacts rows for a single run."""
        run_fields = {"run_id": self.model_id, "model_name": model_name}
        rows = []
        for name in (*REQUIRED_ARTIFACTS, *OPTIONAL_ARTIFACTS):
            if self.folder.has(f"{name}.json"):
                document = self.folder.read_json(f"{name}.json")
                artifact = {
                    "artifact": name,
                    "written_at": document["timestamp_utc"],
                    "payload": json.dumps(document),
                }
                rows.append(run_fields | artifact)
        return literal_rows(self.folder.spark, rows, SCHEMAS["run_artifacts"])


class ModelStore:
    """Model versions under ``<folder>/models``. A version is visible only once it is fully written and published."""

    def __init__(self, folder: Folder):
        self._folder = folder / "models"
        self._log = CommitLog(self._folder)

    def announcement(self) -> dict[str, Any]:
        """Return the active version's commit metadata, or an empty dict if nothing has been published."""
        return self._log.latest()[1]

    def current(self) -> ModelVersion | None:
        commit = self.announcement()
        return self.version(commit["model_id"], commit["name"]) if commit else None

    def next_id(self) -> int:
        return self.announcement().get("model_id", 0) + 1

    def version(self, model_id: int, name: str) -> ModelVersion:
        return ModelVersion(model_id, self._folder / name)

    def draft(self, min_model_id: int = 1) -> ModelVersion:
        """Return an empty version for training output. The current version stays active until this one is published."""
        model_id = max(self.next_id(), min_model_id)
        return self.version(model_id, f"model-{model_id}-{uuid.uuid4().hex[:8]}")

    def publish(self, version: ModelVersion, **metadata: Any) -> None:
        """Activate a version, unless it or a newer one is already active."""
        commit_id, commit = self._log.latest()
        if version.model_id > commit.get("model_id", 0):
            name = version.folder.path.removeprefix(f"{self._folder.path}/")
            self._log.add(
                commit_id + 1,
                {
                    "model_id": version.model_id,
                    "name": name,
                    "timestamp_utc": utc_now(),
                    **metadata,
                },
            )


def _find_published_version(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelVersion | None:
    version = ModelStore(Folder(spark, model_dir or data_dir)).current()
    if model_dir and version is None:
        raise MissingInputError(f"No model has been published in {model_dir}.")
    return version


def load_active_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, spec: DatasetSpec
) -> Model:
    """Load the model published in ``model_dir`` or ``data_dir``, falling back to the latest one in model_terms."""
    version = _find_published_version(spark, data_dir, model_dir)
    return (
        version.load(spec)
        if version
        else load_latest_model(read_table(spark, data_dir, "model_terms"), spec)
    )


def load_active_baseline(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Load the drift baseline published in ``model_dir`` or ``data_dir``, falling back to person_features."""
    version = _find_published_version(spark, data_dir, model_dir)
    return (
        version.baseline.read()
        if version
        else read_table(spark, data_dir, "person_features")
    )
