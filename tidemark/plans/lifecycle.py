"""Resumable end-to-end pipeline from delivered CSV files to a registered model."""

import logging
from collections.abc import Callable
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import MissingInputError
from tidemark.functions.sql import exprs, literal_rows
from tidemark.operators import labels
from tidemark.operators.deliveries import LINE_KEY
from tidemark.operators.runs import OPTIONAL_ARTIFACTS, REQUIRED_ARTIFACTS
from tidemark.operators.sampling import stratified_split
from tidemark.plans.evaluation import write_evaluation_report
from tidemark.plans.features import fit_and_save_preprocessor
from tidemark.plans.ingestion import ingest_into, validate_ingested_deliveries
from tidemark.plans.labelling import IS_POSITIVE
from tidemark.plans.registry import ModelRegistry
from tidemark.plans.training import train_on_split
from tidemark.session import materialize_as_parquet
from tidemark.sources.folders import Folder, resolve_output_folder
from tidemark.sources.ingested import IngestedTables
from tidemark.sources.models import ModelStore, load_preprocessor
from tidemark.sources.tables import Table
from tidemark.spec import INCOME

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "delivery_id BIGINT, line_no BIGINT, income STRING, split STRING, p_high DOUBLE"
)


class Run:
    """A single pipeline run. Stages read only the persisted output of earlier ones, so it can resume at any stage."""

    def __init__(self, folder: Folder, run_id: int, data_dir: str, model_name: str):
        self._spark = folder.spark
        self._root = folder
        self._data_dir = data_dir
        self._model_name = model_name
        self._version = ModelStore(folder).version(run_id, f"run-{run_id}")
        self._folder = self._version.folder
        self._done = self._folder / "finished_stages"
        self._ingested, self._scores = IngestedTables(folder), Table(
            self._folder / "scores"
        )

    @property
    def finished(self) -> bool:
        return self._done.has("run.json")

    def complete(self) -> DataFrame:
        """Run the remaining stages and return the labelled rows scored by the new model."""
        self._run_stages(self.ingest, self.validate)
        if self._folder.read_json("validation_report.json")["status"] == "success":
            self._run_stages(
                self.split, self.fit_features, self.train, self.evaluate, self.register
            )
            result = self._scores.read()
        else:
            logger.warning(
                "No delivery passed validation, so run %d trains no model.",
                self._version.model_id,
            )
            result = literal_rows(self._spark, [], _RESULT_SCHEMA)
        self._done.write_report("run", {})
        return result

    def _run_stages(self, *stages: Callable[[], None]) -> None:
        for stage in stages:
            if not self._done.has(f"{stage.__name__}.json"):
                logger.info("Run %d: %s", self._version.model_id, stage.__name__)
                stage()
                self._done.write_report(stage.__name__, {})

    @cached_property
    def _joined(self) -> DataFrame:
        """Features joined to labels, materialized once for the validate and split stages."""
        return materialize_as_parquet(self._ingested.rows())

    def ingest(self) -> None:
        ingest_into(self._root, self._data_dir)
        self._folder.write_report(
            "ingestion_report", self._root.read_json("ingestion_report.json")
        )

    def validate(self) -> None:
        """Validate each delivery independently and write the validation report."""
        grouped = validate_ingested_deliveries(self._ingested, self._joined).groupBy(
            "passed", "warnings", "errors"
        )
        results = grouped.agg(
            *exprs("count(*) AS deliveries", "sum(n_rows) AS rows")
        ).collect()
        passed = [result for result in results if result.passed]
        report = {
            "status": "success" if passed else "failed",
            "errors": [] if passed else ["No delivery passed the quality rules."],
            "warnings": sorted(
                {warning for result in passed for warning in result.warnings}
            ),
            "structure": {
                "rows": sum(result.rows for result in passed),
                "columns": len(INCOME.features),
            },
            "verdicts": [result.asDict() for result in results],
        }
        self._folder.write_report("validation_report", report)

    def split(self) -> None:
        """Write the rows of passing deliveries with their split assignment. The table is also the drift baseline."""
        passed_df = self._ingested.without_failed(self._joined)
        has_valid_label = labels.has_valid_label(INCOME)
        labelled = stratified_split(
            passed_df.where(has_valid_label), INCOME.target, LINE_KEY
        )
        unlabelled = passed_df.where(f"({has_valid_label}) IS NOT TRUE")
        self._version.baseline.overwrite(
            labelled.unionByName(unlabelled, allowMissingColumns=True)
        )

    def fit_features(self) -> None:
        fit_and_save_preprocessor(
            self._version.baseline.read().select(*INCOME.features), self._folder
        )

    def train(self) -> None:
        train_on_split(
            self._version.baseline.read(),
            load_preprocessor(self._folder),
            self._version,
        )

    def evaluate(self) -> None:
        scored = self._version.load(INCOME).with_probability(
            self._version.baseline.read().where("split IS NOT NULL")
        )
        scores = self._scores.overwrite(
            scored.select(*LINE_KEY, "income", "split", "p_high")
        ).read()
        write_evaluation_report(
            scores.selectExpr("p_high AS score", IS_POSITIVE),
            self._version.model_id,
            self._folder,
        )

    def register(self) -> None:
        """Register the run and activate its model. Raise if a required artifact is missing."""
        for name in REQUIRED_ARTIFACTS:
            if not self._folder.has(f"{name}.json"):
                raise MissingInputError(
                    f"Run {self._version.model_id} cannot be registered without its {name}."
                )
        ModelRegistry(self._root).register(
            self._version.artifacts(self._model_name), OPTIONAL_ARTIFACTS
        )
        ModelStore(self._root).publish(self._version)


def run_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: int | None = None,
    model_name: str = "income",
) -> DataFrame:
    """Ingest, validate, fit features, train, evaluate and register, starting from the delivered CSV files.

    The model is trained on all deliveries ingested into ``output_dir`` so far that pass the quality rules. Without a
    ``run_id``, an interrupted run resumes after its last completed stage; if there is none, a new run starts.
    Returns the scored labelled rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    if run_id is not None:
        return Run(folder, run_id, data_dir, model_name).complete()
    candidates = (
        Run(folder, next_id, data_dir, model_name)
        for next_id in count(ModelStore(folder).next_id())
    )
    return next(run for run in candidates if not run.finished).complete()
