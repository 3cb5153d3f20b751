"""Train the class-balanced, L2-regularised logistic regression classifier.

Each solver step aggregates the loss and its derivatives in one Spark pass. One-hot columns are highly correlated, so
Spark ML's gradient-only solver needs over a hundred passes; Hessian preconditioning reduces that to about ten.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.errors import TrainingError
from tidemark.functions.lbfgs import Evaluation, minimize
from tidemark.functions.log_loss import (
    BLOCK_SCHEMA,
    SUMS_SCHEMA,
    CoefficientLayout,
    as_blocks,
    loss_sums,
    split_sums,
)
from tidemark.functions.sql import exprs, literal_rows
from tidemark.operators.labels import is_positive
from tidemark.operators.preprocess import MOST_FREQUENT, Preprocessor
from tidemark.operators.scoring import INTERCEPT, Model, load_model
from tidemark.session import materialize
from tidemark.spec import DatasetSpec

MAX_ITERATIONS = 1000

# The solver stops when the relative decrease in the objective falls below this tolerance.
TOLERANCE = 1e-7

# The solver makes many passes over the data, so the overhead of smaller tasks outweighs the extra parallelism.
_ROWS_PER_TASK = 500_000

# The preconditioner includes cross terms for this many of the most frequent categories. Affects speed, not the result.
_MAX_COMMON_CATEGORIES = 256


@dataclass
class Classifier:
    """A fitted model, with ``terms`` in the format ``scoring`` expects and training report metadata in ``facts``."""

    model_id: int
    terms: DataFrame
    facts: dict[str, Any]

    def model(self, spec: DatasetSpec) -> Model:
        return load_model(self.terms, self.model_id, spec)


class TrainingSet:
    """Labelled rows, encoded once and reused across fits.

    The encoded rows are materialized, so losing an executor during training requires a re-read but reruns no joins.
    """

    def __init__(self, rows: DataFrame, preprocessor: Preprocessor, spec: DatasetSpec):
        self._preprocessor = preprocessor
        self._spec = spec
        self._layout = CoefficientLayout(
            len(preprocessor.scalings),
            len(preprocessor.codings),
            preprocessor.width + 1,
        )
        encoded_df = preprocessor.assemble(rows).selectExpr(
            f"{is_positive(spec)} AS positive", "numeric_values", "hot_positions"
        )
        self._blocks = materialize(
            encoded_df.mapInArrow(partial(as_blocks, layout=self._layout), BLOCK_SCHEMA)
        )
        self.n_rows, self.n_positive = self._blocks.selectExpr(
            "nvl(sum(n_rows), 0)", "nvl(sum(n_positive), 0)"
        ).first()

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    def fit(self, c: float = 1.0, model_id: int = 0) -> Classifier:
        """Minimise ||coefficients||^2 / 2 + c * sum(weight * log loss), using balanced class weights."""
        if not self.has_both_classes:
            missing_class = (
                self._spec.negative if self.n_positive else self._spec.positive
            )
            raise TrainingError(
                f"Cannot train: no training row has the class {missing_class}."
            )
        initial_guess = np.zeros(self._layout.size)
        solution, iterations = minimize(
            partial(self._objective, c), initial_guess, TOLERANCE, MAX_ITERATIONS
        )
        metadata = {
            "c": c,
            "n_train_samples": self.n_rows,
            "solver": "l-bfgs",
            "iterations": iterations,
            "converged": iterations < MAX_ITERATIONS,
        }
        return Classifier(
            model_id, materialize(self._as_terms(solution, model_id)), metadata
        )

    @cached_property
    def _common(self) -> np.ndarray:
        """Coefficient indices of the intercept, the numeric features and the most frequent categories."""
        top_slots_df = (
            self._preprocessor.categories.orderBy(*exprs("-n"), "slot")
            .limit(_MAX_COMMON_CATEGORIES)
            .select("slot")
        )
        slot_offset = self._layout.n_numeric + 1
        return np.array(
            [
                *range(slot_offset),
                *sorted(slot_offset + slot for (slot,) in top_slots_df.collect()),
            ]
        )

    def _objective(self, c: float, coefficients: np.ndarray) -> Evaluation:
        layout = self._layout
        common_indices = self._common
        weights = tuple(
            c * self.n_rows / (2 * n)
            for n in (self.n_rows - self.n_positive, self.n_positive)
        )
        sum_partition = partial(
            loss_sums,
            layout=layout,
            coefficients=coefficients,
            class_weights=weights,
            common=common_indices,
        )
        sums_df = (
            self._blocks.coalesce(self.n_rows // _ROWS_PER_TASK + 1)
            .mapInArrow(sum_partition, SUMS_SCHEMA)
            .groupBy("position")
            .agg(*exprs("sum(value) AS value"))
        )
        loss, gradient, diagonal, off_diagonal = split_sums(
            sums_df.toArrow(), layout, len(common_indices)
        )
        if not np.isfinite(loss):
            raise TrainingError("Cannot train: the loss is not a finite number.")
        # The intercept is not regularised, so clamp the Hessian diagonal to keep it positive.
        penalty_mask = np.arange(layout.size) > 0
        diagonal = np.maximum(diagonal + penalty_mask, np.finfo(float).eps)

        def precondition(vector: np.ndarray) -> np.ndarray:
            result = vector / diagonal
            result[common_indices] = np.linalg.solve(
                off_diagonal + np.diag(diagonal[common_indices]), vector[common_indices]
            )
            return result

        return Evaluation(
            loss + penalty_mask @ coefficients**2 / 2,
            gradient + penalty_mask * coefficients,
            precondition,
        )

    def _as_terms(self, solution: np.ndarray, model_id: int) -> DataFrame:
        spark = self._blocks.sparkSession
        intercept = float(solution[0])
        coefficients = solution[1:]
        weights = pa.table(
            {"position": range(len(coefficients)), "weight": coefficients}
        )
        null_fill_expr = (
            "is_mode"
            if self._preprocessor.null_policy == MOST_FREQUENT
            else "category IS NULL"
        )
        terms_df = (
            self._preprocessor.slots()
            .join(
                spark.createDataFrame(weights, "position BIGINT, weight DOUBLE"),
                "position",
            )
            .selectExpr(
                f"{model_id}L AS model_id",
                "feature",
                "category",
                f"nvl(median, double({null_fill_expr})) AS fill",
                "nvl(mean, 0D) AS center",
                "nvl(scale, 1D) AS scale",
                "weight",
            )
        )
        intercept_row = {
            "model_id": model_id,
            "feature": INTERCEPT,
            "fill": 1,
            "center": 0,
            "scale": 1,
        }
        return terms_df.unionByName(
            literal_rows(
                spark, [intercept_row | {"weight": intercept}], terms_df.schema
            )
        )
