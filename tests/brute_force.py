"""Brute-force reference implementations of the statistics and the model, operating on Python lists of rows."""

import math
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np

from tidemark.spec import INCOME


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row.get(column) is not None]


def ks_stat(sample1: list, sample2: list) -> Fraction:
    points = sorted({*sample1, *sample2})
    cum_counts = [
        np.searchsorted(sorted(sample), points, side="right")
        for sample in (sample1, sample2)
    ]
    return Fraction(
        int(np.abs(cum_counts[0] * len(sample2) - cum_counts[1] * len(sample1)).max()),
        len(sample1) * len(sample2),
    )


def asymptotic_ks_p_value(statistic: float, n1: int, n2: int) -> float:
    x = statistic * math.sqrt(n1 * n2 / (n1 + n2))
    return (
        1.0
        if x < 0.2
        else 2
        * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 200))
    )


def exact_ks_p_value(statistic: Fraction, n1: int, n2: int) -> float:
    """Compute the exact p-value by counting, in integer arithmetic, the lattice paths that stay below the statistic."""
    limit, paths = statistic * n1 * n2, [1] + [0] * n2
    for i in range(n1 + 1):
        for j in range(n2 + 1):
            paths[j] = (
                paths[j] + (paths[j - 1] if j else 0)
                if abs(i * n2 - j * n1) < limit
                else 0
            )
    return float(1 - Fraction(paths[n2], math.comb(n1 + n2, n1)))


def roc_auc(rows: list[dict], scores) -> float | None:
    scores = np.asarray(scores)
    is_positive = np.array([row["income"] == INCOME.positive for row in rows])
    if is_positive.all() or not is_positive.any():
        return None
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )


class DenseModel:
    """Preprocessing and class-balanced logistic regression on a dense matrix, fit to convergence by Newton's method."""

    def __init__(
        self, preprocessing_rows: list[dict], train_rows: list[dict], c: float = 1.0
    ):
        self._scalings = {}
        self._modes = {}
        self.columns = []
        for name in INCOME.numeric:
            if values := non_null_values(preprocessing_rows, name):
                median = statistics.median(values)
                imputed = np.array(
                    values + [median] * (len(preprocessing_rows) - len(values)),
                    dtype=float,
                )
                self._scalings[name] = median, imputed.mean(), imputed.std() or 1
                self.columns.append((name, None))
        for name in INCOME.text:
            if counts := Counter(sorted(non_null_values(preprocessing_rows, name))):
                self._modes[name] = counts.most_common(1)[0][0]
                self.columns += [(name, value) for value in counts]
        self.columns.append(("intercept", None))

        self._x = self._matrix(train_rows)
        self._y = np.array([row["income"] == INCOME.positive for row in train_rows])
        self._weights = (
            c * len(self._y) / 2 / np.where(self._y, self._y.sum(), (~self._y).sum())
        )
        self._penalty = np.array(
            [name != "intercept" for name, _ in self.columns], dtype=float
        )
        self.coefficients = np.zeros(len(self.columns))
        for _ in range(25):
            p = 1 / (1 + np.exp(-self._x @ self.coefficients))
            gradient = (
                self._x.T @ (self._weights * (p - self._y))
                + self._penalty * self.coefficients
            )
            hessian = self._x.T * (self._weights * p * (1 - p)) @ self._x + np.diag(
                self._penalty
            )
            self.coefficients -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-6

    def _cell(self, row: dict, name: str, category: str | None) -> float:
        value = row.get(name)
        if name in self._scalings:
            median, mean, std = self._scalings[name]
            return ((median if value is None else value) - mean) / std
        return (
            name == "intercept"
            or (self._modes[name] if value is None else value) == category
        )

    def _matrix(self, rows: list[dict]) -> np.ndarray:
        return np.array(
            [[self._cell(row, *column) for column in self.columns] for row in rows],
            dtype=float,
        )

    def objective(self, coefficients: np.ndarray) -> float:
        losses = np.logaddexp(0, np.where(self._y, -1, 1) * (self._x @ coefficients))
        return self._penalty @ coefficients**2 / 2 + self._weights @ losses

    def predict(self, rows: list[dict]) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._matrix(rows) @ self.coefficients))


def get_labelled_rows(tables: dict[str, list[dict]]) -> list[dict]:
    incomes = {
        row["row_id"]: row["income"]
        for row in tables["person_targets"]
        if row["income"] in INCOME.classes
    }
    return [
        row | {"income": incomes[row["row_id"]]}
        for row in tables["person_features"]
        if row["row_id"] in incomes
    ]


def deduplicate_requests(request_log: list[dict]) -> list[dict]:
    return list(
        {row["request_id"]: row | (row["inputs"] or {}) for row in request_log}.values()
    )


def with_latest_labels(rows: list[dict], outcomes: list[dict]) -> list[dict]:
    valid_reports = (
        report for report in outcomes if report["income"] in INCOME.classes
    )
    sorted_reports = sorted(
        valid_reports,
        key=lambda report: (report["reported_at"], report["income"] == INCOME.positive),
    )
    incomes = {report["request_id"]: report["income"] for report in sorted_reports}
    return [
        row | {"income": incomes[row["request_id"]]}
        for row in rows
        if row["request_id"] in incomes
    ]
