"""Class balance metrics, and the data quality rules that turn a profile into a score and a pass/fail result."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    array_of,
    exprs,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.operators.profile import null_counts
from tidemark.spec import DatasetSpec

# Null percentages above which a feature triggers a warning or an error, and the minimum acceptable class share.
NULL_WARNING_PCT = 5
NULL_ERROR_PCT = 20
MIN_CLASS_SHARE = 0.15

# The quality score with no violations, and the penalty per violation by severity level.
MAX_SCORE = 100
PENALTIES = {"warnings": 5, "errors": 20}

VALIDATION_RESULT_COLUMNS = ["n_rows", "warnings", "errors", "score", "passed"]


@dataclass(frozen=True)
class Rule:
    """A data quality rule, defined by a SQL condition on batch statistics that is true when the rule is violated."""

    name: str
    level: str
    broken_when: str
    message: str
    null_limit: int | None = None

    def explain(self, null_percentages: Mapping[str, float]) -> str:
        """Format the rule's name and message. Null rules also list the features that exceed the limit."""
        violations = {
            name: pct
            for name, pct in null_percentages.items()
            if self.null_limit and pct > self.null_limit
        }
        features = ", ".join(f"{name} ({pct:g}%)" for name, pct in violations.items())
        return f"{self.name}: {self.message.format(features=features)}"


RULES = (
    Rule(
        "nulls_over_5",
        "warnings",
        f"max_null_pct > {NULL_WARNING_PCT}",
        f"Null in more than {NULL_WARNING_PCT}% of the rows: {{features}}.",
        NULL_WARNING_PCT,
    ),
    Rule(
        "strong_imbalance",
        "warnings",
        f"min_share < {MIN_CLASS_SHARE}",
        f"Some class holds less than {MIN_CLASS_SHARE:.0%} of the labels.",
    ),
    Rule(
        "row_mismatch",
        "errors",
        "row_mismatch",
        "Feature rows and target rows do not pair up.",
    ),
    Rule(
        "nulls_over_20",
        "errors",
        f"max_null_pct > {NULL_ERROR_PCT}",
        f"Null in more than {NULL_ERROR_PCT}% of the rows: {{features}}.",
        NULL_ERROR_PCT,
    ),
    Rule(
        "unexpected_classes",
        "errors",
        "classes_as_expected IS NOT TRUE",
        "The labels are not exactly the expected classes.",
    ),
)


def count_classes(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Return (``by``..., target, n) for every non-null label."""
    labelled = df.where(f"{quote_identifier(target)} IS NOT NULL")
    return labelled.groupBy(*quote_identifiers([*by, target])).agg(
        *exprs("count(*) AS n")
    )


def compute_class_balance(
    class_counts: DataFrame, spec: DatasetSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's size, minority share, imbalance ratio, entropy in nats and expected-classes check."""
    n_expected = (
        f"count_if({quote_identifier(spec.target)} IN ({literals(spec.classes)}))"
    )
    return class_counts.groupBy(*quote_identifiers(by)).agg(
        *exprs(
            "sum(n) AS n_labelled",
            "count(*) AS n_classes",
            "min(n) / sum(n) AS min_share",
            "max(n) / min(n) AS imbalance_ratio",
            "if(count(*) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS entropy",
            f"count(*) = {len(spec.classes)} AND count(*) = {n_expected} AS classes_as_expected",
        )
    )


def apply_rules(batch_stats: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the names of the violated rules as ``warnings`` and ``errors``, then derive ``score`` and ``passed``."""

    def build_violations_expr(level: str) -> str:
        rule_exprs = (
            f"if({rule.broken_when}, {literal(rule.name)}, NULL)"
            for rule in rules
            if rule.level == level
        )
        return f"array_compact({array_of(rule_exprs, 'STRING')}) AS {level}"

    penalty = " + ".join(
        f"{points} * size({level})" for level, points in PENALTIES.items()
    )
    return batch_stats.selectExpr(
        "*", *map(build_violations_expr, PENALTIES)
    ).selectExpr(
        "*",
        f"greatest(0, {MAX_SCORE} - ({penalty})) AS score",
        "size(errors) = 0 AS passed",
    )


def validate_batches(
    batches: DataFrame,
    features: DataFrame,
    class_counts: DataFrame,
    spec: DatasetSpec,
    batch_column: str,
) -> DataFrame:
    """Apply the data quality rules to each batch independently.

    ``batches`` must have one row per value of ``batch_column`` and include a ``row_mismatch`` column.
    """
    null_stats = (
        null_counts(features, spec.features, [batch_column])
        .groupBy(batch_column)
        .agg(*exprs("max(null_pct) AS max_null_pct"))
    )
    return apply_rules(
        batches.join(null_stats, batch_column, "left").join(
            compute_class_balance(class_counts, spec, [batch_column]),
            batch_column,
            "left",
        )
    )
