"""Scoring with a logistic regression model stored as a table of terms, including its preprocessing.

A term is (model_id, feature, category, fill, center, scale, weight) and contributes weight * (x - center) / scale.
Here x is a numeric feature's value, or an indicator that a text feature equals ``category``. Null features are
imputed with ``fill``, which the intercept always uses. The terms are combined into one expression per feature, so
that scoring is a plain projection.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tidemark.errors import MissingInputError
from tidemark.functions.sql import (
    exprs,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.operators.labels import class_name
from tidemark.operators.lookups import CategoryLookup
from tidemark.operators.profile import finite_or_null
from tidemark.spec import DatasetSpec

INTERCEPT = "intercept"
DECISION_THRESHOLD = 0.5


@dataclass
class Model:
    """A model ready for scoring, with terms aggregated per feature in ``sums`` and category slopes in ``slopes``."""

    model_id: int
    spec: DatasetSpec
    sums: dict[str, Row]
    slopes: CategoryLookup

    def _contributions(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with helper columns added, and the per-feature contribution expressions that use them."""
        slope_columns = {
            feature: f"_slope{i}" for i, feature in enumerate(self.spec.text)
        }

        def build_contribution_expr(feature: str) -> str:
            if feature not in self.sums:
                return "0D"
            terms = self.sums[feature]
            value_expr = finite_or_null(df, feature)
            if feature in slope_columns:
                non_null_expr = (
                    f"nvl({slope_columns[feature]}, 0D) + {literal(terms.at_zero)}"
                )
            else:
                at_center = terms.slope * terms.center + terms.at_zero
                non_null_expr = f"{literal(terms.slope)} * ({value_expr} - {literal(terms.center)}) + {literal(at_center)}"
            return (
                f"if({value_expr} IS NULL, {literal(terms.when_null)}, {non_null_expr})"
            )

        return self.slopes.attach(df, slope_columns), {
            feature: build_contribution_expr(feature) for feature in self.spec.features
        }

    def with_probability(
        self, df: DataFrame, output_column: str = "p_high"
    ) -> DataFrame:
        """Add the probability of the positive class."""
        prepared_df, contributions = self._contributions(df)
        intercept = self.sums[INTERCEPT].when_null if INTERCEPT in self.sums else 0.0
        logit = " + ".join([literal(intercept), *contributions.values()])
        return prepared_df.selectExpr(
            *quote_identifiers(df.columns),
            f"1 / (1 + exp(-({logit}))) AS {output_column}",
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add model_id, p_high, the predicted class, and ``probability``, the confidence in that class."""
        return self.with_probability(df).selectExpr(
            "*",
            f"{self.model_id}L AS model_id",
            f"{class_name(f'p_high > {DECISION_THRESHOLD}', self.spec)} AS prediction",
            "greatest(p_high, 1 - p_high) AS probability",
        )

    def explain(self, df: DataFrame, key: str, n_reasons: int) -> DataFrame:
        """Return each row's top ``n_reasons`` features by absolute contribution, breaking ties by feature order."""
        prepared_df, contributions = self._contributions(df)
        contribution_columns = [
            f"{expr} AS c{i}" for i, expr in enumerate(contributions.values())
        ]
        ranking_structs = ", ".join(
            f"struct(-abs(c{i}) AS size, {i} AS place, c{i} AS contribution)"
            for i in range(len(contribution_columns))
        )
        return (
            prepared_df.selectExpr(quote_identifier(key), *contribution_columns)
            .selectExpr(
                quote_identifier(key),
                f"posexplode(slice(sort_array(array({ranking_structs})), 1, {n_reasons})) AS (i, reason)",
            )
            .selectExpr(
                quote_identifier(key),
                "i + 1 AS reason_rank",
                f"array({literals(contributions)})[reason.place] AS feature",
                "reason.contribution",
            )
        )


def load_model(terms: DataFrame, model_id: int, spec: DatasetSpec) -> Model:
    """Load a model from a terms table, collecting only one row per feature to the driver."""
    model_terms = terms.where(f"model_id = {model_id}").selectExpr(
        f"if(feature IN ({literals(spec.features)}), feature, {literal(INTERCEPT)}) AS feature",
        "category",
        "fill",
        "center",
        "weight / if(scale = 0, 1, scale) AS value",
    )
    aggregated_terms = model_terms.groupBy("feature").agg(
        *exprs(
            "count(category) AS n_categories",
            "sum(value) AS slope",
            "min(center) AS center",
            "sum(-value * center) AS at_zero",
            "sum(value * (fill - center)) AS when_null",
        )
    )
    sums = {row.feature: row for row in aggregated_terms.collect()}
    cardinalities = {
        feature: sums[feature].n_categories for feature in spec.text if feature in sums
    }
    # The category used to impute nulls is the most frequent one.
    return Model(
        model_id,
        spec,
        sums,
        CategoryLookup(model_terms.withColumnRenamed("fill", "n"), cardinalities),
    )


def load_latest_model(terms: DataFrame, spec: DatasetSpec) -> Model:
    """Load the model with the highest ID."""
    latest_model_id = terms.selectExpr("max(model_id)").first()[0]
    if latest_model_id is None:
        raise MissingInputError("There is no stored model to load.")
    return load_model(terms, latest_model_id, spec)
