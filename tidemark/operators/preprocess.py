"""Imputation, standardisation and one-hot encoding, fitted on one table and applied to others without refitting.

Spark ML's built-in stages are unsuitable: ``Imputer`` uses an approximate median, ``StandardScaler`` uses the sample
standard deviation, and ``StringIndexer`` collects all categories to the driver and cannot distinguish nulls from
unseen values.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import (
    array_of,
    count_true,
    exprs,
    literal,
    literal_rows,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.operators.lookups import CategoryLookup
from tidemark.operators.profile import (
    RARE_SHARE_THRESHOLD,
    summarize_numbers,
    finite_or_null,
    value_counts,
    with_shares,
)
from tidemark.operators.running import running_sums
from tidemark.session import run_concurrently, materialize, stage
from tidemark.spec import numeric_columns, text_columns

# Null policies for text features: impute the mode, or encode null as a separate category that sorts last.
MOST_FREQUENT = "most_frequent"
OWN_CATEGORY = "category"
NULL_SLOT_NAME = "None"
RARE_VALUE = "__rare__"

_TRAINING_SET_COLUMN = "_training_set"
_SLOT_SCHEMA = """
    position INT, encoded_name STRING, feature STRING, category STRING,
    median DOUBLE, mean DOUBLE, scale DOUBLE, is_mode BOOLEAN"""


class NumericScaling(NamedTuple):
    """A numeric feature's median, plus its post-imputation mean and population standard deviation (1 if constant)."""

    median: float
    mean: float
    scale: float


class CategoryEncoding(NamedTuple):
    """One-hot encoding metadata for a text feature: slot count, first slot, mode and null slot."""

    size: int
    first_slot: int
    mode: str | None
    null_slot: int | None


@dataclass
class Preprocessor:
    """Fitted preprocessing state. Features with no training values are omitted from ``scalings`` and ``codings``.

    ``categories`` (feature, category, slot, n) stays a DataFrame because its size depends on the data. Its slots are
    indexed from 0 across all text features; in the full feature vector they follow the numeric features.
    """

    numeric: list[str]
    text: list[str]
    null_policy: str
    scalings: dict[str, NumericScaling]
    codings: dict[str, CategoryEncoding]
    categories: DataFrame

    @property
    def n_text_slots(self) -> int:
        return sum(encoding.size for encoding in self.codings.values())

    @property
    def width(self) -> int:
        return len(self.scalings) + self.n_text_slots

    @property
    def fills(self) -> dict[str, float | str]:
        """Imputation values, keyed by feature name."""
        medians = {name: scaling.median for name, scaling in self.scalings.items()}
        modes = {name: encoding.mode for name, encoding in self.codings.items()}
        return medians | modes if self.null_policy == MOST_FREQUENT else medians

    @cached_property
    def _slot_lookup(self) -> CategoryLookup:
        sizes = {name: encoding.size for name, encoding in self.codings.items()}
        return CategoryLookup(self.categories.withColumnRenamed("slot", "value"), sizes)

    def slots(self) -> DataFrame:
        """Return one row per encoded column, with its name and fitted parameters."""
        numeric_records = (
            {
                "position": position,
                "encoded_name": name,
                "feature": name,
                **scaling._asdict(),
            }
            for position, (name, scaling) in enumerate(self.scalings.items())
        )
        mode_conditions = (
            f"feature = {literal(name)} AND category = {literal(encoding.mode)}"
            for name, encoding in self.codings.items()
        )
        category_slots = self.categories.selectExpr(
            f"slot + {len(self.scalings)} AS position",
            f"concat(feature, '_', nvl(category, {literal(NULL_SLOT_NAME)})) AS encoded_name",
            "feature",
            "category",
            f"({' OR '.join(mode_conditions) or 'false'}) IS TRUE AS is_mode",
        )
        numeric_slots = literal_rows(
            category_slots.sparkSession, numeric_records, _SLOT_SCHEMA
        )
        return numeric_slots.unionByName(category_slots, allowMissingColumns=True)

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the feature columns and add ``n_filled``. Numeric features are cast to double."""
        column_exprs = {
            name: f"double({finite_or_null(df, name)})" for name in self.numeric
        }
        column_exprs = {
            name: column_exprs.get(name, quote_identifier(name)) for name in df.columns
        }
        imputed_exprs = {
            name: f"nvl({column_exprs[name]}, {literal(fill_value)})"
            for name, fill_value in self.fills.items()
        }
        return df.selectExpr(
            *(
                f"{expr} AS {quote_identifier(name)}"
                for name, expr in (column_exprs | imputed_exprs).items()
            ),
            count_true(f"{column_exprs[name]} IS NULL" for name in imputed_exprs)
            + " AS n_filled",
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute missing values and standardise the numeric features. Unfitted numeric features become null."""
        scaled_exprs = dict.fromkeys(self.numeric, "double(NULL)") | {
            name: f"({quote_identifier(name)} - {literal(scaling.mean)}) / {literal(scaling.scale)}"
            for name, scaling in self.scalings.items()
        }
        column_exprs = (
            f"{scaled_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
        return self.impute(df).selectExpr(*column_exprs)

    def encode(self, df: DataFrame, first_position: int = 0) -> DataFrame:
        """Apply ``scale`` and add ``hot_positions``, the indices of the active one-hot slots in ascending order.

        A category not seen during fitting sets no slot and is counted in ``n_unseen``.
        """
        slot_columns = {name: f"_slot{i}" for i, name in enumerate(self.codings)}
        slot_exprs = (
            f"if({quote_identifier(name)} IS NULL, {literal(encoding.null_slot)}, {slot_columns[name]}) + {first_position}"
            for name, encoding in self.codings.items()
        )
        return (
            self._slot_lookup.attach(self.scale(df), slot_columns)
            .selectExpr(
                "*",
                f"array_remove({array_of((f'nvl({expr}, -1)' for expr in slot_exprs), 'INT')}, -1) AS hot_positions",
            )
            .selectExpr(
                *quote_identifiers(df.columns),
                "hot_positions",
                f"{len(slot_columns)} - size(hot_positions) AS n_unseen",
            )
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add a sparse feature vector of size ``width``: ``numeric_values`` followed by ones at ``hot_positions``."""
        return self.encode(df, first_position=len(self.scalings)).selectExpr(
            "*",
            f"{array_of(quote_identifiers(self.scalings), 'DOUBLE')} AS numeric_values",
            f"{self.width} AS width",
        )


def fit_preprocessor(
    df: DataFrame, features: Sequence[str], null_policy: str = MOST_FREQUENT
) -> Preprocessor:
    """Fit a preprocessor on all rows. Features are handled by type; types other than numeric and text are skipped."""
    return fit_preprocessors(df, features, {0: "true"}, null_policy)[0]


def fit_preprocessors(
    df: DataFrame,
    features: Sequence[str],
    training_sets: dict[Hashable, str],
    null_policy: str = MOST_FREQUENT,
) -> dict[Hashable, Preprocessor]:
    """Fit one preprocessor per training set, each defined by a SQL condition, in a single pass over the rows."""
    if null_policy not in (MOST_FREQUENT, OWN_CATEGORY):
        raise ConfigurationError(
            f"null_policy must be {MOST_FREQUENT!r} or {OWN_CATEGORY!r}, not {null_policy!r}."
        )
    schema = df.selectExpr(*quote_identifiers(features)).schema
    numeric_features = numeric_columns(schema)
    text_features = text_columns(schema)
    conditions = list(training_sets.values())
    scalings, (encodings, categories) = run_concurrently(
        df.sparkSession,
        lambda: _fit_scalings(df, conditions, numeric_features),
        lambda: _fit_encodings(df, conditions, text_features, null_policy),
    )
    return {
        name: Preprocessor(
            numeric_features,
            text_features,
            null_policy,
            {
                feature: scalings[i, feature]
                for feature in numeric_features
                if (i, feature) in scalings
            },
            {
                feature: encodings[i, feature]
                for feature in text_features
                if (i, feature) in encodings
            },
            categories.where(f"{_TRAINING_SET_COLUMN} = {i}").drop(
                _TRAINING_SET_COLUMN
            ),
        )
        for i, name in enumerate(training_sets)
    }


def _count_values_by_training_set(
    df: DataFrame, conditions: Sequence[str], columns: Sequence[str], nulls: bool
) -> DataFrame:
    """Count values per training set. Rows are counted once even if sets overlap; only the counts are exploded."""
    if len(conditions) == 1:
        return value_counts(df.where(conditions[0]), columns, nulls=nulls).selectExpr(
            f"0 AS {_TRAINING_SET_COLUMN}", "*"
        )
    # Encode membership as one character per set, since grouping by a string is much faster than by an array.
    membership_flags = ", ".join(
        f"if({condition}, '1', '0')" for condition in conditions
    )
    flagged = df.selectExpr(
        *quote_identifiers(columns), f"concat({membership_flags}) AS _sets"
    )
    counts = (
        value_counts(flagged, columns, ["_sets"], nulls)
        .selectExpr(
            "*", f"posexplode(split(_sets, '')) AS ({_TRAINING_SET_COLUMN}, _member)"
        )
        .where("_member = '1'")
    )
    return counts.groupBy(_TRAINING_SET_COLUMN, "feature", "value").agg(
        *exprs("sum(n) AS n")
    )


def _fit_scalings(
    df: DataFrame, conditions: Sequence[str], columns: Sequence[str]
) -> dict[tuple[int, str], NumericScaling]:
    if not columns:
        return {}
    counts = stage(_count_values_by_training_set(df, conditions, columns, nulls=True))
    feature_stats = (
        summarize_numbers(counts, [_TRAINING_SET_COLUMN])
        .where("n > 0")
        .selectExpr(
            _TRAINING_SET_COLUMN,
            "feature",
            "median",
            "if(min_value = max_value, median, (mean * n + median * n_null) / (n + n_null)) AS center",
        )
    )
    fitted = (
        counts.rows.join(broadcast(feature_stats), [_TRAINING_SET_COLUMN, "feature"])
        .groupBy(_TRAINING_SET_COLUMN, "feature", "median", "center")
        .agg(
            *exprs(
                "sqrt(sum(n * pow(nvl(value, median) - center, 2)) / sum(n)) AS deviation"
            )
        )
    )
    return {
        (i, name): NumericScaling(median, mean, stddev or 1.0)
        for i, name, median, mean, stddev in fitted.collect()
    }


def _fit_encodings(
    df: DataFrame, conditions: Sequence[str], columns: Sequence[str], null_policy: str
) -> tuple[dict[tuple[int, str], CategoryEncoding], DataFrame]:
    if not columns:
        schema = f"{_TRAINING_SET_COLUMN} INT, feature STRING, category STRING, slot INT, n BIGINT"
        return {}, literal_rows(df.sparkSession, [], schema)
    counts = _count_values_by_training_set(
        df, conditions, columns, nulls=null_policy == OWN_CATEGORY
    ).selectExpr(
        "*",
        f"array_position(array({literals(columns)}), feature) AS block",
        "1 AS slot",
    )
    indexed = running_sums(
        stage(counts),
        [_TRAINING_SET_COLUMN],
        ["block", "value IS NULL", "value"],
        ["slot"],
    )
    categories = materialize(
        indexed.selectExpr(
            _TRAINING_SET_COLUMN,
            "feature",
            "value AS category",
            "int(slot_before) AS slot",
            "n",
        )
    )
    fitted = categories.groupBy(_TRAINING_SET_COLUMN, "feature").agg(
        *exprs(
            "count(*)",
            "min(slot)",
            "min_by(category, struct(category IS NULL, -n, category))",
            "max(if(category IS NULL, slot, NULL))",
        )
    )
    return {
        (i, name): CategoryEncoding(*encoding_fields)
        for i, name, *encoding_fields in fitted.collect()
    }, categories


def find_common_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, category) for each non-rare value. A feature can have at most 100 of them."""
    shares = with_shares(materialize(value_counts(df, columns)))
    return shares.where(f"share >= {RARE_SHARE_THRESHOLD}").selectExpr(
        "feature", "value AS category"
    )


def fold_rare_categories(
    df: DataFrame, columns: Sequence[str], common: DataFrame
) -> DataFrame:
    """Replace non-null values not returned by ``find_common_categories`` with ``RARE_VALUE``; add ``n_grouped``."""
    common_by_feature = {name: [] for name in columns}
    for feature, category in common.collect():
        common_by_feature[feature].append(category)
    is_rare = {
        name: (
            f"({quote_identifier(name)} NOT IN ({literals(values)})) IS TRUE"
            if values
            else f"{quote_identifier(name)} IS NOT NULL"
        )
        for name, values in common_by_feature.items()
    }
    replacement_exprs = {
        name: f"if({is_rare[name]}, {literal(RARE_VALUE)}, {quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in columns
    }
    return df.selectExpr(
        *(replacement_exprs.get(name, quote_identifier(name)) for name in df.columns),
        f"{count_true(is_rare.values())} AS n_grouped",
    )
