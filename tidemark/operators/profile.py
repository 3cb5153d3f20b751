"""Exact column statistics.

The table is scanned once to build value counts for all columns, and every statistic is derived from those counts.
Partial aggregation combines equal values before the shuffle, so a heavily skewed column adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import FractionalType

from tidemark.functions.sql import (
    exprs,
    literal,
    literal_rows,
    literals,
    quote_identifier,
    quote_identifiers,
)
from tidemark.functions.stats import percent
from tidemark.operators.lookups import Lookup
from tidemark.operators.running import running_sums
from tidemark.session import MaterializedFrame, run_concurrently, materialize, stage
from tidemark.spec import numeric_columns, text_columns

# A category is rare below this share of its column; an outlier is more than this many IQRs outside the quartiles.
RARE_SHARE_THRESHOLD = 0.01
IQR_MULTIPLIER = 1.5

_PROFILE_SCHEMA = """
    feature STRING, kind STRING, n BIGINT, n_null BIGINT, min_value DOUBLE, max_value DOUBLE, mean DOUBLE,
    q1 DOUBLE, q3 DOUBLE, outliers BIGINT, cardinality BIGINT, rare BIGINT"""


def finite_or_null(rows: DataFrame, column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null so they cannot corrupt statistics."""
    quoted_name = quote_identifier(column)
    if isinstance(rows.schema[column].dataType, FractionalType):
        return f"if(abs(double({quoted_name})) < double('Infinity'), double({quoted_name}), NULL)"
    return quoted_name


def _unpivot_by_position(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    value_exprs = ", ".join(finite_or_null(rows, name) for name in columns)
    return rows.selectExpr(
        *quote_identifiers(id_columns),
        f"posexplode(array({value_exprs})) AS (feature, value)",
    )


def _with_feature_names(indexed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return indexed.withColumn("feature", expr(f"array({literals(columns)})[feature]"))


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (``id_columns``..., feature, value) rows. ``columns`` must be all numeric or all text."""
    return _with_feature_names(_unpivot_by_position(rows, columns, id_columns), columns)


def _run_length_encode(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the first row of each run of equal values in a sorted group, with the run length as n."""
    window = f"OVER (PARTITION BY {', '.join(quote_identifiers(by))} ORDER BY value)"
    position_exprs = (
        f"row_number() {window} AS _place",
        f"rank() {window} AS _first",
        f"count(*) {window} AS _last",
    )
    run_starts = values.selectExpr("*", *position_exprs).where("_place = _first")
    return run_starts.selectExpr(
        *quote_identifiers(values.columns), "_last - _first + 1 AS n"
    )


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    nulls: bool = False,
    by_sorting: bool = False,
) -> DataFrame:
    """Return (``by``..., feature, value, n) for every distinct value, including null if ``nulls`` is set.

    Use ``by_sorting`` for small groups that are each already in a single partition and are sorted by value
    downstream. Counting then reuses that sort, which avoids building a hash table of the values.
    """
    values = _unpivot_by_position(rows, columns, by)
    if not nulls:
        values = values.where("value IS NOT NULL")
    if by_sorting:
        return _run_length_encode(
            _with_feature_names(values, columns), [*by, "feature"]
        )
    return _with_feature_names(
        values.groupBy(*quote_identifiers(by), "feature", "value").agg(
            *exprs("count(*) AS n")
        ),
        columns,
    )


def pad_with_zero_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero count per column, so that an empty table still produces a result row for each column."""
    zero_counts = literal_rows(
        counts.sparkSession,
        ({"feature": name, "n": 0} for name in columns),
        "feature STRING, n LONG",
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def null_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``..., feature, n_rows, n_null, null_pct) for columns of any type."""
    map_entries = ", ".join(
        f"{literal(name)}, count_if({finite_or_null(rows, name)} IS NULL)"
        for name in columns
    )
    return (
        rows.groupBy(*quote_identifiers(by))
        .agg(*exprs("count(*) AS n_rows", f"map({map_entries}) AS nulls"))
        .selectExpr(
            *quote_identifiers(by), "n_rows", "explode(nulls) AS (feature, n_null)"
        )
        .selectExpr(
            *quote_identifiers(by),
            "feature",
            "n_rows",
            "n_null",
            f"{percent('n_null', 'n_rows')} AS null_pct",
        )
    )


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> int:
    """Count duplicate rows on the given columns, excluding first occurrences. Nulls compare as equal."""
    duplicate_counts = rows.groupBy(*quote_identifiers(columns)).agg(
        *exprs("count(*) - 1 AS _repeats")
    )
    return duplicate_counts.selectExpr("nvl(sum(_repeats), 0)").first()[0]


def _quantile(q: float) -> str:
    """Return a SQL aggregate for quantile ``q`` over cumulative counts, linearly interpolated at (n - 1) * q."""
    position = f"(present_total - 1) * {literal(q)}"
    lower = (
        f"double(min(if(present_before + present > floor({position}), value, NULL)))"
    )
    upper = f"double(min(if(present_before + present > ceil({position}), value, NULL)))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"


def summarize_numbers(counts: MaterializedFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, min, max, mean, quartiles and outlier fences per group and feature from value counts."""
    group_keys = [*by, "feature"]
    weighted = counts._replace(
        rows=counts.rows.selectExpr("*", "if(value IS NULL, 0, n) AS present")
    )
    return (
        running_sums(weighted, group_keys, ["value"], ["present"])
        .groupBy(*quote_identifiers(group_keys))
        .agg(
            *exprs(
                "sum(present) AS n",
                "sum(n - present) AS n_null",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "try_divide(sum(double(value) * present), sum(present)) AS mean",
                f"{_quantile(0.25)} AS q1",
                f"{_quantile(0.5)} AS median",
                f"{_quantile(0.75)} AS q3",
            )
        )
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS lower_fence",
            f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS upper_fence",
        )
    )


def compute_outlier_fences(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the lower and upper Tukey fences for each column that has finite values."""
    summary = summarize_numbers(stage(value_counts(rows, columns)))
    return {
        row.feature: (row.lower_fence, row.upper_fence) for row in summary.collect()
    }


def outliers(rows: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Return (``key``..., feature, value, side, fence) for each value strictly outside its column's fences."""
    fences = compute_outlier_fences(rows, columns)

    def build_fence_expr(side: int) -> str:
        cases = (
            f"WHEN {literal(name)} THEN {literal(fences.get(name, (None, None))[side])}"
            for name in columns
        )
        return f"double(CASE feature {' '.join(cases)} END)"

    return (
        unpivot_columns(rows, columns, key)
        .where(f"value < {build_fence_expr(0)} OR value > {build_fence_expr(1)}")
        .selectExpr(
            "*",
            f"if(value < {build_fence_expr(0)}, 'low', 'high') AS side",
            f"if(side = 'low', {build_fence_expr(0)}, {build_fence_expr(1)}) AS fence",
        )
    )


def profile_numeric_columns(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Extend ``summarize_numbers`` with n_below and n_above, the counts of values strictly outside the fences."""
    join_keys = [*by, "feature"]
    counts = value_counts(rows, columns, by, nulls=True)
    counts = stage(counts if by else pad_with_zero_counts(counts, columns))
    summary_lookup = Lookup(summarize_numbers(counts, by), join_keys)
    return (
        summary_lookup.attach(counts.rows.withColumnRenamed("n", "copies"))
        .groupBy(*quote_identifiers(summary_lookup.facts.columns))
        .agg(
            *exprs(
                "sum(if(value < lower_fence, copies, 0)) AS n_below",
                "sum(if(value > upper_fence, copies, 0)) AS n_above",
            )
        )
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each value's ``share`` of its feature's non-null rows. ``counts`` should already be materialized."""
    feature_totals = counts.groupBy("feature").agg(
        *exprs("sum(if(value IS NULL, 0, n)) AS n_values")
    )
    return counts.join(broadcast(feature_totals), "feature").selectExpr(
        "*", "if(value IS NULL, NULL, n / n_values) AS share"
    )


def profile_text_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute n, n_null, cardinality and the number of rare categories for each text column."""
    counts = materialize(
        pad_with_zero_counts(value_counts(rows, columns, nulls=True), columns)
    )
    return (
        with_shares(counts)
        .groupBy("feature")
        .agg(
            *exprs(
                "max(n_values) AS n",
                "sum(if(value IS NULL, n, 0)) AS n_null",
                "count(value) AS cardinality",
                f"count_if(share < {RARE_SHARE_THRESHOLD}) AS rare",
            )
        )
    )


def rank_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category with its count, share, frequency rank and column cardinality."""
    counts = stage(value_counts(rows, columns).selectExpr("*", "1L AS category"))
    return running_sums(
        counts, ["feature"], ["-n", "value"], ["n", "category"]
    ).selectExpr(
        "feature",
        "value",
        "n",
        "n / n_total AS share",
        f"share < {RARE_SHARE_THRESHOLD} AS rare",
        "category_before + 1 AS frequency_rank",
        "category_total AS cardinality",
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile any table, returning one row per column with statistics for its ``kind``: numeric, text or other."""
    numeric_features = numeric_columns(rows.schema)
    text_features = text_columns(rows.schema)
    other_features = [
        name for name in rows.columns if name not in {*numeric_features, *text_features}
    ]

    def profile_numeric() -> DataFrame:
        return profile_numeric_columns(rows, numeric_features).selectExpr(
            "*", "'numeric' AS kind", "n_below + n_above AS outliers"
        )

    def profile_text() -> DataFrame:
        return profile_text_columns(rows, text_features).selectExpr(
            "*", "'text' AS kind"
        )

    def profile_other() -> DataFrame:
        return null_counts(rows, other_features).selectExpr(
            "*", "'other' AS kind", "n_rows - n_null AS n"
        )

    profilers = [
        profiler
        for profiler, names in (
            (profile_numeric, numeric_features),
            (profile_text, text_features),
            (profile_other, other_features),
        )
        if names
    ]
    profile = literal_rows(rows.sparkSession, [], _PROFILE_SCHEMA)
    output_columns = profile.columns
    for partial_profile in run_concurrently(rows.sparkSession, *profilers):
        profile = profile.unionByName(partial_profile, allowMissingColumns=True)
    return profile.selectExpr(*output_columns)


def moments(rows: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute summary statistics per group and numeric column that can be merged without rescanning the data."""
    return (
        unpivot_columns(rows, columns, by)
        .groupBy(*quote_identifiers(by), "feature")
        .agg(
            *exprs(
                "count(value) AS n",
                "count_if(value IS NULL) AS n_null",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "avg(value) AS mean",
                "var_pop(value) AS variance",
            )
        )
    )


def accumulate_moments(summaries: DataFrame, period_column: str) -> DataFrame:
    """Merge each period's ``moments`` with those of all earlier periods.

    Means are shifted by the first mean to avoid catastrophic cancellation in the variance when values share a
    large offset.
    """
    cumulative_window = f"OVER (PARTITION BY feature ORDER BY {period_column})"
    merged = summaries.selectExpr(
        "*", f"first(mean, true) {cumulative_window} AS origin"
    ).selectExpr(
        period_column,
        "feature",
        "origin",
        f"sum(n) {cumulative_window} AS n",
        f"sum(n_null) {cumulative_window} AS n_null",
        f"min(min_value) {cumulative_window} AS min_value",
        f"max(max_value) {cumulative_window} AS max_value",
        f"sum(n * (mean - origin)) {cumulative_window} AS shift",
        f"sum(n * (variance + pow(mean - origin, 2))) {cumulative_window} AS squares",
    )
    return merged.selectExpr(
        "* EXCEPT (origin, shift, squares)",
        "origin + try_divide(shift, n) AS mean",
        """CASE WHEN min_value = max_value THEN 0D
                WHEN n > 0 THEN sqrt(greatest(squares / n - pow(shift / n, 2), 0)) END AS stddev""",
    )
