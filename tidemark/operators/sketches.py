"""Fixed-size sketches with known error bounds, for when an exact result is not worth shuffling every distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    collection_literal,
    exprs,
    literal,
    quote_identifier,
    quote_identifiers,
)

# These sizes give a quantile rank error below 0.15% and a distinct count standard error of 0.8%.
KLL_SIZE = 2048
HLL_BITS = 14

# A grid approximates a sample with this many evenly spaced quantiles. Their CDFs differ by at most
# 1 / (2 * GRID_POINTS) + 1 / GRID_ACCURACY = 0.0015, regardless of ties.
GRID_POINTS = 500
GRID_ACCURACY = 2000

# Counters per column for finding frequent values; keeps the count error below 0.1% of the row count.
TRACKED_VALUES = 3000


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], **agg_templates: str
) -> DataFrame:
    """Aggregate to one row per group and column. In each template, ``{}`` is the placeholder for the column."""

    def build_summary_struct(name: str) -> str:
        fields = ", ".join(
            f"{template.format(quote_identifier(name))} AS {alias}"
            for alias, template in agg_templates.items()
        )
        return f"struct({literal(name)} AS feature, {fields})"

    wide_df = df.groupBy(*quote_identifiers(by)).agg(
        *exprs(f"array({', '.join(map(build_summary_struct, columns))}) AS summaries")
    )
    return wide_df.selectExpr(*quote_identifiers(by), "inline(summaries)")


def build_quantile_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a mergeable KLL ``sketch`` and exact n, min_value and max_value per group and non-empty integer column."""
    sketch_template = f"kll_sketch_agg_bigint({{}}, {KLL_SIZE})"
    summaries = _aggregate_per_column(
        df,
        columns,
        by,
        n="count({})",
        min_value="min({})",
        max_value="max({})",
        sketch=sketch_template,
    )
    return summaries.where("n > 0")


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge the output of ``build_quantile_sketches`` into coarser groups and estimate the named quantiles."""
    merged_df = sketches.groupBy(*quote_identifiers(by), "feature").agg(
        *exprs(
            "sum(n) AS n",
            "min(min_value) AS min_value",
            "max(max_value) AS max_value",
            f"kll_merge_agg_bigint(sketch, {KLL_SIZE}) AS sketch",
        )
    )
    estimates = (
        f"double(kll_sketch_get_quantile_bigint(sketch, {q}D)) AS {name}"
        for name, q in quantiles.items()
    )
    return merged_df.selectExpr("* EXCEPT (sketch)", *estimates)


def build_distinct_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` per group and column. Duplicate rows do not affect it.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return _aggregate_per_column(
        df,
        columns,
        by,
        sketch=f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {HLL_BITS})",
    )


def estimate_distinct_counts_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from one ``build_distinct_sketches`` row per day and feature."""
    return sketches.selectExpr(
        "day",
        "feature",
        "hll_sketch_estimate(sketch) AS distinct_day",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY feature ORDER BY day)) AS distinct_so_far",
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Estimate counts of all values with relative frequency at least ``min_support``, and none below half of it."""
    top_k_template = f"approx_top_k({{}}, {int(2 / min_support) + 1}, {TRACKED_VALUES})"
    return (
        _aggregate_per_column(df, columns, [], n_values="count({})", top=top_k_template)
        .selectExpr("feature", "inline(top) AS (value, estimate)", "n_values")
        .where(f"value IS NOT NULL AND estimate >= {0.75 * min_support} * n_values")
    )


def build_quantile_grids(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a sorted ``grid`` of approximate quantiles, with the exact count ``n``, per group and non-empty column."""
    probabilities = collection_literal(
        [(i + 0.5) / GRID_POINTS for i in range(GRID_POINTS)], "ARRAY<DOUBLE>"
    )
    grid_template = f"percentile_approx(double({{}}), {probabilities}, {GRID_ACCURACY})"
    return _aggregate_per_column(
        df, columns, by, n="count({})", grid=grid_template
    ).where("n > 0")


def _count_grid_points(grid: str, comparison: str, value: str) -> str:
    """Build a binary search expression that counts the grid points satisfying ``point <comparison> value``."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(GRID_POINTS.bit_length())))
    return f"aggregate(array({steps}), 0, (n, step) -> if(get({grid}, n + step - 1) {comparison} {value}, n + step, n))"


def grid_ks_stat(left_grid: str, right_grid: str) -> str:
    """Return SQL for the Kolmogorov-Smirnov statistic of two grids, within 0.003 of the exact sample statistic."""
    rank_diff = f"abs({_count_grid_points(left_grid, '<=', 'point')} - {_count_grid_points(right_grid, '<=', 'point')})"
    return f"array_max(transform(concat({left_grid}, {right_grid}), point -> {rank_diff})) / {GRID_POINTS}"


def grid_auc(positive_grid: str, negative_grid: str) -> str:
    """Return SQL for the ROC AUC of two score grids, within 0.003 of the exact AUC; null if either grid is null."""
    doubled_rank = f"{_count_grid_points(negative_grid, '<', 'point')} + {_count_grid_points(negative_grid, '<=', 'point')}"
    doubled_u_stat = (
        f"aggregate({positive_grid}, 0, (total, point) -> total + {doubled_rank})"
    )
    return f"nvl2({negative_grid}, {doubled_u_stat} / {2 * GRID_POINTS**2}, NULL)"
