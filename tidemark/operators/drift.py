"""Exact two-sample Kolmogorov-Smirnov (KS) tests, and drift metrics for categorical features.

Inputs are value counts (..., feature, value, n). Each KS function returns the sample sizes n1 and n2 and
``ks_stat``, the maximum distance between the two empirical CDFs, which is null if either sample is empty. There
is one function per comparison pattern, to avoid replicating a sample for every comparison:

- ``compute_ks_stats``: any number of groups, each with its own two samples;
- ``compute_ks_against_baseline``: any number of groups against a shared baseline;
- ``compute_ks_by_window``: overlapping date windows against a shared baseline;
- ``compute_pairwise_ks``: arbitrary pairs from a few, possibly overlapping, samples.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched, chain

from pyspark.sql import DataFrame

from tidemark.functions.exact_ks import exact_p_value
from tidemark.functions.sql import (
    collection_literal,
    exprs,
    literal,
    literal_rows,
    quote_identifiers,
)
from tidemark.functions.stats import flush_to_zero, kolmogorov_tail
from tidemark.functions.window_peaks import PEAKS_SCHEMA, window_peaks
from tidemark.operators.lookups import Lookup
from tidemark.operators.profile import with_shares
from tidemark.operators.running import (
    repartition_by_row_count,
    running_sums,
    with_range_ids,
)
from tidemark.session import MaterializedFrame, run_concurrently, materialize, stage

# A p-value below SIGNIFICANCE_LEVEL indicates drift. Exact p-values are available for sample sizes up to EXACT_TEST_LIMIT.
SIGNIFICANCE_LEVEL = 0.05
EXACT_TEST_LIMIT = 10_000

# Number of periods pivoted into columns in a single pass.
PERIODS_PER_PASS = 48

# Baselines of any size are approximated by this many quantiles per feature. More quantiles leave fewer candidate peaks.
_BINARY_SEARCH_STEPS = 10
_N_QUANTILES = 2**_BINARY_SEARCH_STEPS - 1

# Two SQL predicates, each selecting a sample from the same value counts table.
SamplePair = tuple[str, str]


def _cdf_distance(
    left_count: str, left_total: str, right_count: str, right_total: str
) -> str:
    return f"abs(try_divide({left_count}, {left_total}) - try_divide({right_count}, {right_total}))"


def _align_value_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Combine two value counts tables, with n1 from ``left_df`` and n2 from ``right_df``."""
    key_cols = quote_identifiers(name for name in left_df.columns if name != "n")
    combined_df = left_df.selectExpr(*key_cols, "n AS n1", "0 AS n2").unionByName(
        right_df.selectExpr(*key_cols, "0 AS n1", "n AS n2")
    )
    return combined_df.groupBy(*key_cols).agg(*exprs("sum(n1) AS n1", "sum(n2) AS n2"))


def compute_ks_stats(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the KS statistic and the sample means (mean1, mean2) for each group and feature."""
    key_cols = [*by, "feature"]
    return (
        running_sums(
            stage(_align_value_counts(left_df, right_df)),
            key_cols,
            ["value"],
            ["n1", "n2"],
        )
        .groupBy(*quote_identifiers(key_cols))
        .agg(
            *exprs(
                "sum(n1) AS n1",
                "sum(n2) AS n2",
                f"max({_cdf_distance('n1_before + n1', 'n1_total', 'n2_before + n2', 'n2_total')}) AS ks_stat",
                "try_divide(sum(double(value) * n1), sum(n1)) AS mean1",
                "try_divide(sum(double(value) * n2), sum(n2)) AS mean2",
            )
        )
    )


def compute_ks_against_baseline(
    baseline: DataFrame, samples: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the KS statistic for each group in ``samples`` against a shared baseline.

    Sample and baseline values are sorted together once, so the cost depends on their combined size, not the number
    of groups. Between a group's consecutive values its CDF is constant and the baseline's is non-decreasing, so the
    distance peaks just before or just after one of them. Any group may be prefiltered with ``possible_peaks``.
    """
    key_cols = [*by, "feature"]
    sample_steps_df = samples.selectExpr("*", "0 AS side")
    # Emit each baseline count twice, so it sorts both before and after the sample rows with the same value.
    leading = "struct(-1 AS side, n AS up_to, 0L AS below)"
    trailing = "struct(1 AS side, 0L AS up_to, n AS below)"
    baseline_steps_df = baseline.selectExpr(
        "feature", "value", f"inline(array({leading}, {trailing}))"
    )
    merged = stage(
        sample_steps_df.unionByName(baseline_steps_df, allowMissingColumns=True)
    )
    needs_running_sums = (
        "side = 0 AND n_total IS NULL" if "n_total" in samples.columns else "side = 0"
    )
    unsummed_steps = merged._replace(
        rows=merged.rows.where(needs_running_sums).drop("n_before", "n_total")
    )
    remaining_df = merged.rows.where(f"NOT ({needs_running_sums})")
    summed_df = running_sums(unsummed_steps, key_cols, ["value"], ["n"]).unionByName(
        remaining_df, allowMissingColumns=True
    )
    ranked_df = running_sums(
        merged,
        ["feature"],
        ["value", "side", *quote_identifiers(by)],
        ["up_to", "below"],
        onto=summed_df,
    )
    distance_before = _cdf_distance(
        "below_before", "below_total", "n_before", "n_total"
    )
    distance_after = _cdf_distance(
        "up_to_before", "below_total", "n_before + n", "n_total"
    )
    agg_exprs = (
        "nvl(max(below_total), 0) AS n1",
        "max(n_total) AS n2",
        f"max(greatest({distance_before}, {distance_after})) AS ks_stat",
    )
    return (
        ranked_df.where("side = 0")
        .groupBy(*quote_identifiers(key_cols))
        .agg(*exprs(*agg_exprs))
    )


def _with_quantile_ranks(samples: DataFrame, baseline: MaterializedFrame) -> DataFrame:
    """Add the number of baseline quantiles less than (``below``) and less than or equal to (``up_to``) each value."""
    quantile_count_expr = f"int((n_before + n) * {_N_QUANTILES} DIV n_total - n_before * {_N_QUANTILES} DIV n_total)"
    quantiles_df = (
        running_sums(baseline, ["feature"], ["value"], ["n"])
        .selectExpr(
            "feature", f"explode(array_repeat(value, {quantile_count_expr})) AS value"
        )
        .groupBy("feature")
        .agg(*exprs("sort_array(collect_list(value)) AS quantiles"))
    )
    map_type = f"MAP<STRING, {dict(quantiles_df.dtypes)['quantiles']}>"
    quantiles_map = collection_literal(dict(quantiles_df.collect()), map_type)
    ranked_df = samples.selectExpr(
        "*", f"{quantiles_map}[feature] AS quantiles", "0 AS below", "0 AS up_to"
    )
    for step in (2**power for power in reversed(range(_BINARY_SEARCH_STEPS))):
        ranked_df = ranked_df.selectExpr(
            "* EXCEPT (below, up_to)",
            f"below + if(quantiles[below + {step - 1}] < value, {step}, 0) AS below",
            f"up_to + if(quantiles[up_to + {step - 1}] <= value, {step}, 0) AS up_to",
        )
    return ranked_df.drop("quantiles")


def possible_peaks(
    baseline: MaterializedFrame, samples: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the rows where a group's CDF distance to the baseline could peak, with the group's n_before and n_total.

    The quantiles approximate each distance to within one step, so rows more than two steps below the group's maximum
    can be pruned; a third step allows for rounding. Each group must be small enough to sort in a single task.
    """
    partition_clause = f"PARTITION BY {', '.join(quote_identifiers([*by, 'feature']))}"
    window_prefix = (
        f"{partition_clause} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    distance_before = _cdf_distance("below", str(_N_QUANTILES), "n_before", "n_total")
    distance_after = _cdf_distance(
        "up_to", str(_N_QUANTILES), "n_before + n", "n_total"
    )
    return (
        _with_quantile_ranks(samples, baseline)
        .selectExpr(
            "*",
            f"sum(n) OVER ({window_prefix} AND CURRENT ROW) - n AS n_before",
            f"sum(n) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS n_total",
        )
        .selectExpr(
            *quote_identifiers(samples.columns),
            "n_before",
            "n_total",
            f"greatest({distance_before}, {distance_after}) AS rough_gap",
        )
        .selectExpr(
            "*", f"max(rough_gap) OVER ({partition_clause}) - rough_gap AS shortfall"
        )
        .where(f"shortfall <= 3 / {_N_QUANTILES}")
        .drop("rough_gap", "shortfall")
    )


def compute_ks_by_window(
    baseline: DataFrame,
    daily_counts_df: DataFrame,
    window_starts: Collection[date],
    n_days: int,
) -> DataFrame:
    """Compute the KS statistic for each window of ``n_days`` against a shared baseline, from daily value counts.

    Each count is shuffled once, by value range, however many windows include its day. Preceding ranges add the same
    offset to every CDF difference in a range, so only the range's two extremes can give a window's KS statistic.
    """
    combined_df = daily_counts_df.unionByName(baseline, allowMissingColumns=True)
    counts = stage(
        combined_df.selectExpr("feature", "value", "unix_date(day) AS day", "n")
    )
    sample_sizes = defaultdict(Counter)
    for feature, day, n in counts.rows.groupBy("feature", "day").sum("n").collect():
        sample_sizes[feature][day] = n
    day_ranges = [
        range(first_day := (start - date(1970, 1, 1)).days, first_day + n_days)
        for start in window_starts
    ]
    windows = {
        feature: [
            (
                days[0],
                days[-1],
                sum(size_by_day[day] for day in days) / (size_by_day[None] or 1),
            )
            for days in day_ranges
        ]
        for feature, size_by_day in sample_sizes.items()
    }
    peaks_df = (
        repartition_by_row_count(
            with_range_ids(counts, ["feature"], ["value"]),
            counts.size,
            ["_range", "feature"],
        )
        .groupBy("_range", "feature")
        .applyInArrow(
            lambda group: window_peaks(group, windows[group["feature"][0].as_py()]),
            PEAKS_SCHEMA,
        )
    )
    distance_exprs = (
        _cdf_distance(f"before1 + {peak}1", "total1", f"before2 + {peak}2", "total2")
        for peak in ("high", "low")
    )
    return (
        peaks_df.selectExpr(
            "*",
            *(
                f"sum(n{i}) OVER (PARTITION BY first_day, feature ORDER BY _range) - n{i} AS before{i}"
                for i in (1, 2)
            ),
            *(
                f"sum(n{i}) OVER (PARTITION BY first_day, feature) AS total{i}"
                for i in (1, 2)
            ),
        )
        .groupBy(
            *exprs("date_from_unix_date(int(first_day)) AS window_start"), "feature"
        )
        .agg(
            *exprs(
                "sum(n1) AS n1",
                "sum(n2) AS n2",
                f"max(greatest({', '.join(distance_exprs)})) AS ks_stat",
            )
        )
    )


class EmpiricalCdfs:
    """Empirical CDFs for a few dozen samples, one column per sample, evaluated at every value with a single sort."""

    def __init__(self, counts_df: DataFrame, samples: Sequence[str]):
        self._samples = list(samples)
        count_cols = [f"n{i}" for i in range(len(samples))]
        sum_exprs = (
            f"sum(if({sample}, n, 0)) AS {column}"
            for sample, column in zip(samples, count_cols)
        )
        pivoted = stage(
            zero_null_counts(counts_df)
            .groupBy("feature", "value")
            .agg(*exprs(*sum_exprs))
        )
        sample_sizes = {
            feature: totals
            for feature, *totals in pivoted.rows.groupBy("feature")
            .sum(*count_cols)
            .collect()
        }
        self._sizes = f"{collection_literal(sample_sizes, 'MAP<STRING, ARRAY<BIGINT>>')}[feature] AS sizes"
        self._functions = (
            running_sums(pivoted, ["feature"], ["value"], count_cols)
            .selectExpr("*", self._sizes)
            .selectExpr(
                "feature",
                *(
                    f"try_divide(n{i}_before, sizes[{i}]) AS f{i}"
                    for i in range(len(samples))
                ),
            )
        )

    def gaps(self, pairs: Mapping[date, SamplePair], name: str) -> DataFrame:
        """Return the KS statistic for each pair and feature, with the pair's date in the column ``name``."""
        pair_indices = [
            [self._samples.index(sample) for sample in pair] for pair in pairs.values()
        ]
        ks_exprs = ", ".join(
            f"max(abs(f{left} - f{right}))" for left, right in pair_indices
        )
        return (
            self._functions.groupBy("feature")
            .agg(*exprs(f"array({ks_exprs}) AS gaps"))
            .selectExpr(
                "*",
                self._sizes,
                f"posexplode({collection_literal(pair_indices, 'ARRAY<ARRAY<INT>>')}) AS (i, pair)",
            )
            .selectExpr(
                f"{collection_literal(list(pairs), 'ARRAY<DATE>')}[i] AS {name}",
                "feature",
                "sizes[pair[0]] AS n1",
                "sizes[pair[1]] AS n2",
                "gaps[i] AS ks_stat",
            )
        )


def compute_pairwise_ks(
    counts_df: DataFrame, pairs: Mapping[date, SamplePair], name: str
) -> DataFrame:
    """Compute the KS statistic for any number of sample pairs, in batches of ``PERIODS_PER_PASS``."""
    if not pairs:
        return literal_rows(
            counts_df.sparkSession,
            [],
            f"{name} DATE, feature STRING, n1 LONG, n2 LONG, ks_stat DOUBLE",
        )
    batches = [dict(batch) for batch in batched(pairs.items(), PERIODS_PER_PASS)]
    if len(batches) > 1:
        counts_df = materialize(
            counts_df.groupBy(*quote_identifiers(counts_df.drop("n").columns)).agg(
                *exprs("sum(n) AS n")
            )
        )

    def compute_batch_ks(batch: dict[date, SamplePair]) -> DataFrame:
        samples = list(dict.fromkeys(chain(*batch.values())))
        batch_counts_df = (
            counts_df.where(" OR ".join(samples)) if len(batches) > 1 else counts_df
        )
        return EmpiricalCdfs(batch_counts_df, samples).gaps(batch, name)

    return reduce(DataFrame.unionByName, map(compute_batch_ks, batches))


def zero_null_counts(counts_df: DataFrame) -> DataFrame:
    """Set the counts of null values to zero, excluding them from the test while keeping their group in the result."""
    return counts_df.selectExpr("* EXCEPT (n)", "if(value IS NULL, 0, n) AS n")


def with_drift_status(
    ks_df: DataFrame,
    exact: bool = False,
    significance: float = SIGNIFICANCE_LEVEL,
    min_gap: float = 0.0,
) -> DataFrame:
    """Add p_value, its ``method``, ``drifted`` and ``status`` ('drift', 'ok', or 'no_data' for an empty sample).

    The p-value is asymptotic unless ``exact`` is set and both samples are small enough. With billions of rows any
    difference is significant, so a KS statistic below ``min_gap`` is not flagged as drift.
    """
    use_exact_test = f"{literal(exact)} AND ks_stat IS NOT NULL AND greatest(n1, n2) <= {EXACT_TEST_LIMIT}"
    ks_df = materialize(ks_df) if exact else ks_df
    results_df = (
        ks_df.where(f"NOT ({use_exact_test})")
        .selectExpr(
            "*", "ks_stat * sqrt(try_divide(double(n1) * n2, n1 + n2)) AS scaled_gap"
        )
        .selectExpr(
            "* EXCEPT (scaled_gap)",
            "'asymptotic' AS method",
            f"{kolmogorov_tail('scaled_gap')} AS tail",
        )
    )
    if exact:
        # These rows are small but slow to process. Repartition explicitly, as size-based partitioning would use one task.
        repartitioned_df = ks_df.where(use_exact_test).repartition(
            ks_df.sparkSession.sparkContext.defaultParallelism
        )
        exact_df = repartitioned_df.selectExpr("*", "'exact' AS method").withColumn(
            "tail", exact_p_value("ks_stat", "n1", "n2")
        )
        results_df = results_df.unionByName(exact_df)
    return results_df.selectExpr(
        "* EXCEPT (tail)",
        f"{flush_to_zero('tail')} AS p_value",
        f"(p_value < {literal(significance)} AND ks_stat >= {literal(min_gap)}) IS TRUE AS drifted",
        "CASE WHEN p_value IS NULL THEN 'no_data' WHEN drifted THEN 'drift' ELSE 'ok' END AS status",
    )


def compute_categorical_drift(
    baseline: DataFrame, samples: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the total variation ``distance`` to the baseline and the share of unseen values per group and feature.

    The distance is the sum of the group's shares in excess of the baseline's, so baseline-only values need not be
    replicated for every group. Groups with only null values still appear in the result.
    """
    key_cols = [*by, "feature"]
    baseline, samples = run_concurrently(
        samples.sparkSession,
        lambda: materialize(baseline),
        lambda: materialize(zero_null_counts(samples)),
    )
    sizes_df = samples.groupBy(*key_cols).agg(*exprs("sum(n) AS n2"))
    sizes_df = sizes_df.join(
        baseline.groupBy("feature").agg(*exprs("sum(n) AS n1")), "feature", "left"
    ).fillna({"n1": 0})
    both_non_empty = "n1 > 0 AND n2 > 0"
    return (
        Lookup(sizes_df, key_cols)
        .attach(samples)
        .join(
            with_shares(baseline).select("feature", "value", "share"),
            ["feature", "value"],
            "left",
        )
        .groupBy(*key_cols, "n1", "n2")
        .agg(
            *exprs(
                f"sum(if({both_non_empty}, greatest(n / n2 - nvl(share, 0), 0), NULL)) AS distance",
                f"if({both_non_empty}, sum(if(share IS NULL, n, 0)) / n2, NULL) AS unseen_share",
            )
        )
    )
