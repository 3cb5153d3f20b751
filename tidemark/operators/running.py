"""Running aggregates over ordered groups of any size.

Exact quantiles, distribution tests, ROC curves and category positions all aggregate over the preceding rows of a
group. A plain window sorts each group in a single task. Here, a large table is range-partitioned by its sort key;
each range is sorted independently and prefixed with a carry row that aggregates the group's preceding ranges.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    collection_literal,
    exprs,
    evaluate_once,
    quote_identifiers,
)
from tidemark.operators.lookups import Lookup
from tidemark.session import (
    TASK_ROWS,
    WINDOW_ROWS,
    MaterializedFrame,
    materialize,
    get_size_limit,
)

# Ranges are several times smaller than a task's sort capacity, so that hash partitioning distributes them evenly.
_RANGES_PER_WINDOW = 8
_MAX_BINARY_SEARCH_STEPS = 15
_SAMPLES_PER_RANGE = 16

# Computing this many running aggregates costs about as much as sorting the row.
_COLUMNS_PER_SORT = 8


def running_sums(
    table: MaterializedFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total.

    ``order`` lists ascending SQL sort expressions that together are unique within a group. ``onto`` is the result
    of a previous call on the same table, to which this call adds sums of other columns for another grouping.
    """
    sums_df = _running_aggregate("sum", table, by, order, columns, onto)
    before_columns = [f"{name}_before" for name in columns]
    return sums_df.withColumns(
        dict(
            zip(before_columns, exprs(*(f"nvl({name}, 0)" for name in before_columns)))
        )
    )


def running_maxima(
    table: MaterializedFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows, or null for its first row."""
    return _running_aggregate("max", table, by, order, columns, None).drop(
        *(f"{name}_total" for name in columns)
    )


def with_range_ids(
    table: MaterializedFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_range``, an ID that is non-decreasing in ``order`` within a group and equal for tied rows.

    All rows in an odd-numbered range have the same sort key. A frequent value is isolated in such a range, which
    keeps the even-numbered ranges small.
    """
    n_windows = table.size / get_size_limit(table.rows.sparkSession, WINDOW_ROWS)
    if n_windows <= 1:
        return table.rows.selectExpr("*", "0 AS _range")
    return _build_range_assigner(table, by, order, n_windows)(table.rows)


def repartition_by_row_count(
    rows: DataFrame, row_count: int, partition_key: Sequence[str]
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with ``row_count`` to keep the rows per task bounded.

    By default, Spark sizes tasks by compressed bytes, which for narrow rows are a tenth of what a sort needs.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(row_count / get_size_limit(spark, TASK_ROWS))
    return (
        rows.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism),
            *quote_identifiers(partition_key),
        )
        if n_partitions > 1
        else rows
    )


class GroupsBySize:
    """Splits rows into ``small`` groups, which a plain window can sort, and ``large`` ones needing range partitioning.

    Each input row counts as ``values_per_row`` rows to be sorted.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], values_per_row: int):
        group_sizes = materialize(
            rows.groupBy(*quote_identifiers(by)).agg(
                *exprs(f"count(*) * {values_per_row} AS _size")
            )
        )
        is_small = f"_size <= {get_size_limit(rows.sparkSession, WINDOW_ROWS)}"
        large_groups = Lookup(group_sizes.where(f"NOT {is_small}").drop("_size"), by)
        self.small = large_groups.attach(rows, "anti")
        self.large = large_groups.attach(rows, "semi")
        self._by = by
        self._small_size = (
            group_sizes.where(is_small).selectExpr("nvl(sum(_size), 0)").first()[0]
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Co-locate each small group in one partition, so it can be counted and sorted without another shuffle.

        Each task holds three copies of its values, two for deduplication and one for sorting, so it gets a third
        as many values as a task that only sorts.
        """
        return repartition_by_row_count(rows, 3 * self._small_size, self._by)


def _window_clause(by: Sequence[str], order: Sequence[str], frame_end: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(quote_identifiers(by))}" if by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _running_aggregate(
    agg_func: str,
    table: MaterializedFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    onto: DataFrame | None,
) -> DataFrame:
    rows = table.rows if onto is None else onto
    n_windows = (
        table.size
        * max(1, len(columns) / _COLUMNS_PER_SORT)
        / get_size_limit(rows.sparkSession, WINDOW_ROWS)
    )
    if n_windows <= 1:
        return rows.selectExpr(
            "*",
            *(
                f"{agg_func}({name}) {_window_clause(by, order, '1 PRECEDING')} AS {name}_before"
                for name in columns
            ),
            *(
                f"{agg_func}({name}) {_window_clause(by, order, 'UNBOUNDED FOLLOWING')} AS {name}_total"
                for name in columns
            ),
        )

    assign_ranges = _build_range_assigner(table, by, order, n_windows)
    preceding_ranges_window = _window_clause(by, ["_range"], "1 PRECEDING")
    all_ranges_window = _window_clause(by, ["_range"], "UNBOUNDED FOLLOWING")
    carry_rows = (
        assign_ranges(table.rows)
        .groupBy(*quote_identifiers(by), "_range")
        .agg(*exprs(*(f"{agg_func}({name}) AS _{name}" for name in columns)))
        .selectExpr(
            *quote_identifiers(by),
            "_range",
            "false AS _is_data",
            *(
                f"{agg_func}(_{name}) {preceding_ranges_window} AS {name}"
                for name in columns
            ),
            *(
                f"{agg_func}(_{name}) {all_ranges_window} AS {name}_total"
                for name in columns
            ),
        )
    )
    preceding_rows_window = _window_clause(
        ["_range", *by], ["_is_data", *order], "1 PRECEDING"
    )
    combined_df = (
        assign_ranges(rows)
        .selectExpr("*", "true AS _is_data")
        .unionByName(carry_rows, allowMissingColumns=True)
    )
    return (
        repartition_by_row_count(combined_df, table.size, ["_range", *by])
        .selectExpr(
            *quote_identifiers(rows.columns),
            "_is_data",
            *(
                f"{agg_func}({name}) {preceding_rows_window} AS {name}_before"
                for name in columns
            ),
            *(
                f"max({name}_total) {preceding_rows_window} AS {name}_total"
                for name in columns
            ),
        )
        .where("_is_data")
        .drop("_is_data")
    )


def _build_range_assigner(
    table: MaterializedFrame, by: Sequence[str], order: Sequence[str], n_windows: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``_range``, non-decreasing in the sort key: odd on a boundary, even between two.

    The function binary-searches range boundaries drawn from a sample. The sample affects only partition balance,
    never the result. The boundaries are literals, so a retried task assigns every row to the same range.
    """
    n_search_steps = min(
        math.ceil(math.log2(n_windows * _RANGES_PER_WINDOW)), _MAX_BINARY_SEARCH_STEPS
    )
    n_ranges = 2**n_search_steps
    # The order of groups does not matter, and hashes are faster to compare than strings.
    sort_key = (
        [f"xxhash64({', '.join(quote_identifiers(by))})", *order] if by else order
    )
    key_expr = (
        "struct("
        + ", ".join(f"{part} AS k{i}" for i, part in enumerate(sort_key))
        + ") AS _key"
    )
    evenly_spaced_keys = f"transform(sequence(0L, {n_ranges - 1}), i -> get(keys, int(i * size(keys) DIV {n_ranges})))"
    boundaries_df = (
        table.rows.sample(min(1.0, n_ranges * _SAMPLES_PER_RANGE / table.size), seed=0)
        .selectExpr(key_expr)
        .selectExpr(f"{evaluate_once('sort_array(collect_list(_key))')} AS keys")
        .selectExpr(f"{evenly_spaced_keys} AS cuts")
    )
    boundaries = json.loads(boundaries_df.selectExpr("to_json(cuts)").first()[0])
    boundaries_type = dict(boundaries_df.dtypes)["cuts"]

    def assign_ranges(rows: DataFrame) -> DataFrame:
        # One projection per binary search step keeps the search in generated code; a SQL loop would be interpreted.
        rows = rows.selectExpr("*", key_expr, "0 AS _range")
        for step in range(n_search_steps):
            stride = n_ranges >> step
            midpoints = collection_literal(
                boundaries[stride // 2 :: stride], boundaries_type
            )
            rows = rows.withColumn(
                "_range",
                *exprs(f"2 * _range + if(get({midpoints}, _range) < _key, 1, 0)"),
            )
        is_on_boundary = f"get({collection_literal(boundaries[1:], boundaries_type)}, _range) <=> _key"
        return rows.withColumn(
            "_range", *exprs(f"2 * _range + int({is_on_boundary})")
        ).drop("_key")

    return assign_ranges
