"""Exact stratified splits and folds, and class weights.

Rows are ordered by a seeded hash of their unique key, so the result is independent of input order and
partitioning. Exact sizes require a row's rank within its class, but only near a boundary between splits. The hash
range is therefore divided into buckets (``_cell``), whole buckets are assigned using their row counts, and only
buckets that span a boundary are sorted.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import exprs, quote_identifier, quote_identifiers
from tidemark.operators.lookups import Lookup
from tidemark.operators.rules import count_classes
from tidemark.operators.running import running_sums
from tidemark.session import materialize, stage

# The fraction of rows held out for validation, and the seed for all random operations.
TEST_SIZE = 0.2
SEED = 42

_MAX_CELL_BITS = 16


class _ShuffledRows:
    """Labelled rows in seeded random order, with the row count and starting rank of each class's hash buckets."""

    def __init__(self, rows: DataFrame, label: str, key: Sequence[str], seed: int):
        self._label = label
        self._key = ", ".join(quote_identifiers(key))
        self._columns = quote_identifiers(rows.columns)
        labelled_df = rows.where(f"{quote_identifier(label)} IS NOT NULL")
        self.size = labelled_df.count()
        bucket_bits = min(self.size.bit_length() // 2 + 1, _MAX_CELL_BITS)
        self._rows = labelled_df.selectExpr(
            "*",
            f"xxhash64({seed}L, {self._key}) AS _draw",
            f"shiftright(_draw, {64 - bucket_bits}) AS _cell",
        )
        self.cells = materialize(
            self._rows.groupBy(quote_identifier(label), "_cell")
            .agg(*exprs("count(*) AS _n"))
            .selectExpr(
                "*",
                f"sum(_n) OVER (PARTITION BY {quote_identifier(label)} ORDER BY _cell) - _n AS _start",
                f"sum(_n) OVER (PARTITION BY {quote_identifier(label)}) AS _class_rows",
            )
        )

    def deal(
        self,
        buckets: DataFrame,
        split_for_rank: Callable[[str], str],
        output_column: str,
    ) -> DataFrame:
        """Add each row's split, given by ``split_for_rank``. Each split must cover a contiguous range of ranks."""
        bucketed_df = Lookup(buckets, [self._label, "_cell"]).attach(self._rows)
        spans_boundary = (
            f"{split_for_rank('_start')} != {split_for_rank('(_start + _n - 1)')}"
        )
        bucket_window = f"PARTITION BY {quote_identifier(self._label)}, _cell ORDER BY _draw, {self._key}"
        rank_expr = f"(_start + row_number() OVER ({bucket_window}) - 1)"
        interior_df = bucketed_df.where(f"NOT ({spans_boundary})").selectExpr(
            *self._columns, f"{split_for_rank('_start')} AS {output_column}"
        )
        boundary_df = bucketed_df.where(spans_boundary).selectExpr(
            *self._columns, f"{split_for_rank(rank_expr)} AS {output_column}"
        )
        return interior_df.unionByName(materialize(boundary_df))


def stratified_split(
    rows: DataFrame,
    label: str,
    key: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows, with ``split`` set to 'validation' for exactly ceil(test_size * n) of them.

    Each class gets its proportional quota rounded down; the rest is allocated by the largest remainder method.
    """
    if not 0 < test_size < 1:
        raise ConfigurationError(
            f"test_size must lie between 0 and 1, not {test_size}."
        )
    shuffled = _ShuffledRows(rows, label, key, seed)
    n_validation = math.ceil(Fraction(str(test_size)) * shuffled.size)
    quota_numerator = f"CAST(_class_rows AS DECIMAL(19, 0)) * {n_validation}"
    n_rows = max(shuffled.size, 1)
    base_quotas = shuffled.cells.where("_start = 0").selectExpr(
        quote_identifier(label),
        f"{quota_numerator} DIV {n_rows} AS places",
        f"bigint({quota_numerator} % {n_rows}) AS remainder",
        "1 AS classes",
    )
    quotas = running_sums(
        stage(base_quotas),
        [],
        ["-remainder", quote_identifier(label)],
        ["places", "classes"],
    ).selectExpr(
        quote_identifier(label),
        f"places + int(classes_before < {n_validation} - places_total) AS _quota",
    )
    buckets = shuffled.cells.join(quotas, label)
    return shuffled.deal(
        buckets, lambda rank: f"if({rank} < _quota, 'validation', 'train')", "split"
    )


def stratified_folds(
    rows: DataFrame, label: str, key: Sequence[str], n_folds: int, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a zero-based ``fold``. Within a class, fold sizes differ by at most one."""
    shuffled = _ShuffledRows(rows, label, key, seed)
    return shuffled.deal(
        shuffled.cells, lambda rank: f"int({rank} * {n_folds} DIV _class_rows)", "fold"
    )


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return the labelled rows with ``class_rows`` and a ``weight`` that gives every class the same total weight."""
    class_counts = Lookup(
        count_classes(rows, label).withColumnRenamed("n", "class_rows"), [label]
    )
    n_rows, n_classes = class_counts.facts.selectExpr(
        "nvl(sum(class_rows), 0)", "count(*)"
    ).first()
    return class_counts.attach(rows).selectExpr(
        "*", f"{n_rows} / ({n_classes} * double(class_rows)) AS weight"
    )
