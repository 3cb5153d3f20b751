"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993). Spark SQL only.

Splitters are computed on a narrow table of keys and sizes: sum the exact bytes between probe keys, refine the probes
wherever a splitter is outside the tolerance, and repeat. The documents are then shuffled once. The same histogram
splits each shard into task-sized ranges with known slot offsets, so no single task has to number an entire shard.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import collection_literal, exprs
from tidemark.llm.columns import unique_column_name
from tidemark.llm.scratch import Scratch

_SIZE_EXPR = "nvl(octet_length(text), 0) + 1L"
# The sort key is a text hash followed by this many bits of the document ID hash.
_ID_BITS = 23
_RANGE_BYTES = 128 * 2**20
# These two limits and the shard count bound the histogram size, regardless of corpus size.
_MAX_RANGES = 2**16
_PROBES_PER_ROUND = 2**11


class _Bin(NamedTuple):
    """Statistics for the documents between two adjacent probe keys."""

    lowest_key: int
    highest_key: int
    n_bytes: int
    n_rows: int
    largest_size: int

    @property
    def is_one_text(self) -> bool:
        return self.lowest_key >> _ID_BITS == self.highest_key >> _ID_BITS

    def probes(self, n_splits: int) -> set[int]:
        """Return evenly spaced keys within the bin, aligned to text hash boundaries if it holds multiple texts."""
        shift = 0 if self.is_one_text else _ID_BITS
        low = self.lowest_key >> shift
        high = self.highest_key >> shift
        return {
            (low + 1 + (high - low) * i // n_splits) << shift
            for i in range(1, n_splits)
            if low < high
        }


class _PartitionRange(NamedTuple):
    """Consecutive bins of one shard, processed by a single task."""

    lowest_key: int
    shard: int
    first_slot: int


def _bisect_right_expr(boundaries: Sequence[int], key_col: str) -> str:
    """Build a SQL binary search that counts the sorted boundaries less than or equal to the key."""
    steps = collection_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "ARRAY<INT>",
    )
    condition = f"get({collection_literal(list(boundaries), 'ARRAY<BIGINT>')}, passed + step - 1) <= {key_col}"
    return f"aggregate({steps}, 0, (passed, step) -> if({condition}, passed + step, passed))"


class _Histogram:
    """Exact byte and row counts between probe keys, computed in a single pass."""

    def __init__(self, keys_df: DataFrame, probes: set[int], n_shards: int):
        agg_exprs = exprs("min(key)", "max(key)", "sum(size)", "count(*)", "max(size)")
        bins_df = (
            keys_df.selectExpr(
                "*", f"{_bisect_right_expr(sorted(probes), 'key')} AS bin"
            )
            .groupBy("bin")
            .agg(*agg_exprs)
        )
        self.bins = sorted(_Bin(*row) for row in bins_df.drop("bin").collect())
        self._below = [0, *accumulate(bin_.n_bytes for bin_ in self.bins)]
        n_bytes = self._below[-1]
        n_rows = sum(bin_.n_rows for bin_ in self.bins)
        self._shard_bytes = n_bytes / n_shards
        self._targets = (
            [shard * self._shard_bytes for shard in range(1, n_shards)]
            if self.bins
            else []
        )
        n_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_ranges = min(max(n_partitions, n_bytes / _RANGE_BYTES), _MAX_RANGES)
        self._task_shares = [
            n_ranges * max(bin_.n_bytes / n_bytes, bin_.n_rows / n_rows)
            for bin_ in self.bins
        ]

    def _nearest(self, target: float) -> tuple[int, int, float]:
        """Return the indices of the target's bin and nearest bin boundary, and the byte distance to that boundary."""
        bin_idx = bisect_right(self._below, target) - 1
        error, boundary_idx = min(
            (abs(self._below[i] - target), i) for i in (bin_idx, bin_idx + 1)
        )
        return bin_idx, boundary_idx, error

    def finer_probes(self, tolerance: float) -> set[int]:
        """Return new probes for bins that need a more precise splitter or exceed half a task's capacity."""
        bins_to_refine = set()
        half_max_doc_size = (
            max((bin_.largest_size for bin_ in self.bins), default=0) / 2
        )
        for bin_idx, _, error in map(self._nearest, self._targets):
            bin_ = self.bins[bin_idx]
            if error > max(
                tolerance * self._shard_bytes / 2,
                half_max_doc_size if bin_.is_one_text else 0,
            ):
                bins_to_refine.add(bin_)
        splits = [
            (bin_, max(2, _PROBES_PER_ROUND // len(bins_to_refine)))
            for bin_ in bins_to_refine
        ]
        splits += [
            (bin_, math.ceil(4 * share))
            for bin_, share in zip(self.bins, self._task_shares)
            if share > 0.5
        ]
        return set().union(
            *(
                bin_.probes(max(n, _PROBES_PER_ROUND // len(splits)))
                for bin_, n in splits
            )
        )

    def ranges(self) -> list[_PartitionRange]:
        shard_starts = [self._nearest(target)[1] for target in self._targets]
        ranges = [_PartitionRange(0, 0, 0)]
        slot = 0
        task_load = 0.0
        for bin_idx, (bin_, share) in enumerate(zip(self.bins, self._task_shares)):
            shard = bisect_right(shard_starts, bin_idx)
            if shard != ranges[-1].shard or task_load + share > 1:
                slot = slot if shard == ranges[-1].shard else 0
                task_load = 0.0
                ranges.append(_PartitionRange(bin_.lowest_key, shard, slot))
            slot = slot + bin_.n_rows
            task_load = task_load + share
        return ranges


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (a contiguous, zero-based row index per shard).

    Rows are ordered by a seeded text hash, which mixes sources. Each shard's byte size differs from the mean by at
    most ``tolerance`` times the mean or the size of the largest document. Duplicate texts are adjacent and share a
    shard unless that would violate this bound. Only rows with the same text and ID are guaranteed to stay together,
    and each still gets its own slot. Null text has size 1, null IDs are allowed, and other columns pass through.
    Small inputs may leave some shards empty.
    """
    if n_shards < 1:
        raise ConfigurationError("There must be at least one shard.")
    text_bits = f"shiftleft(shiftrightunsigned(xxhash64({seed}, text), {_ID_BITS + 1}), {_ID_BITS})"
    sort_key = f"{text_bits} | shiftrightunsigned(xxhash64(doc_id), {64 - _ID_BITS})"
    with Scratch(docs.sparkSession) as scratch:
        keys_df = scratch.store(
            docs.selectExpr(f"{sort_key} AS key", f"{_SIZE_EXPR} AS size")
        )
        histogram = _Histogram(
            keys_df, set(range(0, 2**63, 2**63 // _PROBES_PER_ROUND)), n_shards
        )
        while probes := histogram.finer_probes(tolerance):
            histogram = _Histogram(
                keys_df, probes | {bin_.lowest_key for bin_ in histogram.bins}, n_shards
            )

    splitters, shards, slot_offsets = zip(*histogram.ranges())
    key_col = unique_column_name(docs, "_key")
    partition_col = unique_column_name(docs, "_task")
    row_index_expr = f"row_number() OVER (PARTITION BY {partition_col} ORDER BY {key_col}, doc_id, text) - 1"
    output_exprs = {
        "size": _SIZE_EXPR,
        "shard": f"{collection_literal(shards, 'ARRAY<INT>')}[{partition_col}]",
        "slot": f"{collection_literal(slot_offsets, 'ARRAY<BIGINT>')}[{partition_col}] + {row_index_expr}",
    }
    return (
        docs.withColumn(key_col, F.expr(sort_key))
        .withColumn(partition_col, F.expr(_bisect_right_expr(splitters[1:], key_col)))
        .repartitionById(len(splitters), partition_col)
        .withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
        .drop(key_col, partition_col)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001, seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by shard. Each file contains consecutive slots in sorted order."""
    sharded_df = assign_shards(docs, n_shards, tolerance, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
