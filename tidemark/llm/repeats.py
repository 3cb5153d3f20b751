"""Shared helpers for line and sentence deduplication: find duplicates and compute the ranges to remove or keep.

A range is a struct of zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs
from tidemark.llm.documents import DOCUMENT_KEY
from tidemark.llm.scratch import Scratch, materialize
from tidemark.llm.skew import SaltedLookup

RANGES_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]


def find_duplicate_occurrences(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of every occurrence of a ``content`` hash after the first.

    ``occurrences`` must be a materialized table with those columns and ``content``. Each row is compared only with
    the first occurrence of its hash.
    """
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    first_occurrences = occurrences.groupBy("content").agg(
        *exprs("count(*) AS n_rows", f"min({position}) AS first")
    )
    lookup = SaltedLookup(
        scratch.store(first_occurrences.where("n_rows > 1")), "content"
    )
    return (
        lookup.attach(occurrences, POSITION_COLUMNS)
        .where(f"{position} > first")
        .select(*POSITION_COLUMNS, "end")
    )


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping, adjacent or nested ranges into ``ranges`` and materialize the result."""
    # With starts and ends sorted independently, the union has a gap wherever an end precedes the next start.
    merged_starts = "filter(starts, (start, i) -> nvl(get(ends, i - 1) < start, true))"
    merged_ends = "filter(ends, (stop, i) -> nvl(stop < get(starts, i + 1), true))"
    merged = f"zip_with({merged_starts}, {merged_ends}, (a, b) -> named_struct('start', a, 'end', b))"
    return materialize(
        ranges_df.groupBy(*DOCUMENT_KEY)
        .agg(*exprs("collect_set(struct(start, end)) AS parts"))
        .selectExpr(
            *DOCUMENT_KEY,
            "sort_array(parts.start) AS starts",
            "sort_array(parts.end) AS ends",
        )
        .selectExpr(*DOCUMENT_KEY, f"{merged} AS ranges")
    )


def find_repeated_ranges(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    return merge_ranges(find_duplicate_occurrences(occurrences, scratch))


def total_length(ranges: str) -> str:
    return f"aggregate({ranges}, 0L, (total, part) -> total + part.end - part.start)"


def complement_ranges(ranges: str, length: str) -> str:
    """Build SQL for the non-empty ranges from ``0`` to ``length`` not covered by the sorted, disjoint ``ranges``."""
    starts = f"concat(array(0), {ranges}.end)"
    ends = f"concat({ranges}.start, array({length}))"
    return f"filter(zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b)), r -> r.start < r.end)"
