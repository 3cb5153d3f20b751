"""Find every word window that also occurs earlier in the corpus, without shuffling one row per word.

Each window selects the minimizer of its shorter word n-grams as its seed (winnowing), so identical windows have the
same seed. Adjacent windows that select the same position form a segment, and a later copy of a segment is a duplicate
in full. Only where different segments share a seed, such as at passage boundaries, is the first occurrence of each
segment re-read and compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, evaluate_once
from tidemark.llm.columns import VALID_TEXT, with_computed_columns
from tidemark.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    with_document_attributes,
)
from tidemark.llm.repeats import POSITION_COLUMNS, find_duplicate_occurrences
from tidemark.llm.scratch import Scratch
from tidemark.llm.skew import SaltedLookup
from tidemark.llm.text_arrays import (
    TextBuffer,
    WordSpans,
    hash_ranges,
    hash_words,
    mix64,
)

SPANS_SCHEMA = "spans ARRAY<STRUCT<content: BIGINT, start: INT, end: INT>>"
_SEGMENTS_SCHEMA = (
    "spans ARRAY<STRUCT<seed: BIGINT, content: BIGINT, start: INT, end: INT>>"
)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def spans_by_text(
    texts: TextBuffer,
    words: WordSpans,
    starts: np.ndarray,
    ends: np.ndarray,
    **hashes: np.ndarray,
) -> dict:
    """Group sorted word ranges into per-text ``spans``, with their hashes and byte ranges extending to the next word."""
    text_indices = words.owners[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.joined))[ends],
        texts.bounds[text_indices + 1] - 1,
    )
    fields = {
        **{name: values.view(np.int64) for name, values in hashes.items()},
        "start": (words.starts[starts] - texts.bounds[text_indices]).astype(np.int32),
        "end": (byte_ends - texts.bounds[text_indices]).astype(np.int32),
    }
    spans = pa.StructArray.from_arrays(fields.values(), fields.keys())
    return {
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts.bounds))), spans
        )
    }


def _window_starts(words: WordSpans, length: int) -> np.ndarray:
    return np.flatnonzero(
        np.arange(len(words.starts)) + length <= words.bounds[words.owners + 1]
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of ``width`` hashes, under a fixed random order."""
    keys = mix64(hashes) & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)


def _compute_segments(length: int, column: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    word_hashes = hash_words(texts.joined, words)
    window_starts = _window_starts(words, length)
    # Shorter seeds produce fewer segments but more chance seed collisions. The result is the same either way.
    seed_length = length // 3 + 1
    positions = np.arange(len(word_hashes) - seed_length + 1)
    seeds = hash_ranges(word_hashes, positions, positions + seed_length)
    minimizers = _minimizer_positions(seeds, length - seed_length + 1)[window_starts]
    is_segment_start = np.diff(minimizers, prepend=-1) != 0
    is_segment_end = np.diff(minimizers, append=-1) != 0
    starts = window_starts[is_segment_start]
    ends = window_starts[is_segment_end] + length
    content_hashes = hash_ranges(word_hashes, starts, ends)
    return spans_by_text(
        texts,
        words,
        starts,
        ends,
        seed=seeds[minimizers[is_segment_start]],
        content=content_hashes,
    )


def _windows(length: int, column: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    starts = _window_starts(words, length)
    content_hashes = hash_ranges(
        hash_words(texts.joined, words), starts, starts + length
    )
    return spans_by_text(texts, words, starts, starts + length, content=content_hashes)


def _find_shared_segments(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Materialize the segments whose seed is not unique. ``mixed`` flags seeds shared by segments with different content."""
    with Scratch(docs.sparkSession) as local_scratch:
        spans = with_computed_columns(
            docs.selectExpr(*DOCUMENT_KEY_COLUMNS, "text"),
            partial(_compute_segments, length),
            _SEGMENTS_SCHEMA,
        )
        segments = local_scratch.store(spans.selectExpr(*DOCUMENT_KEY, "inline(spans)"))
        seed_stats = segments.groupBy("seed").agg(
            *exprs("count(*) AS n_rows", "min(content) < max(content) AS mixed")
        )
        shared_seeds = SaltedLookup(
            local_scratch.store(seed_stats.where("n_rows > 1")), "seed"
        )
        return scratch.store(
            shared_seeds.attach(segments, POSITION_COLUMNS).select(
                "content", *POSITION_COLUMNS, "end", "mixed"
            )
        )


def _windows_in_ranges(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """Return every window within the per-document byte ranges in the ``parts`` column of the materialized ``ranges``."""
    docs, attributes_col = with_document_attributes(
        docs.select("doc_id", "text"), ranges
    )
    excerpt = "named_struct('origin', part.start, 'excerpt', substring(bytes, part.start + 1, part.end - part.start))"
    excerpts = (
        docs.where(f"{attributes_col} IS NOT NULL")
        .selectExpr(
            f"{attributes_col}.*", f"{evaluate_once(f'binary({VALID_TEXT})')} AS bytes"
        )
        .selectExpr(*DOCUMENT_KEY, f"inline(transform(parts, part -> {excerpt}))")
    )
    return (
        with_computed_columns(
            excerpts, partial(_windows, length), SPANS_SCHEMA, "excerpt"
        )
        .selectExpr(*DOCUMENT_KEY, "origin", "inline(spans)")
        .selectExpr(
            "content", *DOCUMENT_KEY, "origin + start AS start", "origin + end AS end"
        )
    )


def repeated_passages(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Materialize byte ranges, by document key, covering exactly the ``length``-word windows that also occur earlier."""
    with Scratch(docs.sparkSession) as local_scratch:
        shared_segments = _find_shared_segments(docs, length, local_scratch)
        rescan_ranges = (
            shared_segments.where("mixed")
            .groupBy("content")
            .agg(*exprs(f"min(struct({', '.join(POSITION_COLUMNS)}, end)) AS first"))
            .select("first.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(*exprs("collect_list(struct(start, end)) AS parts"))
        )
        windows = local_scratch.store(
            _windows_in_ranges(docs, local_scratch.store(rescan_ranges), length)
        )
        return scratch.store(
            find_duplicate_occurrences(
                shared_segments.drop("mixed").unionByName(windows), local_scratch
            )
        )
