"""Passage deduplication using a sliding window of sentences (based on Raffel et al., 2020).

A span starts at every sentence. Detection shuffles only span hashes and positions; text is moved only for removal.
A long duplicate passage may not contain a complete span, so these are also matched at arbitrary word offsets.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import evaluate_once
from tidemark.llm.columns import unique_column_name, with_computed_columns
from tidemark.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    with_document_attributes,
)
from tidemark.llm.passages import SPANS_SCHEMA, repeated_passages, spans_by_text
from tidemark.llm.repeats import (
    RANGES_TYPE,
    find_duplicate_occurrences,
    complement_ranges,
    total_length,
    merge_ranges,
)
from tidemark.llm.scratch import Scratch
from tidemark.llm.text_arrays import TextBuffer, WordSpans, hash_ranges, hash_words

_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


class SpanSize(NamedTuple):
    """Span thresholds: the shortest sentence run reaching both ``sentences`` and ``words``, or just ``enough_words``.

    The word minimum prevents short stock phrases from being flagged as duplicates. In sentences longer than
    ``longest_sentence`` words, each word is treated as a sentence so that unpunctuated passages are also detected.
    Any ``passage_words`` consecutive words are matched as well, regardless of sentence boundaries.
    """

    sentences: int = 3
    words: int = 20
    enough_words: int = 30
    longest_sentence: int = 50
    passage_words: int = 50


def _sentence_bounds(texts: TextBuffer, words: WordSpans, max_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_offsets = words.ends - 1
    last_offsets -= np.isin(texts.bytes[last_offsets], _CLOSING_PUNCTUATION) & (
        last_offsets > words.starts
    )
    ends_sentence = np.isin(texts.bytes[last_offsets], _TERMINATORS) | texts.ends_line(
        words
    )
    lengths = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
    return np.concatenate(
        [
            [0],
            np.flatnonzero(ends_sentence | np.repeat(lengths > max_words, lengths)) + 1,
        ]
    )


def _compute_spans(size: SpanSize, column: pa.Array) -> dict:
    texts = TextBuffer(column)
    words = texts.words()
    bounds = _sentence_bounds(texts, words, size.longest_sentence)
    starts = bounds[:-1]
    text_indices = words.owners[bounds[:-1]]
    end_sentences = np.maximum(
        np.arange(len(starts)) + size.sentences,
        np.searchsorted(bounds, starts + size.words),
    )
    end_sentences = np.minimum(
        end_sentences, np.searchsorted(bounds, starts + size.enough_words)
    )

    within_text = (
        end_sentences <= np.searchsorted(bounds, words.bounds)[text_indices + 1]
    )
    starts = starts[within_text]
    ends = bounds[end_sentences[within_text]]
    return spans_by_text(
        texts,
        words,
        starts,
        ends,
        content=hash_ranges(hash_words(texts.joined, words), starts, ends),
    )


def remove_repeated_sentences(
    docs: DataFrame, size: SpanSize = SpanSize()
) -> DataFrame:
    """Deduplicate sentence spans and long passages within and across documents, keeping the first occurrence.

    Replaces ``text`` and adds ``n_removed_bytes`` and ``removed_spans`` (UTF-8 byte ranges in the original text).
    A sentence ends at the end of a line or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing
    quote or bracket, and includes trailing whitespace. Null text stays null, text shorter than a span is unchanged,
    and fully removed text becomes an empty string. Duplicate rows count as one document, null IDs sort last, and
    other columns pass through.
    """
    if min(size) < 1:
        raise ConfigurationError("A span has at least one sentence and one word.")
    with Scratch(docs.sparkSession) as scratch:
        duplicate_passages = repeated_passages(docs, size.passage_words, scratch)
        spans = with_computed_columns(
            docs.selectExpr(*DOCUMENT_KEY_COLUMNS, "text"),
            partial(_compute_spans, size),
            SPANS_SCHEMA,
        )
        duplicate_spans = find_duplicate_occurrences(
            scratch.store(spans.selectExpr(*DOCUMENT_KEY, "inline(spans)")), scratch
        )
        duplicate_ranges = merge_ranges(duplicate_spans.unionByName(duplicate_passages))

    docs, duplicates_col = with_document_attributes(docs, duplicate_ranges)
    bytes_col = unique_column_name(docs)
    removed_ranges = f"nvl({duplicates_col}.ranges, CAST(array() AS {RANGES_TYPE}))"
    retained_segments = f"""transform({complement_ranges(removed_ranges, f"length({bytes_col})")},
                         part -> string(substring({bytes_col}, part.start + 1, part.end - part.start)))"""
    output_exprs = {
        "n_removed_bytes": total_length(removed_ranges),
        "removed_spans": removed_ranges,
        "text": f"if({duplicates_col} IS NULL, text, array_join({retained_segments}, ''))",
    }
    docs = docs.withColumn(bytes_col, F.expr(evaluate_once("binary(text)")))
    return docs.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    ).drop(duplicates_col, bytes_col)
