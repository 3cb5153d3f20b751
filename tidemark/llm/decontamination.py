"""Benchmark decontamination: detect benchmark items in documents, tolerating word substitutions, insertions and deletions.

Items are indexed in blocks of bounded size, and all documents are scanned against each block without being
shuffled. A sliding window sized to the item starts at every word. Each window is embedded with CGK random walks and
looked up by sampled positions of the embedding; colliding items are verified by exact edit distance. A window skips
the embedding only if it shares too few bigrams with the benchmark to match any item, so this prefilter is lossless.
Verbatim excerpts of items are detected separately, using the hashes of all their word n-grams.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import quote_identifiers
from tidemark.llm.cgk import Sketcher, find_closest_match
from tidemark.llm.columns import (
    MEBIBYTE,
    VALID_TEXT,
    unique_column_name,
    with_computed_columns,
)
from tidemark.llm.scratch import materialize
from tidemark.llm.text_arrays import (
    TextBuffer,
    WordSpans,
    hash_ngrams,
    lengths_to_offsets,
    hash_segmented_terms,
)

_LEAKS_TYPE = "ARRAY<STRUCT<item_id: BIGINT, distance: INT, start: INT, end: INT>>"
_EXCERPTS_TYPE = "ARRAY<STRUCT<item_id: BIGINT, n_words: INT, start: INT, end: INT>>"
# Each item uses the largest window size that fits it. Longer items are split into chunks because the embedding
# loses accuracy with length; by the pigeonhole principle, some chunk has at most its share of the edits.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 26, 31, 37, 44)
_MAX_CHUNK_WORDS = 52
_PAIR_TABLE_BITS = 21
_WINDOWS_PER_BATCH = 256


class MatchConfig(NamedTuple):
    """Matching thresholds. An item is leaked if a passage is within ``edit_rate`` word edits per item word.

    Exact copies are always found, and passages at the edit limit with probability of about ``recall`` or more. Items
    with fewer than ``min_words`` words must match exactly; if they also have fewer than ``min_chars`` alphanumeric
    characters they are skipped, since they would match by chance. A verbatim excerpt of an item is reported if it has
    at least ``excerpt_words`` words and ``excerpt_chars`` alphanumeric characters.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    seed: int = 0
    min_chars: int = 12
    excerpt_words: int = 13
    excerpt_chars: int = 50

    def edits_allowed(self, n_words: int) -> int:
        return int(self.edit_rate * n_words + 1e-9) if n_words >= self.min_words else 0


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PAIR_TABLE_BITS)).view(np.int64)


def _bigram_buckets(word_hashes: np.ndarray) -> np.ndarray:
    return _hash_buckets(hash_ngrams(word_hashes, 2))


class _ItemChunk(NamedTuple):
    item: int
    offset: int
    n_edits: int


class _WindowSizeIndex:
    """Signature index of all item chunks that share a window size."""

    def __init__(
        self,
        size: int,
        chunks: list[_ItemChunk],
        items: list[np.ndarray],
        config: MatchConfig,
    ):
        n_edits = max(chunk.n_edits for chunk in chunks)
        self.size, self._parts = size, chunks
        # Each edit changes at most two of a window's bigrams.
        self.pairs_needed = size - 1 - 2 * n_edits
        self._sketcher = Sketcher(size, config.seed)
        self._sketcher.calibrate(n_edits, config.recall)
        windows = np.array(
            [items[chunk.item][chunk.offset : chunk.offset + size] for chunk in chunks]
        )
        batches = np.array_split(windows, math.ceil(len(chunks) / _WINDOWS_PER_BATCH))
        signatures = np.hstack(
            [self._sketcher.signatures(batch) for batch in batches]
        ).ravel()
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._part_numbers = (order % len(chunks)).astype(np.int32)

    def collisions(
        self, word_hashes: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, _ItemChunk]]:
        """Yield (start, chunk) for each chunk sharing a signature with a window. Windows are zero-padded from their limit."""
        positions = starts[:, None] + np.arange(self.size)
        windows = np.where(
            positions < limits[:, None], word_hashes.take(positions, mode="clip"), 0
        )
        signatures = self._sketcher.signatures(windows).ravel()
        lower_bounds = self._signatures.searchsorted(signatures)
        hits = np.flatnonzero(
            self._signatures.take(lower_bounds, mode="clip") == signatures
        )
        counts = (
            self._signatures.searchsorted(signatures[hits], "right")
            - lower_bounds[hits]
        )
        entries = np.repeat(
            lower_bounds[hits] - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        encoded_pairs = (
            np.repeat(starts[hits % len(starts)], counts) * len(self._parts)
            + self._part_numbers[entries]
        )
        for pair in np.unique(encoded_pairs).tolist():
            yield pair // len(self._parts), self._parts[pair % len(self._parts)]


class _ExcerptIndex:
    """Index of all n-grams of ``excerpt_words`` words in a block of items."""

    def __init__(
        self,
        words: WordSpans,
        word_hashes: np.ndarray,
        char_offsets: np.ndarray,
        config: MatchConfig,
    ):
        self._size = config.excerpt_words
        self._least_chars = config.excerpt_chars
        self._symbols = word_hashes
        self._owners = words.owners
        self._chars_before = char_offsets
        ngram_hashes = hash_ngrams(word_hashes, self._size)
        positions = np.flatnonzero(
            self._owners[: len(ngram_hashes)] == self._owners[self._size - 1 :]
        )
        self._places = positions[np.argsort(ngram_hashes[positions])]
        self._hashes = ngram_hashes[self._places]
        self._bounds = words.bounds
        self._preceding = np.where(
            np.isin(self._places, words.bounds), 0, word_hashes[self._places - 1]
        )
        self._known = np.zeros(2**_PAIR_TABLE_BITS, np.bool_)
        self._known[_hash_buckets(self._hashes)] = True

    def longest(
        self, words: WordSpans, word_hashes: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each (text, item) pair to the length and start word index of its longest qualifying excerpt."""
        ngram_hashes = hash_ngrams(word_hashes, self._size)
        text_indices = words.owners
        excerpts = {}
        starts = np.flatnonzero(self._known[_hash_buckets(ngram_hashes)])
        lows, highs = (
            self._hashes.searchsorted(ngram_hashes[starts], side)
            for side in ("left", "right")
        )
        for start, low, high in np.stack([starts, lows, highs], axis=1)[
            lows < highs
        ].tolist():
            text_idx = int(text_indices[start])
            positions = self._places[low:high]
            if start > words.bounds[text_idx]:
                # Skip matches that extend to the left; they were already handled at their first word.
                positions = positions[
                    self._preceding[low:high] != word_hashes[start - 1]
                ]
            for position in positions.tolist():
                item_idx = int(self._owners[position])
                max_length = min(
                    words.bounds[text_idx + 1] - start,
                    self._bounds[item_idx + 1] - position,
                )
                is_equal = (
                    word_hashes[start : start + max_length]
                    == self._symbols[position : position + max_length]
                )
                length = int(np.append(is_equal, False).argmin())
                n_chars = (
                    self._chars_before[position + length] - self._chars_before[position]
                )
                if length >= self._size and n_chars >= self._least_chars:
                    excerpts[text_idx, item_idx] = max(
                        excerpts.get((text_idx, item_idx), (0, 0)), (length, start)
                    )
        return excerpts


def _group_matches_by_text(
    texts: TextBuffer, words: WordSpans, matches: list[tuple]
) -> list[list[tuple]]:
    """Group (text index, ..., start word, end word) matches by text, converting word ranges to code point offsets."""
    offsets = np.array(
        [(words.starts[start], words.ends[end - 1]) for *_, start, end in matches],
        np.int64,
    )
    matches_by_text = [[] for _ in texts.each]
    for (text_idx, *match, _, _), span in zip(
        matches, texts.code_points(offsets).tolist()
    ):
        matches_by_text[text_idx].append((*match, *span))
    return matches_by_text


class _ItemIndex:
    """Search index for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._closeness = config
        self._ids = items["item_id"].to_pylist()
        texts, words, word_hashes = hash_segmented_terms(items["text"])
        char_offsets = lengths_to_offsets(
            texts.code_points(words.ends) - texts.code_points(words.starts)
        )
        self._excerpts = _ExcerptIndex(words, word_hashes, char_offsets, config)
        self._items = np.split(word_hashes, words.bounds[1:-1])
        chunks_by_size = defaultdict(list)
        for item_idx, (item, n_chars) in enumerate(
            zip(self._items, np.diff(char_offsets[words.bounds]))
        ):
            if len(item) >= config.min_words or n_chars >= config.min_chars:
                n_chunks = math.ceil(len(item) / _MAX_CHUNK_WORDS)
                chunk_length, n_edits = (
                    len(item) // n_chunks,
                    config.edits_allowed(len(item)) // n_chunks,
                )
                size = max(size for size in _WINDOW_SIZES if size <= chunk_length)
                chunks_by_size[size] += [
                    _ItemChunk(item_idx, i * chunk_length, n_edits)
                    for i in range(n_chunks)
                ]
        self._classes = [
            _WindowSizeIndex(size, chunks, self._items, config)
            for size, chunks in chunks_by_size.items()
        ]
        # Bitmask per bigram bucket, with one bit per window size: set if an item of that size may contain the bigram.
        self._pair_table = np.zeros(2**_PAIR_TABLE_BITS, np.uint16)
        for bit, chunks in enumerate(chunks_by_size.values()):
            for item in {chunk.item for chunk in chunks}:
                self._pair_table[_bigram_buckets(self._items[item])] |= 1 << bit

    def _candidates(
        self, words: WordSpans, word_hashes: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Map each colliding (text, item) pair to the word indices at which the item would start."""
        text_indices = words.owners
        bigram_masks = self._pair_table[_bigram_buckets(word_hashes)]
        bigram_masks = np.pad(bigram_masks, (1, _MAX_CHUNK_WORDS))
        candidates = defaultdict(list)
        for bit, index in enumerate(self._classes):
            cum_hits = np.cumsum(bigram_masks >> bit & 1, dtype=np.int32)
            starts = np.flatnonzero(
                cum_hits[index.size - 1 :][: len(word_hashes)]
                - cum_hits[: len(word_hashes)]
                >= index.pairs_needed
            )
            for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                batch = starts[offset : offset + _WINDOWS_PER_BATCH]
                for start, chunk in index.collisions(
                    word_hashes, batch, words.bounds[text_indices[batch] + 1]
                ):
                    candidates[int(text_indices[start]), chunk.item].append(
                        start - chunk.offset
                    )
        return candidates

    def search(self, column: pa.Array) -> tuple[list[list[tuple]], list[list[tuple]]]:
        """Return each text's whole-item matches, and its excerpts of the remaining items."""
        texts, words, word_hashes = hash_segmented_terms(column)
        leaks = []
        longest_excerpts = self._excerpts.longest(words, word_hashes)
        for (text_idx, item_idx), starts in self._candidates(
            words, word_hashes
        ).items():
            item = self._items[item_idx].tolist()
            max_edits = self._closeness.edits_allowed(len(item))
            low = max(
                min(starts) - max_edits - _MAX_CHUNK_WORDS // 2, words.bounds[text_idx]
            )
            high = min(
                max(starts) + len(item) + max_edits + _MAX_CHUNK_WORDS // 2,
                words.bounds[text_idx + 1],
            )
            search_region = word_hashes[low:high].tolist()
            distance, end = find_closest_match(item, search_region)
            if distance <= max_edits:
                _, length = find_closest_match(
                    item[::-1], search_region[:end][::-1][: len(item) + distance]
                )
                leaks.append(
                    (
                        text_idx,
                        self._ids[item_idx],
                        distance,
                        low + end - length,
                        low + end,
                    )
                )
                longest_excerpts.pop((text_idx, item_idx), None)
        excerpts = [
            (text_idx, self._ids[item_idx], n, start, start + n)
            for (text_idx, item_idx), (n, start) in longest_excerpts.items()
        ]
        return _group_matches_by_text(texts, words, leaks), _group_matches_by_text(
            texts, words, excerpts
        )


def _search(index: _ItemIndex, name: str, texts: pa.Array) -> dict:
    return {name: list(zip(*index.search(texts)))}


def _with_leaks(
    docs: DataFrame,
    output_cols: tuple[str, str],
    items: DataFrame,
    config: MatchConfig,
    block_bytes: int,
) -> DataFrame:
    if not (
        0 <= config.edit_rate < 0.5 and 0 < config.recall < 1 and config.min_words > 0
    ):
        raise ConfigurationError(
            "The edit rate must be below 0.5, the recall below 1, and an item must have a word."
        )
    if min(config.min_chars, config.excerpt_words) < 1:
        raise ConfigurationError(
            "An item must have a character, and an excerpt a word."
        )
    items = items.selectExpr(
        "bigint(item_id) AS item_id", f"{VALID_TEXT} AS text"
    ).distinct()
    n_blocks = items.selectExpr(
        f"nvl(sum(octet_length(text) + 8), 0) DIV {block_bytes} + 1"
    ).first()[0]
    matches_col = unique_column_name(docs, "_found")
    column_types = dict(zip(output_cols, (_LEAKS_TYPE, _EXCERPTS_TYPE)))
    schema = f"{matches_col} STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in column_types.items())}>"
    docs = docs.withColumns(
        {
            name: expr(f"CAST(array() AS {dtype})")
            for name, dtype in column_types.items()
        }
    )
    for block in range(n_blocks):
        index = _ItemIndex(
            items.where(f"pmod(hash(*), {n_blocks}) = {block}").toArrow(), config
        )
        docs = with_computed_columns(
            materialize(docs) if block else docs,
            partial(_search, index, matches_col),
            schema,
        )
        merged_cols = {
            name: expr(f"array_sort(concat({name}, {matches_col}.{name}))")
            for name in output_cols
        }
        docs = docs.withColumns(merged_cols).drop(matches_col)
    return docs


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 2 * MEBIBYTE,
) -> DataFrame:
    """Add a ``leaks`` column with each matched item's ``item_id``, word edit ``distance`` and code point range.

    Also add ``excerpts``: for each other item with a long verbatim excerpt in the text, its ``item_id``, and the
    ``n_words`` and code point range of the longest excerpt. In scripts without spaces each character is a word.

    ``items`` has ``item_id`` and ``text`` columns and is deduplicated. Words are case-insensitive alphanumeric runs,
    so whitespace and punctuation cannot hide a match. Null or empty text on either side matches nothing. Null ids are
    preserved, each row is searched independently and in full, and other columns pass through. About ``block_bytes``
    of items are sent to the executors at a time, and each additional block costs another pass over the documents.
    """
    return _with_leaks(docs, ("leaks", "excerpts"), items, config, block_bytes)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 2 * MEBIBYTE,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a leak or an excerpt, leaving the other rows unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    excerpts_col = unique_column_name(docs, "_excerpts")
    annotated = _with_leaks(docs, (leaks_col, excerpts_col), items, config, block_bytes)
    return annotated.where(f"size({leaks_col}) + size({excerpts_col}) = 0").select(
        *quote_identifiers(docs.columns)
    )
