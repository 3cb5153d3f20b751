"""Vectorized tokenization and hashing of text batches with NumPy, for use on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: bytes, negate: bool = False) -> bytes:
    """Build a lookup table for ``TextBuffer.where`` that matches the given bytes, or all others if ``negate``."""
    return bytes((value in members) != negate for value in range(256))


UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = UPPER_CASE.lower()
DIGITS = b"0123456789"
BEYOND_ASCII = bytes(range(0x80, 0x100))

# Spark SQL regex equivalent of ``TextBuffer.terms``.
TERM_PATTERN = r"[A-Za-z0-9\x{C0}-\x{1FFF}\x{2080}-\x{10FFFF}]+"

_NOT_SPACE = byte_class(b" \t\n\x0b\x0c\r", negate=True)
_ALPHANUMERIC = byte_class(UPPER_CASE + LOWER_CASE + DIGITS + BEYOND_ASCII)
_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))

# Flattened [start, end) code point ranges for Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han:
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3005,
    0x3008,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)
_UNSPACED_PUNCTUATION_RANGES = (
    0x0F04,
    0x0F15,
    0x104A,
    0x104C,
    0x17D4,
    0x17D7,
    0x3000,
    0x3005,
    0x3008,
    0x3021,
    0x30FB,
    0x30FC,
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)


class WordSpans(NamedTuple):
    """Byte ranges of words. Text ``i`` contains the words with indices in ``[bounds[i], bounds[i + 1])``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def containing(self, byte_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words with any byte set in ``byte_mask``, which must be false between words."""
        return np.logical_or.reduceat(byte_mask, self.starts)

    def count_by_text(self, word_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), self.bounds))


class TextBuffer:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        self.each = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.joined = b"\n".join([*self.each, b""])
        self.bytes = np.frombuffer(self.joined, np.uint8)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.each])

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a ``byte_class`` lookup table."""
        return np.frombuffer(self.joined.translate(lookup_table), np.bool_)

    def count_by_text(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, self.bounds[:-1], dtype=np.int64)

    def words(self) -> WordSpans:
        """Tokenize on ASCII whitespace."""
        return self._runs(self.where(_NOT_SPACE))

    def terms(self) -> WordSpans:
        """Find alphanumeric runs. Non-ASCII characters are letters, except Latin-1 symbols and general punctuation."""
        return self._runs(self._in_terms())

    def segments(self) -> WordSpans:
        """Tokenize like ``terms``, but split unspaced scripts into single characters and drop their punctuation."""
        char_starts = np.flatnonzero(self.bytes >= 0xE0)
        lead, *trailing = (
            self.bytes.take(char_starts + offset, mode="clip").astype(np.int64)
            for offset in range(4)
        )
        code_points, is_four_byte = (lead & 15) << 12 | (
            trailing[0] & 63
        ) << 6 | trailing[1] & 63, lead >= 0xF0
        code_points, char_ends = (
            np.where(is_four_byte, code_points << 6 | trailing[2] & 63, code_points),
            char_starts + 3 + is_four_byte,
        )
        is_unspaced, is_punct = (
            np.searchsorted(ranges, code_points, "right") % 2 == 1
            for ranges in (_UNSPACED_SCRIPT_RANGES, _UNSPACED_PUNCTUATION_RANGES)
        )
        term_mask = self._in_terms()
        is_break = is_unspaced | is_punct
        is_token = is_unspaced & ~is_punct
        term_mask[
            np.concatenate(
                [
                    char_starts[is_break],
                    char_starts[is_break] + 1,
                    char_starts[is_break] + 2,
                    char_ends[is_break] - 1,
                ]
            )
        ] = False
        spans = self._runs(term_mask)
        insert_at = spans.starts.searchsorted(char_starts[is_token])
        starts = np.insert(spans.starts, insert_at, char_starts[is_token])
        return WordSpans(
            starts,
            np.insert(spans.ends, insert_at, char_ends[is_token]),
            np.searchsorted(starts, self.bounds),
        )

    def _in_terms(self) -> np.ndarray:
        term_mask = self.where(_ALPHANUMERIC).copy()
        symbol_starts = np.flatnonzero(self.bytes == 0xC2)
        e2_starts = np.flatnonzero(self.bytes == 0xE2)
        punct_starts = e2_starts[self.bytes[e2_starts + 1] <= 0x81]
        term_mask[
            np.concatenate(
                [
                    symbol_starts,
                    symbol_starts + 1,
                    punct_starts,
                    punct_starts + 1,
                    punct_starts + 2,
                ]
            )
        ] = False
        return term_mask

    def _runs(self, byte_mask: np.ndarray) -> WordSpans:
        starts, ends = (
            np.flatnonzero(np.diff(byte_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def ends_line(self, words: WordSpans) -> np.ndarray:
        """Return a mask of the words that end a line."""
        is_last = np.zeros(len(words.starts) + 1, np.bool_)
        is_last[
            np.searchsorted(words.starts, np.flatnonzero(self.bytes == ord("\n")))
        ] = True
        return is_last[1:]

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``joined`` to code point offsets relative to the start of each text."""
        text_starts = self.bounds[np.searchsorted(self.bounds, offsets, "right") - 1]
        continuations = np.flatnonzero(self.where(_CONTINUATION))
        return (
            offsets
            - text_starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, text_starts)
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(content: bytes, words: WordSpans) -> np.ndarray:
    """Hash the full contents of each word in 8-byte blocks."""
    lengths = words.ends - words.starts
    n_blocks = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(n_blocks)
    byte_offsets = np.repeat(
        words.starts - 8 * block_offsets[:-1], n_blocks
    ) + 8 * np.arange(block_offsets[-1])
    remaining = np.repeat(words.ends, n_blocks) - byte_offsets
    uint64_windows = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    blocks = uint64_windows[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(blocks + remaining.view(np.uint64) * _HASH_MULTIPLIER), block_offsets[:-1]
    )


def hash_lowercase_terms(column: pa.Array) -> tuple[TextBuffer, WordSpans, np.ndarray]:
    """Return the lowercased texts, their term spans, and a nonzero hash for each term."""
    texts = TextBuffer(pc.utf8_lower(column))
    terms = texts.terms()
    return texts, terms, hash_words(texts.joined, terms) | 1


def hash_segmented_terms(column: pa.Array) -> tuple[TextBuffer, WordSpans, np.ndarray]:
    """Like ``hash_lowercase_terms``, but tokenize with ``TextBuffer.segments``."""
    texts = TextBuffer(pc.utf8_lower(column))
    terms = texts.segments()
    return texts, terms, hash_words(texts.joined, terms) | 1


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_ngrams]
    return hashes


def hash_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash word ranges of any length in O(1) each, using polynomial prefix hashes."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes), base))
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
