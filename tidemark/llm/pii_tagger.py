"""Build token graphs for the skip-chain CRF and decode its predictions into spans."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.skip_chain import SkipChainCrf, TokenGraph
from tidemark.llm.text_arrays import (
    DIGITS,
    LOWER_CASE,
    UPPER_CASE,
    TextBuffer,
    byte_class,
    hash_words,
    mix64,
)

# Label 0 is non-PII; these kinds are numbered from 1.
LEARNED_KINDS = ("name", "account", "telephone", "secret")

_UPPER, _LOWER, _DIGIT = (
    byte_class(chars) for chars in (UPPER_CASE, LOWER_CASE, DIGITS)
)
_LENGTH_CLASS = np.searchsorted(
    [2, 3, 4, 5, 7, 12, 16, 20, 24, 32], np.arange(33), "right"
)
_N_SHAPES = 32 * (int(_LENGTH_CLASS[-1]) + 1)
_SEPARATORS = b" \n.,:-()=\"'_/"
_SEPARATOR_CLASS = np.array([_SEPARATORS.find(value) + 1 for value in range(256)])
_N_GAPS = (len(_SEPARATORS) + 1) ** 2

# Feature templates as (feature name, relative token offset).
_FEATURE_TEMPLATES = (
    *(("word", offset) for offset in (-2, -1, 0)),
    *(("shape", offset) for offset in (-1, 0, 1)),
    *(("gap", offset) for offset in (-1, 0)),
)
# Minimum document frequency for a word to get its own weights; the model would overfit on rarer words.
_MIN_EXAMPLES_PER_WORD = 8
_EXAMPLES_PER_BATCH = 50
_EPOCHS = 12


class _Tokens:
    """Alphanumeric tokens for a batch of texts."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(column)
        self.terms = self.texts.terms()
        self.owners = self.terms.owners
        self.hashes = hash_words(self.texts.joined.lower(), self.terms)
        self.ends_line = self.texts.ends_line(self.terms)

    def _capitalized(self) -> np.ndarray:
        """Return a mask of tokens that start with an uppercase ASCII or Latin-1 letter."""
        first_byte = self.texts.bytes[self.terms.starts]
        second_byte = self.texts.bytes[self.terms.starts + 1]
        return ((first_byte >= ord("A")) & (first_byte <= ord("Z"))) | (
            (first_byte == 0xC3) & (second_byte < 0x9F)
        )

    def ends_clause(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each given token is followed by a line break, or by punctuation and a space."""
        delimiter, next_byte = (
            self.texts.bytes.take(self.terms.ends[indices] + step, mode="clip")
            for step in (0, 1)
        )
        return self.ends_line[indices] | (
            np.isin(delimiter, list(b".,;:!?")) & (next_byte == ord(" "))
        )

    def extents(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return code point offsets of token spans, including parentheses around a leading token (e.g. area code)."""
        starts = self.terms.starts[first]
        content = self.texts.bytes
        in_parens = (
            (first < last)
            & (content[starts - 1] == ord("("))
            & (content[self.terms.ends[first]] == ord(")"))
        )
        return self.texts.code_points(
            np.stack([starts - in_parens, self.terms.ends[last]])
        )

    def _nearby(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions from each token, or 0 if that crosses a text boundary."""
        shifted = np.roll(values, -offset)
        boundary_indices = (
            self.terms.bounds[:, None] + np.arange(min(0, -offset), max(0, -offset))
        ).ravel()
        shifted[
            boundary_indices[(boundary_indices >= 0) & (boundary_indices < len(values))]
        ] = 0
        return shifted

    def graph(self, vocabulary: pa.Array) -> TokenGraph:
        texts, terms = self.texts, self.terms
        capitalized = self._capitalized()
        has_upper, has_lower = (
            terms.containing(texts.where(table)) for table in (_UPPER, _LOWER)
        )
        n_bytes = terms.ends - terms.starts
        digit_token_indices = (
            terms.starts.searchsorted(np.flatnonzero(texts.where(_DIGIT)), "right") - 1
        )
        n_digits = np.bincount(digit_token_indices, minlength=len(n_bytes))
        digit_flags = (n_digits > 0) + 2 * (2 * n_digits > n_bytes)
        gap_ends = np.where(
            self.ends_line, ord("\n"), texts.bytes[np.roll(terms.starts, -1) - 1]
        )
        values = {
            "word": pc.index_in(self.hashes, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1,
            "shape": 32 * _LENGTH_CLASS.take(n_bytes, mode="clip")
            + 16 * capitalized
            + 8 * has_upper
            + 4 * has_lower
            + digit_flags,
            "gap": _SEPARATOR_CLASS[texts.bytes[terms.ends]] * (len(_SEPARATORS) + 1)
            + _SEPARATOR_CLASS[gap_ends],
        }
        base_indices = _feature_offsets(vocabulary)
        features = [
            base + self._nearby(values[name], offset)
            for base, (name, offset) in zip(base_indices, _FEATURE_TEMPLATES)
        ]

        # Add a skip edge from each capitalized word or long code to its next mention in the text, unless adjacent.
        mentions = np.flatnonzero(capitalized | ((n_digits > 0) & (n_bytes > 4)))
        keys = self.hashes[mentions] ^ mix64(self.owners[mentions].view(np.uint64))
        order = np.argsort(keys, kind="stable")
        repeats = np.flatnonzero(
            (np.diff(keys[order]) == 0) & (np.diff(mentions[order]) > 1)
        )
        line_breaks = np.flatnonzero(self.ends_line[:-1])
        return TokenGraph(
            features,
            line_breaks,
            mentions[order[repeats]],
            mentions[order[repeats + 1]],
        )

    def labels(self, spans_by_text: list[list[dict]]) -> np.ndarray:
        labels = np.zeros(len(self.owners), np.int64)
        starts = self.texts.code_points(self.terms.starts)
        for text_index, spans in enumerate(spans_by_text):
            low, high = self.terms.bounds[text_index : text_index + 2]
            for span in spans:
                if span["kind"] in LEARNED_KINDS:
                    start_token, end_token = low + starts[low:high].searchsorted(
                        [span["start"], span["end"]]
                    )
                    labels[start_token:end_token] = (
                        LEARNED_KINDS.index(span["kind"]) + 1
                    )
        return labels


def _feature_offsets(vocabulary: pa.Array) -> np.ndarray:
    """Return the start offset of each template's weights, followed by the total feature count."""
    cardinalities = {"word": len(vocabulary) + 1, "shape": _N_SHAPES, "gap": _N_GAPS}
    return np.cumsum([0, *(cardinalities[name] for name, _ in _FEATURE_TEMPLATES)])


class Tagger:
    """A PII tagger trained on a bounded list of ``text`` and ``spans`` rows, which also bounds the model size."""

    def __init__(self, examples: list[dict]):
        all_tokens = _Tokens(
            pa.array([example["text"] for example in examples], pa.string())
        )
        distinct_per_text = np.unique(
            np.stack([all_tokens.hashes, all_tokens.owners.view(np.uint64)]), axis=1
        )[0]
        word_hashes, doc_frequencies = np.unique(distinct_per_text, return_counts=True)
        self._vocabulary = pa.array(
            word_hashes[doc_frequencies >= _MIN_EXAMPLES_PER_WORD]
        )
        batches = []
        for batch in batched(examples, _EXAMPLES_PER_BATCH):
            tokens = _Tokens(
                pa.array([example["text"] for example in batch], pa.string())
            )
            labels = tokens.labels([example["spans"] or [] for example in batch])
            batches.append((tokens.graph(self._vocabulary), labels))
        self.model = SkipChainCrf(
            _feature_offsets(self._vocabulary)[-1], len(LEARNED_KINDS) + 1
        )
        self.model.fit(batches, _EPOCHS)

    def spans(
        self, column: pa.Array, confidence: float
    ) -> list[list[tuple[str, int, int]]]:
        """Predict spans per text: same-label token runs within a clause with mean PII probability >= ``confidence``."""
        tokens = _Tokens(column)
        marginals = self.model.cued_marginals(tokens.graph(self._vocabulary))
        pii_indices = np.flatnonzero(marginals[0] < 0.5)
        labels = marginals[1:, pii_indices].argmax(axis=0)
        is_boundary = (np.diff(pii_indices, prepend=-2) > 1) | (
            np.diff(labels, prepend=-1) != 0
        )
        run_starts = np.flatnonzero(is_boundary | tokens.ends_clause(pii_indices - 1))
        run_lengths = np.diff(run_starts, append=len(pii_indices))
        is_confident = (
            np.add.reduceat(1 - marginals[0, pii_indices], run_starts)
            >= confidence * run_lengths
        )
        first = pii_indices[run_starts[is_confident]]
        last = pii_indices[(run_starts + run_lengths - 1)[is_confident]]
        starts, ends = tokens.extents(first, last).tolist()

        spans_by_text = [[] for _ in range(len(column))]
        for text_index, label, start, end in zip(
            tokens.owners[first], labels[run_starts[is_confident]], starts, ends
        ):
            spans_by_text[text_index].append((LEARNED_KINDS[label], start, end))
        return spans_by_text
