"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each task splits its texts into pre-tokens and concatenates the distinct ones into a single linked list of bytes.
Adjacent pairs are queued in a ``RankQueue``, and the lowest-rank bucket is merged as a batch, skipping entries that
earlier merges invalidated. Pre-tokens are never scanned for their best pair, so the cost per byte does not grow with
pre-token length.
"""

import base64
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tidemark.errors import ConfigurationError
from tidemark.llm.columns import MEBIBYTE, with_computed_columns
from tidemark.llm.rank_queue import RankQueue
from tidemark.llm.text_arrays import lengths_to_offsets

# The split pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary is sent to every executor, so its size is capped.
_MAX_RANKS = 2**21
_PAIR_BASE = np.int64(2 * _MAX_RANKS)
# Each distinct pre-token is merged once per slice, so larger slices are faster but use more memory.
_SLICE_BYTES = 3 * MEBIBYTE
_CELLS_PER_BATCH = 2**17


class Vocabulary:
    """BPE vocabulary that maps ranks to tokens and token pairs to merge ranks. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= _MAX_RANKS
        ):
            raise ConfigurationError(
                f"A vocabulary needs all 256 single bytes, and ranks below {_MAX_RANKS}."
            )
        self.split_pattern = split_pattern
        # One past the highest rank. Also the sentinel for "no token" and "no merge".
        self.none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.none + 1)],
            pa.large_binary(),
        )
        self.byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (
                ranks[token[:split_index]] * int(_PAIR_BASE)
                + ranks[token[split_index:]],
                rank,
            )
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (2**62, self.none)]
        ).T.copy()
        # The lowest rank that each token can be merged into.
        self.lowest_use = np.full(self.none, self.none)
        for token_ids in np.divmod(self._pairs[:-1], _PAIR_BASE):
            np.minimum.at(self.lowest_use, token_ids, self._merged[:-1])

    @classmethod
    def load(
        cls, path: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a rank file, or set TOKENIZER_DIR.")
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left * _PAIR_BASE + right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], self.none)


class _TokenLinkedList:
    """Doubly linked list of tokens, with an unmergeable sentinel node before and after each pre-token."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        self._vocabulary = vocabulary
        # A pre-token that is already in the vocabulary is used as is, so it only needs one node.
        ids = pc.index_in(pre_tokens, vocabulary.tokens)
        pre_tokens = pc.if_else(
            ids.is_valid(), pa.scalar(b" ", pre_tokens.type), pre_tokens
        )
        self._walls = lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy() + 1)
        self._token = vocabulary.byte_ranks[
            np.frombuffer(b" ".join([b"", *pre_tokens.to_pylist(), b""]), np.uint8)
        ]
        self._token[self._walls] = vocabulary.none
        self._token[self._walls[pc.indices_nonzero(ids.is_valid()).to_numpy()] + 1] = (
            ids.drop_null().to_numpy()
        )

        nodes = np.arange(len(self._token), dtype=np.int32)
        self._previous, self._next = nodes - 1, nodes + 1
        self._pair_rank = np.full_like(nodes, vocabulary.none)
        self._queue = RankQueue(vocabulary.none)
        for start in range(0, len(nodes) - 1, _CELLS_PER_BATCH):
            self._offer(nodes[:-1][start : start + _CELLS_PER_BATCH])

    def _offer(self, nodes: np.ndarray) -> None:
        """Enqueue the pair starting at each node, invalidating any earlier entry for that node."""
        ranks = self._vocabulary.rank_of(
            self._token[nodes], self._token[self._next[nodes]]
        )
        self._pair_rank[nodes] = ranks
        mergeable = ranks != self._vocabulary.none
        self._queue.push(ranks[mergeable], nodes[mergeable])

    def _due(self, rank: int, nodes: np.ndarray) -> np.ndarray:
        """Return the bucket's active nodes that sequential left-to-right BPE would merge next."""
        if self._vocabulary.lowest_use[rank] < rank and self._opens_lower_rank(
            rank, nodes
        ):
            leftmost = np.diff(self._walls.searchsorted(nodes), prepend=-1) != 0
            self._offer(nodes[~leftmost])
            return nodes[leftmost]
        overlaps = self._next[nodes[:-1]] == nodes[1:]
        if not overlaps.any():
            return nodes
        indices = np.arange(len(nodes))
        run_starts = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlaps]), 0, indices)
        )
        return nodes[(indices - run_starts) % 2 == 0]

    def _opens_lower_rank(self, rank: int, nodes: np.ndarray) -> bool:
        before = np.append(self._token[self._previous[nodes]], rank)
        after = self._token[self._next[self._next[nodes]]]
        return (
            min(
                self._vocabulary.rank_of(before, rank).min(),
                self._vocabulary.rank_of(rank, after).min(),
            )
            < rank
        )

    def merge(self) -> pa.LargeListArray:
        """Merge until no mergeable pairs remain, and return the token ids of each pre-token."""
        sentinel = self._vocabulary.none
        while self._queue:
            rank, nodes = self._queue.pop()
            nodes = np.sort(nodes[self._pair_rank[nodes] == rank])
            if not len(nodes):
                continue
            left = self._due(
                rank, nodes[np.concatenate([[True], nodes[1:] != nodes[:-1]])]
            )
            right = self._next[left]
            self._token[left], self._token[right], self._pair_rank[right] = (
                rank,
                sentinel,
                sentinel,
            )
            self._next[left] = self._next[right]
            self._previous[self._next[left]] = left
            self._offer(np.concatenate([self._previous[left], left]))
        active_nodes = np.flatnonzero(self._token != sentinel)
        return pa.LargeListArray.from_arrays(
            active_nodes.searchsorted(self._walls), self._token[active_nodes]
        )


def _pre_tokenize(
    split_pattern: str, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded pre-tokens of all texts, and each text's offset into them."""
    split = regex.compile(split_pattern).findall
    arrays = [
        pa.array(split(text.as_py(), concurrent=False), pa.large_binary())
        for text in texts
    ]
    return pa.concat_arrays(arrays).dictionary_encode(), lengths_to_offsets(
        [len(array) for array in arrays]
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> dict:
    pre_tokens, offsets = _pre_tokenize(vocabulary.split_pattern, texts)
    pa.default_memory_pool().release_unused()
    ids = (
        _TokenLinkedList(vocabulary, pre_tokens.dictionary)
        .merge()
        .take(pre_tokens.indices)
    )
    return {
        "token_ids": pa.ListArray.from_arrays(
            ids.offsets.to_numpy()[offsets], ids.values
        )
    }


def _decode(tokens: pa.Array, ids: pa.ListArray) -> dict:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((flat_ids < 0) | (flat_ids >= len(tokens)), len(tokens) - 1, flat_ids)
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    tokens_by_row = pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null())
    return {"decoded": pc.binary_join(tokens_by_row, pa.scalar(b"", tokens.type))}


def _round_trip(vocabulary: Vocabulary, texts: pa.Array) -> dict:
    encoded = _encode(vocabulary, texts)
    ids = encoded["token_ids"]
    step = len(texts) // 16 + 1
    chunks = [
        _decode(vocabulary.tokens, ids.slice(start, step))["decoded"]
        for start in range(0, len(ids), step)
    ]
    return encoded | {"decoded": pa.concat_arrays(chunks)}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column. Each match of the split pattern is encoded independently, with no special tokens.

    Null or empty text produces an empty array. Rows are encoded independently, without truncation or a shuffle.
    Other columns pass through.
    """
    return with_computed_columns(
        docs,
        partial(_encode, vocabulary),
        "token_ids ARRAY<INT>",
        slice_bytes=_SLICE_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array or any null or unknown id yields null."""
    return with_computed_columns(
        df, partial(_decode, vocabulary.tokens), "decoded BINARY", "token_ids"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    schema_ddl = "token_ids ARRAY<INT>, decoded BINARY"
    return with_computed_columns(
        docs, partial(_round_trip, vocabulary), schema_ddl, slice_bytes=_SLICE_BYTES
    )
