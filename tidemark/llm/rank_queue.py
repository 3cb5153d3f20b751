"""A priority queue for small integer ranks: one bucket per rank, indexed by a hierarchical bitmap of 64-bit words."""

import numpy as np


class RankQueue:
    """A bucket queue in which leaf bits mark non-empty buckets and higher-level bits mark nonzero child words.

    Finding the minimum rank takes one find-first-set per level (three for 50,000 ranks), regardless of queue size.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = (n_ranks + 63) >> 6
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        ends = (
            [*(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            if len(ranks)
            else []
        )
        for start, end in zip([0, *ends], ends):
            rank = int(ranks[start])
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def _open(self, index: int) -> None:
        self._buckets[index] = []
        for level in self._levels:
            level[index >> 6] |= 1 << (index & 63)
            index >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            level[index >> 6] ^= 1 << (index & 63)
            index >>= 6
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
