"""The CGK embedding of edit distance into Hamming distance, with bit-sampling LSH on top, for use inside tasks.

See Chakraborty, Goldenberg and Koucký (2016), and Zhang and Zhang (2017). A walk writes out the symbol under its
pointer, and moves on or stays by a random bit of that symbol and the step. Walks over two similar strings fall out of
step at an edit and soon back in, so their outputs agree in many places, and a few sampled places often agree in all.
"""

import numpy as np

from tidemark.errors import ConfigurationError

_SAMPLINGS_PER_WALK = 8
_POSITIONS_PER_SAMPLING = 3
_MAX_WALKS = 1024
_TRIALS = 400
_WALKS_PER_TRIAL_STEP = 8


class Sketcher:
    """Signatures for windows of ``size`` symbols, which are non-zero 64-bit numbers. Zero pads a short window."""

    def __init__(self, size: int, seed: int):
        self.size = size
        self._random = np.random.default_rng([seed, size])
        # A walk reaches the end after about two steps per symbol. Later places hold only padding and tell nothing.
        stratum = max(size // 2, 1)
        shape = (_POSITIONS_PER_SAMPLING, _MAX_WALKS, _SAMPLINGS_PER_WALK)
        self._coins = self._odd_numbers(
            stratum * _POSITIONS_PER_SAMPLING, _MAX_WALKS, 1
        )
        self._places = (
            self._random.integers(stratum, size=shape)
            + stratum * np.arange(shape[0])[:, None, None]
        )
        self._weights = self._odd_numbers(*shape, 1)

    def _odd_numbers(self, *shape: int) -> np.ndarray:
        return self._random.integers(2**64, size=shape, dtype=np.uint64) | 1

    def signatures(self, windows: np.ndarray, walks: slice = slice(None)) -> np.ndarray:
        """One row per sampling and one column per window. Equal values mean agreement in all sampled places."""
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        coins = self._coins[:, walks]
        n_walks = coins.shape[1]
        pointers = np.tile(np.arange(len(windows)) * (self.size + 1), (n_walks, 1))
        embedded = np.empty((len(coins), *pointers.shape), np.uint64)
        for written, coin in zip(embedded, coins):
            symbols.take(pointers, out=written, mode="clip")
            pointers += (written * coin >> 63).view(np.int64)
        sampled = embedded[self._places[:, walks], np.arange(n_walks)[:, None]]
        return (sampled * self._weights[:, walks]).sum(axis=0).reshape(-1, len(windows))

    def calibrate(self, n_edits: int, recall: float) -> None:
        """Keep just enough walks to find the share ``recall`` of random windows that have ``n_edits`` random edits."""
        originals = self._odd_numbers(_TRIALS, self.size)
        edited = np.array(
            [self._edit(window, n_edits) for window in originals.tolist()], np.uint64
        )
        for end in range(_WALKS_PER_TRIAL_STEP, _MAX_WALKS + 1, _WALKS_PER_TRIAL_STEP):
            walks = slice(end - _WALKS_PER_TRIAL_STEP, end)
            missed = (
                self.signatures(originals, walks) != self.signatures(edited, walks)
            ).all(axis=0)
            originals, edited = originals[missed], edited[missed]
            if len(originals) <= (1 - recall) * _TRIALS:
                self._coins, self._places, self._weights = (
                    values[:, :end].copy()
                    for values in (self._coins, self._places, self._weights)
                )
                return
        raise ConfigurationError(
            f"No recall of {recall} can be had at {n_edits} edits in {self.size} words."
        )

    def _edit(self, window: list[int], n_edits: int) -> list[int]:
        window += self._odd_numbers(n_edits).tolist()
        kinds, places = self._random.integers(
            [[3], [self.size]], size=(2, n_edits)
        ).tolist()
        for kind, place, symbol in zip(
            kinds, places, self._odd_numbers(n_edits).tolist()
        ):
            n_removed, added = ((1, [symbol]), (0, [symbol]), (1, []))[kind]
            window[place : place + n_removed] = added
        return window[: self.size]


def find_closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance to a part of the text, and where the first such part ends (Myers, 1999)."""
    places: dict[int, int] = {}
    for place, symbol in enumerate(pattern):
        places[symbol] = places.get(symbol, 0) | 1 << place
    every = (1 << len(pattern)) - 1
    last = 1 << (len(pattern) - 1)
    rises, falls, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        equal = places.get(symbol, 0)
        same_diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        grows = falls | ~(same_diagonal | rises)
        shrinks = rises & same_diagonal
        distance += bool(grows & last) - bool(shrinks & last)
        rises = (shrinks << 1 | ~(same_diagonal | grows << 1)) & every
        falls = same_diagonal & grows << 1 & every
        best = min(best, (distance, end))
    return best
