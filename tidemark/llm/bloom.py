"""A Bloom filter built and probed entirely in Spark SQL."""

import math

from pyspark.sql import DataFrame

from tidemark.functions.sql import collection_literal, exprs

_PREFILTER_HASHES = 5
_MAX_PREFILTER_BITS = 2**25


def bits_needed(n_keys: int, n_hashes: int) -> int:
    """Return the filter size in bits for a false positive rate of about ``2**-n_hashes``."""
    return math.ceil(n_keys * n_hashes / math.log(2))


class BloomFilter:
    """Bloom filter over a DataFrame's ``key`` column. Executors set the bits; only the packed words are collected."""

    def __init__(self, keys: DataFrame, n_bits: int, n_hashes: int, seed: int = 0):
        self._n_hashes = n_hashes
        self._seed = seed
        self._words = [0] * (n_bits // 64 + 1)
        bits = keys.selectExpr(f"explode({self._positions('key')}) AS bit")
        words = bits.groupBy(*exprs("bit DIV 64")).agg(
            *exprs("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        for index, word in words.collect():
            self._words[index] = word

    def _positions(self, key_expr: str) -> str:
        hashes = (
            f"xxhash64({self._seed}, {i}, {key_expr})" for i in range(self._n_hashes)
        )
        return f"array({', '.join(f'pmod({hash_expr}, {64 * len(self._words)})' for hash_expr in hashes)})"

    def passes(self, key_expr: str) -> str:
        """Return a SQL membership predicate. False positives are possible, but false negatives are not."""
        word = f"{collection_literal(self._words, 'ARRAY<BIGINT>')}[int(bit DIV 64)]"
        return f"forall({self._positions(key_expr)}, bit -> getbit({word}, int(bit % 64)) = 1)"


def bloom_prefilter(keys: DataFrame, key_expr: str) -> str:
    """Return SQL that checks whether ``key_expr`` might be in the ``key`` column of a materialized DataFrame.

    Use it to drop non-matching rows before a shuffle. The filter is capped at 4 MiB, so the false positive rate rises
    with many millions of keys, until eventually no rows are dropped.
    """
    n_bits = bits_needed(keys.count(), _PREFILTER_HASHES)
    if n_bits > 4 * _MAX_PREFILTER_BITS:
        return "true"
    return BloomFilter(
        keys, min(n_bits, _MAX_PREFILTER_BITS), _PREFILTER_HASHES
    ).passes(key_expr)
