"""A Spark SQL Bloom filter cascade for exact membership tests over a known key universe (Larisch et al., 2017).

The first level stores the member keys, the second stores the non-members that pass the first, the third stores the
members that pass the second, and so on until a level has no false positives. The first level to reject a key
determines its membership.
"""

import math

from pyspark.sql import DataFrame

from tidemark.llm.bloom import BloomFilter, bits_needed
from tidemark.llm.scratch import Scratch

_MIN_HASHES = 4


class BloomCascade:
    """Bloom filter cascade built from two DataFrames with a non-null ``key`` column. Duplicate keys are allowed.

    The first level is sized to produce fewer false positives than there are members. The cascade therefore uses about
    ``1.44 * log2(universe / members) + 7`` bits per member, which is under 8 bytes for any feasible universe.
    """

    def __init__(self, members: DataFrame, universe: DataFrame):
        self.levels: list[BloomFilter] = []
        n_universe = universe.selectExpr("approx_count_distinct(key)").first()[0]
        with Scratch(members.sparkSession) as scratch:
            keys, negatives = scratch.store(
                members.select("key").distinct()
            ), universe.select("key")
            while n_keys := keys.count():
                size_ratio = 1 if self.levels else max(n_universe / n_keys, 1)
                n_hashes = max(_MIN_HASHES, math.ceil(math.log2(size_ratio)))
                level = BloomFilter(
                    keys, bits_needed(n_keys, n_hashes), n_hashes, seed=len(self.levels)
                )
                self.levels.append(level)
                keys, negatives = (
                    scratch.store(
                        negatives.where(level.passes("key")).distinct().exceptAll(keys)
                    ),
                    keys,
                )

    def contains(self, key_expr: str) -> str:
        """Return a SQL membership predicate. Only non-members outside the universe can be false positives."""
        if not self.levels:
            return "false"
        cases = " ".join(
            f"WHEN NOT {level.passes(key_expr)} THEN {i % 2 == 1}"
            for i, level in enumerate(self.levels)
        )
        return f"CASE {cases} ELSE {len(self.levels) % 2 == 1} END"
