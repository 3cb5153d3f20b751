"""Salted joins for skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.sql import literals

# A hot key needs at least 1 / _MAX_HOT_KEYS of the rows, which caps the number of keys collected to the driver.
_MAX_HOT_KEYS = 2048
_ROWS_PER_SALT = 256


class SaltedLookup:
    """A materialized lookup table with one row per ``key``, for joining to a DataFrame with skewed keys.

    ``counts_df`` contains ``key`` and ``n_rows``, the expected row count per key, and defaults to ``lookup_df``.
    Only hot keys are salted, each according to its frequency. Keys must be non-null integers or strings.
    """

    def __init__(
        self, lookup_df: DataFrame, key: str, counts_df: DataFrame | None = None
    ):
        self._facts, self._key = lookup_df, key
        frequent_df = (
            (lookup_df if counts_df is None else counts_df)
            .where(f"n_rows > {_ROWS_PER_SALT}")
            .select(key, "n_rows")
        )
        max_salts = 4 * int(
            lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keys_by_salt_count = defaultdict(list)
        is_hot = (
            col("n_rows")
            >= frequent_df.select(F.sum("n_rows") / _MAX_HOT_KEYS).scalar()
        )
        for value, n_rows in frequent_df.where(is_hot).collect():
            keys_by_salt_count[
                min(4 ** math.ceil(math.log(n_rows / _ROWS_PER_SALT, 4)), max_salts)
            ].append(value)
        self._cases = " ".join(
            f"WHEN {key} IN ({literals(keys)}) THEN {n}"
            for n, keys in keys_by_salt_count.items()
        )

    def attach(
        self, df: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to ``df``. The salt is a hash of ``salt_cols``, so it is stable across task retries."""
        if not self._cases:
            return df.join(self._facts, self._key, how)
        n_salts = f"CASE {self._cases} ELSE 1 END"
        salted_df = df.selectExpr(
            "*", f"int(pmod(xxhash64({', '.join(salt_cols)}), {n_salts})) AS _salt"
        )
        replicated_df = self._facts.selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
        )
        return salted_df.join(replicated_df, [self._key, "_salt"], how).drop("_salt")


def count_by(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).count().withColumnRenamed("count", "n_rows")
