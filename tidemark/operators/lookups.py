"""Lookup joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tidemark.functions.sql import (
    collection_literal,
    literal,
    quote_identifier,
    quote_identifiers,
)
from tidemark.session import (
    BROADCAST_BYTES,
    INLINE_CATEGORIES,
    materialize,
    get_size_limit,
)

_SALT_BUCKETS = 4096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the session's broadcast threshold."""
    size_bytes = df.selectExpr("nvl(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]
    return size_bytes <= get_size_limit(df.sparkSession, BROADCAST_BYTES)


class Lookup:
    """A lookup table with one row per key, materialized and sized once. Joins are null-safe."""

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self.facts = materialize(lookup_df)
        self._fits_broadcast = fits_broadcast(self.facts)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``, using a broadcast join if the table is small and a salted join otherwise."""
        if self._fits_broadcast:
            return _null_safe_join(df, broadcast(self.facts), self._key, how)
        # Materialize the salt so a task retry cannot move a row to another partition. Lookup rows are replicated
        # only for the salts that occur with their key, so rare keys add no overhead.
        salted_df = materialize(
            df.selectExpr(
                "*",
                f"pmod(hash(monotonically_increasing_id()), {_SALT_BUCKETS}) AS _salt",
            )
        )
        replicated_df = _null_safe_join(
            salted_df.select(*quote_identifiers(self._key), "_salt").distinct(),
            self.facts,
            self._key,
            "inner",
        )
        return _null_safe_join(
            salted_df, replicated_df, [*self._key, "_salt"], how
        ).drop("_salt")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows with a broadcast semi join if possible; otherwise a later join must drop them."""
        return self.attach(df, "semi") if self._fits_broadcast else df


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_key{i}" for i, name in enumerate(key)}
    join_condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


class CategoryLookup:
    """Maps each category of several categorical features to a number, such as a slot or a weight.

    ``entries_df`` has the columns feature, category, value and n; ``cardinalities`` holds each feature's entry count.
    Low-cardinality features are inlined as map literals, searched in descending order of n; the rest are joined.
    """

    def __init__(self, entries_df: DataFrame, cardinalities: Mapping[str, int]):
        self._entries = entries_df.where("category IS NOT NULL")
        inline_limit = get_size_limit(entries_df.sparkSession, INLINE_CATEGORIES)
        self._narrow = [
            feature
            for feature, cardinality in cardinalities.items()
            if cardinality <= inline_limit
        ]
        self._wide = [
            feature
            for feature, cardinality in cardinalities.items()
            if cardinality > inline_limit
        ]

    @cached_property
    def _maps(self) -> dict[str, str]:
        mappings = {feature: {} for feature in self._narrow}
        inline_entries = self._entries.where(
            col("feature").isin(self._narrow)
        ).collect()
        for entry in sorted(inline_entries, key=lambda entry: -entry.n):
            mappings[entry.feature][entry.category] = entry.value
        map_type = (
            f"MAP<STRING, {self._entries.schema['value'].dataType.simpleString()}>"
        )
        return {
            feature: collection_literal(mappings[feature], map_type)
            for feature in mappings
        }

    @cached_property
    def _tables(self) -> dict[str, Lookup]:
        entries_df = self._entries.selectExpr(
            "feature", "category AS _category", "value AS _value"
        )
        return {
            feature: Lookup(
                entries_df.where(f"feature = {literal(feature)}").drop("feature"),
                ["_category"],
            )
            for feature in self._wide
        }

    def attach(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add each feature's mapped value as ``output_cols[feature]``. Null and unknown categories map to null."""
        for feature, lookup in self._tables.items():
            df = lookup.attach(
                df.selectExpr("*", f"{quote_identifier(feature)} AS _category"), "left"
            )
            df = df.withColumnRenamed("_value", output_cols[feature]).drop("_category")
        return df.selectExpr(
            "*",
            *(
                f"{map_expr}[{quote_identifier(feature)}] AS {quote_identifier(output_cols[feature])}"
                for feature, map_expr in self._maps.items()
            ),
        )
