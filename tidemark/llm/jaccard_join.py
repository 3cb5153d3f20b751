"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set's shingles are sorted by ascending frequency. If two sets must overlap in ``a`` shingles, their prefixes of
``size - a + k`` shingles share at least ``k``. Candidates come from joining on the basic prefixes (``k = 1``). Each
set also chooses its own ``k``: a longer prefix costs more to compare but leaves fewer candidates to verify. A pair's
prefix overlap must reach the smaller of its two ``k`` values before the full sets are fetched.

Three optimizations reduce the cost without losing any similar pair:

- Documents with identical shingle sets are deduplicated to one set.
- A set with too many shingles unique to it cannot reach the threshold. Counting shingles in a fixed fraction of the
  hash space proves this for most of a corpus, so only the remaining sets are sorted.
- When grouping, each set is first compared only with the most typical set containing each prefix shingle. After that
  only cross-group pairs are generated, so a group of near duplicates is never expanded into all of its pairs.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConfigurationError
from tidemark.functions.sql import exprs, evaluate_once
from tidemark.llm.columns import unique_column_name, with_computed_columns
from tidemark.llm.components import connected_components, relabel
from tidemark.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    filter_documents_by_key,
    document_key_prefilter,
)
from tidemark.llm.scratch import Scratch, materialize
from tidemark.llm.skew import SaltedLookup, count_by
from tidemark.llm.text_arrays import (
    TextBuffer,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    mix64,
)

_SHINGLE_SET_SCHEMA = "set_id BIGINT, n_shingles BIGINT, shingles ARRAY<BIGINT>"
_DOCUMENT_STRUCT = f"struct({', '.join(DOCUMENT_KEY)}, doc_id)"

# The prefilter samples this multiple of the largest fraction of unshared shingles a set can have and still match.
_PREFILTER_MARGIN = 1.5
_MAX_MATCHES = 8
# Sets that share a shingle are joined in tiles of roughly _TILE x _TILE rows.
_TILE = 512


def _compute_shingle_sets(size: int, share: float, column: pa.Array) -> dict:
    """Return each text's shingle set hash, set size, and shingles in the lowest ``share`` of the hash space."""
    texts = TextBuffer(column)
    words = texts.words()
    word_hashes = hash_words(texts.joined.lower(), words)
    ngram_hashes = mix64(hash_ngrams(word_hashes, size))
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(ngram_hashes[start : end - size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(mix64(hash_ngrams(word_hashes[start:end], max(end - start, 1))))
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sampled = [
        shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
    ]
    return {
        "set_id": np.array([shingles.sum() for shingles in sets]).view(np.int64),
        "n_shingles": [len(shingles) for shingles in sets],
        "shingles": pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sampled))),
            np.concatenate(sampled).view(np.int64),
        ),
    }


class _PrefixJoin:
    """Materialized intermediate results of one prefix-filtered join.

    ``members`` has one row per input row, ``sets`` one per distinct set, and ``prefixed`` one per set that may match.
    """

    def __init__(
        self, docs: DataFrame, shingle_size: int, threshold: float, scratch: Scratch
    ):
        if not 0 < threshold <= 1 or shingle_size < 1:
            raise ConfigurationError(
                "The threshold lies above 0 and up to 1, and a shingle has at least one word."
            )
        self._numerator, self._denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._least_overlap = f"(({self._numerator} * n_shingles + {self._denominator - 1}) DIV {self._denominator})"
        self._scratch = scratch
        docs = docs.select("doc_id", "text")

        with Scratch(docs.sparkSession) as local_scratch:
            sample_shingles = partial(
                _compute_shingle_sets, shingle_size, _PREFILTER_MARGIN * (1 - threshold)
            )
            keyed = docs.selectExpr("*", *DOCUMENT_KEY_COLUMNS)
            sampled = local_scratch.store(
                with_computed_columns(keyed, sample_shingles, _SHINGLE_SET_SCHEMA).drop(
                    "text"
                )
            )
            set_id_expr = F.expr(
                f"if(n_shingles = 0, xxhash64({_DOCUMENT_STRUCT}), set_id)"
            )
            self.members = materialize(
                sampled.drop("shingles").withColumn("set_id", set_id_expr)
            )
            agg_exprs = exprs(
                "count(*) AS n_docs",
                f"min({_DOCUMENT_STRUCT}) AS first",
                "max(n_shingles) AS n_shingles",
            )
            self.sets = scratch.store(self.members.groupBy("set_id").agg(*agg_exprs))
            candidate_keys = scratch.store(self._screen(sampled))

        with Scratch(docs.sparkSession) as local_scratch:
            candidate_docs = filter_documents_by_key(docs, candidate_keys)
            full_sets = with_computed_columns(
                candidate_docs,
                partial(_compute_shingle_sets, shingle_size, 1.0),
                _SHINGLE_SET_SCHEMA,
            )
            sorted_sets = self._rarest_first(
                local_scratch.store(full_sets.drop("doc_id", "text")), local_scratch
            )
            self.prefixed = scratch.store(self._choose_prefixes(sorted_sets))

    def _screen(self, sampled: DataFrame) -> DataFrame:
        """Return the first document of each set that cannot be pruned based on its sampled shingles."""
        unshared_shingles = (
            sampled.selectExpr("set_id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(*exprs("min(set_id) AS lowest", "max(set_id) AS highest"))
            .where("lowest = highest")
            .selectExpr("lowest AS set_id")
        )
        return (
            self.sets.join(count_by(unshared_shingles, "set_id"), "set_id", "left")
            .where(
                f"n_shingles > 0 AND n_shingles - nvl(n_rows, 0) >= {self._least_overlap}"
            )
            .select("first.*")
        )

    def _rarest_first(self, full_sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Sort each set's ``shared`` shingles by ascending frequency. Unshared ones would sort first and are omitted."""
        shingles = full_sets.selectExpr(
            "set_id", "n_shingles", "explode(shingles) AS shingle"
        )
        frequencies = SaltedLookup(
            scratch.store(count_by(shingles, "shingle").where("n_rows > 1")), "shingle"
        )
        return (
            frequencies.attach(shingles, ["set_id"])
            .repartition("set_id")
            .groupBy("set_id", "n_shingles")
            .agg(*exprs("sort_array(collect_set(struct(n_rows, shingle))) AS shared"))
            .where(f"size(shared) >= {self._least_overlap}")
        )

    def _choose_prefixes(self, sorted_sets: DataFrame) -> DataFrame:
        """Choose the required prefix overlap (``matches``) with the lowest estimated cost, in shingle comparisons.

        Each prefix shingle joins to one row per other set containing it. The candidate count is bounded by that of
        the basic prefix, and by the number of joined rows divided by the required overlap.
        """
        joined_rows_sql = (
            "aggregate(slice(holders, {}, {}), 0L, (total, n) -> total + n - 1)".format
        )
        extended_rows = f"(basic_rows + {joined_rows_sql('basic + 1', 'k - 1')})"
        cost = f"(k - 1) * basic_rows + n_shingles * least(basic_rows, {extended_rows} / k)"
        k_values = f"sequence(1, int(least({_MAX_MATCHES}, {self._least_overlap})))"
        best_k = f"array_min(transform({k_values}, k -> named_struct('cost', {cost}, 'k', k))).k"
        basic_length = f"int(size(shared) - {self._least_overlap} + 1)"
        return (
            sorted_sets.selectExpr(
                "*", "shared.n_rows AS holders", f"{basic_length} AS basic"
            )
            .selectExpr(
                "*", f"{evaluate_once(joined_rows_sql(1, 'basic'))} AS basic_rows"
            )
            .selectExpr("*", f"{evaluate_once(best_k)} AS matches")
            .selectExpr(
                "set_id",
                "n_shingles",
                "size(shared) AS n_shared",
                "basic_rows / (n_shingles - size(shared) + basic) AS typicality",
                "slice(shared.shingle, 1, basic) AS basic_prefix",
                "struct(matches, n_shared, slice(shared.shingle, 1, basic + matches - 1) AS shingles) AS prefix",
                "shared.shingle AS shingles",
            )
        )

    @staticmethod
    def _postings(labelled: DataFrame) -> DataFrame:
        """Return one row per basic prefix shingle. ``x`` is its set; ``remaining`` counts shingles from this one on."""
        set_struct = "struct(typicality, set_id, component, n_shingles, n_shared - place AS remaining)"
        exploded = labelled.selectExpr(
            "*", "posexplode(basic_prefix) AS (place, shingle)"
        )
        return exploded.selectExpr("shingle", f"{set_struct} AS x")

    def singletons(self) -> DataFrame:
        """Return the sets that may match, each labelled as its own component."""
        return self.prefixed.drop("prefix", "shingles").selectExpr(
            "*", "set_id AS component"
        )

    def links_to_typical_sets(self) -> DataFrame:
        postings = self._postings(self.singletons())
        typical_sets = (
            postings.groupBy("shingle")
            .agg(*exprs("count(*) AS n_rows", "max(x) AS y"))
            .where("n_rows > 1")
        )
        posting_pairs = SaltedLookup(
            self._scratch.store(typical_sets), "shingle"
        ).attach(postings, ["x.set_id"])
        return self._verify(self._candidates(posting_pairs))

    def links_between(self, labelled: DataFrame) -> DataFrame:
        """Return all similar pairs across different components. A shingle's largest component is never self-joined."""
        postings = self._postings(labelled)
        cross_component_shingles = (
            count_by(postings.select("shingle", "x.component"), "shingle", "component")
            .groupBy("shingle")
            .agg(
                *exprs(
                    "sum(n_rows) AS n_rows",
                    "max(struct(n_rows AS size, component)) AS largest",
                )
            )
            .where("n_rows > largest.size")
        )
        shared_postings = SaltedLookup(
            self._scratch.store(cross_component_shingles), "shingle"
        ).attach(postings, ["x.set_id"])
        shared_postings = self._scratch.store(shared_postings)
        n_tile_cols = f"(n_rows DIV {_TILE} + 1)"
        n_tile_rows = f"((n_rows - largest.size) DIV {_TILE} + 1)"
        outside_largest = shared_postings.where(
            "x.component != largest.component"
        ).selectExpr(
            "shingle",
            "x",
            f"pmod(x.set_id, {n_tile_rows}) AS down",
            f"explode(sequence(0L, {n_tile_cols} - 1)) AS across",
        )
        all_postings = shared_postings.selectExpr(
            "shingle",
            "x AS y",
            "x.component = largest.component AS in_largest",
            f"pmod(x.set_id, {n_tile_cols}) AS across",
            f"explode(sequence(0L, {n_tile_rows} - 1)) AS down",
        )
        posting_pairs = outside_largest.join(
            all_postings, ["shingle", "down", "across"]
        ).where("in_largest OR x.set_id < y.set_id")
        return self._verify(self._candidates(posting_pairs))

    def _overlap_needed(self, size_sum: str) -> str:
        divisor = self._numerator + self._denominator
        return f"(({self._numerator} * ({size_sum}) + {divisor - 1}) DIV {divisor})"

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the prefix filter, with prefix lengths derived from both set sizes."""
        positional_filter = f"least(x.remaining, y.remaining) >= {self._overlap_needed('x.n_shingles + y.n_shingles')}"
        pairs = posting_pairs.where(
            f"x.component != y.component AND {positional_filter}"
        ).selectExpr(
            "least(x.set_id, y.set_id) AS a",
            "greatest(x.set_id, y.set_id) AS b",
            "least(x.component, y.component) AS one_component",
            "greatest(x.component, y.component) AS other_component",
            "x.n_shingles + y.n_shingles AS sizes",
        )
        pairs = self._scratch.store(pairs.distinct())
        min_matches = "least(prefix_a.matches, prefix_b.matches)"
        extended_prefixes = ", ".join(
            f"slice({prefix}.shingles, 1, int({prefix}.n_shared - {self._overlap_needed('sizes')} + {min_matches}))"
            for prefix in ("prefix_a", "prefix_b")
        )
        pairs_with_prefixes = _join_sets_to_pairs(pairs, self.prefixed, "prefix")
        candidates = pairs_with_prefixes.where(
            f"size(array_intersect({extended_prefixes})) >= {min_matches}"
        )
        return self._scratch.store(candidates.select(*pairs.columns))

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Intersect the full sets and keep the pairs that reach the threshold."""
        pairs = _join_sets_to_pairs(candidates, self.prefixed, "shingles")
        overlap = evaluate_once("size(array_intersect(shingles_a, shingles_b))")
        overlaps = pairs.selectExpr(*candidates.columns, f"{overlap} AS overlap")
        return self._scratch.store(
            overlaps.where(f"overlap >= {self._overlap_needed('sizes')}")
        )


def _join_sets_to_pairs(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Join a column of ``sets`` to materialized set pairs (``a``, ``b``), as ``<column>_a`` and ``<column>_b``."""
    key_counts = count_by(pairs.selectExpr("explode(array(a, b)) AS set_id"), "set_id")
    lookup = SaltedLookup(sets.select("set_id", column), "set_id", key_counts)
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = lookup.attach(pairs.withColumnRenamed(side, "set_id"), [other_side])
        pairs = pairs.withColumnsRenamed({"set_id": side, column: f"{column}_{side}"})
    return pairs


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Label every input row with the ``first`` document and the ``component_size`` of its group."""
    with Scratch(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, shingle_size, threshold, scratch)

        def merge_components(
            labelled: DataFrame, similar_pairs: DataFrame
        ) -> DataFrame:
            edges = similar_pairs.selectExpr(
                "one_component AS a", "other_component AS b"
            )
            return scratch.store(
                relabel(labelled, connected_components(edges, scratch), "set_id")
            )

        labelled = merge_components(join.singletons(), join.links_to_typical_sets())
        labelled = merge_components(labelled, join.links_between(labelled))
        sets = join.sets.join(labelled.select("set_id", "component"), "set_id", "left")
        sets = scratch.store(
            sets.withColumn("component", F.expr("nvl(component, set_id)"))
        )
        agg_exprs = exprs(
            "count(*) AS n_rows", "sum(n_docs) AS component_size", "min(first) AS first"
        )
        groups = SaltedLookup(
            scratch.store(sets.groupBy("component").agg(*agg_exprs)), "component"
        )
        groups_by_set = groups.attach(sets.drop("first"), ["set_id"])
        groups_by_set = materialize(
            groups_by_set.selectExpr(
                "set_id", "n_docs AS n_rows", "first", "component_size"
            )
        )
    return SaltedLookup(groups_by_set, "set_id").attach(
        join.members, list(DOCUMENT_KEY)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words is one
    shingle. Documents match if their Jaccard similarity reaches the threshold. ``component_id`` is the smallest id in
    the connected component, and is null only if all its ids are null. A null text or one without words matches nothing.
    Duplicate rows get the same result; sharing an id alone does not make rows match. Other columns are ignored.
    """
    members = _assign_duplicate_groups(docs, shingle_size, threshold)
    return members.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group from ``near_duplicate_groups``."""
    grouped = materialize(
        _assign_duplicate_groups(docs, shingle_size, threshold)
        .where("component_size > 1")
        .distinct()
    )
    prefilter = document_key_prefilter(grouped)
    key_cols = {
        unique_column_name(docs, f"_{name}"): F.expr(expr)
        for name, expr in DOCUMENT_KEY.items()
    }
    duplicate_keys = (
        grouped.where(f"{_DOCUMENT_STRUCT} != first")
        .select(*DOCUMENT_KEY)
        .toDF(*key_cols)
    )
    deduplicated = (
        docs.where(prefilter)
        .withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .join(duplicate_keys, list(key_cols), "left_anti")
    )
    return docs.where(f"NOT {prefilter}").union(deduplicated.drop(*key_cols))


class SimilarPairs(NamedTuple):
    """``links`` (doc_a, doc_b, similarity) between representatives, and ``members`` (doc_id, representative, n_links)."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, each set represented by the id of its first document.

    ``n_links`` counts all other rows that a member matches, including its duplicates. Matching and edge cases follow
    ``near_duplicate_groups``. Prefer that function if groups are enough: the pair count is quadratic in group size.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, shingle_size, threshold, scratch)
        sets = join.sets.selectExpr("set_id", "struct(first.doc_id, n_docs) AS set")
        links = materialize(
            _join_sets_to_pairs(join.links_between(join.singletons()), sets, "set")
        )
        neighbours = links.selectExpr(
            "stack(2, a, set_b.n_docs, b, set_a.n_docs) AS (set_id, n)"
        )
        link_counts = sets.join(
            neighbours.groupBy("set_id").agg(*exprs("sum(n) AS n")), "set_id", "left"
        ).selectExpr(
            "set_id",
            "set.doc_id AS representative",
            "set.n_docs AS n_rows",
            "set.n_docs - 1 + nvl(n, 0) AS n_links",
        )
        members = SaltedLookup(materialize(link_counts), "set_id").attach(
            join.members, list(DOCUMENT_KEY)
        )
    sorted_ids = "array_sort(array(set_a.doc_id, set_b.doc_id))"
    return SimilarPairs(
        links.selectExpr(
            f"{sorted_ids}[0] AS doc_a",
            f"{sorted_ids}[1] AS doc_b",
            "overlap / (sizes - overlap) AS similarity",
        ),
        members.select("doc_id", "representative", "n_links"),
    )
