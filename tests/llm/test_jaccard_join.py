"""Tests for the adaptive prefix-filter Jaccard join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_counter,
    make_documents_df,
    make_df,
    words,
)
from tests.support import assert_same_rows, rows_by_key, run_sql
from tidemark.llm import jaccard_join, queries
from tidemark.llm.components import connected_components
from tidemark.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tidemark.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tidemark.llm.scratch import Scratch


def get_shingles(text: str | None, size: int = 5) -> frozenset:
    tokens = corpora.WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    )


def brute_force_similar_pairs(sets: list[frozenset], threshold: Fraction) -> dict:
    scores = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x & y
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def brute_force_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicate(base_words: list[str], n_edits: int, rng: random.Random) -> str:
    replacements = {
        rng.randrange(len(base_words)): rng.choice(words(40, "spare"))
        for _ in range(n_edits)
    }
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(base_words)
    )


def make_edge_case_corpus() -> list[str | None]:
    """Build pairs at and just below the threshold, a transitive chain, groups with no original and a shared passage."""
    rng = random.Random(0)
    chain_words = words(400, "chain")
    long_doc_words = words(30_000, "huge")
    texts = [
        " ".join(words(104, seed)[:n])
        for seed, lengths in enumerate([(104, 84), (104, 83)])
        for n in lengths
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        make_near_duplicate(words(90, seed), rng.randint(1, 3), rng)
        for seed in "abc"
        for _ in range(25)
    ]
    texts += [
        " ".join(words(60, "passage") + words(rng.randint(3, 30), i)) for i in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "É",
        "é",
        "a " * 50,
        "a " * 5,
    ]
    texts += [" ".join(long_doc_words), make_near_duplicate(long_doc_words, 99, rng)]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir),
        run_sql(NEAR_DUPLICATE_GROUPS, sample_dir),
    )


@pytest.mark.parametrize(
    ("size", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(9, 10))]
)
def test_groups_match_brute_force(
    spark, monkeypatch, large_data_plans, size, threshold
):
    monkeypatch.setattr(jaccard_join, "_TILE", 7)
    monkeypatch.setattr("tidemark.llm.skew._ROWS_PER_SALT", 8)
    texts = make_edge_case_corpus()
    shingle_sets = [get_shingles(text, size) for text in texts]
    labels = brute_force_components(
        len(texts), brute_force_similar_pairs(shingle_sets, threshold)
    )
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), size, float(threshold)
    )
    expected = [
        (i, len(shingle_sets[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_edge_case_corpus()
    shingle_sets = [get_shingles(text) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    similar_pairs = brute_force_similar_pairs(shingle_sets, Fraction(4, 5))
    expected = {
        pair: float(score)
        for pair, score in similar_pairs.items()
        if set(pair) <= set(canonical_ids)
    }
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts))
    assert {
        pair: row["similarity"]
        for pair, row in rows_by_key(pairs_df, "doc_a", "doc_b").items()
    } == pytest.approx(expected)
    degrees = Counter(doc_id for pair in similar_pairs for doc_id in pair)
    assert sorted(map(tuple, members_df.collect())) == [
        (i, doc_id, degrees[i]) for i, doc_id in enumerate(canonical_ids)
    ]


def test_near_duplicates_use_longer_prefixes_and_avoid_all_pairs_expansion(spark):
    rng = random.Random(1)
    base_words = words(150, "hot")
    texts = [
        make_near_duplicate(base_words, rng.randint(1, 3), rng) for _ in range(600)
    ] + [" ".join(base_words)] * 300
    with Scratch(spark) as scratch:
        join = jaccard_join._PrefixJoin(
            make_documents_df(spark, texts), 5, 0.8, scratch
        )
        assert join.prefixed.selectExpr("min(prefix.matches)").first()[0] > 1
        edges_df = join.links_to_typical_sets()
        assert edges_df.count() < 2 * len(set(texts))
        assert list(
            as_counter(connected_components(edges_df, scratch), "component").values()
        ) == [len(set(texts))]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = corpora.make_sentences(9, 0)
    other_text = corpora.make_sentences(9, 1)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (3, other_text),
        (None, "alone"),
        (5, None),
        (6, None),
    ]
    result = drop_near_duplicates(
        corpora.with_conflicting_columns(make_df(spark, rows))
    )
    expected = [(3, text), (3, other_text), (None, "alone"), (5, None), (6, None)]
    assert as_counter(result, "doc_id", "text") == Counter(expected)
    corpora.assert_columns_preserved(result)


def test_empty_input(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
