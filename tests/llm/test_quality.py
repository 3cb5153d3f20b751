"""Test quality metrics against a Python reference, and policies and ablations against hand-computed values."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    as_counter,
    make_documents_df,
    make_sentences,
    make_df,
)
from tests.support import rows_by_key, run_sql
from tidemark.errors import ConfigurationError
from tidemark.llm import quality, queries


def brute_force_metrics(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for j in range(8)
            }
        ),
    }


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample_dir):
    metrics = rows_by_key(queries.quality_rules(spark, sample_dir), "doc_id")
    for doc_id, text in corpora.load_sample_texts(sample_dir).items():
        row, expected = metrics[doc_id], brute_force_metrics(text)
        assert expected.items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])

    labelled = [
        row | metrics[doc_id]
        for doc_id, row in rows_by_key(
            run_sql("FROM labels", sample_dir), "doc_id"
        ).items()
    ]
    clean_kept = [
        row["kept"]
        for row in labelled
        if row["quality"] and not row["toxic"] and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row in labelled if not row["quality"]]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a ", "b ", "a\n", "é# "], k=60)) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        make_sentences(1, 0),
        make_sentences(1, 0),
        make_sentences(9000, 0) + make_sentences(9, 0),
        "é" * 400_000,
    ]
    metrics = rows_by_key(
        quality.evaluate_rules(make_documents_df(spark, texts)), "doc_id"
    )
    assert all(
        brute_force_metrics(text).items() <= metrics[i].items()
        for i, text in enumerate(texts)
    )
    doubled_word_counts = [
        sum(a == b for a, b in pairwise(WORD_PATTERN.findall(text or "")))
        for text in texts
    ]
    assert [
        metrics[i]["n_doubled_words"] for i in range(len(texts))
    ] == doubled_word_counts


def test_each_rule_sets_a_distinct_failure_bit(spark):
    clean_text = make_sentences(6, 0)
    lines = make_sentences(6, 0, "\n").split("\n")
    # Synthetic test data: a clean text, then one deliberately failing text per rule.
    texts_by_rule = {
        "": clean_text,
        "too_few_words": make_sentences(1, 0),
        "repeated_passages": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nhome" * 7,
        "many_symbols": clean_text.replace(" ", "# "),
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "few_letters": clean_text + "".join(f" {i}" for i in range(100, 150)),
        "shouting": clean_text.upper(),
        "mostly_bullets": "\n".join(f"•{line}" for line in lines),
        "trailing_off": "..\n".join(lines),
        "broken_encoding": clean_text.replace("a", "\ufffd"),
        "abusive": f"{clean_text} You stupid, Idiot!",
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
    }
    results = rows_by_key(
        quality.apply_policy(
            quality.evaluate_rules(make_documents_df(spark, texts_by_rule.values()))
        ),
        "doc_id",
    )
    assert (
        [results[i]["failed_rules"] for i in range(len(texts_by_rule))]
        == ["", *quality.RULES]
        == list(texts_by_rule)
    )
    assert [results[i]["failure_bits"] for i in range(len(texts_by_rule))] == [
        2**i // 2 for i in range(len(texts_by_rule))
    ]
    assert [i for i, row in results.items() if row["kept"]] == [0]


def test_policies_and_ablations_require_only_stored_metrics(spark, output):
    texts = [
        make_sentences(3, 0),
        make_sentences(3, 1).upper(),
        make_sentences(4, 2).upper(),
        make_sentences(1, 3).upper(),
        make_sentences(1, 4),
    ]
    quality.write_quality_metrics(make_documents_df(spark, texts), str(output))
    metrics_df = spark.read.parquet(str(output))
    assert "text" not in metrics_df.columns
    kept_counts = as_counter(
        quality.compare_policies(metrics_df), "policy_version", "n_kept", "n_kept_words"
    )
    assert set(kept_counts) == {(1, 3, 100), (2, 1, 30), (3, 1, 30), (4, 1, 30)}

    def collect_ablations(policy):
        return {
            row.rule: row[1:]
            for row in quality.compute_rule_ablations(metrics_df, policy).collect()
            if row.n_failed
        }

    assert collect_ablations(quality.CURRENT_POLICY) == {
        "shouting": (True, 3, 2, 70),
        "too_few_words": (True, 2, 1, 10),
    }
    assert collect_ablations(quality.BASE_POLICY) == {
        "shouting": (False, 3, 2, 70),
        "too_few_words": (True, 2, 2, 20),
    }
    with pytest.raises(ConfigurationError, match="typo"):
        quality.apply_policy(metrics_df, quality.Policy(9, ("typo",)))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = corpora.with_conflicting_columns(
        make_df(spark, [(None, make_sentences(3, 0)), (1, None), (1, None)])
    )
    result_df = quality.apply_policy(quality.evaluate_rules(docs_df))
    assert as_counter(result_df, "doc_id", "n_words", "kept") == {
        (None, 30, True): 1,
        (1, 0, False): 2,
    }
    corpora.assert_columns_preserved(result_df, "n_words", "kept")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, output, texts):
    assert quality.write_quality_metrics(
        make_documents_df(spark, texts), str(output), abusive_words=[]
    ).count() == len(texts)
