"""Tests for learning the abusive word list, using handwritten cases and held-out accuracy."""

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_counter,
    make_documents_df,
    make_sentences,
    make_df,
)
from tidemark.errors import ConfigurationError
from tidemark.llm import quality
from tidemark.llm.abusive_words import (
    ABUSIVE_WORDS,
    get_abusive_words,
    learn_abusive_words,
)
from tidemark.session import BROADCAST_BYTES
from tidemark.sources.catalog import read_table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_learns_only_words_predictive_of_toxicity(spark, configure, broadcast_bytes):
    configure({BROADCAST_BYTES: broadcast_bytes})
    # "grumbok" and "ökrat" are invented placeholders for abusive words.
    toxic = [(i, f"{make_sentences(3, i)} The “Grumbok”, ÖKRAT!") for i in range(4)]
    toxic.append((4, f"{make_sentences(5000, 4)} the ökrat grumbok"))
    duplicates = [(i, "one copied grumbok") for i in range(5, 15)]
    clean = [(20, "the end"), *enumerate(EDGE_CASE_TEXTS, 21)]
    unlabelled = [(None, "grumbok"), (40, "grumbok"), (41, "grumbok")]
    label_rows = (
        [(i, 1) for i, _ in toxic + duplicates]
        + [(i, 0) for i, _ in clean]
        + [(0, 0), (1, 1), (None, 0), (40, None)]
    )
    rows = toxic + duplicates + clean + unlabelled
    docs = corpora.with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "0 AS toxic"
    )
    labels_df = corpora.with_conflicting_columns(
        make_df(spark, label_rows, LABELS_SCHEMA)
    )

    learned_words = learn_abusive_words(docs, labels_df)
    assert learned_words == ["grumbok", "ökrat"]
    rule_results_df = quality.evaluate_rules(
        make_documents_df(spark, [toxic[0][1], "grumboks"]), learned_words
    )
    assert as_counter(rule_results_df, "doc_id", "n_abusive_words") == {
        (0, 2): 1,
        (1, 0): 1,
    }


def test_held_out_accuracy(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, f"{sample_dir}/../sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = "pmod(xxhash64(text), 4) = 0"
    learned_words = learn_abusive_words(docs.where(f"NOT {is_held_out}"), labels_df)
    rule_results_df = quality.evaluate_rules(
        docs.where(is_held_out).join(labels_df, "doc_id"), learned_words
    )
    counts = as_counter(
        quality.apply_policy(rule_results_df, quality.Policy(0, ("abusive",))),
        "toxic",
        "kept",
    )
    assert counts[1, False] >= 0.7 * (counts[1, False] + counts[1, True]) > 0
    assert counts[0, False] <= 0.005 * counts[0, True]


def test_empty_inputs_and_invalid_min_share(spark, tmp_path):
    docs = make_documents_df(spark, ["word"])
    assert (
        learn_abusive_words(docs, make_df(spark, [], LABELS_SCHEMA), min_texts=1) == []
    )
    assert (
        learn_abusive_words(
            make_df(spark, []), make_df(spark, [(0, 1)], LABELS_SCHEMA), min_texts=1
        )
        == []
    )
    assert get_abusive_words(docs, str(tmp_path)) == list(ABUSIVE_WORDS)
    with pytest.raises(ConfigurationError):
        learn_abusive_words(docs, make_df(spark, [], LABELS_SCHEMA), min_share=0)
