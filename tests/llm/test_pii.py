"""Tests for PII detection: patterns against reference regexes, and the CRF against exact inference and held-out data.

All names, numbers, addresses and keys in this module are synthetic.
"""

import copy
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_counter,
    make_documents_df,
    make_sentences,
    make_df,
)
from tests.support import rows_by_key
from tidemark.functions.sql import literal_rows
from tidemark.llm import pii, queries
from tidemark.llm.pii_examples import generate_synthetic_examples
from tidemark.llm.pii_patterns import find_pattern_spans
from tidemark.llm.pii_tagger import Tagger
from tidemark.llm.skip_chain import SkipChainCrf, TokenGraph

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return spans


@pytest.fixture(scope="module")
def tagger():
    return Tagger(
        generate_synthetic_examples(
            [make_sentences(4, i) for i in range(1200)], 1200, seed=0
        )
    )


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a@@..+- (é٣",
        "b.c",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+49",
        "555-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5000)]
    expected = list(map(brute_force, texts))
    assert [list(find_pattern_spans(text)) for text in texts] == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERNS)


@pytest.mark.parametrize(("breaks", "tolerance"), [([2], 1e-5), ([], 0.02)])
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(breaks, tolerance):
    rng = np.random.default_rng(0)
    model = SkipChainCrf(6, 3)
    for weights in (model.unary, model.chain, model.skip):
        weights += rng.normal(0, 0.7, weights.shape)
    exact = np.zeros((3, 6))
    for labels in itertools.product(range(3), repeat=6):
        chain_score = sum(
            model.chain[labels[i], labels[i + 1]] for i in range(5) if i not in breaks
        )
        skip_score = model.skip[labels[0], labels[4]]
        exact[labels, range(6)] += np.exp(
            model.unary[range(6), labels].sum() + chain_score + skip_score
        )
    graph = TokenGraph(
        [np.arange(6)], np.array(breaks, int), np.array([0]), np.array([4])
    )
    assert np.abs(model.marginals(graph) - exact / exact.sum(axis=0)).max() < tolerance


def test_skip_edges_propagate_name_labels_only_within_document(tagger):
    def extract_names(model, texts):
        predicted_spans = model.spans(pa.array(texts), 0.5)
        return [
            [text[start:end] for _, start, end in spans]
            for text, spans in zip(texts, predicted_spans)
        ]

    mentions = f"{make_sentences(5, 1)}\nthen Okonta left for Brimley and\n{make_sentences(5, 2)} so Okonta saw Brimley again"
    texts = [f"we met Dr. Okonta there. {mentions}", mentions]
    assert extract_names(tagger, texts) == [["Okonta"] * 3, []]
    linear_chain = copy.deepcopy(tagger)
    linear_chain.model.skip[:] = 0
    assert extract_names(linear_chain, texts) == [["Okonta"], []]


@pytest.mark.parametrize("cue", [0, 150, 299])
def test_cue_propagates_to_every_mention_in_long_skip_chain(cue):
    model, tokens = SkipChainCrf(2, 2), np.arange(300)
    model.unary[1, 1], model.skip[:] = 10, 8 * np.eye(2)
    graph = TokenGraph(
        [(tokens == cue).astype(int)], tokens[:-1], tokens[:-1], tokens[1:]
    )
    exact = (1 + np.tanh(5) * np.tanh(4) ** np.abs(tokens - cue)) / 2
    assert np.abs(model.marginals(graph)[1] - exact).max() < 1e-4


def test_tags_hundreds_of_name_mentions_from_single_cue(tagger):
    cue = "we met Dr. Okonta there."
    mentions = " ".join(
        f"{make_sentences(1, i)} so Okonta saw Brimley again." for i in range(300)
    )
    texts = [f"{cue} {mentions}", f"{mentions} {cue}", mentions]
    predicted_spans = tagger.spans(pa.array(texts), 0.8)
    names = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, predicted_spans)
    ]
    assert names == [["Okonta"] * 301, ["Okonta"] * 301, []]


def test_held_out_accuracy_after_training_on_annotations(spark):
    def make_examples(seed):
        return generate_synthetic_examples(
            [make_sentences(4, (seed, i)) for i in range(300)], 900, seed
        )

    trained_tagger = pii.train_tagger(
        literal_rows(
            spark, [*make_examples(1), {}], f"text STRING, spans {pii.SPANS_TYPE}"
        )
    )
    held_out = make_examples(2)
    predicted_spans = trained_tagger.spans(
        pa.array([example["text"] for example in held_out]), 0.5
    )
    predicted = {
        (i, *span) for i, spans in enumerate(predicted_spans) for span in spans
    }
    ground_truth = {
        (i, *span.values())
        for i, example in enumerate(held_out)
        for span in example["spans"]
    }
    assert len(predicted & ground_truth) > 0.9 * max(len(predicted), len(ground_truth))


def test_detects_pii_in_sample_corpus(spark, sample_dir):
    actual = rows_by_key(queries.personal_data(spark, sample_dir), "doc_id")
    false_positives = 0
    for doc_id, text in corpora.load_sample_texts(sample_dir).items():
        row, spans = actual[doc_id], sorted(brute_force(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in PATTERNS
        ] == serialized_spans
        false_positives += bool(row["spans"]) and not re.search("[0-9]|[A-Z]{20}", text)
    assert false_positives <= 2 and any(
        "secret" in row["spans"] for row in actual.values()
    )


def test_edge_case_and_long_texts(spark, tagger):
    suffix = " 𝕍é write to a.b@example.org or Mrs. Vantal"
    texts = [
        make_sentences(9000, 0) + suffix,
        "a" * 300_000 + "@ " + "0" * 300_000 + "." + suffix,
        *EDGE_CASE_TEXTS,
    ]
    actual = rows_by_key(
        pii.find_personal_data(make_documents_df(spark, texts), tagger), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        last_two_matches = [
            text[span["start"] : span["end"]] for span in actual[doc_id]["spans"]
        ][-2:]
        assert last_two_matches == (["a.b@example.org", "Vantal"] if doc_id < 2 else [])


def test_masking_with_duplicate_rows_null_ids_and_conflicting_columns(spark, tagger):
    rows = [(None, "see x@10.0.0.1 or call +44 20 7946 0000 now"), (1, None), (1, None)]
    result = pii.mask_personal_data(
        pii.find_personal_data(
            corpora.with_conflicting_columns(make_df(spark, rows)), tagger
        )
    )
    assert as_counter(result, "doc_id", "text") == {
        (None, "see [EMAIL] or call [PHONE] now"): 1,
        (1, None): 2,
    }
    corpora.assert_columns_preserved(result, "spans")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_input_has_no_spans(spark, texts):
    docs = make_documents_df(spark, texts)
    tagged_df = pii.find_personal_data(docs, pii.bootstrap_tagger(docs, n_examples=50))
    assert [row.spans for row in tagged_df.collect()] == [[]] * len(texts)
