"""Tests for winnowing-based line deduplication, checked against a brute-force scan that tracks every window."""

import random

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, as_counter, make_documents_df, make_df
from tests.support import rows_by_key
from tidemark.llm import queries
from tidemark.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(texts: dict, min_run: int = 3) -> dict:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        non_blank = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        removed = set()
        max_length = min(min_run, len(non_blank))
        for length in range(1, max_length + 1):
            for start in range(len(non_blank) - length + 1):
                indices, window = zip(*non_blank[start : start + length])
                if (
                    length == max_length
                    or len(corpora.WORD_PATTERN.findall(" ".join(window))) >= 50
                ):
                    if window in seen:
                        removed.update(range(indices[0], indices[-1] + 1))
                    seen.add(window)
        cleaned[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return cleaned


def texts_by_doc_id(df) -> dict:
    return {doc_id: row["text"] for doc_id, row in rows_by_key(df, "doc_id").items()}


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert texts_by_doc_id(
        queries.line_dedup(spark, sample_dir)
    ) == brute_force_line_dedup(corpora.load_sample_texts(sample_dir))


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force_with_ties_skew_edge_cases_and_long_text(
    spark, large_data_plans, min_run
):
    rng = random.Random(min_run)
    texts = [
        "\n".join(rng.choices(["a", "b", " b\r", "c", "d", "é", ""], k=12))
        for _ in range(150)
    ]
    texts += [f"own {i}\nhome\nabout\ncontact\nterms\nhelp" for i in range(600)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {i % 15_000}" for i in range(20_000))]
    actual = texts_by_doc_id(
        remove_repeated_lines(make_documents_df(spark, texts), min_run)
    )
    assert actual == brute_force_line_dedup(dict(enumerate(texts)), min_run)


def test_removes_duplicate_run_whose_lines_first_appeared_separately(spark):
    texts = ["a\n1\nb\n2\nc\n3\nd", "a\nb\nc\nd", "x\na\nb\n\nc\nd\ny"]
    last_row = rows_by_key(
        remove_repeated_lines(make_documents_df(spark, texts)), "doc_id"
    )[2]
    assert (last_row["text"], last_row["n_lines"], last_row["n_removed_lines"]) == (
        "x\ny",
        7,
        5,
    )
    assert last_row["removed_runs"] == [{"start": 1, "end": 6}]


def test_deduplicates_one_and_two_line_texts(spark):
    texts = ["a", "a\nb", " a", "a\n\nb", "a\nc", "x\na\nb"]
    actual = texts_by_doc_id(remove_repeated_lines(make_documents_df(spark, texts)))
    assert actual == dict(enumerate(["a", "a\nb", "", "", "a\nc", "x\na\nb"]))


def test_removes_duplicate_runs_of_fifty_words_regardless_of_line_count(spark):
    word_counts = [(50,), (25, 25), (60, 1), (1, 60), (1, 60, 1), (49,), (24, 25)]
    runs = [
        "\n".join(" ".join(corpora.words(n, (counts, i))) for i, n in enumerate(counts))
        for counts in word_counts
    ]
    later_texts = [f"before {i}\n{run}\nafter {i}" for i, run in enumerate(runs)]
    expected = [*runs, *(f"before {i}\nafter {i}" for i in range(5)), *later_texts[5:]]
    assert texts_by_doc_id(
        remove_repeated_lines(make_documents_df(spark, runs + later_texts))
    ) == dict(enumerate(expected))


def test_duplicate_rows_null_ids_and_conflicting_columns(spark, large_data_plans):
    run = "a\nb\nc"
    rows = [
        (None, f"{run}\nnull id"),
        (1, run),
        (1, run),
        (2, f"{run}\none"),
        (2, f"other\n{run}"),
    ]
    result = remove_repeated_lines(
        corpora.with_conflicting_columns(make_df(spark, rows))
    )
    expected = {(1, run): 2, (2, "one"): 1, (2, "other"): 1, (None, "null id"): 1}
    assert as_counter(result, "doc_id", "text") == expected
    corpora.assert_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_lines(make_df(spark, [])).collect() == []
