"""Test sliding-window sentence deduplication against a brute-force reference."""

import random
import re
from itertools import accumulate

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
from tidemark.llm import queries
from tidemark.llm.sentence_dedup import SpanSize, remove_repeated_sentences


def split_sentences(text: str, max_words: int) -> list[str]:
    sentences = [[]]
    for word, whitespace in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences[-1].append(word + whitespace)
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append([])
    return [
        part
        for words in sentences
        if words
        for part in (words if len(words) > max_words else ["".join(words)])
    ]


def brute_force_sentence_dedup(texts: dict, size: SpanSize = SpanSize()) -> dict:
    seen_spans = set()
    seen_windows = set()
    deduplicated = {}
    for doc_id, text in sorted(texts.items()):
        sentences, removed_positions = (
            split_sentences(text or "", size.longest_sentence),
            set(),
        )
        word_offsets = [
            0,
            *accumulate(
                len(corpora.WORD_PATTERN.findall(sentence)) for sentence in sentences
            ),
        ]
        for start in range(len(sentences)):
            span = ()
            for end in range(start, len(sentences)):
                span += tuple(corpora.WORD_PATTERN.findall(sentences[end]))
                if len(span) >= size.enough_words or (
                    len(span) >= size.words and end - start + 1 >= size.sentences
                ):
                    removed_positions.update(
                        range(word_offsets[start], word_offsets[end + 1])
                        if span in seen_spans
                        else ()
                    )
                    seen_spans.add(span)
                    break
        words = corpora.WORD_PATTERN.findall(text or "")
        for start in range(len(words) - size.passage_words + 1):
            window = " ".join(words[start : start + size.passage_words])
            removed_positions.update(
                range(start, start + size.passage_words)
                if window in seen_windows
                else ()
            )
            seen_windows.add(window)
        words_with_whitespace = re.findall(
            r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text or ""
        )
        remaining_text = "".join(
            word
            for position, word in enumerate(words_with_whitespace)
            if position not in removed_positions
        )
        deduplicated[doc_id] = (
            text and text[: len(text) - sum(map(len, sentences))] + remaining_text
        )
    return deduplicated


def texts_by_doc_id(df) -> dict:
    return {doc_id: row["text"] for doc_id, row in rows_by_key(df, "doc_id").items()}


def test_sample_corpus_matches_reference(spark, sample_dir):
    assert texts_by_doc_id(
        queries.substring_dedup(spark, sample_dir)
    ) == brute_force_sentence_dedup(corpora.load_sample_texts(sample_dir))


@pytest.mark.parametrize(
    "size", [SpanSize(), SpanSize(3, 4, 7, 8), SpanSize(passage_words=7)]
)
def test_matches_reference_for_overlaps_skew_edge_cases_and_long_texts(spark, size):
    rng = random.Random(0)
    fragments = [
        "Yes. ",
        "Yes.  ",
        "Né là? ",
        '"Go home!" ',
        "no end\n",
        "and so ",
        "(𝕍 too.) ",
        "3.5 ",
        ") ",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(100)]
    texts += [
        f"{make_sentences(1, i)} {make_sentences(4, 'shared')} {make_sentences(1, -i)}"
        for i in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_sentences(5000, "long") + " " + make_sentences(50, "long"),
        "x" * 300_000,
    ]
    actual = texts_by_doc_id(
        remove_repeated_sentences(make_documents_df(spark, texts), size)
    )
    assert actual == brute_force_sentence_dedup(dict(enumerate(texts)), size)


@pytest.mark.parametrize(("n_words", "ending"), [(35, ". "), (51, " ")])
def test_keeps_short_phrases_and_deduplicates_long_sentences_and_passages(
    spark, n_words, ending
):
    phrases = "Hello. Thank you. Goodbye. "
    sentence = " ".join(corpora.words(n_words, "long")) + ending
    texts = [
        f"{phrases}{make_sentences(3, i)} {sentence}{make_sentences(3, -i)}"
        for i in (1, 2)
    ]
    actual = rows_by_key(
        remove_repeated_sentences(make_documents_df(spark, texts)), "doc_id"
    )
    assert [actual[i]["text"] for i in (0, 1)] == [
        texts[0],
        texts[1].replace(sentence, ""),
    ]
    assert actual[1]["n_removed_bytes"] == len(sentence)


def test_removes_entire_duplicate_passage_regardless_of_sentence_boundaries(
    spark, large_data_plans
):
    source_words = [
        word + "." * (i % 28 == 27)
        for i, word in enumerate(corpora.words(140, "source"))
    ]
    spans = [(start, length) for start in (1, 62) for length in (49, 50, 51, 76)]
    texts = [
        " ".join([f"Own{i}", *source_words[start : start + n], f"end{i}."])
        for i, (start, n) in enumerate(spans)
    ]
    expected = [
        texts[i] if n < 50 else f"Own{i} end{i}." for i, (_, n) in enumerate(spans)
    ]
    actual = texts_by_doc_id(
        remove_repeated_sentences(
            make_documents_df(spark, [" ".join(source_words), *texts])
        )
    )
    assert actual == dict(enumerate([" ".join(source_words), *expected]))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    passage = make_sentences(3, 0)
    rows = [
        (None, f"{passage} Null id."),
        (1, passage),
        (1, passage),
        (2, passage),
        (2, f"Other. {passage}"),
    ]
    result_df = remove_repeated_sentences(
        corpora.with_conflicting_columns(make_df(spark, rows))
    )
    expected = {(1, passage): 2, (2, ""): 1, (2, "Other. "): 1, (None, "Null id."): 1}
    assert as_counter(result_df, "doc_id", "text") == expected
    corpora.assert_columns_preserved(result_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert texts_by_doc_id(
        remove_repeated_sentences(make_documents_df(spark, texts))
    ) == dict(enumerate(texts))
