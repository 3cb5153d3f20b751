"""Tests for CGK-embedding search of benchmark items, checked against dynamic-programming edit distance."""

import random
import re

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_counter,
    make_documents_df,
    make_sentences,
    make_df,
    words,
)
from tests.support import rows_by_key
from tidemark.llm import queries
from tidemark.llm.cgk import Sketcher, find_closest_match
from tidemark.llm.decontamination import drop_contaminated, find_leaks

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def min_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(item: list[str], n_edits: int, rng: random.Random) -> list[str]:
    item = list(item)
    for i in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(item)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        item[position : position + n_removed] = [f"new{i}"] * n_added
    return item


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        item, text = (rng.choices(range(4), k=rng.randint(1, n)) for n in (80, 120))
        distance, end = find_closest_match(item, text)
        assert (
            distance
            == min_edit_distance(item, text)
            == min_edit_distance(item, text[:end])
        )


def test_signature_match_rate_decreases_with_edit_distance():
    sketcher = Sketcher(40, 0)
    windows = np.random.default_rng(0).integers(1, 2**63, (4, 40)).astype(np.uint64)
    windows[1, :-1], windows[2, :-6] = np.delete(windows[0], 9), np.delete(
        windows[0], range(3, 39, 6)
    )
    signatures = sketcher.signatures(windows)
    identical, one_edit, six_edits, unrelated = (signatures == signatures[:, :1]).mean(
        axis=0
    )
    assert identical == 1 and one_edit > 0.2 > six_edits > unrelated == 0


def test_detects_contamination_in_sample_corpus(spark, sample_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = {
        item_id: normalize(text)
        for item_id, text in corpora.load_sample_texts(sample_dir, "benchmark").items()
    }
    actual = rows_by_key(queries.decontamination(spark, sample_dir), "doc_id")
    assert any(row["contaminated"] for row in actual.values())
    for doc_id, text in corpora.load_sample_texts(sample_dir).items():
        text, reported_ids = normalize(text), {
            int(raw_id) for raw_id in actual[doc_id]["item_ids"].split(",") if raw_id
        }
        assert {
            item_id for item_id, item in items.items() if item in text
        } <= reported_ids
        assert all(
            5 * min_edit_distance(items[i].split(), text.split())
            <= len(items[i].split())
            for i in reported_ids
        )


@pytest.mark.parametrize("block_bytes", [2**20, 3000])
def test_recall_at_edit_threshold_and_exact_distances(spark, block_bytes):
    rng = random.Random(1)
    items = [words(n, n) for n in (8, 10, 14, 20, 25, 30, 36, 43, 52, 65, 110, 400)]
    cases = [
        (i, len(item) // 5 + extra_edits)
        for i, item in enumerate(items)
        for extra_edits in [0] * 25 + [3]
    ]
    passages = [apply_random_edits(items[i], n_edits, rng) for i, n_edits in cases]
    texts = [
        words(rng.choice([0, 30]), -n) + passage + words(n % 2 * 30, n)
        for n, passage in enumerate(passages, 999)
    ]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = rows_by_key(
        find_leaks(
            make_documents_df(spark, map(" ".join, texts)),
            benchmark,
            block_bytes=block_bytes,
        ),
        "doc_id",
    )

    hits = []
    for doc_id, ((i, _), text) in enumerate(zip(cases, texts)):
        leaks = [
            (leak["item_id"], leak["distance"]) for leak in actual[doc_id]["leaks"]
        ]
        distance = min_edit_distance(items[i], text)
        within_threshold = 5 * distance <= len(items[i])
        assert leaks == [] or (within_threshold and leaks == [(i, distance)])
        hits += [bool(leaks)] * within_threshold
    assert len(hits) >= 300 and sum(hits) >= 0.98 * len(hits)


def test_detects_reformatted_item_at_end_of_long_text(spark):
    item = "Which élan has the river that runs through the old town?"
    leak = "WHICH ÉLAN has\nthe “river”,\u00a0that runs through the OLD town"
    texts = [
        f"{make_sentences(9000, 0)} 𝕍 İ {leak}!",
        *EDGE_CASE_TEXTS,
        "which élan has the river",
        "that runs through the old town",
    ]
    benchmark = make_df(
        spark,
        [(7, item), (7, item), (8, None), (9, ""), (None, "Two words")],
        ITEMS_SCHEMA,
    )
    actual = rows_by_key(
        find_leaks(make_documents_df(spark, texts), benchmark), "doc_id"
    )
    (match,) = actual.pop(0)["leaks"]
    assert (
        match["item_id"],
        match["distance"],
        texts[0][match["start"] : match["end"]],
    ) == (7, 0, leak)
    assert not any(row["leaks"] for row in actual.values())


def test_short_items_and_scripts_without_spaces(spark):
    # These questions are synthetic test data.
    items = [
        "Who rules Brimley?",
        "Antiphlogistication",
        "流经老城的那条河叫什么名字？",
        "แม่น้ำสายนี้ชื่ออะไร",
        "Yes",
    ]
    texts = [
        "so WHO rules\nBrimley",
        "of antiphlogistication.",
        "他问：流经老城的那条河叫什么名字呢。",
        f"ถามว่า{items[3]}นะ",
    ]
    texts += ["yes, who rules Okonta?"]
    actual = rows_by_key(
        find_leaks(
            make_documents_df(spark, texts),
            make_df(spark, enumerate(items), ITEMS_SCHEMA),
        ),
        "doc_id",
    )
    leaks = [
        [(leak["item_id"], leak["distance"]) for leak in actual[i]["leaks"]]
        for i in range(5)
    ]
    assert leaks == [[(0, 0)], [(1, 0)], [(2, 0)], [(3, 0)], []]


def test_long_verbatim_excerpt_counts_as_contamination(spark):
    item = words(59, "item")
    passages = [
        " ".join(item[start:end])
        for start, end in [(0, 45), (14, 59), (20, 33), (20, 32), (0, 59)]
    ]
    texts = [
        f"{make_sentences(2, i)} é {passage} {make_sentences(2, -i)}"
        for i, passage in enumerate(passages)
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(
        spark, [(3, make_sentences(2, "other")), (7, " ".join(item))], ITEMS_SCHEMA
    )
    actual = rows_by_key(find_leaks(docs, benchmark), "doc_id")
    for i, text in enumerate(texts):
        excerpts = [
            (excerpt["item_id"], text[excerpt["start"] : excerpt["end"]])
            for excerpt in actual[i]["excerpts"]
        ]
        assert excerpts == [(7, passages[i])] * (i < 3)
    assert as_counter(drop_contaminated(docs, benchmark), "doc_id") == {(3,): 1}


def test_duplicate_rows_null_ids_and_conflicting_columns(spark):
    item = make_sentences(2, "item")
    clean = make_sentences(3, 0)
    docs = corpora.with_conflicting_columns(
        make_df(spark, [(None, clean), (None, item), (1, clean), (1, clean), (1, item)])
    )
    result = drop_contaminated(
        docs,
        corpora.with_conflicting_columns(make_df(spark, [(None, item)], ITEMS_SCHEMA)),
    )
    assert as_counter(result, "doc_id", "text") == {(None, clean): 1, (1, clean): 2}
    corpora.assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], [make_sentences(2, 0)]),
        ([None], [make_sentences(2, 0)]),
        ([make_sentences(2, 0)], []),
    ],
)
def test_empty_documents_or_benchmark(spark, texts, items):
    assert drop_contaminated(
        make_documents_df(spark, texts), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    ).count() == len(texts)
