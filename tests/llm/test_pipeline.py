"""End-to-end tests of the five-stage pipeline, plus per-stage tests on rows that upstream stages would drop."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, as_counter, make_sentences, make_df
from tests.support import rows_by_key
from tidemark.llm import bpe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, lang STRING"
BENCHMARK_ITEM = make_sentences(3, "item")


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    footer = make_sentences(3, "footer", "\n")
    article = make_sentences(20, "article")
    texts = {
        1: f"{make_sentences(4, 1)}\n{footer}",
        2: f"{make_sentences(4, 2)}\n{footer}",
        3: footer,
        4: article.upper(),
        5: article,
        6: f"{article} With a postscript.",
        7: f"{make_sentences(9, 7)} {BENCHMARK_ITEM.lower()}",
        8: None,
    }
    make_df(spark, texts.items(), DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    actual = rows_by_key(
        bpe.decode(
            corpus_pipeline.run_pipeline(spark, data_dir), bpe.Vocabulary.load()
        ),
        "doc_id",
    )
    assert {i: row["decoded"].decode() for i, row in actual.items()} == {
        1: texts[1],
        2: make_sentences(4, 2),
        5: article,
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in actual.values()
    )


def test_line_dedup_updates_n_chars_for_modified_texts(spark, data_dir):
    docs = make_df(
        spark, [(1, "a\nb\nc", None), (2, "a\nb\nc\né!", 8)], DOCUMENTS_SCHEMA
    )
    assert as_counter(
        corpus_pipeline.deduplicate_lines(spark, docs, data_dir), "n_chars"
    ) == {(None,): 1, (2,): 1}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    clean_rows = [
        (None, make_sentences(3, 0)),
        (-1, make_sentences(3, 1)),
        (-1, make_sentences(3, 1)),
        (-1, make_sentences(5000, 2)),
    ]
    rows = [*clean_rows, *enumerate(EDGE_CASE_TEXTS)]
    docs = corpora.with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    result = stage(spark, docs, data_dir)
    if name == "byte_bpe":
        assert as_counter(result, "doc_id", "round_trip") == Counter(
            (doc_id, True) for doc_id, _ in rows
        )
    else:
        expected = {"quality_rules": clean_rows, "jaccard_join": set(rows)}.get(
            name, rows
        )
        assert result.dtypes == docs.dtypes and as_counter(
            result, "doc_id", "text"
        ) == Counter(expected)
        corpora.assert_columns_preserved(result)


def test_empty_input(spark, data_dir):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
