"""Test that shards are balanced by size, cover every row and have contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, as_counter, make_documents_df, make_df
from tests.support import collect_rows
from tidemark.llm import queries
from tidemark.llm.sharding import assign_shards, write_shards


def assert_valid_shards(
    rows: list[dict], n_shards: int, tolerance: float = 0.001
) -> None:
    shards = [
        [row for row in rows if row["shard"] == shard] for shard in range(n_shards)
    ]
    mean_size = sum(row["size"] for row in rows) / n_shards
    max_deviation = max(tolerance * mean_size, *(row["size"] for row in rows))
    assert sum(map(len, shards)) == len(rows)
    for shard_rows in shards:
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_size) <= max_deviation


def test_shards_sample_corpus_with_a_single_shuffle(spark, sample_dir, capsys):
    result_df = queries.sharding(spark, sample_dir)
    texts = corpora.load_sample_texts(sample_dir)
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = collect_rows(result_df)
    assert_valid_shards(rows, queries.N_SHARDS)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize("hot_text", ["", "the same text over and over"])
def test_skewed_duplicates_are_distributed_across_partitions(spark, hot_text):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"if(id % 3 = 0, '{hot_text}', repeat(id, 4)) AS text"
    )
    rows = collect_rows(
        assign_shards(docs_df, 5).selectExpr("*", "spark_partition_id() AS task")
    )
    assert_valid_shards(rows, 5)
    assert max(Counter(row["task"] for row in rows).values()) <= len(rows) / 8


def test_shards_edge_case_and_long_texts_independently_of_partitioning(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "é" * 200_000,
            *(corpora.make_sentences(rng.randint(1, 30), i) for i in range(500)),
        ],
    )
    rows = collect_rows(assign_shards(docs_df, 8))
    assert_valid_shards(rows, 8)
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    assignments = Counter((row["doc_id"], row["shard"], row["slot"]) for row in rows)
    assert (
        as_counter(assign_shards(docs_df.repartition(5), 8), "doc_id", "shard", "slot")
        == assignments
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    result_df = assign_shards(
        corpora.with_conflicting_columns(
            make_df(spark, [(None, None)] * 2 + [(1, "ab")] * 3)
        ),
        1,
    )
    assert sorted(row.slot for row in result_df.collect()) == [0, 1, 2, 3, 4]
    corpora.assert_columns_preserved(result_df, "size", "slot")


def test_handles_fewer_rows_than_shards_and_empty_input(spark, output):
    write_shards(make_documents_df(spark, ["a", "b", "c"]), str(output), 8)
    assert_valid_shards(collect_rows(spark.read.parquet(str(output))), 8)
    assert assign_shards(make_df(spark, []), 8).collect() == []
