"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, make_df
from tests.support import rows_by_key
from tidemark.errors import ConfigurationError
from tidemark.llm import bpe, queries
from tidemark.llm.rank_queue import RankQueue

BYTE_TOKENS = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_rank_queue_pops_lowest_rank_across_all_levels():
    rng = random.Random(0)
    queue = RankQueue(300_000)
    pending = {}
    for position in range(3000):
        rank = rng.choice([0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)])
        queue.push(np.array([rank]), np.array([position]))
        pending.setdefault(rank, []).append(position)
        while queue and (rng.random() < 0.3 or position == 2999):
            min_rank, positions = queue.pop()
            assert min_rank == min(pending) and positions.tolist() == pending.pop(
                min_rank
            )
    assert not pending


@pytest.mark.parametrize("seed", range(12))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for n in (2, 3, 4, 5)
        for letters in itertools.product(b"ab", repeat=n)
    ]
    shuffled_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(BYTE_TOKENS + rng.sample(tokens, 35))}
    )
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randint(0, 60))) for _ in range(200)]
    actual = bpe._encode(shuffled_vocab, pa.array(texts))["token_ids"].to_pylist()
    assert actual == list(map(make_reference_encoder(shuffled_vocab), texts))


def test_sample_corpus_matches_tiktoken(spark, sample_dir, vocabulary):
    actual = rows_by_key(queries.byte_bpe(spark, sample_dir), "doc_id")
    encode = make_reference_encoder(vocabulary)
    for doc_id, text in corpora.load_sample_texts(sample_dir).items():
        token_ids = encode(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        ]
        assert list(actual.pop(doc_id).values()) == [doc_id, len(token_ids), *digests]
    assert not actual


def test_edge_case_texts_and_long_pre_tokens(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [
        *" \n\t\r\x0b\x1c\x1f\x85\xa0\u2028\u3000\u200b'sltAé漢😀٣½²09_.!\0",
        "'ll",
        "'S",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)] + EDGE_CASE_TEXTS
    texts += [
        "a" * 20_001,
        " " * 5000 + "x",
        "=" * 9999,
        "".join(corpora.words(4000, 0)),
        corpora.make_sentences(5000, 0),
    ]
    actual = rows_by_key(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary),
        "doc_id",
    )
    encode = make_reference_encoder(vocabulary)
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (actual[doc_id]["token_ids"], actual[doc_id]["decoded"]) == (
            encode(text),
            text.encode(),
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [[15496], [], None, [15496, None], [-1], [50_256], [2**31 - 1]]
    actual = rows_by_key(
        bpe.decode(
            make_df(spark, enumerate(id_lists), "n INT, token_ids ARRAY<INT>"),
            vocabulary,
        ),
        "n",
    )
    assert [actual[n]["decoded"] for n in range(len(id_lists))] == [
        b"Hello",
        b"",
        *[None] * 5,
    ]


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = corpora.with_conflicting_columns(
        make_df(spark, [(None, "Hello"), (1, None), (1, None)])
    )
    result = bpe.encode(docs, vocabulary)
    assert [(row.doc_id, row.token_ids) for row in result.collect()] == [
        (None, [15496]),
        (1, []),
        (1, []),
    ]
    corpora.assert_columns_preserved(result, "token_ids")
    assert bpe.encode(make_df(spark, []), vocabulary).collect() == []


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ConfigurationError):
        bpe.Vocabulary({token: rank for rank, token in enumerate(BYTE_TOKENS[1:])})
