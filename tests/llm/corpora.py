"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame

from tests.support import collect_rows, run_sql
from tidemark.functions.sql import literal_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Nulls, blank strings, separators other than ASCII whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003em\x1cfile\x85next\0nul and\x0bvertical\x0cfeed",
    "É é ß İ 漢字 𝕍 😀 e\u0301 ${x} 'q' \\ \ufffd",
    "line\r\nline\r\n\r\nline",
]

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_facts",
    "_key",
    "_task",
    "_salt",
    "_best",
    "_found",
    "_leaks",
    "_doc_rank",
    "doc_rank",
    "text_hash",
    "n_words",
    "n_rows",
    "spans",
    "size",
    "slot",
    "host",
    "rule",
    "verdict",
    "kept",
    "key",
    "lines",
    "part",
    "i",
    "a",
    "r",
    "step",
    "passed",
    "bit",
    "word",
    "shape",
    "candidate",
    "set_id",
    "shingles",
    "leaks",
    "token_ids",
    "payload",
    "page",
    "original",
    "row",
    "odd.name",
)


def words(n: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n)
    ]


def make_sentences(n_sentences: int, seed: object, separator: str = " ") -> str:
    """Generate random sentences of ten words each."""
    return separator.join(
        " ".join(words(10, (seed, i))).capitalize() + "." for i in range(n_sentences)
    )


def make_df(spark, rows, schema: str = "doc_id BIGINT, text STRING") -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return literal_rows(spark, (dict(zip(column_names, row)) for row in rows), schema)


def make_documents_df(spark, texts) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "string(NULL) AS nothing",
    )


def assert_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    """Assert that each conflicting column appears exactly once and that only ``overwritten_columns`` changed."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_columns
    )


def as_counter(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def load_sample_texts(sample_dir: str, table_name: str = "documents") -> dict[int, str]:
    return {
        next(iter(row.values())): row["text"]
        for row in collect_rows(run_sql(f"FROM {table_name}", sample_dir))
    }
