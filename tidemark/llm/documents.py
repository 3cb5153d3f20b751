"""Document keys, and helpers for joining per-document attributes back to the documents.

Attribute tables measured to be small are broadcast. Otherwise only documents that pass a Bloom filter are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tidemark.llm.bloom import bloom_prefilter
from tidemark.llm.columns import unique_column_name
from tidemark.operators.lookups import fits_broadcast

# SQL expressions that identify and order documents, keyed by the column names that the operators use.
DOCUMENT_KEY = {
    "doc_rank": "nvl(bigint(doc_id), 9223372036854775807)",
    "text_hash": "xxhash64(text)",
}
DOCUMENT_KEY_COLUMNS = [f"{expr} AS {name}" for name, expr in DOCUMENT_KEY.items()]


def document_key_prefilter(keys: DataFrame) -> str:
    """Build a SQL predicate matching every document whose key is in the materialized ``keys``, with few false positives."""
    hashed_keys = keys.selectExpr(f"xxhash64({', '.join(DOCUMENT_KEY)}) AS key")
    return bloom_prefilter(hashed_keys, f"xxhash64({', '.join(DOCUMENT_KEY.values())})")


def _join_on_document_key(
    docs: DataFrame, attributes: DataFrame, how: str, struct_col: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"{expr} = {struct_col}.{field}" for field, expr in DOCUMENT_KEY.items()
    )
    return docs.join(
        attributes.selectExpr(f"struct(*) AS {struct_col}"), F.expr(join_condition), how
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the materialized ``keys`` table."""
    if fits_broadcast(keys):
        return _join_on_document_key(
            docs, broadcast(keys), "left_semi", unique_column_name(docs)
        )
    return _join_on_document_key(
        docs.where(document_key_prefilter(keys)),
        keys,
        "left_semi",
        unique_column_name(docs),
    )


def with_document_attributes(
    docs: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, str]:
    """Left join materialized ``attributes`` as a struct (null if unmatched); return the result and the column name."""
    struct_col = unique_column_name(docs, "_facts")
    if fits_broadcast(attributes):
        return (
            _join_on_document_key(docs, broadcast(attributes), "left", struct_col),
            struct_col,
        )
    prefilter = document_key_prefilter(attributes)
    joined = _join_on_document_key(
        docs.where(prefilter), attributes, "left", struct_col
    )
    return (
        joined.union(docs.where(f"NOT {prefilter}").withColumn(struct_col, lit(None))),
        struct_col,
    )
